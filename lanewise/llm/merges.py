"""Vectorised BPE tokenisation of word batches, using speculation and verification.

A token sequence is the BPE encoding of its bytes if and only if each token, and each adjacent pair of
tokens, is the BPE encoding of its own bytes (Berglund and van der Merwe, 2023). A greedy longest match
therefore proposes tokens, every adjacent pair is verified, and only words with an incompatible pair
fall back to iterative merging.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from lanewise.llm.batches import (
    get_bytes_and_offsets,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
)
from lanewise.llm.pretokens import BYTE_SYMBOLS

# A word's base symbols ("letters") are its bytes. With an end-of-word suffix, the last is offset by 256.
_ALPHABET_SIZE = 512
_NO_MERGE_RANK = 2**30
# Words are processed in lockstep, so a longer word would stall its batch. It is unlikely to pass
# verification anyway, so it is merged individually.
_MAX_VECTORISED_BYTES = 128


class Tokens(NamedTuple):
    """Parallel arrays of ordered token ``ids`` and the index of each token's word (``owners``)."""

    ids: np.ndarray
    owners: np.ndarray

    def where(self, selector: np.ndarray) -> "Tokens":
        """Select tokens by boolean mask or index array."""
        return Tokens(self.ids[selector], self.owners[selector])


class MergeTable:
    """The vocabulary and ranked merges of a byte-level BPE ``model``."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._size = max(vocabulary.values()) + 1
        self._word_end = 256 * bool(suffix)
        self._letter_ids = np.array(
            [
                vocabulary[symbol + end]
                for end in ("", suffix)
                for symbol in BYTE_SYMBOLS
            ]
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_ids = [
            (vocabulary[head], vocabulary[tail], vocabulary[head + tail])
            for head, tail in merges
        ]
        heads, tails, self._made = np.array(merge_ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(heads))
        self._pairs = pd.Index(heads * self._size + tails)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))

        # For each token, the rank of the merge that creates it and that merge's two inputs; -1 for base symbols.
        self._born, self._head, self._tail = np.full((3, self._size), -1)
        self._born[self._made], self._head[self._made], self._tail[self._made] = (
            ranks,
            heads,
            tails,
        )
        is_valid_merge = (self._born[self._made] == ranks) & (
            np.maximum(self._born[heads], self._born[tails]) < ranks
        )
        if not is_valid_merge.all():
            raise ValueError("each merge must make a new token of earlier ones")
        self._plant_trie(np.flatnonzero(self.compatible(heads, tails, before=ranks)))

    def split(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token as a list of token ids. Pre-tokens must be non-empty."""
        symbols, offsets = self.letters_of(words)
        is_long = np.diff(offsets) > _MAX_VECTORISED_BYTES
        proposed = self.propose(symbols, offsets, np.flatnonzero(~is_long))
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[self.failing(proposed)] = True
        chunks = [
            proposed.where(~needs_fallback[proposed.owners]),
            self.merge(symbols, offsets, np.flatnonzero(needs_fallback)),
        ]
        for word_index in np.flatnonzero(is_long):
            ids = self.merge_one(
                self._letter_ids[
                    symbols[offsets[word_index] : offsets[word_index + 1]]
                ].tolist()
            )
            chunks.append(Tokens(np.array(ids), np.full(len(ids), word_index)))
        tokens = _group_tokens_by_word(chunks)
        return list_array(
            tokens.ids.astype(np.uint32),
            sizes_to_offsets(np.bincount(tokens.owners, minlength=len(words))),
        )

    def letters_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated base symbols and offsets of ``words``, each of which must be non-empty."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = data.astype(np.int16)
        symbols[offsets[1:] - 1] += self._word_end
        return symbols, offsets

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
    ) -> Tokens:
        """Propose tokens for the selected words by greedy longest match, from left to right."""
        chunks, starts = [], offsets[word_indices]
        while len(word_indices):
            ends = offsets[word_indices + 1]
            ids, starts = self._longest_matches(symbols, starts, ends)
            chunks.append(Tokens(ids, word_indices))
            word_indices = word_indices[starts < ends]
            starts = starts[starts < ends]
        return _group_tokens_by_word(chunks)

    def failing(self, proposed: Tokens) -> np.ndarray:
        """Return the word index of each incompatible adjacent pair in ``proposed``."""
        pairs = np.flatnonzero(proposed.owners[:-1] == proposed.owners[1:])
        is_compatible = self.compatible(
            proposed.ids[pairs],
            proposed.ids[pairs + 1],
            before=np.full(len(pairs), _NO_MERGE_RANK),
        )
        return proposed.owners[pairs[~is_compatible]]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Check whether merges ranked below ``before`` encode each pair's symbols as exactly that pair.

        Merges on both sides of the boundary are undone in reverse rank order. A pair is incompatible
        if the two tokens then adjacent at the boundary would merge earlier than the merge just undone.
        Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            would_merge = self._ranks(left, right) < before
            is_compatible[pending[would_merge]] = False
            remaining = np.flatnonzero(
                ~would_merge & ((self._born[left] >= 0) | (self._born[right] >= 0))
            )
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            undo_left = self._born[left] > self._born[right]
            before = np.maximum(self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._tail[left], left)
            right = np.where(undo_left, right, self._head[right])
        return is_compatible

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray, word_indices: np.ndarray
    ) -> Tokens:
        """Apply the lowest-rank merge (leftmost on ties) to each selected word until no merge applies."""
        sizes = np.diff(offsets)[word_indices]
        ids = self._letter_ids[symbols[concat_ranges(offsets[word_indices], sizes)]]
        owners = np.repeat(word_indices, sizes)
        ranks = np.full(len(ids), _NO_MERGE_RANK)
        stale = np.arange(len(ids) - 1)
        chunks = []
        while len(ids):
            stale = stale[(stale >= 0) & (stale < len(ids) - 1)]
            stale = stale[owners[stale] == owners[stale + 1]]
            ranks[stale] = self._ranks(ids[stale], ids[stale + 1])
            bounds = run_bounds(owners)
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(
                    ranks * len(ids) + np.arange(len(ids)), bounds[:-1]
                ),
                len(ids),
            )
            is_active = np.repeat(min_ranks < _NO_MERGE_RANK, np.diff(bounds))
            chunks.append(Tokens(ids, owners).where(~is_active))
            positions = positions[min_ranks < _NO_MERGE_RANK]
            ids[positions], ranks[positions], is_active[positions + 1] = (
                self._made[ranks[positions]],
                _NO_MERGE_RANK,
                False,
            )
            active = np.flatnonzero(is_active)
            ids = ids[active]
            owners = owners[active]
            ranks = ranks[active]
            positions = np.searchsorted(active, positions)
            stale = np.concatenate([positions - 1, positions])
        return _group_tokens_by_word(chunks)

    def merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length, using a min-heap of candidate pairs."""
        size, heap = len(ids), []
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))

        def rank_at(pos: int) -> int | None:
            has_pair = pos >= 0 and ids[pos] >= 0 and next_pos[pos] < size
            return (
                self._rank_of_pair.get(ids[pos] * self._size + ids[next_pos[pos]])
                if has_pair
                else None
            )

        changed = range(size)
        while True:
            for pos in changed:
                if (rank := rank_at(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
            if not heap:
                return [token for token in ids if token >= 0]
            rank, pos = heapq.heappop(heap)
            changed = (prev_pos[pos], pos) if rank == rank_at(pos) else ()
            if changed:
                ids[pos], ids[next_pos[pos]] = int(self._made[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each start and its end offset, using a vectorised trie traversal."""
        nodes = symbols[starts].astype(np.int64)
        positions = starts + 1
        ids = self._token_at[nodes]
        match_ends = positions.copy()
        active = np.arange(len(starts))
        while len(active):
            edges = self._edges.get_indexer(
                nodes * _ALPHABET_SIZE + symbols.take(positions, mode="clip")
            )
            remaining = np.flatnonzero((edges >= 0) & (positions < ends[active]))
            active = active[remaining]
            nodes = edges[remaining] + _ALPHABET_SIZE
            positions = positions[remaining] + 1
            matched = np.flatnonzero(self._token_at[nodes] >= 0)
            ids[active[matched]], match_ends[active[matched]] = (
                self._token_at[nodes[matched]],
                positions[matched],
            )
        return ids, match_ends

    def _plant_trie(self, usable_ranks: np.ndarray) -> None:
        """Build a trie of tokens that are the BPE encoding of their own symbols, as only those may be proposed.

        The first ``_ALPHABET_SIZE`` nodes are the base symbols, and edge ``n`` leads to node ``_ALPHABET_SIZE + n``.
        """
        token_symbols = {
            int(self._letter_ids[symbol]): (symbol,)
            for symbol in range(256 + self._word_end)
        }
        token_nodes = {token: symbol for token, (symbol,) in token_symbols.items()}
        edges: dict[int, int] = {}
        merged_ids = self._made[usable_ranks]
        for token, head, tail in zip(
            merged_ids.tolist(),
            self._head[merged_ids].tolist(),
            self._tail[merged_ids].tolist(),
        ):
            if head in token_symbols and tail in token_symbols:
                node = token_nodes[head]
                for symbol in token_symbols[tail]:
                    node = edges.setdefault(
                        node * _ALPHABET_SIZE + symbol, _ALPHABET_SIZE + len(edges)
                    )
                token_symbols[token], token_nodes[token] = (
                    token_symbols[head] + token_symbols[tail],
                    node,
                )
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at = np.full(_ALPHABET_SIZE + len(edges), -1)
        self._token_at[list(token_nodes.values())] = list(token_nodes)


def _group_tokens_by_word(chunks: list[Tokens]) -> Tokens:
    """Concatenate ``chunks`` and sort by word index, preserving token order within each word."""
    tokens = Tokens(*np.concatenate([np.empty((2, 0), np.int64), *chunks], axis=1))
    return tokens.where(np.argsort(tokens.owners, kind="stable"))
