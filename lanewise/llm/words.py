"""Word splitting and shingling. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.batches import sizes_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into the batch's ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null text is treated as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(text_indices, minlength=len(texts)),
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, plus per-text offsets.

        A text with fewer words yields one shingle containing all of them. A text with no words yields none.
        """
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        starts = sizes_to_offsets(self.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = word_hashes[self.codes]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
            rolling_hashes *= _HASH_MULTIPLIER

        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = rolling_hashes[concat_ranges(starts[:-1], sizes)].view(np.int64)
        offsets = sizes_to_offsets(sizes)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return (
            hashes[is_first_occurrence],
            sizes_to_offsets(is_first_occurrence)[offsets],
        )
