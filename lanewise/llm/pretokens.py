"""Load tokenizer files in the ``tokenizers`` format and split texts into pre-tokens.

The library tracks offsets for every character, which makes it slow. As a fast path, the normaliser and
split pattern run in Python when a text contains only characters that are stable across Unicode
versions. All other texts fall back to the library.
"""

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_SYMBOLS = "".join(
    chr(b if b in _PRINTABLE else 256 + _UNPRINTABLE.index(b)) for b in range(256)
)
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# The built-in split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Pictograph code points are never letters, numbers or whitespace, whether assigned or not.
_EMOJI = range(0x1F300, 0x1FB00)


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a tokenizer file's JSON text from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def bytes_spelt_by(token: str) -> bytes:
    """Decode a byte-level token to its raw bytes. Any other token is encoded as UTF-8."""
    is_byte_level = not token.strip(BYTE_SYMBOLS)
    return (
        token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded batch: ``codes`` index the ``distinct`` pre-tokens, and ``offsets`` delimit texts."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


class PreTokenizer:
    """Splits texts into pre-tokens. Each ``added`` token is kept verbatim as a single pre-token."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _get_split_pattern(_get_stage_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        if any(len(self._pattern.findall(token)) < 2 for token in self.added):
            raise ValueError("an added token must not look like an ordinary pre-token")

    def __call__(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize a batch of texts, treating nulls as empty and replacing invalid UTF-8."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        pretoken_lists = pa.array(
            [self.split(text.decode(errors="replace")) for text in raw_texts],
            pa.list_(pa.string()),
        )
        encoded = pretoken_lists.flatten().dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pretoken_lists.offsets.to_numpy(),
        )

    def split(self, text: str) -> list[str]:
        """Split a single text into pre-tokens."""
        pretokens = []
        for index, part in enumerate(self._around_added.split(text)):
            if index % 2:
                pretokens.append(part)
            elif _unstable_unicode_pattern().search(part):
                pretokens += self.split_with_library(part)
            else:
                for normalise in self._normalisers:
                    part = normalise(part)
                pretokens += self._pattern.findall(part, concurrent=False)
        return pretokens

    def split_with_library(self, text: str) -> list[str]:
        """Use the ``tokenizers`` library to pre-tokenize a text that contains no added tokens."""
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            bytes_spelt_by(pretoken).decode()
            for pretoken, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


@functools.cache
def _unstable_unicode_pattern() -> re.Pattern:
    """Build a regex for characters added or changed since Unicode 3.2.

    It also matches Σ, whose lower-casing is context-sensitive in Python.
    """

    def is_stable(character: str) -> bool:
        category = unicodedata.category(character)
        return (
            category == unicodedata.ucd_3_2_0.category(character)
            and category != "Cn"
            and character != "Σ"
        )

    stable_runs = [
        list(run)
        for stable, run in groupby(map(chr, range(0x10000)), is_stable)
        if stable
    ]
    ranges = "".join(
        f"{re.escape(run[0])}-{re.escape(run[-1])}"
        for run in [*stable_runs, list(map(chr, _EMOJI))]
    )
    return re.compile(f"[^{ranges}]")


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD"}:
            return functools.partial(unicodedata.normalize, step["type"])
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return functools.partial(regex.compile(r"\s\s+|[^\S ]").sub, " ")
    raise ValueError(f"the normalizer {step} is not supported")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ]:
            return pattern
    raise ValueError(
        "the pre-tokenizer must be one split pattern with a byte-level step that adds no space"
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError("only plain BPE models are supported")
    for token in spec["added_tokens"]:
        if any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"the added token {token['content']!r} depends on the text around it"
            )
