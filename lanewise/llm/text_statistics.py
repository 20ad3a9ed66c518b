"""Language-agnostic statistics that distinguish prose from junk, transformed to be roughly Gaussian."""

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.words import Words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_LOWER, _UPPER, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
# Characters that end a sentence, and the other punctuation of ordinary prose.
_SENTENCE_TERMINATORS = ".!?。！？…"
_PROSE_PUNCTUATION = ",;:'\"()-‘’“”«»¿¡，、"
_SHORT_WORD_LENGTH = 3
# Smooth ratios away from 0 and 1 before the logit, so that tiny ratios do not become outliers.
_LOGIT_SMOOTHING = 0.05
# Pseudocounts for the defect ratios, equivalent to a few extra clean words or one extra long line. In a very
# short text, a single capital or duplicate line would otherwise inflate the ratio.
_PRIOR_WORDS = 10
_PRIOR_CHARACTERS = 30
_PRIOR_LINE_BYTES = 1000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, without truncation. Null text is treated as empty."""
    words, n_texts = Words.of(texts), len(texts)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    pair_keys, frequencies = np.unique(
        text_indices * len(words.vocabulary) + words.codes, return_counts=True
    )
    text_indices, codes = np.divmod(pair_keys, max(1, len(words.vocabulary)))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[codes] * frequencies, n_texts)

    class_counts, last_class = _count_character_classes(words.vocabulary)
    word_lengths = class_counts.sum(axis=1)
    n_words = words.counts
    n_characters = sum_per_text(word_lengths)
    top_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_repeats, text_indices, frequencies - 1)
    n_trigrams = np.maximum(n_words - 2, n_words > 0)
    n_lines, line_bytes, repeated_line_bytes = _compute_line_stats(texts)
    smoothed_words = n_words + _PRIOR_WORDS
    smoothed_characters = n_characters + _PRIOR_CHARACTERS
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_characters / np.maximum(n_words, 1)),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            _logit(sum_per_text(class_counts[:, _UPPER]), smoothed_characters),
            _logit(sum_per_text(class_counts[:, _DIGIT]), smoothed_characters),
            _logit(sum_per_text(class_counts[:, _SYMBOL]), smoothed_characters),
            _logit(sum_per_text(word_lengths <= _SHORT_WORD_LENGTH), n_words),
            _logit(
                sum_per_text(class_counts[:, _LOWER] + class_counts[:, _UPPER] == 0),
                smoothed_words,
            ),
            _logit(sum_per_text(last_class == _STOP), smoothed_words),
            _logit(
                n_words - np.bincount(text_indices, minlength=n_texts), smoothed_words
            ),
            _logit(top_word_repeats, smoothed_words),
            _logit(n_trigrams - np.diff(words.shingle_sets(3)[1]), smoothed_words),
            _logit(repeated_line_bytes, line_bytes + _PRIOR_LINE_BYTES),
        ]
    )


def _logit(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    ratio = numerator / np.maximum(denominator, 1)
    return np.log((ratio + _LOGIT_SMOOTHING) / (1 - ratio + _LOGIT_SMOOTHING))


@functools.cache
def _build_character_class_table() -> np.ndarray:
    by_category = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT}
    by_category |= dict.fromkeys(("Ll", "Lm", "Lo", "Mn", "Mc"), _LOWER)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (by_category.get(category, _SYMBOL) for category in categories), np.uint8
    )
    classes[list(map(ord, _SENTENCE_TERMINATORS))] = _STOP
    classes[list(map(ord, _PROSE_PUNCTUATION))] = _PUNCTUATION
    return classes


def _count_character_classes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character counts by class and the class of its last character."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined_words = b" ".join([*word_bytes, b""]).decode(errors="replace")
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
    classes = _build_character_class_table()[code_points]
    is_separator = code_points == ord(" ")
    bin_indices = (np.cumsum(is_separator) * len(_CLASSES) + classes)[~is_separator]
    counts = np.bincount(
        bin_indices, minlength=len(word_bytes) * len(_CLASSES)
    ).reshape(-1, len(_CLASSES))
    return counts, classes[np.flatnonzero(is_separator) - 1]


def _compute_line_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's non-empty line count, total line bytes, and bytes in lines that repeat an earlier one."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    text_indices = pc.list_parent_indices(lines).to_numpy()
    encoded = lines.flatten().dictionary_encode()
    line_lengths = pc.binary_length(lines.flatten()).to_numpy()
    _, first_indices = np.unique(
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy(),
        return_index=True,
    )
    total_bytes = np.bincount(text_indices, line_lengths, len(texts))
    distinct_bytes = np.bincount(
        text_indices[first_indices], line_lengths[first_indices], len(texts)
    )
    return (
        np.bincount(text_indices, line_lengths > 0, len(texts)),
        total_bytes,
        total_bytes - distinct_bytes,
    )
