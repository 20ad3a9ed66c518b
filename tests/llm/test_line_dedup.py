"""Tests for line deduplication against a brute-force search over spans of consecutive lines."""

import random

import pytest

from lanewise.llm import queries
from lanewise.llm.line_dedup import LineDedup
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_duplicate_documents,
    make_df,
    generate_words,
    read_stored_rows,
)

WHITESPACE_CHARS = " \t\r\x0b\x0c"


def brute_force(rows, min_lines, min_words, max_span_lines=12):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        non_blank = [
            (i, line.strip(WHITESPACE_CHARS))
            for i, line in enumerate(lines)
            if line.strip(WHITESPACE_CHARS)
        ]
        removed_indices = set()
        for start in range(len(non_blank)):
            for end in range(
                start + 1, min(len(non_blank), start + max_span_lines) + 1
            ):
                span = tuple(line for _, line in non_blank[start:end])
                if (
                    len(span) >= min_lines
                    or sum(len(line.encode().split()) for line in span) >= min_words
                ):
                    if span in seen:
                        removed_indices.update(
                            range(non_blank[start][0], non_blank[end - 1][0] + 1)
                        )
                    seen.add(span)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                None if text is None else deduplicated_text,
                sorted(removed_indices),
            )
        )
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (1, 50), (4, 9)])
def test_removes_only_duplicate_spans_after_first_occurrence(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    pool = [
        " ".join(generate_words(rng, size))
        for size in (1, 1, 2, 2, 3, 4, 8, 24, 26, 49, 50)
    ]
    pool += ["", "  ", pool[0] + " \r"]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = LineDedup(min_lines, min_words).deduplicate(make_df(spark, rows))
    assert sorted(collect_tuples(result)) == brute_force(rows, min_lines, min_words)


def test_query_matches_brute_force_without_python_udfs(
    spark, tiny_data, assert_no_python
):
    result = queries.deduplicated_lines(spark, tiny_data)
    expected = brute_force(
        read_stored_rows(tiny_data, "documents", "doc_id", "text"), 3, 50
    )
    assert sorted(collect_tuples(result)) == [(*row, len(row[2])) for row in expected]
    assert_no_python(result)


def test_updates_n_chars_when_lines_are_removed(spark):
    rows = [(1, "a\nb\nc", None), (2, "é\na\nb\nc", 7)]
    result = LineDedup().keep_new_text(
        make_df(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert_same_rows(result, [rows[0], (2, "é", 1)])


def test_handles_very_long_texts(spark):
    lines = [f"line {i}" for i in range(40_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["head", *lines[5:], "tail"])),
        (3, "same\n" * 40_000),
    ]
    result = LineDedup().keep_new_text(make_df(spark, rows))
    assert_same_rows(result, [rows[0], (2, "head\ntail"), (3, "same\n")])


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    span = "a\nb\nc"
    rows = [
        (None, span, 1, "x"),
        (None, span, 2, "y"),
        (4, f"{span}\nd", 3, None),
        (5, span, 4, "z"),
        (6, None, 5, ""),
    ]
    documents = make_df(
        spark, rows, "doc_id bigint, text string, repeated int, lines string"
    )
    assert_same_rows(
        LineDedup().keep_new_text(documents), [*rows[:2], (4, "d", 3, None), rows[4]]
    )


def test_many_exact_duplicates_do_not_cause_join_skew(spark, assert_no_hot_join):
    result = LineDedup().keep_new_text(
        make_duplicate_documents(spark, "a\nb\nc", 10_000)
    )
    assert_same_rows(result, [(0, "a\nb\nc")])
    assert_no_hot_join(result)
