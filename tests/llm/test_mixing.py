"""Tests for source mixing against reference water-filling and Sainte-Lague apportionment."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from lanewise.llm import queries
from lanewise.llm.mixing import CorpusMixer, assign_cyclic_weights
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import make_df, read_stored_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def sort_sources(sources):
    return sorted(sources, key=lambda source: (source is None, source or ""))


def compute_source_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sort_sources(sizes))}
    targets = {}
    while True:
        level = (Fraction(3, 2) * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * level > 2 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: weight * level for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def block_width(targets):
    return min(128, max(1, sum(targets.values()) // 4096))


def make_skewed_corpus():
    rng = random.Random(6)
    sources = ["hot"] * 150 + ["B", "a", "é", "～", "😀", None] * 25 + ["tiny"]
    rows = [(i, "w " * rng.randint(0, 300), source) for i, source in enumerate(sources)]
    return [
        *rows,
        (900, None, "silent"),
        (901, "w " * 30_000, "a"),
        (None, "no id", "a"),
    ]


def assert_follows_targets(result, rows):
    sizes, targets = compute_source_targets(rows)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sampled_words = Counter()
    assert len(result) == len(rows)
    for row in result:
        source = source_by_doc_id[row["doc_id"]]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(float(targets[source]))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 2 * block_width(targets)
        for source, target in targets.items()
    )


def test_query_meets_targets_without_python_udfs(spark, sample_data, assert_no_python):
    result = queries.source_mix(spark, sample_data)
    assert_follows_targets(
        collect_dicts(result),
        read_stored_rows(sample_data, "documents", "doc_id", "text", "source"),
    )
    assert_no_python(result)


def test_shard_quotas_match_sainte_lague_and_mix_is_independent_of_partitioning(spark):
    rows = make_skewed_corpus()
    documents = make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mix = CorpusMixer(shard_blocks=50).mix(
        documents, assign_cyclic_weights(documents, (3, 1, 2))
    )
    assert_follows_targets(collect_dicts(mix.taken()), rows)

    sizes, targets = compute_source_targets(rows)
    width = block_width(targets)
    block_counts = Counter()
    quotas = Counter()
    capped = [source for source in sizes if targets[source] == 2 * sizes[source]]
    adjusted_targets = targets | {
        source: width * math.ceil(targets[source] / width) for source in capped
    }
    for block_index in range(math.floor(sum(adjusted_targets.values()) / width + 0.5)):
        eligible = [
            source
            for source in sort_sources(sizes)
            if width * block_counts[source] < 2 * sizes[source]
        ]
        selected = max(
            eligible,
            key=lambda source: float(adjusted_targets[source])
            / (2 * block_counts[source] + 1),
        )
        block_counts[selected] += 1
        quotas[block_index // 50, selected] += 1
    assert_same_rows(mix.quotas, [(*key, blocks) for key, blocks in quotas.items()])
    assert_same_rows(
        queries.build_standard_mix(
            make_df(spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA).repartition(7)
        ).taken(),
        mix.taken(),
    )


def test_sources_smaller_than_one_block_are_not_dropped(spark):
    large_rows = [(i, "w " * 4000, f"large {i % 3}") for i in range(100)]
    small_rows = [
        (100 + size, "w " * size, f"small {size}") for size in (1, 5, 20, 31, 70)
    ]
    result = collect_dicts(
        queries.build_standard_mix(
            make_df(spark, large_rows + small_rows, SOURCED_DOCUMENT_SCHEMA)
        ).taken()
    )
    assert_follows_targets(result, large_rows + small_rows)
    assert sorted(row["taken"] for row in result if row["doc_id"] >= 100) == [
        2,
        10,
        40,
        62,
        140,
    ]


def test_tiny_corpus_meets_targets(spark):
    rows = [(i, "w " * (3 + i), "abcd"[i % 4]) for i in range(10)]
    assert_follows_targets(
        collect_dicts(
            queries.build_standard_mix(
                make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)
            ).taken()
        ),
        rows,
    )


def test_sample_repeats_whole_rows_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x", "p"),
        (1, "a b", "x", "p"),
        (2, "c d", "y", "q"),
        (3, "e f", "unweighted", "r"),
    ]
    documents = make_df(
        spark, [*rows, (4, None, "x", "s")], f"{SOURCED_DOCUMENT_SCHEMA}, size string"
    )
    weights = make_df(spark, [("x", 2.0), ("y", 1.0)], "source string, weight double")
    mix = CorpusMixer(volume=1.0, block_words=2).mix(documents, weights)
    assert sorted(collect_tuples(mix.sample(documents))) == rows[:3]
