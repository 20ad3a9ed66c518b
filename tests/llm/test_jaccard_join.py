"""Tests for the Jaccard join and connected components against a brute-force reference."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from lanewise.llm import cells, queries
from lanewise.llm.components import connected_components
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.metric_space import JaccardSpace, Sets
from lanewise.llm.words import WORD_PATTERN
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_words,
    find_connected_components,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(WORD_PATTERN, (text or "").translate(LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    neighbours = {doc_id: set() for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 80 * len(
            sets[left] | sets[right]
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = find_connected_components(neighbours)
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sets
    ]


def make_near_duplicate_corpus():
    """Build near-duplicate clusters, a sliding-window chain, templated texts, exact duplicates and edge cases."""
    rng, texts = random.Random(5), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three four",
        "é",
        "É",
    ]
    for length, cluster_size in ((150, 70), (60, 25), (14, 10)):
        base = generate_words(rng, length)
        for _ in range(cluster_size):
            variant = list(base)
            for _ in range(rng.randint(0, 3)):
                variant[rng.randrange(length)] = rng.choice(
                    ["x", "y", *generate_words(rng, 2)]
                )
            texts.append(" ".join(variant))
    chain_words = generate_words(rng, 500)
    template = generate_words(rng, 90)
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 6)]
    texts += [
        " ".join(template + generate_words(rng, rng.randint(2, 40))) for _ in range(50)
    ]
    texts += [" ".join(generate_words(rng, 40)) for _ in range(20)]
    rng.shuffle(texts)
    return [(i - 9, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(task_documents=6, pivots=3, levels=2)]
)
def test_groups_and_link_counts_match_brute_force_at_any_task_size(spark, join):
    rows = make_near_duplicate_corpus()
    assert_same_rows(join.groups(make_df(spark, rows)), brute_force(rows))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    template = " ".join(generate_words(random.Random(3), 100))
    compared_counts = []
    for_each_cell = cells.for_each_cell
    monkeypatch.setattr(
        cells,
        "for_each_cell",
        lambda *args: compared_counts.append(args[0].count()) or for_each_cell(*args),
    )
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id div 2) AS text"
    )
    assert_same_rows(
        JaccardJoin().groups(documents).drop("doc_id").distinct(), [(97, 0, 19_999)]
    )
    assert compared_counts == [0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200_000)]
    texts = [
        words[:14],
        words[:12],
        words[50:154],
        words[50:133],
        words[1000:],
        words[1000:160_000],
        words[2000:],
    ]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    result = sorted(collect_tuples(JaccardJoin().groups(make_df(spark, rows))))
    assert [row[2] for row in result] == [0, 0, 2, 3, 4, 5, 4]
    assert result[4][1] == 198_996


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b", "p", 1),
        (None, "a b", "q", 2),
        (7, "a b", "r", 3),
        (7, "a b", "r", 3),
        (8, "A b", "s", 4),
    ]
    documents = make_df(
        spark, rows, "doc_id bigint, text string, row string, component_id int"
    )
    assert_same_rows(
        JaccardJoin().groups(documents),
        [(None, 1, None, 0), (7, 1, 7, 1), (8, 1, 7, 1)],
    )
    assert_same_rows(JaccardJoin().deduplicate(documents), rows[:3])


def test_query_matches_reference_sql(spark, sample_data):
    result = queries.near_duplicate_documents(spark, sample_data)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_data)


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("two_sided", [False, True])
def test_jaccard_space_finds_each_similar_pair_once(percent, two_sided):
    rng = np.random.default_rng(percent)
    members = [
        set(range(start, start + size))
        for start, size in rng.integers([0, 20], [300, 40], (500, 2))
    ]
    sets = Sets(
        np.concatenate([sorted(items) for items in members]),
        np.array([len(items) for items in members]),
    )
    sides = rng.choice(
        [cells.LEFT, cells.RIGHT] if two_sided else [cells.BOTH], len(members)
    )
    expected = [
        (left, right)
        for left, right in combinations(range(len(members)), 2)
        if (not two_sided or sides[left] != sides[right])
        and 100 * len(members[left] & members[right])
        >= percent * len(members[left] | members[right])
    ]
    actual = JaccardSpace(percent, pivots=4).links(sets, sides)
    assert sorted(map(tuple, np.sort(actual, axis=0).T.tolist())) == expected


def test_connected_components_of_shuffled_path_graph(spark):
    path = random.Random(1).sample(range(1, 61), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (100, 99),
        (5, 5),
    ]
    actual = connected_components(make_df(spark, edges, "node bigint, parent bigint"))
    assert_same_rows(actual, [*((node, 1) for node in range(2, 61)), (100, 99)])
