"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanewise.llm import queries
from lanewise.llm.runtime import checkpoint_to_storage
from tests.compare import collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_words, read_stored_rows
from tests.llm.test_jaccard_join import brute_force as near_duplicate_groups
from tests.llm.test_line_dedup import brute_force as without_repeats
from tests.llm.test_tokens import reference_encode, packed


def texts_of(docs):
    return sorted((row["doc_id"], row["text"]) for row in collect_dicts(docs))


def test_each_stage_transforms_previous_stage_output(spark, tiny_data):
    stage_dfs = [spark.read.parquet(f"{tiny_data}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_storage(stage(spark, stage_dfs[-1], tiny_data)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed = map(texts_of, stage_dfs[:-1])

    retained_ids = {doc_id for doc_id, _ in filtered}
    label_matches = Counter(
        (doc_id in retained_ids) == label
        for doc_id, label in read_stored_rows(tiny_data, "labels", "doc_id", "quality")
    )
    assert (
        set(filtered) < set(raw) and label_matches[True] >= 0.95 * label_matches.total()
    )
    assert (
        line_deduped
        == [
            (doc_id, text)
            for doc_id, text, _ in without_repeats(filtered, 3, 50)
            if text.strip()
        ]
        != filtered
    )
    assert doc_deduped == [
        row
        for row, group in zip(line_deduped, near_duplicate_groups(line_deduped))
        if group[0] == group[2]
    ]
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (doc_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.05)
    expected_ids = reference_encode(queries.WORD_TOKENIZER, [text for _, text in mixed])
    encoded = sorted(
        (row["doc_id"], row["token_ids"]) for row in collect_dicts(stage_dfs[-1])
    )
    assert encoded == [
        (doc_id, packed(token_ids))
        for (doc_id, _), token_ids in zip(mixed, expected_ids)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_column_collisions(
    spark, tiny_data, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(random.Random(1), 50_000)),
    ]
    rows = [
        (i % 13 or None, text, None, [None, "a"][i % 2], None)
        for i, text in enumerate(texts)
    ]
    documents_df = make_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(
            ("score", "row", "size", "key", "n", "n_tokens", "a.b"), F.lit("mine")
        )
    )
    result_df = stage(spark, documents_df, tiny_data)
    if name == "bpe_encoding":
        assert result_df.where("n_tokens >= 0").count() == len(rows)
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert all(
            row["score"] == row["row"] == row["a.b"] == "mine"
            for row in collect_dicts(result_df)
        )


@pytest.mark.parametrize("n_rows", [0, 3])
@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.quality_scores,
        queries.source_mix,
        queries.deduplicated_lines,
        queries.personal_data,
    ],
)
def test_queries_return_one_row_per_document_when_non_key_columns_are_null(
    spark, tiny_data, tmp_path, query, n_rows
):
    for name in ("documents.parquet", "labels.parquet"):
        df = spark.read.parquet(f"{tiny_data}/{name}").limit(n_rows)
        null_columns = {
            column: F.lit(None).cast(dtype)
            for column, dtype in df.dtypes
            if column != "doc_id"
        }
        df.withColumns(null_columns).write.parquet(str(tmp_path / name))
    assert len(collect_dicts(query(spark, str(tmp_path)))) == n_rows


def test_empty_corpus_returns_no_rows(spark, tiny_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tiny_data}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.count() == 0 and "token_ids" in result_df.columns
