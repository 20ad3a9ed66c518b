"""Quality classifier tests, covering held-out accuracy and agreement with the Gaussian log-density formula."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import queries
from lanewise.llm.quality import Gaussian, QualityModel
from lanewise.llm.text_statistics import STATISTICS, text_statistics
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, generate_words, read_stored_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_classifies_held_out_documents_accurately(spark, sample_data):
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_scores(spark, sample_data))
    }
    assert len(scored) == len(read_stored_rows(sample_data, "documents", "doc_id"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_stored_rows(sample_data, "labels", "doc_id", "quality")
        if scored[row[0]]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[doc_id]["predicted"] == label
                    for doc_id, true_label in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    spark.read.parquet(f"{tiny_data}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.read.parquet(f"{tiny_data}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "quality", labels_df["quality"].bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, tiny_data),
    )


def test_training_sample_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(generate_words(rng, 5 + doc_id))) for doc_id in range(100)
    ]
    documents_df = make_df(spark, rows)
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )
    assert QualityModel.fit(documents_df, labels_df).good.mean == pytest.approx(
        text_statistics(pa.array([text for _, text in rows[1:60:2]])).mean(axis=0)
    )
    model, repartitioned_model = (
        QualityModel.fit(documents_df, df, max_examples=11)
        for df in (labels_df, labels_df.repartition(5))
    )
    assert 11 * model.good.prior == pytest.approx(round(11 * model.good.prior))
    assert (
        model.good.prior == repartitioned_model.good.prior
        and model.good.mean == pytest.approx(repartitioned_model.good.mean)
    )


def test_cholesky_log_weight_matches_gaussian_log_density():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(9, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 30)))
    mahalanobis = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = np.log(0.25) - np.linalg.slogdet(covariance)[1] / 2 - mahalanobis / 2
    assert Gaussian(0.25, mean, covariance).log_weight(points) == pytest.approx(
        expected
    )


def test_statistics_are_finite_batch_independent_and_use_full_text():
    long_text = " ".join(generate_words(random.Random(1), 100_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " $$$" * 100_000]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert (
        batch_stats
        == np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts])
    ).all()
    symbol_share_index = STATISTICS.index("symbol_share")
    assert batch_stats[-1, symbol_share_index] > batch_stats[-2, symbol_share_index] + 1


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 1), (1, 1), (2, None), (None, 0), (2, 7)], 1.0),
        ([(1, 0)], 0.0),
        ([(1, 0), (1, 1)], 0.5),
    ],
)
def test_scores_are_defined_when_a_class_is_missing_or_tied(spark, labels, expected):
    rows = [
        (1, "some words", "a"),
        (2, "other words", "b"),
        (2, "other words", "b"),
        (None, "x", "c"),
        (3, None, "d"),
    ]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, score string")
    model = QualityModel.fit(documents_df, make_df(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        model.score(documents_df),
        [(doc_id, text, expected if text else 0.0) for doc_id, text, _ in rows],
    )
    assert_same_rows(
        collect_tuples(model.keep_good(documents_df)), rows[:4] if expected else []
    )
