"""A quality classifier: a regularised quadratic discriminant over text statistics (Friedman, 1989).

Good prose forms one tight cluster in feature space, while junk deviates from it in many directions. A
separate covariance per class gives the closed decision boundary this requires. Fitting needs only the
per-class moments, which Spark aggregates without shuffling the labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import derive_columns, map_batches, slices
from lanewise.llm.sampling import sample_by_hash
from lanewise.llm.text_statistics import STATISTICS, text_statistics

_N_FEATURES = len(STATISTICS)


@dataclass(frozen=True)
class Gaussian:
    """The Gaussian model of one class: its ``prior``, ``mean`` and ``covariance``."""

    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower triangular Cholesky factor of the covariance."""
        return np.linalg.cholesky(self.covariance)

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = np.empty_like(features)
        for column, factors in enumerate(self.cholesky):
            explained = (whitened[:, :column] * factors[:column]).sum(axis=1)
            whitened[:, column] = (
                features[:, column] - self.mean[column] - explained
            ) / factors[column]
        return (
            np.log(self.prior)
            - np.log(np.diag(self.cholesky)).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Classifies text as ``junk`` or ``good``. A class with no examples is ``None`` and is never predicted."""

    junk: Gaussian | None
    good: Gaussian | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        ridge: float = 0.02,
        max_examples: int = 100_000,
    ) -> "QualityModel":
        """Fit on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        At most ``max_examples`` labels are used, sampled by hash. That limit lets them be broadcast, so no
        text is shuffled and features are computed only for labelled documents.

        Each class's covariance is shrunk towards the pooled covariance by the fraction ``pooling``, and
        further if it has few examples. Then ``ridge`` is added to its diagonal to keep it invertible.
        Other label values and null ids are ignored. Labels are deduplicated, and a document with both
        labels counts for both classes.
        """
        valid_labels = labels.where(F.isnotnull("doc_id") & F.col("quality").isin(0, 1))
        distinct_labels = valid_labels.select(
            "doc_id", F.col("quality").cast("int")
        ).distinct()
        sampled_labels = sample_by_hash(
            distinct_labels,
            distinct_labels.columns,
            distinct_labels.count(),
            max_examples,
        )
        moments = _compute_class_moments(
            documents.select("doc_id", "text").join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        means = sums / np.maximum(counts, 1)[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled_covariance = scatters.sum(axis=0) / max(counts.sum(), 1)

        def fit_gaussian(
            count: float, mean: np.ndarray, scatter: np.ndarray
        ) -> Gaussian | None:
            if not count:
                return None
            weight = (1 - pooling) * count / (count + _N_FEATURES)
            covariance = (
                weight * scatter / count
                + (1 - weight) * pooled_covariance
                + ridge * np.eye(_N_FEATURES)
            )
            return Gaussian(count / counts.sum(), mean, covariance)

        return cls(*map(fit_gaussian, counts, means, scatters))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of being good: 0 if it has no words, 0.5 with no training data."""
        features = text_statistics(texts)
        if self.good and self.junk:
            log_odds = self.good.log_weight(features) - self.junk.log_weight(features)
            probability = np.exp(-np.logaddexp(0, -log_odds))
        else:
            probability = 1.0 if self.good else 0.0 if self.junk else 0.5
        return np.where(
            features[:, STATISTICS.index("log_words")] > 0, probability, 0.0
        )

    def score(self, documents: DataFrame, keep_text: bool = True) -> DataFrame:
        """Add a ``score`` column with the probability that the full text is good. Requires no shuffle.

        Null text is scored as empty. Ids are not used, so null and duplicate ids pass through.
        """

        def compute_scores(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(self.probabilities(texts))]

        return derive_columns(
            documents, "text", "score double", compute_scores, keep_column=keep_text
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""

        def filter_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for chunk in slices(batch, "text"):
                yield chunk.filter(self.probabilities(chunk["text"]) >= threshold)

        return map_batches(documents, filter_batch, documents.schema)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Compute each class's Gram matrix ``X.T @ X``, where ``X`` is a column of ones followed by the features."""
    dim = _N_FEATURES + 1

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features = np.vstack(
            [text_statistics(chunk["text"]) for chunk in slices(batch, "text")]
        )
        design_matrix = np.column_stack([np.ones(len(batch)), features])
        quality = batch["quality"].to_numpy()
        sums = np.concatenate(
            [
                (x.T @ x).ravel()
                for x in (design_matrix[quality == 0], design_matrix[quality == 1])
            ]
        )
        yield pa.record_batch([np.arange(len(sums)), sums], ["slot", "total"])

    partial_sums = map_batches(
        examples.select("quality", "text"), aggregate_batch, "slot bigint, total double"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros(2 * dim * dim)
    moments[totals["slot"].to_numpy()] = totals["total"].to_numpy()
    return moments.reshape(2, dim, dim)
