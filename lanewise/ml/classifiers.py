"""Random forest, logistic regression and linear SVM classifiers, and their shared training logic."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain
from typing import ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.execution import get_task_slots, run_in_parallel, persisted
from lanewise.ml import forests, svm
from lanewise.ml.features import SERVING_FEATURES, Encoder, FeatureSpec
from lanewise.ml.model import ConditionModel
from lanewise.operators.splits import KEY, SEED
from lanewise.schema import LABEL, PREDICTED
from lanewise.workspace import materialize

_MAX_TASK_VALUES = 20_000_000
# Launching a task and merging its result cost about as much as processing this many rows.
_ROWS_PER_TASK_COST = 2_500
# During training, a forest caches its own copy of the rows (about 300 bytes each) and scans it once per level.
_MAX_HELD_ROWS_PER_CORE = 2_500_000


@dataclass(frozen=True)
class Forest:
    """A random forest with Gini splits.

    ``row_sampling`` is the fraction of rows sampled per tree and ``slot_sampling`` the fraction of features
    per node. The usual ``sqrt`` strategy would let rare weather categories crowd out informative features.
    """

    n_trees: int = 10
    max_depth: int = 5
    row_sampling: float = 0.7
    slot_sampling: float = 0.5
    seed: int = SEED
    samples_rows: ClassVar[bool] = True

    def fit(self, examples: DataFrame, encoder: Encoder) -> Transformer:
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_sampling,
            featureSubsetStrategy=str(float(self.slot_sampling)),
            seed=self.seed,
        )
        return forest.fit(forests.unpack_examples(examples, encoder))


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression minimising ``c`` times the summed log loss plus half the squared weights."""

    c: float = 1.0
    max_iterations: int = 1000
    samples_rows: ClassVar[bool] = False

    def fit(self, examples: DataFrame, encoder: Encoder) -> Transformer:
        regression = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / (self.c * encoder.n_rows),
            standardization=False,
            maxIter=self.max_iterations,
        )
        return regression.fit(examples)


@dataclass(frozen=True)
class LinearSvm:
    """A linear support vector machine with one hyperplane per label. ``c`` weights the hinge loss."""

    c: float = 1.0
    max_iterations: int = 200
    samples_rows: ClassVar[bool] = False

    def fit(self, examples: DataFrame, encoder: Encoder) -> Transformer:
        return svm.build_argmax_stage(
            svm.fit_hyperplanes(examples, encoder, self.c, self.max_iterations), encoder
        )


Classifier = Forest | Logistic | LinearSvm


def _group_depth_variants(classifiers: Sequence[Classifier]) -> list[list[Classifier]]:
    """Group forests that differ only in depth, deepest first. Every other classifier gets its own group."""
    families = {}
    for classifier in classifiers:
        if isinstance(classifier, Forest):
            families.setdefault(replace(classifier, max_depth=0), {})[
                classifier.max_depth
            ] = classifier
        else:
            families[classifier] = {0: classifier}
    return [
        [by_depth[depth] for depth in sorted(by_depth, reverse=True)]
        for by_depth in families.values()
    ]


class TrainingSet:
    """Labelled rows with a unique key, and an encoder fitted only on those rows.

    Sensor values repeat, so there are far fewer distinct examples than readings in a large table.
    Linear models train on deduplicated examples weighted by their counts, which leaves the loss
    unchanged. Forests train on individual rows, which they cache: about ``max_training_rows`` at
    most, sampled by a hash of the key. Means, categories and counts always come from all rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: FeatureSpec = SERVING_FEATURES,
        max_training_rows: int = 10**8,
    ):
        self._content = [*spec.inputs, LABEL]
        self._rows = rows.select(KEY, *self._content)
        self._max_training_rows = max_training_rows
        self.encoder = Encoder(self._rows, spec)

    @property
    def fits_at_once(self) -> int:
        """The number of fits of this size that can run concurrently without spilling cached rows to disk."""
        row_capacity = get_task_slots(self._rows.sparkSession) * _MAX_HELD_ROWS_PER_CORE
        return max(
            row_capacity // max(min(self.encoder.n_rows, self._max_training_rows), 1), 1
        )

    def fit(self, classifier: Classifier = Forest()) -> ConditionModel:
        """Fit one model."""
        return self.fit_all([classifier])[0]

    def fit_all(self, classifiers: Sequence[Classifier]) -> list[ConditionModel]:
        """Fit several models in parallel, encoding the rows only once.

        For forests that differ only in depth, the deepest is trained and then truncated to produce the others.
        """
        spark = self._rows.sparkSession
        families = _group_depth_variants(classifiers)
        n_forests = sum(family[0].samples_rows for family in families)
        with ExitStack() as stack:
            if n_forests:
                forest_df = stack.enter_context(persisted(self._drawable_examples()))
            fit_jobs = [
                partial(
                    self._fit_family,
                    family,
                    forest_df if family[0].samples_rows else self._distinct_examples,
                )
                for family in families
            ]
            parallelism = self.fits_at_once if n_forests > 1 else max(len(fit_jobs), 1)
            models = dict(
                chain.from_iterable(run_in_parallel(spark, fit_jobs, parallelism))
            )
        labels = self.encoder.labels
        encoder_stages = self.encoder.pipeline.stages
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=PREDICTED, labels=labels
        )
        return [
            ConditionModel(PipelineModel([*encoder_stages, models[c], label_decoder]))
            for c in classifiers
        ]

    def _fit_family(
        self, family: list[Classifier], examples: DataFrame
    ) -> list[tuple[Classifier, Transformer]]:
        first, *shallower = family
        model = first.fit(examples, self.encoder)
        truncate = partial(forests.cut_to_depth, examples.sparkSession, model)
        return [
            (first, model),
            *((forest, truncate(forest.max_depth)) for forest in shallower),
        ]

    @cached_property
    def _distinct_examples(self) -> DataFrame:
        weighted_rows = materialize(
            self._rows.groupBy(*self._content).agg(F.count("*").alias("weight"))
        )
        return materialize(
            self._examples(weighted_rows, self._content, weighted_rows.count())
        )

    def _drawable_examples(self) -> DataFrame:
        bucket = F.pmod(F.xxhash64(KEY), F.lit(self.encoder.n_rows))
        sampled_rows = self._rows.where(bucket < self._max_training_rows)
        n_rows = min(self.encoder.n_rows, self._max_training_rows)
        return forests.pack_examples(
            self._examples(sampled_rows, [KEY], n_rows), self.encoder
        )

    def _examples(self, rows: DataFrame, key: list[str], n_rows: int) -> DataFrame:
        """Encode ``n_rows`` rows, partitioned and sorted by ``key``.

        A forest samples by row position, so a deterministic order makes the model reproducible across
        clusters, file layouts and executor failures. The cost of each training pass depends on both the
        task count and the longest task, so the partition count grows with the square root of the row count.
        """
        n_values = n_rows * len(self.encoder.slot_sources)
        n_partitions = max(
            math.isqrt(n_rows // _ROWS_PER_TASK_COST) + 1,
            math.ceil(n_values / _MAX_TASK_VALUES),
        )
        partitioned = rows.repartition(n_partitions, *key).sortWithinPartitions(*key)
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.encoder.labels), 2)}
        }
        label = (
            self.encoder.label_index()
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        return self.encoder.pipeline.transform(partitioned).select("*", label)
