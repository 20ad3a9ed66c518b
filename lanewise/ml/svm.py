"""A multiclass linear support vector machine, trained with a single fit of Spark's binary ``LinearSVC``.

Each class has a hyperplane, and the highest-scoring class is predicted. An example incurs hinge loss for
every other class that its true class does not outscore by a margin of 1 (Weston and Watkins, 1999). This
reduces to one binary problem by replicating the example per other class, with its features added to the
true class's slots and subtracted from the other's. One-vs-rest would not work, because medium traffic is
not linearly separable from light and heavy traffic combined.
"""

import json
import logging

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import Interaction, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.ml.features import Encoder

log = logging.getLogger(__name__)

# Intercepts are fitted as the weights of this constant feature. A large value leaves them almost unregularised.
_INTERCEPT_SCALE = 100.0
# The solver stops once its last 20 iterations improve the loss by less than this fraction of the initial loss.
_TOLERANCE = 1e-3


def fit_hyperplanes(
    examples: DataFrame, encoder: Encoder, c: float, max_iterations: int
) -> np.ndarray:
    """Minimise ``c`` times the weighted hinge loss plus half the squared L2 norm of the coefficients.

    Returns one row per class: the numeric coefficients, the indicator coefficients, then the intercept.
    """
    n_labels = len(encoder.labels)
    n_coefficients = len(encoder.slot_sources) + 1
    if n_labels == 1:
        return np.zeros((1, n_coefficients))
    # Centring changes only the intercepts and makes the solver converge much faster.
    offsets = [*encoder.means.values(), *[0.0] * len(encoder.spec.as_is)]
    centred_columns = {
        name: F.col(name) - offset
        for name, offset in zip(encoder.number_columns, offsets)
    }
    input_columns = [*encoder.number_columns, *encoder.indicator_columns, "_constant"]
    assembled_df = VectorAssembler(
        inputCols=input_columns, outputCol="point"
    ).transform(
        examples.withColumns(centred_columns | {"_constant": F.lit(_INTERCEPT_SCALE)})
    )
    svc = LinearSVC(
        weightCol="weight",
        regParam=1 / (c * encoder.n_rows * (n_labels - 1)),
        fitIntercept=False,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    model = svc.fit(
        _build_pairwise_examples(
            assembled_df.select("point", "label", "weight"), n_labels
        )
    )
    if model.summary().totalIterations >= max_iterations:
        log.warning(
            "The support vector machine had not settled after %d iterations",
            max_iterations,
        )
    hyperplanes = model.coefficients.toArray().reshape(n_labels, n_coefficients).copy()
    hyperplanes[:, -1] = (
        hyperplanes[:, -1] * _INTERCEPT_SCALE - hyperplanes[:, : len(offsets)] @ offsets
    )
    return hyperplanes


def build_argmax_stage(hyperplanes: np.ndarray, encoder: Encoder) -> SQLTransformer:
    """Build the stage that adds the highest-scoring class as ``prediction``. Ties go to the most frequent label.

    The hyperplanes are embedded as one literal, so the expression tree does not grow with the number of classes.
    """
    terms = [
        f"plane[{index}] * {name}" for index, name in enumerate(encoder.number_columns)
    ]
    offset = len(terms)
    for name, values in encoder.indicators.items():
        index_sql = encoder.indicator_place(name)
        terms.append(
            f"if({index_sql} < {len(values)}, plane[{offset} + {index_sql}], 0D)"
        )
        offset += len(values)
    matrix_sql = (
        f"from_json('{json.dumps(hyperplanes.tolist())}', 'array<array<double>>')"
    )
    scores_sql = (
        f"transform({matrix_sql}, plane -> {' + '.join([*terms, f'plane[{offset}]'])})"
    )
    argmax_sql = f"transform(array({scores_sql}), heights -> array_position(heights, array_max(heights)))[0]"
    return SQLTransformer(
        statement=f"SELECT *, double(coalesce({argmax_sql}, 1) - 1) AS prediction FROM __THIS__"
    )


def _build_pairwise_examples(examples: DataFrame, n_labels: int) -> DataFrame:
    """Build a binary example per row and other class, labelled 1 if the true class has the higher index."""
    labels = F.sequence(F.lit(0), F.lit(n_labels - 1))
    pairs = examples.withColumn("rival", F.explode(labels)).where("rival != label")
    higher = F.greatest("label", "rival")
    lower = F.least("label", "rival")
    signs = F.transform(
        labels,
        lambda label: (label == higher).cast("double")
        - (label == lower).cast("double"),
    )
    signed_df = pairs.select(
        "point",
        "weight",
        array_to_vector(signs).alias(
            "signs", metadata={"ml_attr": {"num_attrs": n_labels}}
        ),
        F.expr("double(label > rival)").alias("label"),
    )
    assembled_df = VectorAssembler(inputCols=["signs"], outputCol="sides").transform(
        signed_df
    )
    return Interaction(inputCols=["sides", "point"], outputCol="features").transform(
        assembled_df
    )
