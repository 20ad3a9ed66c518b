"""Optimisations that speed up Spark's random forest training without changing the fitted trees.

With more than two classes, Spark runs a set membership test on a binary categorical feature for every
row, tree and level, whereas a continuous feature only needs a bin count update. An indicator produces
the same split either way, so indicators are passed to forests as continuous features.

Spark places continuous split thresholds midway between sampled values, and the sample may contain no row
with a rare indicator set. An unset indicator is therefore encoded as either 0.5 or the next lower double,
whose midpoint rounds to 0.5. That threshold separates all unset rows from all set rows, and it also
separates the plain 0 and 1 that the model receives at inference time.
"""

import math

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.execution import create_small_dataframe
from lanewise.ml.features import Encoder
from lanewise.operators.splits import KEY
from lanewise.workspace import new_scratch_path

_UNSET = (math.nextafter(0.5, 0), 0.5)
# The fraction of rows that must be unset for Spark's 10,000-row sample to reliably contain both unset values.
_MIN_UNSET_SHARE = 0.01
_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def pack_examples(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Pack encoded examples into a few scalar columns, which use far less cache space than vectors.

    Vectors are kept if an indicator may be set in almost every row, or with at most two classes,
    where Spark already bins the indicators.
    """
    if (
        len(encoder.labels) <= 2
        or encoder.largest_indicator_share > 1 - _MIN_UNSET_SHARE
    ):
        return examples.select("features", "label")
    indexes = (
        F.expr(encoder.indicator_place(name)).alias(f"_{name}_place")
        for name in encoder.indicators
    )
    return examples.select(
        *encoder.number_columns,
        *indexes,
        (F.xxhash64(KEY) < 0).alias("_lower"),
        "label",
    )


def unpack_examples(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Restore ``features`` and ``label`` from the output of ``pack_examples``, in the encoder's slot order."""
    if "features" in examples.columns:
        return examples
    numbers = [
        F.array(F.coalesce(F.col(name).cast("double"), F.lit(math.nan)))
        for name in encoder.number_columns
    ]
    indicators = []
    for name, values in encoder.indicators.items():
        width = len(values)
        paddings = (F.array_repeat(F.lit(unset), width) for unset in _UNSET)
        lower, upper = (
            F.concat(padding, F.array(F.lit(1.0)), padding) for padding in paddings
        )
        padded_one_hot = F.when(F.col("_lower"), lower).otherwise(upper)
        indicators.append(
            F.slice(padded_one_hot, width + 1 - F.col(f"_{name}_place"), width)
        )
    indicator_start = len(encoder.spec.numbers)
    vector = array_to_vector(
        F.concat(*numbers[:indicator_start], *indicators, *numbers[indicator_start:])
    )
    metadata = {"ml_attr": {"num_attrs": len(encoder.slot_sources)}}
    return examples.select(vector.alias("features", metadata=metadata), "label")


def cut_to_depth(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Return a copy of the forest pruned to ``depth``.

    Trees are grown level by level, and a saved forest includes the label counts of its internal nodes,
    so the shallower forest can be built from those nodes without another pass over the training data.
    """
    full_dir = new_scratch_path(spark, "forest")
    pruned_dir = new_scratch_path(spark, "forest")
    forest.save(full_dir)
    nodes_df = spark.read.parquet(f"{full_dir}/data")
    trees = [{} for _ in range(forest.getNumTrees)]
    for tree_id, node in nodes_df.select("treeID", "nodeData").collect():
        trees[tree_id][node["id"]] = node.asDict(recursive=True)
    pruned_nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, nodes in enumerate(trees)
        for node in _prune_tree(nodes, depth)
    ]
    create_small_dataframe(spark, pruned_nodes, nodes_df.schema).write.parquet(
        f"{pruned_dir}/data"
    )
    depth_patch = (r'"maxDepth":\d+', f'"maxDepth":{depth}')
    spark.read.text(f"{full_dir}/metadata").select(
        F.regexp_replace("value", *depth_patch)
    ).write.text(f"{pruned_dir}/metadata")
    trees_df = spark.read.parquet(f"{full_dir}/treesMetadata").toDF(
        "treeID", "metadata", "weights"
    )
    trees_df.withColumn(
        "metadata", F.regexp_replace("metadata", *depth_patch)
    ).write.parquet(f"{pruned_dir}/treesMetadata")
    return RandomForestClassificationModel.load(pruned_dir)


def _prune_tree(
    nodes: dict[int, dict], depth: int, root: int = 0, new_id: int = 0
) -> list[dict]:
    """Prune to ``depth`` below ``root`` and renumber, merging sibling leaves with equal predictions as Spark does."""
    node = nodes[root] | {"id": new_id}
    if depth > 0 and node["leftChild"] >= 0:
        left = _prune_tree(nodes, depth - 1, node["leftChild"], new_id + 1)
        right = _prune_tree(
            nodes, depth - 1, node["rightChild"], new_id + 1 + len(left)
        )
        if (
            len(left) + len(right) > 2
            or left[0]["prediction"] != right[0]["prediction"]
        ):
            return [
                node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
                *left,
                *right,
            ]
    return [node | _LEAF]
