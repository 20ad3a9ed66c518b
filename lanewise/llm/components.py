"""Group linked rows into connected components of duplicates, without materialising every pair in a group.

Exact duplicates are collapsed into one representative, weighted by their count. Each task that compares
representatives emits a link summary: one row per linked member, with its link count and the minimum id
reachable within that task. The summaries are then merged across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.runtime import checkpoint_to_storage
from lanewise.operators.relational import salted_lookup_join, with_group_aggregates

LINK_SUMMARY_SCHEMA = "node bigint, parent bigint, n_links bigint"


def group_exact_duplicates(digests: DataFrame, id_col: str) -> DataFrame:
    """Add ``node``, the minimum id with the same ``digest``, and ``copies``, the number of such ids.

    Duplicate ids are resolved by keeping the row with the greatest digest. A row with a null id or
    digest forms its own group and gets a null digest.
    """
    other_cols = [name for name in digests.columns if name not in (id_col, "digest")]
    digest = F.when(F.col(id_col).isNotNull(), F.col("digest")).alias("digest")
    deduplicated = digests.groupBy(id_col).agg(
        F.max(F.struct(digest, *other_cols)).alias("row")
    )
    rows = deduplicated.select(F.col(id_col).cast("bigint"), "row.*")
    group_key = F.struct(
        "digest", F.when(F.isnull("digest"), F.col(id_col)).alias("alone")
    )
    aggregates = {"node": F.min(id_col), "copies": F.count("*")}
    exact_groups = with_group_aggregates(
        rows.withColumn("copy_key", group_key), ["copy_key"], id_col, aggregates
    )
    return checkpoint_to_storage(exact_groups.drop("copy_key"))


def select_representatives(exact_groups: DataFrame, id_col: str) -> DataFrame:
    """Select one row to compare per group from ``group_exact_duplicates``, excluding null digests."""
    return exact_groups.where(
        (F.col(id_col) == F.col("node")) & F.isnotnull("digest")
    ).drop("node")


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Aggregate the links between member indices ``src`` and ``dst`` into one row per linked member."""
    size = len(ids)
    n_links = np.bincount(src, copies[dst], size) + np.bincount(dst, copies[src], size)
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    is_linked = n_links > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "parent": min_ids[root[is_linked]],
            "n_links": n_links[is_linked].astype(np.int64),
        }
    )


def assign_component_ids(
    exact_groups: DataFrame, link_summaries: DataFrame, id_col: str
) -> DataFrame:
    """Add each row's ``n_links`` and ``component_id``, the minimum id in its connected component."""
    link_summaries = checkpoint_to_storage(link_summaries)
    roots = connected_components(link_summaries.select("node", "parent"))
    linked_nodes = (
        link_summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node", "left")
    )
    return salted_lookup_join(
        exact_groups, linked_nodes, ["node"], id_col, "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("parent", "node"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, given edges to a smaller ``parent``.

    The minimum nodes themselves are omitted. Large-star and small-star steps alternate (Kiveris et al.,
    2014): they never increase the edge count, and the number of rounds is logarithmic in component size.
    """
    edges = edges.where("node > parent").distinct()
    while not _is_star_forest(edges):
        edges = checkpoint_to_storage(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, parent)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "parent", {"lowest": F.min("parent")})


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).where(
        "parent > node"
    )
    return larger_neighbours.selectExpr(
        "parent AS node", "least(node, lowest) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    relink_exprs = ("if(parent = lowest, node, parent) AS node", "lowest AS parent")
    return _with_min_neighbour(edges).selectExpr(*relink_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    neighbour_bounds = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("parent").alias("low"), F.max("parent").alias("high"))
    )
    return neighbour_bounds.where("low < node AND low < high").count() == 0
