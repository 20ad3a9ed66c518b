"""Detect near-duplicate embeddings with collision-counting locality-sensitive hashing (LSH).

On a Gaussian projection, the difference between unit vectors at distance ``d`` is normally distributed
with standard deviation ``d``. Similar vectors therefore fall in each other's window on almost every
projection, and unrelated ones on few. The binomial distribution gives the collision threshold for a
target recall (Huang et al., 2015).

To distribute the work, random hyperplanes through the origin partition each label into task-sized cells.
A hyperplane separates two vectors with probability proportional to their angle (Charikar, 2002),
regardless of the other vectors, so each label is hashed into enough LSH tables for similar pairs to share
a cell with high probability. Cells that remain oversized, such as near-duplicate clusters, are tiled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm import cells
from lanewise.llm.batches import list_array, map_batches, sizes_to_offsets
from lanewise.llm.components import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_component_ids,
    select_representatives,
    summarise_links,
)
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.llm.vectors import (
    is_valid_embedding,
    embeddings_to_matrix,
    l2_normalise_rows,
)
from lanewise.operators.relational import salted_lookup_join

_COUNTING, _CUTTING = 0, 1
_MAX_HYPERPLANES = 64
# Hyperplane signatures are hashed to this many cells per task-sized batch, to avoid many tiny cells.
_CELLS_PER_BATCH = 16
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors that share a label and have a cosine similarity of at least ``threshold``.

    A pair at the threshold is found with probability about ``recall``, and closer pairs more reliably.
    Each of the ``projections`` uses a window centred on the query, with a half-width of ``window`` times
    the threshold distance. A task compares at most about ``task_rows`` vectors per side.
    """

    threshold: float = 0.98
    recall: float = 0.999
    projections: int = 24
    window: float = 2.0
    task_rows: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, with 1 to 255 projections"
            )

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def collisions_needed(self) -> int:
        """The highest collision threshold with a false-negative rate of at most ``(1 - recall) / 2``."""
        p_collision = 2 * NormalDist().cdf(self.window) - 1
        n = self.projections
        pmf = [
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        ]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, side="right"))

    def plan(self, n_vectors: float, mean_cosine: float) -> tuple[int, int]:
        """Return the cheapest partitioning of a label as (hyperplanes per LSH table, number of tables).

        More hyperplanes give smaller cells but separate more similar pairs, which requires more tables.
        The false-negative rate across all tables is at most ``(1 - recall) / 2``.
        """

        def count_required_tables(n_planes: int) -> int:
            p_collision = _collision_probability(self.threshold) ** n_planes
            return (
                math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_collision))
                if n_planes
                else 1
            )

        def estimate_cost(n_planes: int) -> float:
            return count_required_tables(n_planes) * (
                1
                + n_vectors
                * _collision_probability(mean_cosine) ** n_planes
                / self.task_rows
            )

        n_planes = min(range(_MAX_HYPERPLANES + 1), key=estimate_cost)
        return n_planes, count_required_tables(n_planes)

    @tidy
    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return one row per ``vec_id``, with ``n_links``, ``component_id`` and ``kept``.

        The component id is the minimum id in the connected component, and that vector is kept. Every link
        is verified in double precision. Rows with a null label or id are never linked, nor are vectors
        that are null, empty, zero or contain a null or non-finite element. Only vectors with the same
        dimensions are compared. Duplicate ids are resolved to one vector, chosen deterministically by
        content. Empty input gives empty output.
        """
        content = F.to_json(F.struct("label", "embedding"))
        digest = F.when(
            F.isnotnull("label") & is_valid_embedding(), F.unhex(F.md5(content))
        )
        rows = vectors.select(
            F.col("vec_id").cast("bigint"), "label", "embedding", digest.alias("digest")
        )
        exact_groups = group_exact_duplicates(rows.select("vec_id", "digest"), "vec_id")
        representatives = rows.join(
            select_representatives(exact_groups, "vec_id"), ["vec_id", "digest"]
        )
        distinct_vectors = checkpoint_to_storage(
            representatives.dropDuplicates(["vec_id", "digest"]).drop("digest")
        )

        def compare_cell(cell: pa.Table) -> pa.Table:
            src, dst = np.hstack(list(self._links(cell)))
            return summarise_links(
                cell["vec_id"].to_numpy(), cell["copies"].to_numpy(), src, dst
            )

        sized_cells = cells.with_slice_counts(
            self._divide(distinct_vectors), "vec_id", F.lit(1), self.task_rows
        )
        members = cells.tile(sized_cells, "vec_id").join(
            distinct_vectors.drop("label"), "vec_id"
        )
        components = assign_component_ids(
            exact_groups,
            cells.for_each_cell(members, compare_cell, LINK_SUMMARY_SCHEMA),
            "vec_id",
        )
        return components.selectExpr(
            "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
        )

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def _homes(
        self, unit_vectors: np.ndarray, n_vectors: np.ndarray, mean_cosines: np.ndarray
    ) -> pa.ListArray:
        """Return each vector's bucket in every LSH table of its label, given that label's statistics."""
        label_stats, stats_index = np.unique(
            np.column_stack([n_vectors, mean_cosines]), axis=0, return_inverse=True
        )
        n_planes, n_tables = np.array([self.plan(*stats) for stats in label_stats])[
            stats_index.ravel()
        ].T
        hash_weights = np.random.default_rng(self.seed).integers(
            1 << 56, size=_MAX_HYPERPLANES
        )
        plane_mask = np.arange(_MAX_HYPERPLANES) < n_planes[:, None]
        n_cells = _CELLS_PER_BATCH * n_vectors // self.task_rows + 1
        buckets = np.empty((len(unit_vectors), n_tables.max()), np.int32)
        for table_index in range(buckets.shape[1]):
            sign_bits = (
                unit_vectors
                @ self._directions(
                    _CUTTING + table_index, unit_vectors.shape[1], _MAX_HYPERPLANES
                )
                > 0
            )
            buckets[:, table_index] = (sign_bits & plane_mask) @ hash_weights % n_cells
        return list_array(
            buckets[np.arange(buckets.shape[1]) < n_tables[:, None]],
            sizes_to_offsets(n_tables),
        )

    def _divide(self, distinct_vectors: DataFrame) -> DataFrame:
        """Assign each vector to one cell per LSH table, listing its ``earlier`` buckets to avoid recounting pairs."""

        def assign_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            label_stats = (
                batch[name].to_numpy() for name in ("n_vectors", "mean_cosine")
            )
            buckets = self._homes(
                l2_normalise_rows(embeddings_to_matrix(batch["embedding"])),
                *label_stats
            )
            yield batch.select(["vec_id", "family"]).append_column("homes", buckets)

        with_dimensions = distinct_vectors.withColumn("dimensions", F.size("embedding"))
        with_stats = salted_lookup_join(
            with_dimensions,
            checkpoint_to_storage(_summarise_vector_groups(with_dimensions)),
            ["label", "dimensions"],
            "vec_id",
        )
        inputs = with_stats.select(
            "vec_id", "embedding", "family", "n_vectors", "mean_cosine"
        )
        bucketed = checkpoint_to_storage(
            map_batches(
                inputs, assign_buckets, "vec_id bigint, family bigint, homes array<int>"
            )
        )
        return bucketed.select(
            "*", F.posexplode("homes").alias("division", "home")
        ).select(
            F.concat_ws("/", "family", "division", "home").alias("cell"),
            F.lit(cells.BOTH).alias("side"),
            "vec_id",
            F.slice("homes", 1, F.col("division")).alias("earlier"),
        )

    def _links(self, cell: pa.Table) -> Iterator[np.ndarray]:
        """Yield the verified links not found in an earlier cell, as two-row arrays of member indices."""
        unit_vectors = l2_normalise_rows(embeddings_to_matrix(cell["embedding"]))
        earlier_buckets = np.ascontiguousarray(
            embeddings_to_matrix(cell["earlier"]).T, np.int32
        )
        left, right = cells.get_side_indices(cell["side"].to_numpy())
        min_collisions = self.collisions_needed
        for queries, collisions in self._count_collisions(unit_vectors, left, right):
            is_candidate = collisions >= min_collisions
            for buckets in earlier_buckets:
                is_candidate &= buckets[queries, None] != buckets[right]
            rows, columns = np.nonzero(is_candidate)
            src, dst = queries[rows], right[columns]
            is_new = (src < dst) | (left[0] != right[0])
            candidates, candidate_index = np.unique(dst, return_inverse=True)
            cosines = (unit_vectors[queries] @ unit_vectors[candidates].T)[
                rows, candidate_index
            ]
            yield np.stack([src, dst])[:, is_new & (cosines >= self.threshold)].astype(
                np.int32
            )

    def _count_collisions(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``left`` queries with their collision counts against each ``right`` vector.

        On a sorted projection, a window is a range of ranks. Unsigned subtraction wraps around for
        ranks below the window start, so a single comparison checks both bounds.
        """
        projections = (
            unit_vectors
            @ self._directions(_COUNTING, unit_vectors.shape[1], self.projections)
        ).T
        half_width = self.window * self.radius
        rank_type = np.min_scalar_type(2 * len(right))
        windows = []
        for projection in projections:
            order = np.argsort(projection[right])
            lower = np.searchsorted(
                projection[right][order], projection - half_width, side="left"
            )
            upper = np.searchsorted(
                projection[right][order], projection + half_width, side="right"
            )
            windows.append(
                [
                    values.astype(rank_type)
                    for values in (np.argsort(order), lower, upper - lower)
                ]
            )
        for start in range(0, len(left), _QUERY_BATCH_SIZE):
            queries = left[start : start + _QUERY_BATCH_SIZE]
            collisions = np.zeros((len(queries), len(right)), np.uint8)
            for rank, lower, width in windows:
                collisions += (rank - lower[queries, None] < width[queries, None]).view(
                    np.uint8
                )
            yield queries, collisions


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors lie on the same side of a random hyperplane through the origin."""
    return 1 - math.acos(min(cosine, 1.0)) / math.pi


def _summarise_vector_groups(vectors: DataFrame) -> DataFrame:
    """Compute the minimum id, vector count and mean pairwise cosine similarity per label and dimensionality."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    with_norms = vectors.withColumn("length", norm)
    elements = with_norms.select(
        "label", "dimensions", "vec_id", "length", F.posexplode("embedding")
    )
    means = elements.groupBy("label", "dimensions", "pos").agg(
        F.min("vec_id").alias("family"),
        F.count("*").alias("n_vectors"),
        F.avg(F.col("col") / F.col("length")).alias("mean"),
    )
    mean_cosine = F.round(F.sum(F.col("mean") ** 2), 3).alias("mean_cosine")
    return means.groupBy("label", "dimensions", "family", "n_vectors").agg(mean_cosine)
