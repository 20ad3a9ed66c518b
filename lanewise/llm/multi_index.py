"""Approximate maximum inner product search using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the centroid pair identifies the vector's
inverted list (Babenko and Lempitsky, 2012). A query probes lists in order of its summed distance to
their two centroids, where distance is the negated inner product, and the candidates are reranked by
exact score. The probe depth is calibrated against a brute-force search over all entries.

Lists are partitioned into shards, and each query is routed only to the shards whose lists it probes.
Shards with too many entries or queries are split into tiles.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.execution import get_task_slots
from lanewise.llm import cells
from lanewise.llm.batches import list_array, map_batches, run_bounds
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.llm.sampling import sample_by_hash
from lanewise.llm.vectors import is_valid_embedding, embeddings_to_matrix

_MAX_CENTROIDS = 1024
_ENTRIES_PER_LIST = 32
_LLOYD_STEPS = 12
_SCORE_BATCH_SIZE = 1 << 22
_TRAVERSAL_BATCH_SIZE = 64
_SHARDS_PER_CORE = 4
# Bound on the rounding difference between a matrix product and a sequential sum, relative to |query| |entry|.
_EPSILON = 1e-12
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, code int"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` vector halves. A list code identifies a centroid pair."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Run k-means on each half of the sample vectors. The sample must be in random order."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_lists(self) -> int:
        """The number of inverted lists, one per centroid pair."""
        return len(self.first) * len(self.second)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted list code for each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def walk(self, query: np.ndarray, list_sizes: list[int], budget: int) -> list[int]:
        """Return the codes of non-empty lists, nearest to the query first, until they cover ``budget`` entries.

        With both codebooks sorted by distance, the next pair is always adjacent to a visited one, so
        a heap over the frontier yields pairs in order without scoring them all.
        """
        (rows, row_distances), (columns, column_distances) = (
            (np.argsort(distances).tolist(), np.sort(distances).tolist())
            for distances in self._distances(query)
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        probed_codes = []
        while frontier and budget > 0:
            _, row, column = heapq.heappop(frontier)
            code = rows[row] * len(columns) + columns[column]
            if list_sizes[code]:
                probed_codes.append(code)
                budget -= list_sizes[code]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
        return probed_codes

    def entries_before(
        self, query: np.ndarray, list_sizes: np.ndarray, codes: np.ndarray
    ) -> list[int]:
        """Count the entries a query scans before reaching each list in ``codes``."""
        list_distances = np.add.outer(*self._distances(query)).ravel()
        return [
            list_sizes[list_distances <= list_distances[code]].sum() - list_sizes[code]
            for code in codes
        ]

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_index = self.first.shape[1]
        return -(self.first @ query[:split_index]), -(self.second @ query[split_index:])


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index holding each valid vector with its list ``code``, and the size of each list.

    Rows with a null id, or a vector that is null, empty, zero or has a null or non-finite component,
    are excluded from both entries and queries. Duplicate ids keep the lexicographically greatest vector.
    Shorter vectors are zero-padded.
    """

    codebooks: Codebooks
    entries: DataFrame
    list_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 20_000) -> "MultiIndex":
        """Fit codebooks on a hash-based sample of at most ``sample_rows`` vectors, then index every vector.

        Each half is limited to 1,024 centroids, which bounds the size of ``list_sizes``.
        """
        deduplicated = checkpoint_to_storage(_deduplicate_vectors(vectors))
        n_rows, dimensions = deduplicated.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample_table = sample_by_hash(
            deduplicated, ["vec_id"], n_rows, sample_rows
        ).toArrow()
        sample = embeddings_to_matrix(sample_table["embedding"], dimensions or 0)
        n_centroids = min(
            _MAX_CENTROIDS, math.ceil(math.sqrt(n_rows / _ENTRIES_PER_LIST))
        )
        codebooks = Codebooks.fit(sample, n_centroids)

        def assign_codes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            codes = codebooks.codes(
                embeddings_to_matrix(batch["embedding"], codebooks.dimensions)
            )
            yield batch.append_column("code", pa.array(codes, pa.int32()))

        entries = checkpoint_to_storage(
            map_batches(
                deduplicated, assign_codes, f"{deduplicated.schema.toDDL()}, code int"
            )
        )
        code_counts = entries.groupBy("code").count().toArrow()
        list_sizes = np.zeros(codebooks.n_lists, np.int64)
        list_sizes[code_counts["code"].to_numpy()] = code_counts["count"].to_numpy()
        return cls(codebooks, entries, list_sizes)

    @tidy
    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.96,
        trial_queries: int = 200,
        task_values: int = 1 << 20,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The entry with the query's own id is excluded. If fewer than ``k`` others exist, all are returned.
        Scores are exact double-precision inner products, with ties broken by the lower id. The probe depth
        is calibrated to reach the target ``recall`` on a sample of ``trial_queries`` queries.
        Each task holds at most about ``task_values`` entry components and as many query components.
        """
        dimensions = self.codebooks.dimensions
        queries = checkpoint_to_storage(
            _deduplicate_vectors(queries).withColumn(
                "embedding", F.slice("embedding", 1, dimensions)
            )
        )
        query_sample = sample_by_hash(
            queries, ["vec_id"], queries.count(), trial_queries
        ).toArrow()
        rows_per_task = max(2, task_values // max(1, dimensions))
        n_shards = max(
            _SHARDS_PER_CORE * get_task_slots(queries.sparkSession),
            2 * int(self.list_sizes.sum()) // rows_per_task,
        )
        lists_per_shard = math.ceil(len(self.list_sizes) / n_shards)

        probes = checkpoint_to_storage(
            self._visits(
                queries,
                self._calibrated_budget(query_sample, k, recall),
                lists_per_shard,
            )
        )
        sharded_entries = self.entries.selectExpr(
            "vec_id",
            "embedding",
            f"code div {lists_per_shard} AS cell",
            "array(code) AS codes",
        )
        shard_rows = probes.withColumn("side", F.lit(cells.LEFT))
        shard_rows = shard_rows.unionByName(
            sharded_entries.withColumn("side", F.lit(cells.RIGHT))
        )
        tiles = cells.tile(
            cells.with_slice_counts(shard_rows, "vec_id", F.lit(1), rows_per_task),
            "vec_id",
        )

        def rerank(shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(_rerank(shard, dimensions, k))

        return _select_top_k_matches(
            cells.for_each_cell(tiles, rerank, _MATCH_SCHEMA), k
        ).drop("code")

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force search for a small in-memory query set, in a single pass over the entries."""
        dimensions = self.codebooks.dimensions
        query_points = _Points.of(queries, dimensions)

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            entries = _Points.of(batch, dimensions)
            yield _rescore_top_k(
                query_points,
                entries,
                batch["code"].to_numpy(),
                query_points.vectors @ entries.vectors.T,
                k,
            )

        return _select_top_k_matches(
            map_batches(self.entries, score_batch, _MATCH_SCHEMA), k
        )

    def _calibrated_budget(self, query_sample: pa.Table, k: int, recall: float) -> int:
        ground_truth = self.exact_neighbours(query_sample, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        codes = ground_truth["code"].to_numpy()
        query_points = _Points.of(query_sample, self.codebooks.dimensions)
        depths = [
            depth
            for query_id, query in zip(query_points.ids, query_points.vectors)
            for depth in self.codebooks.entries_before(
                query, self.list_sizes, codes[query_ids == query_id]
            )
        ]
        return 1 + max(k, int(np.quantile(depths or [0], recall, method="higher")))

    def _visits(
        self, queries: DataFrame, budget: int, lists_per_shard: int
    ) -> DataFrame:
        """Return one row per query and probed shard, with the ``codes`` of the lists to probe in that shard."""
        index_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.list_sizes.tolist())
        )

        def route_queries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            codebooks, list_sizes = index_broadcast.value
            for start in range(0, len(batch), _TRAVERSAL_BATCH_SIZE):
                chunk = batch.slice(start, _TRAVERSAL_BATCH_SIZE)
                vectors = embeddings_to_matrix(chunk["embedding"], codebooks.dimensions)
                codes_per_query = [
                    sorted(codebooks.walk(query, list_sizes, budget))
                    for query in vectors
                ]
                codes = np.concatenate(codes_per_query).astype(np.int32)
                query_indices = np.repeat(
                    np.arange(len(chunk)), list(map(len, codes_per_query))
                )
                shards = codes.astype(np.int64) // lists_per_shard
                bounds = run_bounds(query_indices * codebooks.n_lists + shards)
                probes = chunk.take(query_indices[bounds[:-1]]).append_column(
                    "cell", pa.array(shards[bounds[:-1]])
                )
                yield probes.append_column("codes", list_array(codes, bounds))

        # Repartition across all task slots: traversal costs far more than the input size suggests.
        repartitioned = queries.repartition(
            get_task_slots(queries.sparkSession), "vec_id"
        )
        return map_batches(
            repartitioned,
            route_queries,
            f"{queries.schema.toDDL()}, cell bigint, codes array<int>",
        )


@dataclass(frozen=True)
class _Points:
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimensions: int) -> "_Points":
        return cls(
            rows["vec_id"].to_numpy(),
            embeddings_to_matrix(rows["embedding"], dimensions),
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(F.isnotnull("vec_id") & is_valid_embedding())
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, 1 + len(points) * len(centroids) // _SCORE_BATCH_SIZE
    )
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(half_squared_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:n_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        bounds = run_bounds(labels[order])
        sums = np.add.reduceat(points[order], bounds[:-1])
        centroids[labels[order][bounds[:-1]]] = sums / np.diff(bounds)[:, None]
    return centroids


def _rerank(shard: pa.Table, dimensions: int, k: int) -> Iterator[pa.RecordBatch]:
    """Score each list in a shard against the queries that probe it, keeping the top ``k`` per query."""
    probes = shard.filter(pc.equal(shard["side"], cells.LEFT))
    entry_rows = shard.filter(pc.equal(shard["side"], cells.RIGHT))
    entry_rows = entry_rows.take(pc.sort_indices(pc.list_flatten(entry_rows["codes"])))
    entries = _Points.of(entry_rows, dimensions)
    codes = pc.list_flatten(entry_rows["codes"]).to_numpy()
    chunk_size = max(1, _SCORE_BATCH_SIZE // len(entry_rows))
    for start in range(0, len(probes), chunk_size):
        chunk = probes.slice(start, chunk_size)
        queries = _Points.of(chunk, dimensions)
        codes_per_query = chunk["codes"].combine_chunks()
        probed_codes = codes_per_query.flatten().to_numpy()
        order = np.argsort(probed_codes, kind="stable")
        probed_codes = probed_codes[order]
        query_indices = codes_per_query.value_parent_indices().to_numpy()[order]
        scores = np.full((len(chunk), len(entry_rows)), -np.inf)
        for run_start, run_end in pairwise(run_bounds(probed_codes)):
            list_slice = slice(
                *np.searchsorted(
                    codes, [probed_codes[run_start], probed_codes[run_start] + 1]
                )
            )
            rows = query_indices[run_start:run_end]
            scores[rows, list_slice] = (
                queries.vectors[rows] @ entries.vectors[list_slice].T
            )
        yield _rescore_top_k(queries, entries, codes, scores, k)


def _rescore_top_k(
    queries: _Points, entries: _Points, codes: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` entries, rescored with a sequential sum so identical vectors tie exactly."""
    scores[queries.ids[:, None] == entries.ids] = -np.inf
    kth_index = max(0, scores.shape[1] - k)
    tolerance = (
        _EPSILON
        * np.linalg.norm(queries.vectors, axis=1)
        * np.linalg.norm(entries.vectors, axis=1).max()
    )
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance
    rows, columns = np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))
    exact_scores = np.zeros(len(rows))
    for query_component, entry_component in zip(queries.vectors.T, entries.vectors.T):
        exact_scores += query_component[rows] * entry_component[columns]
    order = np.lexsort((entries.ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    result_arrays = [
        queries.ids[rows[top_k]],
        entries.ids[columns[top_k]],
        exact_scores[top_k],
        codes[columns[top_k]],
    ]
    return pa.record_batch(result_arrays, ["query_id", "vec_id", "score", "code"])


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "code"
    ).where(F.col("rank") <= k)
