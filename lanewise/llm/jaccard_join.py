"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is a metric-space join: pivots partition documents into Voronoi regions, documents near a boundary are
replicated into windows, and both are partitioned recursively until small enough for pairwise comparison.
Spark does the partitioning while a cell is too large for one task, and the task does the rest.
A dense cluster of near-duplicates cannot be split, but the triangle inequality guarantees that its core
is fully linked, so those links are counted without any comparison.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus separate
nothing. The recursion therefore starts from neighbourhoods built by prefix filtering. Linked documents
share one of their rarest shingles, and the documents with each such shingle are grouped by their minimum id.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm import cells
from lanewise.llm.batches import (
    derive_columns,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from lanewise.llm.components import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_component_ids,
    select_representatives,
    summarise_links,
)
from lanewise.llm.metric_space import JaccardSpace, Sets, assign_to_subcells
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.llm.words import Words
from lanewise.operators.relational import with_group_aggregates

# A probe has as many shingles as a linked document may be missing, plus 1 / _PROBE_MARGIN of the set.
_PROBE_MARGIN = 10
# Cell states: may be split by pivots, cannot be split, all pairs are linked, pairs are counted elsewhere.
_OPEN, _TIGHT, _LINKED, _COUNTED = range(4)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    The other settings affect performance only: a cell is partitioned by up to ``pivots`` pivots, Spark
    recurses at most ``levels`` times before tiling the remainder, and each side of a task's cell holds
    at most about ``task_documents`` documents or ``task_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    pivots: int = 8
    levels: int = 3
    task_documents: int = 1024
    task_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingles need at least one word"
            )

    @tidy
    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with ``n_shingles``, ``component_id`` and ``n_links``.

        The component id is the minimum id in the connected component, and ``n_links`` counts directly
        linked documents. ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text
        with too few words is a single shingle. Null or blank text has no shingles and is never linked.
        A null id is never linked and gets a null component id. Duplicate ids are resolved to one text,
        chosen deterministically by content. Texts are never truncated. Empty input gives empty output.
        """
        texts = documents.select("doc_id", F.col("text").cast("string"))
        sketches = checkpoint_to_storage(self._shingled(texts, probes_only=True))
        exact_groups = group_exact_duplicates(sketches.drop("shingles"), "doc_id")
        shingle_sets = checkpoint_to_storage(
            self._sets_of(
                checkpoint_to_storage(self._not_isolated(exact_groups, sketches)), texts
            )
        )
        components = assign_component_ids(
            exact_groups,
            self._tallies(
                self._divided(self._neighbourhoods(shingle_sets), shingle_sets),
                shingle_sets,
            ),
            "doc_id",
        )
        return components.select("doc_id", "n_shingles", "component_id", "n_links")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each group, and only one row if that id is duplicated.

        Rows with a null id belong to no group and are all retained.
        """
        retained_ids = (
            self.groups(documents).where("doc_id = component_id").select("doc_id")
        )
        rows = documents.select("doc_id", F.struct("*").alias("row")).join(
            retained_ids, "doc_id"
        )
        deduplicated = rows.groupBy("doc_id").agg(
            F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        return deduplicated.select("row.*").union(documents.where(F.isnull("doc_id")))

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of ``size`` must share with a linked set."""
        return F.ceil(size * self.percent / 100)

    def _shingled(self, texts: DataFrame, probes_only: bool) -> DataFrame:
        """Compute each text's shingle count, ``digest`` and ``shingles`` (the full set, or only its probe).

        A probe is the set's smallest hashes: as many as a linked set may be missing, plus a margin.
        """

        def compute_shingles(column: pa.Array) -> list[pa.Array]:
            hashes, offsets = Words.of(pc.ascii_lower(column)).shingle_sets(
                self.shingle_words
            )
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(doc_hashes) if len(doc_hashes) else None
                for doc_hashes in np.split(hashes, offsets[1:-1])
            ]
            if probes_only:
                max_missing = sizes * (100 - self.percent) // 100
                probe_sizes = np.minimum(
                    sizes, max_missing + (sizes + _PROBE_MARGIN - 1) // _PROBE_MARGIN
                )
                hashes, offsets = hashes[
                    concat_ranges(offsets[:-1], probe_sizes)
                ], sizes_to_offsets(probe_sizes)
            return [
                pa.array(sizes),
                pa.array(digests, pa.binary()),
                list_array(hashes, offsets),
            ]

        return derive_columns(
            texts,
            "text",
            "n_shingles bigint, digest binary, shingles array<bigint>",
            compute_shingles,
        )

    def _not_isolated(self, exact_groups: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the representatives that could link to a different set, based only on the probes.

        The smallest shingles shared by two linked sets appear in both probes, and their count is at least
        the smaller margin. A set with fewer of its probe shingles in other probes can therefore be pruned.
        """
        set_key = F.xxhash64("digest").alias("owner")
        by_shingle = sketches.select(
            set_key, F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unshared_shingles = by_shingle.agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        ).where("owner = last")
        unshared_counts = unshared_shingles.groupBy("owner").agg(
            F.count("*").alias("n_private")
        )
        size = F.col("n_shingles")
        min_overlap = self._least_overlap(size)
        probe_size = F.least(size, size - min_overlap + F.ceil(size / _PROBE_MARGIN))
        representatives = (
            select_representatives(exact_groups, "doc_id")
            .select("*", set_key)
            .join(unshared_counts, "owner", "left")
        )
        return representatives.where(
            probe_size - F.coalesce("n_private", F.lit(0))
            >= F.ceil(min_overlap / _PROBE_MARGIN)
        )

    def _sets_of(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        expected_digests = candidates.select(
            "doc_id", "copies", F.col("digest").alias("wanted")
        )
        shingle_sets = self._shingled(
            texts.join(expected_digests.hint("shuffle_hash"), "doc_id"),
            probes_only=False,
        )
        matching_sets = shingle_sets.where("digest = wanted").dropDuplicates(["doc_id"])
        return matching_sets.select(
            F.col("doc_id").cast("bigint"), "copies", "n_shingles", "shingles"
        )

    def _neighbourhoods(self, shingle_sets: DataFrame) -> DataFrame:
        """Build the initial cells by prefix filtering, keyed by the minimum ``doc_id`` of each rare shingle.

        A set's rare shingles exclude its most frequent ones, dropping fewer than the overlap a link requires.
        Neighbourhoods overlap, so each member lists its ``earlier`` ones to avoid recounting pairs.
        """
        doc_shingles = shingle_sets.select(
            "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shared_shingles = with_group_aggregates(
            doc_shingles,
            ["shingle"],
            "doc_id",
            {"holders": F.count("*")},
            "holders > 1",
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("holders"), F.desc("shingle")
        )
        ranked = shared_shingles.withColumn(
            "place", F.row_number().over(frequency_window)
        )
        rare_shingles = ranked.where(
            F.col("place") >= self._least_overlap(F.col("n_shingles"))
        )
        rare_shingles = checkpoint_to_storage(
            rare_shingles.select("doc_id", "n_shingles", "shingle")
        )
        aggregates = {"centre": F.min("doc_id"), "holders": F.count("*")}
        centres = (
            with_group_aggregates(
                rare_shingles, ["shingle"], "doc_id", aggregates, "holders > 1"
            )
            .groupBy("doc_id", "n_shingles")
            .agg(F.sort_array(F.collect_set("centre")).alias("centres"))
        )
        return centres.select(
            "*", F.posexplode("centres").alias("place", "centre")
        ).select(
            F.col("centre").cast("string").alias("cell"),
            F.lit(cells.BOTH).alias("side"),
            "doc_id",
            "n_shingles",
            F.slice("centres", 1, F.col("place")).alias("earlier"),
            F.lit(_OPEN).alias("state"),
        )

    def _divided(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Partition oversized cells by pivots until they cannot be split or ``levels`` is reached."""
        weight = F.greatest(
            "n_shingles", F.lit(self.task_shingles / self.task_documents)
        )
        leaf_cells = []
        for level in range(self.levels + 1):
            sized_cells = checkpoint_to_storage(
                cells.with_slice_counts(members, "doc_id", weight, self.task_shingles)
            )
            should_split = F.expr(
                f"state = {_OPEN} AND left_slices + right_slices > 2"
            ) & F.lit(level < self.levels)
            leaf_cells.append(sized_cells.where(~should_split))
            if sized_cells.where(should_split).isEmpty():
                break
            members = self._divide_once(sized_cells.where(should_split), shingle_sets)
        return reduce(DataFrame.unionByName, leaf_cells)

    def _divide_once(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Assign each cell's members to its regions and windows, in task-sized batches.

        The same small sample is replicated to every batch of a cell, so they all choose the same pivots.
        """
        space = JaccardSpace(self.percent, self.pivots)
        passthrough_cols = ["cell", "doc_id", "n_shingles", "earlier"]

        def partition_batch(batch: pa.Table) -> pa.Table:
            sample, batch_members = (
                batch.filter(pc.equal(batch["drawn"], is_sample)).sort_by("doc_id")
                for is_sample in (True, False)
            )
            regions, windows, states = _assign_regions(space, sample, batch_members)
            member_indices, subcell, side = assign_to_subcells(
                regions, windows, batch_members["side"].to_numpy()
            )
            replicated_cols = {
                name: batch_members[name].take(member_indices)
                for name in passthrough_cols
            }
            new_cols = {"part": subcell, "side": side, "state": states[subcell]}
            return pa.table(
                replicated_cols
                | {name: values.astype(np.int32) for name, values in new_cols.items()}
            )

        member_hash = F.xxhash64("cell", "doc_id")
        n_batches = F.col("left_slices") + F.col("right_slices")
        samples = (
            members.groupBy("cell", F.pmod(member_hash, F.lit(self.pivots)))
            .agg(
                F.min_by(F.struct("doc_id", "earlier"), member_hash).alias("member"),
                F.max(n_batches).alias("n_loads"),
            )
            .selectExpr(
                "cell",
                "member.*",
                "explode(sequence(0, n_loads - 1)) AS load",
                "true AS drawn",
            )
        )
        batches = members.withColumns(
            {"load": F.pmod(member_hash, n_batches), "drawn": F.lit(False)}
        )
        batches = batches.unionByName(samples, allowMissingColumns=True).join(
            shingle_sets.select("doc_id", "shingles"), "doc_id"
        )
        schema = f"{members.select(*passthrough_cols).schema.toDDL()}, part int, side int, state int"
        subcells = (
            batches.groupBy("cell", "load")
            .applyInArrow(partition_batch, schema)
            .where(F.col("state") != _COUNTED)
        )
        return subcells.withColumn("cell", F.concat_ws("/", "cell", "part")).drop(
            "part"
        )

    def _tallies(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Compute link summaries per cell, tiling oversized cells and aggregating fully linked ones directly."""
        space = JaccardSpace(self.percent, self.pivots)

        def compare_cell(cell: pa.Table) -> pa.Table:
            src, dst = space.links(Sets.of(cell["shingles"]), cell["side"].to_numpy())
            earlier_cells = Sets.of(cell["earlier"])
            if len(src) and len(earlier_cells.values):
                (left, row), (right, column) = (
                    np.unique(endpoints, return_inverse=True)
                    for endpoints in (src, dst)
                )
                is_new = earlier_cells.overlaps(left, right)[row, column] == 0
                src, dst = src[is_new], dst[is_new]
            return summarise_links(
                cell["doc_id"].to_numpy(), cell["copies"].to_numpy(), src, dst
            )

        tiles = cells.tile(members.where(F.col("state") != _LINKED), "doc_id").drop(
            "n_shingles"
        )
        pairwise_summaries = cells.for_each_cell(
            tiles.join(shingle_sets, "doc_id"), compare_cell, LINK_SUMMARY_SCHEMA
        )

        side, copies = F.col("side"), F.col("copies")
        fully_linked = members.where(F.col("state") == _LINKED).join(
            shingle_sets.select("doc_id", "copies"), "doc_id"
        )
        aggregates = {
            "parent": F.min("doc_id"),
            "total": F.sum(copies),
            "left": F.sum(F.when(side == cells.LEFT, copies)),
        }
        n_excluded = F.when(side == cells.BOTH, copies).when(
            side == cells.LEFT, F.col("left")
        )
        n_links = F.coalesce(F.col("total") - n_excluded, "left")
        with_totals = with_group_aggregates(
            fully_linked, ["cell"], "doc_id", aggregates
        )
        return pairwise_summaries.union(with_totals.select("doc_id", "parent", n_links))


def _assign_regions(
    space: JaccardSpace, sample: pa.Table, members: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the regions and windows for a batch of an oversized cell, and the state of each region pair.

    If the sample shows that most of the cell needs no comparison, that majority gets a separate region.
    """
    sample_shingles = Sets.of(sample["shingles"])
    shingles = Sets.of(members["shingles"])
    earlier_cells = Sets.of(members["earlier"])
    common_earlier_cells = Sets.of(sample["earlier"]).consensus()
    pivots, _ = space.choose_pivots(sample_shingles)
    if len(common_earlier_cells):
        in_majority = earlier_cells.holding(common_earlier_cells[0])
        states = [_OPEN, _TIGHT, _TIGHT, _COUNTED]
    elif len(pivots) == 1:
        in_majority = space.core(sample_shingles, shingles) & (earlier_cells.sizes == 0)
        states = [_TIGHT, _TIGHT, _TIGHT, _LINKED]
    else:
        distances = np.column_stack([shingles.distances_to(pivot) for pivot in pivots])
        return *space.regions(distances), np.full(len(pivots) ** 2, _OPEN)
    return in_majority.astype(int), np.ones((len(members), 2), bool), np.array(states)
