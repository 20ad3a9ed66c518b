"""Mix corpus sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, repeated once per epoch, and split into
fixed-size blocks. Block ``k`` of a source is ranked by the quotient ``target / (2k + 1)``, and the
blocks with the highest quotients are selected. Assigning them to shards in rank order gives every shard
integer quotas, so any prefix of the shards also has the target proportions. Only built-in Spark
functions are used, and no source is ever collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import total
from lanewise.llm.runtime import checkpoint_to_storage
from lanewise.llm.words import word_count
from lanewise.operators.relational import null_safe_join, with_row_index

# "version" is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ("doc_id", "source", "version")
_DOCUMENTS_PER_BUCKET = 100_000
_MIN_BUCKET_BITS = 8


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a corpus mix.

    ``documents`` holds each document's ``size``, plus its source's ``source_size`` and ``target``.
    ``quotas`` holds the number of ``blocks`` per ``shard`` and ``source``. ``spans`` holds the word
    range ``[first_word, end_word)`` that a document contributes to a ``block`` of a shard.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting the sampled words, including repeats."""
        word_counts = self.spans.groupBy(*_DOCUMENT_KEY).agg(
            F.sum(F.col("end_word") - F.col("first_word")).alias("taken")
        )
        return null_safe_join(
            self.documents, word_counts, _DOCUMENT_KEY, "left"
        ).fillna({"taken": 0})

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows of ``documents``, untruncated and repeated once per sampled copy.

        If a source's last block ends mid-document, that copy is included when at least half is sampled.
        """
        copy_counts = (
            self.taken()
            .where("taken > 0")
            .selectExpr(*_DOCUMENT_KEY, "(2 * taken + size) div (2 * size) AS n")
        )
        counts_by_key = checkpoint_to_storage(
            copy_counts.select(F.struct(*_DOCUMENT_KEY).alias("key"), "n")
        )
        # Match the join key types exactly so the groupBy reuses the join's shuffle of the texts.
        join_key = F.struct("doc_id", "source", F.xxhash64("text")).cast(
            counts_by_key.schema["key"].dataType
        )
        keyed_rows = documents.select(join_key.alias("key"), F.struct("*").alias("row"))
        joined = keyed_rows.join(counts_by_key.hint("shuffle_hash"), "key")
        deduplicated = joined.groupBy("key", "n").agg(
            F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        return deduplicated.select(
            F.inline(F.array_repeat("row", F.col("n").cast("int")))
        )


@dataclass(frozen=True)
class CorpusMixer:
    """Plans a mix of ``volume`` times the corpus word count, using each document at most ``max_epochs`` times.

    Each source ends up within about one block of its target. A block has ``block_words`` words, or fewer
    if needed for the mix to reach ``min_blocks`` blocks. A shard has ``shard_blocks`` blocks.
    """

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 42
    min_blocks: int = 4096

    def mix(self, documents: DataFrame, weights: DataFrame) -> MixPlan:
        """Allocate the volume across sources using the ``weight`` of each ``source`` in ``weights``.

        Null is treated as a regular source, and sources without a positive weight contribute nothing. Null
        texts have no words and are never sampled. Rows are deduplicated by id, source and text. The result
        is deterministic for a given seed and input, regardless of row order or partitioning.
        """
        derived_columns = [
            F.xxhash64("text").alias("version"),
            word_count("text").alias("size"),
        ]
        document_sizes = checkpoint_to_storage(
            documents.select("doc_id", "source", *derived_columns).distinct()
        )
        sources = self._with_targets(document_sizes, weights)
        n_documents, n_words = sources.agg(
            total("n_documents"), total("source_size")
        ).first()
        n_target_words = int(n_words * min(self.volume, self.max_epochs))
        block_size = min(self.block_words, max(1, n_target_words // self.min_blocks))
        # Sum as decimals so the result does not depend on summation order.
        (requested_words,) = sources.agg(
            F.sum(self._claim(block_size).cast("decimal(38, 6)"))
        ).first()
        document_offsets = checkpoint_to_storage(
            self._lay_out(document_sizes, sources, n_documents)
        )
        spans = self._spans(document_offsets, block_size)
        quotas = checkpoint_to_storage(
            self._quotas(
                spans,
                (2 * round(requested_words or 0) + block_size) // (2 * block_size),
            )
        )
        selected_blocks = quotas.selectExpr(
            "shard", "source", "explode(sequence(first, first + blocks - 1)) AS block"
        )
        # Force a sort-merge join: Spark would estimate the size from the unexploded quotas and broadcast it.
        selected_blocks = selected_blocks.hint("merge")
        return MixPlan(
            document_offsets.select(*_DOCUMENT_KEY, "size", "source_size", "target"),
            quotas.select("shard", "source", "blocks"),
            null_safe_join(spans, selected_blocks, ["source", "block"]).select(
                "shard", "block", *_DOCUMENT_KEY, "first_word", "end_word"
            ),
        )

    def _with_targets(self, document_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target, redistributing any excess over the caps until no new source is capped."""
        source_sizes = document_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
        )
        valid_weights = weights.where(
            (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        )
        source_weights = valid_weights.groupBy("source").agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        sources = checkpoint_to_storage(
            null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
        cap = F.col("source_size") * self.max_epochs
        weight = F.col("weight")
        words_per_weight, n_capped = 0.0, None
        while True:
            is_capped = weight * words_per_weight >= cap
            stats = sources.agg(
                F.count_if(is_capped).alias("n_capped"),
                (
                    F.sum("source_size") * self.volume
                    - F.sum(F.when(is_capped, cap).otherwise(0))
                ).alias("words"),
                F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)")))
                .cast("double")
                .alias("weight"),
            ).first()
            if stats.n_capped == n_capped or not stats.weight:
                return sources.withColumn(
                    "target", F.least(weight * words_per_weight, cap.cast("double"))
                )
            words_per_weight = max(words_per_weight, stats.words / stats.weight)
            n_capped = stats.n_capped

    def _lay_out(
        self, document_sizes: DataFrame, sources: DataFrame, n_documents: int
    ) -> DataFrame:
        """Add each document's word ``offset`` in its source's seeded order, plus the source's size and target.

        Documents are bucketed by the leading bits of their sort key. Running sums are computed within
        each bucket and then across buckets.
        """
        bucket_bits = max(
            _MIN_BUCKET_BITS, (n_documents // _DOCUMENTS_PER_BUCKET).bit_length()
        )
        sort_key = F.xxhash64(F.lit(self.seed), "doc_id", "version")
        bucketed = document_sizes.withColumns(
            {"lot": sort_key, "lane": F.shiftright(sort_key, 64 - bucket_bits)}
        )
        buckets = bucketed.groupBy("source", "lane").agg(F.sum("size").alias("words"))
        source_window = (
            Window.partitionBy("source")
            .orderBy("lane")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        buckets = buckets.select(
            "source",
            "lane",
            (F.sum("words").over(source_window) - F.col("words")).alias("start"),
        )
        bucket_window = Window.partitionBy("source", "lane").orderBy(
            "lot", "doc_id", "version"
        )
        offset_in_bucket = F.sum("size").over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")
        buckets = null_safe_join(buckets, sources, ["source"])
        joined = null_safe_join(
            bucketed.withColumn("before", offset_in_bucket), buckets, ["source", "lane"]
        )
        return joined.selectExpr(
            *_DOCUMENT_KEY, "size", "source_size", "target", "start + before AS offset"
        )

    def _claim(self, block_size: int) -> Column:
        """Return a source's requested word count, rounded up to whole blocks if the source is exhausted.

        Without rounding, a source smaller than half a block would never be selected.
        """
        target = F.col("target")
        is_exhausted = target >= F.col("source_size") * self.max_epochs
        return F.when(is_exhausted, F.ceil(target / block_size) * block_size).otherwise(
            target
        )

    def _spans(self, document_offsets: DataFrame, block_size: int) -> DataFrame:
        """Repeat each document once per epoch and split it at its source's block boundaries."""
        document_epochs = document_offsets.where("size > 0 AND target > 0").selectExpr(
            "*",
            f"explode(sequence(offset, offset + {self.max_epochs - 1} * source_size, source_size)) AS start",
        )
        blocks = F.expr(
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size}))"
        )
        return (
            document_epochs.withColumn("claim", self._claim(block_size))
            .withColumn("block", blocks)
            .selectExpr(
                *_DOCUMENT_KEY,
                "claim",
                "block",
                f"block * {block_size} >= start AS opens_block",
                f"greatest(block * {block_size} - start, 0) AS first_word",
                f"least((block + 1) * {block_size} - start, size) AS end_word",
            )
        )

    def _quotas(self, spans: DataFrame, n_blocks: int) -> DataFrame:
        """Assign the top ``n_blocks`` blocks by quotient to shards in rank order, breaking ties by source."""
        quotients = spans.where("opens_block").selectExpr(
            "source", "block", "claim / (2 * block + 1) AS quotient"
        )
        sort_order = [F.desc("quotient"), F.asc_nulls_last("source"), F.asc("block")]
        ranked = with_row_index(
            quotients.withColumn("house", F.lit(0)), "house", sort_order, "seat"
        )
        shard = F.expr(f"seat div {self.shard_blocks}").alias("shard")
        grouped_blocks = ranked.where(F.col("seat") < n_blocks).groupBy(shard, "source")
        return grouped_blocks.agg(
            F.min("block").alias("first"), F.count("*").alias("blocks")
        )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = documents.select("source").distinct().withColumn("corpus", F.lit(0))
    indexed_sources = with_row_index(
        sources, "corpus", [F.asc_nulls_last("source")], "place"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return indexed_sources.select(
        "source",
        F.get(weights, (F.col("place") % len(pattern)).cast("int")).alias("weight"),
    )
