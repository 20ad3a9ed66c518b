"""Per-document token counts, computed without materialising each document's token ids.

Each distinct pre-token in the corpus is tokenized once. The resulting lookup table is joined to the
per-document pre-token frequencies, and the products are summed. A few pre-tokens make up most of any
text, so the most frequent are joined map-side and only the rest are shuffled. The remaining short keys
cannot be hot. Long ones, such as a line of dashes, can still cause skew, so they are salted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.batches import (
    get_bytes_and_offsets,
    derive_columns,
    list_array,
    map_batches,
    sizes_to_offsets,
    slices,
)
from lanewise.llm.bpe import codec_of
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.operators.relational import salted_lookup_join

_MAX_COMMON_LENGTH = 64
_FREQUENCIES_SCHEMA = "array<struct<pre_token: string, frequency: bigint>>"


def build_pre_token_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and token count (``pieces``)."""
    broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_occurrences(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slices(batch, "text"):
            pre_tokens = codec_of(broadcast.value).pre_tokenize(chunk["text"])
            yield pa.record_batch(
                [pre_tokens.distinct, np.bincount(pre_tokens.codes)],
                ["pre_token", "occurrences"],
            )

    def count_pieces(pre_tokens: pa.Array) -> list[pa.Array]:
        return [codec_of(broadcast.value).ids_of(pre_tokens).value_lengths()]

    counts = map_batches(
        documents.select("text"),
        count_occurrences,
        "pre_token string, occurrences bigint",
    )
    totals = counts.groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))
    return derive_columns(
        totals, "pre_token", "pieces int", count_pieces, keep_column=True
    )


@tidy
def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    common_pre_tokens: int = 400_000,
    turns: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, given a tokenizer file's JSON.

    Counts match the ``tokenizers`` library with no special tokens added; a special token that appears
    in a text counts as one token. Null text is treated as empty, and long texts are never truncated.
    Every input row produces one output row, even if its id is null or duplicated.

    At most ``common_pre_tokens`` short pre-tokens are broadcast. The other short ones are joined in
    ``turns`` passes to limit shuffle data on executor disks. Neither setting affects the counts.
    """
    lookup = checkpoint_to_storage(build_pre_token_table(documents, tokenizer))
    counts = _with_common_token_counts(
        documents, tokenizer, _collect_frequent_pre_tokens(lookup, common_pre_tokens)
    )
    counts = checkpoint_to_storage(
        counts.withColumn("row", F.monotonically_increasing_id())
    )
    is_long = F.octet_length("pre_token") > _MAX_COMMON_LENGTH
    long_df = salted_lookup_join(
        counts.select("row", F.inline("long")),
        lookup.where(is_long),
        ["pre_token"],
        "row",
    )
    subtotals = counts.drop("rare", "long").unionByName(
        _sum_tokens_per_row(long_df), allowMissingColumns=True
    )
    for bucket in range(turns):
        in_bucket = F.pmod(F.xxhash64("pre_token"), F.lit(turns)) == bucket
        rare_df = counts.select("row", F.inline("rare")).where(in_bucket)
        joined = rare_df.join(
            lookup.where(in_bucket & ~is_long).hint("shuffle_hash"), "pre_token"
        )
        subtotals = subtotals.unionByName(
            checkpoint_to_storage(_sum_tokens_per_row(joined)), allowMissingColumns=True
        )
    totals = [
        F.max("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum("subtotal").alias("n_tokens"),
    ]
    return subtotals.groupBy("row").agg(*totals).drop("row")


def _sum_tokens_per_row(joined: DataFrame) -> DataFrame:
    return joined.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("subtotal")
    )


def _collect_frequent_pre_tokens(lookup: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short pre-tokens, taking whole frequency bands in descending order."""
    short_df = lookup.where(F.octet_length("pre_token") <= _MAX_COMMON_LENGTH)
    band = F.floor(4 * F.log2("occurrences"))
    band_counts = (
        short_df.groupBy(band.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_bands = band_counts["band"].to_numpy()[
        np.cumsum(band_counts["count"].to_numpy()) <= limit
    ]
    return (
        short_df.where(band.isin(top_bands.tolist()))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _with_common_token_counts(
    documents: DataFrame, tokenizer: str, common_lookup: pa.Table
) -> DataFrame:
    """Compute each document's token ``subtotal`` for common pre-tokens, and list its ``rare`` and ``long`` ones."""
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, common_lookup)
    )

    def count_common_tokens(texts: pa.Array) -> list[pa.Array]:
        tokenizer_json, lookup = broadcast.value
        pre_tokens = codec_of(tokenizer_json).pre_tokenize(texts)
        pieces = (
            lookup["pieces"]
            .take(pc.index_in(pre_tokens.distinct, lookup["pre_token"]))
            .fill_null(0)
            .to_numpy()
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(pre_tokens.offsets))
        pair_keys, counts = np.unique(
            text_indices * len(pre_tokens.distinct) + pre_tokens.codes,
            return_counts=True,
        )
        text_indices, codes = np.divmod(pair_keys, max(1, len(pre_tokens.distinct)))
        subtotals = np.bincount(
            text_indices, pieces[codes] * counts, len(texts)
        ).astype(np.int64)
        is_long = pc.binary_length(pre_tokens.distinct).to_numpy() > _MAX_COMMON_LENGTH

        def pack_counts(is_selected: np.ndarray) -> pa.ListArray:
            mask = is_selected[codes]
            fields = [pre_tokens.distinct.take(codes[mask]), pa.array(counts[mask])]
            entries = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
            return list_array(
                entries,
                sizes_to_offsets(np.bincount(text_indices[mask], minlength=len(texts))),
            )

        n_bytes = np.diff(get_bytes_and_offsets(texts)[1])
        return [
            pa.array(n_bytes),
            pa.array(subtotals),
            pack_counts((pieces == 0) & ~is_long),
            pack_counts(is_long),
        ]

    added_schema = f"n_bytes bigint, subtotal bigint, rare {_FREQUENCIES_SCHEMA}, long {_FREQUENCIES_SCHEMA}"
    return derive_columns(
        documents.select("doc_id", "text"), "text", added_schema, count_common_tokens
    )
