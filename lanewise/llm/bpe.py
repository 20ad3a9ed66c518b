"""Encode documents as BPE token ids and decode those ids back to text.

Ids are stored in ``token_ids`` as little-endian unsigned 32-bit integers, the format training data
loaders expect. Results match the ``tokenizers`` library with no special tokens added or skipped and no
truncation or padding. Rows are processed independently, without a shuffle: null is treated as empty,
texts of any length are encoded in full, and duplicate rows and null ids are passed through unchanged.
"""

import functools
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanewise.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    derive_columns,
    list_array,
)
from lanewise.llm.merges import MergeTable
from lanewise.llm.pretokens import PreTokenizer, bytes_spelt_by

_ID_TYPE = np.dtype("<u4")


class Codec:
    """In-process BPE encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        self.pre_tokenize = PreTokenizer(spec)
        self._table = MergeTable(spec["model"])
        id_to_token = {
            token_id: token
            for token, token_id in (
                spec["model"]["vocab"] | self.pre_tokenize.added
            ).items()
        }
        if spec["decoder"] is None:
            self._separator, to_bytes = b" ", str.encode
        elif spec["decoder"]["type"] == "ByteLevel":
            self._separator, to_bytes = b"", bytes_spelt_by
        else:
            raise ValueError("the decoder must be byte-level or absent")
        vocab_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(vocab_bytes, pa.binary())

    def ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        added_tokens = self.pre_tokenize.added
        added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.uint32())
        )
        added_indices = (
            pc.index_in(pre_tokens, pa.array(added_tokens, pre_tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        take_indices = np.where(
            added_indices < 0,
            np.arange(len(pre_tokens)) + len(added_tokens),
            added_indices,
        )
        return pa.concat_arrays([added_ids, self._table.split(pre_tokens)]).take(
            take_indices
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids, tokenizing each distinct pre-token once per batch."""
        pre_tokens = self.pre_tokenize(texts)
        ids = self.ids_of(pre_tokens.distinct).take(pre_tokens.codes)
        offsets = (
            ids.offsets.to_numpy()[pre_tokens.offsets].astype(np.int64)
            * _ID_TYPE.itemsize
        )
        return binary_array(ids.flatten().to_numpy().astype(_ID_TYPE), offsets)

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        """Decode each row of packed ids to text, skipping unknown ids and replacing invalid UTF-8."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        if (offsets % _ID_TYPE.itemsize).any():
            raise ValueError("token ids must be packed in four bytes each")
        token_bytes = self._spellings.take(
            np.minimum(data.view(_ID_TYPE), len(self._spellings) - 1)
        )
        offsets = offsets // _ID_TYPE.itemsize
        if token_bytes.null_count:
            offsets = offsets - np.searchsorted(
                pc.indices_nonzero(token_bytes.is_null()).to_numpy(), offsets
            )
        text_bytes = pc.binary_join(
            list_array(token_bytes.drop_null(), offsets), self._separator
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, given a tokenizer file's JSON."""

    def encode_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        return _with_token_count(codec.encode(texts))

    return _apply_codec(
        documents, "text", "n_tokens bigint, token_ids binary", tokenizer, encode_batch
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``token_ids`` with a ``decoded`` text column."""
    return _apply_codec(
        encoded,
        "token_ids",
        "decoded string",
        tokenizer,
        lambda codec, ids: [codec.decode(ids)],
    )


def round_trip_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in one pass to show how much of each text the tokenizer preserves."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        packed_ids = codec.encode(texts)
        return [*_with_token_count(packed_ids), codec.decode(packed_ids)]

    return _apply_codec(
        documents,
        "text",
        "n_tokens bigint, token_ids binary, decoded string",
        tokenizer,
        round_trip_batch,
    )


def _apply_codec(
    df: DataFrame,
    column: str,
    derived_ddl: str,
    tokenizer: str,
    compute: Callable[[Codec, pa.Array], list[pa.Array]],
) -> DataFrame:
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return derive_columns(
        df,
        column,
        derived_ddl,
        lambda values: compute(codec_of(broadcast_tokenizer.value), values),
    )


@functools.lru_cache(maxsize=1)
def codec_of(tokenizer: str) -> Codec:
    """Return the codec for a tokenizer, cached so that each Python worker builds it only once."""
    return Codec(tokenizer)


def _with_token_count(packed_ids: pa.BinaryArray) -> list[pa.Array]:
    return [
        pc.divide(pc.binary_length(packed_ids).cast(pa.int64()), _ID_TYPE.itemsize),
        packed_ids,
    ]
