"""Token encoding, decoding and counting, checked against the ``tokenizers`` library."""

import hashlib
import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, queries
from lanewise.llm.merges import MergeTable
from lanewise.llm.pretokens import PreTokenizer, read_tokenizer
from lanewise.llm.token_counts import count_tokens
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_duplicate_documents,
    make_df,
    generate_words,
    read_stored_rows,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
)


def reference_encode(name, texts):
    encodings = Tokenizer.from_str(read_tokenizer(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_decode(name, ids):
    return Tokenizer.from_str(read_tokenizer(name)).decode_batch(
        ids, skip_special_tokens=False
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def make_adversarial_texts():
    """Return edge-case texts, random combinations of their fragments, and very long words and texts."""
    rng = random.Random(7)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        " ",
        " ",
        " ",
        "<|endoftext|>",
        *generate_words(rng, 50),
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)
    ]
    long_texts = [
        "".join(generate_words(rng, 20_000)),
        " ".join(generate_words(rng, 30_000)),
        " " * 5000,
    ]
    return [*EDGE_CASE_TEXTS, *fuzzed_texts, *long_texts]


@parametrize_tokenizers
def test_codec_matches_reference(name):
    codec = bpe.Codec(read_tokenizer(name))
    texts = make_adversarial_texts()
    ids = reference_encode(name, texts)
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(packed, ids))
    ids += [
        [127],
        [10**6, 5, 2**32 - 1, 6],
        *np.random.default_rng(1).integers(0, 51_000, (300, 9)).tolist(),
    ]
    assert codec.decode(
        pa.array(list(map(packed, ids)))
    ).to_pylist() == reference_decode(name, ids)


@parametrize_tokenizers
def test_verification_rejects_exactly_the_incorrect_tokenizations(name):
    table = MergeTable(json.loads(read_tokenizer(name))["model"])
    rng = random.Random(2)
    words = generate_words(rng, 4000) + [
        "".join(rng.choices("ab", k=9)) for _ in range(300)
    ]
    words += [char * count for char in "ao!.-" for count in range(1, 40)]
    batch = (*table.letters_of(pa.array(words)), np.arange(len(words)))
    proposed = table.propose(*batch)
    merged = table.merge(*batch)
    proposed_ids, expected_ids = (
        [tokens.ids[tokens.owners == i].tolist() for i in batch[2]]
        for tokens in (proposed, merged)
    )
    mismatches = {i for i in range(len(words)) if proposed_ids[i] != expected_ids[i]}
    assert 0 < len(mismatches) < len(words)
    assert set(table.failing(proposed).tolist()) == mismatches


@parametrize_tokenizers
def test_pre_tokenizer_matches_reference_across_code_points(name):
    pre_tokenizer = PreTokenizer(json.loads(read_tokenizer(name)))
    for code_point in (
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x1F000, 0x1FB00),
    ):
        text = "A{0} {0}{0}1'{0}\u0323.{0}".format(chr(code_point))
        assert pre_tokenizer.split(text) == pre_tokenizer.split_with_library(text), hex(
            code_point
        )


def test_byte_level_round_trip_preserves_text_and_other_columns(spark):
    tokenizer = read_tokenizer(queries.BYTE_TOKENIZER)
    rows = [(i % 5 or None, text, "old") for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, n_tokens string")
    token_counts = map(
        len, reference_encode(queries.BYTE_TOKENIZER, EDGE_CASE_TEXTS * 2)
    )
    expected = [
        (doc_id, n_tokens, text or "")
        for (doc_id, text, _), n_tokens in zip(rows, token_counts)
    ]
    assert_same_rows(
        bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer), expected
    )


def test_round_trip_query_digests_match_reference(spark, tiny_data):
    doc_ids, texts = zip(*read_stored_rows(tiny_data, "documents", "doc_id", "text"))
    ids = reference_encode(queries.WORD_TOKENIZER, texts)
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(packed(token_ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, token_ids, text in zip(
            doc_ids, ids, reference_decode(queries.WORD_TOKENIZER, ids)
        )
    ]
    assert_same_rows(queries.token_round_trip(spark, tiny_data), expected)


@pytest.mark.parametrize(
    ("name", "common"), [(queries.BYTE_TOKENIZER, 300), (queries.WORD_TOKENIZER, 0)]
)
def test_counts_match_reference_with_few_or_no_broadcast_pre_tokens(
    spark, name, common
):
    texts = make_adversarial_texts()
    rows = [(i % 900 or None, text, 1) for i, text in enumerate(texts)]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, row int")
    token_counts = map(len, reference_encode(name, texts))
    expected = [
        (doc_id, len((text or "").encode()), n_tokens)
        for (doc_id, text, _), n_tokens in zip(rows, token_counts)
    ]
    assert_same_rows(count_tokens(documents_df, read_tokenizer(name), common), expected)


def test_long_pre_token_in_every_document_does_not_skew_join(spark, assert_no_hot_join):
    text = "title\n" + "-" * 79
    (ids,) = reference_encode(queries.BYTE_TOKENIZER, [text])
    result_df = count_tokens(
        make_duplicate_documents(spark, text, 10_000),
        read_tokenizer(queries.BYTE_TOKENIZER),
    )
    assert_same_rows(
        result_df, [(doc_id, len(text), len(ids)) for doc_id in range(10_000)]
    )
    assert_no_hot_join(result_df)


def test_count_query_flags_long_documents(spark, tiny_data):
    doc_ids, texts = zip(*read_stored_rows(tiny_data, "documents", "doc_id", "text"))
    token_counts = map(len, reference_encode(queries.BYTE_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text, n_tokens in zip(doc_ids, texts, token_counts)
    ]
    assert_same_rows(queries.token_counts(spark, tiny_data), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_null_or_empty_text(spark, rows):
    documents_df = make_df(spark, rows)
    tokenizer = read_tokenizer(queries.BYTE_TOKENIZER)
    assert_same_rows(
        count_tokens(documents_df, tokenizer), [(doc_id, 0, 0) for doc_id, _ in rows]
    )
    assert_same_rows(
        bpe.round_trip_documents(documents_df, tokenizer),
        [(doc_id, 0, b"", "") for doc_id, _ in rows],
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="adds no space"):
        bpe.Codec(json.dumps(spec))
