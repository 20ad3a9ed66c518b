"""Tests for the corpus operator CLI."""

import os

from lanewise.llm import cli, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df


def test_sanitise_encode_decode_round_trip(spark, tmp_path):
    # The email address is synthetic.
    make_df(spark, [(1, "Write to a@example.org"), (2, "Write to me")]).write.parquet(
        str(tmp_path / "0")
    )
    tokenizer_args = [
        "--tokenizer",
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER),
    ]
    for step, command in enumerate(
        [["sanitise"], ["encode", *tokenizer_args], ["decode", *tokenizer_args]]
    ):
        cli.main(
            [
                *command,
                "--input",
                str(tmp_path / str(step)),
                "--output",
                str(tmp_path / str(step + 1)),
            ],
            spark,
        )
    decoded_df = spark.read.parquet(str(tmp_path / "3")).select("doc_id", "decoded")
    assert_same_rows(decoded_df, [(1, "Write to [EMAIL]"), (2, "Write to me")])
