"""Small test corpora. All texts, addresses and numbers here are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.execution import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One  TWO\tthree\nfour",
    "it's they'RE we'll  don't 'sup ''s",
    "É é İstanbul ΟΔΥΣΣΕΥΣ straße ǅ ́x",
    "non breaking   em　wide \u0085next \x1cfile ​zero ﻿mark",
    "日本語のテキスト、한국어 👩‍👩‍👧 🇫🇷 𝔘𝔫𝔦",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|><|endoftext|> </w>",
    "tabs\t\tand   runs \n\n\n of \r\n space   ",
    "\x00nul \x01 \x7f 12345 3.14 1,000 ½ ٣",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ------------- !!!!!!!!! abababababab",
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_small_dataframe(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def find_connected_components(neighbours: dict[int, set[int]]) -> dict[int, int]:
    component_ids: dict[int, int] = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def make_duplicate_documents(spark: SparkSession, text: str, count: int) -> DataFrame:
    return spark.range(count, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit(text).alias("text")
    )
