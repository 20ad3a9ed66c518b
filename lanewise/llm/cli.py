"""Command-line interface that runs the corpus operators on Parquet tables with default settings."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm import bpe
from lanewise.llm.embedding_dedup import EmbeddingDedup
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.licenses import LicenseScanner
from lanewise.llm.line_dedup import LineDedup
from lanewise.llm.mixing import CorpusMixer
from lanewise.llm.multi_index import MultiIndex
from lanewise.llm.pii import PiiSanitiser
from lanewise.llm.pretokens import read_tokenizer
from lanewise.llm.quality import QualityModel
from lanewise.llm.token_counts import count_tokens
from lanewise.session import create_session

# Command name -> (help summary, additional required option, job called with the input and that option's data).
_COMMANDS = {
    "group-documents": ("Find the groups of near copies", None, JaccardJoin().groups),
    "dedup-documents": (
        "Keep one document of each group of near copies",
        None,
        JaccardJoin().deduplicate,
    ),
    "dedup-lines": (
        "Cut the runs of lines that occurred before",
        None,
        LineDedup().keep_new_text,
    ),
    "group-vectors": (
        "Find the groups of near-duplicate embeddings",
        None,
        EmbeddingDedup().groups,
    ),
    "sanitise": (
        "Mask personal data and the terms that reveal it",
        None,
        PiiSanitiser().sanitise,
    ),
    "scan-licenses": ("Find the licence of each file", None, LicenseScanner().scan),
    "encode": ("Turn texts into token ids", "tokenizer", bpe.encode),
    "decode": ("Turn token ids into texts", "tokenizer", bpe.decode),
    "count-tokens": ("Count each document's tokens", "tokenizer", count_tokens),
    "score-quality": (
        "Learn from labelled documents and score all",
        "labels",
        lambda documents, labels: QualityModel.fit(documents, labels).score(documents),
    ),
    "mix": (
        "Leave out or repeat documents to give each source its weight",
        "weights",
        lambda documents, weights: CorpusMixer()
        .mix(documents, weights)
        .sample(documents),
    ),
    "search": (
        "Find each query's nearest vectors",
        "queries",
        lambda vectors, queries: MultiIndex.build(vectors).search(queries),
    ),
}
_OPTIONS = {
    "tokenizer": "JSON file of a byte-level BPE tokenizer",
    "labels": "Parquet table of doc_id and quality",
    "weights": "Parquet table of source and weight",
    "queries": "Parquet table of vec_id and embedding",
}


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(
        prog="lanewise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")
    for name, (summary, option, _) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        subparser.add_argument("--output", required=True, help="new folder to write to")
        if option:
            subparser.add_argument(f"--{option}", required=True, help=_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if ``spark`` is not provided."""
    args = parse_args(argv)
    spark = spark or create_session(f"lanewise {args.command}")
    _, option, job = _COMMANDS[args.command]
    inputs: list[DataFrame | str] = [spark.read.parquet(args.input)]
    if option == "tokenizer":
        inputs.append(read_tokenizer(args.tokenizer, folder="."))
    elif option:
        inputs.append(spark.read.parquet(getattr(args, option)))
    job(*inputs).write.parquet(args.output)
