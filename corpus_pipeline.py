"""Convert raw documents to training token ids: filter, deduplicate, mix and encode.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm import bpe, queries
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.line_dedup import LineDedup
from lanewise.llm.pretokens import read_tokenizer
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.llm.tables import read_corpus_table
from lanewise.session import create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Drops null and blank texts."""
    return queries.train_quality_model(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop any documents left empty."""
    return LineDedup().keep_new_text(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Texts with no words are not clustered."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Drops texts with no words."""
    return queries.build_standard_mix(docs).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``n_tokens`` and packed ``token_ids``. Null text yields no tokens."""
    return bpe.encode(docs, read_tokenizer(queries.WORD_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(create_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
