"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Each applies one operator to a whole table with its standard settings. Where the result can be expressed in
SQL, a constant next to the query holds a brute-force DuckDB reference query that the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import bpe
from lanewise.llm.embedding_dedup import EmbeddingDedup
from lanewise.llm.identifiers import IDENTIFIER_TYPES
from lanewise.llm.jaccard_join import JaccardJoin
from lanewise.llm.line_dedup import LineDedup
from lanewise.llm.mixing import MixPlan, CorpusMixer, assign_cyclic_weights
from lanewise.llm.multi_index import MultiIndex
from lanewise.llm.pii import PiiSanitiser
from lanewise.llm.pretokens import read_tokenizer
from lanewise.llm.quality import QualityModel
from lanewise.llm.tables import read_corpus_table
from lanewise.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: Jaccard similarity of at least 0.8 over five-word shingles."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS start FROM documents
    UNION SELECT other, start FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n AS n_shingles, min(start) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors: same label and cosine similarity of at least 0.98."""
    return EmbeddingDedup().groups(read_corpus_table(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_documents(documents, read_tokenizer(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return QualityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_model(spark, data_dir).score(documents, keep_text=False)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), read_tokenizer(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return CorpusMixer().mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``build_standard_mix`` takes from each document, with its source's size and target."""
    allocations = build_standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three lines or fifty words from each document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        LineDedup()
        .deduplicate(documents)
        .withColumn("n_removed", F.size("removed_lines").cast("bigint"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by type, a digest of their spans, and all detected PII spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    type_names = [identifier_type.name for identifier_type in IDENTIFIER_TYPES]
    return (
        PiiSanitiser()
        .find(read_corpus_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
                for name in type_names
            ),
            F.sha2(format_spans(filter_spans(*type_names)), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )
