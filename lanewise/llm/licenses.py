"""License detection for file trees, using only built-in Spark functions.

Lines, paragraphs and license files are compared with templates by cosine similarity of sparse TF-IDF vectors.
A file with no license of its own inherits from the license file in its nearest ancestor directory.
IDF is computed over the templates only, so a file's direct match never depends on other files.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.execution import create_small_dataframe
from lanewise.llm.license_templates import (
    COMMON_WORDS,
    LICENSE_KEYWORD_PATTERN,
    FRAMING_WORDS,
    LICENSE_FILE_PATTERN,
    TEMPLATES,
    WEAK_LICENSES,
)
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.operators.relational import salted_lookup_join

_TERM_PATTERN = r"\p{L}++[0-9]*+|[0-9]++(?:\.[0-9]++)?+"
# A line without letters or digits, such as a blank line or a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_ACRONYM_ONLY_PATTERN = r"\A[^\p{L}\p{N}]*+\p{Lu}++[^\p{L}\p{N}]*+\z"
# Cosine similarities are rounded to nine decimal places, so bounds on them need a tolerance.
_EPSILON = 1e-8
_TEMPLATE_SCHEMA = "template int, license string, passage string"


@dataclass(frozen=True)
class LicenseScanner:
    """Matches passages to ``templates`` with a cosine similarity of at least ``min_cosine``.

    A single shared term, such as the German "mit", can reach the threshold by chance. Single-term matches
    therefore count only in a license file, in a passage matching ``cues``, or as a standalone uppercase word.
    The templates are broadcast, so their total size bounds per-task memory use.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=lambda: TEMPLATES)
    cues: str = LICENSE_KEYWORD_PATTERN
    min_cosine: float = 0.7

    @tidy
    def scan(self, files: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``path``, ``license``, ``basis``, ``cosine`` and ``found_in``.

        ``basis`` is ``license_file``, ``header``, ``inherited`` or ``none`` (with null match columns).
        Headers can appear anywhere in the text. The most similar match wins; ties go to the last license by name.
        A file with null or empty text can only inherit. One with a null path neither inherits nor propagates.
        A license file that matches no template blocks inheritance: its directory is not assumed to be
        covered by an ancestor's license. Every input row produces a result, including duplicates.
        """
        weights = self._template_weights(files.sparkSession)
        is_license_file = F.coalesce(
            F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
        )
        passages = self._passages(F.col("text"), is_license_file, weights).alias(
            "passages"
        )
        df = checkpoint_to_storage(
            files.select(
                "doc_id", "path", is_license_file.alias("is_license_file"), passages
            )
        )
        df = df.withColumn(
            "notice", F.unhex(F.md5(F.to_json(F.struct("is_license_file", "passages"))))
        )
        with_passages = df.where(F.size("passages") > 0)
        without_passages = df.where(F.size("passages") == 0)
        best_matches = self._best_matches(with_passages, weights)
        matched = salted_lookup_join(
            with_passages.drop("passages"), best_matches, ["notice"], "doc_id", "left"
        )
        scanned = checkpoint_to_storage(matched).unionByName(
            without_passages.drop("passages"), allowMissingColumns=True
        )

        scanned = scanned.withColumn("directory", _directory_segments(F.col("path")))
        inherited = salted_lookup_join(
            scanned,
            _resolve_inherited_licenses(scanned),
            ["directory"],
            "doc_id",
            "left",
        )
        resolved_match = F.coalesce(
            F.col("match").withField("found_in", F.col("path")), "passed_on"
        )
        basis = (
            F.when(F.isnotnull("match") & F.col("is_license_file"), "license_file")
            .when(F.isnotnull("match"), "header")
            .when(F.isnotnull("passed_on"), "inherited")
            .otherwise("none")
        )
        fields = {
            name: resolved_match[name] for name in ("license", "cosine", "found_in")
        }
        return inherited.withColumns(fields | {"basis": basis}).select(
            "doc_id", "path", "license", "basis", "cosine", "found_in"
        )

    def _passages(
        self, text: Column, is_license_file: Column, weights: DataFrame
    ) -> Column:
        """Return the lines and paragraphs that may reach ``min_cosine``, plus the full text of a license file."""
        vectors: dict[int, dict[str, float]] = {}
        idf_by_term: dict[str, float] = {}
        for row in weights.collect():
            vectors.setdefault(row["template"], {})[row["term"]] = row["weight"]
            idf_by_term[row["term"]] = row["idf"]
        templates = list(vectors.values())
        threshold = self.min_cosine - _EPSILON
        prefilter_terms = _bulk_literal(
            _select_prefilter_terms(templates, threshold), "array<string>"
        )

        def may_match(terms: Column) -> Column:
            return F.arrays_overlap(terms, prefilter_terms) & _may_reach_threshold(
                terms, templates, idf_by_term, threshold
            )

        passages = F.array_distinct(
            F.concat(F.split(text, "\n"), F.split(text, _PARAGRAPH_BREAK_PATTERN))
        )
        passages = F.filter(
            passages,
            lambda passage: F.exists(F.array(_extract_terms(passage)), may_match),
        )
        passages = F.when(
            F.arrays_overlap(_extract_terms(text), prefilter_terms), passages
        ).otherwise(F.array())
        return F.when(
            is_license_file & F.isnotnull(text), F.array_union(passages, F.array(text))
        ).otherwise(passages)

    def _best_matches(self, df: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the best ``match`` for each distinct ``notice``, which identifies a list of passages."""
        notices = df.dropDuplicates(["notice"])
        passages = notices.select(
            "notice",
            "is_license_file",
            F.posexplode("passages").alias("number", "passage"),
        )
        passage = F.col("passage")
        is_explicit = (
            F.col("is_license_file")
            | passage.rlike(f"(?i){self.cues}")
            | passage.rlike(_ACRONYM_ONLY_PATTERN)
        )
        keys = ["notice", "number", "is_explicit"]
        frequencies = _term_frequencies(
            passages.withColumn("is_explicit", is_explicit), keys
        )
        idf_lookup = weights.select("term", "idf").distinct()
        weight = F.col("tf") * F.coalesce("idf", F.lit(1.0))
        weighted = frequencies.join(F.broadcast(idf_lookup), "term", "left")
        vectors = weighted.select(
            *keys, "term", _l2_normalise(weight, keys).alias("own")
        )
        cosine = F.round(F.sum(F.col("own") * F.col("weight")), 9)
        similarities = (
            vectors.join(F.broadcast(weights), "term")
            .groupBy(*keys, "template", "license")
            .agg(cosine.alias("cosine"), F.count("*").alias("shared"))
            .where(
                (F.col("cosine") >= self.min_cosine)
                & (F.col("is_explicit") | (F.col("shared") > 1))
            )
        )
        is_strong = ~F.col("license").isin(*WEAK_LICENSES)
        match = F.struct(is_strong.alias("is_strong"), "cosine", "license")
        return similarities.groupBy("notice").agg(F.max(match).alias("match"))

    def _template_weights(self, spark: SparkSession) -> DataFrame:
        """Build L2-normalised TF-IDF vectors for all templates, adding an SPDX tag template for each license."""
        variants = [
            (name, passage)
            for name, passages in self.templates.items()
            for passage in (*passages, f"SPDX-License-Identifier: {name}")
        ]
        records = [
            {"template": template_id, "license": name, "passage": passage}
            for template_id, (name, passage) in enumerate(variants)
        ]
        templates = create_small_dataframe(
            spark, records, StructType.fromDDL(_TEMPLATE_SCHEMA)
        ).coalesce(1)
        doc_frequency = F.count("*").over(Window.partitionBy("term"))
        terms = _term_frequencies(templates, ["template", "license"])
        terms = terms.withColumn("idf", 1 + F.log(len(variants) / doc_frequency))
        return checkpoint_to_storage(
            terms.withColumn(
                "weight", _l2_normalise(F.col("tf") * F.col("idf"), ["template"])
            )
        )


def _select_prefilter_terms(
    templates: list[dict[str, float]], threshold: float
) -> list[str]:
    """Select terms such that a passage needs at least one to reach ``threshold`` against any template.

    Cosine similarity is bounded by the norm of the template vector over the shared terms. Each template
    can therefore omit its most common and lowest-weight terms while their norm stays below the threshold.
    """
    common_word_ranks = {
        word: index - len(COMMON_WORDS) for index, word in enumerate(COMMON_WORDS)
    }
    prefilter_terms = set()
    for template in templates:
        norm = 0.0
        for _, weight, term in sorted(
            (common_word_ranks.get(term, 0), weight, term)
            for term, weight in template.items()
        ):
            norm = math.hypot(norm, weight)
            if norm >= threshold:
                prefilter_terms.add(term)
    return sorted(prefilter_terms)


def _may_reach_threshold(
    terms: Column,
    templates: list[dict[str, float]],
    idf_by_term: dict[str, float],
    threshold: float,
) -> Column:
    """Check an upper bound on cosine similarity against ``threshold``, counting out-of-vocabulary terms once each."""
    entries = {
        term: {
            "idf": idf,
            "weights": [template.get(term, 0.0) for template in templates],
        }
        for term, idf in idf_by_term.items()
    }
    term_lookup = _bulk_literal(
        entries, "map<string, struct<idf: double, weights: array<double>>>"
    )

    def get_term_weights(term: Column) -> Column:
        tf = 1 + F.log(F.size(terms) - F.size(F.array_remove(terms, term)))
        return F.struct(tf.alias("tf"), term_lookup[term].alias("entry"))

    def accumulate(acc: Column, term: Column) -> Column:
        tf_idf = term["tf"] * term["entry"]["idf"]
        products = F.zip_with(
            acc["products"],
            term["entry"]["weights"],
            lambda total, weight: total + tf_idf * weight,
        )
        return F.struct(
            products.alias("products"),
            (acc["square"] + tf_idf * tf_idf).alias("square"),
        )

    known_terms = F.transform(
        F.array_intersect(F.map_keys(term_lookup), terms), get_term_weights
    )
    n_unknown = F.size(
        F.array_except(
            terms, _bulk_literal([*idf_by_term, *FRAMING_WORDS], "array<string>")
        )
    ).cast("double")
    initial = F.struct(
        F.array_repeat(F.lit(0.0), len(templates)).alias("products"),
        n_unknown.alias("square"),
    )
    return F.aggregate(
        known_terms,
        initial,
        accumulate,
        lambda acc: F.array_max(acc["products"]) >= threshold * F.sqrt(acc["square"]),
    )


def _bulk_literal(value: list | dict, schema: str) -> Column:
    """Build a collection literal that is sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _term_frequencies(passages: DataFrame, keys: list[str]) -> DataFrame:
    terms = F.explode(_extract_terms(F.col("passage"))).alias("term")
    filtered_terms = passages.select(*keys, terms).where(
        ~F.col("term").isin(*FRAMING_WORDS)
    )
    return filtered_terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _l2_normalise(weight: Column, vector_keys: list[str]) -> Column:
    return weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*vector_keys))
    )


def _directory_segments(path: Column) -> Column:
    """Split a path into directory names, ignoring repeated or leading slashes and ``.`` segments."""
    return F.filter(
        F.split(F.regexp_replace(path, r"(^|/)[^/]*+\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each ``directory`` with the match (``passed_on``) from its nearest ancestor that has a license file."""
    declared = files.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared = declared.agg(
        F.max(F.col("match").withField("found_in", F.col("path"))).alias("passed_on")
    )
    directories = files.select("directory").where(F.isnotnull("directory")).distinct()
    depths = directories.select(
        "directory", F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    ancestor_licenses = salted_lookup_join(
        ancestors, declared, ["ancestor"], "directory"
    )
    return ancestor_licenses.groupBy("directory").agg(
        F.max_by("passed_on", "depth").alias("passed_on")
    )
