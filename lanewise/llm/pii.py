"""Sanitising personal data: identifiers, and the terms that would give them away.

Masking an address is of little use if a rare name beside it tells whose it was. Following Sánchez and
Batet (2016), each identifier is a protected entity with the information content ``-log p(entity)``. A
term discloses the share ``PMI(entity, term) / -log p(entity)`` of it, which is 1 if the term occurs only
with that entity. The probabilities are document counts over the whole corpus. A term that discloses
much is generalised to its class, and one that discloses nearly everything is removed.

Only built-in functions are used. The terms of a text are all its words outside its identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.execution import evaluate_once
from lanewise.llm import identifiers
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.operators.relational import salted_lookup_join

SPAN_KINDS = (*(kind.name for kind in identifiers.IDENTIFIER_TYPES), "term")

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BITMAP_SLOTS = 1 << 18


@dataclass(frozen=True)
class PiiSanitiser:
    """Finds identifiers, and the terms that reveal them, in all documents.

    A term and an entity co-occur in every text that holds both, however far apart. That is
    evidence once it happens in ``min_support`` different texts. One is the cautious setting: a term that
    the corpus has nowhere but with one address, as a surname may be, singles that address out.
    From a disclosure of ``generalise_from`` a term is generalised, and from ``remove_from`` removed.
    In a document without an identifier, the evidence must also come from ``min_support_elsewhere``
    different texts, as any rare word may meet an address once by chance. Without ``everywhere``, such
    documents are not searched.
    """

    min_support: int = 1
    generalise_from: float = 0.9
    remove_from: float = 0.99
    everywhere: bool = True
    min_support_elsewhere: int = 2

    def find(self, documents: DataFrame) -> DataFrame:
        """Each row's ``doc_id`` and ``spans``, ordered by ``start`` and then as in ``SPAN_KINDS``.

        A span has its ``kind``, its ``start`` and exclusive ``end`` in code points, and a ``replacement``.
        Spans of different kinds may overlap. Texts are searched whole; null and empty ones have no spans.
        Every row gets a result, also one whose id is null or repeated.
        """
        rows = documents.select("doc_id", _text_hash().alias("version"))
        return self._with_spans(rows, documents).select("doc_id", "spans")

    def sanitise(self, documents: DataFrame) -> DataFrame:
        """Every row with its spans replaced in ``text``, and with those ``spans`` of the original.

        Overlapping spans are replaced together, by the replacement of the first.
        """
        row = F.struct("*").alias("row")
        rows = documents.drop("spans").select(
            "doc_id", _text_hash().alias("version"), row
        )
        has_spans = F.size("spans") > 0
        letters = F.when(has_spans, F.split("row.text", ""))
        split = evaluate_once(self._with_spans(rows, documents), {"letters": letters})

        def up_to(span: Column, covered: Column) -> Column:
            return F.when(
                span["start"] >= covered,
                F.concat(_slice_text(covered, span["start"]), span["replacement"]),
            )

        rest = _slice_text(F.array_max("spans.end"), F.size("letters"))
        text = F.when(
            has_spans, F.concat_ws("", F.zip_with("spans", "covered", up_to), rest)
        )
        rewritten = F.col("row").withField("text", text.otherwise(F.col("row.text")))
        return split.select(F.inline(F.array(rewritten)), "spans")

    def revealing_terms(self, documents: DataFrame) -> DataFrame:
        """Each lower-cased ``term`` that must not stay as it is, with its greatest ``disclosure``."""
        return self._revealing_terms(
            *_extract_texts_and_mentions(documents), documents.count()
        ).select("term", "disclosure")

    def _with_spans(self, rows: DataFrame, documents: DataFrame) -> DataFrame:
        """Add ``spans``, and for each how far the text is ``covered`` by the spans before it."""
        joined = salted_lookup_join(
            rows, self._spans_by_text(documents), ["version"], "doc_id", "left"
        )
        return joined.withColumns(
            {
                "spans": F.coalesce("listed.span", F.array()),
                "covered": F.col("listed.covered"),
            }
        )

    @tidy
    def _spans_by_text(self, documents: DataFrame) -> DataFrame:
        texts, mentions = _extract_texts_and_mentions(documents)
        searched = texts if self.everywhere else texts.where("has_identifier")
        terms = checkpoint_to_storage(
            self._revealing_terms(texts, mentions, documents.count())
        )
        kind = F.get(F.lit(list(SPAN_KINDS)), "rank")
        masked = mentions.withColumn(
            "replacement", F.concat(F.lit("["), F.upper(kind), F.lit("]"))
        )
        spans = self._term_spans(searched, terms)
        spans = spans.unionByName(masked.select(*spans.columns)).withColumn(
            "covered", _max_previous_span_end()
        )

        span = F.struct(kind.alias("kind"), "start", "end", "replacement").alias("span")
        listed = F.sort_array(
            F.collect_list(F.struct("start", "rank", span, "covered"))
        )
        return spans.groupBy("version").agg(listed.alias("listed"))

    def _revealing_terms(
        self, texts: DataFrame, mentions: DataFrame, n_documents: int
    ) -> DataFrame:
        def disclosure(n_both: Column, n_entity: Column) -> Column:
            # One more document than there are keeps the information of an entity that is everywhere above 0.
            return 1 - F.log(F.col("n_term") / n_both) / F.log(
                (n_documents + 1) / n_entity
            )

        entities = _entities_by_text(mentions)
        words = texts.withColumn("term", F.explode(_extract_terms(F.col("text"))))
        held = checkpoint_to_storage(
            words.where("has_identifier").select("version", "copies", "term")
        )
        n_held = F.sum(F.when(F.col("has_identifier"), F.col("copies"))).alias("n_held")
        terms = (
            _prefilter_by_bitmap(words, held, "term")
            .groupBy("term")
            .agg(F.sum("copies").alias("n_term"), n_held)
        )
        # At best, an entity is in all of a term's documents that have an identifier, and in no other.
        n_best = F.least("n_held", F.lit(entities.agg(F.max("n_entity")).first()[0]))
        can_reveal = F.isnotnull("n_held") & (
            disclosure(n_best, n_best) >= self.generalise_from
        )
        terms = checkpoint_to_storage(terms.where(can_reveal).drop("n_held"))
        # A pair shares at most the documents of its rarer half. If even that is too few, it needs no counting.
        can_pass = (
            disclosure(F.least("n_term", "n_entity"), F.col("n_entity"))
            >= self.generalise_from
        )
        pairs = (
            salted_lookup_join(
                _prefilter_by_bitmap(held, terms, "term"), terms, ["term"], "version"
            )
            .join(entities, "version")
            .where(can_pass)
            .groupBy("entity", "n_entity", "term", "n_term")
            .agg(F.sum("copies").alias("n_both"), F.count("*").alias("support"))
            .withColumn("disclosure", disclosure(F.col("n_both"), F.col("n_entity")))
            .where(
                (F.col("support") >= self.min_support)
                & (F.col("disclosure") >= self.generalise_from)
            )
        )
        elsewhere = F.when(
            F.col("support") >= self.min_support_elsewhere, F.col("disclosure")
        )
        return pairs.groupBy("term").agg(
            F.max("disclosure").alias("disclosure"), F.max(elsewhere).alias("elsewhere")
        )

    def _term_spans(self, texts: DataFrame, terms: DataFrame) -> DataFrame:
        held = texts.select(
            "version",
            "has_identifier",
            F.explode(_extract_terms(F.col("text"))).alias("term"),
        )
        inside = _prefilter_by_bitmap(held.where("has_identifier"), terms, "term")
        elsewhere = _prefilter_by_bitmap(
            held.where("NOT has_identifier"),
            terms.where(F.isnotnull("elsewhere")),
            "term",
        )
        held = salted_lookup_join(
            checkpoint_to_storage(inside.unionByName(elsewhere.distinct())),
            terms,
            ["term"],
            "version",
        )
        disclosure = F.when(F.col("has_identifier"), F.col("disclosure")).otherwise(
            F.col("elsewhere")
        )
        listed = F.map_from_entries(F.collect_list(F.struct("term", disclosure)))
        risky = checkpoint_to_storage(
            held.where(F.isnotnull(disclosure))
            .groupBy("version")
            .agg(listed.alias("risky"))
        )
        rated = F.transform(
            identifiers.extract_matches(F.col("text"), _TERM_PATTERN),
            lambda word: word.withField(
                "disclosure", F.try_element_at("risky", F.lower(word["value"]))
            ),
        )
        affected = _prefilter_by_bitmap(
            texts.select("version", "text"), risky, "version"
        ).dropDuplicates(["version"])
        words = affected.join(risky, "version").select("version", F.posexplode(rated))
        found = _with_match_offsets(
            words.select("*", "col.value", "col.disclosure"), ["version"]
        ).where(F.isnotnull("disclosure"))
        value = F.col("value")
        replacement = (
            F.when(F.col("disclosure") >= self.remove_from, "")
            .when(value.rlike(r"^\p{N}+$"), "[NUMBER]")
            .when(value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[TERM]")
        )
        rank = F.lit(SPAN_KINDS.index("term")).alias("rank")
        return found.select(
            "version", rank, "start", "end", replacement.alias("replacement")
        )


def _text_hash() -> Column:
    """What a text is known by. Spans depend on the text alone, so its copies are searched once."""
    return F.unhex(F.md5("text"))


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    texts = documents.groupBy(_text_hash().alias("version"))
    return texts.agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def _extract_texts_and_mentions(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All texts with their identifiers blanked out, and those identifiers.

    Only texts that hold an identifier are shuffled, to be folded into one row for all their ``copies``.
    """
    is_hinted = F.col("text").rlike(identifiers.PREFILTER_PATTERN)
    hinted = checkpoint_to_storage(
        documents.where(is_hinted).select(
            "text", identifiers.contains_identifier(F.col("text")).alias("holds")
        )
    )
    # Not settled, so that the windows and the join by version reuse the shuffle that folds the copies.
    holding = _deduplicate_texts(hinted.where("holds"))
    mentions = _extract_mentions(holding)
    others = (
        documents.where(~is_hinted)
        .select("text")
        .union(hinted.where("NOT holds").select("text"))
    )
    others = others.withColumns(
        {"version": _text_hash(), "copies": F.lit(1), "has_identifier": F.lit(False)}
    )
    return _mask_identifiers(holding, mentions).unionByName(others), mentions


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each identifier in each distinct text, with its place and its ``entity``."""
    kinds = texts.select(
        "version", "copies", F.inline(identifiers.extract_candidates(F.col("text")))
    )
    found = kinds.select(
        "version", "copies", F.col("kind").alias("rank"), F.posexplode("matches")
    )
    rank, value = F.col("rank"), F.col("value")
    found = found.select("*", "col.value").where(F.isnotnull("value"))
    found = evaluate_once(found, {"is_valid": identifiers.is_valid(rank, value)})
    valid = _with_match_offsets(found, ["version", "rank"]).where("is_valid")
    entity = identifiers.normalise_identifier(rank, value).alias("entity")
    return checkpoint_to_storage(
        valid.select("version", "copies", "rank", "start", "end", entity)
    )


def _mask_identifiers(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Overwrite the identifiers of texts that have some with spaces, so that words keep their places."""
    listed = F.sort_array(F.collect_list(F.struct("start", "rank", "end", "covered")))
    places = (
        mentions.withColumn("covered", _max_previous_span_end())
        .groupBy("version")
        .agg(listed.alias("places"))
    )
    split = evaluate_once(
        texts.join(places, "version"), {"letters": F.split("text", "")}
    )

    def through(place: Column) -> Column:
        width = place["end"] - F.greatest(place["start"], place["covered"])
        return F.concat(
            _slice_text(place["covered"], place["start"]),
            F.repeat(F.lit(" "), width.cast("int")),
        )

    rest = _slice_text(F.array_max("places.end"), F.size("letters"))
    text = F.concat_ws("", F.transform("places", through), rest)
    return checkpoint_to_storage(
        split.select("version", "copies", text.alias("text"))
    ).withColumn("has_identifier", F.lit(True))


def _entities_by_text(mentions: DataFrame) -> DataFrame:
    """Each text's entities, with the number ``n_entity`` of their documents.

    Entities that occur in the very same texts are disclosed alike, so one stands for them all. A long
    list of addresses is then paired with its words once.
    """
    held = mentions.select("entity", "version", "copies").distinct()
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(half), "version")) for half in range(2))
    )
    entities = held.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), digest.alias("texts")
    )
    chosen = (
        entities.groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return checkpoint_to_storage(
        salted_lookup_join(held.drop("copies"), chosen, ["entity"], "version")
    )


def _prefilter_by_bitmap(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``table``, and some others. A bitmap of fixed size spares the rest a shuffle."""
    slot = F.pmod(F.xxhash64(key), F.lit(_BITMAP_SLOTS)).alias("slot")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key), F.lit(64))
    )
    bitmap = table.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    slotted = rows.select("*", slot).join(F.broadcast(bitmap), "slot")
    return slotted.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def _max_previous_span_end() -> Column:
    """How far a text is covered by the spans before the row's own."""
    earlier = (
        Window.partitionBy("version")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.max("end").over(earlier), F.lit(0))


def _slice_text(start: Column, end: Column) -> Column:
    size = F.greatest(end - start, F.lit(0))
    return F.array_join(
        F.slice("letters", (start + 1).cast("int"), size.cast("int")), ""
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _with_match_offsets(matches: DataFrame, by: list[str]) -> DataFrame:
    """Replace the gaps of exploded ``matches_of`` with each match's ``start`` and ``end``."""
    measured = matches.withColumn(
        "advance", F.length("col.before") + F.length("value")
    ).drop("col")
    end = F.sum("advance").over(
        Window.partitionBy(*by).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    )
    return measured.withColumns({"start": end - F.length("value"), "end": end})
