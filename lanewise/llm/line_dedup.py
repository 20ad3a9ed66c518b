"""Deleting repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a shortest run that is worth deleting: enough lines, or fewer lines with enough words. The
line with the least hash in each window is a fingerprint. That choice depends on the window's content
alone, so two copies of a run are guaranteed to share a fingerprint at the same place. The positions of
each fingerprint are joined, and the matches are extended both ways, up to the length of a window.

A fingerprint may occur in a third of all documents, so its positions are never paired up. They are
grouped by what each extension reads, and all but the first of a group are repeats. Overlapping repeats
add up to the longer runs. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.execution import evaluate_once
from lanewise.llm.runtime import checkpoint_to_storage, tidy
from lanewise.llm.words import word_count
from lanewise.operators.relational import null_safe_join, with_group_aggregates

# Rows that share an id are told apart by a hash of their text.
_DOCUMENT_KEY = ("doc_id", "version")
# Copies of a text differ in their ids, and rows without an id in their texts, so salts come from both.
_SALT_EXPR = "struct(doc_id, version)"


@dataclass(frozen=True)
class LineDedup:
    """Deletes every run of ``min_lines`` lines or ``min_words`` words that has occurred before.

    Before means in a document with a lesser id, null first, or higher up in the same text. Lines are
    compared without the white space around them. Blank lines are skipped when matching, and go only
    from inside a deleted run. Identical rows are one document and all get the same result; rows with
    one id and different texts are separate documents in a fixed order. Where a text is shortened, the
    ``length_column`` is brought up to date if there is one.
    """

    min_lines: int = 3
    min_words: int = 50
    length_column: str = "n_chars"

    def __post_init__(self) -> None:
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("a run needs at least one line and one word")

    @tidy
    def repeated_lines(self, documents: DataFrame) -> DataFrame:
        """For each document with repeats: its ``doc_id``, ``version`` and ``repeated`` line numbers."""
        fingerprints = checkpoint_to_storage(self._fingerprints(documents))
        matched = with_group_aggregates(
            fingerprints, ["fingerprint"], _SALT_EXPR, {"n": F.count("*")}, "n > 1"
        )
        extended = checkpoint_to_storage(self._extend(matched))
        place = F.struct(*_DOCUMENT_KEY, "first_line")
        compared = with_group_aggregates(
            extended, ["content"], _SALT_EXPR, {"earliest": F.min(place)}
        )
        repeats = compared.where(place != F.col("earliest"))
        lines = repeats.select(
            *_DOCUMENT_KEY,
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        return lines.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("line")).alias("repeated")
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Every row with the repeats cut from its ``text``, and the ``removed_lines``, counted from 0.

        Null and empty texts stay as they are, and a text that only repeats others becomes empty.
        """
        rows = self._rewritten(documents.drop("removed_lines"))
        return rows.select(
            "row.*",
            F.coalesce("repeated", F.array().cast("array<int>")).alias("removed_lines"),
        )

    def keep_new_text(self, documents: DataFrame) -> DataFrame:
        """Like ``deduplicate`` without the added column, and without the documents left with no words."""
        rows = self._rewritten(documents)
        return rows.where(F.isnull("repeated") | F.col("row.text").rlike(r"\S")).select(
            "row.*"
        )

    def _rewritten(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(
            "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
        )
        repeats = self.repeated_lines(documents)
        marked = null_safe_join(
            rows, repeats.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
        )
        split = evaluate_once(
            marked,
            {"lines": F.when(F.isnotnull("repeated"), F.split("row.text", "\n"))},
        )
        kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
        shortened = F.array_join(
            F.transform(kept, lambda number: F.get("lines", number)), "\n"
        )
        text = F.when(F.isnull("repeated"), F.col("row.text")).otherwise(shortened)
        rewritten = evaluate_once(split, {"new_text": text})
        row = F.col("row").withField("text", F.col("new_text"))
        if self.length_column in documents.columns:
            length = F.length("new_text").cast(
                documents.schema[self.length_column].dataType
            )
            row = F.when(F.isnull("repeated"), row).otherwise(
                row.withField(self.length_column, length)
            )
        return rewritten.select(row.alias("row"), "repeated")

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        """A row per line that is the least of a window, with the lines ``around`` it and its place there."""

        def describe(line: Column, number: Column) -> Column:
            digest = F.unhex(F.md5(F.btrim(line, F.lit(" \t\r\x0b\x0c"))))
            return F.struct(
                number.alias("number"),
                word_count(line).alias("words"),
                digest.alias("digest"),
            )

        def with_context(place: Column) -> Column:
            before = F.least(place, F.lit(self._reach - 1))
            return F.struct(
                F.get("lines", place)["digest"].alias("fingerprint"),
                F.slice("lines", place - before + 1, before + self._reach).alias(
                    "around"
                ),
                before.alias("centre"),
            )

        described = F.transform(F.split("text", "\n"), describe)
        rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
        rows = evaluate_once(
            rows, {"lines": F.filter(described, lambda line: line["words"] > 0)}
        )
        minima = F.array_distinct(
            F.array_compact(
                F.transform("lines", lambda _, start: self._least_from(start))
            )
        )
        return rows.select(*_DOCUMENT_KEY, F.inline(F.transform(minima, with_context)))

    @property
    def _reach(self) -> int:
        """The longest run that needs comparing. Two lines at least, to cover the blank ones between."""
        return max(self.min_lines, 2)

    def _least_from(self, start: Column) -> Column:
        """The place of the least hash in the window from ``start`` on; null if the text ends first."""
        words, choices = F.lit(0), []
        for size in range(1, self.min_lines + 1):
            words = words + F.get("lines", start + size - 1)["words"]
            digests = F.slice("lines", start + 1, size)["digest"]
            least = (
                start + F.array_position(digests, F.array_min(digests)).cast("int") - 1
            )
            choices.append(
                F.when(words >= (self.min_words if size < self.min_lines else 0), least)
            )
        return F.coalesce(*choices)

    def _extend(self, matched: DataFrame) -> DataFrame:
        """Extend each matched position both ways: a row per run worth deleting, with its ``content``."""
        extents = [
            F.struct(F.lit(back).alias("back"), F.lit(size).alias("size"))
            for size in range(1, self._reach + 1)
            for back in range(size)
        ]
        runs = (
            matched.select("*", F.inline(F.array(*extents)))
            .where("back <= centre AND centre - back + size <= size(around)")
            .selectExpr(
                *_DOCUMENT_KEY, "size", "slice(around, centre - back + 1, size) AS run"
            )
        )
        words = F.aggregate(
            "run.words", F.lit(0).cast("bigint"), lambda total, count: total + count
        )
        digests = F.aggregate(
            "run.digest", F.lit(b""), lambda so_far, digest: F.concat(so_far, digest)
        )
        return runs.where(
            (F.col("size") >= self.min_lines) | (words >= self.min_words)
        ).select(
            *_DOCUMENT_KEY,
            F.unhex(F.md5(digests)).alias("content"),
            F.array_min("run.number").alias("first_line"),
            F.array_max("run.number").alias("last_line"),
        )
