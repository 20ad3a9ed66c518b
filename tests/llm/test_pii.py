"""PII detection and redaction, checked against plain regexes. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from lanewise.llm import queries
from lanewise.llm.pii import PiiSanitiser
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.costs import collect_operator_metrics
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, read_stored_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def identifiers_in(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_pii_spans(row):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] != "term"
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        "a@b.c",
        "x.y+z@example.com",
        "@",
        ".",
        "-",
        " ",
        " ",
        "😀",
        "é",
        "\n",
        "_",
        "7",
        "+",
        "(",
        "q",
    ]
    fragments += [
        "10.0.0.1",
        "1.2.3.256",
        "0001.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(1500)
    ]
    actual = collect_dicts(PiiSanitiser().find(make_df(spark, list(enumerate(texts)))))
    assert {row["doc_id"]: get_pii_spans(row) for row in actual} == dict(
        enumerate(map(identifiers_in, texts))
    )


def test_query_returns_counts_and_digests_without_python_udfs(
    spark, sample_data, assert_no_python
):
    expected = []
    for doc_id, text in read_stored_rows(sample_data, "documents", "doc_id", "text"):
        spans = identifiers_in(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                bool(spans),
            )
        )
    result_df = queries.personal_data(spark, sample_data)
    assert_same_rows(
        [(*row[:-1], bool(row[-1])) for row in collect_tuples(result_df)], expected
    )
    assert_no_python(result_df)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " a@b.c",
        "1 " * 150_000,
        "a@" + "b." * 100_000,
        "10.0.0.1, " * 20_000,
    ]
    actual = sorted(
        collect_dicts(PiiSanitiser().sanitise(make_df(spark, list(enumerate(texts))))),
        key=lambda row: row["doc_id"],
    )
    assert [get_pii_spans(row) for row in actual[:3]] == [
        [("email", 300_001, 300_006)],
        [],
        [("email", 0, 200_001)],
    ]
    assert actual[3]["text"] == "[IP], " * 20_000


def make_identifying_terms_corpus():
    """Build texts where "Quillon" always and "4471" usually co-occur with one email. Other words are common."""
    pii_texts = [
        f"Ask Quillon in room 4471 at qv@example.org on day {word}"
        for word in "abcdefghi"
    ]
    return [
        *pii_texts,
        "4471 is a number",
        *(f"ask in room at on day {word}" for word in "abcdefghij" * 20),
    ]


@pytest.mark.parametrize(
    ("min_support", "from_one_text"), [(1, [("zedwick", 1.0)]), (2, [])]
)
def test_disclosure_is_fraction_of_entity_information_content(
    spark, min_support, from_one_text
):
    texts = make_identifying_terms_corpus() + ["Zedwick at z@example.org"] * 5
    terms_df = PiiSanitiser(min_support=min_support).revealing_terms(
        make_df(spark, list(enumerate(texts)))
    )
    partial_disclosure = 1 - math.log(10 / 9) / math.log((len(texts) + 1) / 9)
    assert_same_rows(
        terms_df, [("quillon", 1.0), ("4471", partial_disclosure), *from_one_text]
    )


@pytest.mark.parametrize(
    ("everywhere", "elsewhere"),
    [(False, "4471 is a number"), (True, "[NUMBER] is a number")],
)
def test_identifying_terms_are_removed_or_generalised(spark, everywhere, elsewhere):
    texts = make_identifying_terms_corpus()
    sanitised_df = PiiSanitiser(everywhere=everywhere).sanitise(
        make_df(spark, list(enumerate(texts)))
    )
    expected = [
        f"Ask  in room [NUMBER] at [EMAIL] on day {word}" for word in "abcdefghi"
    ]
    assert_same_rows(
        sanitised_df.drop("spans"), list(enumerate([*expected, elsewhere, *texts[10:]]))
    )


def test_disclosure_ignores_distance_between_name_and_email(spark):
    filler = "and so on " * 30
    long_texts = [
        f"Quillon wrote {filler}{'!' * i} quillon@example.org" for i in range(9)
    ]
    texts = [
        *long_texts,
        "Quillon quillon@example.org",
        "quillon@example.org",
        *[f"wrote {filler}"] * 200,
    ]
    documents_df = make_df(spark, list(enumerate(texts)))
    assert_same_rows(PiiSanitiser().revealing_terms(documents_df), [("quillon", 1.0)])
    expected = [
        text.replace("Quillon", "").replace("quillon@example.org", "[EMAIL]")
        for text in texts
    ]
    assert_same_rows(
        PiiSanitiser().sanitise(documents_df).drop("spans"), list(enumerate(expected))
    )


def test_name_is_linked_to_card_despite_unrelated_number(spark):
    texts = ["Zedwick paid 25 with 4111 1111 1111 1111", *["paid 25 with cash"] * 20]
    assert_same_rows(
        PiiSanitiser().revealing_terms(make_df(spark, list(enumerate(texts)))),
        [("zedwick", 1.0)],
    )


def test_query_flags_name_but_not_coincidental_word_when_email_is_absent(
    spark, tmp_path
):
    pii_texts = [f"Quillon qv@example.org{'!' * i}" for i in range(9)]
    texts = [
        "ask Quillon",
        "ask teapot",
        *pii_texts,
        *["teapot z@example.org"] * 9,
        *["ask"] * 200,
    ]
    make_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = {
        row["doc_id"]: row["spans"]
        for row in collect_dicts(queries.personal_data(spark, str(tmp_path)))
    }
    assert [spans[doc_id] for doc_id in (0, 1, 11, 20)] == [
        "term:4:11",
        "",
        "term:0:6,email:7:20",
        "",
    ]


def test_handles_overlapping_spans_null_ids_duplicates_and_column_collisions(spark):
    rows = [
        (None, "😀 me@10.0.0.1.net!", 1, 2),
        (1, "a@b.c", 3, 4),
        (1, "a@b.c", 3, 4),
        (2, None, 5, 6),
    ]
    documents_df = make_df(
        spark, rows, "doc_id bigint, text string, version int, spans int"
    )
    expected = [
        (None, "😀 [EMAIL]!", 1),
        (1, "[EMAIL]", 3),
        (1, "[EMAIL]", 3),
        (2, None, 5),
    ]
    assert_same_rows(PiiSanitiser().sanitise(documents_df).drop("spans"), expected)
    assert PiiSanitiser().sanitise(documents_df.limit(0)).count() == 0


def test_common_words_and_texts_with_non_pii_numbers_are_not_shuffled(
    spark, settings, monkeypatch
):
    common_text = " ".join(f"word{i}" for i in range(500))
    texts = [f"Name{n} {common_text} user{n}@example.org" for n in range(40)] + [
        f"{common_text}{'!' * n}" for n in range(400)
    ]
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_sizes(writer, *args, **options):
        shuffle_sizes.extend(
            collect_operator_metrics(writer._df, "Exchange", "dataSize")
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffle_sizes)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = PiiSanitiser().find(make_df(spark, list(enumerate(texts))))
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans)"),
        [(n, 2 if n < 40 else 0) for n in range(440)],
    )
    assert 0 < sum(shuffle_sizes) < sum(map(len, texts)) / 2


@pytest.mark.parametrize(
    ("threshold", "share_with_address"), [(0.9, 0.3), (0.5, 0.3), (0.9, 1)]
)
def test_finds_all_identifying_terms_with_nulls_and_duplicate_texts_and_ids(
    spark, threshold, share_with_address
):
    rng, doc_contents = random.Random(7), []
    for _ in range(200):
        person_id = int(rng.paretovariate(0.5))
        words = {
            f"name{person_id}",
            *(f"word{int(rng.paretovariate(0.4))}" for _ in range(5)),
        }
        emails = {
            f"user{person_id}@example.org",
            f"user{rng.choice([person_id, 2, 3])}@example.org",
        }
        doc_contents += [
            (words, emails if rng.random() < share_with_address else set())
        ] * rng.choice([1, 1, 3])
    texts = [" ".join(sorted(words | emails)) for words, emails in doc_contents] + [
        None,
        "",
        "@",
    ]
    doc_freq = Counter(
        term for words, emails in doc_contents for term in words | emails
    )
    cooccurrences = Counter(
        (word, email)
        for words, emails in doc_contents
        for word in words
        for email in emails
    )
    expected = {}
    for (word, email), count in cooccurrences.items():
        disclosure = 1 - math.log(doc_freq[word] / count) / math.log(
            (len(texts) + 1) / doc_freq[email]
        )
        if disclosure >= threshold:
            expected[word] = max(disclosure, expected.get(word, 0))
    documents_df = make_df(
        spark, [(i % 50 or None, text) for i, text in enumerate(texts)]
    )
    assert len(expected) > 10
    assert_same_rows(
        PiiSanitiser(generalise_from=threshold).revealing_terms(documents_df),
        list(expected.items()),
    )
