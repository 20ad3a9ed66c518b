"""Tests for license scanning on a small synthetic file tree."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanewise.llm.license_templates import TEMPLATES
from lanewise.llm.licenses import LicenseScanner
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpora import make_df

FILE_SCHEMA = "doc_id bigint, path string, text string"
MIT_FILE = f"Copyright (c) 2020 Some One\nAll rights reserved.\n\n{TEMPLATES['MIT'][1]}\n\nNo warranty."
GPL_HEADER = """# tool.py
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

import os
"""


def test_files_use_own_license_or_inherit_from_nearest_directory(
    spark, assert_no_python
):
    cases = [
        ("repo/LICENSE", MIT_FILE, "MIT", "license_file", "repo/LICENSE"),
        ("repo/a.py", "print(1)", "MIT", "inherited", "repo/LICENSE"),
        ("/repo//./deep/er/b.py", None, "MIT", "inherited", "repo/LICENSE"),
        ("repo/tool.py", GPL_HEADER, "GPL-3.0", "header", "repo/tool.py"),
        (
            "repo/c.rs",
            "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
            "MPL-2.0",
            "header",
            "repo/c.rs",
        ),
        (
            "repo/lib/copying.md",
            "Apache License\nVersion 2.0, January 2004",
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("repo/lib/x/d.py", "", "Apache-2.0", "inherited", "repo/lib/copying.md"),
        (
            "repo/library/e.py",
            "My driving licence ran out last week.",
            "MIT",
            "inherited",
            "repo/LICENSE",
        ),
        (
            "repo/vendor/LICENSE.txt",
            "Ask our lawyers before any use.",
            None,
            "none",
            None,
        ),
        ("repo/vendor/f.py", "pass", None, "none", None),
        (
            "other/g.md",
            "word\n" * 100_000 + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        (
            "other/h.md",
            "Text.\nAll rights reserved.",
            "LicenseRef-All-Rights-Reserved",
            "header",
            None,
        ),
        ("other/i.md", "Released under the MIT License.", "MIT", "header", None),
        (None, "Released under the MIT License.", "MIT", "header", None),
        (None, None, None, "none", None),
    ]
    rows = [(i or None, path, text, "x") for i, (path, text, *_) in enumerate(cases)]
    expected = [
        (i or None, path, name, basis, (found_in or path) if name else None)
        for i, (path, _, name, basis, found_in) in enumerate(cases)
    ]
    result = LicenseScanner().scan(
        make_df(spark, [*rows, rows[0], rows[1]], f"{FILE_SCHEMA}, license string")
    )
    assert_same_rows(result.drop("cosine"), [*expected, expected[0], expected[1]])
    assert_no_python(result)


def test_cosine_matches_reference_tfidf_and_root_license_applies_to_all_files(spark):
    templates = {"A": ("red licence for red things",), "B": ("blue licence",)}
    passage = "licence for red red red boats"

    def count_terms(text):
        return Counter(re.findall("[a-z]+", text.lower()))

    corpus = [
        count_terms(text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]

    def compute_normalized_tfidf(text):
        doc_freq = {
            term: sum(term in doc for doc in corpus) or len(corpus)
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(tf)) * (1 + math.log(len(corpus) / doc_freq[term]))
            for term, tf in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_normalized_tfidf(templates["A"][0]).get(term, 0)
        for term, weight in compute_normalized_tfidf(passage).items()
    )
    files = make_df(spark, [(1, "LICENSE", passage), (2, "a/b/c", "x")], FILE_SCHEMA)
    for row in collect_dicts(LicenseScanner(templates).scan(files)):
        assert (row["license"], row["cosine"], row["found_in"]) == (
            "A",
            pytest.approx(cosine),
            "LICENSE",
        )


def test_detects_notices_without_license_keyword_and_ignores_incidental_matches(spark):
    cases = [
        ("LICENSE", "mit", "MIT", "license_file"),
        (
            "a.md",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            "header",
        ),
        ("b.md", "Some text.\nReleased under CC BY-NC 4.0.", "CC-BY-NC-4.0", "header"),
        ("c.md", "CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0", "header"),
        ("d.md", "Content is available under CC BY-SA 4.0.", "CC-BY-SA-4.0", "header"),
        ("data/LICENSE", "CC\n\nBY\n\nNC\n\n4.0", "CC-BY-NC-4.0", "license_file"),
        ("data/e.csv", "1,2", "CC-BY-NC-4.0", "inherited"),
        ("f.md", "## Terms\n\n* ISC", "ISC", "header"),
        ("data/g.md", "Komm doch mit.", "CC-BY-NC-4.0", "inherited"),
        ("data/h.md", "mit", "CC-BY-NC-4.0", "inherited"),
    ]
    files = make_df(
        spark,
        [(i, path, text) for i, (path, text, *_) in enumerate(cases)],
        FILE_SCHEMA,
    )
    expected = [(path, name, basis) for path, _, name, basis in cases]
    assert_same_rows(
        LicenseScanner().scan(files).select("path", "license", "basis"), expected
    )


def test_passage_prefilter_has_no_false_negatives(spark):
    class ExhaustiveScanner(LicenseScanner):
        def _passages(self, text, *_):
            return F.array(text)

    # Synthetic notices: words sampled from each template, mixed with unrelated words.
    rng = random.Random(5)
    word_pools = [
        [*passage.split(), "boat", "red"]
        for passages in TEMPLATES.values()
        for passage in passages
    ]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, len(words))))
        for words in word_pools * 30
    ]
    files = make_df(
        spark, [(i, f"f{i}", text) for i, text in enumerate(texts)], FILE_SCHEMA
    )
    assert_same_rows(
        LicenseScanner().scan(files), collect_tuples(ExhaustiveScanner().scan(files))
    )


def test_every_template_matches_its_own_license(spark):
    cases = [
        (name, passage) for name, passages in TEMPLATES.items() for passage in passages
    ]
    files = make_df(
        spark, [(i, f"f{i}", text) for i, (_, text) in enumerate(cases)], FILE_SCHEMA
    )
    expected = [(i, name) for i, (name, _) in enumerate(cases)]
    assert_same_rows(LicenseScanner().scan(files).select("doc_id", "license"), expected)
    assert LicenseScanner().scan(files.limit(0)).count() == 0
