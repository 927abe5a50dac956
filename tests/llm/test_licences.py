"""Tests for licence matching and inheritance. Repositories and copyright holders are fictional."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

from pytest import approx

from tests.llm.corpus import generate_text, with_conflicting_columns
from weekahead.llm.licence_templates import PROPRIETARY, STANDARD_TEXTS, read_templates
from weekahead.llm.licences import UNKNOWN, scan_licences
from weekahead.sources.tables import create_small_df

MIT = "Released under the MIT License."
APACHE = "Apache License\nVersion 2.0, January 2004"


def run_licence_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    df = create_small_df(
        spark, rows, "doc_id long, repo string, path string, text string"
    )
    df = with_conflicting_columns(df, "licence notice place origin digest")
    return scan_licences(df, **options).orderBy("doc_id").collect()


def test_detects_notices_regardless_of_position_and_format(spark):
    def format_as_header(text):
        lines = [
            "Copyright (c) 2021 Ann Example. All rights reserved.",
            "",
            *textwrap.wrap(text),
        ]
        return "".join(f" * {line}\r\n" for line in lines) + "\r\nint main() {}"

    cases = [(format_as_header(text), licence) for licence, text in STANDARD_TEXTS]
    cases += [
        ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0"),
        (
            f"{generate_text(1, 100_000)}\nLicenced under CC BY-NC 4.0.\n{generate_text(2)}",
            "CC-BY-NC-4.0",
        ),
        ("Copyright 2020 Ann Example. Licensed under the MIT license.", "MIT"),
        ("All rights reserved.", PROPRIETARY),
        ("Researchers at MIT obtained a license to drive in 2.0 days.", None),
        *[(generate_text(3), None), ("", None), (None, None)],
    ]
    actual = run_licence_scan(spark, [("repo", "main.c", text) for text, _ in cases])
    assert [row.own_licence for row in actual] == [licence for _, licence in cases]


def test_files_inherit_licence_from_nearest_ancestor_in_same_repo(spark, as_if_large):
    expected_by_file = {
        ("a", "LICENSE", MIT): (["MIT"], "own", None),
        ("a", "src/deep/er/x.py", "x = 1"): (["MIT"], "inherited", ""),
        ("a", "src/license.py", "x = 1"): (["MIT"], "inherited", ""),
        ("a", "src/y.py", "# SPDX-License-Identifier: ISC"): (["ISC"], "own", None),
        ("a", "lib/LICENSE-APACHE.txt", APACHE): (["Apache-2.0"], "own", None),
        ("a", "lib/LICENSE-MIT", MIT): (["MIT"], "own", None),
        ("a", "/./lib//z/x.py", None): (["Apache-2.0", "MIT"], "inherited", "lib"),
        ("a", "library/x.py", ""): (["MIT"], "inherited", ""),
        ("a", "vendor/COPYING", "Ask us first."): ([UNKNOWN], "own", None),
        ("a", "vendor/x.py", ""): ([UNKNOWN], "inherited", "vendor"),
        ("b", "lib/x.py", ""): ([], "none", None),
        (None, "LICENSE", MIT): (["MIT"], "own", None),
        (None, "x.py", ""): ([], "none", None),
        ("a", None, ""): ([], "none", None),
        ("a", "", ""): ([], "none", None),
    }
    actual = run_licence_scan(spark, [*expected_by_file, *expected_by_file])
    expected = [*expected_by_file.values()] * 2
    assert [
        (row.licences, row.origin, row.inherited_from) for row in actual
    ] == expected


def test_similarity_is_tf_idf_cosine_with_ties_broken_by_name(spark, tmp_path):
    texts = {"A": "free to use use", "B": "free to use use", "C": "not free to sell"}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def to_unit_vector(text):
        doc_freq = {
            term: sum(term in count_terms(doc) for doc in texts.values())
            for term in count_terms(text)
        }
        idf = {
            term: math.log(4 / (1 + n)) + 0.3 if n else 1
            for term, n in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    notice = "free to use here"
    options = {"templates": read_templates(tmp_path), "min_similarity": 0}
    (row,) = run_licence_scan(spark, [("a", "LICENSE", notice)], **options)
    cosine = sum(
        w * to_unit_vector(texts["A"])[term]
        for term, w in to_unit_vector(notice).items()
    )
    assert (row.own_licence, row.similarity) == ("A", approx(cosine))


def test_empty_input_returns_no_rows(spark):
    assert run_licence_scan(spark, []) == []
