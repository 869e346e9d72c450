"""Tests for patience alignment and license detection."""

import random
import textwrap
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hitmill.llm import licenses, queries
from hitmill.llm.license_templates import TEMPLATES
from hitmill.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import get_dataset_path

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
SEQUENCES = st.lists(st.integers(0, 6), max_size=14)


def render_template(template):
    return template.text.replace("[", "").replace("]", "")


def scan(spark, texts):
    results = collect_by_id(
        scan_licenses(add_conflicting_columns(documents(spark, enumerate(texts))))
    )
    return [results[doc_id] for doc_id in range(len(texts))]


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert not any(
        list(c) == sorted(c) for c in combinations(values, len(subsequence) + 1)
    )


@given(SEQUENCES, SEQUENCES)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert patience_alignment(text, text) == [(n, n) for n in range(len(text))]


def test_alignment_matches_repeated_words_within_gaps():
    assert patience_alignment("xaybzaw", "aba") == [(1, 0), (3, 1), (5, 2)]


def test_each_template_matches_only_its_own_license(spark):
    results = scan(
        spark,
        [
            f"Some code. {render_template(template)}. More code."
            for template in TEMPLATES
        ],
    )
    matches = [
        [(m["license"], m["coverage"]) for m in row["license_matches"]]
        for row in results
    ]
    assert matches == [[(template.license, 1.0)] for template in TEMPLATES]


def test_edits_reduce_coverage_and_non_license_texts_do_not_match(spark):
    mit = render_template(TEMPLATES[0])
    edited = mit.replace("any person", "Example Ltd and its staff").replace(
        "merge, ", ""
    )
    commented = textwrap.indent(textwrap.fill(edited.upper(), 40), " * ")
    shuffled = " ".join(random.Random(0).sample(mit.split(), len(mit.split())))
    negatives = [
        shuffled,
        mit[:200],
        "Released under the Acme License",
        "Sie kam mit der License",
    ]
    edited_row, *negative_rows = scan(spark, [commented, *negatives])
    assert edited_row["license"] == "MIT" and 0.9 < edited_row["license_coverage"] < 1
    assert [row["license"] for row in negative_rows] == [None] * 4


def test_locates_multiple_notices_and_selects_most_restrictive_grant(spark):
    text = "😀 All rights reserved. Released under the MIT License. Licensed under CC BY-NC 4.0"
    [row] = scan(spark, [text])
    passages = [text[match["start"] : match["end"]] for match in row["license_matches"]]
    assert passages == [
        "All rights reserved",
        "Released under the MIT License",
        text[-27:],
    ]
    assert (row["license"], row["license_category"]) == ("CC-BY-NC-4.0", "restricted")


def test_detects_spdx_tags_and_license_file_titles(spark):
    expected = {
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "// SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0",
        "/* SPDX-License-Identifier: (Apache-2.0 AND GPL-2.0-only) */": "GPL-2.0",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        "Every file needs an SPDX-License-Identifier line.": None,
        "  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0",
        "  Apache License\n  Version 2.0, January 2004": "Apache-2.0",
    }
    assert [row["license"] for row in scan(spark, expected)] == list(expected.values())


def test_skips_alignment_when_only_keywords_match(monkeypatch):
    monkeypatch.setattr(
        licenses, "patience_alignment", lambda *args: pytest.fail("aligned")
    )
    texts = pa.array(["cc " * 100_000, "the gnu license " * 100_000, ""])
    assert licenses._LicenseScanner(TEMPLATES, 0.8)(texts)["license"] == (
        None,
        None,
        None,
    )


def test_edge_case_rows(spark):
    *edge_case_rows, long_row = scan(
        spark,
        [*EDGE_CASE_TEXTS, "Released under the", LONG_TEXT + " All rights reserved"],
    )
    assert all(
        (row["license"], row["license_matches"]) == (None, []) for row in edge_case_rows
    )
    assert long_row["license_category"] == "proprietary"


def test_detects_licenses_in_sample_data(spark):
    results = collect_by_id(
        queries.document_licenses(spark, get_dataset_path("sf0.01"))
    )
    for row in read_sample_rows("documents"):
        text = " ".join(row["text"].lower().split())
        expected = {name for notice, name in NOTICES.items() if notice.lower() in text}
        matched = {
            match["license"] for match in results[row["doc_id"]]["license_matches"]
        }
        assert expected <= matched and (
            not matched or "license" in text or "reserved" in text
        )
