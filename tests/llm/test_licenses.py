"""Tests for license template markup, the compiled automata and license scanning."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.license_templates import DEFAULT_TEMPLATES, load_templates
from panelcast.llm.licenses import LicenseScanner, scan_licenses
from panelcast.llm.template_markup import compile_template
from tests.llm.support import (
    index_by_key,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The ISC license with a fictional copyright holder, formatted as a source code comment.
ISC_COMMENT = """
/* Copyright (c) 2031 Example Widgets Ltd.
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * The software is provided "as is" and Example Widgets disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall Example Widgets be liable
 * for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
 * use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of
 * or in connection with the use or performance of this software. */
"""
TEMPLATE_REGION_PATTERNS = {
    "b": "b",
    "<<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>": "(bc?)?",
    '<<var;name="x";match="c|b c b">>': "(c|bcb)",
    '<<var;name="x";match="(b (c )?)?[bc]|c? c c">>': "((bc?)?[bc]|c?cc)",
    '<<var;name="x";match=".{1,2}">>': ".{1,2}",
    '<<var;name="x";match=".{0,1}">>': ".?",
    '<<var;name="x";match=".+">>': ".+",
    '<<var;name="x";match=".*">>': ".*",
}


def labels(text):
    return {
        label
        for _, _, label, _ in LicenseScanner(DEFAULT_TEMPLATES).scan(text.encode())[1]
    }


@given(
    st.lists(st.sampled_from(list(TEMPLATE_REGION_PATTERNS)), max_size=4),
    st.text("bc", max_size=8),
)
def test_automaton_matches_equivalent_regex(regions, middle):
    automaton = compile_template(f"a {' '.join(regions)} z")
    text = f"a{middle}z"
    is_match = re.fullmatch(
        f"a{''.join(map(TEMPLATE_REGION_PATTERNS.get, regions))}z", text
    )
    assert automaton.spans(letter.encode() for letter in text) == (
        [(0, len(text))] if is_match else []
    )


def test_leading_wildcard_is_excluded_from_match():
    automaton = compile_template('<<var;name="holder";match=".+">> a b')
    assert automaton.spans(b"x y a b a b".split()) == [(2, 4), (4, 6)]


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "a<<other>>",
        'a<<var;match="(b)+">>',
        '<<var;match=".*">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_template(markup)


def test_rejects_pattern_with_too_many_expansions():
    with pytest.raises(ValueError):
        compile_template(f'a <<var;name="x";match="{"[bc] " * 40}">>')


def test_templates_load_from_files_and_match_variants_within_words(tmp_path):
    # A fictional license.
    party = r'<<var;name="party";original="<holder>";match="(?:the\s+)?licen[sc]ors?|co[- ]?author\(s\)">>'
    (tmp_path / "Tea-1.0.template.txt").write_text(f"Bring {party} some tea.")
    (tmp_path / "notes.txt").write_text("Bring")
    scanner = LicenseScanner(load_templates(str(tmp_path)))
    for variant in ("licensor", "The  Licencors", "coauthor(s)", "co-author(s)"):
        _, findings, coverage = scanner.scan(f"Bring {variant} some tea.".encode())
        assert [finding[2:] for finding in findings] == [
            ("tea-1.0", "text")
        ] and coverage == 1
    for variant in ("the", "licenzor", "co-author", "thelicensor"):
        assert scanner.scan(f"Bring {variant} some tea.".encode())[1] == []


def test_match_allows_changes_only_in_replaceable_text():
    assert (
        labels(ISC_COMMENT)
        == labels(ISC_COMMENT.replace("and distribute", "and/or distribute"))
        == {"isc"}
    )
    assert LicenseScanner(DEFAULT_TEMPLATES).scan(ISC_COMMENT.encode())[2] == 1
    assert (
        labels(ISC_COMMENT.replace("any purpose", "any non-commercial purpose"))
        == set()
    )
    assert labels(ISC_COMMENT.replace("modify, ", "")) == set()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl", "gpl-3.0"},
        ),
        (
            "under the terms of the GNU Lesser General Public License v2.1",
            {"gpl", "lgpl-2.1"},
        ),
        ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved",
            {"cc-by-nc-4.0", "all-rights-reserved"},
        ),
        ("# SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("submit license, MIT licenses, émit license", set()),
    ],
)
def test_license_notices_get_expected_labels(text, expected):
    assert labels(text) == expected


def test_license_name_findings_match_brute_force(spark, small_data):
    actual = index_by_key(queries.license_findings(spark, small_data))
    docs = read_table_rows(small_data, "documents")
    assert len(actual) == len(docs) and any(row.n_base for row in actual.values())
    for doc in docs:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", doc["text"].encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        )
        matches = {
            start: LICENSE_PHRASES[ngram]
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        }
        row, base_labels = actual[doc["doc_id"]], sorted(set(matches.values()))
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(base_labels)
        assert set(base_labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


def test_edge_case_rows_are_scanned_without_truncation(spark):
    texts = [
        None,
        "",
        "MIT\nlicense; mit-LICENSE",
        "MIT\nlicense; mit-LICENSE",
        f"{generate_text(1, 400_000)} apache license",
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        )
    )
    expected_mit = (4, [(0, 2, "mit", "name"), (2, 4, "mit", "name")], 1)
    expected_apache = (400_002, [(400_000, 400_002, "apache", "name")], 2 / 400_002)
    assert scanned_df.select("n_words", "licenses", "license_share").collect() == [
        *[(0, [], 0)] * 2,
        expected_mit,
        expected_mit,
        expected_apache,
    ]
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
