"""Test patience alignment and license detection on synthetic documents."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scorelake.llm.licenses.patience import align, longest_increasing_subsequence
from scorelake.llm.licenses.scan import find_licenses
from scorelake.llm.licenses.templates import Template, standard_templates
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

RESULT_COLUMNS = ("license", "category", "coverage", "matches")
TEMPLATES = standard_templates()


@given(st.permutations(range(7)))
def test_patience_sort_finds_longest_increasing_subsequence(positions):
    subsequence = [
        pos for _, pos in longest_increasing_subsequence(list(enumerate(positions)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        positions, len(subsequence)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(positions, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(align(text, text)) == len(text)


def test_align_matches_repeated_words_between_anchors():
    assert align("-a-X-a-", "aXa") == [(1, 0), (3, 1), (5, 2)]


def test_distinguishes_similar_templates_and_repeated_occurrences(spark):
    texts = [
        " ".join([generate_text(1, 30), *[template.text] * 3, generate_text(2, 30)])
        for template in TEMPLATES
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    actual = [
        (*row[:3], len(row[3]))
        for row in collect_added_columns(docs, find_licenses(docs), *RESULT_COLUMNS)
    ]
    assert actual == [
        (template.license, template.category, 1.0, 3) for template in TEMPLATES
    ]


def test_handles_edited_licenses_mixed_licenses_and_edge_cases(spark):
    license_text = TEMPLATES[0].text
    texts = [
        "É😀 “Released under THE mit\nlicense”.",
        "All rights reserved. Licensed under the Apache License, Version 2.0.",
        license_text.replace("documentation", "help")
        .replace("merge,", "")
        .replace("sell", "rent or sell"),
        " ".join(license_text.split()[:40]),
        " ".join(reversed(license_text.split())),
        "the MIT License, and CC BY-NC 4.0 for the pictures",
        "Apache License, Version 1.1",
        "all rights reserved " * 2000 + license_text * 3,
    ]
    rows = with_edge_case_rows(texts)
    docs = create_documents_df(spark, rows, *RESULT_COLUMNS)
    actual = collect_added_columns(docs, find_licenses(docs), *RESULT_COLUMNS)
    licenses = [row[0] for row in actual]
    assert licenses[:7] == [
        "MIT",
        "Apache-2.0",
        "MIT",
        None,
        None,
        "CC-BY-NC-4.0",
        None,
    ]
    assert 0.95 < actual[2][2] < 1
    assert [len(row[3]) for row in actual[:8]] == [1, 2, 1, 0, 0, 2, 0, 2003]
    assert actual[8:13] == [(None, None, None, [])] * 5
    for i in (0, 13, 14):
        (match,) = actual[i][3]
        assert rows[i][1][match["start"] : match["end"]] == "THE mit\nlicense"


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert find_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            create_documents_df(spark, []), [Template("x", "permissive", "too short")]
        )
