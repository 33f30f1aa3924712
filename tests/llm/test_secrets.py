"""Test the secret scan against plain regular expressions. All credentials here are fake."""

import random
import re

import pytest

from scorelake.llm.secrets.index import build_index, search_index
from scorelake.llm.secrets.scan import BASE_RULES, RULES, Rule, find_secrets
from scorelake.llm.secrets.trigrams import MATCH_ALL, AllOf, AnyOf, Query, trigram_query
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    collect_added_columns,
    as_tuples,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

HEX = "0123456789abcdef" * 2
TEXTS = [
    f'é😀 ToKeN = "{HEX}" and AKIA{"Z" * 16}',
    "api_key:abc123 APIKEY'= 'x/y+z=' passwd=short",
    "secret=token: abcdefgh",
    f"AKIA{'Z' * 15} {HEX[:23]} g{HEX[:24]}G",
    f"ghp_{'x' * 36} xoxb-{'1' * 10} sk_live_{'x' * 16} AIza{'x' * 35} eyJx.eyJy.z",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- db://me:pw@host",
    "the password is a secret token",
    f"{HEX} " * 3000,
    generate_text(1, 200),
]


def naive_secrets(text: str | None, rules=RULES) -> list[tuple]:
    matches = sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def matches_query(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_secret_spans_match_full_regex_scan(spark):
    rows = with_edge_case_rows(TEXTS)
    docs_df = create_documents_df(spark, rows, "secrets", "satisfies")
    scanned_df = find_secrets(docs_df)
    actual = [
        as_tuples(spans)
        for (spans,) in collect_added_columns(docs_df, scanned_df, "secrets")
    ]
    assert actual == [naive_secrets(text) for _, text in rows]
    assert actual[0] == [("assign", 3, 44), ("hex", 12, 44), ("access", 50, 70)]
    assert actual[2] == [], "a match that is too short still uses up its characters"
    assert {kind for spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Pandas|NestedLoop", get_physical_plan(scanned_df))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_documents_df(spark, []), BASE_RULES).count() == 0


def test_full_index_prunes_candidates_and_supports_new_rules(spark):
    docs_df = create_documents_df(
        spark,
        [(-1, "PIN 1234"), (63, "a pint"), (64, "pi in"), (65, "tan 99"), (66, "")],
    )
    index = build_index(docs_df)
    queries = {"pin": trigram_query("pin"), "either": trigram_query("(pin|tan) [0-9]+")}
    expected = [(-1, ["pin", "either"]), (63, ["pin"]), (65, ["either"])]
    assert collect_sorted_rows(search_index(index, queries)) == expected
    matched_df = find_secrets(docs_df, [Rule("pin", "(?i)pin [0-9]+")], index).where(
        "size(secrets) > 0"
    )
    assert collect_sorted_rows(matched_df.select("doc_id")) == [(-1,)]


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    scanned_df = find_secrets(
        create_documents_df(spark, [(1, "a 12")]), [Rule("number", "[0-9]+")]
    )
    assert [tuple(span) for span in scanned_df.first().secrets] == [("number", 2, 4)]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", AllOf(frozenset(["aki", "kia"]))),
        ("ab[cd]", AnyOf(frozenset(["abc", "abd"]))),
        ("abc|x+", MATCH_ALL),
        ("(abc)?", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, query):
    assert trigram_query(pattern) == query


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(0)

    def generate_pattern(depth: int) -> str:
        atoms = ["a", "b", "C", "a", "b", "[ab]", "[^a]", ".", "é"]
        atoms += (
            [f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"] * 2
            if depth
            else []
        )
        quantifiers = [
            "",
            "",
            "",
            "",
            "?",
            "{2}",
            "{0,2}",
            "{4}",
            "{1,5}?",
            *([] if depth else "*+"),
        ]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 5))
        )

    text = "".join(rng.choices("aaabbbCé", k=2000))
    selective_count = 0
    for _ in range(2000):
        pattern = generate_pattern(1)
        query = trigram_query(pattern)
        selective_count += query != MATCH_ALL
        assert all(
            matches_query(query, match[0]) for match in re.finditer(pattern, text[:14])
        ), pattern
        chunk_matches = (
            re.match(pattern, text[i : i + 10]) for i in range(0, len(text), 10)
        )
        assert all(
            matches_query(query, match[0]) for match in chunk_matches if match
        ), pattern
    assert selective_count > 500
