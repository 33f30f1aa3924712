"""Test quality metrics against a Python reference, and rule ordering in the filter cascade."""

import random
import re
import unicodedata
from collections import Counter

from pyspark.sql.functions import repeat, sha2

from scorelake.llm import quality
from scorelake.llm.quality import RULES, Rule, Step, apply_rules, plan_cascade
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    collect_added_columns,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)

CLEAN_TEXT = generate_text(0, 60)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text(2, 14)} and {generate_text(2, 14)}",
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "$ "),
    "capitals": CLEAN_TEXT.upper(),
    "digits": " ".join(map(str, range(1000, 1030))),
    "echoes": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "repeated_lines": CLEAN_TEXT + "\nmenu\nhome" * 4,
}


def naive_quality_metrics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_capitals": sum(unicodedata.category(char) == "Lu" for char in text),
        "n_digits": sum(char in "0123456789" for char in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_echo_words": sum(left == right for left, right in zip(words, words[1:])),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_and_rejections_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab \n\r", [3, 1, 4, 1, 1], k=5 * size))
        for size in range(80)
    ]
    rows = with_edge_case_rows(
        [
            CLEAN_TEXT,
            *LOW_QUALITY_TEXTS.values(),
            "a " * 8,
            "a " * 9,
            "a\xa0b\vc",
            *random_texts,
        ]
    )
    expected = [naive_quality_metrics(text) for _, text in rows]
    docs = create_documents_df(spark, rows, "kept", "n_words", "_words", "rule_0")
    result_df = apply_rules(docs, report=list(expected[0]))
    results = collect_added_columns(
        docs, result_df, "rejected_by", "kept", *expected[0]
    )
    for (rejected_by, kept, *counts), metrics in zip(results, expected, strict=True):
        reasons = [rule.name for rule in RULES if rule.rejects(metrics)]
        assert counts == list(metrics.values())
        assert kept == (not reasons) and rejected_by in (reasons or [None])
    assert [result[0] for result in results[: len(LOW_QUALITY_TEXTS) + 1]] == [
        None,
        *LOW_QUALITY_TEXTS,
    ]
    assert not re.search("Python|Pandas|Exchange", get_physical_plan(result_df))


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def expensive_length_check(metrics):
        return (sha2(repeat(metrics["text"], 300), 512) != "") & (
            metrics["n_words"] < 20
        )

    rules = [
        Rule("dear", expensive_length_check),
        Rule("redundant", lambda metrics: metrics["n_words"] < 11),
        Rule("some", lambda metrics: metrics["n_words"] > 50),
        Rule("most", lambda metrics: metrics["n_words"] < 20),
    ]
    sizes = [10] * 10 + [15] * 700 + [60] * 200 + [30] * 90
    docs = create_documents_df(
        spark, [(i, generate_text(i, size)) for i, size in enumerate(sizes)]
    )
    order = [step.rule.name for step in plan_cascade(docs, rules)]
    assert order.index("most") < order.index("dear") > order.index("some")
    assert sorted(order) == sorted(rule.name for rule in rules)


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    min_length_rule = Rule("short", lambda metrics: metrics["n_words"] < 2)
    unsafe_division_rule = Rule(
        "fragile", lambda metrics: 10 / (metrics["n_words"] - 1) > 6
    )
    cascade = [Step(min_length_rule, 1, 1), Step(unsafe_division_rule, 1, 1)]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: cascade)
    result_df = apply_rules(
        create_documents_df(spark, [(1, "a"), (2, "a b"), (3, "a b c")])
    )
    reasons = collect_sorted_rows(result_df.select("doc_id", "rejected_by"))
    assert reasons == [(1, "short"), (2, "fragile"), (3, None)]


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(create_documents_df(spark, [])).count() == 0
    assert apply_rules(create_documents_df(spark, [(1, None)]), rules=[]).first().kept
