"""Test URL rule matching against a brute-force reference implementation."""

import itertools
import random
import re

from scorelake.llm.urls import apply_url_rules
from tests.comparison import get_physical_plan
from tests.llm.corpus import collect_added_columns, create_documents_df

RULES_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def naive_verdict(url: str | None, rules: list[tuple], default: str) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    valid_rules = [
        (h.lower(), p or "", verdict) for h, p, verdict in rules if h and verdict
    ]
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in valid_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)
    labels = [
        itertools.product(["a", "ab", "é"], repeat=count) for count in (1, 2, 3, 4)
    ]
    hosts = [".".join(parts) for parts in itertools.chain(*labels)]
    paths = [
        "",
        "/",
        "/x",
        "/x/",
        "/xy",
        "/x/y",
        "/x/y/z",
        "/\U0010ffff",
        "/\U0010ffffz",
    ]
    verdicts = ["allow", "block"]
    rules = [
        (rng.choice(hosts[1:60]), rng.choice(paths), rng.choice(verdicts))
        for _ in range(150)
    ]
    rules += [("TIE.a", "/", verdict) for verdict in verdicts * 2]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("any.a", None, "block"),
    ]

    urls = [f"http://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "no scheme/x",
        "://",
        "x://AB.É?q=/x",
        "x://ab#/x",
        "x://ab:80/x",
    ]
    urls += ["x://ab./x", "x://tie.a/", "x://any.a", "a://b://ab/x"]
    urls += [f"x://{'a.' * 20_000}ab/{'x' * 50_000}"]
    urls += ["http://a.ab/x/y"] * 600
    pages_df = create_documents_df(
        spark,
        [(None, url) for url in urls],
        *RESULT_COLUMNS,
        "key",
        "place",
        text="url",
    )
    verdicts_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA))
    assert collect_added_columns(pages_df, verdicts_df, *RESULT_COLUMNS) == [
        naive_verdict(url, rules, "allow") for url in urls
    ]
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(spark):
    empty_rules_df = spark.sql("SELECT '' host, '' path, '' verdict LIMIT 0")
    pages_df = create_documents_df(spark, [(1, "http://a/b")], text="url")
    verdicts_df = apply_url_rules(pages_df, empty_rules_df, "block")
    assert collect_added_columns(pages_df, verdicts_df, *RESULT_COLUMNS) == [
        ("a", "/b", None, "block")
    ]
    assert apply_url_rules(pages_df.limit(0), empty_rules_df).count() == 0
