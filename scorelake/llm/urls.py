"""URL allowlists and blocklists, applied with a sort-merge range join in native Spark expressions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form an interval in sort order. These intervals are either nested or disjoint, so a sweep over the
sorted rules and pages can track the active rules on a stack. The first sweep finds the rule hosts
that match each page, and the second finds the longest matching path for each of those hosts.

The rules are never broadcast or collected, so the lists may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    startswith,
    struct,
    when,
)

from scorelake.llm.columns import ascii_lower, temp_column_name, sanitize_text
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import max_before, sum_before, with_running_aggregates
from scorelake.storage.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives its interval's upper bound.
_UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the winning ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes any query or
    fragment. Both are empty if the URL is null or has no ``://``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties
    go to the longer host, then to block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules without a host or verdict are ignored, and a null rule path
    matches every path.

    The output has one row per input row, including very long and duplicate URLs, and is empty for
    empty input. Other columns pass through unless they share a name with an output column.
    """
    rule_host = ascii_lower(sanitize_text("host"))
    rule_path = sanitize_text("path")
    rules = rules.filter((rule_host != "") & col("verdict").isin(ALLOW, BLOCK))
    rule_name = concat(rule_host, rule_path)
    rule_priority = struct(
        length(rule_name).alias("length"),
        length(rule_host).alias("host_length"),
        "verdict",
        rule_name.alias("name"),
    )
    host_prefixes = rules.select(
        _host_key(rule_host).alias("key"), lit(True).alias("entry")
    )
    path_prefixes = rules.select(
        _path_key(_host_key(rule_host), rule_path), rule_priority.alias("entry")
    )

    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_url = struct(ascii_lower(host).alias("host"), path.alias("path"))
    distinct_urls = pages.select(parsed_url.alias("place")).distinct()
    host_matches = _match_prefixes(
        distinct_urls.withColumn("key", _host_key(col("place.host"))), host_prefixes
    )
    matched_host_keys = host_matches.select("place", explode("stack.key").alias("key"))
    path_matches = _match_prefixes(
        matched_host_keys.select("place", _path_key(col("key"), col("place.path"))),
        path_prefixes,
    )

    parsed_url_col = temp_column_name(pages, "place")
    best_rule_col = temp_column_name(pages, "best")
    best_rules = path_matches.groupBy(col("place").alias(parsed_url_col)).agg(
        F.max(element_at("stack.entry", -1)).alias(best_rule_col)
    )
    output_columns = {
        "host": col(parsed_url_col).host,
        "path": col(parsed_url_col).path,
        "rule": col(best_rule_col)["name"],
        "verdict": coalesce(col(best_rule_col).verdict, lit(default)),
    }
    pages_with_rules = lookup(
        pages.withColumn(parsed_url_col, parsed_url), best_rules, [parsed_url_col]
    )
    return pages_with_rules.withColumns(output_columns).drop(
        parsed_url_col, best_rule_col
    )


def _host_key(host: Column) -> Column:
    """Convert www.example.org to ``org.example.www.``.

    The trailing dot prevents example.org from matching examples.org.
    """
    return concat_ws(".", reverse(split(host, r"\.")), lit("")).cast("binary")


def _path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit(b"/"), path.cast("binary")).alias("key")


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each matched probe's ``place`` and the ``stack`` of prefixes that match its key.

    Each prefix is pushed at its nesting depth, the number of prefixes that enclose it. At any key,
    level ``d`` therefore holds the last prefix pushed at depth ``d``, unless its interval has
    ended. The sorted keys are swept in evenly sized ranges, each starting from the stack left by
    the preceding ranges.
    """
    interval_start = struct("key", lit(1).alias("step"))
    interval_end = struct(
        concat("key", lit(_UPPER_BOUND_BYTE)).alias("key"), lit(-1).alias("step")
    )
    prefixes = prefixes.groupBy("key").agg(F.max("entry").alias("entry"))
    boundaries = materialize(
        prefixes.select("entry", inline(array(interval_start, interval_end)))
    )
    depths = with_running_aggregates(
        boundaries, [], ["key"], {"depth": sum_before(col("step"))}
    )
    push_events = depths.filter(col("step") == 1).drop("step")

    # Push events have a null ``place``, so they sort before probes with the same key.
    events = materialize(push_events.unionByName(probes, allowMissingColumns=True))
    max_depth = events.agg(F.max("depth")).first()[0] or 0
    levels = {
        f"level_{depth}": max_before(
            when(col("depth") == depth, struct("key", "entry"))
        )
        for depth in range(max_depth + 1)
    }
    stack = F.filter(array(*levels), lambda prefix: startswith("key", prefix.key))
    events_with_levels = with_running_aggregates(events, [], ["key", "place"], levels)
    matches = events_with_levels.select("place", stack.alias("stack"))
    return matches.filter(col("place").isNotNull() & (size("stack") > 0))
