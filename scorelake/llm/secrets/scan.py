"""Secret scanning and its detection rules, implemented with native Spark expressions only."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    call_function,
    ceil,
    col,
    flatten,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from scorelake.llm.columns import SPANS_TYPE, let, temp_column_name, sanitize_text
from scorelake.llm.frames import sparse_left_join
from scorelake.llm.secrets.index import build_index, search_index
from scorelake.llm.secrets.trigrams import MATCH_ALL, trigram_query, trigrams_of
from scorelake.storage.scratch import materialize

_SORTABLE_SPANS_TYPE = "array<struct<start: int, order: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a regex.

    The pattern must have the same semantics in Java and Python, and must not match an empty string.
    A match whose ``group`` is shorter than ``min_length`` is dropped, and scanning resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that can be identified by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
    Rule("url_password", r"://[A-Za-z0-9._%+-]+:[^ \t\r\n/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the kind, start and end of each match, sorted by start and then rule order.

    Offsets are zero-based code point positions, and the end is exclusive. Each rule runs only on
    documents that contain its required trigrams, or on all documents if it requires none. Rows with
    a null ``doc_id`` are checked against every rule. Rows with duplicate ids are each matched on
    their own text. Null or empty text has no secrets, long text is never truncated, and empty input
    returns no rows. An existing ``secrets`` column is overwritten; other columns are preserved.

    ``index`` is a precomputed `build_index` result for these documents. If omitted, an index is
    built for the trigrams that the rules require.
    """
    queries = {rule.pattern: trigram_query(rule.pattern) for rule in rules}
    queries = {
        pattern: query for pattern, query in queries.items() if query != MATCH_ALL
    }
    if index is None:
        index = build_index(docs, set().union(*map(trigrams_of, queries.values())))
    satisfies_col = temp_column_name(docs, "satisfies")
    text_col = temp_column_name(docs, "text")
    candidates_df = materialize(search_index(index, queries)).withColumnRenamed(
        "satisfies", satisfies_col
    )

    def apply_rule(rule_idx: int, rule: Rule) -> Column:
        spans = _match_spans(col(text_col), rule, rule_idx)
        if rule.pattern not in queries:
            return spans
        return when(
            col("doc_id").isNull() | array_contains(satisfies_col, rule.pattern), spans
        )

    rule_spans = array(
        *(apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules))
    )
    sorted_spans = sort_array(
        flatten(array_compact(rule_spans.cast(f"array<{_SORTABLE_SPANS_TYPE}>")))
    )
    secrets = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    return (
        sparse_left_join(docs, candidates_df, "doc_id")
        .withColumn(text_col, sanitize_text())
        .withColumn("secrets", secrets.cast(SPANS_TYPE))
        .drop(satisfies_col, text_col)
    )


def _match_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Return the spans matched by a rule, or null if there is no match.

    Spark returns the matched strings but not their positions, so offsets are computed as prefix
    sums of the lengths of the matches and the gaps between them.
    """

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_spans(lengths: Column) -> Column:
        gaps = F.slice(get_lengths(split(text, rule.pattern)), 1, size(lengths))
        ends = _prefix_sums(
            zip_with(gaps, lengths, lambda gap, length: gap + length), size(lengths)
        )
        spans = zip_with(
            ends,
            lengths,
            lambda end, length: struct(
                end - length, lit(rule_idx), end, lit(rule.kind)
            ),
        ).cast(_SORTABLE_SPANS_TYPE)
        group_lengths = get_match_lengths(rule.group) if rule.group else lengths
        valid_spans = zip_with(
            spans,
            group_lengths,
            lambda span, length: when(length >= rule.min_length, span),
        )
        return when(
            size(lengths) > 0, F.filter(valid_spans, lambda span: span.isNotNull())
        )

    return let(get_match_lengths(0), build_spans)


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, avoiding the quadratic cost of repeated appends."""

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return aggregate(
        sequence(lit(0), ceil(log2(count)).cast("int")), values, add_shifted
    )
