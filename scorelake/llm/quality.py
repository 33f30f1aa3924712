"""Rule-based quality filtering as a cascade that short-circuits at the first rejection.

Each rule's cost and rejection rate are profiled on a sample. The rules then run in order of
rejections per unit cost, so that expensive rules evaluate as few texts as possible. The order never
changes which texts are kept. All rules and metrics are native Spark expressions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from scorelake.llm.columns import let, temp_column_name, sanitize_text, word_ngrams
from scorelake.storage.scratch import temporary

SAMPLE_SIZE = 2_000
REPEAT_WINDOW = 8

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate on the output of `compute_metrics`. Null does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class Step:
    """A rule in the cascade, with its cost and rejection rate on sampled texts that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 30 * m["word_chars"]),
    Rule("digits", lambda m: 100 * m["n_digits"] > 50 * m["word_chars"]),
    Rule("echoes", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
)


def compute_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the columns available to rules: ``text``, ``words`` and the bigint count metrics.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_echo_words`` counts
    words equal to the previous word, and ``n_repeat_words`` counts words covered by an 8-gram that
    occurs at least twice in the text.
    """
    lines = F.filter(split(text, r"\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("0-9"),
        "n_lines": F.size(lines),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {"text": text, "words": words} | {
        name: n.cast("bigint") for name, n in counts.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (prev_entry.window == entry.window) | (
                next_entry.window == entry.window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(array_distinct(ngrams)) < F.size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    def count_if_long_enough(arr: Column) -> Column:
        return when(
            F.size(arr) > REPEAT_WINDOW,
            let(word_ngrams(arr, REPEAT_WINDOW), count_from_ngrams),
        )

    return zeroifnull(let(words, count_if_long_enough))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add the `compute_metrics` columns named in ``report``, then ``rejected_by`` and ``kept``.

    Other metrics are computed only for texts that reach a rule that needs them. A null or empty
    text has no words, and all its counts are 0. ``rejected_by`` names the first rule in the cascade
    to reject a text. Rule order depends on measured timings, so this value may vary between runs.

    Rows are evaluated independently, without truncation, deduplication or a shuffle. Empty input
    produces empty output. Other columns are preserved unless their names collide with an output
    column.
    """
    metrics_df, metrics, temp_cols = _with_metrics(docs, report)
    reason = when(lit(False), lit(""))
    for step in plan_cascade(docs, rules, report, sample_size):
        reason = reason.when(step.rule.rejects(metrics), step.rule.name)
    evaluated_df = metrics_df.withColumn("rejected_by", reason).drop(*temp_cols)
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Add temporary columns and the reported metrics, which rules reuse without recomputing."""
    text_col = temp_column_name(docs, "text")
    words_col = temp_column_name(docs, "words")
    metrics = compute_metrics(col(text_col), col(words_col))
    metrics_df = (
        docs.withColumn(text_col, sanitize_text())
        .withColumn(
            words_col, regexp_extract_all(text_col, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
        )
        .withColumns({name: metrics[name] for name in report})
    )
    return (
        metrics_df,
        metrics | {name: col(name) for name in report},
        [text_col, words_col],
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[Step]:
    """Order rules by profiling them on about ``sample_size`` rows.

    Rules are chosen greedily by rejections per nanosecond among the texts that pass all earlier
    rules, so redundant rules run late. Ties keep their input order.
    """
    outcomes = _profile_rules(docs.select("text"), rules, report, sample_size)
    remaining_rules = dict(enumerate(rules))
    cascade = []
    while remaining_rules:
        num_texts = sum(outcome.texts for outcome in outcomes)
        steps = {
            index: Step(
                rule,
                (1 + sum(outcome.nanoseconds[index] for outcome in outcomes))
                / (num_texts + 1),
                (0.5 + sum(o.texts for o in outcomes if o.verdicts[index]))
                / (num_texts + 1),
            )
            for index, rule in remaining_rules.items()
        }
        best_idx = max(
            steps, key=lambda i: steps[i].rejected_share / steps[i].nanoseconds
        )
        cascade.append(steps[best_idx])
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best_idx]]
        del remaining_rules[best_idx]
    return cascade


def _profile_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], size: int
) -> list:
    """Return the text count and per-rule time for each combination of ``verdicts`` in a sample."""
    fraction = min(1.0, size / max(docs.count(), 1))
    sample_df, metrics, _ = _with_metrics(docs.sample(fraction, seed=0), report)

    def time_rule(rule: Rule) -> Column:
        now = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
        fields = [
            now.alias("began"),
            rule.rejects(metrics).alias("verdict"),
            now.alias("ended"),
        ]
        # Spark does not hoist common subexpressions out of a lambda, so the whole rule is timed.
        return let(lit(0), lambda _: struct(*fields))

    rule_cols = [f"rule_{index}" for index in range(len(rules))]
    verdicts = array(*(col(name).verdict for name in rule_cols)).alias("verdicts")
    durations = array(*(F.sum(col(name).ended - col(name).began) for name in rule_cols))
    with temporary(docs.sparkSession, sample_df.drop("text")) as materialized_df:
        profile_df = materialized_df.select(
            *(time_rule(rule).alias(name) for rule, name in zip(rules, rule_cols))
        )
        aggregations = [count("*").alias("texts"), durations.alias("nanoseconds")]
        return profile_df.groupBy(verdicts).agg(*aggregations).collect()
