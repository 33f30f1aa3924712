"""Run history reports. The ledger may contain duplicate or out-of-order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from scorelake.audit.ledger import (
    BRONZE_STAGE,
    FAILED,
    GOLD_STAGE,
    SILVER_STAGE,
    SUCCESS,
)
from scorelake.functions.dates import month_start, seconds_between
from scorelake.functions.numbers import percent
from scorelake.operators.joins import lookup
from scorelake.operators.ordering import min_after, with_running_aggregates
from scorelake.storage.scratch import materialize

TIME_LIMIT_SECONDS = 180


def _has_status(status: str) -> Column:
    return col("status") == status


def summarize_runs(ledger_df: DataFrame) -> DataFrame:
    """Return one row per run with its time range, latest stage statuses and stage to resume from.

    Timestamp ties resolve to the alphabetically first status, so a failure is never hidden. Bronze
    does not affect the resume stage, because a skipped load may not have written a record.
    """
    by_timestamp_df = (
        ledger_df.distinct()
        .groupBy("run_id", "stage", "created_at")
        .agg(
            count("*").alias("records"),
            count_if(_has_status(FAILED)).alias("failures"),
            F.min("status").alias("status"),
        )
    )

    def get_latest_record(stage: str) -> Column:
        return F.max(when(col("stage") == stage, struct("created_at", "status")))

    silver = get_latest_record(SILVER_STAGE)
    gold = get_latest_record(GOLD_STAGE)
    gold_is_current = (gold["status"] == SUCCESS) & (
        gold["created_at"] >= silver["created_at"]
    )
    resume_stage = (
        when(~silver["status"].eqNullSafe(SUCCESS), SILVER_STAGE)
        .when(gold_is_current, None)
        .otherwise(GOLD_STAGE)
    )
    return by_timestamp_df.groupBy("run_id").agg(
        F.min("created_at").alias("first_record_at"),
        F.max("created_at").alias("last_record_at"),
        F.sum("records").alias("record_count"),
        F.sum("failures").alias("failure_count"),
        get_latest_record(BRONZE_STAGE)["status"].alias("bronze_status"),
        silver["status"].alias("silver_status"),
        gold["status"].alias("gold_status"),
        resume_stage.alias("resume_stage"),
    )


def monthly_reliability(ledger_df: DataFrame) -> DataFrame:
    """Return attempt, failure, recovery and row counts and the top error per stage and month.

    A failure counts as recovered if the same run and stage succeed later. Errors are grouped by
    the first line of their message.
    """
    join_keys = ["run_id", "stage"]
    last_success_df = (
        ledger_df.filter(_has_status(SUCCESS))
        .groupBy(*join_keys)
        .agg(F.max("created_at").alias("last_success_at"))
    )
    is_failed = _has_status(FAILED)
    is_recovered = is_failed & (col("last_success_at") > col("created_at"))
    first_line = nullif(substring_index("error_message", "\n", 1), lit(""))
    by_error_df = (
        lookup(ledger_df.distinct(), last_success_df, join_keys)
        .groupBy(
            "stage",
            month_start(col("created_at")).alias("run_month"),
            when(is_failed, first_line).alias("error"),
        )
        .agg(
            count("*").alias("attempts"),
            count_if(is_failed).alias("failures"),
            count_if(is_recovered).alias("recovered"),
            F.sum(when(_has_status(SUCCESS), col("row_count"))).alias("rows"),
        )
    )
    error_sort_key = when(col("error").isNotNull(), struct(-col("failures"), "error"))
    return by_error_df.groupBy("stage", "run_month").agg(
        F.sum("attempts").alias("attempt_count"),
        F.sum("failures").alias("failure_count"),
        percent(F.sum("failures"), F.sum("attempts")).alias("failure_rate_percent"),
        F.sum("recovered").alias("recovered_count"),
        zeroifnull(F.sum("rows")).alias("rows_processed"),
        F.min(error_sort_key)["error"].alias("top_error"),
    )


def find_slow_runs(
    ledger_df: DataFrame, limit_seconds: float = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return silver completions that were not followed by a gold outcome within the time limit.

    Silver and gold records share one timeline per run, so a running minimum finds the next gold
    outcome without joining every silver record to every later gold record.
    """
    is_silver_end = (col("stage") == SILVER_STAGE) & _has_status(SUCCESS)
    timeline_df = materialize(
        ledger_df.filter(is_silver_end | (col("stage") == GOLD_STAGE))
        .select("run_id", "created_at", is_silver_end.alias("is_silver_end"))
        .distinct()
    )
    # Gold sorts first on timestamp ties, so only strictly later gold records follow silver.
    next_gold_at = min_after(when(~col("is_silver_end"), col("created_at")))
    return (
        with_running_aggregates(
            timeline_df,
            ["run_id"],
            ["created_at", "is_silver_end"],
            {"gold_at": next_gold_at},
        )
        .filter("is_silver_end")
        .select(
            "run_id",
            col("created_at").alias("silver_done_at"),
            "gold_at",
            seconds_between(col("created_at"), col("gold_at")).alias("elapsed_seconds"),
        )
        .filter(col("gold_at").isNull() | (col("elapsed_seconds") > limit_seconds))
    )
