"""Validate a run's silver and fact tables, storing one result per expectation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorelake.model import GRADING_GROUPS
from scorelake.quality.bands import score_envelope
from scorelake.quality.rules import build_silver_expectations, within_band
from scorelake.quality.summary import expectation_results, validate
from scorelake.storage.lake import Lake
from scorelake.warehouse.star import FACT_TEST_RESULTS

VALIDATION_RESULTS = "validation_results"


def validate_run(
    lake: Lake, run_id: str, silver: Mapping[str, DataFrame], facts: DataFrame
) -> DataFrame:
    """Validate silver keys, and check reporting fact scores against their bands and the envelope.

    Overwrites the results for this run id and returns them as stored. ``min_value`` and
    ``max_value`` are the bounds of the score envelope. No rows are removed or quarantined.
    """
    bands = silver[GRADING_GROUPS.name]
    key_results = expectation_results(validate(silver, build_silver_expectations()))
    band_rules = [within_band("score", bands)]
    violation_counts = validate(
        {FACT_TEST_RESULTS: facts}, {FACT_TEST_RESULTS: band_rules}
    )
    envelope_result = score_envelope(facts, bands).withColumn(
        "expectation", lit("within_envelope")
    )
    score_results = (
        expectation_results(violation_counts)
        .unionByName(envelope_result, allowMissingColumns=True)
        .withColumns(
            {"dataset": lit(FACT_TEST_RESULTS), "column_name": lit("standard_score")}
        )
    )
    results = key_results.unionByName(score_results, allowMissingColumns=True).select(
        *("dataset", "expectation", "column_name", "element_count", "unexpected_count"),
        col("envelope_min").alias("min_value"),
        col("envelope_max").alias("max_value"),
        "success",
    )
    return lake.run_results(VALIDATION_RESULTS).replace(run_id, results.repartition(1))
