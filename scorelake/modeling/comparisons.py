"""Teacher and assessment comparisons, controlling for student and assessment effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if

from scorelake.functions.numbers import logistic
from scorelake.operators.components import connected_components
from scorelake.operators.effects import LINEAR, LOGISTIC, fit_fixed_effects
from scorelake.operators.frames import all_not_null
from scorelake.operators.joins import lookup
from scorelake.storage.scratch import materialize
from scorelake.warehouse.results import is_score_in_range, is_pass

VALUE_ADDED_PENALTY = 5.0

# Convergence tolerances, as a fraction of the mean score and in log-odds respectively.
_SCORE_TOLERANCE = 0.0005
_LOG_ODDS_TOLERANCE = 0.005


def _select_effects(effects: DataFrame, factor: str) -> DataFrame:
    return effects.filter(col("factor") == factor).select(
        col("level").alias(factor), "effect"
    )


def estimate_value_added(
    results: DataFrame, l2_penalty: float = VALUE_ADDED_PENALTY
) -> DataFrame:
    """Return each teacher's raw average score and the expected score for an average student.

    A score is modelled as the overall mean plus student, assessment and teacher effects.
    ``l2_penalty`` is the weight of the squared effects relative to the squared errors.
    """
    factors = ["student_id", "assessment_type", "teacher_id"]
    score = col("standard_score")
    valid_results = results.filter(all_not_null(*factors) & is_score_in_range())
    scores = materialize(valid_results.select(*factors, score))
    overall_mean = scores.agg(avg(score)).first()[0] or 0.0
    tolerance = _SCORE_TOLERANCE * overall_mean
    effects = fit_fixed_effects(
        scores, factors, score - overall_mean, LINEAR, l2_penalty, tolerance
    )
    return (
        scores.groupBy("teacher_id")
        .agg(count("*").alias("result_count"), avg(score).alias("avg_score"))
        .join(_select_effects(effects, "teacher_id"), "teacher_id")
        .withColumn("adjusted_score", overall_mean + col("effect"))
        .drop("effect")
    )


def calibrate_difficulty(results: DataFrame) -> DataFrame:
    """Return each assessment's pass count and its pass probability for a student of ability 0.

    Fits a Rasch model with standard normal priors on abilities and difficulties. The priors keep
    the estimate finite for an assessment that everyone passes.
    """
    factors = ["student_id", "assessment_type"]
    attempts = materialize(
        results.filter(all_not_null(*factors, "standard_score")).select(
            *factors, is_pass().alias("passed")
        )
    )
    effects = fit_fixed_effects(
        attempts, factors, col("passed"), LOGISTIC, 1.0, _LOG_ODDS_TOLERANCE
    )
    return (
        attempts.groupBy("assessment_type")
        .agg(count("*").alias("result_count"), count_if("passed").alias("pass_count"))
        .join(_select_effects(effects, "assessment_type"), "assessment_type")
        .withColumn("adjusted_pass_probability", logistic(col("effect")))
        .drop("effect")
    )


def comparison_groups(results: DataFrame) -> DataFrame:
    """Group teachers into connected components, where shared students link teachers.

    Each of a student's teachers is linked to the one with the lowest ID, the anchor. This gives
    the same components as linking every pair, with only one edge per student-teacher pair.
    """
    pairs = results.select("student_id", "teacher_id")
    distinct_pairs = materialize(pairs.filter(all_not_null(*pairs.columns)).distinct())
    anchors = materialize(
        distinct_pairs.groupBy("student_id").agg(F.min("teacher_id").alias("anchor"))
    )
    edges = lookup(distinct_pairs, anchors, ["student_id"]).select(
        "teacher_id", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "teacher_id")

    # Count each student under their anchor teacher only, to avoid double counting.
    student_counts = anchors.groupBy(col("anchor").alias("teacher_id")).agg(
        count("*").alias("students")
    )
    members = (
        distinct_pairs.select("teacher_id")
        .distinct()
        .join(student_counts, "teacher_id", "left")
        .join(components, "teacher_id", "left")
        .select(
            "teacher_id", coalesce("root", "teacher_id").alias("group_id"), "students"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("teacher_count"), F.sum("students").alias("student_count")
    )
    return lookup(members.drop("students"), group_sizes, ["group_id"])
