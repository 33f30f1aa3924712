"""Tests for predictions on a holdout year, which must not leak into training."""

from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, when

from scorelake.cleaning import read_clean
from scorelake.model import TEST_DETAILS, TESTS
from scorelake.modeling import forecast, queries, risk, scores
from scorelake.modeling.history import CUTOFF, is_history
from scorelake.plain_sql import load_partial_sql
from scorelake.storage.scratch import materialize
from scorelake.warehouse.results import with_exam_date
from tests.answers import parametrize_queries
from tests.comparison import get_expected_rows, collect_sorted_rows
from tests.tables import result, create_results_df

# Simulate large tables with small data by disabling auto-broadcast and lowering skew thresholds.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def expected(data_dir: str, sql_name: str) -> list[tuple]:
    return get_expected_rows(data_dir, load_partial_sql(queries, sql_name))


def read_evaluation(lake, model_name: str):
    return lake.spark.read.parquet(f"{lake.model(model_name)}/evaluation").first()


@parametrize_queries(queries.score_prediction, on=["medium_dir"])
def test_score_model_outperforms_student_mean_baseline(spark, medium_dir, answer):
    lake = answer.lake
    predictions = dict(
        collect_sorted_rows(answer.table.select(["row_id", "predicted_score"]))
    )
    targets = [
        (row_id, score, past_mean)
        for row_id, *_, score, past_mean in expected(medium_dir, "target_results")
        if score is not None and 0 <= score <= 100
    ]
    model_rmse = (
        mean((predictions[row_id] - score) ** 2 for row_id, score, _ in targets) ** 0.5
    )
    baseline_rmse = (
        mean((past_mean - score) ** 2 for _, score, past_mean in targets) ** 0.5
    )
    assert model_rmse < 0.9 * baseline_rmse
    assert read_evaluation(lake, "scores") == pytest.approx(
        (len(targets), model_rmse, baseline_rmse)
    )

    model = scores.ScoreModel.load(spark, lake.model("scores"))
    rescored_df = model.predict(spark.read.parquet(lake.gold("predicted_scores")))
    assert (
        dict(collect_sorted_rows(rescored_df.select("row_id", "predicted_score")))
        == predictions
    )


@parametrize_queries(
    queries.score_prediction,
    queries.at_risk_students,
    queries.school_outcome_forecast,
    queries.learning_recommendations,
    queries.teacher_value_added,
    queries.test_difficulty_calibration,
    queries.teacher_comparison_groups,
    on=["empty_dir"],
)
def test_models_return_no_rows_for_empty_input(answer):
    assert answer.table.num_rows == 0


def test_scores_after_cutoff_do_not_leak_into_models(spark, sample_dir, lake):
    original_df = materialize(read_clean(spark, sample_dir, TESTS))
    score = col("standard_score")
    inverted_score = when(col("exam_date") >= CUTOFF, 100 - score).otherwise(score)
    altered_df = (
        with_exam_date(original_df)
        .withColumn("standard_score", inverted_score)
        .repartition(5)
    )
    details_df = read_clean(spark, sample_dir, TEST_DETAILS)

    def fit_and_predict(results_df) -> list[list[tuple]]:
        input_df = scores.prepare_model_input(results_df, details_df)
        model = scores.ScoreModel.fit(
            input_df.filter(is_history(CUTOFF)), lake.model("scores")
        )
        features_df = materialize(risk.build_student_features(results_df, CUTOFF))
        return [
            collect_sorted_rows(
                model.predict(input_df).select("row_id", "predicted_score")
            ),
            collect_sorted_rows(
                risk.RiskModel.fit(features_df)
                .score(features_df)
                .drop("failed_next_year")
            ),
            collect_sorted_rows(
                forecast.forecast_schools(results_df, CUTOFF).drop("actual_avg_score")
            ),
        ]

    assert fit_and_predict(altered_df) == fit_and_predict(original_df)


def test_fitted_models_reflect_minimal_training_data(spark):
    def fit_models(*yearly_scores: float) -> tuple[risk.RiskModel, float]:
        dates = ("1/2/2023", "1/2/2024")
        rows = [
            result(1, assessment_date=d, standard_score=s)
            for d, s in zip(dates, yearly_scores)
        ]
        results_df = create_results_df(spark, *rows)
        school_forecast = forecast.forecast_schools(results_df, CUTOFF).first()
        model = risk.RiskModel.fit(risk.build_student_features(results_df, CUTOFF))
        return model, school_forecast.forecast_high - school_forecast.forecast_low

    (declining_model, wide_interval), (stable_model, narrow_interval) = fit_models(
        70.0, 40.0
    ), fit_models(60.0, 60.0)
    assert (
        declining_model.intercept != stable_model.intercept
        and declining_model.margin > stable_model.margin
    )
    assert wide_interval > narrow_interval


def test_recommendations_break_ties_at_score_bounds_by_course_name(spark, lake):
    course_means = {
        "A": 50.0,
        "B": 48.0,
        "C": 46.0,
        "D": 44.0,
        "E": 42.0,
        "F": 40.0,
        "Y": 2.0,
        "Z": 95.0,
    }
    rows = [(f"S{i}", *course) for i in range(200) for course in course_means.items()]
    rows += [("weak", "Z", 5.0), ("strong", "Y", 100.0)] * 30
    rows += [("mixed", "Z", 0.0)] * 90 + [("mixed", "A", 60.0)] * 10
    input_df = spark.createDataFrame(
        rows, "student_id string, course_name string, s double"
    ).select(
        *("student_id", "course_name", col("course_name").alias("assessment_type")),
        *(
            col("s").alias("standard_score"),
            date_sub(lit(CUTOFF), 1).alias("exam_date"),
        ),
    )
    recommendations_df = scores.recommend_courses(
        materialize(input_df), CUTOFF, lake.model("courses")
    )
    assert collect_sorted_rows(
        recommendations_df.filter("student_id NOT LIKE 'S%'")
    ) == [
        ("mixed", 1, "B", 0.0),
        ("mixed", 2, "C", 0.0),
        ("strong", 1, "A", 100.0),
        ("strong", 2, "B", 100.0),
        ("weak", 1, "A", 0.0),
        ("weak", 2, "B", 0.0),
    ]


def test_skewed_student_and_school_keys_do_not_overload_any_task(
    spark, lake, configure, monkeypatch
):
    max_task_fractions = []

    def materialize_and_record_skew(df):
        """Materialize a join result and record its skew. Each task writes one file."""
        materialized_df = materialize(df)
        rows_per_file_df = materialized_df.groupBy("_metadata.file_name").count()
        max_task_fractions.append(
            rows_per_file_df.agg(F.max("count") / F.sum("count")).first()[0]
        )
        return materialized_df

    monkeypatch.setattr(scores, "step_store", lambda _: materialize_and_record_skew)
    for setting in SMALL_CLUSTER_CONF.items():
        configure(*setting)
    history_df = materialize(
        spark.range(0, 60_000, 1, 16).selectExpr(
            "if(id % 3 = 0, 'hot', string(id % 5000)) student_id",
            "if(id % 3 = 0, 'hot', string(id % 500)) school_id",
            "double(pmod(hash(id), 100)) standard_score",
        )
    )
    terms = [
        scores.SCHOOL,
        scores.STUDENT,
        scores.Term("both", ("school_id", "student_id"), 1),
    ]
    materialize_and_record_skew(
        scores.ScoreModel.fit(history_df, lake.model("scores"), terms).predict(
            history_df
        )
    )
    assert len(max_task_fractions) == 3 and max(max_task_fractions) < 0.2
