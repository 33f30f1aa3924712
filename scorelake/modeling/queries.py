"""Entry points that fit the models on a directory of source tables.

Models that predict the year after the cut-off log their evaluation metrics and write them to
``evaluation`` under the model path.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorelake.cleaning import read_clean
from scorelake.model import TEST_DETAILS, TESTS
from scorelake.modeling import comparisons, forecast, risk, scores
from scorelake.modeling.history import CUTOFF, features_as_of, is_history, is_in_year
from scorelake.sources.tables import read_raw
from scorelake.storage.files import write_parquet
from scorelake.storage.lake import Lake

log = logging.getLogger(__name__)


def _report_evaluation(metrics: DataFrame, model_path: str) -> None:
    saved_metrics = write_parquet(metrics, f"{model_path}/evaluation")
    log.info("Evaluation of %s: %s", model_path, saved_metrics.first().asDict())


def _load_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    results = read_clean(spark, data_dir, TESTS)
    return scores.prepare_model_input(results, read_raw(spark, data_dir, TEST_DETAILS))


def student_features(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each student's point-in-time features as of the cut-off, as input for prediction."""
    lake = lake or Lake.scratch(spark)
    features = features_as_of(read_raw(spark, data_dir, TESTS), CUTOFF)
    return write_parquet(features, lake.gold(f"student_features/cutoff={CUTOFF}"))


def score_prediction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train on earlier years and predict the score of each result in the next school year."""
    lake = lake or Lake.scratch(spark)
    model_input = _load_model_input(spark, data_dir)
    history = model_input.filter(is_history(CUTOFF))
    model = scores.ScoreModel.fit(history, lake.model("scores"))
    predictions = write_parquet(
        model.predict(model_input.filter(is_in_year(CUTOFF))),
        lake.gold("predicted_scores"),
    )
    metrics = scores.evaluate_predictions(predictions, history, model.overall_mean)
    _report_evaluation(metrics, lake.model("scores"))
    return predictions.select(
        "row_id",
        "student_id",
        "assessment_type",
        col("standard_score").alias("actual_score"),
        "predicted_score",
    )


def at_risk_students(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict each student's probability of averaging below the pass mark next school year."""
    lake = lake or Lake.scratch(spark)
    features = write_parquet(
        risk.build_student_features(read_clean(spark, data_dir, TESTS), CUTOFF),
        lake.gold("risk_features"),
    )
    model = risk.RiskModel.fit(features)
    model.save(spark, lake.model("risk"))
    risk_scores = model.score(features)
    _report_evaluation(risk.evaluate_risk_scores(risk_scores), lake.model("risk"))
    return risk_scores


def school_outcome_forecast(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Forecast each school's average score next school year, with an 80% prediction interval."""
    lake = lake or Lake.scratch(spark)
    forecasts = forecast.forecast_schools(read_clean(spark, data_dir, TESTS), CUTOFF)
    _report_evaluation(
        forecast.evaluate_forecasts(forecasts), lake.model("school_forecast")
    )
    return forecasts


def learning_recommendations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the two courses in which each student is expected to need the most practice."""
    lake = lake or Lake.scratch(spark)
    recommendations = scores.recommend_courses(
        _load_model_input(spark, data_dir), CUTOFF, lake.model("courses")
    )
    return write_parquet(recommendations, lake.gold("learning_recommendations"))


def teacher_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each teacher's effect on scores, controlling for student and assessment effects."""
    return comparisons.estimate_value_added(read_clean(spark, data_dir, TESTS))


def test_difficulty_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each assessment's difficulty, controlling for student ability."""
    return comparisons.calibrate_difficulty(read_clean(spark, data_dir, TESTS))


def teacher_comparison_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of teachers linked by shared students, within which effects are comparable."""
    return comparisons.comparison_groups(read_raw(spark, data_dir, TESTS))
