"""Forecasts of each school's average score for the year after a cut-off date."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from scorelake.functions.numbers import clamp
from scorelake.model import MAX_SCORE, MIN_SCORE
from scorelake.modeling.history import is_in_year, score_if, add_years
from scorelake.operators.frames import all_not_null, create_single_row_df
from scorelake.storage.scratch import materialize
from scorelake.warehouse.results import with_exam_date

COVERAGE = 0.8

# Weight of older results relative to those from the latest year.
_OLDER_HISTORY_WEIGHT = 1 / 16
# A school's backtest error has weight 1/4 when the smaller of its training and holdout samples
# has this size.
_SMALL_SAMPLE_SIZE = 20
# Prior on the error variance: constant drift and per-result noise. The fit includes one
# pseudo-observation for each of these sample sizes, with a squared error equal to that variance.
_PRIOR_DRIFT, _PRIOR_NOISE = 4.0, 400.0
_PRIOR_SIZES = (25.0, 100.0, 400.0)


def forecast_schools(
    results: DataFrame, cutoff: date, coverage: float = COVERAGE
) -> DataFrame:
    """Return each school's previous and actual average, and a forecast with a prediction interval.

    The forecast is a historical mean weighted towards the latest year. The interval width is
    estimated by backtesting the same forecast a year earlier, and is wider for smaller schools.
    """
    exam_date = col("exam_date")

    def build_forecast(year_offset: int) -> Column:
        past_score = score_if(exam_date < add_years(cutoff, year_offset))
        weight = when(is_in_year(cutoff, year_offset - 1), 1.0).otherwise(
            _OLDER_HISTORY_WEIGHT
        )
        total_weight = F.sum(when(past_score.isNotNull(), weight))
        return struct(
            (F.sum(past_score * weight) / total_weight).alias("score"),
            total_weight.alias("size"),
        )

    last_year_score = score_if(is_in_year(cutoff, -1))
    school_stats = materialize(
        with_exam_date(results.filter(all_not_null("school_id")))
        .groupBy("school_id")
        .agg(
            coalesce(avg(last_year_score), avg(score_if(exam_date < cutoff))).alias(
                "last_avg_score"
            ),
            count(last_year_score).alias("last_year_results"),
            avg(score_if(is_in_year(cutoff))).alias("actual_avg_score"),
            build_forecast(0).alias("now"),
            build_forecast(-1).alias("year_ago"),
        )
        .filter(all_not_null("last_avg_score"))
    )
    drift, noise = _fit_error_variance(school_stats)
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt(
        drift + noise / col("now.size")
    )
    score = col("now.score")
    return school_stats.select(
        "school_id",
        "last_avg_score",
        "actual_avg_score",
        clamp(score, MIN_SCORE, MAX_SCORE).alias("forecast_score"),
        clamp(score - margin, MIN_SCORE, MAX_SCORE).alias("forecast_low"),
        clamp(score + margin, MIN_SCORE, MAX_SCORE).alias("forecast_high"),
    )


def _fit_error_variance(school_stats: DataFrame) -> tuple[float, float]:
    """Fit last year's squared forecast errors across all schools as drift + noise / size.

    Uses weighted least squares. Schools with a small training or holdout sample are
    down-weighted, and no weight exceeds one.
    """
    train_size = col("year_ago.size")
    holdout_size = col("last_year_results")
    observations = school_stats.filter((train_size > 0) & (holdout_size > 0)).select(
        train_size,
        least(train_size, holdout_size).alias("fewest"),
        ((col("last_avg_score") - col("year_ago.score")) ** 2).alias("y"),
    )
    prior_sizes = create_single_row_df(school_stats.sparkSession).select(
        explode(lit(list(_PRIOR_SIZES))).alias("size")
    )
    pseudo_observations = prior_sizes.select(
        "size", "size", _PRIOR_DRIFT + _PRIOR_NOISE / col("size")
    )

    x, y = 1 / col("size"), col("y")
    weight = (col("fewest") / (col("fewest") + _SMALL_SAMPLE_SIZE)) ** 2
    weighted_means = (
        F.sum(weight * value) / F.sum(weight) for value in (x, y, x * x, x * y)
    )
    mean_x, mean_y, mean_xx, mean_xy = (
        observations.union(pseudo_observations).agg(*weighted_means).first()
    )
    slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2)
    noise = min(max(slope, 0.0), mean_y / mean_x)
    # Round for reproducibility: the last digits depend on floating-point summation order.
    return round(mean_y - noise * mean_x, 4), round(noise, 4)


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the MAE of the forecast and the baseline (last year's mean), and interval coverage."""
    actual = col("actual_avg_score")
    is_covered = actual.between(col("forecast_low"), col("forecast_high"))
    return forecasts.filter(actual.isNotNull()).agg(
        count("*").alias("school_count"),
        avg(F.abs(col("forecast_score") - actual)).alias("model_mae"),
        avg(F.abs(col("last_avg_score") - actual)).alias("baseline_mae"),
        avg(is_covered.cast("double")).alias("interval_coverage"),
    )
