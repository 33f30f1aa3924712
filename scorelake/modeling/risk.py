"""Model of the risk that a student averages below the pass mark in the year after a cut-off.

The model is trained on features as of one year before the cut-off, with labels from the last year
of history. No data from after the cut-off leaks into training.
"""

from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    struct,
    zeroifnull,
)

from scorelake.functions.numbers import logistic, deterministic_sum
from scorelake.model import PASS_MARK
from scorelake.modeling.history import is_in_year, score_if, add_years
from scorelake.operators.frames import all_not_null, create_single_row_df
from scorelake.storage.files import write_parquet
from scorelake.warehouse.results import with_exam_date

# Prior: four points of margin reduce the log-odds of failing by one. The fit includes a failing
# and a passing pseudo-observation at each of these margins, weighted by their prior probabilities.
_PRIOR_SLOPE = -0.25
_PRIOR_MARGINS = (-12.0, -4.0, 4.0, 12.0)
_FEATURES = ("margin", "recent_margin", "fail_share")


def build_student_features(results: DataFrame, cutoff: date) -> DataFrame:
    """Return one row of features and labels per student with history, in a single aggregation.

    ``now`` holds the features as of the cut-off and ``failed_next_year`` is their label.
    ``year_ago`` and ``failed_last_year`` are the equivalents for one year earlier.
    """

    def build_features(year_offset: int) -> Column:
        past_score = score_if(col("exam_date") < add_years(cutoff, year_offset))
        recent_score = score_if(is_in_year(cutoff, year_offset - 1))
        # The margin is the mean difference from the pass mark, with more shrinkage for fewer results.
        margin = deterministic_sum(past_score - PASS_MARK) / (count(past_score) + 1)
        recent_sum = zeroifnull(deterministic_sum(recent_score - PASS_MARK))
        return struct(
            count(past_score).alias("history_count"),
            margin.alias("margin"),
            ((recent_sum + margin) / (count(recent_score) + 1)).alias("recent_margin"),
            avg((past_score < PASS_MARK).cast("double")).alias("fail_share"),
        )

    def build_label(year_offset: int) -> Column:
        return avg(score_if(is_in_year(cutoff, year_offset))) < PASS_MARK

    return (
        with_exam_date(results.filter(all_not_null("student_id")))
        .groupBy("student_id")
        .agg(
            build_features(0).alias("now"),
            build_label(0).alias("failed_next_year"),
            build_features(-1).alias("year_ago"),
            build_label(-1).alias("failed_last_year"),
        )
        .filter(col("now.history_count") > 0)
    )


@dataclass(frozen=True)
class RiskModel:
    """The weights of a logistic regression."""

    intercept: float
    margin: float
    recent_margin: float
    fail_share: float

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Fit the model on the previous year's features and labels from `build_student_features`.

        Prior pseudo-observations keep the fit well defined with no examples or only one class.
        """
        label = col("failed_last_year")
        labelled_df = features.filter(
            (col("year_ago.history_count") > 0) & label.isNotNull()
        ).select(
            array(*(col("year_ago")[name] for name in _FEATURES)).alias("features"),
            label.cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        training_df = labelled_df.union(
            _prior_pseudo_observations(features.sparkSession)
        )
        l2_penalty = 1 / (labelled_df.count() + len(_PRIOR_MARGINS))
        lr_model = LogisticRegression(regParam=l2_penalty, weightCol="weight").fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        # Round for reproducibility: the last digits depend on floating-point summation order.
        weights = [lr_model.intercept, *lr_model.coefficients]
        return cls(*(round(float(weight), 5) for weight in weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        return cls(**spark.read.parquet(f"{path}/weights").first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model weights to Parquet."""
        write_parquet(create_single_row_df(spark, **asdict(self)), f"{path}/weights")

    def score(self, features: DataFrame) -> DataFrame:
        """Predict the ``risk`` of each student in the output of `build_student_features`."""
        terms = (getattr(self, name) * col("now")[name] for name in _FEATURES)
        return features.select(
            "student_id",
            "now.history_count",
            "now.fail_share",
            "failed_next_year",
            logistic(self.intercept + sum(terms)).alias("risk"),
        )


def _prior_pseudo_observations(spark: SparkSession) -> DataFrame:
    margins = create_single_row_df(spark).select(
        explode(lit(list(_PRIOR_MARGINS))).alias("margin")
    )
    fail_probability = logistic(_PRIOR_SLOPE * col("margin"))
    weighted_labels = explode(
        create_map(lit(1.0), fail_probability, lit(0.0), 1 - fail_probability)
    )
    return margins.select(array("margin", "margin", fail_probability), weighted_labels)


def evaluate_risk_scores(risk_scores: DataFrame) -> DataFrame:
    """Return the Brier scores of the model and the baseline (each student's past failure rate)."""
    label = col("failed_next_year").cast("double")
    return risk_scores.agg(
        count(label).alias("student_count"),
        avg((col("risk") - label) ** 2).alias("model_brier"),
        avg((col("fail_share") - label) ** 2).alias("baseline_brier"),
    )
