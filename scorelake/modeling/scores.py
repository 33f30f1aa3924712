"""Score prediction with an additive model, and recommendations of courses to practise."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from scorelake.functions.numbers import clamp, deterministic_sum
from scorelake.model import MAX_SCORE, MIN_SCORE, PASS_MARK
from scorelake.modeling.history import is_history
from scorelake.operators.frames import all_not_null
from scorelake.operators.joins import estimate_broadcast_size, lookup
from scorelake.operators.ordering import (
    with_row_number,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from scorelake.storage.files import write_parquet
from scorelake.storage.scratch import materialize, scratch_scope, step_store
from scorelake.warehouse.results import is_score_in_range, with_course, with_exam_date

# Broadcast effect tables shared by many students up to this size, to avoid shuffling the results.
MAX_BROADCAST_BYTES = 128 << 20


@dataclass(frozen=True)
class Term:
    """One effect per value of ``keys``, shrunk towards zero by ``prior`` pseudo-observations."""

    name: str
    keys: tuple[str, ...]
    prior: float


COURSE = Term("course", ("course_name",), 10)
ASSESSMENT = Term("assessment", ("assessment_type",), 10)
SCHOOL = Term("school", ("school_id",), 50)
STUDENT = Term("student", ("student_id",), 1)
TEACHER = Term("teacher", ("teacher_id",), 10)
APTITUDE = Term("aptitude", ("student_id", "course_name"), 2)

PREDICTION_TERMS = (ASSESSMENT, SCHOOL, STUDENT, TEACHER, APTITUDE)
RECOMMENDATION_TERMS = (COURSE, ASSESSMENT, STUDENT, APTITUDE)


@dataclass(frozen=True)
class ScoreModel:
    """Models a score as the overall mean plus one effect per term. Unknown or null keys add zero.

    Effects are stored as Parquet tables and joined to the input, so the model scales with the data.
    """

    overall_mean: float
    effects: dict[Term, DataFrame]

    @classmethod
    def fit(
        cls, history: DataFrame, path: str, terms: Sequence[Term] = PREDICTION_TERMS
    ) -> Self:
        """Fit each term to the residuals of the preceding terms, and save the model to ``path``.

        Residuals are carried forward with only the key columns that later terms need, so each term
        costs one aggregation and one join, which splits skewed keys.
        """
        score = col("standard_score")
        residual = col("residual")
        mean = coalesce(
            try_divide(deterministic_sum(score), F.count(score)), lit(PASS_MARK)
        )
        mean_df = write_parquet(history.agg(mean.alias("mean")), f"{path}/overall")
        model = cls(mean_df.first()["mean"], {})
        residuals_df = history.withColumn("residual", score - model.overall_mean)
        with scratch_scope(history.sparkSession):
            checkpoint = step_store(history.sparkSession)
            for step, term in enumerate(terms, start=1):
                effect = deterministic_sum(residual) / (F.count(residual) + term.prior)
                groups = residuals_df.filter(all_not_null(*term.keys)).groupBy(
                    *term.keys
                )
                model.effects[term] = write_parquet(
                    groups.agg(effect.alias("effect")), f"{path}/{term.name}"
                )
                if remaining_keys := sorted(
                    {key for later_term in terms[step:] for key in later_term.keys}
                ):
                    updated_residual = (residual - zeroifnull("effect")).alias(
                        "residual"
                    )
                    effects = model.effects[term]
                    if model._can_broadcast(term):
                        effects = broadcast(effects)
                    residuals_df = checkpoint(
                        lookup(residuals_df, effects, term.keys).select(
                            *remaining_keys, updated_residual
                        )
                    )
        return model

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, terms: Sequence[Term] = PREDICTION_TERMS
    ) -> Self:
        """Load a model written by `fit`."""
        effects = {term: spark.read.parquet(f"{path}/{term.name}") for term in terms}
        return cls(spark.read.parquet(f"{path}/overall").first()["mean"], effects)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_score``, using only the terms whose key columns are in ``rows``."""
        prediction = clamp(col("expected"), MIN_SCORE, MAX_SCORE)
        return (
            self._expected(rows)
            .withColumn("predicted_score", prediction)
            .drop("expected")
        )

    def _expected(self, rows: DataFrame) -> DataFrame:
        """Add ``expected``, the overall mean plus all applicable effects.

        Joins that may shuffle run first, while the rows are still narrow.
        """
        terms = [term for term in self.effects if set(term.keys) <= set(rows.columns)]
        effect_columns = {term: f"_effect_{index}" for index, term in enumerate(terms)}
        can_broadcast = {term: self._can_broadcast(term) for term in terms}
        for term in sorted(terms, key=can_broadcast.get):
            effects = self.effects[term].withColumnRenamed(
                "effect", effect_columns[term]
            )
            rows = lookup(
                rows, broadcast(effects) if can_broadcast[term] else effects, term.keys
            )
        total = sum(map(zeroifnull, effect_columns.values()), lit(self.overall_mean))
        return rows.withColumn("expected", total).drop(*effect_columns.values())

    def _can_broadcast(self, term: Term) -> bool:
        """Return whether a term's effect table is small enough to broadcast.

        Per-student tables never qualify, because they grow with the results.
        """
        if "student_id" in term.keys:
            return False
        return (
            estimate_broadcast_size(self.effects[term], term.keys)
            <= MAX_BROADCAST_BYTES
        )


def prepare_model_input(results: DataFrame, test_details: DataFrame) -> DataFrame:
    """Materialize each result's IDs, course, date and score for reuse across training passes."""
    return materialize(
        with_exam_date(with_course(results, test_details)).select(
            *(
                "row_id",
                "student_id",
                "teacher_id",
                "school_id",
                "assessment_type",
                "course_name",
            ),
            *("exam_date", "standard_score"),
        )
    )


def evaluate_predictions(
    predictions: DataFrame, history: DataFrame, overall_mean: float
) -> DataFrame:
    """Return the RMSE of the model and the baseline (each student's past mean score)."""
    past_means = history.groupBy("student_id").agg(
        avg("standard_score").alias("past_mean")
    )

    def compute_rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("standard_score")) ** 2))

    return lookup(
        predictions.filter(is_score_in_range()), past_means, ["student_id"]
    ).agg(
        F.count("*").alias("result_count"),
        compute_rmse(col("predicted_score")).alias("model_rmse"),
        compute_rmse(coalesce("past_mean", lit(overall_mean))).alias("baseline_rmse"),
    )


def recommend_courses(
    model_input: DataFrame, cutoff: date, model_path: str, count: int = 2
) -> DataFrame:
    """Return each student's courses with the lowest predicted scores, ranked by ``priority``.

    ``model_input`` comes from `prepare_model_input`. Ties are broken by course name. Any course
    can be recommended, but no student-course cross join is needed: a student's untaken courses
    differ only in their course effect, so it is enough to score the taken courses and a few others.
    """
    keys = ["student_id", "course_name"]
    history = model_input.filter(all_not_null(*keys) & is_history(cutoff))
    model = ScoreModel.fit(history, model_path, RECOMMENDATION_TERMS)

    taken_courses = model.effects[APTITUDE].select(*keys)
    candidates = model.predict(
        taken_courses.unionByName(_candidate_courses(model, count)).distinct()
    )
    order_by = [col("predicted_score"), col("course_name")]
    return top_n_per_group(
        candidates, ["student_id"], order_by, count, "priority"
    ).select("student_id", "priority", "course_name", "predicted_score")


def _candidate_courses(model: ScoreModel, count: int) -> DataFrame:
    """Return student-course pairs that include each student's top ``count`` untaken courses.

    These are the hardest courses, or the first by name among those whose predictions are clamped
    to the minimum or maximum score. The difficulty ranking is split into blocks of 1, 2, 4, ...
    courses, each sorted by name. The courses tied at the minimum score form a prefix of the
    ranking, which is covered by one block per set bit of its length.
    """
    course_effects = model.effects[COURSE]
    student_effects = model.effects[STUDENT]
    num_courses, max_course_effect = course_effects.agg(
        F.count("*"), F.max("effect")
    ).first()
    levels = range(num_courses.bit_length() + 1)

    def make_block_key(level: int, index: Column) -> Column:
        return struct(lit(level).alias("level"), index.cast("bigint").alias("number"))

    containing_blocks = array(
        *(make_block_key(level, shiftright("hardness", level)) for level in levels)
    )
    block_window = Window.partitionBy("block").orderBy("course_name")
    courses_by_block = (
        with_row_number(course_effects, ["effect", "course_name"], "hardness", start=0)
        .select("course_name", explode(containing_blocks).alias("block"))
        .withColumn("place", row_number().over(block_window))
    )

    base_score = model.overall_mean + col("effect")
    thresholds = student_effects.select(
        "student_id", "effect", (MIN_SCORE - base_score).alias("limit")
    )
    thresholds_and_courses = thresholds.unionByName(
        course_effects.selectExpr("effect AS limit"), allowMissingColumns=True
    )
    tie_count_agg = {"tied": sum_before(col("student_id").isNull().cast("int"))}
    tie_counts = with_running_aggregates(
        thresholds_and_courses, [], ["limit", "student_id"], tie_count_agg
    )
    search_depth = (F.count("*") + count).alias("depth")
    search_depths = model.effects[APTITUDE].groupBy("student_id").agg(search_depth)

    hardest_blocks = transform(
        sequence(lit(0), col("depth") - 1), lambda index: make_block_key(0, index)
    )
    block_counts = {level: shiftright("tied", level) for level in levels}
    min_score_blocks = [
        when(num_blocks % 2 == 1, make_block_key(level, num_blocks - 1))
        for level, num_blocks in block_counts.items()
    ]
    max_score_block = when(
        base_score + lit(max_course_effect) >= MAX_SCORE,
        make_block_key(levels[-1], lit(0)),
    )
    positions = sequence(lit(1), least("depth", 2 ** col("block.level")).cast("int"))
    candidate_keys = (
        tie_counts.join(search_depths, "student_id")
        .withColumn(
            "block",
            explode(
                concat(
                    hardest_blocks,
                    array_compact(array(*min_score_blocks, max_score_block)),
                )
            ),
        )
        .select("student_id", "block", explode(positions).alias("place"))
    )
    return lookup(candidate_keys, courses_by_block, ["block", "place"], "inner").select(
        "student_id", "course_name"
    )
