"""Tests for the shuffle behavior of the score model. All data is synthetic."""

import pytest

from scorelake.modeling import scores
from scorelake.modeling.scores import ScoreModel
from tests.comparison import get_physical_plan, collect_sorted_rows


@pytest.fixture
def history(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    cardinalities = dict(
        student_id=31, teacher_id=7, school_id=2, assessment_type=5, course_name=3
    )
    id_exprs = (
        f"string(nullif(id % {cardinality + 1}, 0)) {name}"
        for name, cardinality in cardinalities.items()
    )
    return spark.range(300).selectExpr(
        "id", *id_exprs, "double(pmod(hash(id), 100)) standard_score"
    )


def test_results_are_shuffled_only_for_student_terms(history, lake, monkeypatch):
    plans, store = [], scores.step_store(lake.spark)

    def record_plan_and_store(df):
        plans.append(get_physical_plan(df))
        return store(df)

    monkeypatch.setattr(scores, "step_store", lambda _: record_plan_and_store)
    model = ScoreModel.fit(history, lake.model("scores"))
    assert [plan.count("SortMergeJoin") for plan in plans] == [0, 0, 1, 0]
    assert get_physical_plan(model.predict(history)).count("SortMergeJoin") == 2


def test_predictions_match_with_and_without_broadcast(history, lake, monkeypatch):
    expected = collect_sorted_rows(
        ScoreModel.fit(history, lake.model("small")).predict(history)
    )
    monkeypatch.setattr(scores, "MAX_BROADCAST_BYTES", 0)
    predictions_df = ScoreModel.fit(history, lake.model("large")).predict(history)
    assert "Broadcast" not in get_physical_plan(predictions_df)
    assert collect_sorted_rows(predictions_df) == expected
