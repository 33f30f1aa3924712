"""Test the distributed solvers against dense or brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from scorelake.modeling import queries
from scorelake.operators import effects
from scorelake.operators.components import connected_components
from tests.comparison import get_physical_plan, collect_sorted_rows


def one_hot_encode(
    observations: list[tuple],
) -> tuple[np.ndarray, dict[tuple[int, str], int]]:
    """Return the one-hot design matrix and a mapping from (factor, level) to column index."""
    levels = sorted({level for row in observations for level in enumerate(row)})
    column_indices = {level: i for i, level in enumerate(levels)}
    design = np.zeros((len(observations), len(column_indices)))
    for i, row in enumerate(observations):
        design[i, [column_indices[level] for level in enumerate(row)]] = 1
    return design, column_indices


def fit_dense_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
        weights += np.linalg.solve(hessian, design.T @ (labels - probs) - weights) / 2
    return weights


def find_connected_components(edges: list[set]) -> list[set]:
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def test_logistic_fit_without_broadcast_handles_skewed_levels_with_no_passes(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(effects, "MAX_BROADCAST_LEVELS", 0)
    monkeypatch.setattr(effects, "MIN_ROWS_PER_BUCKET", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_store = effects.step_store(spark)

    def spy_store(df):
        plans.append(get_physical_plan(df))
        return original_store(df)

    monkeypatch.setattr(effects, "step_store", lambda _: spy_store)
    attempts_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) student",
        "string(least(id % 7, 4)) paper",
        "paper <> '4' AND (paper = '0' OR hash(id) > 0) passed",
    )
    rows = collect_sorted_rows(attempts_df)
    design, column_indices = one_hot_encode([row[:2] for row in rows])
    expected_weights = fit_dense_logistic_regression(
        design, np.array([row[2] for row in rows])
    )
    factors = ["student", "paper"]
    effects_df = effects.fit_fixed_effects(
        attempts_df, factors, col("passed"), effects.LOGISTIC, 1.0, 5e-4
    )
    for factor, level, effect in collect_sorted_rows(effects_df):
        assert effect == pytest.approx(
            expected_weights[column_indices[factors.index(factor), level]], abs=5e-3
        )
    assert "Bucketed: true" in plans[-1]
    student_shuffles = re.findall(r"Exchange hashpartitioning\(student#", plans[-1])
    assert len(student_shuffles) == 1, "the effects move, and the observations stay"


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[401:600]),
    ]
    edges += [*zip(nodes[600::2], nodes[601::2]), (nodes[0], nodes[0]), edges[0][::-1]]
    components = find_connected_components([set(edge) for edge in edges])
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(actual_df) == sorted(expected)
