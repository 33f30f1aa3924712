"""Per-block regression statistics, computed inside a Spark task.

This module is pickled by value for the executors, so it must not import the rest of the library.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = "block bigint, own array<string>, shared array<string>, codes binary, outcomes binary"
SLOPES_SCHEMA = (
    "block bigint, level string, effect double, direction double, "
    "gradient double, curvature double, response double"
)
EFFECTS_SCHEMA = "level string, effect double"

_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-10


class Family(NamedTuple):
    """A GLM family, mapping the linear predictor (the sum of effects) to the expected outcome.

    Attributes:
        mean: the inverse link function.
        slope: the derivative of ``mean``, expressed in terms of the mean.
        longest_step: the largest step in the linear predictor that is guaranteed to lower the loss.
    """

    mean: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]
    longest_step: float


LINEAR = Family(lambda eta: eta, np.ones_like, float("inf"))
# Over a distance d the logistic curvature grows by at most a factor of e^d, so a Newton step lowers
# the loss as long as e^d - d - 1 < d^2, which holds up to d = 1.79.
LOGISTIC = Family(
    lambda eta: (1 + np.tanh(eta / 2)) / 2, lambda mean: mean * (1 - mean), 1.75
)


def pack(rows: pa.Table) -> pa.Table:
    """Encode a block's observations as a single `BLOCK_SCHEMA` row.

    The input columns are block, is_own, outcome and one level per factor. ``is_own`` is true if the
    first factor's level is local to the block, i.e. occurs in no other block. The codes index into
    the local (``own``) levels followed by the shared levels.
    """
    levels = pa.concat_arrays([column.combine_chunks() for column in rows.columns[3:]])
    local_levels = pc.unique(rows.column(3).filter(rows["is_own"]))
    encoded = pa.concat_arrays([local_levels, levels]).dictionary_encode()
    string_list_type = pa.list_(pa.string())
    return pa.table(
        {
            "block": rows["block"][:1],
            "own": pa.array([local_levels.to_pylist()], string_list_type),
            "shared": pa.array(
                [encoded.dictionary[len(local_levels) :].to_pylist()], string_list_type
            ),
            "codes": [
                encoded.indices[len(local_levels) :].to_numpy().astype("<i4").tobytes()
            ],
            "outcomes": [rows["outcome"].to_numpy().astype("<f8").tobytes()],
        }
    )


class Block:
    """A decoded block whose local effects are optimised with the shared effects held fixed.

    ``state`` holds the effect and search direction of each shared level. Both default to 0 for
    missing levels.
    """

    def __init__(
        self, packed: pa.Table, state: pa.Table, family: Family, penalty: float
    ):
        self.number = packed["block"][0]
        self.own = packed["own"][0].values
        self.shared = packed["shared"][0].values
        outcomes = np.frombuffer(packed["outcomes"][0].as_py(), "<f8")
        codes = np.frombuffer(packed["codes"][0].as_py(), "<i4")
        self.codes = codes.astype(np.intp).reshape(-1, len(outcomes))
        self.penalty = penalty

        state_indices = pc.index_in(
            pa.concat_arrays([self.own, self.shared]), state["level"]
        )
        self.effects, self.direction = (
            np.array(state[name].take(state_indices).fill_null(0.0))
            for name in ("effect", "direction")
        )
        for _ in range(_MAX_NEWTON_STEPS):
            means = family.mean(self.effects[self.codes].sum(axis=0))
            self.errors = means - outcomes
            self.weights = family.slope(means)
            step = self._own_step(self.errors, self.effects)
            if np.all(
                np.abs(step) <= _CONVERGENCE_TOLERANCE * (1 + np.abs(outcomes).max())
            ):
                return
            self.effects = self.effects + step.clip(
                -family.longest_step, family.longest_step
            )
        raise ArithmeticError(
            f"A block's effects did not settle within {_MAX_NEWTON_STEPS} steps"
        )

    def slopes(self) -> pa.Table:
        """Return this block's contribution to each shared level's derivatives, as `SLOPES_SCHEMA`.

        ``response`` is the Hessian-vector product with the search direction. It accounts for the
        local effects being re-optimised as the shared effects change.
        """
        predictor_deltas = self.direction[self.codes].sum(axis=0)
        predictor_deltas += self._own_step(
            self.weights * predictor_deltas, self.direction
        )[self.codes[0]]
        columns = {
            "effect": self.effects,
            "direction": self.direction,
            "gradient": self._per_level(self.errors, self.codes),
            "curvature": self._per_level(self.weights, self.codes),
            "response": self._per_level(self.weights * predictor_deltas, self.codes),
        }
        keys = {"block": pa.repeat(self.number, len(self.shared)), "level": self.shared}
        return pa.table(
            keys | {name: values[len(self.own) :] for name, values in columns.items()}
        )

    def own_effects(self) -> pa.Table:
        """Return the effects of the local levels, as `EFFECTS_SCHEMA`."""
        return pa.table({"level": self.own, "effect": self.effects[: len(self.own)]})

    def _own_step(self, errors: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return each local level's Newton step for the given errors, and 0 for shared levels."""
        gradient = self._per_level(errors, self.codes[:1]) + self.penalty * coefficients
        gradient[len(self.own) :] = 0
        return -gradient / (
            self._per_level(self.weights, self.codes[:1]) + self.penalty
        )

    def _per_level(self, values: np.ndarray, factor_codes: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(codes, values, len(self.effects)) for codes in factor_codes
        )
