"""Ridge-penalised regression on crossed categorical factors, such as student and teacher.

There is one effect per level of each factor, so the number of coefficients grows with the data. They
stay in DataFrames and are never collected or broadcast. The observations are stored once, partitioned
into blocks by the first factor. Given the other effects, each block solves for its local levels
exactly, so their effects are never shuffled. A skewed level is salted across several blocks instead,
and is treated as a shared level, like the levels of the other factors.

The shared effects are fitted by conjugate gradients with a diagonal preconditioner: each iteration
sends them to their blocks, aggregates the derivatives per level, and collects a few scalars.
"""

import logging
import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scorelake.operators import blocks
from scorelake.operators.blocks import Block, Family
from scorelake.operators.frames import create_empty_df
from scorelake.operators.joins import lookup
from scorelake.storage.scratch import bucketed, materialize, step_store

cloudpickle.register_pickle_by_value(blocks)

log = logging.getLogger(__name__)

LINEAR, LOGISTIC = blocks.LINEAR, blocks.LOGISTIC

# Block assignments are broadcast, once per fit, if the first factor has at most this many levels.
MAX_BROADCAST_LEVELS = 100_000
MAX_ITERATIONS = 1000
MIN_ROWS_PER_BUCKET = 50_000
ROWS_PER_BLOCK = 250_000

# With billions of observations, a level's gradient is only accurate to this fraction of their weight.
_PRECISION = 1e-9
_PARTS_PER_BLOCK = 16
_BLOCKS_PER_BUCKET = 8
_STATE_SCHEMA = "level string, blocks array<bigint>, effect double, direction double"


def fit_fixed_effects(
    observations: DataFrame,
    factors: Sequence[str],
    outcome: Column,
    family: Family,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit the model and return the ``effect`` of each ``factor`` and ``level``.

    The effects minimise the negative log-likelihood (for `LINEAR`, half the sum of squared errors)
    plus ``penalty`` / 2 times their squared L2 norm. The factors must be non-null string columns.
    List the highest-cardinality factor first and the second-highest last.

    The fit converges when no gradient exceeds ``tolerance`` times the penalty. Effects of different
    factors can offset each other, and in those directions only the penalty contributes curvature.
    The gradient-to-penalty ratio, not the last step size, therefore indicates the remaining error.
    """
    spark = observations.sparkSession
    rows = materialize(
        observations.select(*factors, outcome.cast("double").alias("outcome"))
    )
    row_count = rows.count()
    parallelism = spark.sparkContext.defaultParallelism
    min_buckets = max(1, min(parallelism, row_count // MIN_ROWS_PER_BUCKET))
    block_count = max(min_buckets, math.ceil(row_count / ROWS_PER_BLOCK))
    bucket_count = max(min_buckets, block_count // _BLOCKS_PER_BUCKET)
    rows_per_salt = max(1, math.ceil(row_count / block_count / _PARTS_PER_BLOCK))
    partitioned_df = _assign_blocks(
        rows, factors, block_count, rows_per_salt
    ).repartition(bucket_count, "block")
    packed_df = partitioned_df.groupBy("block").applyInArrow(
        blocks.pack, blocks.BLOCK_SCHEMA
    )

    # From here on, the column named after the first factor holds block IDs instead of levels.
    block_key = factors[0]
    with bucketed(
        packed_df.withColumn(block_key, col("block")), [block_key], bucket_count
    ) as design_df:

        def map_blocks(
            state_df: DataFrame, block_fn: Callable[[Block], pa.Table], schema: str
        ) -> DataFrame:
            def process_block(block: pa.Table, effects: pa.Table) -> pa.Table:
                return block_fn(Block(block, effects, family, penalty))

            exploded_df = state_df.select(
                explode("blocks").alias(block_key), "level", "effect", "direction"
            )
            return (
                design_df.groupBy(block_key)
                .cogroup(exploded_df.groupBy(block_key))
                .applyInArrow(process_block, schema)
            )

        def compute_derivatives(state_df: DataFrame) -> DataFrame:
            return _aggregate_derivatives(
                map_blocks(state_df, Block.slopes, blocks.SLOPES_SCHEMA), penalty
            )

        # A block-local effect can change by as much as the effects of all other factors combined.
        max_update = family.longest_step / max(1, 2 * (len(factors) - 1))
        initial_state_df = create_empty_df(spark, StructType.fromDDL(_STATE_SCHEMA))
        shared_effects_df = _minimise_loss(
            initial_state_df, compute_derivatives, max_update, penalty, tolerance
        )
        local_effects_df = materialize(
            map_blocks(shared_effects_df, Block.own_effects, blocks.EFFECTS_SCHEMA)
        )

    level_parts = split("level", ":", 2)
    return local_effects_df.unionByName(
        shared_effects_df.select(*local_effects_df.columns)
    ).select(
        get(lit(list(factors)), level_parts[0].cast("int")).alias("factor"),
        level_parts[1].alias("level"),
        "effect",
    )


def _minimise_loss(
    state_df: DataFrame,
    compute_derivatives: Callable[[DataFrame], DataFrame],
    max_update: float,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    checkpoint = step_store(state_df.sparkSession)
    effect = col("effect")
    direction = col("direction")
    gradient = col("gradient")
    curvature = col("curvature")
    response = col("response")
    min_curvature = greatest(lit(penalty), curvature * _PRECISION)
    agg_exprs = [
        zeroifnull(F.max(F.abs(gradient) / min_curvature)).alias("distance"),
        F.max(F.abs(direction)).alias("largest_move"),
        F.sum(gradient * direction).alias("slope"),
        F.sum(response * direction).alias("bend"),
        F.sum(gradient * response / curvature).alias("overlap"),
        F.sum(response * response / curvature).alias("overlap_per_step"),
    ]

    for iteration in range(MAX_ITERATIONS):
        derivatives_df = checkpoint(compute_derivatives(state_df))
        stats = derivatives_df.agg(*agg_exprs).first()
        log.debug(
            "Step %d: at most about %g from the optimum", iteration, stats.distance
        )
        if stats.distance <= tolerance:
            return derivatives_df

        # Take a Newton step along the search direction, then compute the next conjugate direction.
        step_size = momentum = 0.0
        if stats.bend > 0:
            max_step_size = max_update / stats.largest_move
            step_size = max(
                -max_step_size, min(max_step_size, -stats.slope / stats.bend)
            )
            if abs(step_size) < max_step_size:
                momentum = (
                    stats.overlap + step_size * stats.overlap_per_step
                ) / stats.bend
        state_df = derivatives_df.select(
            "level",
            "blocks",
            (effect + step_size * direction).alias("effect"),
            (
                momentum * direction - (gradient + step_size * response) / curvature
            ).alias("direction"),
        )
    raise ArithmeticError(f"The effects did not settle within {MAX_ITERATIONS} steps")


def _assign_blocks(
    rows: DataFrame, factors: Sequence[str], block_count: int, rows_per_salt: int
) -> DataFrame:
    """Assign materialized rows to blocks for `blocks.pack`, prefixing each level with its factor index.

    Each level of the first factor is assigned by the MinHash of its levels of the last factor. This
    tends to co-locate students with the same teachers, so a teacher's effect is sent to few blocks.
    """
    first_factor = factors[0]
    level_stats_df = materialize(
        rows.groupBy(first_factor).agg(
            pmod(F.min(xxhash64(factors[-1])), block_count).alias("near"),
            count("*").alias("size"),
        )
    )
    # Spread the levels of an overloaded block across the following blocks to limit skew.
    block_load_df = level_stats_df.groupBy("near").agg(
        ceil(F.sum("size") / (2 * rows_per_salt * _PARTS_PER_BLOCK)).alias("crowding")
    )
    block_span = when(
        col("crowding") > 1, col("crowding") * _PARTS_PER_BLOCK
    ).otherwise(1)
    assignments_df = level_stats_df.join(broadcast(block_load_df), "near").select(
        first_factor,
        (col("near") + pmod(xxhash64(first_factor), block_span)).alias("home"),
        ceil(col("size") / rows_per_salt).alias("parts"),
    )
    if level_stats_df.count() <= MAX_BROADCAST_LEVELS:
        assignments_df = broadcast(assignments_df)
    # The input is materialized, so these row IDs are deterministic across task retries.
    indexed_df = rows.withColumn("position", monotonically_increasing_id())
    block_id = pmod(col("home") + pmod(xxhash64("position"), col("parts")), block_count)
    return lookup(indexed_df, assignments_df, [first_factor]).select(
        block_id.alias("block"),
        (col("parts") == 1).alias("is_own"),
        "outcome",
        *(
            concat(lit(f"{index}:"), factor).alias(factor)
            for index, factor in enumerate(factors)
        ),
    )


def _aggregate_derivatives(
    block_derivatives_df: DataFrame, penalty: float
) -> DataFrame:
    """Return each shared level's penalised gradient, curvature and Hessian-vector product (``response``)."""
    effect = F.max("effect")
    direction = F.max("direction")
    return block_derivatives_df.groupBy("level").agg(
        collect_list("block").alias("blocks"),
        effect.alias("effect"),
        direction.alias("direction"),
        (F.sum("gradient") + penalty * effect).alias("gradient"),
        (F.sum("curvature") + penalty).alias("curvature"),
        (F.sum("response") + penalty * direction).alias("response"),
    )
