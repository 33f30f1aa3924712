"""Helpers for Arrow UDFs that process text columns in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

import scorelake.llm
from scorelake.llm.arrays import slice_by_weight

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(scorelake.llm)

CHUNK_BYTES = 1 << 19


def chunk_slices(*columns: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices covering about ``limit`` bytes each. Individual texts are never split."""
    row_sizes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    return slice_by_weight(row_sizes, limit)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of non-null text columns.

    Only the input columns are sent to the Python worker, and its working memory scales with the
    chunk size rather than Spark's batch size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(*columns, limit=limit)
        return pa.concat_arrays(
            [func(*(texts[chunk] for texts in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
