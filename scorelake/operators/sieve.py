"""Separate rows with unique keys from possible duplicates, without shuffling the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from scorelake.functions.names import column

# The filter has at most 2^20 64-bit words and is selective up to about twenty million duplicate
# keys. Beyond that the false positive rate rises, which affects performance but not correctness.
WORD_BITS = 20

_NUM_PROBES = 3
_BITS_PER_PROBE = 6


class DuplicateKeyBloomFilter:
    """A Bloom filter of the keys that occur more than once across the input DataFrames.

    Keys are compared null-safely, and only a short hash of each is shuffled to build the filter.
    The inputs are scanned several times, so they should be materialized, or be deterministic and
    cheap to derive from a materialized table. Their key columns must have the same types.
    """

    def __init__(self, keys: Sequence[str], *dfs: DataFrame):
        types = dict(dfs[0].dtypes)
        # Exclude maps and collated strings, since equal values may hash differently.
        hashable_keys = [
            key
            for key in keys
            if "map<" not in types[key] and "collate" not in types[key]
        ]
        unused_bits = 64 - WORD_BITS - _NUM_PROBES * _BITS_PER_PROBE
        self._hash = shiftrightunsigned(
            xxhash64(lit(0), *map(column, hashable_keys)), unused_bits
        )

        hashes_df = reduce(
            DataFrame.union, (df.select(self._hash.alias("hash")) for df in dfs)
        )
        duplicates_df = hashes_df.groupBy("hash").count().filter(col("count") > 1)
        self._words = duplicates_df.groupBy(
            _word_index(col("hash")).alias("_sieve_word")
        ).agg(zeroifnull(bit_or(_bit_mask(col("hash")))).alias("_sieve_bits"))

    def single(self, df: DataFrame) -> DataFrame:
        """Return the rows of one input whose key is guaranteed to be unique across all inputs."""
        return self._join(df, "anti")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the possible duplicates that `single` omits. Rows sharing a key stay together."""
        return self._join(df, "semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        missing_bits = _bit_mask(self._hash).bitwiseAND(bitwise_not("_sieve_bits"))
        might_contain = (_word_index(self._hash) == col("_sieve_word")) & (
            missing_bits == 0
        )
        return df.join(broadcast(self._words), might_contain, how)


def _word_index(key_hash: Column) -> Column:
    return shiftright(key_hash, _NUM_PROBES * _BITS_PER_PROBE)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, n * _BITS_PER_PROBE).bitwiseAND(63)
        for n in range(_NUM_PROBES)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), pos.cast("int"))
        for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
