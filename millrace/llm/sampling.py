"""Bounded, deterministic sampling of labelled rows for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**40


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hash of ``key``, independent of row order and partitioning."""
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    # Pre-filter so that each of many partitions does not send its own ``max_rows`` rows to the final sort.
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )
