"""Deterministic hash-based sampling, so that retried tasks produce the same results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column
from tradelens.sources.scratch import materialize_as_parquet

_FRACTION_BITS = 52


def hash_to_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by smallest hash. Only about twice that many are sorted, for any input size."""
    population = materialize_as_parquet(df, "population")
    sample_key = hash_to_uniform(*df.columns)
    candidates = population.filter(
        sample_key * population.count() <= 2 * max_rows + 100
    )
    return candidates.orderBy(sample_key, *df.columns).limit(max_rows)


def assign_fold(id_column: ColumnOrName, num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the id cast to string. A null id gets a null fold."""
    return F.crc32(as_column(id_column).cast("string")) % num_folds
