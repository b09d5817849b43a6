"""String helpers matching the trading database's collation, which ignores case and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and right-trim text for comparison, grouping and sorting. Accents and leading spaces are preserved."""
    return F.lower(F.rtrim(text))


def equals_any(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case and trailing spaces."""
    return normalize_text(text).isin([normalize_text(F.lit(value)) for value in values])


def unpadded_length(text: ColumnOrName) -> Column:
    """Return the length in characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def concat_non_null(*columns: ColumnOrName) -> Column:
    """Concatenate strings without a separator, treating nulls as empty strings."""
    return F.concat_ws("", *columns)
