"""Load tables with ``varchar`` length limits without truncating values.

Lengths are measured as in the trading database: in UTF-16 code units, excluding trailing spaces. Spark's built-in
``varchar`` check counts characters instead, and fails the entire write if one value is too long.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.sources.warehouse import Table


def get_varchar_lengths(table: Table) -> dict[str, int]:
    """Return the length of each ``varchar`` column as declared in the catalog."""
    columns = table.spark.sql(f"DESCRIBE TABLE {table.name}").collect()
    varchar_matches = {
        row.col_name: re.fullmatch(r"varchar\((\d+)\)", row.data_type)
        for row in columns
    }
    return {name: int(match[1]) for name, match in varchar_matches.items() if match}


def stored_length(column: str) -> Column:
    """Return the length in UTF-16 code units, excluding trailing spaces. Characters above U+FFFF count as two."""
    return (F.octet_length(F.encode(F.rtrim(column), "UTF-16BE")) / 2).cast("int")


def _overlong_columns(lengths: Mapping[str, int]) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(stored_length(name) > length, name)
                for name, length in lengths.items()
            ]
        )
    )


def _trim_excess_padding(column: str, length: int) -> Column:
    return F.left(column, F.length(F.rtrim(column)) + length - stored_length(column))


def append_with_length_check(table: Table, df: DataFrame) -> DataFrame:
    """Append the rows that satisfy all length limits, trimming only trailing spaces beyond the limit.

    Returns the rejected rows unchanged, with the offending column names in ``overlong_columns``.
    """
    lengths = get_varchar_lengths(table)
    checked_df = df.withColumn("overlong_columns", _overlong_columns(lengths))
    is_valid = F.size("overlong_columns") == 0
    trimmed_columns = {
        name: _trim_excess_padding(name, length) for name, length in lengths.items()
    }
    table.append(checked_df.filter(is_valid).withColumns(trimmed_columns))
    return checked_df.filter(~is_valid)
