"""Helpers for building DataFrames from literals and conforming DataFrames to a schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tradelens.functions.columns import quoted


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(
    df: DataFrame, schema: str | StructType, *, by_position: bool = False
) -> DataFrame:
    """Select, order and cast columns according to the schema, matching them by name or by position."""
    schema = _to_struct_type(schema)
    source_df = df.toDF(*schema.names) if by_position else df
    return source_df.selectExpr(
        *[
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Build a small DataFrame from literal expressions to avoid starting a Python worker."""
    row_type = _to_struct_type(schema).toNullable()
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.tvf.inline(F.array(*structs).cast(ArrayType(row_type)))
