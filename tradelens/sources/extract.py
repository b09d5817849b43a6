"""Reader for the trading database extract: a directory with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradelens.sources.schemas import SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """Raised when source tables have missing columns or mismatched column types."""


class Extract:
    """Reads source tables with their declared schemas, e.g. ``extract["sales_orders"]``."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.folder = str(source_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
                self.path(table)
            )
        return self._tables[table]

    def path(self, table: str) -> str:
        """Return the path of the table's Parquet file or directory."""
        return f"{self.folder}/{table}.parquet"

    def check(self, *tables: str) -> None:
        """Raise :class:`SourceSchemaError` if any declared column is missing or has the wrong type.

        Reading with an explicit schema fills missing columns with nulls, so loads call this before writing.
        """
        errors = [error for table in tables for error in self._schema_problems(table)]
        if errors:
            raise SourceSchemaError("; ".join(errors))

    def _schema_problems(self, table: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        expected_types = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromDDL(SOURCE_SCHEMAS[table])
        }
        return [
            f"{table}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in expected_types.items()
            if actual_types.get(column) != data_type
        ]
