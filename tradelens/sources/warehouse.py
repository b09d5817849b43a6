"""Versioned external Parquet tables in a dedicated catalog database.

Overwriting a Parquet directory deletes the old data before the new data is written, so a failed job loses
the table, and a job cannot read the table it overwrites. Instead, each overwrite goes to a new version directory,
and the catalog location is updated once the write is committed::

    <warehouse>/order_staging/v00000001/    superseded
    <warehouse>/order_staging/v00000002/    current

Partitioned tables are switched one partition at a time, so only affected partitions are rewritten. Each
version has a manifest of the partitions it inherits from earlier versions. The latest committed version therefore
describes the whole table, and a new session can recover its tables even without a metastore.
Files are never deleted; :meth:`Table.superseded_folders` lists the directories eligible for cleanup. Concurrent
writes to a table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradelens.functions.columns import quoted
from tradelens.sources.folders import Folder
from tradelens.sources.literals import conform_to_schema
from tradelens.sources.scratch import new_scratch_path

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, DDL schema and optional date or integer partition column."""

    name: str
    columns: str
    partition_by: str | None = None


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition_name: str) -> str:
    column, value = partition_name.split("=", 1)
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else _quote_sql_string(value)})"


def _version(table_folder: Folder, version_number: int) -> Folder:
    return table_folder / f"v{version_number:08d}"


def _parse_version_number(version: Folder | None) -> int:
    return int(version.name[1:]) if version else 0


def _iter_committed_versions(table_folder: Folder) -> Iterator[Folder]:
    """Iterate over a table's committed version directories, latest first."""
    versions = (
        table_folder / name
        for name in reversed(table_folder.names())
        if re.fullmatch(r"v\d{8}", name)
    )
    return filter(Folder.is_finished, versions)


class Warehouse:
    """A directory of tables and the catalog database in which they are registered.

    ``path`` defaults to a new, empty location in the shared scratch directory. ``database`` defaults to a
    name derived from the path, so tables from different warehouses never collide.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "warehouse"))
        self.database = (
            database
            or f"tradelens_{hashlib.sha256(self.folder.url.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_quote_sql_string(self.folder.url)}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table, view or function."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def open(self, definition: TableDefinition) -> Table:
        """Open the table, creating an empty one if it does not exist."""
        table = Table(self, definition)
        table.attach()
        return table

    def create(self, definition: TableDefinition) -> Table:
        """Create an empty table, replacing any existing one."""
        table = Table(self, definition)
        table.recreate()
        return table

    def save(self, name: str, df: DataFrame) -> Table:
        """Create or replace a table using the DataFrame's rows and schema."""
        table = Table(self, TableDefinition(name, df.schema.toNullable().toDDL()))
        table.recreate(df)
        return table

    def saved(self, name: str) -> Table:
        """Open a table previously written by :meth:`save`, inferring the schema from its files."""
        latest_version = next(_iter_committed_versions(self.folder / name), None)
        if not latest_version:
            raise LookupError(f"There is no table {name} in {self.folder.url}")
        schema = self.spark.read.parquet(latest_version.url, mergeSchema=True).schema
        return self.open(TableDefinition(name, schema.toDDL()))


class Table:
    """A versioned table, obtained from a :class:`Warehouse` and queryable in SQL as :attr:`name`."""

    def __init__(self, warehouse: Warehouse, definition: TableDefinition) -> None:
        self.spark = warehouse.spark
        self.name = warehouse.qualified(definition.name)
        self.partition_by = definition.partition_by
        self._columns = definition.columns
        self._folder = warehouse.folder / definition.name
        self._newest_known = next(_iter_committed_versions(self._folder), None)

    @property
    def schema(self) -> StructType:
        """The catalog schema, with the partition column last."""
        return self.spark.table(self.name).schema

    def read(self) -> DataFrame:
        """Refresh cached metadata and return the table's current rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def last_load(self) -> int | None:
        """Return the ``load`` ID of the latest overwrite, which is committed atomically with the data."""
        return self._manifest().get("load")

    def append(self, df: DataFrame, *, by_position: bool = False) -> None:
        """Cast rows to the table schema and append them. A failed write appends nothing."""
        self._clustered(
            conform_to_schema(df, self.schema, by_position=by_position)
        ).write.insertInto(self.name)

    def refresh(self, df: DataFrame, load: int | None = None) -> None:
        """Overwrite all rows, preserving the schema. ``df`` may be derived from this table."""
        df = self._clustered(conform_to_schema(df, self.schema))
        self._switch_to(self._write_version(df, self._current_partitions(), load))

    def replace_partitions(
        self,
        df: DataFrame,
        values: Iterable[int | date | None],
        load: int | None = None,
    ) -> None:
        """Overwrite the partitions listed in ``values`` with ``df``. Those with no rows in ``df`` become empty."""
        partition_names = [
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        ]
        df = conform_to_schema(df, self.schema)
        self._switch_to(
            self._write_version(
                self._clustered(df) if len(partition_names) > 1 else df,
                partition_names,
                load,
            )
        )

    def add_columns(self, columns_ddl: str) -> None:
        """Add nullable columns without rewriting data files. The new columns are null for existing rows."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
        # Write an empty file to persist the new schema for sessions that do not share this catalog.
        self.spark.table(self.name).limit(0).write.insertInto(self.name)

    def recreate(self, df: DataFrame | None = None) -> None:
        """Recreate the table from its definition, populating it with ``df`` if provided."""
        self._write_version(df, self._current_partitions(), None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._register()

    def attach(self) -> None:
        """Sync the catalog with storage, completing any version switch interrupted by a crash."""
        if not self._newest():
            self.recreate()
        elif not self.spark.catalog.tableExists(self.name):
            self._register()
        elif not self._location().endswith(f"/{self._newest().name}"):
            self._relocate(self._newest(), self._current_partitions())

    def superseded_folders(self) -> list[str]:
        """List superseded data directories. They are safe to delete once no query is reading them."""
        _, *older_versions = _iter_committed_versions(self._folder)
        if not self.partition_by:
            return sorted(version.url for version in older_versions)
        older_partitions = {
            partition
            for version in older_versions
            for partition in self._partitions_in(version).items()
        }
        return sorted(
            self._partition_url(*partition)
            for partition in older_partitions - self._current_partitions().items()
        )

    def _later_versions(self) -> Iterator[Folder]:
        """Iterate over versions newer than the cached one, probing each path to avoid a directory listing."""
        version_numbers = count(_parse_version_number(self._newest_known) + 1)
        return takewhile(
            Folder.exists,
            (_version(self._folder, number) for number in version_numbers),
        )

    def _newest(self) -> Folder | None:
        for version in filter(Folder.is_finished, self._later_versions()):
            self._newest_known = version
        return self._newest_known

    def _manifest(self) -> dict:
        latest_version = self._newest()
        return (
            json.loads((latest_version / _MANIFEST).read_text())
            if latest_version
            else {}
        )

    def _partitions_in(self, version: Folder | None) -> dict[str, str]:
        """Map each ``column=value`` partition stored directly in a version directory to that version's name."""
        names = version.names() if self.partition_by and version else []
        return {
            name: version.name
            for name in names
            if name.startswith(f"{self.partition_by}=")
        }

    def _current_partitions(self) -> dict[str, str]:
        inherited = self._manifest().get("inherited", {}) if self.partition_by else {}
        return inherited | self._partitions_in(self._newest())

    def _partition_url(self, partition_name: str, version_name: str) -> str:
        return f"{self._folder.url}/{version_name}/{partition_name}"

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Spark splits large partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write_version(
        self, df: DataFrame | None, replaced_partitions: Iterable[str], load: int | None
    ) -> Folder:
        inherited = self._current_partitions()
        version = _version(
            self._folder,
            max(map(_parse_version_number, [self._newest(), *self._later_versions()]))
            + 1,
        )
        for name in replaced_partitions:
            inherited.pop(name, None)
            version.add_folder(name)
        (version / _MANIFEST).write_text(
            json.dumps({"inherited": inherited, "load": load})
        )
        if df is not None:
            df.write.parquet(version.url, mode="append", partitionBy=self.partition_by)
        version.mark_finished()
        return version

    def _register(self) -> None:
        """Register the table, pointing it at the latest version only after all partitions are registered."""
        partitioning = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        location = self._folder if self.partition_by else self._newest()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self._columns}) "
            f"USING parquet {partitioning} LOCATION {_quote_sql_string(location.url)}"
        )
        if self.partition_by:
            self._relocate(self._newest(), self._current_partitions())

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]

    def _switch_to(self, version: Folder) -> None:
        self._relocate(version, self._partitions_in(version))

    def _relocate(self, version: Folder, partitions: dict[str, str]) -> None:
        """Update catalog locations. Existing partitions are altered, not dropped, so they stay visible to readers."""
        registered = (
            {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
            if partitions
            else set()
        )
        add_clauses = []
        for name, version_name in partitions.items():
            location = (
                f"LOCATION {_quote_sql_string(self._partition_url(name, version_name))}"
            )
            if name in registered:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {_partition_clause(name)} SET {location}"
                )
            else:
                add_clauses.append(f"{_partition_clause(name)} {location}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_string(version.url)}"
        )
