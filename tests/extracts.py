"""Building small extracts, and querying extracts with DuckDB."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tradelens.sources.schemas import SOURCE_SCHEMAS

OPEN_ENDED_VALID_TO = datetime(9999, 12, 31)

_STOCK_GROUPS_TYPE = pa.list_(
    pa.struct([("stock_group_id", pa.int64()), ("stock_group_name", pa.string())])
)

# Each declared type with its Arrow type and the value that stands in where a test gives none.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "text"),
    "boolean": (pa.bool_(), False),
    "date": (pa.date32(), date(2015, 6, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2012, 1, 1)),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal(1)),
    "decimal(18,3)": (pa.decimal128(18, 3), Decimal(10)),
    "binary": (pa.binary(), None),
    "array": (_STOCK_GROUPS_TYPE, None),
}
_DEFAULTS = {
    "backorder_order_id": None,
    "alternate_contact_person_id": None,
    "valid_to": OPEN_ENDED_VALID_TO,
}
_NULL_DIMENSION_IDS = dict.fromkeys(
    ["city_id", "customer_id", "employee_id", "stock_item_id"]
)


def make_rows(columns: str, *values: object) -> list[dict]:
    """Rows from the values of a few columns: a tuple for each row, or a plain value if there is one column."""
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else [row], strict=True)
        )
        for row in values
    ]


def build_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """The rows with all of the table's columns, filling in those that they leave out."""
    columns = re.findall(
        r"(\w+) (decimal\(\d+,\d\)|\w+)", SOURCE_SCHEMAS[table].split("<")[0]
    )
    defaults = {
        name: _DEFAULTS.get(name, _TYPES[data_type][1]) for name, data_type in columns
    }
    if table in ("dimension_keys", "member_changes"):
        defaults |= _NULL_DIMENSION_IDS
    assert all(
        row.keys() <= defaults.keys() for row in rows
    ), f"unknown column in {table}"
    schema = pa.schema([(name, _TYPES[data_type][0]) for name, data_type in columns])
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def read_rows(folder: Path | str, table: str) -> list[dict]:
    """All rows of an extracted table."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_extract(folder: Path, base: Path | None = None, **tables: list[dict]) -> str:
    """Write all tables, each with the rows of the ``base`` extract, if any, and then the given ones."""
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for table in SOURCE_SCHEMAS:
        rows = (read_rows(base, table) if base else []) + tables.get(table, [])
        pq.write_table(build_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


def run_duckdb_query(
    folder: Path | str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """The columns, with their type names, and the rows that DuckDB gives for a statement over an extract."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = connection.sql(statement)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )
