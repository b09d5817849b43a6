"""Tests for warehouse tables and their write operations."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import SimulatedCrash, simulate_restart, to_multiset, crash, values
from tradelens.operators import changes
from tradelens.operators.changes import KeyCheckResult
from tradelens.sources.literals import create_literal_df
from tradelens.sources.warehouse import TableDefinition, Warehouse

COLUMNS = "id bigint, name string, day date"
UNPARTITIONED_TABLE = TableDefinition("things", COLUMNS)
PARTITIONED_TABLE = TableDefinition("things", COLUMNS, partition_by="day")
MONDAY = date(2015, 6, 1)
TUESDAY = date(2015, 6, 2)
FRIDAY = date(2015, 6, 5)
SAMPLE_ROWS = [(1, "a", MONDAY), (2, None, TUESDAY), (3, "c", None)]

parametrize_layouts = pytest.mark.parametrize(
    "definition", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["plain", "partitioned"]
)


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, COLUMNS)


@pytest.fixture
def filled(warehouse, things):
    def populate_table(definition):
        table = warehouse.open(definition)
        table.append(things(*SAMPLE_ROWS))
        return table

    return populate_table


@parametrize_layouts
def test_table_can_be_refreshed_from_itself(filled, definition):
    table = filled(definition)
    table.refresh(table.read().filter("id = 1").withColumn("id", F.lit("7")))
    assert to_multiset(table.read()) == to_multiset([(7, "a", MONDAY)])
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("day", "date"),
    ]


@parametrize_layouts
def test_latest_writes_persist_after_restart(warehouse, filled, things, definition):
    table = filled(definition)
    changes.upsert(table, things((1, "moved", FRIDAY)), "id")
    table.append(things((4, "d", MONDAY)))
    expected_rows = to_multiset(
        [(1, "moved", FRIDAY), *SAMPLE_ROWS[1:], (4, "d", MONDAY)]
    )
    assert to_multiset(table.read()) == expected_rows
    assert (
        to_multiset(simulate_restart(warehouse).open(definition).read())
        == expected_rows
    )


@parametrize_layouts
def test_recreated_table_stays_empty_after_restart(warehouse, filled, definition):
    filled(definition)
    assert warehouse.create(definition).read().isEmpty()
    assert simulate_restart(warehouse).open(definition).read().isEmpty()


@pytest.mark.parametrize("write", ["append", "refresh"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, filled, write):
    table = filled(UNPARTITIONED_TABLE)
    name = F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise("fine")
    with pytest.raises(SparkRuntimeException, match="disk full"):
        getattr(table, write)(
            spark.range(8, numPartitions=4).withColumns(
                {"name": name, "day": F.lit(MONDAY)}
            )
        )
    assert to_multiset(table.read()) == to_multiset(SAMPLE_ROWS)
    assert to_multiset(
        simulate_restart(warehouse).open(UNPARTITIONED_TABLE).read()
    ) == to_multiset(SAMPLE_ROWS)


def test_upsert_rewrites_only_affected_partitions(filled, things, tmp_path):
    table = filled(PARTITIONED_TABLE)
    files_before = set(tmp_path.rglob("*.parquet"))
    changes.upsert(table, things((1, "new", MONDAY)), "id")
    files_after = set(tmp_path.rglob("*.parquet"))
    assert files_before < files_after
    assert {file.parent.name for file in files_after - files_before} == {
        f"day={MONDAY}"
    }
    assert [Path(url).parts[-2:] for url in table.superseded_folders()] == [
        ("v00000001", f"day={MONDAY}")
    ]


def test_all_partitions_stay_readable_during_refresh(spark, filled, monkeypatch):
    table = filled(PARTITIONED_TABLE)
    original_sql = spark.sql
    snapshots = []

    def run_sql_and_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(sorted(values(spark.table(table.name))))
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    table.refresh(table.read().withColumn("name", F.lit("new")))
    assert len(snapshots) > 3 and all(ids == [1, 2, 3] for ids in snapshots)


@parametrize_layouts
def test_open_completes_interrupted_refresh(
    warehouse, filled, things, monkeypatch, definition
):
    table = filled(definition)
    monkeypatch.setattr(table, "_relocate", crash)
    with pytest.raises(SimulatedCrash):
        table.refresh(things((9, "z", FRIDAY)), load=4)
    reopened = warehouse.open(definition)
    assert (to_multiset(reopened.read()), reopened.last_load()) == (
        to_multiset([(9, "z", FRIDAY)]),
        4,
    )


@parametrize_layouts
def test_delete_keeps_rows_where_predicate_is_null(spark, filled, definition):
    table = filled(definition)
    changes.delete_where(table, F.col("name") != "z")
    assert to_multiset(spark.sql(f"SELECT * FROM {table.name}")) == to_multiset(
        [SAMPLE_ROWS[1]]
    )


def test_added_columns_persist_after_restart_and_are_null_in_existing_rows(
    warehouse, things
):
    warehouse.save("things", things(*SAMPLE_ROWS)).add_columns("size int")
    table = simulate_restart(warehouse).saved("things")
    table.append(things((4, "d", FRIDAY)).withColumn("size", F.lit("12")))
    assert to_multiset(table.read().select("id", "size")) == to_multiset(
        [(1, None), (2, None), (3, None), (4, 12)]
    )


def test_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="no table things"):
        warehouse.saved("things")


@pytest.mark.parametrize(
    ("ids", "check"),
    [
        ([4, 1], KeyCheckResult(2, 0, 0, 1)),
        ([4, 5, 5, 5], KeyCheckResult(4, 0, 1, 0)),
        ([4, None, None], KeyCheckResult(3, 2, 0, 0)),
    ],
    ids=["stored", "repeated", "null"],
)
def test_append_unique_rejects_entire_batch_on_key_violation(
    filled, things, ids, check
):
    table = filled(UNPARTITIONED_TABLE)
    assert (
        changes.append_unique(table, things(*[(key, "x", FRIDAY) for key in ids]), "id")
        == check
    )
    assert not check.accepted
    assert to_multiset(table.read()) == to_multiset(SAMPLE_ROWS)


def test_append_unique_accepts_empty_batch(filled, things):
    assert changes.append_unique(filled(UNPARTITIONED_TABLE), things(), "id").accepted


def test_append_unique_propagates_errors_other_than_key_violations(spark, warehouse):
    table = warehouse.create(TableDefinition("numbers", "id bigint, amount int"))
    with pytest.raises(NumberFormatException):
        changes.append_unique(
            table,
            create_literal_df(spark, [(1, "many")], "id bigint, amount string"),
            "id",
        )


def test_identity_sequence_continues_after_restart(warehouse, things):
    for names in ("cab", "", "ed"):
        warehouse = simulate_restart(warehouse)
        batch_df = things(*[(None, name, MONDAY) for name in names]).drop("id")
        changes.append_with_identity(
            warehouse.open(UNPARTITIONED_TABLE), batch_df, "id", ["name"]
        )
    assert to_multiset(
        warehouse.open(UNPARTITIONED_TABLE).read().drop("day")
    ) == to_multiset(enumerate("abcde", start=1))


def test_warehouse_path_supports_special_characters(spark, things, tmp_path):
    table = Warehouse(spark, str(tmp_path / "Zoë's store")).create(PARTITIONED_TABLE)
    table.refresh(things(*SAMPLE_ROWS))
    assert sorted(values(table.read())) == [1, 2, 3]
