"""Maintain SCD Type 2 history: a change closes a member's current versions and inserts one with a new surrogate key.

Changes are logically sequential, but whether one takes effect depends only on the preceding change. A run therefore
needs only a few sorts and joins, and a member's changes do not have to be processed by a single task.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import in_period, timestamp_literal
from tradelens.operators.changes import get_next_id
from tradelens.operators.dimensions import BUSINESS_ID_COLUMNS
from tradelens.operators.history import END_OF_TIME, get_current_versions, is_current
from tradelens.operators.joins import skew_join
from tradelens.operators.numbering import with_row_number, with_lag
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

MEMBER_VERSIONS = TableDefinition(
    "member_versions",
    """dimension_key bigint, city_id bigint, customer_id bigint, employee_id bigint, stock_item_id bigint,
    member_name string, member_detail string, valid_from timestamp_ntz, valid_to timestamp_ntz""",
)
MERGED_CHANGES = TableDefinition(
    "merged_member_changes", "change_id bigint, run_no int", partition_by="run_no"
)

_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def _with_comparison_structs(df: DataFrame) -> DataFrame:
    """Add ``member`` and ``content`` struct columns for null-safe comparison of their fields."""
    member = F.struct(*BUSINESS_ID_COLUMNS.values())
    content = F.struct("member_name", "member_detail")
    return df.withColumns({"member": member, "content": content})


def _change_sort_key() -> Column:
    return F.struct(*_CHANGE_ORDER_COLUMNS)


def _get_effective_changes(
    changes: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    """Return the deletes and the changes that alter a member's content, dropping stale and no-op changes."""
    latest_valid_from = existing_versions.groupBy("member").agg(
        F.max("valid_from").alias("newest")
    )
    is_on_time = F.col("newest").isNull() | (F.col("changed_at") >= F.col("newest"))
    on_time_changes = skew_join(changes, latest_valid_from, "member", "left").filter(
        is_on_time
    )

    is_deleted = F.col("is_deleted")
    current_versions = (
        get_current_versions(existing_versions)
        .select("member", "content", F.lit(False).alias("is_deleted"))
        .distinct()
    )
    diffs = skew_join(
        on_time_changes, current_versions, current_versions.columns, "left_anti"
    )
    first_diffs = diffs.groupBy("member").agg(
        F.min(_change_sort_key()).alias("first_turn")
    )
    candidates = skew_join(on_time_changes, first_diffs, "member").filter(
        _change_sort_key() >= F.col("first_turn")
    )

    content = F.when(~is_deleted, F.col("content")).alias("content")
    events = materialize_as_parquet(
        candidates.select("member", *_CHANGE_ORDER_COLUMNS, is_deleted, content),
        "steps",
    )
    events = with_lag(
        events, ["member"], _CHANGE_ORDER_COLUMNS, "content", "open_content"
    )
    return materialize_as_parquet(
        events.filter(is_deleted | ~F.equal_null("content", "open_content")),
        "effective-changes",
    )


def merge_member_changes(
    changes: DataFrame,
    versions: Table,
    merge_log: Table,
    start: datetime | None,
    end: datetime | None,
) -> None:
    """Merge the changes in ``[start, end)`` into ``versions``, ordered by timestamp and then by change ID.

    Changes with no business ID, or older than the member's latest version, are ignored. Changes are deduplicated by ID
    within and across runs: each run records its IDs in ``merge_log``, and they count as processed only once the
    versions have been written.
    """
    existing_versions = _with_comparison_structs(versions.read())
    run_no = (versions.last_load() or 0) + 1
    batch = changes.filter(in_period("changed_at", start, end)).dropna(
        "all", subset=list(BUSINESS_ID_COLUMNS.values())
    )
    processed_ids = merge_log.read().filter(F.col("run_no") < run_no)
    new_changes = materialize_as_parquet(
        batch.dropDuplicates(["change_id"]).join(
            processed_ids, "change_id", "left_anti"
        ),
        "member-changes",
    )
    effective_changes = _get_effective_changes(
        _with_comparison_structs(new_changes), existing_versions
    )

    close_times = effective_changes.groupBy("member").agg(
        F.min("changed_at").alias("closed_at")
    )
    updated_versions = skew_join(existing_versions, close_times, "member", "left")
    updated_versions = updated_versions.withColumn(
        "valid_to", F.coalesce(F.when(is_current(), F.col("closed_at")), "valid_to")
    )

    change_intervals = with_lag(
        effective_changes,
        ["member"],
        [F.desc(name) for name in _CHANGE_ORDER_COLUMNS],
        "changed_at",
        "next_change",
    )
    keyed_changes = with_row_number(
        change_intervals.filter(~F.col("is_deleted")),
        _CHANGE_ORDER_COLUMNS,
        "dimension_key",
        get_next_id(existing_versions, "dimension_key"),
    )
    valid_to = F.coalesce("next_change", timestamp_literal(END_OF_TIME))
    new_versions = keyed_changes.select(
        "dimension_key", "member.*", "content.*", "changed_at", valid_to
    )

    merge_log.replace_partitions(
        new_changes.withColumn("run_no", F.lit(run_no)), [run_no]
    )
    versions.refresh(
        updated_versions.select(*versions.schema.names).union(new_versions), run_no
    )


def dimension_version_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_ends: Sequence[datetime | None] = (datetime(2017, 6, 1), None),
) -> DataFrame:
    """Update ``member_versions`` with one merge per exclusive cutoff in ``run_ends``. None means no upper bound.

    On the first load, the table is initialized from the extracted dimension keys.
    """
    extract = Extract(spark, source_dir)
    versions, merge_log = map(
        Warehouse(spark, warehouse_dir).open, (MEMBER_VERSIONS, MERGED_CHANGES)
    )
    if versions.last_load() is None:
        null_attributes = dict.fromkeys(["member_name", "member_detail"], F.lit(None))
        versions.refresh(extract["dimension_keys"].withColumns(null_attributes), load=0)
    for start, end in pairwise([None, *run_ends]):
        merge_member_changes(extract["member_changes"], versions, merge_log, start, end)
    return versions.read()
