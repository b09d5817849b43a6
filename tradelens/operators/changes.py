"""Table operations that Parquet lacks: unique-key appends, identity columns, deletes and merges.

Deletes and merges are idempotent and rewrite only the affected partitions.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.amounts import sum_or_zero
from tradelens.functions.columns import ColumnOrName
from tradelens.operators.joins import (
    skew_join,
    where_absent,
    where_in,
    filter_by_key_ranges,
)
from tradelens.operators.numbering import with_row_number
from tradelens.sources.scratch import checkpoint_rows, materialize_as_parquet
from tradelens.sources.warehouse import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyCheckResult:
    """The row count and key violation counts of a batch."""

    batch_rows: int
    null_key_rows: int
    repeated_keys: int
    stored_keys: int

    @property
    def accepted(self) -> bool:
        """Whether the batch can be appended without violating the key constraint."""
        return not (self.null_key_rows or self.repeated_keys or self.stored_keys)


def check_keys(table: Table, batch: DataFrame, key: str) -> KeyCheckResult:
    """Count the batch's null keys, duplicate keys and keys that already exist in the table."""
    existing_keys = filter_by_key_ranges(table.read(), batch, key).select(
        key, F.lit(True).alias("_stored")
    )
    batch_keys = (
        batch.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .join(existing_keys, key, "left")
    )
    counts = batch_keys.agg(
        sum_or_zero("_rows").alias("batch_rows"),
        sum_or_zero(F.when(F.col(key).isNull(), F.col("_rows"))).alias("null_key_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias(
            "repeated_keys"
        ),
        F.count("_stored").alias("stored_keys"),
    )
    return KeyCheckResult(**counts.first().asDict())


def append_unique(
    table: Table, batch: DataFrame, key: str, *, is_stored: bool = False
) -> KeyCheckResult:
    """Append the whole batch, or reject it entirely if it violates the key constraint.

    A key violation is logged and reported in the result; any other error is raised. Unless ``is_stored`` is set, the
    batch is checkpointed first, so the rows written are the same rows that were validated.
    """
    batch = batch if is_stored else checkpoint_rows(batch)
    result = check_keys(table, batch, key)
    if not result.accepted:
        logger.warning("Rejected a batch for %s: %s", table.name, result)
    elif result.batch_rows:
        table.append(batch)
    return result


def get_next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 if there are no ids."""
    return df.agg(F.zeroifnull(F.max(id_column))).first()[0] + 1


def append_with_identity(
    table: Table, df: DataFrame, id_column: str, order_by: Sequence[ColumnOrName]
) -> int:
    """Append rows with consecutive ids starting after the table's maximum id. Returns the first new id."""
    first_id = get_next_id(table.read(), id_column)
    table.append(with_row_number(df, order_by, id_column, start=first_id))
    return first_id


def without(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where the condition is false or null, matching SQL DELETE semantics."""
    return df.filter(~condition.eqNullSafe(True))


def _rewrite_affected_partitions(
    table: Table, retained: DataFrame, deletes: DataFrame, inserts: DataFrame | None
) -> None:
    """Set the table's contents to ``retained`` plus ``inserts``, rewriting only partitions with deletes or inserts."""

    def union_inserts(df: DataFrame) -> DataFrame:
        return df if inserts is None else df.union(inserts.select(*df.columns))

    if not table.partition_by:
        table.refresh(union_inserts(retained))
        return
    affected_partitions = [
        row[0]
        for row in union_inserts(deletes.select(table.partition_by))
        .distinct()
        .collect()
    ]
    if affected_partitions:
        partition = F.col(table.partition_by)
        is_affected = partition.isin(affected_partitions) | (
            partition.isNull() & F.lit(None in affected_partitions)
        )
        table.replace_partitions(
            union_inserts(retained.filter(is_affected)), affected_partitions
        )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows that match the condition. Rows where it evaluates to null are retained."""
    existing = table.read()
    _rewrite_affected_partitions(
        table, without(existing, condition), existing.filter(condition), None
    )


def replace_keys(
    table: Table, keys: DataFrame, inserts: DataFrame | None = None
) -> None:
    """Delete the rows whose key is in the single column of ``keys``, and add ``inserts`` in the same write."""
    (key,) = keys.columns
    existing = table.read()
    _rewrite_affected_partitions(
        table, where_absent(existing, key, keys), where_in(existing, key, keys), inserts
    )


def upsert(table: Table, df: DataFrame, key: str) -> None:
    """Insert the rows, replacing all existing rows with a matching key."""
    replace_keys(table, df.select(key), df)


def rebuild_keys(
    table: Table,
    keys: DataFrame,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace each key's existing rows with the result of applying ``transform`` to its source rows.

    The transform runs once over all keys rather than once per key, so it must handle any per-key grouping itself.
    """
    keys = materialize_as_parquet(keys.distinct(), "rebuilt-keys")
    replace_keys(
        table, keys, transform(skew_join(source, keys, keys.columns, "left_semi"))
    )
