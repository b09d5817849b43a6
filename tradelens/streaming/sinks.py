"""Idempotent micro-batch sinks whose write cost scales with the batch size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.joins import filter_by_key_ranges
from tradelens.sources.literals import conform_to_schema
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

# Number of partitions in one size tier that are compacted into a single partition in the next tier.
FAN_IN = 8


@dataclass(frozen=True)
class LiveTableDefinition:
    """Change log schema and SQL templates for a table maintained by a streaming query.

    ``merge`` compacts any set of ``{changes}`` into an equivalent set with the same columns and a ``batch_id``.
    ``show`` selects the table's rows from the ``{merged}`` changes. By default the table is append-only.
    """

    name: str
    columns: str
    merge: str = "SELECT * FROM {changes}"
    show: str = "SELECT * EXCEPT (batch_id) FROM {merged}"


def _get_active_partitions(batches: int) -> set[int]:
    """Return the change log partitions that are active after the given number of batches.

    Each digit of ``batches`` in base ``FAN_IN`` is the number of active partitions in one tier. A carry corresponds
    to a compaction of the lower tiers.
    """
    partitions, tier_offset = set(), 0
    while batches:
        batches, num_partitions = divmod(batches, FAN_IN)
        partitions.update(range(tier_offset, tier_offset + num_partitions))
        tier_offset += FAN_IN
    return partitions


class LiveTable:
    """Merge-on-read table: a ``<name>`` view over the inserts, updates and deletes logged in ``<name>_changes``.

    Rows are never updated in place. Instead, compaction is tiered: every 8th batch compacts the last 8 batches, every
    64th the last 64, and so on. After ``n`` batches, write amplification and the number of tiers are both at most
    ``1 + log8(n)``, with fewer than 8 active partitions per tier. Each batch writes one inactive partition and then
    redefines the view to include it, so the commit is atomic for readers.
    """

    def __init__(self, warehouse: Warehouse, definition: LiveTableDefinition) -> None:
        self.spark = warehouse.spark
        self.name = warehouse.qualified(definition.name)
        self._definition = definition
        self._columns = f"{definition.columns}, batch_id bigint"
        changes_def = TableDefinition(
            f"{definition.name}_changes",
            f"{self._columns}, slot int",
            partition_by="slot",
        )
        self.changes = warehouse.open(changes_def)
        last_batch_id = self.changes.last_load()
        self._show(0 if last_batch_id is None else last_batch_id + 1)

    def _show(self, batches: int) -> None:
        partitions_sql = (
            ", ".join(map(str, sorted(_get_active_partitions(batches)))) or "NULL"
        )
        changes_sql = f"(SELECT * EXCEPT (slot) FROM {self.changes.name} WHERE slot IN ({partitions_sql}))"
        view_sql = self._definition.show.format(
            merged=f"({self._definition.merge.format(changes=changes_sql)})"
        )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS {view_sql}")

    def _stored_in(self, partitions: set[int]) -> DataFrame:
        return self.changes.read().filter(F.col("slot").isin(partitions)).drop("slot")

    def read(self) -> DataFrame:
        """Return the table's rows as of the latest committed batch."""
        self.spark.catalog.refreshTable(self.changes.name)
        return self.spark.table(self.name)

    def earlier(self, batch_df: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Return the changes from previous batches, pruned to this batch's key ranges."""
        return filter_by_key_ranges(
            self._stored_in(_get_active_partitions(batch_id)), batch_df, key
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, overwriting any previous attempt. Must be called for every batch, even if empty."""
        active_before = _get_active_partitions(batch_id)
        active_after = _get_active_partitions(batch_id + 1)
        (target_partition,) = active_after - active_before
        output_df = conform_to_schema(
            changes.withColumn("batch_id", F.lit(batch_id)), self._columns
        )
        if to_compact := active_before - active_after:
            output_df = self.spark.sql(
                self._definition.merge,
                changes=self._stored_in(to_compact).union(output_df),
            )
            output_df = output_df.hint("rebalance")
        self.changes.replace_partitions(
            output_df.withColumn("slot", F.lit(target_partition)),
            [target_partition],
            batch_id,
        )
        self._show(batch_id + 1)


def update_running_totals(
    table: Table,
    increments_df: DataFrame,
    batch_id: int,
    sum_columns: Sequence[str],
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Add a batch's ``sum_columns`` to the running totals in a summary table.

    The table is fully rewritten, so its row count should not grow with the data. The remaining columns of
    ``increments_df`` form the grouping key, and ``derived_columns`` are computed from the updated totals.
    """
    if table.last_load() != batch_id:
        grouped = increments_df.union(
            table.read().select(*increments_df.columns)
        ).groupBy(*increments_df.drop(*sum_columns).columns)
        totals_df = grouped.agg(*[F.sum(name).alias(name) for name in sum_columns])
        table.refresh(totals_df.withColumns(dict(derived_columns or {})), batch_id)
