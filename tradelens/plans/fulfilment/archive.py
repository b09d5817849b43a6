"""Archive invoices and their nested lines as daily JSON documents, and restore them.

Each day is stored as a single document or split into *parts* with a bounded number of lines. An invoice that spans
a part boundary appears in both parts, each with its own subset of the lines. Only parts support arbitrarily large days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tradelens.operators.changes import get_next_id
from tradelens.operators.documents import (
    JSON_ARRAY,
    ROWS_PER_PART,
    documents,
    with_nested_json,
    with_part_numbers,
)
from tradelens.operators.joins import skew_join, without_broadcast
from tradelens.operators.numbering import with_row_number
from tradelens.plans.common import prefilter_table
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.scratch import checkpoint_rows, new_scratch_path
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

# JSON field that holds an invoice's lines.
LINES_FIELD = "il"

INVOICE_ARCHIVE = TableDefinition(
    "invoice_archive", "archive_id bigint, delivery_date timestamp_ntz, document string"
)
INVOICE_ARCHIVE_PARTS = TableDefinition(
    "invoice_archive_parts",
    "archive_id bigint, delivery_date timestamp_ntz, part_no bigint, document string",
)


def _build_daily_documents(
    invoices: DataFrame, lines: DataFrame, lines_per_part: int | None
) -> DataFrame:
    """Build a ``document`` per ``invoice_date`` that has lines, split by ``part_no`` if ``lines_per_part`` is set."""
    line_json = JSON_ARRAY.render(lines)
    part_columns = []
    lines = skew_join(
        lines, invoices.select("invoice_id", "invoice_date"), "invoice_id"
    )
    if lines_per_part:
        lines = with_part_numbers(
            lines, ["invoice_date"], ["invoice_id", "invoice_line_id"], lines_per_part
        )
        part_columns = ["part_no"]
    line_arrays = documents(
        lines, ["invoice_id", *part_columns], ["invoice_line_id"], line_json, JSON_ARRAY
    )
    invoices_with_lines = invoices.join(without_broadcast(line_arrays), "invoice_id")
    invoice_json = with_nested_json(
        JSON_ARRAY.render(invoices), LINES_FIELD, F.col("document")
    )
    return documents(
        invoices_with_lines,
        ["invoice_date", *part_columns],
        ["invoice_id"],
        invoice_json,
        JSON_ARRAY,
    )


def archive_days(
    extract: Extract, days: DataFrame, archive: Table, lines_per_part: int | None = None
) -> int:
    """Archive each distinct ``invoice_date`` in ``days`` in one job and return the first new ``archive_id``.

    IDs continue the archive's existing sequence. Each document contains that day's invoices for all customers, and
    is null if none of them has lines. Set ``lines_per_part`` when writing to a parts table.
    """
    first_id = get_next_id(archive.read(), "archive_id")
    days = with_row_number(
        days.distinct(), ["invoice_date"], "archive_id", start=first_id
    )
    invoices = extract["invoices"]
    # Dates have low cardinality, so they are always safe to broadcast.
    invoices = invoices.join(F.broadcast(days), "invoice_date", "left_semi").select(
        *invoices.columns
    )
    daily_docs = _build_daily_documents(
        invoices,
        prefilter_table(extract, "invoice_lines", invoices, "invoice_id"),
        lines_per_part,
    )
    archive_rows = days.join(
        without_broadcast(daily_docs), "invoice_date", "left"
    ).fillna(0)
    archive.append(archive_rows.withColumnRenamed("invoice_date", "delivery_date"))
    return first_id


def archive_day(extract: Extract, day: date, archive: Table) -> int:
    """Append one day's document to the archive and return its ID."""
    return archive_days(
        extract,
        create_literal_df(extract.spark, [(day,)], "invoice_date date"),
        archive,
    )


def archive_customer_days(
    extract: Extract,
    customer_id: int,
    archive: Table,
    lines_per_part: int | None = None,
) -> None:
    """Archive every day on which the customer was invoiced."""
    customer_invoices = extract["invoices"].filter(F.col("customer_id") == customer_id)
    archive_days(
        extract, customer_invoices.select("invoice_date"), archive, lines_per_part
    )


def with_document_counts(archive_rows: DataFrame) -> DataFrame:
    """Add ``invoice_count`` and ``line_count`` columns for each stored document.

    Quotes inside JSON strings are escaped, so quoted field names can be counted without parsing the document.
    """

    def count_occurrences(field_name: str) -> Column:
        return F.zeroifnull(F.regexp_count("document", F.lit(f'"{field_name}":'))).cast(
            "bigint"
        )

    counts = {
        "invoice_count": count_occurrences(LINES_FIELD),
        "line_count": count_occurrences("invoice_line_id"),
    }
    return archive_rows.withColumns(counts)


def invoice_json_archive(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    customer_id: int = 1,
) -> DataFrame:
    """Rebuild the ``invoice_archive`` table with the full document for each day the customer was invoiced."""
    archive = Warehouse(spark, warehouse_dir).create(INVOICE_ARCHIVE)
    archive_customer_days(Extract(spark, source_dir), customer_id, archive)
    return with_document_counts(archive.read())


def invoice_json_archive_parts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    customer_id: int = 1,
    lines_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Rebuild ``invoice_archive_parts`` for the same days as :func:`invoice_json_archive`, in parts numbered from 0."""
    archive = Warehouse(spark, warehouse_dir).create(INVOICE_ARCHIVE_PARTS)
    archive_customer_days(
        Extract(spark, source_dir), customer_id, archive, lines_per_part
    )
    return with_document_counts(archive.read())


def write_archive_files(
    extract: Extract, archive_dir: str, lines_per_part: int | None = None
) -> None:
    """Write JSON Lines files to a new directory, with one line per day, or per part if ``lines_per_part`` is set."""
    daily_docs = _build_daily_documents(
        extract["invoices"], extract["invoice_lines"], lines_per_part
    )
    daily_docs.select("document").write.text(archive_dir)


def parse_archive_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived invoices with nested lines, checkpointing the result so the files are parsed only once."""
    line_schema = StructType.fromDDL(SOURCE_SCHEMAS["invoice_lines"])
    schema = StructType.fromDDL(SOURCE_SCHEMAS["invoices"]).add(
        LINES_FIELD, ArrayType(line_schema)
    )
    return checkpoint_rows(spark.read.json(archive_dir, schema, mode="FAILFAST"))


def restore_archive_files(
    archive_dir: str, warehouse: Warehouse, nested_invoices: DataFrame | None = None
) -> tuple[Table, Table]:
    """Rebuild the ``restored_invoices`` and ``restored_invoice_lines`` tables using only the archive files.

    To avoid reparsing, pass the result of :func:`parse_archive_files` for ``archive_dir`` as ``nested_invoices``.
    """
    if nested_invoices is None:
        nested_invoices = parse_archive_files(warehouse.spark, archive_dir)
    invoices = warehouse.save(
        "restored_invoices", nested_invoices.drop(LINES_FIELD).distinct()
    )
    return invoices, warehouse.save(
        "restored_invoice_lines", nested_invoices.select(F.inline(LINES_FIELD))
    )


def _has_unique_ids(invoices: DataFrame) -> bool:
    """Return whether ``invoice_id`` is unique. Uses a window because sorting takes less memory than grouping."""
    id_count = F.count("*").over(Window.partitionBy("invoice_id"))
    return invoices.select(id_count.alias("uses")).filter("uses > 1").count() == 0


def invoice_archive_restore(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    archive_dir: str | None = None,
    *,
    lines_per_part: int | None = None,
) -> DataFrame:
    """Archive all invoices as JSON files, restore them from those files, and return each line with its invoice."""
    archive_dir = archive_dir or new_scratch_path(spark, "invoice-archive")
    write_archive_files(Extract(spark, source_dir), archive_dir, lines_per_part)
    nested_invoices = parse_archive_files(spark, archive_dir)
    tables = restore_archive_files(
        archive_dir, Warehouse(spark, warehouse_dir), nested_invoices
    )
    invoices, lines = (table.read() for table in tables)
    invoice_columns = invoices.drop("invoice_id").columns
    # Lines are already nested in their invoice, so a join is needed only if different invoices share an ID.
    if _has_unique_ids(invoices):
        return nested_invoices.select(F.inline(LINES_FIELD), *invoice_columns)
    return lines.join(invoices, "invoice_id").select(*lines.columns, *invoice_columns)
