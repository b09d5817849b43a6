"""Serialize groups of rows to JSON or XML documents, and explode JSON back into rows.

Each document is a single value built by one task. For groups that may be too large, :func:`with_part_numbers` first
splits them into *parts* with a bounded row count. Parts are rendered in parallel and each is well-formed on its own.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tradelens.functions import json, xml
from tradelens.functions.amounts import integer_divide
from tradelens.functions.columns import ColumnOrName, as_column, quoted
from tradelens.operators.numbering import with_group_row_number
from tradelens.sources.scratch import materialize_as_parquet

ROWS_PER_PART = 50_000

# Spark cannot hold a 2 GB value, and also needs memory for the document's source rows.
MAX_DOCUMENT_BYTES = 1024**3

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class DocumentLayout:
    """A document format: the row serializer and the delimiters around and between rows."""

    render_columns: Callable[[Iterable[StructField]], Column]
    opener: str = ""
    separator: str = ""
    closer: str = ""

    def render(self, df: DataFrame, *names: str) -> Column:
        """Serialize the named columns of a row (all columns by default), omitting nulls."""
        return self.render_columns([df.schema[name] for name in names or df.columns])

    def join(self, entry: Column) -> Column:
        """Aggregate a bounded group of entries into a document. Each entry is a struct whose last field is ``text``."""
        body = F.array_join(F.sort_array(F.collect_list(entry))["text"], self.separator)
        return F.concat(F.lit(self.opener), body, F.lit(self.closer))


def _json_object(columns: Iterable[StructField]) -> Column:
    return F.to_json(
        F.struct(*[quoted(column.name) for column in columns]), JSON_OPTIONS
    )


JSON_ARRAY = DocumentLayout(_json_object, "[", ",", "]")
XML_ROWS = DocumentLayout(xml.row)


def with_nested_json(parent: Column, name: str, children: Column) -> Column:
    """Append the JSON string ``children`` as the last member of a non-empty JSON object."""
    unclosed_parent = F.regexp_replace(parent, r"\}\z", "")
    return F.concat(unclosed_parent, F.lit(f',"{name}":'), children, F.lit("}"))


def _entry(order_by: Sequence[ColumnOrName], text: Column) -> Column:
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    return F.struct(*sort_keys, text.alias("text"))


def build_summary_document(
    df: DataFrame, order_by: Sequence[ColumnOrName], layout: DocumentLayout
) -> DataFrame:
    """Serialize all columns of a summary into one ``document``. Its row count must not grow with the data."""
    return df.agg(layout.join(_entry(order_by, layout.render(df))).alias("document"))


def with_part_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add a zero-based ``part_no`` within each group, incremented every ``rows_per_part`` rows in the given order.

    Keys must not be null. Even very large groups are never funnelled through a single task.
    """
    # Materialize a unique ID as a stable tiebreaker, so that heavily duplicated rows still spread across tasks.
    with_ids_df = materialize_as_parquet(
        df.withColumn("_copy", F.monotonically_increasing_id()), "document-rows"
    )
    numbered_df = with_group_row_number(with_ids_df, keys, [*order_by, "_copy"], "_row")
    return numbered_df.select(
        *df.columns, integer_divide("_row", F.lit(rows_per_part)).alias("part_no")
    )


def documents(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    text: Column,
    layout: DocumentLayout,
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Concatenate each group's ``text`` values into a document, sorted by ``order_by`` ascending with nulls first.

    Returns the keys, ``row_count`` and ``document``. Each group's size is checked while its rows can still spill to
    disk. If it exceeds ``max_bytes``, the job fails with an error that includes the group key.
    """
    # Shuffle before rendering, because serialized rows are several times larger.
    entries_df = df.repartition(*keys).select(
        *keys, _entry(order_by, text).alias("_entry")
    )
    size_bytes = F.sum(F.octet_length("_entry.text") + len(layout.separator)).over(
        Window.partitionBy(*keys)
    )
    error_message = F.format_string(
        f"The document for %s exceeds {max_bytes} bytes and can only be written in parts",
        F.to_json(F.struct(*keys)),
    )
    entry = F.when(size_bytes <= max_bytes, F.col("_entry")).otherwise(
        F.raise_error(error_message)
    )
    valid_df = entries_df.withColumn("_entry", entry)
    return valid_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), layout.join(F.col("_entry")).alias("document")
    )


def _named_members(node: Column) -> Column:
    return F.transform(
        F.map_entries(json.members(node)),
        lambda entry: F.struct(
            json.string(entry["key"]).alias("member_name"),
            entry["value"].alias("_node"),
        ),
    )


def _explode_members(df: DataFrame, column: str, members: Column) -> DataFrame:
    exploded_df = df.select(*df.drop(column).columns, F.inline(members))
    node = F.col("_node")
    return exploded_df.withColumns(
        {"member_value": json.as_text(node), "member_type": json.get_node_type(node)}
    ).drop("_node")


def explode_json_object(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of already parsed JSON nodes, like :func:`explode_json`. Only objects produce rows."""
    return _explode_members(df, column, _named_members(F.col(column)))


def explode_json(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into one row per top-level member or array element.

    Replaces the column with ``member_name`` (the index for array elements), ``member_value`` and ``member_type``,
    a ``JsonType`` code. Scalars, nulls and invalid JSON produce no rows.
    """
    indexed_elements = F.transform(
        json.elements(F.col(column)),
        lambda value, index: F.struct(
            index.cast("string").alias("member_name"), value.alias("_node")
        ),
    )
    parsed_df = df.withColumn(column, json.parse(column))
    return _explode_members(
        parsed_df, column, F.coalesce(_named_members(F.col(column)), indexed_elements)
    )
