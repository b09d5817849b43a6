"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index is a Parquet table bucketed and sorted by digest. New documents are reduced to one row per digest and
anti-joined with the index by sort-merge, and the remaining rows are appended. The index itself is never shuffled.
"""

import string
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column
from tradelens.operators.joins import skew_join
from tradelens.sources.folders import Folder
from tradelens.sources.scratch import materialize_as_parquet

_LAYOUT_PREFIX = "buckets-"


def text_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest of the text after lowercasing A-Z. Null is treated as an empty string."""
    text = F.coalesce(as_column(text), F.lit(""))
    # lower() is several times faster, but on non-ASCII text it would lowercase more than A-Z.
    is_ascii = F.octet_length(text) == F.char_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """Persistent index from each digest to the id of the document kept for it. Supports one writer at a time.

    Reopening a folder from any session loads the existing index. ``buckets`` applies only to a new index and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        root = Folder(spark, folder)
        bucket_counts = [
            name.removeprefix(_LAYOUT_PREFIX)
            for name in root.names()
            if name.startswith(_LAYOUT_PREFIX)
        ]
        self.spark = spark
        self.buckets = int(
            bucket_counts[0]
            if bucket_counts
            else buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        root.add_folder(f"{_LAYOUT_PREFIX}{self.buckets}")
        location = (root / f"{_LAYOUT_PREFIX}{self.buckets}").url
        self.table = f"digest_index_{sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest binary, keep_id bigint) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location",
            args={"location": location},
        )
        # A session caches the table's file listing and would miss files appended by other sessions.
        spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """Return the ``digest`` and ``keep_id`` of every distinct text indexed so far."""
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Given rows of ``id`` and ``digest``, return each digest not yet in the index with its largest id."""
        # Without materializing, Spark joins a small index before aggregating, sending all copies of a text to one task.
        candidates = materialize_as_parquet(
            digests.groupBy("digest").agg(F.max("id").alias("keep_id")), "new-digests"
        )
        return candidates.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the unseen digests. Idempotent, even when retrying an interrupted call."""
        self.unseen(digests).repartition(self.buckets, "digest").write.insertInto(
            self.table
        )

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to a new folder, merging each bucket's per-append files into one sorted file.

        Pass ``buckets`` to increase the bucket count of an index that has grown. This index is left unchanged.
        """
        new_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        new_index.add(self.entries().withColumnRenamed("keep_id", "id"))
        return new_index


def _split_by_id_desc(digests: DataFrame, batches: int) -> list[DataFrame]:
    """Split the rows into at most ``batches`` id ranges, in descending order with nulls last."""
    if batches == 1:
        return [digests]
    quantiles = [step / batches for step in range(1, batches)]
    bounds = sorted(
        set(digests.agg(F.approx_percentile("id", quantiles, 100)).first()[0] or ()),
        reverse=True,
    )
    is_above = [
        F.lit(False),
        *(F.col("id").isNotNull() & (F.col("id") > bound) for bound in bounds),
        F.lit(True),
    ]
    return [
        digests.filter(above_lower & ~above_upper)
        for above_upper, above_lower in pairwise(is_above)
    ]


def find_exact_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    batches: int = 1,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the documents to the index, and map each row to the document kept for its text.

    Returns the integer id column, ``keep_id``, ``group_size`` (number of equal texts in this input), ``kept`` and
    ``digest``. An already indexed text keeps its existing document, and a new text keeps its largest id.
    ``batches`` splits a large backfill into that many appends, newest first; the result is the same, but completed
    batches survive a restart.

    Null and empty texts are equal, and texts are hashed without truncation. Duplicate rows are each counted and get
    identical results. A row with a null id is kept only if no equal text has an id. Other columns are ignored.
    """
    hashed = documents.select(
        F.col(id_column).cast("bigint").alias("id"), text_digest(text).alias("digest")
    )
    digests = materialize_as_parquet(hashed, "digests")
    for batch in _split_by_id_desc(digests, batches):
        index.add(batch)
    group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = group_sizes.join(index.entries().hint("merge"), "digest")
    return skew_join(digests, groups, "digest").select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.equal_null("id", "keep_id").alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame,
    index: DigestIndex,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns, deduplicated by id and text."""

    def build_join_key(digest: Column) -> Column:
        return F.concat_ws(
            ":", F.base64(digest), F.col(id_column).cast("bigint")
        ).alias("identity")

    kept_keys = (
        find_exact_duplicates(documents, index, 1, id_column, text)
        .filter("kept")
        .select(build_join_key(F.col("digest")))
    )
    keyed_rows = documents.select(
        build_join_key(text_digest(text)), F.struct("*").alias("row")
    )
    return (
        keyed_rows.dropDuplicates(["identity"])
        .join(kept_keys, "identity", "left_semi")
        .select("row.*")
    )
