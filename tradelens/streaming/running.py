"""Helpers for creating streaming sources and running Structured Streaming queries."""

import math
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradelens.session import is_local
from tradelens.sources.extract import Extract
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.warehouse import Warehouse

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 4_000

# By default Spark ignores files over a week older than the newest file, such as those restored from a backup.
_MAX_FILE_AGE = "36500d"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``path`` using the source table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SOURCE_SCHEMAS[table_name]).parquet(path)


def _get_checkpoint_location(warehouse: Warehouse, checkpoint_name: str) -> str:
    return (warehouse.folder / "stream_progress" / checkpoint_name).url


def replayed(extract: Extract, table_name: str, warehouse: Warehouse) -> DataFrame:
    """Replay an extracted table as a stream of a few micro-batches, or more for a large table.

    Micro-batches consist of whole files, so the rows are first staged in the warehouse as suitably sized files.
    Staging runs as a separate checkpointed query, so each call only ingests new source files.
    """
    spark = extract.spark
    staging_dir = warehouse.folder / "replayed" / table_name
    # The streaming file source rejects a single file path but accepts a glob, which can match a file or a directory.
    source_glob = (
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", extract.path(table_name)).removesuffix(
            ".parquet"
        )
        + "[.]parquet"
    )
    reader = spark.read.schema(SOURCE_SCHEMAS[table_name])
    staging_writer = read_parquet_stream(
        spark, source_glob, table_name, MAX_FILES_PER_BATCH
    ).writeStream.options(
        path=staging_dir.url,
        checkpointLocation=_get_checkpoint_location(
            warehouse, f"replayed_{table_name}"
        ),
        maxRecordsPerFile=math.ceil(
            reader.parquet(source_glob).count() / REPLAY_BATCHES
        ),
    )
    run_available_now(spark, staging_writer.format("parquet"))
    num_files = max(len(reader.parquet(staging_dir.url).inputFiles()), 1)
    return read_parquet_stream(
        spark,
        staging_dir.url,
        table_name,
        min(math.ceil(num_files / REPLAY_BATCHES), MAX_FILES_PER_BATCH),
    )


def _transfer_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the given session through a global temporary view."""
    view_name = f"batch_{uuid4().hex}"
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer whose checkpoint is stored with the tables it must stay consistent with.

    Spark retries the last batch after a failure, so ``process_batch(batch_df, batch_id)`` must be idempotent. It runs
    in the warehouse's session because a stateful query's session disables adaptive query execution (AQE), and with it
    skew handling.
    """
    return stream_df.writeStream.option(
        "checkpointLocation", _get_checkpoint_location(warehouse, checkpoint_name)
    ).foreachBatch(
        lambda batch_df, batch_id: process_batch(
            _transfer_to_session(warehouse.spark, batch_df), batch_id
        )
    )


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for any settings the session has not configured.

    RocksDB is used because state never expires here. Local mode needs no more than one state store partition per core.
    """
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, using state store defaults for any settings the session has not configured."""
    defaults = _get_state_store_defaults(spark)
    try:
        for key, value in defaults.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key in defaults:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches and block until the query terminates."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
