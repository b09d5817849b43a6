"""Apply Python functions to a DataFrame in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradelens.functions.columns import ColumnOrName

_CHUNK_BYTES = 1024**2
_OUTPUT_ROWS = 1024


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, strings.offset + len(strings) + 1
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, without copying contiguous input."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    arrow_buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def _sanitize_utf8(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 in the chunk's last column, since Spark does not validate string encoding."""
    text_index = chunk.num_columns - 1
    texts = chunk.columns[-1]
    try:
        texts.validate(full=True)
        return chunk
    except pa.ArrowInvalid:
        decoded = [
            raw and raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        return chunk.set_column(
            text_index, chunk.field(text_index), pa.array(decoded, texts.type)
        )


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks with up to ``chunk_bytes`` in the last column. An oversized row gets its own chunk.

    If that column contains strings, invalid UTF-8 bytes are then replaced with U+FFFD.
    """
    _, offsets = buffers(batch.columns[-1])
    start = 0
    while start < batch.num_rows:
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield _sanitize_utf8(batch[start:end])
        start = end


def _build_record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_texts(
    df: DataFrame,
    text_column: ColumnOrName,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    passthrough_columns: Sequence[ColumnOrName] = (),
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole texts and return ``passthrough_columns`` followed by its output columns.

    ``text_column`` is a string or binary column, and its nulls are passed as empty values. Without passthrough
    columns, ``func`` may return any number of rows, such as per-chunk counts.
    """
    input_df = df.select(*passthrough_columns, text_column)
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    func_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(func_schema)
    output_schema = StructType(input_df.schema.fields[:-1] + func_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                *passthrough_arrays, texts = chunk.columns
                result_batch = _build_record_batch(
                    func(texts.fill_null("")), arrow_schema
                )
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + result_batch.columns, output_schema.names
                )

    return positional_df.mapInArrow(process_batches, output_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the tuples it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while rows := list(islice(results, _OUTPUT_ROWS)):
            yield _build_record_batch(zip(*rows), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the rows it yields. The caller must ensure each group fits in memory.

    Unlike ``applyInArrow``, this sends many groups per batch, which reduces overhead when most have only two rows.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            ):
                yield keys[start], batch[start:end]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(
                pa.concat_batches([batch_slice for _, batch_slice in group])
            )

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_batches, schema
    )
