"""Online, bounded-space best-fit packing of tokenised documents into training sequences.

Each partition keeps a fixed number of windows (bins) open and assigns every piece to the best-fitting one. When none
has enough capacity, the fullest is emitted. Windows still open at the end are merged with those of other partitions,
so only these few tokens are ever shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.llm.batches import iter_chunks, map_groups, map_partitions
from tradelens.llm.bpe import ID_TYPE, BytePairCodec
from tradelens.sources.scratch import materialize_as_parquet

_ID_BYTES = ID_TYPE.itemsize
_PARTITIONS_PER_MERGE = 16

# A sequence id stores its packer id above these bits. Packer ids are even for partitions and odd for merge groups.
_SEQUENCE_BITS = 32

_get_remaining_capacity = attrgetter("room")


class _Piece(NamedTuple):
    document: object
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return _Piece(
            self.document,
            self.doc_tokens,
            self.start + start,
            len(ids) // _ID_BYTES,
            ids,
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)


class _Packer:
    """Best-fit packer for one task. Open windows are sorted fullest first; methods yield rows of emitted sequences."""

    def __init__(
        self, packer_id: int, length: int, open_windows: int, max_padding: int
    ) -> None:
        self.length = length
        self.open_windows = open_windows
        self.max_padding = max_padding
        self.windows: list[_Window] = []
        self._next_id = packer_id << _SEQUENCE_BITS

    def _emit(self, pieces: list[_Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self._next_id, offset, None
            offset += piece.length
        self._next_id += 1

    def place(self, piece: _Piece) -> Iterator[tuple]:
        """Add a piece, at most one sequence long, to the window with the smallest remaining capacity that fits it."""
        best_fit_index = bisect_left(
            self.windows, piece.length, key=_get_remaining_capacity
        )
        if best_fit_index < len(self.windows):
            window = self.windows.pop(best_fit_index)
        elif len(self.windows) < self.open_windows or piece.length == self.length:
            window = _Window(self.length)
        else:
            fullest = self.windows.pop(0)
            if fullest.room > self.max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield from self._emit(fullest.pieces)
            yield from self.place(piece)
            return
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(self.windows, window, key=_get_remaining_capacity)
        else:
            yield from self._emit(window.pieces)

    def drain(self) -> Iterator[tuple]:
        """Repeatedly redistribute the emptiest window's pieces until one window remains, then emit it."""
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            self.open_windows = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.place(piece)
        if self.windows:
            yield from self._emit(self.windows.pop().pieces)


def pack(
    documents: DataFrame,
    eos_id: int,
    length: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
    id_column: str = "doc_id",
    content: str = "ids",
    codec: BytePairCodec | None = None,
) -> DataFrame:
    """Append ``eos_id`` to each document's token ids, split them into pieces, and assign each piece to a sequence.

    Returns the id column, ``doc_tokens``, ``start`` (within the document), ``length``, ``ids``, ``sequence_id`` and
    ``offset`` (within the sequence). Sequence ids are unique but not consecutive. A document is split when it is longer
    than a sequence, or to fill a window that would otherwise be emitted with more than ``max_padding`` unused slots.
    Only the last sequence of each merge group, which combines the leftovers of 16 partitions, may exceed that limit.

    ``content`` names the column of packed token ids or, if a ``codec`` is given, of texts. Texts are encoded in the
    packing task itself, which uses half as many Python workers as packing the output of ``encode``.

    Null or empty content yields a piece containing only ``eos_id``. Duplicate rows and rows with null ids are packed
    normally, and other columns are ignored. Assignments are materialized, so losing an executor cannot change them.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")
    make_packer = partial(
        _Packer, length=length, open_windows=open_windows, max_padding=max_padding
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        packer = make_packer(2 * partition_id)
        for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
            contents = chunk[1].fill_null("")
            for doc_id, packed_ids in zip(
                chunk[0].to_pylist(), codec.encode(contents) if codec else contents
            ):
                token_bytes = packed_ids.as_py() + eos_bytes
                num_tokens = len(token_bytes) // _ID_BYTES
                full_document = _Piece(doc_id, num_tokens, 0, num_tokens, token_bytes)
                for start in range(0, num_tokens, length):
                    yield from packer.place(full_document.part(start, start + length))
        for window in packer.windows:
            yield from (
                (*piece, None, None, partition_id // _PARTITIONS_PER_MERGE)
                for piece in window.pieces
            )

    def merge_leftovers(group: pa.RecordBatch) -> Iterator[tuple]:
        packer = make_packer(2 * group["merge"][0].as_py() + 1)
        pieces = map(
            _Piece,
            *(column.to_pylist() for column in group.columns[: len(_Piece._fields)]),
        )
        for piece in sorted(
            pieces, key=lambda piece: (-piece.length, repr(piece.document), *piece[1:])
        ):
            yield from packer.place(piece)
        yield from packer.drain()

    documents = documents.select(id_column, content)
    schema = (
        f"{quoted(id_column)} {documents.dtypes[0][1]}, doc_tokens bigint, start bigint, length bigint, ids binary,"
        " sequence_id bigint, offset bigint, merge bigint"
    )
    pieces = materialize_as_parquet(
        map_partitions(documents, pack_partition, schema), "pieces"
    )
    merged = map_groups(
        pieces.filter(F.col("merge").isNotNull()), "merge", merge_leftovers, schema
    )
    return pieces.filter(F.col("merge").isNull()).union(merged).drop("merge")


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Concatenate the pieces from ``pack`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and the packed ``ids``. A sequence is padded to
    ``length`` unless its token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length)
    )
    return sequences.withColumn("ids", F.concat("ids", padding))
