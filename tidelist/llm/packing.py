"""Packing of documents into fixed-length training sequences, online and in bounded space.

Each task reads its documents once and keeps a fixed number of windows open. What is left of a document after
whole windows goes to the fullest open window that still has room for it. If none has, the
fullest is topped up with the front of the piece and emitted, so it carries no padding, and the rest
is placed again. The windows left open at the end of the tasks are merged in rounds, each with far
fewer tasks than the last. What remains at the very end, less than one window, is cut into lengths that are powers of two,
which need no padding.

Defined results: a null or empty text is the end id alone. Repeated rows are packed as often as they
occur. An empty table gives no sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidelist.llm.tokens import default_tokenizer, token_encoder
from tidelist.session import new_work_dir

MERGED_AT_ONCE = 16
BATCH_BYTES = 2 << 20
WIDTH = 4


class Piece(NamedTuple):
    """A run of one document's ids."""

    key: object
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` ids and the rest."""
        return self._replace(ids=self.ids[: n * WIDTH]), self._replace(start=self.start + n, ids=self.ids[n * WIDTH :])


@dataclass
class Window:
    used: int = 0
    pieces: list[Piece] = field(default_factory=list)


class OpenWindows:
    """At most ``slots`` windows of ``capacity`` ids that are being filled."""

    def __init__(self, capacity: int, slots: int):
        self.capacity, self.slots = capacity, slots
        self.open: list[Window] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that become full."""
        while piece.ids:
            n = len(piece.ids) // WIDTH
            if n >= self.capacity:
                head, piece = piece.cut(self.capacity)
                yield [head]
                continue
            fitting = [w for w in self.open if w.used + n <= self.capacity]
            if not fitting and len(self.open) < self.slots:
                fitting = [Window()]
                self.open += fitting
            window = max(fitting or self.open, key=lambda w: w.used)
            head, piece = piece.cut(min(n, self.capacity - window.used))
            window.pieces.append(head)
            window.used += len(head.ids) // WIDTH
            if window.used == self.capacity:
                self.open.remove(window)
                yield window.pieces

    def rest_in_powers(self) -> Iterator[list[Piece]]:
        """What is still open, cut into sequences whose lengths are powers of two."""
        for window in self.open:
            left = window.used
            sequence, room = [], 0
            for piece in window.pieces:
                while piece.ids:
                    room = room or 1 << (left.bit_length() - 1)
                    head, piece = piece.cut(min(room, len(piece.ids) // WIDTH))
                    sequence.append(head)
                    room, left = room - len(head.ids) // WIDTH, left - len(head.ids) // WIDTH
                    if not room:
                        yield sequence
                        sequence = []


def _packer(read: Callable[[pa.RecordBatch], Iterable[Piece]], capacity: int, slots: int, level: int, last: bool, schema: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(capacity, slots)
        number = (level << 58) | (TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []
        size = 0

        def emit(pieces: list[Piece], sequence: int | None) -> None:
            nonlocal size
            at = 0
            for p in pieces:
                n = len(p.ids) // WIDTH
                rows.append((p.key, p.start, n, p.doc_tokens, sequence, at if sequence is not None else None, p.ids, sequence is None))
                at += n
                size += len(p.ids)

        def batch() -> pa.RecordBatch:
            nonlocal size
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            size = 0
            return out

        for b in batches:
            for piece in read(b):
                for full in windows.add(piece):
                    emit(full, number)
                    number += 1
                if size >= BATCH_BYTES:
                    yield batch()
        if last:
            for sequence in windows.rest_in_powers():
                emit(sequence, number)
                number += 1
        else:
            for w in windows.open:
                emit(w.pieces, None)
        if rows:
            yield batch()

    return pack


def _documents(tokenizer: str, end_id: int):
    end = end_id.to_bytes(WIDTH, "little")

    def read(batch: pa.RecordBatch) -> Iterator[Piece]:
        encoder = token_encoder(tokenizer)
        for key, text in zip(batch.column(0), batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + end
            yield Piece(key.as_py(), 0, len(ids) // WIDTH, ids)

    return read


def _leftovers(batch: pa.RecordBatch) -> Iterator[Piece]:
    for row in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "doc_tokens", "ids"))):
        yield Piece(*row)


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0, capacity: int = 1024, slots: int = 32) -> DataFrame:
    """Pack every document's ids, with ``end_id`` after each, into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``key``, ``start`` (the document's ids before it), ``length``, ``doc_tokens`` (all ids of the
    document), ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit). ``slots`` windows are
    open in each task.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fields = [("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType()), ("ids", T.BinaryType()), ("open", T.BooleanType())]
    schema = T.StructType([source.schema["key"], *(T.StructField(n, t) for n, t in fields)])
    arrow = pa.schema([("key", to_arrow_type(source.schema["key"].dataType)), *((n, to_arrow_type(t)) for n, t in fields)])
    read, level, parts, packed = _documents(tokenizer or default_tokenizer(), end_id), 0, source.rdd.getNumPartitions(), []
    while True:
        last = level > 0 and parts == 1
        path = new_work_dir(spark, "packed")
        source.mapInArrow(_packer(read, capacity, 1 if last else slots, level, last, arrow), schema).write.partitionBy("open").parquet(path)
        written = spark.read.schema(schema).parquet(path)
        packed.append(written.where("NOT open").drop("open"))
        if last:
            break
        parts = ceil(parts / MERGED_AT_ONCE)
        source, read, level = written.where("open").coalesce(parts) if parts > 1 else written.where("open").repartition(1), _leftovers, level + 1
    out = packed[0]
    for p in packed[1:]:
        out = out.union(p)
    return out.withColumnRenamed("key", key)

