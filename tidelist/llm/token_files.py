"""Token files: all documents' ids in one long array, with Elias-Fano encoded document boundaries.

A file holds, in this order: the ids (2 bytes each if the vocabulary allows, else 4), the boundaries (where
each document starts, and the end), the documents' keys, and a footer of fixed length. Boundaries
and keys never decrease, so both are Elias-Fano sequences: the low bits of each number packed side by side, the
high bits as a row of gaps in unary. With the place of every 512th gap noted, the i-th number is found by a short scan.
That takes about 2 bits per document more than its share of low bits, against 64 for a plain table of offsets.

Files are written where the tasks run, through Arrow's file systems, so the folder must be one that all executors
share (``file://`` on a shared mount, or an object store). Each attempt of a task writes a file of its own; the
manifest, written last, names the files that count.

Defined results: a null or empty text has the end id alone. Documents with a null key come first; repeated keys
keep a row each. An empty table gives an empty manifest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelist.llm.tokens import default_tokenizer, token_encoder

SAMPLED = 512
READ_IDS = 4 << 20
FOOTER = "<8sQQQQqQQ"  # magic, bytes per id, ids, documents, null keys, least key, bytes of boundaries, bytes of keys
MAGIC = b"TOKENEF1"
HEAD = "<QQQQ"  # numbers, low bits, bytes of low part, bytes of high part
MANIFEST = "part bigint, file string, docs bigint, ids bigint"


@dataclass
class EliasFano:
    """A sequence of whole numbers that never decrease, from 0."""

    n: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, most = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (most // n).bit_length() - 1) if n else 0
        low = np.zeros(n * width, np.uint8)
        for bit in range(width):
            low[bit::width] = (values >> np.uint64(bit)) & np.uint64(1)
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n, width, np.packbits(low), np.packbits(high), places[::SAMPLED].astype("<u8"))

    def to_bytes(self) -> bytes:
        return struct.pack(HEAD, self.n, self.width, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, width, low, high = struct.unpack_from(HEAD, data)
        at = struct.calcsize(HEAD)
        return cls(n, width, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low), np.frombuffer(data, "<u8", -1, at + low + high))

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Numbers ``start`` to ``stop``, found from the nearest noted place before them."""
        stop = min(stop, self.n)
        if start >= stop:
            return np.zeros(0, np.int64)
        noted = start // SAMPLED
        first = int(self.samples[noted])
        after = (stop - 1) // SAMPLED + 1
        last = int(self.samples[after]) if after < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[first // 8 : last // 8 + 1])
        ones = np.flatnonzero(bits[first % 8 :])[start - noted * SAMPLED : stop - noted * SAMPLED] + first
        out = (ones - np.arange(start, stop)) << self.width
        if self.width:
            a, b = start * self.width, stop * self.width
            packed = np.unpackbits(self.low[a // 8 : b // 8 + 1])[a % 8 : a % 8 + b - a].reshape(-1, self.width)
            out = out + packed.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return out

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        return int(self.slice(i, i + 1)[0])


class TokenFile:
    """A written token file, open for reading."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size, tail = self.file.size(), struct.calcsize(FOOTER)
        magic, self.width, self.n_ids, self.n_docs, self.nulls, self.least, bounds, keys = struct.unpack(FOOTER, self._read(size - tail, tail))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        at = self.n_ids * self.width
        self.bounds = EliasFano.from_bytes(self._read(at, bounds))
        self.keyed = EliasFano.from_bytes(self._read(at + bounds, keys))

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the whole array, as unsigned 32-bit numbers."""
        return np.frombuffer(self._read(start * self.width, (stop - start) * self.width), f"<u{self.width}").astype("<u4")

    def keys(self, start: int, stop: int) -> list[int | None]:
        known = (self.keyed.slice(max(start - self.nulls, 0), max(stop - self.nulls, 0)) + self.least).tolist()
        return [None] * (stop - start - len(known)) + known


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_encoder(tokenizer), TaskContext.get().partitionId()
        width = 2 if encoder.whole.get_vocab_size() <= 1 << 16 else 4
        uri = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.tok"
        store, path = fs.FileSystem.from_uri(uri)
        end, lengths, keys, out = end_id.to_bytes(4, "little"), [], [], None
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                out = out or store.open_output_stream(path)
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
                keys.append(key.as_py())
        if out is None:
            return
        known = np.array([k for k in keys if k is not None], np.int64)
        least = int(known[0]) if len(known) else 0
        bounds = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        parts = EliasFano.encode(bounds).to_bytes(), EliasFano.encode(known - least).to_bytes()
        out.write(parts[0] + parts[1] + struct.pack(FOOTER, MAGIC, width, int(bounds[-1]), len(keys), len(keys) - len(known), least, *map(len, parts)))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [uri], "docs": [len(keys)], "ids": [int(bounds[-1])]})

    return write


SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def arrow_uri(folder: str) -> str:
    """``folder`` as Arrow names it. Hadoop has other names for some stores, and also writes ``file:/a`` and plain paths.

    Raises ValueError for a store that Arrow cannot write to.
    """
    if "://" not in folder:
        return "file://" + folder.removeprefix("file:")
    scheme, path = folder.split("://", 1)
    if scheme not in SCHEMES:
        raise ValueError(f"token files cannot be written to {scheme}:// folders, only to {', '.join(SCHEMES)}")
    return f"{SCHEMES[scheme]}://{path}"


def write_token_files(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write every document's ids, ``end_id`` after each, in ascending order of ``key`` (a whole number).

    ``folder`` is new: it gets ``tokens`` (the files) and ``manifest`` (a table that names them in order).
    """
    files = f"{arrow_uri(folder)}/tokens"
    store, path = fs.FileSystem.from_uri(files)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.col("key"), F.xxhash64("text")).sortWithinPartitions("key")
    ordered.mapInArrow(_writer(files, tokenizer or default_tokenizer(), end_id), MANIFEST).write.parquet(f"{folder}/manifest")


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            file, at = TokenFile(uri), 0
            while at < file.n_docs:
                bounds = file.bounds.slice(at, at + 4097)
                n = max(1, int(np.searchsorted(bounds, bounds[0] + READ_IDS, "right")) - 1)
                n = min(n, len(bounds) - 1)
                ids = file.ids(int(bounds[0]), int(bounds[n])).tobytes()
                local = (bounds[: n + 1] - bounds[0]) * 4
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(file.keys(at, at + n), pa.int64()), "start": pa.array(bounds[:n] + base), "n_tokens": pa.array(np.diff(bounds[: n + 1])),
                    "ids": pa.array([ids[a:b] for a, b in zip(local[:-1].tolist(), local[1:].tolist())], pa.binary()),
                })
                at += n


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document from the files: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    dealt = placed.repartition(max(1, manifest.count()))
    return dealt.mapInArrow(_reader, "key bigint, start bigint, n_tokens bigint, ids binary").withColumnRenamed("key", key)
