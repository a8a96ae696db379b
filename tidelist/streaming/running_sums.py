"""Running sums of a stream, kept as one table of partial sums per micro-batch.

Layout of a table folder: chapters, named for the batch they start with. A chapter holds the sums of everything before it,
merged into one part, then a part for each of its batches, and a small log that names the finished parts. After
``MERGE_AFTER`` batches the next one starts a new chapter, so what a reader opens does not grow with the number of batches.

Only logged parts count. A part is logged in one step after it is complete, so a batch that was stopped halfway has no effect,
and one that is repeated after a stop counts once. Nothing is overwritten or removed. A table belongs to the
checkpoint of its stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGE_AFTER = 32
BEFORE = -1  # the batch number under which a chapter logs what came before it
LOG = T.StructType([T.StructField("batch", T.LongType()), T.StructField("part", T.StringType()), T.StructField("result", T.StringType())])
SUM_FIELDS = [T.StructField(c, T.LongType()) for c in ("sum_q", "n_q", "n")]


def hadoop_path(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class RunningSums:
    """Partial sums of one stream in ``table``: grouping columns ``keys``, then :data:`SUM_FIELDS`.

    With ``summed=False`` the parts hold plain rows, which merging only rewrites together.
    """

    def __init__(self, spark: SparkSession, table: str, keys: list[T.StructField], summed: bool = True):
        self.spark, self.table, self.summed = spark, table.rstrip("/"), summed
        self.keys = [f.name for f in keys]
        self.schema = T.StructType([*keys, *(SUM_FIELDS if summed else [])])

    def _log(self) -> tuple[int, list]:
        """The latest chapter with a finished part, and its log: one entry for each batch."""
        path, fs = hadoop_path(self.spark, self.table)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        for chapter in sorted((int(n) for n in names if n.isdigit()), reverse=True):
            log = f"{self.table}/{chapter}/log"
            lpath, _ = hadoop_path(self.spark, log)
            entries = self.spark.read.schema(LOG).parquet(log).collect() if fs.exists(lpath) else []
            if entries:
                return chapter, sorted({e["batch"]: e for e in sorted(entries, key=lambda e: e["part"])}.values())
        return 0, []

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.table}/{p}" for p in parts])

    def _record(self, chapter: int, batch: int, part: str, result: str | None) -> None:
        entry = self.spark.range(1).select(F.lit(batch).cast("bigint").alias("batch"), F.lit(part).alias("part"), F.lit(result).cast("string").alias("result"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.table}/{chapter}/log")

    def _start_chapter(self, number: int, entries: list) -> None:
        rows = self._read([e["part"] for e in entries])
        if self.summed:
            rows = rows.groupBy(*[F.col(f"`{k}`") for k in self.keys]).agg(*[F.sum(f.name).alias(f.name) for f in SUM_FIELDS])
        part = f"{number}/before-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.table}/{part}")
        self._record(number, BEFORE, part, entries[-1]["result"])

    def add(self, number: int, sums: DataFrame, result: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Add the sums of batch ``number``; with ``result``, also publish what it makes of all sums up to this batch."""
        chapter, entries = self._log()
        earlier = [e for e in entries if e["batch"] < number]
        if len(earlier) > MERGE_AFTER:
            self._start_chapter(number, earlier)
            chapter, earlier = self._log()
        part = f"{chapter}/part-{number}-{uuid.uuid4().hex}"
        sums.write.parquet(f"{self.table}/{part}")
        published = None
        if result is not None:
            published = f"{chapter}/result-{number}-{uuid.uuid4().hex}"
            result(self._read([*(e["part"] for e in earlier), part])).write.parquet(f"{self.table}/{published}")
        self._record(chapter, number, part, published)

    def read(self, before: int | None = None) -> DataFrame:
        """All finished parts, or those of the batches before a given one; empty if there are none yet."""
        return self._read([e["part"] for e in self._log()[1] if before is None or e["batch"] < before])

    def read_result(self, schema: T.StructType) -> DataFrame:
        """The result published with the latest finished batch; empty if there is none yet."""
        entries = self._log()[1]
        if not entries or entries[-1]["result"] is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.table}/{entries[-1]['result']}")


def known_sums() -> list[F.Column]:
    """Partial sums for a null-aware total: sum of known values, their count, and the row count."""
    return [F.sum("organismQuantity").alias("sum_q"), F.count("organismQuantity").alias("n_q"), F.count(F.lit(1)).alias("n")]


def total_or_null() -> F.Column:
    """Total reads over partial sums: null if any quantity was null, 0 over no rows."""
    return F.when(F.sum("n_q") == F.sum("n"), F.coalesce(F.sum("sum_q"), F.lit(0).cast("bigint")))
