"""Small helpers shared by the operators: size-checked broadcast and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reference tables (register, assessments, common names, manifest) stay well
# below these bounds; above either one a join falls back to a shuffle join,
# which adaptive execution may still turn into a broadcast from runtime sizes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> F.Column:
    """A row's data size: text and binary by their bytes, nested values by their JSON text, others 8 bytes."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = F.lit(0).cast("bigint")
    for p in parts:
        total = total + p
    return total


MOST_FILES = 16
MOST_REMEMBERED = 1000
_sizes: dict[tuple, tuple[int, int]] = {}


def _same_again(df: DataFrame) -> tuple | None:
    """What identifies the rows of ``df`` for a second look: its plan, and name, length and time of every input file.

    None if it reads many files; looking at each would take longer than measuring again.
    """
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= MOST_FILES:
        return None
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    key: list = [df.sparkSession.sparkContext.applicationId, df.semanticHash()]
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        key.append((name, status.getLen(), status.getModificationTime()))
    return tuple(key)


def _measured(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and bytes of data in them."""
    key = _same_again(df)
    if key is None or key not in _sizes:
        found = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
        if len(_sizes) >= MOST_REMEMBERED:
            _sizes.clear()
        size = found["n"], found["b"] or 0
        if key is None:
            return size
        _sizes[key] = size
    return _sizes[key]


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` may be broadcast (see :func:`broadcast_if_small`)."""
    rows, size = _measured(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and ``max_bytes`` bytes of data.

    One aggregation job counts the rows and sums their data size. It combines
    per partition, so no task gathers the rows, and its cost is one scan of a
    reference-sized table. (The optimizer's size estimate is not used: for
    joins it is an upper bound, not a measurement.) A size is remembered while the
    input files stay as they are: a table that has grown is measured anew.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def with_unique_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """``df`` whose ``key`` column fails the job when a non-null value occurs twice.

    The check is part of the plan (a count per key over a window, then
    ``raise_error``), so it runs inside the job that uses the table and a
    failing job commits no output; no separate job is needed.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    msg = F.concat(F.lit(f"{table}: {key} "), F.col(key).cast("string"), F.lit(" occurs more than once"))
    return df.withColumn(
        key, F.when(F.col(key).isNotNull() & (n > 1), F.raise_error(msg)).otherwise(F.col(key))
    )


def ranked_running_sums(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    rank_col: str,
    total_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add, per ``group``, each row's 1-based place in ``order`` and the running total of ``value``.

    A window partitioned by ``group`` alone sorts a whole group in one task,
    which fails once one group holds a large share of the rows. Here the rows
    are range-partitioned on ``(group, *order)`` into ``buckets`` contiguous
    slices (default: the session's shuffle partition count) and written to the
    checkpoint folder, so the slice assignment is fixed even if a task is
    recomputed. Per-slice counts and sums, a table of at most ``buckets`` rows
    per group, give each slice its offsets; the ranks and totals inside a slice
    then come from a window over that slice only.
    ``order`` must identify a row within its group, so ties cannot straddle slices
    in an undefined way.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, group, *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(group, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v"))
        .select(
            group, "_slice",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_rank_offset"),
            F.coalesce(F.sum("_v").over(before), F.lit(0)).cast("bigint").alias("_total_offset"),
        )
    )
    joined = sliced.join(broadcast_if_small(offsets), [group, "_slice"], "left")
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumns(
        {
            rank_col: F.row_number().over(within) + F.col("_rank_offset"),
            total_col: F.sum(value).over(running) + F.col("_total_offset"),
        }
    ).drop("_slice", "_rank_offset", "_total_offset")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    Planned as a hash or sort-merge join on the keys (null-safe equality is
    rewritten to a coalesced key plus a null flag), not as a nested loop.
    """
    renamed = right.select(
        *[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
