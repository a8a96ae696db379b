"""Sharding by weighted rendezvous hashing.

Every shard draws a number for every record key; the best draw, scaled by the shard's weight, wins. The
result depends on the key and the shards alone. A shard that is added wins some records from all others and none
move between the old ones; without a shard, only its own records move.

Defined results: a null key draws like any other value. Rows with equal keys share a shard. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelist.operators.common import broadcast_if_small
from tidelist.plans.tables_io import materialize


def _draw(key: Column, shard: int, weight: float) -> Column:
    """Waiting time of a shard for a key: exponential with the weight as its rate, so the least wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
    return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to; ``weights`` has one positive number per shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    key = F.col(key) if isinstance(key, str) else key
    draws = [_draw(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else reduce(lambda a, _: a, draws))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The rows are written once; each written file numbers its own rows per shard and is shifted by the counts of the
    files before it. So no shard, however large, is numbered by a single task, and equal keys do no harm.
    """
    part, at = "_part", "_at"
    kept = materialize(rows.sparkSession, rows, "shards").withColumns({part: F.col("_metadata.file_path"), at: F.col("_metadata.row_index")})
    counts = kept.groupBy(part, shard).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(part, shard, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(part, shard).orderBy(at)) - 1 + F.col("_before")
    return kept.join(broadcast_if_small(shifts), [part, shard]).withColumn(slot, number.cast("bigint")).drop(part, at, "_before")


def assign_shards(table: DataFrame, key: str, weights: Sequence[float], added: float | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (place in the shard, gapless from 0) to every row.

    With ``added``, the weight of one more shard, ``grown_shard`` tells where the row would be then. Columns of
    these names are replaced.
    """
    columns = {"shard": rendezvous_shard(key, weights)}
    if added is not None:
        columns["grown_shard"] = rendezvous_shard(key, [*weights, added])
    return with_slots(table.withColumns(columns))
