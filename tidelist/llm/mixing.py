"""Mixing sources to target weights: how many words of each document a training mix takes.

Each source gets a share of the mix in proportion to its weight, up to a number of repetitions; what it cannot fill goes to the
others. A source whose target exceeds its size is first taken as a whole, once for each complete epoch. The rest is a weighted
sample without replacement: every document draws an exponential waiting time, divided by its quality weight, and
those that wait least are taken until their running total fills the target. The last one is cut, so that the target is met
to the word.

Draws depend on the document's key alone, so a repeated run takes the same words.

Sources are sorted and totalled in slices (see ``ranked_running_sums``): none is sorted by a single task, however large it
is. Only the table of sources, one row for each, is.

Defined results: a null source is a source like any other. Null and negative sizes count as 0. A document whose quality
weight is null weighs 1; with a weight of 0, less or NaN it comes last. Rows that share a key draw alike and are told apart
by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelist.operators.common import broadcast_if_small, ranked_running_sums
from tidelist.plans.tables_io import materialize


def source_targets(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``size`` and ``weight``).

    All targets add up to ``share`` of all sizes and are in proportion to the weights, but none exceeds ``most_epochs`` times
    its size: a source is full if its limit lies below its part of what the sources that fill up earlier leave.
    """
    if not 0 < share <= most_epochs:
        raise ValueError("share must be above 0 and no more than most_epochs")
    limit = F.col("size") * F.lit(float(most_epochs))
    fills_up = limit / F.col("weight")
    earlier = Window.orderBy("_fills_up", "_limit", "weight").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("size").over(all_rows) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    full = sources.withColumns({"_limit": limit, "_fills_up": fills_up}).withColumn("_full", F.col("_limit") * weights <= left * F.col("weight"))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(all_rows)
    open_words = F.lit(float(share)) * F.sum("size").over(all_rows) - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(all_rows)
    target = F.when(F.col("_full"), F.col("_limit")).otherwise(open_words * F.col("weight") / open_weight)
    return full.withColumn("target", target).drop("_limit", "_fills_up", "_full")


def waiting_time(key: Column, weight: Column) -> Column:
    """Exponential waiting time of a key with ``weight`` as its rate; the least of several wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 11).cast("double") + 0.5) / float(1 << 53)
    weight = F.coalesce(weight.cast("double"), F.lit(1.0))
    return F.when((weight > 0) & ~F.isnan(weight), -F.ln(uniform) / weight).otherwise(F.lit(float("inf")))


def mix_sources(docs: DataFrame, weigh_sources, share: float, most_epochs: float = 2.0, key: str = "doc_id", source: str = "source", size: str = "size", quality: str | None = None) -> DataFrame:
    """Per row: ``key``, ``source``, ``size``, ``source_size``, ``target`` (both of its source), ``epochs`` (how often it is taken
    whole), ``sampled`` (words taken besides) and ``taken`` (all words).

    ``weigh_sources`` gets a DataFrame with a row for each ``source`` and its ``size`` and adds a column ``weight`` above 0.
    """
    words = F.greatest(F.coalesce(F.col(f"`{size}`").cast("bigint"), F.lit(0)), F.lit(0)).cast("bigint")
    weight = F.lit(1.0) if quality is None else F.col(f"`{quality}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), words.alias("size"), waiting_time(F.col(f"`{key}`"), weight).alias("wait"))
    rows = materialize(docs.sparkSession, rows, "draws")  # sizes may be costly to find, and are needed three times
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    numbered = source_targets(weigh_sources(sizes), share, most_epochs).withColumn("place", F.row_number().over(Window.orderBy("source")))
    targets = numbered.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target", "place").checkpoint()
    placed = rows.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = ranked_running_sums(placed, "place", ["wait", "key", "size"], "size", "_rank", "_total")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")
    sampled = F.greatest(F.lit(0), F.least("size", rest - (F.col("_total") - F.col("size")))).cast("bigint")
    out = ranked.withColumn("epochs", epochs).withColumn("sampled", sampled).withColumn("taken", F.col("epochs") * F.col("size") + F.col("sampled"))
    return out.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "epochs", "sampled", "taken")
