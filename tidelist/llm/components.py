"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.plans.tables_io import materialize

FEW_EDGES = 100_000  # their nodes take some 25 MB as a broadcast


def _to_least(edges: DataFrame, from_larger: bool, few: bool) -> DataFrame:
    """Point neighbours of each node at the least node next to it.

    With ``from_larger`` each node passes it to its larger neighbours, otherwise to itself and its smaller
    ones. The least neighbour is an aggregate that combines before the shuffle, and the join back can be
    split, so a node with very many edges is no single task's work. Only a ``few`` nodes are broadcast for it: they take
    far more of the driver's memory than Spark expects from their files. More are written and then merged, since Spark
    cannot split a join that reads an aggregate directly.
    """
    if from_larger:
        pairs = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = F.broadcast(least) if few else materialize(edges.sparkSession, least, "least-neighbours").hint("merge")
    if from_larger:
        out = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least reachable node of every node that has an edge: columns ``node`` and ``component`` (bigint).

    Alternates two steps that re-hang edges on ever smaller neighbours until every node points straight at the least
    one of its component. The number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared work folder, so a lost executor repeats one round at most. Edges with a null end,
    loops and repeated edges have no effect.
    """
    spark = edges.sparkSession
    now = edges.select(F.col(a).cast("bigint").alias("a"), F.col(b).cast("bigint").alias("b")).where("a <> b")
    now, before = materialize(spark, now.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"), None
    state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while state[0] and state != before:
        few = state[0] <= FEW_EDGES
        half = _to_least(now, True, few)
        half = half if few else materialize(spark, half, "components")
        now, before = materialize(spark, _to_least(half, False, few), "components"), state
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
