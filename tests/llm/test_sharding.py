"""Rendezvous sharding: few rows move, shares follow weights, slots have no gaps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidelist.llm.sharding import assign_shards, rendezvous_shard


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = assign_shards(spark.range(20000), "id", [1.0] * 9, added=1.0)
    moved = rows.where("shard <> grown_shard")
    assert moved.where("grown_shard <> 9").count() == 0
    assert 1700 < moved.count() < 2300


def test_shares_follow_the_weights(spark):
    counts = dict(spark.range(40000).select(rendezvous_shard("id", [1, 3]).alias("s")).groupBy("s").count().collect())
    assert 9500 < counts[0] < 10500
    with pytest.raises(ValueError):
        rendezvous_shard("id", [1, 0])


def test_slots_have_no_gaps_even_if_one_key_holds_most_rows(spark):
    table = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 5).when(F.col("id") > 9, F.col("id")).alias("k"), F.lit("own").alias("shard")).repartition(6)
    rows = assign_shards(table, "k", [1.0] * 4)
    got = rows.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"), F.min("slot").alias("a"), F.max("slot").alias("b")).collect()
    assert sum(r["n"] for r in got) == 3000 and all(r["n"] == r["d"] == r["b"] + 1 and r["a"] == 0 for r in got)
    assert rows.groupBy("k").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert assign_shards(table.limit(0), "k", [1.0]).count() == 0
