"""Targets equal those of repeated resharing; each source meets its target; heavier documents are taken more often."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidelist.llm.mixing import mix_sources, source_targets

WEIGHTS = (5.0, 2.0, 1.0)


def by_name(sizes):
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS)))


def reshared(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Share out by weight, cut what exceeds a limit, and share the excess again until none is left."""
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while left > 1e-9 and open_:
        total = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] += left * weights[i] / total
        left = sum(max(0.0, targets[i] - most * sizes[i]) for i in open_)
        full = {i for i in open_ if targets[i] >= most * sizes[i]}
        for i in full:
            targets[i] = most * sizes[i]
        open_ -= full
    return targets


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(2)
    for share, most in ((1.5, 2.0), (0.3, 1.0), (2.0, 2.0)):
        rows = [(i, rng.choice([0, 5, 90, 1000, 40000]), rng.choice(WEIGHTS)) for i in range(12)]
        got = source_targets(spark.createDataFrame(rows, "source int, size bigint, weight double"), share, most)
        want = reshared([r[1] for r in rows], [r[2] for r in rows], share, most)
        assert [r["target"] for r in got.orderBy("source").collect()] == pytest.approx(want)


def test_sources_meet_their_targets_with_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i // 2 if i % 50 == 0 else i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, 0, 3, 70, 900]), "own") for i in range(3000)]
    rows += [(None, "d", None, "own"), (None, "a", 5, "own"), (None, "a", 5, "own")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, size int, target string").repartition(7)
    out = mix_sources(docs, by_name, 1.5)
    got = out.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.count("*").alias("n"), F.max(F.col("taken") > 2 * F.col("size")).alias("over")).collect()
    assert sum(r["n"] for r in got) == len(rows)
    for r in got:
        assert abs(r["taken"] - r["target"]) <= 0.5 and r["target"] <= 2 * r["size"]
    assert sum(r["target"] for r in got) == pytest.approx(1.5 * sum(r[2] or 0 for r in rows))
    again = mix_sources(docs.repartition(3), by_name, 1.5)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    assert mix_sources(docs.limit(0), by_name, 1.5).count() == 0


def test_heavier_documents_are_taken_more_often(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(10).alias("size"), F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("q"))
    out = mix_sources(docs, lambda s: s.withColumn("weight", F.lit(1.0)), 0.1, quality="q")
    even, odd = (out.where(F.col("doc_id") % 2 == r).agg(F.sum("taken")).first()[0] for r in (0, 1))
    assert even + odd == 20000 and 2.5 < even / odd < 3.3
