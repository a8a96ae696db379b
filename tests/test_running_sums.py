"""Ranks and running totals spread over slices agree with a plain per-group walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidelist.operators.common import ranked_running_sums


def walk(rows):
    """Per group, sort by (t, id) and accumulate, one row at a time."""
    out = {}
    by_group = {}
    for g, t, i, v in rows:
        by_group.setdefault(g, []).append((t, i, v))
    for g, items in by_group.items():
        total = 0
        for rank, (t, i, v) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), start=1):
            total += v
            out[(g, i)] = (rank, total)
    return out


def rows_with_a_hot_group(seed: int):
    rnd = random.Random(seed)
    rows = []
    # One group holds most rows; equal times are common, so ids break ties.
    for n in range(1500):
        rows.append(("hot", rnd.randint(0, 40), f"s{n:05d}", rnd.randint(0, 3)))
    for g in ("a", "b b", "+c"):
        for n in range(rnd.randint(1, 30)):
            rows.append((g, rnd.randint(0, 5), f"{g}-{n}", rnd.randint(0, 2)))
    rows.append(("single", 7, "only", 5))
    # Ids that sort differently by byte than by case-folded text.
    rows.append(("a", 0, "Z", 1))
    rows.append(("a", 0, "a", 1))
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_matches_a_plain_walk(spark, buckets):
    rows = rows_with_a_hot_group(buckets)
    df = spark.createDataFrame(rows, "g string, t int, id string, v bigint")
    out = ranked_running_sums(df, "g", ["t", "id"], "v", "rank", "total", buckets=buckets)
    got = {(r.g, r.id): (r["rank"], r.total) for r in out.collect()}
    assert got == walk(rows)
    assert out.count() == len(rows)


def test_slices_split_the_hot_group(spark):
    rows = rows_with_a_hot_group(1)
    df = spark.createDataFrame(rows, "g string, t int, id string, v bigint")
    sliced = df.repartitionByRange(16, "g", "t", "id").withColumn("_slice", F.spark_partition_id())
    slices = sliced.where(F.col("g") == "hot").select("_slice").distinct().count()
    assert slices > 4
