"""A join side is marked for broadcast only when its rows and bytes are both within bounds."""

from __future__ import annotations

from tidelist.operators import common
from tidelist.operators.common import broadcast_if_small


def is_marked(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_marked(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    assert is_marked(broadcast_if_small(df))


def test_too_many_rows_is_not_marked(spark):
    df = spark.range(50).selectExpr("id AS k", "CAST(id AS STRING) AS v")
    assert not is_marked(broadcast_if_small(df, max_rows=49))
    assert is_marked(broadcast_if_small(df, max_rows=50))


def test_too_many_bytes_is_not_marked(spark):
    # 10 rows of 1,000-byte text plus an 8-byte key: about 10 KB.
    df = spark.range(10).selectExpr("id AS k", "repeat('x', 1000) AS v", "array(id) AS a")
    assert not is_marked(broadcast_if_small(df, max_bytes=5_000))
    assert is_marked(broadcast_if_small(df, max_bytes=20_000))


def test_an_unchanged_table_is_measured_once(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    spark.range(10).write.parquet(path)
    assert is_marked(broadcast_if_small(spark.read.parquet(path)))
    monkeypatch.setattr(common, "_row_bytes", None)  # measuring again would fail
    assert is_marked(broadcast_if_small(spark.read.parquet(path)))
    assert not is_marked(broadcast_if_small(spark.read.parquet(path), max_rows=9))


def test_a_table_that_outgrew_its_limit_is_no_longer_broadcast(spark, scratch):
    path = f"{scratch}/table"
    spark.range(10).write.parquet(path)
    assert is_marked(broadcast_if_small(spark.read.parquet(path), max_rows=50))
    spark.range(1000).write.mode("append").parquet(path)
    assert not is_marked(broadcast_if_small(spark.read.parquet(path), max_rows=50))
