"""Aggregate shorthands with survey null semantics.

Spark's ``sum`` skips nulls and ``count(DISTINCT x)`` ignores them. Survey
statistics instead treat one unknown quantity as making the total unknown, and a
missing sequence as one more (null) variant. These helpers keep that behaviour
while staying partial-aggregatable (map-side combine before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_null(x: Column) -> Column:
    """Sum of ``x``; null if any value is null; 0 over no rows."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.coalesce(F.sum(x), F.lit(0).cast("bigint")))


def sum_skip_null(x: Column) -> Column:
    """Sum of the non-null values of ``x``; 0 if all are null or there are no rows."""
    return F.coalesce(F.sum(x), F.lit(0).cast("bigint"))


def count_distinct_with_null(x: Column) -> Column:
    """Number of distinct values of ``x``, a null counting as one more value."""
    return F.count_distinct(x) + F.max(x.isNull().cast("int")).cast("bigint")


def first_by(x: Column, seq: Column) -> Column:
    """Value of ``x`` on the row with the smallest ``seq``, even if that value is null."""
    return F.min_by(x, seq)


def first_non_null_by(x: Column, seq: Column) -> Column:
    """Value of ``x`` on the row with the smallest ``seq`` among rows where ``x`` is known."""
    return F.min_by(x, F.when(x.isNotNull(), seq))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
