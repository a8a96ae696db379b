"""Column expressions shared by the operators. All are JVM-side built-ins."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidelist.functions.constants import GROUP_RULES, LSID_PREFIX


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn ``""`` into null in the given (default: every) string column.

    Nothing is trimmed: ``" "`` stays as it is. One projection, so it fuses
    into the scan's code-generated stage.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    targets = set(columns)
    return df.selectExpr(
        *[f"NULLIF(`{name}`, '') AS `{name}`" if name in targets else f"`{name}`" for name in df.columns]
    )


def strip_first(text: Column, prefix: str) -> Column:
    """``text`` with the first occurrence of ``prefix`` removed (not every one)."""
    pos = F.instr(text, prefix)
    return F.when(
        pos > 0,
        F.concat(F.substring(text, F.lit(1), pos - 1), F.substring(text, pos + len(prefix), F.lit(1 << 30))),
    ).otherwise(text)


def parse_integer(text: Column) -> Column:
    """A 64-bit integer from text with optional surrounding white space, else null.

    ``'12'`` and ``' 12 '`` parse; ``'12.5'``, ``'unknown'``, ``''`` and
    out-of-range numbers give null rather than failing the job.
    """
    trimmed = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(F.length(trimmed) > 0, trimmed.try_cast("bigint"))


def taxon_id_from_lsid(lsid: Column) -> Column:
    """Taxon number of an LSID: the prefix removed once, the rest read as an integer."""
    return parse_integer(strip_first(lsid, LSID_PREFIX))


def first_digit_run(text: Column) -> Column:
    """The first run of digits in ``text`` as a 64-bit integer; null if there is none."""
    digits = F.regexp_extract(text, "[0-9]+", 0)
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def group_label(phylum: Column, class_: Column, order: Column) -> Column:
    """Display group from lineage: label of the first matching rule, else null.

    A null rank matches nothing, so the chain has no ``otherwise``.
    """
    ranks = {"phylum": phylum, "class": class_, "order": order}
    expr = None
    for label, rank, values in GROUP_RULES:
        cond = ranks[rank].isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def plain_name(name: str) -> Column:
    """A name without differences of case and white space."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def utc_day(time: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int"))


def flag_to_bool(flag: Column) -> Column:
    """Register habitat flag (1, 0 or null) as a boolean (true, false or null)."""
    return F.when(flag == 1, F.lit(True)).when(flag == 0, F.lit(False))


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero to an int; null if null or out of range."""
    return value.try_cast("int")
