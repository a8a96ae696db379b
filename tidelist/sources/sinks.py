"""Writers for the published per-site files.

Each writer produces one file per site under ``<out>/site=<name>/``. Rows are
first shuffled by site, so all of a site's rows are in one task and written as
one file, in the order given by ``position``; the writer's own sort by the
partition column is already satisfied and does not reorder them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidelist.operators.reports import LIST_COLUMNS


def _csv_text(df: DataFrame) -> DataFrame:
    """Booleans as ``TRUE`` / ``FALSE``; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_checklist_csv(listed: DataFrame, out_dir: str) -> None:
    """Write each site's sorted checklist as one CSV file with a header.

    ``listed`` carries ``site``, the list columns and ``position``. Nulls are
    empty fields; text holding commas or quotes is quoted with doubled quotes,
    so it reads back unchanged.
    """
    rows = (
        listed.repartition("site")
        .sortWithinPartitions("site", "position")
        .select("site", *[f"`{c}`" for c in LIST_COLUMNS])
    )
    (
        _csv_text(rows)
        .write.mode("errorifexists")
        .partitionBy("site")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )


def write_reports_json(report_lines: DataFrame, out_dir: str) -> None:
    """Write each site's report as one JSON file from its ordered text lines.

    ``report_lines`` (``site, part, order, value``) comes from
    :func:`tidelist.operators.reports.report_lines`. A site's lines are
    sorted in one task and streamed to its file, so the task holds no more
    than one line at a time besides the sort, which spills to disk.
    """
    (
        report_lines.repartition("site")
        .sortWithinPartitions("site", "part", "order")
        .select("site", "value")
        .write.mode("errorifexists")
        .partitionBy("site")
        .text(out_dir)
    )
