"""Writing derived tables to the shared work folder and reading them back.

Writing a table cuts the lineage: later jobs read compact Parquet with column
pruning and partition pruning instead of recomputing joins. Each write goes to
a new folder, so nothing written earlier is replaced or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidelist.session import new_work_dir


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (a new folder), optionally partitioned.

    A partitioned write first rebalances rows by the partition column, which
    keeps file counts per partition low and lets adaptive execution split a
    partition value that holds a large share of the rows.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_table` with its original schema and column order.

    Passing the schema keeps partition values as written (a site named ``"007"``
    stays a string) instead of letting partition discovery infer types.
    """
    return spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.fieldNames()])


def materialize(spark: SparkSession, df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and return it read back."""
    path = new_work_dir(spark, label)
    write_table(df, path, partition_by)
    return read_written(spark, path, df.schema)
