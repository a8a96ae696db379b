"""Delivered survey files held as rows of a table: one row per file, with its path, arrival time and whole content.

The file name tells the kind: ``<site>_Occurrence.tsv`` holds detections, a name with ``DNADerivedData`` sequence
records, ``<site>.json`` the site's database species. Other files are skipped. Each file is cut into rows by Spark
expressions, and values are found by header or key, so the order of columns may differ between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelist.sources.tables import SCHEMAS

NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _fields(table: str) -> list[T.StructField]:
    return [f for f in SCHEMAS[table].fields if f.name != "site"]


FILE_FIELDS = {
    "occurrence": _fields("detections"),
    "dna": _fields("sequence_records"),
    "species": _fields("database_species"),
}


def delivered_columns() -> list[T.StructField]:
    """The columns of all three kinds, each once."""
    return list({f.name: f for fields in FILE_FIELDS.values() for f in fields}.values())


def parse_value(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; null if it is not a value of it. Whole numbers may be written ``12.0`` or ``3e+05``."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(text)
    if isinstance(kind, T.BooleanType):
        return text.try_cast("boolean")
    number = F.when(text.rlike(NUMBER), text)
    if isinstance(kind, T.DoubleType):
        return number.try_cast("double")
    exact = number.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast(kind)


def with_file_kind(files: DataFrame) -> DataFrame:
    """Add ``kind`` (``occurrence``, ``dna`` or ``species``) and ``site``, both from the file name; other files are dropped."""
    name = F.substring_index("path", "/", -1)
    kind = F.when(name.endswith("_Occurrence.tsv"), "occurrence").when(name.contains("DNADerivedData"), "dna").when(name.endswith(".json"), "species")
    site = F.when(F.col("kind") != "dna", F.regexp_replace(name, r"(?:_Occurrence\.tsv|\.json)$", ""))
    return files.withColumn("kind", kind).where(F.col("kind").isNotNull()).withColumn("site", site)


def tsv_lines(content: str = "content") -> Column:
    """The lines of a TSV file, its header first; empty lines are left out."""
    return F.filter(F.transform(F.split(content, "\n"), lambda x: F.regexp_replace(x, "\r$", "")), lambda x: x != "")


def tsv_rows(files: DataFrame, kind: str) -> DataFrame:
    """One row per line after the header of every TSV file of ``kind``, with all columns of ``files`` but ``content``."""
    kept = [c for c in files.columns if c != "content"]
    cut = files.where(F.col("kind") == kind).select(*kept, tsv_lines().alias("_lines"))
    rows = cut.select(*kept, F.split(F.get("_lines", F.lit(0)), "\t").alias("_header"), F.explode(F.slice("_lines", 2, 1 << 30)).alias("_line"))
    rows = rows.withColumn("_values", F.split("_line", "\t"))
    out = []
    for f in FILE_FIELDS[kind]:
        text = F.get("_values", (F.array_position("_header", f.name) - 1).cast("int"))
        out.append(parse_value(F.when(~text.isin("", "NA"), text), f.dataType).alias(f.name))
    return rows.select(*kept, *out)


def species_rows(files: DataFrame) -> DataFrame:
    """One row per element of the ``species`` array of every JSON file, with all columns of ``files`` but ``content``."""
    kept = [c for c in files.columns if c != "content"]
    text = T.StructType([T.StructField("species", T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in FILE_FIELDS["species"]])))])
    listed = files.where(F.col("kind") == "species").select(*kept, F.explode(F.from_json("content", text)["species"]).alias("_s"))
    return listed.select(*kept, *[parse_value(F.col("_s")[f.name], f.dataType).alias(f.name) for f in FILE_FIELDS["species"]])


def delivered_rows(files: DataFrame, kind: str) -> DataFrame:
    """The rows of all files of one kind; ``files`` comes from :func:`with_file_kind`."""
    return species_rows(files) if kind == "species" else tsv_rows(files, kind)
