"""Readers for the survey tables stored as Parquet.

Each reader scans one table (a file or a folder of files), projects the declared
columns with their declared types, and can attach ``row_seq``: the row's place in
file order as ``struct(file, line)``. File order matters where the survey takes
"the first" value (common names, coordinates of a sample, database rows), and it
must be captured on the scan, before any shuffle reorders rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelist.operators.common import broadcast_if_small

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "detections": T.StructType(
        [T.StructField(n, t) for n, t in [
            ("occurrenceID", S), ("site", S), ("scientificName", S), ("scientificNameID", S),
            ("taxonRank", S), ("kingdom", S), ("phylum", S), ("class", S), ("order", S),
            ("family", S), ("genus", S), ("organismQuantity", L), ("materialSampleID", S),
            ("sampleSize", D), ("locality", S), ("locationID", S), ("decimalLongitude", D),
            ("decimalLatitude", D), ("eventDate", T.TimestampType()), ("identificationRemarks", S),
        ]]
    ),
    "sequence_records": T.StructType(
        [T.StructField(n, S) for n in ["occurrenceID", "DNA_sequence", "target_gene", "pcr_primer_name_forward"]]
    ),
    "register_taxa": T.StructType(
        [T.StructField(n, t) for n, t in [
            ("AphiaID", L), ("valid_AphiaID", L), ("scientificname", S), ("lsid", S), ("rank", S),
            ("kingdom", S), ("phylum", S), ("class", S), ("order", S), ("family", S), ("genus", S),
            ("isMarine", I), ("isBrackish", I), ("isFreshwater", I), ("isTerrestrial", I),
        ]]
    ),
    "database_species": T.StructType(
        [T.StructField(n, t) for n, t in [
            ("site", S), ("AphiaID", L), ("phylum", S), ("class", S), ("order", S), ("family", S),
            ("genus", S), ("species", S), ("records", L), ("max_year", I), ("obis", B), ("gbif", B),
        ]]
    ),
    "threat_assessments": T.StructType(
        [T.StructField(n, S) for n in ["scientific_name", "category", "population"]]
    ),
    "common_names": T.StructType(
        [T.StructField(n, S) for n in ["taxonID", "language", "vernacularName"]]
    ),
    "site_manifest": T.StructType([T.StructField("site", S)]),
    "lab_variants": T.StructType(
        [T.StructField(n, t) for n, t in [("libraryID", S), ("site", S), ("is_control", B), ("DNA_sequence", S), ("reads", L)]]
    ),
}

ROW_SEQ = "row_seq"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``schema``'s columns by name with its types; absent columns become typed nulls."""
    present = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({'`' + f.name + '`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema.fields
        ]
    )


def file_order() -> Column:
    """Row position in file order, taken from the Parquet scan's hidden metadata."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("line"),
    )


def read_table(spark: SparkSession, path: str | list[str], name: str, with_order: bool = False) -> DataFrame:
    """Read table ``name`` from ``path`` (or several paths) with its declared schema (and ``row_seq`` if asked).

    The schema is given to the reader, so no job runs to read file footers
    for schema inference; a column a file lacks reads as null. Files must
    store each column with its declared type or one Spark's Parquet reader
    widens to it (e.g. int to bigint).
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])
    df = conform(raw, SCHEMAS[name])
    if with_order:
        df = df.withColumn(ROW_SEQ, file_order() if paths else F.struct(F.lit("").alias("file"), F.lit(0).cast("bigint").alias("line")))
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def with_long_order(df: DataFrame, out: str, seq_col: str = ROW_SEQ) -> DataFrame:
    """Add ``out``: one bigint that sorts like the ``struct(file, line)`` order.

    Files are ranked by path through a table of distinct file names, bounded
    by the file count and broadcast behind a size check, then
    ``out = rank * 2^40 + line``.
    """
    files = df.select(F.col(f"{seq_col}.file").alias("_file")).distinct()
    ranked = files.select(
        "_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("bigint").alias("_file_rank")
    )
    joined = df.join(broadcast_if_small(ranked), F.col(f"{seq_col}.file") == F.col("_file"), "left")
    return joined.withColumn(
        out, (F.col("_file_rank") * F.lit(1 << 40) + F.col(f"{seq_col}.line")).cast("bigint")
    ).drop("_file", "_file_rank")


@dataclass
class SurveyTables:
    """The survey's input tables, read lazily from one folder of Parquet tables.

    ``paths`` can name other files for some tables (e.g. the detection files
    received so far); the rest come from ``tables_dir``.
    """

    spark: SparkSession
    tables_dir: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str, with_order: bool = False) -> DataFrame:
        key = (name, with_order)
        if key not in self._cache:
            path = self.paths.get(name, table_path(self.tables_dir, name))
            self._cache[key] = read_table(self.spark, path, name, with_order)
        return self._cache[key]

    def detections(self, with_order: bool = False) -> DataFrame:
        return self._get("detections", with_order)

    def sequence_records(self) -> DataFrame:
        return self._get("sequence_records")

    def register(self) -> DataFrame:
        return self._get("register_taxa")

    def database_species(self, with_order: bool = True) -> DataFrame:
        return self._get("database_species", with_order)

    def threat_assessments(self) -> DataFrame:
        return self._get("threat_assessments")

    def common_names(self, with_order: bool = True) -> DataFrame:
        return self._get("common_names", with_order)

    def site_manifest(self) -> DataFrame:
        return self._get("site_manifest")

    def lab_variants(self) -> DataFrame:
        return self._get("lab_variants")
