"""Readers for survey files as delivered, and an import job into the table layout.

Delivered layout (one folder):

* ``sites.json``: a JSON array of the site names to publish;
* ``species/<site>.json``: per site, an object whose ``species`` array lists
  database species;
* ``output/<site>_Occurrence.tsv``: per site, detections;
* ``output/*DNADerivedData*.tsv``: sequence records;
* ``vernacularname.txt``: common names (TSV);
* assessments as saved pages (JSON objects with a ``result`` array).

TSV files have a header row and no quoting; the text ``NA`` is null and every
other value is kept as text, ``#`` included. Files are aligned **by header
name**: each file's header is read by a Spark job (only paths and header lines
reach the driver), files are grouped by header, each group is scanned with its
own header, and the groups are stacked by column name. A plain multi-file CSV
scan would align columns by position and silently swap reordered columns.

File order (for "first" values) is ``struct(file path, block start, id)``,
taken on the scan: within one file split the generated id grows with the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelist.operators.common import broadcast_if_small
from tidelist.sources.deliveries import parse_value
from tidelist.sources.tables import ROW_SEQ, SCHEMAS, conform


def decoded_file_name() -> Column:
    """The scanned file's name, percent-decoded (a literal ``+`` stays ``+``)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_order() -> Column:
    """Line order of a text scan: file path, split start, then a per-split increasing id."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Sites to publish from a JSON array of strings (one row per site)."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", "array<string>")).alias("site"))


def read_database_lists(spark: SparkSession, folder: str, sites: DataFrame | None = None) -> DataFrame:
    """Database species of every ``<site>.json`` in ``folder``, with ``row_seq`` (file, position).

    An empty ``species`` array adds no rows. With ``sites``, only those sites are kept.
    """
    fields = [f for f in SCHEMAS["database_species"].fields if f.name != "site"]
    schema = T.StructType([T.StructField("species", T.ArrayType(T.StructType(fields)))])
    raw = spark.read.schema(schema).option("multiLine", True).json(folder)
    rows = raw.select(
        F.regexp_extract(decoded_file_name(), r"^(.*)\.json$", 1).alias("site"),
        F.col("_metadata.file_path").alias("_file"),
        F.posexplode("species").alias("_pos", "s"),
    )
    out = rows.select(
        "site", *[F.col(f"s.`{f.name}`").alias(f.name) for f in fields],
        F.struct(F.col("_file").alias("file"), F.col("_pos").cast("bigint").alias("line")).alias(ROW_SEQ),
    )
    if sites is not None:
        out = out.join(broadcast_if_small(sites.select("site")), "site", "left_semi")
    return out


def tsv_headers(spark: SparkSession, folder: str, file_glob: str) -> dict[str, list[str]]:
    """Header line of each matching TSV file, as ``{path: [column names]}``.

    One job scans the files and keeps the first line of each;
    the driver receives one short row per file. Paths come back decoded, so
    they can be read again as given.
    """
    lines = (
        spark.read.option("pathGlobFilter", file_glob).text(folder)
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
            "value",
            F.monotonically_increasing_id().alias("n"),
        )
    )
    firsts = lines.groupBy("path").agg(F.min_by("value", "n").alias("header")).collect()
    return {r["path"]: r["header"].split("\t") for r in firsts}


def read_tsv_by_header(spark: SparkSession, folder: str, file_glob: str) -> DataFrame:
    """All matching TSV files stacked by column name, every column as text, with ``row_seq``.

    Adds ``_file_name`` (decoded) so callers can derive values from file names.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(tsv_headers(spark, folder, file_glob).items()):
        groups.setdefault(tuple(header), []).append(path)
    parts = []
    for header, paths in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = (
            spark.read.schema(schema)
            .option("sep", "\t").option("header", True).option("quote", "").option("escape", "")
            .option("nullValue", "NA").option("enforceSchema", False)
            .csv(paths)
        )
        parts.append(df.withColumn(ROW_SEQ, scan_order()).withColumn("_file_name", decoded_file_name()))
    if not parts:
        raise FileNotFoundError(f"no files matching {file_glob} in {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_occurrence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Detections of every ``<site>_Occurrence.tsv``, typed, with ``site`` from the file name and ``row_seq``."""
    raw = read_tsv_by_header(spark, folder, "*_Occurrence.tsv")
    raw = raw.withColumn("site", F.regexp_extract("_file_name", r"^(.*)_Occurrence\.tsv$", 1))
    return _typed_with_order(raw, SCHEMAS["detections"])


def read_dna_files(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence records of every TSV file with ``DNADerivedData`` in its name."""
    raw = read_tsv_by_header(spark, folder, "*DNADerivedData*")
    return _typed(raw, SCHEMAS["sequence_records"])


def read_vernacular_file(spark: SparkSession, path: str) -> DataFrame:
    """Common names from the TSV file in file order (``row_seq``); empty names are not made null."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    raw = read_tsv_by_header(spark, folder, name)
    return _typed_with_order(raw, SCHEMAS["common_names"])


def read_assessment_pages(spark: SparkSession, path: str) -> DataFrame:
    """Threat assessments from saved pages: JSON objects each holding a ``result`` array."""
    schema = T.StructType([T.StructField("result", T.ArrayType(SCHEMAS["threat_assessments"]))])
    pages = spark.read.schema(schema).option("multiLine", True).json(path)
    return pages.select(F.inline("result"))


def _typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns by name; numbers and times parsed from text, null when malformed."""
    cols = []
    present = set(raw.columns)
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.StringType, T.StructType)):
            cols.append(F.col(f"`{f.name}`"))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.try_to_timestamp(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(parse_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name))
    return raw.select(*cols)


def _typed_with_order(raw: DataFrame, schema: T.StructType) -> DataFrame:
    return _typed(raw, T.StructType([*schema.fields, T.StructField(ROW_SEQ, raw.schema[ROW_SEQ].dataType)]))


def import_survey_files(
    spark: SparkSession,
    files_dir: str,
    tables_dir: str,
    register_path: str,
    assessments_path: str,
) -> None:
    """Convert a delivered survey folder into the Parquet table layout the jobs read.

    Detections keep the file order of the TSV files (file by file, line by
    line), database lists and common names likewise; the register is taken from
    a Parquet snapshot and assessments from saved pages.
    """
    base = files_dir.rstrip("/")
    out = tables_dir.rstrip("/")
    sites = read_sites(spark, f"{base}/sites.json")
    tables = {
        "site_manifest": sites,
        "database_species": read_database_lists(spark, f"{base}/species", sites),
        "detections": read_occurrence_files(spark, f"{base}/output"),
        "sequence_records": read_dna_files(spark, f"{base}/output"),
        "common_names": read_vernacular_file(spark, f"{base}/vernacularname.txt"),
        "threat_assessments": read_assessment_pages(spark, assessments_path),
        "register_taxa": conform(spark.read.parquet(register_path), SCHEMAS["register_taxa"]),
    }
    for name, df in tables.items():
        if ROW_SEQ in df.columns:
            df = df.orderBy(ROW_SEQ).drop(ROW_SEQ)
        conform(df, SCHEMAS[name]).write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
