"""Reading published reports and lists back, one row per entry.

Reports are read line by line, as they were written: the first line holds the bounded blocks up to the samples, then come sample
entries, and the last line holds the other statistics. So a site with very many samples is never one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelist.operators.reports import LIST_COLUMNS, SAMPLE_FIELDS

FOLDERS = ("lists_full/json", "lists_full/csv", "lists/json", "lists/csv")

KINDS = {
    "bigint": ("AphiaID", "records", "reads", "asvs", "species_count", "obis_species", "edna_species", "n_species", "obis", "gbif", "db", "edna", "both"),
    "int": ("max_year", "sampleSize"),
    "double": ("decimalLongitude", "decimalLatitude", "fraction"),
    "boolean": ("source_obis", "source_gbif", "source_dna"),
}

# Fields of each statistics block, as they are named in a report.
BLOCKS = {
    "dna": ("reads", "asvs"),
    "markers": ("pcr_primer_name_forward", "reads", "species", "asvs"),
    "redlist": ("category", "obis_species", "edna_species", "fraction"),
    "markers_family": ("family", "pcr_primer_name_forward", "reads"),
    "source": ("obis", "gbif", "db", "edna", "both"),
}
COUNTS = ("groups", "groups_edna")  # maps from a group to its number of species
SINGLE = ("dna", "source")  # blocks of one entry
COUNTED = ("samples", "markers")  # blocks whose ``species`` is a number

ENTRY_FIELDS = (
    *LIST_COLUMNS, "locality", "materialSampleID", "locationID", "decimalLongitude", "decimalLatitude", "sampleSize",
    "species_count", "pcr_primer_name_forward", "obis_species", "edna_species", "fraction", "n_species", "obis", "gbif", "db", "edna", "both",
)


def _kind(field: str) -> str:
    return next((kind for kind, fields in KINDS.items() if field in fields), "string")


def _struct(fields: tuple[str, ...], counted: bool = False) -> str:
    return "struct<" + ",".join(f"`{f}`:{'bigint' if counted and f == 'species' else _kind(f)}" for f in fields) + ">"


def _common_columns(entry: Column, block: str, fields: tuple[str, ...]) -> list[Column]:
    """``block`` and the common columns of one entry, whose other fields are null."""
    named = {("species_count" if f == "species" and block in COUNTED else f): entry[f] for f in fields}
    return [F.lit(block).alias("block"), *[named.get(f, F.lit(None)).cast(_kind(f)).alias(f) for f in ENTRY_FIELDS]]


def _placed(rows: DataFrame, folder: str, position: Column, entry: list[Column]) -> DataFrame:
    """Entries of one folder in the order of columns that :func:`read_published` returns."""
    return rows.select(F.lit(folder).alias("folder"), "site", entry[0], position.cast("bigint").alias("position"), *entry[1:])


def _block_entries(values: Column, block: str, fields: tuple[str, ...]) -> Column:
    """An array of one block's values as structs of the common columns, so that blocks can follow one another in one array."""
    return F.transform(values, lambda e: F.struct(*_common_columns(e, block, fields)))


def _statistics(stats: Column) -> Column:
    """The entries of all statistics blocks of a report's last line; a report may lack some blocks."""
    blocks = [_block_entries(F.array_compact(F.array(stats[b])) if b in SINGLE else stats[b], b, f) for b, f in BLOCKS.items()]
    for block in COUNTS:
        counts = F.transform(F.map_entries(stats[block]), lambda m: F.struct(m["key"].alias("group"), m["value"].alias("n_species")))
        blocks.append(_block_entries(counts, block, ("group", "n_species")))
    return F.flatten(F.array_compact(F.array(*blocks)))


def read_reports(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """All entries of the JSON reports under ``path``.

    The files are read twice: once for the species lists, which make up most of a report, and once for all other blocks together.
    """
    lines = spark.read.schema("value string, site string").text(path)
    opens, closes = F.col("value").startswith('{"created"'), F.col("value").startswith("]")
    opened = F.from_json(F.concat("value", F.lit("]}}")), f"struct<species:array<{_struct(LIST_COLUMNS)}>>")
    species = lines.where(opens).select("site", F.posexplode(opened["species"]).alias("at", "e"))

    samples = F.from_json(F.concat(F.lit("["), F.regexp_replace("value", "^,", ""), F.lit("]")), f"array<{_struct(SAMPLE_FIELDS, True)}>")
    parts = [f"{b}:{_struct(f, True) if b in SINGLE else 'array<' + _struct(f, True) + '>'}" for b, f in BLOCKS.items()]
    schema = "struct<" + ",".join(parts + [f"{c}:map<string,bigint>" for c in COUNTS]) + ">"
    rest = F.when(F.col("value") == "]}}", "{}").otherwise(F.expr("concat('{', substring(value, 3, length(value) - 3))"))
    parsed = lines.where(~opens).select("site", F.when(~closes, samples).alias("samples"), F.when(closes, F.from_json(rest, schema)).alias("stats"))
    entries = F.coalesce(_block_entries(F.col("samples"), "samples", SAMPLE_FIELDS), _statistics(F.col("stats")))
    others = parsed.select("site", F.explode(entries).alias("e"))
    return _placed(species, folder, F.col("at") + 1, _common_columns(F.col("e"), "species", LIST_COLUMNS)).unionByName(
        _placed(others, folder, F.lit(None), [F.col("e")[c].alias(c) for c in ("block", *ENTRY_FIELDS)])
    )


def read_lists(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """All rows of the CSV lists under ``path``, with their places in their files; empty text reads as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*LIST_COLUMNS, "site")])
    rows = spark.read.schema(schema).csv(path, header=True, escape='"', multiLine=True).withColumn("_at", F.monotonically_increasing_id())
    entry = F.struct(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in LIST_COLUMNS]).alias("e")
    place = F.row_number().over(Window.partitionBy("site").orderBy("_at"))
    return _placed(rows.select("site", place.alias("at"), entry), folder, F.col("at"), _common_columns(F.col("e"), "species", LIST_COLUMNS))


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every entry of all published files: ``folder``, ``site``, ``block``, ``position`` (of species entries) and the entry's fields."""
    readers = [(read_reports if f.endswith("json") else read_lists)(spark, f"{out_dir.rstrip('/')}/{f}", f) for f in FOLDERS]
    return reduce(DataFrame.unionByName, readers)
