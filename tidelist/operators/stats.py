"""Site statistics over resolved detections and over the checklist.

Occurrence statistics read all resolved detections of published sites (any
rank, any habitat); checklist statistics read the checklist. Each is one
``groupBy`` with ``site`` in its keys, combined map-side before the shuffle, so
the cost follows the number of groups and a site with a large share of the
rows is spread over many tasks until the final, small merge.

Per-site tables are left-joined from the manifest where every published site
must appear; zeros are filled only where no aggregate row matched, so a null
total (an unknown quantity) is never hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.functions import (
    count_distinct_with_null,
    count_where,
    first_by,
    sum_or_null,
    truncate_to_int,
)
from tidelist.operators.checklist import is_threatened
from tidelist.operators.common import null_safe_join
from tidelist.sources.tables import ROW_SEQ

SAMPLE_KEYS = ("site", "locality", "materialSampleID", "locationID")


def per_manifest_site(manifest: DataFrame, per_site: DataFrame, zero_cols: dict[str, object]) -> DataFrame:
    """Every row of ``manifest`` (keyed by site) with its row of ``per_site``.

    Sites without a ``per_site`` row get the ``zero_cols`` values; matched
    rows keep theirs, nulls included.
    """
    marked = per_site.withColumn("_has_row", F.lit(True))
    joined = manifest.join(marked, "site", "left")
    filled = joined.withColumns(
        {c: F.when(F.col("_has_row"), F.col(f"`{c}`")).otherwise(F.lit(v)) for c, v in zero_cols.items()}
    )
    return filled.drop("_has_row")


# ---- occurrence statistics --------------------------------------------------------


def sample_volumes(resolved: DataFrame) -> DataFrame:
    """Distinct (site, sample, volume), then the volume truncated to an integer."""
    distinct = resolved.select("site", "materialSampleID", "sampleSize").distinct()
    return distinct.select("site", "materialSampleID", truncate_to_int(F.col("sampleSize")).alias("sampleSize"))


def sample_richness(resolved: DataFrame) -> DataFrame:
    """Distinct non-null accepted species names per site and sample."""
    return resolved.groupBy("site", "materialSampleID").agg(F.count_distinct("species").alias("species"))


def sample_totals(resolved: DataFrame) -> DataFrame:
    """Reads, variants and the first row's coordinates per site, locality, sample and location.

    ``resolved`` carries ``row_seq`` (detection file order, as one number); the
    coordinates are taken from the group's first detection even when they are
    null. All aggregates are numbers, so rows are hashed, not sorted.
    """
    agg = resolved.groupBy(*SAMPLE_KEYS).agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
        first_by(F.col("decimalLongitude"), F.col(ROW_SEQ)).alias("decimalLongitude"),
        first_by(F.col("decimalLatitude"), F.col(ROW_SEQ)).alias("decimalLatitude"),
    )
    return agg.select(*SAMPLE_KEYS, "reads", "asvs", "decimalLongitude", "decimalLatitude")


def sample_stats(totals: DataFrame, volumes: DataFrame, richness: DataFrame) -> DataFrame:
    """Sample totals joined with every volume and the richness of the same site and sample.

    Both joins are null-safe on ``(site, materialSampleID)``; a sample with two
    volumes gives two rows. All three inputs are one row per sample (or a few),
    so the joins shuffle samples, not detections.
    """
    out = null_safe_join(totals, volumes, ["site", "materialSampleID"], "left")
    out = null_safe_join(out, richness, ["site", "materialSampleID"], "left")
    return out.select(
        *SAMPLE_KEYS, "reads", "asvs", "decimalLongitude", "decimalLatitude", "sampleSize", "species"
    )


def site_dna_stats(resolved: DataFrame, manifest: DataFrame) -> DataFrame:
    """Total reads and distinct variants of every published site (``0, 0`` without rows)."""
    per_site = resolved.groupBy("site").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
    )
    return per_manifest_site(manifest, per_site, {"reads": 0, "asvs": 0}).select(
        "site", F.col("reads").cast("bigint").alias("reads"), F.col("asvs").cast("bigint").alias("asvs")
    )


def marker_stats(resolved: DataFrame) -> DataFrame:
    """Reads, distinct species and distinct variants per site and forward primer."""
    return resolved.groupBy("site", "pcr_primer_name_forward").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        F.count_distinct("species").alias("species"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
    )


def family_marker_reads(resolved: DataFrame) -> DataFrame:
    """Reads per site, accepted family and forward primer, for observed pairs only."""
    return resolved.groupBy("site", "family", "pcr_primer_name_forward").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads")
    )


# ---- checklist statistics ---------------------------------------------------------


def threatened_db_counts(checklist: DataFrame) -> DataFrame:
    """Distinct threatened names known from OBIS or GBIF per site and category (null name counts)."""
    rows = checklist.where(is_threatened(F.col("category")) & (F.col("source_obis") | F.col("source_gbif")))
    return rows.groupBy("site", "category").agg(count_distinct_with_null(F.col("species")).alias("obis_species"))


def threatened_edna_counts(checklist: DataFrame) -> DataFrame:
    """Distinct threatened names detected by eDNA per site and category (null name counts)."""
    rows = checklist.where(F.col("source_dna") & is_threatened(F.col("category")))
    return rows.groupBy("site", "category").agg(count_distinct_with_null(F.col("species")).alias("edna_species"))


def redlist_stats(db_counts: DataFrame, edna_counts: DataFrame) -> DataFrame:
    """Database and eDNA threatened counts side by side; ``fraction`` = eDNA / database."""
    joined = db_counts.join(edna_counts, ["site", "category"], "left")
    return joined.select(
        "site", "category", "obis_species", "edna_species",
        F.try_divide(F.col("edna_species").cast("double"), F.col("obis_species").cast("double")).alias("fraction"),
    )


def group_counts(checklist: DataFrame) -> DataFrame:
    """Checklist rows per site and non-null group (repeated rows count each time)."""
    return (
        checklist.where(F.col("group").isNotNull())
        .groupBy("site", "group")
        .agg(F.count(F.lit(1)).alias("n_species"))
    )


def group_counts_wide(manifest: DataFrame, checklist: DataFrame) -> DataFrame:
    """One map per published site from group label to row count, full and eDNA-only; ``{}`` if none.

    Both counts come from one grouping, so the checklist is built once.
    """
    counts = (
        checklist.where(F.col("group").isNotNull())
        .groupBy("site", "group")
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("source_dna")).alias("n_edna"))
    )

    def as_map(n: str, name: str) -> F.Column:
        entry = F.when(F.col(n) > 0, F.struct("group", F.col(n).alias("n_species")))
        return F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name)

    empty = F.create_map().cast("map<string,bigint>")
    maps = counts.groupBy("site").agg(as_map("n", "groups"), as_map("n_edna", "groups_edna"))
    out = manifest.select("site").join(maps, "site", "left")
    return out.select(
        "site",
        F.coalesce("groups", empty).alias("groups"),
        F.coalesce("groups_edna", empty).alias("groups_edna"),
    )


def source_stats(checklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """Checklist rows per published site in OBIS, GBIF, either, eDNA, and eDNA plus a database."""
    db = F.col("source_obis") | F.col("source_gbif")
    per_site = checklist.groupBy("site").agg(
        count_where(F.col("source_obis")).alias("obis"),
        count_where(F.col("source_gbif")).alias("gbif"),
        count_where(db).alias("db"),
        count_where(F.col("source_dna")).alias("edna"),
        count_where(F.col("source_dna") & db).alias("both"),
    )
    zeros = {c: 0 for c in ("obis", "gbif", "db", "edna", "both")}
    out = per_manifest_site(manifest, per_site, zeros)
    return out.select("site", *[F.col(c).cast("bigint").alias(c) for c in zeros])


TREE_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species")


def taxonomic_read_tree(resolved: DataFrame) -> DataFrame:
    """Reads and distinct species of each site and of each taxon at every rank, unknown names included.

    Rows are added up to whole lineages first. The subtotals then come from a rollup of these few rows; it tells a rank that is
    left out (``level``) from a name that is unknown.
    """
    ranks = [f"`{r}`" for r in TREE_RANKS]
    lineages = resolved.where(F.col("organismQuantity").isNotNull()).groupBy("site", *ranks).agg(F.sum("organismQuantity").alias("reads"))
    tree = lineages.rollup("site", *ranks).agg(F.sum("reads").alias("reads"), F.count_distinct("species").alias("species_count"), F.grouping_id().alias("_left_out"))
    levels = F.lit(None).cast("string")
    for known, level in enumerate(("site", *TREE_RANKS)):
        levels = F.when(F.col("_left_out") == (1 << (len(TREE_RANKS) - known)) - 1, level).otherwise(levels)
    return tree.withColumn("level", levels).where(F.col("level").isNotNull()).select("site", "level", *ranks, "reads", "species_count")
