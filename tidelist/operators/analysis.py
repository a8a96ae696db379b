"""Survey analyses built on the resolved detections and the checklist.

Site summaries, species incidence across sites, shared sequence variants,
primer overlap, accumulation curves, first detections and approximate
dashboard figures. All are groupings whose results are bounded by sites,
samples and species; none collects detections into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelist.functions import (
    HABITAT_FLAGS,
    count_distinct_with_null,
    count_where,
    group_label,
    sum_or_null,
)
from tidelist.operators.checklist import is_threatened
from tidelist.operators.common import null_safe_join, ranked_running_sums
from tidelist.operators.stats import per_manifest_site

# log2 of the number of HLL buckets: relative standard error about 0.8%, so a
# 5% bound sits beyond six standard errors; small sets are counted exactly.
HLL_LG_K = 14


def site_summary(resolved: DataFrame, checklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per published site: samples, reads, variants, checklist rows and threatened species."""
    occ = resolved.groupBy("site").agg(
        F.count_distinct("materialSampleID").alias("samples"),
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
    )
    cl = checklist.groupBy("site").agg(
        F.count(F.lit(1)).alias("checklist_rows"),
        count_where(F.col("source_dna")).alias("edna_rows"),
        F.count_distinct(F.when(is_threatened(F.col("category")), F.col("species"))).alias("threatened"),
    )
    out = per_manifest_site(manifest.select("site"), occ, {"samples": 0, "reads": 0, "asvs": 0})
    out = per_manifest_site(out, cl, {"checklist_rows": 0, "edna_rows": 0, "threatened": 0})
    return out.select(
        "site", *[F.col(c).cast("bigint").alias(c) for c in
                  ("samples", "reads", "asvs", "checklist_rows", "edna_rows", "threatened")]
    )


def species_site_incidence(checklist: DataFrame) -> DataFrame:
    """Per taxon: published sites where eDNA detected it, sites where databases list it, and its names."""
    db = F.col("source_obis") | F.col("source_gbif")
    return (
        checklist.where(F.col("AphiaID").isNotNull())
        .groupBy("AphiaID")
        .agg(
            F.count_distinct(F.when(F.col("source_dna"), F.col("site"))).alias("edna_sites"),
            F.count_distinct(F.when(db, F.col("site"))).alias("db_sites"),
            F.array_sort(F.collect_set("species")).alias("names"),
        )
    )


def asv_sharing_across_sites(resolved: DataFrame) -> DataFrame:
    """Sequence variants detected at two or more sites, with samples, reads and taxa.

    Rows are first added up per variant, sample and taxon, so the distinct
    counts copy those sums and not every detection.
    """
    sample = F.when(F.col("materialSampleID").isNotNull(), F.struct("site", "materialSampleID"))
    return (
        resolved.where(F.col("DNA_sequence").isNotNull())
        .groupBy("DNA_sequence", "site", "materialSampleID", "resolved_aphiaid")
        .agg(sum_or_null(F.col("organismQuantity")).alias("organismQuantity"))
        .groupBy("DNA_sequence")
        .agg(
            F.count_distinct("site").alias("sites"),
            F.count_distinct(sample).alias("samples"),
            sum_or_null(F.col("organismQuantity")).alias("reads"),
            F.count_distinct("resolved_aphiaid").alias("taxa"),
        )
        .where(F.col("sites") >= 2)
    )


def marker_species_overlap(species_rows: DataFrame) -> DataFrame:
    """Per site, the number of taxa detected by exactly each set of forward primers."""
    per_taxon = (
        species_rows.where(F.col("AphiaID").isNotNull())
        .groupBy("site", "AphiaID")
        .agg(F.array_sort(F.collect_set("pcr_primer_name_forward")).alias("primers"))
        .where(F.size("primers") > 0)
    )
    return per_taxon.groupBy("site", "primers").agg(F.count(F.lit(1)).alias("species"))


def vernacular_coverage(checklist: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per published site: checklist rows and those with a common name, all and eDNA-detected."""
    named = F.col("vernacular").isNotNull()
    per_site = checklist.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(named).alias("named"),
        count_where(F.col("source_dna")).alias("edna_rows"),
        count_where(F.col("source_dna") & named).alias("edna_named"),
    )
    zeros = {c: 0 for c in ("rows", "named", "edna_rows", "edna_named")}
    out = per_manifest_site(manifest, per_site, zeros)
    return out.select("site", *[F.col(c).cast("bigint").alias(c) for c in zeros])


def sample_species_reads(species_rows: DataFrame) -> DataFrame:
    """Long-form community matrix: reads and variants per site, sample and taxon.

    Rows are first added up per name and variant: the smallest name then comes
    from those sums, and no raw rows are sorted for it.
    """
    named = species_rows.groupBy("site", "materialSampleID", "AphiaID", "species", "DNA_sequence").agg(
        sum_or_null(F.col("organismQuantity")).alias("organismQuantity")
    )
    return named.groupBy("site", "materialSampleID", "AphiaID").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
        F.min("species").alias("species"),
    )


def group_read_share(resolved: DataFrame) -> DataFrame:
    """Reads per site and display group, and each group's share of the site's reads."""
    per_group = (
        resolved.where(F.col("organismQuantity").isNotNull())
        .withColumn("group", group_label(F.col("phylum"), F.col("class"), F.col("order")))
        .groupBy("site", "group")
        .agg(F.sum("organismQuantity").alias("reads"))
    )
    total = F.sum("reads").over(Window.partitionBy("site"))
    return per_group.select(
        "site", "group", "reads",
        F.try_divide(F.col("reads").cast("double"), total.cast("double")).alias("share"),
    )


def threatened_edna_detections(checklist: DataFrame, species_rows: DataFrame) -> DataFrame:
    """Threatened species detected by eDNA per site, with reads, variants and sample count."""
    rows = checklist.where(F.col("source_dna") & is_threatened(F.col("category")))
    per_species = rows.groupBy("site", "AphiaID", "species", "category").agg(
        F.max("reads").alias("reads"), F.max("asvs").alias("asvs")
    )
    samples = species_rows.groupBy("site", "AphiaID").agg(F.count_distinct("materialSampleID").alias("samples"))
    out = null_safe_join(per_species, samples, ["site", "AphiaID"], "left")
    return out.select(
        "site", "AphiaID", "species", "category", "reads", "asvs",
        F.coalesce("samples", F.lit(0).cast("bigint")).alias("samples"),
    )


def first_detection_per_species(species_rows: DataFrame) -> DataFrame:
    """Per site and taxon: first and last detection time, samples, and the first sample.

    The times are first taken per sample, so only samples are sorted for the
    earliest one.
    """
    rows = species_rows.where(F.col("AphiaID").isNotNull() & F.col("eventDate").isNotNull())
    per_sample = rows.groupBy("site", "AphiaID", "materialSampleID").agg(
        F.min("eventDate").alias("_from"), F.max("eventDate").alias("_to")
    )
    earliest = F.min(F.struct("_from", F.col("materialSampleID").isNull().alias("_no_id"), "materialSampleID"))
    agg = per_sample.groupBy("site", "AphiaID").agg(
        F.min("_from").alias("first_seen"),
        F.max("_to").alias("last_seen"),
        F.count("materialSampleID").alias("samples"),
        earliest.alias("_first"),
    )
    return agg.select(
        "site", "AphiaID", "first_seen", "last_seen", "samples",
        F.col("_first.materialSampleID").alias("first_sample"),
    )


def habitat_profile_by_site(species_with_flags: DataFrame) -> DataFrame:
    """eDNA species groups and their reads per site and combination of habitat flags."""
    return species_with_flags.groupBy("site", *HABITAT_FLAGS).agg(
        F.count(F.lit(1)).alias("species"),
        sum_or_null(F.col("reads")).alias("reads"),
    )


def species_accumulation_by_sample(species_rows: DataFrame) -> DataFrame:
    """Per site, samples in time order with new and cumulative distinct taxa.

    Each taxon is charged to the first sample (by time, then id) that holds
    it; that takes hash groupings only. Ranks and running totals over a site's
    samples come from :func:`ranked_running_sums`, which spreads a site with
    many samples over many tasks instead of sorting it in one.
    """
    rows = species_rows.where(
        F.col("materialSampleID").isNotNull() & F.col("eventDate").isNotNull() & F.col("AphiaID").isNotNull()
    )
    samples = rows.groupBy("site", "materialSampleID").agg(F.min("eventDate").alias("sample_time"))
    taxa = rows.select("site", "materialSampleID", "AphiaID").distinct()
    first_sample = (
        taxa.join(samples, ["site", "materialSampleID"])
        .groupBy("site", "AphiaID")
        .agg(F.min(F.struct("sample_time", "materialSampleID")).alias("_first"))
        .groupBy("site", F.col("_first.materialSampleID").alias("materialSampleID"))
        .agg(F.count(F.lit(1)).alias("new_species"))
    )
    per_sample = samples.join(first_sample, ["site", "materialSampleID"], "left").withColumn(
        "new_species", F.coalesce("new_species", F.lit(0).cast("bigint"))
    )
    out = ranked_running_sums(
        per_sample, "site", ["sample_time", "materialSampleID"], "new_species",
        rank_col="sample_rank", total_col="cumulative_species",
    )
    return out.select(
        "site", "materialSampleID", "sample_time", F.col("sample_rank").cast("int").alias("sample_rank"),
        "new_species", F.col("cumulative_species").cast("bigint").alias("cumulative_species"),
    )


def hll_distinct(x: F.Column) -> F.Column:
    """Approximate number of distinct non-null values from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(x, HLL_LG_K))


def approx_site_asvs(resolved: DataFrame, manifest: DataFrame) -> DataFrame:
    """Estimated distinct sequence variants per published site (a null sequence counts as one)."""
    per_site = resolved.groupBy("site").agg(
        (hll_distinct(F.col("DNA_sequence")) + F.max(F.col("DNA_sequence").isNull().cast("int")))
        .cast("bigint")
        .alias("asvs_estimate")
    )
    out = per_manifest_site(manifest, per_site, {"asvs_estimate": 0})
    return out.select("site", F.col("asvs_estimate").cast("bigint").alias("asvs_estimate"))


def approx_sample_read_quantiles(totals: DataFrame) -> DataFrame:
    """Per site: number of samples with known reads and approximate median and 90th percentile."""
    q = F.percentile_approx(F.col("reads").cast("double"), [0.5, 0.9], 10000)
    return (
        totals.where(F.col("reads").isNotNull())
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
        .select("site", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_species_per_marker(resolved: DataFrame) -> DataFrame:
    """Exact reads and estimated distinct species per site and forward primer."""
    return resolved.groupBy("site", "pcr_primer_name_forward").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        hll_distinct(F.col("species")).cast("bigint").alias("species_estimate"),
    )
