"""Comparisons of the species communities that eDNA finds: completeness, similarity and saturation by marker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelist.functions import plain_name
from tidelist.operators.common import ranked_running_sums
from tidelist.operators.stats import per_manifest_site


def survey_completeness(resolved: DataFrame, species_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per published site, how many species its samples found and, by the bias-corrected Chao2 estimate, how many there are."""
    samples = resolved.groupBy("site").agg(F.count_distinct("materialSampleID").alias("samples"))
    found = species_rows.where(F.col("AphiaID").isNotNull() & F.col("materialSampleID").isNotNull()).select("site", "AphiaID", "materialSampleID").distinct()
    incidence = found.groupBy("site", "AphiaID").agg(F.count(F.lit(1)).alias("n"))
    species = incidence.groupBy("site").agg(F.count(F.lit(1)).alias("observed"), F.count_if(F.col("n") == 1).alias("uniques"), F.count_if(F.col("n") == 2).alias("duplicates"))
    counts = ["samples", "observed", "uniques", "duplicates"]
    out = per_manifest_site(manifest.select("site"), samples, {"samples": 0})
    out = per_manifest_site(out, species, dict.fromkeys(counts[1:], 0))
    out = out.select("site", *[F.col(c).cast("bigint").alias(c) for c in counts])
    m, q1, q2 = (F.col(c).cast("double") for c in ("samples", "uniques", "duplicates"))
    unseen = F.when(m > 0, (m - 1) / F.greatest(m, F.lit(1.0)) * q1 * (q1 - 1) / (2 * (q2 + 1))).otherwise(0.0)
    out = out.withColumn("estimated", F.col("observed") + unseen)
    return out.withColumn("completeness", F.try_divide(F.col("observed").cast("double"), F.col("estimated")))


def site_similarity(species_rows: DataFrame) -> DataFrame:
    """Shared species and Jaccard index of every two sites that have species.

    The list of sites is bounded by the manifest. Shared species come from one join on the species.
    """
    held = species_rows.where(F.col("AphiaID").isNotNull()).select("site", "AphiaID").distinct()
    sizes = held.groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    every = sizes.agg(F.array_sort(F.collect_list(F.struct("site", "n"))).alias("all"))
    first = every.select("all", F.explode("all").alias("a"))
    pairs = first.select("a", F.explode(F.filter("all", lambda b: b["site"] > F.col("a.site"))).alias("b"))
    pairs = pairs.select(F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b"), F.col("a.n").alias("species_a"), F.col("b.n").alias("species_b"))
    one, two = held.withColumnRenamed("site", "site_a"), held.withColumnRenamed("site", "site_b")
    both = one.join(two, "AphiaID").where("site_a < site_b").groupBy("site_a", "site_b").agg(F.count(F.lit(1)).alias("shared"))
    out = pairs.join(both, ["site_a", "site_b"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)).cast("bigint"))
    return out.withColumn("jaccard", F.col("shared") / (F.col("species_a") + F.col("species_b") - F.col("shared")).cast("double"))


def accumulation_by_marker(species_rows: DataFrame) -> DataFrame:
    """Per site and forward primer, new and cumulative taxa over all samples of the site in time order."""
    rows = species_rows.where(F.col("materialSampleID").isNotNull() & F.col("eventDate").isNotNull() & F.col("AphiaID").isNotNull())
    samples = rows.groupBy("site", "materialSampleID").agg(F.min("eventDate").alias("sample_time"))
    found = rows.where(F.col("pcr_primer_name_forward").isNotNull()).select("site", "pcr_primer_name_forward", "materialSampleID", "AphiaID").distinct()
    markers = found.select("site", "pcr_primer_name_forward").distinct()
    new = (
        found.join(samples, ["site", "materialSampleID"])
        .groupBy("site", "pcr_primer_name_forward", "AphiaID")
        .agg(F.min(F.struct("sample_time", "materialSampleID")).alias("_first"))
        .groupBy("site", "pcr_primer_name_forward", F.col("_first.materialSampleID").alias("materialSampleID"))
        .agg(F.count(F.lit(1)).alias("new_species"))
    )
    every = samples.join(markers, "site").join(new, ["site", "pcr_primer_name_forward", "materialSampleID"], "left")
    every = every.select(F.struct("site", "pcr_primer_name_forward").alias("marker"), "materialSampleID", "sample_time", F.coalesce("new_species", F.lit(0)).cast("bigint").alias("new_species"))
    out = ranked_running_sums(every, "marker", ["sample_time", "materialSampleID"], "new_species", rank_col="sample_rank", total_col="cumulative_species")
    return out.select(
        "marker.site", "marker.pcr_primer_name_forward", "materialSampleID", "sample_time", F.col("sample_rank").cast("int").alias("sample_rank"),
        "new_species", F.col("cumulative_species").cast("bigint").alias("cumulative_species"),
    )


def missed_assessments(checklist: DataFrame, assessments: DataFrame) -> DataFrame:
    """Checklist species without a category whose name an assessment spells with other case or white space."""
    open_rows = checklist.where(F.col("species").isNotNull() & F.col("category").isNull()).select("site", "AphiaID", "species", plain_name("species").alias("_name"))
    assessed = assessments.select(F.col("species").alias("assessed_name"), "category", plain_name("species").alias("_name"))
    return open_rows.join(assessed, "_name").drop("_name").distinct()


def new_delivered_species(delivered: DataFrame, known: DataFrame, database: DataFrame) -> DataFrame:
    """Species per site that ``delivered`` species rows (with ``delivered_at``) add to ``known`` ones."""
    keys = ["site", "AphiaID"]
    seen = known.where(F.col("AphiaID").isNotNull()).select(*keys).distinct()
    fresh = delivered.where(F.col("AphiaID").isNotNull()).join(seen, keys, "left_anti")
    found = fresh.groupBy(*keys).agg(F.min("species").alias("species"), F.min("delivered_at").alias("first_delivered_at"), F.count_distinct("materialSampleID").alias("samples"))
    listed = database.select(*keys).distinct().withColumn("_listed", F.lit(True))
    return found.join(listed, keys, "left").withColumn("in_database", F.coalesce("_listed", F.lit(False))).drop("_listed")


def rarefied_richness(species_rows: DataFrame, depth: int = 1000) -> DataFrame:
    """Species of each sample, and how many are expected among ``depth`` of its reads drawn without replacement.

    The chance to miss a species with ``n`` of ``N`` reads is the product of ``(N - n - i) / (N - i)`` over the draws, or of
    the same with draws and reads exchanged, whichever is shorter.
    """
    sample = ["site", "materialSampleID"]
    known = F.col("materialSampleID").isNotNull() & F.col("AphiaID").isNotNull() & (F.col("organismQuantity") > 0)
    once = species_rows.where(known).select(*sample, "AphiaID", "occurrenceID", "organismQuantity").distinct()
    reads = once.groupBy(*sample, "AphiaID").agg(F.sum("organismQuantity").alias("n"))
    alike = reads.groupBy(*sample, "n").agg(F.count(F.lit(1)).alias("species"))  # species with equal reads share a chance
    total = F.sum(F.col("n") * F.col("species")).over(Window.partitionBy(*sample))
    fewer, more = F.least("n", F.lit(depth)), F.greatest("n", F.lit(depth))
    steps = F.sequence(F.lit(0).cast("bigint"), fewer - 1)
    missed = F.reduce(steps, F.lit(1.0), lambda p, i: p * F.greatest(F.col("N_") - more - i, F.lit(0)) / (F.col("N_") - i))
    chance = F.when(F.col("N_") >= depth, 1 - missed)
    return alike.withColumn("N_", total).withColumn("found", chance).groupBy(*sample).agg(
        F.first("N_").alias("reads"), F.sum("species").alias("observed"), F.sum(F.col("found") * F.col("species")).alias("expected")
    )
