"""Data-quality reports: coverage, quarantine, duplicates, conflicts and profiles.

These find the rows that make survey numbers surprising (unparsed taxon ids,
repeated sequence records, disagreeing lineages, repeated assessments) so a
data team can fix inputs rather than guess. Each is a filter plus one grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.functions import plain_name, sum_skip_null, taxon_id_from_lsid
from tidelist.operators.common import broadcast_if_small


def manifest_coverage(manifest: DataFrame, detections: DataFrame, database_species: DataFrame) -> DataFrame:
    """Every site in the manifest, the detections or the database lists, with row counts."""
    listed = manifest.select("site", F.lit(True).alias("listed"))
    det = detections.groupBy("site").agg(F.count(F.lit(1)).alias("detections"))
    db = database_species.groupBy("site").agg(F.count(F.lit(1)).alias("database_rows"))
    out = listed.join(det, "site", "full_outer").join(db, "site", "full_outer")
    return out.select(
        "site",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("detections", F.lit(0).cast("bigint")).alias("detections"),
        F.coalesce("database_rows", F.lit(0).cast("bigint")).alias("database_rows"),
    )


def unresolved_detections(detections: DataFrame, register: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Detections whose taxon id is unparsed, unknown to the register, or lacks an accepted record.

    ``detections`` are raw rows; ``scientificNameID`` and the columns ``also`` are reported as given.
    """
    reg = register.select("AphiaID", "valid_AphiaID")
    known = broadcast_if_small(
        reg.select(F.col("AphiaID").alias("raw_aphiaid"), F.col("valid_AphiaID").alias("_valid"))
    )
    targets = broadcast_if_small(reg.select(F.col("AphiaID").alias("_target")))
    det = detections.select(
        "occurrenceID", "site", "scientificNameID", *also,
        taxon_id_from_lsid(F.nullif("scientificNameID", F.lit(""))).alias("raw_aphiaid"),
    )
    det = det.join(known.withColumn("_known", F.lit(True)), "raw_aphiaid", "left")
    det = det.join(targets, F.col("_valid") == F.col("_target"), "left")
    reason = (
        F.when(F.col("raw_aphiaid").isNull(), "unparsed")
        .when(F.col("_known").isNull(), "unknown_taxon")
        .when(F.col("_target").isNull(), "no_accepted")
    )
    return det.select("occurrenceID", "site", "scientificNameID", "raw_aphiaid", reason.alias("reason"), *also).where(
        F.col("reason").isNotNull()
    )


def taxonomy_change_audit(resolved: DataFrame) -> DataFrame:
    """Detections whose name changed through resolution, per original and accepted name and id."""
    changed = resolved.where(~F.col("verbatimScientificName").eqNullSafe(F.col("scientificName")))
    return changed.groupBy("verbatimScientificName", "scientificName", "raw_aphiaid", "resolved_aphiaid").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("site").alias("sites"),
    )


def lineage_conflicts(merged: DataFrame) -> DataFrame:
    """Taxa with two or more merged rows at one site, with the distinct families involved."""
    return (
        merged.where(F.col("AphiaID").isNotNull())
        .groupBy("site", "AphiaID")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("family")).alias("families"),
        )
        .where(F.col("variants") >= 2)
    )


def duplicate_sequence_records(sequences: DataFrame) -> DataFrame:
    """Occurrence ids with two or more sequence records, and their distinct sequences."""
    return (
        sequences.where(F.col("occurrenceID").isNotNull())
        .groupBy("occurrenceID")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("DNA_sequence").alias("sequences"),
        )
        .where(F.col("records") >= 2)
    )


def assessment_name_conflicts(assessments: DataFrame) -> DataFrame:
    """Species names with two or more global assessments, and their distinct categories."""
    return (
        assessments.where(F.col("population").isNull())
        .groupBy("scientific_name")
        .agg(
            F.count(F.lit(1)).alias("assessments"),
            F.array_sort(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("assessments") >= 2)
    )


def samples_without_sequences(detections: DataFrame, sequences: DataFrame) -> DataFrame:
    """Per site and sample, detections with no sequence record (null ids match) and their reads."""
    ids = sequences.select(F.col("occurrenceID").alias("_id"))
    lonely = detections.join(ids, detections["occurrenceID"].eqNullSafe(ids["_id"]), "left_anti")
    return lonely.groupBy("site", "materialSampleID").agg(
        F.count(F.lit(1)).alias("detections"),
        sum_skip_null(F.col("organismQuantity")).alias("reads"),
    )


def sequence_length_profile(sequences: DataFrame) -> DataFrame:
    """Record counts, distinct variants and length range per gene and primer."""
    length = F.length("DNA_sequence")
    return (
        sequences.where(F.col("DNA_sequence").isNotNull())
        .groupBy("target_gene", "pcr_primer_name_forward")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("DNA_sequence").alias("variants"),
            F.min(length).cast("int").alias("min_length"),
            F.max(length).cast("int").alias("max_length"),
            F.count_if(length > 1000).alias("over_1000"),
        )
    )


def taxa_by_name(detections: DataFrame, register: DataFrame) -> DataFrame:
    """Accepted taxa of detections with an unusable taxon number, found by their name.

    ``status`` is ``recovered`` if the register records of that name lead to exactly one accepted record in one step,
    ``ambiguous`` if to several, ``no_accepted`` if nowhere and ``no_match`` if no record has the name.
    """
    lost = unresolved_detections(detections, register, ("scientificName",)).where(F.col("reason").isin("unparsed", "unknown_taxon"))
    named = lost.select("occurrenceID", "scientificName", plain_name("scientificName").alias("_name")).distinct()
    accepted = register.select(F.col("AphiaID").alias("_target"), F.col("scientificname").alias("accepted_name"))
    records = register.select(plain_name("scientificname").alias("_name"), F.col("valid_AphiaID").alias("_target")).where("_name <> ''")
    led = records.join(accepted, "_target", "left")
    reached = F.when(F.col("accepted_name").isNotNull(), F.col("_target"))
    names = led.groupBy("_name").agg(F.count_distinct(reached).alias("_n"), F.min(reached).alias("accepted_aphiaid"), F.min(F.when(reached.isNotNull(), F.struct("_target", "accepted_name"))).alias("_first"))
    out = named.join(broadcast_if_small(names), "_name", "left")
    status = F.when(F.col("_n").isNull(), "no_match").when(F.col("_n") == 0, "no_accepted").when(F.col("_n") == 1, "recovered").otherwise("ambiguous")
    one = F.col("_n") == 1
    return out.select("occurrenceID", "scientificName", status.alias("status"), F.when(one, F.col("accepted_aphiaid")).alias("accepted_aphiaid"), F.when(one, F.col("_first.accepted_name")).alias("accepted_name"))
