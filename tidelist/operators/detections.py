"""Detections and their sequence records: cleaning, the sequence join and eDNA species.

The detection table is the large fact table. Everything here is a narrow
projection or one shuffle on the join / grouping keys; aggregations combine
map-side before the shuffle, so a site holding a large share of the rows does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.functions import (
    HABITAT_FLAGS,
    blank_to_null,
    count_distinct_with_null,
    first_digit_run,
    sum_or_null,
    taxon_id_from_lsid,
)
from tidelist.operators.common import null_safe_join

SEQUENCE_FIELDS = ("DNA_sequence", "target_gene", "pcr_primer_name_forward")

NULL_SHARES = 16
SHARE = "_share"

SPECIES_KEYS = ("site", "AphiaID", "phylum", "class", "order", "family", "genus", "species")


def clean_detections(detections: DataFrame) -> DataFrame:
    """Empty strings to null in every string column, plus ``raw_aphiaid`` parsed from the LSID."""
    df = blank_to_null(detections)
    return df.withColumn("raw_aphiaid", taxon_id_from_lsid(F.col("scientificNameID")))


def clean_sequences(sequences: DataFrame) -> DataFrame:
    """Empty strings to null in the sequence records; all rows kept."""
    return blank_to_null(sequences)


def variant_digests(sequences: DataFrame) -> DataFrame:
    """Sequence records with a digest of 16 bytes in place of each ``DNA_sequence``, nulls kept.

    That is enough to count variants, and every shuffle carries a fraction of the letters.
    """
    return sequences.withColumn("DNA_sequence", F.unhex(F.substring(F.sha2("DNA_sequence", 256), 1, 32)))


def attach_sequences(detections: DataFrame, sequences: DataFrame) -> DataFrame:
    """Pair each detection with every sequence record of the same ``occurrenceID``.

    A left join on the occurrence id alone (site plays no part), null matching
    null. Both sides are large, so this is the one big shuffle join; only the
    id and the three sequence fields of the records are carried.

    All null ids would meet in one task. So detections without an id are dealt
    into ``NULL_SHARES`` shares, and records without one, which are few, go to each of them.
    """
    missing = F.col("occurrenceID").isNull()
    dealt = F.when(missing, F.pmod(F.xxhash64("site", "organismQuantity"), F.lit(NULL_SHARES)).cast("int"))
    shares = F.when(missing, F.sequence(F.lit(0), F.lit(NULL_SHARES - 1))).otherwise(F.array(F.lit(0)))
    det = detections.withColumn(SHARE, F.coalesce(dealt, F.lit(0)))
    seq = sequences.select("occurrenceID", *SEQUENCE_FIELDS, F.explode(shares).alias(SHARE))
    return null_safe_join(det, seq, ["occurrenceID", SHARE], "left").drop(SHARE)


def species_detections(resolved: DataFrame) -> DataFrame:
    """Resolved rows at rank exactly ``species``, with ``AphiaID`` from the LSID's first digit run.

    ``species`` becomes the accepted scientific name.
    """
    return (
        resolved.where(F.col("taxonRank") == "species")
        .drop("species")
        .withColumnRenamed("scientificName", "species")
        .withColumn("AphiaID", first_digit_run(F.col("scientificNameID")))
    )


def edna_species_with_flags(resolved: DataFrame) -> DataFrame:
    """eDNA species per site and lineage, still split by the four habitat flags.

    ``target_gene``: distinct non-null genes in byte order joined by ``;``
    (``''`` if none); ``reads``: sum, null if any is null; ``asvs``: distinct
    sequences, a null sequence counting as one.
    """
    sp = species_detections(resolved)
    return sp.groupBy(*SPECIES_KEYS, *HABITAT_FLAGS).agg(
        F.array_join(F.array_sort(F.collect_set("target_gene")), ";").alias("target_gene"),
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
        F.lit(True).alias("source_dna"),
    )


def marine_or_unknown(species_with_flags: DataFrame) -> DataFrame:
    """Drop species groups the register marks as neither marine nor brackish (both known false)."""
    return species_with_flags.where(
        ~(F.col("isMarine").eqNullSafe(False) & F.col("isBrackish").eqNullSafe(False))
    )


def edna_species(resolved: DataFrame, marine_only: bool = False) -> DataFrame:
    """eDNA species per site: the flags are used by the optional habitat filter, then dropped."""
    grouped = edna_species_with_flags(resolved)
    if marine_only:
        grouped = marine_or_unknown(grouped)
    return grouped.drop(*HABITAT_FLAGS)
