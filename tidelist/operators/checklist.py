"""Per-site checklists: database lists and eDNA species merged, with threat, names and groups.

Only the reference tables (database lists, assessments, common names) are
joined here, and the eDNA side arrives already aggregated to one row per site
and species, so the checklist's size follows species per site, not detections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.functions import (
    HABITAT_FLAGS,
    LABEL_LANGUAGES,
    THREATENED_CATEGORIES,
    first_by,
    first_non_null_by,
    group_label,
    taxon_id_from_lsid,
)
from tidelist.operators.common import broadcast_if_small
from tidelist.sources.tables import ROW_SEQ, with_long_order

MERGE_KEYS = ("site", "AphiaID", "phylum", "class", "order", "family", "genus", "species")

STACK_COLUMNS = (
    "source", "site", "AphiaID", "phylum", "class", "order", "family", "genus", "species",
    "records", "max_year", "obis", "gbif", "target_gene", "reads", "asvs", "source_dna", "seq",
)

CHECKLIST_COLUMNS = (
    "site", "AphiaID", "phylum", "class", "order", "family", "genus", "species",
    "records", "reads", "asvs", "max_year", "target_gene",
    "source_obis", "source_gbif", "source_dna",
    "category", "redlist_category", "vernacular", "group",
)

# eDNA rows follow every database row in the stacking order.
EDNA_SEQ_BASE = 1 << 62


def published_sites_only(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows whose ``site`` equals a manifest site exactly; the manifest is broadcast."""
    return df.join(broadcast_if_small(manifest.select("site")), "site", "left_semi")


def global_assessments(assessments: DataFrame) -> DataFrame:
    """Global assessments (null population), keyed by the exact species name; repeats kept."""
    return assessments.where(F.col("population").isNull()).select(
        F.col("scientific_name").alias("species"),
        F.col("category"),
        F.col("category").alias("redlist_category"),
    )


def vernacular_labels(common_names: DataFrame, languages: tuple[str, ...] = LABEL_LANGUAGES) -> DataFrame:
    """One label per taxon: the first name per language in file order, joined by ``', '``.

    ``common_names`` carries ``row_seq`` (file order). Languages are matched
    exactly and ordered as given; empty names and ids that are not register
    LSIDs are dropped. The name table is reduced to one row per taxon before
    it is joined to anything.
    """
    rank = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("language"))
    firsts = (
        common_names.where(F.col("language").isin(*languages))
        .where(F.col("vernacularName").isNotNull() & (F.col("vernacularName") != ""))
        .withColumn("AphiaID", taxon_id_from_lsid(F.col("taxonID")))
        .where(F.col("AphiaID").isNotNull())
        .groupBy("AphiaID", "language")
        .agg(first_by(F.col("vernacularName"), F.col(ROW_SEQ)).alias("name"))
        .withColumn("_lang_rank", rank)
    )
    return firsts.groupBy("AphiaID").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_lang_rank", "name"))), lambda s: s["name"]),
            ", ",
        ).alias("vernacular")
    )


def _edna_order(flags: list) -> F.Column:
    """Order among eDNA rows of one lineage: by habitat flags, false < true < null."""
    code = F.lit(0)
    for f in flags:
        code = code * 3 + F.when(f == F.lit(False), 0).when(f == F.lit(True), 1).otherwise(2)
    return (F.lit(EDNA_SEQ_BASE) + code).cast("bigint")


def stack_sources(database_rows: DataFrame, edna_rows_with_flags: DataFrame | None) -> DataFrame:
    """Database rows (file order) then eDNA rows, aligned by name, with ``source`` and ``seq``.

    ``database_rows`` carries ``row_seq``; ``edna_rows_with_flags`` still has
    the habitat flags, which fix the order of eDNA rows sharing a lineage and
    are then dropped. With ``None`` only database rows are stacked.
    """
    db = with_long_order(database_rows, "seq").drop(ROW_SEQ).withColumn("source", F.lit("db"))
    stacked = db
    if edna_rows_with_flags is not None:
        dna = edna_rows_with_flags.withColumn("seq", _edna_order([F.col(c) for c in HABITAT_FLAGS]))
        dna = dna.drop(*HABITAT_FLAGS).withColumn("source", F.lit("dna"))
        stacked = db.unionByName(dna, allowMissingColumns=True)
    for c, t in (("target_gene", "string"), ("reads", "bigint"), ("asvs", "bigint"), ("source_dna", "boolean")):
        if c not in stacked.columns:
            stacked = stacked.withColumn(c, F.lit(None).cast(t))
    return stacked.select(*STACK_COLUMNS)


def merge_sources(stacked: DataFrame) -> DataFrame:
    """One row per site and full lineage: each value is the first non-null one in ``seq`` order."""
    seq = F.col("seq")
    return stacked.groupBy(*MERGE_KEYS).agg(
        first_non_null_by(F.col("records"), seq).alias("records"),
        first_non_null_by(F.col("reads"), seq).alias("reads"),
        first_non_null_by(F.col("asvs"), seq).alias("asvs"),
        first_non_null_by(F.col("max_year"), seq).alias("max_year"),
        first_non_null_by(F.col("target_gene"), seq).alias("target_gene"),
        first_non_null_by(F.col("obis"), seq).alias("source_obis"),
        first_non_null_by(F.col("gbif"), seq).alias("source_gbif"),
        first_non_null_by(F.col("source_dna"), seq).alias("source_dna"),
    )


def finish_checklist(merged: DataFrame, assessments: DataFrame, labels: DataFrame) -> DataFrame:
    """Add threat category (one row per matching global assessment), common name and group.

    Both lookups are reference-sized and broadcast; null source flags become false.
    """
    with_threat = merged.join(broadcast_if_small(assessments), "species", "left")
    with_names = with_threat.join(broadcast_if_small(labels), "AphiaID", "left")
    out = with_names.withColumns(
        {
            "group": group_label(F.col("phylum"), F.col("class"), F.col("order")),
            "source_obis": F.coalesce(F.col("source_obis"), F.lit(False)),
            "source_gbif": F.coalesce(F.col("source_gbif"), F.lit(False)),
            "source_dna": F.coalesce(F.col("source_dna"), F.lit(False)),
        }
    )
    return out.select(*CHECKLIST_COLUMNS)


def build_checklist(
    database_rows: DataFrame,
    edna_rows_with_flags: DataFrame | None,
    assessments: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Stack, merge and finish: the published checklist of every site in one plan."""
    return finish_checklist(merge_sources(stack_sources(database_rows, edna_rows_with_flags)), assessments, labels)


def is_threatened(category: F.Column) -> F.Column:
    return category.isin(*THREATENED_CATEGORIES)
