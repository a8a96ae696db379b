"""Register handling: snapshot checks, synonym lookups and taxonomy resolution.

The register is reference data: its size is the number of known taxa, not the
number of detections. Lookups against it are broadcast (behind a row-count
check), so resolving taxonomy never shuffles the detection table by taxon,
whose keys are heavily skewed towards common species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.functions import HABITAT_FLAGS, LINEAGE, blank_to_null, flag_to_bool, taxon_id_from_lsid
from tidelist.operators.common import broadcast_if_small, is_small, with_unique_key

REGISTER_FLAGS = dict(zip(HABITAT_FLAGS, ("marine", "brackish", "freshwater", "terrestrial")))


def checked_register(register: DataFrame) -> DataFrame:
    """The register, failing any job that reads it if a taxon number occurs twice."""
    return with_unique_key(register, "AphiaID", "register_taxa")


def register_snapshot(register: DataFrame, check: bool = True) -> DataFrame:
    """The register with every column unchanged, ``rank_lc`` and boolean habitat flags."""
    if check:
        register = checked_register(register)
    return register.select(
        "AphiaID", "valid_AphiaID", "scientificname", "lsid", "rank",
        F.lower("rank").alias("rank_lc"),
        *LINEAGE,
        *[flag_to_bool(F.col(src)).alias(dst) for src, dst in REGISTER_FLAGS.items()],
    )


def observed_taxon_ids(detections: DataFrame) -> DataFrame:
    """Distinct raw taxon numbers parsed from detections' ``scientificNameID``."""
    return (
        detections.select(taxon_id_from_lsid(F.nullif("scientificNameID", F.lit(""))).alias("raw_aphiaid"))
        .where(F.col("raw_aphiaid").isNotNull())
        .distinct()
    )


def synonym_map(observed_ids: DataFrame, register: DataFrame) -> DataFrame:
    """``(raw_aphiaid, valid_aphiaid)`` for every observed number present in the register.

    A semi-join keeps register records whose number was observed; register
    numbers are unique, so each pair occurs once without a distinct step.
    """
    return register.join(
        observed_ids.withColumnRenamed("raw_aphiaid", "AphiaID"), "AphiaID", "left_semi"
    ).select(F.col("AphiaID").alias("raw_aphiaid"), F.col("valid_AphiaID").alias("valid_aphiaid"))


def _accepted_columns(reg) -> list:
    return [
        reg["scientificname"].alias("scientificName"),
        reg["lsid"].alias("scientificNameID"),
        F.lower(reg["rank"]).alias("taxonRank"),
        *[reg[c].alias(c) for c in LINEAGE],
        *[flag_to_bool(reg[c]).alias(c) for c in HABITAT_FLAGS],
    ]


def accepted_taxa(syn_map: DataFrame, register: DataFrame) -> DataFrame:
    """The register records that observed numbers point to, in detection column names."""
    targets = syn_map.where(F.col("valid_aphiaid").isNotNull()).select(F.col("valid_aphiaid").alias("AphiaID"))
    reg = register.join(targets, "AphiaID", "left_semi")
    return reg.select(F.col("AphiaID").alias("valid_aphiaid"), *_accepted_columns(reg))


def accepted_lookup(register: DataFrame, check: bool = True) -> DataFrame:
    """One row per register record that has an existing accepted record: its number and that record.

    This is the synonym map and the accepted records combined into one table
    keyed by ``raw_aphiaid``, for a single lookup join against detections.
    Exactly one hop is followed: a pointer to another synonym stops there.
    With ``check``, a repeated taxon number fails the job. Every record passes
    through the pointer side of the self-join, so the check runs there only,
    once, rather than on both sides.
    """
    reg = blank_to_null(register)
    pointers = checked_register(reg) if check else reg
    src = pointers.select(F.col("AphiaID").alias("raw_aphiaid"), F.col("valid_AphiaID").alias("_target"))
    acc = reg.select(F.col("AphiaID").alias("_target"), *_accepted_columns(reg))
    return src.join(acc, "_target", "inner").drop("_target")


RESOLVED_TAXON_COLUMNS = ("scientificName", "scientificNameID", "taxonRank", *LINEAGE)


def resolve_taxonomy(detections: DataFrame, register: DataFrame, check: bool = True) -> DataFrame:
    """Replace each detection's assigned taxon by its accepted register taxon.

    ``detections`` carries ``raw_aphiaid`` (see :func:`clean_detections`).
    Matched rows take the accepted record's name, LSID, lower-cased rank and
    lineage, nulls included (an overwrite, not a coalesce), and its habitat
    flags; unmatched rows keep their values and get null flags. Adds
    ``verbatimScientificName``, ``species`` (the name where the rank is exactly
    ``species``) and ``resolved_aphiaid``.
    """
    lookup = broadcast_if_small(accepted_lookup(register, check).withColumn("_matched", F.lit(True)))
    renamed = lookup.select(
        "raw_aphiaid", "_matched",
        *[F.col(f"`{c}`").alias(f"_acc_{c}") for c in (*RESOLVED_TAXON_COLUMNS, *HABITAT_FLAGS)],
    )
    joined = detections.join(renamed, "raw_aphiaid", "left")
    matched = F.col("_matched").isNotNull()
    out = joined.withColumn("verbatimScientificName", F.col("scientificName"))
    out = out.withColumns(
        {c: F.when(matched, F.col(f"_acc_{c}")).otherwise(F.col(f"`{c}`")) for c in RESOLVED_TAXON_COLUMNS}
    )
    out = out.withColumns({c: F.col(f"_acc_{c}") for c in HABITAT_FLAGS})
    out = out.withColumns(
        {
            "species": F.when(F.col("taxonRank") == "species", F.col("scientificName")),
            "resolved_aphiaid": taxon_id_from_lsid(F.col("scientificNameID")),
        }
    )
    return out.drop("_matched", *[f"_acc_{c}" for c in (*RESOLVED_TAXON_COLUMNS, *HABITAT_FLAGS)])


def without_replaced_names(detections: DataFrame, register: DataFrame) -> DataFrame:
    """Detections without the names and lineages that :func:`resolve_taxonomy` replaces anyway.

    Most rows lose a third of their width or more before they are shuffled. Only the numbers of taxa are looked up. If
    those are too many to broadcast, all names stay: the lookup would shuffle more than it saves.
    """
    targets = register.select(F.col("AphiaID").alias("valid_AphiaID"))
    known = register.select("AphiaID", "valid_AphiaID").join(targets, "valid_AphiaID", "left_semi").select(F.col("AphiaID").alias("_known")).distinct()
    if not is_small(known):
        return detections
    marked = detections.join(F.broadcast(known), F.col("raw_aphiaid") == F.col("_known"), "left")
    return marked.withColumns({c: F.when(F.col("_known").isNull(), F.col(f"`{c}`")) for c in RESOLVED_TAXON_COLUMNS}).drop("_known")


def pointer_check(register: DataFrame) -> DataFrame:
    """Classify each record's accepted-name pointer: missing, dangling, accepted, chain or synonym."""
    tgt = register.select(
        F.col("AphiaID").alias("_t_id"), F.col("valid_AphiaID").alias("_t_valid")
    )
    joined = register.select("AphiaID", "valid_AphiaID").join(
        broadcast_if_small(tgt), F.col("valid_AphiaID") == F.col("_t_id"), "left"
    )
    status = (
        F.when(F.col("valid_AphiaID").isNull(), "missing")
        .when(F.col("_t_id").isNull(), "dangling")
        .when(F.col("valid_AphiaID") == F.col("AphiaID"), "accepted")
        .when(~F.col("_t_valid").eqNullSafe(F.col("_t_id")), "chain")
        .otherwise("synonym")
    )
    return joined.select("AphiaID", "valid_AphiaID", status.alias("status"))


def synonym_chains(register: DataFrame) -> DataFrame:
    """Follow each record's accepted-name pointers to their end.

    Returns ``AphiaID, final_aphiaid, hops, status``. Status is ``accepted``
    (pointer to itself, 0 hops), ``resolved`` (reached an accepted record),
    ``dangling`` (moved to a number with no record), ``missing`` (reached a
    null pointer) or ``cycle`` (moved back to a record already visited; hops
    counts the moves up to and including that revisit).

    All records walk in parallel, one hop per round: each round is one join of
    the still-walking rows with the pointer table, which is reference-sized and
    broadcast behind a size check. Rounds stop when no row is walking, so their
    number is the longest chain plus one. Each round's rows are checkpointed to
    cut the lineage.
    """
    pointers = broadcast_if_small(
        register.select(F.col("AphiaID").alias("_next"), F.col("valid_AphiaID").alias("_next_valid"))
    )
    walking = register.select(
        "AphiaID",
        F.col("AphiaID").alias("_cur"),
        F.col("valid_AphiaID").alias("_valid"),
        F.lit(0).alias("hops"),
        F.array(F.col("AphiaID")).alias("_path"),
    )
    finished = []
    while True:
        step = walking.withColumn(
            "status",
            F.when(F.col("_valid").isNull(), "missing")
            .when(F.col("_valid") == F.col("_cur"), F.when(F.col("hops") == 0, "accepted").otherwise("resolved"))
            .when(F.array_contains("_path", F.col("_valid")), "cycle"),
        )
        step = step.join(pointers, F.col("_valid") == F.col("_next"), "left")
        step = step.withColumn(
            "status",
            F.when(F.col("status").isNotNull(), F.col("status")).when(F.col("_next").isNull(), "dangling"),
        ).checkpoint(eager=True)
        done = step.where(F.col("status").isNotNull()).select(
            "AphiaID",
            F.when(F.col("status").isin("accepted", "resolved"), F.col("_cur")).alias("final_aphiaid"),
            F.when(F.col("status").isin("cycle", "dangling"), F.col("hops") + 1)
            .otherwise(F.col("hops"))
            .cast("int")
            .alias("hops"),
            "status",
        )
        finished.append(done)
        walking = step.where(F.col("status").isNull()).select(
            "AphiaID",
            F.col("_next").alias("_cur"),
            F.col("_next_valid").alias("_valid"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("_path", F.array(F.col("_next"))).alias("_path"),
        )
        if walking.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
