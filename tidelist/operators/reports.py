"""Per-site reports: the checklist and its statistics as one JSON document per site.

A report head holds a site's checklist rows and the statistics blocks whose
size is bounded by species, primers, families or threat categories; every
statistic is aggregated first and only then collected into arrays. The
per-sample entries, whose number grows with the survey, stay rows and are
streamed into the document in order by the writer. Sites in the manifest
without data get empty arrays, zero totals and empty maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelist.operators.checklist import CHECKLIST_COLUMNS
from tidelist.operators.common import broadcast_if_small

# Order of rows in each site's checklist: byte order with nulls last on the
# display keys, then on the remaining merge keys and category so ties are stable.
CHECKLIST_ORDER = ("group", "phylum", "class", "order", "species", "AphiaID", "family", "genus", "category")

LIST_COLUMNS = tuple(c for c in CHECKLIST_COLUMNS if c != "site")


def with_list_position(checklist: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place of each row in its site's sorted list.

    One window per site; a site's checklist is bounded by its species count.
    """
    order = Window.partitionBy("site").orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in CHECKLIST_ORDER])
    return checklist.withColumn("position", F.row_number().over(order).cast("bigint"))


def _sorted_array(rows: DataFrame, keys: list[str], fields: list[str], name: str) -> DataFrame:
    """Per site, ``fields`` structs collected and sorted by ``keys`` (byte order, nulls last)."""
    sort_key = []
    for k in keys:
        sort_key += [F.col(f"`{k}`").isNull().alias(f"_n_{k}"), F.col(f"`{k}`").alias(f"_k_{k}")]
    item = F.struct(F.struct(*sort_key).alias("k"), F.struct(*[F.col(f"`{f}`") for f in fields]).alias("v"))
    return rows.groupBy("site").agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"]).alias(name)
    )


def _round4(c: str) -> Column:
    return F.round(F.col(c), 4).alias(c)


SAMPLE_KEYS = ("locality", "materialSampleID", "locationID")
SAMPLE_FIELDS = (*SAMPLE_KEYS, "reads", "asvs", "decimalLongitude", "decimalLatitude", "sampleSize", "species")


def report_samples(samples: DataFrame) -> DataFrame:
    """The sample entries of the reports: ``site`` and the published fields, coordinates rounded.

    ``samples`` is the ``sample_stats`` table. These entries are never
    collected into an array: a site's sample count grows with the survey, so
    the report writer streams them in order (see :func:`report_lines`).
    """
    return samples.select(
        "site", "locality", "materialSampleID", "locationID", "reads", "asvs",
        _round4("decimalLongitude"), _round4("decimalLatitude"), "sampleSize", "species",
    )


def full_report_heads(
    listed: DataFrame,
    manifest: DataFrame,
    dna: DataFrame,
    markers: DataFrame,
    redlist: DataFrame,
    markers_family: DataFrame | None,
    groups: DataFrame,
    source: DataFrame,
    created: str,
) -> DataFrame:
    """One row per published site: ``site, created, species, stats``, with every block but the samples.

    ``listed`` is the checklist with ``position``; the statistics tables are
    those of :mod:`tidelist.operators.stats` (``groups`` from
    ``group_counts_wide``). Every array here is bounded by a site's species,
    primers, families or threat categories. ``fraction`` is rounded to four
    decimals for publication. Without ``markers_family`` that block is left out.
    """
    species = listed.groupBy("site").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", F.struct(*[F.col(f"`{c}`") for c in LIST_COLUMNS]).alias("v")))),
            lambda s: s["v"],
        ).alias("species")
    )
    marker_arr = _sorted_array(
        markers, ["pcr_primer_name_forward"], ["pcr_primer_name_forward", "reads", "species", "asvs"], "markers"
    )
    redlist_arr = _sorted_array(
        redlist.select("site", "category", "obis_species", "edna_species", _round4("fraction")),
        ["category"], ["category", "obis_species", "edna_species", "fraction"], "redlist",
    )
    family_arrs = [] if markers_family is None else [_sorted_array(
        markers_family, ["family", "pcr_primer_name_forward"], ["family", "pcr_primer_name_forward", "reads"],
        "markers_family",
    )]
    out = manifest.select("site")
    for part in (species, marker_arr, redlist_arr, *family_arrs):
        out = out.join(part, "site", "left")
    out = out.join(dna.select("site", F.struct("reads", "asvs").alias("dna")), "site", "left")
    out = out.join(groups, "site", "left")
    out = out.join(source.select("site", F.struct("obis", "gbif", "db", "edna", "both").alias("source")), "site", "left")

    def empty_if_null(c: str, like: DataFrame) -> Column:
        return F.coalesce(F.col(c), F.array().cast(like.schema[c].dataType)).alias(c)

    return out.select(
        "site",
        F.lit(created).alias("created"),
        empty_if_null("species", species),
        F.struct(
            F.col("dna"),
            empty_if_null("markers", marker_arr),
            empty_if_null("redlist", redlist_arr),
            *[empty_if_null("markers_family", arr) for arr in family_arrs],
            F.col("groups"),
            F.col("groups_edna"),
            F.col("source"),
        ).alias("stats"),
    )


def edna_report_heads(full_heads: DataFrame) -> DataFrame:
    """The eDNA-only report: species detected by eDNA, without the family-marker and full group blocks.

    ``source`` still counts the full list, as in the full report; the sample
    entries are the same as in the full report.
    """
    return full_heads.select(
        "site",
        "created",
        F.filter("species", lambda s: s["source_dna"]).alias("species"),
        F.col("stats").dropFields("markers_family", "groups").alias("stats"),
    )


def with_sample_counts(heads: DataFrame, samples: DataFrame) -> DataFrame:
    """Report heads with ``samples``: the number of sample entries each site's report holds."""
    counts = samples.groupBy("site").agg(F.count(F.lit(1)).alias("samples"))
    out = heads.join(counts, "site", "left")
    return out.select(
        "site", "created", F.coalesce("samples", F.lit(0).cast("bigint")).alias("samples"), "species", "stats"
    )


def _sample_order() -> Column:
    """Order of sample entries: locality, sample and location in byte order with nulls last, then the values."""
    keys = []
    for k in SAMPLE_KEYS:
        keys += [F.col(f"`{k}`").isNull(), F.col(f"`{k}`")]
    return F.struct(*keys, *[F.col(f"`{f}`") for f in SAMPLE_FIELDS[len(SAMPLE_KEYS):]])


def report_lines(heads: DataFrame, samples: DataFrame) -> DataFrame:
    """Each site's report as JSON text lines: ``site, part, order, value``.

    Written in ``(part, order)`` order, a site's lines form one JSON document
    ``{"created", "species", "stats": {"samples": [...], ...}}``: part 0 opens
    it with the bounded blocks, part 1 holds one distinct sample entry per line (each
    but the site's first preceded by a comma), part 2 closes it with the other
    statistics. The sample entries stay rows, so no row or array holds all of
    a site's samples. Null fields are omitted and empty maps are ``{}``.
    Equal ``samples`` rows (a sample with two volumes of the same whole number)
    share a line that lists them all.
    """
    order = _sample_order()
    entries = (
        samples.groupBy("site", order.alias("order"), F.to_json(F.struct(*SAMPLE_FIELDS)).alias("_one"))
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
        .select("site", "order", F.array_join(F.array_repeat("_one", F.col("_n")), ",").alias("_entry"))
    )
    firsts = broadcast_if_small(entries.groupBy("site").agg(F.min("order").alias("_first")))
    sample_lines = entries.join(firsts, "site", "left").select(
        "site",
        F.lit(1).alias("part"),
        "order",
        F.concat(F.when(F.col("order") == F.col("_first"), F.lit("")).otherwise(F.lit(",")), "_entry").alias("value"),
    )
    head = F.to_json(F.struct("created", "species"))
    rest = F.to_json("stats")
    no_order = F.lit(None).cast(entries.schema["order"].dataType)
    opening = heads.withColumn("_head", head).select(
        "site", F.lit(0).alias("part"), no_order.alias("order"),
        F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(',"stats":{"samples":[')).alias("value"),
    )
    closing = heads.withColumn("_rest", rest).select(
        "site", F.lit(2).alias("part"), no_order.alias("order"),
        F.when(F.col("_rest") == "{}", F.lit("]}}"))
        .otherwise(F.concat(F.lit("],"), F.expr("substring(_rest, 2)"), F.lit("}")))
        .alias("value"),
    )
    return opening.unionByName(sample_lines).unionByName(closing)

