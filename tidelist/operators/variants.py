"""Sequence variants: groups of similar ones, the taxon each stands for, and contamination.

Grouping variants that differ by a few letters would need the edit distance of all pairs. Two things avoid that:

* **Pieces.** A variant is cut into pieces, short enough that it has twice as many as edits are allowed. An edit spoils one piece at most, so a similar variant
  holds all pieces but a few unchanged. Of any ``edits + 1`` pieces it holds at least one, so only the rarest ones
  are looked up, and a piece that thousands of variants share is hardly ever used. What is found is then measured.
* **Blocks.** Variants are taken by their number of reads, in blocks. The leaders of a block take all similar variants with
  them before the next block is looked at, so the many reading errors around an abundant variant are never compared with each
  other. A block is halved while its pieces would bring too many pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelist.operators.common import broadcast_if_small, ranked_running_sums
from tidelist.plans.tables_io import materialize

BLOCK = 200_000
MOST_PAIRS = 500  # candidate pairs for each variant of a block, on average

RANKS = ("kingdom", "phylum", "class", "order", "family", "genus", "species")


# ---- groups of similar variants ---------------------------------------------------


def _edits(longer: Column, percent: int) -> Column:
    """How many letters two similar variants may differ by; ``longer`` is the length of the longer one."""
    return F.floor(longer * percent / 100).cast("int")


def _pieces(variants: DataFrame, size: int, step: int) -> DataFrame:
    """``place``, ``letters`` (length) and ``pieces``: hashes of the ``size`` letters that start at every ``step``-th one, each once."""
    hashed = lambda start: F.xxhash64(F.substring("sequence", start, F.lit(size)))
    starts = F.sequence(F.lit(1), F.greatest(F.length("sequence") - size + 1, F.lit(1)), F.lit(step))
    return variants.where(F.length("sequence") >= size).select("place", F.length("sequence").alias("letters"), F.array_distinct(F.transform(starts, hashed)).alias("pieces"))


def _piece_size(percent: int) -> int:
    return max(1, (100 - percent) // (2 * percent))


def _holders(leaders: DataFrame, percent: int) -> DataFrame:
    """All pieces that ``leaders`` hold anywhere: ``piece`` and ``leader``."""
    return _pieces(leaders, _piece_size(percent), 1).select(F.explode("pieces").alias("piece"), F.col("place").alias("leader"))


def _rarest(variants: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """``place``, ``piece`` and ``n`` (variants in ``holders`` with that piece): for each variant, as many pieces as must hold a match.

    The longest similar partner is a little longer than the variant itself, which may allow one edit more. Tables of pieces are
    never broadcast: a variant has hundreds, which Spark's estimate of their size leaves out.
    """
    known = holders.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    size = _piece_size(percent)
    counted = _pieces(variants, size, size).select("place", "letters", F.explode("pieces").alias("piece")).join(known.hint("merge"), "piece", "left")
    chosen = counted.groupBy("place", "letters").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("all"))
    enough = F.floor(F.col("letters") * percent / (100 - percent)).cast("int") + 1
    return chosen.select("place", F.explode(F.slice("all", F.lit(1), enough)).alias("p")).select("place", "p.piece", "p.n").where("n > 0")


def _spread(rows: DataFrame) -> DataFrame:
    """Deal rows out evenly: few bytes here mean much work, which Spark cannot see when it merges small partitions."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "place")


def similar_pairs(variants: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Every variant with each similar one of ``leaders`` that comes before it: ``place``, ``leader``, ``distance``."""
    holders = _holders(leaders, percent)
    near = _spread(_rarest(variants, holders, percent).join(holders.hint("merge"), "piece").where("leader < place").select("place", "leader").distinct())
    one, two = variants.select("place", "sequence"), leaders.select(F.col("place").alias("leader"), F.col("sequence").alias("_other"))
    allowed = _edits(F.greatest(F.length("sequence"), F.length("_other")), percent)
    met = near.join(one, "place").join(two, "leader").withColumn("_allowed", allowed)
    return met.withColumn("distance", F.expr("levenshtein(sequence, _other, _allowed)")).where("distance >= 0").select("place", "leader", "distance")


def _followers(pairs: DataFrame) -> DataFrame:
    """Which variants of a block are no leaders, given all similar pairs in it: ``place``.

    In each round, variants that no open pair puts behind another one lead, and what is similar to them follows. The rest
    goes into the next round without them.
    """
    spark = pairs.sparkSession
    found, open_pairs = [], pairs.select("place", "leader")
    while not open_pairs.isEmpty():
        behind = open_pairs.select(F.col("place").alias("leader")).distinct()
        first = open_pairs.join(behind, "leader", "left_anti")
        settled = materialize(spark, first.select("place").distinct(), "following-variants")
        found.append(settled)
        rest = open_pairs.join(settled, "place", "left_anti").join(settled.withColumnRenamed("place", "leader"), "leader", "left_anti")
        open_pairs = materialize(spark, rest.select("place", "leader"), "open-pairs")
    out = pairs.select("place").limit(0)
    for part in found:
        out = out.union(part)
    return out


def group_similar(variants: DataFrame, percent: int = 3, block: int = BLOCK, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Group variants (``sequence``, ``reads``, each sequence once) under leaders: adds ``leader`` and ``distance``.

    By reads, most first, and then by letters, each variant joins the first leader that it is similar to, or becomes one.
    Two variants are similar if their edit distance is at most ``percent`` (1 to 33) of the longer one's length.
    """
    if not 1 <= percent <= 33:
        raise ValueError("percent must be 1 to 33")
    spark = variants.sparkSession
    keyed = variants.select(F.lit(0).alias("_all"), "sequence", "reads", (-F.col("reads")).alias("_order"), F.lit(0).alias("_none"))
    ranked = ranked_running_sums(keyed, "_all", ["_order", "sequence"], "_none", "place", "_sum")
    rest = every = materialize(spark, _spread(ranked.select("place", "sequence", "reads")), "ranked-variants")
    last = every.count()
    joined, start, size = [], 1, block
    while start <= last:
        now = rest.where(F.col("place").between(start, start + size - 1))
        while size > 1 and _expected_pairs(now, percent) > most_pairs * size:
            size //= 2
            now = rest.where(F.col("place").between(start, start + size - 1))
        pairs = materialize(spark, similar_pairs(now, now, percent), "similar-variants")
        following = materialize(spark, _followers(pairs), "following-variants")
        joined.append(pairs.join(following.withColumnRenamed("place", "leader"), "leader", "left_anti"))
        start += size
        if start <= last:
            leaders = now.join(following, "place", "left_anti")
            later = rest.where(F.col("place") >= start)
            taken = materialize(spark, similar_pairs(later, leaders, percent), "similar-variants")
            joined.append(taken)
            rest = materialize(spark, later.join(taken.select("place").distinct(), "place", "left_anti"), "open-variants")
        size *= 2
    found = joined[0] if joined else spark.createDataFrame([], "place bigint, leader bigint, distance int")
    for part in joined[1:]:
        found = found.unionByName(part)
    first = found.groupBy("place").agg(F.min(F.struct("leader", "distance")).alias("first"))
    names = every.select(F.col("place").alias("_place"), F.col("sequence").alias("_leader"))
    out = every.join(first, "place", "left").join(names, F.col("first.leader") == F.col("_place"), "left")
    return out.select("sequence", "reads", F.coalesce("_leader", "sequence").alias("leader"), F.coalesce("first.distance", F.lit(0)).alias("distance"))


def _expected_pairs(variants: DataFrame, percent: int) -> int:
    """How many pairs the pieces of a block would bring together."""
    return _rarest(variants, _holders(variants, percent), percent).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]


# ---- the taxon of a variant ----------------------------------------------------------


def consensus_taxa(resolved: DataFrame) -> DataFrame:
    """For each sequence variant, the lowest taxon that all its detections agree on.

    A lineage ends at its last known rank; unknown ranks above that agree with any name. Going down from the kingdom, the
    consensus stops where two names differ or where a lineage has ended. Least and greatest name and the earliest end
    decide that, so a variant with very many detections is added up before it is shuffled.
    """
    species = F.when(F.lower("taxonRank") == "species", F.col("scientificName"))
    named = resolved.where(F.col("DNA_sequence").isNotNull()).withColumn("species", species)
    end = F.greatest(F.lit(0), *[F.when(F.col(f"`{r}`").isNotNull(), i + 1) for i, r in enumerate(RANKS)])
    lineage = F.struct(*[F.col(f"`{r}`") for r in RANKS])
    groups = named.withColumn("_end", end).groupBy("DNA_sequence").agg(
        F.min("_end").alias("_end"), F.count_distinct(lineage).alias("lineages"),
        *[f(f"`{r}`").alias(f"_{name}_{r}") for r in RANKS for name, f in (("low", F.min), ("high", F.max))],
    )
    agreed, columns, lowest = F.lit(True), {}, F.lit(None).cast("string")
    for i, rank in enumerate(RANKS):
        low, high = F.col(f"`_low_{rank}`"), F.col(f"`_high_{rank}`")
        agreed = agreed & (F.col("_end") > i) & low.eqNullSafe(high)
        columns[rank] = F.when(agreed, low)
        lowest = F.when(columns[rank].isNotNull(), F.lit(rank)).otherwise(lowest)
    return groups.select("DNA_sequence", *[c.alias(r) for r, c in columns.items()], lowest.alias("consensus_rank"), "lineages")


# ---- contamination ---------------------------------------------------------------------


def marker_stats_without_contaminants(resolved: DataFrame, control_sequences: DataFrame) -> DataFrame:
    """Reads, species and variants per site and forward primer without bacteria and variants of negative controls.

    ``control_sequences`` has a column ``DNA_sequence``. ``removed_reads`` counts what is left out.
    """
    found = broadcast_if_small(control_sequences.where("DNA_sequence <> ''").select("DNA_sequence").distinct().withColumn("_control", F.lit(True)))
    marked = resolved.join(found, "DNA_sequence", "left")
    gone = F.coalesce("_control", F.lit(False)) | F.coalesce(F.col("kingdom") == "Bacteria", F.lit(False))
    kept, q = ~F.col("_gone"), F.col("organismQuantity")
    zero = F.lit(0).cast("bigint")
    return marked.withColumn("_gone", gone).groupBy("site", "pcr_primer_name_forward").agg(
        F.when(F.count_if(kept & q.isNull()) == 0, F.coalesce(F.sum(F.when(kept, q)), zero)).alias("reads"),
        F.count_distinct(F.when(kept, F.col("species"))).alias("species"),
        (F.count_distinct(F.when(kept, F.col("DNA_sequence"))) + F.max((kept & F.col("DNA_sequence").isNull()).cast("bigint"))).alias("asvs"),
        F.coalesce(F.sum(F.when(F.col("_gone"), q)), zero).alias("removed_reads"),
    )
