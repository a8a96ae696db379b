"""Groups of similar variants equal an all-pairs comparison; consensus taxa equal a plain walk down the ranks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidelist.operators.variants import RANKS, _holders, _rarest, group_similar, similar_pairs
from tidelist.plans import queries as q


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def plain_groups(variants: dict[str, int], percent: int) -> dict[str, tuple]:
    leaders, out = [], {}
    for s in sorted(variants, key=lambda s: (-variants[s], s.encode())):
        for leader in leaders:
            most = percent * max(len(s), len(leader)) // 100
            if abs(len(s) - len(leader)) <= most and distance(s, leader) <= most:
                out[s] = (variants[s], leader, distance(s, leader))
                break
        else:
            leaders.append(s)
            out[s] = (variants[s], s, 0)
    return out


def edited(rng: random.Random, s: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(s))
        s = s[:at] + rng.choice(["", "ACGT"[rng.randrange(4)], "ACGT"[rng.randrange(4)] + s[at]]) + s[at + 1 :]
    return s


@pytest.fixture(scope="module")
def made_up() -> dict[str, int]:
    """Made-up variants: edited copies of a few parents that all share one middle piece, some too short to be cut."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    common, out = letters(40), {}
    for _ in range(9):
        parent = letters(rng.randrange(10, 60)) + common + letters(rng.randrange(10, 60))
        for _ in range(14):
            out[edited(rng, parent, rng.randrange(8))] = rng.choice([1, 1, 1, 2, 50])
    out |= {letters(n): 1 for n in (1, 5, 15, 16, 17, 31, 33)} | {"ACGT" * 30: 4, "ACGT" * 30 + "A": 3, "A" * 70: 2, "A" * 71: 2, "A" * 74: 1}
    return out


@pytest.mark.parametrize(("percent", "sizes"), [(3, {}), (3, {"block": 10}), (3, {"block": 200, "most_pairs": 1}), (8, {"block": 50})])
def test_groups_equal_an_all_pairs_comparison(spark, made_up, percent, sizes):
    got = group_similar(spark.createDataFrame(list(made_up.items()), "sequence string, reads bigint"), percent, **sizes)
    assert {r["sequence"]: tuple(r)[1:] for r in got.collect()} == plain_groups(made_up, percent)


def test_a_piece_that_all_variants_share_is_not_looked_up(spark):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choice("ACGT") for _ in range(64)) + "ACCGTTAGGCATTACG" * 2) for i in range(80)]
    variants = spark.createDataFrame(rows, "place bigint, sequence string")
    holders = _holders(variants, 3)
    assert holders.groupBy("piece").count().agg(F.max("count")).first()[0] == 80
    assert _rarest(variants, holders, 3).agg(F.max("n")).first()[0] == 1


def test_pieces_are_never_broadcast(spark):
    variants = spark.range(50).select(F.col("id").alias("place"), F.repeat(F.lit("ACGTTGCA"), F.col("id").cast("int")).alias("sequence"))
    assert "BroadcastHashJoin [piece" not in similar_pairs(variants, variants, 3)._jdf.queryExecution().executedPlan().toString()


def test_laboratory_variants(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/lab_variants.parquet").where("DNA_sequence <> ''").groupBy("DNA_sequence").agg(F.coalesce(F.sum("reads"), F.lit(0)))
    got = q.group_similar_variants(spark, data_dir("odd")).collect()
    leaders = {r["leader"] for r in got}
    assert {(r["DNA_sequence"], r["reads"]) for r in got} == {tuple(r) for r in rows.collect()}
    assert all((r["leader"] == r["DNA_sequence"]) == (r["DNA_sequence"] in leaders) for r in got)
    for r in got:
        assert 100 * r["distance"] <= 3 * max(len(r["leader"]), len(r["DNA_sequence"])) and r["distance"] == distance(r["leader"], r["DNA_sequence"])


def consensus(lineages: set[tuple]) -> tuple:
    out = []
    for i in range(len(RANKS)):
        names = {x[i] for x in lineages} - {None}
        if len(names) > 1 or any(not any(x[i:]) for x in lineages):
            break
        out.append(min(names, default=None))
    out += [None] * (len(RANKS) - len(out))
    return *out, next((r for r, n in reversed(list(zip(RANKS, out))) if n), None), len(lineages)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consensus_taxa_equal_a_plain_walk(spark, folder):
    lineages: dict[str, set] = {}
    for r in q.resolve_detection_taxonomy(spark, data_dir(folder)).where("DNA_sequence IS NOT NULL").collect():
        species = r["scientificName"] if (r["taxonRank"] or "").lower() == "species" else None
        lineages.setdefault(r["DNA_sequence"], set()).add((*[r[c] for c in RANKS[:-1]], species))
    got = {r[0]: tuple(r)[1:] for r in q.consensus_variant_taxa(spark, data_dir(folder)).collect()}
    assert got == {s: consensus(x) for s, x in lineages.items()}


def test_gaps_agree_with_any_name_and_ends_do_not(spark):
    from tidelist.operators.variants import consensus_taxa

    rows = [("s1", "K", None, "C", None), ("s1", "K", "P", "C", "G"), ("s2", "K", "P", None, None), ("s2", "K", "P", "C", None), ("s3", None, None, None, None), ("s3", "K", None, None, None)]
    table = spark.createDataFrame(rows, "DNA_sequence string, kingdom string, phylum string, class string, genus string")
    for c in ("order", "family", "scientificName", "taxonRank"):
        table = table.withColumn(c, F.lit(None).cast("string"))
    got = {r["DNA_sequence"]: (r["kingdom"], r["phylum"], r["class"], r["genus"], r["consensus_rank"]) for r in consensus_taxa(table).collect()}
    assert got == {"s1": ("K", "P", "C", None, "class"), "s2": ("K", "P", None, None, "phylum"), "s3": (None, None, None, None, None)}
