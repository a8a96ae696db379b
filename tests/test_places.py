"""Isolated records equal a plain search over all pairs; expected species equal exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction
from math import asin, comb, cos, radians, sin, sqrt

import pytest

from tests.conftest import data_dir
from tidelist.operators.communities import rarefied_richness
from tidelist.operators.places import isolated_records
from tidelist.plans import queries as q

RECORD = "site string, AphiaID bigint, decimalLongitude double, decimalLatitude double, materialSampleID string"


def km(a: tuple, b: tuple) -> float:
    (x1, y1), (x2, y2) = (map(radians, p) for p in (a, b))
    return 2 * 6371 * asin(min(1.0, sqrt(sin((y2 - y1) / 2) ** 2 + cos(y1) * cos(y2) * sin((x2 - x1) / 2) ** 2)))


def plain_isolated(rows: list[tuple], least: float) -> dict[tuple, tuple]:
    records: dict[tuple, set] = {}
    for *key, sample in rows:
        if None not in key and -180 <= key[2] <= 180 and -90 <= key[3] <= 90:
            records.setdefault(tuple(key), set()).add(sample)
    out = {}
    for r, samples in records.items():
        near = min((km(r[2:], o[2:]) for o in records if o != r and o[1] == r[1]), default=0)
        if near > least:
            out[r] = (pytest.approx(near, abs=1e-6), len(samples - {None}))
    return out


def test_isolated_records_equal_a_plain_search(spark):
    rng = random.Random(9)
    rows = [("s", rng.randrange(40), rng.uniform(-180, 180), rng.uniform(-90, 90), rng.choice(["a", "b", None])) for _ in range(500)]
    rows += [(f"s{i % 3}", 99, 10 + i / 1000, 50.0, "a") for i in range(200)] + [("far", 99, -60.0, -50.0, "a")] * 3
    rows += [("w", 100, 179.9, 0.0, "a"), ("e", 100, -179.9, 0.0, "a"), ("n", 101, 0.0, 89.0, "a"), ("n", 101, 180.0, 88.0, "a"), ("one", 102, 1.0, 1.0, "a")]
    rows += [("x", 103, 0.0, 0.0, "a"), ("y", 103, 0.0, 0.0, "a"), ("x", 103, 200.0, 0.0, "a"), ("x", None, 0.0, 0.0, "a"), ("x", 103, None, 0.0, "a"), ("x", 103, 90.0, float("nan"), "a")]
    for least in (1000.0, 3000.0):
        got = {tuple(r)[:4]: tuple(r)[4:] for r in isolated_records(spark.createDataFrame(rows, RECORD), least).collect()}
        assert got == plain_isolated(rows, least) and ("far", 99, -60.0, -50.0) in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_isolated_records_of_the_survey(spark, folder):
    from tidelist.operators.detections import species_detections
    from tidelist.plans.survey import Survey

    rows = species_detections(Survey(spark, data_dir(folder)).resolved(sequences=False)).select("site", "AphiaID", "decimalLongitude", "decimalLatitude", "materialSampleID")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in q.isolated_species_records(spark, data_dir(folder)).collect()}
    assert got == plain_isolated([tuple(r) for r in rows.distinct().collect()], 1000.0)


def expected_species(reads: list[int], depth: int):
    total = sum(reads)
    exact = None if total < depth else sum(1 - Fraction(comb(total - n, depth), comb(total, depth)) for n in reads)
    return exact if exact is None else pytest.approx(float(exact), rel=1e-11)


def test_expected_species_equal_exact_fractions(spark):
    rng = random.Random(10)
    samples = {f"m{i}": [rng.choice([1, 2, 7, 300, 1500, 90_000]) for _ in range(rng.randrange(1, 12))] for i in range(40)} | {"even": [500, 500], "less": [999], "one": [1000]}
    rows = [("s", m, taxon, f"{m}-{taxon}", n) for m, reads in samples.items() for taxon, n in enumerate(reads)]
    rows += rows[:20] + [("s", "even", 9, "zero", 0), ("s", "even", None, "no taxon", 5), ("s", None, 1, "no sample", 5), ("s", "even", 1, "no reads", None)]
    table = spark.createDataFrame(rows, "site string, materialSampleID string, AphiaID bigint, occurrenceID string, organismQuantity bigint")
    got = {r["materialSampleID"]: (r["reads"], r["observed"], r["expected"]) for r in rarefied_richness(table).collect()}
    assert got == {m: (sum(reads), len(reads), expected_species(reads, 1000)) for m, reads in samples.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_species_of_the_survey(spark, folder):
    reads: dict[tuple, dict] = {}
    seen = set()
    for r in q.species_detections(spark, data_dir(folder)).collect():
        if r["materialSampleID"] and r["AphiaID"] is not None and (r["organismQuantity"] or 0) > 0 and r["occurrenceID"] not in seen:
            seen.add(r["occurrenceID"])
            taxa = reads.setdefault((r["site"], r["materialSampleID"]), {})
            taxa[r["AphiaID"]] = taxa.get(r["AphiaID"], 0) + r["organismQuantity"]
    sites = {r["site"] for r in spark.read.parquet(f"{data_dir(folder)}/site_manifest.parquet").collect()}
    want = {k: (sum(t.values()), len(t), expected_species(list(t.values()), 1000)) for k, t in reads.items() if k[0] in sites}
    got = {(r["site"], r["materialSampleID"]): (r["reads"], r["observed"], r["expected"]) for r in q.rarefied_sample_richness(spark, data_dir(folder)).collect()}
    assert got == want
