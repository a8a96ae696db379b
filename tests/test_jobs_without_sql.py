"""Jobs whose result SQL cannot state directly, checked by brute force or against exact figures."""

from __future__ import annotations

import math

import pytest

from tests.compare import duck, duck_rows
from tests.conftest import data_dir
from tidelist.plans import queries as q
from tidelist.plans.reference_sql import MARKER_STATS, SAMPLE_TOTALS, SITE_DNA_STATS


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def folder(request):
    return data_dir(request.param)


def walk_chains(pointers: dict[int, int | None]) -> dict[int, tuple]:
    """Plain-Python pointer walk, one record at a time."""
    out = {}
    for start in pointers:
        cur, hops, seen = start, 0, {start}
        while True:
            if cur not in pointers:
                out[start] = (None, hops, "dangling")
                break
            nxt = pointers[cur]
            if nxt is None:
                out[start] = (None, hops, "missing")
                break
            if nxt == cur:
                out[start] = (cur, hops, "accepted" if hops == 0 else "resolved")
                break
            hops += 1
            if nxt in seen:
                out[start] = (None, hops, "cycle")
                break
            seen.add(nxt)
            cur = nxt
    return out


def test_synonym_chains_match_a_plain_walk(spark, folder):
    reg = spark.read.parquet(f"{folder}/register_taxa.parquet").select("AphiaID", "valid_AphiaID").collect()
    expected = walk_chains({r[0]: r[1] for r in reg})
    got = {r.AphiaID: (r.final_aphiaid, r.hops, r.status) for r in q.resolve_synonym_chains(spark, folder).collect()}
    assert got == expected


def test_synonym_chains_with_cycles_and_dead_ends(spark):
    from tidelist.operators.taxonomy import synonym_chains

    # Made-up register pointers covering every status.
    rows = [(1, 1), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99), (8, None), (9, 8), (10, 7)]
    reg = spark.createDataFrame(rows, "AphiaID bigint, valid_AphiaID bigint")
    got = {r.AphiaID: (r.final_aphiaid, r.hops, r.status) for r in synonym_chains(reg).collect()}
    assert got == walk_chains(dict(rows))
    assert got[3] == (1, 2, "resolved") and got[4] == (None, 2, "cycle") and got[6] == (None, 3, "cycle")
    assert got[7] == (None, 1, "dangling") and got[9] == (None, 1, "missing")


def test_approx_site_asvs_within_bounds(spark, folder):
    cols, exact = duck_rows(duck(folder), SITE_DNA_STATS)
    exact = {r[0]: r[2] for r in exact}
    got = {r.site: r.asvs_estimate for r in q.approx_site_asvs(spark, folder).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert got[site] == n if n <= 100 else abs(got[site] - n) <= 0.05 * n


def test_approx_species_per_marker_within_bounds(spark, folder):
    _, exact = duck_rows(duck(folder), MARKER_STATS)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r.site, r.pcr_primer_name_forward): (r.reads, r.species_estimate)
           for r in q.approx_species_per_marker(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (reads, n) in exact.items():
        assert got[key][0] == reads
        assert got[key][1] == n if n <= 100 else abs(got[key][1] - n) <= 0.05 * n


def test_approx_read_quantiles_rank_bounds(spark, folder):
    _, totals = duck_rows(duck(folder), SAMPLE_TOTALS)
    per_site: dict[str, list[int]] = {}
    for r in totals:
        if r[4] is not None:
            per_site.setdefault(r[0], []).append(r[4])
    got = {r.site: r for r in q.approx_sample_read_quantiles(spark, folder).collect()}
    assert set(got) == set(per_site)
    for site, values in per_site.items():
        values.sort()
        n = len(values)
        row = got[site]
        assert row.samples == n
        for p, est in ((0.5, row.p50), (0.9, row.p90)):
            assert values[0] <= est <= values[-1]
            below = sum(v < est for v in values)
            at_or_below = sum(v <= est for v in values)
            target = p * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def test_stacked_sources_hold_every_row_once(spark, folder):
    stacked = q.stacked_sources(spark, folder)
    db = q.load_database_species(spark, folder)
    edna = q.build_edna_species(spark, folder)
    manifest = {r.site for r in spark.read.parquet(f"{folder}/site_manifest.parquet").collect()}
    n_db = db.count()
    n_dna = sum(1 for r in edna.select("site").collect() if r.site in manifest)
    rows = stacked.collect()
    assert sum(r.source == "db" for r in rows) == n_db
    assert sum(r.source == "dna" for r in rows) == n_dna
    db_seq = [r.seq for r in rows if r.source == "db"]
    dna_seq = [r.seq for r in rows if r.source == "dna"]
    assert len(set(db_seq)) == len(db_seq)
    assert not dna_seq or max(db_seq, default=-1) < min(dna_seq)


def test_group_counts_wide_matches_long_counts(spark, folder):
    long = {(r.site, r.group): r.n_species for r in q.group_counts(spark, folder).collect()}
    wide = q.group_counts_wide(spark, folder).collect()
    manifest = {r.site for r in spark.read.parquet(f"{folder}/site_manifest.parquet").collect()}
    assert {r.site for r in wide} == manifest
    for r in wide:
        assert r.groups == {g: n for (s, g), n in long.items() if s == r.site}
        assert r.groups_edna is not None


def test_fraction_is_a_ratio(spark, folder):
    for r in q.redlist_stats(spark, folder).collect():
        if r.edna_species is None:
            assert r.fraction is None
        else:
            assert math.isclose(r.fraction, r.edna_species / r.obis_species)
