"""The whole pipeline on a small made-up survey, against results derived by hand."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest

from tests.worked_example import write_tables
from tidelist.plans import queries as q
from tidelist.plans.publish import Publication, publish
from tidelist.plans.survey import Survey


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")))


def by_species(rows):
    return {r["species"]: r for r in rows}


def test_checklist_rows_and_order(spark, tables):
    listed = q.export_site_checklist_csv(spark, tables)
    reef = sorted((r.asDict() for r in listed.where("site = 'reef'").collect()), key=lambda r: r["position"])
    assert [r["species"] for r in reef] == ["Alpha one", "Gamma one", "Epsilon one", "Delta one"]
    a, g, e, d = reef
    assert (a["group"], a["records"], a["max_year"], a["reads"], a["asvs"], a["target_gene"]) == (
        "fish", 12, 2019, 15, 2, "12S;COI")
    assert (a["source_obis"], a["source_gbif"], a["source_dna"], a["category"]) == (True, False, True, "VU")
    assert a["vernacular"] == "zebra fish, poisson"
    assert (g["group"], g["records"], g["reads"], g["asvs"], g["target_gene"], g["category"]) == (
        "mammals", None, 2, 1, "12S", "VU")
    assert (e["group"], e["records"], e["max_year"], e["reads"], e["target_gene"]) == ("turtles", 3, 2001, None, None)
    assert (e["source_obis"], e["source_gbif"], e["source_dna"], e["category"]) == (False, True, False, "EN")
    assert (d["group"], d["reads"], d["asvs"], d["target_gene"], d["category"]) == (None, 1, 1, "", "CR")
    assert listed.where("site <> 'reef'").count() == 0


def test_sample_and_site_statistics(spark, tables):
    samples = sorted(
        (r.materialSampleID, r.reads, r.asvs, r.decimalLongitude, r.sampleSize, r.species)
        for r in q.sample_stats(spark, tables).collect()
    )
    assert samples == [("S1", 22, 3, None, 1000, 1), ("S2", 3, 2, 4.25, 500, 2), ("S2", 3, 2, 4.25, 600, 2)]
    dna = {r.site: (r.reads, r.asvs) for r in q.site_dna_stats(spark, tables).collect()}
    assert dna == {"reef": (25, 5), "bay": (0, 0)}
    markers = {r.pcr_primer_name_forward: (r.reads, r.species, r.asvs) for r in q.marker_stats(spark, tables).collect()}
    assert markers == {"pA": (17, 1, 2), "pB": (7, 2, 2), None: (1, 1, 1)}
    fam = sorted(
        ((r.family, r.pcr_primer_name_forward or "", r.reads) for r in q.family_marker_reads(spark, tables).collect())
    )
    assert fam == [("F1", "pA", 10), ("F1", "pB", 5), ("F2", "pA", 7), ("F3", "pB", 2), ("F4", "", 1)]


def test_checklist_statistics(spark, tables):
    red = {r.category: (r.obis_species, r.edna_species, r.fraction) for r in q.redlist_stats(spark, tables).collect()}
    assert red == {"EN": (1, None, None), "VU": (1, 2, 2.0)}
    wide = {r.site: (r.groups, r.groups_edna) for r in q.group_counts_wide(spark, tables).collect()}
    assert wide["reef"] == ({"fish": 1, "mammals": 1, "turtles": 1}, {"fish": 1, "mammals": 1})
    assert wide["bay"] == ({}, {})
    src = {r.site: tuple(r)[1:] for r in q.source_stats(spark, tables).collect()}
    assert src == {"reef": (1, 1, 2, 3, 1), "bay": (0, 0, 0, 0, 0)}


def test_marine_filter(spark, tables):
    names = {r.species for r in q.checklist_marine_only(spark, tables).collect()}
    assert names == {"Alpha one", "Epsilon one", "Delta one"}


def test_database_only_checklist(spark, tables):
    rows = by_species(r.asDict() for r in q.checklist_database_only(spark, tables).collect())
    assert set(rows) == {"Alpha one", "Epsilon one"}
    assert all(r["reads"] is None and r["asvs"] is None and r["source_dna"] is False for r in rows.values())


def test_publish_writes_four_outputs(spark, tables, scratch):
    out = os.path.join(scratch, "out")
    paths = publish(spark, tables, out, created="2024-01-01T00:00:00")
    full = [json.load(open(f)) for f in glob.glob(f"{paths['full_json']}/site=reef/*.txt")]
    assert len(full) == 1
    rep = full[0]
    assert rep["created"] == "2024-01-01T00:00:00"
    assert [s["species"] for s in rep["species"]] == ["Alpha one", "Gamma one", "Epsilon one", "Delta one"]
    assert rep["stats"]["dna"] == {"reads": 25, "asvs": 5}
    assert rep["stats"]["source"] == {"obis": 1, "gbif": 1, "db": 2, "edna": 3, "both": 1}
    assert rep["stats"]["groups_edna"] == {"fish": 1, "mammals": 1}
    assert [m["reads"] for m in rep["stats"]["markers"]] == [17, 7, 1]
    edna = [json.load(open(f)) for f in glob.glob(f"{paths['edna_json']}/site=reef/*.txt")][0]
    assert [s["species"] for s in edna["species"]] == ["Alpha one", "Gamma one", "Delta one"]
    assert "markers_family" not in edna["stats"] and "groups" not in edna["stats"]
    bay = [json.load(open(f)) for f in glob.glob(f"{paths['full_json']}/site=bay/*.txt")][0]
    assert bay["species"] == [] and bay["stats"]["samples"] == [] and bay["stats"]["groups"] == {}
    assert bay["stats"]["dna"] == {"reads": 0, "asvs": 0}
    files = glob.glob(f"{paths['full_csv']}/site=reef/*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.DictReader(fh))
    assert [r["species"] for r in rows] == ["Alpha one", "Gamma one", "Epsilon one", "Delta one"]
    assert rows[0]["vernacular"] == "zebra fish, poisson" and rows[0]["source_obis"] == "TRUE"
    assert rows[2]["reads"] == "" and rows[3]["target_gene"] == ""
    assert not glob.glob(f"{paths['full_csv']}/site=bay")
    assert not glob.glob(f"{paths['full_json']}/site=unlisted")


def test_repeated_register_number_fails_and_writes_nothing(spark, scratch):
    from tests.worked_example import REGISTER

    folder = write_tables(spark, os.path.join(scratch, "dup"), register=REGISTER + [REGISTER[0]])
    with pytest.raises(Exception, match="occurs more than once"):
        q.load_register_snapshot(spark, folder).collect()
    with pytest.raises(Exception, match="occurs more than once"):
        q.resolve_detection_taxonomy(spark, folder).collect()


def test_published_detections_are_written_as_joined_without_letters_of_sequences(spark, tables):
    resolved = Publication(Survey(spark, tables), "now").resolved
    assert dict(resolved.dtypes)["DNA_sequence"] == "binary" and "occurrenceID" not in resolved.columns
    assert not any("site=" in f for f in resolved.inputFiles())


def test_edna_report_heads_alone_equal_those_of_a_full_run(spark, tables, monkeypatch):
    """They are built without the families, which eDNA reports leave out."""
    created = "2024-01-01T00:00:00"
    both = Publication(Survey(spark, tables), created)
    assert "markers_family" in both.full_heads.schema["stats"].dataType.names
    expected = both.edna_heads

    def unused(resolved):
        raise AssertionError("families were grouped")

    monkeypatch.setattr("tidelist.operators.stats.family_marker_reads", unused)
    alone = Publication(Survey(spark, tables), created).edna_heads
    assert alone.schema["stats"].dataType.names == expected.schema["stats"].dataType.names
    assert sorted(alone.collect(), key=lambda r: r["site"]) == sorted(expected.collect(), key=lambda r: r["site"])
