"""Written JSON reports: every published site's file parses and lists all its samples in order."""

from __future__ import annotations

import csv
import glob
import json
import os
from urllib.parse import unquote

from tests.conftest import data_dir
from tidelist.plans import queries as q
from tidelist.plans.publish import publish
from tidelist.sources.tables import SCHEMAS

KEYS = ("locality", "materialSampleID", "locationID")
FIELDS = (*KEYS, "reads", "asvs", "decimalLongitude", "decimalLatitude", "sampleSize", "species")


def read_reports(folder: str) -> dict[str, dict]:
    """Site name (from the partition folder) to its parsed report; one file per site."""
    out = {}
    for site_dir in glob.glob(os.path.join(folder, "site=*")):
        files = glob.glob(os.path.join(site_dir, "*.txt"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            out[unquote(os.path.basename(site_dir)[len("site="):])] = json.load(fh)
    return out


def key_of(entry: dict) -> tuple:
    """Byte order with missing values last, as the reports sort samples."""
    return tuple((entry.get(k) is None, (entry.get(k) or "").encode()) for k in KEYS)


def by_entry_key(entries: list[dict]) -> dict[tuple, dict]:
    """Entries keyed by their keys and volume (unique per sample row)."""
    out = {}
    for e in entries:
        k = (*[e.get(f) for f in KEYS], e.get("sampleSize"))
        assert k not in out
        out[k] = e
    return out


def check_samples(report: dict, expected: list[dict]) -> None:
    got = report["stats"]["samples"]
    assert [key_of(e) for e in got] == sorted(key_of(e) for e in got)
    got_by, want_by = by_entry_key(got), by_entry_key(expected)
    assert set(got_by) == set(want_by)
    for k, want in want_by.items():
        have = got_by[k]
        for f in FIELDS:
            if f.startswith("decimal") and want.get(f) is not None:
                # Reports round coordinates to four decimals.
                assert abs(have[f] - want[f]) <= 0.5e-4 + 1e-9
            else:
                assert have.get(f) == want.get(f)


def test_reports_hold_every_sample(spark, scratch):
    folder = data_dir("odd")
    paths = publish(spark, folder, os.path.join(scratch, "out"), created="2024-01-01T00:00:00")
    expected: dict[str, list[dict]] = {}
    for row in q.sample_stats(spark, folder).collect():
        expected.setdefault(row.site, []).append({f: row[f] for f in FIELDS if row[f] is not None})
    manifest = {r.site for r in spark.read.parquet(f"{folder}/site_manifest.parquet").collect()}
    full = read_reports(paths["full_json"])
    edna = read_reports(paths["edna_json"])
    assert set(full) == manifest == set(edna)
    for site in manifest:
        check_samples(full[site], expected.get(site, []))
        check_samples(edna[site], expected.get(site, []))
        assert full[site]["created"] == "2024-01-01T00:00:00"
        assert {s["species"] for s in edna[site]["species"] if "species" in s} <= {
            s["species"] for s in full[site]["species"] if "species" in s
        }


def test_equal_sample_rows_are_all_listed_and_text_is_kept(spark, scratch):
    """A sample with the volumes 1000.7 and 1000.2 gives two equal rows; names keep spaces, commas and quotes."""
    tables, name = f"{scratch}/tables", ' Alpha, "one" '
    for table, schema in SCHEMAS.items():
        rows = {
            "site_manifest": [{"site": "reef"}],
            "detections": [{"occurrenceID": f"o{i}", "site": "reef", "materialSampleID": "S1", "sampleSize": v, "organismQuantity": 5, "scientificNameID": ""} for i, v in enumerate((1000.7, 1000.2))],
            "database_species": [{"site": "reef", "AphiaID": 1, "species": name, "obis": True}],
        }.get(table, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tables}/{table}.parquet")
    paths = publish(spark, tables, f"{scratch}/out")
    samples = read_reports(paths["full_json"])["reef"]["stats"]["samples"]
    assert len(samples) == 2 and samples[0] == samples[1] and samples[0]["sampleSize"] == 1000
    with open(glob.glob(f"{paths['full_csv']}/site=reef/*.csv")[0], encoding="utf-8", newline="") as fh:
        assert [r["species"] for r in csv.DictReader(fh)] == [name]
