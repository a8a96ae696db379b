"""Entries read back from the written files equal the rows of the jobs they come from."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from tidelist.operators.reports import LIST_COLUMNS
from tidelist.plans import queries as q
from tidelist.sources.published import read_reports

SAMPLES = ("locality", "materialSampleID", "locationID", "reads", "asvs", "decimalLongitude", "decimalLatitude", "sampleSize", "species")


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def published(request, spark):
    folder = data_dir(request.param)
    return folder, q.publish_site_reports_json_files(spark, folder).persist()


def rows_of(df, folder: str, block: str, columns) -> list[tuple]:
    part = df.where((df["folder"] == folder) & (df["block"] == block))
    return spark_rows(part.select("site", *[f"`{c}`" for c in columns]))


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Equal rows, repeats included; published doubles are rounded to four decimals."""
    exact = lambda row: [(v is None, str(v)) for v in row if not isinstance(v, float)]
    doubles = lambda row: [v for v in row if isinstance(v, float)]
    pairs = list(zip(*(sorted(rows, key=lambda r: (exact(r), doubles(r))) for rows in (got, want))))
    return len(got) == len(want) and all(exact(a) == exact(b) and doubles(a) == pytest.approx(doubles(b), abs=0.51e-4) for a, b in pairs)


@pytest.mark.parametrize(
    ("block", "job", "columns"),
    [
        ("dna", q.site_dna_stats, ("reads", "asvs")),
        ("markers", q.marker_stats, ("pcr_primer_name_forward", "reads", "species", "asvs")),
        ("redlist", q.redlist_stats, ("category", "obis_species", "edna_species", "fraction")),
        ("source", q.source_stats, ("obis", "gbif", "db", "edna", "both")),
        ("groups", q.group_counts, ("group", "n_species")),
        ("groups_edna", q.group_counts_edna, ("group", "n_species")),
        ("markers_family", q.family_marker_reads, ("family", "pcr_primer_name_forward", "reads")),
        ("samples", q.sample_stats, SAMPLES),
    ],
)
def test_statistics(spark, published, block, job, columns):
    folder, df = published
    want = spark_rows(job(spark, folder).select("site", *[f"`{c}`" for c in columns]))
    back = ["species_count" if c == "species" else c for c in columns]
    assert want and same_rows(rows_of(df, "lists_full/json", block, back), want)
    short = rows_of(df, "lists/json", block, back)
    assert not short if block in ("groups", "markers_family") else same_rows(short, want)


def test_species_lists(spark, published):
    folder, df = published
    columns = (*LIST_COLUMNS, "position")
    for place, job in (("lists_full", q.export_site_checklist_csv), ("lists", q.export_edna_checklist_csv)):
        rows = spark_rows(job(spark, folder).select("site", *[f"`{c}`" for c in columns]))
        assert rows and Counter(rows_of(df, f"{place}/json", "species", columns)) == Counter(rows)
        assert Counter(rows_of(df, f"{place}/csv", "species", columns)) == Counter(tuple(None if v == "" else v for v in r) for r in rows)


def test_report_with_unknown_and_missing_values(spark, scratch):
    """Each block on its own lines, made up for this test: repeated samples, unknown names, an empty list and blocks left out."""
    reports = {
        "a": [
            '{"created":"2024-01-01T00:00:00","species":[{"AphiaID":7,"species":"Mola mola"},{"group":"fish"}],"stats":{"samples":[',
            '{"materialSampleID":"s1","reads":5,"species":2},{"materialSampleID":"s1","reads":5,"species":2}',
            ',{"reads":1}',
            '],"dna":{"asvs":3},"markers":[{"species":4},{"pcr_primer_name_forward":"p"}],"redlist":[],"groups_edna":{"fish":1},"source":{"obis":0}}}',
        ],
        "b": ['{"created":"2024-01-01T00:00:00","species":[],"stats":{"samples":[', "]}}"],
    }
    for site, lines in reports.items():
        os.makedirs(f"{scratch}/site={site}")
        with open(f"{scratch}/site={site}/part-0.txt", "w") as out:
            out.write("\n".join(lines))
    got = read_reports(spark, scratch, "lists/json")
    known = [tuple(f"{k}={v}" for k, v in r.asDict().items() if v is not None and k not in ("folder", "site")) for r in got.collect()]
    sample = ("block=samples", "reads=5", "materialSampleID=s1", "species_count=2")
    assert Counter(known) == Counter(
        [
            ("block=species", "position=1", "AphiaID=7", "species=Mola mola"), ("block=species", "position=2", "group=fish"),
            sample, sample, ("block=samples", "reads=1"), ("block=dna", "asvs=3"),
            ("block=markers", "species_count=4"), ("block=markers", "pcr_primer_name_forward=p"),
            ("block=groups_edna", "group=fish", "n_species=1"), ("block=source", "obis=0"),
        ]
    )
    assert {r["site"] for r in got.select("site").collect()} == {"a"}
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 2
