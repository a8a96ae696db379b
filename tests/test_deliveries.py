"""Delivered files held as table rows: kinds, headers, line ends, numbers, and species they add. All contents are made up."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tidelist.plans import queries as q

FILES = {
    "d1/a b+c_Occurrence.tsv": 'organismQuantity\textra\toccurrenceID\tscientificName\tsampleSize\teventDate\r\n12.0\tx\to1\t A "b" #c \t1e3\t2023-04-11T09:12:33Z\r\n\r\n3e+05\tx\tNA\t\tabc\tno time\r\n12.5\tx\to1\tNA \tNaN\t',
    "d1/run_DNADerivedData.tsv": "DNA_sequence\toccurrenceID\nACGT\to1\nACGT\to1\n",
    "d2/reef.json": '{"species": [{"species": " NA ", "AphiaID": 7, "obis": true, "max_year": 2020.0}, {"gbif": null}]}',
    "d2/bay.json": '{"species": []}',
    "d2/notes.txt": "occurrenceID\no9\n",
    "d3/empty_Occurrence.tsv": "",
}


def test_rows_of_every_kind(spark, scratch):
    now = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(p, now, c) for p, c in FILES.items()], "path string, delivered_at timestamp, content string").write.parquet(f"{scratch}/survey_files.parquet")
    rows = q.read_survey_files(spark, scratch).collect()
    got = sorted(((r.kind, r.site, r.occurrenceID, r.scientificName, r.organismQuantity, r.DNA_sequence, r.species, r.AphiaID, r.max_year, r.obis) for r in rows), key=repr)
    assert got == sorted(
        [
            ("occurrence", "a b+c", "o1", ' A "b" #c ', 12, None, None, None, None, None),
            ("occurrence", "a b+c", None, None, 300000, None, None, None, None, None),
            ("occurrence", "a b+c", "o1", "NA ", None, None, None, None, None, None),
            ("dna", None, "o1", None, None, "ACGT", None, None, None, None),
            ("dna", None, "o1", None, None, "ACGT", None, None, None, None),
            ("species", "reef", None, None, None, None, " NA ", 7, 2020, True),
            ("species", "reef", None, None, None, None, None, None, None, None),
        ],
        key=repr,
    )
    first = next(r for r in rows if r.scientificName == ' A "b" #c ')
    assert first.eventDate == dt.datetime(2023, 4, 11, 9, 12, 33) and first.sampleSize == 1000.0


def test_delivered_species_are_new_at_their_site(spark):
    folder = data_dir("sf0.01")
    new = {(r.site, r.AphiaID) for r in q.new_species_in_deliveries(spark, folder).collect()}
    known = {(r.site, r.AphiaID) for r in q.species_detections(spark, folder).select("site", "AphiaID").collect()}
    sites = {r.site for r in spark.read.parquet(f"{folder}/site_manifest.parquet").collect()}
    assert new and not new & known and {s for s, _ in new} <= sites
