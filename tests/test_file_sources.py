"""Survey files as delivered: header alignment, file names as sites, nulls and file order.

All file contents are made up for the tests.
"""

from __future__ import annotations

import json
import os

from tidelist.sources import files as fs
from tidelist.sources.tables import ROW_SEQ

OCC_COLS = ["occurrenceID", "scientificNameID", "organismQuantity", "materialSampleID", "sampleSize", "eventDate"]


def write_tsv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\t".join(header) + "\n")
        for r in rows:
            fh.write("\t".join(r) + "\n")


def make_survey(root: str) -> str:
    os.makedirs(f"{root}/species")
    os.makedirs(f"{root}/output")
    with open(f"{root}/sites.json", "w") as fh:
        json.dump(["reef", "a b+c", "bay"], fh)
    with open(f"{root}/species/reef.json", "w") as fh:
        json.dump({"species": [
            {"AphiaID": 1, "species": "Alpha one", "records": 12, "max_year": 2019, "obis": True},
            {"AphiaID": 6, "species": "Epsilon one", "records": 3, "gbif": True},
        ]}, fh)
    with open(f"{root}/species/a b+c.json", "w") as fh:
        json.dump({"species": [{"AphiaID": 7, "species": "Zeta \"quoted\" one"}]}, fh)
    with open(f"{root}/species/bay.json", "w") as fh:
        json.dump({"species": []}, fh)
    with open(f"{root}/species/unlisted.json", "w") as fh:
        json.dump({"species": [{"AphiaID": 9, "species": "Nine"}]}, fh)
    write_tsv(f"{root}/output/reef_Occurrence.tsv", OCC_COLS, [
        ["o1", "urn:x:1", "10", "S1", "1000.7", "2023-01-01 10:00:00"],
        ["o2", "urn:x:2", "3e+05", "S1", "1000.7", "2023-01-01 10:00:00"],
    ])
    reordered = list(reversed(OCC_COLS))
    write_tsv(f"{root}/output/a b+c_Occurrence.tsv", reordered, [
        list(reversed(["o3", "urn:x:3", "7.0", "S#2", "500", "2023-01-02 10:00:00"])),
    ])
    write_tsv(f"{root}/output/run1_DNADerivedData.tsv",
              ["occurrenceID", "DNA_sequence", "target_gene", "pcr_primer_name_forward"],
              [["o1", "AAA", "COI", "p\"A"], ["o2", "AAC", "NA", "pB"]])
    write_tsv(f"{root}/output/run2_DNADerivedData.tsv",
              ["pcr_primer_name_forward", "occurrenceID", "target_gene", "DNA_sequence"],
              [["p#C", "o3", "12S", "GGG"]])
    write_tsv(f"{root}/vernacularname.txt", ["taxonID", "language", "vernacularName"],
              [["urn:x:1", "FRA", "poisson, bleu"], ["urn:x:1", "ENG", "zebra fish"], ["urn:x:1", "ENG", "angel fish"]])
    return root


def test_sites_and_database_lists(spark, scratch):
    root = make_survey(os.path.join(scratch, "survey"))
    sites = fs.read_sites(spark, f"{root}/sites.json")
    assert sorted(r.site for r in sites.collect()) == ["a b+c", "bay", "reef"]
    db = fs.read_database_lists(spark, f"{root}/species", sites)
    rows = sorted((r.site, r.AphiaID, r.species, r.records, r.obis, r.gbif) for r in db.collect())
    assert rows == [
        ("a b+c", 7, 'Zeta "quoted" one', None, None, None),
        ("reef", 1, "Alpha one", 12, True, None),
        ("reef", 6, "Epsilon one", 3, None, True),
    ]
    order = [r.species for r in db.where("site = 'reef'").orderBy(ROW_SEQ).collect()]
    assert order == ["Alpha one", "Epsilon one"]


def test_occurrences_align_by_header_and_take_site_from_name(spark, scratch):
    root = make_survey(os.path.join(scratch, "survey"))
    occ = fs.read_occurrence_files(spark, f"{root}/output")
    rows = sorted((r.site, r.occurrenceID, r.organismQuantity, r.materialSampleID, r.sampleSize) for r in occ.collect())
    assert rows == [("a b+c", "o3", 7, "S#2", 500.0), ("reef", "o1", 10, "S1", 1000.7), ("reef", "o2", 300000, "S1", 1000.7)]
    assert occ.where("occurrenceID = 'o1'").first().eventDate is not None


def test_sequences_align_by_header(spark, scratch):
    root = make_survey(os.path.join(scratch, "survey"))
    dna = fs.read_dna_files(spark, f"{root}/output")
    rows = sorted(tuple(r) for r in dna.collect())
    assert rows == [("o1", "AAA", "COI", 'p"A'), ("o2", "AAC", None, "pB"), ("o3", "GGG", "12S", "p#C")]


def test_common_names_keep_file_order_and_commas(spark, scratch):
    root = make_survey(os.path.join(scratch, "survey"))
    names = fs.read_vernacular_file(spark, f"{root}/vernacularname.txt")
    assert [r.vernacularName for r in names.orderBy(ROW_SEQ).collect()] == ["poisson, bleu", "zebra fish", "angel fish"]


def test_assessment_pages(spark, scratch):
    path = os.path.join(scratch, "pages")
    os.makedirs(path)
    for i, page in enumerate([[{"scientific_name": "Alpha one", "category": "VU"}],
                              [{"scientific_name": "Alpha one", "category": "CR", "population": "North"}]]):
        with open(f"{path}/page{i}.json", "w") as fh:
            json.dump({"result": page}, fh)
    rows = sorted(tuple(r) for r in fs.read_assessment_pages(spark, path).collect())
    assert rows == [("Alpha one", "CR", "North"), ("Alpha one", "VU", None)]
