"""A small made-up survey with hand-derived results, written as survey tables.

All rows are invented for the tests. Sites ``reef`` and ``bay`` are published;
``unlisted`` has data but is not in the manifest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tidelist.sources.tables import SCHEMAS

P = "urn:lsid:marinespecies.org:taxname:"
T0 = dt.datetime(2023, 1, 1, 10, 0, 0)


def _det(site, occ, taxon, sample, size, qty, lon, day=0):
    row = dict.fromkeys(SCHEMAS["detections"].fieldNames(), None)
    row.update(
        occurrenceID=occ, site=site, scientificName=f"Verbatim {taxon}", scientificNameID=f"{P}{taxon}",
        taxonRank="", materialSampleID=sample, sampleSize=size, organismQuantity=qty,
        decimalLongitude=lon, eventDate=T0 + dt.timedelta(days=day),
    )
    return row


DETECTIONS = [
    _det("reef", "o1", 1, "S1", 1000.7, 10, None, 0),
    _det("reef", "o2", 2, "S1", 1000.7, 5, 3.5, 0),
    _det("reef", "o3", 3, "S1", 1000.7, 7, 3.5, 0),
    _det("reef", "o4", 4, "S2", 500.0, 2, 4.25, 1),
    _det("reef", "o5", 5, "S2", 600.0, 1, 4.25, 1),
    _det("unlisted", "o6", 1, "S3", 500.0, None, 9.0, 2),
]

SEQUENCES = [
    ("o1", "AAA", "COI", "pA"),
    ("o2", "AAC", "12S", "pB"),
    ("o3", "GGG", "COI", "pA"),
    ("o4", "TTT", "12S", "pB"),
    ("o6", "AAA", "COI", "pA"),
]


def _taxon(aid, valid, name, rank, phylum, cls, order, family, genus, marine, brackish):
    return (aid, valid, name, f"{P}{aid}", rank, "Biota", phylum, cls, order, family, genus, marine, brackish, None, None)


REGISTER = [
    _taxon(1, 1, "Alpha one", "Species", "Chordata", "Teleostei", "O1", "F1", "Alpha", 1, 0),
    _taxon(2, 1, "Alpha old", "Species", "Chordata", "Teleostei", "O1", "F1", "Alpha", 1, 0),
    _taxon(3, 3, "Beta", "Genus", "Mollusca", "C2", "O2", "F2", "Beta", 1, 0),
    _taxon(4, 4, "Gamma one", "Species", "Chordata", "Mammalia", "O3", "F3", "Gamma", 0, 0),
    _taxon(5, 5, "Delta one", "Species", "P4", "C4", "O4", "F4", "Delta", None, 0),
]

DATABASE = [
    ("reef", 1, "Chordata", "Teleostei", "O1", "F1", "Alpha", "Alpha one", 12, 2019, True, None),
    ("reef", 6, "Chordata", "C5", "Testudines", "F5", "Epsilon", "Epsilon one", 3, 2001, False, True),
]

ASSESSMENTS = [
    ("Alpha one", "VU", None),
    ("Alpha one", "CR", "North"),
    ("Gamma one", "VU", None),
    ("Delta one", "CR", None),
    ("Epsilon one", "EN", None),
]

COMMON_NAMES = [
    (f"{P}1", "FRA", "poisson"),
    (f"{P}1", "ENG", "zebra fish"),
    (f"{P}1", "ENG", "angel fish"),
    (f"{P}1", "DEU", "Fisch"),
]

MANIFEST = [("reef",), ("bay",)]


def write_tables(spark: SparkSession, folder: str, detections=None, sequences=None, register=None) -> str:
    """Write the example (or given replacement rows) as one single-file Parquet table each."""
    tables = {
        "detections": detections if detections is not None else DETECTIONS,
        "sequence_records": sequences if sequences is not None else SEQUENCES,
        "register_taxa": register if register is not None else REGISTER,
        "database_species": DATABASE,
        "threat_assessments": ASSESSMENTS,
        "common_names": COMMON_NAMES,
        "site_manifest": MANIFEST,
    }
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
