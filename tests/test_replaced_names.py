"""Names that the register replaces are left out before the sequence join, with the same resolved taxonomy."""

from __future__ import annotations

from tidelist.operators import taxonomy as tx
from tidelist.sources.tables import SCHEMAS

NAMES = ("scientificName", "scientificNameID", "taxonRank", *tx.LINEAGE)


def test_only_replaced_names_are_left_out(spark, monkeypatch):
    taxon = lambda i, valid: (i, valid, f"name {i}", f"lsid:{i}", "Species", "k", "p", "c", "o", None, "g", 1, 0, None, 0)
    register = spark.createDataFrame([taxon(1, 1), taxon(2, 1), taxon(3, 99), taxon(4, None)], SCHEMAS["register_taxa"])
    rows = [(i, *[f"{c} of {i}" for c in NAMES]) for i in (1, 1, 2, 3, 4, 5, None)]
    detections = spark.createDataFrame(rows, "raw_aphiaid bigint, " + ", ".join(f"`{c}` string" for c in NAMES))
    slim = tx.without_replaced_names(detections, register)
    assert sorted(r["raw_aphiaid"] or 0 for r in slim.collect() if r["scientificName"]) == [0, 3, 4, 5]
    assert all((r["scientificName"] is None) == (r["family"] is None) for r in slim.collect())
    resolved = lambda df: sorted(map(repr, tx.resolve_taxonomy(df, register).drop("verbatimScientificName").collect()))
    assert resolved(slim) == resolved(detections)
    monkeypatch.setattr(tx, "is_small", lambda df: False)
    assert sorted(map(repr, tx.without_replaced_names(detections, register).collect())) == sorted(map(repr, detections.collect()))
