"""Relations that must hold between jobs, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tidelist.plans import queries as q

ORDER_SENSITIVE = (
    "sample_totals",
    "merged_sources",
    "vernacular_labels",
    "species_accumulation_by_sample",
    "first_detection_per_species",
    "stacked_sources",
)


@pytest.fixture(scope="module", params=("sf0.01", "odd"))
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_results_do_not_depend_on_partition_count(spark, folder, name):
    job = getattr(q, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(spark_rows(job(spark, folder)), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_marker_reads_add_up_to_site_reads(spark, folder):
    sites = {r.site: r.reads for r in q.site_dna_stats(spark, folder).collect()}
    markers = {}
    for r in q.marker_stats(spark, folder).collect():
        markers.setdefault(r.site, []).append(r.reads)
    for site, reads in sites.items():
        if reads is None:
            assert any(m is None for m in markers.get(site, []))
        else:
            assert sum(markers.get(site, [])) == reads


def test_both_sources_at_most_each_source(spark, folder):
    for r in q.source_stats(spark, folder).collect():
        assert r.both <= min(r.db, r.edna)
        assert max(r.obis, r.gbif) <= r.db <= r.obis + r.gbif


def test_edna_list_is_part_of_the_full_list(spark, folder):
    cols = ["site", "AphiaID", "phylum", "class", "order", "family", "genus", "species", "category"]
    full = q.export_site_checklist_csv(spark, folder).select(*cols)
    edna = q.export_edna_checklist_csv(spark, folder).select(*cols)
    assert edna.exceptAll(full).count() == 0
    with_dna = q.export_site_checklist_csv(spark, folder).where(F.col("source_dna")).select(*cols)
    assert sorted(spark_rows(edna), key=repr) == sorted(spark_rows(with_dna), key=repr)


def test_resolution_keeps_every_row(spark, folder):
    assert q.resolve_detection_taxonomy(spark, folder).count() == q.attach_sequences(spark, folder).count()
