"""Physical plans of the jobs: no Python evaluation, no pairwise joins, pruned detection scans."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from tidelist.plans import queries as q

JOBS = (
    "attach_sequences",
    "build_edna_species",
    "merged_sources",
    "threatened_checklist",
    "sample_stats",
    "site_dna_stats",
    "marker_stats",
    "family_marker_reads",
    "source_stats",
    "site_summary",
    "asv_sharing_across_sites",
    "marker_species_overlap",
    "threatened_edna_detections",
    "first_detection_per_species",
    "species_accumulation_by_sample",
    "approx_site_asvs",
    "samples_without_sequences",
    "unresolved_detections",
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_joins_on_keys(spark, name):
    plan = executed_plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan


@pytest.mark.parametrize("name", ("site_dna_stats", "marker_stats", "build_edna_species", "asv_sharing_across_sites"))
def test_detection_scan_reads_only_needed_columns(spark, name):
    df = getattr(q, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "detections.parquet" in line and "FileScan" in line]
    assert scans
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        # Free-text remarks and the sampling place never feed these statistics.
        assert "identificationRemarks" not in columns
        assert "locality" not in columns


@pytest.mark.parametrize(
    ("name", "joins"),
    [
        ("sample_stats", 0), ("site_summary", 0), ("threatened_edna_detections", 0),  # read the written result of one join
        ("group_counts_wide", 1),
        ("sample_richness", 0), ("first_detection_per_species", 0), ("species_accumulation_by_sample", 0),  # need no sequences
    ],
)
def test_sequence_records_are_read_once_at_most(spark, name, joins):
    plan = getattr(q, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[occurrenceID#\d+,DNA_sequence", plan)) == joins


@pytest.mark.parametrize("name", ("sample_totals",))
def test_raw_rows_are_hashed_not_sorted(spark, name):
    assert "SortAggregate" not in executed_plan(getattr(q, name)(spark, data_dir("sf0.001")))
