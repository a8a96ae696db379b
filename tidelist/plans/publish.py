"""The publish run: checklists and reports of every published site, written once.

The resolved detections of published sites and the checklist are each written
to the shared work folder once. The checklist's eDNA species and every
statistic then read the written tables with column pruning, so the sequence
join (the one join of two large tables) runs once per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelist.operators import reports as rp
from tidelist.operators import stats as st
from tidelist.plans.survey import Survey
from tidelist.plans.tables_io import materialize
from tidelist.sources.sinks import write_checklist_csv, write_reports_json

UNPUBLISHED = ("occurrenceID", "kingdom", "eventDate", "raw_aphiaid", "resolved_aphiaid")


def run_timestamp() -> str:
    """The current UTC time as ``yyyy-mm-ddThh:mm:ss``, one value per run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


@dataclass
class Publication:
    """Checklists, statistics and reports of one survey, built from written intermediate tables."""

    survey: Survey
    created: str

    @property
    def spark(self) -> SparkSession:
        return self.survey.spark

    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved detections with the columns that statistics read, written as the sequence join leaves them.

        Every reader takes all sites, so sorting the rows by site would only shuffle the widest table once more.
        """
        res = self.survey.resolved(published_only=True, keep_order=True, digests=True).drop(*UNPUBLISHED)
        return materialize(self.spark, res, "resolved-published")

    @cached_property
    def checklist(self) -> DataFrame:
        return materialize(self.spark, self.survey.checklist(self.resolved), "checklist")

    def listed(self, edna_only: bool = False) -> DataFrame:
        cl = self.checklist.where(F.col("source_dna")) if edna_only else self.checklist
        return rp.with_list_position(cl)

    @cached_property
    def samples(self) -> DataFrame:
        """Per-sample report entries, written once and shared by both reports."""
        res = self.resolved
        stats = st.sample_stats(st.sample_totals(res), st.sample_volumes(res), st.sample_richness(res))
        return materialize(self.spark, rp.report_samples(stats), "report-samples", partition_by="site")

    def _heads(self, edna_only: bool = False) -> DataFrame:
        """Report heads (every block but the samples); if ``edna_only``, without the species and families that eDNA reports leave out."""
        res, cl, manifest = self.resolved, self.checklist, self.survey.manifest
        redlist = st.redlist_stats(st.threatened_db_counts(cl), st.threatened_edna_counts(cl))
        groups = st.group_counts_wide(manifest, cl)
        return rp.full_report_heads(
            self.listed(edna_only),
            manifest,
            st.site_dna_stats(res, manifest),
            st.marker_stats(res),
            redlist,
            None if edna_only else st.family_marker_reads(res),
            groups,
            st.source_stats(cl, manifest),
            self.created,
        )

    @cached_property
    def full_heads(self) -> DataFrame:
        """Full report heads, written once."""
        return materialize(self.spark, self._heads(), "report-heads")

    @cached_property
    def edna_heads(self) -> DataFrame:
        """eDNA report heads: taken from the full heads if those are written already, else built and written alone."""
        if "full_heads" in self.__dict__:
            return rp.edna_report_heads(self.full_heads)
        return materialize(self.spark, rp.edna_report_heads(self._heads(edna_only=True)), "edna-report-heads")

    def write_full_reports(self, out_dir: str) -> None:
        write_reports_json(rp.report_lines(self.full_heads, self.samples), out_dir)

    def write_edna_reports(self, out_dir: str) -> None:
        write_reports_json(rp.report_lines(self.edna_heads, self.samples), out_dir)


def publish(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    created: str | None = None,
    marine_only: bool = False,
    include_dna: bool = True,
) -> dict[str, str]:
    """Write all four outputs of every published site under ``out_dir``.

    ``lists_full/json``, ``lists_full/csv`` (full checklists) and
    ``lists/json``, ``lists/csv`` (eDNA-detected rows), each with one
    ``site=<name>/`` folder per site. Returns the four paths.
    """
    pub = Publication(Survey(spark, tables_dir, marine_only, include_dna), created or run_timestamp())
    base = out_dir.rstrip("/")
    paths = {
        "full_json": f"{base}/lists_full/json",
        "full_csv": f"{base}/lists_full/csv",
        "edna_json": f"{base}/lists/json",
        "edna_csv": f"{base}/lists/csv",
    }
    pub.write_full_reports(paths["full_json"])
    pub.write_edna_reports(paths["edna_json"])
    write_checklist_csv(pub.listed(), paths["full_csv"])
    write_checklist_csv(pub.listed(edna_only=True), paths["edna_csv"])
    return paths
