"""Checklist refreshes add versions: earlier versions stay as written and the log names the newest."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from tidelist.sources.tables import SCHEMAS
from tidelist.streaming.refresh import ChecklistRefresh


def test_refresh_keeps_earlier_versions(spark, scratch):
    folder = data_dir("odd")
    det = [os.path.join(folder, "detections.parquet")]
    seq = [os.path.join(folder, "sequence_records.parquet")]
    refresher = ChecklistRefresh(spark, os.path.join(scratch, "state"))

    first = refresher.refresh([], [], folder)
    first_version = refresher.current_version()
    first_rows = sorted(map(repr, first.collect()))
    assert first.where("source_dna").count() == 0

    second = refresher.refresh(det, seq, folder)
    second_version = refresher.current_version()
    assert second_version != first_version
    assert second.where("source_dna").count() > 0
    assert os.path.isdir(first_version.replace("file:", ""))
    kept = spark.read.schema(second.schema).parquet(first_version).select(*second.columns)
    assert sorted(map(repr, kept.collect())) == first_rows

    # Nothing new: no new version.
    refresher.refresh(det, seq, folder)
    assert refresher.current_version() == second_version
    assert sorted(refresher.processed_files("detections")) == det


def test_refresh_reads_its_log_once(spark, scratch):
    folder, reads = data_dir("odd"), []

    class Counted(ChecklistRefresh):
        def _log(self):
            reads.append(1)
            return super()._log()

    tables = [[os.path.join(folder, f"{t}.parquet")] for t in ("detections", "sequence_records")]
    for files in ([[], []], tables, tables):
        Counted(spark, os.path.join(scratch, "state")).refresh(*files, folder)
    assert len(reads) == 3


def test_touched_sites_read_each_detection_file_once(spark, scratch):
    def written(name: str, table: str, rows: list[dict]) -> list[str]:
        full = [tuple(r.get(c) for c in SCHEMAS[table].fieldNames()) for r in rows]
        spark.createDataFrame(full, SCHEMAS[table]).coalesce(1).write.parquet(f"{scratch}/{name}")
        return [f"{scratch}/{name}"]

    old = written("old", "detections", [{"site": s, "occurrenceID": i} for s, i in (("a", "1"), ("a", "1"), ("b", None), ("c", "3"))])
    new = written("new", "detections", [{"site": s, "occurrenceID": i} for s, i in (("d", "4"), ("e", "5"))])
    records = written("records", "sequence_records", [{"occurrenceID": i} for i in ("1", "1", "", "4")])
    refresher = ChecklistRefresh(spark, f"{scratch}/state")

    def touched(*files) -> list[str]:
        return sorted(r["site"] for r in refresher._touched_sites(*files).collect())

    assert touched(old, new, records) == ["a", "b", "d", "e"]  # an unknown id matches an unknown one
    assert touched(old, new, []) == ["d", "e"]
    assert touched(old, [], records) == ["a", "b"]
    assert touched([], [], records) == []
    plan = refresher._touched_sites(old, new, records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3
