"""Per-site refresh of the published checklist table as new files arrive.

New detection and sequence files are appended to a landing area; reference
tables (register, database lists, assessments, common names, manifest) may be
replaced. ``ChecklistRefresh.refresh`` brings the stored checklist (Parquet,
partitioned by site) back to what a full rebuild over all files received so
far would give:

* files already recorded in the processed-file log are skipped;
* the sites touched are those of new detection rows plus those of any
  detection (old or new) that a new sequence record attaches to, since the
  sequence join ignores site;
* only those sites are rebuilt, reading every received file with the site
  names as a literal filter pushed into the Parquet scans (row groups of other
  sites are skipped); the other sites' rows are copied from the current
  version, which is bounded by sites and species, not by detections;
* if the reference tables' content changed (a content fingerprint differs from
  the last recorded one), every site is rebuilt;
* each refresh writes a new version folder of the table and never overwrites
  or deletes one; the log names the current version;
* the processed files and the new version are recorded last, so a refresh
  stopped at any point and run again recomputes the same sites from the same
  inputs and writes the same table (an unrecorded version is ignored).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelist.operators.checklist import CHECKLIST_COLUMNS
from tidelist.operators.detections import clean_detections, clean_sequences
from tidelist.plans.survey import Survey
from tidelist.sources.tables import ROW_SEQ, read_table, table_path

REFERENCE_TABLES = ("register_taxa", "database_species", "threat_assessments", "common_names", "site_manifest")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("refresh_no", T.LongType()),
        T.StructField("refresh_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("fingerprint", T.LongType()),
    ]
)


def reference_fingerprint(spark: SparkSession, reference_dir: str) -> int:
    """A content hash of the reference tables: one aggregation job over reference-sized data.

    It covers each value, whether it is null, and the row's place in its file:
    hashing skips nulls, and the order of common names decides which one is shown.
    """
    parts = []
    for name in REFERENCE_TABLES:
        df = read_table(spark, table_path(reference_dir, name), name, with_order=True)
        known = [F.col(f"`{c}`").isNull() for c in df.columns if c != ROW_SEQ]
        values = [F.col(f"`{c}`") for c in df.columns if c != ROW_SEQ]
        row = F.xxhash64(*known, *values, F.col(f"{ROW_SEQ}.line"))
        parts.append(
            df.select(F.coalesce(F.sum(row % F.lit(1 << 40)), F.lit(0)).alias("h"))
            .withColumn("n", F.lit(len(parts)))
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.collect()
    return int(sum((r["h"] * (r["n"] + 1)) % (1 << 61) for r in rows) % (1 << 61))


class ChecklistRefresh:
    """Keeps the checklist under ``<state_dir>/checklist`` equal to a full rebuild as files arrive."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_path = f"{self.state_dir}/processed"
        self.checklist_path = f"{self.state_dir}/checklist"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _recorded(self) -> list[Row]:
        """The log in short: for each kind and path the latest refresh that recorded it, and the fingerprint it had then."""
        latest = [F.max("refresh_no").alias("refresh_no"), F.max_by("fingerprint", "refresh_no").alias("fingerprint")]
        return self._log().groupBy("kind", "path").agg(*latest).collect()

    def processed_files(self, kind: str) -> list[str]:
        """Files of ``kind`` already recorded, sorted by path (bounded by the file count)."""
        return _files(self._recorded(), kind)

    def last_fingerprint(self) -> int | None:
        row = _last(self._recorded(), "reference")
        return row["fingerprint"] if row else None

    def current_version(self) -> str | None:
        """Folder of the current checklist version, as recorded in the log."""
        row = _last(self._recorded(), "checklist")
        return row["path"] if row else None

    def read(self) -> DataFrame:
        """The stored checklist, columns in checklist order (empty before the first refresh)."""
        return self._read_version(self.current_version())

    def _read_version(self, version: str | None) -> DataFrame:
        schema = _checklist_schema()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version).select(*CHECKLIST_COLUMNS)

    def refresh(self, detection_files: list[str], sequence_files: list[str], reference_dir: str) -> DataFrame:
        """Apply newly arrived files; returns the stored checklist after the refresh."""
        spark = self.spark
        recorded = self._recorded()
        done_det, done_seq = _files(recorded, "detections"), _files(recorded, "sequences")
        new_det = sorted(set(detection_files) - set(done_det))
        new_seq = sorted(set(sequence_files) - set(done_seq))
        fingerprint = reference_fingerprint(spark, reference_dir)
        reference, current = _last(recorded, "reference"), _last(recorded, "checklist")
        reference_changed = reference is None or fingerprint != reference["fingerprint"]
        version = current["path"] if current else None
        all_det = sorted(set(done_det) | set(new_det))
        all_seq = sorted(set(done_seq) | set(new_seq))
        paths = {"detections": all_det, "sequence_records": all_seq}

        new_table = None
        if reference_changed:
            new_table = Survey(spark, reference_dir, table_paths=paths).checklist()
        elif new_det or new_seq:
            # Site names are bounded by the number of sites, so they are collected
            # and used as a literal filter that the Parquet scans can apply.
            touched = sorted(r["site"] for r in self._touched_sites(done_det, new_det, new_seq).collect())
            if touched:
                rebuilt = Survey(spark, reference_dir, table_paths=paths, only_sites=touched).checklist()
                kept = self._read_version(version).where(~F.col("site").isin(*touched))
                new_table = kept.unionByName(rebuilt.select(*CHECKLIST_COLUMNS))

        refresh_no = max((r["refresh_no"] for r in recorded), default=-1) + 1
        refresh_id = uuid.uuid4().hex
        log_rows = [(refresh_no, refresh_id, "detections", p, None) for p in new_det]
        log_rows += [(refresh_no, refresh_id, "sequences", p, None) for p in new_seq]
        log_rows.append((refresh_no, refresh_id, "reference", reference_dir, fingerprint))
        if new_table is not None:
            version = f"{self.checklist_path}/v{refresh_no:09d}-{refresh_id}"
            new_table.write.mode("errorifexists").partitionBy("site").parquet(version)
            log_rows.append((refresh_no, refresh_id, "checklist", version, None))
        spark.createDataFrame(log_rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return self._read_version(version)

    def _touched_sites(self, old_det: list[str], new_det: list[str], new_seq: list[str]) -> DataFrame:
        """Sites of new detections, and sites of any earlier detection a new sequence record attaches to.

        All sites of new detections are touched, whichever records attach to them, so only earlier files are searched.
        """
        spark = self.spark
        touched = read_table(spark, new_det, "detections").select("site")
        if new_seq and old_det:
            ids = clean_sequences(read_table(spark, new_seq, "sequence_records")).select(
                F.col("occurrenceID").alias("_id")
            )
            det = clean_detections(read_table(spark, old_det, "detections")).select("site", "occurrenceID")
            found = det.join(ids, det["occurrenceID"].eqNullSafe(ids["_id"]), "left_semi").select("site")
            touched = touched.unionByName(found)
        return touched.distinct()


def _files(recorded: list[Row], kind: str) -> list[str]:
    return sorted(r["path"] for r in recorded if r["kind"] == kind)


def _last(recorded: list[Row], kind: str) -> Row | None:
    """The most recent entry of ``kind`` (by refresh number), or None."""
    return max((r for r in recorded if r["kind"] == kind), key=lambda r: r["refresh_no"], default=None)


def _checklist_schema() -> T.StructType:
    types = {
        "AphiaID": T.LongType(), "records": T.LongType(), "reads": T.LongType(), "asvs": T.LongType(),
        "max_year": T.IntegerType(), "source_obis": T.BooleanType(), "source_gbif": T.BooleanType(),
        "source_dna": T.BooleanType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in CHECKLIST_COLUMNS])
