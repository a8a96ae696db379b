"""Named streaming jobs: each streams a table folder's detections and returns the final table.

Each call streams into fresh folders under the shared work folder (stream
checkpoints and result tables), runs until all files present are
processed, and returns the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidelist.plans.survey import Survey
from tidelist.session import new_work_dir
from tidelist.sources.tables import table_path
from tidelist.streaming import ingest as si


def stream_detection_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean detection table built by streaming the detection files."""
    work = new_work_dir(spark, "stream-ingest")
    si.ingest_detections(spark, table_path(tables_dir, "detections"), f"{work}/table", f"{work}/checkpoint")
    return si.read_detection_table(spark, f"{work}/table")


def stream_site_read_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running reads and distinct variants per site, from streamed detections and their sequences."""
    work = new_work_dir(spark, "stream-site-totals")
    survey = Survey(spark, tables_dir)
    si.site_totals_stream(
        spark, table_path(tables_dir, "detections"), survey.sequences, f"{work}/result", f"{work}/checkpoint"
    )
    return si.read_site_totals(spark, f"{work}/result")


def stream_edna_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site eDNA species table kept up to date as detections stream in."""
    work = new_work_dir(spark, "stream-edna-species")
    survey = Survey(spark, tables_dir)
    si.edna_species_stream(
        spark, table_path(tables_dir, "detections"), survey.sequences, survey.register,
        f"{work}/result", f"{work}/checkpoint",
    )
    return si.read_edna_species(spark, f"{work}/result")


def stream_daily_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples, detections and reads per site and UTC sampling day from streamed detections."""
    work = new_work_dir(spark, "stream-daily")
    si.daily_sampling_stream(spark, table_path(tables_dir, "detections"), f"{work}/result", f"{work}/checkpoint")
    return si.read_daily_sampling(spark, f"{work}/result")


def stream_delivered_marker_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads and variants per site and forward primer while detection and sequence files arrive apart."""
    work = new_work_dir(spark, "stream-delivered-markers")
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])
    si.delivered_markers_stream(si.table_stream(spark, table_path(tables_dir, "survey_files"), schema), f"{work}/result", f"{work}/checkpoint")
    return si.read_delivered_markers(spark, f"{work}/result")


def stream_overdue_sequence_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered detection files whose sequence file did not come within 30 days, from a stream of delivered files."""
    work = new_work_dir(spark, "stream-overdue-files")
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("delivered_at", T.TimestampType()), T.StructField("content", T.StringType())])
    si.overdue_files_stream(si.table_stream(spark, table_path(tables_dir, "survey_files"), schema), f"{work}/result", f"{work}/checkpoint")
    return si.read_overdue_files(spark, f"{work}/result")
