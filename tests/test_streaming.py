"""Streaming jobs: restart without loss or duplication, and results equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, spark_rows
from tests.conftest import data_dir
from tidelist.functions import utc_day
from tidelist.plans import queries as q
from tidelist.plans.reference_sql import BUILD_EDNA_SPECIES, LOAD_DETECTIONS
from tidelist.plans.survey import Survey
from tidelist.streaming import ingest as si
from tidelist.streaming import jobs, running_sums


def land_in_parts(spark, source: str, landing: str, parts: int) -> list[str]:
    """Write the detection rows as ``parts`` files of consecutive rows into ``landing/part=<k>``."""
    df = spark.read.parquet(source).withColumn("_row", F.col("_metadata.row_index"))
    n = df.count()
    folders = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        folder = os.path.join(landing, f"arrival_{k}")
        df.where((F.col("_row") >= lo) & (F.col("_row") < hi)).drop("_row").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def move_into(spark, folder: str, target: str) -> None:
    """Copy one arrival's rows into the watched folder as a new file."""
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(target)


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_ingest_restarts_without_loss_or_duplication(spark, odd, scratch):
    arrivals = land_in_parts(spark, f"{odd}/detections.parquet", os.path.join(scratch, "arrivals"), 3)
    watched = os.path.join(scratch, "watched")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    move_into(spark, arrivals[0], watched)
    si.ingest_detections(spark, watched, table, ckpt, max_files_per_trigger=1)
    first = si.read_detection_table(spark, table).count()
    move_into(spark, arrivals[1], watched)
    move_into(spark, arrivals[2], watched)
    si.ingest_detections(spark, watched, table, ckpt, max_files_per_trigger=1)
    si.ingest_detections(spark, watched, table, ckpt, max_files_per_trigger=1)
    out = si.read_detection_table(spark, table)
    assert 0 < first < out.count()
    assert_same_rows(out, duck(odd), LOAD_DETECTIONS)


def test_stream_edna_species_equals_batch_over_arrivals(spark, odd, scratch):
    arrivals = land_in_parts(spark, f"{odd}/detections.parquet", os.path.join(scratch, "arrivals"), 3)
    watched = os.path.join(scratch, "watched")
    survey = Survey(spark, odd)
    result, ckpt = os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")
    for folder in arrivals:
        move_into(spark, folder, watched)
        si.edna_species_stream(
            spark, watched, survey.sequences, survey.register, result, ckpt, max_files_per_trigger=1
        )
    assert_same_rows(si.read_edna_species(spark, result), duck(odd), BUILD_EDNA_SPECIES)


def test_species_batches_hold_only_needed_columns(spark, odd, scratch, monkeypatch):
    held = []

    def noted(batch, sequences, attach=si.with_sequences):
        held.append(batch.columns)
        return attach(batch, sequences)

    monkeypatch.setattr(si, "with_sequences", noted)
    survey = Survey(spark, odd)
    si.edna_species_stream(spark, f"{odd}/detections.parquet", survey.sequences, survey.register, f"{scratch}/result", f"{scratch}/ckpt")
    assert held and all(set(columns) == set(si.EDNA_INPUT) for columns in held)
    assert_same_rows(si.read_edna_species(spark, f"{scratch}/result"), duck(odd), BUILD_EDNA_SPECIES)


@pytest.mark.parametrize("small", (True, False))
def test_batch_finds_its_sequence_records(spark, monkeypatch, small):
    """Repeated and unknown ids pair with every record of the same id, whether or not the batch's ids can be broadcast."""
    measured = []

    def is_small(ids):
        measured.append(ids._jdf.queryExecution().executedPlan().toString())
        return small

    monkeypatch.setattr(si, "is_small", is_small)
    batch = spark.createDataFrame([("a", "1", 5), ("a", "1", 5), ("b", None, 7), ("c", "9", None)], "site string, occurrenceID string, organismQuantity bigint")
    records = spark.createDataFrame(
        [("1", "AC"), ("1", "GT"), (None, "TT"), ("2", "CC")], "occurrenceID string, DNA_sequence string"
    ).selectExpr("*", "'COI' AS target_gene", "'p' AS pcr_primer_name_forward")
    out = si.with_sequences(batch, records)
    assert sorted((r["site"], r["DNA_sequence"]) for r in out.collect()) == sorted([("a", "AC"), ("a", "GT")] * 2 + [("b", "TT")]) + [("c", None)]
    assert len(measured) == 1 and "Exchange" not in measured[0]
    assert ("LeftSemi" in out._jdf.queryExecution().optimizedPlan().toString()) == small


def test_stream_site_totals_restart_over_arrivals(spark, odd, scratch):
    arrivals = land_in_parts(spark, f"{odd}/detections.parquet", os.path.join(scratch, "arrivals"), 3)
    watched = os.path.join(scratch, "watched")
    survey = Survey(spark, odd)
    result, ckpt = os.path.join(scratch, "result"), os.path.join(scratch, "ckpt")
    for folder in arrivals:
        move_into(spark, folder, watched)
        si.site_totals_stream(spark, watched, survey.sequences, result, ckpt, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    si.site_totals_stream(spark, watched, survey.sequences, result, ckpt, max_files_per_trigger=1)
    got = sorted(spark_rows(si.read_site_totals(spark, result)))
    assert got == sorted(spark_rows(jobs.stream_site_read_totals(spark, odd)))


def test_stream_site_totals_equal_batch(spark, odd):
    got = sorted(spark_rows(jobs.stream_site_read_totals(spark, odd)))
    res = Survey(spark, odd).resolved()
    from tidelist.functions import count_distinct_with_null, sum_or_null

    expected = res.groupBy("site").agg(
        sum_or_null(F.col("organismQuantity")).alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
    )
    assert got == sorted(spark_rows(expected))


def test_stream_daily_sampling_counts_every_row(spark, odd):
    out = jobs.stream_daily_sampling(spark, odd)
    det = spark.read.parquet(f"{odd}/detections.parquet")
    assert out.agg(F.sum("detections")).first()[0] == det.where(F.col("eventDate").isNotNull()).count()
    total_reads = det.where(F.col("eventDate").isNotNull()).agg(F.sum("organismQuantity")).first()[0] or 0
    assert out.agg(F.sum("reads")).first()[0] == total_reads
    per_day = q.load_detections(spark, odd).where(F.col("eventDate").isNotNull()).withColumn(
        "day", utc_day("eventDate")
    ).groupBy("site", "day").agg(F.count_distinct("materialSampleID").alias("samples"))
    assert sorted(spark_rows(out.select("site", "day", "samples"))) == sorted(spark_rows(per_day))


def test_delivered_markers_equal_one_join_whatever_the_order(spark, odd, scratch):
    """Files arrive one by one in reverse order, with a stop in between and a replay of what was there."""
    files = spark.read.parquet(f"{odd}/survey_files.parquet").select("path", "content")
    watched, result, ckpt = (os.path.join(scratch, x) for x in ("watched", "result", "ckpt"))
    late = F.col("path").contains("DNADerivedData")
    for part in (files.where(late), files.where(~late)):
        part.coalesce(1).write.mode("append").parquet(watched)
        for _ in range(2):
            si.delivered_markers_stream(si.table_stream(spark, watched, files.schema, 1), result, ckpt)
    rows = q.read_survey_files(spark, odd)
    detections = rows.where("kind = 'occurrence'").select("site", "occurrenceID", "organismQuantity")
    records = rows.where("kind = 'dna'").select("occurrenceID", "DNA_sequence", "pcr_primer_name_forward")
    expected = {}
    by_id = {}
    for r in records.collect():
        by_id.setdefault(r[0], []).append((r[1], r[2]))
    for site, key, reads in detections.collect():
        for dna, primer in by_id.get(key, [(None, None)]):
            expected.setdefault((site, primer), []).append((reads, dna))
    want = {k: (None if any(n is None for n, _ in v) else sum(n for n, _ in v), len({d for _, d in v})) for k, v in expected.items()}
    assert {(r[0], r[1]): (r[2], r[3]) for r in si.read_delivered_markers(spark, result).collect()} == want
    assert sorted(spark_rows(jobs.stream_delivered_marker_totals(spark, odd)), key=repr) == sorted(spark_rows(si.read_delivered_markers(spark, result)), key=repr)


def test_a_replayed_batch_counts_once(spark, odd, scratch):
    out = os.path.join(scratch, "result")
    si.daily_sampling_stream(spark, f"{odd}/detections.parquet", out, os.path.join(scratch, "one"))
    before = sorted(spark_rows(si.read_daily_sampling(spark, out)), key=repr)
    si.daily_sampling_stream(spark, f"{odd}/detections.parquet", out, os.path.join(scratch, "two"))
    assert before and sorted(spark_rows(si.read_daily_sampling(spark, out)), key=repr) == before


@pytest.fixture()
def daily(spark, scratch):
    """Running sums per site with one finished batch."""
    sums = running_sums.RunningSums(spark, os.path.join(scratch, "sums"), [si.SITE_FIELD])
    sums.add(0, part(spark, "a", 5))
    return sums


def part(spark, site: str, reads: int):
    return spark.createDataFrame([(site, reads, 1, 1)], sums_schema())


def sums_schema() -> str:
    return "site string, sum_q bigint, n_q bigint, n bigint"


def totals(rows) -> dict:
    return {r["site"]: r["n"] for r in rows.groupBy("site").agg(F.sum("sum_q").alias("n")).collect()}


@pytest.mark.parametrize("name", ["part-1-0000", "part-1-zzzz"])
def test_half_written_attempts_do_not_count(spark, daily, name):
    """An attempt that stopped before it was recorded is ignored, whether its name sorts before or after the finished one."""
    part(spark, "half", 99).write.parquet(f"{daily.table}/0/{name}")
    assert totals(daily.read()) == {"a": 5}
    daily.add(1, part(spark, "b", 7))
    part(spark, "half", 99).write.parquet(f"{daily.table}/0/{name}-again")
    assert totals(daily.read()) == {"a": 5, "b": 7}
    daily.add(1, part(spark, "b", 7))
    assert totals(daily.read()) == {"a": 5, "b": 7}


def test_old_parts_are_merged_and_a_half_written_merge_is_ignored(spark, daily, monkeypatch):
    monkeypatch.setattr(running_sums, "MERGE_AFTER", 3)
    for number in range(1, 4):
        daily.add(number, part(spark, "a", 1))
    part(spark, "half", 99).write.parquet(f"{daily.table}/4/before-0")
    for _ in range(2):
        daily.add(4, part(spark, "b", 2))
        assert totals(daily.read()) == {"a": 8, "b": 2}
    assert len(daily._log()[1]) == 2
    assert totals(daily.read(before=4)) == {"a": 8}


def test_the_published_table_follows_each_batch(spark, daily):
    result = lambda sums: sums.groupBy("site").agg(F.sum("sum_q").alias("reads"))
    schema = si.T.StructType([si.SITE_FIELD, si.T.StructField("reads", si.T.LongType())])
    assert daily.read_result(schema).count() == 0
    for number in (1, 2):
        daily.add(number, part(spark, "a", 1), result)
        assert [tuple(r) for r in daily.read_result(schema).collect()] == [("a", 5 + number)]


def plain_overdue(files: list[tuple]) -> dict[str, tuple]:
    by_path = {path: at for path, at, _ in files}
    last, month, out = max(by_path.values()), dt.timedelta(days=30), {}
    for path, at, content in files:
        if path.endswith("_Occurrence.tsv"):
            came = by_path.get(path[: -len("_Occurrence.tsv")] + "_DNADerivedData.tsv")
            if at + month < last and (came is None or came > at + month):
                rows = [x for x in content.replace("\r\n", "\n").split("\n") if x]
                out[path] = (path.split("/")[-1][: -len("_Occurrence.tsv")], at, at + month, came, max(0, len(rows) - 1))
    return out


def overdue(df) -> dict[str, tuple]:
    return {r["path"]: (r["site"], r["delivered_at"], r["due_at"], r["arrived_at"], r["detections"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overdue_files_equal_a_plain_check(spark, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/survey_files.parquet").select("path", "delivered_at", "content").collect()
    want = plain_overdue([tuple(f) for f in files])
    assert want and overdue(jobs.stream_overdue_sequence_files(spark, data_dir(folder))) == want


def test_overdue_files_in_any_order_with_stops(spark, scratch):
    """Made-up deliveries one by one: early, just in time, late and missing sequence files, files of other kinds."""
    day = lambda n, s=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=n, seconds=s)
    head = "occurrenceID\tscientificName\n"
    files = [
        ("d/late_Occurrence.tsv", day(0), head + "a\tb\n"), ("d/late_DNADerivedData.tsv", day(31), head), ("d/early_DNADerivedData.tsv", day(1), head), ("d/early_Occurrence.tsv", day(2), head),
        ("d/edge_Occurrence.tsv", day(3), head), ("d/edge_DNADerivedData.tsv", day(33), head), ("d/never_Occurrence.tsv", day(4), ""), ("d/notes.txt", day(34, 1), "x"), ("d/new_Occurrence.tsv", day(30), head),
    ]
    schema = "path string, delivered_at timestamp, content string"
    watched, out, checkpoint = (os.path.join(scratch, x) for x in ("watched", "out", "checkpoint"))
    seen = []
    for at in (7, 0, 8, 4, 1, 6, 3, 2, 5):
        seen.append(files[at])
        spark.createDataFrame([files[at]], schema).coalesce(1).write.mode("append").parquet(watched)
        for _ in range(2 if at == 8 else 1):
            si.overdue_files_stream(si.table_stream(spark, watched, spark.read.parquet(watched).schema), out, checkpoint)
        assert overdue(si.read_overdue_files(spark, out)) == plain_overdue(seen)
    assert set(plain_overdue(seen)) == {"d/late_Occurrence.tsv", "d/never_Occurrence.tsv"}
