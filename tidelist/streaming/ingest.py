"""Structured Streaming over detection files.

Detection files landing in a folder are read as a file stream. Two sink styles are used, both exactly-once across
stops and restarts through the stream's checkpoint:

* the clean detection table is a file sink (append); its commit log makes a restarted stream neither lose nor repeat
  rows;
* running figures are kept as partial sums (:class:`~tidelist.streaming.running_sums.RunningSums`). Each micro-batch is
  joined and added up once, down to the values that distinct counts need. The work for a batch follows the batch, not
  the history, and no group is gathered in one task while the stream runs.

Late rows, repeated rows and any split into batches give the same figures as one batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelist.functions import HABITAT_FLAGS, count_distinct_with_null, utc_day
from tidelist.operators import detections as dt
from tidelist.operators import taxonomy as tx
from tidelist.operators.common import broadcast_if_small, is_small
from tidelist.sources import deliveries as dl
from tidelist.sources.tables import SCHEMAS
from tidelist.streaming.running_sums import RunningSums, hadoop_path, known_sums, total_or_null

DETECTION_COLUMNS = SCHEMAS["detections"].fieldNames()


def _is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows as a stream from a folder of Parquet files, or from one file.

    A single file is streamed from its folder with a file-name filter, since a
    file stream needs a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def detection_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Detection rows as a stream, see :func:`table_stream`."""
    return table_stream(spark, path, SCHEMAS["detections"], max_files_per_trigger)


def _run(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes what is there and then stops."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# ---- clean detection table ---------------------------------------------------------


def ingest_detections(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append newly arrived detection files, cleaned, to the detection table at ``table``.

    Runs until every file present at start is processed. The table is
    partitioned by site; the file sink's log makes reruns exactly-once.
    """
    clean = dt.clean_detections(detection_stream(spark, source, max_files_per_trigger))
    writer = (
        clean.select(*DETECTION_COLUMNS, "raw_aphiaid")
        .writeStream.format("parquet")
        .option("path", table)
        .partitionBy("site")
        .outputMode("append")
    )
    _run(writer, checkpoint).awaitTermination()


def read_detection_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested detection table, committed files only, columns in their original order."""
    schema = T.StructType([*SCHEMAS["detections"].fields, T.StructField("raw_aphiaid", T.LongType())])
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


# ---- running figures ------------------------------------------------------------------


def for_each_batch(rows: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``add`` with each micro-batch of ``rows`` and its number, until every file present at start is processed."""

    def held(batch: DataFrame, number: int) -> None:
        batch.persist()
        add(batch, number)
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(held), checkpoint).awaitTermination()


SEQUENCE_FIELD = T.StructField("DNA_sequence", T.StringType())


def with_sequences(batch: DataFrame, sequences: DataFrame) -> DataFrame:
    """Detections of one micro-batch with their sequence records; of the static table only the batch's records are shuffled.

    With too many ids to broadcast, looking for those records would take a shuffle of the whole table itself, so all are joined.
    """
    ids = batch.select(F.col("occurrenceID").alias("_id"))
    if not is_small(ids):
        return dt.attach_sequences(batch, sequences)
    known = F.broadcast(ids.distinct())
    needed = sequences.join(known, sequences["occurrenceID"].eqNullSafe(known["_id"]), "left_semi")
    return dt.attach_sequences(batch, needed)


# ---- running site totals ---------------------------------------------------------------

SITE_FIELD = T.StructField("site", T.StringType())


def _site_sums(spark: SparkSession, out: str) -> RunningSums:
    return RunningSums(spark, out, [SITE_FIELD, SEQUENCE_FIELD])


def site_totals_stream(spark: SparkSession, source: str, sequences: DataFrame, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep reads per site and sequence variant up to date until every present file is processed."""
    sums = _site_sums(spark, out)

    def add(batch: DataFrame, number: int) -> None:
        sums.add(number, with_sequences(batch, sequences).groupBy("site", "DNA_sequence").agg(*known_sums()))

    for_each_batch(dt.clean_detections(detection_stream(spark, source, max_files_per_trigger)), add, checkpoint)


def read_site_totals(spark: SparkSession, out: str) -> DataFrame:
    """Reads (null if any quantity is null) and distinct variants per site."""
    return _site_sums(spark, out).read().groupBy("site").agg(total_or_null().alias("reads"), count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"))


# ---- running eDNA species ----------------------------------------------------------------

EDNA_KEYS = (*dt.SPECIES_KEYS, *HABITAT_FLAGS)
EDNA_KEY_FIELDS = [
    T.StructField(c, T.LongType() if c == "AphiaID" else T.BooleanType() if c in HABITAT_FLAGS else T.StringType())
    for c in EDNA_KEYS
]

# What species are made of; each micro-batch is held with these columns only.
EDNA_INPUT = ("site", "occurrenceID", "organismQuantity", "raw_aphiaid", *tx.RESOLVED_TAXON_COLUMNS)

EDNA_RESULT = T.StructType(
    [
        *[f for f in EDNA_KEY_FIELDS if f.name not in HABITAT_FLAGS],
        T.StructField("target_gene", T.StringType()), T.StructField("reads", T.LongType()), T.StructField("asvs", T.LongType()), T.StructField("source_dna", T.BooleanType()),
    ]
)


def _edna_sums(spark: SparkSession, out: str) -> RunningSums:
    return RunningSums(spark, out, [*EDNA_KEY_FIELDS, T.StructField("target_gene", T.StringType()), SEQUENCE_FIELD])


def edna_species_of(sums: DataFrame) -> DataFrame:
    """eDNA species per site, as the batch job gives them, from partial sums per gene and sequence variant."""
    groups = sums.groupBy(*EDNA_KEYS).agg(
        F.array_join(F.array_sort(F.collect_set("target_gene")), ";").alias("target_gene"),
        total_or_null().alias("reads"),
        count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"),
    )
    return groups.select(*dt.SPECIES_KEYS, "target_gene", "reads", "asvs", F.lit(True).alias("source_dna"))


def edna_species_stream(
    spark: SparkSession, source: str, sequences: DataFrame, register: DataFrame, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Keep the eDNA species table up to date until every present file is processed; it is published anew after each batch.

    Detections are joined with their sequence records and resolved against the register (both static) as they arrive.
    """
    sums = _edna_sums(spark, out)

    def add(batch: DataFrame, number: int) -> None:
        species = dt.species_detections(tx.resolve_taxonomy(with_sequences(batch, sequences), register, check=False))
        sums.add(number, species.groupBy(*EDNA_KEYS, "target_gene", "DNA_sequence").agg(*known_sums()), result=edna_species_of)

    rows = dt.clean_detections(detection_stream(spark, source, max_files_per_trigger)).select(*EDNA_INPUT)
    for_each_batch(rows, add, checkpoint)


def read_edna_species(spark: SparkSession, out: str) -> DataFrame:
    """The eDNA species table as of the last finished batch."""
    return _edna_sums(spark, out).read_result(EDNA_RESULT)


# ---- daily sampling ----------------------------------------------------------------------


def _daily_sums(spark: SparkSession, out: str) -> RunningSums:
    return RunningSums(spark, out, [SITE_FIELD, T.StructField("day", T.DateType()), T.StructField("materialSampleID", T.StringType())])


def daily_sampling_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep rows and reads per site, UTC day and sample, late rows included."""
    rows = dt.clean_detections(detection_stream(spark, source, max_files_per_trigger)).where(F.col("eventDate").isNotNull())
    sums = _daily_sums(spark, out)
    for_each_batch(rows, lambda batch, number: sums.add(number, batch.groupBy("site", utc_day("eventDate").alias("day"), "materialSampleID").agg(*known_sums())), checkpoint)


def read_daily_sampling(spark: SparkSession, out: str) -> DataFrame:
    """Samples, detections and reads per site and UTC day."""
    return _daily_sums(spark, out).read().groupBy("site", "day").agg(
        F.count_distinct("materialSampleID").alias("samples"), F.sum("n").alias("detections"), F.coalesce(F.sum("sum_q"), F.lit(0).cast("bigint")).alias("reads")
    )


# ---- deliveries ----------------------------------------------------------------------------

PRIMER_FIELD = T.StructField("pcr_primer_name_forward", T.StringType())
DELIVERED_FIELDS = [SITE_FIELD, T.StructField("occurrenceID", T.StringType()), T.StructField("organismQuantity", T.LongType()), SEQUENCE_FIELD, PRIMER_FIELD, T.StructField("kind", T.StringType())]
MARKER_KEYS = [SITE_FIELD, PRIMER_FIELD, SEQUENCE_FIELD]


def _of_ids(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` whose id is among those of ``others``, null like any other; a small ``others`` does not shuffle ``rows``."""
    ids = broadcast_if_small(others.select(F.col("occurrenceID").alias("_id")).distinct())
    return rows.join(ids, rows["occurrenceID"].eqNullSafe(ids["_id"]), "left_semi")


def delivered_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What the rows of newly delivered files add to the sums per site, primer and variant, given all earlier rows.

    New detections pair with all records of their id. New records also pair with earlier detections; those that had no record
    until now leave the group without a primer, as a negative count.
    """
    kept = ["site", "occurrenceID", "organismQuantity"]
    fields = ["occurrenceID", F.lit(None).cast("string").alias("target_gene"), "DNA_sequence", "pcr_primer_name_forward"]
    detections, records = (new.where(F.col("kind") == k) for k in ("occurrence", "dna"))
    earlier, known = _of_ids(old.where(F.col("kind") == "occurrence"), records).select(*kept), old.where(F.col("kind") == "dna")
    arrived = dt.attach_sequences(detections.select(*kept), _of_ids(known, detections).unionByName(records).select(*fields))
    completed = dt.attach_sequences(earlier, records.select(*fields))
    had_one = _of_ids(known, records).select(F.col("occurrenceID").alias("_id")).distinct()
    waited = earlier.join(had_one, earlier["occurrenceID"].eqNullSafe(had_one["_id"]), "left_anti")
    no_text = F.lit(None).cast("string")
    left = waited.select("site", no_text.alias("pcr_primer_name_forward"), no_text.alias("DNA_sequence"), "organismQuantity", F.lit(-1).alias("sign"))
    keys = [f.name for f in MARKER_KEYS]
    pairs = arrived.unionByName(completed).select(*keys, "organismQuantity", F.lit(1).alias("sign")).unionByName(left)
    q = F.col("organismQuantity")
    return pairs.groupBy(*keys).agg(
        F.sum(q * F.col("sign")).cast("bigint").alias("sum_q"), F.coalesce(F.sum(F.when(q.isNotNull(), F.col("sign"))), F.lit(0)).cast("bigint").alias("n_q"), F.sum("sign").cast("bigint").alias("n")
    )


def _delivered(spark: SparkSession, out: str) -> tuple[RunningSums, RunningSums]:
    return RunningSums(spark, f"{out}/rows", DELIVERED_FIELDS, summed=False), RunningSums(spark, f"{out}/sums", MARKER_KEYS)


def delivered_markers_stream(files: DataFrame, out: str, checkpoint: str) -> None:
    """Take in a stream of delivered files (``path``, ``content``): their detections and sequence records, in whatever order they arrive."""
    names = [f.name for f in DELIVERED_FIELDS]
    rows, sums = _delivered(files.sparkSession, out)

    def add(batch: DataFrame, number: int) -> None:
        known = dl.with_file_kind(batch)
        new = dl.delivered_rows(known, "occurrence").unionByName(dl.delivered_rows(known, "dna"), allowMissingColumns=True).select(*names).persist()
        sums.add(number, delivered_changes(new, rows.read(before=number)))
        rows.add(number, new)
        new.unpersist()

    for_each_batch(files, add, checkpoint)


def read_delivered_markers(spark: SparkSession, out: str) -> DataFrame:
    """Reads and distinct variants per site and forward primer; detections without a sequence record so far have a null primer."""
    variants = _delivered(spark, out)[1].read().groupBy(*[f.name for f in MARKER_KEYS]).agg(*[F.sum(c).alias(c) for c in ("sum_q", "n_q", "n")])
    return variants.where("n > 0").groupBy("site", "pcr_primer_name_forward").agg(total_or_null().alias("reads"), count_distinct_with_null(F.col("DNA_sequence")).alias("asvs"))


# ---- overdue sequence files --------------------------------------------------------------------

FILE_STATE = [T.StructField("path", T.StringType()), T.StructField("site", T.StringType()), T.StructField("delivered_at", T.TimestampType()), T.StructField("detections", T.LongType())]
OVERDUE_FIELDS = [*FILE_STATE[:3], T.StructField("due_at", T.TimestampType()), T.StructField("arrived_at", T.TimestampType()), FILE_STATE[3]]
DAY_MICROS = 86_400_000_000


def overdue_files(files: DataFrame, days: int = 30) -> DataFrame:
    """Detection files whose sequence file had not come ``days`` days later, among all files delivered so far.

    The latest delivery is the clock: a file is overdue once anything is delivered after its due time. ``arrived_at`` tells when
    the sequence file came after all. ``files`` has one row per file, with ``detections`` for detection files only.
    """
    now = files.agg(F.max(F.unix_micros("delivered_at"))).first()[0]
    due = F.timestamp_micros(F.unix_micros("delivered_at") + F.lit(days * DAY_MICROS))
    wanted = F.regexp_replace("path", r"_Occurrence\.tsv$", "_DNADerivedData.tsv")
    waiting = files.where(F.col("detections").isNotNull()).withColumns({"due_at": due, "_wanted": wanted}).where(F.unix_micros("due_at") < F.lit(now))
    arrived = files.select(F.col("path").alias("_wanted"), F.col("delivered_at").alias("arrived_at"))
    late = waiting.join(arrived, "_wanted", "left").where(F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at")))
    return late.select(*[f.name for f in OVERDUE_FIELDS])


def overdue_files_stream(files: DataFrame, out: str, checkpoint: str, days: int = 30) -> None:
    """Follow a stream of delivered files (``path``, ``delivered_at``, ``content``) and publish the overdue ones after each batch.

    One small row per file is kept, so files may arrive in any order and none is ever too late to count.
    """
    known = RunningSums(files.sparkSession, out, FILE_STATE, summed=False)

    def add(batch: DataFrame, number: int) -> None:
        kinds = dl.with_file_kind(batch.select("path")).where(F.col("kind") == "occurrence").select("path", "site")
        counted = batch.select("path", "delivered_at", F.greatest(F.size(dl.tsv_lines()) - 1, F.lit(0)).cast("bigint").alias("_rows")).join(kinds.withColumn("_kind", F.lit(True)), "path", "left")
        known.add(number, counted.select("path", "site", "delivered_at", F.when(F.col("_kind"), F.col("_rows")).alias("detections")), result=lambda rows: overdue_files(rows, days))

    for_each_batch(files, add, checkpoint)


def read_overdue_files(spark: SparkSession, out: str) -> DataFrame:
    """The overdue files as of the last finished batch."""
    return RunningSums(spark, out, FILE_STATE, summed=False).read_result(T.StructType(OVERDUE_FIELDS))
