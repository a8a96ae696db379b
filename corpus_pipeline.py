"""From raw documents to packed training sequences, in five stages.

Each stage takes what the stage before it kept. ``run`` writes every stage's result as Parquet and reads it back, so a
stage that is interrupted starts again from the last written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelist.llm.decontamination import without_contaminated
from tidelist.llm.language_id import fit_language_model, identify_language
from tidelist.llm.packing import pack_documents
from tidelist.llm.pii import redact
from tidelist.llm.simhash_dedup import drop_near_duplicates
from tidelist.session import new_work_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of 1000 from now on.

    Spark reads this setting when a result is written, so it stays after the stage that makes it; ``run`` sets it back at its
    end. Workers and executors keep the memory that their largest batch took from stage to stage.
    """
    spark.conf.set(BATCH_ROWS, "1000")


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the table's own labels teach.

    Without any labels there is nothing to compare with, and all documents stay.
    """
    use_small_batches(spark)
    model = fit_language_model(docs)
    if not model.langs:
        return docs
    language = identify_language(model)
    return docs.withColumn("_language", language).where("_language.accepted").drop("_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: three-word shingles, three differing bits at most."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole item of eight or nine."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; character counts follow."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    use_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, usual = spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            path = new_work_dir(spark, name.replace(" ", "-"))
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return docs
