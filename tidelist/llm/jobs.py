"""Corpus jobs: each applies one operator to a whole table and returns one row per document, piece or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelist.llm.decontamination import contamination
from tidelist.llm.embedding_dedup import near_duplicate_vectors
from tidelist.llm.language_id import fit_language_model, identify_language
from tidelist.llm.mixing import mix_sources
from tidelist.llm.packing import pack_documents
from tidelist.llm.pii import KINDS, personal_data
from tidelist.llm.quality import fit_rule_ensemble, with_statistics
from tidelist.llm.sharding import assign_shards
from tidelist.llm.simhash_dedup import near_duplicate_groups
from tidelist.llm.substring_dedup import remove_repeated_passages
from tidelist.llm.token_files import read_token_files, write_token_files
from tidelist.operators.common import broadcast_if_small
from tidelist.plans.tables_io import materialize
from tidelist.session import new_work_dir

SHARDS = 24
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)  # by source name, repeating
QUALITY_WEIGHTS = (0.5, 2.0)  # of documents labelled bad and good; others weigh 1


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), identify_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, three differing bits at most."""
    found = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to token files and read back: place, length and checksum of each document."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document among 24 equal ones, its slot there, and its shard if there were one more."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(utf8) + 8).cast("bigint").alias("size"), F.crc32(utf8).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", [1.0] * SHARDS, added=1.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur more than once."""
    found = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of sure spans by kind, their checksum, and all spans."""

    def joined(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    found = personal_data(_table(spark, tables_dir, "documents")).withColumn("sure", F.filter("spans", lambda s: s["sure"]))
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(joined(F.col("sure")).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    docs = materialize(spark, with_statistics(_table(spark, tables_dir, "documents")).select("doc_id", "statistics"), "text-statistics")
    labelled = docs.join(_table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id").where(_fold(3) != 1)
    score = fit_rule_ensemble(labelled, "quality").score()
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix of 150% of all words takes from every document; good documents come first more often."""

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS)))

    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", words.alias("size"))
    weights = _table(spark, tables_dir, "labels").select("doc_id", F.get(F.array(*map(F.lit, QUALITY_WEIGHTS)), F.col("quality")).alias("quality"))
    weighed = docs.join(broadcast_if_small(weights), "doc_id", "left")
    return mix_sources(weighed, weigh, share=1.5, most_epochs=2.0, quality="quality").select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
