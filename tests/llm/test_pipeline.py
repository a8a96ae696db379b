"""The corpus pipeline on small made-up documents: each stage's decision takes effect, clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"aa": "the with them that this there other weather".split(), "bb": "und der die das nicht schule zwischen".split()}


def made_docs() -> list[tuple]:
    rng = random.Random(8)
    text = lambda lang: " ".join(w + rng.choice("aeiou") for w in rng.choices(WORDS[lang], k=80))
    docs = [(i, text(lang), lang, "s", 1) for i, lang in enumerate(["aa", "bb"] * 30)]
    return docs + [(100, docs[3][1], "bb", "s", 1), (101, "12 34", "aa", "s", 1), (102, None, None, None, None), (103, text("aa") + " one two three four five six seven eight nine ten", "aa", "s", 1), (104, text("aa") + " ann@host.example", "aa", "s", 1)]


def test_stages(spark, scratch):
    tables = f"{scratch}/tables"
    docs = spark.createDataFrame(made_docs(), "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, "One two three four five six seven eight nine ten.")], "item_id bigint, text string").write.parquet(f"{tables}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{scratch}/{name}")
        after = spark.read.parquet(f"{scratch}/{name}")
        assert after.columns == docs.columns
        docs = after
        kept.append({r["doc_id"] for r in docs.collect()})
    clean = {*range(60), 104}
    assert kept == [clean | {100, 103}, clean | {103}, clean, clean]
    assert docs.where("text LIKE '%[EMAIL]%'").count() == 1 and docs.where("n_chars <> length(text)").count() == 0
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == clean


def test_empty_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "one two")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_documents_without_any_language_label_stay(spark, scratch):
    docs = spark.createDataFrame([(i, f"text number {i}", None, "s", 13) for i in range(5)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.count() == 5
