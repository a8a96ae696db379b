"""Benchmark passages in training documents, found with a positional inverted index.

A test item's passages are its runs of ``n`` words (a shorter item is one passage). For each passage the
rarest of its words in the training corpus is its entry term. The index stores one posting for every place in the
corpus where an entry term stands: document, position, and the words around it. A document's words lie
together, so the postings of a passage's other terms, shifted by their offsets, are read off around that
position. A passage with a word that the corpus lacks is dropped before the index is built.

Two kinds of match come out: ``exact`` ones hold the passage word by word, the others (proximity) hold
all its words near the entry term, in any order.

Words are runs of letters and digits of any script; only A to Z are lower-cased.

Defined results: a null or empty text has no words, so it is neither a passage nor hit. Repeated rows each get
their own equal result. An item repeated in the test table counts once.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelist.operators.common import broadcast_if_small
from tidelist.plans.tables_io import materialize

# Each separator is listed by itself: Java looks single characters up in a table, but tests ranges one after the other.
WORD = "[^" + "".join(f"\\x{c:02X}" for c in range(0x80) if not chr(c).isalnum()) + "]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERMS_AT_ONCE = 1_000_000


def words(text: str) -> Column:
    """The words of a text as they are written; none for null."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case; other letters stay."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, UPPER.lower()))


def _row(key: str, text: str) -> Column:
    """Identifies a row by its key and text; equal rows share it."""
    return F.struct(F.xxhash64(key, text).alias("h"), F.hash(text, key).alias("g"))


def test_passages(test: DataFrame, key: str, text: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Distinct passages (``passage_id``, ``passage``: array of words) and which items hold them (``passage_id``, ``item``)."""
    spark = test.sparkSession
    listed = test.select(F.col(key).alias("item"), F.transform(words(text), lower_ascii).alias("w")).where(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - n + 1, F.lit(1))))
    held = listed.select("item", "w", starts.alias("at")).select("item", F.slice("w", F.col("at"), n).alias("passage")).distinct()
    passages = materialize(spark, held.select("passage").distinct().withColumn("passage_id", F.monotonically_increasing_id()), "passages")
    return passages, materialize(spark, held.join(broadcast_if_small(passages), "passage").select("passage_id", "item"), "passage-items")


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """``terms`` in blocks that are small enough to send to every executor."""
    n = max(1, ceil(terms.count() / TERMS_AT_ONCE))
    return [broadcast_if_small(terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == b) if n > 1 else terms) for b in range(n)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def entry_terms(train: DataFrame, text: str, passages: DataFrame) -> DataFrame:
    """Each passage that could occur, with its rarest word in the corpus: adds ``term`` and ``offset``."""
    spark = train.sparkSession
    placed = passages.select("passage_id", F.posexplode("passage").alias("offset", "term"))
    terms = materialize(spark, placed.select("term").distinct(), "test-terms")
    spoken = train.select(F.explode_outer(words(text)).alias("word")).select(lower_ascii(F.col("word")).alias("term"))
    counts = materialize(spark, _union([spoken.join(t, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")) for t in _blocks(terms)]), "term-counts")
    rarest = placed.join(broadcast_if_small(counts), "term").groupBy("passage_id").agg(F.min(F.struct("n", "offset", "term")).alias("r"), F.count(F.lit(1)).alias("known"))
    found = passages.join(rarest, "passage_id").where(F.col("known") == F.size("passage"))
    return materialize(spark, found.select("passage_id", "passage", F.col("r.term").alias("term"), F.col("r.offset").alias("offset")), "entry-terms")


def positional_index(train: DataFrame, key: str, text: str, terms: DataFrame, reach: int) -> DataFrame:
    """Stored postings of ``terms``: ``row``, ``term``, ``at`` (position), ``lead`` (words before it in ``around``) and ``around``.

    The outer form of explode keeps Spark from splitting every text a second time, to see whether it has words.
    """
    spoken = train.select(_row(key, text).alias("row"), words(text).alias("w")).select("row", "w", F.posexplode_outer("w").alias("at", "word"))
    lead = F.least(F.col("at"), F.lit(reach))
    postings = [
        spoken.join(t, lower_ascii(F.col("word")) == t["term"]).select(
            "row", "term", "at", lead.alias("lead"), F.transform(F.slice("w", F.col("at") - lead + 1, lead + reach + 1), lower_ascii).alias("around")
        )
        for t in _blocks(terms)
    ]
    return materialize(train.sparkSession, _union(postings), "postings")


def passage_matches(train: DataFrame, test: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", n: int = 10, slop: int = 3) -> tuple[DataFrame, DataFrame]:
    """Matches (``row``, ``passage_id``, ``start``, ``length``, ``exact``) and the items of each passage.

    ``slop``: how many words further than a passage reaches its words may lie in a proximity match.
    """
    passages, items = test_passages(test, item, item_text, n)
    entries = entry_terms(train, text, passages)
    terms = materialize(train.sparkSession, entries.select("term").distinct(), "index-terms")
    index = positional_index(train, key, text, terms, n - 1 + slop)
    first = F.col("lead") - F.col("offset")
    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("passage")) == F.col("passage"))
    near = F.size(F.array_except("passage", "around")) == 0
    entries = entries.withColumnRenamed("term", "entry")
    matches = index.join(broadcast_if_small(entries), (F.col("term") == F.col("entry")) & (exact | near))
    found = matches.select("row", "passage_id", (F.col("at") - F.col("offset")).alias("start"), F.size("passage").alias("length"), exact.alias("exact"))
    return materialize(train.sparkSession, found, "matches"), items


def contamination(train: DataFrame, test: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", n: int = 10, slop: int = 3) -> DataFrame:
    """Per training row: ``key``, ``n_words``, ``n_hit`` (words inside exact matches), ``n_near`` (passages
    found by proximity only), ``items`` (sorted ids, as text, of items with exact matches) and ``n_items``."""
    matches, items = passage_matches(train, test, key, text, item, item_text, n, slop)
    exact = matches.where("exact")
    spans = exact.groupBy("row", "start").agg((F.col("start") + F.max("length")).alias("end"))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    hit = spans.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = exact.select("row", "passage_id").distinct().join(broadcast_if_small(items), "passage_id").select("row", "item").distinct()
    listed = named.groupBy("row").agg(F.count(F.lit(1)).alias("n_items"), F.array_sort(F.collect_list(F.col("item").cast("string"))).alias("items"))
    near = matches.groupBy("row", "passage_id").agg(F.max("exact").alias("exact")).where("NOT exact").groupBy("row").agg(F.count(F.lit(1)).alias("n_near"))
    rows = train.select(F.col(key).alias(key), _row(key, text).alias("row"), F.size(words(text)).cast("bigint").alias("n_words"))
    zero = F.lit(0).cast("bigint")
    return rows.join(hit, "row", "left").join(listed, "row", "left").join(near, "row", "left").select(
        key, "n_words", F.coalesce("n_hit", zero).alias("n_hit"), F.coalesce("n_near", zero).alias("n_near"),
        F.coalesce("n_items", zero).alias("n_items"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(train: DataFrame, test: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", n: int = 10, shortest: int = 8) -> DataFrame:
    """The rows of ``train`` that hold no passage of ``test`` word by word, with all their columns.

    An item of fewer than ``n`` words is one passage if it has at least ``shortest`` words. Still shorter ones are common
    phrases that clean texts hold too, so they remove nothing.
    """
    telling = test.where(F.size(words(item_text)) >= min(shortest, n))
    matches, _ = passage_matches(train, telling, key, text, item, item_text, n, slop=0)
    hit = materialize(train.sparkSession, matches.where("exact").select(F.col("row").alias("_hit")).distinct(), "contaminated")
    return train.join(broadcast_if_small(hit), _row(key, text) == F.col("_hit"), "left_anti")
