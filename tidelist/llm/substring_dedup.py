"""Removal of passages that occur more than once, by hashing windows of words around anchors.

Every document is cut into phrases. A phrase is a run of neighbouring windows (of ``window`` words each) that share an
anchor: of all short word groups in a window, the one with the least hash. Wherever a passage recurs, its inner phrases
recur too. Phrases are grouped by anchor and hash and counted, so a long copy is found by a few phrases and not by each
of its windows.

At the ends of a copy, phrases have an anchor in common with others but not all their words. There each window is
counted by itself. So a window counts as a duplicate exactly if its words also start anywhere else, in the same document
or another. Neighbouring duplicates are joined to one span, even if their copies lie in different documents.

Phrases and windows are compared by anchor and a second 64-bit hash over all their words.

Defined results: a null text has no words. Texts of fewer words than a window stay whole. Repeated rows are each
other's copies, so all their words go if they are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelist.plans.tables_io import materialize

ANCHOR_WORDS = 8
BASE = 0x9E3779B97F4A7C15
MARKS = "array<struct<start:int,n:int,found:boolean,look:boolean>>"


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to ``n`` of ``base``, modulo two to the 64th."""
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def split_words(text: str | None) -> list[bytes]:
    """Words between spaces and control white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@dataclass
class Phrases:
    """The phrases of one document, in order: first window, number of windows, anchor and hash of all words."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    words: np.ndarray
    window_words: np.ndarray  # a hash for each window


def parse_phrases(words: list[bytes], window: int) -> Phrases | None:
    """Cut a document into phrases; none if it is shorter than a window."""
    if len(words) < window:
        return None
    hashes = _mix(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASE, len(words))[:-1], out=total[1:])
    back = _powers(pow(BASE, -1, 1 << 64), len(words))

    def run(start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mix((total[end] - total[start]) * back[start])

    k = min(ANCHOR_WORDS, window)
    groups = run(slice(0, len(words) - k + 1), slice(k, None))
    least = np.lib.stride_tricks.sliding_window_view(groups, window - k + 1).argmin(1)
    place = least + np.arange(len(least))
    start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    n = np.diff(np.append(start, len(place)))
    return Phrases(start, n, groups[place[start]], run(start, start + n - 1 + window), run(slice(0, len(place)), slice(window, None)))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _phrase_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, p) for i, t in enumerate(batch.column("text")) if (p := parse_phrases(split_words(t.as_py()), window))]
            if found:
                at = pa.array(np.repeat([i for i, _ in found], [len(p.start) for _, p in found]))
                columns = [np.concatenate([getattr(p, c) for _, p in found]) for c in ("start", "n", "anchor", "words")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("r1").take(at), batch.column("r2").take(at), *(pa.array(c.astype(np.int32)) for c in columns[:2]), *map(_signed, columns[2:])],
                    ["r1", "r2", "start", "n", "anchor", "words"],
                )

    return rows


def _window_rows(window: int):
    """The windows of phrases to look into, each with its anchor and hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, starts, anchors, hashes = [], [], [], []
            for i, (text, marks) in enumerate(zip(batch.column("text"), batch.column("marks"))):
                p = parse_phrases(split_words(text.as_py()), window)
                look = np.isin(p.start, [m["start"] for m in marks.as_py() if m["look"]])
                wide = np.repeat(look, p.n)
                starts.append(np.flatnonzero(wide))
                anchors.append(np.repeat(p.anchor, p.n)[wide])
                hashes.append(p.window_words[wide])
                at.append(np.full(len(starts[-1]), i))
            take = pa.array(np.concatenate(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("r1").take(take), batch.column("r2").take(take), pa.array(np.concatenate(starts).astype(np.int32)), _signed(np.concatenate(anchors)), _signed(np.concatenate(hashes))],
                ["r1", "r2", "start", "anchor", "words"],
            )

    return rows


def duplicate_spans(marks: list[dict] | None, windows: list[int] | None, window: int) -> list[tuple[int, int]]:
    """Word spans (end exclusive) of one document: found phrases, joined with duplicate windows at their ends."""
    runs = [(m["start"], m["start"] + m["n"] - 1 + window) for m in marks or () if m["found"]] + [(s, s + window) for s in windows or ()]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _removal(window: int):
    result = "struct<n_words:bigint,n_removed:bigint,spans:array<struct<start:int,end:int>>,kept:string>"

    @F.arrow_udf(result)
    def remove(texts: pa.Array, marks: pa.Array, windows: pa.Array) -> pa.Array:
        out = []
        for text, mark, dup in zip(texts, marks, windows):
            words = split_words(text.as_py())
            spans = duplicate_spans(mark.as_py(), dup.as_py(), window)
            kept, at = [], 0
            for start, end in spans:
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "spans": [{"start": a, "end": b} for a, b in spans], "kept": b" ".join(kept).decode("utf-8", "surrogatepass")})
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", span), ("kept", pa.string())]))

    return remove


def _marked_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases whose anchor recurs, marked ``found`` if all their words recur, and ``look`` if their windows must be looked up.

    Of phrases that are equal, one stands for all when other phrases around the same anchor are looked into. The counts are
    written before they are joined: Spark can then split a join on an anchor that very many documents share.
    """
    spark = phrases.sparkSession
    place = F.xxhash64("r1", "r2", "start")
    anchors = materialize(spark, phrases.groupBy("anchor").agg(F.count(F.lit(1)).alias("all")).where("all > 1").select("anchor"), "shared-anchors")
    shared = materialize(spark, phrases.join(anchors, "anchor"), "shared-phrases")
    equal = materialize(spark, shared.groupBy("anchor", "words").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")), "equal-phrases")
    lone = materialize(spark, equal.where("copies = 1").select("anchor").distinct(), "lone-anchors").withColumn("lone", F.lit(True))
    return shared.join(equal, ["anchor", "words"]).join(lone, "anchor", "left").select(
        "r1", "r2", "start", "n", (F.col("copies") > 1).alias("found"), F.coalesce(F.col("lone") & (place == F.col("first")), F.lit(False)).alias("look")
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Take out every word that lies in a run of ``window`` words that also starts anywhere else.

    Returns ``key``, ``n_words``, ``n_removed``, ``spans`` (removed words: start, and end exclusive) and ``kept`` (the
    other words, joined by spaces). All copies of a passage go, judged on the input.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(key, text).alias("r1"), F.hash(text, key).alias("r2"), F.col(key).alias("key"), F.col(text).alias("text"))
    phrases = rows.select("r1", "r2", "text").mapInArrow(_phrase_rows(window), "r1 bigint, r2 int, start int, n int, anchor bigint, words bigint")
    marked = _marked_phrases(materialize(spark, phrases, "phrases"))
    marks = marked.groupBy("r1", "r2").agg(F.collect_list(F.struct("start", "n", "found", "look")).cast(MARKS).alias("marks"))
    parsed = materialize(spark, rows.join(marks, ["r1", "r2"], "left"), "parsed")
    edges = F.coalesce(F.exists("marks", lambda m: m["look"]), F.lit(False))
    windows = materialize(
        spark, parsed.where(edges).select("r1", "r2", "text", "marks").mapInArrow(_window_rows(window), "r1 bigint, r2 int, start int, anchor bigint, words bigint"), "edge-windows"
    )
    again = windows.groupBy("anchor", "words").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("anchor", "words")
    starts = windows.join(again, ["anchor", "words"]).groupBy("r1", "r2").agg(F.collect_set("start").alias("windows"))
    whole = parsed.where(~edges).withColumn("windows", F.lit(None).cast("array<int>"))
    both = whole.unionByName(parsed.where(edges).join(starts, ["r1", "r2"], "left"))
    return both.select(F.col("key").alias(key), _removal(window)("text", "marks", "windows").alias("r")).select(key, "r.n_words", "r.n_removed", "r.spans", "r.kept")
