"""Near-duplicate groups by SimHash fingerprints and Golay codes.

A fingerprint has 64 bits; texts link if theirs differ in few. To find such pairs without comparing all,
each fingerprint is cut up: with three differing bits at most, one of its four 16-bit quarters is equal, and
of the other 48 bits one of two 23-bit segments differs in one bit at most. The binary Golay code splits all
23-bit words among 4096 codewords. One side of the join gives the codeword nearest to its segment, the other
those nearest to its segment and to every word one bit away (six at most), so segments within one bit meet.
Every pair that meets is verified on all 64 bits, and counted at its first common key only.

Defined results: a null or empty text has no words and fingerprint zero. Fewer words than a shingle has
form one shingle. Rows with a null key take part like any other but cannot name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelist.llm.components import connected_components
from tidelist.operators.common import broadcast_if_small
from tidelist.plans.tables_io import materialize

MAX_BITS = 3
BLOCK = 1 << 15
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint: a bit is set if it is in over half the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), BLOCK):
        stop = min(at + BLOCK, len(ends))
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[at:stop], ends[at:stop])), np.uint64, stop - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column = "text", shingle: int = 3) -> Column:
    """Column of fingerprints (bigint; its 64 bits) of whole texts."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text)


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """For the perfect (23, 12) code: check bits of each 12-bit message; per syndrome, the errors that lead to
    the codewords nearest to a word or to its neighbours (six, repeated where fewer)."""
    check = np.arange(4096) << 11
    for bit in range(22, 10, -1):  # division by the generator polynomial
        check = np.where(check >> bit & 1, check ^ (0b101011100011 << (bit - 11)), check)
    one = [1 << i for i in range(23)]
    syndrome = lambda e: int(check[e >> 11] ^ (e & 2047))
    leader = np.zeros(2048, np.int64)
    for i, x in enumerate(one):
        leader[syndrome(x)] = x
        for j, y in enumerate(one[:i]):
            leader[syndrome(x ^ y)] = x ^ y
            for z in one[:j]:
                leader[syndrome(x ^ y ^ z)] = x ^ y ^ z
    near = np.zeros((2048, 6), np.int64)
    for s in range(2048):
        found = list(dict.fromkeys([int(leader[s]), *(int(leader[s ^ syndrome(x)]) ^ x for x in one)]))
        near[s] = (found + found[:1] * 6)[:6]
    return check, near


def segment_keys(fingerprints: np.ndarray, around: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and join keys: tag, equal quarter, codeword number.

    ``around``: also the codewords nearest to the words one bit away.
    """
    check, near = _golay()
    bits = fingerprints.view(np.uint64)
    rows, keys = [], []
    for quarter in range(4):
        same = (bits >> np.uint64(16 * quarter) & np.uint64(0xFFFF)).astype(np.int64)
        rest = np.zeros(len(bits), np.uint64)
        for place, other in enumerate(q for q in range(4) if q != quarter):
            rest |= (bits >> np.uint64(16 * other) & np.uint64(0xFFFF)) << np.uint64(16 * place)
        for half in range(2):
            word = (rest >> np.uint64(23 * half) & np.uint64((1 << 23) - 1)).astype(np.int64)
            errors = near[check[word >> 11] ^ (word & 2047)]
            code = (word[:, None] ^ (errors if around else errors[:, :1])) >> 11
            fresh = np.ones(code.shape, bool)
            fresh[:, 1:] = errors[:, 1 : code.shape[1]] != errors[:, :1]
            row, column = np.nonzero(fresh)
            rows.append(row)
            keys.append((quarter * 2 + half) << 28 | same[row] << 12 | code[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(around: bool):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows, keys = segment_keys(fps, around)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(keys)], batch.schema.names + ["key"])

    return add


def _first_tag(x: str) -> Column:
    """The first tag under which two fingerprints with these differing bits meet."""
    quarter = [f"(shiftrightunsigned({x}, {16 * q}) & 65535L)" for q in range(4)]
    out = None
    for q in reversed(range(4)):
        others = [quarter[o] for o in range(4) if o != q]
        rest = " | ".join(f"shiftleft({o}, {16 * i})" for i, o in enumerate(others))
        tag = F.when(F.expr(f"bit_count(({rest}) & {(1 << 23) - 1}L) <= 1"), 2 * q).otherwise(2 * q + 1)
        out = tag if out is None else F.when(F.expr(f"{quarter[q]} = 0"), tag).otherwise(out)
    return out


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of nodes whose fingerprints differ in ``max_bits`` bits at most, each pair once.

    ``prints``: columns ``fp`` (distinct) and ``node``. Returns ``a`` and ``b``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: beyond that, pairs could lack a common key")
    prints = prints.select("fp", "node")
    left = prints.mapInArrow(_with_keys(False), "fp bigint, node bigint, key bigint").select(F.col("fp").alias("fa"), F.col("node").alias("a"), "key")
    right = prints.mapInArrow(_with_keys(True), "fp bigint, node bigint, key bigint").select(F.col("fp").alias("fb"), F.col("node").alias("b"), F.col("key").alias("near"))
    differ = "(fa ^ fb)"
    # Each fingerprint gives dozens of rows here, which Spark's estimate of their size leaves out: it would broadcast them all.
    return left.join(right.hint("merge"), (F.col("key") == F.col("near")) & F.expr(f"fa < fb AND bit_count({differ}) <= {max_bits}") & (_first_tag(differ) == F.expr("shiftright(key, 28)"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's key, fingerprint (bigint) and the least key of its group: ``key``, ``fingerprint``, ``component_id``.

    Equal fingerprints are one node, so a text with very many copies costs one. Keys must be whole numbers. Rows without
    a key link others too; a group of only such rows has no ``component_id``. The names are written before they are
    joined: Spark can then split the join on a fingerprint that very many rows share. Tables of fingerprints and groups
    grow with the texts and take far more memory than their files, so they are merged, never broadcast through the driver.
    """
    spark = docs.sparkSession
    rows = materialize(spark, docs.select(F.col(key).alias(key), fingerprint(text, shingle).alias("fingerprint")), "simhash")
    prints = materialize(spark, rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(F.col(key).cast("bigint")).alias("least")), "simhash-classes")
    groups = connected_components(fingerprint_links(prints.withColumn("node", F.col("fp")), max_bits))
    linked = materialize(spark, prints.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp"), "simhash-linked")
    first = materialize(spark, linked.groupBy("component").agg(F.min("least").alias("component_id")), "simhash-groups")
    named = prints.join(linked.join(first.hint("merge"), "component").select("fp", "component_id").hint("merge"), "fp", "left")
    named = materialize(spark, named.select(F.col("fp").alias("fingerprint"), F.coalesce("component_id", "least").alias("component_id")), "simhash-named")
    return rows.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, with all columns of ``docs``. Repeated rows and keys are told apart by place."""
    spark = docs.sparkSession
    placed = materialize(spark, docs.withColumn("_place", F.monotonically_increasing_id()), "placed")
    groups = near_duplicate_groups(placed, "_place", text, shingle, max_bits)
    extra = materialize(spark, groups.where("_place <> component_id").select("_place"), "near-duplicates")
    return placed.join(broadcast_if_small(extra), "_place", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
