"""SimHash groups against a comparison of all pairs; keys of the code; odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidelist.llm.components import _to_least, connected_components
from tidelist.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, segment_keys, simhash


def plain_simhash(text: str, n: int = 3) -> int:
    words = text.split()
    runs = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_equals_the_plain_sum():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 7, 400):
        text = " ".join(rng.choices(["rot", "grün", "blau", "x"], k=n))
        assert simhash(text, 3) & (2**64 - 1) == plain_simhash(text)
    assert simhash("ABC Äb", 3) == simhash("abc Äb", 3) != simhash("abc äb", 3)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**63), 2**63, 400, np.int64)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(1, 4, 400)]
    b = (a.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
    one, many = segment_keys(a, False), segment_keys(b, True)
    left, right = set(zip(*map(np.ndarray.tolist, one))), set(zip(*map(np.ndarray.tolist, many)))
    assert {row for row, _ in left & right} == set(range(400))


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_links_equal_a_comparison_of_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(30)]
    made = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    prints = [(int(np.uint64(f).view(np.int64)), i) for i, f in enumerate(sorted(made))]
    links = fingerprint_links(spark.createDataFrame(prints, "fp bigint, node bigint"), max_bits).collect()
    expected = {(i, j) for i, (a, x) in enumerate(zip(sorted(made), prints)) for j, b in enumerate(sorted(made)) if i < j and (a ^ b).bit_count() <= max_bits}
    assert len(links) == len(expected)
    assert {tuple(sorted((r["a"], r["b"]))) for r in links} == expected


def test_components_of_a_long_path_a_star_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, None), (100, 101)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}


def test_odd_rows(spark):
    long = "one two three four five " * 3000
    rows = [(5, "same text here now", 1), (2, "same text here now", 2), (9, None, 3), (8, "", 4), (4, long, 5), (4, long, 5), (None, "quite another thing altogether", 6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(docs).collect())
    assert got == [(0, None), (2, 2), (4, 4), (4, 4), (5, 2), (8, 8), (9, 8)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert near_duplicate_groups(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_row_without_a_key_connects_its_neighbours(spark):
    rng = random.Random(5)
    text = rng.choices(["rot", "blau", "grau", "x", "y", "z"], k=400)
    steps = [" ".join(text)]
    for i in range(60):
        text[i * 6] = f"w{i}"
        steps.append(" ".join(text))
    prints = [simhash(t, 3) & (2**64 - 1) for t in steps]
    near = lambda i, j: 0 < (prints[i] ^ prints[j]).bit_count() <= 3
    a, b, c = next((i, j, k) for i in range(61) for j in range(i, 61) for k in range(j, 61) if near(i, j) and near(j, k) and (prints[i] ^ prints[k]).bit_count() > 3)
    docs = spark.createDataFrame([(9, steps[a]), (None, steps[b]), (4, steps[c])], "doc_id int, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()} == {9: 4, None: 4, 4: 4}


def test_keys_of_fingerprints_are_never_broadcast(spark):
    prints = spark.range(200).select(F.xxhash64("id").alias("fp"), F.col("id").alias("node"))
    assert "BroadcastHashJoin" not in fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()


def test_tables_that_grow_with_the_texts_are_never_broadcast(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("number "), "id").alias("text"))
    assert "BroadcastHashJoin" not in plan(near_duplicate_groups(docs))
    edges = spark.range(50).select(F.col("id").alias("b"), (F.col("id") + 1).alias("a"))
    assert not any("BroadcastHashJoin" in plan(_to_least(edges, larger, few=False)) for larger in (True, False))


def test_components_of_many_edges_equal_those_of_few(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 160)], "a bigint, b bigint")
    few = sorted(connected_components(edges).collect())
    monkeypatch.setattr("tidelist.llm.components.FEW_EDGES", 0)
    assert sorted(connected_components(edges).collect()) == few
