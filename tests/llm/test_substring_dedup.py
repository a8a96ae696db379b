"""Removal of repeated passages against a count of all windows; odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidelist.llm.substring_dedup import remove_repeated_passages


def plain(docs, window):
    split = [(key, (text or "").split()) for key, text in docs]
    seen = Counter(tuple(w[i : i + window]) for _, w in split for i in range(len(w) - window + 1))
    out = []
    for key, w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("window", [5, 12, 35])
def test_equals_a_count_of_all_windows(spark, window):
    rng = random.Random(window)
    word = lambda: "".join(rng.choices("abcdé,", k=2))
    text = lambda n: [word() for _ in range(n)]
    passages = [text(n) for n in (window - 1, window, window + 1, 3 * window, 100)]
    docs = []
    for i in range(90):
        parts = [text(rng.randint(0, 40)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            cut = rng.choice([0, 0, 3])
            parts.insert(rng.randint(0, 3), p[cut:])
        docs.append((i, " ".join(w for p in parts for w in p)))
    docs += [(200, None), (201, ""), (202, "la " * 3000), (203, "short"), (203, "short"), (None, docs[4][1]), (4, docs[4][1])]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string").repartition(5), window=window)
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got.collect()), key=repr) == plain(docs, window)


def test_spans_name_the_removed_words(spark):
    shared = " ".join(f"w{i}" for i in range(8))
    docs = spark.createDataFrame([(1, f"a b {shared} c"), (2, f"{shared} d")], "doc_id int, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in remove_repeated_passages(docs, window=6).collect()}
    assert got == {1: [(2, 10)], 2: [(0, 8)]}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
