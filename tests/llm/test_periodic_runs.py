"""Runs equal those of a plain search over all starts and periods; kept words follow from them."""

from __future__ import annotations

import random

import numpy as np

from tidelist.llm.periodic_runs import collapse_runs, find_runs, strongest_run


def plain_runs(words: list, min_repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for p in range(1, n // min_repeats + 1):
        start = 0
        while start + p < n:
            end = start + p
            while end < n and words[end] == words[end - p]:
                end += 1
            if end - start >= max(min_words, min_repeats * p):
                found.setdefault((start, end - start), p)
            start = max(start + 1, end - p + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    texts = []
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            some = [rng.randrange(4) for _ in range(rng.randrange(1, 7))]
            words += some * rng.randrange(1, 9) + some[: rng.randrange(len(some) + 1)]
        texts.append(words)
    for least, size in ((4, 6), (3, 1), (5, 12)):
        got = find_runs([np.array(t, np.int64) for t in texts], least, size)
        for text, runs in zip(texts, got):
            assert [tuple(r) for r in runs.tolist()] == sorted(plain_runs(text, least, size), key=lambda r: (r[0], r[2])), text


def test_one_word_a_hundred_thousand_times_and_a_line_with_many_left_words():
    assert find_runs([np.zeros(100_000, np.int64)])[0].tolist() == [[0, 100_000, 1]]
    line = np.arange(8) + 1_000_000
    text = np.concatenate([np.append(i, line) for i in range(5000)])
    assert len(find_runs([text])[0]) == 0


def test_kept_words_odd_rows_and_other_columns(spark):
    rows = [(1, "so  so so\tso so so so it goes", "x"), (1, "a b a b a b a b a", "x"), (None, None, None), (2, "", "y"), (3, "été " * 9 + "fin", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["kept"]) for r in collapse_runs(docs).collect())
    assert got == [(0, 0, [], ""), (1, 9, [(0, 7, 1)], "so it goes"), (1, 9, [(0, 9, 2)], "a b"), (2, 0, [], ""), (3, 10, [(0, 9, 1)], "été fin")]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_is_chosen_by_exact_ratio(spark):
    rows = [(1, [(0, 8, 2), (20, 9, 2), (40, 18, 4)]), (2, []), (3, [(5, 12, 3), (30, 8, 2)])]
    runs = spark.createDataFrame(rows, "id int, runs array<struct<start:bigint,length:bigint,period:bigint>>")
    got = {r[0]: r[1] and tuple(r[1]) for r in runs.select("id", strongest_run("runs")).collect()}
    assert got == {1: (20, 9, 2), 2: None, 3: (5, 12, 3)}
