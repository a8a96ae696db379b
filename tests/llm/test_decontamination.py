"""Benchmark matches against a plain search, near matches, and odd rows."""

from __future__ import annotations

import random
import re

from tidelist.llm.decontamination import WORD as WORD_PATTERN
from tidelist.llm.decontamination import contamination, without_contaminated, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, n):
    passages = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(1, len(w) - n + 1)) if w else ():
            passages.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for key, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for p, held in passages.items():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i : i + len(p)]) == p:
                    hit.update(range(i, i + len(p)))
                    found |= held
        out.append((key, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_equals_a_plain_search(spark):
    rng = random.Random(2)
    words = ["Alpha", "beta", "ÄPFEL", "delta-9", "e", "the", "the"]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(12)] + [(12, ""), (13, None), (3, "the"), (14, "unseen the")]
    docs = [(i, ", ".join(rng.choices(words, k=rng.randint(0, 80)))) for i in range(40)] + [(50, None), (None, "the beta e the"), (51, "the " * 5000)]
    train = spark.createDataFrame(docs, "doc_id int, text string")
    test = spark.createDataFrame(items, "item_id int, text string")
    got = contamination(train, test, n=4).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=repr) == plain(docs, items, 4)


def test_separators_are_single_characters(spark):
    """A range in the pattern makes splitting texts several times slower."""
    text = "".join(f"Ab9{chr(c)}ñ中" for c in range(0x80)) + " \x80x\U0001F600"
    (row,) = spark.createDataFrame([(text,)], "text string").select(words("text").alias("w")).collect()
    assert [w.lower() for w in row["w"]] == plain_words(text)
    assert "-" not in WORD_PATTERN


def test_near_matches_count_apart(spark):
    train = spark.createDataFrame([(1, "one two four three five"), (2, "one two three four five"), (3, "one two x x x x x x x x x three four")], "doc_id int, text string")
    test = spark.createDataFrame([(7, "two three four")], "item_id int, text string")
    got = {r["doc_id"]: (r["n_hit"], r["n_near"]) for r in contamination(train, test, n=3, slop=2).collect()}
    assert got == {1: (0, 1), 2: (3, 0), 3: (0, 0)}


def test_clean_rows_stay_with_all_columns(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, None, "y"), (3, "a b c", None)]
    train = spark.createDataFrame(rows, "doc_id int, text string, item_id string")
    test = spark.createDataFrame([(1, "b c d")], "item_id int, text string")
    kept = without_contaminated(train, test, n=3)
    assert kept.columns == train.columns and sorted(map(tuple, kept.collect())) == [(2, None, "y"), (3, "a b c", None)]
    assert without_contaminated(train.limit(0), test, n=3).count() == 0
    assert without_contaminated(train, test.limit(0), n=3).count() == 4


def test_short_items_remove_nothing(spark):
    train = spark.createDataFrame([(1, "the cat sat"), (2, "so a b c d e f g h it is"), (3, "a b c d e f g")], "doc_id int, text string")
    test = spark.createDataFrame([(1, "The"), (2, "cat sat"), (3, "a b c d e f g"), (4, "a b c d e f g h")], "item_id int, text string")
    assert sorted(r["doc_id"] for r in without_contaminated(train, test).collect()) == [1, 3]
    assert {r["doc_id"]: r["items"] for r in contamination(train, test).collect()} == {1: ["1", "2"], 2: ["3", "4"], 3: ["3"]}
