"""Periodic runs of words: stretches that repeat one passage over and over, as failed crawls and looping generators write.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal) that holds the period ``min_repeats``
times or more and that no neighbouring word extends.

The suffixes of a text are sorted, and the lengths that neighbours have in common form a tree of intervals. It is walked from
the deepest interval up; each interval holds one repeated phrase and the places where it occurs, in one list for each
word to their left. Two places from different branches, with different words to their left, are a maximal pair: the phrase
cannot be extended at either end. A maximal pair is a run exactly if the places lie close together for the length of the
phrase, so no candidate has to be extended. Places that close form a chain with equal distances. All but its first
place have the same word to their left, so one look into the neighbouring places finds the list that
pairs with a place, or tells that there is none.

Texts are handled in batches of bounded size, so memory follows the longest text.

Defined results: a null or empty text has no words and no runs. Repeated rows and null keys are rows like any other.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelist.llm.substring_dedup import split_words

WORDS_AT_ONCE = 400_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Places:
    """Where one phrase occurs: all places in order, and in one list for each word to their left."""

    def __init__(self, place: int, left: int):
        self.all = [place]
        self.after = {left: [place]}

    def take_in(self, other: Places) -> None:
        for left, places in other.after.items():
            mine = self.after.setdefault(left, [])
            for place in places:
                insort(mine, place)
                insort(self.all, place)


def _maximal_pairs(few: Places, many: Places, left: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """Pairs of one place from either branch, at most ``reach`` apart, with different words to their left."""
    for word, places in few.after.items():
        for place in places:
            at = bisect_right(many.all, place)
            if at < len(many.all) and many.all[at] <= place + reach and left[many.all[at]] != word:
                later = many.after[left[many.all[at]]]
                for partner in later[bisect_right(later, place) : bisect_right(later, place + reach)]:
                    yield place, partner
            first = bisect_left(many.all, place - reach)
            if first < at and left[many.all[first]] != word:
                yield many.all[first], place


def _walk(order: list[int], common: list[int], left: list[int], least: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """``(start, period, length of the phrase)`` of all maximal pairs that are runs.

    ``common[i]``: how many words suffix ``order[i]`` shares with the next one. Only phrases of ``least`` words or more count.
    """
    opened: list[tuple[int, Places]] = []
    for place, depth in zip(order, common):
        here = Places(place, left[place])
        while opened and opened[-1][0] >= depth:
            shared, before = opened.pop()
            few, many = (here, before) if len(here.all) < len(before.all) else (before, here)
            for first, second in _maximal_pairs(few, many, left, shared // (min_repeats - 1)):
                yield first, second - first, shared
            many.take_in(few)
            here = many
        if depth >= least:
            opened.append((depth, here))


def _doubled(rank: np.ndarray, ahead: int, end: np.ndarray) -> np.ndarray:
    """Ranks by what ``rank`` stands for, here and ``ahead`` words further on; nothing follows the end of a text."""
    next_place = np.arange(len(rank)) + ahead
    following = np.where(next_place < end, rank[np.minimum(next_place, len(rank) - 1)] + 1, 0)
    return np.unique(rank.astype(np.int64) * (len(rank) + 2) + following, return_inverse=True)[1].astype(np.int32)


def _shortest_phrase(min_repeats: int, min_words: int) -> int:
    """The fewest words that the two places of a run have in common."""
    return min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1))


def find_runs(texts: list[np.ndarray], min_repeats: int = 4, min_words: int = 6) -> list[np.ndarray]:
    """The runs of each text, given as numbers for its words: rows of start, length and period, in order."""
    none = np.empty((0, 3), np.int64)
    least = _shortest_phrase(min_repeats, min_words)
    found = [none] * len(texts)
    some = [i for i, t in enumerate(texts) if len(t) > least]
    if not some:
        return found

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = [len(texts[i]) for i in some]
        ends = np.cumsum(sizes)
        return np.concatenate([texts[i] for i in some]).astype(np.int64), np.repeat(np.arange(len(some)), sizes), np.repeat(ends, sizes)

    def ranks(word: np.ndarray, text: np.ndarray) -> np.ndarray:
        return np.unique(text * (word.max() + 1) + word, return_inverse=True)[1].astype(np.int32)

    # Most texts repeat no phrase of that length nearby: they are done.
    word, text, end = joined()
    rank, size = ranks(word, text), 1
    while size * 2 <= least:
        rank, size = _doubled(rank, size, end), size * 2
    if size < least:
        rank = _doubled(rank, least - size, end)
    by_phrase = np.argsort(rank, kind="stable")
    near = np.diff(by_phrase) <= (np.bincount(text)[text[by_phrase[1:]]] // min_repeats)
    again = np.unique(text[by_phrase[1:]][near & (np.diff(rank[by_phrase]) == 0)])
    some = [some[i] for i in again]
    if not some:
        return found

    word, text, end = joined()
    levels = [ranks(word, text)]
    while levels[-1].max() + 1 < len(word):
        levels.append(_doubled(levels[-1], 1 << (len(levels) - 1), end))
    order = np.argsort(levels[-1], kind="stable")
    common, a, b = np.zeros(len(order), np.int64), order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        padded = np.append(levels[k], -1)
        step = (padded[a] == padded[b]) * (1 << k)
        common[:-1] += step
        a, b = a + step, b + step
    left = np.append(-1, word[:-1])
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    left[starts] = -1
    held = (common >= least) | np.append(False, common[:-1] >= least)
    periods: dict[tuple[int, int], int] = {}
    for start, period, shared in _walk(order[held].tolist(), common[held].tolist(), left.tolist(), least, min_repeats):
        if shared + period >= min_words:
            run = (start, shared + period)
            periods[run] = min(period, periods.get(run, period))
    if periods:
        rows = np.array([(s, n, p) for (s, n), p in periods.items()], np.int64)
        rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
        owner = text[rows[:, 0]]
        rows[:, 0] -= starts[owner]
        for i in np.unique(owner):
            found[some[i]] = rows[owner == i]
    return found


def _kept(words: list[bytes], runs: np.ndarray) -> str:
    """The words without repetitions: of each run, only its first period stays."""
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, n in zip(words, np.cumsum(gone)) if n == 0]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Per row: ``key``, ``n_words``, ``runs`` (start, length and period in words, in order) and ``kept``, the text in which
    every run is cut to its first period. ``min_repeats`` is 3 or more."""
    if min_repeats < 3 or min_words < 1:
        raise ValueError("min_repeats must be 3 or more, and min_words 1 or more")

    def rows(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32) for words in texts]
        runs = find_runs(coded, min_repeats, min_words)
        listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in some.tolist()] for some in runs], RUNS)
        kept = pa.array([_kept(words, some) for words, some in zip(texts, runs)], pa.string())
        return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), pa.array(map(len, texts), pa.int64()), listed, kept], ["key", "n_words", "runs", "kept"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, start = [], 0, 0
            for i, value in enumerate(batch.column("text")):
                texts.append(split_words(value.as_py()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield rows([batch.column("key").slice(start, len(texts))], texts)
                    texts, size, start = [], 0, i + 1
            if texts:
                yield rows([batch.column("key").slice(start)], texts)

    given = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(collapse, f"key {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept string").withColumnRenamed("key", key)


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats its period most often; the first of equal ones, null if there is none."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
