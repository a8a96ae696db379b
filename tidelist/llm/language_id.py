"""Language identification by nearest centroid.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and
scaled to length one. Each language has a few centroids, found by clustering
its labelled texts. A text gets the language of the centroid with the highest
cosine; texts too far from every centroid are marked as not accepted. Longer texts come closer to their centroid, so
how close a text must be depends on how many different trigrams it has.

Defined results: a null text, or one without a letter, is ``und`` with score 0
and not accepted. Labelled rows with a null text or a null language are not
learned from. With nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMS = 4096
UNKNOWN = "und"
PIECE_CHARS = 1 << 16
BEGINNINGS = [1 << i for i in range(1, 11)]
SIZES = DIMS.bit_length()
SHORT_SIZES = 6
RESULT = "struct<lang:string,score:double,accepted:boolean>"


@cache
def _codes() -> np.ndarray:
    """A mixed number for each code point that is a letter, 0 for the rest."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.arange(1, 0x110001, dtype=np.uint32) * np.uint32(0x9E3779B1), 0).astype(np.uint32)


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed trigrams of letters and gaps around a letter, one row per whole text.

    A long text is taken in pieces that overlap by two characters, so each trigram counts once.
    """
    out = np.zeros((len(texts), DIMS), np.float32)
    for row, text in enumerate(texts):
        text = f" {text.lower()} "
        for start in range(0, len(text) - 2, PIECE_CHARS):
            points = np.frombuffer(text[start : start + PIECE_CHARS + 2].encode("utf-32-le", "surrogatepass"), "<u4")
            code = _codes().take(points)
            mixed = code[:-2] * np.uint32(0x85EBCA77) + code[1:-1] * np.uint32(0xC2B2AE3D) + code[2:]
            mixed >>= np.uint32(20)
            out[row] += np.bincount(mixed[code[1:-1] != 0], minlength=DIMS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _sizes(counts: np.ndarray) -> np.ndarray:
    """The size class of each text: the binary logarithm, rounded down, of its number of different trigrams."""
    return np.frexp(np.maximum((counts > 0).sum(1), 1))[1] - 1


@dataclass
class LanguageModel:
    """Inverse document frequencies, and per centroid its vector, language and lowest accepted cosine for each size class."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    least: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine (0 to 1) and acceptance of each text."""
        langs, scores, accepted = [], [], []
        for at in range(0, len(texts), 256):
            counts = trigram_counts([t or "" for t in texts[at : at + 256]])
            if not self.langs:
                n = len(counts)
                langs, scores, accepted = langs + [UNKNOWN] * n, scores + [0.0] * n, accepted + [False] * n
                continue
            cosine = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
            best = cosine.argmax(1)
            top = np.clip(cosine[np.arange(len(best)), best], 0, 1)
            known = counts.any(1)
            langs += [self.langs[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += [float(s) if k else 0.0 for s, k in zip(top, known)]
            accepted += (known & (top >= self.least[best, _sizes(counts)])).tolist()
        return langs, scores, accepted


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starting rows: centroids and each row's centroid."""
    chosen = [0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int((x @ x[chosen].T).max(1).argmin()))
    centroids = x[chosen]
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(1)
        centroids = _unit(np.stack([x[own == c].sum(0) if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids, (x @ centroids.T).argmax(1)


def _least_by_size(x: np.ndarray, heads: list[str], idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The cosine that 99% of a language's texts reach, for each size class.

    ``x``: counts of whole texts. Beginnings of the texts (``heads``) stand for short ones, which may be rare. A class
    without any takes the value of the next smaller one.
    """
    begun = [h[:n] for h in heads for n in BEGINNINGS if n < len(h)]
    cosines, sizes = [], []
    for counts in [x, *(trigram_counts(begun[at : at + 256]) for at in range(0, len(begun), 256))]:
        counts = counts[counts.any(1)]
        cosines.append((_unit(np.log1p(counts) * idf) @ centroids.T).max(1))
        sizes.append(_sizes(counts))
    cosine, size = np.concatenate(cosines), np.concatenate(sizes)
    least = np.zeros(SIZES)
    for s in range(SIZES):
        least[s] = np.quantile(cosine[size == s], 0.01) if (size == s).any() else least[max(s - 1, 0)]
    return least


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the partition hold each bucket; bucket -1 counts the texts."""
    total, n = np.zeros(DIMS, np.int64), 0
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for at in range(0, len(texts), 256):
            total += (trigram_counts(texts[at : at + 256]) > 0).sum(0)
        n += len(texts)
    if n:
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *held.tolist()], pa.int32()), pa.array([n, *total[held].tolist()], pa.int64())], ["bucket", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = (batch.column(i).to_pylist() for i in (0, 1))
        for at in range(0, len(texts), 256):
            counts = trigram_counts(texts[at : at + 256])
            held = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(langs[at : at + 256]), pa.array([h.astype(np.uint16).tobytes() for h in held]), pa.array([c[h].tobytes() for c, h in zip(counts, held)]),
                    pa.array([t[: 2 * BEGINNINGS[-1]] for t in texts[at : at + 256]]),
                ],
                ["lang", "buckets", "counts", "head"],
            )


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 4000, clusters: int = 3, slack: float = 0.6, short_slack: float = 0.3) -> LanguageModel:
    """Learn centroids from labelled texts.

    Document frequencies come from all labelled texts. The centroids are fitted on about ``sample`` of
    them in all, dealt evenly over the languages. A text is accepted if its cosine is at least ``slack`` times that
    which 99% of the sampled texts of its language and size reach. Below 64 different trigrams it is ``short_slack``
    times: there a single code or name can outweigh the words around it.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    per_lang = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not per_lang:
        return LanguageModel(np.zeros(DIMS), np.zeros((0, DIMS)), [], np.zeros(0))
    frequency = rows.select("text").mapInArrow(_frequencies, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(DIMS + 1)
    for r in frequency:
        held[r["bucket"]] = r["n"]
    idf = (np.log((held[-1] + 1) / (held[:-1] + 1)) + 1).astype(np.float32)
    share = sample / len(per_lang)
    drawn = rows.sampleBy("lang", {k: min(1.0, share / n) for k, n in per_lang.items()}, seed=7)
    by_lang: dict[str, list[np.ndarray]] = {}
    heads: dict[str, list[str]] = {}
    slacks = np.where(np.arange(SIZES) < SHORT_SIZES, short_slack, slack)
    for r in drawn.mapInArrow(_features, "lang string, buckets binary, counts binary, head string").collect():
        x = np.zeros(DIMS, np.float32)
        x[np.frombuffer(r["buckets"], np.uint16)] = np.frombuffer(r["counts"], np.float32)
        if x.any():
            by_lang.setdefault(r["lang"], []).append(x)
            heads.setdefault(r["lang"], []).append(r["head"])
    centroids, langs, least = [], [], []
    for name in sorted(by_lang):
        counts = np.stack(by_lang[name])
        found, own = _cluster(_unit(np.log1p(counts) * idf), clusters)
        used = found[np.unique(own)]
        centroids += list(used)
        langs += [name] * len(used)
        least += [slacks * _least_by_size(counts, heads[name], idf, used)] * len(used)
    return LanguageModel(idf, np.array(centroids, np.float32).reshape(-1, DIMS), langs, np.array(least))


def identify_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """Column of struct(lang, score, accepted) for each text; every other column of the table stays as it is."""

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        lang, score, accepted = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return identify(text)
