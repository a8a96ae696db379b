"""The corpus jobs over whole tables against plain versions, or by held-out accuracy where they learn."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidelist.llm import jobs

FOLDERS = ("sf0.001", "odd")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=FOLDERS)
def corpus(request, spark):
    folder = data_dir(request.param)
    return folder, [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    words = [WORD.findall(text or "") for _, text, _ in docs]
    windows = [[hash(tuple(w[i : i + 35])) for i in range(len(w) - 34)] for w in words]
    counts, want = Counter(x for w in windows for x in w), []
    for (doc_id, *_), w, own in zip(docs, words, windows):
        gone = {j for i, x in enumerate(own) if counts[x] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    got = jobs.documents_without_repeats(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, corpus):
    folder, docs = corpus
    prints = {doc_id: fingerprint(text) for doc_id, text, _ in docs}
    least = {p: min(d for d in prints if prints[d] == p) for p in set(prints.values())}
    changed = True
    while changed:
        changed = False
        for a in least:
            low = min(least[b] for b in least if (a ^ b).bit_count() <= 3)
            changed |= low < least[a]
            least[a] = low
    got = jobs.near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {d: (f"{p:016x}", least[p]) for d, p in prints.items()}


def test_shards(spark, corpus):
    folder, docs = corpus
    rows = jobs.document_shards(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {d: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in docs}
    assert all(r["law"] == "key" and r["grown_shard"] in (r["shard"], jobs.SHARDS) for r in rows)
    for shard in range(jobs.SHARDS):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_benchmark_contamination(spark, corpus):
    folder, docs = corpus
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    passages: dict[tuple, set] = {}
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        w = plain(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            passages.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want, sizes = {}, {len(p) for p in passages}
    for doc_id, text, _ in docs:
        w, hit, items = plain(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := passages.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        want[doc_id] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    got = jobs.benchmark_contamination(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_mix(spark, corpus):
    folder, docs = corpus
    sizes = {d: len(WORD.findall(t or "")) for d, t, _ in docs}
    rows = jobs.document_mix(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    sources = sorted({s for *_, s in docs}, key=lambda s: (s is None, s or ""))
    total = {s: sum(sizes[d] for d, _, x in docs if x == s) for s in sources}
    weight = dict(zip(sources, [5, 2, 1] * len(sources)))
    target, open_ = {}, set(sources)
    while True:
        left = 1.5 * sum(total.values()) - sum(target.values())
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if part[s] >= 2 * total[s]}
        if not full:
            break
        target |= {s: 2.0 * total[s] for s in full}
        open_ -= full
    target |= part
    for s in sources:
        own = [r for r in rows if r["source"] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == total[s] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 0.5


def test_learned_languages_and_quality_hold_on_unseen_documents(spark):
    folder = data_dir("sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = jobs.document_languages(spark, folder).where("held_out").join(known, "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    quality = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
