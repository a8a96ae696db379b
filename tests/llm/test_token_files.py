"""Token ids, Elias-Fano sequences and token files: exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tidelist.llm import tokens
from tidelist.llm.token_files import EliasFano, TokenFile, arrow_uri, read_token_files, write_token_files
from tidelist.llm.tokens import Memory, default_tokenizer, token_encoder


def test_ids_equal_those_of_the_tokenizer():
    encoder, rng = token_encoder(default_tokenizer()), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\t  aab'stre_-.,12éß×#² 日🙂<|>", k=rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.whole.encode(text, add_special_tokens=False).ids
    assert encoder.encode("<|endoftext|>") != (50256).to_bytes(4, "little")


def test_words_that_appear_once_do_not_push_out_words_in_use(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 100)
    asked = []
    memory = Memory(lambda text: asked.append(text) or text.encode())
    for i in range(1000):
        assert (memory["the"], memory[f"once {i}"]) == (b"the", f"once {i}".encode())
    assert asked.count("the") <= 2
    for i in range(1000):
        assert memory[f"again {i // 3}"] == f"again {i // 3}".encode()
        assert len(memory) <= 100


@pytest.mark.parametrize("values", [[], [0], [7], [0] * 700, [0, 0, 5, 5, 9], list(range(0, 90000, 7)), [0, 2**40, 2**40 + 1]])
def test_elias_fano_round_trip(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.slice(0, len(values) + 5).tolist() == values
    for i in range(0, len(values), 97):
        assert coded.select(i) == values[i] and coded.slice(i, i + 600).tolist() == values[i : i + 600]


def test_boundaries_take_far_less_than_a_table_of_offsets():
    bounds = np.cumsum(np.random.default_rng(1).integers(1, 3000, 100_000))
    assert len(EliasFano.encode(bounds).to_bytes()) < len(bounds) * 8 / 4


def test_files_give_back_every_document_in_order(spark, scratch):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices(["sea", "Öl", "x,"], k=rng.randint(0, 60)))) for i in rng.sample(range(-50, 900), 400)]
    docs += [(1000, None), (1001, "word " * 20000), (1002, ""), (None, "no key"), (5, "twice"), (5, "twice")]
    write_token_files(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(7), f"{scratch}/files")
    rows = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    keys = [r["doc_id"] for r in rows]
    assert keys == sorted((k for k, _ in docs), key=lambda k: (k is not None, k))
    encoder, at = token_encoder(default_tokenizer()), 0
    for r in rows:
        assert (r["start"], len(r["ids"])) == (at, 4 * r["n_tokens"])
        at += r["n_tokens"]
    assert sorted(zlib.crc32(r["ids"]) for r in rows) == sorted(zlib.crc32(encoder.encode(t or "") + bytes(4)) for _, t in docs)
    first = spark.read.parquet(f"{scratch}/files/manifest").orderBy("part").first()
    assert TokenFile(first["file"]).width == 2


@pytest.mark.parametrize(
    ("folder", "uri"),
    [("/a/b", "file:///a/b"), ("file:/a/b", "file:///a/b"), ("file:///a/b", "file:///a/b"), ("s3a://bucket/a b", "s3://bucket/a b"), ("hdfs://host:1/a", "hdfs://host:1/a")],
)
def test_folders_as_arrow_names_them(folder, uri):
    assert arrow_uri(folder) == uri


def test_unknown_stores_are_refused_before_any_work():
    with pytest.raises(ValueError, match="swift"):
        write_token_files(None, "swift://container/a")


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/files")
    assert read_token_files(spark, f"{scratch}/files").count() == 0
