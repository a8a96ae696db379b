"""Packing: every id in exactly one piece, windows that fit, hardly any padding, odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

from tidelist.llm.packing import OpenWindows, Piece, pack_documents
from tidelist.llm.tokens import default_tokenizer, token_encoder


def made_docs() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["river", "stone", "Öl", "x,", "12"], k=rng.choice([1, 5, 40, 300])))) for i in range(120)]
    return [*docs, (200, None), (201, ""), (202, "word " * 9000), (7, "again"), (None, "no key")]


def check(rows, docs, capacity):
    encoder = token_encoder(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    whole = sorted(encoder.encode(text or "") + bytes(4) for _, text in docs)
    assert sorted(b"".join(ids for _, ids in sorted(p)) for p in pieces.values()) == whole
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
        padding += 0 if at & (at - 1) == 0 else capacity - at
    assert padding == 0


def test_every_id_is_in_one_piece_and_nothing_is_padded(spark):
    docs = made_docs()
    table = spark.createDataFrame(docs, "doc_id int, text string").repartition(20)
    for capacity, slots in ((1024, 32), (64, 3)):
        check(pack_documents(table, capacity=capacity, slots=slots).collect(), docs, capacity)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_a_piece_goes_to_the_fullest_window_with_room():
    windows = OpenWindows(10, 2)
    add = lambda n: [[(p.key, len(p.ids) // 4) for p in w] for w in windows.add(Piece(n, 0, n, bytes(4 * n)))]
    assert add(6) == [] and add(5) == [] and add(4) == [[(6, 6), (4, 4)]]
    assert add(7) == [] and len(windows.open) == 2
    assert add(8) == [[(7, 7), (8, 3)], [(5, 5), (8, 5)]]
    assert [[len(p.ids) // 4 for p in w] for w in windows.rest_in_powers()] == []
