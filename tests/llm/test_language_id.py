"""Language identification: held-out accuracy, texts without letters, rejection, odd and empty tables."""

from __future__ import annotations

import random

import pytest

from tidelist.llm.language_id import PIECE_CHARS, fit_language_model, identify_language, trigram_counts
from tests.conftest import data_dir

WORDS = {"aa": "the with them that this there other weather".split(), "bb": "und der die das nicht schule zwischen".split(), "cc": "que el los para como pero nosotros".split()}


def made_text(lang: str, seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(made_text(lang, i), lang) for lang in WORDS for i in range(40)]
    return fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("the", None)], "text string, lang string"))


def test_unseen_texts_get_their_language(model):
    texts = [(made_text(lang, 1000 + i, 30), lang) for lang in WORDS for i in range(20)]
    langs, scores, accepted = model.predict([t for t, _ in texts])
    assert langs == [lang for _, lang in texts]
    assert all(accepted) and all(0 <= s <= 1 for s in scores)


def test_texts_without_letters_and_unlike_texts_are_not_accepted(model):
    langs, scores, accepted = model.predict([None, "", "12 34 !?", "жук щёки ъыь яма " * 9])
    assert langs[:3] == ["und"] * 3 and scores[:3] == [0.0] * 3
    assert accepted == [False] * 4


def test_long_prose_in_an_unlearned_language_of_the_same_alphabet_is_not_accepted(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = fit_language_model(docs)
    # Made up for the test.
    unlearned = [
        "La mattina dopo il maestro uscì di casa quando il sole non era ancora sorto e camminò lungo la strada fino alla scuola che aveva lasciato aperta. Nessuno lo aspettava e nessuno avrebbe chiesto di lui prima di sera.",
        "De volgende ochtend ging de leraar het huis uit toen de zon nog niet was opgekomen en liep hij over de weg naar de school die hij open had gelaten. Niemand wachtte op hem en niemand zou voor de avond naar hem vragen.",
    ]
    assert model.predict(unlearned)[2] == [False] * 2
    found = docs.select(identify_language(model).alias("r")).where("r.lang <> 'und'")
    assert found.where("NOT r.accepted").count() == 0


def test_short_clean_texts_are_accepted(model):
    assert all(model.predict(["the", "Them.", "with that", "und", "nicht die schule", "que", "para los"])[2])


def test_pieces_of_a_long_text_count_like_the_whole():
    text = "abc de " * (PIECE_CHARS // 5)
    counts = trigram_counts([text])[0]
    assert counts.sum() == sum(c.isalpha() for c in text)
    assert (trigram_counts(["abc de "])[0] > 0).sum() == (counts > 0).sum()


def test_other_columns_stay_and_repeated_rows_are_equal(spark, model):
    docs = spark.createDataFrame([(1, "the with them", "x"), (1, "the with them", "x"), (None, None, None)], "doc_id int, text string, lang string")
    rows = docs.withColumn("found", identify_language(model)).collect()
    assert len(rows) == 3 and rows[0] == rows[1] and rows[0]["lang"] == "x"


def test_nothing_to_learn_from(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert model.predict(["some text"]) == (["und"], [0.0], [False])
