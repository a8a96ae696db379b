"""Quality rules: held-out accuracy, rules read from trees, odd tables. The junk texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidelist.llm.quality import STATISTICS, fit_rule_ensemble, tree_rules, with_statistics

GOOD = "the small river runs past old stones and under a wooden bridge to our village".split()


def made_text(good: bool, seed: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(GOOD, k=rng.randint(20, 90))
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["$$$", "###"]) for w in words)


def labelled(spark, seeds):
    return with_statistics(spark.createDataFrame([(made_text(i % 3 > 0, i), int(i % 3 > 0)) for i in seeds], "text string, quality int"))


def test_unseen_texts_are_told_apart_by_few_rules(spark):
    model = fit_rule_ensemble(labelled(spark, range(240)), "quality")
    assert 0 < len(model.describe()) < 60
    seen = labelled(spark, range(1000, 1120)).withColumn("score", model.score()).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) and 0 <= r["score"] <= 1 for r in seen)


def test_paths_of_a_described_tree():
    text = "Tree 0:\n  If (feature 1 <= 0.5)\n   If (feature 0 > 2.0E-4)\n    Predict: 1.0\n   Else (feature 0 <= 2.0E-4)\n    Predict: 0.0\n  Else (feature 1 > 0.5)\n   Predict: 0.0\n"
    assert set(tree_rules(text)) == {((1, "<=", 0.5),), ((0, ">", 0.0002), (1, "<=", 0.5)), ((0, "<=", 0.0002), (1, "<=", 0.5)), ((1, ">", 0.5),)}


def test_odd_rows(spark):
    table = with_statistics(spark.createDataFrame([(None,), ("",), (" \n",), ("word " * 30000,), ("é",)], "text string"))
    rows = table.select("statistics.*").collect()
    assert [set(r) == {0.0} for r in rows] == [True, True, True, False, False]
    one = table.withColumn("quality", F.lit(1))
    assert len(rows[0]) == len(STATISTICS)
    assert fit_rule_ensemble(one, "quality").rules == [] and fit_rule_ensemble(one.limit(0), "quality").constant == 0
    assert one.select(fit_rule_ensemble(one, "quality").score().alias("s")).where("s < 0.99").count() == 0
