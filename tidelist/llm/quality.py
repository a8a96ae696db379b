"""Text quality by a sparse ensemble of rules.

Each text is reduced to a few statistics. Shallow trees are grown on labelled texts; every path in them is a rule, a
conjunction of comparisons such as ``symbols > 0.1 AND distinct_words <= 0.4``. A logistic regression with a lasso
penalty gives most rules weight zero. The few that remain are compiled to one column expression, so
scoring needs no model files and can be read.

Defined results: a null text counts as empty; all its statistics are 0, and it gets the score that the rules
give to that. With labels of one class only, every score is that class; without labels it is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "letters", "capitals", "digits", "symbols", "sentence_marks", "words", "word_length", "distinct_words", "commonest_word", "short_words", "marked_words", "line_length", "repeated_lines",
)
RULE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-+\d.Ee]+)\)")


def _classes() -> np.ndarray:
    """The class of each byte: 0 letter (and all beyond ASCII), 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 other."""
    out = np.zeros(256, np.uint8)
    for b in range(128):
        c = chr(b)
        out[b] = 1 if c.isupper() else 0 if c.isalpha() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:?!'\"()-" else 5
    return out


def text_statistics(text: str | None, classes: np.ndarray) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; shares are of its characters, words or lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    kinds = np.bincount(classes[np.frombuffer(data, np.uint8)], minlength=6) / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    marked = sum(not (w[-1:].isalnum() or w[-1] > 127 or w[-1:] in b".,") for w in words)
    return [
        float(kinds[0] + kinds[1]), float(kinds[1]), float(kinds[2]), float(kinds[5]), float(kinds[4]), float(len(words)), float(lengths.mean()), len(counts) / len(words),
        max(counts.values()) / len(words), float((lengths <= 3).mean()), marked / len(words), len(data) / len(lines), 1 - len(set(lines)) / len(lines),
    ]


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add ``into``: a struct of the statistics of each text."""

    @F.arrow_udf("struct<" + ",".join(f"{s}:double" for s in STATISTICS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        classes = _classes()
        rows = np.array([text_statistics(t.as_py(), classes) for t in texts]).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(STATISTICS))

    return docs.withColumn(into, statistics(text))


def tree_rules(description: str) -> list[tuple[tuple[int, str, float], ...]]:
    """All paths of the trees that Spark describes: each a tuple of (statistic, comparison, value), once."""
    path: list[tuple[int, tuple[int, str, float]]] = []
    rules: dict[tuple[tuple[int, str, float], ...], None] = {}
    for line in description.splitlines():
        if found := RULE.search(line):
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules[tuple(sorted({p[1] for p in path}))] = None
    return list(rules)


@dataclass
class RuleEnsemble:
    """A constant and weighted rules over the statistics."""

    constant: float
    rules: list[tuple[float, tuple[tuple[int, str, float], ...]]]

    def score(self, statistics: str = "statistics") -> Column:
        """Likelihood (0 to 1) that a text is good, as a column expression."""
        total = F.lit(self.constant)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, the weightiest first."""
        ordered = sorted(self.rules, key=lambda r: -abs(r[0]))
        return [f"{w:+.3f} if " + " AND ".join(f"{STATISTICS[s]} {op} {v:g}" for s, op, v in rule) for w, rule in ordered]


def holds(rule: tuple[tuple[int, str, float], ...], statistics: str = "statistics") -> Column:
    """Whether all comparisons of a rule hold."""
    out = F.lit(True)
    for s, op, value in rule:
        column = F.col(f"{statistics}.{STATISTICS[s]}")
        out = out & (column <= value if op == "<=" else column > value)
    return out


def fit_rule_ensemble(labelled: DataFrame, label: str, statistics: str = "statistics", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn rules and their weights from all rows of ``labelled`` whose ``label`` is 0 or 1."""
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), statistics)
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return RuleEnsemble(30.0 if 1.0 in sizes else -30.0 if sizes else 0.0, [])
    flat = rows.select("label", *[F.col(f"{statistics}.{s}").alias(s) for s in STATISTICS])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird").fit(vectors)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(float(np.log(sizes[1.0] / sizes[0.0])), [])
    names = [f"r{i}" for i in range(len(rules))]
    fired = rows.select("label", *[holds(r, statistics).cast("double").alias(n) for n, r in zip(names, rules)])
    fired = VectorAssembler(inputCols=names, outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired)
    return RuleEnsemble(float(lasso.intercept), [(float(w), r) for w, r in zip(lasso.coefficients, rules) if w])
