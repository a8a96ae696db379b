"""Vector links against all cosines in double precision; error bounds; odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tidelist.llm import embedding_dedup
from tidelist.llm.embedding_dedup import int8_codes, linked, near_duplicate_vectors


def made_vectors(n: int, dims: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 6, dims))
    return centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, dims)) * rng.choice([0.0, 0.1, 0.22, 0.3], (n, 1))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_products_of_codes_stay_within_the_bound():
    x = unit(made_vectors(300, 24, 1))
    codes, scale, error = int8_codes(x)
    about = (codes @ codes.T) * scale[:, None] * scale
    assert (np.abs(about - x @ x.T) <= error[:, None] * (1 + error) + error + 1e-9).all()


@pytest.mark.parametrize("threshold", [0.3, 0.95, 0.999])
def test_links_equal_all_cosines(threshold):
    x = unit(made_vectors(1300, 16, 2))
    assert (linked(x[:700], x[700:], threshold) == (x[:700] @ x[700:].T >= threshold)).all()


@pytest.mark.parametrize("together", [1, 3, 9])
def test_groups_over_many_blocks(spark, monkeypatch, together):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 60)
    monkeypatch.setattr(embedding_dedup, "blocks_in_a_team", lambda *_: together)
    x = made_vectors(400, 12, 3).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 12), (902, [1.0, None]), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, []), (906, [1.0, 2.0]), (907, [1e30, 2e30])]
    rows = [(i * 2, v.tolist(), 1) for i, v in enumerate(x)] + [(i, v, 2) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, key int")
    near = unit(x.astype(float)) @ unit(x.astype(float)).T >= 0.95
    group = np.arange(400)
    while (less := np.where(near, group, 400).min(1)).tolist() != group.tolist():
        group = less
    expected = {i * 2: (int(near[i].sum()) - 1, int(group[i]) * 2, bool(group[i] == i)) for i in range(400)}
    expected |= {i: (0, i, True) for i, _ in odd} | {906: (1, 906, True), 907: (1, 906, False)}
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(table).collect()} == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0
