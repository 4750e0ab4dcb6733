"""Hard negatives against a plain walk over all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import hard_negatives as hn


def expected(rows, is_anchor, positives=5, negatives=3):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in sorted(rows, reverse=True, key=lambda r: (r[0], r[1], r[2]))}
    out = set()
    for a, (label, v) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            out |= {(a, p, k + 1, s[1], -ps, -s[0]) for k, s in enumerate(inside[:negatives])}
    return out


@pytest.mark.parametrize("size", [1, 300, 3_000_000])
def test_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-size, size + 1, (n, 1500)).astype(float) for n in (7, 9))
    exact = a.astype(np.int64) @ b.astype(np.int64).T
    assert (hn.exact_scores(a, b) == exact).all()


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROW_BLOCK", 20)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(2)
    # Vectors of few values, so that many scores are equal.
    rows = [(i, int(rng.integers(3)), [float(x) for x in rng.integers(-1, 3, 5) / 4]) for i in range(80)]
    rows += [(90, 1, [0.5, 0.5]), (91, 0, []), (3, 0, [0.25] * 5), rows[5], (92, 7, [1.0] * 5)]
    odd = [(93, None, [1.0]), (94, 1, None), (95, 1, [1.0, None]), (96, 1, [float("nan")]), (97, 1, [float("-inf")]), (None, 1, [1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string")
    got = hn.hard_negatives(df, F.col("vec_id") % 3 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, lambda i: i % 3 == 0)
    assert len(got) > 100
    assert hn.hard_negatives(df.where("vec_id < 0"), F.lit(True)).collect() == []


def test_matches_all_pairs_of_a_table(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    got = hn.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()
    assert set(map(tuple, got)) == expected(rows, lambda i: i % 50 == 0)
