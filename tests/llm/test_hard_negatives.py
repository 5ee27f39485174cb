"""Hard negatives against a search of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsight.llm.hard_negatives import mine_negatives, multiply


def test_products_of_halves_are_exact():
    pick = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (33, 33, 33), (70, 65, 101), (200, 64, 3), (5, 0, 7)):
        for size in (300, 1 << 18):
            a, b = pick.integers(-size, size, (n, k)), pick.integers(-size, size, (k, m))
            assert (multiply(a, b) == a @ b).all()
    with pytest.raises(OverflowError):
        multiply(np.full((2, 2), 1 << 40), np.full((2, 2), 1 << 40))


def test_negatives_match_all_pairs(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(0, .3, (400, 7)).tolist()
    vectors[50:90] = [vectors[0]] * 40                                          # ties
    rows = [(i, int(pick.integers(3)), v) for i, v in enumerate(vectors)]
    rows += [(400, 1, None), (410, None, vectors[1]), (None, 1, vectors[1]), (420, 1, [None] * 7),
             (430, 1, [math.nan] * 7), (440, 1, [math.inf] * 7), (450, 2, []), (460, 0, vectors[2][:3]), (470, 99, vectors[3])]
    df = spark.createDataFrame(rows, "id long, label int, vector array<float>").repartition(4)
    got = sorted(map(tuple, mine_negatives(df, F.col("id") % 10 == 0).collect()))
    taken = [(i, k, [math.floor(256 * float(np.float32(x))) for x in v] + [0] * (7 - len(v))) for i, k, v in rows
             if None not in (i, k, v) and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, label, vector in taken:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, k) for j, k, v in taken)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            far = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            want += [(i, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(far, 1)]
    assert got == sorted(want) and len(got) > 500
    assert mine_negatives(df.limit(0), F.lit(True)).isEmpty()
    assert mine_negatives(df, F.lit(False)).isEmpty()
