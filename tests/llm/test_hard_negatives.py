"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, size string, vector int"


def plain(rows: list[tuple], every: int) -> list[tuple]:
    ok = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if v is not None and c is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, label in ok:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, c) for i, w, c in ok if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, k + 1, s[1], -p, -s[0]) for k, s in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("rows_in_block", [64, 1 << 15])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(H, "BLOCK_ROWS", rows_in_block)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 8)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(500):
        v = [float(np.float32(x + rng.gauss(0, 0.08))) for x in rng.choice(centres)]
        rows.append((i, v, 0 if i % 3 == 0 else rng.randrange(4)))
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(40)]
    rows += [(2000, None, 1), (2010, [0.5] * 19 + [None], 1), (2020, [0.5] * 19 + [float("nan")], 1), (2030, [float("inf")] * 20, 1), (2040, [0.5] * 20, None), (2050, [0.0] * 20, 2)]
    df = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(5)
    found = H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows, 10)


def test_no_rows_and_no_anchors_give_no_negatives(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5], 1, "x", "y", 1)], SCHEMA)
    assert H.hard_negatives(df, F.col("vec_id") == 7).count() == 0
    assert H.hard_negatives(df.limit(0), F.col("vec_id") == 7).count() == 0
