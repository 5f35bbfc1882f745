"""Hard negatives against a plain version that scores all pairs, on vectors made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, rank string, score string"


def _plain(rows, is_anchor, low=50, high=95):
    known = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and None not in vector:
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    out = []
    for a, (label, vector) in known.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in known.items() if i != a)
        for s, p in [(s, i) for s, i in scores if known[i][0] == label][:5]:
            fit = [(n, i) for n, i in scores if known[i][0] != label and low * -s <= 100 * -n <= high * -s][:3]
            out += [(a, p, k, i, -s, -n) for k, (n, i) in enumerate(fit, 1)]
    return Counter(out)


def _rows(n, seed):
    draw = np.random.default_rng(seed)
    middle = draw.normal(size=(4, 6)) * 6
    rows = [(i, int(k), [int(x) for x in middle[k] + draw.normal(size=6) * 5], "own", None)
            for i, k in zip(range(-40, n - 40), draw.integers(0, 4, n))]
    rows += [(1000 + i, i % 3, [5, 5, 5, 5, 5, 5], None, "own") for i in range(90)]  # many equal vectors
    rows += [(2000, None, [1] * 6, None, None), (2001, 1, None, None, None), (2002, 1, [1, None], None, None),
             (None, 1, [1] * 6, None, None), (2003, 1, [9, 9], None, None), (2004, 0, [], None, None), (2010, 2, [0] * 6, None, None),
             (1000, 0, [4, 4, 4, 4, 4, 4], None, None), rows[0], rows[5]]
    return rows


@pytest.mark.parametrize("at_once", [16, 16_384])
def test_negatives_match_a_plain_search(spark, at_once):
    rows = _rows(300, 1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine(table, F.col("id") % 10 == 0, anchors_at_once=at_once, tile=7).collect()
    want = _plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 200 and Counter(map(tuple, got)) == want


def test_no_anchors_give_no_negatives(spark):
    table = spark.createDataFrame(_rows(20, 2), SCHEMA)
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_components_in_steps(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), (None,), ([None, 1.0],), ([],)]
    got = spark.createDataFrame(rows, "e array<float>").select(hard_negatives.in_steps(F.col("e"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, [None, 256], []]
