"""Hard negatives and their score intervals against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, block string, anchor int"


def direct(rows, every):
    """The same search over all pairs."""
    known = {}
    for vec_id, label, vector, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        known[vec_id] = min(known.get(vec_id, row), row)
    out = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, theirs) for vec_id, (theirs, other) in known.items() if vec_id != anchor)
        for match, positive, _ in [row for row in scored if row[2] == label][:5]:
            hard = [row for row in scored if row[2] != label and 50 * -match <= 100 * -row[0] <= 95 * -match]
            out += [(anchor, positive, rank, row[1], -match, -row[0]) for rank, row in enumerate(hard[:3], 1)]
    return out


def table(count, width, labels=4, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(labels, width))
    return [(i, int(i % labels), (rng.normal(size=width) + centers[i % labels] * 0.7).astype(np.float32).tolist(), "clash", "clash", 1) for i in range(count)]


@pytest.mark.parametrize("width", [5, 64, 100])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "VECTORS", 90)
    monkeypatch.setattr(negatives, "ANCHORS", 30)
    rows = table(400, width)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    wanted = direct(rows, 5)
    assert wanted
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_odd_rows_ties_and_repeats(spark):
    rows = table(60, 3)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan, 1.0, 1.0], [inf, 0.0, 0.0], [None, 1.0, 1.0], [0.0, 0.0, 0.0], [1.5]]
    rows += [(100 + i, i % 2, vector, "", "", 1) for i, vector in enumerate(odd)] + [(200, None, [1.0, 1.0, 1.0], "", "", 1), (None, 1, [1.0, 1.0, 1.0], "", "", 1)]
    rows += [(300 + i, i % 3, rows[10][2], "", "", 1) for i in range(40)]
    rows += rows[:20] + [(7, 0, [5.0, 5.0, 5.0], "", "", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(direct(rows, 4))
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert negatives.hard_negatives(frame, F.lit(None).cast("boolean")).collect() == []


def test_intervals_hold_the_true_product_and_are_narrow():
    vectors = np.random.default_rng(4).integers(-256, 256, (500, 128)).astype(np.int32)
    vectors[:3] = [[0], [256], [-(1 << 25)]]
    codes = negatives.encode(vectors)
    for anchor in vectors[:60]:
        low, high = negatives.intervals(codes, anchor)
        true = [sum(int(a) * int(b) for a, b in zip(anchor, other)) for other in vectors]
        assert all(low <= true) and all(high >= true)
    assert np.mean((high - low)[3:]) < 0.4 * np.mean(np.linalg.norm(vectors[3:], axis=1)) ** 2
