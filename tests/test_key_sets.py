"""Key coverage, distinct games by range and changed field types against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ludex.jobs import  profiles
from ludex.schema import BODY_SCHEMA
from ludex.sources import bodies as B
from ludex.sources import tables as T
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_of_every_range_are_close(spark, folder, scratch_dir):
    root = os.path.join(data_root(), folder)
    ids: dict = {}
    for game, at in T.records(spark, root).select("id", "fetched_at").collect():
        ids.setdefault(at.date(), set()).add(game)
    found = {(r.from_day, r.to_day): r.games_estimate for r in profiles.distinct_games_by_range(spark, root, scratch_dir).collect()}
    assert len(found) == len(ids) * (len(ids) + 1) // 2
    for (first, last), estimate in found.items():
        exact = len(set().union(*(games for day, games in ids.items() if first <= day <= last)) - {None})
        assert abs(estimate - exact) <= 0.05 * exact


def test_changed_types_of_fields(spark):
    at = dt.datetime(2026, 3, 1)
    # made up for the test
    bodies = {
        1: (1, [{"id": 1, "a b": "x", "c": None, "d": [1], "e": True}, {"id": 2, "a b": 5}]),
        2: (2, [{"id": "1", "a b": 1}]),
        3: (1, [{"id": 1.5, "a b": "x", "c": 1}]),
        4: (1, {"id": "no array"}),
        5: (1, [{"id": 2, "c": {"x": 1}, "d": [], "e": "true"}]),
        6: (1, []),
        7: (2, [{"id": 7, "A b": "x"}]),
    }
    rows = [(n, source, at, at, 200, json.dumps(body)) for n, (source, body) in bodies.items()]
    found = B.field_type_changes(B.assess_bodies(spark.createDataFrame([*rows, rows[0]], BODY_SCHEMA))).collect()
    assert sorted(map(tuple, found)) == [
        (3, "a b", 1, "string", 1, "number,string"),
        (5, "c", 1, "object", 3, "number"),
        (5, "e", 1, "string", 1, "boolean"),
        (7, "id", 2, "number", 2, "string"),
    ]
