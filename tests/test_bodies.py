"""Landed bodies: verdicts, typed records and field presence, checked
against a plain-Python reading of the same bodies with the json module."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from ludex.schema import BODY_SCHEMA, RECORD_FIELDS
from ludex.sources import bodies as B
from ludex.sources import tables as T
from tests.conftest import data_root

T0 = dt.datetime(2026, 3, 1, 6, 0)


def _obj(i, **extra):
    o = {
        "id": i,
        "title": f"Game {i}",
        "genre": "Shooter",
        "platform": "PC (Windows)",
        "publisher": "Pub",
        "developer": "Dev",
        "release_date": "2021-2-3",
        "short_description": "text",
        "thumbnail": "t",
    }
    o.update(extra)
    return o


# Made-up bodies for the test: good arrays in both layouts, and every kind
# of body the loader must hold back.
BODIES = {
    1: json.dumps([_obj(1), _obj(2, title=None), _obj(3, title=7)], indent=2),
    2: json.dumps([_obj(4, genre="Ｃａｒｄ 　"), {k: v for k, v in _obj(5).items() if k != "publisher"}],
                  ensure_ascii=True),
    3: json.dumps({"status": 0, "status_message": "error"}),
    4: json.dumps([_obj(6)])[:-5],
    5: "[]",
    6: json.dumps([{k: v for k, v in _obj(7).items() if k != "developer"}]),
    7: json.dumps([_obj(8), _obj("12")]),
    8: json.dumps([_obj(9), None]),
    9: json.dumps([_obj(10), 5]),
    10: json.dumps([_obj(11, id=11.5)]),
    11: json.dumps([_obj(12)]) + " and more",
    12: json.dumps([_obj(13)]) * 2,
    13: json.dumps([_obj(14)]).replace('"', "'"),
    14: json.dumps([_obj(15, rating=float("nan"))]),
    15: json.dumps([json.dumps(_obj(16))]),
    17: json.dumps([_obj(18)]) + ',"x":1',
    18: json.dumps([_obj(19)]) + ',"b":[' + json.dumps(_obj(20)) + "]",
    19: json.dumps([_obj(21)]) + ',"end":true} junk',
    20: json.dumps([_obj(22)]) + ",true] junk",
    16: json.dumps([_obj(17, short_description="long " * 60_000)]),
}


def _rows(spark):
    data = [(sid, sid % 3, T0, T0 + dt.timedelta(hours=sid), 200, body) for sid, body in BODIES.items()]
    data.append(data[0])  # one landing delivered twice
    return spark.createDataFrame(data, BODY_SCHEMA)


def _verdict(body: str):
    try:
        arr = json.loads(body, parse_constant=lambda name: json.loads(name.lower()))
    except json.JSONDecodeError:
        return None, B.NOT_JSON_ARRAY
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return None, B.NOT_JSON_ARRAY
    if not arr:
        return 0, B.EMPTY_ARRAY
    if any(all(f not in e for e in arr) for f in RECORD_FIELDS):
        return len(arr), B.MISSING_FIELD
    if any("id" in e and e["id"] is not None and not isinstance(e["id"], int) for e in arr):
        return len(arr), B.BAD_ID
    return len(arr), None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def test_verdicts_match_plain_reading(spark):
    landed = B.assess_bodies(_rows(spark))
    got = {r.snapshot_id: (r.n_elements, r.reason) for r in landed.snapshots.collect()}
    want = {sid: _verdict(body) for sid, body in BODIES.items()}
    assert got == want
    assert landed.count == len(BODIES)


def test_records_match_plain_reading(spark):
    landed = B.assess_bodies(_rows(spark))
    got = sorted(tuple(r) for r in B.body_records(landed).select("snapshot_id", "pos", *RECORD_FIELDS).collect())
    want = []
    for sid, body in BODIES.items():
        if _verdict(body)[1] is None:
            for pos, e in enumerate(json.loads(body)):
                want.append((sid, pos, e.get("id"), *[_text(e.get(f)) for f in RECORD_FIELDS[1:]]))
    assert got == sorted(want)


def test_field_presence_matches_plain_reading(spark):
    landed = B.assess_bodies(_rows(spark))
    got = sorted(tuple(r) for r in B.field_presence(landed).collect())
    want = []
    for sid, body in BODIES.items():
        if _verdict(body)[1] in (None, B.EMPTY_ARRAY, B.MISSING_FIELD, B.BAD_ID):
            arr = json.loads(body)
            fields = sorted({k for e in arr for k in e})
            want += [(sid, f, sum(f in e for e in arr), len(arr)) for f in fields]
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_tables_match_plain_reading(spark, folder):
    root = os.path.join(data_root(), folder)
    landed = B.assess_bodies(T.bodies(spark, root))
    table = pq.read_table(os.path.join(root, "catalog_bodies.parquet")).to_pylist()
    bodies = {r["snapshot_id"]: r["body"] for r in table}
    got = {r.snapshot_id: (r.n_elements, r.reason) for r in landed.snapshots.collect()}
    assert got == {sid: _verdict(body) for sid, body in bodies.items()}
    want = [
        (sid, pos, e.get("id"), *[_text(e.get(f)) for f in RECORD_FIELDS[1:]])
        for sid, body in bodies.items()
        if _verdict(body)[1] is None
        for pos, e in enumerate(json.loads(body))
    ]
    got_rows = B.body_records(landed).select("snapshot_id", "pos", *RECORD_FIELDS).collect()
    assert sorted(tuple(r) for r in got_rows) == sorted(want)
