"""Bodies split in parts, against the same bodies split whole. All games are made up."""

from __future__ import annotations

import json

import pytest

from ludex.schema import RECORD_FIELDS
from ludex.sources import bodies as B
from ludex.sources import parts as P
from tests.test_bodies import _obj, _rows

BODY = json.dumps(
    [_obj(1, title='quoted "[{,}]" \\'), _obj(2, tags=[[1, 2], {"a": "\\\\"}]), _obj(3, title="é\U0001f600 ]", platform=None)],
    ensure_ascii=False,
    indent=1,
).encode()


def elements(rows):
    return sorted((r.snapshot_id, -1 if r.pos is None else r.pos, r.e or "") for r in rows.collect())


def test_body_may_be_cut_at_every_byte(spark):
    cuts = [(at, part, data) for at in range(len(BODY) + 1) for part, data in enumerate((BODY[:at], BODY[at:]))]
    found = elements(P.split_parts(spark.createDataFrame(cuts, "snapshot_id long, part int, data binary")))
    whole = spark.createDataFrame([(0, BODY.decode())], "snapshot_id long, body string")
    wanted = elements(B.split_elements(whole))
    assert len(wanted) == 3
    assert found == [(at, pos, text) for at in range(len(BODY) + 1) for _, pos, text in wanted]


@pytest.mark.parametrize("size", [3, 1000])
def test_verdicts_and_records_equal_those_of_whole_bodies(spark, size):
    odd = ["[,1]", "[{},]", "[{}", "{}]", "[{}}", "", " ", None, " [ ] ", "[[]", "[] []", "[{}],", '["', "]["]
    bodies = _rows(spark).where("length(body) < 10000")
    more = spark.createDataFrame([(100 + i, text) for i, text in enumerate(odd)], "snapshot_id long, body string")
    bodies = bodies.unionByName(more, allowMissingColumns=True)
    whole, split = B.assess_bodies(bodies), B.assess_bodies(bodies, split=lambda rows: P.split_in_parts(rows, size))
    reasons = [{r.snapshot_id: (r.n_elements, r.reason) for r in landed.snapshots.collect()} for landed in (whole, split)]
    assert reasons[0] == reasons[1]
    assert reasons[0][108] == (0, B.EMPTY_ARRAY)
    records = [sorted(B.body_records(landed).select("snapshot_id", "pos", *RECORD_FIELDS).collect(), key=str) for landed in (whole, split)]
    assert records[0] == records[1] != []
