"""An upsert into a bucketed catalog doesn't move the catalog."""

from __future__ import annotations

import os
import re
import uuid

from ludex.jobs.cleaning import accepted_records
from ludex.sources import tables as T
from ludex.sources.buckets import save_in_buckets, upsert_in_place
from tests.conftest import data_root


def test_only_the_batch_is_shuffled(spark):
    root = os.path.join(data_root(), "sf0.001")
    name = f"catalog_{uuid.uuid4().hex}"
    catalog = save_in_buckets(T.catalog(spark, root), name, 16)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = upsert_in_place(catalog, accepted_records(spark, root))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    (scan,) = [k for k, line in enumerate(lines) if name in line]
    depth = len(re.match(r"[\s:+\-|]*", lines[scan])[0])
    above = []
    for line in reversed(lines[:scan]):  # each step to a smaller depth is the parent
        own = len(re.match(r"[\s:+\-|]*", line)[0])
        if own < depth:
            above.append(line)
            depth = own
    assert any("Join" in line for line in above)
    assert not any("Exchange" in line for line in above)
