"""The daily job run again, its gates, times in other zones and refused database loads. All games are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from ludex.functions import format_iso, trunc_millis_ntz
from ludex.schema import BODY_SCHEMA

T0 = dt.datetime(2026, 3, 1, 6, 0)
FIELDS = ("genre", "platform", "publisher", "developer", "release_date", "short_description")


def landed(spark, snapshot, title, games=range(1, 121)):
    body = json.dumps([{"id": i, "title": f"{title} {i}"} | dict.fromkeys(FIELDS, "x") for i in games])
    at = T0 + dt.timedelta(days=snapshot)
    return spark.createDataFrame([(snapshot, 1, at, at, 200, body)], BODY_SCHEMA)


def test_times_keep_their_hour_in_a_zone_with_summer_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.123987' t, timestamp_ntz'2026-03-08 02:30:00' s, date'2021-02-03' d")
        found = row.select(trunc_millis_ntz("t"), format_iso("t"), format_iso("s"), format_iso("d"), trunc_millis_ntz("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == dt.datetime(2026, 3, 8, 2, 30, 0, 123000)
    assert found[1:4] == ("2026-03-08T02:30:00.123", "2026-03-08T02:30:00.000", "2021-02-03T00:00:00.000")
    assert found[4] == dt.datetime(2026, 3, 8, 2, 30)
