"""Version chains cut into small rank buckets link exactly like one
unbroken chain per key, and so give the same per-snapshot history."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ludex.jobs.cleaning import accepted_records
from ludex.jobs import history as jobs
from ludex.operators import history as H
from ludex.operators.profile import overtaken_snapshots
from ludex.sources import tables as T
from tests.conftest import data_root


def _chain_rows(h: H.History) -> Counter:
    return Counter(tuple(r) for r in h.chain.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("bucket_ranks", [1, 2, 5])
def test_bucketed_chain_equals_whole_chain(spark, folder, bucket_ranks):
    root = os.path.join(data_root(), folder)
    base, accepted = T.catalog(spark, root), accepted_records(spark, root)
    whole = H.build_history(base, accepted, bucket_ranks=10**9)
    cut = H.build_history(base, accepted, bucket_ranks=bucket_ranks)
    assert whole.count > bucket_ranks
    assert _chain_rows(cut) == _chain_rows(whole)
    got = Counter(tuple(r) for r in H.genre_share_by_rank(cut).collect())
    want = Counter(tuple(r) for r in H.genre_share_by_rank(whole).collect())
    assert got == want


def test_snapshot_without_clean_rows_is_reported(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    raw, last = T.records(spark, root), 1_000_000
    titleless = raw.limit(3).withColumn("title", F.lit(None).cast("string")).withColumn("snapshot_id", F.lit(last).cast("long"))
    raw.unionByName(titleless).write.parquet(f"{scratch_dir}/catalog_records.parquet")
    T.catalog(spark, root).write.parquet(f"{scratch_dir}/game_catalog.parquet")
    changes = {r.snapshot_id: r for r in jobs.snapshot_change_counts(spark, scratch_dir).collect()}
    sizes = {r.snapshot_id: r for r in jobs.run_summary_history(spark, scratch_dir).collect()}
    gates = {r.snapshot_id: r for r in jobs.gate_load_ratio(spark, scratch_dir).collect()}
    before = max(set(sizes) - {last})
    assert (changes[last].inserted, changes[last].updated, changes[last].untouched) == (0, 0, sizes[last].total_games)
    assert sizes[last][1:] == sizes[before][1:]
    assert (gates[last].threshold, gates[last].passed) == (0.0, True)
    shares = jobs.genre_share_by_snapshot(spark, scratch_dir).where(F.col("snapshot_id") == last)
    assert shares.agg(F.sum("game_count")).first()[0] == sizes[last].total_games


def test_greatest_value_over_each_rank(spark):
    draw = random.Random(3)
    spans = [(a, draw.randint(a, 41), draw.randint(0, 99)) for a in (draw.randint(1, 40) for _ in range(25))]
    found = H._greatest_over(spark.createDataFrame(spans, "start int, stop int, t int"), spark.range(1, 42).selectExpr("int(id) rank"), 41)
    got = {r[0]: r[1] for r in found.groupBy("rank").agg(F.max("t")).collect()}
    assert got == {k: max(t for a, b, t in spans if a <= k < b) for k in range(1, 42) if any(a <= k < b for a, b, _ in spans)}


def test_overtaken_snapshots_match_all_pairs_without_forming_them(spark):
    draw, start = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(3 * i, start + dt.timedelta(hours=draw.randint(0, 20))) for i in range(37)]
    found = overtaken_snapshots(spark.createDataFrame([*rows, (500, None)], "snapshot_id long, landed_at timestamp_ntz"))
    counts = {i: sum(j > i and u < t for j, u in rows) for i, t in rows}
    assert {r.snapshot_id: r.overtaken_by for r in found.collect()} == {i: n for i, n in counts.items() if n}
    assert "NestedLoop" not in found._jdf.queryExecution().toString()
