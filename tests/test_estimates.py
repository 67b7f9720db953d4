"""The distinct-count estimates stay within their stated error of the exact
counts, computed by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from ludex.jobs import profiles, sql
from tests.compare import duck
from tests.conftest import data_root

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _within(estimate: float, exact: int, rel: float) -> bool:
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_games_estimate(spark, folder):
    root = os.path.join(data_root(), folder)
    (estimate,) = profiles.approx_distinct_games(spark, root).first()
    (exact,) = duck(root).execute("SELECT count(DISTINCT id) FROM catalog_records").fetchone()
    assert _within(estimate, exact, 0.02), (estimate, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_genres_per_snapshot_estimate(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r.snapshot_id: r.genres_estimate for r in profiles.approx_distinct_genres_per_snapshot(spark, root).collect()}
    exact = dict(
        duck(root).execute(f"SELECT snapshot_id, count(DISTINCT genre) FROM ({sql.CLEAN}) GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    assert all(_within(got[s], exact[s], 0.05) for s in exact), (got, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_games_per_platform_estimate(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r.platform: r.games_estimate for r in profiles.approx_distinct_games_per_platform(spark, root).collect()}
    exact = dict(
        duck(root)
        .execute(f"SELECT platform, count(DISTINCT game_id) FROM ({sql.ACCEPTED}) GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(_within(got[p], exact[p], 0.05) for p in exact), (got, exact)
