"""The catalog as it stood after each accepted record snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.jobs import sql
from ludex.jobs.cleaning import clean_records
from ludex.operators import clean as C
from ludex.operators import history as H
from ludex.sources import tables as T


def catalog_history(spark: SparkSession, root: str) -> tuple[H.History, DataFrame]:
    clean = clean_records(spark, root)
    accepted = C.enforce_limits(clean)
    applied = C.applied_snapshots(T.records(spark, root), clean)
    return H.build_history(T.catalog(spark, root), accepted, applied=applied), accepted


def snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot: keys inserted, overwritten and left untouched."""
    return H.change_counts(catalog_history(spark, root)[0])


SNAPSHOT_CHANGE_COUNTS_SQL = f"""
WITH ver AS ({sql.VERSIONS}),
snaps AS ({sql.APPLIED}),
before AS (
  SELECT s.snapshot_id, k.game_id FROM snaps s
  JOIN (SELECT game_id, NULL AS born FROM game_catalog
        UNION SELECT game_id, snapshot_id FROM ver) k
    ON k.born IS NULL OR k.born < s.snapshot_id
  GROUP BY s.snapshot_id, k.game_id),
sizes AS (SELECT snapshot_id, count(*) AS n FROM before GROUP BY snapshot_id),
marks AS (
  SELECT v.snapshot_id, b.game_id IS NOT NULL AS seen FROM ver v
  LEFT JOIN before b ON b.snapshot_id = v.snapshot_id AND b.game_id = v.game_id)
SELECT n.snapshot_id,
       count(*) FILTER (WHERE NOT seen) AS inserted,
       count(*) FILTER (WHERE seen) AS updated,
       coalesce(max(s.n), 0) - count(*) FILTER (WHERE seen) AS untouched
FROM snaps n LEFT JOIN marks m ON m.snapshot_id = n.snapshot_id
LEFT JOIN sizes s ON s.snapshot_id = n.snapshot_id
GROUP BY n.snapshot_id
"""


def snapshot_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot and key: 'insert', 'same' content or 'update'."""
    return H.key_changes(catalog_history(spark, root)[0])


_SAME = " AND ".join(
    f"v.{c} IS NOT DISTINCT FROM p.{c}"
    for c in ("title", "genre", "platform", "publisher", "developer", "release_date", "description")
)

# Per applied snapshot and key, the key's row just before that snapshot: the
# newest earlier accepted version, else the old catalog row.
_PRIOR = """
prior AS (
  SELECT v.snapshot_id AS after_id, v.game_id, p.* EXCLUDE (game_id, snapshot_id) FROM ver v
  JOIN (SELECT snapshot_id, game_id, title, genre, platform, publisher, developer,
               release_date, description FROM ver
        UNION ALL
        SELECT NULL, game_id, title, genre, platform, publisher, developer,
               release_date, description FROM game_catalog) p
    ON p.game_id = v.game_id AND (p.snapshot_id IS NULL OR p.snapshot_id < v.snapshot_id)
  QUALIFY row_number() OVER (PARTITION BY v.snapshot_id, v.game_id
                             ORDER BY p.snapshot_id DESC NULLS LAST) = 1)"""

SNAPSHOT_KEY_CHANGES_SQL = f"""
WITH ver AS ({sql.VERSIONS}),{_PRIOR}
SELECT v.snapshot_id, v.game_id,
       CASE WHEN p.game_id IS NULL THEN 'insert' WHEN {_SAME} THEN 'same' ELSE 'update' END AS change
FROM ver v LEFT JOIN prior p ON p.after_id = v.snapshot_id AND p.game_id = v.game_id
"""


def title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot and key whose stripped title differs from the
    key's row just before it: the old and the new title.  Renames in the
    feed show up here; new keys do not."""
    return H.title_changes(catalog_history(spark, root)[0])


TITLE_CHANGES_SQL = f"""
WITH ver AS ({sql.VERSIONS}),{_PRIOR}
SELECT v.snapshot_id, v.game_id, p.title AS old_title, v.title AS new_title
FROM ver v JOIN prior p ON p.after_id = v.snapshot_id AND p.game_id = v.game_id
WHERE v.title IS DISTINCT FROM p.title
"""


def run_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot: table size and latest ingest time right after it."""
    return H.summary_history(catalog_history(spark, root)[0])


RUN_SUMMARY_HISTORY_SQL = f"""
SELECT after_id AS snapshot_id, count(*) AS total_games, max(ingested_at) AS latest_ingest
FROM ({sql.STATES}) GROUP BY after_id
"""


def genre_share_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The genre breakdown as it read right after each applied snapshot."""
    return H.genre_share_by_rank(catalog_history(spark, root)[0])


GENRE_SHARE_BY_SNAPSHOT_SQL = f"""
SELECT after_id AS snapshot_id, genre, count(*) AS game_count,
       {sql.pct('count(*)', 'sum(count(*)) OVER (PARTITION BY after_id)')} AS pct
FROM ({sql.STATES}) GROUP BY after_id, genre
"""


def gate_load_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot: table size after it against 0.9 x its clean rows."""
    h, accepted = catalog_history(spark, root)
    return H.load_ratio_gates(h, accepted)


GATE_LOAD_RATIO_SQL = f"""
WITH sizes AS (SELECT after_id AS snapshot_id, count(*) AS observed FROM ({sql.STATES}) GROUP BY after_id),
tr AS (SELECT snapshot_id, count(*) AS transformed FROM ({sql.ACCEPTED}) GROUP BY snapshot_id)
SELECT s.snapshot_id, 'load_ratio' AS check_name, s.observed,
       coalesce(t.transformed, 0) * 9 / 10.0 AS threshold,
       s.observed * 10 >= coalesce(t.transformed, 0) * 9 AS passed
FROM sizes s LEFT JOIN tr t ON t.snapshot_id = s.snapshot_id
"""


def genre_churn_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per applied snapshot and genre: games that entered and left the genre."""
    return H.genre_churn(catalog_history(spark, root)[0])


GENRE_CHURN_BY_SNAPSHOT_SQL = f"""
WITH ver AS ({sql.VERSIONS}),{_PRIOR},
moved AS (
  SELECT v.snapshot_id, v.genre, p.genre AS old, p.game_id IS NOT NULL AS had
  FROM ver v LEFT JOIN prior p ON p.after_id = v.snapshot_id AND p.game_id = v.game_id
  WHERE p.game_id IS NULL OR v.genre IS DISTINCT FROM p.genre)
SELECT snapshot_id, genre, CAST(sum(i) AS BIGINT) AS games_entered, CAST(sum(o) AS BIGINT) AS games_left
FROM (SELECT snapshot_id, genre, 1 AS i, 0 AS o FROM moved
      UNION ALL SELECT snapshot_id, old, 0, 1 FROM moved WHERE had)
GROUP BY snapshot_id, genre
"""


def game_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that the catalog overwrites: each game's content by period."""
    return H.content_periods(catalog_history(spark, root)[0])


_CONTENT = "title, genre, platform, publisher, developer, release_date, description"

GAME_HISTORY_SQL = f"""
WITH states AS (
  SELECT game_id, snapshot_id, ingested_at, {_CONTENT} FROM ({sql.VERSIONS})
  UNION ALL SELECT game_id, NULL, ingested_at, {_CONTENT} FROM game_catalog),
marked AS (
  SELECT *, ROW({_CONTENT}) IS DISTINCT FROM lag(ROW({_CONTENT})) OVER w AS starts
  FROM states WINDOW w AS (PARTITION BY game_id ORDER BY snapshot_id NULLS FIRST)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY game_id ORDER BY snapshot_id NULLS FIRST) AS version
  FROM marked),
periods AS (
  SELECT game_id, version, arg_min(ingested_at, coalesce(snapshot_id, -1)) AS valid_from,
         arg_max(ingested_at, coalesce(snapshot_id, -1)) AS last_seen, {_CONTENT}
  FROM numbered GROUP BY game_id, version, {_CONTENT})
SELECT game_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY game_id ORDER BY version) AS valid_to, last_seen, {_CONTENT}
FROM periods
"""
