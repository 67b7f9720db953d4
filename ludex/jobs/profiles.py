"""Data-quality profiles of the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.jobs import sql
from ludex.jobs.cleaning import accepted_records, clean_records
from ludex.operators import profile as P
from ludex.operators import quality as Q
from ludex.plans import work_folder
from ludex.sources import tables as T


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: records extracted and records left after cleaning."""
    return Q.batch_row_counts(T.records(spark, root))


BATCH_ROW_COUNTS_SQL = """
SELECT snapshot_id, count(*) AS extracted,
       count(*) FILTER (WHERE id IS NOT NULL AND title IS NOT NULL) AS transformed
FROM catalog_records GROUP BY snapshot_id
"""


def distinct_genres_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_genres_per_snapshot(clean_records(spark, root))


DISTINCT_GENRES_PER_SNAPSHOT_SQL = f"""
SELECT snapshot_id, count(DISTINCT genre) AS genres FROM ({sql.CLEAN}) GROUP BY snapshot_id
"""


def approx_distinct_genres_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_genres_per_snapshot(clean_records(spark, root))


def approx_distinct_games_per_platform(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_games_per_platform(accepted_records(spark, root))


def approx_distinct_games(spark: SparkSession, root: str) -> DataFrame:
    return P.approx_distinct_games(T.records(spark, root))


def distinct_games_by_range(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Estimated distinct games between any two fetch days.  The days' sketches are
    stored under ``work_root`` once, and every range is answered from them."""
    stored = f"{(work_root or work_folder(spark, 'sketches')).rstrip('/')}/games_by_day"
    P.daily_game_sketches(T.records(spark, root)).write.mode("overwrite").parquet(stored)
    return P.distinct_games_by_range(spark.read.parquet(stored))


def duplicate_keys_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_keys_per_snapshot(clean_records(spark, root))


DUPLICATE_KEYS_PER_SNAPSHOT_SQL = f"""
WITH v AS (
  SELECT snapshot_id, game_id, count(*) AS n FROM ({sql.CLEAN})
  GROUP BY snapshot_id, game_id, title, genre, platform, publisher, developer,
           release_date, description)
SELECT snapshot_id, game_id, sum(n)::BIGINT AS occurrences, count(*) AS distinct_versions
FROM v GROUP BY snapshot_id, game_id HAVING sum(n) > 1
"""


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.column_null_profile(T.records(spark, root))


RAW_COLUMNS = (
    "snapshot_id", "pos", "id", "title", "genre", "platform", "publisher", "developer",
    "release_date", "short_description", "thumbnail", "game_url", "fetched_at", "landed_at",
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    "FROM catalog_records"
    for c in RAW_COLUMNS
)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.exact_duplicate_rows(T.records(spark, root))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT snapshot_id, pos, count(*) AS copies FROM catalog_records
GROUP BY {', '.join(RAW_COLUMNS)} HAVING count(*) > 1
"""


def late_record_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.late_record_counts(T.records(spark, root))


LATE_RECORD_COUNTS_SQL = """
WITH first_fetch AS (SELECT snapshot_id, min(fetched_at) AS f FROM catalog_records GROUP BY 1),
cut AS (SELECT a.snapshot_id, (SELECT min(f) FROM first_fetch b WHERE b.snapshot_id > a.snapshot_id) AS newer
        FROM first_fetch a)
SELECT r.snapshot_id, count(*) AS rows,
       count(*) FILTER (WHERE c.newer IS NOT NULL AND r.landed_at > c.newer) AS late_rows
FROM catalog_records r JOIN cut c ON c.snapshot_id = r.snapshot_id
GROUP BY r.snapshot_id
"""


def landing_delay_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.landing_delay_by_snapshot(T.records(spark, root))


LANDING_DELAY_BY_SNAPSHOT_SQL = """
SELECT snapshot_id, count(*) AS rows,
       min(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS min_delay_s,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0 AS max_delay_s
FROM catalog_records GROUP BY snapshot_id
"""


def description_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: length quantiles of descriptions before and after cleaning."""
    return P.description_lengths(T.records(spark, root))


DESCRIPTION_LENGTH_PROFILE_SQL = """
WITH texts AS (
  SELECT snapshot_id, 'raw' AS stage, length(short_description) AS len FROM catalog_records
  UNION ALL
  SELECT snapshot_id, 'clean', length(short_description) FROM catalog_records
  WHERE id IS NOT NULL AND title IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, stage ORDER BY len) AS place,
         count(*) OVER (PARTITION BY snapshot_id, stage) AS n
  FROM texts WHERE len IS NOT NULL)
SELECT s.snapshot_id, s.stage, count(p.len) AS descriptions, min(len) AS min_length,
       min(len) FILTER (WHERE place * 100 >= 50 * n) AS p50,
       min(len) FILTER (WHERE place * 100 >= 90 * n) AS p90,
       min(len) FILTER (WHERE place * 100 >= 99 * n) AS p99, max(len) AS max_length
FROM (SELECT DISTINCT snapshot_id, stage
      FROM catalog_records CROSS JOIN (VALUES ('raw'), ('clean')) v(stage)) s
LEFT JOIN placed p ON p.snapshot_id = s.snapshot_id AND p.stage = s.stage
GROUP BY s.snapshot_id, s.stage
"""
