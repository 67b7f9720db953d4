"""Summary reports read from the catalog table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.jobs import sql
from ludex.operators import quality as Q
from ludex.operators import reports as R
from ludex.sources import tables as T


def scan_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the catalog table."""
    return T.catalog(spark, root)


SCAN_CATALOG_SQL = f"SELECT {sql.CATALOG_COLUMNS_SQL} FROM game_catalog"


def genre_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Every genre with its game count and share of all games, largest first."""
    return R.genre_breakdown(T.catalog(spark, root))


GENRE_BREAKDOWN_SQL = sql.genre_breakdown("SELECT genre FROM game_catalog")


def top_platforms(spark: SparkSession, root: str) -> DataFrame:
    """The five platform values with the most games."""
    return R.top_k(T.catalog(spark, root), "platform", 5)


TOP_PLATFORMS_SQL = sql.top_k("SELECT platform FROM game_catalog", "platform", 5)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total games and latest ingest time, from one scan."""
    return R.run_summary(T.catalog(spark, root))


RUN_SUMMARY_SQL = sql.run_summary("SELECT ingested_at FROM game_catalog")


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    return R.table_row_count(T.catalog(spark, root))


TABLE_ROW_COUNT_SQL = "SELECT count(*) AS db_count FROM game_catalog"


def count_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(T.catalog(spark, root), "genre")


COUNT_BY_GENRE_SQL = "SELECT genre, count(*) AS game_count FROM game_catalog GROUP BY genre"


def count_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(T.catalog(spark, root), "platform")


COUNT_BY_PLATFORM_SQL = (
    "SELECT platform, count(*) AS game_count FROM game_catalog GROUP BY platform"
)


def count_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(T.catalog(spark, root), "publisher")


COUNT_BY_PUBLISHER_SQL = (
    "SELECT publisher, count(*) AS game_count FROM game_catalog GROUP BY publisher"
)


def top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """The ten publishers with the most games."""
    return R.top_k(T.catalog(spark, root), "publisher", 10)


TOP_PUBLISHERS_SQL = sql.top_k("SELECT publisher FROM game_catalog", "publisher", 10)


def latest_ingest(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_ingest(T.catalog(spark, root))


LATEST_INGEST_SQL = "SELECT max(ingested_at) AS latest_ingest FROM game_catalog"


def platform_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each platform's count beside the table total and its share."""
    return R.share_of_total(R.count_by(T.catalog(spark, root), "platform"), "platform")


PLATFORM_SHARE_OF_TOTAL_SQL = f"""
SELECT platform, count(*) AS game_count, sum(count(*)) OVER () AS total,
       {sql.pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM game_catalog GROUP BY platform
"""


def release_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games per release year; unknown dates form one null group."""
    cat = T.catalog(spark, root).select(F.year("release_date").alias("release_year"))
    return R.count_by(cat, "release_year")


RELEASE_YEAR_COUNTS_SQL = """
SELECT CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS game_count
FROM game_catalog GROUP BY 1
"""


def genre_by_platform_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(T.catalog(spark, root), "genre", "platform")


GENRE_BY_PLATFORM_COUNTS_SQL = """
SELECT genre, platform, count(*) AS game_count FROM game_catalog GROUP BY genre, platform
"""


def freshness_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: games, and the newest and oldest ingest times."""
    return T.catalog(spark, root).groupBy("genre").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.max("ingested_at").alias("latest_ingest"),
        F.min("ingested_at").alias("oldest_ingest"),
    )


FRESHNESS_BY_GENRE_SQL = """
SELECT genre, count(*) AS game_count, max(ingested_at) AS latest_ingest,
       min(ingested_at) AS oldest_ingest
FROM game_catalog GROUP BY genre
"""


def gate_min_rows(spark: SparkSession, root: str) -> DataFrame:
    """The catalog must hold at least one hundred rows."""
    return Q.min_rows_gate(T.catalog(spark, root))


GATE_MIN_ROWS_SQL = """
SELECT 'min_rows' AS check_name, count(*) AS observed, 100.0::DOUBLE AS threshold,
       count(*) >= 100 AS passed
FROM game_catalog
"""


def stale_games_by_age(
    spark: SparkSession, root: str, run_time: datetime = datetime(2026, 3, 2)
) -> DataFrame:
    """Catalog games by whole days since their last ingest, as seen at ``run_time``."""
    return R.games_by_age(T.catalog(spark, root), run_time)


STALE_GAMES_BY_AGE_SQL = """
SELECT CAST(floor((epoch_us(TIMESTAMP '2026-03-02') - epoch_us(ingested_at)) / 86400000000) AS BIGINT)
         AS days_since_ingest, count(*) AS game_count
FROM game_catalog GROUP BY 1
"""
