"""Summary reports over the catalog table.

Group counts are partial/final hash aggregates; the grand total is summed from
the aggregated rows, never re-scanned, and top-k uses ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import percent_round


def count_by(table: DataFrame, *columns: str, name: str = "game_count") -> DataFrame:
    """Rows per group; a null value is its own group."""
    return table.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def label_order(*columns: str) -> list:
    """Largest group first, then labels ascending by code point, nulls last."""
    return [F.col("game_count").desc()] + [F.col(c).asc_nulls_last() for c in columns]


def share_of_total(counts: DataFrame, column: str) -> DataFrame:
    """Each group's count, the total over all groups and its percentage.

    The total is a window over the already aggregated rows (one row per
    group), so the single-partition step only ever sees group rows.
    """
    total = F.sum("game_count").over(Window.partitionBy())
    return counts.select(
        column,
        "game_count",
        total.cast("long").alias("total"),
    ).withColumn("pct", percent_round("game_count", "total"))


def genre_breakdown(table: DataFrame, column: str = "genre") -> DataFrame:
    """Every genre with its count and percentage of all rows, largest first."""
    return genre_shares(count_by(table, column), column)


def genre_shares(counts: DataFrame, column: str = "genre") -> DataFrame:
    """The same report from the number of games per genre."""
    shares = share_of_total(counts, column)
    return shares.select(column, "game_count", "pct").orderBy(*label_order(column))


def top_k(table: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The k largest groups; ties are broken by label so the list stays k long."""
    return count_by(table, column).orderBy(*label_order(column)).limit(k)


def table_row_count(table: DataFrame) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("db_count"))


def latest_ingest(table: DataFrame) -> DataFrame:
    return table.agg(F.max("ingested_at").alias("latest_ingest"))


def run_summary(table: DataFrame) -> DataFrame:
    """Total rows and latest ingest time from one scan of one table version."""
    return table.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.max("ingested_at").alias("latest_ingest"),
    )


def games_by_age(table: DataFrame, run_time: datetime) -> DataFrame:
    """Games per number of whole days between their last ingest and ``run_time``.

    Dates and times of day are compared apart, so the session time zone plays no part.
    """
    rows = table.select(F.lit(run_time.isoformat(" ")).cast("timestamp_ntz").alias("run"), "ingested_at")
    days = """datediff(date(run), date(ingested_at)) - if(
        ingested_at - cast(date(ingested_at) as timestamp_ntz) > run - cast(date(run) as timestamp_ntz), 1, 0)"""
    age = F.expr(days).cast("long").alias("days_since_ingest")
    return rows.groupBy(age).agg(F.count(F.lit(1)).alias("game_count"))
