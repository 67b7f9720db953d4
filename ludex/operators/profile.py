"""Data-quality profiles of raw records: counts per snapshot, nulls, copies,
late landings and distinct-value estimates.

All of them are aggregations with map-side partial aggregation; the only
window runs over one row per snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.plans import join_small


def distinct_genres_per_snapshot(clean: DataFrame) -> DataFrame:
    """Exact number of distinct non-null normalised genres per snapshot."""
    return clean.groupBy("snapshot_id").agg(F.count_distinct("genre").alias("genres"))


def approx_distinct_genres_per_snapshot(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct genres per snapshot; mergeable
    partial sketches keep the shuffle to one sketch per snapshot and task."""
    return clean.groupBy("snapshot_id").agg(
        F.approx_count_distinct("genre", rsd).cast("double").alias("genres_estimate")
    )


def approx_distinct_games_per_platform(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    return accepted.groupBy("platform").agg(
        F.approx_count_distinct("game_id", rsd).cast("double").alias("games_estimate")
    )


def approx_distinct_games(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Distinct non-null ids over all records, standard error 0.5%."""
    return raw.agg(F.approx_count_distinct("id", rsd).cast("double").alias("games_estimate"))


def daily_game_sketches(raw: DataFrame, bits: int = 14) -> DataFrame:
    """Per fetch day, a sketch of the distinct ids, which can be merged with those of
    other days.  A sketch has about ``2**bits`` bytes at most and a standard error of
    ``0.83 / sqrt(2**bits)``, 0.65% by default."""
    return raw.groupBy(F.to_date("fetched_at").alias("day")).agg(F.hll_sketch_agg("id", bits).alias("sketch"))


def distinct_games_by_range(sketches: DataFrame) -> DataFrame:
    """Estimates for every range of days, from the days' sketches alone.

    A range is the one that ends a day earlier, merged with one more sketch."""
    days = sketches.agg(F.array_sort(F.collect_set("day"))).scalar()  # one value per day
    ranges = sketches.withColumn("days", days).select("day", "sketch", F.explode("days").alias("from_day")).where("from_day <= day")
    upto = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).cast("double")
    return ranges.select("from_day", F.col("day").alias("to_day"), estimate.alias("games_estimate"))


VERSION_COLUMNS = ("title", "genre", "platform", "publisher", "developer", "release_date", "description")


def duplicate_keys_per_snapshot(clean: DataFrame) -> DataFrame:
    """Keys with more than one clean row in a snapshot, with the number of
    rows and of distinct value combinations (null equals null).

    Two aggregation levels: rows collapse per (snapshot, key, version) first,
    so a hot key repeated thousands of times shuffles once per version.
    """
    per_version = clean.groupBy("snapshot_id", "game_id", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_version.groupBy("snapshot_id", "game_id")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("occurrences") > 1)
    )


def column_null_profile(raw: DataFrame) -> DataFrame:
    """For every column: all rows and rows holding null, in one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns
    ]
    wide = raw.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in raw.columns]
    )
    return wide.select(F.col("__rows").alias("rows"), F.explode(pairs).alias("p")).select(
        "p.column_name", "rows", "p.nulls"
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (null equals null) with two
    or more copies."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("snapshot_id", "pos", "copies")
    )


def landing_delay_by_snapshot(raw: DataFrame) -> DataFrame:
    """Least and greatest landed_at - fetched_at per snapshot, in seconds with
    microsecond precision."""
    delay = F.timestamp_diff("MICROSECOND", "fetched_at", "landed_at") / F.lit(1_000_000.0)
    return raw.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def late_record_counts(raw: DataFrame) -> DataFrame:
    """Per snapshot: rows, and rows that landed after any newer snapshot had
    been fetched.

    Per snapshot, the least fetched_at of all greater snapshots is a suffix
    minimum over one row per snapshot; it is then compared with each row's
    landing time through a (pre-aggregated) max over landing times.
    """
    per_snap = raw.groupBy("snapshot_id").agg(F.min("fetched_at").alias("first_fetch"))
    later = Window.orderBy("snapshot_id").rowsBetween(1, Window.unboundedFollowing)
    cutoffs = per_snap.select(
        "snapshot_id", F.min("first_fetch").over(later).alias("newer_fetch")
    )
    flagged = join_small(raw.select("snapshot_id", "landed_at"), cutoffs, "snapshot_id")
    late = F.col("newer_fetch").isNotNull() & (F.col("landed_at") > F.col("newer_fetch"))
    return flagged.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )


def overtaken_snapshots(landed: DataFrame) -> DataFrame:
    """Snapshots that landed after some newer snapshot (greater id, strictly
    earlier landed_at), with the number of such newer snapshots.

    Input: one row per snapshot.  In id order, any two snapshots lie in the two
    halves of exactly one aligned block whose length is a power of two.  Within
    each block, a running count by landing time gives every snapshot of the
    older half the newer ones that landed before it, so no pairs are formed.
    """
    known = landed.where(F.col("snapshot_id").isNotNull() & F.col("landed_at").isNotNull())
    placed = known.withColumn("place", F.dense_rank().over(Window.orderBy("snapshot_id")) - 1)
    placed = placed.withColumn("last", F.max("place").over(Window.partitionBy()))
    halves = placed.select("*", F.explode(F.expr("sequence(0, length(bin(last)) - 1)")).alias("level")).select(
        "snapshot_id",
        "landed_at",
        "level",
        F.expr("shiftright(place, level + 1)").alias("block"),
        F.expr("shiftright(place, level) % 2").alias("newer"),
    )
    # at equal times the older half comes first, so only strictly earlier landings count
    earlier = Window.partitionBy("level", "block").orderBy("landed_at", "newer")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = halves.withColumn("n", F.sum("newer").over(earlier)).where(F.col("newer") == 0)
    overtaken = counted.groupBy("snapshot_id", "landed_at").agg(F.sum("n").alias("overtaken_by"))
    return overtaken.where(F.col("overtaken_by") > 0)


def description_lengths(raw: DataFrame) -> DataFrame:
    """Per snapshot, exact length quantiles of descriptions in all rows and in clean rows.

    Quantiles are read from counts per length, so repeated lengths are summed
    before the shuffle and no snapshot's texts meet in one task.
    """
    length = F.char_length("short_description").cast("long")
    known = F.col("short_description").isNotNull()
    complete = F.col("id").isNotNull() & F.col("title").isNotNull()
    counts = raw.groupBy("snapshot_id", length.alias("length")).agg(
        F.count_if(known).alias("raw"), F.count_if(known & complete).alias("clean")
    )
    stages = counts.unpivot(["snapshot_id", "length"], ["raw", "clean"], "stage", "n")
    w = Window.partitionBy("snapshot_id", "stage")
    upto = w.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = stages.withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(w)})
    occurs = F.col("n") > 0

    def quantile(percent: int) -> Column:
        return F.min(F.when(occurs & (F.col("upto") * 100 >= F.col("total") * percent), F.col("length")))

    return summed.groupBy("snapshot_id", "stage").agg(
        F.sum("n").alias("descriptions"),
        F.min(F.when(occurs, F.col("length"))).alias("min_length"),
        quantile(50).alias("p50"),
        quantile(90).alias("p90"),
        quantile(99).alias("p99"),
        F.max(F.when(occurs, F.col("length"))).alias("max_length"),
    )
