"""Cleaning raw feed records into typed catalog rows.

Raw records carry ``snapshot_id`` and ``pos`` (position in the snapshot), which
replace row order: "last row wins" becomes "greatest (snapshot_id, pos) wins".
Every step here is a narrow projection or filter except the per-snapshot
ingest time, a tiny aggregate joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions import normalize_category, parse_date_lenient, strip_text, trunc_millis_ntz
from ludex.plans import join_small
from ludex.schema import KEY_MAX, KEY_MIN, RECORD_FIELDS, TEXT_LIMITS

ORDER_COLUMNS = ("snapshot_id", "pos")
RENAMES = {"id": "game_id", "short_description": "description"}
CLEAN_COLUMNS = (
    "snapshot_id",
    "pos",
    "game_id",
    "title",
    "genre",
    "platform",
    "publisher",
    "developer",
    "release_date",
    "description",
    "ingested_at",
)


def project_required(raw: DataFrame) -> DataFrame:
    """Keep snapshot_id, pos and the eight catalog fields; drop the rest."""
    missing = [c for c in ORDER_COLUMNS + RECORD_FIELDS if c not in raw.columns]
    if missing:
        raise KeyError(f"required fields absent from the batch: {missing}")
    return raw.select(*ORDER_COLUMNS, *RECORD_FIELDS)


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """id -> game_id, short_description -> description."""
    return df.withColumnsRenamed(mapping)


def snapshot_ingest_times(raw: DataFrame) -> DataFrame:
    """One row per snapshot: its ingest time, the earliest fetched_at of its
    rows cut to milliseconds.  Taken from the data, never from the clock, so
    every action and every replay sees the same value."""
    return raw.groupBy("snapshot_id").agg(
        trunc_millis_ntz(F.min("fetched_at")).alias("ingested_at")
    )


def stamp_ingest_time(raw: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Add the snapshot's shared ``ingested_at`` to every record."""
    if times is None:
        times = snapshot_ingest_times(raw)
    return join_small(raw, times, "snapshot_id")


def is_incomplete(id_col: str = "id", title_col: str = "title") -> Column:
    return F.col(id_col).isNull() | F.col(title_col).isNull()


def drop_incomplete(df: DataFrame, id_col: str = "id", title_col: str = "title") -> DataFrame:
    """Drop rows without id or title; blank titles are not null and stay."""
    return df.where(F.col(id_col).isNotNull() & F.col(title_col).isNotNull())


def quarantine_incomplete(raw: DataFrame) -> DataFrame:
    """The rows ``drop_incomplete`` removes, whole, with the reason."""
    reason = (
        F.when(F.col("id").isNull() & F.col("title").isNull(), "null_id_and_title")
        .when(F.col("id").isNull(), "null_id")
        .otherwise("null_title")
    )
    return raw.where(is_incomplete()).withColumn("reason", reason)


def clean_columns(raw: DataFrame) -> list[Column]:
    """The cleaning projection from raw record columns to catalog columns."""
    return [
        F.col("snapshot_id"),
        F.col("pos"),
        F.col("id").alias("game_id"),
        strip_text("title").alias("title"),
        normalize_category("genre").alias("genre"),
        normalize_category("platform").alias("platform"),
        strip_text("publisher").alias("publisher"),
        strip_text("developer").alias("developer"),
        parse_date_lenient("release_date").alias("release_date"),
        F.col("short_description").alias("description"),
    ]


def clean_batch(raw: DataFrame, unchanged: tuple[str, ...] = ()) -> DataFrame:
    """Whole transform: project, rename, parse dates, strip and normalise
    text, stamp the ingest time and drop rows without id or title.

    Duplicate rows and keys stay; deduplication is a later step.  Columns
    named in ``unchanged`` are kept as they are.
    """
    times = snapshot_ingest_times(raw)
    rows = drop_incomplete(raw).select(*clean_columns(raw), *unchanged)
    return join_small(rows, times, "snapshot_id").select(*CLEAN_COLUMNS, *unchanged)


def limit_violation_columns() -> list[tuple[str, Column, Column]]:
    """(column name, violated?, reported length) per limited column."""
    out = [
        (
            "game_id",
            (F.col("game_id") < F.lit(KEY_MIN)) | (F.col("game_id") > F.lit(KEY_MAX)),
            F.lit(None).cast("long"),
        )
    ]
    for name, limit in TEXT_LIMITS.items():
        length = F.char_length(name).cast("long")
        out.append((name, length > F.lit(limit), length))
    return out


def limit_violations(clean: DataFrame) -> DataFrame:
    """One row per clean row and column that breaks the target's limits:
    a key outside 32-bit integers or text longer than its column allows
    (lengths in code points, after stripping)."""
    checks = F.array(
        *[
            F.when(bad, F.struct(F.lit(name).alias("column_name"), length.alias("length")))
            for name, bad, length in limit_violation_columns()
        ]
    )
    return (
        clean.select("snapshot_id", "pos", F.explode(F.array_compact(checks)).alias("v"))
        .select("snapshot_id", "pos", "v.column_name", "v.length")
    )


def has_violation() -> Column:
    cond = F.lit(False)
    for _, bad, _ in limit_violation_columns():
        cond = cond | F.coalesce(bad, F.lit(False))
    return cond


def rejected_snapshots(clean: DataFrame) -> DataFrame:
    """Snapshots holding at least one limit violation, with their count."""
    return (
        clean.where(has_violation())
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("violating_rows"))
    )


def applied_snapshots(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Ids of the snapshots without any violation, with or without clean rows."""
    bad = rejected_snapshots(clean).select("snapshot_id")
    ids = raw.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
    return ids.join(bad, "snapshot_id", "left_anti")


def enforce_limits(clean: DataFrame) -> DataFrame:
    """Keep the clean rows of snapshots without any violation.

    A violating snapshot is rejected whole, even if a later duplicate of the
    offending key would have replaced the bad row, as a database load of the
    snapshot would fail as one transaction.
    """
    bad = rejected_snapshots(clean).select("snapshot_id")
    return join_small(clean, bad, "snapshot_id", how="left_anti")
