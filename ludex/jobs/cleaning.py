"""Cleaning jobs: raw record snapshots to typed, limit-checked catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import format_iso, normalize_category, parse_date_lenient
from ludex.jobs import sql
from ludex.operators import clean as C
from ludex.plans import work_folder
from ludex.sources import tables as T


def clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, typed rows of every record snapshot."""
    return C.clean_batch(T.records(spark, root))


def accepted_records(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of the snapshots that pass the target's column limits."""
    return C.enforce_limits(clean_records(spark, root))


def clean_batch(spark: SparkSession, root: str) -> DataFrame:
    """Strip and normalise text, parse dates, stamp the snapshot's ingest
    time and drop rows without id or title; repeats stay."""
    return clean_records(spark, root)


CLEAN_BATCH_SQL = sql.CLEAN


def project_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """snapshot_id, pos and the eight feed fields of every raw record."""
    return C.project_required(T.records(spark, root))


PROJECT_REQUIRED_FIELDS_SQL = """
SELECT snapshot_id, pos, id, title, genre, platform, publisher, developer,
       release_date, short_description
FROM catalog_records
"""


def rename_record_columns(spark: SparkSession, root: str) -> DataFrame:
    """The projected records under catalog names (game_id, description)."""
    return C.rename_columns(C.project_required(T.records(spark, root)))


RENAME_RECORD_COLUMNS_SQL = """
SELECT snapshot_id, pos, id AS game_id, title, genre, platform, publisher, developer,
       release_date, short_description AS description
FROM catalog_records
"""


def stamp_ingest_time(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its snapshot's shared ingest time."""
    raw = T.records(spark, root).select("snapshot_id", "pos", "id", "fetched_at")
    return C.stamp_ingest_time(raw).select("snapshot_id", "pos", "id", "ingested_at")


STAMP_INGEST_TIME_SQL = """
SELECT r.snapshot_id, r.pos, r.id, s.ingested_at
FROM catalog_records r
JOIN (SELECT snapshot_id, date_trunc('millisecond', min(fetched_at)) AS ingested_at
      FROM catalog_records GROUP BY snapshot_id) s ON s.snapshot_id = r.snapshot_id
"""


def drop_incomplete_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with both an id and a title; blank titles stay."""
    raw = T.records(spark, root).select("snapshot_id", "pos", "id", "title")
    return C.drop_incomplete(raw)


DROP_INCOMPLETE_RECORDS_SQL = """
SELECT snapshot_id, pos, id, title FROM catalog_records
WHERE id IS NOT NULL AND title IS NOT NULL
"""


def incomplete_record_quarantine(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """The records dropped for a missing id or title, with the reason.  The whole
    records are kept in ``incomplete_records`` under ``work_root``."""
    stored = f"{(work_root or work_folder(spark, 'quarantine')).rstrip('/')}/incomplete_records"
    C.quarantine_incomplete(T.records(spark, root)).write.mode("overwrite").parquet(stored)
    return spark.read.parquet(stored).select("snapshot_id", "pos", "reason")


INCOMPLETE_RECORD_QUARANTINE_SQL = """
SELECT snapshot_id, pos,
       CASE WHEN id IS NULL AND title IS NULL THEN 'null_id_and_title'
            WHEN id IS NULL THEN 'null_id' ELSE 'null_title' END AS reason
FROM catalog_records WHERE id IS NULL OR title IS NULL
"""


def column_limit_violations(spark: SparkSession, root: str) -> DataFrame:
    """Each clean row and column outside the target's key range or length."""
    return C.limit_violations(clean_records(spark, root))


COLUMN_LIMIT_VIOLATIONS_SQL = f"""
WITH c AS ({sql.CLEAN})
SELECT snapshot_id, pos, 'game_id' AS column_name, CAST(NULL AS BIGINT) AS length FROM c
WHERE game_id NOT BETWEEN -2147483648 AND 2147483647
""" + "".join(
    f"""UNION ALL
SELECT snapshot_id, pos, '{name}', CAST(length({name}) AS BIGINT) FROM c WHERE length({name}) > {limit}
"""
    for name, limit in (
        ("title", 255),
        ("genre", 100),
        ("platform", 100),
        ("publisher", 255),
        ("developer", 255),
    )
)


def enforce_column_limits(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of snapshots without any violation; a violating snapshot
    is rejected whole."""
    return accepted_records(spark, root)


ENFORCE_COLUMN_LIMITS_SQL = sql.ACCEPTED


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw genre/platform spelling and its normalised value."""
    raw = T.records(spark, root)
    spellings = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("genre").alias("field"), F.col("genre").alias("raw")),
                F.struct(F.lit("platform").alias("field"), F.col("platform").alias("raw")),
            )
        ).alias("v")
    ).select("v.field", "v.raw")
    distinct = spellings.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("field", "raw", normalize_category("raw").alias("normalized"))


NORMALIZE_CATEGORIES_SQL = f"""
SELECT DISTINCT 'genre' AS field, genre AS raw, lower(trim(genre, {sql.WS})) AS normalized
FROM catalog_records WHERE genre IS NOT NULL
UNION
SELECT DISTINCT 'platform', platform, lower(trim(platform, {sql.WS}))
FROM catalog_records WHERE platform IS NOT NULL
"""


def parse_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw release-date text and the date it parses to."""
    raw = T.records(spark, root).select(F.col("release_date").alias("raw"))
    distinct = raw.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", parse_date_lenient("raw").alias("release_date"))


PARSE_RELEASE_DATES_SQL = f"""
SELECT raw, {sql.parse_date('raw')} AS release_date
FROM (SELECT DISTINCT release_date AS raw FROM catalog_records WHERE release_date IS NOT NULL)
"""


def format_iso_times(spark: SparkSession, root: str) -> DataFrame:
    """The clean rows' release date and ingest time as ISO text."""
    clean = clean_records(spark, root)
    return clean.select(
        "snapshot_id",
        "pos",
        format_iso("release_date").alias("release_date_text"),
        format_iso("ingested_at").alias("ingested_at_text"),
    )


FORMAT_ISO_TIMES_SQL = f"""
SELECT snapshot_id, pos,
       strftime(release_date, '%Y-%m-%dT00:00:00.000') AS release_date_text,
       strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%g') AS ingested_at_text
FROM ({sql.CLEAN})
"""
