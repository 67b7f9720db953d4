"""JSON Lines export and import of cleaned catalog rows.

Every field is written, nulls explicitly, with dates and times as ISO-8601
text with milliseconds; the import restores the types from one fixed schema,
so text that looks numeric stays text and nothing depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions import format_iso, parse_timestamp_lenient
from ludex.schema import CATALOG_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false"}
TEXT_COLUMNS = ("title", "genre", "platform", "publisher", "developer", "description")
EXPORT_SCHEMA = (
    "snapshot_id bigint, pos bigint, record struct<game_id: bigint, "
    + ", ".join(f"{c}: string" for c in ("title", "genre", "platform", "publisher", "developer"))
    + ", release_date: string, description: string, ingested_at: string>"
)


def record_struct(clean: DataFrame):
    """The nine catalog fields as one struct, temporal values as ISO text."""
    fields = []
    for c in CATALOG_COLUMNS:
        if c in ("release_date", "ingested_at"):
            fields.append(format_iso(c).alias(c))
        else:
            fields.append(F.col(c))
    return F.struct(*fields)


def export_records(clean: DataFrame) -> DataFrame:
    """(snapshot_id, pos, record): record is one JSON object with every key."""
    return clean.select(
        "snapshot_id", "pos", F.to_json(record_struct(clean), JSON_OPTIONS).alias("record")
    )


def write_json_records(clean: DataFrame, path: str) -> None:
    """Write JSON Lines files: snapshot_id, pos and the nested record, nulls
    written as JSON null."""
    out = clean.select("snapshot_id", "pos", record_struct(clean).alias("record"))
    out.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back with types restored: the date from its ISO
    text, the ingest time as a timestamp without zone; bad text gives null."""
    df = spark.read.schema(EXPORT_SCHEMA).json(path)
    rel = F.col("record.release_date")
    return df.select(
        "snapshot_id",
        "pos",
        F.col("record.game_id").alias("game_id"),
        *[F.col(f"record.{c}").alias(c) for c in TEXT_COLUMNS[:-1]],
        F.to_date(parse_timestamp_lenient(rel)).alias("release_date"),
        F.col("record.description").alias("description"),
        parse_timestamp_lenient(F.col("record.ingested_at")).alias("ingested_at"),
    )


def read_json_lines_as_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported lines with the record kept as its JSON text."""
    return spark.read.schema("snapshot_id bigint, pos bigint, record string").json(path)
