"""JSON Lines export of the cleaned batch and its typed re-import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.jobs import sql
from ludex.jobs.cleaning import clean_records
from ludex.plans import work_folder
from ludex.sources import json_io as J


def export_clean_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the cleaned batch as JSON Lines and return the written records."""
    out = out or work_folder(spark, "export")
    J.write_json_records(clean_records(spark, root), out)
    return J.read_json_lines_as_text(spark, out)


def json_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the cleaned batch as JSON and read it back with types restored."""
    out = out or work_folder(spark, "export")
    J.write_json_records(clean_records(spark, root), out)
    return J.read_json_records(spark, out)


JSON_ROUND_TRIP_SQL = sql.CLEAN
