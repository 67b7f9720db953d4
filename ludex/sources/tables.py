"""Parquet tables of a catalog data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs take the folder as an argument and read only the columns they use; the
scan then prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RECORDS = "catalog_records"
BODIES = "catalog_bodies"
CATALOG = "game_catalog"
SOURCES = "feed_sources"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table of the data folder."""
    return spark.read.parquet(table_path(root, name))


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def bodies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BODIES)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG)


def feed_sources(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SOURCES)
