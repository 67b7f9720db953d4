"""Schemas, column names and limits of the catalog data model."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Characters removed from both ends of text fields: every code point that
# Python's str.strip() treats as whitespace (29 in all).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The eight fields every feed record is expected to carry.
RECORD_FIELDS = (
    "id",
    "title",
    "genre",
    "platform",
    "publisher",
    "developer",
    "release_date",
    "short_description",
)

# Fields that records may carry besides those, with their types.
OPTIONAL_FIELDS = {"thumbnail": "string", "game_url": "string", "rating": "double"}

# Columns of the catalog table, key first.
KEY = "game_id"
PAYLOAD_COLUMNS = (
    "title",
    "genre",
    "platform",
    "publisher",
    "developer",
    "release_date",
    "description",
    "ingested_at",
)
CATALOG_COLUMNS = (KEY,) + PAYLOAD_COLUMNS

# Columns compared when deciding whether an overwrite changed a row.
CONTENT_COLUMNS = PAYLOAD_COLUMNS[:-1]

# Target table limits: key range of a 32-bit integer and text lengths in code points.
KEY_MIN = -2147483648
KEY_MAX = 2147483647
TEXT_LIMITS = {
    "title": 255,
    "genre": 100,
    "platform": 100,
    "publisher": 255,
    "developer": 255,
}

CATALOG_SCHEMA = StructType(
    [
        StructField("game_id", LongType(), False),
        StructField("title", StringType(), True),
        StructField("genre", StringType(), True),
        StructField("platform", StringType(), True),
        StructField("publisher", StringType(), True),
        StructField("developer", StringType(), True),
        StructField("release_date", DateType(), True),
        StructField("description", StringType(), True),
        StructField("ingested_at", TimestampNTZType(), True),
    ]
)

# Parsed feed records: one row per element of a snapshot's JSON array.
PARSED_RECORD_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), False),
        StructField("pos", LongType(), False),
        StructField("id", LongType(), True),
    ]
    + [StructField(name, StringType(), True) for name in RECORD_FIELDS[1:]]
)

# Landed snapshot bodies, one row per fetched response.
BODY_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), True),
        StructField("source_id", LongType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("landed_at", TimestampNTZType(), True),
        StructField("http_status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

# Raw records as landed with their snapshot metadata.
RAW_RECORD_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType(), True),
        StructField("pos", LongType(), True),
        StructField("id", LongType(), True),
    ]
    + [StructField(name, StringType(), True) for name in RECORD_FIELDS[1:]]
    + [
        StructField("thumbnail", StringType(), True),
        StructField("game_url", StringType(), True),
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("landed_at", TimestampNTZType(), True),
    ]
)

FEED_SOURCE_SCHEMA = StructType(
    [
        StructField("source_id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("url", StringType(), False),
        StructField("timeout_s", IntegerType(), True),
        StructField("active", BooleanType(), False),
    ]
)
