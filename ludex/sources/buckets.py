"""A catalog table kept in buckets of its key.

An upsert has to bring each new row together with the old row of its key.  If the
table is stored in buckets, its rows already lie where the join needs them, so
only the new rows are shuffled, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.merge import dedupe_last_wins
from ludex.schema import CATALOG_COLUMNS, KEY, PAYLOAD_COLUMNS


def save_in_buckets(table: DataFrame, name: str, buckets: int) -> DataFrame:
    """Save catalog rows as the table ``name``, which must not exist, and read it.

    Spark moves the side with fewer partitions, so ``buckets`` should be at least
    the session's number of shuffle partitions.
    """
    # One task per bucket, or every task would write a file for every bucket.
    rows = table.select(*CATALOG_COLUMNS).repartition(buckets, KEY)
    rows.write.bucketBy(buckets, KEY).sortBy(KEY).format("parquet").saveAsTable(name)
    return table.sparkSession.table(name)


def upsert_in_place(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a bucketed ``catalog`` after an upsert of clean snapshot rows.

    Equal to ``upsert_by_key``: the last row per key replaces the old row whole,
    nulls included, and other rows stay.
    """
    latest = dedupe_last_wins(batch).select(KEY, F.struct(*PAYLOAD_COLUMNS).alias("new"))
    joined = catalog.join(latest, KEY, "full_outer")
    is_new = F.col("new").isNotNull()
    return joined.select(KEY, *[F.when(is_new, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in PAYLOAD_COLUMNS])
