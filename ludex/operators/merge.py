"""Last-row-wins deduplication and key upserts.

Both are one ``groupBy(game_id)`` over a struct whose leading fields are the
ordering (``tier``, ``snapshot_id``, ``pos``): ``max`` of that struct picks the
winning row.  The aggregate runs partially on the map side, so a hot key that
repeats in every snapshot collapses to one row per task before the shuffle,
and only one row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from ludex.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, KEY, PAYLOAD_COLUMNS

# Landing time, snapshot and position of the record that wrote a row; null in rows of the starting catalog.
ORDER = ("o_landed", "o_snap", "o_pos")
CHANGE_SCHEMA = StructType(
    [
        *CATALOG_SCHEMA.fields,
        StructField("o_landed", TimestampNTZType()),
        StructField("o_snap", LongType()),
        StructField("o_pos", LongType()),
    ]
)


def _winner(df: DataFrame, order: list, key: str = KEY) -> DataFrame:
    packed = F.struct(*order, *[F.col(c) for c in PAYLOAD_COLUMNS]).alias("w")
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("w"))
        .select(key, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD_COLUMNS])
    )


def dedupe_last_wins(batch: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the one with the greatest (snapshot_id, pos).

    Rows tied on both are identical repeats, so the pick among them is moot.
    """
    return _winner(batch, [F.col("snapshot_id").alias("s"), F.col("pos").alias("p")], key)


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    key: str = KEY,
    order: tuple[str, ...] = ("snapshot_id",),
) -> DataFrame:
    """Insert new keys, replace whole rows of existing keys, keep the rest.

    ``batch`` may hold many snapshots and repeated keys: its own last row per
    key wins (greatest ``order`` columns, then ``pos``), and any batch row
    beats the target row (no value or time comparison, nulls overwrite).  Target and batch are unioned and reduced in
    one aggregation instead of an anti-join plus union, so the target is
    shuffled once and never joined.
    """
    keys = [f"o{i}" for i in range(len(order))] + ["p"]
    old = target.select(
        F.lit(0).alias("t"),
        *[F.lit(None).cast(batch.schema[c].dataType).alias(k) for c, k in zip(order, keys)],
        F.lit(None).cast("long").alias("p"),
        *[F.col(c) for c in CATALOG_COLUMNS],
    )
    new = batch.select(
        F.lit(1).alias("t"),
        *[F.col(c).alias(k) for c, k in zip(order, keys)],
        F.col("pos").alias("p"),
        *[F.col(c) for c in CATALOG_COLUMNS],
    )
    return _winner(old.unionByName(new), [F.col("t")] + [F.col(k) for k in keys], key)


def starting_rows(table: DataFrame) -> DataFrame:
    """Catalog rows with the ``ORDER`` columns, null unless the table has them."""
    orders = [F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA[-3:]]
    return table.select(*CATALOG_COLUMNS, *orders)


def changed_rows(accepted: DataFrame) -> DataFrame:
    """One row per game in the clean rows of some snapshots, the one that landed last."""
    return last_landed(
        accepted.select(
            *CATALOG_COLUMNS,
            F.col("landed_at").alias("o_landed"),
            F.col("snapshot_id").alias("o_snap"),
            F.col("pos").alias("o_pos"),
        )
    )


def last_landed(rows: DataFrame) -> DataFrame:
    """Per key the row of the latest-arriving snapshot (greatest ``ORDER``);
    rows of the starting catalog lose to any snapshot row.  One aggregation by
    key, partial on the map side."""
    packed = F.struct(F.col("o_snap").isNotNull().alias("t"), *ORDER, *PAYLOAD_COLUMNS)
    return rows.groupBy(KEY).agg(F.max(packed).alias("w")).select(
        KEY, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD_COLUMNS], *[F.col(f"w.{c}").alias(c) for c in ORDER]
    )
