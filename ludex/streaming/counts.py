"""Per-snapshot record counts kept current while raw records stream in.

The count is Spark's own streaming aggregation: partial counts are combined
per task before the shuffle on ``snapshot_id``, and running totals live in
the checkpointed state store, so a restart neither loses nor double counts a
row.  No watermark is set: late rows may belong to any snapshot and must
still be counted, and the state is one row per snapshot, which stays small.

Each micro-batch emits only the snapshots it changed (update mode); the
handler writes them under the batch id, and the current counts are, per
snapshot, the row of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ludex.operators import quality as Q
from ludex.schema import RAW_RECORD_SCHEMA
from ludex.sources.landing import read_landing_stream
from ludex.streaming import BATCH, read_batches, run_until_drained, write_batch

COUNTS_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("extracted", LongType()),
        StructField("transformed", LongType()),
    ]
)


class BatchCountStream:
    """Running extracted / transformed counts per snapshot under ``root``:
    ``checkpoint/`` holds offsets and state, ``updates/`` the emitted rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.updates = f"{self.root}/updates"

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, self.updates, batch_id)

    def run(self, records_path: str, max_files_per_trigger: int | None = None) -> None:
        """Count everything that has landed under ``records_path`` since the
        last run, then stop."""
        stream = read_landing_stream(
            self.spark, records_path, RAW_RECORD_SCHEMA, max_files_per_trigger
        ).select("snapshot_id", "id", "title")
        run_until_drained(Q.batch_row_counts(stream), self.handle, self.checkpoint, "update")

    def current(self) -> DataFrame:
        """The counts as of the last finished micro-batch."""
        rows = read_batches(self.spark, self.updates, 2**31 - 1, COUNTS_SCHEMA)
        latest = F.max(F.struct(BATCH, "extracted", "transformed")).alias("w")
        return rows.groupBy("snapshot_id").agg(latest).select(
            "snapshot_id", "w.extracted", "w.transformed"
        )
