"""Structured Streaming versions of the catalog jobs.

Every stream here keeps its progress in a checkpoint folder (offsets of the
landing files taken and, for native aggregations, the state store), and
every side table it writes is keyed by the micro-batch id.  Spark replays an
unfinished micro-batch with the same id and the same input after a restart,
so a replay rewrites the same folders with the same rows: work done before a
stop is either completed or redone with the same effect, never doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BATCH = "batch"


def run_until_drained(
    frame: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Run ``handler`` on every micro-batch of everything available now, then
    stop.  A second call with the same checkpoint continues where the first
    stopped; errors in a batch surface here."""
    writer = (
        frame.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, upto: int, schema) -> DataFrame:
    """Rows written by micro-batches ``0..upto`` with their ``batch`` id.

    Folders of later batches (left by a stop before their commit) are
    pruned away by the partition filter.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = StructType(list(schema.fields) + [StructField(BATCH, IntegerType())])
    if not fs.exists(p):
        return spark.createDataFrame([], full)
    return (
        spark.read.schema(full)
        .option("basePath", root)
        .parquet(root)
        .where(F.col(BATCH) <= F.lit(upto))
    )
