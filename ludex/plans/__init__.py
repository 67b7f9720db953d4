"""Plan-shaping helpers: size-checked broadcast joins and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small sides (per-snapshot or per-source metadata) are broadcast only when
# their row count, checked at run time, stays under this bound.
BROADCAST_MAX_ROWS = 1_000_000

# Small sides cached by ``join_small`` since the last release.
_cached_sides: list[DataFrame] = []


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side (per-snapshot or per-source metadata) is cached and
    counted first; the count is the size check.  Within ``max_rows`` it is
    broadcast from the cache, so the big side is never shuffled for a lookup
    and the small side is computed once; beyond the bound the join is left to
    the planner, which shuffles both sides on the key.
    """
    small = small.cache()
    _cached_sides.append(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def release_cached_sides() -> None:
    """Drop the cache of every small side cached by ``join_small`` so far.

    Called once a run or micro-batch has written its results, so a
    long-running stream does not keep one set of cached sides per batch.  A
    plan still referring to a released side recomputes it.
    """
    while _cached_sides:
        _cached_sides.pop().unpersist()


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    bound: int,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side whose row count is known to be at most
    ``bound`` (counted by the caller, typically from one key column).

    Within ``max_rows`` the small side is broadcast without being computed
    ahead of the join, so a small side derived from ``big`` itself shares
    its shuffle with it; beyond the bound the planner shuffles both sides.
    """
    if bound <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local-mode session without one (tests, a laptop) a fresh temporary
    folder is set; a cluster session must name a shared folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ludex-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's side tables, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives
    lost executors) so later stages do not recompute its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, as a table in a new work folder, and read from there.

    Unlike ``cut_lineage``, it is computed once only, and later reads take just
    the columns that they need.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
