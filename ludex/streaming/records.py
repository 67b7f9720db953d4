"""The catalog and its reports kept current while raw records stream in.

Raw record rows may land late, after rows of newer snapshots, and a
snapshot's rows may be spread over many micro-batches.  The catalog must end
as if every row had been loaded at once: per key, the clean row of greatest
(snapshot_id, pos) among snapshots without a column-limit violation, over the
old catalog.  A late row of an older snapshot never overrides a newer one,
and a late violating row rejects its snapshot even after its other rows were
applied.

State, all under one root and keyed by micro-batch id (see
``ludex.streaming``):

- ``versions/batch=<b>``: per (snapshot, key) the batch's best clean row,
  already reduced on the map side, so a key repeated thousands of times in a
  snapshot is one row;
- ``snapshots/batch=<b>``: per snapshot seen in the batch, whether any of its
  clean rows breaks a limit;
- ``changes/batch=<b>``: the games whose row the batch changed, each with the
  (snapshot, pos) that now gives it (null for rows of the old catalog), and with
  the labels that it had before;
- ``counts/batch=<b>``: by how much these changes moved the number of games of
  each genre and platform.  ``batch=-1`` counts the old catalog.  The reports sum
  these few rows, so they never read the catalog;
- ``catalog/v=<b>``: the whole catalog before batch ``b``; ``v=0`` is the old
  catalog.  Another is written only once the changes since the last one
  outnumber its rows, so a batch writes in proportion to what it changes.

A batch compares its fresh rows with the current rows of the same games.  Only
when a snapshot that already had rows applied turns out to be rejected are the
games it won looked up again in the stored versions of accepted snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ludex.functions import trunc_millis_ntz
from ludex.operators import clean as C
from ludex.operators import reports as R
from ludex.operators.history import BASE_TIER, BATCH_TIER
from ludex.plans import join_small, release_cached_sides
from ludex.schema import CATALOG_SCHEMA, KEY, PAYLOAD_COLUMNS, RAW_RECORD_SCHEMA
from ludex.sources.landing import read_landing_stream
from ludex.sources.store import CatalogStore
from ludex.streaming import BATCH, read_batches, run_until_drained, write_batch

ORDER = ("o_snap", "o_pos")

FLAG_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("bad", BooleanType()),
        StructField("rows", LongType()),
    ]
)
VERSION_SCHEMA = StructType(
    [StructField("snapshot_id", LongType()), StructField("pos", LongType())]
    + list(CATALOG_SCHEMA.fields)
)

#: Columns whose games are counted by value.
LABELS = ("genre", "platform")
CHANGE_SCHEMA = StructType(
    [*CATALOG_SCHEMA.fields]
    + [StructField(name, LongType()) for name in ORDER]
    + [StructField("gone", BooleanType()), StructField("before", StructType([StructField(c, StringType()) for c in LABELS]))]
)
COUNT_SCHEMA = StructType([StructField("column", StringType()), StructField("label", StringType()), StructField("games", LongType())])
LAST_BATCH = 2**31 - 1


def clean_stream_rows(raw: DataFrame) -> DataFrame:
    """Clean rows of raw records; every row of a snapshot has the same
    fetch time, so the ingest time is taken row by row."""
    return C.drop_incomplete(raw).select(
        *C.clean_columns(raw), trunc_millis_ntz("fetched_at").alias("ingested_at")
    )


def best_versions(clean: DataFrame) -> DataFrame:
    """Per (snapshot, key) the clean row of greatest pos, with that pos, how
    many ``rows`` there are and whether one of them is ``bad``: breaks a limit."""
    packed = F.struct("pos", *PAYLOAD_COLUMNS)
    return clean.groupBy("snapshot_id", KEY).agg(
        F.max(packed).alias("w"), F.bool_or(C.has_violation()).alias("bad"), F.count(F.lit(1)).alias("rows")
    ).select("snapshot_id", KEY, "w.*", "bad", "rows")


def _ranked(df: DataFrame, tier: int | None = None) -> DataFrame:
    """Rows in the shape the winner pick compares: tier, order, key, payload."""
    t = F.lit(tier) if tier is not None else F.when(F.col("o_snap").isNull(), BASE_TIER).otherwise(BATCH_TIER)
    return df.select(t.alias("t"), *ORDER, KEY, *PAYLOAD_COLUMNS)


def _from_versions(versions: DataFrame) -> DataFrame:
    return _ranked(
        versions.withColumnRenamed("snapshot_id", "o_snap").withColumnRenamed("pos", "o_pos"),
        BATCH_TIER,
    )


def pick_winners(rows: DataFrame) -> DataFrame:
    """One row per key: greatest (tier, snapshot, pos); map-side partial
    aggregation keeps one candidate per key and task before the shuffle."""
    packed = F.struct("t", *ORDER, *PAYLOAD_COLUMNS)
    return rows.groupBy(KEY).agg(F.max(packed).alias("w")).select(
        KEY, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD_COLUMNS], *[F.col(f"w.{c}").alias(c) for c in ORDER]
    )


def changed_games(before: DataFrame, after: DataFrame, only_newer: bool = False) -> DataFrame:
    """Games whose row comes from another record than before, or from none at all.

    With ``only_newer``, ``after`` has rows of streamed records.  They replace
    older rows only, and games without one stay as they are.
    """
    old = before.select(KEY, F.struct(*LABELS).alias("before"), F.struct(*ORDER).alias("old"))
    new = after.select(KEY, F.struct(*ORDER).alias("new"), *PAYLOAD_COLUMNS, *ORDER)
    both = old.join(new, KEY, "right" if only_newer else "full").where(~F.col("old").eqNullSafe(F.col("new")))
    if only_newer:
        both = both.where(F.col("old.o_snap").isNull() | (F.col("new") > F.col("old")))
    return both.select(KEY, *PAYLOAD_COLUMNS, *ORDER, F.col("new").isNull().alias("gone"), "before")


def label_counts(changes: DataFrame) -> DataFrame:
    """By how many games each label grew or shrank."""

    def entries(row: str, games: int) -> Column:
        return F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{row}{c}").alias("label"), F.lit(games).cast("long").alias("games")) for c in LABELS])

    none = F.array().cast("array<struct<column: string, label: string, games: bigint>>")
    new = F.when(~F.col("gone"), entries("", 1)).otherwise(none)
    old = F.when(F.col("before").isNotNull(), entries("before.", -1)).otherwise(none)
    rows = changes.select(F.inline(F.concat(new, old)))
    return rows.groupBy("column", "label").agg(F.sum("games").alias("games")).where("games <> 0")


class RecordCatalogStream:
    """Maintains the catalog and its reports under ``root`` from a stream of
    raw records, starting from ``initial`` (the catalog before them)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        self.versions = f"{self.root}/versions"
        self.snapshots = f"{self.root}/snapshots"
        self.changes = f"{self.root}/changes"
        self.counts = f"{self.root}/counts"
        self.store = CatalogStore(spark, f"{self.root}/catalog")

    def start_from(self, initial: DataFrame) -> None:
        """Count the old catalog and seed version 0 with it, only on the first run."""
        if not self.store.exists():
            fresh = initial.withColumns({"gone": F.lit(False), "before": F.lit(None).cast(CHANGE_SCHEMA["before"].dataType)})
            write_batch(label_counts(fresh), self.counts, -1)
            seeded = initial.select(
                *CATALOG_SCHEMA.fieldNames(), *[F.lit(None).cast("long").alias(c) for c in ORDER]
            )
            self.store.commit(seeded, 0, extra=ORDER)

    def _parts(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The last whole catalog written before a batch, and the changes since."""
        version = max(v for v in self.store.versions() if v <= batch_id)
        changes = read_batches(self.spark, self.changes, batch_id - 1, CHANGE_SCHEMA)
        return self.store.read_with_extra(version), changes.where(F.col(BATCH) >= version)

    def state(self, batch_id: int) -> DataFrame:
        """The catalog before a batch, with the order columns of its rows."""
        whole, changes = self._parts(batch_id)
        rows = whole.withColumns({BATCH: F.lit(-1), "gone": F.lit(False)}).unionByName(changes.drop("before"))
        last = F.max(F.struct(BATCH, "gone", *PAYLOAD_COLUMNS, *ORDER)).alias("w")
        return rows.groupBy(KEY).agg(last).where("not w.gone").select(KEY, *[f"w.{c}" for c in (*PAYLOAD_COLUMNS, *ORDER)])

    def handle(self, raw: DataFrame, batch_id: int) -> None:
        best = best_versions(clean_stream_rows(raw)).persist()
        flags = best.groupBy("snapshot_id").agg(F.bool_or("bad").alias("bad"), F.sum("rows").alias("rows"))
        write_batch(flags, self.snapshots, batch_id)
        write_batch(best.select(*VERSION_SCHEMA.fieldNames()), self.versions, batch_id)

        status = (
            read_batches(self.spark, self.snapshots, batch_id, FLAG_SCHEMA)
            .groupBy("snapshot_id")
            .agg(
                F.bool_or("bad").alias("bad"),
                F.bool_or(F.col("bad") & (F.col(BATCH) < batch_id)).alias("bad_before"),
                F.min(BATCH).alias("first_batch"),
            )
            .cache()
        )
        rejected = status.where("bad").select("snapshot_id")
        newly = status.where(
            F.col("bad") & ~F.coalesce("bad_before", F.lit(False)) & (F.col("first_batch") < batch_id)
        ).select(F.col("snapshot_id").alias("o_snap"))

        fresh = join_small(best, rejected, "snapshot_id", "left_anti")
        state = self.state(batch_id)
        if newly.isEmpty():
            changes = changed_games(state, pick_winners(_from_versions(fresh)), only_newer=True)
        else:
            # Games won by a snapshot that has just been rejected go back to
            # their best row among the accepted snapshots, or in the old catalog.
            lost = join_small(state, newly, "o_snap", "left_semi").select(KEY)
            touched = fresh.select(KEY).union(lost).distinct()
            before = state.join(touched, KEY, "left_semi")
            stored = read_batches(self.spark, self.versions, batch_id, VERSION_SCHEMA)
            accepted = join_small(stored, rejected, "snapshot_id", "left_anti")
            rows = _ranked(self.store.read_with_extra(0)).unionByName(_from_versions(accepted)).join(touched, KEY, "left_semi")
            changes = changed_games(before, pick_winners(rows))
        write_batch(changes, self.changes, batch_id)
        best.unpersist()
        status.unpersist()

        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.changes}/{BATCH}={batch_id}")
        write_batch(label_counts(changes), self.counts, batch_id)
        whole, since = self._parts(batch_id + 1)
        if since.count() > whole.count():
            self.store.commit(self.state(batch_id + 1), batch_id + 1, extra=ORDER)
        release_cached_sides()

    def run(
        self, records_path: str, initial: DataFrame, max_files_per_trigger: int | None = None
    ) -> None:
        """Fold everything that has landed under ``records_path`` since the
        last run into the catalog, then stop."""
        self.start_from(initial)
        stream = read_landing_stream(
            self.spark, records_path, RAW_RECORD_SCHEMA, max_files_per_trigger
        )
        run_until_drained(stream, self.handle, self.checkpoint)

    def catalog(self) -> DataFrame:
        """The catalog after the last micro-batch."""
        return self.state(LAST_BATCH).drop(*ORDER)

    def games_by(self, column: str) -> DataFrame:
        """Games of the current catalog per genre or platform, from the counts alone."""
        counts = read_batches(self.spark, self.counts, LAST_BATCH, COUNT_SCHEMA).where(F.col("column") == column)
        return counts.groupBy(F.col("label").alias(column)).agg(F.sum("games").alias("game_count")).where("game_count > 0")

    def genre_breakdown(self) -> DataFrame:
        """Every genre with its count and percentage of all games, largest first."""
        return R.genre_shares(self.games_by("genre"))

    def top_platforms(self, k: int = 5) -> DataFrame:
        """The platform values with the most games."""
        return self.games_by("platform").orderBy(*R.label_order("platform")).limit(k)
