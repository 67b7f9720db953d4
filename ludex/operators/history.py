"""Catalog history: the table as it stands after each applied snapshot.

Applying snapshots one at a time in ascending order is equivalent to a
set-based computation over key *versions*: per (snapshot, key) the winning row
is the greatest pos, and per key the versions ordered by snapshot form a chain
(the old catalog row first).  ``lag``/``lead`` over that chain give each
version its predecessor and the rank at which it is replaced.  Windows are
partitioned by key and a bucket of ranks after per-snapshot deduplication,
so a key repeated in every snapshot contributes one row per snapshot, not one
per record, and a very long chain is spread over many tasks.

Per-snapshot figures (table size, latest ingest time, genre counts) are then
running aggregates over one row per snapshot, or per (genre, snapshot) where a
genre's count changes; constant stretches are expanded only into the rows the
report itself contains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions import percent_round
from ludex.operators.quality import load_ratio_columns
from ludex.plans import join_small
from ludex.schema import CONTENT_COLUMNS, KEY, PAYLOAD_COLUMNS

BASE_TIER = 0  # the catalog as it stood before any snapshot
BATCH_TIER = 1  # rows written by snapshots


def snapshot_versions(accepted: DataFrame) -> DataFrame:
    """One row per (snapshot, key): the snapshot's row of greatest pos."""
    packed = F.struct(F.col("pos"), *[F.col(c) for c in PAYLOAD_COLUMNS])
    return (
        accepted.groupBy("snapshot_id", KEY)
        .agg(F.max(packed).alias("w"))
        .select("snapshot_id", KEY, *[F.col(f"w.{c}").alias(c) for c in PAYLOAD_COLUMNS])
    )


def snapshot_ranks(accepted: DataFrame, order: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """Applied snapshots numbered 1..N in application order (one row per
    snapshot, so the global ordering window sees N rows)."""
    cols = list(dict.fromkeys([*order, "snapshot_id"]))
    snaps = accepted.select(*cols).distinct()
    rank = F.row_number().over(Window.orderBy(*cols)).alias("rank")
    return snaps.select(*cols, rank)


@dataclass
class History:
    """Version chains of every key over the applied snapshots."""

    chain: DataFrame  # key, tier, rank, snapshot_id, payload, prev, has_prev, next_rank
    ranks: DataFrame  # snapshot_id, rank
    count: int  # number of applied snapshots


# Ranks per bucket of a key's version chain.  The chain of a key that recurs
# in every snapshot grows with the number of snapshots; bucketing bounds the
# rows one window task holds for a key.
CHAIN_BUCKET_RANKS = 1024


def link_versions(
    versions: DataFrame, max_rank: int, bucket_ranks: int = CHAIN_BUCKET_RANKS
) -> DataFrame:
    """Give every version of a key its predecessor's payload (``prev``),
    whether it has one (``has_prev``) and the rank replacing it
    (``next_rank``).

    Ranks run from 0 to ``max_rank``, so no key has more than
    ``max_rank + 1`` versions.  When that bound fits in one bucket, one
    window per key does the work.  Otherwise the chain is bucketed as
    described below.

    ``lag``/``lead`` run per (key, bucket of ``bucket_ranks`` ranks), so a
    key with a very long chain is spread over many tasks.  A bucket's first
    version takes its predecessor from the last version of the key's
    previous non-empty bucket, and its last version the next rank from the
    first of the following one: a window over one summary row per (key,
    bucket), far fewer rows than the chain itself.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    if max_rank < bucket_ranks:
        w = Window.partitionBy(KEY).orderBy("rank")
        return (
            versions.withColumn("prev", F.lag(payload).over(w))
            .withColumn("has_prev", F.lag("rank").over(w).isNotNull())
            .withColumn("next_rank", F.lead("rank").over(w))
        )
    rows = versions.withColumn("bucket", F.floor(F.col("rank") / F.lit(bucket_ranks)))
    w = Window.partitionBy(KEY, "bucket").orderBy("rank")
    local = (
        rows.withColumn("prev_in", F.lag(payload).over(w))
        .withColumn("has_prev_in", F.lag("rank").over(w).isNotNull())
        .withColumn("next_in", F.lead("rank").over(w))
    )
    ends = rows.groupBy(KEY, "bucket").agg(
        F.min("rank").alias("first_rank"),
        F.max(F.struct(F.col("rank"), payload.alias("p"))).getField("p").alias("last"),
    )
    wb = Window.partitionBy(KEY).orderBy("bucket")
    links = ends.select(
        KEY,
        "bucket",
        F.lag("last").over(wb).alias("carry_prev"),
        F.lead("first_rank").over(wb).alias("carry_next"),
    )
    first = ~F.col("has_prev_in")
    return local.join(links, [KEY, "bucket"]).select(
        *[c for c in versions.columns],
        F.when(first, F.col("carry_prev")).otherwise(F.col("prev_in")).alias("prev"),
        (F.col("has_prev_in") | F.col("carry_prev").isNotNull()).alias("has_prev"),
        F.coalesce(F.col("next_in"), F.col("carry_next")).alias("next_rank"),
    )


def build_history(
    base: DataFrame,
    accepted: DataFrame,
    order: tuple[str, ...] = ("snapshot_id",),
    bucket_ranks: int = CHAIN_BUCKET_RANKS,
    applied: DataFrame | None = None,
) -> History:
    """Version chains with snapshots applied in ``order`` (ties by id).

    ``applied`` names the applied snapshots where some may have no clean rows;
    without it, they are those of ``accepted``.
    """
    versions = snapshot_versions(accepted)
    ranks = snapshot_ranks(accepted if applied is None else applied, order).select("snapshot_id", "rank")
    # the number of applied snapshots is one scalar, read on the driver
    count = ranks.count()
    ranked = join_small(versions, ranks, "snapshot_id")
    old = base.select(
        F.lit(BASE_TIER).alias("tier"),
        F.lit(0).alias("rank"),
        F.lit(None).cast("long").alias("snapshot_id"),
        KEY,
        *PAYLOAD_COLUMNS,
    )
    new = ranked.select(
        F.lit(BATCH_TIER).alias("tier"), "rank", "snapshot_id", KEY, *PAYLOAD_COLUMNS
    )
    chain = link_versions(old.unionByName(new), count, bucket_ranks)
    return History(chain, ranks, count)


def key_changes(h: History) -> DataFrame:
    """Per applied snapshot and key: 'insert', 'same' content or 'update'.

    Content is the seven columns title..description; null equals null and
    ingested_at is ignored.
    """
    same = F.lit(True)
    for c in CONTENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    change = F.when(~F.col("has_prev"), "insert").when(same, "same").otherwise("update")
    return h.chain.where(F.col("tier") == BATCH_TIER).select(
        "snapshot_id", KEY, change.alias("change")
    )


def title_changes(h: History) -> DataFrame:
    """Per applied snapshot and overwritten key whose title differs from the
    previous version's: the old and the new title."""
    renamed = (
        (F.col("tier") == BATCH_TIER)
        & F.col("has_prev")
        & ~F.col("title").eqNullSafe(F.col("prev.title"))
    )
    return h.chain.where(renamed).select(
        "snapshot_id",
        KEY,
        F.col("prev.title").alias("old_title"),
        F.col("title").alias("new_title"),
    )


def size_by_rank(h: History) -> DataFrame:
    """Per rank (0 = the catalog before any snapshot): keys inserted, keys
    overwritten and the table size right after it (running sum of inserts)."""
    per_rank = h.chain.groupBy("rank").agg(
        F.count_if(~F.col("has_prev")).alias("inserted"),
        F.count_if(F.col("has_prev")).alias("updated"),
    )
    # snapshots without clean rows change nothing, but have a size too
    unchanged = h.ranks.select("rank", F.lit(0).alias("inserted"), F.lit(0).alias("updated"))
    per_rank = (
        per_rank.unionByName(unchanged)
        .groupBy("rank")
        .agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))
    )
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_rank.withColumn("total_after", F.sum("inserted").over(upto))


def change_counts(h: History) -> DataFrame:
    sizes = size_by_rank(h).where(F.col("rank") > 0)
    out = join_small(sizes, h.ranks, "rank")
    before = F.col("total_after") - F.col("inserted")
    return out.select(
        "snapshot_id",
        F.col("inserted").cast("long").alias("inserted"),
        F.col("updated").cast("long").alias("updated"),
        (before - F.col("updated")).cast("long").alias("untouched"),
    )


def _spans(df: DataFrame, start: str, stop: str) -> DataFrame:
    """Expand [start, stop) into one row per rank >= 1."""
    lo = F.greatest(F.col(start), F.lit(1))
    return df.where(F.col(stop) > lo).withColumn(
        "rank", F.explode(F.sequence(lo, F.col(stop) - F.lit(1)))
    )


def latest_by_rank(h: History) -> DataFrame:
    """Greatest ingested_at of the table right after each rank >= 1.

    A version is alive from its rank until the rank that replaces it.  All
    rows of one snapshot share its ingest time, so snapshot-born versions are
    grouped by birth rank and old catalog rows by the rank that replaces them.
    Groups holding a version that is never replaced stay alive for good and
    feed a running max; the lifetimes of groups that die are cut into blocks
    of ranks.
    """
    forever = F.col("next_rank").isNull()
    ts = "timestamp_ntz"
    groups = h.chain.groupBy("tier", "rank").agg(
        F.max("ingested_at").alias("t"),
        F.bool_or(forever).alias("kept"),
        F.max("next_rank").alias("last_death"),
    )
    # snapshot-born groups that keep a row, and old rows never replaced (rank 0)
    old = h.chain.where(F.col("tier") == BASE_TIER)
    kept = groups.where((F.col("tier") == BATCH_TIER) & F.col("kept")).select("rank", "t")
    old_kept = old.where(forever).agg(F.max("ingested_at").alias("t")).select(
        F.lit(0).alias("rank"), "t"
    )
    probes = h.ranks.select("rank", F.lit(None).cast(ts).alias("t"))
    upto = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        kept.unionByName(old_kept)
        .unionByName(probes)
        .select("rank", F.max("t").over(upto).alias("t"))
    )
    # groups all of whose rows are replaced: alive in [birth, last_death)
    died = groups.where((F.col("tier") == BATCH_TIER) & ~F.col("kept"))
    old_died = old.where(~forever).groupBy("next_rank").agg(F.max("ingested_at").alias("t"))
    spans = died.select(F.col("rank").alias("start"), F.col("last_death").alias("stop"), "t").unionByName(
        old_died.select(F.lit(1).alias("start"), F.col("next_rank").alias("stop"), "t")
    )
    return (
        running.where(F.col("rank") > 0)
        .unionByName(_greatest_over(spans, h.ranks, h.count))
        .groupBy("rank")
        .agg(F.max("t").alias("latest_ingest"))
    )


def _greatest_over(spans: DataFrame, ranks: DataFrame, top: int) -> DataFrame:
    """The values ``t`` of the spans [start, stop) that cover each rank up to
    ``top``, reduced so that their greatest is among them.

    A span is cut into aligned blocks whose lengths are powers of two, at most
    two of each length, and a rank lies in one block of each length.  The rows
    grow with the ranks times their logarithm, however long the spans are.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(top.bit_length()))).alias("level")
    cut = spans.select("start", "stop", "t", levels).select(
        "level",
        "t",
        F.expr("shiftright(start + shiftleft(1, level) - 1, level)").alias("first"),
        F.expr("shiftright(stop, level)").alias("end"),
    )
    ends = F.expr("array_compact(array(if(first % 2 = 1, first, null), if(end % 2 = 1, end - 1, null)))")
    blocks = cut.where("first < end").select("level", F.explode(ends).alias("block"), "t")
    greatest = blocks.groupBy("level", "block").agg(F.max("t").alias("t"))
    own = ranks.select("rank", levels).withColumn("block", F.expr("shiftright(rank, level)"))
    return own.join(greatest, ["level", "block"]).select("rank", "t")


def summary_history(h: History) -> DataFrame:
    """Per applied snapshot: table size and latest ingest time right after it."""
    sizes = size_by_rank(h).where(F.col("rank") > 0).select("rank", "total_after")
    out = sizes.join(latest_by_rank(h), "rank").join(h.ranks, "rank")
    return out.select(
        "snapshot_id",
        F.col("total_after").cast("long").alias("total_games"),
        "latest_ingest",
    )


def load_ratio_gates(h: History, accepted: DataFrame) -> DataFrame:
    """Per applied snapshot: the table size right after it against 0.9 x its
    clean row count (repeated keys included)."""
    transformed = accepted.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("transformed"))
    sizes = size_by_rank(h).where(F.col("rank") > 0).join(h.ranks, "rank")
    both = sizes.join(transformed, "snapshot_id", "left").fillna(0, ["transformed"])
    return both.select("snapshot_id", *load_ratio_columns("total_after", "transformed"))


def genre_share_by_rank(h: History, column: str = "genre") -> DataFrame:
    """Per applied snapshot and genre of the table right after it: count and
    percentage of the table.

    Each version adds one to its genre at its rank and removes one from its
    predecessor's genre; a running sum per genre gives the count wherever it
    changes, and each count is expanded over the ranks until the next change.
    """
    chain = h.chain
    plus = chain.select(F.col(column).alias("g"), "rank", F.lit(1).alias("d"))
    minus = chain.where("has_prev").select(
        F.col(f"prev.{column}").alias("g"), "rank", F.lit(-1).alias("d")
    )
    deltas = plus.unionByName(minus).groupBy("g", "rank").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("g").orderBy("rank")
    counts = deltas.select(
        "g",
        "rank",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("game_count"),
        F.lead("rank").over(w).alias("next_change"),
    )
    bounded = counts.withColumn("stop", F.coalesce("next_change", F.lit(h.count + 1)))
    rows = _spans(bounded.where(F.col("game_count") > 0), "rank", "stop").select(
        F.col("g").alias(column), "rank", F.col("game_count").cast("long").alias("game_count")
    )
    sizes = size_by_rank(h).where(F.col("rank") > 0).select("rank", "total_after")
    out = join_small(join_small(rows, sizes, "rank"), h.ranks, "rank")
    return out.select(
        "snapshot_id",
        column,
        "game_count",
        percent_round("game_count", "total_after").alias("pct"),
    )


def genre_churn(h: History) -> DataFrame:
    """Per applied snapshot and genre: games that entered it and games that left it.

    Snapshots and genres without any such game have no row.  A new game enters
    its genre and leaves none.
    """
    moved = h.chain.where(
        (F.col("tier") == BATCH_TIER)
        & (~F.col("has_prev") | ~F.col("genre").eqNullSafe(F.col("prev.genre")))
    )
    entered = moved.select("snapshot_id", "genre", F.lit(1).alias("i"), F.lit(0).alias("o"))
    left = moved.where("has_prev").select(
        "snapshot_id", F.col("prev.genre").alias("genre"), F.lit(0).alias("i"), F.lit(1).alias("o")
    )
    return entered.unionByName(left).groupBy("snapshot_id", "genre").agg(
        F.sum("i").alias("games_entered"), F.sum("o").alias("games_left")
    )


def content_periods(h: History) -> DataFrame:
    """One row per game and period in which its content stayed the same.

    Rows that repeat the content before them are dropped ahead of the window,
    except a game's last one, which tells when its current content was last seen.
    """
    same = F.col("has_prev")
    for c in CONTENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    ends = h.chain.withColumn("starts", ~same).where(F.col("starts") | F.col("next_rank").isNull())
    w = Window.partitionBy(KEY).orderBy("rank")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = ends.withColumn("final", F.last("ingested_at").over(whole)).where("starts")
    return starts.select(
        KEY,
        F.row_number().over(w).cast("long").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(w).alias("valid_to"),
        F.coalesce(F.lead("prev.ingested_at").over(w), "final").alias("last_seen"),
        *CONTENT_COLUMNS,
    )
