"""Very large JSON bodies, split into records by many tasks at once.

A body is cut into parts of equal size, wherever that may be: within a text, a
number or a character.  Where a part begins, it can't be seen whether a quote
opens or closes a text.  So each part first reports, for every state in which it
may begin, the state in which it ends and how it changes the nesting depth.
Chaining these short reports in order gives the true start of every part.  Then
each part is split at the commas between records, and the pieces of a record
that was cut are put together again.

A wrong guess about an invalid body does no harm: every byte ends up in some
piece, and each record must be valid JSON by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.plans import cut_lineage, join_small
from ludex.sources.bodies import object_text, whole_array

PART_BYTES = 4 << 20
#: States at the start of a part: whether it begins within a text, plus 2 if a backslash stands before it.
STATES = range(4)
BLANK = "^[ \\t\\r\\n]*$"


def cut_bodies(bodies: DataFrame, size: int = PART_BYTES) -> DataFrame:
    """``snapshot_id``, ``part`` (from 0) and ``data`` of bodies cut into parts of ``size`` bytes.

    Copies of a snapshot count once.  A null body is one empty part.
    """
    data = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    at = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    cut = bodies.select("snapshot_id", "body", F.posexplode(at).alias("part", "at"))
    parts = cut.select("snapshot_id", "part", F.substring(data, F.col("at") + 1, F.lit(size)).alias("data"))
    return parts.repartition("snapshot_id", "part").dropDuplicates(["snapshot_id", "part"])


def split_in_parts(bodies: DataFrame, size: int = PART_BYTES) -> DataFrame:
    """The rows of ``bodies.split_elements``, found part by part."""
    return split_parts(cut_lineage(cut_bodies(bodies, size)))


def split_parts(parts: DataFrame) -> DataFrame:
    """One row per element of each body that is given in parts, as ``bodies.split_elements`` has them.

    One task chains the reports of a body, which are a few numbers for each part.
    """
    reports = parts.mapInPandas(_reports, "snapshot_id long, part int, state int, after int, change int, levels array<int>, counts array<long>")
    starts = reports.groupBy("snapshot_id").applyInPandas(_starts, "snapshot_id long, part int, state int, depth int, piece long, last long")
    pieces = join_small(parts, starts, ["snapshot_id", "part"]).mapInPandas(_pieces, "snapshot_id long, piece long, last long, part int, data binary")
    # A piece spans two parts at most, unless a single record is larger than a part.
    whole = F.aggregate(F.array_sort(F.collect_list(F.struct("part", "data"))), F.lit(b""), lambda text, x: F.concat(text, x["data"]))
    texts = pieces.groupBy("snapshot_id", "piece", "last").agg(whole.cast("string").alias("text"))

    piece, last = F.col("piece"), F.col("last")
    # Pieces begin with the mark that ends the one before: [record ,record ,record ]
    mark = F.when(piece == last, "]").when(piece == 1, "[").otherwise(",")
    fits, inner = F.left("text", F.lit(1)) == mark, F.substring("text", 2, 2**31 - 1)
    outside = F.when(piece == 0, F.col("text").rlike(BLANK) & (last >= 2)).otherwise((piece == last) & fits & inner.rlike(BLANK))
    empty = (piece == 1) & (last == 2) & fits & inner.rlike(BLANK)
    values = F.when(fits, whole_array(F.concat(F.lit("["), inner, F.lit("]"))))
    rows = texts.where(~outside).select("snapshot_id", F.when(~empty, piece - 1).cast("int").alias("pos"), F.when(F.size(values) == 1, F.get(values, F.lit(0))).alias("v"))
    return rows.select("snapshot_id", "pos", object_text("v").alias("e")).withColumn("keys", F.json_object_keys("e"))


def _marks(data: bytes, state: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Places of the brackets and commas outside texts, their levels, the depth at the end and the state there.

    A bracket has the level that it opens or closes.  Levels and depth count from the start of the part.
    """
    codes = np.frombuffer(data, np.uint8)
    plain = np.maximum.accumulate(np.where(codes != ord("\\"), np.arange(1, len(codes) + 1), 0))
    before = np.r_[0, plain]  # how far a run of backslashes reaches back from each place
    slashes = np.arange(len(codes) + 1) - before + np.where(before == 0, state >> 1, 0)
    quotes = np.flatnonzero((codes == ord('"')) & (slashes[:-1] % 2 == 0))
    places = np.flatnonzero(np.isin(codes, list(b"[]{},")))
    places = places[(np.searchsorted(quotes, places) + state) % 2 == 0]
    opens, closes = np.isin(codes[places], list(b"[{")), np.isin(codes[places], list(b"]}"))
    depth = np.cumsum(opens.astype(np.int64) - closes)
    end = int(depth[-1]) if len(depth) else 0
    return places, depth + closes, end, (len(quotes) + state) % 2 + 2 * int(slashes[-1] % 2)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for snapshot, part, data in zip(batch["snapshot_id"], batch["part"], batch["data"]):
            for state in STATES:
                _, levels, change, after = _marks(data, state)
                rows.append((snapshot, part, state, after, change, *np.unique(levels, return_counts=True)))
        yield pd.DataFrame(rows, columns=["snapshot_id", "part", "state", "after", "change", "levels", "counts"])


def _starts(reports: pd.DataFrame) -> pd.DataFrame:
    """The state, depth and piece in which each part of a body begins, and the number of its last piece."""
    rows, state, depth, piece = [], 0, 0, 0
    found = {(r.part, r.state): r for r in reports.itertuples()}
    for part in sorted(set(reports["part"])):
        rows.append((reports["snapshot_id"].iloc[0], part, state, depth, piece))
        report = found[part, state]
        piece += int(np.asarray(report.counts)[np.asarray(report.levels) + depth == 1].sum())
        state, depth = report.after, depth + report.change
    return pd.DataFrame(rows, columns=["snapshot_id", "part", "state", "depth", "piece"]).assign(last=piece)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each part before every mark of the outermost level."""
    for batch in batches:
        for row in batch.itertuples():
            places, levels, _, _ = _marks(row.data, row.state)
            ends = [0, *places[levels + row.depth == 1].tolist(), len(row.data)]
            pieces = [row.data[start:end] for start, end in zip(ends[:-1], ends[1:])]
            numbers = np.arange(row.piece, row.piece + len(pieces))
            yield pd.DataFrame({"snapshot_id": row.snapshot_id, "piece": numbers, "last": row.last, "part": row.part, "data": pieces})
