"""Hard negatives for contrastive training: vectors of another label that score almost like a match.

All vectors are compared with a set of anchors, block by block.  A vector is
rotated and stored as a few one-bit codes.  The first holds the signs of its
components, each further one the signs of what the codes before it leave over.
Beside each code stands its alignment with what it encodes.  Counting the bits
that a code shares with the bit planes of an anchor estimates their inner product.
What neither codes nor planes hold has a known length, so by the Cauchy-Schwarz
inequality the true product lies in a known interval around the estimate.  Only
vectors whose interval can matter are scored, in integers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.plans import cut_lineage

#: One-bit codes per vector, and bit planes per anchor.
CODES = 6
PLANES = 6
#: Vectors and anchors in a block.
VECTORS = 4096
ANCHORS = 2048
#: Larger components could make a score that no 64-bit integer holds.
LARGEST = 1 << 25

BLOCK = "id binary, label binary, vector binary"


class Codes(NamedTuple):
    """The codes of some vectors, one row each."""

    bits: np.ndarray  # words x CODES x rows
    ones: np.ndarray  # CODES x rows: bits that are set
    alignment: np.ndarray  # CODES x rows
    rest: np.ndarray  # length of what the codes leave over
    length: np.ndarray


def hard_negatives(
    embeddings: DataFrame, anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its best matches, the closest rows of other labels that score clearly less.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; rows where ``anchor``
    holds are the anchors.  A score is the inner product of two vectors whose
    components are multiplied by ``scale`` and rounded down.  The positives of an
    anchor are the other rows of its label with the highest scores.  Its negatives
    for a positive have another label and a score within the given percentages of
    the positive's.  Ties go to the smaller id.

    Rows with a null label or vector, or with a component that is null, not finite
    or beyond 2**25 after scaling, take no part.  Shorter vectors are filled up with
    zeros.  Of rows with the same id, the one with the smallest label and vector counts.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
    rows = rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where("id is not null")
    count, asked, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = 1 << max(6, (max(width or 1, 1) - 1).bit_length())
    vectors = _packed(rows, "block", count // VECTORS + 1, width)
    anchors = _packed(rows.where("anchor"), "anchor_block", asked // ANCHORS + 1, width)
    grid = _grid(vectors, anchors, count // VECTORS + 1, asked // ANCHORS + 1)

    found = "anchor_id long, anchor_block int, positive_id long, positive_score long"
    best = grid.mapInArrow(lambda batches: _search(batches, width, lambda *task: _positives(*task, positives)), found)
    best = _first(best, positives, "anchor_id", score="positive_score", tie="positive_id").drop("rank")
    wanted = best.groupBy("anchor_block").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("wanted"))
    grid = _grid(vectors, anchors.join(wanted, "anchor_block"), count // VECTORS + 1, asked // ANCHORS + 1)

    found = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = grid.mapInArrow(lambda batches: _search(batches, width, lambda *task: _negatives(*task, negatives, percent)), found)
    mined = _first(mined, negatives, "anchor_id", "positive_id", score="negative_score", tie="negative_id")
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(rows: DataFrame, most: int, *group: str, score: str, tie: str) -> DataFrame:
    """The rows of each group with the highest scores, numbered by ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _packed(rows: DataFrame, name: str, blocks: int, width: int) -> DataFrame:
    """One row per block of vectors. Rows with the same id meet in a block."""
    keyed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(name), "id", "label", "vector")
    return cut_lineage(keyed.groupBy(name).applyInArrow(lambda table: _pack(table, name, width), f"{name} int, {BLOCK}"))


def _grid(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int) -> DataFrame:
    """Each block of vectors beside each block of anchors, spread over tasks by both."""
    left = vectors.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = right.withColumnsRenamed({name: f"anchor_{name}" for name in ("id", "label", "vector")})
    both = ["block", "anchor_block"]
    return left.repartition(blocks * anchor_blocks, *both).join(right.hint("shuffle_hash"), both)


def _pack(table: pa.Table, name: str, width: int) -> pa.Table:
    """Ids, labels and vectors of a block, in the order of labels and ids."""
    ids, labels = (table[c].to_numpy() for c in ("id", "label"))
    vectors = np.zeros((len(ids), width), np.int32)
    size = table["vector"].combine_chunks().value_lengths().to_numpy()
    row = np.repeat(np.arange(len(ids)), size)
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = table["vector"].combine_chunks().flatten().to_numpy()
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
        ids, labels, vectors = ids[order], labels[order], vectors[order]
    order = np.lexsort((ids, labels))
    data = [[part[order].tobytes()] for part in (ids, labels, vectors)]
    return pa.table([table[name][:1], *[pa.array(x, pa.binary()) for x in data]], [name, "id", "label", "vector"])


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Flip random signs and apply a Hadamard matrix. Inner products grow by the width, and no digit is lost."""
    width = vectors.shape[1]
    turned = vectors * np.random.default_rng(11).choice([-1, 1], width)
    step = 1
    while step < width:
        pairs = turned.reshape(len(turned), -1, 2, step)
        turned = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(-1, width)
        step *= 2
    return turned.astype(np.float64)


def encode(vectors: np.ndarray) -> Codes:
    """The one-bit codes of integer vectors."""
    left = rotate(vectors.astype(np.int64))
    length = np.linalg.norm(left, axis=1)
    bits, alignment = [], []
    for _ in range(CODES):
        bits.append(_bits(left >= 0))
        alignment.append(np.abs(left).mean(1))
        left -= np.where(left >= 0, 1, -1) * alignment[-1][:, None]
    words = np.ascontiguousarray(np.moveaxis(np.array(bits), 2, 0))
    return Codes(words, np.bitwise_count(words).sum(0, dtype=np.int64), np.array(alignment), np.linalg.norm(left, axis=1), length)


def intervals(codes: Codes, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds between which the inner products of encoded vectors with an integer vector lie."""
    turned = rotate(anchor.astype(np.int64)[None])[0]
    width, low = len(turned), turned.min()
    step = max((turned.max() - low) / ((1 << PLANES) - 1), 1e-9)
    level = np.rint((turned - low) / step).astype(np.int64)
    held = low + step * level
    planes = _bits((level >> np.arange(PLANES)[:, None]) & 1 == 1)
    shared = np.zeros(codes.ones.shape, np.uint32)
    for power, plane in enumerate(planes):
        for words, word in zip(codes.bits, plane):
            shared += np.bitwise_count(words & word) * np.uint32(1 << power)
    products = step * (2.0 * shared - level.sum()) + low * (2 * codes.ones - width)
    middle = (codes.alignment * products).sum(0)
    reach = np.linalg.norm(held) * codes.rest + np.linalg.norm(turned - held) * codes.length
    reach += 1e-11 * np.linalg.norm(turned) * codes.length + 1e-3  # rounding of the sums above
    return (middle - reach) / width, (middle + reach) / width


def _bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _best(vectors: np.ndarray, ids: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], anchor: np.ndarray, most: int, span: tuple[int, int]) -> Iterator[tuple[int, int]]:
    """Ids and exact scores of the vectors that score highest within ``span``, both ends included."""
    low, high = bounds
    near = (high >= span[0]) & (low <= span[1])
    sure = low[(low >= span[0]) & (high <= span[1])]
    if len(sure) >= most:
        near &= high >= np.partition(sure, -most)[-most]
    scores, ids = vectors[near].astype(np.int64) @ anchor.astype(np.int64), ids[near]
    inside = (scores >= span[0]) & (scores <= span[1])
    scores, ids = scores[inside], ids[inside]
    order = np.lexsort((ids, -scores))[:most]
    return zip(ids[order].tolist(), scores[order].tolist())


def _positives(block, anchors, most: int) -> Iterator[tuple]:
    ids, labels, vectors, codes = block
    number, own_ids, own_labels, own_vectors, _ = anchors
    for own, label, anchor in zip(own_ids.tolist(), own_labels, own_vectors):
        same = slice(*np.searchsorted(labels, [label, label + 1]))
        some = Codes(codes.bits[:, :, same], codes.ones[:, same], codes.alignment[:, same], codes.rest[same], codes.length[same])
        low, high = intervals(some, anchor)
        low[ids[same] == own] = high[ids[same] == own] = -np.inf
        for other, score in _best(vectors[same], ids[same], (low, high), anchor, most, (-(1 << 62), 1 << 62)):
            yield own, number, other, score


def _negatives(block, anchors, most: int, percent: tuple[int, int]) -> Iterator[tuple]:
    ids, labels, vectors, codes = block
    _, own_ids, own_labels, own_vectors, wanted = anchors
    place = {own: k for k, own in enumerate(own_ids.tolist())}
    by_anchor: dict[int, list] = {}
    for pair in wanted:
        by_anchor.setdefault(pair["anchor_id"], []).append((pair["positive_id"], pair["positive_score"]))
    for own, pairs in by_anchor.items():
        anchor = own_vectors[place[own]]
        low, high = intervals(codes, anchor)
        same = slice(*np.searchsorted(labels, [own_labels[place[own]], own_labels[place[own]] + 1]))
        low[same] = high[same] = -np.inf
        for positive, match in pairs:
            span = -(-percent[0] * match // 100), percent[1] * match // 100
            for other, score in _best(vectors, ids, (low, high), anchor, most, span):
                yield own, positive, match, other, score


def _search(batches: Iterator[pa.RecordBatch], width: int, compare: Callable[..., Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
    """Compare each block with the anchors beside it."""

    def read(row: dict, prefix: str = "") -> tuple[np.ndarray, ...]:
        ids, labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("id", "label"))
        return ids, labels, np.frombuffer(row[prefix + "vector"], np.int32).reshape(-1, width)

    for batch in batches:
        for k in range(len(batch)):
            (row,) = batch.slice(k, 1).to_pylist()
            vectors = read(row)
            found = list(compare((*vectors, encode(vectors[2])), (row["anchor_block"], *read(row, "anchor_"), row.get("wanted"))))
            if found:
                names = ["anchor_id", "anchor_block", "positive_id", "positive_score"]
                names = names if len(found[0]) == 4 else ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if name == "anchor_block" else pa.int64()) for name, x in zip(names, zip(*found))], names)
