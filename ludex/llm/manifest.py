"""Merkle manifest of a table: one digest for all rows, and proof that a row belongs to it.

Rows become leaves, and every eight neighbouring nodes become the SHA-256 digest
of their joined hexadecimal digests, until one node is left.  Each group of rows
has a tree of its own, whose root is a leaf of the tree over all groups.

A parent keeps a copy of its hash state from before each child.  To see what the
root would be if a child were another, the state before that child goes on with
the replacement and the siblings to its right; what lies to its left is never
hashed again.

Tasks work on blocks of up to 512 neighbouring nodes, which is three levels of a
tree, so the number of passes grows with the logarithm of the row count.
"""

from __future__ import annotations

import hashlib
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.plans import BROADCAST_MAX_ROWS, cut_lineage

#: Children of a node.
CHILDREN = 8
#: Levels of a tree that one task builds, and the nodes below them.
LEVELS = 3
BLOCK = CHILDREN**LEVELS

NODES = "tree long, at long, size long, digest string"
PATHS = "tree long, at long, subroot string, root string, path array<struct<left: string, right: string>>"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


class Slot(NamedTuple):
    """A child's place in its parent: the hash state before it, and its siblings."""

    before: Any
    left: bytes
    right: bytes


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values, each as its length in bytes, a colon and its text, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def verify(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``documents``, and whether each text as ``received`` still fits it.

    There is one tree per ``lang``, with its rows in the order of ``doc_id``, and
    one over all languages, both with nulls first.  Rows that repeat an id are
    ordered by their digests, and each counts.

    Returns for each row its ``doc_id``, ``leaf``, ``subroot`` (root of its
    language), ``root``, ``proof_sha256`` (digest of all siblings on its way up),
    ``folded_root`` (the root with the received text in its place) and ``verified``.
    """
    now = F.col("text") if received is None else received
    rows = documents.select("doc_id", "source", "lang", "n_chars", "text", now.alias("now"))
    leaf = row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")])
    changed = row_digest(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "now")])
    rows = rows.select("doc_id", "lang", leaf.alias("digest"), F.when(~F.col("now").eqNullSafe(F.col("text")), changed).alias("changed"))
    rows = _numbered(rows, "lang", "doc_id", "digest", "changed")
    trees = _numbered(rows.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("size")), "first")
    trees = trees.select(F.col("lang").alias("_lang"), "first", "size", F.col("place").alias("tree"))
    count = trees.count()
    if count <= BROADCAST_MAX_ROWS:
        trees = F.broadcast(trees)
    leaves = rows.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = leaves.select("tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "doc_id", "changed")

    low = _climb(leaves.select("tree", "at", "size", "digest"))
    subroots = low[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("long").alias("size"), "digest")
    high = _climb(subroots)
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    paths = high[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_steps.alias("path"))
    for nodes in reversed(high[:-1]):
        paths = _descend(nodes, paths)
    paths = paths.select(F.col("at").alias("tree"), "root", "path")
    paths = cut_lineage(low[-1].select("tree", "at", F.col("digest").alias("subroot")).join(paths, "tree"))
    for nodes in reversed(low[1:-1]):
        paths = _descend(nodes, paths)
    proofs = _blocks(leaves).cogroup(paths.groupBy("tree", "at")).applyInArrow(_prove, PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, each row's number from 0 in the given order, nulls first.

    Rows are sorted in ranges.  Only the size of each range is looked at as a
    whole, so the side that is broadcast has one row per partition.
    """
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    rows = rows.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", 33).alias("_part")
    sizes = rows.groupBy(part).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select("*", part).join(F.broadcast(before), "_part").withColumn("place", place).drop("_id", "_part", "_before")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes and the roots of their blocks, again and again, until each tree has one node."""
    stages = [nodes]
    while (stages[-1].agg(F.max("size")).first()[0] or 0) > 1:
        stages.append(cut_lineage(_blocks(stages[-1]).applyInArrow(_block_root, NODES)))
    return stages


def _descend(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The way up from each node, from the way up from each block of nodes."""
    return cut_lineage(_blocks(nodes).cogroup(paths.groupBy("tree", "at")).applyInArrow(_node_paths, PATHS))


def _levels(size: int) -> int:
    """Levels that a block adds to a tree of so many nodes."""
    return next((k for k in range(LEVELS) if CHILDREN**k >= size), LEVELS)


def _slots(nodes: list[bytes]) -> tuple[list[Slot], list[bytes]]:
    """The slot of each node in its parent, and the parents."""
    slots, parents = [], []
    for first in range(0, len(nodes), CHILDREN):
        run = nodes[first : first + CHILDREN]
        state = hashlib.sha256()
        for k, node in enumerate(run):
            slots.append(Slot(state.copy(), b"".join(run[:k]), b"".join(run[k + 1 :])))
            state.update(node)
        parents.append(state.hexdigest().encode())
    return slots, parents


def _grow(table: pa.Table) -> tuple[list[list[Slot]], bytes]:
    """The slots on each level of a block whose nodes are in order, and its root."""
    nodes = [digest.encode() for digest in table["digest"].to_pylist()]
    levels = []
    for _ in range(_levels(table["size"][0].as_py())):
        slots, nodes = _slots(nodes)
        levels.append(slots)
    return levels, nodes[0]


def _block_root(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    levels, root = _grow(table)
    below = CHILDREN ** len(levels)
    at, size = table["at"][0].as_py() // BLOCK, -(-table["size"][0].as_py() // below)
    return pa.table({"tree": table["tree"][:1], "at": pa.array([at], pa.int64()), "size": pa.array([size], pa.int64()), "digest": [root.decode()]})


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, (block,) = nodes.sort_by("at"), above.to_pylist()
    levels, _ = _grow(nodes)
    rows = []
    for k, (tree, at) in enumerate(zip(nodes["tree"].to_pylist(), nodes["at"].to_pylist())):
        own = [slots[k // CHILDREN**level] for level, slots in enumerate(levels)]
        path = [{"left": slot.left.decode(), "right": slot.right.decode()} for slot in own]
        rows.append(block | {"tree": tree, "at": at, "path": path + block["path"]})
    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    kinds = {"tree": pa.int64(), "at": pa.int64(), "subroot": pa.string(), "root": pa.string(), "path": steps}
    return pa.Table.from_pylist(rows, pa.schema(list(kinds.items())))


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Digest each leaf's siblings and fold what was received into the root."""
    leaves, (block,) = leaves.sort_by([("at", "ascending")]), above.to_pylist()
    levels, _ = _grow(leaves)
    outer = []
    for step in block["path"]:
        left = step["left"].encode()
        outer.append(Slot(hashlib.sha256(left), left, step["right"].encode()))
    proofs, folded = [], []
    for k, (leaf, changed) in enumerate(zip(leaves["digest"].to_pylist(), leaves["changed"].to_pylist())):
        proof, node = hashlib.sha256(), (changed or leaf).encode()
        for slot in [*(slots[k // CHILDREN**level] for level, slots in enumerate(levels)), *outer]:
            proof.update(slot.left)
            proof.update(slot.right)
            state = slot.before.copy()
            state.update(node)
            state.update(slot.right)
            node = state.hexdigest().encode()
        proofs.append(proof.hexdigest())
        folded.append(node.decode())
    same = [pa.array([block[name]] * len(leaves), pa.string()) for name in ("subroot", "root")]
    return pa.table([leaves["doc_id"], leaves["digest"], *same, pa.array(proofs), pa.array(folded)], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
