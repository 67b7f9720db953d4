"""Near-duplicate embeddings, found through navigable small-world graphs.

Vectors of a label are dealt into shards, and each shard gets a hierarchical
graph.  Each pair of shards is a group of its own, in which both query the graph
of the other.  A beam walks down the layers of a graph; its hits are then followed
from neighbour to neighbour, so that a large group of copies is found whole.
Cosines of what was found are verified in double precision.

Every search is audited: for some of its queries, the nearest vector is also
found by comparing all.  It counts however far it is, so that shards without links
are audited too.  While the beam misses too many, it is doubled, up to all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import components
from ludex.plans import cut_lineage

SHARD = 8192
#: Links that a new node gets; others may link to it until it has twice as many.
LINKS = 16
BEAM = 32
#: Nodes inserted at a time.
BLOCK = 512
#: Vectors looked up at a time; what a search holds grows with them.
LOOKUPS = 256
AUDITED = 64
RECALL = 0.95

GRAPH = "key string, shard long, shards long, ids binary, copies binary, size int, data binary, links binary"
FOUND = "vec_id long, partners long, root long"


def near_vectors(vectors: DataFrame, limit: float = 0.93) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``limit``.

    Takes ``vec_id``, ``embedding`` and ``label``.  Cosines are verified in
    double precision.  Vectors that are null, all zero or of no elements, that
    hold nulls or non-finite numbers, or that have no label are linked with nothing.

    Returns for each row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the vector itself).  Equal vectors count as one
    while vectors are compared, and all of them count in ``n_links``.
    """
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    sound = F.size("embedding") > 0
    sound &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound &= F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # Two hashes with different beginnings, 128 bits in all, so that different vectors don't meet by chance.
    digest = F.when(usable, F.struct(*[F.xxhash64(F.lit(k), "label", "embedding").alias(f"part{k}") for k in range(2)]))
    rows = rows.withColumn("digest", digest)
    first = rows.where("digest is not null").groupBy("digest", "label").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    first = cut_lineage(first)
    found = cut_lineage(_searched(first, limit))
    partners = found.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    known = first.select("digest", "vec_id", "copies").join(partners, "vec_id", "left").join(groups, "vec_id", "left")
    known = known.select("digest", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("group"))
    out = rows.select("vec_id", "digest").join(known, "digest", "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _searched(first: DataFrame, limit: float) -> DataFrame:
    """For each vector with partners, how many it has in a pair of shards, and a vector that it is joined with there."""
    shards = first.groupBy("label").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = first.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
    built = cut_lineage(dealt.groupBy("label", "shard").applyInPandas(_built, GRAPH))
    # A shard goes to each of its pairs, and meets the other one there.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    pairs = built.withColumn("other", other).withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")})
    return pairs.groupBy("key", "low", "high").applyInPandas(lambda pair: _linked(pair, limit), FOUND)


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    ``layers`` has the neighbours of every node, -1 where there are fewer.  The
    bottom layer holds all nodes, and each layer above the first part of the one
    below: nodes are in random order.
    """

    def __init__(self, data: np.ndarray, layers: list[np.ndarray]) -> None:
        self.data, self.layers = data.astype(np.float32), layers

    @classmethod
    def build(cls, data: np.ndarray) -> Graph:
        sizes = [len(data)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        graph = cls(data, [])
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * LINKS), -1, np.int32))
            done = 0
            while done < size:
                more = min(size, done + min(BLOCK, max(4 * LINKS, done)))
                graph._insert(np.arange(done, more))
                done = more
        return graph

    def _insert(self, fresh: np.ndarray) -> None:
        """Link new nodes with the best that a beam finds and with each other, both ways."""
        layer, done = self.layers[0], fresh[0]
        sims = self.data[fresh] @ self.data[fresh].T
        np.fill_diagonal(sims, -9)
        near = fresh[np.argsort(-sims, 1)[:, : min(LINKS, len(fresh) - 1)]]
        if done:
            near = np.concatenate([near, self.beam(self.data[fresh], BEAM, done)[0]], 1)
        chosen = self._choose(fresh, _distinct(near))[:, :LINKS]
        layer[fresh, : chosen.shape[1]] = chosen
        node, place = np.nonzero(chosen >= 0)
        target, node = chosen[node, place], fresh[node]
        order = np.lexsort((-np.einsum("ij,ij->i", self.data[target], self.data[node]), target))
        target, node = target[order], node[order]
        targets, begin, counts = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(begin, counts)
        some = turn < 2 * LINKS
        back = np.full((len(targets), 2 * LINKS), -1)
        back[np.repeat(np.arange(len(targets)), counts)[some], turn[some]] = node[some]
        links = _distinct(np.concatenate([layer[targets], back], 1))
        # Only nodes with more links than they may keep have to choose.
        full = (links >= 0).sum(1) > 2 * LINKS
        layer[targets] = np.sort(links, 1)[:, -2 * LINKS :]
        layer[targets[full]] = self._choose(targets[full], links[full])[:, : 2 * LINKS]

    def _choose(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Different candidates in order of use: first those nearer to the node than to any better one, so that links lead all ways."""
        vectors = self.data.take(near, 0)
        sims = np.where(near < 0, -9, np.matmul(vectors, self.data[nodes][:, :, None])[:, :, 0])
        order = np.argsort(-sims, 1)
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self.data.take(near, 0)
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        apart = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            apart[:, k] = ~(apart[:, :k] & (between[:, k, :k] >= sims[:, k, None])).any(1)
        return np.take_along_axis(near, np.argsort(~apart | (near < 0), 1, kind="stable"), 1)

    def beam(self, queries: np.ndarray, width: int, size: int | None = None, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and similarities of the best ``width`` nodes found for each query, among the first ``size``.

        Queries that are nodes themselves, ``own``, start there and not in the top layer.
        """
        size = size or len(self.layers[0])
        if own is not None:
            return self._walk(self.layers[0], queries, own[:, None], np.ones((len(own), 1), np.float32), width, size)
        seeds = np.arange(min(len(self.layers[-1]), size))
        nodes, sims = np.broadcast_to(seeds, (len(queries), len(seeds))), queries @ self.data[seeds].T
        for layer in reversed(self.layers):
            nodes, sims = self._walk(layer, queries, nodes, sims, width if layer is self.layers[0] else BEAM, min(size, len(layer)))
        return nodes, sims

    def _walk(self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, sims: np.ndarray, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Open the neighbours of the best nodes until the best ``width`` are all open."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), size + 1), bool)
        seen[:, size] = True
        seen[rows, np.where(nodes < 0, size, nodes)] = True
        opened = nodes < 0
        best_nodes, best_sims = np.full((len(queries), width), -1), np.full((len(queries), width), -9, np.float32)
        active = np.arange(len(queries))
        while True:
            keep = np.argsort(-sims, 1)[:, :width]
            nodes, sims, opened = (np.take_along_axis(x, keep, 1) for x in (nodes, sims, opened))
            ended = opened.all(1)
            best_nodes[active[ended], : nodes.shape[1]], best_sims[active[ended], : nodes.shape[1]] = nodes[ended], sims[ended]
            active, nodes, sims, opened = active[~ended], nodes[~ended], sims[~ended], opened[~ended]
            if not len(active):
                return best_nodes, best_sims
            best = np.argsort(opened, 1, kind="stable")[:, : max(4, width // 8)]
            chosen = np.where(np.take_along_axis(opened, best, 1), -1, np.take_along_axis(nodes, best, 1))
            np.put_along_axis(opened, best, True, 1)
            near = np.where(chosen[:, :, None] < 0, -1, layer[chosen]).reshape(len(active), -1)
            near = np.where((near < 0) | (near >= size), size, near)
            near.sort(1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = size
            near[seen[active[:, None], near]] = size
            seen[active[:, None], near] = True
            new, value = near < size, np.full(near.shape, -9, np.float32)
            # Sorted, new nodes come first, so vectors are read for no more columns than the query with most of them needs.
            some = np.sort(near, 1)[:, : new.sum(1).max()]
            value[new] = np.einsum("ij,ikj->ik", queries[active], self.data.take(some, 0, mode="clip"))[some < size]
            nodes, sims = np.concatenate([nodes, np.where(new, near, -1)], 1), np.concatenate([sims, value], 1)
            opened = np.concatenate([opened, ~new], 1)

    def within(self, queries: np.ndarray, limit: float, width: int, own: np.ndarray | None = None) -> np.ndarray:
        """Which nodes are about ``limit`` similar to each query, as far as the graph leads there.  A beam of all nodes needs no graph."""
        if width >= len(self.data):
            return queries @ self.data.T >= limit
        nodes, sims = self.beam(queries, width, own=own)
        hits, seen = np.zeros((2, len(queries), len(self.data)), bool)
        row, column = np.nonzero((nodes >= 0) & (sims >= limit))
        node = nodes[row, column]
        seen[row, node] = True
        while len(row):
            hits[row, node] = True
            near = self.layers[0][node]
            row, near = np.repeat(row, near.shape[1])[near.ravel() >= 0], near[near >= 0]
            fresh = np.unique((row * len(self.data) + near)[~seen[row, near]])
            row, node = np.divmod(fresh, len(self.data))
            seen[row, node] = True
            close = np.einsum("ij,ij->i", queries[row], self.data[node]) >= limit
            row, node = row[close], node[close]
        return hits


def _distinct(nodes: np.ndarray) -> np.ndarray:
    """The nodes of each row in ascending order, with -1 in place of repeats."""
    nodes = np.sort(nodes, 1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def beam_width(graph: Graph, queries: np.ndarray, same: bool) -> int:
    """The narrowest beam tried that finds the nearest vector of enough audited queries, themselves left out."""
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    sims = queries[audited] @ graph.data.T
    if same:
        sims[np.arange(len(audited)), audited] = -9
    nearest, width = sims.argmax(1), BEAM
    while width < len(graph.data):
        nodes, _ = graph.beam(queries[audited], width, own=audited if same else None)
        if (nodes == nearest[:, None]).any(1).mean() >= RECALL:
            break
        width *= 2
    return min(width, len(graph.data))


def search(graph: Graph, data: np.ndarray, queries: np.ndarray, limit: float, same: bool = False) -> np.ndarray:
    """Which of the graph's vectors are linked with each query, as a matrix."""
    rough = queries.astype(np.float32)
    width, out = beam_width(graph, rough, same), np.zeros((len(queries), len(data)), bool)
    for at in range(0, len(queries), LOOKUPS):
        own = np.arange(at, min(at + LOOKUPS, len(data))) if same else None
        hits = graph.within(rough[at : at + LOOKUPS], limit - 1e-4, width, own)
        some = np.flatnonzero(hits.any(0))
        out[at : at + LOOKUPS, some] = hits[:, some] & (queries[at : at + LOOKUPS] @ data[some].T >= limit)
    return out


def _built(shard: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard, with its nodes in an order that a hash makes random."""
    shard = shard.iloc[np.argsort(pd.util.hash_array(shard["vec_id"].to_numpy()), kind="stable")]
    # Vectors of another length cannot be compared; each length has a graph of its own.
    out = []
    for _, some in shard.groupby(shard["embedding"].str.len()):
        data = np.stack(some["embedding"].to_numpy())
        data = data / np.abs(data).max(1, keepdims=True)
        data /= np.linalg.norm(data, axis=1, keepdims=True)
        layers = Graph.build(data).layers
        links = np.concatenate([np.array([len(layers), *map(len, layers)], np.int32), *[layer.ravel() for layer in layers]])
        ids, copies = some["vec_id"].to_numpy(np.int64), some["copies"].to_numpy(np.int64)
        key = f"{some['label'].iloc[0]} {data.shape[1]}"
        out.append((key, some["shard"].iloc[0], some["shards"].iloc[0], ids.tobytes(), copies.tobytes(), data.shape[1], data.tobytes(), links.tobytes()))
    return pd.DataFrame(out, columns=["key", "shard", "shards", "ids", "copies", "size", "data", "links"])


def _read(shard: tuple) -> tuple[Graph, np.ndarray, np.ndarray, np.ndarray]:
    """A packed shard's graph, unit vectors, ids and numbers of copies."""
    flat, layers = np.frombuffer(shard.links, np.int32), []
    at = 1 + flat[0]
    for size in flat[1:at]:
        layers.append(flat[at : at + size * 2 * LINKS].reshape(size, 2 * LINKS))
        at += size * 2 * LINKS
    data = np.frombuffer(shard.data).reshape(-1, shard.size)
    return Graph(data, layers), data, np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.copies, np.int64)


def _linked(pair: pd.DataFrame, limit: float) -> pd.DataFrame:
    """The links within a shard, or those between two."""
    same = pair["low"].iloc[0] == pair["high"].iloc[0]
    shards = [_read(shard) for shard in pair.itertuples()]
    if len(shards) == 1 and not same:  # the other shard has no vectors of this length
        return pd.DataFrame(columns=["vec_id", "partners", "root"])
    (graph, data, ids, copies), (other, queries, other_ids, weights) = shards[0], shards[-1]
    hits = search(graph, data, queries, limit, same)
    if same:
        row, column = np.nonzero(hits)
        hits[column, row] = True
        np.fill_diagonal(hits, False)
    else:
        hits |= search(other, queries, data, limit).T
    rows, columns = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
    hits = hits[np.ix_(rows, columns)]
    root, other_root = _roots(hits, other_ids[rows], ids[columns])
    sides = [(other_ids[rows], hits @ copies[columns], root)] + ([] if same else [(ids[columns], weights[rows] @ hits, other_root)])
    return pd.concat([pd.DataFrame({"vec_id": own, "partners": partners, "root": joined}) for own, partners, joined in sides])


def _roots(hits: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each query and each node reaches by the hits."""
    left, right, before = queries.copy(), ids.copy(), None
    while before is None or (left != before).any():
        before = left.copy()
        for row, some in enumerate(hits):
            left[row] = min(left[row], right[some].min())
            right[some] = np.minimum(right[some], left[row])
    return left, right
