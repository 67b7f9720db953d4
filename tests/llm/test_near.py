"""Near-duplicate texts and vectors against exhaustive comparison."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from ludex.llm import near_text, near_vectors
from ludex.llm.components import components
from tests.llm.rows import ODD, documents, sentence


def expected(texts, percent):
    """Component of each text from all pairs of exact shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited(text, place):
    words = text.split()
    return " ".join([*words[:place], "changed", *words[place + 1 :]])


def test_groups_match_exhaustive_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 4)
    base = sentence(1, 120)
    chain = [base]
    for place in range(10, 110, 20):
        chain.append(edited(chain[-1], place))
    texts = [*ODD, base, base.upper(), *chain, *(sentence(s) for s in range(2, 12)), "one two", "One  two", "two one"]
    found = near_text.near_duplicates(documents(spark, texts), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_missing_ids_and_repeated_rows(spark):
    rows = documents(spark, [sentence(1), sentence(1)])
    assert near_text.near_duplicates(rows.limit(0)).count() == 0
    again = near_text.near_duplicates(rows.union(rows).union(rows.selectExpr("null", "text", "component_id", "block", "score"))).collect()
    assert len(again) == 6
    assert {(r.doc_id, r.component_id, r.kept) for r in again} == {(0, 0, True), (1, 0, False), (None, None, True)}


def test_fewest_matches_keeps_likely_pairs():
    limits = near_text.fewest_matches(96, 85)
    assert limits[96] < 0.85 * 96
    assert (np.diff(limits[1:]) >= 0).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    near = [centres[i % 60] + 0.08 * rng.normal(size=16) for i in range(500)]
    return [(i, [float(x) for x in v], i % 3 and 1) for i, v in enumerate([*near, *near[:20]])]


def test_vector_links_match_exhaustive_search(spark, vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 128)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0][1], None), (904, [], 1), (905, [None] * 16, 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int"))
    found = {r.vec_id: r for r in found.collect()}
    data = np.array([v for _, v, _ in vectors])
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    label = np.array([x for _, _, x in vectors])
    linked = (data @ data.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(data), dtype=bool)
    counts = np.array([found[i].n_links for i in range(len(data))])
    assert (counts <= linked.sum(1)).all()
    assert counts.sum() >= 0.95 * linked.sum() > 0
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)


@pytest.mark.parametrize("shard", [512, 8192])
def test_recall_in_clusters(spark, monkeypatch, shard):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(40, 64))[rng.integers(0, 40, 1000)] + 0.3 * rng.normal(size=(1000, 64))
    data = np.concatenate([data, data + 0.1 * rng.normal(size=data.shape)])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.97).collect()
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    wanted = (data @ data.T >= 0.97).sum(1) - 1
    counts = np.array([r.n_links for r in sorted(found)])
    assert (counts <= wanted).all()
    assert counts.sum() >= 0.99 * wanted.sum() > 0


def test_far_vectors_are_audited_too():
    data = np.random.default_rng(2).normal(size=(3000, 32))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    graph, queries = near_vectors.Graph.build(data), data.astype(np.float32)
    width = near_vectors.beam_width(graph, queries, True)
    sims = data @ data.T
    np.fill_diagonal(sims, -9)
    assert (graph.beam(queries, width, own=np.arange(len(data)))[0] == sims.argmax(1)[:, None]).any(1).mean() >= 0.9
    graph.layers[0][:] = -1  # a graph without links finds nothing, so every vector must be looked at
    assert near_vectors.beam_width(graph, queries, True) == len(data)
    assert (near_vectors.search(graph, data, data, 0.6, True) == (data @ data.T >= 0.6)).all()


def test_only_crowded_nodes_choose_among_their_links(monkeypatch):
    chosen, choose = [], near_vectors.Graph._choose
    monkeypatch.setattr(near_vectors.Graph, "_choose", lambda graph, nodes, near: chosen.append((nodes, near)) or choose(graph, nodes, near))
    data = np.random.default_rng(4).normal(size=(1500, 16))
    # Multiples of the same vector are equally near to everything.
    data[::5] = data[0] * np.arange(1, 301)[:, None]
    graph = near_vectors.Graph.build(data / np.linalg.norm(data, axis=1, keepdims=True))
    crowded = [near for _, near in chosen if near.shape[1] == 4 * near_vectors.LINKS and len(near)]
    assert crowded and all(((near >= 0).sum(1) > 2 * near_vectors.LINKS).all() for near in crowded)
    for layer in graph.layers:
        assert ((layer >= 0).sum(1) >= min(near_vectors.LINKS, len(layer) - 1)).all()
        assert all(len(set(row[row >= 0])) == (row >= 0).sum() for row in layer)


def test_equal_vectors_are_found_from_their_numbers(spark):
    rows = [(1, [0.1, 2.0], 1), (2, [0.1, 2.0], 1), (3, [np.nextafter(0.1, 1).item(), 2.0], 1), (4, [0.1, 2.0], 2), (5, [0.0, 1.0], 3), (6, [-0.0, 1.0], 3), (7, [1.0, 0.0], 3)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert "array<string>" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7)}


def test_vectors_of_an_empty_table_and_clashing_columns(spark, vectors):
    rows = spark.createDataFrame(vectors[:3], "vec_id long, embedding array<double>, label int").selectExpr("*", "1 shard", "'x' digest", "2 copies")
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0
    assert [(r.vec_id, r.n_links, r.kept) for r in near_vectors.near_vectors(rows).orderBy("vec_id").collect()] == [(i, 0, True) for i in range(3)]


def test_one_row_of_each_document_is_kept(spark):
    rows = documents(spark, [sentence(1), sentence(2), sentence(1)])
    nameless = documents(spark, [sentence(2), sentence(3), sentence(3), sentence(4)]).selectExpr("null", "text", "component_id", "block", "score")
    kept = corpus_pipeline.keep_distinct(spark, rows.union(rows).union(nameless), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted([(sentence(1), 0), (sentence(2), 1), (sentence(3), None), (sentence(4), None)])
