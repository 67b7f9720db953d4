"""Byte tokens, packing and fingerprints against direct computation."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import byte_tokens, fingerprints, packing
from tests.llm.rows import ODD, documents, sentence

TEXTS = [*ODD, *(sentence(s, 40 * s) for s in range(1, 12)), sentence(1, 9000), "  two  blanks \n\n end  "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_match_the_direct_encoding_and_decode_back(spark):
    ranks = path("byte_bpe_50k.tiktoken")
    encoded = byte_tokens.encode(documents(spark, TEXTS).repartition(3), ranks)
    rows = encoded.select("doc_id", "ids", byte_tokens.decode(F.col("ids"), ranks).alias("data")).collect()
    direct = byte_tokens._encoding(ranks)
    assert {r.doc_id: (list(r.ids), bytes(r.data).decode()) for r in rows} == {i: (direct.encode_ordinary(t or ""), t or "") for i, t in enumerate(TEXTS)}
    assert byte_tokens.encode(documents(spark, TEXTS).limit(0), ranks).count() == 0


def test_byte_tokens_of_repeated_rows_and_ids(spark, monkeypatch):
    monkeypatch.setattr(byte_tokens, "DOCUMENTS_PER_GROUP", 4)
    ranks = path("byte_bpe_50k.tiktoken")
    other = [(text or "").replace("o", "u") for text in TEXTS]
    tables = [documents(spark, texts) for texts in (TEXTS, TEXTS, other)]
    rows = byte_tokens.encode(tables[0].union(tables[1]).union(tables[2]), ranks).collect()
    direct = byte_tokens._encoding(ranks)
    wanted = [(i, direct.encode_ordinary(t or "")) for texts in (TEXTS, TEXTS, other) for i, t in enumerate(texts)]
    assert sorted((r.doc_id, list(r.ids)) for r in rows) == sorted(wanted)


def test_pieces_hold_the_tokens_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(documents(spark, TEXTS), path("word_bpe_49k.json"), size=512).toPandas()
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        parts = [ids[at : at + 512] for at in range(0, len(ids), 512)]
        assert own.ids_crc32.tolist() == [zlib.crc32(part.tobytes()) for part in parts]
        assert own.start.tolist() == list(range(0, len(ids), 512))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 512
    assert packing.pack_documents(documents(spark, TEXTS).limit(0), path("word_bpe_49k.json")).count() == 0


def test_plan_places_every_piece_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(1).lognormal(6.5, 0.8, 20000).astype(int).clip(1, 4096)
    histogram = np.bincount(lengths, minlength=4097)
    runs = packing.plan(histogram, 4096)
    used = np.zeros(len(lengths), np.int64)
    for length in np.unique(lengths):
        own = runs.length == length
        ranks = np.append(runs.rank[own], histogram[length])
        assert ranks[0] == 0
        for start, end, sequence in zip(ranks[:-1], ranks[1:], runs.sequence[own]):
            used[sequence : sequence + end - start] += length
    assert used.max() <= 4096
    assert np.count_nonzero(used) <= 1.01 * lengths.sum() / 4096 + 1


def test_least_squares_finds_a_known_solution():
    table = np.array([[1.0, 1, 0], [0, 1, 1], [1, 0, 2]])
    assert np.allclose(packing.non_negative_least_squares(table, table @ [2, 0, 3]), [2, 0, 3])


def test_fingerprints_follow_the_edit_and_the_weighted_similarity(spark):
    rows = fingerprints.edited_fingerprints(documents(spark, TEXTS, first=-5)).toPandas().set_index("doc_id").sort_index()
    assert rows.index.tolist() == list(range(-5, len(TEXTS) - 5))
    errors = []
    for i, text in enumerate(TEXTS):
        text, after, row = text or "", TEXTS[i - 1] or "", rows.iloc[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = Counter(text.split(" ")), Counter(edited.split(" "))
        errors.append(row.near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert rows.fingerprint.iloc[0] == rows.fingerprint.iloc[1]  # null and empty
    assert abs(np.mean(errors)) < 0.08
    assert fingerprints.edited_fingerprints(documents(spark, TEXTS).limit(0)).count() == 0
    assert fingerprints.edited_fingerprints(documents(spark, ["alone"])).first().near_next == 1


def test_plan_does_not_grow_with_the_rows(spark):
    sizes = []
    for rows in (10_000, 250_000):
        numbered = fingerprints._with_next(spark.range(rows).selectExpr("id doc_id", "'a b' text"))
        sizes.append(len(numbered._jdf.queryExecution().executedPlan().toString()))
    assert sizes[1] < 1.1 * sizes[0]


def test_blocks_stay_small_when_ids_are_far_apart(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 64)
    rows = spark.range(3000).selectExpr("id + if(id < 1500, 0, 1000000000000) doc_id", "string(id) text")
    assert fingerprints._with_next(rows).groupBy("block").count().agg(F.max("count")).first()[0] < 10 * fingerprints.BLOCK


def test_tasks_get_fewer_rows_when_texts_are_long(spark):
    rows = spark.range(100).selectExpr("id doc_id", "repeat(concat('word', id, ' '), 100000) text")
    size = rows.selectExpr("sum(octet_length(text))").first()[0]
    numbered = fingerprints._with_next(rows)
    assert numbered.rdd.getNumPartitions() == size // fingerprints.TASK_BYTES > 8
    assert numbered.count() == 100


def test_fingerprints_of_repeated_rows_and_ids(spark):
    once = documents(spark, [sentence(1), sentence(2), sentence(3)])
    other = documents(spark, [sentence(3)], first=1)
    single = {r.doc_id: r for r in fingerprints.edited_fingerprints(once).collect()}
    twice = fingerprints.edited_fingerprints(once.union(once)).collect()
    assert sorted(twice) == sorted([*single.values()] * 2)
    mixed = fingerprints.edited_fingerprints(once.union(other)).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in mixed) == sorted([*((i, r.fingerprint) for i, r in single.items()), (1, single[2].fingerprint)])
