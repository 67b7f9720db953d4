"""Compressed token files against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import token_files
from tests.llm.rows import ODD, documents, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPACES = ["a   b", "a\n  b", " a \n b ", "a  \n b\x1c c\x1f  d", "it's  we'll 'tis 'S", "1234 5a6 ²3 _x_ <|endoftext|> x", "é  ü　x Ŀ×÷ ɏɐ", "  ", "ab\tc \t d", "x " * 400]
#: The tokenizer has tokens of several blanks and no-break spaces in turn.
SPACES += ["a \xa0 \xa0 b", " \xa0 \xa0 \xa0 \xa0", "a \xa0 \xa0", "a\xa0 ", "x \n \n y"]
TEXTS = [*ODD, *SPACES, *(sentence(s, 50 * s) for s in range(1, 12)), sentence(1, 5000)]


def own_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


@pytest.mark.parametrize("shard", [300, 1 << 20])
def test_files_hold_the_ids_in_the_order_of_documents(spark, scratch_dir, monkeypatch, shard):
    monkeypatch.setattr(token_files, "SHARD", shard)
    token_files.write_tokens(documents(spark, TEXTS).orderBy(F.rand(1)), PATH, f"{scratch_dir}/files")
    rows = sorted(token_files.read_tokens(spark, f"{scratch_dir}/files").collect(), key=lambda row: row.doc_id)
    wanted = own_ids(TEXTS)
    assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == wanted
    assert [row.start for row in rows] == [0, *np.cumsum([len(ids) for ids in wanted])[:-1]]
    assert [row.n_tokens for row in rows] == [len(ids) for ids in wanted]


def test_repeated_rows_ids_null_ids_and_no_rows(spark, scratch_dir):
    frame = documents(spark, ["one", "two"]).union(documents(spark, ["one", "three"])).union(documents(spark, ["four"]).withColumn("doc_id", F.lit(None)))
    token_files.write_tokens(frame, PATH, f"{scratch_dir}/some")
    rows = sorted(token_files.read_tokens(spark, f"{scratch_dir}/some").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, 0, 0, 1, 1]
    found = sorted(np.frombuffer(row.ids, "<u4").tolist() for row in rows)
    assert found == sorted(own_ids(["one", "two", "one", "three", "four"]))
    token_files.write_tokens(frame.limit(0), PATH, f"{scratch_dir}/none")
    assert token_files.read_tokens(spark, f"{scratch_dir}/none").collect() == []


def test_any_stretch_can_be_decoded_alone():
    rng = np.random.default_rng(2)
    phrases = [rng.integers(0, 50_000, size) for size in (3, 5, 9, 17)]
    for ids in (np.concatenate([phrases[k] for k in rng.integers(0, 4, 3000)]), np.full(1001, 7), np.arange(50), np.zeros(0, int), rng.integers(0, 1 << 20, 3000)):
        grammar = token_files.compress(ids)
        assert token_files.expand(grammar).tolist() == ids.tolist()
        for start in rng.integers(0, len(ids) + 1, 20):
            stop = int(start + rng.integers(0, 60))
            assert token_files.expand(grammar, int(start), stop).tolist() == ids[start:stop].tolist()
    assert len(token_files.compress(np.tile(phrases[3], 500)).symbols) < 17 * 500 / 10
