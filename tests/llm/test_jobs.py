"""The corpus jobs over whole tables: every column they promise, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from zlib import crc32

import pytest
import tiktoken

from ludex.llm import byte_tokens, jobs
from ludex.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests_equal_those_of_the_tokenizer(spark, root):
    ranks = byte_tokens.token_ranks(jobs.tokenizer_path("byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    wanted = []
    for row in read_table(spark, root, "documents").select("doc_id", "text").collect():
        ids = coder.encode_ordinary(row.text or "")
        wanted.append((row.doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()), sha256((row.text or "").encode())))
    found = jobs.encode_round_trip(spark, root).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(tuple(r) for r in found) == sorted(wanted) != []


def test_rules_of_pages(spark, root):
    wanted = {}
    for row in read_table(spark, root, "pages").select("page_id", "url").collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda x: x[0].lower(), host)
        fitting = [r for r in jobs.PAGE_RULES if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])]
        best = max(fitting, key=lambda r: len(r[1] + r[2]), default=None)
        wanted[row.page_id] = (host, path, best and best[1] + best[2], best and best[0])
    found = {r.page_id: r for r in jobs.judge_pages(spark, root).collect()}
    assert found.keys() == wanted.keys() != set()
    for page, (host, path, rule, verdict) in wanted.items():
        row = found[page]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


@pytest.mark.parametrize("job, limit", [(jobs.score_quality, 0.3), (jobs.score_toxicity, 0.5)])
def test_scores_of_every_document(spark, job, limit):
    root = os.path.join(data_root(), "sf0.001")
    found = job(spark, root).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in read_table(spark, root, "documents").select("doc_id").collect())
    for row in found:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= limit)
