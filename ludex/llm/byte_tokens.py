"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are exploded into words with their positions, the words are shuffled so
that all occurrences of one meet in one place, each distinct word is encoded
there, and its ids go back to the positions that asked for them.

Words travel in packed lists, one per block of texts and group of words, so a
word that a block repeats is sent once.  A frequent word is one entry per block
like any other, and groups of words grow in number with the documents.
"""

from __future__ import annotations

import base64
import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern that splits a text before its bytes are merged, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space with the word after it. SPLIT never matches across such a border.
#: Python counts \x1c to \x1f as white space, SPLIT does not.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

BLOCK_CHARS = 4 << 20
DOCUMENTS_PER_GROUP = 4000

PACKED = "key long, part long, doc_ids array<long>, sizes binary, data binary"


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each whole text, without special tokens.

    ``ranks`` is the path of a rank file that every executor can read.  Null and
    empty texts have no ids.  There is one row for each row of ``documents``.
    """
    groups = documents.count() // DOCUMENTS_PER_GROUP + 1
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInPandas(lambda batches: _explode(batches, groups), PACKED)
    words = words.repartition(max(groups, 2 * documents.sparkSession.sparkContext.defaultParallelism), "key")
    coded = words.groupBy("key").applyInPandas(lambda rows: _encode_words(rows, ranks), "key long, part long, sizes binary, data binary")
    return words.groupBy("key").cogroup(coded.groupBy("key")).applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that a column of token ids stands for, looked up in the table of token bytes; null for null."""

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = {rank: token for token, rank in token_ranks(ranks).items()}
        for batch in batches:
            yield batch.map(lambda row: None if row is None else b"".join(map(table.__getitem__, row.tolist())))

    return joined(ids)


@functools.cache
def token_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=token_ranks(path), special_tokens={})


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers byte by byte, the lowest bytes of all first, as the highest are mostly zero."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _explode(batches: Iterator[pd.DataFrame], groups: int) -> Iterator[pd.DataFrame]:
    """For each block of texts, a row with its word positions and a row for each group of its words.

    Groups have the keys below 0.  The key of a block is a hash of its ids, words
    and positions, so that a task that runs again makes the same rows, and only
    equal blocks share a key.
    """
    for batch in batches:
        block = (batch["text"].str.len().cumsum() // BLOCK_CHARS).to_numpy()
        for _, some in batch.groupby(block):
            numbers = defaultdict(count().__next__)
            found = []
            for text in some["text"]:
                words = WORD.findall(text)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            words = np.array([*numbers, None], object)[:-1]
            group = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % groups for w in words), np.int64, len(words))
            order = np.argsort(group, kind="stable")
            place = np.empty(len(words), np.int64)
            place[order] = np.arange(len(words))
            places = place[np.concatenate(found)]
            data, sizes = _pack(places), np.array([len(x) for x in found])
            ids = some["doc_id"].tolist()
            key = xxhash.xxh3_64_intdigest(repr((ids, [*numbers])).encode() + data) >> 1
            rows = [(key, -1, ids, _pack(sizes), data)]
            borders = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0, True]) if len(words) else [0]
            for start, end in zip(borders[:-1], borders[1:]):
                some = words[order[start:end]].tolist()
                spelled = zstandard.compress("".join(some).encode("utf-8", "surrogatepass"), 3)
                rows.append((-1 - int(group[order[start]]), key, None, _pack(np.fromiter(map(len, some), np.int64, len(some))), spelled))
            yield pd.DataFrame(rows, columns=["key", "part", "doc_ids", "sizes", "data"])


def _encode_words(rows: pd.DataFrame, ranks: str) -> pd.DataFrame:
    """Encode each distinct word of a group once and answer every block that has some of them.

    Equal blocks have the same key and share one answer.
    """
    out, known = [], {}
    if rows["key"].iloc[0] < 0:
        rows = rows.drop_duplicates("part")
        encoded = _encoding(ranks).encode_ordinary
        for group, block, sizes, data in zip(rows["key"], rows["part"], rows["sizes"], rows["data"]):
            text, ends = zstandard.decompress(data).decode("utf-8", "surrogatepass"), np.cumsum(_unpack(sizes)).tolist()
            words = [text[start:end] for start, end in zip([0, *ends], ends)]
            for word in words:
                if word not in known:
                    known[word] = np.array(encoded(word), "<u4").tobytes()
            found = [known[word] for word in words]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            out.append((block, -group, _pack(sizes), _pack(np.frombuffer(b"".join(found), "<u4"))))
    return pd.DataFrame(out, columns=["key", "part", "sizes", "data"])


def _reassemble(left: pa.Table, right: pa.Table) -> pa.Table:
    """Put the ids of a block's words at the positions of the words."""
    doc_ids, ends, ids = [], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    coded = right.sort_by("part")
    length = np.concatenate([np.zeros(0, np.int64), *(_unpack(x.as_py()) for x in coded["sizes"])]).astype(np.int64)
    words = np.concatenate([np.zeros(0, np.uint32), *(_unpack(x.as_py()) for x in coded["data"])]).astype(np.int32)
    first = np.cumsum(length) - length
    for row in left.select(["key", "doc_ids", "sizes", "data"]).to_pylist():
        if row["key"] >= 0:
            places = _unpack(row["data"])
            size = length[places]
            after = np.cumsum(size)
            ids.append(words[np.repeat(first[places] - after + size, size) + np.arange(size.sum())])
            ends.append(ends[-1][-1] + np.r_[0, after][np.cumsum(_unpack(row["sizes"]))])
            doc_ids += row["doc_ids"]
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(ids)))
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": lists})
