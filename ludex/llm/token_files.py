"""Token ids of a corpus in compressed files that can be read from any place.

Documents are sorted by id, tokenised, and written in shards of about a million
ids.  A shard is compressed by a grammar: pairs of neighbouring ids that occur
often are replaced by new symbols, then pairs of ids and symbols, and so on.  The
rules are stored beside what is left, with the number of ids that each symbol
stands for.  These lengths tell which symbols hold a given stretch of ids, so that
stretch can be decoded without the rest of the shard.

The files are Parquet, one row per shard:

- ``part``, ``shard``: place of the shard in the order of documents
- ``n_tokens``: ids in the shard
- ``doc_ids``, ``sizes``: its documents, and how many ids each has
- ``first``: the number of the first rule; smaller symbols are ids
- ``rules``: two symbols per rule, as little-endian 32-bit numbers
- ``lengths``: ids per rule, as 32-bit numbers
- ``symbols``: what is left, as 16-bit numbers if all symbols fit, else 32-bit
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD = 1 << 20
#: Rounds of replacement, and how often a pair must occur to be replaced.
ROUNDS = 4
LEAST = 8
#: Pairs are counted in a table of so many slots, as a power of two.
SLOTS = 20
#: Text that is tokenised together.
BLOCK_BYTES = 16 << 20
#: Words whose ids a process remembers.
KNOWN = 1_000_000
DOCUMENTS_PER_PARTITION = 10_000

FILE = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("first", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "lengths", "symbols")]
)
FILE_SCHEMA = "part int, shard int, n_tokens long, doc_ids array<long>, sizes array<long>, first long, rules binary, lengths binary, symbols binary"
IDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

#: Characters whose classes are the same in every library: visible ASCII, line feeds and Latin letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PLAIN = re.compile(f"[ -~\n{LETTERS}]*")
#: The tokenizer's own pattern for pieces that are encoded apart, for those characters.
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s{LETTERS}0-9]+|\\s+(?!\\S)|\\s+")
#: White space with the word after it. No piece crosses such a border. Python counts \x1c to \x1f as white space, the tokenizer does not.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: White space that may join a blank to an earlier one or to the end of the text, in Arrow's syntax.
WIDE = r" [\t-\r\x{85}\p{Z}]* |[\t-\r\x{85}\p{Z}] \z"


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, end: int = 2) -> None:
    """Write the token ids of whole texts to ``folder``, in ascending order of ``doc_id``, nulls first.

    ``tokenizer`` is the path of a byte-level BPE tokenizer that every executor
    can read.  A document is the ids of its text, without special tokens, and then
    ``end``; a null or empty text is ``end`` alone.  A document is never split, so
    its shard may be longer than others.  Rows that repeat an id are ordered by a
    hash of their text, and each is written.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), documents.count() // DOCUMENTS_PER_PARTITION)
    rows = documents.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    rows = rows.repartitionByRange(parts, "doc_id", "mark").sortWithinPartitions("doc_id", "mark")
    rows = rows.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    rows.mapInArrow(lambda batches: _shards(batches, tokenizer, end), FILE_SCHEMA).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the files of ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, as little-endian 32-bit numbers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # Only sizes are summed up, first those of parts, of which there is one per task that wrote.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = files.select("part", "shard", within.alias("within")).join(parts, "part")
    starts = starts.select("part", "shard", (F.col("before") + F.col("within")).alias("start"))
    return files.join(starts, ["part", "shard"]).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


class Grammar(NamedTuple):
    """Compressed ids: symbols from ``first`` on stand for the two symbols of their rule."""

    symbols: np.ndarray
    first: int
    rules: np.ndarray
    lengths: np.ndarray  # ids that each rule stands for


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols, round after round."""
    symbols = ids.astype(np.uint32)
    first = int(symbols.max(initial=0)) + 1
    share = max(1 << 10, ((1 << 16) - first) // ROUNDS)
    rules, lengths = np.zeros((0, 2), np.uint32), np.ones(first, np.int64)
    for _ in range(ROUNDS):
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).astype(np.int64)
        count = np.bincount(slot, minlength=1 << SLOTS)
        # The lowest count that at most ``share`` slots reach.
        reach = np.cumsum(np.bincount(np.minimum(count, SHARD >> 4))[::-1])[::-1]
        often = count >= max(LEAST, np.searchsorted(-reach, -share))
        at = np.flatnonzero(often[slot])
        slot, pairs = slot[at], pairs[at]
        chosen = np.zeros(1 << SLOTS, np.uint64)  # the pair that its slot stands for
        chosen[slot] = pairs
        same = chosen[slot] == pairs
        at, slot = at[same], slot[same]
        # Where pairs overlap, every other one is replaced.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
        other = (order - run) & 1 == 0
        at, slot = at[other], slot[other]
        uses = np.bincount(slot, minlength=1 << SLOTS)
        kept = np.flatnonzero(uses >= LEAST)
        if not len(kept):
            break
        used = uses[slot] >= LEAST
        at, slot = at[used], slot[used]
        number = np.zeros(1 << SLOTS, np.uint32)
        number[kept] = first + len(rules) + np.arange(len(kept))
        fresh = np.stack([chosen[kept] >> np.uint64(32), chosen[kept] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[at] = number[slot]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, rules = symbols[stay], np.concatenate([rules, fresh])
        lengths = np.concatenate([lengths, lengths[fresh].sum(1)])
    return Grammar(symbols, first, rules, lengths[first:])


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, from only those symbols that hold them."""
    symbols, first, rules, lengths = grammar
    size = np.concatenate([np.ones(first, np.int64), lengths])
    skipped = 0
    if start or stop is not None:
        ends = np.cumsum(size[symbols])
        stop = min(int(ends[-1]) if len(ends) else 0, stop if stop is not None else 1 << 62)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        symbols = symbols[low:high]
    spelled = np.arange(first, first + len(rules), dtype=np.uint32)
    while (rule := spelled >= first).any():
        place = np.cumsum(rule + 1) - rule - 1
        pairs = rules[spelled[rule] - first]
        spelled = np.repeat(spelled, rule + 1)
        spelled[place[rule]], spelled[place[rule] + 1] = pairs.T
    table = np.concatenate([np.arange(first, dtype=np.uint32), spelled])
    ids = table[_stretches((np.cumsum(size) - size)[symbols], size[symbols])]
    return ids[start - skipped : None if stop is None else max(stop, start) - skipped]


def _stretches(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one stretch after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Encoder:
    """Ids of texts, each distinct word encoded once. The words are forgotten when there are too many."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        # Byte-level tokenizers spell each byte as a visible character: itself if it is one in Latin-1, else one from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
        self.spelling = {b: 256 + k for k, b in enumerate(hidden)}
        self.blank, self.feed = (chr(self.spelling[ord(c)]) for c in " \n")
        self.model = self.tokenizer.model

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        texts = pc.fill_null(texts, "")
        # White space between two blanks, or before a last one, may form a piece with them, so such texts can't be cut at each blank.
        wide = pc.match_substring_regex(texts, WIDE).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        flat = words.flatten()
        coded, begin = flat.dictionary_encode(), flat.take(offsets[:-1]).dictionary_encode()
        word = coded.indices.to_numpy().copy()
        word[offsets[:-1]] = len(coded.dictionary) + begin.indices.to_numpy()
        later = pc.binary_join_element_wise("", coded.dictionary, " ")
        ids, borders = self._join([*later.to_numpy(zero_copy_only=False), *begin.dictionary.to_pylist()], word)
        found = np.split(ids, borders[offsets[1:-1]]) if len(texts) else []
        for k in np.flatnonzero(wide):
            spelled = WORD.findall(texts[int(k)].as_py())
            found[k] = self._join(spelled, np.arange(len(spelled)))[0]
        return found

    def _join(self, words: list[str], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in some order, and where each begins."""
        if len(self.known) > KNOWN:
            self.known.clear()
        found = list(map(self.known.get, words))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            found[k] = self._learn(words[k])
        joined = pa.array(found, pa.large_binary()).take(pa.array(order))
        _, borders, ids = joined.buffers()
        return np.frombuffer(ids or b"", "<u4"), np.frombuffer(borders, np.int64)[: len(order) + 1] // 4

    def _learn(self, word: str) -> bytes:
        """The ids of a word, which are kept from then on."""
        if word[:1] == " " and word.isascii() and word[1:].isalpha():
            ids = self._piece(self.blank + word[1:])
        elif PLAIN.fullmatch(word):
            found = []
            for piece in PIECE.findall(word):
                if (ids := self.known.get(piece)) is None:
                    if piece.isascii():
                        spelled = piece.replace(" ", self.blank).replace("\n", self.feed)
                    else:
                        spelled = piece.encode().decode("latin-1").translate(self.spelling)
                    self.known[piece] = ids = self._piece(spelled)
                found.append(ids)
            ids = b"".join(found)
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self.known[word] = ids
        return ids

    def _piece(self, spelled: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()


@functools.cache
def _encoder(path: str) -> _Encoder:
    """One per Python process, used by all its tasks."""
    return _Encoder(path)


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder, last = _encoder(tokenizer), np.array([end], "<u4")
    doc_ids, found, total, shard = [], [], 0, 0
    for batch in batches:
        part = batch["part"][0].as_py() if len(batch) else 0
        block = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            for doc_id, ids in zip(batch["doc_id"][start:stop].to_pylist(), encoder.encode(batch["text"][start:stop])):
                doc_ids.append(doc_id)
                found += [ids, last]
                total += len(ids) + 1
                if total >= SHARD:
                    yield _shard(part, shard, doc_ids, found)
                    doc_ids, found, total, shard = [], [], 0, shard + 1
    if doc_ids:
        yield _shard(part, shard, doc_ids, found)


def _shard(part: int, shard: int, doc_ids: list[int | None], found: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(found)
    grammar = compress(ids)
    short = grammar.first + len(grammar.rules) <= 1 << 16
    row = {
        "part": part, "shard": shard, "n_tokens": len(ids), "first": grammar.first,
        "doc_ids": doc_ids, "sizes": [len(x) + 1 for x in found[::2]],
        "rules": grammar.rules.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u4").tobytes(),
        "symbols": grammar.symbols.astype("<u2" if short else "<u4").tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], FILE)


def read_grammar(row: dict) -> Grammar:
    """The grammar in a row of the files."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    symbols = np.frombuffer(row["symbols"], "<u2" if row["first"] + len(rules) <= 1 << 16 else "<u4")
    return Grammar(symbols, row["first"], rules, np.frombuffer(row["lengths"], "<u4").astype(np.int64))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            (row,) = batch.slice(k, 1).to_pylist()
            ids = expand(read_grammar(row)).astype("<u4")
            ends = np.r_[0, np.cumsum(row["sizes"])]
            data = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
            columns = [row["doc_ids"], row["start"] + ends[:-1], np.diff(ends)]
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in columns), data], schema=IDS)
