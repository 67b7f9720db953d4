"""Packs tokenised documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are
packed by patterns: combinations of two or three coarse lengths that fill a
sequence.  How often each pattern is used is fitted to the histogram of piece
lengths by non-negative least squares and rounded down.  A pattern's last place
takes the longest piece that still fits, and the pieces that no pattern takes
are packed by best fit.

Planning looks only at the histogram, which has one entry per length, so its
size does not depend on the number of documents.  A piece then finds its place
through its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import unicodedata
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.plans import cut_lineage

#: Coarse lengths per sequence in the patterns.
STEPS = 64
#: Text that is encoded together.
BLOCK_BYTES = 4 << 20
PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
#: Marks that often follow a word and never join its token.
MARKS = ".,;:!?|#$%&*"
#: Pieces per group in which ranks are counted.
RANKED = 4096


class Runs(NamedTuple):
    """Runs of equal sequences, one row per place: pieces of ``length`` with the ranks ``rank`` up to the next
    row's go to the sequences from ``sequence`` on, at ``offset``. Sorted by length and rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 1, size: int = 4096) -> DataFrame:
    """Tokenise whole documents and give each piece its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A document is the token ids of its text, without special tokens, and then
    ``end``; a null or empty text is ``end`` alone.  Documents longer than
    ``size`` are cut into pieces of that length, the last of which may be shorter.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.  Repeated rows are packed as often as they occur.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select("doc_id", "text")
    pieces = texts.mapInArrow(lambda batches: _pieces(batches, tokenizer, end, size), schema)
    return pack(cut_lineage(pieces), size)


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``size``.

    ``pieces`` must give the same rows whenever it is read.  Ranks are counted in
    groups of a length and a hash of the row, so a very common length is spread.
    """
    total = pieces.count()
    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(total // RANKED + 1))
    counts = pieces.groupBy("length", group.alias("_group")).agg(F.count("*").alias("_n"))
    counts = cut_lineage(counts)
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():  # one row per length
        histogram[length] = n
    runs = plan(histogram, size)
    before = _before(counts)
    ranked = pieces.withColumn("_group", group).withColumn("_rank", F.expr("row_number() over (partition by length, _group order by " + ", ".join(f"`{c}`" for c in pieces.columns) + ")"))
    ranked = ranked.join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(runs.length * (1 << 44) + runs.rank, length.to_numpy() * (1 << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs.sequence[at] + rank.to_numpy() - runs.rank[at], "offset": runs.offset[at]})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def plan(histogram: np.ndarray, size: int) -> Runs:
    """Fill sequences from ``histogram[length]`` pieces of each length."""
    left = histogram.copy()
    used = np.zeros_like(left)
    rows: list[tuple[int, int, int, int]] = []
    sequences = 0
    unit = -(-size // STEPS)
    coarse = np.bincount(-(-np.arange(size + 1) // unit), left, STEPS + 1)[1:]
    patterns, repeats = fit_patterns(coarse)
    wanted = [([int(p) for p in pattern], int(n)) for pattern, n in zip(patterns, repeats) if n >= 1]
    wanted.append(([], int(left.sum())))  # best fit takes what is left, longest first
    for pattern, times in wanted:
        while times > 0 and left.any():
            lengths: list[int] = []
            room, taken = size, np.zeros_like(left)
            for part in pattern[:-1]:
                longest = _longest(left - taken, min(part * unit, room), (part - 1) * unit)
                if not longest:
                    break
                lengths.append(longest)
                taken[longest] += 1
                room -= longest
            if len(lengths) < len(pattern[:-1]):
                break
            while longest := _longest(left - taken, room, 0):
                lengths.append(longest)
                taken[longest] += 1
                room -= longest
            run = int(min(times, (left[taken > 0] // taken[taken > 0]).min()))
            offset = 0
            for length in lengths:
                rows.append((length, int(used[length]), sequences, offset))
                used[length] += run
                left[length] -= run
                offset += length
            sequences += run
            times -= run
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Runs(*table.T)


def fit_patterns(coarse: np.ndarray) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Patterns of up to three coarse lengths that fill a sequence, and how often to use each."""
    full = len(coarse)
    patterns = [(full,)] + [(a, full - a) for a in range((full + 1) // 2, full)]
    patterns += [(a, b, full - a - b) for a in range(1, full) for b in range(1, a + 1) if 1 <= full - a - b <= b]
    table = np.zeros((full, len(patterns)))
    for k, pattern in enumerate(patterns):
        for part in pattern:
            table[part - 1, k] += 1
    return patterns, np.floor(non_negative_least_squares(table, coarse.astype(float)) + 1e-6)


def non_negative_least_squares(table: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|table @ x - target|`` over x >= 0 by growing and shrinking a set of positive entries."""
    x, active = np.zeros(table.shape[1]), np.zeros(table.shape[1], bool)
    for _ in range(4 * table.shape[0]):
        slope = table.T @ (target - table @ x)
        slope[active] = 0
        if slope.max() <= 1e-9 * max(1.0, target.max()):
            break
        active[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(table[:, active], target, rcond=None)[0]
            bad = active & (trial <= 0)
            if not bad.any():
                break
            x += (x[bad] / np.maximum(x[bad] - trial[bad], 1e-300)).min() * (trial - x)
            active &= x > 1e-9
            x[~active] = 0
        x = trial
    return x


def _longest(left: np.ndarray, most: int, above: int) -> int:
    """The longest length that is left, at most ``most`` and over ``above``; 0 if there is none."""
    found = np.flatnonzero(left[above + 1 : most + 1] > 0)
    return int(found[-1]) + above + 1 if len(found) else 0


def _before(counts: DataFrame) -> DataFrame:
    """For each length and group, the pieces of that length in groups before it, summed over blocks of groups."""
    block = F.floor(F.col("_group") / 1024)
    blocks = counts.groupBy("length", block.alias("_block")).agg(F.sum("_n").alias("_sum"))
    blocks = blocks.selectExpr("length", "_block", "sum(_sum) over (partition by length order by _block) - _sum as _base")
    inner = counts.withColumn("_block", block).selectExpr("*", "sum(_n) over (partition by length, _block order by _group) - _n as _inner")
    return inner.join(blocks, ["length", "_block"]).select("length", "_group", (F.col("_base") + F.col("_inner")).alias("_before"))


class _WordIds(dict):
    """Token ids of words as bytes, each word encoded once; emptied when it holds too many.

    The tokenizer ignores white space and case and never joins letters with
    what follows them, so ids of a text are those of its words one after the other.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Words of small letters alone, in normal form, need no normaliser and no search for word borders.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as unsigned little-endian 32-bit numbers."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        found = self.look_up(coded.dictionary.to_pylist())
        ids, length = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        size = length[word]
        ends = np.cumsum(size)
        at = np.repeat((np.cumsum(length) - length)[word] - ends + size, size) + np.arange(size.sum())
        borders = np.r_[0, ends][words.offsets.to_numpy() - words.offsets[0].as_py()]
        data = ids[at].tobytes()
        return (data[4 * start : 4 * stop] for start, stop in zip(borders[:-1].tolist(), borders[1:].tolist()))

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each of some distinct words.  Letters are encoded apart from the marks that follow them."""
        if len(self) > 1_000_000:
            self.clear()
        new = [word for word in words if word not in self]
        stems = [stem if _letters(stem) else "" for stem in (word.rstrip(MARKS) for word in new)]
        letters = dict.fromkeys(stems)
        letters.pop("", None)
        if letters:
            ids = np.array(self.letters.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            letters = {stem: data[start:end] for stem, start, end in zip(letters, [0, *ends], ends, strict=False)}
        letters[""] = b""
        rests = [word[len(stem) :] for word, stem in zip(new, stems)]
        others = list(set(rests))
        others = {other: np.array(x.ids, "<u4").tobytes() for other, x in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False))}
        self.update(zip(new, map(bytes.__add__, map(letters.__getitem__, stems), map(others.__getitem__, rests))))
        return list(map(self.__getitem__, words))


def _letters(text: str) -> bool:
    """Whether a word is letters alone, which the normaliser leaves as they are."""
    return text.isalpha() and (text.isascii() or (text.lower() == text and unicodedata.is_normalized("NFC", text)))


@functools.cache
def _word_ids(path: str) -> _WordIds:
    """One dictionary per Python process, used by all its tasks."""
    return _WordIds(path)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int, size: int) -> Iterator[pa.RecordBatch]:
    known = _word_ids(tokenizer)
    last = np.array([end], "<u4").tobytes()
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch["text"], ""))
        block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else []
        for start, stop in zip(starts, [*starts[1:], len(texts)]):
            out = []
            for doc_id, ids in zip(batch["doc_id"][start:stop].to_pylist(), known.encode(texts[start:stop])):
                ids += last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*out), PIECE.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=PIECE)
