"""Near-duplicate texts: banded MinHash candidates, verified step by step.

1. Every text becomes the set of its five-word shingles and a MinHash
   signature.  Texts with equal sets count once from here on.
2. Texts that agree in all rows of a band of the signature are candidates.
   Chains of candidates form families, and only texts with a family go on.
3. Within a family, candidates are compared a batch of signature values at a
   time.  A pair is dropped as soon as the posterior probability that it is
   similar enough falls below the chosen chance of a miss.
4. Pairs that pass every batch are confirmed on their full shingle sets,
   except where earlier pairs have joined them already.

Families of more than ``BLOCK`` texts are split into blocks, and each pair of
blocks is a task of its own, so no task holds a whole large family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import components
from ludex.plans import cut_lineage

SHINGLE = 5
BANDS = 24
#: Chance to miss a pair right at the limit, in the bands and in the comparison of signatures.
MISS = 1e-4
BATCH = 24
BLOCK = 128

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte; A-Z have those of a-z, and white space has 0.
_CODES = np.random.default_rng(SHINGLE).integers(1, 1 << 64, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_CODES[list(b" \t\n\v\f\r")] = 0


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` percent of their union.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer than five words has one shingle, its whole word
    sequence.  Null, empty and blank texts have none and are linked with nothing.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is the document itself).  Rows with the same id are one document.  A
    row without an id is linked with nothing: its component is null, and it is kept.
    """
    rows = band_rows(percent)
    texts = documents.select("doc_id", "text")
    sets = cut_lineage(texts.mapInPandas(lambda batches: _digests(batches, rows), "doc_id long, n_shingles long, digest string, bands array<long>"))
    found = sets.where("doc_id is not null and n_shingles > 0")
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("digest", "first.*")
    family = components(_bucket_links(first))
    links = cut_lineage(_confirmed(texts, family, rows, percent))
    joined = first.select("digest", "doc_id").join(components(links), F.col("doc_id") == F.col("node"), "left")
    by_digest = joined.select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = sets.select("doc_id", "n_shingles", "digest").join(by_digest, "digest", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def band_rows(percent: int) -> int:
    """Most rows per band with which a pair at the limit shares a band, but for the chance of a miss."""
    return max(1, int(math.log(1 - MISS ** (1 / BANDS)) / math.log(min(percent, 99) / 100)))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text."""
    hashes = word_hashes(text)
    size = min(SHINGLE, len(hashes))
    if not size:
        return hashes
    mixed = np.zeros(len(hashes) - size + 1, np.uint64) + np.uint64(size)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SPREAD + hashes[k : len(hashes) - size + 1 + k]
    mixed = np.sort((mixed ^ (mixed >> np.uint64(32))) * _SPREAD)
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word in the order of the text: a polynomial whose coefficients are the codes of its bytes."""
    codes = _CODES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    sizes = edges[1::2] - edges[::2]
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), _SPREAD))
    return np.add.reduceat(codes[inside] * powers[place], first)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of each of ``size`` random functions over a set."""
    seeds = np.random.default_rng(size).integers(0, 1 << 32, (2, size, 1), dtype=np.uint32)
    short, least = (hashes >> np.uint64(32)).astype(np.uint32), np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, (short[start : start + 2048] * (seeds[0] | np.uint32(1)) + seeds[1]).min(1), out=least)
    return least


def fewest_matches(size: int, percent: int) -> np.ndarray:
    """For each number n of compared values, the fewest matches that keep a pair.

    With an even prior, a similarity has a beta posterior after m of n matches,
    and its chance to exceed t is that of at most m successes in n + 1 trials at t.
    """
    t, out = percent / 100, np.zeros(size + 1, np.int64)
    for n in range(1, size + 1):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if chance >= MISS:
                out[n] = m
                break
    return out


def _digests(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    odd = np.random.default_rng(rows).integers(1, 1 << 63, (BANDS, rows), dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        out = []
        for text in batch["text"]:
            found = shingles(text)
            bands = (signature(found, BANDS * rows).reshape(BANDS, rows) * odd).sum(1, dtype=np.uint64) * _SPREAD
            out.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), bands.view(np.int64)))
        yield pd.DataFrame(out, batch.index, ["n_shingles", "digest", "bands"]).assign(doc_id=batch["doc_id"])[["doc_id", "n_shingles", "digest", "bands"]]


def _bucket_links(first: DataFrame) -> DataFrame:
    """Link each text with the smallest id that shares a band with it."""
    spread = first.select("doc_id", F.posexplode("bands").alias("band", "value"))
    least = spread.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return spread.join(least, ["band", "value"]).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()


def _confirmed(texts: DataFrame, family: DataFrame, rows: int, percent: int) -> DataFrame:
    """Links that join all similar texts of each family."""
    nodes = family.union(family.select("component", "component").distinct())
    sizes = nodes.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    nodes = cut_lineage(nodes.join(sizes, "component"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    some = nodes.join(texts, F.col("node") == F.col("doc_id"))
    some = some.select("component", "blocks", own.alias("own"), "doc_id", "text")
    schema = "component long, blocks int, own int, doc_id long, values binary, hashes binary"
    some = some.mapInPandas(lambda batches: _signed(batches, rows), schema)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    some = some.select("component", "own", "doc_id", "values", "hashes", other)
    some = some.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    limits = fewest_matches(BANDS * rows, percent)
    return some.groupBy("component", "low", "high").applyInPandas(lambda group: _joined(group, rows, percent, limits), "a long, b long")


def _signed(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(text) for text in batch.pop("text")]
        values = [signature(found, BANDS * rows).astype(np.uint16).tobytes() for found in sets]
        yield batch.assign(values=values, hashes=[found.tobytes() for found in sets])


def _joined(group: pd.DataFrame, rows: int, percent: int, limits: np.ndarray) -> pd.DataFrame:
    """Links that join the similar texts of two blocks, or of one."""
    ids = group["doc_id"].to_numpy()
    values = np.stack([np.frombuffer(v, np.uint16) for v in group["values"]])
    left, right = _candidates(values, rows)
    matches = np.zeros(len(left), np.int64)
    for start in range(0, values.shape[1], BATCH):
        matches += (values[left, start : start + BATCH] == values[right, start : start + BATCH]).sum(1)
        alive = matches >= limits[min(start + BATCH, values.shape[1])]
        left, right, matches = left[alive], right[alive], matches[alive]
    sets, roots, out = [np.frombuffer(h, np.uint64) for h in group["hashes"]], np.arange(len(ids)), []
    for k in np.argsort(-matches, kind="stable"):
        i, j = left[k], right[k]
        if roots[i] != roots[j]:
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                roots[roots == roots[j]] = roots[i]
                out.append((ids[i], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def _candidates(values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that agree in all rows of a band; a row at a time bounds the memory by one block."""
    bands = values.reshape(len(values), BANDS, rows)
    bands = (bands.astype(np.uint64) * _SPREAD ** np.arange(1, rows + 1, dtype=np.uint64)).sum(2, dtype=np.uint64)
    later = [i + 1 + np.flatnonzero((bands[i + 1 :] == bands[i]).any(1)) for i in range(len(values))]
    return np.repeat(np.arange(len(values)), [len(x) for x in later]), np.concatenate(later)
