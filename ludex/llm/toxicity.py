"""Toxicity scores from a bidirectional gated recurrent network.

A word enters the network as two learned vectors: one for the word itself and
the mean of one for each of its character n-grams, so that unseen spellings of
an insult still carry its parts.  The network reads overlapping windows
of words.  Attention pools the states of a window, and the highest
window decides for the whole text.

Labels hold for whole texts, but only a few windows of a toxic text are toxic.
Training therefore learns from each text's highest window, which it looks up
anew before every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm import words
from ludex.llm.labels import fit_on_sample

WINDOW, STRIDE = 32, 24
SIZES = (3, 4, 5, 6)
BITS = 15
WIDTH = 8
STATE = 8

Weights = dict[str, np.ndarray]


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 1000) -> Weights:
    """Fit on at most ``rows_per_class`` labelled documents of either class."""
    return fit_on_sample(documents, labels, label, rows_per_class, fit_texts)


def toxicity_score(weights: Weights, text: Column) -> Column:
    """Probability, from 0 to 1, that a whole text is toxic.

    A null or empty text is scored as one blank word.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = scorer(weights)
        for batch in batches:
            yield pd.Series(scores(batch.tolist()))

    return score(text)


def scorer(weights: Weights) -> Callable[[Sequence[str | None]], np.ndarray]:
    """A function from whole texts to probabilities."""
    known = words.Vocabulary(lambda fresh: _given(weights, _word_vectors(weights, fresh)), most=250_000)
    blank = _given(weights, np.zeros((1, 2 * WIDTH), np.float32))

    def scores(texts: Sequence[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for start, end in words.blocks(texts):
            numbers = known.number([(text or "").lower() for text in texts[start:end]])
            places, first = _windows(numbers)
            odds = _odds(weights, np.concatenate([known.rows, blank]), places)
            out[start:end] = np.maximum.reduceat(odds, first)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    return scores


def fit_texts(texts: Sequence[str], labels: np.ndarray, steps: int = 420, batch: int = 128, seed: int = 5) -> Weights:
    """Train on labelled texts, in 10 to 60 passes that make about ``steps`` steps.

    With fewer than two classes, every score is near the share of class 1."""
    rng = np.random.default_rng(seed)
    weights = _start(rng)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.01
        return weights | {"out": np.zeros_like(weights["out"]), "bias": np.full(1, np.log(share / (1 - share)), np.float32)}
    spelled = words.Vocabulary(lambda fresh: np.zeros((len(fresh), 1), np.int8), most=1 << 60)
    places, first = _windows(spelled.number([text.lower() for text in texts]))
    lists = _Lists(list(spelled))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[first, len(places)]))
    common = lists.common(places, owner)
    for name, seen in common.items():
        weights[name][~seen] = 0
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    step, passes = 0, int(np.clip(steps * batch / (2.5 * len(texts)), 10, 60))
    for turn in range(passes):
        if turn < 2:
            chosen = first + (rng.random(len(first)) * np.diff(np.r_[first, len(places)])).astype(int)
            chosen = np.concatenate([chosen, rng.integers(0, len(places), len(first))])
        else:
            rows = np.concatenate([lists.vectors(weights, np.arange(len(spelled))), np.zeros((1, 2 * WIDTH), np.float32)])
            odds = _odds(weights, _given(weights, rows), places)
            order = np.lexsort((-odds, owner))
            clean = np.flatnonzero(labels[owner] == 0)
            chosen = np.concatenate([order[first], rng.choice(clean, min(len(clean), len(first) // 2), replace=False)])
        for some in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            step += 1
            slopes = _slopes(weights, lists, places[some], labels[owner[some]])
            rate = 0.01 * min(1.0, 2 * (1 - turn / passes))
            for name, slope in slopes.items():
                if name in common:
                    slope[~common[name]] = 0
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


class _Lists:
    """Feature lists of distinct words, one after the other."""

    def __init__(self, known: list[str]) -> None:
        self.grams = words.subwords(known, SIZES, BITS)
        order = np.argsort(self.grams.word, kind="stable")
        self.grams = words.Features(self.grams.bucket[order], self.grams.word[order])
        self.size = np.bincount(self.grams.word, minlength=len(known))
        self.first = np.cumsum(self.size) - self.size
        self.words = words.whole_words(known, BITS)

    def common(self, places: np.ndarray, owner: np.ndarray, texts: int = 4) -> dict[str, np.ndarray]:
        """Which buckets occur in at least so many texts. The others keep no vector, or they would learn single texts by heart."""
        pairs = (places + owner[:, None] * len(self.words))[places >= 0]
        in_texts = np.bincount(np.unique(pairs) % len(self.words), minlength=len(self.words))
        grams = np.bincount(self.grams.bucket, in_texts[self.grams.word], 1 << BITS)
        return {"grams": grams >= texts, "words": np.bincount(self.words, in_texts, 1 << BITS) >= texts}

    def pick(self, chosen: np.ndarray) -> words.Features:
        """Features of the chosen words, numbered by their place in ``chosen``."""
        size = self.size[chosen]
        at = np.repeat(self.first[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return words.Features(self.grams.bucket[at], np.repeat(np.arange(len(chosen)), size))

    def vectors(self, weights: Weights, chosen: np.ndarray) -> np.ndarray:
        return _vectors(weights, self.pick(chosen), self.words[chosen])


def _start(rng: np.random.Generator) -> Weights:
    def normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    both = {}
    for side in ("left", "right"):
        both |= {f"{side}_in": normal(2 * WIDTH, 3 * STATE), f"{side}_back": normal(STATE, 3 * STATE), f"{side}_bias": np.zeros(3 * STATE, np.float32)}
    return both | {
        "grams": 0.3 * normal(1 << BITS, WIDTH), "words": 0.1 * normal(1 << BITS, WIDTH),
        "look": normal(2 * STATE, STATE), "heed": normal(STATE), "out": normal(2 * STATE), "bias": np.zeros(1, np.float32),
    }


def _vectors(weights: Weights, grams: words.Features, whole: np.ndarray) -> np.ndarray:
    count = np.maximum(1, np.bincount(grams.word, minlength=len(whole)))
    means = words.sums_by_word(grams, weights["grams"], len(whole)) / count[:, None]
    return np.concatenate([3 * means, weights["words"][whole]], 1).astype(np.float32)


def _word_vectors(weights: Weights, fresh: list[str]) -> np.ndarray:
    return _vectors(weights, words.subwords(fresh, SIZES, BITS), words.whole_words(fresh, BITS))


def _windows(numbers: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, -1 past a text's end, and the first window of each text."""
    count = np.array([max(1, -(-(len(found) - WINDOW) // STRIDE) + 1) for found in numbers])
    first = np.cumsum(count) - count
    places = np.full((count.sum(), WINDOW), -1, np.int64)
    for found, start, windows in zip(numbers, first, count):
        padded = np.full((windows - 1) * STRIDE + WINDOW, -1, np.int64)
        padded[: len(found)] = found
        places[start : start + windows] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
    return places, first


def _odds(weights: Weights, rows: np.ndarray, places: np.ndarray, size: int = 2048) -> np.ndarray:
    """Log-odds of all windows, some at a time. ``rows`` has what each word gives the gates, and last the blank word's."""
    parts = (places[start : start + size] for start in range(0, len(places), size))
    return np.concatenate([_forward(weights, rows[part.T], part >= 0)[0] for part in parts])


def _given(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """What word vectors add to the gates of both directions."""
    return np.concatenate([vectors @ weights[f"{side}_in"] + weights[f"{side}_bias"] for side in ("left", "right")], -1)


def _gate(x: np.ndarray) -> np.ndarray:
    """A sigmoid made of straight lines, which costs far less than an exponential."""
    return np.clip(0.25 * x + 0.5, 0, 1)


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.25 * ((gate > 0) & (gate < 1))


def _read(weights: Weights, side: str, given: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction after each word; ``keep`` collects what the way back needs."""
    state = np.zeros((given.shape[1], STATE), np.float32)
    states = np.empty((WINDOW, *state.shape), np.float32)
    for t in range(WINDOW) if side == "left" else reversed(range(WINDOW)):
        back = state @ weights[f"{side}_back"]
        gates = _gate(given[t, :, : 2 * STATE] + back[:, : 2 * STATE])
        update, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(given[t, :, 2 * STATE :] + reset * back[:, 2 * STATE :])
        if keep is not None:
            keep.append((t, state, update, reset, new, back[:, 2 * STATE :]))
        state = state + update * (new - state)
        states[t] = state
    return states


def _forward(weights: Weights, given: np.ndarray, real: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, ...]:
    """Log-odds of each window, and the values that its slopes need."""
    halves = {"left": given[:, :, : 3 * STATE], "right": given[:, :, 3 * STATE :]}
    sides = [_read(weights, side, half, None if keep is None else keep.setdefault(side, [])) for side, half in halves.items()]
    states = np.concatenate(sides, 2)
    looks = np.tanh(states @ weights["look"])
    heed = looks @ weights["heed"]
    heed[1:][~real.T[1:]] = -1e9
    share = np.exp(heed - heed.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ weights["out"] + weights["bias"], states, looks, share, pooled


def _slopes(weights: Weights, lists: _Lists, places: np.ndarray, labels: np.ndarray) -> Weights:
    """Slopes of the mean log loss over some windows."""
    distinct, where = np.unique(places, return_inverse=True)
    where = where.reshape(places.shape)
    blank = int(distinct[0] == -1)
    grams, whole = lists.pick(distinct[blank:]), lists.words[distinct[blank:]]
    rows = np.concatenate([np.zeros((blank, 2 * WIDTH), np.float32), _vectors(weights, grams, whole)])
    x, keep, slopes = rows[where], {}, {}
    odds, states, looks, share, pooled = _forward(weights, _given(weights, x).transpose(1, 0, 2), places >= 0, keep)
    error = (1 / (1 + np.exp(-odds)) - labels).astype(np.float32) / len(labels)
    slopes["out"], slopes["bias"] = error @ pooled, error.sum(keepdims=True)
    to_pooled = error[:, None] * weights["out"]
    to_states = share[:, :, None] * to_pooled
    to_share = np.einsum("bh,tbh->tb", to_pooled, states)
    to_heed = share * (to_share - (share * to_share).sum(0))
    slopes["heed"] = np.einsum("tb,tbh->h", to_heed, looks)
    to_looks = to_heed[:, :, None] * weights["heed"] * (1 - looks * looks)
    slopes["look"] = np.einsum("tbs,tbh->sh", states, to_looks)
    to_states = to_states + to_looks @ weights["look"].T
    to_x = np.zeros_like(x)
    for side, part in (("left", slice(0, STATE)), ("right", slice(STATE, None))):
        to_state = np.zeros((len(x), STATE), np.float32)
        to_given = np.empty((len(x), WINDOW, 3 * STATE), np.float32)
        slopes[f"{side}_back"] = np.zeros_like(weights[f"{side}_back"])
        for t, before, update, reset, new, back in reversed(keep[side]):
            to_state = to_state + to_states[t, :, part]
            to_new = to_state * update * (1 - new * new)
            to_update = to_state * (new - before) * _gate_slope(update)
            to_reset = to_new * back * _gate_slope(reset)
            to_given[:, t] = np.concatenate([to_update, to_reset, to_new], 1)
            to_back = np.concatenate([to_update, to_reset, to_new * reset], 1)
            slopes[f"{side}_back"] += before.T @ to_back
            to_state = to_state * (1 - update) + to_back @ weights[f"{side}_back"].T
        slopes[f"{side}_in"] = np.einsum("btd,btg->dg", x, to_given, optimize=True)
        slopes[f"{side}_bias"] = to_given.sum((0, 1))
        to_x += to_given @ weights[f"{side}_in"].T
    to_rows = np.stack([np.bincount(where.ravel(), to_x[:, :, k].ravel(), len(rows)) for k in range(2 * WIDTH)], 1)[blank:]
    to_grams = 3 * to_rows[:, :WIDTH] / np.maximum(1, np.bincount(grams.word, minlength=len(whole)))[:, None]
    slopes["grams"] = np.stack([np.bincount(grams.bucket, to_grams[grams.word, k], 1 << BITS) for k in range(WIDTH)], 1).astype(np.float32)
    slopes["words"] = np.stack([np.bincount(whole, to_rows[:, WIDTH + k], 1 << BITS) for k in range(WIDTH)], 1).astype(np.float32)
    return slopes
