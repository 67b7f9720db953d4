"""Text quality classifier on supervised subword embeddings.

Every word and every character n-gram of a text has a learned vector, found by
hashing.  A text is the average of the vectors of all its features, and a
softmax layer turns that average into class probabilities.  Vectors and layer
are fitted together by stochastic gradient descent.

A word that repeats the word before it counts as one special word, so that a
stuttering text shows whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm import words
from ludex.llm.labels import fit_on_sample

BITS = 17
SIZES = (3, 5)
WIDTH = 8
#: Stands for a word that repeats its predecessor. White space keeps it apart from all words.
REPEAT = " repeat "


class QualityModel(NamedTuple):
    """Feature vectors already multiplied with the softmax layer: log-odds of class 1 per feature."""

    odds: np.ndarray
    bias: float

    def scorer(self) -> Callable[[Sequence[str | None]], np.ndarray]:
        """A function from whole texts to probabilities of class 1; an empty or null text gets the bias alone."""
        known = words.Vocabulary(self._describe)
        repeat = self._describe([REPEAT])[0, 0]

        def scores(texts: Sequence[str | None]) -> np.ndarray:
            out = np.zeros(len(texts))
            for start, end in words.blocks(texts):
                for i, found in enumerate(known.number(texts[start:end]), start):
                    if len(found):
                        again = np.count_nonzero(found[1:] == found[:-1])
                        fresh = known.rows[found[np.r_[True, found[1:] != found[:-1]]]].sum(0)
                        out[i] = (fresh[0] + again * repeat) / (fresh[1] + again)
            return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))

        return scores

    def _describe(self, known: list[str]) -> np.ndarray:
        """For each word, the sum of the log-odds of its features and their number."""
        features = _features(known)
        odds = np.bincount(features.word, self.odds[features.bucket], len(known))
        return np.stack([odds, np.bincount(features.word, minlength=len(known))], 1)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = 1500) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled documents of either class."""
    return fit_on_sample(documents, labels, label, rows_per_class, fit_texts)


def fit_texts(texts: Sequence[str], labels: np.ndarray, epochs: int = 12, rate: float = 40.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over labelled texts, one text at a step.

    Classes weigh the same, however often they occur.  With texts of fewer
    than two classes, every score is the share of class 1, or 0.5 without texts.
    """
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return QualityModel(np.zeros(1 << BITS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    rows = _averages(texts)
    seen = np.bincount(np.concatenate([bucket for bucket, _ in rows]), minlength=1 << BITS)
    rows = [(bucket[keep := seen[bucket] >= 3], weight[keep]) for bucket, weight in rows]
    vectors = rng.normal(0, 0.1, (1 << BITS, WIDTH))
    vectors[seen < 3] = 0
    layer, bias = rng.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    share = np.bincount(labels, minlength=2) / len(labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            bucket, weight = rows[i]
            text = weight @ vectors[bucket]
            error = np.exp(text @ layer + bias)
            error /= error.sum()
            error[labels[i]] -= 1
            error *= 0.5 / share[labels[i]]
            vectors[bucket] -= np.outer(step * weight, layer @ error)
            layer -= 0.01 * step / rate * 10 * np.outer(text, error)
            bias -= 0.01 * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability, from 0 to 1, that a whole text is of good quality.  Null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scores = model.scorer()
        for batch in batches:
            yield pd.Series(scores(batch.tolist()))

    return score(text)


def _features(known: Sequence[str]) -> words.Features:
    """The n-grams of each word and the word itself; the mark of a repeat has itself alone."""
    grams = words.subwords(known, SIZES, BITS) if known != [REPEAT] else words.subwords([], SIZES, BITS)
    return words.Features(
        np.concatenate([grams.bucket, words.whole_words(known, BITS)]), np.concatenate([grams.word, np.arange(len(known))])
    )


def _averages(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct features with their shares of all its features."""
    mark = words.whole_words([REPEAT], BITS)
    rows = []
    for text in texts:
        spelled = text.split()
        fresh = [w for w, before in zip(spelled, [None, *spelled]) if w != before]
        bucket = np.concatenate([_features(fresh).bucket, np.repeat(mark, len(spelled) - len(fresh))])
        distinct, times = np.unique(bucket, return_counts=True)
        rows.append((distinct, (times / max(1, len(bucket))).astype(np.float32)))
    return rows
