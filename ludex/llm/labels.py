"""Classifiers fitted on a bounded sample of labelled texts, in a task of their own."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def fit_on_sample(
    documents: DataFrame, labels: DataFrame, label: str, rows_per_class: int, train: Callable[[list[str], np.ndarray], Model], most_chars: int = 48 << 20
) -> Model:
    """What ``train`` makes of the whole texts and 0/1 labels of at most ``rows_per_class`` documents of either class.

    The sample is chosen by a hash of ``doc_id``, so it is the same in every run.
    Texts that would take it over ``most_chars`` characters are left out, never cut.
    Rows without an id or a label are left out; a null text counts as empty.
    The join broadcasts the sampled ids, ``2 * rows_per_class`` rows at most.

    Training runs in one task, and only the model comes to the driver.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    order = (F.xxhash64("doc_id"), F.col("doc_id"), F.col("label"))
    chosen = [known.where(F.col("label") == y).orderBy(*order).limit(rows_per_class) for y in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]).groupBy("doc_id").agg(F.max("label").alias("label")))
    sample = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(ids, "doc_id")
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, room = [pd.DataFrame({"doc_id": [], "text": [], "label": []})], most_chars
        for batch in batches:
            for start in range(0, len(batch), 64):
                some = batch[start : start + 64]
                size = some["text"].str.len().cumsum()
                kept.append(some[size <= room])
                room -= int(kept[-1]["text"].str.len().sum())
        rows = pd.concat(kept).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(train(rows["text"].tolist(), rows["label"].to_numpy(np.int64)))]})

    found = sample.mapInPandas(fitted, "model binary").first()
    return pickle.loads(found["model"]) if found else train([], np.zeros(0, np.int64))
