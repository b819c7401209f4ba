"""Toxicity: logistic regression over hashed words, word pairs and skip pairs, trained by FTRL-proximal.

Every coordinate has a learning rate of its own, which falls as the coordinate
is seen, so rare insults learn as fast as common words.  The L1 penalty keeps
most weights at zero: what remains is a short list of features that fits into
every task, and texts of any length are scored in one pass.

Training runs in Spark tasks: each learns the documents of one shard of the sample
one by one, several times over, and the model is the mean of all shards' weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 20
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Training:
    """Parameters of a fit.

    At most ``most_documents`` labelled documents are learned from, chosen by a hash of their id, so that the time and
    the memory of a fit do not grow with the corpus.  ``shard`` is the number of documents that one task learns from.
    """

    most_documents: int = 30_000
    shard: int = 8_000
    rounds: int = 4
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1


def hashed(text: str | None) -> np.ndarray:
    """Hashed words of a text, its neighbouring pairs, pairs with one word between them, and one feature of every text."""
    words = WORD.findall(text.lower()) if text else []
    one = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint32, len(words))
    pairs = one[:-1] * np.uint32(0x9E3779B1) ^ one[1:]
    skips = one[:-2] * np.uint32(0x85EBCA6B) ^ one[2:]
    return np.concatenate([np.zeros(1, np.uint32), one, pairs, skips]) >> np.uint32(32 - FEATURE_BITS)


def weights_of(z: np.ndarray, n: np.ndarray, how: Training) -> np.ndarray:
    """The proximal step: zero where the L1 penalty outweighs the gradients seen so far."""
    shrunk = np.sign(z) * how.l1 - z
    return np.where(np.abs(z) <= how.l1, 0.0, shrunk / ((how.beta + np.sqrt(n)) / how.alpha + how.l2))


def probability(margin: float | np.ndarray) -> float | np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


def learn(examples: Iterable[tuple[np.ndarray, int]], z: np.ndarray, n: np.ndarray, how: Training) -> None:
    """Update ``z`` and ``n`` by one pass over ``examples`` (distinct features, label)."""
    for found, label in examples:
        w = weights_of(z[found], n[found], how)
        gradient = probability(w.sum()) - label
        before = n[found]
        n[found] = after = before + gradient * gradient
        z[found] += gradient - (np.sqrt(after) - np.sqrt(before)) / how.alpha * w


@dataclass
class ToxicityModel:
    """The features with a weight, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[self.features] = self.weights
        weighted = weights != 0

        def score(text: str | None) -> float:
            found = hashed(text)
            return float(probability(weights[np.unique(found[weighted[found]])].sum()))

        return score


def learn_shard(how: Training) -> Callable[[pa.Table], pa.Table]:
    def weights_of_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
        labels = rows["toxic"].to_pylist()
        found = [np.unique(hashed(text.as_py())) for text in rows["text"]]
        z, n = np.zeros((2, 1 << FEATURE_BITS))
        for _ in range(how.rounds):
            learn(zip(found, labels), z, n, how)
        weights = weights_of(z, n, how)
        kept = np.flatnonzero(weights)
        return pa.table({"feature": kept, "weight": weights[kept]})

    return weights_of_shard


def fit_toxicity(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``: 1, 0 or null for unknown).

    Null texts count as empty; a document with several labels is learned with each.  Without any label every score is
    0.5.  Only the ids of the sample, which the parameters bound, are sent to every task.
    """
    order = F.xxhash64("doc_id")
    known = labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), order.alias("order"))
    chosen = known.orderBy("order", "doc_id", "toxic").limit(how.most_documents)
    shards = max(1, -(-chosen.count() // how.shard))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learned = (
        sample.select("text", "toxic", "order", F.pmod(F.xxhash64("order"), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(learn_shard(how), "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / shards).alias("weight"))
        .toArrow()
    )
    return ToxicityModel(learned["feature"].to_numpy(), learned["weight"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``toxicity`` (0 to 1) of every row of ``docs`` (``doc_id, text``), whole texts read.

    Null and empty texts get the score of a text without known features; repeated rows are scored each.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "toxicity"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score_batches, f"doc_id {id_type}, toxicity double")
