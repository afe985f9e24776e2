"""A quality classifier on supervised subword embeddings.

Every word, and every run of 3 to 5 bytes within a word, hashes to a learned vector; a
text is the average of its vectors, and a softmax layer gives the chance that it is
of good quality. A word that repeats the one before it adds a vector of its own, so
that stuttering text is told apart by more than its words. Trained with plain
stochastic gradient descent on a bounded sample of labelled texts.

To score, each vector is reduced to what it adds to the softmax margin, and each
word to the sum over its parts; words already seen are remembered.

A text without words (null, empty, blank) gets ``EMPTY_SCORE``. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.common import text_batches
from starloom.llm.hashing import ODD, mix

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
DIMENSIONS = 8
EPOCHS = 3
RATE = 2.0
#: Most labelled texts to learn from, chosen by a hash of their ids.
SAMPLE = 3000
EMPTY_SCORE = 0.0
#: Words remembered by a task.
REMEMBERED = 300_000
REPEATED = BUCKETS  # the vector of a word that repeats the one before


def word_parts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all parts of all words, and the number of parts of each word."""
    data = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    rolled, found, owners = data + np.uint64(1), [], []
    for n in range(2, GRAMS[-1] + 1):
        rolled = mix(rolled[:-1] * ODD + data[n - 1 :]) if len(rolled) > 1 else rolled[:0]
        if n in GRAMS:
            whole = word[: len(rolled)] == word[n - 1 :][: len(rolled)]
            found.append(rolled[whole])
            owners.append(word[: len(rolled)][whole])
    place = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    # The word itself: its bytes weighted by place.
    found.append(mix(np.add.reduceat(data * mix(place.astype(np.uint64) + ODD), ends - sizes)))
    owners.append(np.arange(len(words)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(words))


def _text_parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its parts."""
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    buckets = word_parts(words)[0]
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    found, counts = np.unique(np.append(buckets, np.full(repeats * 4, REPEATED)), return_counts=True)
    return found, (counts / counts.sum()).astype(np.float32)


def train(texts: list[str], labels: list[int]) -> np.ndarray:
    """What each bucket adds to the softmax margin of label 1 over label 0; the last entry is the bias."""
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    examples = [(*_text_parts(t), y) for t, y in zip(texts, labels, strict=True)]
    examples = [e for e in examples if len(e[0])]
    steps, step = max(1, EPOCHS * len(examples)), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(examples)):
            buckets, shares, label = examples[k]
            rate = RATE * (1 - step / steps)
            hidden = shares @ vectors[buckets]
            margins = hidden @ output + bias
            error = np.exp(margins - margins.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # Each vector's share of the text is small: scaled up, frequent parts learn at the same pace.
            vectors[buckets] -= rate * np.outer(np.minimum(shares * len(buckets), 20), back) / np.sqrt(len(buckets))
            step += 1
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float64)


class Scorer:
    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.known: dict[bytes, complex] = {}

    def score(self, text: str | None) -> float:
        """The chance of label 1."""
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if not words:
            return EMPTY_SCORE
        known = self.known
        new = list({w for w in words if w not in known})
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(words))
            buckets, sizes = word_parts(new)
            sums = np.add.reduceat(self.weights[buckets], np.cumsum(sizes) - sizes)
            # A word's margin and number of parts travel as one complex number.
            known.update(zip(new, (sums + 1j * sizes).tolist(), strict=True))
        total = sum(map(known.__getitem__, words))
        repeats = 4 * sum(map(bytes.__eq__, words, words[1:]))
        margin = (total.real + repeats * self.weights[REPEATED]) / (total.imag + repeats) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Train on at most ``SAMPLE`` labelled texts among the ids for which ``usable`` holds."""
    rows = labels.where(F.col(label).isin(0, 1) & usable).select(F.col(doc_id).alias("_id"), F.col(label).alias("_label"))
    chosen = rows.orderBy(F.xxhash64("_id"), "_id", "_label").limit(SAMPLE)
    texts = docs.select(doc_id, text)
    found = texts.join(F.broadcast(chosen), texts[doc_id] == chosen["_id"]).select("_id", F.col(text).alias("_text"), "_label")
    sample = sorted((r["_id"], r["_text"] or "", r["_label"]) for r in found.limit(2 * SAMPLE).collect())
    return train([r[1] for r in sample], [r[2] for r in sample])


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with ``output``: the chance, 0 to 1, that a text is of good quality. It replaces a column of that name."""
    docs = docs.drop(output)
    spark = docs.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(weights)
    place = docs.columns.index(text)
    local: list[Scorer] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not local:
            local.append(Scorer(shared.value))
        for batch in batches:
            scores = [local[0].score(t.as_py()) for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, output])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(output, DoubleType())]))
