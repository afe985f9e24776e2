"""Toxicity by multiple-instance learning: documents are labelled, sentences are judged.

A sentence's chance to offend comes from its distinct words; a word counts by itself and
by the letter runs in it, so that unseen forms of a known insult count as well. A document
offends if any of its sentences does: its chance is the noisy-or of theirs,
``1 - prod(1 - p)``. Training passes the error of this chance back to the sentences in
proportion to their own, so that the offending ones are found without being labelled.

Words are runs of letters and digits, in lower case; sentences end at ``.``, ``!``, ``?``
or a line end. A text without words (null, empty, blank, signs only) has no sentence and
scores 0. Repeated rows score alike. An empty table gives an empty result; unless labelled
texts of both kinds are given, every text scores 0. Columns other than the id and the text
are not read, whatever their names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_batches
from starloom.llm.hashing import ODD, mix

BUCKETS = 1 << 18
#: Lengths of the letter runs that count besides the whole word; marks at its ends are letters too.
RUNS = (4, 5, 6)
#: Most labelled texts of each kind to learn from, chosen by a hash of their ids, and the characters they may have.
SAMPLE = 2500
LONGEST = 20_000
#: Offending texts in which a letter run must occur to be learnt, and how much likelier it must be in them.
LEAST_TEXTS = 2
LIKELIER = 2
ROUNDS = 100
RATE = 0.3
#: How strongly weights are drawn to 0, so that only runs shared by many offending texts count.
SHRINK = 2e-4
REMEMBERED = 500_000
#: Chance from which a sentence is reported.
OFFENDING = 0.3

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and the letter runs in it, word after word, and how many each word has."""
    coded = [f"<{w}>".encode("utf-32-le", "surrogatepass") for w in words]
    letters = np.frombuffer(b"".join(coded), np.uint32).astype(np.uint64)
    sizes = np.array([len(c) // 4 for c in coded], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(letters)) - starts[word]).astype(np.uint64)
    found, owners = [mix(np.add.reduceat(letters * mix(place + ODD), starts))], [np.arange(len(words))]
    rolled = letters
    for n in range(2, RUNS[-1] + 1):
        rolled = mix(rolled[:-1] * ODD + letters[n - 1 :])
        if n in RUNS:
            inside = word[: len(rolled)] == word[n - 1 :]
            found.append(rolled[inside])
            owners.append(word[: len(rolled)][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(words))


@dataclass
class ToxicityModel:
    """What each bucket adds to a sentence's log odds (never less than 0), and the log odds without any."""

    weights: np.ndarray
    bias: float


NOTHING_LEARNT = ToxicityModel(np.zeros(BUCKETS), -np.inf)


def _telling_words(split: list[list[set[str]]], label: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words with a run that is far likelier in offending texts; the buckets of such runs and the numbers of their words.

    Weights are never negative, so the others would stay at 0 or close to it.
    """
    texts_with, places = np.zeros((2, BUCKETS)), {}
    for y, found in zip(label.tolist(), split, strict=True):
        words = list(set().union(*found))
        buckets, sizes = word_features(words)
        texts_with[y][np.unique(buckets)] += 1
        places.update(dict.fromkeys(words))
    shares = texts_with / np.bincount(label, minlength=2)[:, None]
    shared = (texts_with[1] >= LEAST_TEXTS) & (shares[1] > LIKELIER * shares[0])
    buckets, sizes = word_features(list(places))
    counts = np.add.reduceat(shared[buckets].astype(np.int64), np.cumsum(sizes) - sizes)
    owner = np.repeat(np.cumsum(counts > 0) - 1, sizes)
    telling = [w for w, n in zip(places, counts.tolist(), strict=True) if n]
    return telling, buckets[shared[buckets]], owner[shared[buckets]]


def train(texts: list[str], labels: list[int], shares: tuple[float, float] = (1, 1)) -> ToxicityModel:
    """Learn from texts labelled 1 (offending) or 0; ``shares`` weigh a text of each label, 0 first."""
    split = [[s for s in (set(_WORD.findall(s.lower())) for s in _SENTENCE.findall(t)) if s] for t in texts]
    label = np.array([y for y, found in zip(labels, split, strict=True) if found])
    split = [found for found in split if found]
    if not 0 < label.sum() < len(label):
        return NOTHING_LEARNT
    telling, part, owner = _telling_words(split, label)
    number = {w: k for k, w in enumerate(telling)}
    sentences = [s for found in split for s in found]
    pairs = [(k, number[w]) for k, s in enumerate(sentences) for w in s if w in number]
    sentence, word = np.array(pairs, np.int64).reshape(-1, 2).T
    text = np.repeat(np.arange(len(split)), [len(found) for found in split])
    share = np.where(label == 1, shares[1], shares[0])
    share = share / share.sum()

    weights, bias = np.zeros(BUCKETS), -4.0
    seen, bias_seen = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(ROUNDS):
        value = np.bincount(owner, weights[part], len(telling))
        margin = bias + np.bincount(sentence, value[word], len(sentences))
        clean = np.exp(-np.bincount(text, np.logaddexp(0, margin)))
        blame = np.where(label == 1, -clean / np.clip(1 - clean, 1e-9, 1), 1) * share
        slope = blame[text] / (1 + np.exp(-margin))
        change = np.bincount(part, np.bincount(word, slope[sentence], len(telling))[owner], BUCKETS)
        seen += change**2
        weights = np.maximum(weights - RATE / np.sqrt(seen) * (change + SHRINK), 0)
        bias_seen += slope.sum() ** 2
        bias -= RATE * slope.sum() / np.sqrt(bias_seen)
    return ToxicityModel(weights, bias)


class SentenceScorer:
    """Scores texts; what each word adds is remembered."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.known: dict[str, float] = {}

    def score(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """Each text's chance to offend, and its sentences that do."""
        split = []
        for text in texts:
            found = [(m.start(), m.end(), set(_WORD.findall(m.group().lower()))) for m in _SENTENCE.finditer(text or "")]
            split.append([s for s in found if s[2]])
        self._remember([words for found in split for _, _, words in found])
        return [self._judge(found) for found in split]

    def _remember(self, sentences: list[set[str]]) -> None:
        new = list({w for words in sentences for w in words if w not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*sentences))
        if new:
            buckets, sizes = word_features(new)
            values = np.add.reduceat(self.model.weights[buckets], np.cumsum(sizes) - sizes)
            self.known.update(zip(new, values.tolist(), strict=True))

    def _judge(self, found: list[tuple[int, int, set[str]]]) -> tuple[float, list[dict]]:
        if not found:
            return 0.0, []
        margins = self.model.bias + np.array([sum(map(self.known.__getitem__, words)) for _, _, words in found])
        chances = 1 / (1 + np.exp(-margins))
        offending = [
            {"start": found[k][0], "length": found[k][1] - found[k][0], "score": float(chances[k])}
            for k in np.flatnonzero(chances >= OFFENDING).tolist()
        ]
        return float(1 - np.exp(-np.logaddexp(0, margins).sum())), offending


def fit(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Train on at most ``SAMPLE`` texts of each label among the ids for which ``usable`` holds.

    The sample is weighed so that offending texts count by their share of all labelled ones.
    """
    rows = labels.where(F.col(label).isin(0, 1) & usable).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return NOTHING_LEARNT
    first = [rows.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for k in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text") <= LONGEST)
    found = texts.join(F.broadcast(first[0].union(first[1])), "id").limit(4 * SAMPLE).collect()
    sample = sorted((r["id"], r["text"], r["label"]) for r in found)
    counts = Counter(r[2] for r in sample)
    return train([r[1] for r in sample], [r[2] for r in sample], (totals[0] / max(counts[0], 1), totals[1] / max(counts[1], 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and the offending sentences (start and length in characters, score) of every text."""
    spark = docs.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(shared.value)
        for batch in batches:
            results = scorer.score(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], spans)],
                ["doc_id", "score", "offending"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, score double, offending array<struct<start: int, length: int, score: double>>"
    )
