"""Language identification with string kernels.

Two texts are as alike as the character runs (of 1 to 3 characters, non-letters as
spaces) that occur in both, however often: a blended-spectrum presence kernel,
normalised by each text's own number of runs. Nyström landmarks, a few texts of
each language, turn the kernel into features, and one-versus-rest kernel ridge
regression on them gives a score per language. As all of this is linear in a text's
presence vector, the landmarks, features and regression fold into one matrix, and
batches of texts are scored by one matrix product.

Null texts and texts without a letter are ``und`` with score 0. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import text_batches
from starloom.llm.hashing import ODD, mix

RUNS = 3
BUCKETS = 1 << 15
#: Most texts of each language to learn from, and how many of them are landmarks.
SAMPLE = 400
LANDMARKS = 60
RIDGE = 1e-3
BATCH = 100
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row per text: which buckets its character runs fall in; and whether it has a letter."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    lettered = np.zeros(len(texts), bool)
    for k, text in enumerate(texts):
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        lettered[k] = letter.any()
        points = np.where(letter, points, 32)
        # Runs of non-letters count as one space.
        points = points[np.append(True, letter[1:] | letter[:-1])].astype(np.uint64)
        rolled = points
        for n in range(1, RUNS + 1):
            if n > 1:
                rolled = rolled[:-1] * ODD + points[n - 1 :]
            rows[k, (mix(rolled + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64)] = 1
    return rows, lettered


def _normalised(texts: list[str]) -> np.ndarray:
    rows = presence(texts)[0]
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def train(texts: list[str], langs: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and a matrix from presence vectors to their scores."""
    names = sorted(set(langs))
    if not names:
        return [], np.zeros((BUCKETS, 0), np.float32)
    members = [[i for i, v in enumerate(langs) if v == name] for name in names]
    landmarks = _normalised([texts[i] for m in members for i in m[:LANDMARKS]])
    values, axes = np.linalg.eigh(landmarks @ landmarks.T)
    used = values > 1e-4 * values[-1]
    to_features = landmarks.T @ (axes[:, used] / np.sqrt(values[used]))
    features = np.concatenate([_normalised(texts[i : i + BATCH]) @ to_features for i in range(0, len(texts), BATCH)])
    wanted = np.array([[lang == name for name in names] for lang in langs], np.float64)
    gram = features.T @ features + RIDGE * len(texts) * np.eye(features.shape[1])
    return names, (to_features @ np.linalg.solve(gram, features.T @ wanted)).astype(np.float32)


def classify(texts: list[str | None], names: list[str], matrix: np.ndarray) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its score, 0 to 1."""
    found, scores = [], []
    for i in range(0, len(texts), BATCH):
        rows, lettered = presence([t or "" for t in texts[i : i + BATCH]])
        values = (rows @ matrix) / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))
        for v, known in zip(values, lettered & bool(names), strict=True):
            best = int(v.argmax()) if known else 0
            found.append(names[best] if known else UNKNOWN)
            scores.append(float(np.clip(v[best], 0, 1)) if known else 0.0)
    return found, scores


def fit(docs: DataFrame, usable: Column, lang: str = "lang", doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Train on at most ``SAMPLE`` texts of each language among the rows for which ``usable`` holds."""
    rows = docs.where(F.col(lang).isNotNull() & usable).select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"))
    place = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id"))
    chosen = rows.withColumn("_n", place).where(F.col("_n") <= SAMPLE)
    texts = docs.select(doc_id, lang, text)
    same = (texts[doc_id] == chosen["_id"]) & (texts[lang] == chosen["_lang"])
    found = texts.join(F.broadcast(chosen), same).select("_n", F.col(text).alias("_text"), "_lang").collect()
    sample = sorted((r["_n"], r["_lang"], r["_text"]) for r in found if r["_text"])
    return train([r[2] for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score for every row."""
    spark = docs.sparkSession
    text_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = classify(batch.column(1).to_pylist(), *shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
