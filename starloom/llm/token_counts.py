"""Token counts by rank-synchronous merging over ragged arrays.

A piece vocabulary (a SentencePiece BPE model) merges neighbouring symbols, best
score first. Here many words are merged at once: their symbols lie in one array, each
round finds every word's best pair and applies it, and words without a further pair
leave. What survives is counted. Counts of words already seen are remembered, so each
batch merges its new words only.

Null and empty texts count as the model counts an empty text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starloom.llm.common import text_batches

NO_PAIR = np.int64(2**62)
#: Words remembered by each worker.
REMEMBERED = 1_200_000
#: Words of more symbols than this are merged by a queue: rounds over them would be quadratic.
LONG_WORD = 400


class PieceMerger:
    """Counts a model's tokens. ``model`` is a sentencepiece processor of a BPE model with byte fallback."""

    def __init__(self, model) -> None:
        n = model.get_piece_size()
        pieces = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(n)
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.normalize = model.normalize
        self.number = {p: i for i, p in enumerate(pieces)}
        # Characters: their piece, or a number of their own above all pieces.
        self.character = np.arange(0x110000, dtype=np.int64) + len(pieces)
        for p, i in self.number.items():
            if len(p) == 1:
                self.character[ord(p)] = i
        order = {s: k for k, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        shared = {s for s, k in zip(*np.unique(list(pieces.values()), return_counts=True), strict=True) if k > 1}
        merges, safe = {}, np.ones(len(pieces), bool)
        for p, score in pieces.items():
            safe[self.number[p]] &= score not in shared
            for k in range(1, len(p)):
                left, right = self._symbol(p[:k]), self._symbol(p[k:])
                if left is None or right is None:
                    continue
                merges[left << 32 | right] = (order[score], self.number[p])
                for part in (left, right):
                    # A part that ranks behind the whole must not be merged everywhere at once.
                    if part < len(pieces) and pieces[p[:k] if part == left else p[k:]] < score:
                        safe[part] = False
        self.safe = safe
        self.merges = merges
        self.keys = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = (np.array([merges[k][j] for k in self.keys.tolist()], np.int64) for j in (0, 1))
        # Words end before a space mark; that is exact unless a piece has one behind another character.
        apart = not any("▁" in p.lstrip("▁") or "\n" in p for p in pieces)
        self.words = re.compile("▁*[^▁\n]+|▁+|\n" if apart else "(?s).+")
        self.known: dict[str, int] = {}

    def _symbol(self, text: str) -> int | None:
        return self.number.get(text, int(self.character[ord(text)]) if len(text) == 1 else None)

    def count(self, text: str) -> int:
        return self.count_all([text])[0]

    def count_all(self, texts: list[str]) -> list[int]:
        split = [self.words.findall(self.normalize(t)) for t in texts]
        known = self.known
        new = list({w for found in split for w in found if w not in known})
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list({w for found in split for w in found})
        known.update(zip(new, self._merge(new), strict=True))
        return [sum(map(known.__getitem__, found)) for found in split]

    def _lengths(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens of each symbol: one, or its UTF-8 bytes if no piece has it."""
        code = symbols - len(self.number)
        return np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))

    def _pairs(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of neighbouring symbols; ``ranks`` (NO_PAIR throughout) is filled where they have one."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == pairs)
        into = np.zeros(len(ranks), np.int64)
        ranks[found], into[found] = self.ranks[at[found]], self.merged[at[found]]
        return ranks, into

    def _merge(self, words: list[str]) -> list[int]:
        counts = np.zeros(len(words), np.int64)
        for i in [i for i, w in enumerate(words) if len(w) > LONG_WORD]:
            counts[i] = self._merge_long(words[i])
        which = np.array([i for i, w in enumerate(words) if 0 < len(w) <= LONG_WORD], np.int64)
        sizes = np.array([len(words[i]) for i in which], np.int64)
        joined = "".join(words[i] for i in which).encode("utf-32-le", "surrogatepass")
        symbols = self.character[np.frombuffer(joined, np.uint32)]
        ranks, into = self._pairs(symbols[:-1], symbols[1:], np.full(len(symbols), NO_PAIR))
        ranks[np.cumsum(sizes) - 1] = NO_PAIR
        while len(which):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, starts)
            done = best == NO_PAIR
            if done.any():
                counts[which[done]] = np.add.reduceat(self._lengths(symbols), starts)[done]
                stay = np.repeat(~done, sizes)
                symbols, ranks, into = symbols[stay], ranks[stay], into[stay]
                which, sizes, best = which[~done], sizes[~done], best[~done]
                if not len(which):
                    break
            word = np.repeat(np.arange(len(which)), sizes)
            hits = np.flatnonzero(ranks == best[word])
            # Of overlapping pairs every other one merges; unsafe pieces merge at their first place only.
            fresh = np.diff(hits, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            first = np.diff(word[hits], prepend=-1) != 0
            hits = hits[((np.arange(len(hits)) - run) % 2 == 0) & (first | self.safe[into[hits]])]
            symbols[hits] = into[hits]
            sizes = sizes - np.bincount(word[hits], minlength=len(sizes))
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            symbols, ranks, into, word = symbols[stay], ranks[stay], into[stay], word[stay]
            # Only pairs with a merged symbol have changed.
            changed = hits - np.arange(len(hits))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[changed] = NO_PAIR
            inside = changed[changed + 1 < len(symbols)]
            inside = inside[word[inside] == word[inside + 1]]
            ranks[inside], into[inside] = self._pairs(symbols[inside], symbols[inside + 1], ranks[inside])
        return counts.tolist()

    def _merge_long(self, word: str) -> int:
        """One long word, by a queue of its pairs."""
        symbols = self.character[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32)].tolist()
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else n
            if j < n and (found := self.merges.get(symbols[i] << 32 | symbols[j])):
                heapq.heappush(queue, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, left, right, whole = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = whole, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return int(self._lengths(np.array([s for s in symbols if s >= 0])).sum())


@lru_cache(maxsize=2)
def _merger(path: str) -> PieceMerger:
    from sentencepiece import SentencePieceProcessor

    return PieceMerger(SentencePieceProcessor(model_file=path))


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens for every row; ``model`` is the path of the model file, sent to all executors."""
    spark = docs.sparkSession
    text_batches(spark)
    spark.sparkContext.addFile(model)
    name = model.rsplit("/", 1)[-1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(SparkFiles.get(name))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(merger.count_all(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
