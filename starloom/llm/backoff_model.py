"""A Katz backoff language model over words, counted and applied where its n-grams lie.

A text is its words, in lower case A-Z, and an end mark; the first word follows a start
mark. Single words have additively smoothed probabilities, with one more type for all
unseen words. Every word pair seen keeps its own probability, with counts up to five
discounted by Good-Turing estimates, and what a word's seen successors leave over goes
to all others in proportion to their single-word probabilities: the backoff weight is
exactly that ratio, so each word's successors sum to one. Triples are to pairs what
pairs are to single words. Denominators count one extra event, which leaves every word
some mass.

Evaluating log P(text) recursively, word by word, means adding

    log P(w) + log backoff(v)                           for every pair (v, w),
    log P(w | v) - log backoff(v) - log P(w)            for every pair seen,
    log backoff(u, v)                                   for every triple (u, v, w), and
    log P(w | u, v) - log backoff(u, v) - log P(w | v)  for every triple seen.

So word groups never travel to their texts. Texts are read once and their triples dealt
to partitions by the middle word, with the (local) numbers of the texts they come from.
That shuffle serves twice: to count, and, joined with the model's partition, to add up
each text's share of the score there. Only those sums return to the texts. Triples are
weighed where they are added up, from the pairs beside them, and are stored nowhere.

Null and empty texts are the end mark alone. Repeated rows are scored, and counted, each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.hashing import ODD, mix, word_hashes

START, END = np.uint64(0), np.uint64(1)
#: Words are known by this many bytes of their hash.
ID_BYTES = 7
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Pairs are discounted in classes by the power of two of their expected count, up to this one either way.
CLASSES = 20
PART_BYTES = 16 << 20
CHUNK_TOKENS, CHUNK_TEXTS = 1_000_000, 30_000


def _short(ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 8)[:, :ID_BYTES])


def _long(packed: np.ndarray) -> np.ndarray:
    full = np.zeros((len(packed), 8), np.uint8)
    full[:, :ID_BYTES] = packed
    return full.reshape(-1).view(np.uint64)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in columns sorted together."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(new)


def _narrow(x: np.ndarray) -> np.ndarray:
    return x.astype(np.min_scalar_type(int(x.max())))


def _chunk_triples(chunk: int, ids: list, tokens: list[np.ndarray], learns: list[bool], parts: int) -> Iterator[tuple]:
    """The triples of some texts, by part.

    Middle words (here first) and their numbers of triples, a list of words, the places in it
    of the triples' last (second) and first (before) words, occurrences, texts.
    """
    sizes = np.array([len(t) for t in tokens], np.int64)
    second = np.concatenate(tokens)
    first = np.concatenate([[START], second[:-1]])
    first[np.cumsum(sizes) - sizes] = START
    before = np.concatenate([[START], first[:-1]])
    before[np.cumsum(sizes) - sizes] = START
    text = np.repeat((np.arange(len(sizes)) << 1 | np.array(learns)).astype(np.uint16), sizes)
    order = np.lexsort((before, second, first))
    first, second, before, text = first[order], second[order], before[order], text[order]
    triple = _starts(first, second, before)
    word = _starts(first[triple])
    part_of = ((first[triple][word] >> np.uint64(24)) * np.uint64(parts) >> np.uint64(8 * ID_BYTES - 24)).astype(np.int64)
    bounds = np.append(_starts(part_of), len(word))
    word_ends, triple_ends = np.append(word, len(triple)), np.append(triple, len(first))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        p, q = word_ends[a], word_ends[b]
        at = triple[p:q]
        others, places = np.unique(np.concatenate([second[at], before[at]]), return_inverse=True)
        places = _narrow(places)
        yield int(part_of[a]), (
            chunk, _short(first[triple[word[a:b]]]), _narrow(np.diff(word_ends[a : b + 1])), _short(others), places[: q - p], places[q - p :],
            _narrow(np.diff(triple_ends[p : q + 1])), text[triple_ends[p] : triple_ends[q]],
        )
    yield chunk % parts, (chunk, ids, sizes)


def _dealt_triples(docs: DataFrame, parts: int) -> RDD:
    """(part, triples or text list) from rows of id, text, learn."""

    def build(index: int, rows: Iterable) -> Iterator[tuple]:
        ids, tokens, learns, total, chunk = [], [], [], 0, index << 20
        for doc_id, text, learn in rows:
            words = word_hashes((text or "").encode("utf-8", "surrogatepass")) >> np.uint64(64 - 8 * ID_BYTES)
            ids.append(doc_id)
            tokens.append(np.append(np.maximum(words, 2), END))
            learns.append(bool(learn))
            total += len(words) + 1
            if total >= CHUNK_TOKENS or len(ids) >= CHUNK_TEXTS:
                yield from _chunk_triples(chunk, ids, tokens, learns, parts)
                ids, tokens, learns, total, chunk = [], [], [], 0, chunk + 1
        if ids:
            yield from _chunk_triples(chunk, ids, tokens, learns, parts)

    return docs.rdd.mapPartitionsWithIndex(build).partitionBy(parts)


def _expanded(triples: tuple) -> tuple[np.ndarray, ...]:
    """A row per distinct triple: first, second, before, occurrences; and the text of each occurrence."""
    _, first, fanout, others, second, before, times, text = triples
    others = _long(others)
    return np.repeat(_long(first), fanout), others[second], others[before], times.astype(np.int64), text


def _learnt(values: Iterable[tuple]) -> tuple[np.ndarray, ...]:
    """first, second, before, count of the triples in a part's learnt texts, sorted."""
    found = [(np.empty(0, np.uint64),) * 3 + (np.empty(0, np.int64),)]
    waiting = 0

    def merged() -> tuple:
        first, second, before, count = (np.concatenate(c) for c in zip(*found, strict=True))
        if not len(first):
            return first, second, before, count
        order = np.lexsort((before, second, first))
        first, second, before, count = first[order], second[order], before[order], count[order]
        at = _starts(first, second, before)
        return first[at], second[at], before[at], np.add.reduceat(count, at)

    for value in values:
        if len(value) == 3:
            continue
        *triple, times, text = _expanded(value)
        learnt = np.add.reduceat((text & 1).astype(np.int64), np.cumsum(times) - times)
        found.append((*(c[learnt > 0] for c in triple), learnt[learnt > 0]))
        waiting += len(times)
        if waiting > 8_000_000:
            found, waiting = [merged()], 0
    return merged()


def _count(items: Iterable[tuple]) -> Iterator[tuple]:
    """What a part's learnt texts hold, as packed columns (first, second, count, times first occurs).

    A row per pair, one per word, with -1 as its second, and one per low count of triples,
    with -2 as its second, the count as its first and the number of such triples as its count.
    """
    first, second, _, count = _learnt(value for _, value in items)
    if len(first):
        seen = np.bincount(np.minimum(count[first != START], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]
        pair = _starts(first, second)
        first, second, count = first[pair], second[pair], np.add.reduceat(count, pair)
        at = _starts(first)
        totals = np.add.reduceat(count, at)
        of = np.repeat(totals, np.diff(np.append(at, len(first))))
        low = np.arange(len(seen)), np.full(len(seen), -2), seen, seen
        words = first[at].view(np.int64), np.full(len(at), -1), totals, totals
        pairs = first.view(np.int64), second.view(np.int64), count, of
        columns = [np.concatenate(c) for c in zip(low, words, pairs, strict=True)]
        for i in range(0, len(columns[0]), 200_000):
            yield tuple(c[i : i + 200_000].tobytes() for c in columns)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(c, np.int64)) for c in row], batch.schema.names)


def _class(of: Column, p: Column) -> Column:
    """The power of two of a pair's expected count."""
    return F.greatest(F.lit(-CLASSES), F.least(F.lit(CLASSES), F.floor(F.log2(of * p)))).cast("int")


def _pair_factors(kept: DataFrame) -> np.ndarray:
    """Good-Turing factors of pair counts up to ``DISCOUNTED``, by class (from -CLASSES) and count.

    They are estimated apart for each class of expected counts: two frequent words meet
    twice by chance, two rare ones because a phrase is repeated, so the same count says
    different things about them.
    """
    seen = kept.where(F.col("count") <= DISCOUNTED + 1).groupBy("class", "count").agg(F.count(F.lit(1)))
    n = {(r[0], r[1]): r[2] for r in seen.collect()}
    factors = np.ones((2 * CLASSES + 1, DISCOUNTED + 2))
    for c in range(-CLASSES, CLASSES + 1):
        for r in range(1, DISCOUNTED + 1):
            now, more = n.get((c, r), 0), n.get((c, r + 1), 0)
            factor = (r + 1) * more / (r * now) if min(now, more) >= 20 else 1 - 0.5 / r
            factors[c + CLASSES, r] = min(max(factor, 0.05), 1.0)
    return factors


def _triple_factors(seen: dict[int, int]) -> np.ndarray:
    """Good-Turing factors of triple counts up to ``DISCOUNTED``, from the numbers of triples by count."""
    factors = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        now, more = seen.get(r, 0), seen.get(r + 1, 0)
        factor = (r + 1) * more / (r * now) if min(now, more) >= 20 else 1 - 0.5 / r
        factors[r] = min(max(factor, 0.05), 1.0)
    return factors


def _weighed_triples(learnt: tuple[np.ndarray, ...], pair_log_p: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of a part's word pairs (before, first) and their log backoffs, keys of its triples and their gains; sorted by key.

    ``pair_log_p`` belongs to the distinct pairs (first, second) of ``learnt``, in order.
    """
    first, second, before, count = learnt
    # A text's first word has no two words before it.
    order = np.lexsort((before, first))
    order = order[first[order] != START]
    if not len(order):
        return (np.empty(0, np.uint64), np.empty(0)) * 2
    pair = _starts(first, second)
    lower = np.repeat(pair_log_p, np.diff(np.append(pair, len(first))))
    first, second, before, count, lower = (c[order] for c in (first, second, before, count, lower))
    at = _starts(first, before)
    each = np.diff(np.append(at, len(first)))
    own = count * factors[np.minimum(count, DISCOUNTED + 1)] / (np.repeat(np.add.reduceat(count, at), each) + 1)
    backoff = np.log10((1 - np.add.reduceat(own, at)) / (1 - np.add.reduceat(10**lower, at)))
    gain = np.log10(own) - np.repeat(backoff, each) - lower
    contexts = _pair_key(before, first)
    triples = _pair_key(contexts, second)
    by_context, by_triple = np.argsort(contexts[at]), np.argsort(triples)
    return contexts[at][by_context], backoff[by_context], triples[by_triple], gain[by_triple]


#: Columns of a stored part: words with their counts, logs of probability and backoff; pairs with theirs and their gain.
WORD_COLUMNS = {"word": "bigint", "count": "bigint", "log_p": "double", "log_backoff": "double"}
PAIR_COLUMNS = {"first": "bigint", "second": "bigint", "pair_log_p": "double", "gain": "float"}


class BackoffModel:
    """The model as a table with a row per part of the words, its columns packed.

    ``words()`` and ``pairs()`` unpack it. ``gain`` is what a stored pair adds over backing
    off. Logs are to base 10. Words are hashes; the start mark is 0 and the end mark 1.
    """

    def __init__(self, counts: DataFrame, parts: int) -> None:
        counts = saved(counts, "counts")
        # Every word is followed by one token, so its pairs add up to its count. Texts start as often as they end.
        words = counts.where("second = -1").select("first", "count")
        totals = words.agg(F.sum("count"), F.count(F.lit(1)), F.max(F.when(F.col("first") == 0, F.col("count")))).first()
        self.tokens, self.types, self.texts = totals[0] or 0, totals[1], totals[2] or 0
        low = counts.where("second = -2").groupBy("first").agg(F.sum("count")).collect()
        self.triple_factors = _triple_factors({r[0]: r[1] for r in low})
        total = self.tokens + 0.5 * (self.types + 1)
        # One more type stands for every unseen word.
        self.log_unseen = float(np.log10(0.5 / total))
        self.log_end = float(np.log10((self.texts + 0.5) / total))
        p = (F.col("_c") + 0.5) / total
        singles = words.select(F.greatest("first", F.lit(1)).alias("second"), F.col("count").alias("_c"))
        kept = counts.where("second >= 0").join(singles, "second")
        kept = saved(kept.select("first", "second", "count", "of", p.alias("p"), _class(F.col("of"), p).alias("class")), "kept-pairs")
        factors = _pair_factors(kept)

        def weigh(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["first", "second"])
            w, k = rows[rows["second"] < 0], rows[rows["second"] >= 0]
            first, count = k["first"].to_numpy(), k["count"].to_numpy()
            single = k["p"].to_numpy()
            factor = factors[k["class"].to_numpy() + CLASSES, np.minimum(count, DISCOUNTED + 1)]
            own = count * factor / (k["of"].to_numpy() + 1)
            at = np.searchsorted(w["first"].to_numpy(), first)
            left, rest = (1 - np.bincount(at, x, len(w)) for x in (own, single))
            backoff = np.log10(left / rest)
            log_p = np.log10((w["count"].to_numpy() + 0.5) / total)
            gain = np.log10(own) - np.log10(single) - backoff[at]
            columns = [w["first"].to_numpy(), w["count"].to_numpy(), log_p, backoff, first, k["second"].to_numpy(), np.log10(own), gain.astype(np.float32)]
            names = [*WORD_COLUMNS, *PAIR_COLUMNS]
            return pd.DataFrame({"part": rows["part"].iloc[:1].to_numpy(), **{n: [c.tobytes()] for n, c in zip(names, columns, strict=True)}})

        rows = words.select("first", F.lit(-1).cast("long").alias("second"), "count", F.lit(0).cast("long").alias("of"), F.lit(0.0).alias("p"), F.lit(0).alias("class"))
        part = F.floor(F.shiftright("first", 24) * parts / 2.0 ** (8 * ID_BYTES - 24)).cast("int")
        packed = ", ".join(f"{c} binary" for c in [*WORD_COLUMNS, *PAIR_COLUMNS])
        grouped = rows.union(kept).withColumn("part", part).groupBy("part")
        self.table = saved(grouped.applyInPandas(weigh, f"part int, {packed}"), "model")

    def _unpacked(self, columns: dict[str, str]) -> DataFrame:
        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = [{"bigint": np.int64, "double": np.float64, "float": np.float32}[k] for k in columns.values()]
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(c, k)) for c, k in zip(row, kinds, strict=True)], list(columns))

        return self.table.select(*columns).mapInArrow(unpack, ", ".join(f"{c} {k}" for c, k in columns.items()))

    def words(self) -> DataFrame:
        return self._unpacked(WORD_COLUMNS)

    def pairs(self) -> DataFrame:
        return self._unpacked(PAIR_COLUMNS)

    def by_part(self) -> RDD:
        """(part, packed columns): what each partition of triples needs, pairs in order."""
        columns = ["part", "word", "log_p", "log_backoff", "pair_log_p", "gain"]
        return self.table.select(*columns).rdd.map(lambda row: (row[0], tuple(map(bytes, row[1:]))))


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * ODD + second)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, BackoffModel]:
    """Learn from the rows for which ``learn`` holds and score all rows.

    Returns doc_id, n_tokens, n_known, base_score (smoothed single words), score; and the model.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text), learn)
    parts = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES + 1
    dealt = _dealt_triples(rows, parts)
    columns = ["first", "second", "count", "of"]
    counted = spark.createDataFrame(dealt.mapPartitions(_count), ", ".join(f"{c} binary" for c in columns))
    model = BackoffModel(counted.mapInArrow(_unpack, ", ".join(f"{c} bigint" for c in columns)), parts)
    unseen, end, end_known, factors = model.log_unseen, model.log_end, int(model.texts > 0), model.triple_factors

    def add_up(item: tuple) -> Iterator[tuple]:
        """(chunk, sums per text) from a part's triples and its share of the model."""
        _, (groups, shares) = item
        share = next(iter(shares), (b"",) * 5)
        words, log_p, backoff, pair_log_p, gains = (np.frombuffer(c, t) for c, t in zip(share, ("u8", "f8", "f8", "f8", "f4"), strict=True))
        learnt = _learnt(groups)
        contexts, context_backoff, triples, triple_gains = _weighed_triples(learnt, pair_log_p, factors)
        keys = np.empty(0, np.uint64)
        if len(gains):
            pair = _starts(*learnt[:2])
            keys = _pair_key(learnt[0][pair], learnt[1][pair])
            order = np.argsort(keys)
            keys, gains = keys[order], gains[order]
        for value in groups:
            if len(value) == 3:
                yield value[0], ("texts", *value[1:])
                continue
            first, second, before, times, text_of = _expanded(value)
            known = _looked_up(words, np.ones(len(words)), first, 0.0)
            base, rest = _looked_up(words, log_p, first, unseen), _looked_up(words, backoff, first, 0.0)
            # The start mark is no token of its own.
            known[first == START] = base[first == START] = 0
            beyond = rest + _looked_up(keys, gains, _pair_key(first, second), 0.0)
            context = _pair_key(before, first)
            beyond += _looked_up(contexts, context_backoff, context, 0.0) + _looked_up(triples, triple_gains, _pair_key(context, second), 0.0)
            place, where = np.unique(text_of >> 1, return_inverse=True)
            base, beyond, known = (np.bincount(where, np.repeat(v, times)) for v in (base, beyond, known))
            yield value[0], ("sums", place, base, beyond.astype(np.float32), known.astype(np.uint32))

    def finish(item: tuple) -> Iterator[tuple]:
        values = list(item[1])
        ids, sizes = next(v[1:] for v in values if v[0] == "texts")
        sums = np.tile([[end], [0], [end_known]], len(ids)).astype(float)
        for v in values:
            if v[0] == "sums":
                for total, share in zip(sums, v[2:], strict=True):
                    total[v[1]] += share
        return zip(ids, sizes.tolist(), np.rint(sums[2]).astype(int).tolist(), sums[0].tolist(), (sums[0] + sums[1]).tolist(), strict=True)

    # Dealt alike, the triples stay where they are.
    shares = model.by_part().partitionBy(parts)
    results = dealt.cogroup(shares, parts).flatMap(add_up).groupByKey().flatMap(finish)
    return spark.createDataFrame(results, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"), model
