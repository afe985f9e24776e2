"""Packing token sequences with a grouping genetic algorithm.

Texts become token ids with an end id; those longer than a sequence are cut into
full pieces, the remainder first. The pieces are dealt at random into cells of about
``CELL`` pieces, and each cell is a bin-packing task of its own. Several islands
evolve a cell's packings apart: crossover injects the well-filled bins of one parent
whole into the other, drops the other's bins that repeat a piece, and best-fits the
displaced pieces. After each epoch every island takes in its neighbour's elite. A
cell that needs no more bins than its tokens fill is settled at once.

Null texts pack as empty ones (the end id alone). Repeated rows are pieces of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved, text_batches
from starloom.llm.token_alignment import byte_level

CELL = 2000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 6


class TextEncoder:
    """Token ids of texts as little-endian 32-bit bytes, as the tokenizer's own library gives them.

    That library is left the texts with special strings; others go through a faster one, so that no words need to be remembered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.plain, _, self.special = byte_level(path)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 for every piece of every text."""
    spark = docs.sparkSession
    text_batches(spark)
    spark.sparkContext.addFile(tokenizer)
    name, end = tokenizer.rsplit("/", 1)[-1], np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            at, rows = [], []
            for k, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop, piece = 0, (n - 1) % capacity + 1, 0
                while start < n:
                    at.append(k)
                    rows.append((piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Packing:
    """Bins of piece numbers, with what is left free in each; ``lengths`` descend."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []

    def add(self, members: list[int], free: int) -> None:
        self.bins.append(members)
        self.free.append(free)

    def best_fit(self, numbers: list[int]) -> None:
        """Place pieces, longest first, each where the least is left free."""
        by_free: dict[int, list[int]] = {}
        mask = 0
        for b, free in enumerate(self.free):
            by_free.setdefault(free, []).append(b)
            mask |= 1 << free
        for i in sorted(numbers):
            n = self.lengths[i]
            fitting = mask >> n
            if fitting:
                free = n + (fitting & -fitting).bit_length() - 1
                b = by_free[free].pop()
                if not by_free[free]:
                    mask &= ~(1 << free)
            else:
                free, b = self.capacity, len(self.bins)
                self.add([], free)
            self.bins[b].append(i)
            self.free[b] = free - n
            by_free.setdefault(free - n, []).append(b)
            mask |= 1 << (free - n)

    def cost(self) -> tuple[int, float]:
        """Fewest bins, then the most unevenly filled: full bins leave room in others."""
        return len(self.bins), -sum((self.capacity - f) ** 2 for f in self.free)


def _cross(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    child = Packing(a.lengths, a.capacity)
    bound = np.quantile(a.free, rng.uniform(0.2, 0.7))
    taken: set[int] = set()
    for members, free in zip(a.bins, a.free, strict=True):
        if free <= bound:
            child.add(list(members), free)
            taken.update(members)
    displaced: list[int] = []
    for members, free in zip(b.bins, b.free, strict=True):
        if taken.isdisjoint(members):
            child.add(list(members), free)
        else:
            displaced += [i for i in members if i not in taken]
    child.best_fit(displaced)
    return child


def _mutate(p: Packing, rng: np.random.Generator) -> Packing:
    """Empty a few bins, badly filled ones likelier, and best-fit their pieces again."""
    weights = np.array(p.free, float) + 1
    gone = set(rng.choice(len(p.bins), min(len(p.bins), 4 + len(p.bins) // 20), replace=False, p=weights / weights.sum()).tolist())
    child = Packing(p.lengths, p.capacity)
    for b, members in enumerate(p.bins):
        if b not in gone:
            child.add(list(members), p.free[b])
    child.best_fit([i for b in gone for i in p.bins[b]])
    return child


def _as_packing(assigned: np.ndarray, lengths: list[int], capacity: int) -> Packing:
    p = Packing(lengths, capacity)
    for _ in range(int(assigned.max()) + 1):
        p.add([], capacity)
    for i, b in enumerate(assigned.tolist()):
        p.bins[b].append(i)
        p.free[b] -= lengths[i]
    return p


def evolve(lengths: list[int], capacity: int, elite: list[np.ndarray], seed: int) -> np.ndarray:
    """The bin of each piece in the best packing found; ``lengths`` descend, ``elite`` are packings to start from."""
    rng = np.random.default_rng(seed)
    start = Packing(lengths, capacity)
    start.best_fit(list(range(len(lengths))))
    people = [start, *(_as_packing(e, lengths, capacity) for e in elite)]
    enough = -(-sum(lengths) // capacity)
    if min(p.cost()[0] for p in people) > enough:
        while len(people) < POPULATION:
            people.append(_mutate(people[int(rng.integers(len(people)))], rng))
        for _ in range(GENERATIONS):
            people.sort(key=Packing.cost)
            if people[0].cost()[0] <= enough:
                break
            half = people[: POPULATION // 2]
            a, b = rng.integers(len(half), size=(2, POPULATION - len(half)))
            people = half + [_mutate(_cross(half[i], half[j], rng), rng) for i, j in zip(a, b, strict=True)]
    best = min(people, key=Packing.cost)
    assigned = np.empty(len(lengths), np.int32)
    for b, members in enumerate(best.bins):
        assigned[members] = b
    return assigned


def pack(found: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``: no sequence exceeds ``capacity``, offsets are gapless from 0."""
    numbered = saved(found.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    part = numbered.where(F.col("length") < capacity)
    cells = part.count() // CELL + 1
    row = F.struct((-F.col("length")).alias("less"), "_row", *found.columns)
    cell = F.pmod(F.xxhash64("_row"), F.lit(cells)).alias("cell")
    instances = saved(part.groupBy(cell).agg(F.sort_array(F.collect_list(row)).alias("rows")), "cells")

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                out = []
                for r in frame.itertuples(index=False):
                    elite = [] if r.elite is None else [np.asarray(r.elite)]
                    out.append(evolve([-int(n) for n in r.less], capacity, elite, hash((r.cell, r.island, number)) % 2**32))
                yield pd.DataFrame({"cell": frame["cell"], "island": frame["island"], "assigned": out})

        return run

    islands = instances.select("cell", "rows.less").withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
    best = None
    for number in range(EPOCHS):
        if best is None:
            tasks = islands.withColumn("elite", F.lit(None).cast("array<int>"))
        else:
            moved = best.select("cell", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("assigned").alias("elite"))
            tasks = islands.join(moved, ["cell", "island"])
        tasks = tasks.repartition("cell", "island").select("cell", "island", "less", "elite")
        best = saved(tasks.mapInPandas(epoch(number), "cell bigint, island int, assigned array<int>"), "islands")
    fewest = best.groupBy("cell").agg(F.min_by("assigned", F.struct(F.array_max("assigned"), "island")).alias("assigned"))
    placed = instances.join(fewest, "cell").select("cell", F.inline(F.arrays_zip("rows", "assigned")))
    sequence = (F.col("cell") * (1 << 20) + F.col("assigned")).alias("sequence_id")
    placed = placed.select(*(F.col(f"rows.{c}").alias(c) for c in found.columns), F.col("rows._row").alias("_row"), sequence)
    return placed.selectExpr(
        *found.columns, "sequence_id",
        "sum(length) over (partition by sequence_id order by _row rows unbounded preceding) - length as offset",
    ).union(
        numbered.where(F.col("length") == capacity).select(*found.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
