"""Shards of near-equal bytes that never part equal texts.

Equal texts form one atomic group. The few groups that are large beside a shard are
placed first, largest first, each in the emptiest shard. The others are ordered by
their hash, and the order is cut into contiguous stretches that fill the shards up to
one level, the lowest that any such cut allows: a binary search over the level, each
checked by filling shards greedily. A group above that level has a shard of its own.

The driver never sees the small groups. It works on sums over blocks of neighbouring
hashes, at most ``BLOCKS`` at a time, and asks for a finer division only of
blocks in which a cut could fall, until those blocks are single groups.

A null text has no bytes and is grouped with empty ones. Repeated rows are rows of their own.
"""

from __future__ import annotations

from heapq import heapreplace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import saved, small

#: Bits of the hash that one division resolves.
DIVISION = 14
ROWS_IN_A_BLOCK = 50_000
#: Groups are small if a shard's even share holds at least so many of them.
SMALL_IN_A_SHARD = 1000


def _greedy(blocks: list[tuple], capacity: int, taken: list[int], whole: bool) -> tuple[bool, list[int]]:
    """Fill shards block by block. Returns whether all fits, and the blocks where shards ended.

    ``taken``: what each shard holds already.
    ``whole``: a block never spans two shards (else it may be split anywhere, which
    no real cut can beat).
    """
    cuts, room = [], max(0, capacity - taken[0])
    for i, (_, _, size) in enumerate(blocks):
        if whole and size > capacity:
            return False, cuts
        if size > room:
            while size > room:
                size = size if whole else size - room
                cuts.append(i)
                if len(cuts) >= len(taken):
                    return False, cuts
                room = max(0, capacity - taken[len(cuts)])
        room -= size
    return True, cuts


def _smallest(blocks: list[tuple], taken: list[int], whole: bool) -> int:
    low, high = 0, sum(b[2] for b in blocks) + max(taken)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _greedy(blocks, middle, taken, whole)[0] else (middle + 1, high)
    return low


def contiguous_cuts(groups: DataFrame, shards: int, taken: list[int] | None = None) -> list[int]:
    """The first hash of each shard but the first, from rows of (hash, size), hash a non-negative bigint.

    ``taken``: what each shard holds already; nothing by default.
    """
    taken = taken or [0] * shards

    def divided(rows: DataFrame, shift: int) -> list[tuple]:
        block = F.call_function("shiftright", F.col("hash"), F.lit(shift))
        sums = rows.groupBy(block.alias("b")).agg(F.min("hash"), F.max("hash"), F.sum("size"))
        return sorted(tuple(r)[1:] for r in sums.collect())

    shift = 63 - DIVISION
    blocks = divided(groups, shift)
    while True:
        # Real cuts lie between what splitting blocks anywhere and what keeping them whole allows.
        least, most = _smallest(blocks, taken, False), _smallest(blocks, taken, True)
        mixed = {i for i, b in enumerate(blocks) if b[0] != b[1]}
        early, late = _greedy(blocks, least, taken, False)[1], _greedy(blocks, most, taken, False)[1]
        behind = _greedy(blocks, least, taken, True)[1]
        near = set()
        for k in range(max(len(early), len(late), len(behind))):
            at = [c[k] for c in (early, late, behind) if k < len(c)]
            near |= set(range(max(0, min(at) - 1), max(at) + 2))
        near &= mixed
        if not near or shift == 0:
            return [blocks[i][0] for i in _greedy(blocks, most, taken, True)[1]]
        shift = max(0, shift - DIVISION + 7)
        wanted = [(blocks[i][0], blocks[i][1]) for i in sorted(near)]
        ranges = groups.sparkSession.createDataFrame(wanted, "lo bigint, hi bigint")
        finer = divided(groups.join(F.broadcast(ranges), F.col("hash").between(F.col("lo"), F.col("hi")), "left_semi"), shift)
        blocks = sorted([b for i, b in enumerate(blocks) if i not in near] + finer)


def _large_groups(groups: DataFrame, shards: int) -> tuple[DataFrame, list[tuple]]:
    """The small groups, and (hash, size) of the large ones, largest first."""
    left, even = groups.agg(F.sum("size")).first()[0] or 0, shards
    for (size,) in groups.select("size").orderBy(F.desc("size")).limit(shards).collect():
        if size * even <= left:
            break
        # It fills a shard alone: the others' even share is what the rest leaves them.
        left, even = left - size, even - 1
    large = F.col("size") * (SMALL_IN_A_SHARD * even) > left
    found = [tuple(r) for r in groups.where(large).select("hash", "size").collect()]
    return groups.where(~large), sorted(found, key=lambda g: (-g[1], g[0]))


def balanced_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, slot (gapless from 0 in each shard)."""
    t = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(t) + F.lit(1)).cast("long").alias("size"), F.crc32(t).alias("text_crc32"),
        F.call_function("shiftrightunsigned", F.xxhash64(t), F.lit(1)).alias("hash"),
    )
    rows = saved(rows, "sizes")
    groups = saved(rows.groupBy("hash").agg(F.sum("size").alias("size")), "groups")
    others, large = _large_groups(groups, shards)
    emptiest, placed = [(0, k) for k in range(shards)], []
    for group, size in large:
        load, k = emptiest[0]
        heapreplace(emptiest, (load + size, k))
        placed.append((group, k))
    cuts = contiguous_cuts(others, shards, [load for load, _ in sorted(emptiest, key=lambda e: e[1])])
    shard = sum((F.when(F.col("hash") >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    own = F.broadcast(docs.sparkSession.createDataFrame(placed, "hash bigint, _own int"))
    rows = rows.join(own, "hash", "left")
    # Slots: blocks of rows are numbered apart and follow one another, so no task sorts a whole shard.
    blocks = rows.count() // ROWS_IN_A_BLOCK + 1
    dealt = rows.withColumn("shard", F.coalesce("_own", shard)).withColumn("_block", F.pmod(F.xxhash64("doc_id", "hash"), F.lit(blocks)))
    counts = dealt.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_block")) - F.col("_n")
    starts = small(saved(counts.select("shard", "_block", before.alias("_start")), "starts"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("doc_id", "hash")) - 1
    numbered = dealt.withColumn("_within", within).join(starts, ["shard", "_block"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_within")).cast("long").alias("slot"))
