"""Near-duplicate detection by min-max hashing.

A text is the set of its distinct five-word shingles (one shingle of all words
if it has fewer). Under each of ``PERMUTATIONS`` hash permutations both the
smallest and the largest value are kept: two nearly independent, unbiased
samples of the set for one hash evaluation. The signature is cut into bands;
texts that agree on a band are candidates.

Texts with equal sets are one class from the start, so copies cost nothing
further. Inside a band's bucket, classes are compared with the smallest member first, and
those that prove similar join its component. A bucket is done once all its members
share one. Those that then still hold more than ``HUBS`` members are compared with their
most central one, and beyond that only where two texts differ from it alike. In the
small ones, each member is compared with up to ``HUBS`` others, each of another
component. Every link is confirmed on the full sets. Components come from repeated star
contraction over the confirmed links. Buckets are handled by grouped minimums and
joins, so no bucket, group or component is gathered in one task.

A null or empty text has an empty set and links with nothing. Repeated rows fall
into one class; rows without an id are kept and stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved, small, text_batches
from starloom.llm.hashing import ODD, mix, word_hashes

SHINGLE = 5
PERMUTATIONS = 64
#: Bands are as wide as they can be while at most this share of the pairs at the asked similarity agree on none.
MISSED = 1 / 20_000
#: Buckets of more members are large; also the most members of a bucket that the others are compared with in one round.
HUBS = 16
#: Components are recomputed once the new links number a 20th of the candidate texts, and at the end.
#: Until then, linked texts are compared as if apart, which costs less than a pass over all links.
MERGE_SHARE = 20


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    w = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(w):
        return w
    width = min(SHINGLE, len(w))
    n = len(w) - width + 1
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = mix(rolled * ODD + w[k : k + n])
    return np.unique(rolled)


def _permutations() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)


def band_width(percent: int) -> int:
    """How many values a band joins to find pairs of this similarity."""
    values = 2 * PERMUTATIONS
    fitting = (b for b in range(values, 1, -1) if (1 - (percent / 100) ** b) ** (values // b) <= MISSED)
    return next(fitting, 1)


def _bands(shingles: np.ndarray, multipliers: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the signature's bands; the multiplications permute the 64-bit integers."""
    values = np.empty((PERMUTATIONS, 2), np.uint64)
    for k, m in enumerate(multipliers):
        permuted = shingles * m
        permuted ^= permuted >> np.uint64(32)
        values[k] = permuted.min(), permuted.max()
    n = values.size // width
    rows = values.T.reshape(-1)[: n * width].reshape(n, width)
    out = np.arange(1, n + 1, dtype=np.uint64)
    for k in range(width):
        out = mix(out * ODD + rows[:, k])
    return out.view(np.int64)


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (names the set; null if empty), bands, from doc_id and text."""
    multipliers, width = _permutations(), band_width(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                if len(shingles):
                    other = mix(shingles + ODD)
                    keys.append(shingles.sum().tobytes() + other.sum().tobytes())
                    bands.append(_bands(shingles, multipliers, width))
                else:
                    keys.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>")


def _full_sets(docs: DataFrame) -> DataFrame:
    """id, set: the sorted shingle hashes, from id and text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "set"])

    return docs.mapInArrow(build, "id bigint, set array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node reachable over ``links`` (a, b), for every node of a link.

    Alternates large-star and small-star steps, which hang ever more nodes directly
    below their component's smallest; the steps grow with the logarithm of a
    component's size.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("_m", "a"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("_m"))
        hung = large.join(lower, "a")
        moved = hung.where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        edges = saved(moved.union(lower.select("a", F.col("_m").alias("b"))).distinct(), "stars")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("_b")), "b")
    both = left.join(sets.select(F.col("id").alias("a"), F.col("set").alias("_a")), "a")
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)).select("a", "b")


def _pairs_in_large(rows: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame | None, DataFrame]:
    """Pairs (a, b) that join whatever is similar within buckets of over ``HUBS`` texts; and the rows of the other buckets.

    A large bucket mostly holds one wording with many small changes. Each text is compared with the bucket's most
    central one. Two similar texts that are not both similar to it either share a rare shingle, or differ from it
    in the same places; so only texts that do are paired.
    """
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("_n"), F.min("root").alias("_lo"), F.max("root").alias("_hi"))
    large = saved(sizes.where(f"_n > {HUBS} and _lo <> _hi").select("band"), "large")
    if large.isEmpty():
        return None, rows
    inside = saved(rows.join(small(large), "band"), "large-buckets")
    texts = saved(inside.select("id", "n", "root").distinct(), "large-texts")
    shingles = sets.join(small(texts.select("id")), "id").select("id", F.explode("set").alias("shingle"))
    common = saved(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n")).where(f"_n > {HUBS}").select("shingle"), "common")
    marked = shingles.join(small(common.withColumn("_common", F.lit(True))), "shingle", "left")
    rare = F.sort_array(F.collect_list(F.when(F.col("_common").isNull(), F.col("shingle"))))
    texts = saved(texts.join(marked.groupBy("id").agg(rare.alias("rare")), "id"), "split-texts")
    # Ordered with the rare shingles first, similar texts share one of their first (1 - similarity) * n + 1.
    first = F.slice("rare", 1, F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1)
    member = F.struct("id", "n", "root")
    meeting = texts.select(F.explode(first).alias("shingle"), member.alias("x")).groupBy("shingle").agg(F.collect_list("x").alias("xs"))
    pairs = meeting.where("size(xs) > 1").select("xs", F.explode("xs").alias("x")).select("x", F.explode("xs").alias("y"))
    pairs = pairs.where(f"x.id < y.id and x.root <> y.root and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(_pairs_around_centres(inside, texts, sets, percent))
    return pairs.distinct(), rows.join(small(large), "band", "left_anti")


def _pairs_around_centres(inside: DataFrame, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts similar to a bucket's centre, and of those that differ from it in the same places.

    Let D be the shingles that only one of a text and the centre has. Two texts are similar if and only if
    |D1| + |D2| - 2 |D1 and D2| is at most k (n1 + n2), with k = (100 - percent) / (100 + percent). Were D1 and D2
    disjoint, both texts would be similar to the centre. Otherwise D1 and D2 share at least half of
    ``excess1 + excess2``, where excess = |D| - k n. In the code, excess is multiplied by 100 + percent.
    """
    both, rest = 100 + percent, 100 - percent
    # Similar texts are in the same or in neighbouring classes of size, so they meet in one of the two that each is put in.
    size_class = F.floor(F.log("n") / F.log(F.lit(101 / percent)))
    held = texts.select("id", (both * (F.col("n") - F.size("rare")) - percent * F.col("n")).alias("held"))
    inside = inside.select("band", F.explode(F.array(size_class, size_class + 1)).alias("class"), "id", "n", "root").join(small(held), "id")
    central = inside.groupBy("band", "class").agg(F.min(F.struct(-F.col("held"), "id", "root")).alias("c"), F.count(F.lit(1)).alias("_n"))
    central = saved(central.where("_n > 1").select("band", "class", F.col("c.id").alias("centre"), F.col("c.root").alias("c_root")), "centres")
    near = saved(inside.join(small(central), ["band", "class"]).where("id <> centre").select("centre", "c_root", "id").distinct(), "near")
    centres = saved(central.select("centre").distinct().join(sets.withColumnRenamed("id", "centre"), "centre").withColumnRenamed("set", "c_set"), "centre-sets")
    near = near.join(small(texts), "id").join(sets, "id").join(small(centres), "centre")
    missing = F.array_except("c_set", "set")
    differing = F.concat("missing", F.array_except(F.array_except("set", "rare"), "c_set"))
    excess = both * (F.col("n") - F.size("c_set") + 2 * F.size("missing")) - rest * F.col("n")
    near = near.withColumn("missing", missing).select(
        "centre", "id", "n", "root", "c_root", (rest * F.size("c_set").cast("long")).alias("slack"), excess.alias("excess"), differing.alias("differing")
    )
    # At most ``reach`` can be the excess of a text with which this one has enough in common.
    near = saved(near.withColumn("reach", 2 * both * F.size("differing").cast("long") - F.col("excess")), "differences")
    linked = near.where("excess <= slack and root <> c_root").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b"))
    apart = near.where("excess > slack and root <> c_root")
    furthest = saved(near.groupBy("centre").agg(F.max("reach").alias("_reach")), "reach")
    apart = apart.join(small(furthest), "centre").where("excess <= _reach")
    apart = saved(apart.select("centre", F.struct("id", "n", "root", "excess", "reach").alias("x"), F.explode("differing").alias("shingle")), "apart")
    often = saved(apart.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("times")), "often")
    # Of a text's differences, all but the number needed, less one, must hold a shared one: those that are rarest among the texts apart.
    needed = F.greatest(F.lit(1), F.floor((F.col("slack") + F.col("excess")) / (2 * both)) + 1)
    tried = (F.size("differing") - needed + 1).cast("int")
    bounds = saved(apart.groupBy("centre").agg(F.max("x.reach").alias("_reach"), F.min("x.excess").alias("_excess")), "bounds")
    others = near.join(small(bounds), "centre").where("excess <= _reach and reach >= _excess").withColumn("tried", tried).where("tried > 0")
    others = others.select("centre", F.struct("id", "n", "root", "excess", "reach").alias("y"), "tried", F.explode("differing").alias("shingle"))
    ranked = others.join(small(often), ["centre", "shingle"], "left").groupBy("centre", "y", "tried").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle"))).alias("by_times")
    )
    ranked = ranked.select("centre", "y", F.explode(F.filter(F.slice("by_times", 1, F.col("tried")), lambda s: s["times"] > 0)["shingle"]).alias("shingle"))
    fitting = f"x.root <> y.root and x.excess <= y.reach and y.excess <= x.reach and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    shared = apart.join(ranked, ["centre", "shingle"]).where(fitting)
    return linked.union(shared.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable over links).

    Two texts are linked when their shingle sets share at least ``percent`` of their
    union. ``doc_id`` must be an integer column.
    """
    spark = docs.sparkSession
    text_batches(spark)
    named = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = saved(signatures(named, percent), "signatures")
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    classes = saved(classes, "classes")
    rows = classes.select("id", "n", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("band")
    open_rows = saved(rows.join(shared, "band").withColumn("root", F.col("id")), "buckets")
    candidates = saved(open_rows.select("id").distinct(), "candidates")
    texts = named.join(small(candidates.withColumnRenamed("id", "doc_id")), "doc_id")
    sets = saved(_full_sets(texts.select("doc_id", "text")), "sets")
    texts_open, links, waiting, hubs_each = candidates.count(), None, 0, 1
    for turn_no in count():
        inner = None
        if turn_no == 1:
            inner, open_rows = _pairs_in_large(open_rows, sets, percent)
            open_rows = saved(open_rows, "buckets") if inner is not None else open_rows
        # A bucket stays open while its members belong to several components.
        turn = F.pmod(F.xxhash64("root", F.lit(turn_no)), F.lit(hubs_each)).alias("turn")
        hubs = open_rows.groupBy("band", turn).agg(
            F.min(F.struct("id", "n", "root")).alias("hub"), F.min("root").alias("_lo"), F.max("root").alias("_hi")
        )
        hubs = hubs.groupBy("band").agg(F.collect_list("hub").alias("hubs"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        hubs = saved(hubs.where("_lo <> _hi").select("band", "hubs"), "hubs")
        if inner is None and hubs.isEmpty():
            break
        compared = open_rows.join(small(hubs), "band")
        pairs = compared.select("id", "n", "root", F.explode("hubs").alias("hub")).where(
            f"root <> hub.root and 100 * least(n, hub.n) >= {percent} * greatest(n, hub.n)"
        )
        pairs = pairs.select(F.least("hub.id", "id").alias("a"), F.greatest("hub.id", "id").alias("b"))
        pairs = saved((pairs if inner is None else pairs.union(inner)).distinct(), "pairs")
        rest = compared.where(~F.array_contains("hubs.id", F.col("id"))).drop("hubs")
        found = saved(_similar(pairs, sets, percent), "confirmed")
        new = found.count()
        if new:
            links, waiting = found if links is None else links.union(found), waiting + new
        if waiting * MERGE_SHARE >= max(texts_open, 1):
            # From here on, each node's link to its root stands for all earlier links.
            links, waiting = components(links), 0
            rest = rest.drop("root").join(small(links.toDF("id", "root")), "id", "left")
            rest = rest.withColumn("root", F.coalesce("root", "id"))
            links = links.toDF("a", "b")
        open_rows = saved(rest, "buckets")
        hubs_each = min(8 * hubs_each, HUBS)
    members = classes.select("set_key", "id")
    if links is None:
        members = members.withColumnRenamed("id", "_root")
    else:
        roots = components(links) if waiting else links
        members = members.join(roots.toDF("id", "root"), "id", "left")
        members = members.select("set_key", F.coalesce("root", "id").alias("_root"))
    return signed.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("_root")), "doc_id").alias("component_id")
    )
