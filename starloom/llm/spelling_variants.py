"""Groups spellings of a word: every pair of words one edit apart, and the form each word belongs to.

Two words are near if inserting, deleting or replacing one character turns one into the
other, that is, if their common prefix and common suffix together reach the length of the
longer one less one. This is checked for whole blocks of words at once: their characters
lie in padded matrices, one aligned to the left and one to the right, and two blocks are
compared column by column.

Only words that agree outside one place are compared. Each word is filed under what is
left of it when one run of ``PLACE`` characters is taken out, for every such run and for
both lengths that its partner may have. An edit falls into one run, so near words meet,
and they are counted under that run only. The words filed together differ in ``PLACE``
characters at most: their number is bound by the alphabet, not by the size of the corpus.

Null texts have no words. Repeated rows count as often as they occur. Words of equal count
are told apart by code-point order. An empty table gives an empty result. Columns other
than the named ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import lower_ascii, saved

#: Characters of one run, see above.
PLACE = 3
#: Words of a block.
BLOCK = 256


def count_words(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """word, n for all words of at least ``least_length`` characters that occur ``least_count`` times or more."""
    counted = words.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def words_of(text: Column, pattern: str = r"[a-zÀ-ÿ]+") -> Column:
    """All runs of letters of a text, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(pattern), F.lit(0))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of words, aligned left and right in matrices padded with 0, and their lengths."""
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(flat) and flat.max() < 256:
        flat = flat.astype(np.uint8)
    row = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.zeros((len(words), int(sizes.max(initial=0))), flat.dtype)
    right = left.copy()
    left[row, place] = flat
    right[row, np.repeat(sizes, sizes) - 1 - place] = flat
    return left, right, sizes


def _common(a: np.ndarray, b: np.ndarray, live: np.ndarray) -> np.ndarray:
    """How many leading columns agree, for every row of ``a`` with every row of ``b`` where ``live``."""
    same, length = live.copy(), np.zeros(live.shape, np.int16)
    for j in range(min(a.shape[1], b.shape[1])):
        same &= (a[:, j, None] == b[None, :, j]) & (a[:, j, None] != 0)
        if not same.any():
            break
        length += same
    return length


def near_in_blocks(key: np.ndarray, place: np.ndarray, shorter: np.ndarray, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of near words (smaller, larger) among rows sorted by ``key``, a block of rows against another at a time.

    ``place`` is the run that was taken out, ``shorter`` whether a word stands for the shorter one of a pair.
    """
    left, right, sizes = _codes(words)
    n = len(words)
    last = np.searchsorted(key, key, "right")
    for i in range(0, n, BLOCK):
        rows = slice(i, min(i + BLOCK, n))
        for j in range(i, int(last[rows.stop - 1]), BLOCK):
            others = slice(j, min(j + BLOCK, n))
            live = (key[rows, None] == key[None, others]) & ~(shorter[rows, None] & shorter[None, others])
            if i == j:
                live = np.triu(live, 1)
            if not live.any():
                continue
            prefix = _common(left[rows], left[others], live)
            suffix = _common(right[rows], right[others], live)
            longer = np.maximum(sizes[rows, None], sizes[None, others])
            near = live & (prefix + suffix >= longer - 1) & (prefix // PLACE == place[rows, None])
            a, b = np.nonzero(near)
            if len(a):
                yield a + i, b + j


def _filed(words: DataFrame) -> DataFrame:
    """Every word once for each run taken out and each length of the longer word of a pair."""
    runs = F.explode(F.expr(f"""flatten(transform(array(0, 1), d -> transform(
        sequence(0, cast((length(word) + d - 1) div {PLACE} as int)), i -> struct(d, i))))"""))
    split = words.select("word", "n", runs.alias("r")).select("word", "n", F.col("r.d").alias("d"), F.col("r.i").alias("place"))
    return split.select(
        F.xxhash64(
            F.length("word") + F.col("d"), "place",
            F.expr(f"substring(word, 1, place * {PLACE})"), F.expr(f"substring(word, (place + 1) * {PLACE} + 1 - d)"),
        ).alias("key"),
        F.col("place").cast("int").alias("place"), (F.col("d") == 1).alias("shorter"), "word", "n",
    )


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (the near word of largest count, with its count) of all words that have a near word.

    ``words`` holds distinct words and their counts (word, n).
    """
    filed = _filed(words)
    dealt = filed.repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            key, place, shorter, count = (table.column(c).to_numpy() for c in ("key", "place", "shorter", "n"))
            # Most words are alone under a key.
            first = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
            group = np.repeat(np.diff(first, append=len(key)), np.diff(first, append=len(key)))
            kept = np.flatnonzero(group > 1)
            names = table.column("word").take(pa.array(kept)).to_pylist()
            for a, b in near_in_blocks(key[kept], place[kept], shorter[kept], names):
                one, other = np.concatenate([a, b]), np.concatenate([b, a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[k] for k in one]), pa.array([names[k] for k in other]), pa.array(count[kept][other])], ["word", "near", "n"]
                )

    pairs = dealt.mapInArrow(compare, "word string, near string, n bigint")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near"))
    found = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("best"), (-F.col("best.less")).alias("best_n"))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches, cut so that rows of one key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column(0).to_numpy()
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where following ``form`` from each word ends. ``forms`` (word, form) has no circles.

    Every round doubles the steps taken.
    """
    found = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of ``words`` (word, n; words are distinct).

    A word's form is its near word of largest count, if that is at least ``ratio`` times its own
    (above 1, so that forms never lead back); its root is where following forms ends.
    """
    words = saved(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    formed = F.col("best_n") >= ratio * F.col("n")
    found = saved(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best")).alias("form"), F.when(formed, F.col("best_n")).alias("form_n"),
    ), "near-words")
    ends = roots(found.where(F.col("form").isNotNull()))
    joined = found.join(ends, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
