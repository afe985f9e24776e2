"""Aligns the tokens of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both cut a text's bytes into tokens. Where tokens of both end, a group ends; tokens whose
bytes overlap are linked. How often two ids are linked in the whole corpus tells which id
stands for which.

Most groups hold one token of each kind, with the same bytes. These take a fast path: an
array gives each id of A the id of B with the same bytes, and such pairs are counted in a
vector as long as A's vocabulary. Only the links of other groups are counted as pairs of
ids and shuffled. Both tokenizers cut words apart, so words are aligned once and remembered.

A text that is null or empty, or that one of the tokenizers changes (its tokens' bytes are not
those of a space and the text), has no tokens. Repeated rows count as often as they occur. An
empty table gives an empty result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starloom.llm.common import saved, text_batches

if TYPE_CHECKING:
    from tiktoken import Encoding

#: Words remembered by a task, and the characters they may have in all.
REMEMBERED = 250_000
REMEMBERED_CHARACTERS = 8_000_000
#: Words aligned in one go, and characters of the texts handled together: what a task holds beside its remembered words.
LOT = 5000
CHARACTERS = 500_000
#: Pairs of ids that every task gets to look up; rarer ones are joined.
FREQUENT_PAIRS = 2_000_000
#: The bits of a pair's code that hold the id of B.
LOW = 0xFFFFFFFF

#: A word and the white space before it, cut where a space or line end follows a character that isn't white space.
#: Tokens of either kind never reach across such a cut.
_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+")


#: How a byte-level file cuts texts into the parts within which tokens form.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(path: str) -> tuple[Encoding, dict[int, bytes], list[str]]:
    """A byte-level BPE file's encoding for plain text, the bytes of its ids, and its special strings.

    Its entries must be numbered in the order of their merges, as such files do; the ids are then those of its own library.
    """
    from tiktoken import Encoding

    byte = _byte_of_letter()
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["id"]: t["content"] for t in model["added_tokens"] if t["special"]}
    entries = {i: bytes(byte[c] for c in entry) for entry, i in model["model"]["vocab"].items() if i not in special}
    encoding = Encoding("plain", pat_str=_PARTS, mergeable_ranks={t: i for i, t in entries.items()}, special_tokens={})
    return encoding, entries, list(special.values())


class TokenPair:
    """Tokenizers A (a byte-level BPE file) and B (a SentencePiece model that adds a space), and the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, entries, _ = byte_level(path_a)
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [entries.get(i, b"") for i in range(max(entries) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        known = {t: i for i, t in reversed(list(enumerate(self.bytes_b))) if not self.b.is_byte(i)}
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([known.get(t, -1) if t else -1 for t in self.bytes_a], np.int64)
        self.size_a = np.array([len(t) for t in self.bytes_a], np.int64)
        self.size_b = np.array([len(t) for t in self.bytes_b], np.int64)
        self.names_a = [f"{i}{end}" for i in range(len(self.bytes_a)) for end in ",|"]
        self.names_b = [f"{i}{end}" for i in range(len(self.bytes_b)) for end in ",;"]

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both kinds for a text that starts with a space or line end; None unless both keep its bytes."""
        raw = text.encode("utf-8", "surrogatepass")
        a = self.a.encode_ordinary(text)
        # B puts a space before what it gets: it stands for the text's own, or is taken off again.
        b = self.b.encode(text[1:] if text[0] == " " else text, num_threads=1)
        if text[0] != " ":
            b = b[1:] if b and self.bytes_b[b[0]] == b" " else []
        elif text == " ":  # an empty text gets no space
            b = [self.b.piece_to_id("▁")]
        same = b"".join([self.bytes_a[i] for i in a]) == raw == b"".join([self.bytes_b[i] for i in b])
        return (a, b) if same else None


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level entry stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def _token_pair(path_a: str, path_b: str) -> TokenPair:
    return TokenPair(path_a, path_b)


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for an id of A and an id of B."""
    return a << 32 | b


class Aligner:
    """Aligned words by number.

    ``groups`` has the ids of each word, written group by group; ``figures`` whether its bytes are kept and its numbers
    of tokens of A, of B, groups and links; ``links`` the links of all words, one after another.
    """

    def __init__(self, tokens: TokenPair) -> None:
        self.tokens = tokens
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        self.figures = np.empty((0, 5), np.int64)
        self.links = np.empty(0, np.int64)
        self.new_figures: list[np.ndarray] = []
        self.new_links: list[np.ndarray] = []

    def full(self) -> bool:
        return len(self.number) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS

    def split(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words; words not yet known are aligned."""
        split = [_WORD.findall(" " + t) if t else [] for t in texts]
        new = list({w for words in split for w in words if w not in self.number})
        # Words that end in white space would run into the next one.
        whole = [w for w in new if not w[-1].isspace()]
        for i in range(0, len(whole), LOT):
            self._align(whole[i : i + LOT])
        for w in new:
            if w[-1].isspace():
                self._align([w])
        return [[self.number[w] for w in words] for words in split]

    def _align(self, words: list[str]) -> None:
        """Align words in one go. If bytes are lost, the halves are aligned apart, down to the word that loses them."""
        t = self.tokens
        found = t.encode("".join(words))
        if found is None and len(words) > 1:
            self._align(words[: len(words) // 2])
            self._align(words[len(words) // 2 :])
            return
        a, b = (np.array(ids, np.int64) for ids in found or ([], []))
        stops = np.cumsum([len(w.encode("utf-8", "surrogatepass")) for w in words])
        end_a, end_b = np.cumsum(t.size_a[a]), np.cumsum(t.size_b[b])
        # Every stretch between ends of either kind lies in one token of A and one of B: a link.
        both = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        again = np.diff(both, prepend=-1) == 0
        ends, shared = both[~again], both[again]
        link_a, link_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        self.new_links.append(pair_code(a[link_a], b[link_b]))
        ends_of = [np.searchsorted(e, stops, "right") for e in (end_a, end_b, shared, ends)]
        figures = [np.full(len(words), found is not None), *(np.diff(e, prepend=0) for e in ends_of)]
        # Ids in the order in which they are written: group after group, those of A first.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        names = np.empty(len(a) + len(b), object)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = [t.names_a[i] for i in (2 * a + last_a).tolist()]
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = [t.names_b[i] for i in (2 * b + last_b).tolist()]
        names, stops = names.tolist(), (ends_of[0] + ends_of[1]).tolist()
        self.groups += ["".join(names[i:j]) for i, j in zip([0, *stops], stops, strict=False)]
        first = len(self.number)
        self.number.update(zip(words, range(first, first + len(words)), strict=True))
        self.characters += sum(map(len, words))
        self.new_figures.append(np.stack(figures, axis=1).astype(np.int64))

    def texts(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's groups; its tokens of A, of B and groups; the links of all texts and where each text's end."""
        numbers = self.split(texts)
        if self.new_figures:
            self.figures = np.concatenate([self.figures, *self.new_figures])
            self.links = np.concatenate([self.links, *self.new_links])
            self.new_figures, self.new_links = [], []
        sizes = np.array([len(n) for n in numbers], np.int64)
        words, text = np.fromiter(chain.from_iterable(numbers), np.int64, sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)
        kept = np.bincount(text, self.figures[words, 0] == 0, len(sizes)) == 0
        words, text = words[kept[text]], text[kept[text]]
        sums = np.array([np.bincount(text, self.figures[words, k], len(sizes)) for k in range(1, 5)]).astype(np.int64)
        groups = ["".join([self.groups[w] for w in n])[:-1] if k else "" for n, k in zip(numbers, kept.tolist(), strict=True)]
        # The links of a word lie together: where they start, and a running number from there.
        n, starts = self.figures[words, 4], (np.cumsum(self.figures[:, 4]) - self.figures[:, 4])[words]
        places = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
        return groups, sums[:3], self.links[places], np.cumsum(sums[3])


def _lots(texts: list[str | None]) -> Iterator[slice]:
    """Texts next to each other, of at most ``CHARACTERS`` in all unless one text alone has more."""
    start, held = 0, 0
    for k, t in enumerate(texts):
        size = len(t or "")
        if held and held + size > CHARACTERS:
            yield slice(start, k)
            start, held = k, 0
        held += size
    yield slice(start, len(texts))


def token_groups(docs: DataFrame, tokenizer: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of every text.

    ``tokenizer`` and ``pieces`` are the paths of A's and B's files, sent to all executors. Returns doc_id; groups (ids of
    A and B by group, as ``a1,a2|b1;a3|b2,b3``); n_a, n_b, n_groups; links (the ``pair_code`` of every link).
    """
    text_batches(docs.sparkSession)
    names = _sent(docs, tokenizer, pieces)
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(_token_pair(*map(SparkFiles.get, names)))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lot in _lots(texts):
                groups, figures, links, stops = aligner.texts(texts[lot])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(links))
                yield pa.RecordBatch.from_arrays([batch.column(0)[lot], pa.array(groups, pa.string()), *map(pa.array, figures), lists], columns)
                if aligner.full():
                    aligner.clear()

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(align, f"doc_id {kind}, groups string, n_a bigint, n_b bigint, n_groups bigint, links array<bigint>")


def _sent(docs: DataFrame, *paths: str) -> list[str]:
    """The names of files sent to all executors."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[-1] for path in paths]


def _flat(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def link_counts(aligned: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """code, n: how often each pair of ids is linked in all texts of ``aligned``.

    Pairs with the same bytes are added up in a vector in each task, the others as pairs.
    """
    names = _sent(aligned, tokenizer, pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = _token_pair(*map(SparkFiles.get, names)).same
        vector = np.zeros(len(same), np.int64)
        for batch in batches:
            codes = _flat(batch.column(0))
            a = codes >> 32
            plain = same[a] == codes & LOW
            vector += np.bincount(a[plain], minlength=len(same))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(codes[~plain], return_counts=True)], ["code", "n"])
        ids = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(pair_code(ids, same[ids])), pa.array(vector[ids])], ["code", "n"])

    return aligned.select("links").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _ranked(pairs: DataFrame) -> DataFrame:
    """Add ``best``: whether a pair's count is the highest of its B id. There are as many highest counts as ids of B."""
    b = F.col("code").bitwiseAND(F.lit(LOW))
    highest = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    return pairs.join(F.broadcast(highest), b == F.col("b")).select("code", "n", (F.col("n") == F.col("highest")).alias("best"))


def _least_frequent(pairs: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` pairs reach."""
    step = F.floor(F.log2("n") * 8)
    steps = pairs.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("pairs"), F.min("n").alias("n")).collect()
    least, held = 1 << 62, 0
    for r in sorted(steps, key=lambda r: -r["step"]):
        held += r["pairs"]
        if held > limit:
            break
        least = r["n"]
    return least


def with_link_figures(aligned: DataFrame, tokenizer: str, pieces: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace the links of ``token_groups`` (other columns may differ) by three figures.

    n_links; count_sum, how often their ids are linked in all texts, added up; n_best, how many have the ids most often
    linked among all with that id of B. The ``frequent_pairs`` are sent to every task, the others are joined.
    """
    spark = aligned.sparkSession
    text_batches(spark)
    aligned = saved(aligned, "aligned")
    pairs = saved(_ranked(saved(link_counts(aligned, tokenizer, pieces), "links")), "ranked-links")
    least = _least_frequent(pairs, frequent_pairs)
    frequent = pairs.where(F.col("n") >= least).toPandas().sort_values("code")
    shared = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy(np.int64) for c in ("code", "n", "best")))
    others = [f for f in aligned.schema.fields if f.name != "links"]
    place = aligned.columns.index("links")
    figures = ["n_links", "count_sum", "n_best"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            lists = batch.column(place)
            codes, sizes = _flat(lists), lists.value_lengths().to_numpy()
            text = np.repeat(np.arange(len(batch)), sizes)
            at = np.searchsorted(known, codes)
            found = at < len(known)
            found[found] = known[at[found]] == codes[found]
            sums = np.zeros((2, len(batch)), np.int64)
            for k, values in enumerate((counts, best)):
                np.add.at(sums[k], text[found], values[at[found]])
            rare = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.bincount(text[~found], minlength=len(batch)))), pa.int32()), pa.array(codes[~found])
            )
            yield pa.RecordBatch.from_arrays(
                [*(c for k, c in enumerate(batch.columns) if k != place), pa.array(sizes, pa.int64()), *map(pa.array, sums),
                 pa.array(np.arange(row, row + len(batch))), rare],
                [*(f.name for f in others), *figures, "_row", "_rare"],
            )
            row += len(batch)

    added = [*(StructField(c, LongType()) for c in [*figures, "_row"]), StructField("_rare", ArrayType(LongType()))]
    known = aligned.mapInArrow(look_up, StructType([*others, *added]))
    if least <= 1 or frequent.shape[0] == pairs.count():
        return known.drop("_row", "_rare")
    known = saved(known, "looked-up")
    asked = known.select("_row", F.explode("_rare").alias("code")).groupBy("_row", "code").agg(F.count(F.lit(1)).alias("times"))
    more = asked.join(pairs.where(F.col("n") < least), "code").groupBy("_row").agg(
        F.sum(F.col("n") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best")
    )
    return known.join(more, "_row", "left").select(
        *(f.name for f in others), "n_links", (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
    )
