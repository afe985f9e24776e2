"""Spelling variants against a comparison of all pairs of words. The words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from starloom.llm.spelling_variants import count_words, near_words, spelling_variants, words_of


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    return any((a[:k] + a[k + (len(a) == len(b)) :]) == b[:k] + b[k + 1 :] for k in range(len(b)))


def _made_up(n: int) -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choice("abéß漢") for _ in range(rng.randint(1, 9))) for _ in range(n)}
    words |= {"aaaaa", "aaaaaa", "aaaab", "a" * 300, "a" * 299 + "b", "😀😀😀", "😀😀"}
    return {w: rng.choice([3, 3, 5, 11, 40, 90]) for w in words}


def _expected(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if words[v] >= 2 * words[w]}
    found = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        found.add((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return found


def test_all_near_words_are_found(spark):
    words = _made_up(700)
    table = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n bigint, near int")
    found = spelling_variants(table).collect()
    assert len(found) == len(words)
    assert {tuple(r) for r in found} == _expected(words)


def test_a_group_larger_than_a_block(spark):
    words = {f"xxxx{a}{b}yyyy": 3 + (a + b == "aa") for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"}
    found = near_words(spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert len(found) == 676
    assert {r["n_near"] for r in found} == {50}
    assert {r["word"]: r["best"] for r in found}["xxxxzayyyy"] == "xxxxaayyyy"


def test_words_of_texts(spark):
    rows = [("Große GROSSE, x2y × Ünder",), (None,), ("",), ("12 漢字 ",)]
    found = spark.createDataFrame(rows, "text string").select(words_of("text").alias("w")).collect()
    assert [r["w"] for r in found] == [["große", "grosse", "x", "y", "×", "Ünder"], None, [], []]


def test_counting_words_and_empty_tables(spark):
    table = spark.createDataFrame([("long enough",)] * 3 + [("short",)] * 2 + [("four",)] * 9 + [(None,)] * 4, "word string")
    assert [tuple(r) for r in count_words(table).collect()] == [("long enough", 3)]
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling_variants(empty).collect() == []
    assert Counter(r["root"] for r in spelling_variants(spark.createDataFrame([("alone", 4)], "word string, n bigint")).collect()) == {"alone": 1}
