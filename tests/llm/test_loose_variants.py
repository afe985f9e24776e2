"""Many loose variants of one text: near-duplicates are found without comparing all with all."""

from __future__ import annotations

import random

from starloom.llm import minhash

VARIANTS = 600


def _variants() -> list[tuple[int, str]]:
    """Copies of one made-up text, each with one to nine words replaced by made-up ones, and a few that share a replaced passage."""
    draw = random.Random(5)
    base = [f"word{k}" for k in range(150)]
    texts = []
    for i in range(VARIANTS):
        text = list(base)
        for k in draw.sample(range(len(text)), draw.randint(1, 9)):
            text[k] = f"new{i}x{k}"
        if i % 50 == 0:
            text[20:50] = [f"passage{k}" for k in range(30)]
        texts.append((i, " ".join(text)))
    return texts


def test_loose_variants_are_not_all_compared(spark, monkeypatch):
    compared, confirm = [], minhash._similar

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_similar", counted)
    texts = _variants()
    found = minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 85).collect()
    sets = [set(minhash.shingle_set(t).tolist()) for _, t in texts]
    root = list(range(VARIANTS))
    for a in range(VARIANTS):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if root[a] != root[b] and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > VARIANTS / 4
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert sum(compared) < VARIANTS * (VARIANTS - 1) / 2 / 10  # a tenth of all pairs


def test_comparisons_grow_with_the_group_not_its_square(spark, monkeypatch):
    """A made-up text with one to four words replaced in each copy: most are like the original, the others like nothing."""
    compared, confirm = [], minhash._similar

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(minhash, "_similar", counted)
    draw = random.Random(6)
    texts = []
    for i in range(1500):
        text = [f"word{k}" for k in range(150)]
        for k in draw.sample(range(len(text)), draw.randint(1, 4)):
            text[k] = f"new{i}x{k}"
        texts.append((i, " ".join(text)))
    minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 85).count()
    assert sum(compared) < 20 * len(texts)
