"""Every text operator against brute force or an exact round trip, on rows made up here.

The rows include null and empty texts, null ids, repeated rows, a very long text and extra
columns whose names clash with the operators' own.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    backoff_model,
    language,
    line_dedup,
    minhash,
    packing,
    phrase_index,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, _key string, shard int, rank string, n bigint"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeß") for _ in range(rng.randint(1, 3)))
    lines = [" ".join(word() for _ in range(rng.randint(1, 25))) for _ in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 8))) for _ in range(70)]
    texts += [texts[3] + " more", texts[4], texts[4], "one", "A b", " \n ", "", None, "x " * 30_000, "long" * 9000]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[6]), (None, None)]


ROWS = _texts()


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, "xy"[len(t or "") % 2], None, "k", 1, "r", 7) for i, t in rows], SCHEMA)


def _words(text):
    return (text or "").encode().lower().split()


def test_phrase_matches(spark):
    words = lambda t: (t or "").lower().split()
    items = [(1, " ".join(words(ROWS[0][1])[:14])), (2, "one"), (3, None), (4, ""), (5, ROWS[4][1]), (6, "absent words only")]
    found = phrase_index.contamination(_docs(spark), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    want = []
    for i, t in ROWS:
        w, hit, held = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= ids
        want.append((i, len(w), len(hit), tuple(sorted(held))))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in found) == Counter(want)


def test_proximity_matches(spark):
    docs = _docs(spark, [(1, "red x x green"), (2, "green red"), (3, "red x x x x green"), (4, "red")])
    phrases = spark.createDataFrame([(0, ["red", "green"])], "phrase_id bigint, words array<string>")
    found = phrase_index.proximity_matches(phrase_index.build_index(docs, phrases), 3)
    assert {r["doc_id"] for r in found.collect()} == {1, 2}


def test_near_duplicates(spark):
    found = minhash.near_duplicates(_docs(spark), 80).collect()
    sets = {}
    for i, t in ROWS:
        w = _words(t)
        k = min(5, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    want = Counter((i, root.get(i)) for i, _ in ROWS)
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == want


def test_bands_find_pairs_at_the_asked_similarity(spark):
    for percent in (50, 80, 85, 95):
        bands = minhash.signatures(_docs(spark, [(1, "a b c d e f g")]).select("doc_id", "text"), percent).first()["bands"]
        width = 2 * minhash.PERMUTATIONS // len(bands)
        assert (1 - (percent / 100) ** width) ** len(bands) <= 1 / 20_000


def test_repeated_lines_are_cut(spark):
    rows = [(i, t) for i, t in dict.fromkeys(ROWS) if i is not None]
    cut = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(_docs(spark, rows), 30).collect()}
    lines = {i: [(k, x) for k, x in enumerate((t or "").split("\n")) if x.split()] for i, t in rows}
    places = defaultdict(list)
    for i, found in lines.items():
        for k in range(len(found)):
            for n in range(1, len(found) - k + 1):
                run = tuple(x for _, x in found[k : k + n])
                if sum(len(x.split()) for x in run) >= 30:
                    places[run].append((i, k))
    gone = defaultdict(set)
    for run, at in places.items():
        for i, k in sorted(at)[1:]:
            gone[i] |= {lines[i][j][0] for j in range(k, k + len(run))}
    assert gone
    for i, t in rows:
        want = None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i])
        assert (cut[i]["text"], cut[i]["n_dropped_lines"], cut[i]["shard"]) == (want, len(gone[i]), 1)


def test_repeated_passages_go_to_their_last_line(spark):
    passage = "\n".join(" ".join(f"w{k}x{j}" for j in range(n)) for k, n in enumerate([7, 25, 25, 3, 4]))
    rows = [(1, f"first\n{passage}\nrest"), (2, passage), (3, f"{passage}\nother")]
    cut = {r["doc_id"]: (r["text"], r["n_dropped_lines"]) for r in line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()}
    assert cut == {1: (rows[0][1], 0), 2: ("", 5), 3: ("other", 5)}


def test_repeated_lines_without_an_id_are_cut(spark):
    passage = "\n".join(" ".join(f"w{k}x{j}" for j in range(20)) for k in range(4))
    rows = [(None, f"{passage}\na"), (None, f"{passage}\nb"), (1, f"{passage}\nc")]
    cut = line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()
    whole = [r for r in cut if r["n_dropped_lines"] == 0]
    assert len(whole) == 1 and whole[0]["doc_id"] is None
    assert all(r["text"] in "abc" and r["n_dropped_lines"] == 4 for r in cut if r is not whole[0])


def test_quality_rules(spark):
    good = [(i, " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(80))) for i in range(200)]
    bad = [(1000, "### $$$ " * 10 + good[0][1]), (1001, "same words again " * 40), (1002, None), (1003, "few words")]
    found = {r["doc_id"]: r for r in quality_rules.quality_rules(_docs(spark, good + bad)).collect()}
    assert all(found[i]["kept"] for i, _ in good)
    assert not any(found[i]["kept"] for i, _ in bad)
    assert found[1001]["n_repeat_words"] == 120 and found[1000]["n_symbols"] == 60 and found[1002]["n_words"] == 0


def test_shards(spark):
    placed = sharding.balanced_shards(_docs(spark), 4).collect()
    assert len(placed) == len(ROWS)
    slots, shards_of, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        shards_of[r["size"], r["text_crc32"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards_of.values())
    assert max(sizes.values()) == max(r["size"] for r in placed)  # the longest text fills a shard alone


@pytest.mark.parametrize("copies", [[400], [400, 90], [100] * 10])
def test_all_shards_are_used_beside_large_groups(spark, copies):
    rows = [f"{i} {'x' * 90}" for i in range(800)] if len(copies) < 3 else []
    rows += [f"copy {k} {'y' * 90}" for k, n in enumerate(copies) for _ in range(n)]
    sizes = Counter()
    for r in sharding.balanced_shards(_docs(spark, list(enumerate(rows))), 8).collect():
        sizes[r["shard"]] += r["size"]
    assert sorted(sizes) == list(range(8))
    if len(copies) < 3:
        rest = sorted(sizes.values())[:-1]
        assert max(rest) < 1.05 * min(rest)


def test_smallest_capacity(spark):
    rng = random.Random(2)
    rows = sorted((rng.getrandbits(63), rng.randint(1, 500)) for _ in range(3000))
    cuts = sharding.contiguous_cuts(spark.createDataFrame(rows, "hash bigint, size bigint"), 7)
    loads = Counter()
    for h, size in rows:
        loads[sum(h >= c for c in cuts)] += size
    low, high = 1, sum(s for _, s in rows)
    while low < high:
        middle, used, load = (low + high) // 2, 1, 0
        for _, s in rows:
            used, load = (used, load + s) if load + s <= middle else (used + 1, s)
        low, high = (low, middle) if used <= 7 and middle >= 500 else (middle + 1, high)
    assert max(loads.values()) == low


def test_token_counts(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = Counter((r["doc_id"], r["n_tokens"]) for r in token_counts.count_tokens(_docs(spark), path).collect())
    assert found == Counter((i, len(model.encode(t or ""))) for i, t in ROWS)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.pieces(_docs(spark), path, 256), 256).collect()
    sequences, pieces = defaultdict(list), Counter()
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"], r["start"], r["length"], r["ids_crc32"]] += 1
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 256
    want = Counter()
    for i, t in ROWS:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        ends = range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)
        for start, end in zip([0, *ends], ends):
            want[i, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    assert pieces == want
    assert len(sequences) <= 1.02 * sum(r["length"] for r in packed) / 256 + 1


def test_genetic_packing_beats_nothing_it_starts_from():
    rng = np.random.default_rng(1)
    lengths = sorted(rng.integers(60, 140, 300).tolist(), reverse=True)
    first = packing.Packing(lengths, 300)
    first.best_fit(list(range(300)))
    assigned = packing.evolve(lengths, 300, [], 3)
    assert np.bincount(assigned, lengths).max() <= 300 and assigned.max() + 1 <= len(first.bins)


def test_backoff_model_is_normalised_and_counts_exactly(spark):
    learn = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 1
    scored, model = backoff_model.score(_docs(spark), learn)
    tokens = {i: [*_words(t), 0] for i, t in ROWS}
    counts = Counter(w for i, t in ROWS if (i or 0) % 4 != 1 for w in [*_words(t), 0])
    total, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (total, types)
    want = Counter()
    for i, t in ROWS:
        w = [*_words(t), 0]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (types + 1))) for x in w)
        want[i, len(w), sum(counts[x] > 0 for x in w), round(base, 4)] += 1
    rows = scored.collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in rows) == want
    words = {r["word"]: r for r in model.words().collect()}
    single = {w: 10 ** r["log_p"] for w, r in words.items()}
    single[1] = single.pop(0)  # texts end as often as they start
    seen = defaultdict(dict)
    for r in model.pairs().collect():
        seen[r["first"]][r["second"]] = 10 ** r["pair_log_p"]
    assert sum(single.values()) + 10**model.log_unseen == pytest.approx(1)
    for v, after in seen.items():
        rest = 1 - sum(single[w] for w in after)
        assert sum(after.values()) + 10 ** words[v]["log_backoff"] * rest == pytest.approx(1)
    assert len(tokens[0]) and all(r["score"] < 0 for r in rows)


def test_backoff_model_knows_rare_pairs_and_triples(spark):
    rows = list(enumerate(["a b c", "x b d"] * 30 + ["e f", "a b c", "a b d"]))
    scored, model = backoff_model.score(_docs(spark, rows), F.col("doc_id") < 61)
    assert model.pairs().count() == 11  # with (start, e), (e, f) and (f, end), each seen once
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert score[61] > score[62] + 1  # b is followed by c and d alike, but by c alone after a


def test_triples_are_normalised():
    rng = np.random.default_rng(3)
    first, second, before = np.unique(rng.integers(2, 7, (80, 3)), axis=0).astype(np.uint64).T
    count = rng.integers(1, 9, len(first))
    pairs = sorted(set(zip(first.tolist(), second.tolist())))
    p = dict(zip(pairs, rng.uniform(0.05, 0.15, len(pairs))))
    factors = np.array([1, 0.5, 0.7, 0.8, 0.9, 0.9, 1])
    found = backoff_model._weighed_triples((first, second, before, count), np.log10([p[k] for k in pairs]), factors)
    backoff, gain = dict(zip(found[0].tolist(), found[1])), dict(zip(found[2].tolist(), found[3]))
    total, rest = Counter(), Counter(dict.fromkeys(backoff, 1))
    contexts = backoff_model._pair_key(before, first)
    keys = backoff_model._pair_key(contexts, second)
    for c, k, v, w in zip(contexts.tolist(), keys.tolist(), first.tolist(), second.tolist()):
        total[c] += p[v, w] * 10 ** (backoff[c] + gain[k])
        rest[c] -= p[v, w]
    assert set(total) == set(backoff)
    assert all(total[c] + 10 ** backoff[c] * rest[c] == pytest.approx(1) for c in total)


def test_language_held_out(spark):
    rng = random.Random(9)
    make = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(30))
    kinds = {"aa": ["lo", "mi", "ra"], "bb": ["th", "er", "ing"]}
    rows = [(i, make(kinds[k]), k) for i, k in enumerate(list(kinds) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 3!", "bb"), (902, "", None)], "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs, language.fit(docs, F.col("doc_id") % 3 != 0)).collect()}
    assert all(found[i]["lang_pred"] == k and 0 <= found[i]["score"] <= 1 for i, _, k in rows if i % 3 == 0)
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}


def test_quality_held_out(spark):
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(40))
    bad = lambda: " ".join(w.upper() + "!!" for w in good().split()) if rng.random() < 0.5 else "ab " * 60
    rows = [(i, bad() if i % 4 == 0 else good(), int(i % 4 != 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(7, None), (None, 1)], "doc_id bigint, quality int")
    docs = _docs(spark, [(i, t) for i, t, _ in rows] + [(990, None), (991, "")])
    weights = quality_classifier.fit(docs, labels, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, weights).collect()}
    held_out = [(found[i] >= 0.3) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.97 and found[990] == found[991] == 0.0


def test_empty_tables(spark):
    none = _docs(spark, [])
    tokenizers = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        phrase_index.contamination(none, items),
        phrase_index.contamination(none, spark.createDataFrame([(1, "a b")], "item_id bigint, text string")),
        minhash.near_duplicates(none),
        line_dedup.drop_repeated_lines(none),
        quality_rules.quality_rules(none),
        sharding.balanced_shards(none),
        token_counts.count_tokens(none, f"{tokenizers}/piece_bpe_32k.model"),
        packing.pack(packing.pieces(none, f"{tokenizers}/byte_bpe_50k.json", 64), 64),
        backoff_model.score(none, F.lit(True))[0],
        language.identify(none, language.fit(none, F.lit(True))),
        quality_classifier.score_quality(none, quality_classifier.fit(none, labels, F.lit(True))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
