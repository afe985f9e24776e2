"""Token alignment against whole texts encoded by the tokenizers' own libraries and aligned byte by byte."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import pytest

from starloom.llm.token_alignment import _lots, token_groups, with_link_figures

FILES = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up for the test: white space of all kinds, special strings, rare characters, letters that a tokenizer changes.
PIECES = ["the", "The quick", "naïve", "漢字", "😀", "<|endoftext|>", "</s>", "it's", "12345", "x=y;", " ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "ß" * 30, "..."]


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(8)
    texts = ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "\n", "a▁b", "zero\x00byte", "the the the", "word " * 5000, "unbroken" * 2000, "end \t", "line\r\n", "end\t \n"]
    return [*enumerate(texts), (3, texts[3]), (None, texts[4])]


def _byte_by_byte(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_tokens = Tokenizer.from_file(FILES[0])
    a_tokens.encode_special_tokens = True
    b_tokens = SentencePieceProcessor(model_file=FILES[1])
    with open(FILES[0].replace(".json", ".tiktoken"), "rb") as f:
        raw_a = {int(i): base64.b64decode(t) for t, i in map(bytes.split, f)}

    def raw_b(i):
        return bytes([int(b_tokens.id_to_piece(i)[3:5], 16)]) if b_tokens.is_byte(i) else b_tokens.id_to_piece(i).replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + text, add_special_tokens=False) if text else None
        b = b_tokens.encode(text) if text else []
        bytes_a = [raw_a[i] for i in a.ids] if a else []
        bytes_b = [raw_b(i) for i in b]
        if not text or not b"".join(bytes_a) == (" " + text).encode() == b"".join(bytes_b):
            aligned.append(None)
            continue
        owner_a = [k for k, t in enumerate(bytes_a) for _ in t]
        owner_b = [k for k, t in enumerate(bytes_b) for _ in t]
        links = [(a.ids[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))]
        cuts = [n for n in range(1, len(owner_a) + 1) if n == len(owner_a) or owner_a[n] != owner_a[n - 1] and owner_b[n] != owner_b[n - 1]]
        groups, start = [], 0
        for cut in cuts:
            ids = [",".join(str(ids[k]) for k in sorted(set(owner[start:cut]))) for ids, owner in ((a.ids, owner_a), (b, owner_b))]
            groups.append("|".join(ids))
            start = cut
        counts.update(links)
        aligned.append((";".join(groups), len(a.ids), len(b), len(groups), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return [
        ("", 0, 0, 0, 0, 0, 0) if x is None
        else (*x[:4], len(x[4]), sum(counts[p] for p in x[4]), sum(counts[p] == best[p[1]] for p in x[4]))
        for x in aligned
    ]


@pytest.mark.parametrize("frequent_pairs", [2_000_000, 40, 0])
def test_groups_and_counts(spark, frequent_pairs):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 7, "x", 1) for i, t in rows], "doc_id bigint, text string, _row int, links string, n_a int")
    found = with_link_figures(token_groups(docs, *FILES), *FILES, frequent_pairs=frequent_pairs).collect()
    want = Counter((i, *w) for (i, _), w in zip(rows, _byte_by_byte([t for _, t in rows]), strict=True))
    assert Counter(tuple(r) for r in found) == want


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert with_link_figures(token_groups(docs, *FILES), *FILES).collect() == []


def test_texts_are_handled_in_small_lots():
    texts = ["a" * 100_000, None, "b" * 900_000, *["c" * 50_000] * 30]
    lots = [texts[lot] for lot in _lots(texts)]
    assert [t for lot in lots for t in lot] == texts
    assert all(sum(len(t or "") for t in lot) <= 500_000 for lot in lots if len([t for t in lot if t]) > 1)
