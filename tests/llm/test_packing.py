"""Packed pieces put together again give every document's tokens, within all limits."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cityair.llm import packing
from cityair.llm.packing import Limits, WordTokenizer, pack, pack_documents, tokenize

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "It's  40km away,\n\tisn't IT? ", "a\x1cb  c", "İstanbul ΣΣ é ́x", "x <|endoftext|>y <|ENDOFTEXT|>", "!!! ... ###", "中文 \U0001f600", "w" * 3000, "a\x01b \x01 c"]


def test_tokens_of_words_are_those_of_the_text():
    plain = Tokenizer.from_file(PATH)
    got = WordTokenizer(PATH)([t.encode() for t in ODD])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in ODD]


def test_words_are_known_with_and_without_punctuation():
    plain, words = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    texts = ["rain. rain, (rain) rain?! it's; x.y.z", "<|endoftext|>. don't!ever 3.5, e.g.: a...b é. n\u0303! a.\u0338b"]
    got = words([t.encode() for t in texts])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert b"rain" in words.known and b"rain." not in words.known


def test_text_without_spaces_is_forgotten_by_its_bytes(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_BYTES", 20_000)
    rng = random.Random(8)
    texts = ["".join(rng.choice("空气质量天城市风雨") for _ in range(500)) for _ in range(60)]
    plain, words = Tokenizer.from_file(PATH), WordTokenizer(PATH)
    for text in texts + texts[-3:]:
        assert np.frombuffer(words([text.encode()])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        held = sum(len(k) + len(v) for part in (words.known, words.older) for k, v in part.items())
        assert held < 2 * 20_000 + 10_000


def test_round_trip_and_little_padding(spark):
    rng = random.Random(4)
    texts = [None, *ODD] + [" ".join(rng.choice(["the", "air", "42", "rain,", "naïve"]) for _ in range(rng.choice([3, 50, 400, 3000]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens long").repartition(3)
    plain = Tokenizer.from_file(PATH)
    rows = pack_documents(docs, PATH).collect()
    got, used = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["tokens"]) == 4 * r["length"] > 0
        got[r["doc_id"]].append((r["start"], r["doc_tokens"], r["tokens"]))
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(got[i])
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p[1] for p in pieces} == {len(ids)}
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[2]) // 4 for p in pieces])[:-1].tolist()
    padded = total = 0
    for parts in used.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist() and size <= 2048 and len(parts) <= 64
        total += size
        padded += 0 if size & (size - 1) == 0 else 2048 - size
    assert padded < 0.01 * total


def test_all_limits_hold(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        n = rng.randrange(1, 90)
        rows.append((i, np.arange(n, dtype="<u4").tobytes(), rng.randrange(n + 1)))
    limits = Limits(tokens=64, segments=3, loss_tokens=20)
    prompts = {i: p for i, _, p in rows}
    pieces = pack(spark.createDataFrame(rows, "id long, tokens binary, prompt long").repartition(2), limits).collect()
    used = defaultdict(lambda: [0, 0, 0])
    for r in pieces:
        loss = max(0, r["start"] + r["length"] - max(r["start"], prompts[r["doc_id"]]))
        used[r["sequence_id"]] = [a + b for a, b in zip(used[r["sequence_id"]], (r["length"], 1, loss))]
    assert all(t <= 64 and s <= 3 and x <= 20 for t, s, x in used.values())
    assert sum(t for t, _, _ in used.values()) == sum(len(t) // 4 for _, t, _ in rows)
    assert pack(spark.createDataFrame([], "id long, tokens binary, prompt long")).count() == 0


def test_prompts_bear_no_loss(spark):
    # Instructions and replies made up for the test.
    rows = [(i, "rain " * (i % 7), "say what the air is like today " * (i % 4) if i % 5 else None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, question string").repartition(2)
    plain = Tokenizer.from_file(PATH)
    ids = lambda text: plain.encode(text or "", add_special_tokens=False).ids
    got = {r["id"]: (np.frombuffer(r["tokens"], "<u4").tolist(), r["prompt"]) for r in tokenize(docs, PATH, prompt_column="question").collect()}
    assert got == {i: ([*ids((question or "").strip()), *ids(text.strip()), 1], len(ids((question or "").strip()))) for i, text, question in rows}
    used = defaultdict(lambda: [0, 0])
    for r in pack_documents(docs, PATH, Limits(tokens=64, segments=64, loss_tokens=10), prompt_column="question").collect():
        loss = max(0, r["start"] + r["length"] - max(r["start"], got[r["doc_id"]][1]))
        used[r["sequence_id"]] = [a + b for a, b in zip(used[r["sequence_id"]], (r["length"], loss))]
    assert sum(n for n, _ in used.values()) == sum(len(tokens) for tokens, _ in got.values())
    assert max(loss for _, loss in used.values()) == 10
