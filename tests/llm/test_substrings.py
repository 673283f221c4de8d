"""Repeated passages against a plain count of all word windows."""

import random
import re
from collections import Counter

import pytest

from cityair.llm import substrings
from cityair.llm.substrings import remove_repeated

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, size):
    words = [SPACE.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("range_bytes", [substrings.RANGE_TEXT_BYTES, 1000])
def test_repeated_passages_match_a_plain_count(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(substrings, "RANGE_TEXT_BYTES", range_bytes)
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", "one", " a\x1cb \t\n c", " ".join(["again"] * 50), " ".join(["again"] * 7)]
    for i in range(300):
        words = [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(rng.randrange(200))]
        if i % 3 == 0:
            at, a = rng.randrange(len(words) + 1), rng.randrange(30)
            words[at:at] = passage[a:a + rng.randrange(60)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[20:40]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(7)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated(rows, size=10).collect()}
    want = dict(enumerate(plain(texts, 10)))
    assert got == want
    assert any(0 < removed < n for n, removed, _ in want.values())


def test_whole_rows_repeated_and_empty_table(spark):
    text = " ".join(map(str, range(12)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "other words"), (2, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated(rows, size=10).collect()) == [(0, 0), (1, 12), (1, 12), (2, 0)]
    assert remove_repeated(rows.limit(0)).count() == 0
