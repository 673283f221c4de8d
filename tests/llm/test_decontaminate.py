"""Benchmark matches against a plain search for every window."""

import random
import re

from cityair.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, size):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(str(item_id))
    return len(own), len(hit), sorted(ids - {"None"})


def test_matches_a_plain_search(spark):
    rng = random.Random(2)
    pick = lambda n: " ".join(rng.choice(["The", "of", "É1", f"w{rng.randrange(60)}"]) for _ in range(n))
    items = [(i, pick(rng.randrange(5, 40))) for i in range(12)]
    items += [(20, "Single"), (21, None), (22, " -- "), (23, "two words"), (23, "two words"), (None, "left alone"), (24, "the the the the the the the the the the the")]
    texts = [None, "", "single", "TWO, words! two-words", "left alone", "the " * 30]
    for _ in range(150):
        item = rng.choice(items[:12])[1].split()
        a = rng.randrange(len(item))
        texts.append(f"{pick(rng.randrange(30))}, {'  '.join(item[a:a + rng.randrange(25)]).upper()}. {pick(rng.randrange(30))}")
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id string, n_words long")
    bench = spark.createDataFrame([(*x, 0) for x in items], "item_id long, text string, doc_id long")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, bench, size=6).collect()}
    lowered = [(i, t) for i, t in items]
    want = {i: plain(t, lowered, 6) for i, t in enumerate(texts)}
    assert {i: want[i] for i in want if want[i] != got[i]} == {i: got[i] for i in want if want[i] != got[i]}
    assert sum(1 for _, hit, _ in want.values() if hit) > 20


def test_near_matches_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "alpha beta extra gamma delta"), (1, "alpha beta extra gamma delta"), (2, "alpha beta gamma delta")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string")
    rows = contamination(docs, bench, size=4, slop=2).collect()
    assert sorted((r["doc_id"], r["n_hit"], r["items"]) for r in rows) == [(1, 0, []), (1, 0, []), (2, 4, ["7"])]
    spread = spark.createDataFrame([(8, "delta alpha")], "item_id long, text string")
    near = contamination(spark.createDataFrame([(1, "delta or alpha"), (2, "alpha")], "doc_id long, text string"), spread, slop=1).collect()
    assert sorted((r["doc_id"], r["items"], r["near_items"]) for r in near) == [(1, [], ["8"]), (2, [], [])]
    assert contamination(docs.limit(0), bench).count() == 0
    assert {r["n_hit"] for r in contamination(docs, bench.limit(0)).collect()} == {0}


def test_near_matches_need_all_words_of_a_window(spark):
    texts = ["alpha or or delta", "alpha or delta", "beta gamma beta gamma beta gamma beta", "so alpha beta or gamma delta", "alpha gamma beta delta"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id long, text string")
    near = {r["doc_id"]: r["near_items"] for r in contamination(docs, bench, size=4, slop=1).collect()}
    assert near == {0: [], 1: [], 2: [], 3: ["7"], 4: ["7"]}
