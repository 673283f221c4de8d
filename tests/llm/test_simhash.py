"""SimHash groups against all pairs, and components against a plain search."""

import random

import numpy as np
import pytest
import xxhash

from cityair.llm.components import connected_components
from cityair.llm.simhash import filed, fingerprint, near_duplicates, spanning_links


def plain_fingerprint(words, size=3):
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "Two Words", "two words", "É é"]
    for _ in range(60):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(3, 150))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words).upper())
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint long")
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(rows).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = [plain_fingerprint((t or "").translate(lower).split()) for t in texts]
    want = plain_groups(prints, 3)
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, want))}
    assert len(set(want)) < len(set(prints))


@pytest.mark.parametrize(("bits", "segments"), [(3, 2), (3, 4), (1, 2)])
def test_close_fingerprints_share_a_slot(spark, bits, segments):
    rng = random.Random(bits)
    pairs = []
    for _ in range(100):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), bits):
            b ^= 1 << bit
        pairs.append((a, b))
    signed = [int(np.uint64(x).view(np.int64)) for pair in pairs for x in pair]
    rows = filed(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), bits, segments).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["fingerprint"], set()).add(r["slot"])
    assert all(slots[a] & slots[b] for a, b in zip(signed[::2], signed[1::2]))


def test_spanning_links_keep_groups_whole():
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = [base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(8)) for _ in range(200)]
    links = spanning_links(np.array(prints, np.uint64), 3)
    assert len(links) < len(set(prints))
    assert all((int(a) ^ int(b)).bit_count() <= 3 for a, b in links)
    assert len(set(prints)) - len(links) == len(set(plain_groups(sorted(set(prints)), 3)))


def test_components_of_a_long_path_and_rows_without_ids(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
    rows = spark.createDataFrame([(None, "a b c"), (None, "x y z"), (5, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(rows).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_fingerprint_of_few_words():
    assert fingerprint(b" \t", 3) == 0
    assert fingerprint(b"one two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
