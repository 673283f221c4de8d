"""Collocations against a plain count of all phrases as text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cityair.llm.collocations import collocations


def plain(rows, longest=3, least=10, top=2000, percent=50):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und" if lang != "" else ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        taken = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in taken.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in taken.items())
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def documents(rng):
    words = [*"abcdefgh", "é", "über", "ß", "X", "new", "york", "times", "\x1cq"]
    rows = [(None, None, None), (None, "", ""), (7, "a b " * 30, None), (7, "c d\t" * 30, "en"), (8, "the end " * 3000, "en"), (8, "the end " * 3000, "en")]
    for i in range(300):
        text = " ".join(rng.choice(["New York Times", "new york", *words]) for _ in range(rng.randrange(60)))
        rows.append((i, re.sub(" ", lambda m: rng.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ","]), text), rng.choice(["en", "en", "de", None, ""])))
    return rows


@pytest.mark.parametrize("settings", [{}, {"bits": 5}, {"longest": 4, "least": 3, "top": 40}])
def test_phrases_match_a_plain_count(spark, settings):
    rows = documents(random.Random(3))
    # With five bits, almost every fingerprint is shared by many phrases.
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, phrase string").repartition(5)
    got = sorted(map(tuple, collocations(table, **settings).collect()))
    want = plain(rows, **{k: v for k, v in settings.items() if k != "bits"})
    assert got == want and len(got) > 50


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations(table).count() == 0
    assert collocations(spark.createDataFrame([(1, "one two. three", "en")], table.schema)).count() == 0
