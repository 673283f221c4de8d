"""Filter figures against documents sent through the filters one by one, in every order."""

import random
import re
from collections import Counter
from itertools import permutations

from cityair.llm.filter_audit import audit_filters


def plain(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in labels if toxic == 1 and i is not None}
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    docs = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and smallest[text] < i}
        docs.append((lang or "", i, {f for f in fails if fails[f]}))
    out, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            everything = list(left)
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                failing = [d for d in everything if f in d[2]]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[2] == {f} for d in failing),
                                                   sum(d[1] in good for d in gone), sum(d[1] in toxic for d in gone)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_figures_match_documents_filtered_one_by_one(spark):
    rng = random.Random(6)
    texts = [None, "", "a b", "a b", "A B C", "x | y", " ".join(map(str, range(250))), " ".join(map(str, range(250))) + " #", "same " * 300, "É" * 30 + "A", "\x1c " * 210, "word " * 100_000]
    rows = [(i if i % 17 else None, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(400)]
    rows += [(rows[5][0], rows[5][1], "en"), (3, "a b", "en"), (3, "a b", "en"), (3, "other", "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 380, 2)] + [(None, 1, 1), (4, 1, 0)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, part string, n string").repartition(5)
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert got == plain(rows, labels) and len(got) == 3 * 600


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
