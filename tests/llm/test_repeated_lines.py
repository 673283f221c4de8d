"""Repeated lines against a plain walk over all of them, and lookups of lines that an index does not have."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from cityair.llm import repeated_lines
from cityair.llm.repeated_lines import LineIndex, build_index, drop_repeated_lines


def plain(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    order = lambda i: (i is None, i)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or order(i) == min(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_lines_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 50)
    monkeypatch.setattr(repeated_lines, "COPY_LOOKUPS", 100)
    rng = random.Random(4)
    common = ["All rights reserved.", "ALL RIGHTS reserved. ", "\t éééééééééé", "ééééééééé", "Short one", "- - - - - -", "", "\x1cseparator", "x" * 50]
    rows = [(None, None), (None, "All rights reserved."), (None, "only without an id"), (None, "only without an id"), (5, ""), (5, "same id, same line"),
            (5, "same id, same line\nsame id, same line"), (6, "same id, same line\r\n" * 3), (7, "long line " * 20_000 + "\n" + "row\n" * 50_000)]
    rows += [(i, "\n".join(rng.choice([*common, "All rights reserved.", f"line number {rng.randrange(900)}"]) for _ in range(rng.randrange(12)))) for i in range(400)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string").repartition(6)
    got = sorted(map(tuple, drop_repeated_lines(table).collect()), key=repr)
    assert got == plain(rows) and sum(r[2] for r in got) > 100


def test_index_finds_its_lines_only():
    rng = np.random.default_rng(2)
    keys = rng.integers(-1 << 63, 1 << 63, 3000)
    keys[:20] = keys[20:40]  # lines whose first 64 bits agree
    prints, n = rng.integers(-1 << 63, 1 << 63, 3000), np.arange(3000)
    built = build_index(pa.table({"shard": np.zeros(3000, np.int64), "key": keys, "print": prints, "n": n, "first": n}))
    index = LineIndex(built["index"][0].as_py())
    found = index.find(keys.view(np.uint64), prints.view(np.uint64))
    assert sorted(found) == list(range(3000)) and (index.counts[found] == n).all()
    assert (index.find(keys.view(np.uint64), prints.view(np.uint64) + np.uint64(1)) == -1).all()


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    one = spark.createDataFrame([(1, "short")], "doc_id int, text string")
    assert drop_repeated_lines(one).collect() == [(1, 1, 0, "short")]
