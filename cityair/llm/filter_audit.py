"""How document filters overlap: what each removes, wastes or alone catches, in every order of applying them.

A document goes at its first failing filter, so an order is fully described by which filters
fail together. Documents are counted by those patterns; a part of the collection has one small matrix of them. Its
min-plus product with the filters' positions in all orders gives the step at which each pattern goes, and
counts scattered to these steps give all figures.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = "[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: F.Column) -> dict[str, F.Column]:
    """Filters on the text alone: A too short, B repeats its words, C too many capitals, D holds markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < FEWEST_WORDS, "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
            "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text), "D": text.rlike(MARKUP)}


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by `part` (their language) and the filters they fail: A to E, n, good and toxic.

    E fails texts that a document with a smaller id has too. Those are counted per text, language and labels, so that a text
    with very many copies is summed up before its rows meet.
    """
    text = F.coalesce("text", F.lit(""))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    filters = text_failures(text)
    marked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(name) for name, c in filters.items()])
    marked = marked.join(known, "doc_id", "left").fillna(False, ["is_good", "is_toxic"])
    kind = ["digest", "part", *filters, "is_good", "is_toxic"]
    texts = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    leads = F.coalesce(F.col("first") == F.min("first").over(Window.partitionBy("digest")), F.lit(False))
    originals = F.col("n_without_id") + F.when(leads, F.col("n_first")).otherwise(0)
    copies = F.array(F.struct(F.lit(False).alias("E"), F.col("originals").alias("m")), F.struct(F.lit(True).alias("E"), (F.col("n") - F.col("originals")).alias("m")))
    split = texts.withColumn("originals", originals).select("*", F.explode(copies).alias("e"))
    return split.where("e.m > 0").groupBy("part", *filters, F.col("e.E").alias("E")).agg(
        F.sum("e.m").alias("n"), F.sum(F.when(F.col("is_good"), F.col("e.m")).otherwise(0)).alias("good"), F.sum(F.when(F.col("is_toxic"), F.col("e.m")).otherwise(0)).alias("toxic"))


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """(pattern, order): at which step a pattern goes, counted from 0; the number of filters if it stays."""
    costs = np.where(fails, 0, fails.shape[1])
    return np.minimum((costs[:, None, :] + positions[None, :, :]).min(axis=2), fails.shape[1])


def audit_orders(filters: str):
    """Of one part's patterns: a row for each order of the filters and each step."""

    def run(patterns: pa.Table) -> pa.Table:
        fails = np.stack([patterns[f].to_numpy() for f in filters], axis=1).astype(bool)
        n, good, toxic = (patterns[c].to_numpy() for c in ("n", "good", "toxic"))
        orders = np.array(list(permutations(range(len(filters)))))
        positions = np.argsort(orders, axis=1)
        steps = removal_steps(fails, positions)

        def scattered(weights: np.ndarray) -> np.ndarray:
            out = np.zeros((len(orders), len(filters) + 1), np.int64)
            np.add.at(out, (np.arange(len(orders))[None, :], steps), weights[:, None])
            return out[:, :-1]

        removed = scattered(n)
        unique = fails[fails.sum(axis=1) == 1].T @ n[fails.sum(axis=1) == 1]
        shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)
        counts = [n.sum() - removed.cumsum(axis=1), removed, (fails.T @ n)[orders] - removed, unique[orders], scattered(good), scattered(toxic), shapley[orders]]
        names = ["".join(filters[f] for f in order) for order in orders]
        return pa.table({"part": pa.repeat(patterns["part"][0], orders.size), "filter_order": np.repeat(names, len(filters)),
                         "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)), **dict(zip(COUNTS, map(np.ravel, counts)))})

    return run


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters A to E and step: what the step's filter does there, as document counts.

    `kept` are left after the step and `removed` go in it. `redundant` fail its filter too but went earlier, `unique_fails` fail no other
    one. `good_lost` and `toxic_lost` count the removed that are labelled so. `shapley` sums what the filter removes over all orders.

    A null text is empty; documents without a language make up the part with an empty name. A missing id is neither smaller nor
    larger than another one, and rows with one id are no copies of each other. Labels repeated for an id count if any is 1. Texts of
    any length are judged whole. Other columns are ignored; an empty table gives an empty result.
    """
    patterns = failure_patterns(docs.select("doc_id", "text", "lang"), labels)
    return patterns.groupBy("part").applyInArrow(audit_orders("ABCDE"), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
