"""Nearest vectors by inner product, with a forest of sorted hash strings.

Vectors are dealt into shards. For each of several trees, a shard keeps its vectors sorted by a string of 64 bits, one for each of
the tree's random hyperplanes. A query descends to the longest prefix that it shares with a
vector in each tree. From there all trees ascend together, one bit at a time, and give more candidates,
until a vector as near as the query's k-th best would have been met with a set probability. Candidates are
compared by exact products.

To make largest inner products smallest angles, vectors get one more component that brings
all to the length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
TREES = 32
#: Chance that a vector as near as the k-th best found is a candidate; nearer ones have a higher one.
CONFIDENCE = 0.95
SHARD_ROWS = 20_000
#: Queries searched for in one pass over the vectors.
QUERIES_PER_PASS = 10_000


class HashForest:
    """The trees of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.level = np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - lengths**2, 0))]).astype(np.float32)
        self.planes = np.random.default_rng(seed).normal(size=(TREES, self.level.shape[1], BITS)).astype(np.float32)
        strings = self.strings(self.level)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of every vector in every tree (trees, vectors), first bit highest."""
        return np.stack([np.packbits(vectors @ p > 0, axis=1).view(">u8").ravel().astype(np.uint64) for p in self.planes])

    def sharing(self, strings: np.ndarray, bits: int) -> np.ndarray:
        """Indexes of the vectors that share a prefix of so many bits with a query in some tree."""
        if bits <= 0:
            return np.arange(len(self.ids))
        low = strings & ~np.uint64((1 << (BITS - bits)) - 1)
        high = low | np.uint64((1 << (BITS - bits)) - 1)
        seen = np.zeros(len(self.ids), bool)
        for tree, order, a, b in zip(self.sorted, self.order, low, high):
            seen[order[np.searchsorted(tree, a): np.searchsorted(tree, b, side="right")]] = True
        return np.flatnonzero(seen)

    def longest_prefix(self, strings: np.ndarray, k: int) -> int:
        """The most bits that a query shares with over k vectors in a row in some tree."""
        best, n = 0, len(self.ids)
        if n > k:
            for tree, string in zip(self.sorted, strings):
                at = int(np.searchsorted(tree, string))
                for other in (tree[max(0, at - k - 1)], tree[min(n - 1, at + k)]):
                    best = max(best, BITS - int(other ^ string).bit_length())
        return best

    def bits_needed(self, cosine: float) -> int:
        """The longest prefix that a vector at this cosine shares in some tree with the set probability."""
        same = 1 - np.arccos(np.clip(cosine, -1, 1 - 1e-9)) / np.pi
        return min(BITS, int(np.log(1 - (1 - CONFIDENCE) ** (1 / TREES)) / np.log(max(same, 1e-9))))

    def nearest(self, own: int, query: np.ndarray, strings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k nearest candidates other than the query's own id, nearest first, ties to smaller ids."""
        short, length = query.astype(np.float32), np.linalg.norm(query) * self.longest
        bits = self.longest_prefix(strings, k)
        while True:
            near = self.sharing(strings, bits)
            near = near[self.ids[near] != own]
            rough = self.level[near, :-1] @ short
            if bits <= 0:
                break
            if len(near) >= k:
                needed = self.bits_needed(np.partition(rough, -k)[-k] / length)
                if needed >= bits:
                    break
                bits = max(needed, bits - 4)  # the k-th best gets better on the way
            else:
                bits -= 1
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-4 * length]
        products = (self.vectors[near] * query).sum(axis=1)
        first = np.lexsort((self.ids[near], -products))[:k]
        return self.ids[near][first], products[first]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct (id, vector) rows without null, non-finite or only zero components."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null and size(vector) > 0")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(finite & F.exists("vector", lambda x: x != 0)).distinct()


def as_matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(n, -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query the k nearest vectors with other ids, or all if there are fewer.

    All vectors have one length. Rows that are null, all zero or hold null or non-finite components take no part;
    repeated rows count once. Equal products rank by id. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    # Of equal vectors, only the first k + 1 ids can be among k answers.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    asked = usable(queries, id_column, vector_column)
    n_queries, n_rows = asked.count(), vectors.count()
    shards = rows.repartition(-(-max(1, n_rows) // SHARD_ROWS), "id")

    def searching(ids: np.ndarray, block: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), as_matrix(b.column(1), b.num_rows)) for b in batches if b.num_rows]
            if not parts:
                return
            forest = HashForest(*(np.concatenate(x) for x in zip(*parts)))
            strings = forest.strings(np.column_stack([block, np.zeros(len(block))]).astype(np.float32))
            for i, (own, query) in enumerate(zip(ids, block)):
                near, products = forest.nearest(own, query, strings[:, i], k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), own)), pa.array(near), pa.array(products)], ["query_id", "id", "score"])

        return run

    found = spark.createDataFrame([], "query_id long, id long, score double")
    blocks = -(-n_queries // QUERIES_PER_PASS)
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        if len(block):
            search = searching(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()))
            found = found.union(shards.mapInArrow(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
