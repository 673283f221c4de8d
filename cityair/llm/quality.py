"""Text quality by the votes of the nearest labelled documents.

A text's terms are its pairs of neighbouring bytes, which show language, case, punctuation and
clutter, and words that follow themselves. A singular value decomposition of labelled texts
gives a latent space; there, every document is compared with all labelled ones by exact cosine products in blocks, and
the labels of the nearest vote with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityair.llm.sampling import sampled_ids
from cityair.llm.words import text_bytes

TERMS = 4096
#: Which of the terms each pair of bytes counts for.
PAIR_TERMS = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
#: A repeated word counts as much as so many pairs of bytes.
REPEAT_WEIGHT = 20
#: Labelled documents that shape the latent space and vote.
LABELLED = 4096
DIMENSIONS, NEIGHBOURS = 64, 15
BLOCK = 256


def term_vectors(texts: list[bytes]) -> np.ndarray:
    """A row of unit length for each text: roots of its terms' counts; zero for texts of under two bytes."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        data = np.frombuffer(text, np.uint8).astype(np.int32)
        if len(data) > 1:
            row += np.bincount(PAIR_TERMS[data[:-1] * 256 + data[1:]], minlength=TERMS)
            words = text.split()
            row[0] += REPEAT_WEIGHT * sum(map(eq, words, words[1:]))
    np.sqrt(out, out=out)
    return unit(out)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_space(terms: np.ndarray, dimensions: int, rounds: int = 6) -> np.ndarray:
    """The leading right singular vectors, as columns, by orthogonal iteration, which needs little memory."""
    space = np.random.default_rng(0).normal(size=(terms.shape[1], min(dimensions, len(terms)))).astype(np.float32)
    for _ in range(rounds):
        space = np.linalg.qr(terms.T @ (terms @ space))[0]
    return space


@dataclass(frozen=True)
class NeighbourVote:
    """The latent space, labelled documents in it as unit vectors, and their labels."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest; the overall share where nothing is similar."""
        similar = unit(term_vectors(texts) @ self.space) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weights = np.clip(np.take_along_axis(similar, near, axis=1), 0, 1).astype(float)
        total = weights.sum(axis=1)
        return np.where(total > 0, (weights * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9), self.labels.mean())


def fit_votes(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
              labelled: int = LABELLED, dimensions: int = DIMENSIONS) -> NeighbourVote:
    """A model from about `labelled` of the documents that have a label of 0 or 1."""
    labels = labels.where(F.col(label_column).isin(0, 1))
    ids = sampled_ids(labels, id_column, labelled)
    chosen = labels.join(F.broadcast(ids), id_column).groupBy(id_column).agg(F.max(label_column).alias("label"))
    texts = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in term_vectors(text_bytes(batch["text"])).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["label"].cast(pa.int32()), pa.array(rows, pa.binary())], ["hash", "label", "terms"])

    rows = texts.select(F.xxhash64(id_column, "text").alias("hash"), "label", "text").mapInArrow(run, "hash long, label int, terms binary").toPandas()
    if not len(rows):
        return NeighbourVote(np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))
    rows = rows.sort_values("hash")  # the order in which tasks end must not matter
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    space = latent_space(terms, dimensions)
    return NeighbourVote(space, unit(terms @ space), rows["label"].to_numpy(float))


def quality_score(text: Column, model: NeighbourVote) -> Column:
    """The model's score of each text."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        blocks = (text_bytes(column.slice(i, BLOCK)) for i in range(0, len(column), BLOCK))
        return pa.array(np.concatenate([*map(model.scores, blocks), []]))

    return scored(text)


def score_quality(docs: DataFrame, model: NeighbourVote, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and `score`, from 0 to 1, higher where label 1 is likelier.

    Null and empty texts get the share of label 1 among labelled documents. Rows repeated are scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(id_column, quality_score(F.col(text_column), model).alias("score"))
