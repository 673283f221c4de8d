"""Removal of word passages that occur more than once in a document collection.

Every window of `size` consecutive words gets a Rabin-Karp hash. Hashes are counted over the
whole collection; the words of windows that occur twice or more are removed, and overlapping
windows merge into maximal intervals.

A row per window would move far more bytes than the texts hold, so windows travel packed:
each task hashes a chunk of documents, sorts the hashes and sends one block of bytes for
each of the ranges into which the hash space is split. The number of ranges grows with the
texts, so that a range always fits into a task. A window that repeats inside a chunk is sent once, so a passage that a third of all documents share costs one entry a chunk and
not one a document. 64-bit hashes tell windows apart; among n windows, one is taken for
another with a chance of about n / 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.llm.words import NOT_SPACE, chunks, hashed_words, text_bytes

WINDOW_WORDS = 35
#: Text whose windows make up one range of hashes. A range is sorted in one task's memory, in about ten times as many bytes.
RANGE_TEXT_BYTES = 32_000_000


def packed(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second ones and so on, which compress well when sorted."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


BLOCKS = pa.schema([("range", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("words", pa.binary()),
                    ("documents", pa.binary())])
FOUND = pa.schema([("chunk", pa.int64()), ("words", pa.binary()), ("documents", pa.binary())])
SPANS = pa.schema([("document", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])


def window_blocks(size: int, ranges: int):
    """Tasks that turn (document key, text) rows into blocks of window hashes by hash range.

    `words` holds 1 + the index of a window's first word in its chunk, or 0 where the window is
    already known to repeat. One more block a chunk, with `documents`, says which words are whose
    and which windows repeat inside the chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), text_bytes(batch.column(1))
            for part in chunks(texts):
                words = hashed_words(texts[part], NOT_SPACE)
                starts, hashes = words.windows(size)
                order = np.argsort(hashes)
                starts, hashes = starts[order], hashes[order]
                new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
                times = np.diff(np.append(new, len(hashes)))
                repeated = starts[np.repeat(times > 1, times)]
                places = np.where(times > 1, 0, starts[new] + 1).astype(np.uint32)
                hashes = hashes[new]
                cuts = np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1))
                rows = [{"range": r, "chunk": chunk, "hashes": packed(hashes[a:b]), "words": packed(places[a:b])}
                        for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                owners = np.stack([keys[part], words.bounds[:-1], words.bounds[1:]]).astype(np.int64)
                rows.append({"range": chunk % ranges, "chunk": chunk, "words": packed(repeated.astype(np.uint32) + np.uint32(1)),
                             "documents": owners.tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema=BLOCKS)
                chunk += 1

    return run


def repeated_windows(blocks: pa.Table) -> pa.Table:
    """Of one hash range: the windows whose hash came more than once, by chunk."""
    described = blocks.filter(blocks["documents"].is_valid()).select(FOUND.names)
    sent = blocks.filter(blocks["documents"].is_null())
    if not len(sent):
        return described
    places = [unpacked(w, np.uint32) for w in sent["words"].to_pylist()]
    hashes = np.concatenate([unpacked(h, np.uint64) for h in sent["hashes"].to_pylist()])
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    rows, at = [], 0
    for chunk, words in zip(sent["chunk"].to_pylist(), places):
        hit = words[again[at: at + len(words)] & (words > 0)]
        at += len(words)
        if len(hit):
            rows.append({"chunk": chunk, "words": packed(hit)})
    return pa.concat_tables([described, pa.Table.from_pylist(rows, schema=FOUND).cast(described.schema)])


def document_spans(size: int):
    """Of one chunk: maximal intervals of repeated words for each document that has any."""

    def run(found: pa.Table) -> pa.Table:
        starts = np.unique(np.concatenate([unpacked(w, np.uint32) for w in found["words"].to_pylist()]).astype(np.int64)) - 1
        owners = next(d for d in found["documents"].to_pylist() if d is not None)
        keys, first, last = np.frombuffer(owners, np.int64).reshape(3, -1)
        rows = []
        for key, a, b in zip(keys, first, last):
            own = starts[np.searchsorted(starts, a): np.searchsorted(starts, b)] - a
            if len(own):
                gap = np.flatnonzero(own[1:] > own[:-1] + size)
                rows.append({"document": int(key), "starts": own[np.append(0, gap + 1)], "ends": own[np.append(gap, len(own) - 1)] + size})
        return pa.Table.from_pylist(rows, schema=SPANS)

    return run


def repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(document, starts, ends): word intervals, end exclusive, of (document key, text) rows that occur elsewhere too."""
    size_of_texts = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    ranges = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size_of_texts // RANGE_TEXT_BYTES)
    blocks = docs.mapInArrow(window_blocks(size, ranges), "range int, chunk long, hashes binary, words binary, documents binary")
    found = blocks.groupBy("range").applyInArrow(repeated_windows, "chunk long, words binary, documents binary")
    return found.groupBy("chunk").applyInArrow(document_spans(size), "document long, starts array<int>, ends array<int>")


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (..., text, starts, ends): the text without those words, the rest joined by single spaces."""
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, starts, ends in zip(text_bytes(batch["text"]), batch["starts"].to_pylist(), batch["ends"].to_pylist()):
            words = text.split()
            n_words.append(len(words))
            for a, b in zip(reversed(starts or []), reversed(ends or [])):
                del words[a:b]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        rest = [batch.column(c) for c in range(batch.num_columns - 3)]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         [*batch.schema.names[:-3], "n_words", "n_removed", "kept"])


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its id, `n_words`, `n_removed` and `kept`, the words left, joined by single spaces.

    A word goes if a window of `size` words that covers it starts anywhere else, in the same
    document too; all windows are judged on the input. Null and empty texts have no words, and
    a text shorter than a window loses none. Rows repeated exactly are repeats of each other.
    Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("document", F.xxhash64("id", "text"))
    # Rows with one key have one text, hence the same intervals.
    spans = repeated_spans(docs.select("document", "text"), size).groupBy("document").agg(
        F.first("starts").alias("starts"), F.first("ends").alias("ends"))
    joined = docs.join(spans, "document", "left").select("id", "text", "starts", "ends")
    kind = docs.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut_words, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_column)
