"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the text's
word shingles. Two fingerprints within `max_bits` differing bits agree in one of `segments`
stretches up to max_bits // segments bits, so each fingerprint is filed under every value
in that small Hamming ball around each of its segments, and only fingerprints filed together
are compared in full. Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.llm.components import connected_components
from cityair.llm.words import LOWER, small_batches, text_bytes
from cityair.sinks.scratch import save_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of the XXH64 hashes (seed 42) of all word shingles; fewer words make one shingle, none give zero."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint's 64 bits are kept in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = pa.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


def filed(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(slot, fingerprint): each fingerprint under the values near its segments.

    Of two segments that differ, the bits set in only one of them can be reached from the other
    side by setting bits alone once both start from their common part; so balls are made by
    clearing up to max_bits // segments set bits, which any two close segments share.
    """
    width = 64 // segments
    radius = max_bits // segments
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    segment = [F.shiftrightunsigned("fingerprint", width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]
    parts = prints.select("fingerprint", F.posexplode(F.array(*segment)).alias("number", "part"))
    balls = parts.select("fingerprint", "number", "part", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    near = balls.where(F.col("part").bitwiseAND(F.col("mask")) == F.col("mask"))
    return near.select(F.xxhash64("number", F.col("part").bitwiseXOR(F.col("mask"))).alias("slot"), "fingerprint")


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within `max_bits` of each other, at most one for each fingerprint.

    Each fingerprint reached is compared only with those not reached yet, so a tight group of
    near copies costs little more than a pass over it.
    """
    links, left = [], np.unique(prints)
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                links += [(one, other) for other in left[near]]
                waiting += list(left[near])
                left = left[~near]
    return links


def slot_links(max_bits: int):
    """Tasks that read (slot, fingerprint) rows sorted by slot and return links inside slots."""

    def of(slots: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
        starts = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1])))
        ends = np.append(starts[1:], len(slots))
        two = starts[ends - starts == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        links = list(zip(prints[two], prints[two + 1]))
        for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            links += spanning_links(prints[a:b], max_bits)
        return links

    def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last slot may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            slots, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if held and slots[-1] == held[0][0][-1] == slots[0]:
                held.append((slots, prints))
                continue
            slots, prints = (np.concatenate(x) for x in zip(*held, (slots, prints)))
            last = np.searchsorted(slots, slots[-1])
            held = [(slots[last:], prints[last:])]
            yield batch_of(of(slots[:last], prints[:last]) if last else [])
        if held:
            yield batch_of(of(*(np.concatenate(x) for x in zip(*held))))

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """One row per document: its id, `fingerprint` (64 bits in a long) and `component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked; `component_id` is
    the smallest id reachable over links. Null and empty texts have fingerprint zero and link like
    any other. Rows with a null id take part; ids that are all null give a null `component_id`.
    Other columns are ignored; an empty table gives an empty result.
    """
    marked = save_table(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    slots = filed(classes, max_bits, segments).repartition("slot").sortWithinPartitions("slot")
    links = slots.mapInArrow(slot_links(max_bits), "a long, b long").distinct()
    roots = connected_components(links)
    grouped = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    grouped = save_table(grouped, "fingerprint-groups")
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    component = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
