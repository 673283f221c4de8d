"""Removal of lines that several documents have, such as menus, notices and signatures.

Lines are told apart by 128-bit hashes. A table of all distinct lines is cut into shards, and each shard
gets a minimal perfect hash: bit maps that give each of its lines a place of its own in short arrays, of fingerprints,
of document counts and of the smallest document ids. Documents send the hashes of their lines
to the shards and look them up there; no table of lines is joined. A shard with very common lines
is copied, so that several tasks answer for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.llm.words import LOWER, mix, small_batches, text_bytes
from cityair.sinks.scratch import save_table

#: Distinct lines of a shard, and lookups that one copy of a shard answers, on average.
SHARD_LINES = 20_000
COPY_LOOKUPS = 60_000
#: The last id of all; documents without an id count as one that has it.
NO_ID = (1 << 63) - 1
INDEX = "index struct<sizes:binary,bits:binary,prints:binary,counts:binary,firsts:binary>"


def line_keys(text: bytes) -> list[bytes]:
    """Each line without white space around it, with A-Z in lower case."""
    return [line.strip() for line in text.translate(LOWER).split(b"\n")]


def is_long(key: bytes, least: int) -> bool:
    return len(key) >= 4 * least or len(key) >= least and len(key.decode()) >= least


def hash_lines(least: int):
    """Tasks that turn (document, text) rows into (key, print, document), one for each long line that differs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, times = [], []
            for text in text_bytes(batch.column(1)):
                own = {xxhash.xxh3_128_digest(key) for key in line_keys(text) if is_long(key, least)}
                digests += own
                times.append(len(own))
            key, check = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(key.copy()), pa.array(check.copy()), pa.array(np.repeat(batch.column(0).to_numpy(), times))],
                                             ["key", "print", "document"])

    return run


def places(keys: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(prints + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build_index(lines: pa.Table) -> pa.Table:
    """Of one shard: the minimal perfect hash of its lines, and their arrays in its order.

    On each level, lines that are alone in their place of a bit map stay there; the others go on to the next level.
    A line's index is the number of bits set before its own.
    """
    keys, prints = (lines[c].to_numpy().view(np.uint64) for c in ("key", "print"))
    left, maps, order = np.arange(len(keys)), [], []
    while len(left):
        at = places(keys[left], prints[left], len(maps), 2 * len(left))
        times = np.bincount(at, minlength=2 * len(left))
        alone = times[at] == 1
        maps.append(times == 1)
        order.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    order = np.concatenate(order)
    arrays = {"sizes": np.array([len(m) for m in maps]), "bits": np.packbits(np.concatenate(maps)), "prints": prints[order],
              "counts": lines["n"].to_numpy()[order], "firsts": lines["first"].to_numpy()[order]}
    index = pa.StructArray.from_arrays([pa.array([a.tobytes()]) for a in arrays.values()], list(arrays))
    return pa.table({"shard": lines["shard"][:1], "lookups": [int(arrays["counts"].sum())], "index": index})


class LineIndex:
    """A shard's index, ready for lookups."""

    def __init__(self, stored: dict[str, bytes]):
        self.sizes = np.frombuffer(stored["sizes"], np.int64)
        self.bits = np.unpackbits(np.frombuffer(stored["bits"], np.uint8), count=int(self.sizes.sum())).astype(bool)
        self.ranks = np.cumsum(self.bits) - 1
        self.prints = np.frombuffer(stored["prints"], np.uint64)
        self.counts, self.firsts = (np.frombuffer(stored[c], np.int64) for c in ("counts", "firsts"))

    def find(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The index of each line in the arrays; -1 for lines that the shard does not have."""
        found, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = offset + places(keys[left], prints[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.ranks[at[hit]]
            left, offset = left[~hit], offset + size
        return np.where(self.prints[found] == prints, found, -1)


def look_up(least: int):
    """Tasks that answer (key, print, document, index) rows, a shard's index before its lookups, with the lines to drop."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            stored = batch.column("index")
            turns = np.flatnonzero(stored.is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([-1, *turns], [*turns, batch.num_rows]):
                if start >= 0:
                    index = LineIndex(stored[start].as_py())
                asked = batch.slice(start + 1, end - start - 1)
                if asked.num_rows:
                    keys, prints, documents = (asked.column(c).to_numpy() for c in ("key", "print", "document"))
                    at = index.find(keys.view(np.uint64), prints.view(np.uint64))
                    drop = (at >= 0) & (index.counts[at] >= least) & (documents > index.firsts[at])
                    yield pa.RecordBatch.from_arrays([pa.array(documents[drop]), pa.array(keys[drop])], ["document", "key"])

    return run


def cut_lines(least: int):
    """Tasks that take the lines with the listed keys out of (id, text, keys) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_lines, n_dropped, kept = [], [], []
            for text, dropped in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                lines = text.split(b"\n")
                n_lines.append(len(lines))
                if dropped:
                    dropped = {key.to_bytes(8, "little", signed=True) for key in dropped}
                    lines = [line for line, key in zip(lines, line_keys(text)) if not (is_long(key, least) and xxhash.xxh3_128_digest(key)[:8] in dropped)]
                n_dropped.append(n_lines[-1] - len(lines))
                kept.append(b"\n".join(lines))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["id", "n_lines", "n_dropped", "kept"])

    return run


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_characters: int = 10, least_documents: int = 2) -> DataFrame:
    """One row per document: its id, `n_lines`, `n_dropped` and `kept`, the lines left, joined by line breaks.

    Lines that are equal but for white space around them and the case of A-Z are one line. Lines of `least_characters`
    or more that `least_documents` or more rows have stay only in the document with the smallest id that has them, there
    each time; all other lines stay as they are. Null and empty texts are one empty line.

    Ids are whole numbers. Rows with one id are one document, and so are those without, which come last. Very long texts are
    worked on whole. Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("document"))
    lines = docs.select("document", "text").mapInArrow(hash_lines(least_characters), "key long, print long, document long")
    distinct = save_table(lines.groupBy("key", "print").agg(F.min("document").alias("first"), F.count("*").alias("n")), "distinct-lines")
    shard = F.pmod("key", F.lit(1 + distinct.count() // SHARD_LINES)).alias("shard")
    built = distinct.select("*", shard).groupBy("shard").applyInArrow(build_index, f"shard long, lookups long, {INDEX}")
    index = save_table(built.select("*", (1 + F.floor(F.col("lookups") / COPY_LOOKUPS)).cast("int").alias("copies")), "line-index")
    copies = index.select("shard", "index", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    asked = lines.select("*", shard).join(index.select("shard", "copies"), "shard").select(
        "shard", "key", "print", "document", F.pmod(F.xxhash64("document"), "copies").cast("int").alias("copy"))
    answered = asked.unionByName(copies, allowMissingColumns=True).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "document")
    drop = answered.select("key", "print", "document", "index").mapInArrow(look_up(least_documents), "document long, key long")
    dropped = save_table(drop.groupBy("document").agg(F.collect_set("key").alias("keys")), "dropped-lines")
    kind = docs.schema["id"].dataType.simpleString()
    cut = docs.join(dropped, "document", "left").select("id", "text", "keys").mapInArrow(cut_lines(least_characters), f"id {kind}, n_lines long, n_dropped long, kept string")
    return cut.withColumnRenamed("id", id_column)
