"""Phrases whose words keep company: collocations of each language, scored over a whole collection.

Counting every phrase as text would move several times the collection. Here tasks hash the phrases
of a chunk of documents with prefix polynomials (Rabin-Karp) and send sorted fingerprints, compressed by
hash range, with a count and a pointer to a document that has the phrase. Ranges add up the counts.
Only phrases that prove frequent are then read from the documents pointed to.

Phrases can share a fingerprint. A second hash of their words, which also holds the number of
words, keeps their counts apart, and the words read from the document are hashed again, so that a count goes to the
phrase it belongs to. The two hashes have 85 bits together; words are told apart by 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.llm.substrings import packed, unpacked
from cityair.llm.words import BYTE_CODES, LOWER, chunks, mix, rolling, small_batches, text_bytes
from cityair.sinks.scratch import save_table

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BETWEEN_WORDS = BREAKS | np.isin(np.arange(256), list(b" \t"))
#: Text hashed at once, and text whose fingerprints one hash range holds on average.
CHUNK_BYTES = 3_000_000
RANGE_BYTES = 4_000_000
#: The low bits of a phrase's second hash, of 24 bits, that hold its number of words.
SIZE_BITS = 3
RANK_PIECES = 64
#: Stands for a missing document id.
NO_ID = -(1 << 63)


@dataclass
class Words:
    """Words of several texts: their bytes' places, hashes, piece of text, language salt and text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    salts: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    others: np.ndarray

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of `size` words within one piece."""
        first = np.arange(max(0, len(self.starts) - size + 1))
        return first[self.pieces[first] == self.pieces[first + size - 1]]

    def fingerprints(self, first: np.ndarray, size: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Both hashes of the phrases that start at these words, in their languages; of `size` 0, of the language alone."""
        prints = mix(rolling(self.hashes, first, first + size) ^ self.salts[first])
        checks = mix(rolling(self.others, first, first + size) + self.salts[first]) >> np.uint64(40 + SIZE_BITS)
        return prints >> np.uint64(64 - bits), (checks << np.uint64(SIZE_BITS) | np.uint64(size)).astype(np.uint32)


def words_of(texts: list[bytes], salts: np.ndarray) -> Words:
    data = np.frombuffer((b"\n".join(texts) + b"\n").translate(LOWER), np.uint8)
    inside = np.concatenate(([False], ~BETWEEN_WORDS[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    owners = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    hashes = rolling(BYTE_CODES[data], starts, ends)
    return Words(data, starts, ends, np.cumsum(BREAKS[data], dtype=np.int64)[starts], salts[owners], owners, hashes, mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))


def squeezed(prints: np.ndarray, checks: np.ndarray, n: np.ndarray, documents: np.ndarray) -> bytes:
    """Sorted fingerprints, as the gaps between them, and what belongs to each, compressed together."""
    return zstandard.compress(b"".join(map(packed, (np.diff(prints, prepend=np.uint64(0)), checks, n, documents))), 1)


def restored(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(block)
    m = len(data) // 24
    gaps, checks, n, documents = (unpacked(data[a * m:b * m], kind) for a, b, kind in ((0, 8, np.uint64), (8, 12, np.uint32), (12, 16, np.uint32), (16, 24, np.int64)))
    return np.cumsum(gaps, dtype=np.uint64), checks, n, documents


def count_phrases(longest: int, ranges: int, bits: int):
    """Tasks that turn (document, salt, text) rows into packed fingerprints by hash range, each phrase once a chunk.

    The phrase of no words counts the words of a language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, salts, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), text_bytes(batch.column(2))
            for part in chunks(texts, CHUNK_BYTES):
                words = words_of(texts[part], salts[part])
                if not len(words.starts):
                    continue
                _, language, n_words = np.unique(words.salts, return_index=True, return_counts=True)
                first = [language, *(words.phrases(size) for size in range(1, longest + 1))]
                prints, checks = map(np.concatenate, zip(*(words.fingerprints(f, size, bits) for size, f in enumerate(first))))
                first = np.concatenate(first)
                n = np.ones(len(first), np.uint32)
                n[:len(language)] = n_words
                prints, checks, n, documents = added_up(prints, checks, n, ids[part][words.owners[first]])
                spread = mix(prints) if bits < 64 else prints
                order = np.argsort(spread, kind="stable") if bits < 64 else slice(None)
                cuts = np.searchsorted(((spread[order] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1))
                columns = [c[order] for c in (prints, checks, n, documents)]
                held = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array([r for r, _, _ in held], pa.int32()), pa.array([squeezed(*(c[a:b] for c in columns)) for _, a, b in held], pa.binary())],
                                                 ["range", "phrases"])

    return run


def added_up(prints: np.ndarray, checks: np.ndarray, n: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of hashes, sorted, with the sum of its counts and its smallest `where`."""
    order = np.argsort(prints, kind="stable")
    same = prints[order[1:]] == prints[order[:-1]]
    if (checks[order[1:]] != checks[order[:-1]])[same].any():  # phrases that share a fingerprint
        order = np.lexsort((checks, prints))
        same = (prints[order[1:]] == prints[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    new = np.flatnonzero(np.concatenate(([True], ~same)))
    return prints[order[new]], checks[order[new]], np.add.reduceat(n[order], new, dtype=n.dtype), np.minimum.reduceat(where[order], new)


def frequent_phrases(least: int):
    """Of one hash range: fingerprints counted `least` times or more, each with a document that has it."""

    def run(blocks: pa.Table) -> pa.Table:
        prints, checks, n, documents = map(np.concatenate, zip(*(restored(b.as_py()) for b in blocks["phrases"])))
        prints, checks, n, documents = added_up(prints, checks, n.astype(np.int64), documents)
        often = n >= least
        return pa.table({"print": prints[often].view(np.int64), "check": checks[often].view(np.int32), "n": n[often], "document": documents[often]})

    return run


def read_phrases(bits: int):
    """Tasks that read the wanted phrases of (language, salt, text, wanted) rows, one row for each part of a phrase.

    A part is a shorter phrase that starts at word `at` of the phrase; the one of no words stands for the language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            languages, salts, texts = batch.column(0).to_pylist(), batch.column(1).to_numpy().view(np.uint64), text_bytes(batch.column(2))
            for part in chunks(texts, CHUNK_BYTES):
                words = words_of(texts[part], salts[part])
                wanted = batch.column(3)[part.start:part.stop].flatten()
                prints, sizes = (wanted.field(i).to_numpy() for i in range(2))
                for size in np.unique(sizes):
                    first = words.phrases(size)
                    found, checks = words.fingerprints(first, size, bits)
                    hit = np.isin(found, prints[sizes == size].view(np.uint64))
                    if not hit.any():
                        continue
                    found, checks, _, first = added_up(found[hit], checks[hit], first[hit], first[hit])
                    text = [b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[i:i + size], words.ends[i:i + size])).decode() for i in first]
                    named = [pa.array([languages[part][o] for o in words.owners[first]], pa.string()), pa.array(text, pa.string()),
                             pa.array(found.view(np.int64)), pa.array(checks.view(np.int32))]
                    for length in range(size):
                        for start in range(size - length + 1) if length else [0]:
                            prints_of, checks_of = words.fingerprints(first + start, length, bits)
                            yield pa.RecordBatch.from_arrays(
                                [*named, pa.array(np.full(len(first), start, np.int32)), pa.array(prints_of.view(np.int64)), pa.array(checks_of.view(np.int32))],
                                ["lang", "phrase", "print", "check", "at", "part", "part_check"])

    return run


def collocations(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", longest: int = 3, least: int = 10,
                 top: int = 2000, covered_percent: int = 50, bits: int = 64) -> DataFrame:
    """The `top` phrases of 2 to `longest` words (7 at most) of each language: lang, rank, phrase, a, l, r, n and score.

    Words stand between spaces and tabs, with A-Z in lower case; phrases do not cross punctuation or line breaks.
    A phrase counts from `least` occurrences (`a`) on. Each way to cut it in two, with `l` and `r` occurrences of the
    parts, gives a score of a million times a * a / (l * r), rounded down. The lowest one counts, of equal ones that of the
    shortest first part. A phrase is left out if a longer one of at least `covered_percent` of its occurrences
    contains it. `n` is the number of words of the language. Equal scores rank by `a`, then by the phrase's bytes.

    A null text is empty, a null language is `und`. Ids are whole numbers and serve to find texts again; null and repeated
    ones do no harm, and rows repeated whole count again. Texts of any length are read whole, alone if they are long.
    Other columns are ignored. An empty table gives an empty result. `bits` shortens fingerprints, for tests.
    """
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("document"), F.coalesce(F.col(language_column), F.lit("und")).alias("lang"),
                       F.col(text_column).alias("text")).withColumn("salt", F.xxhash64("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = docs.select("document", "salt", "text").mapInArrow(count_phrases(longest, 1 + size // RANGE_BYTES, bits), "range int, phrases binary")
    frequent = save_table(blocks.groupBy("range").applyInArrow(frequent_phrases(least), "print long, check int, n long, document long"), "frequent-phrases")
    words = F.col("check").bitwiseAND((1 << SIZE_BITS) - 1)
    wanted = frequent.where(words > 1).groupBy("document").agg(F.collect_list(F.struct("print", words.alias("size"))).alias("wanted"))
    read = docs.join(wanted, "document").select("lang", "salt", "text", "wanted").mapInArrow(
        read_phrases(bits), "lang string, phrase string, print long, check int, at int, part long, part_check int")
    counts = frequent.select(F.col("print").alias("part"), F.col("check").alias("part_check"), F.col("n").alias("part_n"))
    parts = save_table(read.join(frequent.select("print", "check", F.col("n").alias("a")), ["print", "check"]).join(counts, ["part", "part_check"]), "phrase-parts")

    length = F.col("part_check").bitwiseAND((1 << SIZE_BITS) - 1)
    part_n = lambda at, size: F.max(F.when((F.col("at") == at) & (length == size), F.col("part_n")))
    sides = [c for k in range(1, longest) for c in (part_n(0, k).alias(f"l{k}"), part_n(k, words - k).alias(f"r{k}"))]
    phrases = parts.groupBy("lang", "phrase", "a", "print", "check").agg(part_n(0, 0).alias("n"), *sides)
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cut = lambda k: F.when(words > k, F.struct(
        F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact(f"l{k}") * exact(f"r{k}")).alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    cuts = [cut(k) for k in range(1, longest)]
    longer = parts.where(length > 1).groupBy(F.col("part").alias("print"), F.col("part_check").alias("check")).agg(F.max("a").alias("longer"))
    kept = phrases.withColumn("cut", F.array_min(F.array(*cuts))).join(longer, ["print", "check"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    scored = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each piece of a language first, so that a bounded number of phrases is ranked in one task.
    for piece in ("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PIECES))), ("lang",):
        order = Window.partitionBy(*piece).orderBy(F.desc("score"), F.desc("a"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
