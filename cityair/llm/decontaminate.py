"""Benchmark passages in training documents, found with a positional inverted index.

The index holds postings (term, document, position) of training words. For every window of
`size` consecutive benchmark words the two terms rarest in the collection are looked up, and
their lists are intersected after each is shifted by the term's place in the item. A place
where both lists agree is an alignment of the item with the document, and its words are then
compared one by one. Lists that agree up to a few words give proximity matches, if the
window's other words lie as near to their places.

Only lists of those rarest terms are ever read, so only they are stored: one pass counts the
benchmark's terms in the collection, a second one writes the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.llm.words import ALPHANUMERIC, LOWER, chunks, hashed_words, small_batches, text_bytes
from cityair.sinks.scratch import save_table

WINDOW_WORDS = 10
#: Proximity matches may lie this many words from their place.
SLOP_WORDS = 3
#: Terms looked for in one pass over the documents (8 bytes each); more terms take more passes.
TERMS_PER_PASS = 1_000_000
#: Bytes of text hashed at once.
HASHED_BYTES = 1_000_000

TO_SPACES = bytes(b if ALPHANUMERIC[b] else 32 for b in LOWER)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters."""
    return text.translate(TO_SPACES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """(item, position, term, length): every word of the (item, text) rows as a 64-bit term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashed_words(text_bytes(batch.column(1)), ALPHANUMERIC, lower=True)
            lengths = np.diff(words.bounds)
            positions = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], lengths)
            columns = [np.repeat(batch.column(0).to_numpy(), lengths), positions, words.hashes.view(np.int64), np.repeat(lengths, lengths)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "position", "term", "length"])

    return items.mapInArrow(run, "item long, position long, term long, length long")


def found_terms(documents: list[bytes], terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text's index, position in it, index among the sorted terms) of every word that is one of the terms."""
    for part in chunks(documents, HASHED_BYTES):
        words = hashed_words(documents[part], ALPHANUMERIC, lower=True)
        place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        hit = np.flatnonzero(terms[place] == words.hashes)
        owner = np.searchsorted(words.bounds, hit, side="right") - 1
        yield owner + part.start, hit - words.bounds[owner], place[hit]


def passes(terms: DataFrame) -> Iterator[np.ndarray]:
    """The distinct terms in sorted blocks of bounded size."""
    held = save_table(terms.select("term").distinct(), "terms")
    blocks = -(-held.count() // TERMS_PER_PASS)
    for block in range(blocks):
        rows = held.where(F.pmod("term", F.lit(blocks)) == block).toPandas()["term"].to_numpy(np.int64)
        if len(rows):
            yield np.sort(rows.view(np.uint64))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, times): how often each of the terms that occur at all does so in the (document, text) rows."""

    def counting(block: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            times = np.zeros(len(block), np.int64)
            for batch in small_batches(batches):
                for _, _, term in found_terms(text_bytes(batch.column(1)), block):
                    times += np.bincount(term, minlength=len(block))
            some = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(block[some].view(np.int64)), pa.array(times[some])], ["term", "times"])

        return run

    counts = docs.sparkSession.createDataFrame([], "term long, times long")
    for block in passes(terms):
        counts = counts.union(docs.mapInArrow(counting(block), "term long, times long"))
    return counts.groupBy("term").agg(F.sum("times").alias("times"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored postings (term, document, position) of the terms in the (document, text) rows."""

    def posting(block: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                keys = batch.column(0).to_numpy()
                for owner, position, term in found_terms(text_bytes(batch.column(1)), block):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (block[term].view(np.int64), keys[owner], position)],
                                                     ["term", "document", "position"])

        return run

    postings = docs.sparkSession.createDataFrame([], "term long, document long, position long")
    for block in passes(terms):
        postings = postings.union(docs.mapInArrow(posting(block), "term long, document long, position long"))
    return save_table(postings, "postings")


def rarest_pairs(terms: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """(item, first, first_term, second, second_term): places of the two rarest terms of each window.

    Windows with a term that no document has are left out. A window of one word has it as both.
    """
    windows = terms.withColumn("window", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("position") - size + 1), F.least("position", F.greatest(F.lit(0), F.col("length") - size)))))
    window = Window.partitionBy("item", "window")
    ranked = windows.join(counts, "term", "left").select(
        "item", "window", "position", "term",
        F.count("*").over(window).alias("words"), F.count("times").over(window).alias("known"),
        F.row_number().over(window.orderBy(F.col("times"), "position")).alias("rank")).where("words = known and rank <= 2")
    pairs = ranked.groupBy("item", "window").agg(F.min_by(F.struct("position", "term"), "rank").alias("a"), F.max_by(F.struct("position", "term"), "rank").alias("b"))
    return pairs.select("item", F.col("a.position").alias("first"), F.col("a.term").alias("first_term"),
                        F.col("b.position").alias("second"), F.col("b.term").alias("second_term")).distinct()


def alignments(postings: DataFrame, pairs: DataFrame, slop: int = 0) -> DataFrame:
    """(document, item, shift, gap): where the lists of an item's two rarest neighbouring terms agree.

    The item's first word would be word `shift` of the document; `gap` is 0 if both terms are in
    place, else the least number of words, up to `slop`, by which the second one is off.
    """
    first = postings.join(pairs, postings["term"] == pairs["first_term"]).select(
        "document", "item", (F.col("position") - F.col("first")).alias("shift"), "second", "second_term",
        F.explode(F.array(*[F.lit(g) for g in range(-slop, slop + 1)])).alias("off"))
    first = first.withColumn("position", F.col("shift") + F.col("second") + F.col("off"))
    second = postings.withColumnRenamed("term", "second_term")
    return first.join(second, ["document", "second_term", "position"]).groupBy("document", "item", "shift").agg(F.min(F.abs("off")).alias("gap"))


def matched_words(words: list[bytes], item: list[bytes], shift: int, size: int) -> set[int]:
    """Positions in `words` covered by windows of the item that occur whole, the item starting at `shift`."""
    size = min(size, len(item))
    covered, run = set(), 0
    for i in range(max(0, -shift), min(len(item), len(words) - shift)):
        run = run + 1 if words[shift + i] == item[i] else 0
        if run == size:
            covered.update(range(shift + i - size + 1, shift + i + 1))
        elif run > size:
            covered.add(shift + i)
    return covered


def lies_near(words: list[bytes], item: list[bytes], shift: int, size: int, slop: int) -> bool:
    """Whether all words of a window of the item lie within `slop` words of their places, the item starting at `shift`."""
    size, run = min(size, len(item)), 0
    for place, word in enumerate(item, shift):
        run = run + 1 if word in words[max(0, place - slop): max(0, place + slop + 1)] else 0
        if run == size:
            return True
    return False


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", size: int = WINDOW_WORDS, slop: int = SLOP_WORDS) -> DataFrame:
    """One row per document: its id, `n_words`, `n_hit`, `items` and `near_items`.

    `n_hit` counts words inside any occurrence of `size` consecutive words of an item, or of a whole
    shorter item; `items` are the ids (as strings, sorted) of items that occur so, `near_items` of those
    of which all words of such a window only lie within `slop` words of their places. Null and empty texts have no
    words and match nothing. Items repeated under one id count once, and items without an id add
    to `n_hit` alone. Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("document", F.xxhash64("id", "text"))
    items = items.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("item_text")).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "item_text"))
    terms = save_table(item_terms(items.select("item", "item_text")), "item-terms")
    keyed = docs.select("document", "text")
    pairs = save_table(rarest_pairs(terms, term_counts(keyed, terms), size), "rarest-pairs")
    postings = build_index(keyed, pairs.select(F.col("first_term").alias("term")).union(pairs.select("second_term")))
    aligned = alignments(postings, pairs, slop).join(items, "item")
    matches = aligned.groupBy("document").agg(F.collect_set(F.struct("item_id", "item_text", "shift", "gap")).alias("matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, found in zip(text_bytes(batch["text"]), batch["matches"].to_pylist()):
                words = words_of(text)
                hit, exact, near = set(), set(), set()
                for match in found or ():
                    item = words_of(match["item_text"].encode())
                    covered = matched_words(words, item, match["shift"], size) if match["gap"] == 0 else ()
                    hit.update(covered)
                    if covered:
                        exact.add(match["item_id"])
                    elif lies_near(words, item, match["shift"], size, slop):
                        near.add(match["item_id"])
                rows.append((len(words), len(hit), sorted(exact - {None}), sorted(near - exact - {None})))
            n_words, n_hit, exact, near = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(exact, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))],
                                             ["id", "n_words", "n_hit", "items", "near_items"])

    kind = docs.schema["id"].dataType.simpleString()
    out = docs.join(matches, "document", "left").select("id", "text", "matches").mapInArrow(
        run, f"id {kind}, n_words long, n_hit long, items array<string>, near_items array<string>")
    return out.withColumnRenamed("id", id_column)
