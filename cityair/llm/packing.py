"""Packing of tokenized documents into training sequences of bounded length.

Each sequence is a bin with several limits at once: tokens, segments and loss-bearing tokens.
The next example for an open bin is the one with the largest dot product of its needs and the
room left, both as shares of the limits, among those that fit. When none fits, an example is
cut to fill the rest. Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.llm.words import chunks, small_batches, text_bytes

END_OF_DOCUMENT = 1
#: Examples among which the next one for a sequence is chosen; they wait in a task's memory.
WAITING = 256
#: Bytes of known words after which a task forgets those not met since as many before, what each one takes besides its
#: characters and tokens, and bytes of text tokenized at once.
KNOWN_BYTES, ENTRY_BYTES = 80_000_000, 180
TEXT_BYTES = 8_000_000
#: A word of its own and one token, which separates new words that are tokenized together, and how many of them are.
MARK, TOGETHER = "\x01", 500
#: Puts a space between a word and its punctuation, so that a word is the same one wherever it stands in a sentence.
BEFORE_PUNCTUATION = r"([A-Za-z])([.,;:!?])", r"\1 \2"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens])


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, tokenizing each distinct word once.

    For tokenizers that never join characters across white space, nor a letter and the punctuation after it, so that a
    text's tokens are those of its words and their punctuation in a row. Words are looked up once for many texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0
        (self.mark,) = self.ids(MARK)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def remember(self, tokens: dict[bytes, bytes]) -> None:
        self.known.update(tokens)
        self.size += ENTRY_BYTES * len(tokens) + sum(map(len, tokens)) + sum(map(len, tokens.values()))

    def learn(self, words: list[str]) -> None:
        """Remember the tokens of words, none of which holds the mark."""
        ids = self.ids(f" {MARK} ".join(words))
        cuts = np.flatnonzero(ids == self.mark)
        data = ids.tobytes()
        ends = zip(words, np.append(0, cuts + 1).tolist(), np.append(cuts, len(ids)).tolist())
        self.remember({word.encode(): data[4 * a: 4 * b] for word, a, b in ends})

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        spaced = pc.replace_substring_regex(pa.array(texts, pa.large_binary()).cast(pa.large_string()), *BEFORE_PUNCTUATION)
        words = pc.ascii_split_whitespace(spaced)
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.large_binary()).to_pylist()
        if self.size > KNOWN_BYTES:
            self.known, self.older, self.size = {}, self.known, 0
        missing = set(distinct).difference(self.known)
        self.remember({w: self.older[w] for w in missing & self.older.keys()})
        new = [w.decode() for w in missing if w not in self.known]
        marked = [w for w in new if MARK in w]
        self.remember({w.encode(): self.ids(w).tobytes() for w in marked})
        plain = [w for w in new if MARK not in w] if marked else new
        for i in range(0, len(plain), TOGETHER):
            self.learn(plain[i: i + TOGETHER])
        tokens = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(found.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(words.offsets, tokens), pa.scalar(b"", tokens.type)).to_pylist()


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenizing(tokenizer_path: str):
    """Tasks that turn (id, text) or (id, text, prompt) rows into (id, tokens, prompt) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in small_batches(batches, rows=4000):
            texts = text_bytes(batch.column(1))
            prompts = [b""] * len(texts)
            if batch.num_columns > 2:
                given = text_bytes(batch.column(2))
                prompts = [t for part in chunks(given, TEXT_BYTES) for t in tokenizer(tokenizer_path)(given[part])]
            for part in chunks(texts, TEXT_BYTES):
                tokens = [p + t + end for p, t in zip(prompts[part], tokenizer(tokenizer_path)(texts[part]))]
                lengths = [len(p) // 4 for p in prompts[part]]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.start:part.stop], pa.array(tokens, pa.binary()), pa.array(lengths, pa.int64())], ["id", "tokens", "prompt"])

    return run


def examples_of(docs: DataFrame, id_column: str, text_column: str, prompt_column: str | None) -> DataFrame:
    """(id, text) rows, with the prompt if there is a column for it."""
    prompt = [F.col(prompt_column).alias("prompt")] if prompt_column else []
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *prompt)


def tokenize(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """(id, tokens, prompt): token ids of each prompt, if there are any, of the whole text and END_OF_DOCUMENT, in 4 bytes each.

    `prompt` counts the prompt's tokens, which bear no loss. Null texts and prompts count as empty. The file
    must lie at the same path on every executor.
    """
    docs = examples_of(docs, id_column, text_column, prompt_column)
    return docs.mapInArrow(tokenizing(tokenizer_path), f"id {docs.schema['id'].dataType.simpleString()}, tokens binary, prompt long")


@dataclass
class Packer:
    """Sequences from a stream of examples; `pieces` collects (id, start, length, tokens, doc_tokens, sequence, offset)."""

    limits: Limits
    sequence: int
    pieces: list[tuple] = field(default_factory=list)
    examples: list[tuple] = field(default_factory=list)  # waiting: (id, tokens, prompt, start)
    needs: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.int64))

    def need(self, example: tuple) -> tuple[int, int, int]:
        _, tokens, prompt, start = example
        length = len(tokens) // 4
        return length - start, 1, length - max(start, prompt)

    def add(self, example: tuple) -> None:
        self.examples.append(example)
        self.needs = np.vstack([self.needs, self.need(example)])

    def put(self, i: int, length: int, offset: int) -> None:
        """Place the next `length` tokens of a waiting example; what is left of it waits on."""
        key, tokens, prompt, start = self.examples[i]
        self.pieces.append((key, start, length, tokens[4 * start: 4 * (start + length)], len(tokens) // 4, self.sequence, offset))
        if 4 * (start + length) < len(tokens):
            self.examples[i] = (key, tokens, prompt, start + length)
            self.needs[i] = self.need(self.examples[i])
        else:
            self.examples[i] = self.examples[-1]
            self.needs[i] = self.needs[-1]
            self.examples.pop()
            self.needs = self.needs[:-1]

    def part(self, i: int, room: np.ndarray) -> int:
        """Tokens of a waiting example that fit into the room."""
        _, tokens, prompt, start = self.examples[i]
        return int(min(room[0], max(0, prompt - start) + room[2], len(tokens) // 4 - start))

    def fill(self, tokens: int) -> None:
        """Fill and close one sequence of at most so many tokens."""
        full = self.limits.room()
        room = np.minimum(full, [tokens, full[1], full[2]])
        offset = 0
        while room[:2].all() and self.examples:
            fits = (self.needs <= room).all(axis=1)
            if fits.any():
                value = (self.needs / full) @ (room / full)
                i = int(np.argmax(np.where(fits, value, -1)))
                length = int(self.needs[i, 0])
            else:
                i = int(np.argmax(self.needs[:, 0]))
                length = self.part(i, room)
                if not length:
                    break
            loss = max(0, length - int(self.needs[i, 0] - self.needs[i, 2]))
            self.put(i, length, offset)
            offset += length
            room = room - [length, 1, loss]
        self.sequence += 1

    def finish(self) -> None:
        """Pack what still waits; the rest that fills no sequence goes into lengths that are powers of two."""
        while self.examples:
            self.fill(min(self.limits.tokens, 1 << (int(self.needs[:, 0].sum()).bit_length() - 1)))


PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


PIECE_FIELDS = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def packing(limits: Limits):
    """Tasks that turn (id, tokens, prompt) rows into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, ids = Packer(limits, TaskContext.get().partitionId() << 33), pa.null()

        def packed() -> pa.RecordBatch:
            key, *rest = zip(*packer.pieces) if packer.pieces else [[]] * 7
            packer.pieces = []
            return pa.RecordBatch.from_arrays([pa.array(key, ids), *(pa.array(c, f.type) for c, f in zip(rest, PIECES))], ["id", *PIECES.names])

        for batch in small_batches(batches):
            ids = batch.schema.field(0).type
            for key, tokens, prompt in zip(*(batch.column(i).to_pylist() for i in range(3))):
                packer.add((key, tokens, prompt, 0))
                while len(packer.examples) > WAITING or packer.needs[-1:, 0].sum() >= limits.tokens:
                    packer.fill(limits.tokens)
                if len(packer.pieces) >= 2000:
                    yield packed()
        packer.finish()
        if packer.pieces:
            yield packed()

    return run


def pack(examples: DataFrame, limits: Limits = Limits(), id_column: str = "doc_id") -> DataFrame:
    """One row per piece: its example's id, `start`, `length`, `tokens`, `doc_tokens`, `sequence_id` and `offset`.

    Takes (id, tokens, prompt) rows as `tokenize` gives them. Every token lies in exactly one piece.
    Sequences are full but where a limit on segments or loss comes first, and but for the last of each
    task, whose lengths are powers of two, for which batches have shapes of their own. Rows repeated
    are packed each; an empty table gives an empty result.
    """
    kind = examples.schema["id"].dataType.simpleString()
    return examples.select("id", "tokens", "prompt").mapInArrow(packing(limits), f"id {kind}, {PIECE_FIELDS}").withColumnRenamed("id", id_column)


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text",
                   prompt_column: str | None = None) -> DataFrame:
    """`pack` of `tokenize`, in one pass, so that each task needs one Python worker and tokens don't leave it in between."""
    docs = examples_of(docs, id_column, text_column, prompt_column)
    tokens, pieces = tokenizing(tokenizer_path), packing(limits)
    both = lambda batches: pieces(tokens(batches))
    return docs.mapInArrow(both, f"id {docs.schema['id'].dataType.simpleString()}, {PIECE_FIELDS}").withColumnRenamed("id", id_column)
