"""Secrets in texts, also below layers of URL, Unicode, base64 and gzip or zlib encoding.

A worklist starts with the text itself. Each layer is searched with the same patterns, then
unwrapped: escapes are decoded in place, and text and compressed text in base64 or escaped
bytes become layers of their own, also between bytes that are no text. This goes on until no layer gives a new one. A layer
seen before is skipped, so encodings that contain themselves end. Every character of a layer
knows which stretch of the text it came from, so all finds are spans of the text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
MIN_VALUE, MIN_ACCESS = 12, 18

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\[nrt]")
BREAKS = {"n": "\n", "r": "\r", "t": "\t"}
#: Digits of base64 over one or more lines. The shortest find has 16 characters, which take 22 digits.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?=(?:[A-Za-z0-9+/_-](?:\r?\n[ \t]*)?){22})[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++)*+")
STANDARD = bytes.maketrans(b"-_", b"+/")
#: Digits that also join words, as in paths and names.
JOINING = np.frombuffer(b"+/-_", np.uint8)
#: Text in UTF-8 without control characters, and what each find has at least.
READABLE = re.compile(rb"(?:[\t-\r -~]++|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})++")
LEAST = re.compile(rb"[\t-\r -~]{16}")
#: Text in UTF-16 of either byte order, where every other byte is zero, in bytes with its mark and in layers.
WIDE_BYTES = re.compile(rb"(?:\xff\xfe|\xfe\xff)?\0?(?:[\t-\r -~]\0){15,}+[\t-\r -~]?")
WIDE = re.compile(r"(?:[\t-\r -~]\0){15,}+[\t-\r -~]?")
#: How compressed streams start, as escapes and as bytes; a line that may hold one; and the bytes that it stands for.
ESCAPED_STREAM = re.compile(r"(?:%|\\x)1f(?:%|\\x)8b|(?:x|(?:%|\\x)78)(?:\^|(?:%|\\x)(?:01|5e|9c|da))", re.IGNORECASE)
STREAM = re.compile(rb"\x1f\x8b|x[\x01\x5e\x9c\xda]")
PRINTED = re.compile(r"[ -~]+")
PRINTED_BYTE = re.compile(r"(?:%|\\x)([0-9A-Fa-f]{2})|\\([nrt\\'\"])|[ -~]")
#: An inflated layer is searched in blocks of about so many bytes, each with the end of the one before. A block grows until encoded
#: characters that are open at its end are less than half of it; more of them than the last number are no document but a decompression bomb.
BLOCK_BYTES, OVERLAP_BYTES, BOMB_BYTES = 8_000_000, 100_000, 200_000_000
#: Encoded characters, over line breaks too, and a printed line, read backwards from the end of a block.
OPEN_RUN = re.compile(rb"(?:[ \t]*\n\r?|\r)?[A-Za-z0-9+/_%\\-]*+(?:[ \t]*\n\r?[A-Za-z0-9+/_%\\-]++)*+")
OPEN_LINE = re.compile(rb"[ -~]*+")
#: Bytes of a compressed stream that are read at once.
STEP_BYTES = 4096


@dataclass
class Layer:
    """Text and, for each of its characters, where the stretch it came from starts and ends."""

    text: str
    starts: np.ndarray | range
    ends: np.ndarray | range


def finds(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, end, kind's index) of each secret, leftmost and not overlapping within a kind."""
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        yield from ((*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE)
    yield from ((*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS)
    yield from ((*m.span(), 2) for m in HEX.finditer(text))


def unescaped(escape: str) -> str:
    if escape[0] == "%":
        return bytes.fromhex(escape.replace("%", "")).decode("utf-8", "replace")
    if escape[1] == "u":  # pairs of surrogates make one character
        return b"".join(bytes.fromhex(u) for u in escape.split("\\u")[1:]).decode("utf-16-be", "replace")
    if escape[1] in BREAKS:
        return BREAKS[escape[1]]
    code = int(escape[2:], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"


def without_escapes(layer: Layer) -> Layer | None:
    """The layer with its escapes decoded in place; None if it has none."""
    if "%" not in layer.text and "\\" not in layer.text:
        return None
    first, last = np.asarray(layer.starts), np.asarray(layer.ends)
    text, starts, ends, at = [], [], [], 0
    for m in ESCAPES.finditer(layer.text):
        a, b = m.span()
        char = unescaped(m[0])
        edges = np.linspace(a, b, len(char) + 1).astype(int)  # escapes in a row have equal lengths, but for several-byte characters
        text += [layer.text[at:a], char]
        starts += [first[at:a], first[edges[:-1]]]
        ends += [last[at:a], last[edges[1:] - 1]]
        at = b
    if not at:
        return None
    return Layer("".join([*text, layer.text[at:]]), np.concatenate([*starts, first[at:]]), np.concatenate([*ends, last[at:]]))


def open_bytes(block: bytes) -> int:
    """How many bytes at the end of a block may belong to base64, escapes or an escaped stream that go on behind it."""
    backwards = block[::-1]
    run, line = OPEN_RUN.match(backwards).end(), OPEN_LINE.match(backwards).end()
    stream = ESCAPED_STREAM.search(block[len(block) - line:].decode("ascii"))
    return max(run, line - stream.start() if stream else 0)


def inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Blocks of a gzip or zlib stream's content, as far as it can be read, and how many bytes the stream takes at most."""
    # Streams start with a gzip mark or a zlib header, whose two bytes are a multiple of 31.
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] & 15 != 8 or (data[0] * 256 + data[1]) % 31):
        return
    stream, content, at, step, full = zlib.decompressobj(47), bytearray(), 0, STEP_BYTES, BLOCK_BYTES
    while at < len(data) and not stream.eof:
        before = stream.copy()
        try:
            content += stream.decompress(data[at: at + step])
        except zlib.error:
            if step == 1:
                break
            stream, step = before, 1  # read on up to the very byte that is wrong
            continue
        at = min(at + step, len(data))
        if len(content) >= full:
            block = bytes(content)
            kept = open_bytes(block)
            if 2 * kept > len(block) and len(block) < BOMB_BYTES:
                full = 2 * len(block)
                continue
            yield block, len(data)
            del content[:-max(kept if len(block) < BOMB_BYTES else 0, OVERLAP_BYTES)]
            full = len(content) + BLOCK_BYTES
    if content:
        yield bytes(content), at - len(stream.unused_data)


def readable(data: bytes) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of the stretches of text in the data that are long enough for a find, with one character for each byte, as finds are ASCII."""
    if b"\0" in data:
        yield from ((*m.span(), m[0].decode("latin-1")) for m in WIDE_BYTES.finditer(data))
    if LEAST.search(data):
        yield from ((*m.span(), m[0].decode("latin-1")) for m in READABLE.finditer(data) if LEAST.search(m[0]))


def decoded(layer: Layer, digits: re.Match) -> Iterator[Layer]:
    """Layers of text and compressed text in a stretch of base64.

    Words before or behind the base64 can look like digits of it. So it may start at each line and behind each sign
    that also joins words, and is decoded from every place in a group of four where one of these is; wrong places give no text.
    """
    raw = np.frombuffer(digits[0].encode(), np.uint8)
    at = np.flatnonzero(raw > 32)
    body = raw[at].tobytes().translate(STANDARD)
    lines = np.flatnonzero(np.diff(at) > 1) + 1
    signs = np.flatnonzero(np.isin(raw[at], JOINING))
    starts = np.unique(np.concatenate([[0], lines, signs[signs < len(body) - 1] + 1]))
    stops = np.unique(np.concatenate([lines, signs[signs > 0], [len(body)]]))
    at += digits.start()

    def first(digit: int) -> int:
        return int(layer.starts[int(at[digit])])

    def last(digit: int) -> int:
        return int(layer.ends[int(at[digit - 1])])

    for phase in np.unique(starts % 4).tolist():
        own = starts[starts % 4 == phase]
        data = binascii.a2b_base64(body[phase: len(body) - ((len(body) - phase) % 4 == 1)] + b"==")
        for start in own.tolist():
            for block, used in inflated(memoryview(data)[start // 4 * 3:]):
                text = block.decode("utf-8", "replace")
                stop = stops[np.searchsorted(stops, start - (-used * 4 // 3))]
                yield Layer(text, np.broadcast_to(first(start), len(text)), np.broadcast_to(last(stop), len(text)))
        for a, b, text in readable(data):
            # Text from the first start on belongs to it; what stands before may be a word that happens to be readable. So at the end.
            begin, end = phase + a * 4 // 3, phase - (-b * 4 // 3)
            start = own[min(np.searchsorted(own, begin), len(own) - 1)]
            stop = stops[max(np.searchsorted(stops, end, "right") - 1, 0)]
            place = phase + np.arange(a, b) * 4 // 3
            yield Layer(text, np.where(place < start, first(starts[np.searchsorted(starts, begin, "right") - 1]), first(start)),
                        np.where(place >= stop, last(stops[np.searchsorted(stops, end)]), last(stop)))


def escaped_streams(layer: Layer) -> Iterator[Layer]:
    """Layers of compressed text whose bytes are written as escapes and printable characters."""
    if not ESCAPED_STREAM.search(layer.text):
        return
    for line in PRINTED.finditer(layer.text):
        if not ESCAPED_STREAM.search(line[0]):
            continue
        signs = list(PRINTED_BYTE.finditer(layer.text, *line.span()))
        data = bytes(int(m[1], 16) if m[1] else ord(BREAKS.get(m[2], m[2]) if m[2] else m[0]) for m in signs)
        for m in STREAM.finditer(data):
            for block, used in inflated(memoryview(data)[m.start():]):
                text = block.decode("utf-8", "replace")
                start, end = layer.starts[signs[m.start()].start()], layer.ends[signs[m.start() + used - 1].end() - 1]
                yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)))


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below this one."""
    if plain := without_escapes(layer):
        yield plain
        yield from escaped_streams(layer)
    if "\0" in layer.text:
        for m in WIDE.finditer(layer.text):
            every = slice(*m.span(), 2)
            yield Layer(layer.text[every], layer.starts[every], layer.ends[every])
    for digits in BASE64.finditer(layer.text):
        yield from decoded(layer, digits)


def secret_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans (start, end, kind's index) found in the text as it is, and all with those below its encodings."""
    base = sorted(set(finds(text)), key=lambda s: (s[0], s[2], s[1]))
    spans, seen = set(base), {blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()}
    work = [unwrapped(Layer(text, range(len(text)), range(1, len(text) + 1)))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = blake2b(layer.text.encode("utf-8", "replace") + bytes(str(layer.starts[:1]), "ascii"), digest_size=16).digest()
        if key in seen:
            continue
        seen.add(key)
        spans |= {(int(layer.starts[a]), int(layer.ends[b - 1]), kind) for a, b, kind in finds(layer.text)}
        work.append(unwrapped(layer))
    return base, sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with every stretch of overlapping spans replaced by the mark."""
    out, at, end = [], 0, -1
    for a, b, _ in sorted(spans):
        if a >= end:
            out += [text[at:a], mark] if a >= at else []
        end = at = max(end, b)
    return "".join([*out, text[at:]])


SPANS = "array<struct<start:int,end:int,kind:string>>"
FOUND = pa.struct([(name, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))) for name in ("base", "spans")] + [("redacted", pa.string())])


def secrets_in(text: Column, mark: str = "[secret]") -> Column:
    """A struct of `base`, `spans` and `redacted` for each text, as `scan_secrets` describes them."""

    @F.arrow_udf(f"base {SPANS}, spans {SPANS}, redacted string")
    def scanned(column: pa.Array) -> pa.Array:
        rows = []
        for text in column.to_pylist():
            base, spans = secret_spans(text or "")
            named = [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in found] for found in (base, spans)]
            rows.append({"base": named[0], "spans": named[1], "redacted": redacted(text, spans, mark) if text else text})
        return pa.array(rows, FOUND)

    return scanned(text)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """One row per document: its id, `base` and `spans` (start, end, kind), and `redacted`.

    `base` has the secrets that stand in the text itself, `spans` also those below encodings; positions count code points,
    ends are exclusive. `redacted` is the text with every span replaced by `mark`. A null text counts as empty and stays null.
    Rows repeated are scanned each, very long texts whole; other columns are ignored, and an empty table gives an empty result.
    """
    return docs.select(id_column, secrets_in(F.col(text_column), mark).alias("found")).select(id_column, "found.*")
