"""Secrets in plain and encoded texts. All credentials here are made up for the tests."""

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote

from cityair.llm import secret_scan
from cityair.llm.secret_scan import redacted, scan_secrets, secret_spans

SECRET = "password = 'hunter2hunter2'"
KEY = "AKIA" + "ABCDEFGH12345678"


def kinds(text):
    return [(text[a:b], k) for a, b, k in secret_spans(text)[1]]


def plain(text):
    """The three patterns, taken literally."""
    out = []
    for kind, pattern in enumerate((r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", "AKIA[A-Z0-9]+", "[0-9a-f]+")):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == 0 else m[0]) >= (12, 18, 16)[kind]:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], s[2], s[1]))


def test_plain_finds_match_the_patterns():
    rng = random.Random(8)
    parts = ["Token", "api_key", "APIKEY", "secret", "ſecret", ": ", "=", " = '", '"', "AKIA", "ABC123ABC123XY", "deadbeef", "0123456789", "xyz", " ", "\n", "short", "é", "abcdefghijkl"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        base, spans = secret_spans(text)
        assert base == plain(text)
        assert set(base) <= set(spans)


def test_nested_encodings_map_to_the_text():
    inner = f"x {SECRET} y"
    once = base64.b64encode(inner.encode()).decode().rstrip("=")
    packed = base64.urlsafe_b64encode(gzip.compress(f"see {once}".encode())).decode().rstrip("=")
    deflated = base64.b64encode(zlib.compress(KEY.encode())).decode().rstrip("=")
    for blob in (once, packed, deflated, base64.b64encode(packed.encode()).decode().rstrip("=")):
        text = f"é before {blob} after"
        assert (blob, 1 if blob == deflated else 0) in kinds(text)
    escaped = "".join(f"%{b:02x}" for b in SECRET.encode())
    assert kinds(f"é {escaped} z") == [(escaped[: 3 * (len(SECRET) - 1)], 0)]
    escaped = "".join(f"\\u{ord(c):04x}" for c in KEY)
    assert kinds(f"a {escaped} z") == [(escaped, 1)]
    assert (quote(quote(SECRET, safe=""), safe="")[:-5], 0) in kinds(quote(quote(SECRET, safe=""), safe=""))


def test_base64_runs_on_over_lines():
    rng = random.Random(4)
    noise = " ".join(f"{rng.random():.9f}" for _ in range(40))
    for data in (f"{noise} {SECRET} {noise}".encode(), f"é {'x' * 38} {SECRET}".encode()):
        for packed in (data, gzip.compress(data, mtime=0), zlib.compress(data)):
            lines = base64.encodebytes(packed).decode().rstrip("=\n")
            for blob in (lines, lines.replace("\n", "\r\n"), lines.replace("\n", "\n    "), lines.replace("\n", "\\n"), lines.replace("\n", "%0A")):
                for before, after in (("see ", " there"), ("the key is\n", ""), ("then\n", "\n\nRegards")):
                    assert (blob, 0) in kinds(before + blob + after)


def test_base64_behind_a_path_or_prefix():
    for data in (f"see {SECRET} now".encode(), f"{SECRET} ???>>>".encode(), gzip.compress(SECRET.encode(), mtime=0), zlib.compress(SECRET.encode())):
        for encode in (base64.b64encode, base64.urlsafe_b64encode):
            blob = encode(data).decode().rstrip("=")
            for prefix in ("https://x.test/open/", "https://x.test/a/bc/def/", "key_", "my-key-", "a_b_", "q=one+"):
                assert (blob, 0) in kinds(f"{prefix}{blob} after")


def test_text_between_other_bytes_and_in_utf16():
    binary = bytes(range(256))
    for data in (f"\x1b[32m{SECRET}\x1b[0m".encode(), binary + SECRET.encode() + binary, SECRET.encode("utf-16"), SECRET.encode("utf-16-le"), SECRET.encode("utf-16-be")):
        for packed in (data, gzip.compress(data, mtime=0)):
            assert {k for _, k in kinds(f"run {base64.b64encode(packed).decode()} now")} == {0}
    blob = base64.b64encode(SECRET.encode("utf-16-le")).decode().rstrip("=")
    assert kinds(f"powershell -enc {blob} now") == [(blob, 0)]


def test_secrets_at_every_place_around_a_block_edge(monkeypatch):
    # A made-up password in base64 or in an escaped stream, inside a compressed layer that is searched in small blocks.
    monkeypatch.setattr(secret_scan, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 50)
    monkeypatch.setattr(secret_scan, "STEP_BYTES", 16)
    rng = random.Random(8)
    filler = " ".join(rng.choice(["sun.", "rain,", "wind"]) + str(rng.random()) for _ in range(2000))
    inner = zlib.compress(("x" * 40 + " password: hunter2hunter2 " + str(rng.random()) * 30).encode())
    wrapped = {"base64": base64.encodebytes(inner).decode(), "escapes": "".join(f"%{b:02x}" for b in inner)}
    for name, hidden in wrapped.items():
        for place in range(6000 - 2 * len(hidden), 6100, 37):
            layer = filler[:place] + " \n" + hidden + " \n" + filler[place:20_000]
            text = "see " + base64.b64encode(gzip.compress(layer.encode())).decode() + " end"
            base, spans = secret_spans(text)
            assert any(kind == 0 for _, _, kind in spans), (name, place)


def test_compressed_data_in_escapes():
    for packed in (gzip.compress(SECRET.encode(), mtime=0), *(zlib.compress(SECRET.encode(), level) for level in (1, 3, 6, 9))):
        for escaped in (quote(packed), "".join(f"%{b:02x}" for b in packed), "".join(f"\\x{b:02X}" for b in packed), repr(packed)[2:-1]):
            assert (escaped, 0) in kinds(f"é data = b'{escaped}' end")


def test_neighbouring_lines_are_read_on_their_own_too():
    for n in range(3):
        one, two = (base64.b64encode(f(f"{' ' * n}{secret} .".encode())).decode().rstrip("=") for f, secret in ((gzip.compress, SECRET), (bytes, KEY)))
        for lines in ((one, two), (two, one), (one[:-12], two), ("word", one, two, "Regards")):
            found = secret_spans("\n".join(lines))[1]
            assert {kind for *_, kind in found} == {0, 1}


def test_layers_that_repeat_or_are_cut_end():
    blob = base64.b64encode(gzip.compress(SECRET.encode() * 50)).decode()
    assert secret_spans(blob[: len(blob) - 12])[1]
    assert secret_spans("%25" * 2000 + "41") == ([], [])
    large = base64.b64encode(zlib.compress(b" " * 20_000_000 + SECRET.encode())).decode()
    assert secret_spans(large)[1]


def test_documents_odd_rows_and_redaction(spark):
    rows = [(1, f"a {SECRET} b", "x"), (1, f"a {SECRET} b", "x"), (2, None, "x"), (3, "", "x"), (None, KEY, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r["doc_id"] or 0, len(r["base"]), len(r["spans"]), r["redacted"]) for r in scan_secrets(docs).where("doc_id is null or doc_id <> 2").collect())
    assert got == [(0, 1, 1, "[secret]"), (1, 1, 1, "a [secret]' b"), (1, 1, 1, "a [secret]' b"), (3, 0, 0, "")]
    assert scan_secrets(docs).where("doc_id = 2").first()["redacted"] is None
    assert scan_secrets(docs.limit(0)).count() == 0
    assert redacted("abcdefgh", [(1, 3, 0), (2, 4, 1), (6, 7, 2)], "*") == "a*ef*h"
