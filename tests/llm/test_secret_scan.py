"""Secrets against plain patterns over whole texts; all credentials are made up for the tests."""

import hashlib
import random
import re
import zlib

from feedscope.llm import secret_scan

PLAIN = [
    ("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 8),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]+)"), 32),
]


def plain_spans(text: str) -> str:
    found = [(m.start(), kind, name, m.end()) for kind, (name, p, least) in enumerate(PLAIN) for m in p.finditer(text) if len(m[1]) >= least]
    return ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))


def with_checksum(opening: str, body: str) -> str:
    return opening + body + secret_scan.base62(zlib.crc32(body.encode()), 6)


def test_equals_plain_patterns():
    rng, finder = random.Random(11), secret_scan.keyword_finder()
    parts = ["password", "PassWd", "secret", "Token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "AKIA", "AKIAQ7Z0" * 2, "0123456789abcdef", "f" * 31, "é", "漢", "K", "İ", "short", "longervalue1", "\n", "a-b/c+d="]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        base = [s for s in secret_scan.secret_spans(text, finder) if s[1] != secret_scan.CHECKED]
        assert secret_scan.written(base) == plain_spans(text), text


def test_checksum_decides(spark):
    good = with_checksum("ghp_", "k3J9x0QpLmN5vB7cR2tY8wZ1aS4dF6")
    bad = good[:-1] + ("A" if good[-1] != "A" else "B")
    rows = [(1, f"é see {good} and {bad}."), (1, None), (None, ""), (2, "x" * 300_000 + " token: abcdefgh1")]
    docs = spark.createDataFrame([(*r, 5, "clash") for r in rows], "doc_id bigint, text string, n_hex int, spans string")
    got = {(r.doc_id, r.n_assign, r.spans, r.base_sha256) for r in secret_scan.find_secrets(docs).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    span = "assign:300001:300017"
    assert got == {(1, 0, "checked:6:46", nothing), (1, 0, "", nothing), (None, 0, "", nothing), (2, 1, span, hashlib.sha256(span.encode()).hexdigest())}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
