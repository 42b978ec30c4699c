"""Secrets in texts: keywords first, patterns only where a keyword stands, checksums last.

One Aho-Corasick pass over a text finds every keyword.  A pattern is then
matched only at its own keywords, so texts without any cost one pass.  Access
tokens that carry a checksum are reported only if it is right.  Digests in
hexadecimal follow no keyword and are found by their own pattern.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, text_of

#: Kinds in the order in which spans with the same start are listed; the first three have no checksum.
KINDS = ["assign", "access", "hex", "checked"]
ASSIGN, ACCESS, HEX, CHECKED = range(4)
#: Keywords in lower case and the kind of secret that starts there.
KEYWORDS = {"password": ASSIGN, "passwd": ASSIGN, "secret": ASSIGN, "token": ASSIGN, "apikey": ASSIGN, "api_key": ASSIGN, "akia": ACCESS}
#: Openings of tokens whose last six characters are the CRC-32 of the thirty before, in base 62.
KEYWORDS |= {opening: CHECKED for opening in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
PATTERNS = {
    ASSIGN: re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    ACCESS: re.compile(r"(AKIA[A-Z0-9]+)"),
    CHECKED: re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]+)"),
}
#: Fewest characters of the captured part.
LEAST = {ASSIGN: 8, ACCESS: 16, CHECKED: 36}
DIGEST = re.compile(r"[0-9a-f]{32,}")
DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def base62(number: int, width: int) -> str:
    """``number`` in base 62, with leading zeros up to ``width`` digits."""
    text = ""
    while number:
        number, digit = divmod(number, 62)
        text = DIGITS[digit] + text
    return text.rjust(width, "0")


def checksum_right(token: str) -> bool:
    """Whether a token of 36 characters ends with the checksum of its first 30."""
    return len(token) == 36 and base62(zlib.crc32(token[:30].encode()), 6) == token[30:]


def keyword_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        finder.add_word(word, (len(word), kind))
    finder.make_automaton()
    return finder


def secret_spans(text: str, finder: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, ascending; positions count code points.

    The text is searched as bytes, one character each, as lower-casing
    characters could change their number; keywords and patterns are ASCII.
    """
    data = text.encode("utf-8", "surrogatepass")
    plain, found, free = data.decode("latin-1"), [], dict.fromkeys(PATTERNS, 0)
    for last, (length, kind) in finder.iter(data.lower().decode("latin-1")):
        start = last + 1 - length
        match = PATTERNS[kind].match(plain, start) if start >= free[kind] else None
        if match:
            # A match that is too short still uses up its characters.
            free[kind] = match.end()
            if len(match[1]) >= LEAST[kind] and (kind != CHECKED or checksum_right(match[1])):
                found.append((start, kind, match.end()))
    found = sorted(found + [(m.start(), HEX, m.end()) for m in DIGEST.finditer(plain)])
    if len(data) == len(text):
        return found
    places, seen, at = {}, 0, 0
    for place in sorted({p for start, _, end in found for p in (start, end)}):
        seen, at = seen + len(data[at:place].decode("utf-8", "surrogatepass")), place
        places[place] = seen
    return [(places[start], kind, places[end]) for start, kind, end in found]


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the kinds without checksum, a digest of their spans, and all spans.

    Spans are kind:start:end in code points, ends exclusive, by start.  NULL
    texts are empty and hold nothing; repeated rows and rows without an id are
    all returned; extra columns are ignored; an empty table gives an empty result.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = keyword_finder()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = secret_spans(text, finder)
                base = [s for s in spans if s[1] != CHECKED]
                counts = [sum(s[1] == kind for s in base) for kind in (ASSIGN, ACCESS, HEX)]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    rows = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    return rows.mapInPandas(find, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(documents_at(spark, data_dir))
