"""Packing of tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths (at most ``capacity`` numbers, whatever the
corpus) is needed to plan the packing: few-document length patterns that fill
a sequence get repeat counts by non-negative least squares, the counts are
rounded down, and what is left goes by best fit into the remaining gaps.  The
pieces then find their places by their number among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, numbered, stored, text_of

CAPACITY = 4096
END_OF_DOCUMENT = 1
GRID = 16
CACHED_WORDS = 300_000
CACHED_STEMS = 600_000
#: A word and the punctuation after it, which the tokenizer always separates.
STEM_AND_MARKS = re.compile(r"([^\W\d_]+)([.,;:!?#$%&*|]*)")
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    The tokenizer must lower-case, split at spaces and drop them, and separate
    letters from the punctuation after them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.stems) > CACHED_STEMS:
            self.stems.clear()
        parts = {}
        for word in {w for w in words if w not in self.words}:
            found = STEM_AND_MARKS.fullmatch(word)
            # A capital sigma at the end of a word is lower-cased in another way by Python.
            lower = found[1].lower() if found and "Σ" not in found[1] else ""
            parts[word] = (lower, found[2]) if found and len(lower) == len(found[1]) else (word, "")
        stems = list({p for pair in parts.values() for p in pair if p not in self.stems})
        for i in range(0, len(stems), 1000):
            some = stems[i : i + 1000]
            for stem, found in zip(some, self.model.encode_batch_fast(some, add_special_tokens=False)):
                self.stems[stem] = np.array(found.ids, "<u4").tobytes()
        for word, (stem, marks) in parts.items():
            self.words[word] = self.stems[stem] + self.stems[marks]
        return b"".join([self.words[w] for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so its words stay known from task to task."""
    return WordTokenizer(definition)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, closed by an end mark, into pieces of at most ``capacity``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = word_tokenizer(definition.value)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = model.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInPandas(encode, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = np.where(free, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[gradient.argmax()] = True
        while free.any():
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            x = x + (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min() * (trial - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def length_patterns(total: int) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as one to three parts, largest first."""
    three = [(a, b, total - a - b) for a in range(1, total) for b in range(1, a + 1) if 1 <= total - a - b <= b]
    return [(total,), *[(a, total - a) for a in range((total + 1) // 2, total)], *three]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of exact lengths with their repeat counts, using every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    order: list[int] = []

    def leave(pattern: tuple[int, ...], n: int) -> None:
        gap = capacity - sum(pattern)
        if gap not in gaps:
            gaps[gap] = []
            insort(order, gap)
        gaps[gap].append((pattern, n))

    grid = min(GRID, capacity)
    cell = -(-np.arange(capacity + 1) * grid // capacity)
    patterns = length_patterns(grid)
    matrix = np.zeros((grid + 1, len(patterns)))
    for j, pattern in enumerate(patterns):
        np.add.at(matrix[:, j], list(pattern), 1)
    repeats = nonnegative_least_squares(matrix, np.bincount(cell, left, grid + 1).astype(float))
    for pattern, wanted in zip(patterns, np.floor(repeats + 1e-9).astype(int)):
        while wanted > 0:
            chosen: list[int] = []
            for k, part in enumerate(pattern):
                room = capacity - sum(chosen)
                fits = np.flatnonzero(left[: room + 1])
                fits = fits[(cell[fits] == part) | (k == len(pattern) - 1)]
                fits = [x for x in fits[-4:] if left[x] > chosen.count(x)]
                if not fits:
                    break
                chosen.append(int(fits[-1]))
            if len(chosen) < len(pattern):
                break
            n = min(int(wanted), *[int(left[x]) // chosen.count(x) for x in chosen])
            for x in chosen:
                left[x] -= n
            leave(tuple(chosen), n)
            wanted -= n

    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                each = min(capacity // length, int(left[length]))
                n = int(left[length]) // each
                leave((length,) * each, n)
                left[length] -= n * each
                continue
            gap = order[at]
            pattern, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], order[at]
            used = min(n, int(left[length]))
            if n > used:
                leave(pattern, n - used)
            leave((*pattern, length), used)
            left[length] -= used
    return [entry for gap in order for entry in gaps[gap]]


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that carry length and the input partition ``part``."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, n in plan_packing(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            rank = batch.pop("rank").to_numpy(np.int64)
            at = np.searchsorted(keys, (batch["length"].to_numpy(np.int64) << 48) + rank, "right") - 1
            yield batch.assign(sequence_id=table[at, 2] + rank - table[at, 1], offset=table[at, 3])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "rank"]
    return numbered(pieces, "length", "part", "rank").select(*columns).mapInPandas(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece with its sequence and offset there.

    Only documents longer than ``capacity`` are cut.  NULL and empty texts are
    a lone end mark; repeated rows are packed each; NULL ids stay NULL; extra
    columns are ignored; an empty table gives an empty result.
    """
    pieces = tokenized_pieces(docs, tokenizer, capacity).withColumn("part", F.spark_partition_id())
    return place_pieces(stored(pieces), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return pack_documents(documents_at(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
