"""Byte-level BPE encoding and decoding with a SentencePiece model made from a rank file.

The model is written straight from the vocabulary: each byte becomes one
character, each token one piece whose score is its negative rank, and
normalisation leaves the text alone.  Merging by score is then merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
import pickle
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.common import documents_at, text_of

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character 256 + b.
BYTE_CHARACTERS = {b: 256 + b for b in range(256)}
CACHED_TOKENS = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda pair: int(pair[1]))]
    if [int(r) for _, r in sorted(pairs, key=lambda pair: int(pair[1]))] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return tokens


def as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARACTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n % (1 << 64))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks; the unknown piece comes last."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))

    pieces = b"".join(piece(as_characters(t), -float(rank), 1) for rank, t in enumerate(tokens))
    unknown = piece("<unk>", 0.0, 2)
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens)) + _number(41, -1) + _number(42, -1)
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return pieces + unknown + _message(2, trainer) + _message(3, normalizer)


class ByteBpe:
    """Encoder and decoder over one vocabulary, with a bounded memory of split words."""

    def __init__(self, tokens: list[bytes], model: bytes):
        import regex
        import sentencepiece

        self.tokens = tokens
        self.split = regex.compile(PATTERN).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {t: rank for rank, t in enumerate(tokens)}
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        if len(self.known) > CACHED_TOKENS:
            self.known.clear()
        unseen = []
        for word in {w for w in words if w not in self.known}:
            rank = self.whole.get(word.encode())
            if rank is None:
                unseen.append(word)
            else:
                self.known[word] = [rank]
        for i in range(0, len(unseen), 10_000):
            some = unseen[i : i + 10_000]
            found = self.pieces.encode([as_characters(w.encode()) for w in some], num_threads=1)
            self.known.update(zip(some, found))
        known = self.known
        return [i for w in words for i in known[w]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def coder_for(ranks: bytes) -> ByteBpe:
    """One coder per Python worker, made from a pickled token list, so its words stay known from task to task."""
    tokens = pickle.loads(ranks)
    return ByteBpe(tokens, sentencepiece_model(tokens))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text: number of ids, digest of the ids, digest of the decoded bytes.

    ``ranks`` is the path of a rank file.  NULL texts are empty and have no
    ids; every row is returned, repeated and NULL ids too; extra columns are
    ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(read_ranks(ranks)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = coder_for(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = coder.encode(text)
                digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
                rows.append((len(ids), digest, hashlib.sha256(coder.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text")).mapInPandas(encode, schema)


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents by the multilingual byte-level vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(documents_at(spark, data_dir), ranks)
