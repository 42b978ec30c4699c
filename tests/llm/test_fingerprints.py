"""Winnowing against a plain version; all texts are made up for the tests."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from feedscope.llm import fingerprints
from feedscope.llm.fingerprints import K, LAST_POSITION, POSITION_BITS, WINDOW


def plain_winnow(text: str) -> list[int]:
    words = re.split(r"\s+", re.sub(r"\s*([\u4e00-\u9fff\u3040-\u30ff\u0e00-\u0e7f])\s*", r" \1 ", text))
    hashes = []
    for i in range(max(len(words) - K + 1, 1)):
        h = 42
        for word in words[i : i + K]:
            h = xxhash.xxh64(word.encode(), seed=h).intdigest()
        hashes.append(h >> 31)
    chosen = []
    for i in range(max(len(hashes) - WINDOW + 1, 1)):
        window = list(enumerate(hashes))[i : i + WINDOW]
        at, least = min(window, key=lambda x: (x[1], -x[0]))
        item = (least << POSITION_BITS) + LAST_POSITION - at - 1
        if item not in chosen:
            chosen.append(item)
    return chosen


def test_equals_plain_winnowing(spark):
    rng = random.Random(2)
    parts = ["a", "b", "the", "漢", "字漢字", "カナ", "ไทย", "é", " ", "  ", "\n", " x "]
    texts = ["", "one", *["".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(200)]]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("items", fingerprints.winnow(F.col("text")))
    assert {r.i: r["items"] for r in rows.collect()} == {i: plain_winnow(t) for i, t in enumerate(texts)}


def test_text_without_spaces_stays_alike_after_an_edit(spark):
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(400)) for _ in range(3)]
    rows = fingerprints.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert all(r.near_edited > 0.4 and r.near_next < 0.05 for r in rows)
