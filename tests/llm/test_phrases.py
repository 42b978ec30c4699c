"""Collocations against a plain count in memory; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedscope.llm import phrases


def plain_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts = {}
    for text, lang in docs:
        f = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                f.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), a, l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, _, p, a, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, p.decode(), a, l, r, n, -score))
    return sorted(rows)


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "York", "a", "the", "of", "é漢", "IT's", "x y", " ", "old", "city", "Straße"]
    texts = [("".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", "\r"]) for _ in range(60)), rng.choice(["en", "de", None])) for _ in range(150)]
    return [*texts, *[("in New York city hall", "en")] * 40, (None, "en"), ("", "fr"), (" ,. ", None)]


@pytest.mark.parametrize("trie_phrases, container_phrases", [(600_000, 2_000), (100, 5)])
def test_equals_plain_count(spark, monkeypatch, trie_phrases, container_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", container_phrases)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20 * trie_phrases)
    docs = made_up_texts()
    table = spark.createDataFrame([(*d, 1, "clash") for d in docs], "text string, lang string, n bigint, phrase string")
    got = sorted(tuple(r) for r in phrases.collocations(table, least=12, top=50).collect())
    assert got == plain_collocations(docs, 12, 50)
    assert len(got) > 50


def test_trie_bursts_and_keeps_counts(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 3)
    rng, trie, plain = random.Random(5), phrases.PhraseTrie(), Counter()
    for _ in range(3000):
        phrase = tuple(rng.randrange(4) for _ in range(rng.randrange(1, 5)))
        trie.add(phrase)
        plain[phrase] += 1
    words = [b"a", b"b", b"c", b"d"]
    runs = list(trie.runs(words))
    assert all(run == sorted(run) for run in runs)
    assert {p: n for run in runs for p, n in run} == {b" ".join(words[i] for i in p): n for p, n in plain.items()}
    assert trie.size == len(plain)


@pytest.mark.parametrize("trie_phrases", [600_000, 100])
def test_more_splits_do_not_send_more_counts(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1_000)
    docs = spark.createDataFrame(made_up_texts() * 5, "text string, lang string").repartition(10 * spark.sparkContext.defaultParallelism)
    every = np.full(1 << phrases.INDEX_BITS - 3, 255, np.uint8)
    sent = Counter((r["lang"], bytes(r["phrase"])) for r in phrases.counted_by_task(docs, every).collect())
    assert max(sent.values()) <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("run_bytes", [1, 20_000])
def test_full_runs_are_sent_on_whole(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(phrases, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(phrases, "BATCH_ROWS", 50)
    test_equals_plain_count(spark, monkeypatch, 100, 5)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
