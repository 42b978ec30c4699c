"""Operators on tables whose extra columns are named like their own, and judged captures against a plain version."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from feedscope.llm import exact_dedup, packing, quality, simhash, url_filter


def test_extra_columns_stay(spark):
    rows = [(1, "a b c d", 1, 2, 3, 4), (1, "a b c d", 1, 2, 3, 4), (2, "A b c d", 1, 2, 3, 4), (3, None, 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, sha int, row int, _row int, _x int")
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    for kept in (exact_dedup.drop_exact_copies(docs), simhash.drop_near_copies(docs), quality.drop_low_quality(docs, labels)):
        assert kept.columns == docs.columns
        assert all(tuple(r)[2:] == (1, 2, 3, 4) for r in kept.collect())
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(docs).collect()) == [1, 3]


def test_captures_equal_plain_judgement(spark):
    rng = random.Random(9)
    hosts = ["com", "a.com", "b.a.com", "org", "x.org", "y.net"]
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(400))
    entries = [(rng.choice(hosts[1:]), rng.random() < 0.6, day()) for _ in range(40)]
    captures = [(i, f"https://{rng.choice(hosts)}/p", day(), "clash", 1) for i in range(300)]

    def blocked_by(url, at):
        host, found = url.split("/")[2], None
        for start in range(host.count(".") + 1):
            name = ".".join(host.split(".")[start:])
            past = [(since, listed) for h, listed, since in entries if h == name and since <= at]
            if found is None and past and max(past)[1]:
                found = name
        return found

    table = spark.createDataFrame(captures, "i int, url string, fetched_at timestamp, host string, hit int")
    lists = spark.createDataFrame(entries, "host string, listed boolean, since timestamp")
    judged = url_filter.judge_captures(table, lists)
    assert {r.i: r.blocked_by for r in judged.collect()} == {i: blocked_by(url, at) for i, url, at, *_ in captures}
    assert judged.where("hit = 1").count() == 300
    assert not judged.where(F.col("blocked") != F.col("blocked_by").isNotNull()).count()
    assert url_filter.judge_captures(table, lists.limit(0)).where("blocked").count() == 0
    assert url_filter.judge_captures(table.limit(0), lists).count() == 0


def test_capital_sigma_is_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    text, model = "ΟΔΟΣ and ΣΑΣ Σ", Tokenizer.from_str(definition)
    ids = b"".join(i.to_bytes(4, "little") for i in model.encode(text, add_special_tokens=False).ids)
    assert packing.WordTokenizer(definition).encode(text) == ids
