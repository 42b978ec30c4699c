"""Corpus operators against brute force and exact round trips; all texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedscope.llm import byte_bpe, exact_dedup, fingerprints, packing, pii, quality, sharding, simhash, toxicity, url_filter

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog. " * 40),
    (2, "the QUICK brown fox jumps over the lazy dog. " * 40),
    (3, None),
    (4, ""),
    (4, ""),
    (None, "x"),
    (7, "Write to ann@example.com or 10.0.0.1, é 漢字. " * 900),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, hash string, part int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, None)], "doc_id bigint, quality int, toxic int")


def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_fills_sequences_without_gaps(docs):
    from tokenizers import Tokenizer

    pieces = packing.pack_documents(docs, word_file(), 256).toPandas()
    model = Tokenizer.from_file(word_file())
    ids = np.array(model.encode(TEXTS[6][1], add_special_tokens=False).ids + [1], "<u4").tobytes()
    own = pieces[pieces.doc_id == 7].sort_values("piece")
    assert own.ids_crc32.tolist() == [zlib.crc32(ids[i : i + 1024]) for i in range(0, len(ids), 1024)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= 256


def test_plan_uses_every_piece_once():
    counts = {n: 1 + n * 7 % 13 for n in range(1, 4097, 11)}
    plan = packing.plan_packing(counts)
    used = dict.fromkeys(counts, 0)
    for pattern, n in plan:
        assert sum(pattern) <= 4096
        for length in pattern:
            used[length] += n
    assert used == counts
    assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in counts.items()) / 4096 + 1


def test_bpe_equals_tiktoken_and_round_trips():
    import tiktoken

    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = byte_bpe.ByteBpe(tokens, byte_bpe.sentencepiece_model(tokens))
    ranks = {t: i for i, t in enumerate(tokens)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ["", "  \n x", "<unk> ▁", "a" * 5000, "漢字 🎉 é\x00", *[t for _, t in TEXTS if t]]:
        assert coder.encode(text) == other.encode_ordinary(text)
        assert coder.decode(coder.encode(text)).decode() == text


def near_codes() -> np.ndarray:
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    near = [base[:50] ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for a, b in rng.integers(0, 63, (9, 2))]
    return np.unique(np.concatenate([base, *near]))


@pytest.mark.parametrize("keys", [1, 2, 90])
def test_gray_index_equals_all_pairs(keys):
    codes = near_codes()
    key = (codes % np.uint64(keys)).astype(np.int64) - 1
    order = np.lexsort((simhash.gray_rank(codes), key))
    codes, key = codes[order], key[order]
    expected = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 3
    simhash.spread_least(expected, *np.nonzero(near & (key[:, None] == key[None])))
    assert (simhash.linked_sets(key, codes, 3) == expected).all()


@pytest.mark.parametrize("limit, hot", [(3, 1 << 14), (3, 5), (2, 5), (0, 5)])
def test_links_equal_all_pairs_where_many_codes_share_a_block(spark, limit, hot):
    codes = near_codes()
    # Half of the codes share their lowest block.
    codes = np.unique(np.concatenate([codes, codes[::2] & ~np.uint64(0xFFFF)]))
    expected, found = np.arange(len(codes)), np.arange(len(codes))
    simhash.spread_least(expected, *np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None]) <= limit))
    rows = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code bigint")
    links = np.array([tuple(r) for r in simhash.near_links(rows, limit, hot).collect()], np.int64).reshape(-1, 2).view(np.uint64)
    simhash.spread_least(found, np.searchsorted(codes, links[:, 0]), np.searchsorted(codes, links[:, 1]))
    assert (found == expected).all()


def test_near_duplicates_group_equal_texts_and_keep_columns(docs):
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert rows[2] == 1 and rows[4] == 3 and rows[7] == 7
    assert simhash.drop_near_copies(docs).columns == docs.columns


def test_near_copies_leave_one_row_of_each_group_where_ids_repeat_or_lack(spark):
    a, b, c = ("alpha beta gamma delta " * 9, "one two three four five " * 9, "red green blue white " * 9)
    rows = [(7, a), (7, b), (3, b.upper()), (None, b + " "), (None, c), (None, c.upper()), (5, "x y"), (5, "x y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, r.text.lower()) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (3, b), (None, c), (5, "x y")], key=str)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_survive_hash_collisions(docs, weak):
    def one_hash(text):
        return F.substring(F.md5(text), 1, 0)

    rows = exact_dedup.exact_groups(docs, "largest", one_hash if weak else F.md5).collect()
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows)
    assert found == [(0, 0, 1, True), (1, 2, 2, False), (2, 2, 2, True), (3, 4, 3, False), *[(4, 4, 3, True)] * 2, (7, 7, 1, True)]
    assert exact_dedup.drop_exact_copies(docs).count() == 4


def test_appended_shard_only_receives(spark):
    ids = spark.range(5000).select(sharding.jump_hash(F.col("id"), 8).alias("a"), sharding.jump_hash(F.col("id"), 9).alias("b"))
    moved = ids.where("a != b").toPandas()
    assert set(moved.b) == {8} and 400 < len(moved) < 720


def test_slots_have_no_gaps(docs):
    rows = sharding.shard_documents(docs, 3).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_winnowing_takes_rightmost_minimum(spark):
    text = " ".join(["a"] * 20)
    items = spark.createDataFrame([(text,)], "t string").select(fingerprints.written(fingerprints.winnow(F.col("t")))).first()[0]
    assert [int(x.split(":")[1]) for x in items.split()] == list(range(7, 18))


def test_edited_text_takes_start_of_next_document(spark):
    rows = spark.createDataFrame([(1, "abcdefgh"), (5, "XYZ"), (9, "0123")], "doc_id bigint, text string")
    import hashlib

    found = {r.doc_id: r.edited_sha256 for r in fingerprints.fingerprint_edits(rows).collect()}
    assert found == {i: hashlib.sha256(t).hexdigest() for i, t in {1: b"abcdefXY", 5: b"XYZ", 9: b"012a"}.items()}


def test_personal_data_is_found_and_masked():
    text = 'Call +1 (555) 010-9999, a@b.example, 300.1.1.1, 4111 1111 1111 1111; token = "ab12cd34ef56ab78cd90"'
    classifier = pii.SpanClassifier({13: 50, 1: 20, 0: 500, 8: 5}, {})
    assert pii.masked(text, classifier) == 'Call <phone>, <email>, 300.1.1.1, <card>; token = "<secret>"'


def test_names_addresses_ids_and_short_passwords_are_masked(spark):
    # People, addresses, numbers and passwords are made up for the test.
    texts = {
        'The password = "hunter2" is old.': 'The password = "<secret>" is old.',
        "Yesterday Anna Schmidt called Mr. Miller.": "Yesterday <name> called Mr. <name>.",
        "Send it to 12 Green Hill Road today.": "Send it to <address> today.",
        "Er wohnt Lindenstra\u00dfe 5.": "Er wohnt <address>.",
        "My SSN is 123-45-6789, DNI 12345678Z.": "My SSN is <id>, DNI <id>.",
        "The Green Door and the monkey: banana.": "The Green Door and the monkey: banana.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()} == dict(enumerate(texts.values()))


def test_spans_with_the_same_votes_are_told_apart_by_their_features(spark):
    # People and places are made up for the test.
    texts = [f"Hello, my name is {n}, he said." for n in ("Zoltan Kovacs", "Peter Nagy", "Peter Szabo", "Thomas Toth") for _ in range(60)]
    texts += [f"We saw the Green {n} there." for n in ("Door", "House", "River", "Tower") for _ in range(90)]
    docs = spark.createDataFrame([(t,) for t in [*texts, "He is Zoltan Varga, he said."]], "text string")
    classifier = pii.trained_classifier(docs)
    assert {v for t in ("He is Zoltan Varga, he said.", texts[-1]) for v, _, _ in pii.candidate_votes(t)} == {1 << pii.LABELERS | 1}
    assert "<name>" in pii.masked("He is Zoltan Varga, he said.", classifier)
    assert pii.masked(texts[-1], classifier) == texts[-1]


def test_url_lists_apply_as_of_the_fetch(spark):
    captures = spark.sql("SELECT 'http://a.bad.example/x' url, explode(array(timestamp'2024-01-05', timestamp'2024-03-05', timestamp'2024-05-05', NULL)) fetched_at")
    entries = spark.sql("SELECT * FROM VALUES ('bad.example', true, timestamp'2024-02-01'), ('bad.example', false, timestamp'2024-05-05') t(host, listed, since)")
    rows = url_filter.judge_captures(captures, entries).collect()
    assert sorted((str(r.fetched_at), r.blocked) for r in rows) == [("2024-01-05 00:00:00", False), ("2024-03-05 00:00:00", True), ("2024-05-05 00:00:00", False), ("None", False)]


def test_negated_and_reported_insults_are_told_apart():
    clauses = ["you idiot", "an idiot", "he is not an idiot", "somebody called it stupid"]
    assert [toxicity.clause_matches(c.split(), toxicity.INSULTS) for c in clauses] == [[1], [0], [2], [3]]


def test_contractions_negate_and_colons_keep_reported_speech():
    # Sentences made up for the test.
    expected = {
        "He isn't an idiot": "negated insult",
        "I don\u2019t want to hurt anybody": "negated threat",
        "I will murder you": "threat",
        "She wrote: I will kill him": "reported threat",
        'She said: "you idiot"': "reported insult",
        "She said:\n you idiot": "reported insult",
        "She said hello. Listen: you idiot": "aimed insult",
        "You're an idiot": "aimed insult",
    }
    for text, pattern in expected.items():
        counts = toxicity.text_matches(text, toxicity.INSULTS)
        assert [p for p, n in zip(toxicity.PATTERNS, counts) if n] == [pattern], text


def test_acts_without_a_threatened_person_are_clean():
    for text in ("We will beat the deadline", "He hurt his knee", "They shoot a film in May", "Kill the process, then call me", "You can beat eggs"):
        assert not any(toxicity.text_matches(text, toxicity.INSULTS)), text


def test_patterns_without_labelled_texts_keep_their_prior_weight():
    x = np.zeros((2, 7))
    x[1, 1] = 1
    intercept, weights = toxicity.weights_near_prior(x, np.array([40.0, 300.0]), np.array([3500.0, 300.0]))
    assert intercept < -4 and intercept + weights[1] > 3
    assert np.allclose(intercept + weights[[0, 4]], 1, atol=0.1) and np.allclose(weights[[2, 3, 5, 6]], 0.5)
    empty = toxicity.weights_near_prior(np.zeros((0, 7)), np.zeros(0), np.zeros(0))
    assert np.allclose([empty[0], *empty[1]], [-2, 3, 3, 0.5, 0.5, 3, 0.5, 0.5])


def test_rare_insults_are_learned(spark):
    # Invented words; "zorgel" is in four toxic texts only, "common" in toxic and clean ones alike.
    # "copied" is in as many toxic texts, but these are copies of one text.
    rows = [(f"common zorgel a{'b' * i}", 1.0) for i in range(4)] + [(f"common c{'d' * i}", 0.0) for i in range(36)]
    rows += [("one copied text", 1.0)] * 4 + [(text, 0.0) for text in ("one", "text")] * 4
    labelled = spark.createDataFrame(rows, "text string, label double")
    assert toxicity.learned_insults(labelled) == toxicity.INSULTS | {"zorgel"}


def test_scores_cover_odd_and_empty_tables(docs, labels):
    for score in (quality.score_quality, toxicity.score_toxicity):
        rows = score(docs, labels).collect()
        assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
        assert score(docs.limit(0), labels).count() == 0
    for job in (fingerprints.fingerprint_edits, simhash.near_duplicates, pii.find_personal_data, exact_dedup.exact_groups):
        assert job(docs.limit(0)).count() == 0


def test_compiled_rules_score_as_counted_by_hand(spark):
    rules = [(((0, 1.0, True), (1, 5.0, False)), 2.0), (((1, 5.0, True),), -3.0)]
    rows = spark.createDataFrame([([2.0, 5.0],), ([1.0, 5.0],), ([2.0, 6.0],)], "x array<double>")
    found = [r[0] for r in rows.select(quality.RuleEnsemble(0.5, rules).score(F.col("x"))).collect()]
    assert np.allclose(found, 1 / (1 + np.exp(-np.array([2.5, 0.5, -2.5]))))
