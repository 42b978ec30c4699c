"""The prefix trie against a plain one built in memory; all turns are made up for the tests."""

import hashlib
import random

import pytest

from feedscope.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, cut int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def below(node):
        return [other for other in members if other[: len(node)] == node]

    def own(node):
        return (len(members[node]) - 1) * len(node[-1][1]) if node else 0

    rows = []
    for node, ids in members.items():
        under = below(node)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        parents = {other[:-1] for other in members if other}
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(u) == len(node) + 1 for u in under), sum(u not in parents for u in under), sum(map(own, under)),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


def table(spark, conversations):
    rows = [(c, i, r, t, "clash", 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return spark.createDataFrame(rows, SCHEMA), ids


@pytest.mark.parametrize("container_rows", [3, 500])
def test_equals_plain_trie(spark, container_rows):
    rng = random.Random(7)
    said = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("user", "漢字 ok"), ("user", "a longer turn")]
    conversations = {i * 1000 - 5000: [rng.choice(said) for _ in range(rng.randrange(5))] for i in range(120)}
    # One conversation many times over, and a long common opening.
    conversations |= {10**6 + i: [said[0]] * 3 for i in range(40)}
    conversations |= {2 * 10**6 + i: [said[4]] * 30 + [rng.choice(said)] for i in range(20)}
    got = sorted((tuple(r) for r in conversation_trie(*table(spark, conversations), container_rows).collect()), key=lambda r: r[:2])
    assert got == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 1, "", "first"), (2, 2, "user", ""), (None, 0, "user", "x"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = sorted((tuple(r) for r in conversation_trie(turns).collect()), key=lambda r: r[:2])
    assert got == plain_trie({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "x")] * 2})
    assert conversation_trie(turns.limit(0)).count() == 0
