"""The trie of conversation openings against a walk over every prefix.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from statframe.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        todo = [node]
        for at in todo:
            todo += children[at]
        return todo

    rows = []
    for node, found in members.items():
        inside = below(node)
        ends = sorted(c for c, end in found if end)
        rows.append((min(c for c, _ in found), len(node), min(c for c, _ in members[node[:-1]]) if node else None, len(found),
                     len(children[node]), sum(not children[v] for v in inside),
                     sum((len(members[v]) - 1) * len((v[-1][1] if v else "").encode().split()) for v in inside),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def check(spark, conversations, **options):
    table = spark.createDataFrame(conversations, SCHEMA).repartition(3)
    found = [tuple(r) for r in prefix_trie.conversation_trie(table, **options).collect()]
    order = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(found, key=order) == sorted(brute_force(conversations), key=order)


def some_conversations():
    pick = random.Random(7)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), (None, None), ("user", "a\x0bb c "), ("us", "era")]
    found = [(k * 40_000 - 90_000, [pick.choice(said[:pick.randint(1, 6)]) for _ in range(pick.choice([0, 1, 2, 3, 5, 9, 17]))])
             for k in range(120)]
    return found + [(7_000_000 + k, [said[0]] * 12) for k in range(40)] + [(9_000_000, None), (9_000_001, [])]


@pytest.mark.parametrize("band", [2, 3, 8])
def test_equals_brute_force_for_any_band(spark, band):
    check(spark, some_conversations(), band=band)


def test_many_children_and_one_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BROADCAST_NODES", 5)
    check(spark, [(k, [("user", str(k)), ("user", str(k % 3))]) for k in range(50)] + [(99, [("user", "again")] * 300)])


def test_nothing_and_only_empty_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    check(spark, [(3, None), (1, [])])


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 0), (1, 0, "user", "y", 0), (1, 0, "assistant", "z", 0), (None, 0, "a", "b", 0),
            (2, 1, "a", "b", 0), (2, 1, "a", "b", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_trie.gather_turns(table).collect()}
    assert found == {1: [("", ""), ("assistant", "z"), ("user", "y"), ("b", "x")], 2: [("a", "b")] * 2}
