"""The trie of conversation beginnings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from barrelwise.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        listed = ",".join(map(str, sorted(ends[node])))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 hashlib.sha256(listed.encode()).hexdigest()))
    return out


def rows_of(spark, conversations):
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 16])
def test_equals_a_dictionary_of_prefixes(spark, block):
    # Made-up turns from a few short texts, so that many conversations begin alike.
    pick = random.Random(block)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "größe"), ("bot", "")]
    conversations = {c: [pick.choice(turns) for _ in range(pick.randrange(6))] for c in range(150)}
    conversations |= {c: conversations[3] for c in range(150, 200)}
    conversations[200] = [("user", "hi")] * 60
    conversations[201] = [("user", "hi")] * 61
    found = trie.conversation_trie(*rows_of(spark, conversations), block_paths=block).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_trie(conversations)


def test_nulls_repeats_and_other_columns(spark):
    rows = [(1, None, "user", None, 5), (1, 1, None, "a", 5), (1, 1, None, "a", 5), (None, 0, "user", "x", 5)]
    turns = spark.createDataFrame(rows, SCHEMA + ", depth long")
    found = {tuple(r) for r in trie.conversation_trie(turns).collect()}
    assert found == plain_trie({1: [("user", ""), ("", "a"), ("", "a")]})


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_roles_and_texts_are_kept_apart(spark):
    turns = spark.createDataFrame([(1, 0, "a", "bc"), (2, 0, "ab", "c")], SCHEMA)
    assert trie.conversation_trie(turns).filter("depth = 1").count() == 2
