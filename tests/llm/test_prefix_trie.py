"""The tree of shared beginnings against a plain dictionary of all prefixes.

All conversations here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest
from firmtrace.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Conversations by id, each a tuple of (role, text)."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        own, kids = members[prefix], [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        saved = (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves = sum(nodes[k][4] for k in kids) or 1
        ends = ",".join(map(str, sorted(c for c in own if conversations[c] == prefix)))
        nodes[prefix] = (min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), leaves,
                         saved + sum(nodes[k][5] for k in kids), len(kids), hashlib.sha256(ends.encode()).hexdigest())
    return set(nodes.values())


def found_trie(df):
    rows = df.collect()
    nodes = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves, r.saved, r.n_children, r.ends_sha256) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


@pytest.mark.parametrize("turns_per_task,fan_in", [(10**6, 64), (25, 3)])
def test_trie_equals_all_prefixes(spark, monkeypatch, turns_per_task, fan_in):
    monkeypatch.setattr(pt, "FAN_IN", fan_in)
    draw = random.Random(2)
    choices = [("user", "a"), ("assistant", "a"), ("user", "é" * 5), ("", "")]
    conversations = {c: tuple(draw.choice(choices[:2 + (d > 2) * 2]) for d in range(draw.randrange(1, 7))) for c in range(150)}
    conversations |= {c: conversations[3] for c in range(150, 230)}  # a common one
    conversations |= {300: (("user", "long"),) * 90, 301: (("user", "long"),) * 70}
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    conversations |= {400: (), 401: ()}
    silent = spark.createDataFrame([(400,), (401,), (0,)], "conv_id long")
    found = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA), silent, turns_per_task)
    assert found_trie(found) == plain_trie(conversations)


def test_null_turns_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, "user", "first", "x"), (1, 0, "user", "b", "x"), (1, 0, "user", "b", "x"), (None, 0, "user", "c", "x"),
            (2, 0, "user", "first", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    first, b = ("user", "first"), ("user", "b")
    assert found_trie(pt.prefix_trie(table)) == plain_trie({1: (first, b, b), 2: (first,)})
    assert pt.prefix_trie(table.limit(0)).count() == 0
