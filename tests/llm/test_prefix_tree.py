"""The trie of conversation prefixes against one built from dictionaries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fundlake.llm import prefix_tree

COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    members = {}
    for conv, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    ends = {}
    for conv, turns in conversations:
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for c in children.get(node, []):
            yield from below(c)

    out = []
    for node, m in members.items():
        tree = list(below(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in tree if x)
        out.append((len(node), min(m), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), sum(x not in children for x in tree), saved,
                    hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_equals_dictionaries(spark, monkeypatch, ranges):
    monkeypatch.setattr(prefix_tree, "PIECE", 3)
    rng = np.random.default_rng(ranges)
    turns = [("user", "a"), ("user", "é" * 5), ("assistant", ""), ("", "a:b"), ("us", "er:a")]
    conversations = []
    for i in range(400):
        n = int(rng.integers(7))
        picked = [turns[j] for j in rng.integers(5, size=n) * (rng.random(n) < 0.5)]
        conversations.append((int(i * 7 % 401 - 50), [turns[0]] * 4 if i % 3 == 0 else picked))  # a third are copies
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>").repartition(4)
        assert found(prefix_tree.prefix_nodes(df)) == plain(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, None, 0), (1, 0, "user", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (None, 0, "user", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    got = prefix_tree.conversation_turns(df).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "c")])]


def test_few_conversations(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_tree.prefix_nodes(spark.createDataFrame([], schema)).count() == 0
    one = [(9, []), (4, [])]
    assert found(prefix_tree.prefix_nodes(spark.createDataFrame(one, schema))) == plain(one)
    long = [(1, [("user", str(i)) for i in range(3000)]), (2, [("user", str(i)) for i in range(2999)])]
    out = prefix_tree.prefix_nodes(spark.createDataFrame(long, schema))
    assert out.count() == 3001 and out.where("n_convs = 2").count() == 3000
