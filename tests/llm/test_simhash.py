"""SimHash groups against all pairs of fingerprints computed bit by bit."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from fundlake.llm import components, simhash

SCHEMA = "doc_id long, text string, fingerprint string, key int"


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    counts = [sum(xxhash.xxh64_intdigest(p, 42) >> b & 1 for p in parts) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * counts[b] > len(parts))


def plain_groups(prints: dict) -> dict:
    ids = list(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"Wort{i}é" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    for t in texts[:40]:
        parts = t.split()
        parts[len(parts) // 2] = "changed"
        texts += [" ".join(parts), t.upper().replace("É", "é")]
    texts += [None, "", " \t\n", "one", "one", "One two", texts[0]]
    docs = spark.createDataFrame([(i * 3, t, "other", i) for i, t in enumerate(texts)], SCHEMA).repartition(6)
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    out = {r.doc_id: r for r in simhash.document_groups(docs).collect()}
    assert {i: r.fingerprint for i, r in out.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = plain_groups(prints)
    assert {i: r.component_id for i, r in out.items()} == want
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d", "", 1), (1, "a b c d", "", 1), (1, "a b c d", "", 2), (None, "z", "", 1)], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in simhash.keep_one(docs).collect() if r.doc_id) == [(1, "a b c d")]
    assert simhash.keep_one(docs).count() == 2
    assert simhash.document_groups(docs.limit(0)).count() == 0


def test_anchors_hold_every_close_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(-(2**63), 2**63, 500)
    near = base ^ (np.int64(1) << rng.integers(0, 63, 500)) ^ (np.int64(1) << rng.integers(0, 63, 500))
    keys, prints = simhash.anchors(np.concatenate([base, near]), 2)
    order = np.lexsort((prints, keys))
    found = set()
    for a, b in simhash.compare(keys[order], prints[order], 2):
        found |= {frozenset(x) for x in zip(a.tolist(), b.tolist())}
    want = {frozenset(x) for x in zip(base.tolist(), near.tolist()) if x[0] != x[1]}
    assert want <= found


def test_crowded_anchor_is_looked_up():
    rng = np.random.default_rng(5)
    far = rng.integers(0, 2**17, 40000).astype(np.int64) << 46
    prints = np.unique(far)
    keys = np.full(len(prints), simhash.home_anchor(np.zeros(1, np.int64))[0])
    got = {frozenset(x) for a, b in simhash.compare(keys[:9000], prints[:9000], 2) for x in zip(a.tolist(), b.tolist())}
    want = set()
    for i in range(64):
        for j in range(i + 1):
            flip = np.uint64(1 << i if i == j else (1 << i) ^ (1 << j)).view(np.int64)
            hit = np.isin(prints[:9000] ^ flip, prints[:9000])
            want |= {frozenset((int(x), int(x ^ flip))) for x in prints[:9000][hit]}
    assert got == want


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(-30, 60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components.connect(links).collect()}
    assert got == {i: -30 for i in range(-29, 61)} | {101: 100}
