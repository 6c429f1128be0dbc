"""Repeated passages against a search through all earlier documents."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc

from fundlake.llm import repeats

SCHEMA = "doc_id long, text string, block long, part string"


def plain(rows, length):
    words = [(r[0] if r[0] is not None else 1 << 70, [w for w in (r[1] or "").replace("\x0b", " ").encode().split()]) for r in rows]
    first = {}
    for rank, w in words:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            first[key] = min(first.get(key, rank), rank)
    out = []
    for (rank, w), r in zip(words, rows):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i : i + length])] < rank for j in range(i, i + length)}
        out.append((r[0], len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out, key=str)


def test_equals_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    words = ["a", "B", "né", "the", "x\x00y", "longer", "ж"]
    passages = [" ".join(rng.choices(words, k=rng.randint(3, 30))) for _ in range(12)]
    rows = [(rng.randint(0, 5000), "\t ".join(rng.choice([*passages, "own" + str(i), "in between"]) for _ in range(rng.randint(0, 6))), 0, "p") for i in range(150)]
    rows += [(7000 + i, passages[0] + " " + passages[1], 0, "p") for i in range(60)]
    rows += [(None, None, 0, "p"), (None, passages[2] + " end", 0, "p"), (9, "", 0, "p"), (10, "short text", 0, "p"), rows[3], rows[3], (8, "w " * 3000, 0, "p"), (9000, "w " * 500, 0, "p")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain(rows, 5)
    assert sorted(map(tuple, repeats.remove_repeats(docs, 5).collect()), key=str) == want
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 1500)
    assert sorted(map(tuple, repeats.remove_repeats(docs, 5).collect()), key=str) == want


def test_nothing(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in repeats.remove_repeats(spark.createDataFrame([(1, None, 0, "")], SCHEMA)).collect()] == [(1, 0, 0, "")]


def test_rows_of_a_block_in_another_order():
    """Each step reads a block's rows anew, and a shuffle may deliver them in any order."""
    shared = " ".join(f"s{i}" for i in range(8))
    rows = {0: [(1, shared), (4, "x y z")], 1: [(2, "a b c d e f g"), (3, f"b {shared} e"), (5, "h i j k l m")]}
    block = lambda b: pa.table({"block": [b] * len(rows[b]), "doc_id": [r[0] for r in rows[b]], "text": [r[1] for r in rows[b]]})
    field = pc.field
    sketches = pa.concat_tables([repeats.sketch(block(b), 5, 1) for b in rows])
    marks = pa.concat_tables([repeats.mark_shared(sketches.filter(field("part") == i)) for i in (0, 1)])
    suffixes = pa.concat_tables([repeats.branches(block(b), marks.filter(field("block") == b), 5, 1, [], 1) for b in rows])
    found = repeats.repeated(suffixes).filter(field("block") == 1)
    cleaned = repeats.clean(block(1).take([2, 0, 1]), found, 5)
    assert dict(zip(cleaned["doc_id"].to_pylist(), cleaned["text"].to_pylist())) == {2: "a b c d e f g", 3: "b e", 5: "h i j k l m"}
