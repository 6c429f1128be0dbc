"""Strict formats against their plain patterns, and trees that recognise the same without its mark.
All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from fundlake.llm import boosting, personal


def plain(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(a, personal.KINDS[k], b) for a, k, b in sorted(out)]


def test_strict_spans_equal_patterns():
    rng = random.Random(10)
    pieces = ["a.b", "@", "x-1.de", "é", " ", "+", "12", "4.5", "255", ".", "-", "(", ")", "4111 1111 1111 1111", "10.0.0.7", "+49 30 1234567", "\n", "me@site.example"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert personal.strict_spans(text) == plain(text)
    assert personal.strict_spans("7" * 200_000 + "a" * 200_000) == []


def test_proposals_need_no_other_marks():
    assert ("phone", 5, 19) in personal.proposals("call 06 12 34 56 78 now")
    assert personal.proposals("host 10 . 0 . 0 . 7 is up") == [("ip", 5, 19)]
    assert personal.proposals("write to x[at]site.example") == [("email", 9, 26)]


def test_spans_of_documents(spark):
    rng = random.Random(11)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"some words call +1 {number()} soon, ordered {rng.randint(100, 999)} of {rng.randint(1000000, 99999999)} parts") for i in range(400)]
    judge = personal.fit_judge(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [(1, "reach me: 1 (212) 555-0199 today"), (2, None), (3, ""), (4, "nothing here but 12345678 words"), (5, "é me@site.example")]
    out = {r.doc_id: r.f for r in spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", personal.personal_data("text", judge).alias("f")).collect()}
    assert [(s.kind, s.start) for s in out[1].spans] == [("phone", 10)] and not out[1].base
    assert not out[2].spans and not out[3].spans and not out[4].spans
    assert [tuple(s) for s in out[5].base] == [("email", 2, 17)] == [tuple(s) for s in out[5].spans]


def test_unmarked_numbers_among_marked_ones(spark):
    rng = random.Random(13)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    rows, bare = [], 0
    for i in range(600):
        bare += i % 10 == 0
        rows.append((i, f"part {rng.randint(10**9, 10**12)} of {rng.randint(1000, 9999)}, call {'' if i % 10 == 0 else '+'}1 {number()} soon"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judge = personal.fit_judge(docs)
    out = docs.select("doc_id", personal.personal_data("text", judge).alias("f")).collect()
    added = [[s for s in r.f.spans if s not in r.f.base] for r in out]
    texts = dict(rows)
    right = sum(s.kind == "phone" and texts[r.doc_id][s.start - 5 : s.start] == "call " for r, spans in zip(out, added) for s in spans)
    assert right >= 0.9 * bare and sum(map(len, added)) - right <= 0.02 * len(rows)


def test_every_document_counts(spark):
    """One kind of number stands in a few of very many documents, so that a part of them would miss it."""
    docs = spark.range(60_000).selectExpr("id doc_id", """CASE WHEN id % 6000 = 7 THEN concat('call +1 212 555-0', 100 + id % 97, ' soon')
                                           ELSE concat('part ', id, ' of 12 at 10:30') END text""")
    counted = docs.selectExpr("text", "xxhash64(doc_id, text) hash").mapInArrow(personal.count_shapes, "kind string, test boolean, truth boolean, wrong boolean, shape binary, n long")
    assert counted.where("truth").groupBy("kind").sum("n").collect() == [("phone", 10)]
    judge = personal.fit_judge(docs)
    assert set(judge.trees) == {"phone"}


def test_counted_rows_grow_the_same_trees():
    rng = np.random.default_rng(14)
    rows = rng.integers(0, 4, (2000, 3)).astype(float)
    truth = (rows[:, 0] + rows[:, 1] > rng.integers(2, 5, 2000)).astype(float)
    each, times = np.unique(np.column_stack([rows, truth]), axis=0, return_counts=True)
    one, many = boosting.boost(rows, truth), boosting.boost(each[:, :3], each[:, 3], times.astype(float))
    assert np.allclose(boosting.chances(one, rows), boosting.chances(many, rows))


def test_long_texts_take_time_in_proportion():
    tree = boosting.Tree(np.zeros(1, np.int64), np.array([-1.0]), np.array([0.0, 9.0]))
    judge = personal.Judge({"phone": [tree]}, {"phone": 0.5})
    text = "tel 212 555 0199 and +1 212 555 0199; " * 30_000
    assert len(personal.added_spans(text, personal.strict_spans(text), judge)) == 30_000


def test_trees_learn_a_rule():
    rng = np.random.default_rng(12)
    rows = rng.normal(size=(3000, 4))
    truth = ((rows[:, 0] > 0.3) & (rows[:, 2] < 0.5)).astype(float)
    trees = boosting.boost(rows[:2000], truth[:2000])
    assert ((boosting.chances(trees, rows[2000:]) > 0.5) == truth[2000:]).mean() > 0.97
