"""Phrase search against plain loops, and the cutting out of what was found."""

from __future__ import annotations

import random
import re

import numpy as np

from fundlake.llm import decontaminate
from fundlake.llm.phrase_index import PhraseIndex, WaveletMatrix

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, t in items:
        w = plain_words(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            p = w[i : i + window]
            for j in range(len(words) - len(p) + 1):
                if words[j : j + len(p)] == p:
                    hit |= set(range(j, j + len(p)))
                    found.add(item)
    return len(words), len(hit), found


def test_hits_equal_plain_search(spark):
    rng = random.Random(4)
    vocabulary = ["The", "of", "Ñandú", "x1", "été", "a"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(12)] + [(50, None), (51, " .,"), (3, "of of"), (52, "lonely")]
    texts = [", ".join(rng.choices([*vocabulary, "other", "words"], k=rng.randint(0, 60))) for _ in range(80)] + [None, "", "LONELY", items[0][1], "-- the"]
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in enumerate(texts)], "doc_id long, text string, hits string, items int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = docs.select("doc_id", decontaminate.benchmark_hits("text", benchmark, 4).alias("f")).collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r.f.n_words, sum(h.last - h.first for h in r.f.hits), set(r.f["items"])) == plain_hits(texts[r.doc_id], items, 4)


def test_benchmark_in_several_parts(spark, monkeypatch):
    items = [(i, f"first{i} second third fourth fifth{i % 3}") for i in range(9)]
    text = "before first1 second third fourth fifth1 between second third fourth fifth2 after"
    docs, benchmark = spark.createDataFrame([(text,), (None,)], "text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = docs.select(decontaminate.benchmark_hits("text", benchmark, 4).alias("f")).collect()
    monkeypatch.setattr(decontaminate, "ITEM_BYTES", 100)
    parts = docs.select(decontaminate.benchmark_hits("text", benchmark, 4).alias("f")).collect()
    assert [(r.f.n_words, r.f.hits, sorted(r.f["items"])) for r in whole] == [(r.f.n_words, r.f.hits, sorted(r.f["items"])) for r in parts]


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([(1, "Keep this. Één two, THREE four! And this."), (2, "Één two three four"), (3, None), (4, ""), (5, "clean")], "doc_id long, text string")
    out = decontaminate.remove_benchmark(docs, spark.createDataFrame([(1, "Één two three four")], "item_id long, text string"), 4)
    assert sorted(map(tuple, out.collect())) == [(1, "Keep this. ! And this."), (3, None), (4, ""), (5, "clean")]
    assert decontaminate.remove_benchmark(docs, spark.createDataFrame([], "item_id long, text string")).count() == 5


def test_index_counts_and_locates():
    rng = np.random.default_rng(6)
    words = rng.integers(0, 5, 3000)
    words[-1] = 0
    matrix = WaveletMatrix(words)
    value, end = rng.integers(0, 5, 200), rng.integers(0, 3001, 200)
    assert matrix.rank(value, end).tolist() == [int((words[:e] == v).sum()) for v, e in zip(value, end)]
    phrases = rng.integers(1, 6, (50, 3))
    lengths = rng.integers(1, 4, 50)
    phrase, at = PhraseIndex(words).find(phrases, lengths)
    want = {(i, j) for i in range(50) for j in range(3000) if words[j : j + lengths[i]].tolist() == phrases[i, : lengths[i]].tolist()}
    assert set(zip(phrase.tolist(), at.tolist())) == want and len(at) == len(want)




def test_each_text_is_searched_once(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    plan = decontaminate.remove_benchmark(docs, items, window=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("search(") == 1
