"""Counts and base scores against plain sums, and a better score for texts like those learnt from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fundlake.llm import language_model

SCHEMA = "doc_id long, text string, block long, held_out string"


def test_counts_and_scores(spark):
    rng = random.Random(9)
    one, two = [[a + b for a in x for b in x] for x in (["ka", "lo", "mi", "tu"], ["ßer", "nd", "öh", "pf"])]
    capital = lambda word: word.encode().upper().decode() if rng.random() < 0.2 else word
    rows = [(i, " ".join(map(capital, rng.choices(one if i % 2 else two, k=rng.randint(1, 80)))), 0, "") for i in range(400)]
    rows += [(401, None, 0, ""), (403, "Öhnd öhnd ÖHND", 0, ""), (402, "", 0, ""), (410, "neverseen word", 0, ""), (None, "kaka", 0, ""), rows[0]]
    held_out = F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False))
    out = language_model.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), held_out).collect()
    assert len(out) == len(rows)
    tokens = {(r[0], i): [*(r[1] or "").encode().lower().split(), None] for i, r in enumerate(rows)}
    counts = Counter(t for (d, _), ts in tokens.items() if d is None or d % 10 for t in ts)
    n, v = sum(counts.values()), len(counts)
    want = {d: (len(ts), sum(counts[t] > 0 for t in ts), sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in ts)) for (d, _), ts in tokens.items()}
    for r in out:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], n)
        assert abs(r.base_score - want[r.doc_id][2]) < 1e-6 and r.score <= 0 and math.isfinite(r.score)
    known = [r for r in out if r.held_out and r.n_known == r.n_tokens and r.n_tokens > 5]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)


def test_context_tells_words_of_a_class_apart(spark):
    rng = random.Random(10)
    names = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = []
    for i in range(1500):
        at = rng.randrange(400)
        rows.append((i, " ".join(names[(at + j) % 400] for j in range(100)), 0, ""))
    out = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 10 == 0).where("held_out").collect()
    # Each word follows from the last. Knowing only its class for sure leaves one of 385 words in 24 classes.
    assert sum(r.score for r in out) / sum(r.n_tokens for r in out) > -math.log10(385 / 24) * 385 / 400


def test_classes_and_spelling_come_from_all_texts(spark):
    """The most frequent word of a corpus stands in its last texts alone, and so do the only words with a q."""
    docs = spark.range(12_000).selectExpr("id doc_id", """CASE WHEN id < 11900 THEN repeat(concat('w', id, ' and '), 100)
                                           ELSE concat(repeat('often ', 20000), 'qx', id) END text""").repartition(4, "doc_id")
    shape = language_model.fit_shape(docs)
    often, and_ = language_model.hash_words(language_model.split_words(pa.array(["often and"])))
    assert {often, and_} <= set(shape.frequent)
    before, now, starts = language_model.byte_pairs(words := language_model.split_words(pa.array(["qx"])), np.arange(len(words.origin)))
    assert shape.spelling[language_model.contexts(before, now, starts), now][1] > -0.1


def test_nothing(spark):
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_sums_and_chances_by_hand():
    rng = np.random.default_rng(4)
    groups = rng.choice(40, 3000, p=np.arange(1, 41) ** 2.0 / (np.arange(1, 41) ** 2.0).sum())
    values = rng.normal(size=(3000, 8)).astype(np.float32)
    order = np.argsort(groups, kind="stable")
    names, starts, sizes = np.unique(groups[order], return_index=True, return_counts=True)
    largest = np.argsort(-sizes)
    sums = language_model.group_sums(values, order, starts[largest], sizes[largest])
    assert np.allclose(sums, [values[groups == g].sum(0) for g in names[largest]], atol=1e-3)
    weights = rng.normal(size=(20, 8)).astype(np.float32)
    weights[7] -= 500  # far below the other rows
    rows = rng.integers(0, 20, (50, language_model.FEATURES))
    x = np.exp((weights[rows].sum(1) - weights[rows].sum(1).max(1, keepdims=True)).astype(float))
    assert np.allclose(language_model.chances(weights, np.zeros(8, np.float32), rows), x / x.sum(1, keepdims=True), atol=1e-3)
