"""Vector links against all pairs."""

from __future__ import annotations

import numpy as np

from fundlake.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def plain(rows, least):
    good = [(i, np.array(v, float), c) for i, (_, v, c, _) in enumerate(rows) if v and c is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    root, n = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, u, c in good:
        for j, v, d in good:
            if i < j and c == d and len(u) == len(v) and u @ v / np.sqrt((u @ u) * (v @ v)) >= least:
                n[i], n[j] = n[i] + 1, n[j] + 1
                root[find(j)] = find(i)
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r[0])
    return sorted((str(r[0]), n[i], str(min((x for x in groups[find(i)] if x is not None), default=None))) for i, r in enumerate(rows))


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    monkeypatch.setattr(embeddings, "LEAF", 8)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 12))
    rows = [(1000 - i, (centres[rng.integers(40)] * rng.uniform(0.1, 9) + rng.normal(size=12) * 0.25).tolist(), int(rng.integers(3)), 0) for i in range(600)]
    rows += [(2000 + i, rows[5][1], rows[5][2], 0) for i in range(150)]
    rows += [(5, None, 1, 0), (6, [], 1, 0), (7, [0.0] * 12, 1, 0), (8, [float("nan")] * 12, 1, 0), (9, [1.0, None], 1, 0), (10, rows[0][1], None, 0),
             (11, rows[0][1], None, 0), (None, rows[1][1], rows[1][2], 0), (12, [1.0, 2.0], 1, 0), (12, [2.0, 4.0], 1, 0), (13, [1e-30, 2e-30], 1, 0), (14, [float("inf"), 0.0], 1, 0)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], c, k) for i, v, c, k in rows]
    out = embeddings.vector_links(spark.createDataFrame(rows, SCHEMA).repartition(4), 0.93).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in out) == plain(rows, 0.93)


def test_no_vectors(spark):
    assert embeddings.vector_links(spark.createDataFrame([], SCHEMA)).count() == 0
    assert embeddings.vector_links(spark.createDataFrame([(1, None, 1, 0)], SCHEMA)).collect()[0].n_links == 0
