"""The stages from documents to shards on a small corpus with copies, a benchmark passage and text in no language."""

from __future__ import annotations

import random

import corpus_pipeline


def test_from_documents_to_shards(spark, tmp_path):
    rng = random.Random(4)
    words = {lang: [f"{start}{a}{b}" for a in "aeiou" for b in "nrstl"] for lang, start in (("en", "th"), ("de", "sch"))}
    text = lambda lang, n=40: " ".join(rng.choices(words[lang], k=n))
    passage = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(i, text(lang := "en" if i % 3 else "de"), lang, f"s{i % 4}") for i in range(120)]
    rows += [(200 + i, rows[5][1], "en", "s0") for i in range(30)]  # copies
    rows += [(300, f"{text('en')} {passage} {text('en')}", "en", "s1"), (301, "12 ½ --", None, "s1"), (302, None, None, None), (303, "", "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "mine", -1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, shard string, slot int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    assert kept <= set(range(120)) | {200 + i for i in range(30)} | {300} and len(kept & {5, *range(200, 230)}) <= 1
    assert len(kept) > 100  # a mix may leave out some documents of a light source
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in out)
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert set(by_shard) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in by_shard.values())
