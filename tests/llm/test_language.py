"""Language identification on held-out texts and odd rows."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from fundlake.llm import language


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = spark.sparkContext.broadcast(language.train(docs.where(~test)))
    told = docs.where(test & F.col("lang").isNotNull()).select("lang", language.predict("text", model).alias("p")).collect()
    assert len(told) > 20 and sum(r.lang == r.p.lang for r in told) >= 0.95 * len(told)
    assert all(0 <= r.p.score <= 1 for r in told)


def test_unseen_words_back_off_to_pieces(spark):
    rows = [("the thing there", "en"), ("ciónes nación ración", "es"), (None, "en"), ("lost", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["en", "es"]
    texts = pa.array(["Thethe", "canción!", None, "", "12 -- 4", "the", "ж"])
    out = language.score_texts(texts, language.WordScores(model)).to_pylist()
    assert [r["lang"] for r in out] == ["en", "es", "und", "und", "und", "en", "en"]
    assert out[2]["score"] == 0 and out[6]["score"] == 0.5


def test_rare_languages_stay(spark):
    common = [(" ".join(f"th{a}{b}" for b in "abcdefghij") + f" w{'x' * i}", "en") for i in range(300) for a in "klmno"]
    model = language.train(spark.createDataFrame([*common, ("ĝis ĉiuj ŝanĝoj", "eo")], "text string, lang string"), most_docs=50, most_words=40)
    assert model.languages == ["en", "eo"]
    assert language.score_texts(pa.array(["ĉiuj ŝanĝoj"]), language.WordScores(model)).to_pylist()[0]["lang"] == "eo"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = spark.sparkContext.broadcast(language.train(empty))
    out = spark.createDataFrame([("some text",)], "text string").select(language.predict("text", model).alias("p")).first()
    assert out.p.lang == "und" and out.p.score == 0


def test_fractions_and_powers_are_no_letters():
    assert [language.letters(w.encode()) for w in ("½", "x²", "Ⅳ½", "naïve!", "12")] == ["", "x", "", "naïve", ""]
