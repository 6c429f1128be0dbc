"""From raw documents to training shards: texts in no known language go, one document of each group
of near duplicates stays, benchmark passages are cut out, sources are mixed to target weights, and
the mix is cut into shards.

Each stage takes (spark, docs, folder of tables) and returns the documents that it keeps; the last
adds their shard and slot. ``run`` writes each stage's result to the shared folder and reads it
again, so a lost executor costs at most a part of one stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import decontaminate, language, mixing, sharding, simhash
from fundlake.llm.queries import table
from fundlake.session import checkpoint_dir

#: A text whose best language has a smaller share of the probability than this is rejected.
LEAST_SCORE = 0.5
SHARDS = 24


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with some confidence; the model learns from those with a lang."""
    model = spark.sparkContext.broadcast(language.train(docs))
    told = docs.select(F.struct(*docs.columns).alias("row"), language.predict("text", model).alias("told"))
    return told.where((F.col("told.lang") != language.UNKNOWN) & (F.col("told.score") >= LEAST_SCORE)).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    clean = decontaminate.remove_benchmark(docs, table(spark, folder, "benchmark"), window=10)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as its source's target asks."""
    return mixing.mix_sources(docs, mixing.count_words("text"), weights=(5, 2, 1), share=1.5, most=2.0)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it, which replace columns of these names."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.shard_documents(docs, SHARDS, size).select(*kept, "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages over the documents of ``folder``."""
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
