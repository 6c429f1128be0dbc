"""Each operator applied to a folder of tables with the settings used in production."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import decontaminate, embeddings, language, language_model, link_trust, mixing, personal, repeats, sharding, simhash, warc, whitening
from fundlake.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn and share
    one and a half times the corpus, none above twice its own size."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.count_words("text").alias("size"))
    plan = mixing.plan_copies(docs, F.col("size"), weights=(5, 2, 1), share=1.5, most=2.0)
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, copies of a text together."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    placed = sharding.shard_documents(docs, 24, F.col("size"), F.col("text_hash"))
    return placed.select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over three-word shingles and two bits."""
    return simhash.document_groups(table(spark, folder, "documents"), shingle=3, distance=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document inside ten-word passages of benchmark items, and those items."""
    docs, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = docs.select("doc_id", decontaminate.benchmark_hits("text", items, window=10).alias("f"))
    n_hit = F.aggregate("f.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    names = F.array_join(F.array_sort(F.transform("f.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "f.n_words", n_hit.alias("n_hit"), F.size("f.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("f.hits") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = spark.sparkContext.broadcast(language.train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict("text", model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, then to new ones that hold equal payloads once, as read back from these."""
    base = f"{checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(warc.page_records(table(spark, folder, "pages")), f"{base}/captured")
    warc.deduplicate_archive(spark, f"{base}/captured", f"{base}/kept")
    return warc.revisited_pages(warc.read_archive(spark, f"{base}/kept", with_payload=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors whose labels are equal and whose cosine is 0.93 or more."""
    vectors = embeddings.vector_links(table(spark, folder, "embeddings"), least=0.93)
    return vectors.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 13-word passages that a document with a smaller id has."""
    out = repeats.remove_repeats(table(spark, folder, "documents"), length=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a language model finds every document, learnt from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return language_model.score_documents(table(spark, folder, "documents"), held_out)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict matches, and all spans."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal.personal_data("text", personal.fit_judge(docs)).alias("f"))
    count = lambda kind: F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(k) for k in personal.KINDS], F.sha2(text("f.base"), 256).alias("base_sha256"), text("f.spans").alias("spans"))


#: Rules for the URLs of pages: some top-level domains by language, and two parts of one domain.
URL_RULES = [
    link_trust.Rule("allow", "org", "/"), link_trust.Rule("block", "example.org", "/es/"), link_trust.Rule("block", "example.org", "/en/1"),
    link_trust.Rule("allow", "com", "/fr/"), link_trust.Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by the longest rule for its URL or else by its host's links."""
    return link_trust.judge_pages(table(spark, folder, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their 16 strongest principal components, scaled to equal spread."""
    return whitening.whiten(table(spark, folder, "embeddings"), count=16)
