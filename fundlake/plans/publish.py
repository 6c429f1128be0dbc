"""Jobs that publish the marts: JSON export, the document corpus, the vector
table, bulk answers to the question log, and per-entity statements."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import analytics, answers, documents, questions, reports, retrieval
from fundlake.session import checkpoint_dir
from fundlake.sources.lake import open_partitions

MART_NAMES = {
    "client": "client_portfolio_summary", "advisor": "advisor_performance", "scheme": "scheme_performance",
    "revenue": "revenue", "sip": "sip_analytics", "redemption": "redemption_analytics",
    "amc": "amc_business", "executive": "executive_dashboard",
}


def mart_json_export(spark: SparkSession, marts: Mapping[str, DataFrame | None], folder: str) -> DataFrame:
    """Write each mart as JSON records under <folder>/<mart_name>/ (explicit nulls,
    ISO dates), read it back under the mart's schema and count both sides."""
    out = []
    for short, df in marts.items():
        if df is None:
            continue
        name = MART_NAMES[short]
        path = f"{folder.rstrip('/')}/{name}"
        obs = Observation(f"json_{name}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd")
         .json(path))
        back = spark.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(path)
        out.append((name, int(obs.get["rows"]), back.count()))
    return spark.createDataFrame(out, "mart_name string, rows_written bigint, rows_read bigint")


def read_mart_json(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(f"{folder.rstrip('/')}/{name}")


def document_corpus_build(marts: Mapping[str, DataFrame | None], folder: str | None = None) -> DataFrame:
    """Every mart row as a document; written as JSON partitioned by mart when a folder is given."""
    corpus = documents.document_corpus(marts)
    if folder:
        with open_partitions(corpus.sparkSession):
            corpus.write.mode("overwrite").partitionBy("mart").json(folder)
    return corpus


def vector_index_build(corpus: DataFrame, folder: str | None = None,
                       encoder: Callable[[Column], Column] | None = None) -> DataFrame:
    """Embed every document and store (chunk_id, mart, text, metadata, embedding) by mart."""
    vectors = retrieval.embed_texts(corpus, "text", "embedding", encoder)
    if folder:
        with open_partitions(corpus.sparkSession):
            vectors.write.mode("overwrite").partitionBy("mart").parquet(folder)
    return vectors


def question_answer_batch(
    question_log: DataFrame, marts: Mapping[str, DataFrame],
    corpus: DataFrame | None = None, k: int = retrieval.DEFAULT_K,
    encoder: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """(question_id, route, mart, position, name, metric, value, text): the answer of every question with text.

    Company figures, counts, single fields, comparisons, totals, averages and rankings are computed, one row
    per figure. The advisor scorecard and thresholds are answered in ``text``-free rows too: the ten best
    advisors, and the number of clients beyond the threshold. Descriptive questions get a prompt with
    their retrieved documents. Report requests have a single row without an answer: their statements are
    written by requested_statements. Equal questions are answered once and the rows given to each."""
    routes = questions.question_routes(question_log)
    t = question_log.join(routes, "question_id").withColumn("q", questions.normalized(F.col("text")))
    none = F.lit(None)

    def rows(df: DataFrame, position: Column = none, name: Column = none, metric: Column = none, value: Column = none, text: Column = none) -> DataFrame:
        return df.select("question_id", position.cast("long").alias("position"), name.cast("string").alias("name"), metric.cast("string").alias("metric"),
                         value.cast("double").alias("value"), text.cast("string").alias("text"))

    of = lambda route: t.filter(F.col("route") == route)
    first = t.groupBy("q").agg(F.min("question_id").alias("first"))
    repeated = t.select("question_id", "q").join(first, "q").select("question_id", "first")
    metrics = answers.metric_answers(question_log, marts).withColumnRenamed("question_id", "first").join(repeated, "first")
    compared = answers.comparison_answers(of("comparison").select("question_id", "text"), marts["advisor"], marts["scheme"], marts["amc"])
    sides = compared.select("question_id", "metric", F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"name_{s}").alias("name"), F.col(f"value_{s}").alias("value")) for i, s in enumerate("ab", 1)])))
    fields = analytics.client_field_answers(of("client").select("question_id", "text"), marts["client"])
    redeemed = marts["redemption"].select(F.lit("redemption").alias("mart"), "redemption_count").groupBy("mart").agg(F.sum("redemption_count").alias("entity_count"))
    counts = of("count").join(F.broadcast(analytics.count_entities(marts).unionByName(redeemed)), "mart", "left")
    limits = questions.question_ranking_terms(of("threshold").select("question_id", "text")).select("question_id", "threshold", "operator")
    best = analytics.rank_scorecard(analytics.advisor_scorecard(marts["client"], marts["advisor"]), by="total_profit", n=10)
    parts = [
        rows(metrics, F.col("rank"), F.col("name"), F.col("metric"), F.col("value")),
        rows(sides, F.col("i"), F.col("name"), F.col("metric"), F.col("value")),
        rows(fields, name=F.col("name"), metric=F.col("field"), value=F.col("number")),
        rows(counts, metric=F.lit("count"), value=F.col("entity_count")),
        rows(limits.join(clients_beyond(limits, marts["client"]), ["threshold", "operator"], "left"), metric=F.lit("clients"), value=F.coalesce("clients", F.lit(0))),
        rows(of("executive").join(F.broadcast(analytics.executive_summary_text(marts["executive"]).withColumnRenamed("text", "summary"))), text=F.col("summary")),
        rows(of("scorecard").join(F.broadcast(best)), F.col("rank"), F.col("advisor_name"), F.lit("total_profit"), F.col("value")),
        rows(retrieved_prompts(of("retrieval"), marts, corpus, k, encoder), text=F.coalesce("prompt", "answer")),
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return routes.join(found, "question_id", "left")


def clients_beyond(limits: DataFrame, summary: DataFrame) -> DataFrame:
    """(threshold, operator, clients): how many clients gained more, or less, than each whole percent.

    Gains are counted per percent first, so that only these counts meet the distinct thresholds."""
    gain = F.col("gain_percent")
    per_percent = summary.filter(gain.isNotNull()).groupBy(F.ceil(gain).alias("up"), F.floor(gain).alias("down")).agg(F.count("*").alias("n"))
    beyond = ((F.col("operator") == "gt") & (F.col("up") > F.col("threshold"))) | ((F.col("operator") == "lt") & (F.col("down") < F.col("threshold")))
    return limits.select("threshold", "operator").distinct().join(F.broadcast(per_percent), beyond).groupBy("threshold", "operator").agg(F.sum("n").alias("clients"))


def retrieved_prompts(asked: DataFrame, marts: Mapping[str, DataFrame], corpus: DataFrame | None = None, k: int = retrieval.DEFAULT_K,
                      encoder: Callable[[Column], Column] | None = None) -> DataFrame:
    """A prompt for every question of ``asked`` (question_id, text, mart) with its k nearest documents, of its mart if it has one."""
    checkpoint_dir(asked.sparkSession)
    docs = retrieval.embed_texts(documents.document_corpus(marts) if corpus is None else corpus, "text", "vec", encoder).withColumn(
        "doc_id", F.xxhash64("chunk_id", "text")).checkpoint()
    q_all = retrieval.embed_texts(asked, "text", "vec", encoder).select(F.col("question_id").alias("id"), F.coalesce(F.col("mart"), F.lit("*")).alias("grp"), "vec")
    both = docs.select(F.col("doc_id").alias("id"), F.explode(F.array(F.col("mart"), F.lit("*"))).alias("grp"), "vec")
    hits = retrieval.knn(q_all, both, k=k, block_rows=retrieval.QUESTION_BLOCK_ROWS)
    return retrieval.grounded_prompts(asked.select("question_id", "text"), hits, docs.select("doc_id", "chunk_id", "text"))


def requested_statements(resolved: DataFrame, bundles: DataFrame, folder: str) -> DataFrame:
    """(question_id, mart, status, entity_id, file_name) per report request, after writing the pages of
    all matched ones to ``folder``: one row per page, sorted by file_name so that one page is found fast.

    ``resolved`` has one row per request; a request that matches nothing keeps its status and has no file."""
    name = reports.statement_file_name(F.col("mart"), F.col("entity_id"), F.lit(1))
    checkpoint_dir(resolved.sparkSession)
    requests = resolved.select("question_id", "mart", "status", "entity_id", F.when(F.col("status") == "matched", name).alias("file_name")).checkpoint()
    wanted = requests.filter("file_name is not null").select("mart", F.coalesce("entity_id", F.lit(-1)).alias("_id")).distinct()
    asked = bundles.withColumn("_id", F.coalesce("entity_id", F.lit(-1))).join(wanted, ["mart", "_id"], "left_semi").drop("_id")
    reports.report_statements(asked).repartitionByRange("file_name").sortWithinPartitions("file_name").write.mode("overwrite").parquet(folder)
    return requests


def report_statement_batch(
    summary: DataFrame, perf: DataFrame, schemes: DataFrame, amcs: DataFrame, sips: DataFrame,
    redemptions: DataFrame, executive: DataFrame, narratives: DataFrame | None = None, folder: str | None = None,
) -> DataFrame:
    """Statement pages of every client, advisor, scheme and fund house plus the executive
    page, written as a table of (file_name, mart, entity_id, part, html)."""
    bundles = reports.entity_bundles(summary, perf, schemes, amcs, sips, redemptions).unionByName(
        reports.executive_uniform(executive, perf, schemes)
    )
    pages = reports.report_statements(bundles, narratives)
    if folder:
        with open_partitions(pages.sparkSession):
            pages.write.mode("overwrite").partitionBy("mart").parquet(folder)
    return pages
