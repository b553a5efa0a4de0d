"""Jobs over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import archives, credentials, decontamination, language, licenses, line_templates, mixing, near_duplicates, phrases, quality, toxicity, urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    return language.identify(docs, dictionaries).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License text in every document."""
    return licenses.license_summary(_table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is worth fetching text from."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "reason")


def drop_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=4)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
        "leak.spans",
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list all records in the order of the merged index."""
    found = archives.archive_pages(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = quality.learn_ratios(docs, _table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, ratios).select("doc_id", "quality.*")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in an order in which every source keeps to its share."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and other secrets in every document."""
    return credentials.secret_summary(_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    examples = toxicity.learn_examples(docs, _table(spark, tables_dir, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, examples)
    return found.select("doc_id", held_out.alias("held_out"), "toxicity.score", F.col("toxicity.toxic").cast("int").alias("predicted"), "toxicity.evidence")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))
