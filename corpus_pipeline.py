"""From raw documents to a training corpus: each stage works on what the one before has kept.

Run it with ``run(spark, folder)``, where ``folder`` holds the ``documents`` and
``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, language, line_templates, mixing, near_duplicates
from tidewatch.llm.storage import stored


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unclear; without any labelled document there is nothing to judge by."""
    dictionaries = language.learn_dictionaries(docs)
    return language.keep_identified(docs, dictionaries) if dictionaries else docs


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; documents that consist of nothing else go."""
    left = line_templates.drop_recurring_lines(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "doc_id", "text"))
    row = F.col("_row").withField("text", F.col("text")).withField("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("_row.n_chars")))
    return left.where((F.col("n_dropped") == 0) | (F.trim("text") != "")).select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents into an order in which every source keeps to its share."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_clear_languages),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
