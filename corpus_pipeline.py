"""Prepares a text corpus for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept, and the folder of the tables. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.llm import bpe, jobs, mixture, personal_data, simhash, toxicity
from launchlift.sources.sinks import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that the classifier finds more likely toxic than not; none if no label is toxic."""
    model = jobs.toxicity_model(docs, jobs.table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id, if any has one.

    Ids may be missing or repeated, so a row is known by its id and a hash of its text.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("missing"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text"),
    )
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, bits=3)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind."""
    masked = docs.withColumn("text", personal_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def weight_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of small sources, so that no source dominates; every document stays.

    Rows come in the mixture's order. Those without an id share a position and are ordered by their text.
    """
    order = [F.col("mixture.position"), F.xxhash64("text")]
    mixed = mixture.mix_sources(docs, mixture.word_count(F.col("text")))
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("mixture")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it again."""
    coded = docs.withColumn("coded", bpe.round_trip(F.col("text"), jobs.vocabulary_file()))
    same = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return coded.select(
        "doc_id", "source", bpe.token_count(F.col("coded.ids")).alias("n_tokens"), "coded.ids", same.alias("exact")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source weights", weight_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written to the shared checkpoint folder."""
    docs, folder = jobs.table(spark, root, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
