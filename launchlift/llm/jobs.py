"""Corpus jobs: each applies one operator to a whole table of the folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlift.llm import (
    bpe,
    filter_audit,
    lattice,
    license_notices,
    metric_tree,
    mixture,
    personal_data,
    sentence_pieces,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
)

#: Longest text, in tokens, that a training window takes.
WINDOW_TOKENS = 1024


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings within each label: links and component of every vector."""
    vectors = table(spark, root, "embeddings").withColumnRenamed("embedding", "vector")
    return lattice.similar_vectors(vectors, threshold=0.98)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, on components in steps of 1/1024."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = table(spark, root, "embeddings").select("vec_id", F.when(sound, steps).alias("vector"))
    return metric_tree.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of each document in bytes and tokens, and how much of it fits into a training window."""
    docs = table(spark, root, "documents")
    budget = token_counts.token_budget(F.col("text"), vocabulary_file(), WINDOW_TOKENS)
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), budget.alias("t"))
    return counted.select(
        "doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > WINDOW_TOKENS).alias("over_limit"), "t.fit_chars"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text that they decode to."""
    coded = bpe.round_trip(F.col("text"), vocabulary_file())
    return table(spark, root, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The same figures as for encoded documents, by a SentencePiece model and with begin and end ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = table(spark, root, "documents").select("doc_id", sentence_pieces.round_trip(F.col("text"), model).alias("coded"))
    return coded.select(
        "doc_id",
        bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, in every order of applying them."""
    masks = filter_audit.document_masks(
        table(spark, root, "documents"), F.coalesce("source", F.lit("")), filter_audit.text_filters(F.col("text"))
    )
    good, toxic = (F.coalesce(F.max(c) == 1, F.lit(False)).cast("int") for c in ("quality", "toxic"))
    labels = table(spark, root, "labels").groupBy("doc_id").agg(good.alias("good"), toxic.alias("toxic"))
    traits = ["good", "toxic"]
    counted = filter_audit.count_masks(masks.join(labels, "doc_id", "left").fillna(0, traits), 4, traits)
    return filter_audit.interaction_audit(counted, "ABCDE", traits)


def source_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.vocabulary_divergence(table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = table(spark, root, "documents").select(
        "doc_id", license_notices.license_notices(F.col("text")).alias("found")
    )
    return found.select("doc_id", "found.*").withColumns(
        {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents by fingerprints of three-word shingles, up to three bits apart."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, bits=3)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to read documents, and how often, for evenly weighted sources."""
    docs = table(spark, root, "documents")
    mixed = mixture.mix_sources(docs, mixture.word_count(F.col("text")))
    return mixed.select("doc_id", "source", "mixture.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the classifier on it."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Machine:
    """The toxicity classifier, trained on a sample of the labels that aren't held out."""
    return toxicity.train_on(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier that is trained on four fifths of the labels."""
    docs = table(spark, root, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_model(docs, table(spark, root, "labels")))
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, and where it stands."""
    found = table(spark, root, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    patterns = F.col("found.patterns")
    counts = [
        F.size(F.filter(patterns, lambda s: s["kind"] == i)).cast("long").alias(f"n_{name}")
        for i, name in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(patterns), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found.spans")).alias("spans"),
    )
