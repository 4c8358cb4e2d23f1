"""Stages of the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from launchlift.llm import mixture


def test_one_document_stays_of_each_group_without_or_with_shared_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("d")),
            (None, text("d")), (3, text("e")), (3, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (3, "e")]
    assert sorted(((r.doc_id, r.text[0]) for r in kept.collect()), key=lambda r: r[1]) == want


def test_written_documents_are_in_the_mixture_s_order(spark):
    rows = [(i, "big" if i < 900 else "small", f"text {i}", "x") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string")
    found = [r.doc_id for r in corpus_pipeline.weight_sources(spark, docs, "").collect()]
    mixed = mixture.mix_sources(docs, mixture.word_count(F.col("text"))).select("doc_id", "mixture.position").collect()
    assert found == [r.doc_id for r in sorted(mixed, key=lambda r: r.position)]
    assert found != sorted(found) and len(found) > 1000


def test_clean_labels_keep_every_document(spark, tmp_path):
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, f"some plain text {i}") for i in range(40)] + [(None, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 41


def test_stages_take_columns_with_any_name(spark):
    rows = [(i, "web", f"text {i} a@b.org", 9, "x", "y", "z") for i in range(20)]
    names = "doc_id long, source string, text string, n_chars long, key string, plan string, epoch string"
    docs = spark.createDataFrame(rows, names)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mask_personal_data, corpus_pipeline.weight_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and found.where("key = 'x' and plan = 'y' and epoch = 'z'").count() >= 20


def test_encoded_documents_decode_to_their_text(spark):
    docs = spark.createDataFrame([(1, "a", "some text"), (2, None, None), (3, "b", "é 漢字")], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert all(r.exact for r in found.values()) and found[2].n_tokens == 0 and len(found[1].ids) == 4 * found[1].n_tokens
