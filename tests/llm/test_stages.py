"""The corpus stages one after another."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from storeledger.llm import stages
from tests.llm.odd import documents, prose


def test_each_stage_acts_on_what_is_left(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    quality = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    good = stages.likely_good(spark, docs, sf001)
    assert good.columns == docs.columns
    seen = good.join(quality, "doc_id").groupBy("quality").count().collect()
    assert {r["quality"] for r in seen if r["count"] > 2} == {1}
    assert good.join(quality.where("quality = 1"), "doc_id").count() >= 0.98 * quality.where("quality = 1").count()
    ruled = stages.within_rules(spark, good, sf001)
    assert ruled.columns == docs.columns and 0 < ruled.count() < good.count()


def test_copies_go_and_the_rest_stays_whole(spark, sf001):
    near = prose(400, 3000).split()
    texts = [prose(400), prose(400), " ".join(near), " ".join([*near[:200], "other", *near[200:]]), prose(100, 9000)]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    once = stages.without_repeated_passages(spark, docs, sf001)
    assert once.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in once.collect()} == {i: texts[i] for i in (0, 2, 3, 4)}
    left = stages.one_per_class(spark, once, sf001)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {0, 2, 4}
    packed = stages.packed(spark, left, sf001)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {0, 2, 4}


def test_columns_of_any_name_pass(spark, sf001):
    docs = documents(spark, [prose(400), prose(400)]).withColumns({"removed_chunks": F.lit(7), "left_text": F.lit("x"), "a.b": F.lit(1)})
    (row,) = stages.without_repeated_passages(spark, docs, sf001).collect()
    assert (row["doc_id"], row["text"], row["removed_chunks"], row["left_text"], row["a.b"]) == (0, prose(400), 7, "x", 1)


def test_result_files_hold_one_length(spark):
    packed = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    files = packed.select("length", F.input_file_name().alias("file")).distinct().collect()
    assert len({r["file"] for r in files}) == len(files) > 5
