"""From raw documents to packed training sequences.

Every stage works on what its predecessor kept. Its result is written as Parquet
to the shared checkpoint folder and read back for the next one, so a lost executor
costs no more than the stage it ran. The last stage writes its own files, each with
sequences of one length, and these are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.llm import stages
from storeledger.llm.tables import read_table, scratch_folder

STAGES = [
    ("quality classifier", stages.likely_good),
    ("quality rules", stages.within_rules),
    ("repeated passages", stages.without_repeated_passages),
    ("near-duplicates", stages.one_per_class),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    *earlier, (_, last) = STAGES
    for name, stage in earlier:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return last(spark, docs, sf_dir)
