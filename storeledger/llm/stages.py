"""Steps that turn raw documents into packed training sequences.

Each takes a session, the documents that the step before left and the data
folder. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.line_dedup import remove_repeated_passages
from storeledger.llm.near_duplicates import near_duplicate_classes
from storeledger.llm.packing import in_buckets, pack_documents
from storeledger.llm.quality_model import fit_quality_model, score_documents
from storeledger.llm.quality_rules import apply_quality_rules
from storeledger.llm.tables import read_table
from storeledger.llm.tokens import default_tokenizer


def likely_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts. It learns from the
    labels of the documents that it is given."""
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    accepted = score_documents(docs, model).where("predicted = 1").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that no quality rule rejects."""
    kept = apply_quality_rules(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that an earlier one has. Documents of
    which nothing is left, such as exact copies, go; the first copy is whole."""
    whole = F.col("cut.removed_chunks") == 0
    changed = {
        "text": F.col("cut.text"),
        "n_chars": F.when(whole, F.col("docs.n_chars")).otherwise(F.length("cut.text")),
    }
    return (
        docs.alias("docs")
        .join(remove_repeated_passages(docs).alias("cut"), F.col("docs.doc_id") == F.col("cut.doc_id"))
        .where(whole | F.col("cut.text").rlike("\\S"))
        .select(*[changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])
    )


def one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as training sequences, in buckets of one length."""
    return in_buckets(pack_documents(docs, default_tokenizer()))
