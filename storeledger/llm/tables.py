"""Reading the text tables of a folder and naming scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (any path that Spark reads)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below the shared checkpoint folder, for files that a later
    step of the same job reads back."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def behind_filters(df: DataFrame) -> DataFrame:
    """``df`` with a row count observed on it, below which Spark moves no filter.

    Where columns are built on one another, a filter that moved below them would
    hold the work of each as often as the next one uses it."""
    return df.observe(f"rows-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
