"""Reading the raw exports.

Each raw table is a folder (or file) named after the table under one root,
in Parquet or header CSV. Tables are read with their declared schema, never
an inferred one, so a type drift fails loudly at read time instead of
silently changing results.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.schemas import RAW_TABLES, raw_schema


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{table}.parquet"
    return f"{root}/{table}"


def source_identity(spark: SparkSession, root: str, fmt: str = "parquet", tables=RAW_TABLES) -> str:
    """A digest of the name, size and modification time of every file of the
    raw tables; it changes when any file is replaced, also under its old name.

    Files on a local or mounted file system are looked up directly, others are
    listed by Spark without reading their content."""
    paths = [table_path(root, t, fmt) for t in tables]
    local = [p.removeprefix("file:") for p in paths if "://" not in p or p.startswith("file:")]
    if len(local) == len(paths) and all(map(os.path.exists, local)):
        marks = []
        for path in local:
            files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names] or [path]
            marks += [(f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files]
        return hashlib.sha256(repr(sorted(marks)).encode()).hexdigest()
    mark = F.xxhash64("path", "length", "modificationTime")
    return repr(tuple(table_files(spark, paths).agg(F.count("*"), F.bit_xor(mark), F.sum("length")).first()))


def table_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, length, modificationTime`` of every file under ``paths``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def stream_path(root: str, table: str) -> str:
    """A path pattern a file stream can watch for one table: the table's
    folder, or its single file (a stream source needs a folder or a glob)."""
    return f"{root.rstrip('/')}/{{{table}.parquet}}"


def read_raw_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw table with its declared schema; raises when it is missing."""
    reader = spark.read.schema(raw_schema(table))
    path = table_path(root, table, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    raise ValueError(f"unsupported raw format {fmt!r}")


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet", tables=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw tables in load order; the first missing table raises."""
    return {t: read_raw_table(spark, root, t, fmt) for t in tables}


def try_read_raw_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The raw table, or None when it cannot be read (missing folder)."""
    try:
        df = read_raw_table(spark, root, table, fmt)
        df.schema  # resolves the path
        return df
    except Exception as exc:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def table_profile(spark: SparkSession, root: str, fmt: str = "parquet", tables=RAW_TABLES) -> DataFrame:
    """Row and distinct-row count of every raw table, and whether it was found.

    Both counts come from one aggregation per table: group on every column
    (map-side partial aggregation removes most copies before the shuffle),
    then count groups and sum their sizes. The tables are unioned into one
    plan, so one Spark job profiles them all.
    """
    parts = []
    for t in tables:
        df = try_read_raw_table(spark, root, t, fmt)
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(t).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(0).cast("long").alias("rows"),
                    F.lit(0).cast("long").alias("distinct_rows"),
                )
            )
            continue
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            counted.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(t).alias("table_name"),
                F.lit(True).alias("present"),
                "rows",
                "distinct_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
