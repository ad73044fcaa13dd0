"""Cleaning raw tables into the silver layer, and checking their constraints.

Cleaning keeps one row of every group of exact copies, turns every text date
into a date (ISO first, day-first as fallback, null when neither is valid)
and labels missing customer gender and city as 'Unknown'. Nothing else
changes: case, white space and Unicode stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import iso_date, mixed_date
from storeledger.params import UNKNOWN
from storeledger.schemas import DATE_COLUMNS, FOREIGN_KEYS, NULLABLE, RAW_TABLES, key_column

FILLED_COLUMNS = {"customers": ("gender", "city")}


def dedup_rows(df: DataFrame) -> DataFrame:
    """Exact copies kept once (a hash aggregation on every column)."""
    return df.distinct()


def keys_on_many_rows(df: DataFrame) -> DataFrame:
    """The values of the key, the first column, that more than one row has."""
    key = df.columns[0]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNotNull() & (F.col("_n") > 1)).select(key)


def dedup_rows_by_keys(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """As :func:`dedup_rows`, given the :func:`keys_on_many_rows`.

    Copies have equal keys, so only rows with a repeated key, or none, are compared.
    Where these keys are few, no other row moves."""
    alone, many = _split_by_keys(df, repeated)
    return alone.union(many.distinct())


def _split_by_keys(df: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a key of their own, and the others."""
    key = df.columns[0]
    alone = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    return alone, df.join(repeated, key, "left_semi").union(df.where(F.col(key).isNull()))


def dedup_by_key(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the first in ``order`` (default: all other
    columns ascending), so the kept row does not depend on partitioning.

    The pick is an aggregation (``min`` of a struct whose leading fields are
    the order columns) rather than a window, so rows are reduced on the map
    side before the shuffle and a repeated key never gathers in one task.
    """
    others = [c for c in df.columns if c != key]
    order = order or others
    rest = [c for c in others if c not in order]
    picked = df.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def normalise(table: str, df: DataFrame) -> DataFrame:
    """Date columns parsed and missing customer attributes labelled."""
    cols = []
    dates = set(DATE_COLUMNS.get(table, ()))
    filled = set(FILLED_COLUMNS.get(table, ()))
    for c in df.columns:
        if c in dates:
            cols.append(mixed_date(c).alias(c))
        elif c in filled:
            cols.append(F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def clean_table(table: str, raw: DataFrame) -> DataFrame:
    """The cleaned version of one raw table."""
    return normalise(table, dedup_rows(raw))


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: clean_table(t, df) for t, df in raw.items()}


REPORT_COLUMNS = ("table_name", "rows_read", "dup_removed", "dates_repaired", "dates_invalid", "nulls_filled", "rows_written")


def count_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with ``_n``, the number of copies each had."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def count_copies_by_keys(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """As :func:`count_copies`, given the :func:`keys_on_many_rows`; no other row moves."""
    alone, many = _split_by_keys(df, repeated)
    return alone.withColumn("_n", F.lit(1).cast("long")).union(count_copies(many))


def cleaning_metrics(table: str) -> list:
    """Aggregates over :func:`count_copies` output that describe the cleaning.

    rows_read (rows before dedup), rows_written (distinct rows),
    dates_repaired (non-null date texts that were not valid ISO but became
    dates), dates_invalid (non-null date texts that became null) and
    nulls_filled (gender and city nulls labelled), the last three over the
    written rows.
    """
    repaired = F.lit(0)
    invalid = F.lit(0)
    for c in DATE_COLUMNS.get(table, ()):
        present = F.col(c).isNotNull()
        repaired = repaired + F.when(present & iso_date(c).isNull() & mixed_date(c).isNotNull(), 1).otherwise(0)
        invalid = invalid + F.when(present & mixed_date(c).isNull(), 1).otherwise(0)
    filled = F.lit(0)
    for c in FILLED_COLUMNS.get(table, ()):
        filled = filled + F.when(F.col(c).isNull(), 1).otherwise(0)
    return [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
        F.count(F.lit(1)).cast("long").alias("rows_written"),
        F.coalesce(F.sum(repaired), F.lit(0)).cast("long").alias("dates_repaired"),
        F.coalesce(F.sum(invalid), F.lit(0)).cast("long").alias("dates_invalid"),
        F.coalesce(F.sum(filled), F.lit(0)).cast("long").alias("nulls_filled"),
    ]


def report_row(table: str, m: dict) -> tuple:
    return (
        table, m["rows_read"], m["rows_read"] - m["rows_written"], m["dates_repaired"], m["dates_invalid"],
        m["nulls_filled"], m["rows_written"],
    )


def cleaning_report(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the counts of what cleaning did (see
    :func:`cleaning_metrics`). One aggregation per table: group on all
    columns, then sum conditional counts over the groups."""
    parts = []
    for table in RAW_TABLES:
        if table not in raw:
            continue
        agg = count_copies(raw[table]).agg(*cleaning_metrics(table))
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("rows_written")).alias("dup_removed"),
                "dates_repaired",
                "dates_invalid",
                "nulls_filled",
                "rows_written",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(pairs: list[tuple[str, str]]) -> str:
    """SQL ``stack`` expression turning (label, column) pairs into rows."""
    body = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return f"stack({len(pairs)}, {body}) as (column_name, violations)"


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared keys, NOT NULL columns and foreign keys.

    ``tables`` are the tables with exact copies kept once. One row per check:
    'unique' on the first column (rows whose non-null value appears on more
    than one row), 'not_null' on every column not declared nullable (null
    rows), 'foreign_key' on every declared reference (rows whose non-null
    value is absent from the referenced key). rows_checked is the table's
    row count. Not-null counts of a table share one scan; key checks are one
    aggregation each; for references, the rows per value are counted first and
    the counts joined to the distinct referenced keys.
    """
    parts = []
    for table in RAW_TABLES:
        if table not in tables:
            continue
        df = tables[table]
        nullable = set(NULLABLE.get(table, ()))
        checked = [c for c in df.columns if c not in nullable]
        agg = df.agg(
            F.count(F.lit(1)).cast("long").alias("_rows"),
            *[F.count_if(F.col(c).isNull()).cast("long").alias(f"_null_{c}") for c in checked],
        )
        parts.append(
            agg.selectExpr("_rows as rows_checked", _stack([(c, f"_null_{c}") for c in checked])).select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.lit("not_null").alias("check_name"),
                "rows_checked",
                F.col("violations").cast("long"),
            )
        )
        key = key_column(table)
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        repeated = F.col(key).isNotNull() & (F.col("_n") > 1)
        parts.append(
            per_key.agg(
                F.sum("_n").cast("long").alias("rows_checked"),
                F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("violations"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.lit("unique").alias("check_name"),
                F.coalesce("rows_checked", F.lit(0)).cast("long").alias("rows_checked"),
                "violations",
            )
        )
    for table, col, target, target_col in FOREIGN_KEYS:
        if table not in tables or target not in tables:
            continue
        keys = tables[target].select(F.col(target_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        # One row per value meets the keys, however many rows hold the value.
        counted = tables[table].groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        orphan = F.col("_known").isNull() & F.col(col).isNotNull()
        parts.append(
            counted.join(keys.withColumn("_known", F.lit(True)), col, "left").agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_checked"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("violations"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit("foreign_key").alias("check_name"),
                "rows_checked",
                "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
