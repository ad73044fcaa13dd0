"""Building blocks shared by the report jobs.

Reports first reduce lines to the grain they need (basket, product, store,
month, day) with partial aggregation, and only then join the small result to
dimension attributes. A hot product or store therefore never meets a join as
raw lines, and global windows only ever run over bounded sets (months, days,
stores, categories) after aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import key_month, key_year


# Rows that one task sorts or groups at a time, so that they fit its memory.
ROWS_PER_TASK = 250_000


def task_count(*frames: DataFrame) -> int:
    """Over how many tasks to deal all rows of ``frames``: more rows get more tasks, not
    larger ones. Counting the rows of a Parquet table reads no data."""
    rows = sum(df.count() for df in frames)
    return max(frames[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(24,2)")


def to_baskets(lines: DataFrame) -> DataFrame:
    """One row per basket (transaction) with its header attributes and totals.

    Store, channel, date and customer are attributes of the header, so they
    are constant inside a basket and can ride along as grouping keys; a scope
    on them selects the same baskets whether applied to lines or to baskets.
    Reports that count baskets work on this frame, so distinct counting
    becomes a plain row count.
    """
    return lines.groupBy("transaction_id", "store_id", "channel", "date_key", "customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("gross_revenue").alias("gross"),
        money_sum("discount").alias("discount"),
        money_sum("net_revenue").alias("revenue"),
        money_sum("cost").alias("cost"),
        money_sum("gross_profit").alias("profit"),
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: units, lines, net revenue, profit and cost of its lines."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        money_sum("net_revenue").alias("revenue"),
        money_sum("gross_profit").alias("profit"),
        money_sum("cost").alias("cost"),
    )


def with_period(df: DataFrame, key: str = "date_key") -> DataFrame:
    return df.withColumn("year", key_year(key)).withColumn("month", key_month(key))


def monthly(baskets: DataFrame) -> DataFrame:
    """Per (year, month) of baskets with a date: baskets, revenue and profit."""
    b = with_period(baskets.where(F.col("date_key").isNotNull()))
    return b.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best n, then the n of those), so only n rows per task move; the rank
    window then runs over at most n rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_small(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Rank 1..N over a result bounded by a master list or the calendar
    (stores, channels, categories, months, days)."""
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def share_of_total(value: str, partition: Sequence[str] = ()) -> Column:
    """100 x value / total of value (over the partition); null on a zero total."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.try_divide(F.col(value).cast("double") * 100.0, F.sum(F.col(value).cast("double")).over(w))


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Single-row frames with disjoint columns put side by side.

    Each frame contributes its one row (or none); the union is collapsed with
    one aggregation, so no join is needed. Columns of an empty frame are null.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in out.columns])
