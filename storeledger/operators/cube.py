"""Sales totals at every level of store, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key
from storeledger.operators.common import money_sum, task_count

LEVELS = {"all_stores": "store_id", "all_categories": "category_id", "all_months": "month"}


def sales_cube(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per store, category and month with lines, and all their subtotals.

    ``all_stores``, ``all_categories`` and ``all_months`` tell a subtotal from an
    unknown category or month. A basket has one store and month, but may count in
    several categories; one of its categories stands for the whole basket where
    categories are added up. So lines are counted once, and the levels are made
    from their small table."""
    category = products.groupBy("product_id").agg(F.max("category_id").alias("category_id"))
    sums = [F.sum("units").cast("long").alias("units"), money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit")]
    # By basket once: the parts of a basket and its first one need no other shuffle.
    lines = fact.join(category, "product_id", "left").repartition(task_count(fact), "transaction_id").select(
        "transaction_id", "store_id", "category_id", "date_key",
        F.col("quantity").alias("units"), F.col("net_revenue").alias("revenue"), F.col("gross_profit").alias("profit"),
    )
    parts = lines.groupBy("transaction_id", "store_id", "category_id", "date_key").agg(*sums)
    first = F.row_number().over(Window.partitionBy("transaction_id").orderBy("category_id")) == 1
    month = F.trunc(date_from_key("date_key"), "month").cast("date")
    finest = (
        parts.select("*", month.alias("month"), first.cast("long").alias("whole"))
        .groupBy(*LEVELS.values())
        .agg(F.count("*").alias("parts"), F.sum("whole").alias("whole"), *sums)
    )
    totalled = [(F.grouping(c) == 1).alias(name) for name, c in LEVELS.items()]
    baskets = F.when(F.grouping("category_id") == 1, F.sum("whole")).otherwise(F.sum("parts"))
    cube = finest.cube(*LEVELS.values()).agg(*totalled, baskets.alias("baskets"), *sums)
    return cube.select(*LEVELS, *LEVELS.values(), "baskets", "units", "revenue", "profit")
