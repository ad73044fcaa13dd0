"""How long stores were out of stock, and what that cost them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key

_PAIR = ("store_id", "product_id")


def stock_periods(inventory: DataFrame) -> DataFrame:
    """Stretches with stock and without (``is_empty``) of every product in a store:
    first and last day, days, sum of each day's stock, units that went out.

    A balance holds until the next movement, the last one up to the latest date of
    the whole table. Balances that follow each other without stock are one stretch."""
    last_day = inventory.agg(F.date_add(date_from_key(F.max("date_key")), 1).alias("end"))
    series = Window.partitionBy(*_PAIR).orderBy("day")
    balances = (
        inventory.crossJoin(last_day)
        .withColumn("day", date_from_key("date_key"))
        .withColumn("days", F.date_diff(F.coalesce(F.lead("day").over(series), "end"), "day").cast("long"))
        .withColumn("is_empty", F.col("stock_on_hand") <= 0)
        .withColumn("changed", (~F.col("is_empty").eqNullSafe(F.lag("is_empty").over(series))).cast("int"))
        .withColumn("stretch", F.sum("changed").over(series))
    )
    return balances.groupBy(*_PAIR, "stretch").agg(
        F.first("is_empty").alias("is_empty"),
        F.min("day").alias("first_day"),
        F.date_add(F.min("day"), (F.sum("days") - 1).cast("int")).alias("last_day"),
        F.sum("days").alias("days"),
        F.sum(F.col("stock_on_hand") * F.col("days")).alias("stock_days"),
        F.sum("qty_out").alias("qty_out"),
    ).drop("stretch")


def stock_outs(periods: DataFrame) -> DataFrame:
    """Every stock-out with its first and last day."""
    return periods.where("is_empty").select(*_PAIR, "first_day", "last_day", "days")


def stock_availability(periods: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and product: days, mean stock over them, stock-outs, and the sales
    lost if the product had sold on its empty days as on the others."""
    empty = F.col("is_empty")
    pairs = periods.groupBy(*_PAIR).agg(
        F.sum("days").alias("days"),
        (F.sum("stock_days").cast("double") / F.sum("days")).alias("mean_stock"),
        F.count_if(empty).alias("stockouts"),
        F.coalesce(F.sum(F.when(empty, F.col("days"))), F.lit(0)).alias("empty_days"),
        F.coalesce(F.max(F.when(empty, F.col("days"))), F.lit(0)).alias("longest_days"),
        F.sum("qty_out").alias("qty_out"),
    )
    stocked = (F.col("days") - F.col("empty_days")).cast("double")
    prices = products.groupBy("product_id").agg(F.max("sell_price").cast("double").alias("price"))
    return (
        pairs.withColumn("lost_units", F.try_divide(F.col("empty_days").cast("double") * F.col("qty_out"), stocked))
        .join(prices, "product_id", "left")
        .select(
            *_PAIR, "days", "mean_stock", "stockouts", "empty_days", "longest_days", "lost_units",
            (F.col("lost_units") * F.col("price")).alias("lost_revenue"),
        )
    )
