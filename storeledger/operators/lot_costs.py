"""What sold goods cost by the delivery lots they came from, first in first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key, mixed_date


def lot_costing(fact: DataFrame, lots: DataFrame) -> DataFrame:
    """Per store, product and month of sale: units, units beyond all deliveries,
    their cost by lot and as booked at the sale.

    The n-th unit sold is the n-th unit delivered, whichever came first. Months
    take up one stretch of units each, so lines are added up by month before they
    are ordered. The running cost of all deliveries is then read off where each
    month ends: the end points are sorted in among the lots and carry the last lot
    forward. A lot is thus never repeated for the sales that it covers."""
    day = date_from_key("date_key")
    sold = (
        fact.where("quantity > 0")
        .groupBy("store_id", "product_id", F.trunc(day, "month").cast("date").alias("month"))
        .agg(F.sum("quantity").cast("long").alias("units"), F.sum("cost").cast("decimal(24,2)").alias("booked_cost"))
    )
    pair = Window.partitionBy("store_id", "product_id")
    running = (Window.unboundedPreceding, Window.currentRow)
    before = (Window.unboundedPreceding, -1)
    ends = sold.withColumn("at", F.sum("units").over(pair.orderBy(F.col("month").asc_nulls_last()).rowsBetween(*running)))

    arrivals = pair.orderBy(F.col("arrived").asc_nulls_last(), "lot_id").rowsBetween(*before)
    value = (F.col("quantity") * F.col("unit_cost")).cast("decimal(24,2)")
    # Copies of a lot lie together once lots are dealt by pair, as the running sums need them.
    received = (
        lots.where("quantity > 0")
        .repartition("store_id", "product_id")
        .dropDuplicates()
        .withColumn("arrived", mixed_date("arrived_date"))
        .withColumn("at", F.coalesce(F.sum("quantity").over(arrivals), F.lit(0)))
        .withColumn("paid", F.coalesce(F.sum(value).over(arrivals), F.lit(0)).cast("decimal(24,2)"))
        .select("store_id", "product_id", "at", F.struct("at", "paid", "quantity", "unit_cost").alias("lot"))
    )
    along = pair.orderBy("at", F.col("lot").isNull()).rowsBetween(*running)
    both = ends.unionByName(received, allowMissingColumns=True).withColumn("lot", F.last("lot", ignorenulls=True).over(along))
    within = F.least(F.col("at") - F.col("lot.at"), F.col("lot.quantity"))
    matched = F.coalesce(F.col("lot.at") + within, F.lit(0))
    cost = F.coalesce(F.col("lot.paid") + within * F.col("lot.unit_cost"), F.lit(0)).cast("decimal(24,2)")
    months = both.where("units IS NOT NULL").select("*", matched.alias("matched"), cost.alias("cost"))
    previous = pair.orderBy("at")
    return months.select(
        "store_id",
        "product_id",
        "month",
        "units",
        (F.col("units") - F.col("matched") + F.coalesce(F.lag("matched").over(previous), F.lit(0))).alias("unmatched_units"),
        (F.col("cost") - F.coalesce(F.lag("cost").over(previous), F.lit(0))).cast("decimal(24,2)").alias("lot_cost"),
        "booked_cost",
    )
