"""Branch reports: ranking, gaps, weakest regular branch, margins and mixes.

Stores are a fixed master list (a few dozen rows), so windows over the
per-store result are small; lines reach them only after reduction to one row
per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.numeric import pct, ratio
from storeledger.operators.common import money_sum, rank_small, share_of_total, with_period


def per_branch(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (store_name, city, store_type) with sales: baskets, revenue, profit."""
    per_store = baskets.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    attrs = stores.select("store_id", "store_name", "city", "store_type").distinct()
    return (
        per_store.join(attrs, "store_id")
        .groupBy("store_name", "city", "store_type")
        .agg(
            F.sum("baskets").cast("long").alias("baskets"),
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
    )


def branch_ranking(baskets: DataFrame, stores: DataFrame, prefix: str = params.STORE_PREFIX) -> DataFrame:
    """Every branch ranked by revenue with baskets, profit, revenue share,
    margin, average order and the name without the chain prefix."""
    g = per_branch(baskets, stores)
    ranked = rank_small(g, [F.col("revenue").desc(), F.col("store_name").asc(), F.col("city").asc()])
    return ranked.select(
        "rank",
        "store_name",
        F.replace(F.col("store_name"), F.lit(prefix), F.lit("")).alias("short_name"),
        "city",
        "store_type",
        "baskets",
        "revenue",
        "profit",
        share_of_total("revenue").alias("share_pct"),
        pct("profit", "revenue").alias("margin_pct"),
        ratio("revenue", "baskets").alias("avg_order_value"),
    ).orderBy("rank")


def branch_gap(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Best and weakest branch, their ratio, the regular mean and the best margin."""
    g = per_branch(baskets, stores).withColumn("_margin", pct("profit", "revenue"))
    g = g.withColumn("_best", F.row_number().over(Window.orderBy(F.col("revenue").desc(), "store_name")))
    g = g.withColumn("_worst", F.row_number().over(Window.orderBy(F.col("revenue").asc(), "store_name")))
    g = g.withColumn(
        "_top_margin", F.row_number().over(Window.orderBy(F.col("_margin").desc_nulls_last(), "store_name"))
    )
    regular = F.col("store_type") == params.REGULAR_STORE
    agg = g.agg(
        F.max(F.when(F.col("_best") == 1, F.col("store_name"))).alias("best_store"),
        F.max(F.when(F.col("_best") == 1, F.col("revenue"))).alias("best_revenue"),
        F.max(F.when(F.col("_worst") == 1, F.col("store_name"))).alias("worst_store"),
        F.max(F.when(F.col("_worst") == 1, F.col("revenue"))).alias("worst_revenue"),
        F.count_if(regular).cast("long").alias("regular_stores"),
        F.avg(F.when(regular, F.col("revenue").cast("double"))).alias("regular_mean"),
        F.max(F.when(F.col("_top_margin") == 1, F.col("store_name"))).alias("best_margin_store"),
        F.max(F.when(F.col("_top_margin") == 1, F.col("_margin"))).alias("best_margin_pct"),
        F.count(F.lit(1)).alias("_stores"),
    ).where(F.col("_stores") > 0)
    return agg.select(
        "best_store",
        F.col("best_revenue").cast("decimal(24,2)"),
        "worst_store",
        F.col("worst_revenue").cast("decimal(24,2)"),
        ratio("best_revenue", "worst_revenue").alias("ratio"),
        "regular_stores",
        "regular_mean",
        "best_margin_store",
        "best_margin_pct",
    )


def weakest_regular(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """The weakest regular branch against the next weakest; no row with fewer than two."""
    g = per_branch(baskets, stores).where(F.col("store_type") == params.REGULAR_STORE)
    r = g.withColumn("_r", F.row_number().over(Window.orderBy(F.col("revenue").asc(), "store_name")))
    agg = r.agg(
        F.max(F.when(F.col("_r") == 1, F.col("store_name"))).alias("weakest_store"),
        F.max(F.when(F.col("_r") == 1, F.col("revenue"))).cast("decimal(24,2)").alias("weakest_revenue"),
        F.max(F.when(F.col("_r") == 2, F.col("store_name"))).alias("next_store"),
        F.max(F.when(F.col("_r") == 2, F.col("revenue"))).cast("decimal(24,2)").alias("next_revenue"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") >= 2)
    return agg.select(
        "weakest_store",
        "weakest_revenue",
        "next_store",
        "next_revenue",
        pct("weakest_revenue", "next_revenue").alias("ratio_pct"),
    )


def margin_spread(baskets: DataFrame, stores: DataFrame, narrow_points: float = 2.0) -> DataFrame:
    """Lowest and highest branch margin and whether they lie within two points."""
    g = per_branch(baskets, stores).where(F.col("revenue") != 0).withColumn("_m", pct("profit", "revenue"))
    agg = g.agg(F.min("_m").alias("min_margin_pct"), F.max("_m").alias("max_margin_pct"), F.count("_m").alias("_n"))
    spread = F.col("max_margin_pct") - F.col("min_margin_pct")
    return agg.where(F.col("_n") > 0).select(
        "min_margin_pct", "max_margin_pct", spread.alias("spread"), (spread < F.lit(narrow_points)).alias("narrow")
    )


def branch_channel_mix(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Each branch's revenue split over channels, on the full grid of branches
    and channels with lines (0 where a pair has none).

    Each branch has one row with its revenue by channel; the channels of all
    branches together, a short list, are then laid out on every row.
    """
    names = stores.select("store_id", "store_name").distinct()
    per_pair = (
        baskets.groupBy("store_id", "channel")
        .agg(money_sum("revenue").alias("revenue"))
        .join(names, "store_id")
        .groupBy("store_name", "channel")
        .agg(money_sum("revenue").alias("revenue"))
    )
    per_store = per_pair.groupBy("store_name").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "revenue"))).alias("_revenues"),
        F.collect_list("channel").alias("_channels"),
    )
    channels = F.array_distinct(F.flatten(F.collect_set("_channels").over(Window.partitionBy())))
    grid = per_store.withColumn("_all", channels).select("store_name", "_revenues", F.explode("_all").alias("channel"))
    revenue = F.coalesce(F.try_element_at("_revenues", "channel"), F.lit(0)).cast("decimal(24,2)")
    return grid.select("store_name", "channel", revenue.alias("revenue")).select(
        "store_name", "channel", "revenue", share_of_total("revenue", ["store_name"]).alias("share_pct")
    ).orderBy("store_name", "channel")


def branch_monthly(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per (store_name, year, month) with lines."""
    names = stores.select("store_id", "store_name").distinct()
    per_store_day = baskets.groupBy("store_id", "date_key").agg(F.sum("revenue").alias("revenue"))
    g = (
        with_period(per_store_day)
        .join(names, "store_id")
        .groupBy("store_name", "year", "month")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return g.orderBy("store_name", "year", "month")
