"""Report-model measures, season concentration and the what-if estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.numeric import pct, ratio
from storeledger.operators.common import combine_one_row, money_sum, monthly, rank_small, with_period


def bi_measures(baskets: DataFrame) -> DataFrame:
    """Revenue, profit, margin, units, baskets and average order over all sales."""
    agg = baskets.agg(
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("baskets"),
    )
    return agg.select(
        "revenue",
        "profit",
        pct("profit", "revenue").alias("margin_pct"),
        "units",
        "baskets",
        ratio("revenue", "baskets").alias("avg_order_value"),
    )


def bi_repeat_rate(baskets: DataFrame) -> DataFrame:
    """Repeat rate where the blank guest key counts as one customer."""
    per_customer = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_baskets"))
    agg = per_customer.agg(
        F.count(F.lit(1)).cast("long").alias("distinct_customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("_baskets") > 1)).cast("long").alias("repeat_customers"),
        F.coalesce(F.max(F.col("customer_id").isNull()), F.lit(False)).alias("has_guests"),
    )
    return agg.select(
        "distinct_customers",
        "repeat_customers",
        pct("repeat_customers", "distinct_customers").alias("repeat_rate_pct"),
        "has_guests",
    )


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Mean lines, units and net value per basket, and the largest basket."""
    agg = baskets.agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.avg(F.col("lines").cast("double")).alias("mean_lines"),
        F.avg(F.col("units").cast("double")).alias("mean_units"),
        F.avg(F.col("revenue").cast("double")).alias("mean_value"),
        F.max("lines").cast("long").alias("max_lines"),
    )
    return agg


def approx_monthly_baskets(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly basket counts by HyperLogLog++ sketch, exact revenue alongside.

    The sketch keeps a fixed-size register set per month, so no basket id
    list is shuffled or held; with ``rsd`` = 1 % the estimate stays well
    within 5 % of the exact count.
    """
    g = with_period(lines.where(F.col("date_key").isNotNull())).groupBy("year", "month").agg(
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("baskets_approx"),
        money_sum("net_revenue").alias("revenue"),
    )
    return g.orderBy("year", "month")


def season_concentration(baskets: DataFrame, top: int = 3) -> DataFrame:
    """Share of revenue in the best ``top`` months and their mean against the rest."""
    m = rank_small(monthly(baskets), [F.col("revenue").desc(), F.col("year").asc(), F.col("month").asc()], "_r")
    is_top = F.col("_r") <= top
    agg = m.agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.coalesce(F.sum(F.when(is_top, F.col("revenue"))), F.lit(0)).cast("decimal(24,2)").alias("top3_revenue"),
        F.sum("revenue").alias("_total"),
        F.avg(F.when(is_top, F.col("revenue").cast("double"))).alias("_top_mean"),
        F.avg(F.when(~is_top, F.col("revenue").cast("double"))).alias("_rest_mean"),
    )
    return agg.select(
        "months",
        "top3_revenue",
        pct("top3_revenue", "_total").alias("top3_share_pct"),
        F.try_divide(F.col("_top_mean"), F.col("_rest_mean")).alias("top_vs_rest"),
    )


def whatif_store_uplift(weakest: DataFrame, baskets: DataFrame) -> DataFrame:
    """Gain if the weakest regular branch sold as much as the next weakest.

    ``weakest`` is the one-row (or empty) result of weakest_regular without
    scope; the overall margin is over all baskets.
    """
    overall = baskets.agg(F.try_divide(F.sum("profit").cast("double"), F.sum("revenue").cast("double")).alias(
        "overall_margin"
    ))
    w = weakest.select(
        F.col("weakest_store").alias("store"),
        F.col("next_store").alias("peer"),
        (F.col("next_revenue") - F.col("weakest_revenue")).cast("decimal(24,2)").alias("revenue_gain"),
    )
    both = combine_one_row(w, overall).where(F.col("store").isNotNull())
    return both.select(
        "store",
        "peer",
        "revenue_gain",
        "overall_margin",
        (F.col("revenue_gain").cast("double") * F.col("overall_margin")).alias("profit_gain"),
    )


def whatif_total(cost_cut: DataFrame, store_uplift: DataFrame, repeat_uplift: DataFrame, baskets: DataFrame,
                 cut_pct: int = 5) -> DataFrame:
    """Sum of the three recurring yearly gains and their share of gross profit."""
    parts = combine_one_row(
        cost_cut.where(F.col("cut_pct") == cut_pct).select(F.col("profit_gain").alias("cost_cut_gain")),
        store_uplift.select(F.col("profit_gain").alias("store_gain")),
        repeat_uplift.select(F.col("profit_gain").alias("repeat_gain")),
        baskets.agg(money_sum("profit").alias("gross_profit")),
    )
    gains = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("cost_cut_gain", "store_gain", "repeat_gain")]
    yearly = gains[0] + gains[1] + gains[2]
    return parts.select(
        gains[0].alias("cost_cut_gain"),
        gains[1].alias("store_gain"),
        gains[2].alias("repeat_gain"),
        yearly.alias("yearly_gain"),
        F.col("gross_profit").cast("decimal(24,2)"),
        F.try_divide(yearly * 100.0, F.col("gross_profit").cast("double")).alias("share_pct"),
    )
