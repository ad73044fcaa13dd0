"""Executive and sales-performance reports over a scope of fact lines.

Basket-grain reports take the baskets of a scope (one row per basket, see
:func:`storeledger.operators.common.to_baskets` and
:func:`storeledger.operators.scope.scoped_baskets`); product-grain reports
take the scoped lines. The same scope thus drives every figure. Ratios are
unrounded doubles and null on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import date_from_key, day_name, month_abbrev
from storeledger.functions.numeric import pct, ratio
from storeledger.operators.common import (
    money_sum,
    monthly,
    product_sales,
    rank_small,
    share_of_total,
    top_n,
    with_period,
)


def _online(revenue: str = "revenue"):
    """Revenue of non-offline channels (null channel counts as not offline)."""
    return F.when(F.col("channel").eqNullSafe(params.OFFLINE_CHANNEL), F.lit(0)).otherwise(F.col(revenue))


def kpi_overview(baskets: DataFrame) -> DataFrame:
    """Revenue, profit, baskets, margin, average order and online share."""
    b = baskets.agg(
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.count(F.lit(1)).cast("long").alias("baskets"),
        F.sum(_online()).alias("_online"),
    )
    return b.select(
        "revenue",
        "profit",
        "baskets",
        pct("profit", "revenue").alias("margin_pct"),
        ratio("revenue", "baskets").alias("avg_order_value"),
        pct("_online", "revenue").alias("online_share_pct"),
    )


def repeat_rate_scoped(baskets: DataFrame) -> DataFrame:
    """Members with sales in scope, those with more than one basket, and the rate."""
    per_member = (
        baskets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_baskets"))
    )
    agg = per_member.agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.count_if(F.col("_baskets") > 1).cast("long").alias("repeaters"),
    )
    return agg.select("members", "repeaters", pct("repeaters", "members").alias("repeat_rate_pct"))


def monthly_trend_labeled(baskets: DataFrame) -> DataFrame:
    """Monthly revenue and profit with a short label such as 'Apr 24'."""
    m = monthly(baskets)
    label = F.concat(month_abbrev("month"), F.lit(" "), F.lpad((F.col("year") % 100).cast("string"), 2, "0"))
    return m.select("year", "month", label.alias("label"), "revenue", "profit").orderBy("year", "month")


def peak_months(baskets: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` months with the highest revenue, tagged with their shopping event."""
    m = monthly(baskets)
    order = [F.col("revenue").desc(), F.col("year").asc(), F.col("month").asc()]
    events = F.create_map(*[x for k, v in params.PEAK_EVENTS.items() for x in (F.lit(k), F.lit(v))])
    return top_n(m, n, order).select(
        "rank", "year", "month", "revenue", F.element_at(events, F.col("month")).alias("event")
    )


def peak_vs_rest(baskets: DataFrame) -> DataFrame:
    """Best month against the mean of the other months."""
    m = rank_small(monthly(baskets), [F.col("revenue").desc(), F.col("year").asc(), F.col("month").asc()], "_r")
    agg = m.agg(
        F.max(F.when(F.col("_r") == 1, F.col("year"))).alias("best_year"),
        F.max(F.when(F.col("_r") == 1, F.col("month"))).alias("best_month"),
        F.max(F.when(F.col("_r") == 1, F.col("revenue"))).alias("best_revenue"),
        F.sum(F.when(F.col("_r") > 1, F.col("revenue"))).alias("_rest"),
        F.count(F.lit(1)).alias("_months"),
    ).where(F.col("_months") > 0)
    rest_mean = F.when(F.col("_months") > 1, F.col("_rest").cast("double") / (F.col("_months") - 1))
    return agg.select(
        F.col("best_year").cast("int"),
        F.col("best_month").cast("int"),
        F.col("best_revenue").cast("decimal(24,2)"),
        F.when(rest_mean != 0, rest_mean).alias("rest_mean"),
        F.when(rest_mean != 0, F.col("best_revenue").cast("double") / rest_mean).alias("ratio"),
    )


def parent_category_share(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, margin and share of revenue per parent category."""
    g = (
        product_sales(lines)
        .join(dim_product.select("product_id", "parent_category"), "product_id")
        .groupBy("parent_category")
        .agg(money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit"))
    )
    return g.select(
        "parent_category",
        "revenue",
        "profit",
        pct("profit", "revenue").alias("margin_pct"),
        share_of_total("revenue").alias("share_pct"),
    ).orderBy(F.col("revenue").desc(), "parent_category")


def _per_channel(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("channel").agg(
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        F.count(F.lit(1)).cast("long").alias("baskets"),
    )


def channel_share(baskets: DataFrame) -> DataFrame:
    """Revenue, baskets and share per channel."""
    g = _per_channel(baskets)
    return g.select("channel", "revenue", "baskets", share_of_total("revenue").alias("share_pct")).orderBy(
        F.col("revenue").desc(), "channel"
    )


def channel_summary(baskets: DataFrame) -> DataFrame:
    """Per channel revenue, share, baskets, average order and margin, with the
    online channels' total share on every row."""
    g = _per_channel(baskets).withColumn("share_pct", share_of_total("revenue"))
    is_offline = F.col("channel").eqNullSafe(params.OFFLINE_CHANNEL)
    online = F.sum(F.when(is_offline, 0.0).otherwise(F.col("share_pct"))).over(Window.partitionBy())
    label = F.concat(F.upper(F.substring("channel", 1, 1)), F.lower(F.expr("substring(channel, 2)")))
    return g.select(
        "channel",
        label.alias("channel_label"),
        "revenue",
        "profit",
        "baskets",
        "share_pct",
        ratio("revenue", "baskets").alias("avg_order_value"),
        pct("profit", "revenue").alias("margin_pct"),
        online.alias("online_share_pct"),
    ).orderBy(F.col("revenue").desc(), "channel")


def store_revenue(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store, ranked, with the best and the weakest store marked."""
    per_store = baskets.groupBy("store_id").agg(money_sum("revenue").alias("revenue"))
    names = stores.select("store_id", "store_name").distinct()
    g = per_store.join(names, "store_id")
    ranked = rank_small(g, [F.col("revenue").desc(), F.col("store_name").asc(), F.col("store_id").asc()])
    last = F.max("rank").over(Window.partitionBy())
    return ranked.select(
        "rank", "store_name", "revenue", (F.col("rank") == 1).alias("is_best"), (F.col("rank") == last).alias("is_last")
    )


def top_products(lines: DataFrame, dim_product: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` product names (sizes merged) with the highest revenue."""
    g = (
        product_sales(lines)
        .join(dim_product.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(money_sum("revenue").alias("revenue"), F.sum("units").cast("long").alias("units"))
    )
    order = [F.col("revenue").desc(), F.col("product_name").asc_nulls_last()]
    return top_n(g, n, order).select("rank", "product_name", "revenue", "units")


def sales_kpis(baskets: DataFrame) -> DataFrame:
    """Revenue, units, units per basket, average order, discount and discount rate."""
    b = baskets.agg(
        money_sum("revenue").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("discount").alias("discount"),
        money_sum("gross").alias("_gross"),
    )
    return b.select(
        "revenue",
        "units",
        "baskets",
        ratio("units", "baskets").alias("units_per_basket"),
        ratio("revenue", "baskets").alias("avg_order_value"),
        "discount",
        pct("discount", "_gross").alias("discount_pct"),
    )


def daily(baskets: DataFrame) -> DataFrame:
    """Revenue per sale date with sales."""
    return baskets.groupBy("date_key").agg(money_sum("revenue").alias("revenue"))


def daily_revenue_ma7(baskets: DataFrame, rows: int = 7) -> DataFrame:
    """Revenue per sale date and its trailing mean over ``rows`` dated rows.

    Dates without sales have no row and are skipped, not counted as zero.
    The window runs over the per-day result, bounded by the calendar.
    """
    d = daily(baskets)
    w = Window.orderBy("date_key").rowsBetween(-(rows - 1), Window.currentRow)
    return d.select(
        date_from_key("date_key").alias("sale_date"),
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(w).alias("ma7"),
    ).orderBy("sale_date")


def best_day(baskets: DataFrame) -> DataFrame:
    """The sale date with the highest revenue, the earliest on ties."""
    d = daily(baskets)
    return d.orderBy(F.col("revenue").desc(), F.col("date_key").asc()).limit(1).select(
        date_from_key("date_key").alias("sale_date"), "revenue"
    )


def channel_monthly(baskets: DataFrame) -> DataFrame:
    """Revenue per (year, month, channel) with lines."""
    g = with_period(baskets).groupBy("year", "month", "channel").agg(money_sum("revenue").alias("revenue"))
    return g.orderBy("year", "month", "channel")


def payment_mix(baskets: DataFrame) -> DataFrame:
    """Revenue, baskets and share per payment method of the basket header."""
    g = baskets.groupBy("payment_method").agg(
        money_sum("revenue").alias("revenue"), F.count(F.lit(1)).cast("long").alias("baskets")
    )
    return g.select("payment_method", "revenue", "baskets", share_of_total("revenue").alias("share_pct")).orderBy(
        F.col("revenue").desc(), "payment_method"
    )


def weekday_average(baskets: DataFrame) -> DataFrame:
    """Average revenue per trading day for each day of the week."""
    d = daily(baskets).withColumn("day_of_week", F.weekday(date_from_key("date_key")))
    g = d.groupBy("day_of_week").agg(
        F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("_days")
    )
    return g.select(
        F.col("day_of_week").cast("int"),
        day_name("day_of_week").alias("day_name"),
        ratio("_revenue", "_days").alias("avg_revenue"),
    ).orderBy("day_of_week")


def weekend_uplift(baskets: DataFrame) -> DataFrame:
    """Weekend against weekday average daily revenue (unweighted means of the
    per-weekday averages) and the relative uplift."""
    w = weekday_average(baskets)
    agg = w.agg(
        F.avg(F.when(F.col("day_of_week") >= 5, F.col("avg_revenue"))).alias("weekend_avg"),
        F.avg(F.when(F.col("day_of_week") < 5, F.col("avg_revenue"))).alias("weekday_avg"),
    )
    return agg.select(
        "weekend_avg",
        "weekday_avg",
        ((F.try_divide(F.col("weekend_avg"), F.col("weekday_avg")) - F.lit(1.0)) * F.lit(100.0)).alias("uplift_pct"),
    )
