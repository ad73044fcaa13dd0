"""Analyses across tables: campaigns, suppliers, member cohorts, baskets, data quality."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import date_from_key, date_key
from storeledger.functions.numeric import pct, ratio
from storeledger.operators.common import money_sum


def _money(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(24,2)")


def campaign_effect(
    fact: DataFrame,
    campaigns: DataFrame,
    period_start: _dt.date = params.PERIOD_START,
    period_end: _dt.date = params.PERIOD_END,
) -> DataFrame:
    """Per campaign: sales of its channel on its days, and how far they exceed
    the channel's mean on days without any campaign.

    Sales are summed per channel and day first (a basket has one of each), so
    campaigns only ever meet that short table. Days without sales count.
    """
    first, last = F.lit(period_start), F.lit(period_end)
    day = date_from_key("date_key")
    daily = (
        fact.where(day.between(first, last))
        .groupBy("channel", "date_key")
        .agg(
            F.count_distinct("transaction_id").alias("baskets"),
            *(F.sum(c).alias(c) for c in ("net_revenue", "discount", "gross_profit")),
        )
    )
    start, end = F.greatest("start_date", first), F.least("end_date", last)
    dated = F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (start <= end)
    days = (
        campaigns.where(dated)
        .select("campaign_id", "channel", F.explode(F.sequence(start, end)).alias("day"))
        .select("campaign_id", "channel", date_key("day").alias("date_key"))
    )
    sums = (
        days.join(daily, ["channel", "date_key"], "left")
        .groupBy("campaign_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days"),
            F.sum("baskets").alias("baskets"),
            *(F.sum(c).alias(c) for c in ("net_revenue", "discount", "gross_profit")),
        )
    )
    covered = days.select("channel", "date_key").distinct().withColumn("covered", F.lit(1))
    busy = covered.groupBy("channel").agg(F.count(F.lit(1)).alias("busy_days"))
    quiet = (
        daily.join(covered, ["channel", "date_key"], "left")
        .groupBy("channel")
        .agg(F.sum(F.when(F.col("covered").isNull(), F.col("net_revenue"))).alias("quiet_revenue"))
    )
    period_days = (period_end - period_start).days + 1
    quiet_days = F.lit(period_days) - F.coalesce("busy_days", F.lit(0))
    revenue = F.coalesce("net_revenue", F.lit(0)).cast("double")
    out = (
        campaigns.join(sums, "campaign_id", "left")
        .join(busy, "channel", "left")
        .join(quiet, "channel", "left")
        .withColumn("days", F.coalesce("days", F.lit(0)))
        .withColumn("baseline_daily", ratio(F.coalesce("quiet_revenue", F.lit(0)), quiet_days))
    )
    return out.select(
        "campaign_id",
        "campaign_name",
        "channel",
        "budget",
        "days",
        F.coalesce("baskets", F.lit(0)).cast("long").alias("baskets"),
        _money("net_revenue").alias("revenue"),
        _money("discount").alias("discount"),
        _money("gross_profit").alias("profit"),
        "baseline_daily",
        (revenue - F.col("days") * F.col("baseline_daily")).alias("extra_revenue"),
        (100 * (F.try_divide(F.try_divide(revenue, F.col("days").cast("double")), "baseline_daily") - 1)).alias("uplift_pct"),
    )


def supplier_scorecard(fact: DataFrame, suppliers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per supplier: punctuality, open orders and the revenue of its products."""
    received, pending = F.col("status") == "received", F.col("status") == "pending"
    took = F.when(received, F.date_diff("received_date", "order_date"))
    delivery = (
        orders.join(suppliers.select("supplier_id", "lead_time_days"), "supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.count_if(received).alias("received_orders"),
            F.avg(took).alias("mean_days"),
            F.count_if(took > F.col("lead_time_days")).alias("late_orders"),
            F.count_if(pending).alias("open_orders"),
            F.sum(F.when(pending, F.col("total_cost"))).alias("open_cost"),
        )
    )
    per_product = fact.groupBy("product_id").agg(F.sum("net_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"))
    sales = (
        per_product.join(products.select("product_id", "supplier_id"), "product_id")
        .groupBy("supplier_id")
        .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    )
    total = fact.agg(F.sum("net_revenue").alias("total_revenue"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("received_orders", "late_orders", "open_orders")]
    return (
        suppliers.join(delivery, "supplier_id", "left")
        .join(sales, "supplier_id", "left")
        .join(total)  # one row
        .select(
            "supplier_id",
            "supplier_name",
            "lead_time_days",
            counts[0],
            "mean_days",
            *counts[1:],
            _money("open_cost").alias("open_cost"),
            _money("revenue").alias("revenue"),
            _money("profit").alias("profit"),
            pct(F.coalesce("revenue", F.lit(0)), "total_revenue").alias("revenue_share_pct"),
        )
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: members who bought again,
    and for how much. Lines are first summed per member and month."""
    month = F.trunc(date_from_key("date_key"), "month")
    monthly = (
        fact.where("date_key IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    active = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_members"), money_sum("revenue").alias("revenue")
    )
    members = F.max(F.when(F.col("months_since") == 0, F.col("active_members"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_members", members).select(
        "cohort_month",
        "months_since",
        "cohort_members",
        "active_members",
        pct("active_members", "cohort_members").alias("retention_pct"),
        "revenue",
    )


def bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products that share a basket, with confidence and lift.

    A basket is one purchase, so its products are few; they are gathered once and
    the pairs of all baskets counted with map-side sums."""
    items = (
        fact.where("quantity > 0")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )
    single = items.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    later = F.slice(F.col("items"), F.col("place") + 2, F.size("items"))
    pairs = (
        items.select("items", F.posexplode("items").alias("place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    total = items.agg(F.count(F.lit(1)).alias("total"))
    return (
        pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .join(total)  # one row
        .select(
            "product_a",
            "product_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            ratio("baskets", "baskets_a").alias("confidence_ab"),
            ratio("baskets", "baskets_b").alias("confidence_ba"),
            ratio(F.col("baskets") * F.col("total"), F.col("baskets_a") * F.col("baskets_b")).alias("lift"),
        )
    )


def data_quality(
    details: DataFrame, headers: DataFrame, products: DataFrame, fact_inventory: DataFrame
) -> DataFrame:
    """Every record that breaks a money or stock rule, with the amount it is off.

    Tables have exact copies once. Rules: a line's total is quantity x price
    ('line_total'), a basket's total is its lines less the discount
    ('basket_total'), no product costs more than it sells for
    ('cost_above_price'), stock is never below zero ('negative_stock')."""
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(24,2)")
    lines = details.select("detail_id", "transaction_id", amount.alias("amount"), "line_total")
    baskets = headers.join(
        lines.groupBy("transaction_id").agg(F.sum("amount").alias("amount")), "transaction_id", "left"
    )

    def broken(df: DataFrame, rule: str, record: Column, expected: Column, actual: str) -> DataFrame:
        found = df.select(
            F.lit(rule).alias("rule"),
            record.cast("string").alias("record_id"),
            expected.cast("decimal(24,2)").alias("expected"),
            F.col(actual).cast("decimal(24,2)").alias("actual"),
        )
        return found.withColumn("difference", (F.col("actual") - F.col("expected")).cast("decimal(24,2)"))

    stock_id = F.concat_ws("/", "date_key", "product_id", "store_id")
    expected_total = F.coalesce("amount", F.lit(0)) - F.col("discount_amount")
    parts = [
        broken(lines, "line_total", F.col("detail_id"), F.col("amount"), "line_total").where("difference != 0"),
        broken(baskets, "basket_total", F.col("transaction_id"), expected_total, "total_amount").where("difference != 0"),
        broken(products, "cost_above_price", F.col("product_id"), F.col("sell_price"), "cost_price").where("difference > 0"),
        broken(fact_inventory, "negative_stock", stock_id, F.lit(0), "stock_on_hand").where("difference < 0"),
    ]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def data_quality_summary(issues: DataFrame) -> DataFrame:
    """Records and total absolute difference per rule."""
    return issues.groupBy("rule").agg(
        F.count(F.lit(1)).alias("records"), money_sum(F.abs("difference")).alias("total_difference")
    )


def restock_orders(
    forecast: DataFrame,
    fact_inventory: DataFrame,
    orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    cover: int = params.COVER_MONTHS,
) -> DataFrame:
    """What each store should order of each active product, so that stock and
    open orders cover the forecast of the next ``cover`` months.

    Forecasts are fractions with the same divisor for all rows, so the order is
    rounded up from whole numbers: need - stock - on order, all times the divisor."""
    pair = ["store_id", "product_id"]
    need = (
        forecast.where(F.col("months_ahead") <= cover)
        .groupBy(*pair)
        .agg(F.sum("forecast_units").alias("need"), F.sum("numerator").alias("numerator"), F.max("divisor").alias("divisor"))
    )
    stock = fact_inventory.groupBy(*pair).agg(F.max_by("stock_on_hand", "date_key").alias("stock_now"))
    open_units = (
        order_lines.join(orders.where("status = 'pending'").select("po_id", "store_id"), "po_id")
        .groupBy(*pair)
        .agg(F.sum("quantity").alias("on_order"))
    )
    joined = (
        need.join(stock, pair, "left")
        .join(open_units, pair, "left")
        .join(products.where("is_active").select("product_id", "supplier_id", "cost_price"), "product_id")
        .fillna(0, ["stock_now", "on_order"])
    )
    wide = "decimal(38,0)"
    missing = F.col("numerator") - ((F.col("stock_now") + F.col("on_order")).cast("decimal(19,0)") * F.col("divisor")).cast(wide)
    rest = F.pmod(missing, F.col("divisor"))
    units = ((missing - rest) / F.col("divisor")).cast("long") + F.when(rest > 0, 1).otherwise(0)
    return (
        joined.withColumn("order_units", units)
        .where("order_units > 0")
        .select(
            *pair,
            "supplier_id",
            "need",
            F.col("stock_now").cast("long").alias("stock_now"),
            F.col("on_order").cast("long").alias("on_order"),
            "order_units",
            (F.col("order_units").cast("decimal(12,0)") * F.col("cost_price")).cast("decimal(24,2)").alias("order_cost"),
        )
    )
