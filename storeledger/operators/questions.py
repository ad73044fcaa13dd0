"""The business questions of the analysts' SQL file, as DataFrame jobs.

Top-k questions break every tie by stated key columns, so their output is
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import month_name
from storeledger.functions.numeric import cents, exact_order, round_ratio
from storeledger.operators.common import money_sum, monthly, product_sales, top_n


def _products_with_sales(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per-product sums joined to product attributes (inner join)."""
    return product_sales(lines).join(dim_product, "product_id")


def best_sellers(lines: DataFrame, dim_product: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` (product_name, category, brand) groups by units sold."""
    g = _products_with_sales(lines, dim_product).groupBy("product_name", "category", "brand").agg(
        F.sum("units").cast("long").alias("total_qty"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )
    order = [
        F.col("total_qty").desc(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
    ]
    return top_n(g, n, order).select(
        "rank", "product_name", "category", "brand", "total_qty", "total_revenue", "total_profit"
    )


def top_margin_products(lines: DataFrame, dim_product: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` product names by list margin among those that sold units."""
    g = (
        _products_with_sales(lines, dim_product)
        .groupBy("product_name", "category", "margin_pct")
        .agg(
            F.sum("units").cast("long").alias("total_qty"),
            money_sum("revenue").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
        )
        .where(F.col("total_qty") > 0)
    )
    order = [
        F.col("margin_pct").desc_nulls_last(),
        F.col("total_profit").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]
    return top_n(g, n, order).select(
        "rank", "product_name", "category", "margin_pct", "total_qty", "total_revenue", "total_profit"
    )


def thin_margin_products(
    lines: DataFrame, dim_product: DataFrame, n: int = 15, thin: float = params.THIN_MARGIN_PCT
) -> DataFrame:
    """Top ``n`` thin-margin product names (list margin below ``thin``) by net revenue."""
    thin_products = dim_product.where(F.col("margin_pct") < F.lit(thin))
    g = _products_with_sales(lines, thin_products).groupBy("product_name", "category", "margin_pct").agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("margin_pct").asc_nulls_last(),
    ]
    return top_n(g, n, order).select("rank", "product_name", "category", "margin_pct", "total_revenue", "total_profit")


def store_ranking(baskets: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Every store with baskets, net revenue, profit and rounded average order."""
    per_store = baskets.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    stores = dim_store.select("store_id", "store_name", "city", "store_type")
    g = per_store.join(stores, "store_id").groupBy("store_name", "city", "store_type").agg(
        F.sum("baskets").cast("long").alias("baskets"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )
    return g.select(
        "store_name",
        "city",
        "store_type",
        "baskets",
        "total_revenue",
        "total_profit",
        round_ratio(cents("total_revenue"), F.col("baskets") * 100, 0).alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc(), "store_name", "city", "store_type")


def customer_baskets(baskets: DataFrame) -> DataFrame:
    """Per customer with a known id: distinct baskets, spend and profit."""
    b = baskets.where(F.col("customer_id").isNotNull())
    return b.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("revenue").alias("spend"),
        money_sum("profit").alias("profit"),
    )


def top_repeat_customers(baskets: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` repeat buyers, identified by (name, city, tier) as shown."""
    per_customer = customer_baskets(baskets).join(
        dim_customer.select("customer_id", "full_name", "city", "member_tier"), "customer_id"
    )
    g = (
        per_customer.groupBy("full_name", "city", "member_tier")
        .agg(F.sum("baskets").cast("long").alias("baskets"), money_sum("spend").alias("total_spend"))
        .where(F.col("baskets") > 1)
    )
    order = [
        F.col("baskets").desc(),
        F.col("total_spend").desc(),
        F.col("full_name").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("member_tier").asc_nulls_last(),
    ]
    return top_n(g, n, order).select("rank", "full_name", "city", "member_tier", "baskets", "total_spend")


def repeat_rate(baskets: DataFrame) -> DataFrame:
    """Share of buying customers with more than one basket, to one decimal."""
    c = customer_baskets(baskets)
    agg = c.agg(
        F.count(F.lit(1)).cast("long").alias("total_customers"),
        F.count_if(F.col("baskets") > 1).cast("long").alias("repeat_customers"),
    )
    return agg.select(
        "total_customers",
        "repeat_customers",
        round_ratio("repeat_customers", "total_customers", 1, multiplier=100).alias("repeat_rate_pct"),
    )


def monthly_trend(baskets: DataFrame) -> DataFrame:
    """Baskets, net revenue and profit per calendar month with sales."""
    m = monthly(baskets)
    return m.select(
        "year", "month", month_name("month").alias("month_name"), "baskets", "revenue", "profit"
    ).orderBy("year", "month")


def channel_effectiveness(baskets: DataFrame) -> DataFrame:
    """Per channel: baskets, revenue, profit, margin (1 dp) and average order (0 dp)."""
    g = baskets.groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("baskets"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    return g.select(
        "channel",
        "baskets",
        "revenue",
        "profit",
        round_ratio(cents("profit"), cents("revenue"), 1, multiplier=100).alias("margin_pct"),
        round_ratio(cents("revenue"), F.col("baskets") * 100, 0).alias("avg_order_value"),
    ).orderBy(F.col("revenue").desc(), "channel")


def category_contribution(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, revenue, profit and margin (1 dp) per parent category and category."""
    g = _products_with_sales(lines, dim_product).groupBy("parent_category", "category").agg(
        F.sum("units").cast("long").alias("total_qty"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
    )
    return g.select(
        "parent_category",
        "category",
        "total_qty",
        "revenue",
        "profit",
        round_ratio(cents("profit"), cents("revenue"), 1, multiplier=100).alias("margin_pct"),
    ).orderBy(F.col("revenue").desc(), "parent_category", "category")


def stock_turnover(lines: DataFrame, dim_product: DataFrame, fact_inventory: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by cost of goods sold over mean recorded stock.

    avg_stock is the plain mean of stock_on_hand over the product's daily
    stock rows (every store and movement date, not weighted by days), so the
    ratio mixes money with units as the analysts define it; unit_turnover is
    the same in units. All shown values are rounded from exact rationals.
    """
    inv = fact_inventory.groupBy("product_id").agg(
        F.sum("stock_on_hand").cast("decimal(38,0)").alias("_stock_sum"),
        F.count(F.lit(1)).cast("long").alias("_rows"),
    )
    p = (
        product_sales(lines)
        .join(inv, "product_id")
        .join(dim_product.select("product_id", "product_name", "category"), "product_id")
        .where(F.col("_stock_sum") > 0)
    )
    turnover = exact_order(cents("cost") * F.col("_rows"), "_stock_sum")
    return top_n(p, n, [*(c.desc() for c in turnover), F.col("product_id").asc()]).select(
        "rank",
        "product_id",
        "product_name",
        "category",
        round_ratio(cents("cost"), F.lit(100), 0).alias("cogs"),
        round_ratio("_stock_sum", "_rows", 1).alias("avg_stock"),
        round_ratio(cents("cost") * F.col("_rows"), F.col("_stock_sum") * 100, 2).alias("turnover_ratio"),
        round_ratio(F.col("units") * F.col("_rows"), "_stock_sum", 2).alias("unit_turnover"),
    )
