"""Product and category reports over a scope of fact lines.

Each report first reduces its input to one row per product
(:func:`storeledger.operators.common.product_sales`), so it accepts fact
lines or the smaller per (product, store, channel, day) cube of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.numeric import pct
from storeledger.operators.common import money_sum, product_sales, rank_small, top_n


def sku_margin(lines: DataFrame, dim_product: DataFrame, thin: float = params.THIN_MARGIN_PCT) -> DataFrame:
    """Per SKU with lines: units, revenue, profit, realised against list margin."""
    p = product_sales(lines).join(
        dim_product.select("product_id", "product_name", "size", "category", "margin_pct"), "product_id"
    )
    return p.select(
        "product_id",
        "product_name",
        "size",
        "category",
        F.col("margin_pct").alias("list_margin"),
        F.col("units").alias("qty"),
        "revenue",
        "profit",
        pct("profit", "revenue").alias("margin_pct"),
        (F.col("margin_pct") < F.lit(thin)).alias("is_thin"),
        F.concat(F.col("product_name"), F.lit(" ("), F.col("size"), F.lit(")")).alias("label"),
    )


def product_rollup(skus: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (product_name, category) by revenue with all sizes merged."""
    g = (
        skus.where(F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(
            F.sum("qty").cast("long").alias("qty"),
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
    )
    order = [F.col("revenue").desc(), F.col("product_name").asc_nulls_last(), F.col("category").asc_nulls_last()]
    return top_n(g, n, order).select(
        "rank", "product_name", "category", "qty", "revenue", "profit", pct("profit", "revenue").alias("margin_pct")
    )


def product_kpis(skus: DataFrame, n_top: int = 10) -> DataFrame:
    """SKUs sold, categories, top-10 and top-1 share, overall margin, thin SKUs.

    The SKU rows and the top-10 rollup rows are stacked into one narrow frame
    and summed conditionally in a single aggregation.
    """
    top = product_rollup(skus, n_top)
    stacked = skus.select(
        F.lit("sku").alias("_kind"),
        "category",
        "revenue",
        "profit",
        "is_thin",
        F.lit(None).cast("int").alias("rank"),
    ).unionByName(
        top.select(
            F.lit("top").alias("_kind"),
            F.lit(None).cast("string").alias("category"),
            "revenue",
            F.lit(None).cast("decimal(24,2)").alias("profit"),
            F.lit(None).cast("boolean").alias("is_thin"),
            "rank",
        )
    )
    is_sku = F.col("_kind") == "sku"
    agg = stacked.agg(
        F.count_if(is_sku).cast("long").alias("skus_sold"),
        F.count_distinct(F.when(is_sku, F.col("category"))).cast("long").alias("categories"),
        F.sum(F.when(is_sku, F.col("revenue"))).alias("_total"),
        F.sum(F.when(is_sku, F.col("profit"))).alias("_profit"),
        F.sum(F.when(~is_sku, F.col("revenue"))).alias("_top10"),
        F.sum(F.when(~is_sku & (F.col("rank") == 1), F.col("revenue"))).alias("_top1"),
        F.count_if(is_sku & F.col("is_thin")).cast("long").alias("thin_skus"),
    )
    return agg.select(
        "skus_sold",
        "categories",
        pct("_top10", "_total").alias("top10_share_pct"),
        pct("_top1", "_total").alias("top1_share_pct"),
        pct("_profit", "_total").alias("margin_pct"),
        "thin_skus",
    )


def thin_margin_summary(skus: DataFrame) -> DataFrame:
    """Revenue and profit share of thin-margin SKUs, and the biggest of them."""
    thin = F.col("is_thin")
    top_key = F.when(thin, F.struct(F.col("revenue"), (-F.col("product_id")).alias("_neg_id")))
    agg = skus.agg(
        F.count_if(thin).cast("long").alias("thin_skus"),
        F.sum(F.when(thin, F.col("revenue"))).alias("_thin_rev"),
        F.sum("revenue").alias("_rev"),
        F.sum(F.when(thin, F.col("profit"))).alias("_thin_profit"),
        F.sum("profit").alias("_profit"),
        F.max_by(F.struct("product_id", "label", "revenue"), top_key).alias("_top"),
    )
    return agg.select(
        "thin_skus",
        pct(F.coalesce("_thin_rev", F.lit(0)), "_rev").alias("revenue_share_pct"),
        pct(F.coalesce("_thin_profit", F.lit(0)), "_profit").alias("profit_share_pct"),
        F.col("_top.product_id").alias("top_product_id"),
        F.col("_top.label").alias("top_label"),
        F.col("_top.revenue").cast("decimal(24,2)").alias("top_revenue"),
    )


def category_pareto(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Categories by revenue with cumulative share and the count that makes 80 %.

    Categories are a fixed master list, so the running window over the
    per-category result is small.
    """
    g = (
        product_sales(lines)
        .join(dim_product.select("product_id", "category"), "product_id")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(money_sum("revenue").alias("revenue"), money_sum("profit").alias("profit"))
    )
    ranked = rank_small(g, [F.col("revenue").desc(), F.col("category").asc()])
    run = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    cum = ranked.withColumn("cum_share_pct", pct(F.sum("revenue").over(run), F.sum("revenue").over(whole)))
    n80 = F.least(F.count_if(F.col("cum_share_pct") < 80).over(whole) + 1, F.count(F.lit(1)).over(whole))
    return cum.select("rank", "category", "revenue", "profit", "cum_share_pct", n80.cast("int").alias("n80")).orderBy(
        "rank"
    )


def size_mix(lines: DataFrame, dim_product: DataFrame, sizes=params.SIZE_ORDER) -> DataFrame:
    """Units per size in the fixed size order, with the best-selling size."""
    position = F.array_position(F.array(*[F.lit(s) for s in sizes]), F.col("size")).cast("int")
    g = (
        product_sales(lines)
        .join(dim_product.select("product_id", "size"), "product_id")
        .withColumn("position", position)
        .where(F.col("position") > 0)
        .groupBy("size", "position")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    best = F.row_number().over(Window.orderBy(F.col("units").desc(), F.col("position").asc())) == 1
    return g.select("size", "position", "units", best.alias("is_best")).orderBy("position")


def color_mix(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units per colour ranked, rank 1 being the best-selling colour."""
    g = (
        product_sales(lines)
        .join(dim_product.select("product_id", "color"), "product_id")
        .groupBy("color")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    return rank_small(g, [F.col("units").desc(), F.col("color").asc_nulls_last()]).select(
        "rank", "color", "units"
    ).orderBy("rank")


def whatif_cost_cut(
    lines: DataFrame, stores: DataFrame, dim_product: DataFrame, cuts=params.COST_CUTS, thin: float = params.THIN_MARGIN_PCT
) -> DataFrame:
    """Yearly profit gained if the buying cost of thin-margin SKUs fell by each cut.

    A SKU counts if a known store sold it on a known date; its cost of goods is
    summed over all its lines.
    """
    known = lines.join(stores.select("store_id", F.lit(True).alias("_known")), "store_id", "left")
    reported = F.max(F.col("_known") & F.col("date_key").isNotNull())
    sold = known.groupBy("product_id").agg(F.sum("cost").alias("cost"), reported.alias("_reported"))
    thin_skus = dim_product.where(F.col("margin_pct") < F.lit(thin)).select("product_id")
    p = sold.where("_reported").join(thin_skus, "product_id")
    agg = p.agg(
        F.count(F.lit(1)).cast("long").alias("thin_skus"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(24,2)").alias("cogs"),
    )
    rows = agg.withColumn("cut_pct", F.explode(F.array(*[F.lit(int(c)) for c in cuts])))
    return rows.select(
        F.col("cut_pct").cast("int"),
        "thin_skus",
        "cogs",
        (F.col("cogs").cast("double") * F.col("cut_pct") / F.lit(100.0)).alias("profit_gain"),
    )
