"""Named report queries over a folder of raw tables.

Each function takes a Spark session and the folder that holds the raw
tables (one ``<table>.parquet`` per table) and returns the report as a
DataFrame. Scoped reports accept an optional :class:`SalesScope`.

Reports read written warehouse tables of the folder. Those that a report reads are
brought up to date first when a raw file has changed (see :func:`star_for`).
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import (
    analysis,
    branches,
    cleaning,
    cube,
    customers,
    elasticity,
    facts,
    forecast,
    inventory,
    lot_costs,
    measures,
    products,
    questions,
    sales,
)
from storeledger.operators import duplicate_members as duplicate_people
from storeledger.operators.common import task_count
from storeledger.operators.scope import SalesScope
from storeledger.operators.scope import filter_options as _filter_options
from storeledger.operators.scope import scoped_sales_lines as _scoped
from storeledger.plans.star import Star
from storeledger.plans.warehouse import current_tables, table_store, work_root, written_tables
from storeledger.sources.raw import read_raw_table, read_raw_tables, source_identity

# Session setting: keep the facts and derived frames of a folder after first use
# (memory, spilling to disk), for a session that runs many reports.
KEEP_CONF = "spark.storeledger.keepStar"

_STARS: dict[tuple, tuple[str, Star]] = {}
_HELD: dict[tuple, Star] = {}
_LOCK = threading.Lock()


def star_for(spark: SparkSession, root: str, complete: bool = False) -> Star:
    """The star schema of ``root``, read from its written warehouse. If the raw
    files are not those that this was built from, what was kept of it is released,
    and each table is written anew when a report first reads it; with ``complete``
    the whole warehouse is, at once."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key in _HELD:
        return _HELD[key]
    identity = source_identity(spark, root)
    with _LOCK:
        known, star = _STARS.get(key, (None, None))
        if known != identity or (complete and not star.warehouse):
            if star is not None:
                star.release()
            base = work_root(spark, root)
            keep = spark.conf.get(KEEP_CONF, "false").lower() == "true"
            written = (current_tables if complete else written_tables)(spark, root, base)
            if written:
                star = Star(spark, written[0], warehouse=written[1], persist=keep)
            else:
                exports = read_raw_tables(spark, root)
                store = table_store(spark, root, base)
                star = Star(spark, cleaning.clean_tables(exports), exports=exports, store=store, persist=keep)
            _STARS[key] = identity, star
        return star


@contextmanager
def one_version(spark: SparkSession, root: str) -> Iterator[Star]:
    """Within this context all reports over ``root`` read one version of its whole
    warehouse, and its raw files are looked up once, not for every report."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    _HELD[key] = star_for(spark, root, complete=True)
    try:
        yield _HELD[key]
    finally:
        _HELD.pop(key, None)


def release(spark: SparkSession | None = None) -> None:
    """Drop every kept star (of one session, or all)."""
    with _LOCK:
        for key in list(_STARS):
            if spark is None or key[0] == spark.sparkContext.applicationId:
                _STARS.pop(key)[1].release()


def _lines(spark: SparkSession, root: str, scope: SalesScope | None) -> DataFrame:
    s = star_for(spark, root)
    return _scoped(s.fact_sales, s.stores, scope)


def _baskets(spark: SparkSession, root: str, scope: SalesScope | None) -> DataFrame:
    """Baskets in scope, from the basket table: store, channel and date belong to
    the header, so a scope selects whole baskets."""
    s = star_for(spark, root)
    return _scoped(s.baskets, s.stores, scope)


# star schema ---------------------------------------------------------------
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact, written by year and month and read back."""
    return star_for(spark, root).fact_sales.select(*facts.FACT_SALES_COLUMNS)


def fact_baskets(spark: SparkSession, root: str) -> DataFrame:
    """The basket table, written with the warehouse by year and month."""
    return star_for(spark, root).fact_baskets.select(*facts.FACT_BASKETS_COLUMNS)


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).fact_inventory


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).dim_date


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).dim_product


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).dim_customer


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).dim_store


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    return star_for(spark, root).dim_supplier


def reconcile_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return facts.reconcile_revenue(s.raw["sales_transactions"], s.fact_sales, copies=False)


def scoped_sales_lines(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return _lines(spark, root, scope)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return _filter_options(s.fact_sales, s.stores)


def store_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, lines and net revenue per (store, product) over all sale lines."""
    from pyspark.sql import functions as F

    fact = star_for(spark, root).fact_sales
    return fact.groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"),
    )


# business questions --------------------------------------------------------
def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.best_sellers(s.fact_sales, s.dim_product)


def top_margin_products(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.top_margin_products(s.fact_sales, s.dim_product)


def thin_margin_products(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.thin_margin_products(s.fact_sales, s.dim_product)


def store_ranking(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.store_ranking(s.baskets, s.dim_store)


def top_repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.top_repeat_customers(s.baskets, s.dim_customer)


def repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return questions.repeat_rate(star_for(spark, root).baskets)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return questions.monthly_trend(star_for(spark, root).baskets)


def channel_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return questions.channel_effectiveness(star_for(spark, root).baskets)


def category_contribution(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.category_contribution(s.fact_sales, s.dim_product)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return questions.stock_turnover(s.fact_sales, s.dim_product, s.fact_inventory)


# inventory -----------------------------------------------------------------
def latest_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.latest_stock(star_for(spark, root).fact_inventory)


def stock_as_of(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_as_of(star_for(spark, root).fact_inventory)


def stock_at_last_date(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_at_last_date(star_for(spark, root).fact_inventory)


def inventory_position(spark: SparkSession, root: str) -> DataFrame:
    return inventory.position_columns(star_for(spark, root).positions)


def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_kpis(star_for(spark, root).positions)


def restock_priority(spark: SparkSession, root: str) -> DataFrame:
    return inventory.restock_priority(star_for(spark, root).positions)


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    return inventory.restock_plan(star_for(spark, root).positions)


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.dead_stock(star_for(spark, root).positions)


def dead_stock_list(spark: SparkSession, root: str) -> DataFrame:
    return inventory.dead_stock_list(star_for(spark, root).positions)


def stock_value_pivot(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_value_pivot(star_for(spark, root).positions)


def whatif_clearance(spark: SparkSession, root: str) -> DataFrame:
    return inventory.whatif_clearance(star_for(spark, root).positions)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    docs = inventory.document_movements(s.raw["purchase_orders"], s.raw["po_details"], s.fact_sales)
    return inventory.stock_reconciliation(s.raw["inventory_movements"], docs)


# scoped sales reports ------------------------------------------------------
def kpi_overview(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.kpi_overview(_baskets(spark, root, scope))


def repeat_rate_scoped(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.repeat_rate_scoped(_baskets(spark, root, scope))


def monthly_trend_labeled(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.monthly_trend_labeled(_baskets(spark, root, scope))


def peak_months(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.peak_months(_baskets(spark, root, scope))


def peak_vs_rest(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.peak_vs_rest(_baskets(spark, root, scope))


def parent_category_share(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.parent_category_share(_lines(spark, root, scope), star_for(spark, root).dim_product)


def channel_share(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.channel_share(_baskets(spark, root, scope))


def store_revenue(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.store_revenue(_baskets(spark, root, scope), star_for(spark, root).stores)


def top_products(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.top_products(_lines(spark, root, scope), star_for(spark, root).dim_product)


def sales_kpis(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.sales_kpis(_baskets(spark, root, scope))


def daily_revenue_ma7(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.daily_revenue_ma7(_baskets(spark, root, scope))


def best_day(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.best_day(_baskets(spark, root, scope))


def channel_monthly(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.channel_monthly(_baskets(spark, root, scope))


def channel_summary(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.channel_summary(_baskets(spark, root, scope))


def payment_mix(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.payment_mix(_baskets(spark, root, scope))


def weekday_average(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.weekday_average(_baskets(spark, root, scope))


def weekend_uplift(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return sales.weekend_uplift(_baskets(spark, root, scope))


# products ------------------------------------------------------------------
def _skus(spark: SparkSession, root: str, scope: SalesScope | None) -> DataFrame:
    return products.sku_margin(_lines(spark, root, scope), star_for(spark, root).dim_product)


def sku_margin(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return _skus(spark, root, scope)


def product_rollup(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.product_rollup(_skus(spark, root, scope))


def product_kpis(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.product_kpis(_skus(spark, root, scope))


def thin_margin_summary(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.thin_margin_summary(_skus(spark, root, scope))


def category_pareto(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.category_pareto(_lines(spark, root, scope), star_for(spark, root).dim_product)


def size_mix(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.size_mix(_lines(spark, root, scope), star_for(spark, root).dim_product)


def color_mix(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return products.color_mix(_lines(spark, root, scope), star_for(spark, root).dim_product)


def whatif_cost_cut(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return products.whatif_cost_cut(s.fact_sales, s.stores, s.dim_product)


# customers -----------------------------------------------------------------
def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_metrics(star_for(spark, root).members)


def guest_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.guest_share(star_for(spark, root).baskets)


def member_kpis(spark: SparkSession, root: str) -> DataFrame:
    return customers.member_kpis(star_for(spark, root).members)


def frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return customers.frequency_histogram(star_for(spark, root).members)


def repeat_vs_once(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_vs_once(star_for(spark, root).members)


def tier_comparison(spark: SparkSession, root: str) -> DataFrame:
    return customers.tier_comparison(star_for(spark, root).members)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(star_for(spark, root).members)


def age_group_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.age_group_share(star_for(spark, root).members)


def top_members(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_members(star_for(spark, root).members)


def segment_value_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_value_share(star_for(spark, root).members)


def whatif_repeat_uplift(spark: SparkSession, root: str) -> DataFrame:
    return customers.whatif_repeat_uplift(star_for(spark, root).members)


# branches ------------------------------------------------------------------
def branch_ranking(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.branch_ranking(_baskets(spark, root, scope), star_for(spark, root).stores)


def branch_gap(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.branch_gap(_baskets(spark, root, scope), star_for(spark, root).stores)


def weakest_regular(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.weakest_regular(_baskets(spark, root, scope), star_for(spark, root).stores)


def margin_spread(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.margin_spread(_baskets(spark, root, scope), star_for(spark, root).stores)


def branch_channel_mix(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.branch_channel_mix(_baskets(spark, root, scope), star_for(spark, root).stores)


def branch_monthly(spark: SparkSession, root: str, scope: SalesScope | None = None) -> DataFrame:
    return branches.branch_monthly(_baskets(spark, root, scope), star_for(spark, root).stores)


def whatif_store_uplift(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return measures.whatif_store_uplift(weakest_regular(spark, root), s.baskets)


# report-model measures -----------------------------------------------------
def bi_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.bi_measures(star_for(spark, root).baskets)


def bi_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    return measures.bi_repeat_rate(star_for(spark, root).baskets)


def basket_stats(spark: SparkSession, root: str) -> DataFrame:
    return measures.basket_stats(star_for(spark, root).baskets)


def approx_monthly_baskets(spark: SparkSession, root: str) -> DataFrame:
    return measures.approx_monthly_baskets(star_for(spark, root).fact_sales)


def season_concentration(spark: SparkSession, root: str) -> DataFrame:
    return measures.season_concentration(star_for(spark, root).baskets)


def whatif_total(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return measures.whatif_total(
        whatif_cost_cut(spark, root), whatif_store_uplift(spark, root), whatif_repeat_uplift(spark, root), s.baskets
    )


# analyses across tables ----------------------------------------------------
def campaign_effect(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return analysis.campaign_effect(s.fact_sales, s.raw["marketing_campaigns"])


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return analysis.supplier_scorecard(s.fact_sales, s.raw["suppliers"], s.raw["products"], s.raw["purchase_orders"])


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analysis.customer_cohorts(star_for(spark, root).fact_sales)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return analysis.bought_together(s.fact_sales, s.dim_product)


def lot_costing(spark: SparkSession, root: str) -> DataFrame:
    return lot_costs.lot_costing(star_for(spark, root).sold_goods, read_raw_table(spark, root, "delivery_lots"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return cube.sales_cube(s.fact_sales, s.raw["products"])


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return elasticity.price_elasticity(elasticity.monthly_prices(s.fact_sales, s.raw["products"]), s.raw["categories"])


def duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_people.duplicate_members(read_raw_table(spark, root, "member_forms"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per known store and product for the three months after the period."""
    s = star_for(spark, root)
    known = s.fact_sales.join(s.stores.select("store_id"), "store_id", "left_semi").join(
        s.dim_product.select("product_id"), "product_id", "left_semi"
    )
    return forecast.demand_forecast(known)


def restock_orders(spark: SparkSession, root: str) -> DataFrame:
    s = star_for(spark, root)
    return analysis.restock_orders(
        demand_forecast(spark, root),
        s.fact_inventory,
        s.raw["purchase_orders"],
        s.raw["po_details"],
        s.raw["products"],
    )
