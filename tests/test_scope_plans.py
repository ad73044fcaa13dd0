"""Scope filters and the shape of the physical plans."""

import datetime as dt

from pyspark.sql import functions as F

from storeledger.operators.scope import SalesScope
from storeledger.plans import queries
from storeledger.sources.raw import read_raw_tables
from storeledger.operators import facts
from tests.conftest import data_dir


def test_scope_filters(spark, sf001):
    all_lines = queries.scoped_sales_lines(spark, sf001)
    store = spark.read.parquet(f"{sf001}/stores.parquet").orderBy("store_id").first()
    scope = SalesScope(store_names=[store["store_name"]], channels=["offline"],
                       date_from=dt.date(2024, 6, 1), date_to=dt.date(2024, 6, 30))
    some = queries.scoped_sales_lines(spark, sf001, scope)
    want = all_lines.where(
        (F.col("store_id") == store["store_id"]) & (F.col("channel") == "offline")
        & F.col("date_key").between(20240601, 20240630)
    )
    assert some.count() == want.count() > 0
    # the basket view of the same scope agrees with the line view
    k = queries.kpi_overview(spark, sf001, scope).first()
    assert k["baskets"] == some.select("transaction_id").distinct().count()
    # names with quotes are matched as text, not pasted into SQL
    none = queries.kpi_overview(spark, sf001, SalesScope(store_names=["x' OR '1'='1"])).first()
    assert none["baskets"] == 0 and none["revenue"] is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf001):
    for name in ("kpi_overview", "best_sellers", "customer_segments", "restock_plan", "branch_channel_mix"):
        plan = _plan(getattr(queries, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_scan(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    plan = _plan(raw["sales_details"].where("quantity > 1").select("detail_id"))
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,1)]" in plan
    assert "ReadSchema: struct<detail_id:bigint,quantity:int>" in plan


def test_scope_prunes_warehouse_partitions(spark, tmp_path):
    from storeledger.plans import warehouse
    from storeledger.plans.star import Star

    root = str(tmp_path / "lake")
    warehouse.refresh_warehouse(spark, data_dir("sf0.001"), root)
    star = Star.from_warehouse(spark, f"{root}/cleaned", f"{root}/warehouse")
    spark.conf.set(queries.KEEP_CONF, "false")
    queries.release(spark)
    june = SalesScope(date_from=dt.date(2024, 6, 1), date_to=dt.date(2024, 6, 30))
    report = queries.kpi_overview(spark, data_dir("sf0.001"), june)
    scan = next(line for line in _plan(report).splitlines() if "net_revenue" in line and "FileScan" in line)
    assert "month#" in scan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    queries.release(spark)
    spark.conf.set(queries.KEEP_CONF, "true")
    scope = SalesScope(date_from=dt.date(2024, 6, 1), date_to=dt.date(2024, 7, 31))
    lines = queries._scoped(star.fact_sales, star.stores, scope)
    plan = _plan(lines)
    assert "PartitionFilters: [isnotnull(year" in plan and "month" in plan.split("PartitionFilters:")[1]
    raw_lines = queries.scoped_sales_lines(spark, data_dir("sf0.001"), scope)
    assert sorted(lines.collect()) == sorted(raw_lines.collect())


def test_results_do_not_depend_on_join_strategy(spark, sf001):
    """Without broadcasts (as for tables above any broadcast limit) and with
    another partition count, reports return the same rows."""
    from tests.compare import assert_same_rows

    names = ["kpi_overview", "best_sellers", "store_ranking", "restock_plan", "customer_segments",
             "branch_channel_mix", "payment_mix", "stock_turnover", "product_kpis", "dead_stock_list", "whatif_total"]
    base = {n: getattr(queries, n)(spark, sf001) for n in names}
    base = {n: (df.columns, df.collect()) for n, df in base.items()}
    queries.release(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set(queries.KEEP_CONF, "false")
    try:
        for n in names:
            cols, rows = base[n]
            assert_same_rows(getattr(queries, n)(spark, sf001).collect(), rows, cols)
    finally:
        queries.release(spark)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set(queries.KEEP_CONF, "true")


def test_basket_and_product_reports_shuffle_once(spark):
    """Basket reports read the basket table, not the lines; product questions
    group the lines by product at once."""
    folder = data_dir("sf0.001")
    spark.conf.set(queries.KEEP_CONF, "false")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    queries.release(spark)
    try:
        for name in ("kpi_overview", "payment_mix", "channel_summary"):
            plan = _plan(getattr(queries, name)(spark, folder))
            assert "detail_id" not in plan and "product_id" not in plan and "hashpartitioning(transaction_id" not in plan, name
        for name in ("best_sellers", "thin_margin_products", "whatif_cost_cut"):
            plan = _plan(getattr(queries, name)(spark, folder))
            assert plan.count("hashpartitioning(product_id") == plan.count("hashpartitioning(product_id#") == 1, name
    finally:
        queries.release(spark)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set(queries.KEEP_CONF, "true")


def test_lot_costs_derive_only_the_goods_sold(spark):
    """Without a written fact no buyer is looked up; lots are dealt once."""
    from storeledger.operators.lot_costs import lot_costing
    from storeledger.plans.star import Star
    from storeledger.sources.raw import read_raw_table

    star = Star.from_raw(spark, data_dir("sf0.001"))
    lots = read_raw_table(spark, data_dir("sf0.001"), "delivery_lots")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        goods = star.sold_goods
        plan = _plan(lot_costing(goods, lots))
        assert "customers.parquet" not in plan and plan.count("Exchange hashpartitioning") == 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(goods.collect(), key=str) == sorted(star.fact_sales.select(*goods.columns).collect(), key=str)


def test_many_rows_are_written_by_month_where_they_lie(spark):
    rows = spark.range(1000).select(F.col("id"), (F.lit(20240001) + (F.col("id") % 12 + 1) * 100).alias("date_key"))
    few, many = (facts.gathered_by_month(rows, tasks) for tasks in (4, 400))
    assert "REBALANCE" in _plan(few) and "Exchange" not in _plan(many)
    assert sorted(few.collect()) == sorted(many.collect())


def test_numbering_reads_what_made_the_rows_once(spark):
    from storeledger.operators.keys import dense_number

    rows = spark.range(1000).select((F.col("id") % 500).alias("k"), (F.col("id") % 500 * 2).alias("v")).distinct()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = dense_number(rows, "n", "k", bounds_from=rows.select("k"))
        assert _plan(numbered).count("ReusedExchange") >= 1
        assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 501))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
