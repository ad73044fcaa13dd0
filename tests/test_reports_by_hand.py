"""Reports over a small made-up shop, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from storeledger.operators import analysis, branches, inventory, questions, sales
from storeledger.operators.common import to_baskets
from storeledger.operators.facts import FACT_SALES_COLUMNS

FACT = (
    "detail_id long, transaction_id long, date_key int, product_id long, customer_id long, store_id long, channel string, "
    "quantity int, gross_revenue decimal(14,2), discount decimal(14,2), net_revenue decimal(14,2), cost decimal(14,2), "
    "gross_profit decimal(14,2)"
)


def line(basket, day, product=1, customer=None, store=1, channel="offline", quantity=1, net=100, cost=60):
    return (None, basket, day, product, customer, store, channel, quantity, D(net), D(0), D(net), D(cost), D(net - cost))


@pytest.fixture(scope="module")
def shop(spark):
    return spark.createDataFrame([
        line(1, 20240401, 1, 7), line(1, 20240401, 2, 7, net=50, cost=50), line(2, 20240402, 1, 8, 2, "web", 2, 200, 120),
        line(3, 20240515, 2, 7, 2, "web", net=40, cost=50), line(4, 20240515, 3, None, 1, "web", net=10, cost=1),
        line(5, None, 1, 9), line(6, 20240601, 9, 8, 1, "web", 0, 0, 0),
    ], FACT)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_fact_columns(shop):
    assert tuple(shop.columns) == FACT_SALES_COLUMNS


def test_channel_summary_of_an_offline_only_scope(spark, shop):
    offline = to_baskets(shop.where("channel = 'offline'"))
    assert rows(sales.channel_summary(offline), "channel", "baskets", "online_share_pct") == [("offline", 2, 0.0)]
    assert rows(sales.channel_summary(to_baskets(shop.where("date_key IS NOT NULL"))), "channel_label", "revenue", "online_share_pct") == [
        ("Web", D("250.00"), 62.5), ("Offline", D("150.00"), 62.5)]
    assert rows(sales.channel_summary(to_baskets(shop.limit(0)))) == []


def test_covers_that_differ_in_the_eighth_decimal(spark):
    # Product 2 has the lower cover by less than a ten-millionth.
    positions = spark.createDataFrame(
        [(1, 333_333_334, 1_000_000_000), (2, 333_333_333, 1_000_000_000), (3, -5, 1000), (4, 10, 24)],
        "product_id long, stock_now long, qty_sold long",
    ).selectExpr("*", "12 AS _months", "'n' AS product_name", "'c' AS category", "'b' AS brand")
    assert [r[0] for r in rows(inventory.restock_plan(positions), "product_id")] == [3, 2, 1]
    assert [r[0] for r in rows(inventory.restock_priority(positions), "product_id")] == [3, 2, 1]


def test_turnovers_that_differ_in_the_eighth_decimal(spark):
    lines = spark.createDataFrame([line(1, 20240401, p, net=1, cost=c) for p, c in ((1, 100_000_000), (2, 100_000_001))], FACT)
    stock = spark.createDataFrame([(p, 300_000_000) for p in (1, 2)], "product_id long, stock_on_hand long")
    products = spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], "product_id long, product_name string, category string")
    assert rows(questions.stock_turnover(lines, products, stock), "rank", "product_id") == [(1, 2), (2, 1)]


def test_top_product_questions(spark, shop):
    products = spark.createDataFrame(
        [(1, "Tee", "Tops", "B", D("40.00")), (2, "Tee", "Tops", "B", D("20.00")), (3, "Cap", "Hats", "B", D("20.00"))],
        "product_id long, product_name string, category string, brand string, margin_pct decimal(8,2)")
    best = questions.best_sellers(shop, products)
    assert rows(best, "product_name", "total_qty")[:2] == [("Tee", 6), ("Cap", 1)]
    top = questions.top_margin_products(shop, products)
    assert rows(top, "product_name", "margin_pct")[0] == ("Tee", D("40.00"))
    thin = questions.thin_margin_products(shop, products)
    assert [r[0] for r in rows(thin, "product_name")] == ["Tee", "Cap"]


def test_channel_mix_has_every_pair(spark, shop):
    stores = spark.createDataFrame([(1, "North"), (2, "South")], "store_id long, store_name string")
    mix = branches.branch_channel_mix(to_baskets(shop.where("date_key < 20240600")), stores)
    assert rows(mix) == [("North", "offline", D("150.00"), 93.75), ("North", "web", D("10.00"), 6.25),
                         ("South", "offline", D("0.00"), 0.0), ("South", "web", D("240.00"), 100.0)]
    assert rows(branches.branch_channel_mix(to_baskets(shop.limit(0)), stores)) == []


def test_campaigns(spark, shop):
    day = dt.date
    campaigns = spark.createDataFrame([
        (1, "Spring", "web", day(2024, 3, 1), day(2024, 4, 2), D(5)), (2, "Again", "web", day(2024, 4, 2), day(2024, 4, 3), D(5)),
        (3, "Never", "web", None, day(2024, 4, 3), D(5)), (4, "Shop", "offline", day(2024, 4, 1), day(2025, 3, 31), D(5)),
        (5, "Silent", "app", day(2024, 4, 1), day(2024, 4, 1), D(5)),
    ], "campaign_id long, campaign_name string, channel string, start_date date, end_date date, budget decimal(14,2)")
    got = {r["campaign_id"]: r for r in analysis.campaign_effect(shop, campaigns).collect()}
    quiet = 50 / 362  # web sold 50 on days without campaign; 1 to 3 April have one
    assert (got[1]["days"], got[1]["baskets"], got[1]["revenue"]) == (2, 1, D("200.00"))
    assert got[1]["baseline_daily"] == pytest.approx(quiet) and got[1]["extra_revenue"] == pytest.approx(200 - 2 * quiet)
    assert got[2]["uplift_pct"] == pytest.approx(100 * (100 / quiet - 1))
    assert (got[3]["days"], got[3]["revenue"], got[3]["uplift_pct"]) == (0, D("0.00"), None)
    assert (got[4]["days"], got[4]["baseline_daily"], got[4]["extra_revenue"]) == (365, None, None)
    assert (got[5]["baseline_daily"], got[5]["extra_revenue"], got[5]["uplift_pct"]) == (0.0, 0.0, None)


def test_suppliers(spark, shop):
    suppliers = spark.createDataFrame([(1, "A", 5), (2, "B", 5)], "supplier_id long, supplier_name string, lead_time_days int")
    products = spark.createDataFrame([(1, 1), (2, None), (3, 2)], "product_id long, supplier_id long")
    day = dt.date
    orders = spark.createDataFrame([
        (1, "received", day(2024, 1, 1), day(2024, 1, 6), D(1)), (1, "received", day(2024, 1, 1), day(2024, 1, 8), D(1)),
        (1, "received", None, day(2024, 1, 8), D(1)), (1, "pending", day(2024, 1, 1), None, D(7)), (1, "Pending", day(2024, 1, 1), None, D(9)),
    ], "supplier_id long, status string, order_date date, received_date date, total_cost decimal(14,2)")
    got = sorted(rows(analysis.supplier_scorecard(shop, suppliers, products, orders)))
    assert got == [(1, "A", 5, 3, 6.0, 1, 1, D("7.00"), D("400.00"), D("160.00"), 80.0),
                   (2, "B", 5, 0, None, 0, 0, D("0.00"), D("10.00"), D("9.00"), 2.0)]


def test_cohorts(shop):
    april, may = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    assert sorted(rows(analysis.customer_cohorts(shop))) == [
        (april, 0, 2, 2, 100.0, D("350.00")), (april, 1, 2, 1, 50.0, D("40.00")), (april, 2, 2, 1, 50.0, D("0.00"))]
    assert may not in {r[0] for r in rows(analysis.customer_cohorts(shop))}


def test_pairs(spark):
    lines = spark.createDataFrame([line(b, 20240401, p, quantity=q) for b, p, q in
                                   [(1, 1, 1), (1, 2, 1), (1, 2, 3), (2, 2, 1), (2, 1, 1), (3, 1, 1), (4, 3, 1), (4, 1, 0), (5, 99, 1), (5, 1, 1)]], FACT)
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    assert rows(analysis.bought_together(lines, products)) == [(1, 2, 2, 4, 2, 0.5, 1.0, 2 * 5 / (4 * 2))]


def test_broken_rules(spark):
    details = spark.createDataFrame([(1, 1, 2, D(10), D(20)), (2, 1, 1, D(5), D("5.01")), (3, 2, 1, D(5), D(5))],
                                    "detail_id long, transaction_id long, quantity int, unit_price decimal(12,2), line_total decimal(14,2)")
    headers = spark.createDataFrame([(1, D(24), D(1)), (2, D(6), D(0)), (3, D(0), D(0)), (4, D(1), D(0))],
                                    "transaction_id long, total_amount decimal(14,2), discount_amount decimal(14,2)")
    products = spark.createDataFrame([(1, D(5), D(5)), (2, D(5), D(0))], "product_id long, cost_price decimal(12,2), sell_price decimal(12,2)")
    stock = spark.createDataFrame([(20240401, 1, 2, -3), (20240402, 1, 2, 0)], "date_key int, product_id long, store_id long, stock_on_hand long")
    issues = analysis.data_quality(details, headers, products, stock)
    assert sorted(rows(issues, "rule", "record_id", "difference")) == [
        ("basket_total", "2", D("1.00")), ("basket_total", "4", D("1.00")), ("cost_above_price", "2", D("5.00")),
        ("line_total", "2", D("0.01")), ("negative_stock", "20240401/1/2", D("-3.00"))]
    assert ("basket_total", 2, D("2.00")) in rows(analysis.data_quality_summary(issues))


def test_orders_cover_the_need_exactly(spark):
    forecast = spark.createDataFrame(
        [(1, p, m, n / 3, D(n), D(3)) for p, n in ((1, 3), (2, 4), (3, 9), (4, 9)) for m in (1, 2, 3)],
        "store_id long, product_id long, months_ahead int, forecast_units double, numerator decimal(38,0), divisor decimal(19,0)")
    stock = spark.createDataFrame([(20240401, 1, 1, 9), (20240402, 1, 1, 2), (20240401, 3, 1, -1)],
                                  "date_key int, product_id long, store_id long, stock_on_hand long")
    orders = spark.createDataFrame([(1, 1, "pending"), (2, 1, "received")], "po_id long, store_id long, status string")
    bought = spark.createDataFrame([(1, 3, 2), (2, 3, 100)], "po_id long, product_id long, quantity int")
    products = spark.createDataFrame([(1, 5, D(2), True), (2, None, D(2), True), (3, 5, D(2), True), (4, 5, D(2), False)],
                                     "product_id long, supplier_id long, cost_price decimal(12,2), is_active boolean")
    got = rows(analysis.restock_orders(forecast, stock, orders, bought, products).orderBy("product_id"),
               "product_id", "supplier_id", "stock_now", "on_order", "order_units", "order_cost")
    assert got == [(2, None, 0, 0, 3, D("6.00")), (3, 5, -1, 2, 5, D("10.00"))]
