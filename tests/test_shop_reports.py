"""Every report over one small made-up shop, against rows worked out by hand.

The shop sold five baskets of one product each:

    Sat 6 Apr   City   Ann    offline   cash   2 Tee S   200, cost 120
    Mon 8 Apr   East   Ann    webstore  card   4 Cap     200 less 20, cost 160
    Wed 8 May   East   Bob    offline   -      1 Tee M   100, cost 60
    Sat 8 Jun   West   guest  offline   cash   1 Bag     20, cost 10
    Sat 15 Jun  City   Cid    social    card   3 Tee S   300, cost 180
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from storeledger.operators.scope import SalesScope
from storeledger.plans import jobs, queries
from storeledger.plans.warehouse import work_root
from storeledger.schemas import RAW_TABLES, raw_schema
from storeledger.sources.sinks import TableSet
from tests.compare import assert_same_rows

APRIL, MAY, JUNE = (2024, 4), (2024, 5), (2024, 6)
CITY, EAST, WEST = "Lumen City", "Lumen East", "Lumen West"


def day(month, d):
    return dt.date(2024, month, d)


TABLES = {
    "categories": [(1, "Tees", "Tops"), (2, "Caps", "Accessories")],
    "suppliers": [(1, "Maker", "A", None, 5)],
    "stores": [(1, CITY, "A", "P", "flagship", "2020-01-01"), (2, EAST, "B", "P", "regular", "2020-01-01"), (3, WEST, "C", "P", "regular", "2020-01-01")],
    "customers": [
        (1, "Ann", "F", 1990, "A", "2023-01-01", "Gold"), (2, "Bob", None, None, "B", "2023-01-01", "Bronze"),
        (3, "Cid", "M", 2010, None, "2023-01-01", "Silver"), (4, "Dot", "F", 1980, "A", "2023-01-01", "Gold"),
    ],
    "products": [
        (1, "t1", "Tee", 1, "B", "S", "Red", D(60), D(100), 1, True), (2, "t2", "Tee", 1, "B", "M", "Blue", D(60), D(100), 1, True),
        (3, "c1", "Cap", 2, "B", "All Size", "Red", D(40), D(50), 1, True), (4, "b1", "Bag", 9, "B", "XXL", "Green", D(10), D(20), 1, True),
    ],
    "sales_transactions": [
        (1, 1, 1, "offline", "2024-04-06", "cash", D(200), D(0)), (2, 2, 1, "webstore", "08/04/2024", "card", D(180), D(20)),
        (3, 2, 2, "offline", "2024-05-08", None, D(100), D(0)), (4, 3, None, "offline", "2024-06-08", "cash", D(20), D(0)),
        (5, 1, 3, "social", "2024-06-15", "card", D(300), D(0)), (5, 1, 3, "social", "2024-06-15", "card", D(300), D(0)),
    ],
    "sales_details": [
        (1, 1, 1, 2, D(100), D(60), D(200)), (2, 2, 3, 4, D(50), D(40), D(200)), (3, 3, 2, 1, D(100), D(60), D(100)),
        (4, 4, 4, 1, D(20), D(10), D(20)), (5, 5, 1, 3, D(100), D(60), D(300)), (5, 5, 1, 3, D(100), D(60), D(300)),
    ],
    "purchase_orders": [],
    "po_details": [],
    "inventory_movements": [
        (i, store, product, date, "in" if units > 0 else "out", units, None)
        for i, (store, product, date, units) in enumerate([
            (1, 1, "2024-04-01", 10), (1, 1, "2024-04-06", -2), (1, 1, "2024-06-15", -3), (2, 3, "2024-04-01", 4), (2, 3, "2024-04-08", -4),
            (2, 2, "2024-04-01", 3), (2, 2, "2024-05-08", -1)])
    ],
    "marketing_campaigns": [],
}

EXPECTED = {
    "kpi_overview": [(800, 270, 5, 33.75, 160, 60)],
    "sales_kpis": [(800, 11, 5, 2.2, 160, 20, 2000 / 820)],
    "bi_measures": [(800, 270, 33.75, 11, 5, 160)],
    "repeat_rate_scoped": [(3, 1, 100 / 3)],
    "repeat_rate": [(3, 1, 33.3)],
    "bi_repeat_rate": [(4, 1, 25, True)],
    "basket_stats": [(5, 1, 2.2, 160, 1)],
    "monthly_trend": [(*APRIL, "April", 2, 380, 100), (*MAY, "May", 1, 100, 40), (*JUNE, "June", 2, 320, 130)],
    "monthly_trend_labeled": [(*APRIL, "Apr 24", 380, 100), (*MAY, "May 24", 100, 40), (*JUNE, "Jun 24", 320, 130)],
    "peak_months": [(1, *APRIL, 380, "Eid"), (2, *JUNE, 320, None), (3, *MAY, 100, None)],
    "peak_vs_rest": [(*APRIL, 380, 210, 380 / 210)],
    "season_concentration": [(3, 800, 100, None)],
    "parent_category_share": [("Tops", 600, 240, 40, 75), ("Accessories", 180, 20, 100 / 9, 22.5), (None, 20, 10, 50, 2.5)],
    "channel_share": [("offline", 320, 3, 40), ("webstore", 180, 1, 22.5), ("social", 300, 1, 37.5)],
    "channel_monthly": [(*APRIL, "offline", 200), (*APRIL, "webstore", 180), (*MAY, "offline", 100), (*JUNE, "offline", 20), (*JUNE, "social", 300)],
    "channel_effectiveness": [("offline", 3, 320, 130, 40.6, 107), ("webstore", 1, 180, 20, 11.1, 180), ("social", 1, 300, 120, 40, 300)],
    "payment_mix": [("cash", 220, 2, 27.5), ("card", 480, 2, 60), (None, 100, 1, 12.5)],
    "store_revenue": [(1, CITY, 500, True, False), (2, EAST, 280, False, False), (3, WEST, 20, False, True)],
    "top_products": [(1, "Tee", 600, 6), (2, "Cap", 180, 4), (3, "Bag", 20, 1)],
    "daily_revenue_ma7": [(day(4, 6), 200, 200), (day(4, 8), 180, 190), (day(5, 8), 100, 160), (day(6, 8), 20, 125), (day(6, 15), 300, 160)],
    "best_day": [(day(6, 15), 300)],
    "weekday_average": [(0, "Monday", 180), (2, "Wednesday", 100), (5, "Saturday", 520 / 3)],
    "weekend_uplift": [(520 / 3, 140, (520 / 3 / 140 - 1) * 100)],
    "sku_margin": [
        (1, "Tee", "S", "Tees", 40, 5, 500, 200, 40, False, "Tee (S)"), (2, "Tee", "M", "Tees", 40, 1, 100, 40, 40, False, "Tee (M)"),
        (3, "Cap", "All Size", "Caps", 20, 4, 180, 20, 100 / 9, True, "Cap (All Size)"), (4, "Bag", "XXL", None, 50, 1, 20, 10, 50, False, "Bag (XXL)"),
    ],
    "product_rollup": [(1, "Tee", "Tees", 6, 600, 240, 40), (2, "Cap", "Caps", 4, 180, 20, 100 / 9)],
    "product_kpis": [(4, 2, 97.5, 75, 33.75, 1)],
    "thin_margin_summary": [(1, 22.5, 2000 / 270, 3, "Cap (All Size)", 180)],
    "category_pareto": [(1, "Tees", 600, 240, 60000 / 780, 2), (2, "Caps", 180, 20, 100, 2)],
    "size_mix": [("S", 1, 5, True), ("M", 2, 1, False), ("All Size", 5, 4, False)],
    "color_mix": [(1, "Red", 9), (2, "Blue", 1), (3, "Green", 1)],
    "stock_as_of": [(day(6, 15),)],
    "inventory_position": [
        (1, "Tee", "Tees", "Tops", "B", 5, 5, 5 / 12, 300, True, 12), (2, "Tee", "Tees", "Tops", "B", 2, 1, 1 / 12, 120, True, 24),
        (3, "Cap", "Caps", "Accessories", "B", 0, 4, 4 / 12, 0, True, 0), (4, "Bag", None, None, "B", 0, 1, 1 / 12, 0, True, 0),
    ],
    "inventory_kpis": [(420, 7, 0, 0, 4, 420, 100)],
    "restock_priority": [],
    "stock_value_pivot": [("Tops", 0, 420, 420, True), ("Accessories", 0, 0, 0, False)],
    "dead_stock_list": [(1, 1, "Tee", "Tees", 5, 5, 300), (2, 2, "Tee", "Tees", 2, 1, 120), (3, 3, "Cap", "Caps", 0, 4, 0), (4, 4, "Bag", None, 0, 1, 0)],
    "customer_metrics": [(1, "A", "Gold", "30-39", 2, 380, 100), (2, "B", "Bronze", "Unknown", 1, 100, 40), (3, "Unknown", "Silver", "<20", 1, 300, 120)],
    "guest_share": [(20, 800, 2.5)],
    "member_kpis": [(3, 100 / 3, 260, 4 / 3)],
    "frequency_histogram": [("1", 1, 2), ("2", 2, 1), ("3", 3, 0), ("4", 4, 0), ("5+", 5, 0)],
    "repeat_vs_once": [("Once", 2, 200, 80, 1.9), ("Repeat", 1, 380, 100, 1.9)],
    "tier_comparison": [("Bronze", 1, 1, 100, 100, 1, 0), ("Silver", 2, 1, 300, 300, 1, 0), ("Gold", 3, 1, 380, 380, 2, 100)],
    "customer_segments": [("Loyal", 1, 380, 38000 / 780), ("Occasional", 2, 400, 40000 / 780)],
    "age_group_share": [("<20", 1, 300, 30000 / 780), ("30-39", 1, 380, 38000 / 780), ("Unknown", 1, 100, 10000 / 780)],
    "top_members": [(1, "CUST-00001", "A", "Gold", 2, 380), (2, "CUST-00003", "Unknown", "Silver", 1, 300), (3, "CUST-00002", "B", "Bronze", 1, 100)],
    "branch_ranking": [
        (1, CITY, "City", "A", "flagship", 2, 500, 200, 62.5, 40, 250), (2, EAST, "East", "B", "regular", 2, 280, 60, 35, 6000 / 280, 140),
        (3, WEST, "West", "C", "regular", 1, 20, 10, 2.5, 50, 20),
    ],
    "store_ranking": [(CITY, "A", "flagship", 2, 500, 200, 250), (EAST, "B", "regular", 2, 280, 60, 140), (WEST, "C", "regular", 1, 20, 10, 20)],
    "branch_gap": [(CITY, 500, WEST, 20, 25, 2, 150, WEST, 50)],
    "weakest_regular": [(WEST, 20, EAST, 280, 2000 / 280)],
    "margin_spread": [(6000 / 280, 50, 50 - 6000 / 280, False)],
    "branch_channel_mix": [
        (CITY, "offline", 200, 40), (CITY, "social", 300, 60), (CITY, "webstore", 0, 0), (EAST, "offline", 100, 10000 / 280), (EAST, "social", 0, 0),
        (EAST, "webstore", 180, 18000 / 280), (WEST, "offline", 20, 100), (WEST, "social", 0, 0), (WEST, "webstore", 0, 0),
    ],
    "branch_monthly": [(CITY, *APRIL, 200), (CITY, *JUNE, 300), (EAST, *APRIL, 180), (EAST, *MAY, 100), (WEST, *JUNE, 20)],
    "reconcile_revenue": [(800, 800, 0, 5, 5, True)],
    "whatif_clearance": [(30, 2, 7, 490, 40), (50, 2, 7, 350, 40)],
    "whatif_cost_cut": [(5, 1, 160, 8), (10, 1, 160, 16)],
    "whatif_store_uplift": [(WEST, EAST, 260, 0.3375, 87.75)],
    "whatif_repeat_uplift": [(3, 0, 20, 0)],
    "whatif_total": [(8, 87.75, 0, 95.75, 270, 9575 / 270)],
}

# With no basket in scope: one row where the figures stand for a whole, else none.
EMPTY = {
    "kpi_overview": [(None, None, 0, None, None, None)],
    "sales_kpis": [(None, 0, 0, None, None, None, None)],
    "repeat_rate_scoped": [(0, 0, None)],
    "weekend_uplift": [(None, None, None)],
    "product_kpis": [(0, 0, None, None, None, 0)],
    **{name: [] for name in (
        "monthly_trend_labeled", "peak_months", "peak_vs_rest", "parent_category_share", "channel_share", "channel_monthly", "payment_mix",
        "store_revenue", "top_products", "daily_revenue_ma7", "best_day", "weekday_average", "sku_margin", "product_rollup", "category_pareto",
        "size_mix", "color_mix", "branch_ranking", "branch_gap", "weakest_regular", "margin_spread", "branch_channel_mix", "branch_monthly")},
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for table in RAW_TABLES:
        spark.createDataFrame(TABLES[table], raw_schema(table)).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, shop, name):
    report = getattr(queries, name)(spark, shop)
    assert_same_rows(report.collect(), EXPECTED[name], report.columns)


@pytest.mark.parametrize("name", EMPTY)
def test_empty_scope(spark, shop, name):
    report = getattr(queries, name)(spark, shop, SalesScope(channels=["phone"]))
    assert_same_rows(report.collect(), EMPTY[name], report.columns)


def test_dashboard_tables_hold_the_reports(spark, shop):
    rows = {r["report"]: (r["page"], r["rows"]) for r in jobs.refresh_dashboard(spark, shop).collect()}
    tables = TableSet(spark, f"{work_root(spark, shop)}/dashboard").read()
    assert set(rows) == set(tables) == {name for names in jobs.DASHBOARD.values() for name in names}
    for name, table in tables.items():
        if name in EXPECTED:
            assert_same_rows(table.collect(), EXPECTED[name], table.columns)
            assert rows[name][1] == len(EXPECTED[name])
