"""Cleaning, constraint checks and the two facts on hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from storeledger.functions.dates import mixed_date
from storeledger.operators import cleaning, common, facts, inventory
from storeledger.schemas import raw_schema


def test_mixed_dates(spark):
    values = ["2025-07-01", "01/07/2025", "31/12/2025", "13/13/2025", "", None, "2023-02-30", "unknown"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [str(r[0]) if r[0] else None for r in df.select(mixed_date("d")).collect()]
    assert got == ["2025-07-01", "2025-07-01", "2025-12-31", None, None, None, None, None]


def _customers(spark, rows):
    return spark.createDataFrame(rows, raw_schema("customers"))


def test_cleaning_report_and_fill(spark):
    # Made-up customer rows for the test.
    rows = [
        (1, "Ana", None, 1990, None, "2024-01-02", "Gold"),
        (1, "Ana", None, 1990, None, "2024-01-02", "Gold"),  # exact copy
        (2, "  BUDI ", "M", None, "Kota", "02/01/2024", "Bronze"),  # day-first date repaired
        (3, "Cici", "F", 2001, "Kota", "31/13/2023", "Silver"),  # invalid date
        (4, "Dedi", "M", 2001, None, None, "Silver"),
    ]
    raw = {"customers": _customers(spark, rows)}
    rep = cleaning.cleaning_report(raw).first().asDict()
    assert rep == {
        "table_name": "customers", "rows_read": 5, "dup_removed": 1, "dates_repaired": 1,
        "dates_invalid": 1, "nulls_filled": 3, "rows_written": 4,
    }
    clean = {r["customer_id"]: r for r in cleaning.clean_table("customers", raw["customers"]).collect()}
    assert clean[1]["gender"] == "Unknown" and clean[1]["city"] == "Unknown"
    assert clean[2]["full_name"] == "  BUDI " and str(clean[2]["join_date"]) == "2024-01-02"
    assert clean[3]["join_date"] is None


def test_constraint_report_counts(spark):
    cats = spark.createDataFrame([(1, "Tee", "Tops"), (1, "Tee2", "Tops")], raw_schema("categories"))
    prods = spark.createDataFrame(
        [(10, "S1", "P", 1, "b", "M", "c", Decimal("1"), Decimal("2"), None, True),
         (11, "S2", "P", 9, "b", "M", "c", Decimal("1"), Decimal("2"), 3, True),
         (None, "S3", "P", 1, "b", "M", "c", Decimal("1"), Decimal("2"), None, True)],
        raw_schema("products"),
    )
    sups = spark.createDataFrame([(3, "Sup", "City", None, 5)], raw_schema("suppliers"))
    rep = cleaning.constraint_report({"categories": cats, "products": prods, "suppliers": sups})
    got = {(r["table_name"], r["column_name"], r["check_name"]): (r["rows_checked"], r["violations"]) for r in rep.collect()}
    assert got[("categories", "category_id", "unique")] == (2, 2)
    assert got[("products", "product_id", "not_null")] == (3, 1)
    assert got[("products", "product_id", "unique")] == (3, 0)
    assert got[("products", "category_id", "foreign_key")] == (3, 1)
    assert got[("products", "supplier_id", "foreign_key")] == (3, 0)
    assert ("products", "supplier_id", "not_null") not in got


def _sales(spark):
    details = spark.createDataFrame(
        [
            (1, 100, 1, 1, Decimal("10.00"), Decimal("4.00"), Decimal("10.00")),
            (2, 100, 2, 1, Decimal("10.00"), Decimal("4.00"), Decimal("10.00")),
            (3, 100, 3, 1, Decimal("10.00"), Decimal("4.00"), Decimal("10.00")),
            (3, 100, 3, 1, Decimal("10.00"), Decimal("4.00"), Decimal("10.00")),  # re-sent copy
            (4, 200, 1, 0, Decimal("5.00"), Decimal("1.00"), Decimal("0.00")),  # zero gross basket
            (5, 300, 1, 2, Decimal("5.00"), Decimal("1.00"), Decimal("10.00")),  # header missing
        ],
        raw_schema("sales_details"),
    )
    headers = spark.createDataFrame(
        [
            (100, 1, 7, "offline", "2024-05-01", "cash", Decimal("29.00"), Decimal("1.00")),
            (100, 1, 7, "offline", "2024-05-01", "cash", Decimal("29.00"), Decimal("1.00")),
            (200, 2, 99, "webstore", "05/06/2024", None, Decimal("0.00"), Decimal("2.00")),
        ],
        raw_schema("sales_transactions"),
    )
    customers = _customers(spark, [(7, "Ana", "F", 1990, "Kota", "2024-01-01", "Gold")])
    return details, headers, customers


def test_fact_sales_thirds_and_guests(spark):
    d, h, c = _sales(spark)
    rows = {r["detail_id"]: r for r in facts.fact_sales(d, h, c).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert [rows[i]["discount"] for i in (1, 2, 3)] == [Decimal("0.33")] * 3
    assert rows[1]["net_revenue"] == Decimal("9.67") and rows[1]["gross_profit"] == Decimal("5.67")
    assert rows[4]["discount"] == Decimal("0.00") and rows[4]["gross_revenue"] == Decimal("0.00")
    assert rows[4]["customer_id"] is None and rows[4]["date_key"] == 20240605
    assert rows[1]["customer_id"] == 7 and rows[1]["date_key"] == 20240501
    rec = facts.reconcile_revenue(h, facts.fact_sales(d, h, c)).first()
    assert rec["header_total"] == Decimal("29.00") and rec["fact_total"] == Decimal("29.01")
    assert rec["difference"] == Decimal("0.01") and rec["passed"] and rec["headers"] == 2 and rec["fact_lines"] == 4


def test_fact_inventory_ledger(spark):
    moves = spark.createDataFrame(
        [
            (1, 1, 10, "2024-04-01", "in", 5, "PO#1"),
            (2, 1, 10, "2024-04-01", "OUT", -2, "TRX#1"),
            (2, 1, 10, "2024-04-01", "OUT", -2, "TRX#1"),  # exact copy
            (3, 1, 10, "03/04/2024", "in ", 4, None),
            (4, 1, 10, "2024-04-02", "out", -10, "TRX#2"),
            (5, 2, 10, "2024-04-02", "in", 1, None),
            (6, 2, 10, "bad", "in", 100, None),  # unreadable date: left out
        ],
        raw_schema("inventory_movements"),
    )
    fi = facts.fact_inventory(moves)
    got = sorted((r["date_key"], r["store_id"], r["qty_in"], r["qty_out"], r["stock_on_hand"]) for r in fi.collect())
    assert got == [
        (20240401, 1, 5, 2, 3),
        (20240402, 1, 0, 10, -7),
        (20240402, 2, 1, 0, 1),
        (20240403, 1, 4, 0, -3),
    ]
    now = inventory.stock_now(fi).first()
    assert (now["stores"], now["stock_now"], now["last_date_key"]) == (2, -2, 20240403)
    last = inventory.stock_at_last_date(fi).first()
    assert (last["last_date_key"], last["stock"], last["rows"]) == (20240403, -3, 1)


def test_empty_inputs(spark):
    d = spark.createDataFrame([], raw_schema("sales_details"))
    h = spark.createDataFrame([], raw_schema("sales_transactions"))
    c = spark.createDataFrame([], raw_schema("customers"))
    fact = facts.fact_sales(d, h, c)
    assert fact.count() == 0
    rec = facts.reconcile_revenue(h, fact).first()
    assert rec["header_total"] == 0 and rec["passed"] and rec["headers"] == 0
    from storeledger.operators import common, sales

    k = sales.kpi_overview(common.to_baskets(fact)).first()
    assert k["baskets"] == 0 and k["revenue"] is None and k["margin_pct"] is None
    assert sales.best_day(common.to_baskets(fact)).count() == 0
    assert sales.peak_vs_rest(common.to_baskets(fact)).count() == 0
    assert fact.agg(F.count(F.lit(1))).first()[0] == 0


def test_more_sale_lines_get_more_tasks(spark, monkeypatch):
    """A task handles a bounded number of rows, and copies still count once."""
    lines = spark.range(400).selectExpr(
        "id % 200 AS detail_id", "id % 100 AS transaction_id", "1L AS product_id", "2 AS quantity",
        "CAST(5 AS DECIMAL(12,2)) AS unit_price", "CAST(3 AS DECIMAL(12,2)) AS unit_cost", "CAST(10 AS DECIMAL(14,2)) AS line_total",
    )
    headers = spark.range(200).selectExpr(
        "id % 100 AS transaction_id", "1L AS store_id", "IF(id % 2 = 0, 7L, 8L) AS customer_id", "'2024-05-01' AS transaction_date",
        "'offline' AS channel", "'cash' AS payment_method", "CAST(1 AS DECIMAL(14,2)) AS discount_amount", "CAST(19 AS DECIMAL(14,2)) AS total_amount",
    )
    customers = spark.createDataFrame([(7,)], "customer_id long")
    monkeypatch.setattr(common, "ROWS_PER_TASK", 20)
    fact = facts.fact_sales(lines, headers, customers)
    assert fact.rdd.getNumPartitions() == 20
    rows = fact.collect()
    assert sorted(r["detail_id"] for r in rows) == list(range(200))
    assert {(r["transaction_id"] % 2, r["customer_id"]) for r in rows} == {(0, 7), (1, None)}
    assert {r["net_revenue"] for r in rows} == {Decimal("9.50")}
