"""Analyses over made-up shops with planted answers."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.operators import availability, elasticity, lot_costs, reach
from storeledger.operators.cube import sales_cube
from storeledger.operators.duplicate_members import duplicate_members, near_names
from storeledger.plans import jobs, queries
from storeledger.schemas import JOB_DDL
from tests.compare import duck
from tests.test_reports_by_hand import FACT, line


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_units_sold_take_the_oldest_lot(spark):
    lots = [(1, 1, 1, 1, "2024-04-01", 5, D(10)), (2, 1, 1, 1, "02/04/2024", 4, D(20)), (3, 1, 1, 1, "?", 1, D(99)), (4, 1, 1, 2, "2024-04-01", 0, D(1))]
    lots = spark.createDataFrame([*lots, lots[0]], JOB_DDL["delivery_lots"])
    sold = [line(1, 20240401, quantity=3), line(2, 20240501, quantity=4), line(3, None, quantity=5), line(4, 20240501, 2), line(5, 20240501, quantity=0)]
    found = rows(lot_costs.lot_costing(spark.createDataFrame(sold, FACT), lots))
    april, may = dt.date(2024, 4, 1), dt.date(2024, 5, 1)
    assert found == sorted([
        (1, 1, april, 3, 0, D(30), D(60)), (1, 1, may, 4, 0, D(60), D(60)), (1, 1, None, 5, 2, D(139), D(60)), (1, 2, may, 1, 1, D(0), D(60)),
    ], key=str)


def test_stock_out_periods(spark):
    # Sold on May 2 before the delivery of May 4; empty again from May 6 to the last day, May 9.
    balances = [(20240502, 1, 1, 0, 2, -2), (20240504, 1, 1, 5, 0, 3), (20240506, 1, 1, 0, 3, 0), (20240509, 2, 1, 1, 0, 1), (20240507, 3, 1, 0, 1, -1)]
    inventory = spark.createDataFrame(balances, "date_key int, product_id long, store_id long, qty_in long, qty_out long, stock_on_hand long")
    periods = availability.stock_periods(inventory)
    day = lambda d: dt.date(2024, 5, d)
    assert rows(availability.stock_outs(periods)) == [(1, 1, day(2), day(3), 2), (1, 1, day(6), day(9), 4), (1, 3, day(7), day(9), 3)]
    products = spark.createDataFrame([(1, D(10)), (3, D(10))], "product_id long, sell_price decimal(12,2)")
    assert rows(availability.stock_availability(periods, products)) == [
        (1, 1, 8, 0.25, 2, 6, 4, 15.0, 150.0), (1, 2, 1, 1.0, 0, 0, 0, 0.0, None), (1, 3, 3, -1.0, 1, 3, 3, None, None)]


def test_subtotals_and_unknown_values_differ(spark):
    fact = spark.createDataFrame([line(1, 20240401), line(1, 20240401, 2), line(2, None, 9, store=2)], FACT)
    products = spark.createDataFrame([(1, 10), (2, 20)], "product_id long, category_id long")
    found = {tuple(r)[:6]: r["baskets"] for r in sales_cube(fact, products).collect()}
    assert found[True, True, True, None, None, None] == 2
    assert found[True, False, True, None, None, None] == found[True, True, False, None, None, None] == 1
    assert found[False, True, True, 1, None, None] == found[False, False, True, 1, 10, None] == 1
    assert sales_cube(fact.limit(0), products).count() == 0


def test_members_registered_twice(spark):
    # Made-up people: spelling variants, namesakes elsewhere, a chain of variants and a family.
    forms = [
        (1, "Ana Maria Sol", "1990-01-02", "555-01", "10"), (2, " ana  maria sól", "02/01/1990", "55501", None), (3, "Ana Maria Sol", "1971-01-01", "7", "99"),
        (5, "Bo Li Wang", "1980-05-05", "1", "20"), (4, "Bo Li Wangxx", "1980-05-05", "1", "30"), (6, "Bo Li Wangxxyy", "1980-05-05", None, "30"),
        (7, "Ed Family", None, "9", "40"), (8, "Flo Family", None, "9", "40"), (9, "", "1980-05-05", "1", "20"), (10, None, None, None, None),
        *[(i, "Common Name", "n/a", "0800", None) for i in range(11, 40)], (50, "Same Form", "2000-01-01", "3", "4"), (51, "same form", "2000-01-01", "3", "4"),
    ]
    assert rows(duplicate_members(spark.createDataFrame(forms, JOB_DDL["member_forms"]))) == sorted(
        [(1, 1, 2), (2, 1, 2), (4, 4, 3), (5, 4, 3), (6, 4, 3), (50, 50, 2), (51, 50, 2)], key=str)


def test_planted_elasticity(spark):
    make = np.random.default_rng(5)
    data = []
    for category, slope in ((1, -1.7), (2, 0.4)):
        season = make.normal(size=12)
        for product in range(40):
            level, price = make.normal(5, 1), make.normal(3, 1)
            for month in make.choice(12, make.integers(1, 13), replace=False).tolist():
                log_price = price + make.normal(0, 0.2)
                data.append((category, 100 * category + product, dt.date(2024, month + 1, 1), float(level + season[month] + slope * log_price), float(log_price)))
    data += [(3, 900, dt.date(2024, m, 1), 1.0 * m, 2.0) for m in (1, 2, 3)] + [(4, 901, dt.date(2024, 1, 1), 1.0, 2.0)]
    seen = spark.createDataFrame(data, "category_id long, product_id long, month date, sold double, price double")
    names = spark.createDataFrame([(1, "Tee")], "category_id long, category_name string")
    found = {r["category_id"]: r for r in elasticity.price_elasticity(seen, names).collect()}
    assert found[1]["elasticity"] == pytest.approx(-1.7, abs=1e-9) and found[2]["elasticity"] == pytest.approx(0.4, abs=1e-9)
    assert found[3]["elasticity"] is None and found[4]["elasticity"] is None
    assert (found[1]["category_name"], found[2]["category_name"], found[4]["observations"]) == ("Tee", None, 1)


def test_elasticity_equals_a_fit_with_dummies(spark, sf001):
    s = queries.star_for(spark, sf001)
    seen = elasticity.monthly_prices(s.fact_sales, s.raw["products"]).toPandas()
    found = {r["category_id"]: r["elasticity"] for r in queries.price_elasticity(spark, sf001).collect()}
    assert set(found) == set(seen["category_id"])
    for category, part in seen.groupby("category_id"):
        columns = [part["price"], *[part[c] == v for c in ("product_id", "month") for v in part[c].unique()]]
        fit = np.linalg.lstsq(np.array(columns, float).T, part["sold"], rcond=None)[0]
        assert found[category] is None or found[category] == pytest.approx(fit[0], rel=1e-6)


def test_reach_stays_within_its_bounds(spark, sf001):
    con = duck(sf001)
    fact = queries.fact_sales(spark, sf001).where("date_key IS NOT NULL").toPandas()
    price = con.sql("SELECT DISTINCT detail_id, CAST(unit_price AS DOUBLE) AS price FROM sales_details").df()
    lines = fact.merge(price, on="detail_id")
    last = dt.datetime.strptime(str(lines["date_key"].max()), "%Y%m%d")
    found = jobs.buyer_reach(spark, sf001).collect()
    assert {r["days"] for r in found} == set(jobs.REACH_DAYS)
    for r in found:
        first = int(f"{last - dt.timedelta(days=r['days'] - 1):%Y%m%d}")
        own = lines[(lines["date_key"] >= first) & (lines["store_id"] == r["store_id"])]
        buyers = own["customer_id"].nunique()
        assert r["lines"] == len(own) and abs(r["buyers"] - buyers) <= 0.05 * buyers
        for name, share in reach.QUANTILES.items():
            assert (own["price"] < r[name]).mean() <= share + 0.02 and (own["price"] <= r[name]).mean() >= share - 0.02
    june = (dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    assert {r["days"] for r in jobs.buyer_reach(spark, sf001, [june]).collect()} == {30}


def test_stock_outs_are_written(spark, sf001):
    from storeledger.plans.warehouse import work_root
    from storeledger.sources.sinks import TableSet

    report = jobs.stock_availability(spark, sf001)
    outs = TableSet(spark, f"{work_root(spark, sf001)}/stock_availability").read()["stock_outs"]
    assert outs.count() == report.agg(F.sum("stockouts")).first()[0] > 0
    assert outs.where("date_diff(last_day, first_day) + 1 <> days").count() == 0


def test_crowds_with_the_same_traits(spark):
    """Made-up names under one phone and birthday: comparing by pieces loses no match."""
    make = np.random.default_rng(8)
    names = {"".join(make.choice(list("ab é"), make.integers(1, 14))) for _ in range(200)}
    named = spark.createDataFrame([("k", name, i) for i, name in enumerate(sorted(names))], "key string, name string, member long")
    for edits in (0, 1, 2, 3):
        by_pieces, all_pairs = (
            {tuple(sorted(r)) for r in near_names(named, edits, crowd).collect()} for crowd in (5, 1000)
        )
        assert by_pieces == all_pairs and bool(all_pairs) == (edits > 0)

    forms = [(i, "Kim Soo" if i % 2 else "Ada Montgomery", "1900-01-01", "000", str(i)) for i in range(60)]
    found = rows(duplicate_members(spark.createDataFrame(forms, JOB_DDL["member_forms"]), crowd=1))
    assert found == sorted([(i, i % 2, 30) for i in range(60)], key=str)
