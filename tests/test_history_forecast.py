"""Customer history versions and the demand forecast, against brute force."""

import datetime as dt
from decimal import Decimal

import numpy as np

from storeledger.operators.forecast import demand_forecast
from storeledger.operators.history import customer_history, history_of_exports
from storeledger.schemas import raw_schema


def _snap(spark, rows):
    return spark.createDataFrame(rows, raw_schema("customers"))


def test_history_versions(spark):
    # Made-up customers for the test.
    first = _snap(spark, [
        (1, "Ana", "F", 1990, "Kota", "2023-05-01", "Bronze"),
        (2, "Budi", "M", 1980, None, "2023-06-01", "Gold"),
        (3, "Cici", "F", 2000, "Desa", "junk", "Silver"),
    ])
    h1 = customer_history(first, dt.date(2024, 4, 1))
    assert h1.count() == 3
    r3 = h1.where("customer_id = 3").first()
    assert str(r3["valid_from"]) == "2024-04-01" and r3["is_current"]
    second = _snap(spark, [
        (1, "Ana", "F", 1990, "Kota", "2023-05-01", "Gold"),  # tier change
        (2, "Budi S.", "M", 1980, None, "2023-06-01", "Gold"),  # name only: overwritten in place
        (4, "Dedi", "M", 1999, "Kota", "2024-07-01", "Bronze"),  # new customer
    ])
    h2 = customer_history(second, dt.date(2024, 8, 1), h1)
    rows = sorted((r["customer_id"], r["version"], r["member_tier"], r["full_name"], str(r["valid_from"]),
                   str(r["valid_to"]), r["is_current"]) for r in h2.collect())
    assert rows == [
        (1, 1, "Bronze", "Ana", "2023-05-01", "2024-07-31", False),
        (1, 2, "Gold", "Ana", "2024-08-01", "None", True),
        (2, 1, "Gold", "Budi S.", "2023-06-01", "None", True),
        (3, 1, "Silver", "Cici", "2024-04-01", "None", True),
        (4, 1, "Bronze", "Dedi", "2024-07-01", "None", True),
    ]
    h3 = customer_history(second, dt.date(2024, 8, 1), h2)
    assert sorted(h3.collect()) == sorted(h2.collect())


def test_forecast_matches_least_squares(spark):
    rows = []
    series = {(1, 10): [3, 0, 5, 6, 0, 8, 9, 0, 12, 13, 0, 15], (2, 10): [0] * 11 + [4], (1, 11): [20 - i for i in range(12)]}
    detail = 0
    for (store, product), ys in series.items():
        for m, y in enumerate(ys):
            if y:
                year, month = (2024, 4 + m) if m < 9 else (2025, m - 8)
                detail += 1
                rows.append((detail, detail, year * 10000 + month * 100 + 15, product, None, store, "offline", y,
                             Decimal("1.00"), Decimal("0.00"), Decimal("1.00"), Decimal("0.50"), Decimal("0.50")))
    lines = spark.createDataFrame(
        rows,
        "detail_id long, transaction_id long, date_key int, product_id long, customer_id long, store_id long, "
        "channel string, quantity int, gross_revenue decimal(14,2), discount decimal(14,2), net_revenue decimal(14,2), "
        "cost decimal(14,2), gross_profit decimal(14,2)",
    )
    got = {(r["store_id"], r["product_id"], r["months_ahead"]): r
           for r in demand_forecast(lines, horizon=3, method="trend").collect()}
    mean = {(r["store_id"], r["product_id"], r["months_ahead"]): r["forecast_units"]
            for r in demand_forecast(lines, horizon=3, method="mean").collect()}
    assert len(got) == 9
    for (store, product), ys in series.items():
        slope, intercept = np.polyfit(np.arange(12), np.array(ys, dtype=float), 1)
        for h in (1, 2, 3):
            r = got[(store, product, h)]
            assert abs(r["forecast_units"] - max(0.0, intercept + slope * (11 + h))) < 1e-9
            assert (r["forecast_year"], r["forecast_month"]) == (2025, 3 + h)
            assert r["history_units"] == sum(ys)
            assert abs(mean[(store, product, h)] - sum(ys) / 12) < 1e-9


def test_forecast_held_out_accuracy(spark, sf001):
    """Fit on April-December, forecast January-March, compare with what sold."""
    from pyspark.sql import functions as F

    from storeledger.plans import queries

    fact = queries.star_for(spark, sf001).fact_sales
    actual = (
        fact.where("date_key between 20250101 and 20250331")
        .groupBy("store_id", "product_id", (F.col("date_key") / 100 % 100).cast("int").alias("forecast_month"))
        .agg(F.sum("quantity").alias("actual"))
    )

    def mae(method):
        fc = demand_forecast(fact, 3, dt.date(2024, 4, 1), dt.date(2024, 12, 31), method)
        j = fc.join(actual, ["store_id", "product_id", "forecast_month"], "left").fillna({"actual": 0})
        return j.agg(F.avg(F.abs(F.col("forecast_units") - F.col("actual"))), F.avg("actual")).first()

    mean_err, zero_err = mae("mean")
    trend_err, _ = mae("trend")
    assert mean_err < zero_err  # better than forecasting nothing
    assert mean_err <= trend_err


def test_forecast_follows_the_season(spark):
    # The chain sells 10 a month but 40 in June; the short series has 3 units in all.
    months = [(2024 + (m > 8), (m + 3) % 12 + 1) for m in range(12)]
    rows = [(y * 10000 + m * 100 + 1, 1, 1, 40 if m == 6 else 10) for y, m in months] + [(20240901, 2, 1, 3)]
    lines = spark.createDataFrame(rows, "date_key int, store_id long, product_id long, quantity int")
    got = {(r["store_id"], r["forecast_month"]): r for r in demand_forecast(lines).collect()}
    total = 11 * 10 + 40 + 3
    for store, units in ((1, 150), (2, 3)):
        assert got[store, 6]["forecast_units"] == units * 40 / total
        assert got[store, 5]["forecast_units"] == units * 10 / total
        assert got[store, 6]["numerator"] == units * 40 and got[store, 4]["divisor"] == total


def test_history_of_exports(spark):
    # Made-up exports: 1 changes tier twice, 2 is corrected, 3 is missing once, 4 joined later.
    exports = spark.createDataFrame(
        [(1, "2023-06-01", 1, "A", "Bronze"), (1, "2023-06-01", 1, "A", "Bronze"), (2, "2023-06-01", 2, "A", "Gold"),
         (3, "2023-06-01", 2, "B", "Gold"), (4, "2023-06-01", 3, None, "Silver"), (5, "01/12/2023", 1, "A", "Gold"),
         (6, "01/12/2023", 2, "B", "Gold"), (7, "junk", 1, "Z", "Z")],
        "entry_id long, snapshot_date string, customer_id long, city string, member_tier string")
    members = _snap(spark, [
        (1, "Ana", "F", 1990, "A", "2023-05-01", "Bronze"), (2, "Budi", "M", 1980, "B", "2023-06-01", "Gold"),
        (3, "Cici", "F", 2000, None, "junk", "Silver"), (4, "Dedi", "M", 1999, "C", "2024-02-01", "Bronze")])
    rows = sorted((r["customer_id"], r["version"], r["member_tier"], r["city"], str(r["valid_from"]), str(r["valid_to"]))
                  for r in history_of_exports(exports, members).collect())
    assert rows == [
        (1, 1, "Bronze", "A", "2023-05-01", "2023-11-30"), (1, 2, "Gold", "A", "2023-12-01", "2024-01-31"),
        (1, 3, "Bronze", "A", "2024-02-01", "None"), (2, 1, "Gold", "B", "2023-06-01", "None"),
        (3, 1, "Silver", "Unknown", "2023-06-01", "None"), (4, 1, "Bronze", "C", "2024-02-01", "None")]
