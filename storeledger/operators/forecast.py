"""Monthly demand forecast per (store, product) from the sales history.

Each series is the units sold per calendar month of the sales period, with
months without sales counted as 0. Methods:

* ``seasonal`` (default): the mean monthly units of the series times the index
  of the coming calendar month, which is the chain's units in that month of the
  period over its mean month;
* ``mean``: the mean monthly units of the period, carried forward;
* ``trend``: a least-squares line through the series projected past the
  period, negative projections clipped to 0.

A single store sells too little of a product to show a season of its own, so the
index is measured over the whole chain. All methods need only sums over months
with sales, so no store x product x month grid is built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import key_month, key_year


def _month_index(year, month, start: _dt.date):
    return (year * 12 + month) - (start.year * 12 + start.month)


def demand_forecast(
    lines: DataFrame,
    horizon: int = 3,
    period_start: _dt.date = params.PERIOD_START,
    period_end: _dt.date = params.PERIOD_END,
    method: str = "seasonal",
) -> DataFrame:
    """Units forecast for the ``horizon`` months after ``period_end``.

    Columns: store_id, product_id, months_ahead, forecast_year,
    forecast_month, forecast_units, history_units, history_months, method, and
    for the seasonal and mean methods the exact value as numerator / divisor,
    where the divisor is the same on all rows. The seasonal method needs a
    period of whole years.
    """
    if method not in ("seasonal", "mean", "trend"):
        raise ValueError(f"unknown forecast method {method!r}")
    n = _month_index(period_end.year, period_end.month, period_start) + 1
    t = _month_index(key_year("date_key"), key_month("date_key"), period_start)
    inside = lines.where(F.col("date_key").isNotNull()).withColumn("_t", t).where((F.col("_t") >= 0) & (F.col("_t") < n))
    monthly = inside.groupBy("store_id", "product_id", "_t").agg(F.sum("quantity").cast("double").alias("_y"))
    series = monthly.groupBy("store_id", "product_id").agg(
        F.sum("_y").alias("_sy"), F.sum(F.col("_t") * F.col("_y")).alias("_sty")
    )
    st = n * (n - 1) / 2.0
    stt = (n - 1) * n * (2 * n - 1) / 6.0
    denom = n * stt - st * st
    slope = (F.lit(float(n)) * F.col("_sty") - F.lit(st) * F.col("_sy")) / F.lit(denom) if denom else F.lit(0.0)
    fitted = series.withColumn("_slope", slope).withColumn(
        "_intercept", (F.col("_sy") - F.col("_slope") * F.lit(st)) / F.lit(float(n))
    )
    ahead = fitted.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.add_months(F.lit(_dt.date(period_end.year, period_end.month, 1)), F.col("months_ahead"))
    if method == "seasonal":
        # level x index = (units / n) x (month's units / (all units / n))
        chain = monthly.groupBy((F.col("_t") % 12).alias("_m")).agg(F.sum("_y").alias("_month_units"))
        total = F.sum("_month_units").over(Window.partitionBy())
        chain = chain.withColumn("_total", total).where("_total > 0")
        ahead = ahead.withColumn("_m", (F.lit(n - 1) + F.col("months_ahead")) % 12).join(chain, "_m", "left")
        whole = F.greatest(F.col("_sy"), F.lit(0.0)).cast("decimal(19,0)") * F.greatest(
            F.coalesce("_month_units", F.lit(0.0)), F.lit(0.0)
        ).cast("decimal(19,0)")
        numerator, divisor = whole.cast("decimal(38,0)"), F.coalesce("_total", F.lit(1.0)).cast("decimal(19,0)")
    else:
        numerator, divisor = F.greatest("_sy", F.lit(0.0)).cast("decimal(38,0)"), F.lit(n).cast("decimal(19,0)")
    if method == "trend":
        value = F.greatest(F.col("_intercept") + F.col("_slope") * (F.lit(n - 1) + F.col("months_ahead")), F.lit(0.0))
        numerator = divisor = F.lit(None).cast("decimal(38,0)")
    else:
        value = numerator.cast("double") / divisor.cast("double")
    return ahead.select(
        "store_id",
        "product_id",
        F.col("months_ahead").cast("int"),
        F.year(target).alias("forecast_year"),
        F.month(target).alias("forecast_month"),
        value.alias("forecast_units"),
        F.col("_sy").cast("long").alias("history_units"),
        F.lit(n).alias("history_months"),
        F.lit(method).alias("method"),
        numerator.alias("numerator"),
        divisor.alias("divisor"),
    )
