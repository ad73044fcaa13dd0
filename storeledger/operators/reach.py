"""Distinct buyers and typical prices of any date range from daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch sizes: buyers within about 1 % (one standard error), price ranks within
# half a point.
BUYER_BITS = 14
PRICE_SIZE = 800
QUANTILES = {"price_p25": 0.25, "price_p50": 0.5, "price_p90": 0.9}


def daily_summaries(details: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per day and store: its number of lines, a sketch of its buyers and one of the
    unit prices of its lines (``details`` without exact copies). Guests count for
    prices only. Sketches can be merged over any days."""
    dated = baskets.where("date_key IS NOT NULL").select("transaction_id", "date_key", "store_id", "customer_id")
    return (
        details.select("transaction_id", F.col("unit_price").cast("double").alias("price"))
        .join(dated, "transaction_id")
        .groupBy("date_key", "store_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", BUYER_BITS).alias("buyers"),
            F.kll_sketch_agg_double("price", PRICE_SIZE).alias("prices"),
        )
    )


def buyer_reach(summaries: DataFrame, ranges: Sequence[tuple[int, int, int]]) -> DataFrame:
    """Per range (``days, first date key, last date key``) and store with lines in
    it: lines, distinct buyers and price quantiles, from the summaries alone."""
    if not ranges:
        raise ValueError("no date range given")
    asked = F.array(*[F.struct(F.lit(n).alias("days"), F.lit(a).alias("first"), F.lit(b).alias("last")) for n, a, b in ranges])
    inside = F.filter(asked, lambda r: F.col("date_key").between(r["first"], r["last"]))
    merged = (
        summaries.withColumn("range", F.explode(inside))
        .groupBy("range", "store_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
            F.kll_merge_agg_double("prices").alias("prices"),
        )
    )
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(F.col("range.days").alias("days"), "store_id", "lines", "buyers", *quantiles)
