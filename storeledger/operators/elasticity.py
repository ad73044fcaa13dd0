"""How strongly demand reacts to price, per category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key

# Below this sum of squares, products and months alone explain all prices.
LEAST_VARIATION = 1e-9


def monthly_prices(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product and month with units and revenue above 0: the logarithms
    of its units and of its mean price."""
    category = products.groupBy("product_id").agg(F.max("category_id").alias("category_id"))
    month = F.trunc(date_from_key("date_key"), "month").cast("date")
    sold = (
        fact.where("date_key IS NOT NULL")
        .groupBy("product_id", month.alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum("net_revenue").cast("double").alias("revenue"))
        .where("units > 0 AND revenue > 0")
    )
    return sold.join(category, "product_id").select(
        "category_id", "product_id", "month", F.log("units").alias("sold"), F.log(F.col("revenue") / F.col("units")).alias("price")
    )


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """The elasticity of one category from its sums by month and pair of months."""
    single = cells[cells["other"].isna()]
    months = pd.Index(single["month"])
    effects = np.zeros((len(months), len(months)))
    pairs = cells[cells["other"].notna()]
    effects[months.get_indexer(pairs["month"]), months.get_indexer(pairs["other"])] = -pairs["weight"]
    effects[np.diag_indices(len(months))] += single["weight"]
    price, sold = single["price"].to_numpy(), single["sold"].to_numpy()
    by_month = np.linalg.lstsq(effects, price, rcond=1e-10)[0]
    variation = single["price_price"].sum() - price @ by_month
    slope = (single["price_sold"].sum() - sold @ by_month) / variation if variation >= LEAST_VARIATION else None
    return pd.DataFrame({"category_id": cells["category_id"].iloc[:1], "elasticity": pd.array([slope], "Float64")})


def price_elasticity(observations: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category the least-squares slope of log units on log price, with a level
    of its own for every product and every month; null where prices hardly vary
    beyond these.

    Product levels go by taking each product's means off its values. What is left
    of the fit needs sums per month and per pair of months only, which Spark adds up
    over all products; a category's fit is then as small as the calendar, however
    many products it has."""
    n, product = F.count("*"), ["category_id", "product_id"]
    means = observations.groupBy(*product).agg(
        n.alias("n"), F.avg("sold").alias("mean_sold"), F.avg("price").alias("mean_price"), F.collect_list("month").alias("months")
    )
    centred = observations.withColumnRenamed("category_id", "own").join(
        means.withColumnRenamed("product_id", "id"), F.col("own").eqNullSafe(F.col("category_id")) & (F.col("product_id") == F.col("id"))
    ).select(
        "category_id", "month", "months", "n", (F.col("sold") - F.col("mean_sold")).alias("sold"), (F.col("price") - F.col("mean_price")).alias("price")
    )
    sums = [F.sum(c).alias(c) for c in ("sold", "price")]
    products_ = [F.sum(F.col("price") * F.col(c)).alias(f"price_{c}") for c in ("sold", "price")]
    by_month = centred.groupBy("category_id", "month").agg(F.count("*").cast("double").alias("weight"), *sums, *products_)
    together = (
        centred.select("category_id", "month", F.explode("months").alias("other"), (1 / F.col("n")).alias("weight"))
        .groupBy("category_id", "month", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    fitted = (
        by_month.unionByName(together, allowMissingColumns=True)
        .groupBy("category_id")
        .applyInPandas(_fit, "category_id long, elasticity double")
    )
    counts = observations.groupBy("category_id").agg(n.alias("observations"))
    names = categories.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    fitted = fitted.withColumnRenamed("category_id", "fitted_id")
    return (
        counts.join(fitted, F.col("category_id").eqNullSafe(F.col("fitted_id")))
        .join(names, "category_id", "left")
        .select("category_id", "category_name", "observations", "elasticity")
    )
