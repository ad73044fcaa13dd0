"""Retail lakehouse jobs on Spark.

The package turns the raw exports of a fashion retail chain (master data,
point-of-sale baskets and lines, purchase orders and the stock ledger) into a
cleaned layer, a star schema (five dimensions, a line-grain sales fact and a
daily stock fact) and the decision tables built on top of it: scoped sales
KPIs, trends, channel, category and branch comparisons, product margin and
Pareto analysis, customer repeat rate, tiers and segments, dead stock,
restock priority and what-if estimates.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole computation and the caller decides when to collect or write.
"""

__version__ = "0.3.0"
