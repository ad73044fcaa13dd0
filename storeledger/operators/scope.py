"""The optional store, channel and date scope shared by the report jobs.

A scope is a value object, turned into Column predicates (never pasted into
SQL text), so names with quotes match as they are. Lines in scope are fact
lines whose store is known and whose sale date was readable; with no
parameter given, that is every such line.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key


@dataclass(frozen=True)
class SalesScope:
    """Optional filters; an empty or absent parameter imposes nothing."""

    store_names: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    date_from: _dt.date | None = None
    date_to: _dt.date | None = None

    @staticmethod
    def _key(d: _dt.date) -> int:
        return d.year * 10000 + d.month * 100 + d.day


def scoped_sales_lines(fact: DataFrame, stores: DataFrame, scope: SalesScope | None = None) -> DataFrame:
    """Fact lines with a known store and a date, inside the scope.

    Date bounds are compared on the integer date key and, where the fact has
    its year and month partition columns, on those too, so only the files of
    the scope's months are read.
    """
    scope = scope or SalesScope()
    lines = fact.where(F.col("date_key").isNotNull())
    if scope.channels:
        lines = lines.where(F.col("channel").isin(list(scope.channels)))
    partitioned = "year" in fact.columns and "month" in fact.columns
    period = F.col("year") * 100 + F.col("month") if partitioned else None
    if scope.date_from is not None:
        lines = lines.where(F.col("date_key") >= F.lit(SalesScope._key(scope.date_from)))
        if partitioned:
            lines = lines.where(period >= F.lit(scope.date_from.year * 100 + scope.date_from.month))
    if scope.date_to is not None:
        lines = lines.where(F.col("date_key") <= F.lit(SalesScope._key(scope.date_to)))
        if partitioned:
            lines = lines.where(period <= F.lit(scope.date_to.year * 100 + scope.date_to.month))
    known = stores
    if scope.store_names:
        known = known.where(F.col("store_name").isin(list(scope.store_names)))
    lines = lines.join(known.select("store_id"), "store_id", "left_semi")
    return lines.select(*[c for c in fact.columns if c not in ("year", "month")])


def filter_options(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Values offered to scope the reports: store names (ascending, distinct),
    channels with sales (ascending) and the first and last sale date."""
    names = stores.agg(F.array_sort(F.collect_set("store_name")).alias("store_names"))
    facts = fact.agg(
        F.array_sort(F.collect_set("channel")).alias("channels"),
        F.min("date_key").alias("_lo"),
        F.max("date_key").alias("_hi"),
    )
    both = names.unionByName(facts.select(F.lit(None).cast("array<string>").alias("store_names"), "*"), allowMissingColumns=True)
    one = both.agg(
        F.first("store_names", ignorenulls=True).alias("store_names"),
        F.first("channels", ignorenulls=True).alias("channels"),
        F.max("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    return one.select(
        F.coalesce("store_names", F.array().cast("array<string>")).alias("store_names"),
        F.coalesce("channels", F.array().cast("array<string>")).alias("channels"),
        date_from_key("_lo").alias("first_date"),
        date_from_key("_hi").alias("last_date"),
    )

