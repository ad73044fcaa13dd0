"""The star schema of one set of raw tables, derived lazily.

``Star`` holds the raw tables and derives, on first use, the cleaned
tables, the five dimensions and the two facts as DataFrames. Report jobs take
their inputs from it, so every report over the same raw root shares one
definition of a sales line, a basket, a member and a stock position.

With ``persist=True`` the facts and the small derived frames are kept
(memory, spilling to disk) after their first computation, so a session that
runs many reports computes each fact once; partitions lost with an executor
are recomputed from lineage. A star read from a written warehouse
(:meth:`Star.from_warehouse`) reads the facts from Parquet instead, and with a
``store`` each table is written when it is first used and read back from then on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from storeledger import params
from storeledger.operators import cleaning, dims, facts
from storeledger.operators.common import task_count
from storeledger.sources.raw import read_raw_tables


class Star:
    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame] | None = None,
        *,
        warehouse: dict[str, DataFrame] | None = None,
        exports: dict[str, DataFrame] | None = None,
        store: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None,
        persist: bool = False,
        age_year: int = params.AGE_YEAR,
    ):
        self.spark = spark
        self.raw = raw or {}
        # What the tables are derived from: with copies, so that these are removed in
        # the shuffle that the derivation needs anyway.
        self.exports = exports or self.raw
        self.store = store or (lambda _, build: build())
        self.warehouse = warehouse or {}
        self.persist = persist
        self.age_year = age_year
        self._kept: list[DataFrame] = []

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str, fmt: str = "parquet", **kw) -> "Star":
        return cls(spark, read_raw_tables(spark, root, fmt), **kw)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, cleaned_root: str, warehouse_root: str, **kw) -> "Star":
        """A star over tables written by the warehouse jobs."""
        from storeledger.plans.warehouse import read_cleaned, read_warehouse

        return cls(spark, read_cleaned(spark, cleaned_root), warehouse=read_warehouse(spark, warehouse_root), **kw)

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._kept.append(df)
        return df

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def _table(self, name: str, build: Callable[..., DataFrame], *exports: str) -> DataFrame:
        """A table of the warehouse; where it is not written, built from ``exports``."""
        if name in self.warehouse:
            return self.warehouse[name]
        return self.store(name, lambda: build(*(self.exports[t] for t in exports)))

    # dimensions -----------------------------------------------------------
    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(self._table("dim_product", dims.dim_product, "products", "categories"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(self._table("dim_customer", lambda c: dims.dim_customer(c, self.age_year), "customers"))

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._keep(self._table("dim_store", dims.dim_store, "stores"))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._table("dim_supplier", dims.dim_supplier, "suppliers")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", dims.dim_date, "sales_transactions", "inventory_movements")

    @cached_property
    def stores(self) -> DataFrame:
        """Store master rows (exact copies once)."""
        return self._keep(self.raw["stores"].distinct())

    @cached_property
    def headers(self) -> DataFrame:
        """Basket headers, exact copies once, with unknown customers as guests."""
        return facts.clean_headers(self.raw["sales_transactions"], self.raw["customers"])

    # facts -------------------------------------------------------------------
    @cached_property
    def fact_sales(self) -> DataFrame:
        # Written ones have year and month: scope filters use them to prune partitions.
        return self._keep(self._table("fact_sales", facts.fact_sales, "sales_details", "sales_transactions", "customers"))

    @cached_property
    def sold_goods(self) -> DataFrame:
        """The goods side of the sales fact: what was sold where and when, and its booked
        cost. Where the fact is not written, these few columns are derived alone; buyers
        and discounts are then neither looked up nor moved."""
        columns = ("date_key", "store_id", "product_id", "quantity", "cost")
        if "fact_sales" in self.warehouse or "fact_sales" in vars(self):
            return self.fact_sales.select(*columns)
        lines = facts.fact_sales(self.exports["sales_details"], self.exports["sales_transactions"], None)
        return lines.select(*columns)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._keep(self._table("fact_inventory", facts.fact_inventory, "inventory_movements"))

    # shared intermediates ----------------------------------------------------
    @cached_property
    def stock_now(self) -> DataFrame:
        """Per product: stores with movements, current stock, last date key.

        The last running balance of a (product, store) equals its total in
        minus total out, so current stock is a plain aggregation of the daily
        fact; no window and no sort are needed.
        """
        from storeledger.operators.inventory import stock_now

        return self._keep(stock_now(self.fact_inventory))

    @cached_property
    def product_sales(self) -> DataFrame:
        """Per product over all lines: units, lines, revenue, profit, cost."""
        from storeledger.operators.common import product_sales

        return self._keep(product_sales(self.fact_sales))

    @cached_property
    def fact_baskets(self) -> DataFrame:
        """The basket table; like the written facts it has year and month."""

        def build(details: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
            # The lines of a basket are already together, so they need not be written first.
            tasks = task_count(details)
            lines = facts.fact_sales(details, headers, customers, tasks=tasks)
            paid = headers.select("transaction_id", "payment_method").repartition(tasks, "transaction_id")
            return facts.with_period_columns(facts.fact_baskets(lines, paid))

        return self._keep(self._table("fact_baskets", build, "sales_details", "sales_transactions", "customers"))

    @cached_property
    def baskets(self) -> DataFrame:
        """One row per basket with header attributes and totals, named as in
        :func:`storeledger.operators.common.to_baskets`."""
        names = {"gross_revenue": "gross", "net_revenue": "revenue", "gross_profit": "profit"}
        return self.fact_baskets.withColumnsRenamed(names)

    @cached_property
    def members(self) -> DataFrame:
        """Per buying member (whole period): baskets, spend, profit and attributes."""
        from storeledger.operators.customers import member_stats

        return self._keep(member_stats(self.baskets, self.dim_customer))

    @cached_property
    def positions(self) -> DataFrame:
        """Stock position of every product (see inventory_position)."""
        from storeledger.operators.inventory import inventory_position

        return self._keep(inventory_position(self.dim_product, self.product_sales, self.stock_now))
