"""The two facts of the star schema and the revenue reconciliation.

``fact_sales`` is at line grain: deduplicated lines joined to their basket
header, with gross, allocated discount, net, cost and profit.
``fact_inventory`` is one row per (date, product, store) with movements and
the running stock on hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import date_key, key_month, key_year, mixed_date
from storeledger.functions.numeric import with_allocated_cents
from storeledger.operators.common import task_count

FACT_SALES_COLUMNS = (
    "detail_id", "transaction_id", "date_key", "product_id", "customer_id", "store_id", "channel",
    "quantity", "gross_revenue", "discount", "net_revenue", "cost", "gross_profit",
)

FACT_BASKETS_COLUMNS = (
    "transaction_id", "date_key", "store_id", "customer_id", "channel", "payment_method", "lines", "units",
    "gross_revenue", "discount", "net_revenue", "cost", "gross_profit",
)

# Facts on so many tasks are written from where they lie.
TASKS_IN_PLACE = 64

FACT_INVENTORY_COLUMNS = ("date_key", "product_id", "store_id", "qty_in", "qty_out", "stock_on_hand")


def _once(rows: DataFrame, key: str) -> DataFrame:
    """Exact copies once, for rows that lie partitioned by ``key``. They are sorted by
    it first, an order that later steps by ``key`` use too."""
    columns = [key, *(c for c in rows.columns if c != key)]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(key))
    return rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def _date(df: DataFrame, c: str):
    return mixed_date(c) if dict(df.dtypes)[c] == "string" else F.col(c)


def _with_member_flag(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with ``_member``: true where a customer has the customer id, else null."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    # Guest rows carry no id; keeping them out of the join stops every null key
    # from hashing to the same task.
    guests = rows.where(F.col("customer_id").isNull()).withColumn("_member", F.lit(None).cast("boolean"))
    return guests.unionByName(
        rows.where(F.col("customer_id").isNotNull()).join(known.withColumn("_member", F.lit(True)), "customer_id", "left")
    )


def with_known_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` with customer ids that match no customer set to null; such
    buyers are guests to every report."""
    flagged = _with_member_flag(rows, customers)
    return flagged.withColumn("customer_id", F.when(F.col("_member"), F.col("customer_id"))).drop("_member")


def clean_headers(headers: DataFrame, customers: DataFrame | None, copies: bool = True) -> DataFrame:
    """Basket headers, exact copies once (``copies`` False: there are none),
    with the sale date parsed and unknown customers as guests; without
    ``customers`` the ids stay as they are."""
    h = headers.distinct() if copies else headers
    h = h.withColumn("_date", _date(h, "transaction_date"))
    return h if customers is None else with_known_customers(h, customers)


def line_measures(details: DataFrame) -> DataFrame:
    """gross_revenue = quantity x unit_price and cost = quantity x unit_cost."""
    q = F.col("quantity").cast("decimal(10,0)")
    return details.withColumn("gross_revenue", (q * F.col("unit_price")).cast("decimal(14,2)")).withColumn(
        "cost", (q * F.col("unit_cost")).cast("decimal(14,2)")
    )


def fact_sales(
    details: DataFrame, headers: DataFrame, customers: DataFrame | None, copies: bool = True, tasks: int | None = None
) -> DataFrame:
    """Sales fact at line grain.

    Lines and headers are hash-partitioned by ``transaction_id`` once, over
    ``tasks`` tasks (default: as many as the lines need), and sorted once: removing
    copies, the basket gross and the join all use that order, so the largest
    table crosses the network a single time and a task holds its lines once. A
    basket is one physical purchase, so no transaction id can hold a large share of lines.
    The discount of a basket is spread over its lines in proportion to their
    gross, exactly and half to even to cents (:func:`with_allocated_cents`); lines
    of a basket whose gross is 0 get 0. There is no residual correction. Set
    ``copies`` to False for tables without exact copies.
    """
    tasks = tasks or task_count(details)
    by_basket = details.where("transaction_id IS NOT NULL").repartition(tasks, "transaction_id")
    lines = line_measures(_once(by_basket, "transaction_id") if copies else by_basket)
    lines = lines.withColumn("_basket_gross", F.sum("gross_revenue").over(Window.partitionBy("transaction_id")))
    # Whether a customer is known is looked up before copies are removed, on the way to the baskets.
    h = headers.where("transaction_id IS NOT NULL")
    h = (h if customers is None else _with_member_flag(h, customers)).repartition(tasks, "transaction_id")
    h = _once(h, "transaction_id") if copies else h
    customer = F.col("customer_id") if customers is None else F.when(F.col("_member"), F.col("customer_id"))
    h = h.select(
        "transaction_id", "store_id", customer.alias("customer_id"), "channel", "discount_amount",
        date_key(_date(h, "transaction_date")).alias("date_key"),
    )
    joined = lines.join(h, "transaction_id")
    net = (F.col("gross_revenue") - F.col("discount")).cast("decimal(14,2)")
    out = (
        with_allocated_cents(joined, "discount", "discount_amount", "gross_revenue", "_basket_gross")
        .withColumn("net_revenue", net)
        .withColumn("gross_profit", (F.col("net_revenue") - F.col("cost")).cast("decimal(14,2)"))
    )
    return out.select(*FACT_SALES_COLUMNS)


def with_period_columns(fact: DataFrame) -> DataFrame:
    """Adds year and month of the date key, the partition columns on disk."""
    return fact.withColumn("year", key_year("date_key")).withColumn("month", key_month("date_key"))


def gathered_by_month(fact: DataFrame, tasks: int) -> DataFrame:
    """``fact``, which lies on ``tasks`` tasks, with its period columns, ready to be
    written by month.

    Rows are brought together by month, and adaptive execution spreads large months over
    several tasks. From ``TASKS_IN_PLACE`` tasks on that would move more than it is worth:
    every task then writes a file for each of its months."""
    rows = with_period_columns(fact)
    return rows if tasks >= TASKS_IN_PLACE else rows.hint("rebalance", "year", "month")


def fact_baskets(fact: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per basket with sale lines: its header and the totals of its lines.

    Lines that lie partitioned by transaction, as :func:`fact_sales` gives them, don't
    move again. Exact copies of headers don't matter."""
    header = ["transaction_id", "date_key", "store_id", "customer_id", "channel"]
    money = ["gross_revenue", "discount", "net_revenue", "cost", "gross_profit"]
    baskets = fact.groupBy(*header).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in money],
    )
    paid = headers.groupBy("transaction_id").agg(F.min("payment_method").alias("payment_method"))
    return baskets.join(paid, "transaction_id", "left").select(*FACT_BASKETS_COLUMNS)


def daily_movements(movements: DataFrame, copies: bool = True) -> DataFrame:
    """Units in and out per (date, product, store); the sign of quantity
    decides the direction, movement_type is ignored. Rows without a readable
    date are left out. Partial aggregation before the shuffle keeps a hot
    product from overloading one task."""
    m = movements.distinct() if copies else movements
    m = m.select(
        date_key(_date(m, "movement_date")).alias("date_key"), "product_id", "store_id", "quantity"
    ).where(F.col("date_key").isNotNull())
    return m.groupBy("date_key", "product_id", "store_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("long").alias("qty_in"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("long").alias("qty_out"),
    )


def fact_inventory(movements: DataFrame, copies: bool = True) -> DataFrame:
    """Daily stock fact with the running balance per (product, store).

    The running sum is a window partitioned by (product, store) over the
    daily rows, so one series holds at most one row per calendar day.
    """
    daily = daily_movements(movements, copies)
    w = (
        Window.partitionBy("product_id", "store_id")
        .orderBy("date_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("stock_on_hand", F.sum(F.col("qty_in") - F.col("qty_out")).over(w).cast("long")).select(
        *FACT_INVENTORY_COLUMNS
    )


def reconcile_revenue(
    headers: DataFrame, fact: DataFrame, tolerance: float = 1.0, copies: bool = True
) -> DataFrame:
    """Header revenue against the fact's net revenue, with counts and a flag.

    header_total sums total_amount over distinct headers (also those without
    lines); fact_total sums net_revenue. Both sides are stacked into one
    narrow frame and summed in a single aggregation, so there is no join. Set
    ``copies`` to False for headers without exact copies.
    """
    h = (headers.distinct() if copies else headers).select(
        F.col("total_amount").cast("decimal(14,2)").alias("_h"),
        F.lit(None).cast("decimal(14,2)").alias("_f"),
        F.col("transaction_id").alias("_t"),
        F.lit(0).alias("_l"),
    )
    f = fact.select(
        F.lit(None).cast("decimal(14,2)").alias("_h"),
        F.col("net_revenue").cast("decimal(14,2)").alias("_f"),
        F.lit(None).cast("long").alias("_t"),
        F.lit(1).alias("_l"),
    )
    both = h.unionByName(f).agg(
        F.coalesce(F.sum("_h"), F.lit(0)).cast("decimal(24,2)").alias("header_total"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("decimal(24,2)").alias("fact_total"),
        F.count_distinct("_t").cast("long").alias("headers"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("fact_lines"),
    )
    diff = F.abs(F.col("header_total") - F.col("fact_total")).cast("decimal(24,2)")
    return both.select(
        "header_total",
        "fact_total",
        diff.alias("difference"),
        "headers",
        "fact_lines",
        (diff < F.lit(tolerance)).alias("passed"),
    )
