"""Stock positions and the inventory reports.

Current stock of a (product, store) is its last running balance, which by
the ledger law equals total units in minus total units out; current stock of
a product sums its stores. Rates and covers are compared exactly in integer
arithmetic (units x months against stock x months), so a cover of exactly
1 or 2 months falls on the stated side of each limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import date_from_key, date_key, mixed_date
from storeledger.functions.numeric import exact_order, pct, round_ratio
from storeledger.operators.common import money_sum, top_n
from storeledger.operators.keys import dense_number


def stock_now(fact_inventory: DataFrame) -> DataFrame:
    """Per product with movements: stores, current stock and last date key."""
    pair = fact_inventory.groupBy("product_id", "store_id").agg(
        F.sum(F.col("qty_in") - F.col("qty_out")).cast("long").alias("_stock"),
        F.max("date_key").alias("_last"),
    )
    return pair.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("stores"),
        F.sum("_stock").cast("long").alias("stock_now"),
        F.max("_last").cast("int").alias("last_date_key"),
    )


def latest_stock(fact_inventory: DataFrame) -> DataFrame:
    """Per product: stores with movements, stock now (sum of each store's
    last balance) and the last movement date key."""
    return stock_now(fact_inventory).select("product_id", "stores", "stock_now", "last_date_key")


def stock_as_of(fact_inventory: DataFrame) -> DataFrame:
    """The latest date with any stock movement (null when there is none)."""
    return fact_inventory.agg(date_from_key(F.max("date_key")).alias("as_of"))


def stock_at_last_date(fact_inventory: DataFrame) -> DataFrame:
    """Stock summed only over rows of the single latest movement date.

    Rows are first reduced to one per date, then the latest date's totals
    are picked with ``max_by``: no join and no global sort.
    """
    per_day = fact_inventory.groupBy("date_key").agg(
        F.sum("stock_on_hand").cast("long").alias("_stock"), F.count(F.lit(1)).cast("long").alias("_rows")
    )
    return per_day.agg(
        F.max("date_key").cast("int").alias("last_date_key"),
        F.max_by("_stock", "date_key").cast("long").alias("stock"),
        F.coalesce(F.max_by("_rows", "date_key"), F.lit(0)).cast("long").alias("rows"),
    )


def position_frame(
    dim_product: DataFrame,
    product_sales: DataFrame,
    stock: DataFrame,
    months: int = params.MONTHS,
    dead: int = params.DEAD_UNITS,
) -> DataFrame:
    """Every product with stock, units sold and exact rate/cover inputs.

    Keeps prices for the what-if jobs; :func:`inventory_position` selects
    the reported columns.
    """
    p = (
        dim_product.select(
            "product_id", "product_name", "category", "parent_category", "brand", "cost_price", "sell_price"
        )
        .join(product_sales.select("product_id", "units"), "product_id", "left")
        .join(stock.select("product_id", "stock_now"), "product_id", "left")
    )
    qty = F.coalesce("units", F.lit(0)).cast("long")
    stock_now_col = F.coalesce("stock_now", F.lit(0)).cast("long")
    return p.select(
        "product_id", "product_name", "category", "parent_category", "brand", "cost_price", "sell_price",
        stock_now_col.alias("stock_now"),
        qty.alias("qty_sold"),
        (qty.cast("double") / F.lit(float(months))).alias("per_month"),
        (stock_now_col * F.col("cost_price")).cast("decimal(24,2)").alias("stock_value"),
        (qty <= F.lit(dead)).alias("is_dead"),
        F.when(qty != 0, (stock_now_col * F.lit(months)).cast("double") / qty.cast("double")).alias("cover"),
        F.lit(months).alias("_months"),
    )


def fast_mover(rate: float = params.FAST_MOVER_RATE) -> Column:
    """per_month > rate, compared exactly as units > rate x months."""
    return F.col("qty_sold").cast("double") > F.lit(float(rate)) * F.col("_months")


def cover_below(limit: int) -> Column:
    """cover < limit, exactly: stock x months < limit x units (units > 0)."""
    return (F.col("qty_sold") > 0) & (F.col("stock_now") * F.col("_months") < F.lit(limit) * F.col("qty_sold"))


def inventory_position(
    dim_product: DataFrame,
    product_sales: DataFrame,
    stock: DataFrame,
    months: int = params.MONTHS,
    dead: int = params.DEAD_UNITS,
) -> DataFrame:
    """Every product's stock now, units sold, monthly rate, stock value at
    cost, dead flag and months of cover (see :func:`position_columns`)."""
    return position_frame(dim_product, product_sales, stock, months, dead)


def position_columns(positions: DataFrame) -> DataFrame:
    return positions.select(
        "product_id", "product_name", "category", "parent_category", "brand",
        "stock_now", "qty_sold", "per_month", "stock_value", "is_dead", "cover",
    )


def inventory_kpis(positions: DataFrame, rate: float = params.FAST_MOVER_RATE) -> DataFrame:
    """Stock value and units, urgent and soon restock counts, dead SKUs and value."""
    fast = fast_mover(rate)
    agg = positions.agg(
        money_sum("stock_value").alias("stock_value"),
        F.sum("stock_now").cast("long").alias("stock_units"),
        F.count_if(fast & cover_below(1)).cast("long").alias("urgent"),
        F.count_if(fast & ~cover_below(1) & cover_below(2)).cast("long").alias("soon"),
        F.count_if("is_dead").cast("long").alias("dead_skus"),
        F.coalesce(F.sum(F.when(F.col("is_dead"), F.col("stock_value"))), F.lit(0)).cast("decimal(24,2)").alias(
            "dead_value"
        ),
    )
    return agg.select(
        "stock_value", "stock_units", "urgent", "soon", "dead_skus", "dead_value",
        pct("dead_value", "stock_value").alias("dead_share_pct"),
    )


def restock_priority(positions: DataFrame, n: int = 15, rate: float = params.FAST_MOVER_RATE) -> DataFrame:
    """The ``n`` fast movers with the lowest cover, with status."""
    fast = positions.where(fast_mover(rate))
    order = [*exact_order(F.col("stock_now") * F.col("_months"), "qty_sold"), F.col("product_id").asc()]
    status = F.when(cover_below(1), "Urgent").when(cover_below(2), "Soon").otherwise("Safe")
    return top_n(fast, n, order).select(
        "rank",
        "product_id",
        status.alias("status"),
        "product_name",
        "category",
        round_ratio("qty_sold", "_months", 1, half_even=True).alias("per_month"),
        "stock_now",
        round_ratio(F.col("stock_now") * F.col("_months"), "qty_sold", 1, half_even=True).alias("cover"),
    )


def restock_plan(positions: DataFrame, n: int = 20, rate: float = params.FAST_MOVER_RATE) -> DataFrame:
    """The ``n`` fast movers (sold in the period) with the fewest months of cover."""
    fast = positions.where((F.col("qty_sold") > 0) & fast_mover(rate))
    order = [*exact_order(F.col("stock_now") * F.col("_months"), "qty_sold"), F.col("product_id").asc()]
    status = F.when(cover_below(1), "URGENT restock").when(cover_below(2), "Restock soon").otherwise("Safe")
    return top_n(fast, n, order).select(
        "rank",
        "product_id",
        "product_name",
        "category",
        "brand",
        round_ratio("qty_sold", "_months", 1).alias("avg_monthly"),
        "stock_now",
        round_ratio(F.col("stock_now") * F.col("_months"), "qty_sold", 1).alias("months_cover"),
        status.alias("status"),
    )


def dead_stock(positions: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` dead products (sold at most the dead limit) by stock value at cost."""
    d = positions.where("is_dead")
    order = [F.col("stock_value").desc(), F.col("product_id").asc()]
    return top_n(d, n, order).select(
        "rank", "product_id", "product_name", "category", "brand", "qty_sold", "stock_now", "stock_value"
    )


def dead_stock_list(positions: DataFrame) -> DataFrame:
    """Every dead SKU ranked by the capital tied up in it.

    The list grows with the catalogue, so the rank is numbered range by
    range instead of in one task.
    """
    d = positions.where("is_dead").select(
        "product_id", "product_name", "category", "stock_now", "qty_sold", "stock_value"
    )
    ranked = dense_number(d, "rank", "stock_value", descending=True, tiebreak=("product_id",))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "product_id", "product_name", "category", "stock_now", "qty_sold", "stock_value",
    )


def stock_value_pivot(positions: DataFrame) -> DataFrame:
    """Stock value per parent category split into live and dead stock."""
    g = (
        positions.where(F.col("parent_category").isNotNull())
        .groupBy("parent_category")
        .pivot("is_dead", [False, True])
        .agg(F.sum("stock_value"))
    )
    active = F.coalesce(F.col("false"), F.lit(0)).cast("decimal(24,2)")
    dead_v = F.coalesce(F.col("true"), F.lit(0)).cast("decimal(24,2)")
    out = g.select("parent_category", active.alias("active_value"), dead_v.alias("dead_value"))
    out = out.withColumn("total_value", (F.col("active_value") + F.col("dead_value")).cast("decimal(24,2)"))
    w = Window.orderBy(F.col("dead_value").desc(), F.col("parent_category").asc())
    return out.withColumn("is_worst", F.row_number().over(w) == 1).orderBy(F.col("total_value").desc(), "parent_category")


def whatif_clearance(positions: DataFrame, discounts=params.CLEARANCE_DISCOUNTS) -> DataFrame:
    """Cash from clearing dead stock on hand at each discount, and break-even."""
    d = positions.where(F.col("is_dead") & (F.col("stock_now") > 0))
    agg = d.agg(
        F.count(F.lit(1)).cast("long").alias("skus"),
        F.coalesce(F.sum("stock_now"), F.lit(0)).cast("long").alias("units"),
        F.sum((F.col("stock_now") * F.col("sell_price")).cast("decimal(38,2)")).alias("_price"),
        F.sum((F.col("stock_now") * F.col("cost_price")).cast("decimal(38,2)")).alias("_cost"),
    )
    rows = agg.withColumn("discount_pct", F.explode(F.array(*[F.lit(int(x)) for x in discounts])))
    price = F.coalesce(F.col("_price").cast("double"), F.lit(0.0))
    return rows.select(
        F.col("discount_pct").cast("int"),
        "skus",
        "units",
        (price * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0))).alias("proceeds"),
        F.when(
            F.col("_price") != 0, F.lit(100.0) * (F.lit(1.0) - F.col("_cost").cast("double") / F.col("_price").cast("double"))
        ).alias("break_even_pct"),
    )


def document_movements(purchase_orders: DataFrame, po_details: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """The stock movements the source documents imply: one receipt per line
    of a received purchase order (+units on its received date, reference
    ``PO#<po_id>``) and one issue per sale line (-units on the sale date,
    reference ``TRX#<transaction_id>``). Columns: store_id, product_id,
    date_key, quantity, reference."""
    po = purchase_orders.distinct().where(F.col("status") == "received")
    received_date = mixed_date("received_date") if dict(po.dtypes)["received_date"] == "string" else F.col("received_date")
    received = po.select("po_id", "store_id", received_date.alias("_d"))
    receipts = po_details.distinct().join(received, "po_id").select(
        "store_id",
        "product_id",
        date_key(F.col("_d")).alias("date_key"),
        F.col("quantity").cast("long").alias("quantity"),
        F.concat(F.lit("PO#"), F.col("po_id").cast("string")).alias("reference"),
    )
    issues = fact_sales.select(
        "store_id",
        "product_id",
        "date_key",
        (-F.col("quantity")).cast("long").alias("quantity"),
        F.concat(F.lit("TRX#"), F.col("transaction_id").cast("string")).alias("reference"),
    )
    return receipts.unionByName(issues)


def stock_reconciliation(movements: DataFrame, documents: DataFrame) -> DataFrame:
    """Per (store, product): units in the stock ledger against the units the
    documents imply, and the difference (count adjustments and errors).

    Both sides are reduced to one row per pair before a full outer join on
    the pair, so the join carries at most one row per pair and side.
    """
    ledger = movements.distinct().groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("ledger_units")
    )
    docs = documents.groupBy("store_id", "product_id").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("long").alias("received_units"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).cast("long").alias("sold_units"),
    )
    j = ledger.join(docs, ["store_id", "product_id"], "full_outer")
    ledger_units = F.coalesce("ledger_units", F.lit(0)).cast("long")
    received = F.coalesce("received_units", F.lit(0)).cast("long")
    sold = F.coalesce("sold_units", F.lit(0)).cast("long")
    return j.select(
        "store_id",
        "product_id",
        ledger_units.alias("ledger_units"),
        received.alias("received_units"),
        sold.alias("sold_units"),
        (received - sold).alias("document_units"),
        (ledger_units - received + sold).alias("difference"),
    )
