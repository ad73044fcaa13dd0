"""Pipeline jobs over a folder of raw tables, with outputs in the session's
shared work folder.

Each function takes a Spark session and the folder of raw tables, runs the
job and returns its report as a DataFrame. Jobs that write put their tables
under ``<spark.checkpoint.dir>/storeledger-work/<folder name>-<hash>/``, the
folder the cluster shares for intermediate tables; use the functions of
:mod:`storeledger.plans.warehouse` directly to write elsewhere.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.dates import date_from_key
from storeledger.operators import analysis, availability, cleaning, history, reach
from storeledger.plans import queries, warehouse
from storeledger.plans.queries import star_for
from storeledger.plans.warehouse import work_root
from storeledger.schemas import RAW_TABLES
from storeledger.sources import raw as raw_source
from storeledger.sources.sinks import TableSet, jdbc_from_env, publish_jdbc, write_csv
from storeledger.streaming.incremental import IncrementalSalesLoad
from storeledger.streaming.live_sales import LiveStoreSales

log = logging.getLogger("storeledger.jobs")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and distinct-row count of each raw table, and whether it was found."""
    return raw_source.table_profile(spark, root)


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the tables with copies removed."""
    raw = raw_source.read_raw_tables(spark, root)
    return cleaning.constraint_report({t: df.distinct() for t, df in raw.items()})


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables, replace the cleaned layer and report the counts."""
    return warehouse.load_raw_tables(spark, root, f"{work_root(spark, root)}/cleaned")


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw tables where they have changed, build the star schema and
    report the rows of each of its tables."""
    base = work_root(spark, root)
    warehouse.current_tables(spark, root, base)
    return warehouse.build_warehouse(spark, f"{base}/cleaned", f"{base}/warehouse")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load then build, as one restartable refresh."""
    return warehouse.refresh_warehouse(spark, root, work_root(spark, root))


def export_csv(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every cleaned table as a header CSV folder; report rows written,
    counted while they are written."""
    out_root = (out_root or f"{work_root(spark, root)}/csv").rstrip("/")
    raw = raw_source.read_raw_tables(spark, root)
    keys_root = f"{work_root(spark, root)}/csv_keys/{uuid.uuid4().hex}"
    rows = []
    for t in RAW_TABLES:
        # Written out, the keys have a known size: few are sent to the rows of the table.
        repeated = cleaning.keys_on_many_rows(raw[t])
        repeated.write.parquet(f"{keys_root}/{t}")
        once = cleaning.dedup_rows_by_keys(raw[t], spark.read.schema(repeated.schema).parquet(f"{keys_root}/{t}"))
        written = Observation(f"csv_{t}")
        cleaned = cleaning.normalise(t, once).observe(written, F.count(F.lit(1)).alias("rows"))
        write_csv(cleaned, f"{out_root}/{t}")
        rows.append((t, int(written.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows_written long")


def _load_folder(spark: SparkSession, root: str, tables: tuple[str, ...], purpose: str) -> str:
    """The folder in which a stream over the files of ``tables`` keeps its progress.

    A stream knows its files by name. So the load goes on where it stopped while
    files are only added, and starts anew once a file that was there before has
    been replaced or removed."""
    base = f"{work_root(spark, root)}/{purpose}"
    files = raw_source.table_files(spark, [raw_source.table_path(root, t) for t in tables])
    known = TableSet(spark, f"{base}/input")
    run = known.source()
    if run is None or not known.read()["files"].join(files, files.columns, "left_anti").isEmpty():
        run = uuid.uuid4().hex
    known.write({"files": files}, source=run)
    return f"{base}/{run}"


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw lines and headers of ``root`` into the sales fact,
    exactly once, and return the fact as loaded."""
    loader = IncrementalSalesLoad(
        spark,
        raw_source.stream_path(root, "sales_details"),
        raw_source.stream_path(root, "sales_transactions"),
        raw_source.read_raw_table(spark, root, "customers"),
        _load_folder(spark, root, ("sales_details", "sales_transactions"), "sales_load"),
    )
    return loader.run_until_caught_up()


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of customer tier and city, from the earlier exports of the
    member list and then the present one.

    The history is kept as a table; it is read back while the exports are the
    same and made anew when one is added or corrected."""
    tables = ("customers", "customer_snapshots")
    source = raw_source.source_identity(spark, root, tables=tables)
    target = TableSet(spark, f"{work_root(spark, root)}/customer_history")
    if target.current(source) is None:
        exports = spark.read.parquet(raw_source.table_path(root, "customer_snapshots"))
        kept = history.history_of_exports(exports, raw_source.read_raw_table(spark, root, "customers"))
        target.write({"customer_history": kept}, source=source)
    return target.read()["customer_history"]


def live_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per store after all till messages that have arrived.

    Starts from the basket table; a new export of the baskets starts anew."""
    exported = raw_source.source_identity(spark, root, tables=("sales_details", "sales_transactions", "customers"))
    purpose = f"live_sales/{hashlib.sha256(exported.encode()).hexdigest()[:16]}"
    sales = LiveStoreSales(
        spark,
        raw_source.stream_path(root, "till_messages"),
        star_for(spark, root).fact_baskets,
        _load_folder(spark, root, ("till_messages",), purpose),
    )
    return sales.run_until_caught_up()


def stock_availability(spark: SparkSession, root: str) -> DataFrame:
    """Days out of stock and sales lost per store and product. Every stock-out is
    written with its first and last day as the table ``stock_outs`` beside it."""
    s = star_for(spark, root)
    target = TableSet(spark, f"{work_root(spark, root)}/stock_availability")
    target.write(
        {"stock_periods": availability.stock_periods(s.fact_inventory)},
        derived=lambda written: {
            "stock_outs": availability.stock_outs(written["stock_periods"]),
            "stock_availability": availability.stock_availability(written["stock_periods"], s.raw["products"]),
        },
    )
    return target.read()["stock_availability"]


# Date ranges of the reach report, in days up to the latest sale.
REACH_DAYS = (7, 28, 91, 364)


def buyer_reach(spark: SparkSession, root: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Distinct buyers and typical prices per store in each date range (first and
    last day). Daily summaries are written once per export and answer all ranges."""
    source = raw_source.source_identity(spark, root)
    target = TableSet(spark, f"{work_root(spark, root)}/buyer_reach")
    if target.current(source) is None:
        s = star_for(spark, root)
        target.write({"daily_summaries": reach.daily_summaries(s.raw["sales_details"], s.fact_baskets)}, source=source)
    summaries = target.read()["daily_summaries"]
    if ranges is None:
        latest = summaries.agg(date_from_key(F.max("date_key"))).first()[0] or dt.date.max
        ranges = [(latest - dt.timedelta(days=n - 1), latest) for n in REACH_DAYS]
    keys = [((last - first).days + 1, *(int(f"{d:%Y%m%d}") for d in (first, last))) for first, last in ranges]
    return reach.buyer_reach(summaries, keys)


def data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Records that break the money and stock rules; logs the number and the
    total amount per rule."""
    s = star_for(spark, root)
    issues = analysis.data_quality(
        s.raw["sales_details"], s.raw["sales_transactions"], s.raw["products"], s.fact_inventory
    )
    for row in analysis.data_quality_summary(issues).collect():
        log.info("%s: %s records, %s off in total", *row)
    return issues


# The dashboard's pages and the reports they show.
DASHBOARD = {
    1: (
        "kpi_overview", "repeat_rate_scoped", "monthly_trend_labeled", "peak_months", "peak_vs_rest",
        "parent_category_share", "channel_share", "store_revenue", "top_products",
    ),
    2: (
        "sales_kpis", "daily_revenue_ma7", "best_day", "channel_monthly", "channel_summary", "payment_mix",
        "weekday_average", "weekend_uplift",
    ),
    3: (
        "sku_margin", "product_rollup", "product_kpis", "thin_margin_summary", "category_pareto", "size_mix",
        "color_mix",
    ),
    4: (
        "stock_as_of", "inventory_position", "inventory_kpis", "restock_priority", "stock_value_pivot",
        "dead_stock_list",
    ),
    5: (
        "customer_metrics", "guest_share", "member_kpis", "frequency_histogram", "repeat_vs_once",
        "tier_comparison", "customer_segments", "age_group_share", "top_members",
    ),
    6: (
        "branch_ranking", "branch_gap", "weakest_regular", "margin_spread", "branch_channel_mix", "branch_monthly",
    ),
    7: ("reconcile_revenue",),
}


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Bring the warehouse up to date, compute every report of the dashboard
    from it and replace all their tables together; rows written per report."""
    with queries.one_version(spark, root):
        reports = {name: getattr(queries, name)(spark, root) for names in DASHBOARD.values() for name in names}
    seen = {name: Observation(f"rows_{name}") for name in reports}
    counted = {name: df.observe(seen[name], F.count(F.lit(1)).alias("rows")) for name, df in reports.items()}
    TableSet(spark, f"{work_root(spark, root)}/dashboard").write(counted)
    rows = [(page, name, int(seen[name].get["rows"])) for page, names in DASHBOARD.items() for name in names]
    return spark.createDataFrame(rows, "page int, report string, rows long")


def publish_to_database(spark: SparkSession, root: str, env=os.environ) -> DataFrame:
    """Copy the cleaned and warehouse tables of ``root`` into the database
    named by STORELEDGER_JDBC_URL (user, password and driver from the
    matching variables); returns (table_name, rows) of what was copied.

    Brings the warehouse up to date first. Needs a reachable
    database and its JDBC driver on the classpath.
    """
    target = jdbc_from_env(env)
    if target is None:
        raise RuntimeError("set STORELEDGER_JDBC_URL to publish to a database")
    url, props = target
    cleaned, star = warehouse.current_tables(spark, root, work_root(spark, root))
    tables = {**cleaned, **star}
    publish_jdbc(tables, url, props)
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
