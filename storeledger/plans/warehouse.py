"""Warehouse runs: raw load, star-schema build and the combined refresh.

``load_raw_tables`` cleans the eleven raw tables and replaces the cleaned
layer as one set; ``build_warehouse`` builds the five dimensions and two
facts from the cleaned layer and replaces the warehouse as one set
(``fact_sales`` partitioned by sale year and month); ``refresh_warehouse``
runs both in order. A stage whose input did not change since its last
committed run is not redone, so a refresh stopped at any point resumes where
it stopped and gives the same tables as an uninterrupted run.
"""

from __future__ import annotations

import hashlib
import logging
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storeledger import __version__, params
from storeledger.operators import cleaning, dims, facts
from storeledger.operators.common import task_count
from storeledger.schemas import RAW_TABLES
from storeledger.session import checkpoint_dir
from storeledger.sources.raw import read_raw_table, read_raw_tables, source_identity
from storeledger.sources.sinks import TableSet

log = logging.getLogger("storeledger.warehouse")

REPORT_SCHEMA = StructType(
    [StructField(cleaning.REPORT_COLUMNS[0], StringType(), False)]
    + [StructField(c, LongType(), False) for c in cleaning.REPORT_COLUMNS[1:]]
)

# The star schema, and the tables made from it that are written with it.
WAREHOUSE_TABLES = ("dim_date", "dim_product", "dim_customer", "dim_store", "dim_supplier", "fact_sales", "fact_inventory")
SUMMARY_TABLES = ("fact_baskets",)
PERIODS = {t: ["year", "month"] for t in ("fact_sales", "fact_baskets")}


def work_root(spark: SparkSession, root: str) -> str:
    """The shared work folder of one raw folder."""
    root = root.rstrip("/")
    tag = f"{os.path.basename(root)}-{hashlib.sha1(root.encode()).hexdigest()[:10]}"
    return f"{checkpoint_dir(spark).rstrip('/')}/storeledger-work/{tag}"


def _rules() -> str:
    """Identity of what the tables depend on besides their input: the library's
    version and its business parameters."""
    values = {k: v for k, v in vars(params).items() if k.isupper()}
    return hashlib.sha256(f"{__version__} {values}".encode()).hexdigest()[:16]


def read_cleaned(spark: SparkSession, cleaned_root: str) -> dict[str, DataFrame]:
    return TableSet(spark, cleaned_root).read()


def read_warehouse(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    return TableSet(spark, warehouse_root).read()


def _clean_if_changed(spark: SparkSession, raw_root: str, cleaned_root: str, fmt: str) -> DataFrame | None:
    """Write the cleaned layer anew unless its newest version was made from the
    raw files as they are now; the cleaning report if it was written."""
    target = TableSet(spark, cleaned_root)
    source = f"{source_identity(spark, raw_root, fmt)}/{_rules()}"
    if target.current(source) is not None:
        return None
    raw = read_raw_tables(spark, raw_root, fmt)
    for df in raw.values():
        df.schema
    # Written out, the keys that repeat have a known size: where they are few, the other
    # rows of a table don't move.
    keys = TableSet(spark, f"{cleaned_root.rstrip('/')}/repeated_keys")
    repeated = keys.read(keys.write({t: cleaning.keys_on_many_rows(df) for t, df in raw.items()}))
    # The report's counts are observed while the cleaned tables are written.
    observations = {}
    cleaned = {}
    for t, df in raw.items():
        obs = Observation(f"clean_{t}")
        counted = cleaning.count_copies_by_keys(df, repeated[t]).observe(obs, *cleaning.cleaning_metrics(t))
        cleaned[t] = cleaning.normalise(t, counted.drop("_n"))
        observations[t] = obs
    target.write(cleaned, source=source)
    rows = [cleaning.report_row(t, observations[t].get) for t in RAW_TABLES if t in observations]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def load_raw_tables(spark: SparkSession, raw_root: str, cleaned_root: str, fmt: str = "parquet") -> DataFrame:
    """Clean and write the eleven raw tables; return the cleaning report.

    Every table is read first with its declared schema, so a missing table
    fails the run before anything is written.
    """
    report = _clean_if_changed(spark, raw_root, cleaned_root, fmt)
    return report if report is not None else cleaning.cleaning_report(read_raw_tables(spark, raw_root, fmt))


def warehouse_tables(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven star-schema tables derived from cleaned tables.

    Building a dimension plan runs a small job (the range boundaries of its
    surrogate key), so the plans are built concurrently.
    """
    c = cleaned
    tasks = task_count(c["sales_details"])
    builders = {
        "dim_date": lambda: dims.dim_date(c["sales_transactions"], c["inventory_movements"]),
        "dim_product": lambda: dims.dim_product(c["products"], c["categories"], copies=False),
        "dim_customer": lambda: dims.dim_customer(c["customers"], copies=False),
        "dim_store": lambda: dims.dim_store(c["stores"]),
        "dim_supplier": lambda: dims.dim_supplier(c["suppliers"]),
        "fact_sales": lambda: facts.gathered_by_month(
            facts.fact_sales(c["sales_details"], c["sales_transactions"], c["customers"], copies=False, tasks=tasks), tasks
        ),
        "fact_inventory": lambda: facts.fact_inventory(c["inventory_movements"], copies=False),
    }
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def _build_if_changed(spark: SparkSession, cleaned_root: str, warehouse_root: str) -> DataFrame | None:
    """Write the star schema anew unless its newest version was built from the
    newest cleaned tables; the row counts if it was written."""
    cleaned_set = TableSet(spark, cleaned_root)
    cleaned_version = cleaned_set.latest()
    if cleaned_version is None:
        raise FileNotFoundError(f"no cleaned tables under {cleaned_root}")
    target = TableSet(spark, warehouse_root)
    source = f"{cleaned_version}/{_rules()}"
    if target.current(source) is not None:
        return None
    cleaned = cleaned_set.read(cleaned_version)
    observations = {}
    tables = {}
    for name, df in warehouse_tables(cleaned).items():
        obs = Observation(f"rows_{name}")
        tables[name] = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observations[name] = obs

    def summaries(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        tasks = task_count(written["fact_sales"])
        lines = written["fact_sales"].repartition(tasks, "transaction_id")
        paid = cleaned["sales_transactions"].select("transaction_id", "payment_method").repartition(tasks, "transaction_id")
        baskets = facts.fact_baskets(lines, paid)
        return {"fact_baskets": facts.gathered_by_month(baskets, tasks)}

    version = target.write(tables, source=source, partition_by=PERIODS, derived=summaries)
    check = facts.reconcile_revenue(cleaned["sales_transactions"], target.read(version)["fact_sales"], copies=False).first()
    log.info("revenue reconciliation: %s", check.asDict() if check else None)
    return spark.createDataFrame(
        [(t, int(observations[t].get["rows"])) for t in WAREHOUSE_TABLES], "table_name string, rows long"
    )


def build_warehouse(spark: SparkSession, cleaned_root: str, warehouse_root: str) -> DataFrame:
    """Build and write the star schema; log the revenue reconciliation;
    return (table_name, rows) per written table."""
    counts = _build_if_changed(spark, cleaned_root, warehouse_root)
    return counts if counts is not None else _counts(spark, read_warehouse(spark, warehouse_root), WAREHOUSE_TABLES)


def current_tables(
    spark: SparkSession, raw_root: str, target_root: str, fmt: str = "parquet"
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The cleaned and the warehouse tables of a raw folder, written first where
    the raw files have changed."""
    cleaned_root, warehouse_root = (f"{target_root.rstrip('/')}/{part}" for part in ("cleaned", "warehouse"))
    _clean_if_changed(spark, raw_root, cleaned_root, fmt)
    _build_if_changed(spark, cleaned_root, warehouse_root)
    return read_cleaned(spark, cleaned_root), read_warehouse(spark, warehouse_root)


def written_tables(
    spark: SparkSession, raw_root: str, target_root: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]] | None:
    """The tables of :func:`current_tables` if all are written and up to date."""
    cleaned, built = (TableSet(spark, f"{target_root.rstrip('/')}/{part}") for part in ("cleaned", "warehouse"))
    version = cleaned.current(f"{source_identity(spark, raw_root)}/{_rules()}")
    if version is None or built.current(f"{version}/{_rules()}") is None:
        return None
    return cleaned.read(version), built.read()


def table_store(spark: SparkSession, raw_root: str, target_root: str) -> Callable[[str, Callable[[], DataFrame]], DataFrame]:
    """A function that gives a single warehouse table by its name: as written for the
    raw files as they are now, else built by the function passed along and written."""
    source = f"{source_identity(spark, raw_root)}/{_rules()}"

    def stored(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        target = TableSet(spark, f"{target_root.rstrip('/')}/tables/{name}")
        if target.current(source) is None:
            table = build()
            if name in PERIODS:
                table = facts.gathered_by_month(table, task_count(read_raw_table(spark, raw_root, "sales_details")))
            target.write({name: table}, source=source, partition_by=PERIODS)
        return target.read()[name]

    return stored


def _counts(spark: SparkSession, tables: dict[str, DataFrame], order) -> DataFrame:
    """Row count of each written table as one frame (Parquet counts come from
    file footers, so this reads no data pages)."""
    parts = [tables[t].agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in order if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, raw_root: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Load then build; report (stage, table_name, rows) for all 18 tables."""
    cleaned_root = f"{target_root.rstrip('/')}/cleaned"
    warehouse_root = f"{target_root.rstrip('/')}/warehouse"
    t0 = time.monotonic()
    report = load_raw_tables(spark, raw_root, cleaned_root, fmt)
    load_rows = report.select(F.lit("load").alias("stage"), "table_name", F.col("rows_written").alias("rows"))
    load_rows = spark.createDataFrame(load_rows.collect(), load_rows.schema)
    t1 = time.monotonic()
    log.info("load stage finished in %.1f s", t1 - t0)
    built = build_warehouse(spark, cleaned_root, warehouse_root)
    built_rows = spark.createDataFrame(built.collect(), built.schema)
    log.info("build stage finished in %.1f s", time.monotonic() - t1)
    return load_rows.unionByName(built_rows.select(F.lit("build").alias("stage"), "table_name", "rows"))

