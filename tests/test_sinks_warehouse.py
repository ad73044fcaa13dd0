"""CSV export round trip, table-set replacement and the warehouse jobs."""

import os
import shutil
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storeledger.operators import cleaning
from storeledger.plans import jobs, queries, warehouse
from storeledger.schemas import clean_schema, raw_schema
from storeledger.sources.sinks import TableSet, read_csv, write_csv
from tests.conftest import data_dir


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up store rows with the awkward text a CSV must survive.
    rows = [
        (1, 'Lumen "Quoted" Store', "City, With Comma", "Line\nBreak", "regular", "2020-01-31"),
        (2, "  leading and trailing  ", "", None, "flagship", "31/12/2021"),
        (3, "Ünïcødé ß", "Köln", "Prov", "regular", None),
    ]
    raw = spark.createDataFrame(rows, raw_schema("stores"))
    clean = cleaning.clean_table("stores", raw)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "stores")
    write_csv(clean, out)
    back = read_csv(spark, out, clean_schema("stores"))
    assert sorted(back.collect()) == sorted(clean.collect())


def test_csv_round_trip_decimals(spark):
    rows = [(1, 2, 3, 4, Decimal("0.10"), Decimal("-5.00"), Decimal("123456789012.34"))]
    df = spark.createDataFrame(rows, raw_schema("sales_details"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "d")
    write_csv(df, out)
    assert read_csv(spark, out, raw_schema("sales_details")).collect() == df.collect()


def test_table_set_keeps_previous_version_on_failure(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "set")
    ts = TableSet(spark, root)
    v1 = ts.write({"a": spark.range(3), "b": spark.range(2)})
    bad = spark.range(5).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        ts.write({"a": spark.range(10), "b": bad})
    assert ts.latest() == v1
    tables = ts.read()
    assert tables["a"].count() == 3 and tables["b"].count() == 2


def test_refresh_twice_gives_same_tables(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "wh")
    raw_root = data_dir("sf0.001")
    first = sorted(warehouse.refresh_warehouse(spark, raw_root, root).collect())
    assert len(first) == 18
    assert {r["stage"] for r in first} == {"load", "build"}
    second = sorted(warehouse.refresh_warehouse(spark, raw_root, root).collect())
    assert first == second
    built = warehouse.read_warehouse(spark, f"{root}/warehouse")
    assert set(built) == {*warehouse.WAREHOUSE_TABLES, *warehouse.SUMMARY_TABLES}
    assert "year" in built["fact_sales"].columns and "month" in built["fact_sales"].columns


def test_load_fails_without_a_table(spark):
    src = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "stores.parquet")).write.parquet(
        os.path.join(src, "stores.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "cleaned")
    with pytest.raises(Exception):
        warehouse.load_raw_tables(spark, src, out)
    assert TableSet(spark, out).latest() is None


def test_jdbc_settings_from_environment(spark):
    from storeledger.plans.jobs import publish_to_database
    from storeledger.sources.sinks import jdbc_from_env

    # Made-up connection settings for the test; no database is contacted.
    env = {"STORELEDGER_JDBC_URL": "jdbc:postgresql://db.invalid/retail", "STORELEDGER_JDBC_USER": "etl"}
    assert jdbc_from_env(env) == ("jdbc:postgresql://db.invalid/retail", {"user": "etl"})
    assert jdbc_from_env({}) is None
    with pytest.raises(RuntimeError):
        publish_to_database(spark, data_dir("sf0.001"), env={})


def test_command_line_refresh(spark, tmp_path, capsys):
    from storeledger.__main__ import main

    main(["refresh", data_dir("sf0.001"), str(tmp_path / "lake")])
    out = capsys.readouterr().out
    assert "fact_sales" in out and "marketing_campaigns" in out


def test_tables_follow_the_newest_input(spark, tmp_path):
    """Refreshing A, B and A again into one target, and after a raw file is
    replaced under its name, gives the tables of the input at hand each time."""
    lines = {}
    for sf in ("sf0.001", "sf0.01"):
        lines[sf] = warehouse.facts.fact_sales(*(
            spark.read.parquet(f"{data_dir(sf)}/{t}.parquet") for t in ("sales_details", "sales_transactions", "customers"))).count()
    for sf in ("sf0.001", "sf0.01", "sf0.001"):
        rows = {(r["stage"], r["table_name"]): r["rows"] for r in
                warehouse.refresh_warehouse(spark, data_dir(sf), str(tmp_path / "lake")).collect()}
        assert rows["build", "fact_sales"] == lines[sf]
        assert warehouse.read_warehouse(spark, str(tmp_path / "lake/warehouse"))["fact_sales"].count() == lines[sf]

    raw = tmp_path / "raw"
    shutil.copytree(data_dir("sf0.001"), raw)
    before = {r["table_name"]: r["rows"] for r in jobs.build_warehouse(spark, str(raw)).collect()}
    details = spark.read.parquet(f"{data_dir('sf0.001')}/sales_details.parquet").limit(100).toPandas()
    (raw / "sales_details.parquet").chmod(0o644)
    details.to_parquet(raw / "sales_details.parquet")
    after = {r["table_name"]: r["rows"] for r in jobs.build_warehouse(spark, str(raw)).collect()}
    assert before["fact_sales"] == lines["sf0.001"] and 0 < after["fact_sales"] <= 100
    assert queries.fact_sales(spark, str(raw)).count() == after["fact_sales"]


def test_a_report_writes_only_the_tables_that_it_reads(spark, tmp_path):
    raw = tmp_path / "raw"
    shutil.copytree(data_dir("sf0.001"), raw)
    work = Path(warehouse.work_root(spark, str(raw)).removeprefix("file:"))
    shares = queries.channel_share(spark, str(raw)).collect()
    assert [p.name for p in work.iterdir()] == ["tables"]
    assert [p.name for p in (work / "tables").iterdir()] == ["fact_baskets"]
    # Read from the whole warehouse, the report is the same.
    queries.star_for(spark, str(raw), complete=True)
    assert queries.channel_share(spark, str(raw)).collect() == shares


def test_rows_with_a_key_of_their_own_stay_when_copies_are_removed(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d"), (None, None)]
    df = spark.createDataFrame(rows, "id long, name string")
    repeated = cleaning.keys_on_many_rows(df)
    assert sorted(r["id"] for r in repeated.collect()) == [1, 2]
    once = cleaning.dedup_rows_by_keys(df, repeated)
    assert sorted(once.collect(), key=str) == sorted(df.distinct().collect(), key=str)
    counted = cleaning.count_copies_by_keys(df, repeated)
    assert sorted(counted.collect(), key=str) == sorted(cleaning.count_copies(df).collect(), key=str)
