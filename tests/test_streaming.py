"""The streaming sales load ends equal to the batch fact, whatever the split,
order, repeats and restarts of its input."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from storeledger.operators import facts
from storeledger.plans import jobs
from storeledger.schemas import raw_schema
from storeledger.streaming.incremental import IncrementalSalesLoad
from tests.conftest import data_dir


def test_incremental_load_equals_batch_fact(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    lines_dir, headers_dir = os.path.join(base, "lines"), os.path.join(base, "headers")
    details = spark.read.schema(raw_schema("sales_details")).parquet(f"{sf001}/sales_details.parquet")
    headers = spark.read.schema(raw_schema("sales_transactions")).parquet(f"{sf001}/sales_transactions.parquet")
    customers = spark.read.parquet(f"{sf001}/customers.parquet")
    # Lines of a basket may come before its header; some rows come twice.
    d_parts = [details.where(F.pmod("transaction_id", F.lit(3)) == k) for k in range(3)]
    h_parts = [headers.where(F.pmod("transaction_id", F.lit(3)) == k) for k in range(3)]
    repeat = details.where(F.pmod("detail_id", F.lit(50)) == 0)

    def land(df, folder, name):
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))

    loader = IncrementalSalesLoad(spark, lines_dir + "/*", headers_dir + "/*", customers, os.path.join(base, "out"))
    land(d_parts[0], lines_dir, "a")
    land(h_parts[1], headers_dir, "a")
    loader.run_until_caught_up()
    # a restart: a new query on the same checkpoint picks up only new files
    land(d_parts[1], lines_dir, "b")
    land(repeat, lines_dir, "c")
    land(h_parts[0], headers_dir, "b")
    loader.run_until_caught_up()
    land(d_parts[2], lines_dir, "d")
    land(h_parts[2], headers_dir, "c")
    land(h_parts[2], headers_dir, "d")
    got = loader.run_until_caught_up()
    want = facts.fact_sales(details, headers, customers)
    assert got.count() == want.count()
    assert got.subtract(want).count() == 0
    assert want.subtract(got).count() == 0
    # running again with nothing new changes nothing, nor does merging the parts
    assert loader.run_until_caught_up().count() == want.count()
    loader.compact()
    merged = loader.read()
    assert merged.count() == want.count() and merged.subtract(want).count() == 0


def test_crash_between_write_and_commit_loses_nothing(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    folder = data_dir("sf0.001")
    details = spark.read.schema(raw_schema("sales_details")).parquet(f"{folder}/sales_details.parquet")
    headers = spark.read.schema(raw_schema("sales_transactions")).parquet(f"{folder}/sales_transactions.parquet")
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    for k, name in enumerate("ab"):
        details.where(F.pmod("detail_id", F.lit(2)) == k).write.parquet(f"{base}/lines/{name}")
    headers.write.parquet(f"{base}/headers/a")
    loader = IncrementalSalesLoad(spark, f"{base}/lines/*", f"{base}/headers/*", customers, f"{base}/out", 1)
    whole, calls = loader.process_batch, []

    def failing(batch, epoch):
        whole(batch, epoch)
        calls.append(epoch)
        if len(calls) in (1, 2):
            raise RuntimeError("stopped before the stream took note of the batch")

    monkeypatch.setattr(loader, "process_batch", failing)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped before"):
            loader.run_until_caught_up()
    got = loader.run_until_caught_up()
    assert calls[:3] != [0, 1, 2]
    want = facts.fact_sales(details, headers, customers)
    assert got.count() == want.count() and got.subtract(want).count() == 0


def test_named_load_follows_replaced_files(spark, tmp_path):
    """Files replaced under their names are loaded anew; unchanged ones are not."""
    for sf in ("sf0.001", "sf0.01"):
        for table in ("sales_details", "sales_transactions", "customers"):
            (tmp_path / f"{table}.parquet").unlink(missing_ok=True)
            shutil.copyfile(f"{data_dir(sf)}/{table}.parquet", tmp_path / f"{table}.parquet")
        want = facts.fact_sales(*(
            spark.read.parquet(f"{data_dir(sf)}/{t}.parquet") for t in ("sales_details", "sales_transactions", "customers")))
        for _ in range(2):
            got = jobs.incremental_sales_load(spark, str(tmp_path))
            assert got.count() == want.count() and got.subtract(want).count() == 0


def test_batches_read_only_their_ranges(spark):
    """Staged rows of other baskets are not read, before and after parts are merged."""
    base, folder = tempfile.mkdtemp(prefix="run-"), data_dir("sf0.001")
    tables = [spark.read.schema(raw_schema(t)).parquet(f"{folder}/{t}.parquet") for t in ("sales_details", "sales_transactions")]
    customers = spark.read.parquet(f"{folder}/customers.parquet")
    want = facts.fact_sales(*tables, customers)
    loader = IncrementalSalesLoad(
        spark, f"{base}/lines/*", f"{base}/headers/*", customers, f"{base}/out", range_baskets=500, merge_every=2
    )
    for k in range(2):
        for df, name in zip(tables, ("lines", "headers")):
            # Half of the lines arrives with each batch, and half of the headers.
            column = "detail_id" if name == "lines" else "transaction_id"
            df.where(F.pmod(column, F.lit(2)) == k).coalesce(1).write.parquet(f"{base}/{name}/{k}")
        got = loader.run_until_caught_up()
    assert got.count() == want.count() and got.subtract(want).count() == 0
    assert loader._merged()[0] == 1

    one = spark.createDataFrame([(250,)], "transaction_id long")
    rows = loader.staged_rows("lines", one, 9)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scans = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert scans and all("id_range" in filters for filters in scans)
    assert rows.distinct().count() == tables[0].where("transaction_id = 250").distinct().count() > 0
