"""Monthly store sales from till messages equal a full calculation over the changed
baskets, whatever the split, order, repeats and restarts of the messages."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storeledger.operators import facts
from storeledger.plans import jobs
from storeledger.schemas import TILL_MESSAGES
from storeledger.streaming.live_sales import LiveStoreSales
from tests.conftest import data_dir
from tests.test_reports_by_hand import FACT, line


def full_calculation(spark, folder):
    details, headers, customers, messages = (
        spark.read.parquet(f"{folder}/{t}.parquet").distinct()
        for t in ("sales_details", "sales_transactions", "customers", "till_messages"))
    rank = "row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, message_id DESC)"
    newest = messages.selectExpr("*", f"{rank} AS rank").where("rank = 1")
    lines = newest.where("NOT is_void").selectExpr("transaction_id", "posexplode(lines) AS (detail_id, line)").select(
        "transaction_id", "detail_id", "line.*").dropna(subset=["quantity", "unit_price", "unit_cost"])
    told = newest.select("transaction_id")
    fact = facts.fact_sales(details.join(told, "transaction_id", "left_anti"), headers, customers).union(
        facts.fact_sales(lines, newest, customers=None))
    month = F.expr("make_date(date_key div 10000, date_key div 100 % 100, 1)")
    return fact.groupBy("store_id", month.alias("month")).agg(
        F.count_distinct("transaction_id"), F.sum("quantity"), F.sum("net_revenue"), F.sum("gross_profit"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_load_equals_full_calculation(spark, folder):
    want = rows(full_calculation(spark, data_dir(folder)))
    for _ in range(2):
        assert rows(jobs.live_store_sales(spark, data_dir(folder))) == want


def test_any_order_repeats_and_a_crash(spark, monkeypatch):
    folder, base = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-")
    messages = spark.read.schema(TILL_MESSAGES).parquet(f"{folder}/till_messages.parquet")
    tables = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("sales_details", "sales_transactions", "customers"))
    baskets = facts.fact_baskets(facts.fact_sales(*tables), spark.read.parquet(f"{folder}/sales_transactions.parquet"))
    for name, part in {"a": 2, "b": 0, "c": 1, "d": 2}.items():
        messages.where(F.pmod(F.xxhash64("message_id"), F.lit(3)) == part).coalesce(1).write.parquet(f"{base}/in/{name}")
    live = LiveStoreSales(spark, f"{base}/in/*", baskets, f"{base}/out", 1)
    whole, calls = live.process_batch, []

    def failing(batch, epoch):
        whole(batch, epoch)
        calls.append(epoch)
        if len(calls) == 2:
            raise RuntimeError("stopped before the stream took note of the batch")

    monkeypatch.setattr(live, "process_batch", failing)
    with pytest.raises(Exception, match="stopped before"):
        live.run_until_caught_up()
    assert rows(live.run_until_caught_up()) == rows(full_calculation(spark, folder))
    assert calls == [0, 1, 1, 2, 3]


def test_only_changed_months_are_written(spark):
    # Made-up messages: basket 1 moves from April to May, basket 3 is voided and has June to itself.
    base = tempfile.mkdtemp(prefix="run-")
    sold = [line(1, 20240401), line(2, 20240402), line(3, 20240601), line(4, 20240701)]
    baskets = facts.fact_baskets(spark.createDataFrame(sold, FACT), spark.createDataFrame([], "transaction_id long, payment_method string"))
    at = dt.datetime(2024, 8, 1)
    item = [(1, 2, D(10), D(6))]
    messages = [
        (1, at, 1, False, 1, None, "offline", "2024-05-03", None, D(0), item), (3, at, 3, True, 1, None, "offline", "2024-06-01", None, D(0), None),
        (2, at, 1, False, 1, None, "offline", "04/05/2024", None, D(1), item + [(1, None, D(1), D(1))]),
    ]
    spark.createDataFrame(messages, TILL_MESSAGES).write.parquet(f"{base}/in/a")
    live = LiveStoreSales(spark, f"{base}/in/*", baskets, f"{base}/out")
    april, may, june, july = (dt.date(2024, m, 1) for m in (4, 5, 6, 7))
    assert rows(live.run_until_caught_up()) == [
        (1, april, 1, 1, D(100), D(40)), (1, may, 1, 2, D(19), D(7)), (1, july, 1, 1, D(100), D(40))]
    written = spark.read.parquet(f"{base}/out/months/epoch=0").select("month").distinct().collect()
    assert {r["month"] for r in written} == {april, may, june}
