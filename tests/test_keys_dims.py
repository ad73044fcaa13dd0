"""Dense numbering and dimension rules on small hand-made frames."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from storeledger.operators.keys import dense_number


def test_dense_number_equals_global_row_number(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-10**12, 10**12), 3000)
    df = spark.createDataFrame([(i, rng.randint(0, 5)) for i in ids], "id long, v long")
    got = dense_number(df, "k", "id", n_ranges=7).select("id", "k")
    want = df.select("id", F.row_number().over(Window.orderBy("id")).alias("k"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_dense_number_descending_with_ties(spark):
    # Many equal sort values: the tie-break orders them, ranges never split a value.
    rows = [(i, Decimal(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "pid long, value decimal(10,2)")
    got = dense_number(df, "r", "value", descending=True, tiebreak=("pid",), n_ranges=5)
    want = df.select("pid", F.row_number().over(Window.orderBy(F.col("value").desc(), "pid")).alias("r"))
    assert sorted(got.select("pid", "r").collect()) == sorted(want.collect())


def test_dense_number_empty(spark):
    df = spark.createDataFrame([], "id long")
    assert dense_number(df, "k", "id").count() == 0


def test_dedup_by_key_keeps_first_in_order(spark):
    from storeledger.operators.cleaning import dedup_by_key

    rows = [(1, "b", 2), (1, "a", 9), (2, "z", 1), (3, None, 5), (3, "c", 5)]
    df = spark.createDataFrame(rows, "k long, s string, v long")
    got = sorted(tuple(r) for r in dedup_by_key(df, "k").collect())
    # nulls sort first in ascending order
    assert got == [(1, "a", 9), (2, "z", 1), (3, None, 5)]
    got_v = sorted(tuple(r) for r in dedup_by_key(df, "k", ["v"]).collect())
    assert got_v[0] == (1, "b", 2)


def test_dense_number_spreads_a_hot_value(spark):
    # Two thirds of the rows share one sort value; the tie-break spreads them.
    rows = [(i, Decimal(0) if i % 3 else Decimal(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "pid long, value decimal(10,2)")
    got = dense_number(df, "r", "value", descending=True, tiebreak=("pid",), n_ranges=6)
    want = df.select("pid", F.row_number().over(Window.orderBy(F.col("value").desc(), "pid")).alias("r"))
    assert sorted(got.select("pid", "r").collect()) == sorted(want.collect())
    from storeledger.operators import keys

    ordered = F.col("value").cast("double") * F.lit(-1.0)
    src = df.select(ordered.alias("_v"), F.col("pid").cast("double").alias("_t"))
    raw = keys._quantiles(src, "_v", 6)
    assert len(raw) > len(set(raw))  # the hot value repeats among the boundaries


def test_dense_number_with_thousands_of_ranges(spark):
    values = [(i, Decimal(i * 7919 % 20011)) for i in range(20000)]
    df = spark.createDataFrame(values, "pid long, value decimal(10,2)")
    got = dense_number(df, "r", "value", tiebreak=("pid",), n_ranges=5000)
    want = {pid: r for r, (_, pid) in enumerate(sorted((v, pid) for pid, v in values), 1)}
    assert {row["pid"]: row["r"] for row in got.collect()} == want
