"""Exact money arithmetic against Python's Fraction as brute force."""

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from storeledger.functions.numeric import allocate_cents, round_ratio, with_allocated_cents


def _half_even_cents(total: Decimal, weight: Decimal, s: Decimal) -> Decimal:
    if s == 0:
        return Decimal("0.00")
    cents = Fraction(total) * Fraction(weight) / Fraction(s) * 100
    whole, rest = divmod(cents.numerator, cents.denominator)
    twice = 2 * rest
    if twice > cents.denominator or (twice == cents.denominator and whole % 2 == 1):
        whole += 1
    return (Decimal(whole) / 100).quantize(Decimal("0.01"))


def test_allocate_cents_matches_fraction(spark):
    rng = random.Random(7)
    rows = [
        (Decimal("1.00"), Decimal("1.00"), Decimal("3.00")),  # thirds: 0.333.. -> 0.33
        (Decimal("0.01"), Decimal("1.00"), Decimal("2.00")),  # 0.005 -> 0.00 (even)
        (Decimal("0.03"), Decimal("1.00"), Decimal("2.00")),  # 0.015 -> 0.02 (even)
        (Decimal("5.00"), Decimal("0.00"), Decimal("0.00")),  # zero basket gross
        (Decimal("-7.50"), Decimal("2.00"), Decimal("4.00")),  # negative discount
        (Decimal("7.50"), Decimal("-2.00"), Decimal("4.00")),  # negative line
        (Decimal("99999999999.99"), Decimal("88888888888.88"), Decimal("99999999999.99")),  # beyond 64 bits
    ]
    for _ in range(300):
        s = Decimal(rng.randint(1, 10**9)) / 100
        w = Decimal(rng.randint(0, int(s * 100))) / 100
        t = Decimal(rng.randint(0, 10**8)) / 100
        rows.append((t, w, s))
    df = spark.createDataFrame(rows, "t decimal(14,2), w decimal(14,2), s decimal(14,2)")
    got = df.select("t", "w", "s", allocate_cents("t", "w", "s").alias("a")).collect()
    for r in got:
        assert r["a"] == _half_even_cents(r["t"], r["w"], r["s"]), r
    assert with_allocated_cents(df, "a", "t", "w", "s").collect() == got


def test_round_ratio_rules(spark):
    rows = [(1, 8), (3, 8), (5, 8), (-5, 8), (1, 3), (2, 3), (0, 5), (7, 0), (None, 3), (10, 4), (-10, 4)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        "n", "d",
        round_ratio("n", "d", 1).alias("away"),
        round_ratio("n", "d", 1, half_even=True).alias("even"),
        round_ratio("n", "d", 0, multiplier=100).alias("pct"),
    ).collect()
    for r in out:
        if r["n"] is None or r["d"] == 0:
            assert r["away"] is None and r["even"] is None
            continue
        x = Decimal(r["n"]) / Decimal(r["d"])
        assert r["away"] == float(x.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)), r
        assert r["even"] == float(x.quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)), r
        assert r["pct"] == float((x * 100).quantize(Decimal("1"), rounding=ROUND_HALF_UP)), r
