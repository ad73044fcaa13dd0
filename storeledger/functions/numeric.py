"""Exact money arithmetic and ratio rounding.

Money columns are decimals with two places. Sums stay decimal, so totals are
exact. Ratios that a report shows unrounded are plain double divisions that
return null instead of failing on a zero divisor (ANSI mode raises on 1/0).

Ratios that a report shows rounded are computed from the exact integer
numerator and denominator with integer division and remainder, so a value on
an exact tie (38.25 % to one decimal) rounds by the stated rule and never by
an accident of binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def ratio(num, den) -> Column:
    """``num / den`` as double; null when the divisor is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """``100 * num / den`` as double; null when the divisor is 0 or null."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def cents(c) -> Column:
    """A two-place decimal as its exact integer number of cents."""
    return (_col(c) * F.lit(100)).cast(_WIDE)


def _div_rounded(num: Column, den: Column, half_even: bool) -> Column:
    """Integer ``num / den`` rounded to a whole number; null when den is 0 or null.

    Both operands must be integral (decimal(38,0) or long). Ties go away from
    zero, or to the even neighbour when ``half_even``.
    """
    num = num.cast(_WIDE)
    den = den.cast(_WIDE)
    a = F.abs(num)
    b = F.abs(den)
    r = F.pmod(a, b)
    # a - r is a multiple of b, so this decimal division is exact.
    q = ((a - r) / b).cast(_WIDE)
    twice = r * F.lit(2)
    if half_even:
        up = (twice > b) | ((twice == b) & (F.pmod(q, F.lit(2)) == 1))
    else:
        up = twice >= b
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -mag).otherwise(mag)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None)).otherwise(signed).cast(_WIDE)


def round_ratio(
    num, den, scale: int = 0, *, multiplier: int = 1, half_even: bool = False, as_decimal: bool = False
) -> Column:
    """``multiplier * num / den`` rounded to ``scale`` decimals.

    ``num`` and ``den`` must be exact integers (counts, unit sums or cents).
    Null when the divisor is 0 or null. Returned as double, or as
    decimal(38, scale) when ``as_decimal``.
    """
    factor = multiplier * (10 ** scale)
    q = _div_rounded(_col(num).cast(_WIDE) * F.lit(factor), _col(den), half_even)
    if as_decimal:
        return (q.cast(f"decimal(38,{scale})") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return q.cast("double") / F.lit(float(10 ** scale))


def exact_order(num, den) -> list[Column]:
    """Two columns that sort like the exact ``num / den``: its whole part, then
    its fraction to 18 places. ``num`` and ``den`` must be whole, ``den`` above 0."""
    num, den = _col(num).cast(_WIDE), _col(den).cast(_WIDE)
    rest = F.pmod(num, den)
    return [((num - rest) / den).cast(_WIDE), rest.cast("decimal(38,18)") / den]


# Largest cent amount whose square still fits a signed 64-bit integer.
_LONG_SAFE = 3_037_000_499


def allocate_cents(total: str, weight: str, weight_sum: str) -> Column:
    """Share of ``total`` in proportion ``weight / weight_sum``, exact, rounded
    half to even to cents; returned as decimal(14,2). 0 when ``weight_sum`` is 0.

    Arguments are names of two-place decimal columns. The share in cents is
    ``total_cents x weight_cents / sum_cents``, divided with remainder. When
    both factors are below 3.04e9 cents the product fits a 64-bit integer
    and the arithmetic runs on longs; larger amounts take the same steps in
    decimal(38,0).
    """
    tc = f"CAST({total} * 100 AS BIGINT)"
    wc = f"CAST({weight} * 100 AS BIGINT)"
    sc = f"CAST({weight_sum} * 100 AS BIGINT)"
    num = f"({tc} * {wc})"
    fast = F.expr(
        f"""CASE WHEN {sc} = 0 THEN NULL ELSE
              (CASE WHEN ({num} < 0) <> ({sc} < 0) THEN -1 ELSE 1 END) *
              (abs({num}) div abs({sc}) +
               CASE WHEN 2 * (abs({num}) % abs({sc})) > abs({sc})
                      OR (2 * (abs({num}) % abs({sc})) = abs({sc}) AND (abs({num}) div abs({sc})) % 2 = 1)
                    THEN 1 ELSE 0 END)
            END"""
    )
    small = F.expr(
        f"abs({total}) * 100 < {_LONG_SAFE} AND abs({weight}) * 100 < {_LONG_SAFE} "
        f"AND abs({weight_sum}) * 100 < 4000000000000000000"
    )
    exact = _div_rounded(cents(total) * cents(weight), cents(weight_sum), half_even=True)
    q = F.when(small, fast.cast(_WIDE)).otherwise(exact)
    amount = (q.cast("decimal(38,2)") / F.lit(100)).cast("decimal(14,2)")
    return F.when(F.col(weight_sum) == 0, F.lit(0).cast("decimal(14,2)")).otherwise(amount)


def with_allocated_cents(df: DataFrame, name: str, total: str, weight: str, weight_sum: str) -> DataFrame:
    """``df`` with :func:`allocate_cents` of its columns as ``name``, made for many rows.

    Amounts whose product fits a 64-bit integer go through a few steps on longs that
    Spark computes once each; the others, and sums of 0, through the general expression.
    """
    limits = {"_t": (total, _LONG_SAFE), "_w": (weight, _LONG_SAFE), "_s": (weight_sum, 4 * 10**18)}
    whole = {k: F.when(F.abs(c) < F.lit(Decimal(n) / 100), (F.col(c) * 100).cast("long")) for k, (c, n) in limits.items()}
    steps = df.withColumns(whole).withColumns({"_n": F.expr("abs(_t * _w)"), "_d": F.expr("nullif(abs(_s), 0)")})
    steps = steps.withColumns({"_q": F.expr("_n div _d"), "_r": F.expr("_n % _d")})
    up = F.expr("IF(_r > _d - _r OR (_r = _d - _r AND _q % 2 = 1), 1, 0)")
    steps = steps.withColumn("_q", (F.col("_q") + up) * F.expr("sign(_t) * sign(_w) * sign(_s)").cast("int"))
    short = (F.col("_q").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(14,2)")
    # Spark compiles no code for a function over an array. In line, the code of the
    # general expression would be too large for all rows to run fast.
    general = F.get(F.transform(F.array(F.lit(0)), lambda _: allocate_cents(total, weight, weight_sum)), 0)
    share = F.when(F.col("_q").isNotNull(), short).otherwise(general)
    return steps.withColumn(name, share).drop("_t", "_w", "_s", "_n", "_d", "_q", "_r")
