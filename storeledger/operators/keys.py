"""Dense 1..N numbering without a single-partition window.

A global ``row_number()`` moves every row into one task. Here rows are cut
into ranges of the sort order by approximate quantiles (a small list of
boundaries, one per range), numbered inside each range by a window
partitioned on the range, and shifted by the row count of all lower ranges.
A range is a contiguous piece of the total order (sort value, then
tie-break), so the numbering equals a global sort's.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = float("nan")


def _quantiles(df: DataFrame, col: str, n_ranges: int) -> list[float]:
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    return [float(b) for b in df.approxQuantile(col, probs, min(0.001, 0.25 / n_ranges)) if b is not None]


def _tie_bounds(source: DataFrame, ranges: dict[float, int]) -> list[tuple[float, float]]:
    """Boundaries that cut the rows of each hot value into about its number of
    ``ranges`` by their tie-break, from one aggregation over all hot values."""
    if not ranges:
        return []
    most = max(ranges.values())
    steps = F.percentile_approx("_t", [i / most for i in range(1, most)], 100 * most)
    hot = source.where(F.col("_v").isin(list(ranges)) & ~F.isnan("_t")).groupBy("_v").agg(steps.alias("_steps"))
    return [
        (v, t) for v, found in hot.collect() for t in {found[i * most // ranges[v] - 1] for i in range(1, ranges[v])}
    ]


def _bounds_below(bounds: list[tuple[float, float]], value: Column, tie: Column) -> Column:
    """How many of the sorted ``bounds`` lie below (value, tie), by binary
    search, so that the expression stays small however many there are."""
    if not bounds:
        return F.lit(0)
    values, ties = (F.split(F.lit(",".join(map(repr, b))), ",").cast("array<double>") for b in zip(*bounds))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])

    def search(below: Column, step: Column) -> Column:
        at = below + step - 1
        smaller = (F.get(values, at) < value) | ((F.get(values, at) == value) & (F.get(ties, at) < tie))
        return F.when(F.coalesce(smaller, F.lit(False)), below + step).otherwise(below)

    return F.aggregate(steps, F.lit(0), search)


def dense_number(
    df: DataFrame,
    key_name: str,
    sort_col: str,
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    n_ranges: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1..N in the order of ``sort_col`` then ``tiebreak``.

    ``sort_col`` must be numeric and non-null; the order is total when
    ``sort_col`` plus ``tiebreak`` identify a row. The range boundaries are
    estimated from ``bounds_from`` (a cheaper frame holding the same values,
    such as the raw key column) when given; any boundaries give the same
    numbering, they only decide how evenly the work is spread.

    A sort value that holds more than one range's share of the rows (it
    shows up as a repeated boundary) is cut further by quantiles of the
    first tie-break column among its rows, so a hot value is spread over
    several ranges as well.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = F.col(sort_col).cast("double") * F.lit(-1.0 if descending else 1.0)
    # Missing tie-break values come last, as NaN does.
    tie = F.coalesce(F.col(tiebreak[0]).cast("double"), F.lit(_LAST)) if tiebreak else F.lit(_LAST)
    source = (bounds_from if bounds_from is not None else df).select(
        ordered.alias("_v"), (F.lit(_LAST) if bounds_from is not None else tie).alias("_t")
    )
    found = _quantiles(source, "_v", n_ranges)
    bounds = [(v, _LAST) for v in sorted(set(found))]
    if tiebreak and bounds_from is None:
        bounds += _tie_bounds(source, {v: n + 1 for v, n in Counter(found).items() if n > 1})
    rng = _bounds_below(sorted(bounds, key=lambda b: (b[0], math.isnan(b[1]), b[1])), ordered, tie)
    order = [F.col(sort_col).desc() if descending else F.col(sort_col).asc()]
    order += [F.col(c).asc_nulls_last() for c in tiebreak]
    numbered = df.withColumn("_range", rng.cast("int")).withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    sizes = numbered.groupBy("_range").agg(F.max("_pos").cast("long").alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # Every range has an offset. A left join puts no filter on the rows, so they are
    # the same rows to Spark as those just counted, and what made them runs once.
    return (
        numbered.join(offsets, "_range", "left")
        .withColumn(key_name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_range", "_pos", "_offset")
    )
