"""Dated versions of customer attributes (slowly changing dimension, type 2).

Tier and city are tracked: when a snapshot shows a change, the current
version is closed the day before the snapshot date and a new version opens
on it. Name changes overwrite the current version in place. A customer that
first appears opens version 1 on its join date (or the snapshot date when
the join date is unknown). Customers missing from a snapshot keep their open
version. Applying the same snapshot twice changes nothing.

The merge is a full outer join of the open versions with the snapshot on
customer_id (both sides hash-partitioned on the key); closed versions pass
through untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.dates import mixed_date
from storeledger.session import frozen

TRACKED = ("member_tier", "city")

HISTORY_COLUMNS = (
    "customer_id", "version", "full_name", "member_tier", "city", "valid_from", "valid_to", "is_current",
)


def _snapshot(customers: DataFrame) -> DataFrame:
    c = customers.distinct()
    join = mixed_date("join_date") if dict(c.dtypes)["join_date"] == "string" else F.col("join_date")
    return c.select(
        "customer_id",
        "full_name",
        "member_tier",
        F.coalesce("city", F.lit(params.UNKNOWN)).alias("city"),
        join.alias("join_date"),
    )


def customer_history(
    snapshot: DataFrame, as_of: _dt.date, history: DataFrame | None = None, tracked=TRACKED
) -> DataFrame:
    """The history after applying ``snapshot`` (customers as of ``as_of``)."""
    snap = _snapshot(snapshot)
    day = F.lit(as_of)
    if history is None:
        return snap.select(
            "customer_id",
            F.lit(1).alias("version"),
            "full_name",
            "member_tier",
            "city",
            F.coalesce(F.least("join_date", day), day).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    current = history.where(F.col("is_current")).select(*[F.col(c).alias(f"h_{c}") for c in HISTORY_COLUMNS])
    j = current.join(snap, current["h_customer_id"] == snap["customer_id"], "full_outer")
    in_hist = F.col("h_customer_id").isNotNull()
    in_snap = F.col("customer_id").isNotNull()
    changed = in_hist & in_snap & ~F.coalesce(
        F.expr(" AND ".join(f"(h_{c} <=> {c})" for c in tracked)), F.lit(False)
    )
    keep_open = in_hist & (~in_snap | ~changed)
    kept = j.where(keep_open).select(
        F.col("h_customer_id").alias("customer_id"),
        F.col("h_version").alias("version"),
        F.when(in_snap, F.col("full_name")).otherwise(F.col("h_full_name")).alias("full_name"),
        F.col("h_member_tier").alias("member_tier"),
        F.col("h_city").alias("city"),
        F.col("h_valid_from").alias("valid_from"),
        F.col("h_valid_to").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    closing = j.where(changed).select(
        F.col("h_customer_id").alias("customer_id"),
        F.col("h_version").alias("version"),
        F.col("h_full_name").alias("full_name"),
        F.col("h_member_tier").alias("member_tier"),
        F.col("h_city").alias("city"),
        F.col("h_valid_from").alias("valid_from"),
        F.date_sub(day, 1).alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    opening = j.where(changed | ~in_hist).select(
        "customer_id",
        F.when(in_hist, F.col("h_version") + 1).otherwise(F.lit(1)).alias("version"),
        "full_name",
        "member_tier",
        "city",
        F.when(in_hist, day).otherwise(F.coalesce(F.least("join_date", day), day)).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)


def history_of_exports(exports: DataFrame, customers: DataFrame) -> DataFrame:
    """The history over all earlier ``exports`` (entry_id, snapshot_date,
    customer_id, city, member_tier) and then the present ``customers``.

    Of several entries for a customer on one day the last one counts. The
    present list has no date of its own: it is as old as its newest member, and
    later than all exports. One merge runs per export, of which there are few;
    each goes on from the written result of the last.
    """
    day = mixed_date("snapshot_date") if dict(exports.dtypes)["snapshot_date"] == "string" else F.col("snapshot_date")
    entries = (
        exports.withColumn("day", day)
        .where("day IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("day", "customer_id")
        .agg(F.max_by(F.struct("member_tier", "city"), "entry_id").alias("entry"))
    )
    people = customers.groupBy("customer_id").agg(F.min("full_name").alias("full_name"), F.min("join_date").alias("join_date"))
    dated = entries.join(people, "customer_id", "left").select(
        "day", "customer_id", "full_name", "join_date", "entry.member_tier", "entry.city"
    )
    history = None
    days = [r["day"] for r in entries.select("day").distinct().orderBy("day").collect()]
    for as_of in days:
        history = frozen(customer_history(dated.where(F.col("day") == as_of).drop("day"), as_of, history))
    joined = mixed_date("join_date") if dict(customers.dtypes)["join_date"] == "string" else F.col("join_date")
    newest = customers.agg(F.max(joined)).first()[0]
    as_of = max([d for d in (newest, days[-1] + _dt.timedelta(days=1) if days else None) if d], default=params.PERIOD_START)
    return customer_history(customers, as_of, history)
