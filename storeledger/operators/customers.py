"""Member reports: repeat behaviour, tiers, segments and age groups.

Members are customers of the customer dimension with sales lines; guests
and ids unknown to the customer table are not members. Each member's
baskets, spend and profit come from one two-level aggregation (lines to
baskets, baskets to members), so a customer holding many lines is reduced by
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger import params
from storeledger.functions.numeric import pct, ratio, round_ratio
from storeledger.operators.common import money_sum, share_of_total, top_n
from storeledger.operators.questions import customer_baskets


def member_stats(baskets: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per member: baskets, spend, profit and the dimension attributes."""
    attrs = dim_customer.select("customer_id", "full_name", "city", "member_tier", "age_group")
    return customer_baskets(baskets).join(attrs, "customer_id")


def customer_metrics(members: DataFrame) -> DataFrame:
    """Per buying member: baskets, spend and profit with city, tier and age group."""
    return members.select("customer_id", "city", "member_tier", "age_group", "baskets", "spend", "profit")


def guest_share(baskets: DataFrame) -> DataFrame:
    """Revenue of baskets without a known member and its share of all revenue."""
    agg = baskets.agg(
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("revenue"))), F.lit(0))
        .cast("decimal(24,2)")
        .alias("guest_revenue"),
        money_sum("revenue").alias("total_revenue"),
    )
    return agg.select("guest_revenue", "total_revenue", pct("guest_revenue", "total_revenue").alias("guest_share_pct"))


def member_kpis(members: DataFrame) -> DataFrame:
    """Active members, repeat rate, mean spend and mean baskets."""
    agg = members.agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.count_if(F.col("baskets") > 1).alias("_repeat"),
        F.avg(F.col("spend").cast("double")).alias("mean_spend"),
        F.avg(F.col("baskets").cast("double")).alias("mean_baskets"),
    )
    return agg.select("members", pct("_repeat", "members").alias("repeat_rate_pct"), "mean_spend", "mean_baskets")


def _bins(spark, labels) -> DataFrame:
    """A literal frame of (label, position) rows."""
    rows = F.array(*[F.struct(F.lit(lab).alias("bin"), F.lit(i + 1).alias("position")) for i, lab in enumerate(labels)])
    return spark.range(1).select(F.inline(rows))


def frequency_histogram(members: DataFrame) -> DataFrame:
    """Members by basket count 1, 2, 3, 4, 5+; always five rows."""
    top = len(params.FREQUENCY_BINS)
    counted = members.groupBy(F.least(F.col("baskets"), F.lit(top)).cast("int").alias("position")).agg(
        F.count(F.lit(1)).cast("long").alias("members")
    )
    bins = _bins(members.sparkSession, params.FREQUENCY_BINS)
    return (
        bins.join(counted, "position", "left")
        .select("bin", F.col("position").cast("int"), F.coalesce("members", F.lit(0)).cast("long").alias("members"))
        .orderBy("position")
    )


def repeat_vs_once(members: DataFrame) -> DataFrame:
    """Once against repeat members: count, mean spend, mean profit, spend ratio."""
    once = F.col("baskets") == 1
    rep = F.col("baskets") > 1
    agg = members.agg(
        F.count_if(once).cast("long").alias("_n1"),
        F.avg(F.when(once, F.col("spend").cast("double"))).alias("_s1"),
        F.avg(F.when(once, F.col("profit").cast("double"))).alias("_p1"),
        F.count_if(rep).cast("long").alias("_n2"),
        F.avg(F.when(rep, F.col("spend").cast("double"))).alias("_s2"),
        F.avg(F.when(rep, F.col("profit").cast("double"))).alias("_p2"),
    )
    rows = agg.selectExpr(
        "stack(2, 'Once', _n1, _s1, _p1, 'Repeat', _n2, _s2, _p2) as (group_name, members, mean_spend, mean_profit)",
        "try_divide(_s2, _s1) as spend_ratio",
    )
    return rows.select("group_name", "members", "mean_spend", "mean_profit", "spend_ratio")


def tier_comparison(members: DataFrame, tiers=params.TIER_ORDER) -> DataFrame:
    """Per tier in display order: members, revenue, means and repeat rate."""
    g = members.groupBy("member_tier").agg(
        F.count(F.lit(1)).cast("long").alias("_members"),
        money_sum("spend").alias("revenue"),
        F.avg(F.col("spend").cast("double")).alias("mean_spend"),
        F.avg(F.col("baskets").cast("double")).alias("mean_baskets"),
        F.count_if(F.col("baskets") > 1).alias("_repeat"),
    )
    order = _bins(members.sparkSession, tiers).withColumnRenamed("bin", "member_tier")
    return (
        order.join(g, "member_tier", "left")
        .select(
            "member_tier",
            F.col("position").cast("int"),
            F.coalesce("_members", F.lit(0)).cast("long").alias("members"),
            "revenue",
            "mean_spend",
            "mean_baskets",
            pct("_repeat", "_members").alias("repeat_pct"),
        )
        .orderBy("position")
    )


def segment(big: float = params.BIG_SPENDER):
    """Segment of a member, the first rule that holds."""
    big_spend = F.col("spend") >= F.lit(big)
    return (
        F.when((F.col("baskets") >= 4) & big_spend, "Champion")
        .when(F.col("baskets") >= 2, "Loyal")
        .when(big_spend, "Big spender")
        .otherwise("Occasional")
    )


def customer_segments(members: DataFrame, big: float = params.BIG_SPENDER) -> DataFrame:
    """Members per segment with revenue and share of member revenue."""
    g = members.groupBy(segment(big).alias("segment")).agg(
        F.count(F.lit(1)).cast("long").alias("members"), money_sum("spend").alias("revenue")
    )
    return g.select("segment", "members", "revenue", share_of_total("revenue").alias("share_pct")).orderBy(
        F.col("revenue").desc(), "segment"
    )


def age_group_share(members: DataFrame) -> DataFrame:
    """Members and revenue per age group with the share of member revenue."""
    g = members.groupBy("age_group").agg(
        F.count(F.lit(1)).cast("long").alias("members"), money_sum("spend").alias("revenue")
    )
    return g.select("age_group", "members", "revenue", share_of_total("revenue").alias("share_pct")).orderBy(
        "age_group"
    )


def top_members(members: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders by masked member code, without names."""
    order = [F.col("spend").desc(), F.col("customer_id").asc()]
    return top_n(members, n, order).select(
        "rank",
        F.format_string("CUST-%05d", F.col("customer_id")).alias("member_code"),
        "city",
        "member_tier",
        "baskets",
        "spend",
    )


def segment_value_share(members: DataFrame) -> DataFrame:
    """Spend per member and share of member revenue, per tier and per age group."""
    parts = []
    for dimension, col in (("tier", "member_tier"), ("age_group", "age_group")):
        g = members.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).cast("long").alias("members"), money_sum("spend").alias("revenue")
        )
        parts.append(
            g.select(
                F.lit(dimension).alias("dimension"),
                "value",
                "members",
                "revenue",
                ratio("revenue", "members").alias("spend_per_member"),
                share_of_total("revenue").alias("share_pct"),
            )
        )
    return parts[0].unionByName(parts[1])


def whatif_repeat_uplift(members: DataFrame, points: float = params.REPEAT_UPLIFT_POINTS) -> DataFrame:
    """Profit gained if ``points`` more percent of members became repeat buyers."""
    once = F.col("baskets") == 1
    rep = F.col("baskets") > 1
    agg = members.agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.count_if(once).cast("long").alias("_once"),
        F.avg(F.when(once, F.col("profit").cast("double"))).alias("_p1"),
        F.avg(F.when(rep, F.col("profit").cast("double"))).alias("_p2"),
    )
    converted = F.least(round_ratio(F.col("members") * F.lit(int(points * 100)), F.lit(10000), 0), F.col("_once"))
    gap = F.col("_p2") - F.col("_p1")
    return agg.select(
        "members",
        converted.cast("long").alias("converted"),
        gap.alias("profit_gap"),
        (converted.cast("double") * gap).alias("profit_gain"),
    )

