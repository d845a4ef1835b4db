"""Serving queries over the mart and the insight table, and event-level analytics.

Distinct counts are done in two aggregation steps (distinct keys first, then a
count), so a campaign holding a large share of all events is split across tasks
by user rather than gathered into one; the approximate variants use fixed-size
sketches that merge on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, week_start
from adpulse.functions.numbers import rate_or_zero, ratio_or_null

ADHOC_DEFAULT_ROWS = 1000
ADHOC_MAX_ROWS = 5000

# Logarithm of the reach sketch's size: its standard error is 0.4%, and groups of up to
# some thousand users are counted almost exactly.
REACH_LOG_SIZE = 16
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _in_range(col: str, start: str, end: str):
    return F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def mart_slice(mart: DataFrame, start: str, end: str, columns: list[str], limit: int) -> DataFrame:
    """Chosen columns for an inclusive date range, ordered by day then campaign
    (NULL first), first ``limit`` rows."""
    rows = mart.where(_in_range("event_date", start, end))
    ordered = rows.orderBy(F.col("event_date").asc(), F.col("campaign_id").asc_nulls_first())
    return ordered.select(*columns).limit(limit)


def roas_top_n(mart: DataFrame, start: str, end: str, n: int = 10) -> DataFrame:
    """Top ``n`` campaigns by summed revenue over summed cost in the range; NULL
    ROAS (zero cost) sorts last, ties by campaign id."""
    rows = mart.where(_in_range("event_date", start, end) & F.col("campaign_id").isNotNull())
    per = rows.groupBy("campaign_id").agg(F.sum("ad_revenue").alias("ad_revenue"), F.sum("ad_cost").alias("ad_cost"))
    per = per.withColumn("roas", ratio_or_null(F.col("ad_revenue"), F.col("ad_cost")))
    order = Window.orderBy(F.col("roas").desc_nulls_last(), F.col("campaign_id").asc())
    top = per.orderBy(F.col("roas").desc_nulls_last(), F.col("campaign_id").asc()).limit(n)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "campaign_id", "ad_revenue", "ad_cost", "roas")


def latest_insight(insights: DataFrame) -> DataFrame:
    """The stored insight of the greatest event_date (latest created_at first)."""
    top = insights.orderBy(F.col("event_date").desc(), F.col("created_at").desc()).limit(1)
    return top.select("event_date", "headline", "risk_level", "summary_md")


def risk_level_history(insights: DataFrame) -> DataFrame:
    """Stored days per (week, risk level)."""
    return insights.groupBy(week_start(as_date(F.col("event_date"))).alias("week_start"), "risk_level").agg(
        F.count(F.lit(1)).alias("days")
    )


def payment_fail_reasons(payments: DataFrame) -> DataFrame:
    """Failed payments per (day, fail_reason) and their share of the day's failures."""
    failed = payments.where(F.col("status") == "failed")
    per = failed.groupBy(as_date(F.col("event_date")).alias("event_date"), "fail_reason").agg(
        F.count(F.lit(1)).alias("payments")
    )
    day_total = F.sum("payments").over(Window.partitionBy("event_date"))
    return per.select("event_date", "fail_reason", "payments", (F.col("payments") / day_total).alias("share"))


def device_country_kpi(ads: DataFrame) -> DataFrame:
    """Ad counts, money and ctr per (day, device_os, country) as stored."""
    kind = F.col("event_type")
    agg = ads.groupBy(as_date(F.col("event_date")).alias("event_date"), "device_os", "country").agg(
        F.count_if(kind == "impression").alias("impressions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "conversion").alias("conversions"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("ad_cost"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("ad_revenue"),
    )
    return agg.withColumn("ctr", rate_or_zero(F.col("clicks"), F.col("impressions")))


def hourly_event_profile(ads: DataFrame) -> DataFrame:
    """Ad events per (hour of day, event_type) over all days, with distinct days."""
    rows = ads.where(F.col("event_ts").isNotNull())
    per_day = rows.groupBy(F.hour("event_ts").cast("int").alias("hour"), "event_type", "event_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("hour", "event_type").agg(
        F.sum("n").alias("events"), F.count("event_date").alias("days")
    )


def campaign_daily_reach(ads: DataFrame) -> DataFrame:
    """Impressions, distinct users and impressions per user per (day, campaign)."""
    rows = ads.where((F.col("event_type") == "impression") & F.col("campaign_id").isNotNull())
    per_user = rows.groupBy(as_date(F.col("event_date")).alias("event_date"), "campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_user.groupBy("event_date", "campaign_id").agg(
        F.sum("n").alias("impressions"), F.count("user_id").alias("reach")
    )
    return agg.withColumn("frequency", ratio_or_null(F.col("impressions"), F.col("reach")))


def approx_campaign_reach(ads: DataFrame, log_size: int = REACH_LOG_SIZE) -> DataFrame:
    """Impressions and estimated distinct users per campaign over all days."""
    rows = ads.where(
        (F.col("event_type") == "impression") & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("reach_estimate")
    )


def approx_payment_amount_quantiles(payments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and estimated 50th, 90th and 99th percentile of successful
    amounts per campaign; each estimate is one of the group's amounts."""
    rows = payments.where(
        (F.col("status") == "success") & F.col("amount").isNotNull() & F.col("campaign_id").isNotNull()
    )
    agg = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("campaign_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def payer_cohort_value(payments: DataFrame) -> DataFrame:
    """Successful payments by the week in which their user first paid.

    Per cohort and week since: how many of its payers paid, how much, and what a payer
    of the cohort has brought in so far. Weeks start on Monday; rows without a user are
    left out. Rows are summed per user and week first, so each window spans only the
    weeks of one user or one cohort.
    """
    paid = payments.where((F.col("status") == "success") & F.col("user_id").isNotNull())
    weekly = paid.groupBy("user_id", week_start(as_date(F.col("event_date"))).alias("week")).agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    )
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    weeks = weekly.withColumn("cohort_week", cohort).groupBy(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_payers"), F.sum("amount").alias("pay_amount"))
    so_far = Window.partitionBy("cohort_week").orderBy("weeks_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every payer of a cohort paid in its week 0.
    payers = F.first("active_payers").over(so_far)
    return weeks.select(
        "cohort_week", "weeks_since", payers.alias("cohort_payers"), "active_payers", "pay_amount",
        (F.sum("pay_amount").over(so_far) / payers).alias("value_to_date"),
    )
