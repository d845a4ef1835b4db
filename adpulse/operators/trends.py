"""Day-over-day and trailing-week comparisons.

Comparison days are calendar offsets, never "the previous row": a day's
previous day is d - 1 and its week is d - 7 .. d - 1, and days without data are
skipped. The daily series is small (one row per day), but instead of an
unpartitioned window the offsets are produced as rows and joined back, so the
work stays spread over partitions whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.numbers import pct_change, pct_label

# The six daily metrics compared with the day before and the trailing week.
COMPARED = ["ad_revenue", "ad_cost", "payments_failed", "payment_success_rate", "clicks", "conversions"]
WINDOW_DAYS = 7


def daily_totals(mart: DataFrame) -> DataFrame:
    """Per day with mart rows: sums of the nine measures and plain means of the
    three rates, every mart row weighing one."""
    sums = {m: F.sum(m).alias(m) for m in schemas.MEASURES}
    means = {r: F.avg(r).alias(r) for r in schemas.RATES}
    order = [c for c in schemas.MART_COLUMNS if c != "campaign_id"]
    agg = mart.groupBy("event_date").agg(*sums.values(), *means.values())
    return agg.select(*order)


def previous_day(totals: DataFrame) -> DataFrame:
    """Per day: the six metrics of the calendar day before, NULL when it has no row."""
    shifted = totals.select(
        F.date_add("event_date", 1).alias("event_date"),
        *[F.col(c).alias(f"yday_{c}") for c in COMPARED],
    )
    return totals.select("event_date", F.date_sub("event_date", 1).alias("yday_date")).join(
        shifted, "event_date", "left"
    )


def trailing_avg(totals: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per day: mean of the six metrics over the ``days`` calendar days before it,
    over the days that exist; all NULL when none does."""
    spread = totals.select(
        F.explode(F.sequence(F.lit(1), F.lit(days))).alias("k"), *[F.col(c) for c in COMPARED], "event_date"
    ).select(F.date_add("event_date", F.col("k")).alias("event_date"), *COMPARED)
    window = spread.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("w7_days"), *[F.avg(F.col(c).cast("double")).alias(f"w7_{c}") for c in COMPARED]
    )
    base = totals.select(
        "event_date",
        F.date_sub("event_date", days).alias("w7_start"),
        F.date_sub("event_date", 1).alias("w7_end"),
    )
    out = base.join(window, "event_date", "left")
    return out.select(
        "event_date", "w7_start", "w7_end",
        F.coalesce("w7_days", F.lit(0).cast("bigint")).alias("w7_days"),
        *[f"w7_{c}" for c in COMPARED],
    )


def comparison_context(totals: DataFrame) -> DataFrame:
    """Daily totals with the previous-day and trailing-week columns beside them."""
    return totals.join(previous_day(totals), "event_date").join(trailing_avg(totals), "event_date")


# (label column, current metric, base column) of the six changes.
CHANGES = [
    ("revenue_vs_yday", "ad_revenue", "yday_ad_revenue"),
    ("cost_vs_yday", "ad_cost", "yday_ad_cost"),
    ("failed_vs_yday", "payments_failed", "yday_payments_failed"),
    ("success_rate_vs_yday", "payment_success_rate", "yday_payment_success_rate"),
    ("revenue_vs_w7", "ad_revenue", "w7_ad_revenue"),
    ("failed_vs_w7", "payments_failed", "w7_payments_failed"),
]


def kpi_change(context: DataFrame) -> DataFrame:
    """Adds each change as a number (``<name>_pct``) and a two-decimal label."""
    cols = []
    for name, current, base in CHANGES:
        number = pct_change(F.col(current), F.col(base))
        cols += [number.alias(f"{name}_pct"), pct_label(number).alias(name)]
    return context.select("*", *cols)


def campaign_day_vs_prior(mart: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each campaign's day against its own previous day and trailing week.

    The frame is a range over the day number inside each campaign, so a missing
    day is skipped rather than bridged; each campaign holds one row per day, so
    no partition grows with the event volume.
    """
    rows = mart.where(F.col("campaign_id").isNotNull()).select(
        "event_date", "campaign_id", "ad_revenue", "payments_failed", F.unix_date("event_date").alias("_d")
    )
    by_day = Window.partitionBy("campaign_id").orderBy("_d")
    yday = F.max("ad_revenue").over(by_day.rangeBetween(-1, -1))
    week = by_day.rangeBetween(-days, -1)
    out = rows.select(
        "event_date", "campaign_id", "ad_revenue",
        yday.alias("yday_ad_revenue"),
        F.avg("ad_revenue").over(week).alias("w7_ad_revenue"),
        "payments_failed",
        F.avg(F.col("payments_failed").cast("double")).over(week).alias("w7_payments_failed"),
    )
    return out.select(
        "event_date", "campaign_id", "ad_revenue", "yday_ad_revenue", "w7_ad_revenue",
        pct_change(F.col("ad_revenue"), F.col("yday_ad_revenue")).alias("revenue_vs_yday_pct"),
        pct_change(F.col("ad_revenue"), F.col("w7_ad_revenue")).alias("revenue_vs_w7_pct"),
        "payments_failed", "w7_payments_failed",
        pct_change(F.col("payments_failed"), F.col("w7_payments_failed")).alias("failed_vs_w7_pct"),
    )


def campaign_revenue_rank_daily(mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` campaigns with the most ad revenue each day, ties by campaign id."""
    by_day = Window.partitionBy("event_date").orderBy(F.col("ad_revenue").desc(), F.col("campaign_id").asc())
    ranked = mart.where(F.col("campaign_id").isNotNull()).select(
        "event_date", F.row_number().over(by_day).alias("rank"), "campaign_id", "ad_revenue", "ad_cost", "ctr"
    )
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


# A revenue drop: on a day with MIN_CONVERSIONS or more, ad revenue is at most
# REVENUE_DROP_SHARE of the day's conversions times the trailing week's revenue per
# conversion. A failure spike: a binomial z-score of at least FAIL_Z against the trailing
# week's pooled failure rate, which is taken as MIN_FAIL_RATE at least. After a week in
# which every payment failed nothing can be a spike, and the z-score is NULL.
MIN_CONVERSIONS = 5
REVENUE_DROP_SHARE = 0.5
FAIL_Z = 3.0
MIN_FAIL_RATE = 0.01


def campaign_anomaly_flags(mart: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Campaign days whose revenue per conversion collapsed or whose payment
    failures spiked against the campaign's own trailing week (missing days
    skipped). Each campaign holds one row per day, so the range frames stay
    small whatever the event volume."""
    rows = mart.where(F.col("campaign_id").isNotNull()).select(
        "event_date", "campaign_id", "conversions", "ad_revenue", "payments_total", "payments_failed",
        F.unix_date("event_date").alias("_d"),
    )
    week = Window.partitionBy("campaign_id").orderBy("_d").rangeBetween(-days, -1)
    per_conversion = F.try_divide(F.sum("ad_revenue").over(week), F.sum("conversions").over(week).cast("double"))
    w7_rate = F.try_divide(F.sum("payments_failed").over(week).cast("double"), F.sum("payments_total").over(week).cast("double"))
    out = rows.select(
        "event_date", "campaign_id", "conversions", "ad_revenue",
        (F.col("conversions") * per_conversion).alias("expected_revenue"),
        "payments_total", "payments_failed", w7_rate.alias("w7_fail_rate"),
    )
    p = F.greatest(F.col("w7_fail_rate"), F.lit(MIN_FAIL_RATE))
    n = F.col("payments_total").cast("double")
    z = F.try_divide(F.col("payments_failed") - n * p, F.sqrt(n * p * (1 - p)))
    out = out.withColumn("fail_z", F.when(F.col("w7_fail_rate").isNotNull() & (n > 0), z))
    drop = (
        (F.col("conversions") >= MIN_CONVERSIONS)
        & (F.col("expected_revenue") > 0)
        & (F.col("ad_revenue") <= F.col("expected_revenue") * REVENUE_DROP_SHARE)
    )
    spike = F.col("fail_z") >= FAIL_Z
    flagged = out.select("*", F.coalesce(drop, F.lit(False)).alias("revenue_drop"), F.coalesce(spike, F.lit(False)).alias("fail_spike"))
    return flagged.where(F.col("revenue_drop") | F.col("fail_spike"))
