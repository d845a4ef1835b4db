"""The day-by-campaign KPI mart and its roll-ups.

Each feed is aggregated on its own first (partial aggregation on the map side,
so a hot campaign shrinks to one row per task before the shuffle), and only the
small aggregates are joined. Both aggregates are hash-partitioned on the join
keys, so the full outer join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.dates import as_date, hour_start, week_start
from adpulse.functions.numbers import rate_or_zero, ratio_or_null

KEYS = ["event_date", "campaign_id"]
HOUR_KEYS = ["event_date", "event_hour", "campaign_id"]


def _groups(rows: DataFrame, by_hour: bool) -> GroupedData:
    hour = [hour_start(F.col("event_ts")).alias("event_hour")] if by_hour else []
    return rows.groupBy(as_date(F.col("event_date")).alias("event_date"), *hour, "campaign_id")


def ad_daily_agg(ads: DataFrame, with_rows: bool = False, by_hour: bool = False) -> DataFrame:
    """Per (day, campaign as stored): exact-label counts and sums of cost and
    revenue over all rows, NULLs skipped. ``with_rows`` adds the group's row
    count, so per-day row counts need no second pass over the rows. ``by_hour``
    groups by the hour of the event time as well."""
    kind = F.col("event_type")
    extra = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    return _groups(ads, by_hour).agg(
        F.count_if(kind == "impression").alias("impressions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "conversion").alias("conversions"),
        F.sum("cost").alias("ad_cost"),
        F.sum("revenue").alias("ad_revenue"),
        *extra,
    )


def payment_daily_agg(payments: DataFrame, by_hour: bool = False) -> DataFrame:
    """Per (day, campaign as stored): all, 'success' and 'failed' rows and the
    amount of successful rows; other statuses count in the total only."""
    status = F.col("status")
    return _groups(payments, by_hour).agg(
        F.count(F.lit(1)).alias("payments_total"),
        F.count_if(status == "success").alias("payments_success"),
        F.count_if(status == "failed").alias("payments_failed"),
        F.sum(F.when(status == "success", F.col("amount")).otherwise(F.lit(0.0))).alias("pay_amount_success"),
    )


def join_daily(ad_agg: DataFrame, pay_agg: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Full outer join on ``keys`` with plain equality, so NULL campaigns of
    the two feeds stay apart; missing or NULL measures become 0."""
    joined = ad_agg.join(pay_agg, keys, "full")
    filled = []
    for m in schemas.MEASURES:
        zero = F.lit(0.0) if m in schemas.MONEY_MEASURES else F.lit(0).cast("bigint")
        filled.append(F.coalesce(F.col(m), zero).alias(m))
    return joined.select(*keys, *filled)


def kpi_rates(joined: DataFrame) -> DataFrame:
    """Adds ctr, cvr and payment_success_rate, each 0 when its denominator is 0."""
    return joined.select(
        "*",
        rate_or_zero(F.col("clicks"), F.col("impressions")).alias("ctr"),
        rate_or_zero(F.col("conversions"), F.col("clicks")).alias("cvr"),
        rate_or_zero(F.col("payments_success"), F.col("payments_total")).alias("payment_success_rate"),
    )


def daily_campaign_kpi(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """The KPI mart, one row per joined (day, campaign), 14 columns in mart order."""
    return mart_from_aggregates(ad_daily_agg(ads), payment_daily_agg(payments))


def mart_from_aggregates(ad_agg: DataFrame, pay_agg: DataFrame) -> DataFrame:
    """The KPI mart from the two per-(day, campaign) aggregates."""
    return kpi_rates(join_daily(ad_agg, pay_agg)).select(*schemas.MART_COLUMNS)


def hourly_campaign_kpi(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """The KPI mart by the hour. The day is the stored one, whatever the event time
    says; rows without an event time are under a NULL hour, each feed's by themselves."""
    joined = join_daily(ad_daily_agg(ads, by_hour=True), payment_daily_agg(payments, by_hour=True), HOUR_KEYS)
    return kpi_rates(joined).select(*HOUR_KEYS, *[c for c in schemas.MART_COLUMNS if c not in KEYS])


def weekly_campaign_kpi(mart: DataFrame) -> DataFrame:
    """Mart rows rolled up to (Monday, campaign); rates from the weekly sums."""
    sums = ["impressions", "clicks", "conversions", "ad_cost", "ad_revenue", "payments_total", "payments_failed"]
    weekly = mart.groupBy(week_start(F.col("event_date")).alias("week_start"), "campaign_id").agg(
        F.count_distinct("event_date").alias("days"),
        *[F.sum(c).alias(c) for c in sums],
        F.sum("payments_success").alias("_success"),
    )
    return weekly.select(
        "week_start", "campaign_id", "days", *sums,
        rate_or_zero(F.col("clicks"), F.col("impressions")).alias("ctr"),
        rate_or_zero(F.col("conversions"), F.col("clicks")).alias("cvr"),
        rate_or_zero(F.col("_success"), F.col("payments_total")).alias("payment_success_rate"),
    )


def campaign_period_summary(mart: DataFrame, start: str, end: str) -> DataFrame:
    """Per campaign over [start, end]: active days, sums, ROAS and failure rate
    (NULL when their denominators are 0); NULL campaigns are left out."""
    rows = mart.where(F.col("event_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))) & F.col("campaign_id").isNotNull())
    sums = ["ad_cost", "ad_revenue", "clicks", "conversions", "payments_total", "payments_failed"]
    agg = rows.groupBy("campaign_id").agg(
        F.count_distinct("event_date").alias("active_days"), *[F.sum(c).alias(c) for c in sums]
    )
    return agg.select(
        "campaign_id", "active_days", *sums,
        ratio_or_null(F.col("ad_revenue"), F.col("ad_cost")).alias("roas"),
        ratio_or_null(F.col("payments_failed"), F.col("payments_total")).alias("fail_rate"),
    )


def mart_raw_reconciliation(ads: DataFrame, payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Per day found in any input: raw and mart totals of clicks, ad revenue and
    payments, and whether they balance (revenue within 1e-9 relative)."""
    raw_ads = ads.groupBy(as_date(F.col("event_date")).alias("event_date")).agg(
        F.count_if(F.col("event_type") == "click").alias("raw_clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("raw_ad_revenue"),
    )
    raw_pay = payments.groupBy(as_date(F.col("event_date")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("raw_payments")
    )
    marts = mart.groupBy("event_date").agg(
        F.sum("clicks").alias("mart_clicks"),
        F.sum("ad_revenue").alias("mart_ad_revenue"),
        F.sum("payments_total").alias("mart_payments"),
    )
    out = raw_ads.join(raw_pay, "event_date", "full").join(marts, "event_date", "full")
    z = lambda c, zero: F.coalesce(F.col(c), zero)
    out = out.select(
        "event_date",
        z("raw_clicks", F.lit(0).cast("bigint")).alias("raw_clicks"),
        z("mart_clicks", F.lit(0).cast("bigint")).alias("mart_clicks"),
        z("raw_ad_revenue", F.lit(0.0)).alias("raw_ad_revenue"),
        z("mart_ad_revenue", F.lit(0.0)).alias("mart_ad_revenue"),
        z("raw_payments", F.lit(0).cast("bigint")).alias("raw_payments"),
        z("mart_payments", F.lit(0).cast("bigint")).alias("mart_payments"),
    )
    a, b = F.col("raw_ad_revenue"), F.col("mart_ad_revenue")
    revenue_ok = ((a == 0) & (b == 0)) | (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    balanced = (F.col("raw_clicks") == F.col("mart_clicks")) & (F.col("raw_payments") == F.col("mart_payments")) & revenue_ok
    return out.withColumn("balanced", balanced)
