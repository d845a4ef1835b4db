"""Serving queries on the mart and event-level analytics on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import audience, changes
from adpulse.operators import serving as s
from adpulse.plans.inputs import Inputs
from adpulse.session import new_run_dir
from adpulse.sources.tables import overwrite_partitions, read_partitioned

SLICE_START, SLICE_END = "2026-02-10", "2026-02-16"
SLICE_COLUMNS = ["event_date", "campaign_id", "ad_revenue", "ctr"]
ROAS_START, ROAS_END = "2026-02-15", "2026-02-19"


def mart_slice(spark: SparkSession, root: str) -> DataFrame:
    """Day, campaign, revenue and ctr for 2026-02-10 to 2026-02-16."""
    mart = Inputs(spark, root).mart_between(SLICE_START, SLICE_END)
    return s.mart_slice(mart, SLICE_START, SLICE_END, SLICE_COLUMNS, s.ADHOC_MAX_ROWS)


def roas_top_n(spark: SparkSession, root: str) -> DataFrame:
    """Top ten campaigns by ROAS for 2026-02-15 to 2026-02-19."""
    return s.roas_top_n(Inputs(spark, root).mart_between(ROAS_START, ROAS_END), ROAS_START, ROAS_END, 10)


def payment_fail_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Each day's failed payments by reason."""
    return s.payment_fail_reasons(Inputs(spark, root).raw_payments)


def device_country_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Ad KPIs per day, device and country."""
    return s.device_country_kpi(Inputs(spark, root).raw_ads)


def hourly_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day profile of ad events by type."""
    return s.hourly_event_profile(Inputs(spark, root).raw_ads)


def campaign_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users reached per day and campaign."""
    return s.campaign_daily_reach(Inputs(spark, root).raw_ads)


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per campaign over all days."""
    return s.approx_campaign_reach(Inputs(spark, root).raw_ads)


def approx_payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quantiles of successful payment amounts per campaign."""
    return s.approx_payment_amount_quantiles(Inputs(spark, root).raw_payments)


def payer_cohort_value(spark: SparkSession, root: str) -> DataFrame:
    """What each week's new payers bring in over the following weeks."""
    return s.payer_cohort_value(Inputs(spark, root).raw_payments)


def campaign_user_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's users from first view to payment."""
    inputs = Inputs(spark, root)
    return audience.campaign_user_funnel(inputs.raw_ads, inputs.raw_payments)


def campaign_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns that reach the same users."""
    return audience.campaign_audience_overlap(Inputs(spark, root).raw_ads)


def store_reach(spark: SparkSession, summaries: DataFrame, path: str) -> DataFrame:
    """Stores daily reach summaries under ``path``, replacing only their own days, and
    returns all that are stored."""
    overwrite_partitions(summaries, path, ["event_date"])
    return read_partitioned(spark, path, "campaign_id string, impressions bigint, users binary, event_date date")


def range_reach_run(spark: SparkSession, root: str) -> DataFrame:
    """Users reached by each campaign in the 7 and 28 days that end with every day, from
    stored daily summaries."""
    path = f"{new_run_dir(spark, 'range_reach')}/daily_reach"
    return audience.trailing_reach(store_reach(spark, audience.daily_reach_summaries(Inputs(spark, root).raw_ads), path))


def campaign_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When campaigns' daily revenue or cost moved to a new level."""
    return changes.campaign_level_shifts(Inputs(spark, root).mart)


def day_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What drove each day's change in ad revenue."""
    return changes.day_change_drivers(Inputs(spark, root).raw_ads, new_run_dir(spark, "day_change_drivers"))
