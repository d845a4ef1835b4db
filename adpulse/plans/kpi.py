"""The KPI mart and its roll-ups, computed from the loaded raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import mart as mart_ops
from adpulse.plans.inputs import Inputs

PERIOD_START, PERIOD_END = "2026-02-01", "2026-02-28"


def ad_daily_agg(spark: SparkSession, root: str) -> DataFrame:
    """Ad counts and money per day and campaign."""
    return Inputs(spark, root).ad_agg.drop("rows")


def payment_daily_agg(spark: SparkSession, root: str) -> DataFrame:
    """Payment counts and successful amount per day and campaign."""
    return Inputs(spark, root).pay_agg


def join_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ad and payment aggregates joined on day and campaign, zero-filled."""
    inputs = Inputs(spark, root)
    return mart_ops.join_daily(inputs.ad_agg.drop("rows"), inputs.pay_agg)


def kpi_rates(spark: SparkSession, root: str) -> DataFrame:
    """The three rates of every joined day and campaign row."""
    return join_daily_rates(Inputs(spark, root)).select("event_date", "campaign_id", "ctr", "cvr", "payment_success_rate")


def join_daily_rates(inputs: Inputs) -> DataFrame:
    return mart_ops.kpi_rates(mart_ops.join_daily(inputs.ad_agg.drop("rows"), inputs.pay_agg))


def daily_campaign_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The KPI mart: one row per day and campaign."""
    return Inputs(spark, root).mart


def hourly_campaign_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The KPI mart by the hour, for watching campaigns within the day."""
    inputs = Inputs(spark, root)
    return mart_ops.hourly_campaign_kpi(inputs.raw_ads, inputs.raw_payments)


def weekly_campaign_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The mart rolled up to weeks per campaign."""
    return mart_ops.weekly_campaign_kpi(Inputs(spark, root).mart)


def campaign_period_summary(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per campaign totals, ROAS and failure rate over February 2026."""
    return mart_ops.campaign_period_summary(Inputs(spark, root).mart_between(start, end), start, end)
