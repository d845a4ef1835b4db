"""Daily totals and their comparison with the day before and the trailing week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import insights as ins
from adpulse.operators import trends as t
from adpulse.plans.inputs import Inputs


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return t.daily_totals(Inputs(spark, root).mart)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day: summed measures and plain means of the rates."""
    return _totals(spark, root)


def previous_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: six metrics of the calendar day before."""
    return t.previous_day(_totals(spark, root))


def trailing_7d_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per day: means of six metrics over the seven calendar days before."""
    return t.trailing_avg(_totals(spark, root))


def kpi_change(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the six percentage changes and their labels."""
    out = t.kpi_change(t.comparison_context(_totals(spark, root)))
    cols = []
    for name, _, _ in t.CHANGES:
        cols += [f"{name}_pct", name]
    return out.select("event_date", *cols)


def insight_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One text brief per day for the summary writer."""
    return ins.insight_prompts(t.kpi_change(t.comparison_context(_totals(spark, root))))


def campaign_day_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's day against its own previous day and trailing week."""
    return t.campaign_day_vs_prior(Inputs(spark, root).mart)


def campaign_revenue_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five campaigns with the most ad revenue each day."""
    return t.campaign_revenue_rank_daily(Inputs(spark, root).mart)


def campaign_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Campaign days with a revenue drop or a failure spike against their own week."""
    return t.campaign_anomaly_flags(Inputs(spark, root).mart)
