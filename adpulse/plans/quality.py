"""Daily data-quality checks and landing-zone diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.dates import day_span
from adpulse.operators import quality as q
from adpulse.plans.inputs import Inputs


def _days(inputs: Inputs) -> DataFrame:
    return day_span(inputs.mart.select("event_date"))


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw ad, raw payment and mart rows per calendar day."""
    return dq_score(spark, root).select("event_date", "ad_rows", "payment_rows", "mart_rows")


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Mart keys held by more than one row, per calendar day."""
    i = Inputs(spark, root)
    return q.dq_duplicate_keys(i.mart, _days(i))


def dq_fail_rate(spark: SparkSession, root: str) -> DataFrame:
    """Pooled payment failure rate per calendar day."""
    i = Inputs(spark, root)
    return q.dq_fail_rate(i.mart, _days(i))


def dq_score(spark: SparkSession, root: str) -> DataFrame:
    """All checks and the 0-100 score per calendar day."""
    i = Inputs(spark, root)
    return q.dq_checks_from_aggregates(i.ad_agg, i.pay_agg, i.mart)


def dq_report(spark: SparkSession, root: str) -> DataFrame:
    """A Markdown quality report per calendar day."""
    return q.dq_report(dq_score(spark, root))


def repeated_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated data rows inside each delivered file."""
    l = Inputs(spark, root).landing
    return q.repeated_landing_rows(l.batches, l.ad_rows, l.payment_rows)


def order_id_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Order ids found in more than one loaded payment row."""
    return q.order_id_repeats(Inputs(spark, root).raw_payments)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived more than a day after their files were due."""
    return q.late_deliveries(Inputs(spark, root).landing.batches)


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once, with first and last delivery."""
    l = Inputs(spark, root).landing
    return q.redelivered_files(l.batches, l.ad_rows, l.payment_rows)
