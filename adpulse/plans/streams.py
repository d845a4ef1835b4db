"""Streaming jobs over the landing tables, each run until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.inputs import Inputs
from adpulse.plans.loader import DeliveryLoader
from adpulse.plans.runs import fresh_store, unit_row_counts
from adpulse.streaming import deliveries as d


# Days of arrival that one micro-batch takes in when the whole history is streamed.
HISTORY_DAYS = 90


def _run(spark: SparkSession, root: str, name: str) -> DeliveryLoader:
    return d.run_delivery_stream(spark, lambda: Inputs(spark, root).landing, fresh_store(spark, name), HISTORY_DAYS)


def streaming_raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables kept current from the delivery stream; the decision per unit."""
    return unit_row_counts(_run(spark, root, "streaming_raw_append"))


def streaming_campaign_kpi(spark: SparkSession, root: str) -> DataFrame:
    """The KPI mart kept current from the delivery stream."""
    return _run(spark, root, "streaming_campaign_kpi").mart()


def streaming_payment_fail_rate(spark: SparkSession, root: str) -> DataFrame:
    """Running payment failure rate per day and campaign."""
    return d.payment_fail_rate(_run(spark, root, "streaming_payment_fail_rate"))


def streaming_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ad events per event-time hour and type, late rows included."""
    return d.hourly_event_counts(_run(spark, root, "streaming_hourly_event_counts"))
