"""Keeps the raw tables, the mart and running aggregates current as deliveries arrive.

The stream hands out stretches of the landing table in arrival order (see
:mod:`adpulse.streaming.arrivals`); the deliveries of each go through
:class:`DeliveryLoader` in ``foreachBatch``. Spark's checkpoint records which stretches
were processed, and the loader's own state records which deliveries were taken in, so a
restart neither skips nor double-loads a delivery. A delivery that replaces an earlier
one takes its place in the next ledger version, and the running aggregates are sums of
per-delivery partials, so late files update their own day however late they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.loader import DeliveryLoader
from adpulse.sources.landing import Landing
from adpulse.sources.tables import Store
from adpulse.streaming import arrivals


def run_delivery_stream(spark: SparkSession, landing: Landing | Callable[[], Landing], store: Store, days: int = 1) -> DeliveryLoader:
    """Takes in every delivery that has arrived, ``days`` days of arrival per micro-batch,
    and stops.

    ``landing`` supplies the deliveries and their rows. Give a function that reads them
    where rows may land after the start; it is called for every micro-batch. The checkpoint
    lives in the store, so calling this again resumes where it stopped. A delivery that is
    listed late, under an earlier arrival time, is taken in with the next micro-batch.
    """
    loader = DeliveryLoader(spark, store)
    current = landing if callable(landing) else lambda: landing
    spark.dataSource.register(arrivals.ArrivalSource)
    marks = arrivals.arrival_marks(current().batches, days)
    if not marks:
        return loader

    def take_in(stretch: DataFrame, _: int) -> None:
        for row in stretch.collect():
            tables = current()
            loader.apply(tables, tables.batches.where(arrivals.up_to(row["until_time"], row["until_id"])))

    query = (
        spark.readStream.format(arrivals.FORMAT).option("marks", json.dumps(marks)).load()
        .writeStream.foreachBatch(take_in)
        .option("checkpointLocation", store.path("checkpoints", "arrivals"))
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return loader


def payment_fail_rate(loader: DeliveryLoader) -> DataFrame:
    """Running failure rate per (day, campaign) from the per-delivery partials."""
    agg = loader.partial("payment").groupBy("event_date", "campaign_id").agg(
        F.sum("payments_total").alias("payments_total"), F.sum("payments_failed").alias("payments_failed")
    )
    return agg.withColumn("fail_rate", F.col("payments_failed") / F.col("payments_total"))


def hourly_event_counts(loader: DeliveryLoader) -> DataFrame:
    """Ad events per event-time hour and type from the per-delivery partials."""
    return loader.partial("hourly").groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))
