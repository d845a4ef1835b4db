"""The landing zone: one row per delivered file and one row per delivered data row.

A delivery is a ``landing_batches`` row. Its data rows sit in the feed's table
(``ad_events`` or ``payment_events``) with its ``batch_id``, every field as the
text delivered, already placed under the header name it came with; a column the
header lacks is NULL throughout that file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas


@dataclass(frozen=True)
class Landing:
    """The three landing tables."""

    batches: DataFrame
    ad_rows: DataFrame
    payment_rows: DataFrame

    def rows(self, feed: str) -> DataFrame:
        return self.ad_rows if feed == schemas.AD_FEED else self.payment_rows


def only_batches(landing: Landing, batches: DataFrame) -> Landing:
    """The given deliveries with their data rows. Their range of ids reaches the scan
    as plain values, so files and row groups of other deliveries are not read."""
    low, high = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    own = F.col("batch_id").between(F.lit(low), F.lit(high))
    pick = lambda rows: rows.where(own).join(batches.select("batch_id"), "batch_id", "left_semi")
    return Landing(batches, pick(landing.ad_rows), pick(landing.payment_rows))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str) -> Landing:
    """The landing tables under ``root``."""
    return Landing(
        batches=read_table(spark, root, "landing_batches"),
        ad_rows=read_table(spark, root, schemas.AD_FEED),
        payment_rows=read_table(spark, root, schemas.PAYMENT_FEED),
    )
