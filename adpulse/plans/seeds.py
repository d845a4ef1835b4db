"""The reproducible per-day seed of the daily run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.inputs import Inputs

SEED_MODULUS = 100000


def day_seed(day_text: Column, seed: int | None = None) -> Column:
    """First eight hex digits of SHA-256 of the day's text as an unsigned number,
    modulo 100000; an explicit seed replaces it."""
    if seed is not None:
        return F.lit(seed).cast("bigint")
    return (F.conv(F.substring(F.sha2(day_text, 256), 1, 8), 16, 10).cast("bigint") % SEED_MODULUS).cast("bigint")


def date_seeds(spark: SparkSession, root: str) -> DataFrame:
    """One seed per distinct file_day of the landing batches."""
    days = Inputs(spark, root).landing.batches.select("file_day").distinct()
    return days.select("file_day", day_seed(F.col("file_day")).alias("seed"))
