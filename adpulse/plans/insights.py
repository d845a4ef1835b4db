"""Headlines, risk labels and the stored insight rows from written summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import insights as ins
from adpulse.plans.inputs import Inputs


def _summaries(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).table("insight_summaries")


def insight_headline(spark: SparkSession, root: str) -> DataFrame:
    """Headline of every written summary."""
    return ins.insight_headline(_summaries(spark, root))


def insight_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk level of every written summary."""
    return ins.insight_risk(_summaries(spark, root))
