"""Delivery checks and the load decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import ledger as ledger_ops
from adpulse.plans.inputs import Inputs


def landing_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered file's header against the columns its feed requires."""
    return Inputs(spark, root).header_check


def landing_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered field that cannot be loaded, with the reason."""
    inputs = Inputs(spark, root)
    return ledger_ops.row_problems(inputs.landing, inputs.header_check)


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which ad and payment delivery each (file_day, shard) ends up loading."""
    return Inputs(spark, root).ledger


def restated_kpi_days(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's figures moved because files were delivered again."""
    inputs = Inputs(spark, root)
    return ledger_ops.restated_kpi_days(inputs.landing, ledger_ops.delivery_validity(inputs.landing, inputs.header_check))
