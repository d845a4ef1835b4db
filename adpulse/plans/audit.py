"""Audit of the query log of model-written SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import audit as a
from adpulse.plans.inputs import Inputs


def _log(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).table("query_log")


def _policy(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).table("table_policy")


def sql_extract(spark: SparkSession, root: str) -> DataFrame:
    """The SQL statement of each logged answer and its normal form."""
    return a.sql_extract(_log(spark, root)).select("query_id", "sql", "normal")


def sql_policy_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or refused by the serving policy, with the first failing rule."""
    return a.sql_policy_audit(_log(spark, root), _policy(spark, root)).select("query_id", "accepted", "reason", "table_name")


def sql_policy_audit_strict(spark: SparkSession, root: str) -> DataFrame:
    """The serving policy plus the comment, comma-join and multiple-FROM rules."""
    return a.sql_policy_audit(_log(spark, root), _policy(spark, root), strict=True).select(
        "query_id", "accepted", "reason", "table_name"
    )


def sql_column_audit(spark: SparkSession, root: str) -> DataFrame:
    """Select-list words that are not columns of the statement's table."""
    return a.sql_column_audit(a.sql_extract(_log(spark, root)), _policy(spark, root))


def sql_limit_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Each statement with the default limit added or an oversized limit lowered."""
    return a.sql_limit_rewrite(a.sql_extract(_log(spark, root))).select("query_id", "safe_sql")


def audit_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Logged answers per strict-policy reason."""
    return a.audit_reason_summary(a.sql_policy_audit(_log(spark, root), _policy(spark, root), strict=True))


def audit_verdicts(log: DataFrame, policy: DataFrame) -> DataFrame:
    """One verdict row per logged answer under both policies, with the capped SQL."""
    accepted = F.col("strict_reason").isNull()
    return a.sql_limit_rewrite(a.policy_verdicts(log, policy)).select(
        "query_id", accepted.alias("accepted"), F.col("strict_reason").alias("reason"),
        F.coalesce("lenient_reason", F.lit("accepted")).alias("lenient_reason"), "table_name",
        F.when(accepted, F.col("safe_sql")).alias("safe_sql"),
    )


def query_log_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Audit the whole query log under both policies and store the verdicts."""
    from adpulse.plans.runs import fresh_store

    verdicts = audit_verdicts(_log(spark, root), _policy(spark, root))
    path = fresh_store(spark, "query_log_audit_run").path("audit", "query_log_verdicts")
    verdicts.write.mode("overwrite").parquet(path)
    return spark.read.schema(verdicts.schema).parquet(path)
