"""Partitioned Parquet tables, text reports and CSV exports in one store folder.

Rewrites go through Spark's dynamic partition overwrite: a job stages its files
and then swaps in whole partitions, so readers see a partition either before or
after, never half written, and partitions the job did not produce stay as they
are. A partition that must become empty is cleared with a static overwrite of
that partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Store:
    """Where the tables, reports and job state of one deployment live."""

    root: str

    @property
    def raw_ads(self) -> str:
        return f"{self.root}/raw/ad_events"

    @property
    def raw_payments(self) -> str:
        return f"{self.root}/raw/payment_events"

    @property
    def mart(self) -> str:
        return f"{self.root}/mart/daily_campaign_kpi"

    @property
    def insights(self) -> str:
        return f"{self.root}/mart_daily_insight"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def publish_table(name: str, rows: DataFrame, folder: str, days: list[str] | None = None, day_col: str = "event_date") -> None:
    """Makes ``rows`` the content of the catalog table ``name``, creating it if missing.

    The table is partitioned by day. The rows go to a new folder under ``folder``, and the
    catalog's partitions are then pointed there one by one: readers see a day as it was or
    as it is now, and old files stay for whoever still reads them. With ``days`` only those
    days are replaced, and every other partition keeps its files. A replaced day without
    rows is dropped.
    """
    spark, path = rows.sparkSession, f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    by_partition(rows, [day_col]).write.partitionBy(day_col).parquet(path)
    day_type = rows.schema[day_col].dataType.simpleString()
    written = {str(r[0]) for r in read_partitioned(spark, path, f"{day_col} {day_type}").distinct().collect()}
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != day_col)
        spark.sql(f"CREATE TABLE {name} ({columns}, {day_col} {day_type}) USING parquet PARTITIONED BY ({day_col}) LOCATION '{path}-new'")
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    partition = lambda day: f"PARTITION ({day_col} = '{day}')"
    place = lambda day: f"LOCATION '{path}/{day_col}={day}'"
    for day in sorted(written & held):
        spark.sql(f"ALTER TABLE {name} {partition(day)} SET {place(day)}")
    if written - held:
        spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"{partition(d)} {place(d)}" for d in sorted(written - held)))
    gone = (held if days is None else held & set(days)) - written
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(map(partition, sorted(gone))))


def by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Groups rows by output partition before a partitioned write, so each
    partition becomes few files. A rebalance lets adaptive execution split a
    partition that holds a large share of the rows and merge small ones."""
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Replaces exactly the partitions present in ``df``; others are untouched.
    Pass ``rebalance=False`` when the rows are already grouped by partition."""
    (
        (by_partition(df, partition_by) if rebalance else df).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_all(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replaces the whole table, including partitions that no longer have rows."""
    (
        by_partition(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def materialise(df: DataFrame, folder: str) -> DataFrame:
    """Computes a result once into a new folder under ``folder`` (on the shared
    file system) and returns it read back: later steps reuse it instead of
    recomputing its lineage, and a lost executor does not lose it."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a table written by the functions above. The schema names the
    partition columns too, so their values keep the declared types."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_text_by_day(reports: DataFrame, path: str, day_col: str = "day", text_col: str = "report") -> None:
    """Writes one UTF-8 text file per day under ``day=<value>``; a rerun replaces
    the days it writes and leaves the other days' files alone."""
    (
        reports.select(text_col, day_col)
        .repartition(day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .text(path)
    )


def read_text_by_day(spark: SparkSession, path: str, day_col: str = "day", text_col: str = "report") -> DataFrame:
    """Each day's file content, whole, as written."""
    df = spark.read.schema(f"value string, {day_col} string").option("basePath", path).text(path, wholetext=True)
    return df.select(F.col(day_col), F.col("value").alias(text_col))


def export_csv_by_day(rows: DataFrame, path: str, columns: list[str], day_col: str = "day") -> None:
    """Header CSV files in one folder per day (``day=yyyyMMdd``); NULL is an empty
    field; a rerun replaces the days it writes."""
    (
        by_partition(rows.select(*columns, day_col), [day_col])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .partitionBy(day_col)
        .csv(path)
    )
