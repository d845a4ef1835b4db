"""The chain every job starts from: landing tables, load decision, raw rows, mart."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import ledger as ledger_ops
from adpulse.operators import mart as mart_ops
from adpulse.session import new_run_dir
from adpulse.sources.landing import Landing, only_batches, read_landing, read_table
from adpulse.sources.tables import materialise


@dataclass
class Inputs:
    """Lazily built DataFrames over the tables under ``root``."""

    spark: SparkSession
    root: str
    # Optional inclusive (first, last) file_day: only those deliveries are read.
    days: tuple[str, str] | None = None

    @cached_property
    def landing(self) -> Landing:
        landing = read_landing(self.spark, self.root)
        if self.days is None:
            return landing
        first, last = self.days
        batches = landing.batches.where(F.col("file_day").between(F.lit(first), F.lit(last)))
        return only_batches(landing, batches)

    @cached_property
    def header_check(self) -> DataFrame:
        return ledger_ops.header_check(self.landing.batches)

    @cached_property
    def work_dir(self) -> str:
        return new_run_dir(self.spark, "work")

    @cached_property
    def ledger(self) -> DataFrame:
        """The load decision, one row per (file_day, shard), computed once per
        job and written to the shared folder: every branch of a job reads it
        instead of validating the deliveries again."""
        return materialise(ledger_ops.decide_pairs(ledger_ops.delivery_validity(self.landing, self.header_check)), self.work_dir)

    @cached_property
    def raw_ads(self) -> DataFrame:
        return ledger_ops.raw_ad_rows(self.landing, self.ledger)

    @cached_property
    def raw_payments(self) -> DataFrame:
        return ledger_ops.raw_payment_rows(self.landing, self.ledger)

    @cached_property
    def ad_agg(self) -> DataFrame:
        """Ad aggregate per (day, campaign) with each group's row count, written once."""
        return materialise(mart_ops.ad_daily_agg(self.raw_ads, with_rows=True), self.work_dir)

    @cached_property
    def pay_agg(self) -> DataFrame:
        """Payment aggregate per (day, campaign), written once."""
        return materialise(mart_ops.payment_daily_agg(self.raw_payments), self.work_dir)

    @cached_property
    def mart(self) -> DataFrame:
        return mart_ops.mart_from_aggregates(self.ad_agg.drop("rows"), self.pay_agg)

    def mart_between(self, start: str, end: str) -> DataFrame:
        """The mart rows of [start, end], computed from those days' deliveries
        only: a unit's load decision depends only on deliveries of its own day,
        and a loaded row's event_date is its file_day, so nothing else is read.
        The day range is a plain string range that also reaches the Parquet scan."""
        ranged = Inputs(self.spark, self.root, (start, end))
        in_range = F.col("event_date").between(F.lit(start), F.lit(end))
        return mart_ops.daily_campaign_kpi(ranged.raw_ads.where(in_range), ranged.raw_payments.where(in_range))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
