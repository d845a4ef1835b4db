"""Incremental, restartable loading of deliveries into the raw tables and mart.

Nothing in the store is ever changed; every load adds a version:

1. the new deliveries are validated (header and fields) on the executors;
2. the typed rows of each valid new delivery are written once, with their partial
   aggregates;
3. the deliveries of the affected days, stored and new, go through the load decision,
   and the mart rows of those days are written;
4. last, the ledger version is written: every delivery taken in so far with its unit's
   decision. It is the commit record.

Readers take the newest committed ledger version alone and see only the rows that it
names. So a (file_day, shard) changes with both feeds at once, a replaced or emptied
delivery leaves nothing behind, and what a stopped load had written is never looked at.
The ledger has one row per delivery, not per data row, and a load costs the same however
many came before it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.dates import hour_start
from adpulse.operators import ledger as ledger_ops
from adpulse.operators import mart as mart_ops
from adpulse.sources.landing import Landing, only_batches
from adpulse.sources.tables import Store, by_partition, materialise

UNIT = ["file_day", "shard"]
STATE_SCHEMA = (
    "batch_id bigint, feed string, file_name string, file_day string, shard int, header string, "
    "arrived_at timestamp_ntz, header_ok boolean, valid boolean, rows bigint, written_in string, "
    "status string, ad_batch_id bigint, payment_batch_id bigint, deliveries bigint, day_version string"
)
DELIVERY = ["batch_id", "feed", "file_name", "file_day", "shard", "header", "arrived_at", "header_ok", "valid", "rows", "written_in"]
# The version that wrote a row and the row's day are folders.
WRITTEN = ", batch_id bigint, version string, event_date {}"
RAW_AD_TABLE_SCHEMA = schemas.RAW_AD_SCHEMA.split(", ", 1)[1] + WRITTEN.format("string")
RAW_PAYMENT_TABLE_SCHEMA = schemas.RAW_PAYMENT_SCHEMA.split(", ", 1)[1] + WRITTEN.format("string")
AD_PARTIAL_SCHEMA = (
    "campaign_id string, impressions bigint, clicks bigint, conversions bigint, ad_cost double, ad_revenue double, rows bigint" + WRITTEN.format("date")
)
PAYMENT_PARTIAL_SCHEMA = (
    "campaign_id string, payments_total bigint, payments_success bigint, payments_failed bigint, pay_amount_success double" + WRITTEN.format("date")
)
HOURLY_PARTIAL_SCHEMA = "window_start timestamp_ntz, event_type string, events bigint" + WRITTEN.format("date")
PARTIALS = {"ad": AD_PARTIAL_SCHEMA, "payment": PAYMENT_PARTIAL_SCHEMA, "hourly": HOURLY_PARTIAL_SCHEMA}
MART_VERSION_SCHEMA = ", ".join(c for c in schemas.MART_SCHEMA.split(", ") if c.split()[0] != "event_date") + ", version string, event_date date"


class DeliveryLoader:
    """Loads deliveries into a :class:`Store`; see the module docstring."""

    def __init__(self, spark: SparkSession, store: Store, partials: bool = True):
        self.spark = spark
        self.store = store
        self.partials = partials

    # ------------------------------------------------------------------ reads
    def _folder(self, *parts: str):
        """A store folder, and the file system that holds it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.store.path("loads", *parts))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _written_versions(self, name: str) -> list[str]:
        """The version folders under one of the store's tables, oldest first."""
        path, files = self._folder(name)
        if not files.exists(path):
            return []
        return sorted(n for n in (f.getPath().getName() for f in files.listStatus(path)) if n.startswith("version="))

    def _newest(self) -> str | None:
        """The newest committed ledger version. Spark adds the marker last."""
        committed = lambda v: self._folder("ledger", v, "_SUCCESS")
        for version in reversed(self._written_versions("ledger")):
            marker, files = committed(version)
            if files.exists(marker):
                return version
        return None

    def _read(self, name: str, schema: str, versions: list[str]) -> DataFrame:
        """A table's rows of the given versions; no other folder is listed."""
        wanted = {f"version={v}" for v in versions}
        base = self.store.path("loads", name)
        paths = [f"{base}/{v}" for v in self._written_versions(name) if v in wanted]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def state(self) -> DataFrame:
        """Every delivery taken in, with its unit's newest decision and the version that
        holds its day's mart rows."""
        newest = self._newest()
        if newest is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.store.path("loads", "ledger", newest))

    def ledger(self) -> DataFrame:
        """The stored load decision, one row per (file_day, shard)."""
        return self.state().groupBy(*UNIT).agg(
            F.first("status").alias("status"),
            F.first("ad_batch_id").alias("ad_batch_id"),
            F.first("payment_batch_id").alias("payment_batch_id"),
            F.first("deliveries").alias("deliveries"),
        )

    def _loaded(self, name: str, schema: str, state: DataFrame) -> DataFrame:
        """The written rows of the deliveries that ``state`` has loaded, with their shard."""
        loaded = state.where((F.col("batch_id") == F.col("ad_batch_id")) | (F.col("batch_id") == F.col("payment_batch_id")))
        named = loaded.select("batch_id", F.col("written_in").alias("version"), "shard")
        versions = [r[0] for r in named.select("version").distinct().collect()]
        return self._read(name, schema, versions).join(named, ["batch_id", "version"])

    def raw_ads(self, with_shard: bool = False) -> DataFrame:
        rows = self._loaded(schemas.AD_FEED, RAW_AD_TABLE_SCHEMA, self.state())
        return rows.select(*schemas.AD_COLUMNS, *(["shard"] if with_shard else []))

    def raw_payments(self, with_shard: bool = False) -> DataFrame:
        rows = self._loaded(schemas.PAYMENT_FEED, RAW_PAYMENT_TABLE_SCHEMA, self.state())
        return rows.select(*schemas.PAYMENT_COLUMNS, *(["shard"] if with_shard else []))

    def partial(self, name: str, state: DataFrame | None = None) -> DataFrame:
        """Partial aggregates of the loaded deliveries: ``ad``, ``payment`` or ``hourly``."""
        return self._loaded(f"partial_{name}", PARTIALS[name], self.state() if state is None else state)

    def mart(self) -> DataFrame:
        """The stored mart rows of each day's newest version."""
        days = self.state().select(F.to_date("file_day").alias("event_date"), F.col("day_version").alias("version")).distinct()
        versions = [r[0] for r in days.select("version").distinct().collect()]
        return self._read("mart", MART_VERSION_SCHEMA, versions).join(days, ["event_date", "version"], "left_semi").select(*schemas.MART_COLUMNS)

    # ------------------------------------------------------------------ apply
    def new_deliveries(self, batches: DataFrame) -> DataFrame:
        """The deliveries among ``batches`` that the store has not taken in yet."""
        return batches.join(self.state().select("batch_id"), "batch_id", "left_anti")

    def apply(self, landing: Landing, new_batches: DataFrame) -> DataFrame:
        """Takes in ``new_batches`` (landing_batches rows) and returns the decision
        rows of the (file_day, shard) units whose loaded pair changed."""
        newest = self._newest()
        number = 1 + int(newest.split("=")[1].split("-")[0]) if newest else 1
        version = f"{number:010d}-{uuid.uuid4().hex}"
        new = materialise(self.new_deliveries(new_batches), self.store.path("loads", "work"))
        sub = only_batches(landing, new)
        # Validated once; the result drives every step below.
        fresh = ledger_ops.delivery_validity(sub, ledger_ops.header_check(new)).withColumn("written_in", F.lit(version))
        fresh = materialise(fresh.select(*DELIVERY), self.store.path("loads", "work"))
        days = fresh.select("file_day").distinct()
        state = self.state()
        old = state.join(days, "file_day", "left_semi")
        history = old.select(*DELIVERY).unionByName(fresh)
        decided = history.join(ledger_ops.decide_pairs(history), UNIT).select(*DELIVERY, "status", "ad_batch_id", "payment_batch_id", "deliveries")
        decided = materialise(decided, self.store.path("loads", "work"))

        # The two feeds' writes are independent jobs; submitting them together
        # lets Spark run their stages side by side on the cluster.
        valid = fresh.where("valid")
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [
                pool.submit(self._write_rows, rows, valid.where(F.col("feed") == feed).select("batch_id"), feed, version)
                for rows, feed in ((sub.ad_rows, schemas.AD_FEED), (sub.payment_rows, schemas.PAYMENT_FEED))
            ]
            for job in jobs:
                job.result()
        if self.partials:
            mart = mart_from_partials(self.partial("ad", decided), self.partial("payment", decided))
            self._write(mart.withColumn("version", F.lit(version)), "mart", "campaign_id")
        before = old.select(*UNIT, F.col("ad_batch_id").alias("old_ad"), F.col("payment_batch_id").alias("old_pay")).distinct()
        units = decided.select(*UNIT, "status", "ad_batch_id", "payment_batch_id", "deliveries").distinct().join(before, UNIT, "left")
        same = F.col("ad_batch_id").eqNullSafe(F.col("old_ad")) & F.col("payment_batch_id").eqNullSafe(F.col("old_pay"))
        changed = materialise(units.where(~same).drop("old_ad", "old_pay"), self.store.path("loads", "work"))
        others = state.join(days, "file_day", "left_anti")
        self._commit(others.unionByName(decided.withColumn("day_version", F.lit(version))), version)
        return changed

    # --------------------------------------------------------------- helpers
    def _write(self, rows: DataFrame, name: str, order: str) -> None:
        """Adds a version's rows by day, sorted by ``order`` within each file; its folder
        is new, so nothing is replaced."""
        place = ["version", "event_date"]
        by_partition(rows, place).sortWithinPartitions(*place, order).write.mode("append").partitionBy(*place).parquet(self.store.path("loads", name))

    def _write_rows(self, rows: DataFrame, deliveries: DataFrame, feed: str, version: str) -> None:
        """Writes the typed rows of one feed's deliveries, and then their partials
        from what was written, so the delivered text is parsed once."""
        typed = ledger_ops.typed_rows(rows.join(deliveries, "batch_id", "left_semi"), feed, ["batch_id"])
        self._write(typed.withColumn("version", F.lit(version)), feed, "batch_id")
        if not self.partials:
            return
        is_ad = feed == schemas.AD_FEED
        written = self._read(feed, RAW_AD_TABLE_SCHEMA if is_ad else RAW_PAYMENT_TABLE_SCHEMA, [version])
        if is_ad:
            self._write(_ad_partials(written), "partial_ad", "batch_id")
            self._write(_hourly_partials(written), "partial_hourly", "batch_id")
        else:
            self._write(_payment_partials(written), "partial_payment", "batch_id")

    def _commit(self, decided: DataFrame, version: str) -> None:
        decided.write.parquet(self.store.path("loads", "ledger", f"version={version}"))


def _ad_partials(typed: DataFrame) -> DataFrame:
    kind = F.col("event_type")
    return typed.groupBy("version", F.to_date("event_date").alias("event_date"), "batch_id", "campaign_id").agg(
        F.count_if(kind == "impression").alias("impressions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "conversion").alias("conversions"),
        F.sum("cost").alias("ad_cost"),
        F.sum("revenue").alias("ad_revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def _payment_partials(typed: DataFrame) -> DataFrame:
    status = F.col("status")
    return typed.groupBy("version", F.to_date("event_date").alias("event_date"), "batch_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("payments_total"),
        F.count_if(status == "success").alias("payments_success"),
        F.count_if(status == "failed").alias("payments_failed"),
        F.sum(F.when(status == "success", F.col("amount")).otherwise(F.lit(0.0))).alias("pay_amount_success"),
    )


def _hourly_partials(typed: DataFrame) -> DataFrame:
    rows = typed.where(F.col("event_ts").isNotNull())
    return rows.groupBy(
        "version", F.to_date("event_date").alias("event_date"), "batch_id",
        hour_start(F.col("event_ts")).alias("window_start"), "event_type",
    ).agg(F.count(F.lit(1)).alias("events"))


def mart_from_partials(ad: DataFrame, pay: DataFrame) -> DataFrame:
    """The mart from per-delivery partial aggregates: partials are summed per (day,
    campaign) and then joined as the mart joins its two aggregates."""
    ad_agg = ad.groupBy("event_date", "campaign_id").agg(
        *[F.sum(c).alias(c) for c in ["impressions", "clicks", "conversions", "ad_cost", "ad_revenue"]]
    )
    pay_agg = pay.groupBy("event_date", "campaign_id").agg(
        *[F.sum(c).alias(c) for c in ["payments_total", "payments_success", "payments_failed", "pay_amount_success"]]
    )
    return mart_ops.kpi_rates(mart_ops.join_daily(ad_agg, pay_agg)).select(*schemas.MART_COLUMNS)
