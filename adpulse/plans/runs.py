"""Scheduled jobs that write the store: load, rebuild, refresh, score, report."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.dates import compact_day, day_span
from adpulse.operators import attribution
from adpulse.operators import insights as ins
from adpulse.operators import mart as mart_ops
from adpulse.operators import quality as q
from adpulse.operators import serving as s
from adpulse.operators import trends as t
from adpulse.plans.inputs import Inputs
from adpulse.plans.loader import DeliveryLoader
from adpulse.session import new_run_dir
from adpulse.sources.landing import Landing
from adpulse.sources.tables import (
    Store, export_csv_by_day, materialise, overwrite_all, overwrite_partitions, publish_table, read_partitioned,
    read_text_by_day, write_text_by_day,
)

DAILY_RUN_DAY = "2026-02-16"
UPSERT_CUTOFF = "2026-03-15 00:00:00"


def fresh_store(spark: SparkSession, name: str) -> Store:
    """A new, empty store folder under the session's shared folder."""
    return Store(new_run_dir(spark, name))


# ---------------------------------------------------------------- mart tables
def store_mart(spark: SparkSession, mart: DataFrame, store: Store) -> DataFrame:
    """Replaces the whole stored mart and returns it read back."""
    overwrite_all(mart.select(*[c for c in schemas.MART_COLUMNS if c != "event_date"], "event_date"), store.mart, ["event_date"])
    return read_partitioned(spark, store.mart, schemas.MART_SCHEMA).select(*schemas.MART_COLUMNS)


def published_mart(spark: SparkSession, mart: DataFrame, folder: str, days: list[str] | None = None) -> DataFrame:
    """Makes ``mart`` the content of the catalog's mart table, or of its ``days`` only, and
    returns the table."""
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    publish_table(schemas.MART_TABLE, mart, folder, days)
    return spark.table(schemas.MART_TABLE).select(*schemas.MART_COLUMNS)


def rebuild_mart(spark: SparkSession, root: str) -> DataFrame:
    """The whole mart over all loaded history, stored under its catalog name."""
    return published_mart(spark, Inputs(spark, root).mart, new_run_dir(spark, "rebuild_mart"))


def refresh_mart_days(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """Replaces the mart table's days from ``first`` to ``last``, computed from their own
    deliveries; the files of all other days stay as they are."""
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    days = [str(start + timedelta(i)) for i in range((end - start).days + 1)]
    return published_mart(spark, Inputs(spark, root, (first, last)).mart, new_run_dir(spark, "refresh_mart_days"), days)


def refresh_after(spark: SparkSession, landing: Landing, store: Store, cutoff: str) -> DataFrame:
    """Takes in the deliveries arriving at or after ``cutoff`` into a store that
    holds those before it, and returns the stored mart rows of the days touched."""
    loader = DeliveryLoader(spark, store)
    late = landing.batches.where(F.col("arrived_at") >= F.to_timestamp_ntz(F.lit(cutoff)))
    loader.apply(landing, late)
    touched = late.select(F.to_date("file_day").alias("event_date")).distinct()
    return loader.mart().join(touched, "event_date", "left_semi")


def mart_day_upsert(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """The mart days refreshed when the deliveries from ``cutoff`` on join the earlier ones."""
    landing, store = Inputs(spark, root).landing, fresh_store(spark, "mart_day_upsert")
    early = landing.batches.where(F.col("arrived_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    DeliveryLoader(spark, store).apply(landing, early)
    return refresh_after(spark, landing, store, cutoff)


def mart_raw_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the mart, reads it back and checks it against the raw rows."""
    inputs = Inputs(spark, root)
    stored = store_mart(spark, inputs.mart, fresh_store(spark, "mart_raw_reconciliation"))
    return mart_ops.mart_raw_reconciliation(inputs.raw_ads, inputs.raw_payments, stored)


def _loaded_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    publish_table(name, rows, new_run_dir(spark, "raw_load"))
    return spark.table(name).select(*rows.columns)


def raw_ad_load(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all loaded ad deliveries, stored by day under the raw table's name."""
    return _loaded_table(spark, schemas.RAW_AD_TABLE, Inputs(spark, root).raw_ads)


def raw_payment_load(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all loaded payment deliveries, stored by day under the raw table's name."""
    return _loaded_table(spark, schemas.RAW_PAYMENT_TABLE, Inputs(spark, root).raw_payments)


# ---------------------------------------------------------- day runs, backfill
def _score_days(loader: DeliveryLoader, days: DataFrame) -> DataFrame:
    """The quality checks of ``days``; row counts come from the stored partials."""
    mart = loader.mart()
    counts = days
    for name, rows in (("ad_rows", loader.partial("ad").select("event_date", "rows")), ("payment_rows", loader.partial("payment").select("event_date", F.col("payments_total").alias("rows"))), ("mart_rows", mart.select("event_date", F.lit(1).alias("rows")))):
        counts = counts.join(rows.groupBy("event_date").agg(F.sum("rows").alias(name)), "event_date", "left")
    counts = counts.na.fill(0, ["ad_rows", "payment_rows", "mart_rows"])
    checks = counts.join(q.dq_duplicate_keys(mart, days), "event_date").join(q.dq_fail_rate(mart, days), "event_date")
    return q.dq_score(checks)


def _shard_counts(loader: DeliveryLoader, days: DataFrame) -> DataFrame:
    ledger = loader.ledger().select(F.to_date("file_day").alias("event_date"), "status")
    per = ledger.groupBy("event_date").agg(
        F.count_if(F.col("status") == "loaded").alias("shards_loaded"),
        F.count_if(F.col("status") != "loaded").alias("shards_refused"),
    )
    return days.join(per, "event_date", "left").select(
        "event_date",
        F.coalesce("shards_loaded", F.lit(0).cast("bigint")).alias("shards_loaded"),
        F.coalesce("shards_refused", F.lit(0).cast("bigint")).alias("shards_refused"),
    )


def run_days(spark: SparkSession, landing: Landing, store: Store, days: DataFrame) -> DataFrame:
    """Loads the deliveries of ``days``, refreshes their mart rows, scores them
    and writes their quality reports; a low score stops nothing."""
    loader = DeliveryLoader(spark, store)
    batches = landing.batches.join(days.select(F.date_format("event_date", "yyyy-MM-dd").alias("file_day")), "file_day", "left_semi")
    loader.apply(landing, batches)
    scored = _score_days(loader, days)
    write_text_by_day(q.dq_report(scored).select(compact_day(F.col("event_date")).alias("day"), "report"), store.path("reports", "dq"))
    return _shard_counts(loader, days).join(scored, "event_date").select(
        "event_date", "shards_loaded", "shards_refused", "ad_rows", "payment_rows", "mart_rows",
        "duplicate_keys", "fail_rate", "score",
    )


def daily_batch_run(spark: SparkSession, root: str, day: str = DAILY_RUN_DAY) -> DataFrame:
    """The scheduled run for one day."""
    days = spark.range(1).select(F.to_date(F.lit(day)).alias("event_date"))
    return run_days(spark, Inputs(spark, root).landing, fresh_store(spark, "daily_batch_run"), days)


def backfill_days_run(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first to the last delivered day, in one job."""
    landing = Inputs(spark, root).landing
    days = day_span(landing.batches.select(F.to_date("file_day").alias("event_date")))
    return run_days(spark, landing, fresh_store(spark, "backfill_days_run"), days)


def load_restart_resume(spark: SparkSession, root: str) -> DataFrame:
    """The whole load as a restartable job, run to its finish."""
    landing = Inputs(spark, root).landing
    loader = DeliveryLoader(spark, fresh_store(spark, "load_restart_resume"), partials=False)
    resume_load(loader, landing)
    return unit_row_counts(loader)


def resume_load(loader: DeliveryLoader, landing: Landing, days_per_job: int = 31, max_jobs: int | None = None) -> int:
    """Loads whatever deliveries the store has not taken in, ``days_per_job`` file
    days per job, in day order; returns the number of jobs run. Each job commits
    its days' state last, so a stop at any moment leaves them to be redone."""
    jobs = 0
    while max_jobs is None or jobs < max_jobs:
        pending = loader.new_deliveries(landing.batches)
        first_days = pending.select("file_day").distinct().orderBy("file_day").limit(days_per_job)
        batch = pending.join(first_days, "file_day", "left_semi")
        if batch.isEmpty():
            break
        loader.apply(landing, batch)
        jobs += 1
    return jobs


def unit_row_counts(loader: DeliveryLoader) -> DataFrame:
    """The stored decision per (file_day, shard) with the raw rows it holds."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("event_date").alias("file_day"), "shard").agg(F.count(F.lit(1)).alias(name))

    zero = F.lit(0).cast("bigint")
    return (
        loader.ledger()
        .join(counts(loader.raw_ads(with_shard=True), "ad_rows"), ["file_day", "shard"], "left")
        .join(counts(loader.raw_payments(with_shard=True), "payment_rows"), ["file_day", "shard"], "left")
        .select(
            "file_day", "shard", "status", "ad_batch_id", "payment_batch_id",
            F.coalesce("ad_rows", zero).alias("ad_rows"), F.coalesce("payment_rows", zero).alias("payment_rows"),
        )
    )


# -------------------------------------------------------------------- reports
def write_dq_reports(spark: SparkSession, root: str) -> DataFrame:
    """One quality report file per day, read back."""
    i = Inputs(spark, root)
    reports = q.dq_report(q.dq_checks_from_aggregates(i.ad_agg, i.pay_agg, i.mart))
    path = fresh_store(spark, "write_dq_reports").path("reports", "dq")
    write_text_by_day(reports.select(compact_day(F.col("event_date")).alias("day"), "report"), path)
    return read_text_by_day(spark, path)


def export_feed_csv(spark: SparkSession, root: str) -> DataFrame:
    """The loaded ad rows written back as header CSV per day; rows per day."""
    ads = Inputs(spark, root).raw_ads
    path = fresh_store(spark, "export_feed_csv").path("export", "ad_events")
    export_csv_by_day(ads.withColumn("day", F.date_format(F.to_date("event_date"), "yyyyMMdd")), path, schemas.AD_COLUMNS)
    back = read_exported_csv(spark, path)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported ad files read back by header name, with the day folder."""
    schema = ", ".join(f"{c} string" for c in schemas.AD_COLUMNS) + ", day string"
    return (
        spark.read.schema(schema).option("header", True).option("enforceSchema", False)
        .option("multiLine", True).option("escape", '"').option("basePath", path)
        # An unquoted empty field is NULL, a quoted one an empty string.
        .option("nullValue", "\u0000").option("emptyValue", "").csv(path)
    )


# ------------------------------------------------------------------- insights
def store_insights(spark: SparkSession, summaries: DataFrame, store: Store, created_at=None) -> DataFrame:
    """Stores one labelled insight per day (replacing that day's row) and returns
    the stored table read back."""
    rows = ins.labelled_insights(summaries, created_at)
    overwrite_partitions(rows.select("headline", "risk_level", "summary_md", "created_at", "event_date"), store.insights, ["event_date"])
    return read_partitioned(spark, store.insights, schemas.INSIGHT_SCHEMA).select(*schemas.INSIGHT_COLUMNS)


def upsert_insights(spark: SparkSession, root: str) -> DataFrame:
    """Labelled insights stored one per day."""
    return store_insights(spark, Inputs(spark, root).table("insight_summaries"), fresh_store(spark, "upsert_insights"))


def _insight_reports(stored: DataFrame) -> DataFrame:
    return stored.select(F.date_format(F.to_date("event_date"), "yyyyMMdd").alias("day"), F.col("summary_md").alias("report"))


def write_insight_reports(spark: SparkSession, root: str) -> DataFrame:
    """Each stored day's summary as one Markdown file, read back."""
    store = fresh_store(spark, "write_insight_reports")
    stored = store_insights(spark, Inputs(spark, root).table("insight_summaries"), store)
    path = store.path("reports", "insight")
    write_text_by_day(_insight_reports(stored), path)
    return read_text_by_day(spark, path)


def insight_store_run(spark: SparkSession, root: str) -> DataFrame:
    """Label, keep the newest per day, store and report every written summary."""
    summaries = Inputs(spark, root).table("insight_summaries")
    store = fresh_store(spark, "insight_store_run")
    stored = store_insights(spark, summaries, store)
    write_text_by_day(_insight_reports(stored), store.path("reports", "insight"))
    newest = ins.newest_summaries(summaries)
    return newest.join(stored.select("event_date", "headline", "risk_level"), "event_date", "left").select(
        "event_date", "summary_id", "headline", "risk_level", "superseded", "refused"
    )


def latest_insight(spark: SparkSession, root: str) -> DataFrame:
    """The stored insight of the most recent day."""
    return s.latest_insight(store_insights(spark, Inputs(spark, root).table("insight_summaries"), fresh_store(spark, "latest_insight")))


def risk_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored days per week and risk level."""
    return s.risk_level_history(store_insights(spark, Inputs(spark, root).table("insight_summaries"), fresh_store(spark, "risk_level_history")))


def daily_briefs(mart: DataFrame) -> DataFrame:
    """Totals, changes and the brief of every day with mart rows, in one plan."""
    context = t.kpi_change(t.comparison_context(t.daily_totals(mart)))
    return context.withColumn("brief", ins.brief()).select(
        "event_date", "ad_revenue", "payments_failed", "revenue_vs_yday", "revenue_vs_w7",
        "failed_vs_yday", "failed_vs_w7", "brief",
    )


def brief_for_day(mart: DataFrame, day: str) -> DataFrame:
    """One day's brief. The day is picked after the comparisons, which need the
    seven days before it; a day without mart rows gives no row."""
    return daily_briefs(mart).where(F.col("event_date") == F.to_date(F.lit(day)))


def insight_brief_run(spark: SparkSession, root: str) -> DataFrame:
    """Totals, comparisons and one brief per day over the whole mart, stored."""
    out = daily_briefs(Inputs(spark, root).mart)
    path = fresh_store(spark, "insight_brief_run").path("briefs")
    overwrite_all(out.select(*[c for c in out.columns if c != "event_date"], "event_date"), path, ["event_date"])
    schema = (
        "ad_revenue double, payments_failed bigint, revenue_vs_yday string, revenue_vs_w7 string, "
        "failed_vs_yday string, failed_vs_w7 string, brief string, event_date date"
    )
    return read_partitioned(spark, path, schema).select(*out.columns)


# ------------------------------------------------------- tables for other readers
def publish_serving_tables(inputs: Inputs, folder: str) -> list[str]:
    """Fills the raw tables, the mart and the insights under their catalog names, and
    returns the names. The latest insight is a view, so it follows the insights."""
    for database in ("raw", "mart"):
        inputs.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    publish_table(schemas.RAW_AD_TABLE, inputs.raw_ads, folder)
    publish_table(schemas.RAW_PAYMENT_TABLE, inputs.raw_payments, folder)
    publish_table(schemas.MART_TABLE, inputs.mart, folder)
    publish_table(schemas.INSIGHT_TABLE, ins.labelled_insights(inputs.table("insight_summaries")), folder)
    insights, latest = schemas.INSIGHT_TABLE, schemas.LATEST_INSIGHT_VIEW
    inputs.spark.sql(f"CREATE OR REPLACE VIEW {latest} AS SELECT * FROM {insights} WHERE event_date = (SELECT max(event_date) FROM {insights})")
    return [schemas.RAW_AD_TABLE, schemas.RAW_PAYMENT_TABLE, schemas.MART_TABLE, insights, latest]


def serving_store_run(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the serving tables and says, by name, how many rows and days each holds."""
    out = None
    for name in publish_serving_tables(Inputs(spark, root), new_run_dir(spark, "serving_store_run")):
        held = spark.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("event_date").alias("days"),
            F.min("event_date").cast("string").alias("first_day"),
            F.max("event_date").cast("string").alias("last_day"),
        )
        out = held if out is None else out.unionByName(held)
    return out


def daily_overview_run(spark: SparkSession, root: str) -> DataFrame:
    """Each day's figures, changes, quality score and insight side by side, stored. A day
    that only some of them know has nulls for the others."""
    inputs = Inputs(spark, root)
    day = F.date_format("event_date", "yyyy-MM-dd").alias("event_date")
    scored = q.dq_checks_from_aggregates(inputs.ad_agg, inputs.pay_agg, inputs.mart).select("event_date", "score")
    changes = t.kpi_change(t.comparison_context(t.daily_totals(inputs.mart)))
    figures = ["ad_cost", "ad_revenue", "conversions", "payments_total", "payments_failed", "revenue_vs_yday_pct", "revenue_vs_w7_pct"]
    known = scored.join(changes, "event_date", "left").select(day, *figures, "score")
    insights = ins.labelled_insights(inputs.table("insight_summaries")).select("event_date", "headline", "risk_level")
    return materialise(known.join(insights, "event_date", "full"), fresh_store(spark, "daily_overview_run").path("daily_overview"))


def payment_attribution_run(spark: SparkSession, root: str) -> DataFrame:
    """Stores every successful payment with the campaign that its user last clicked, and
    compares that with the campaign recorded on it."""
    inputs = Inputs(spark, root)
    credited = attribution.last_click_credit(inputs.raw_ads, inputs.raw_payments)
    stored = materialise(credited, fresh_store(spark, "payment_attribution_run").path("credited_payments"))
    return attribution.attribution_by_campaign(stored)
