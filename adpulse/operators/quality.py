"""Daily data-quality checks, score and report, plus landing-zone diagnostics.

Every check groups by day first, so each of them sends one small row per day (or
per key) through the shuffle; the calendar of days is generated from the global
min and max and joined to the per-day results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, day_span
from adpulse.functions.numbers import fixed

# Penalties subtracted from 100 when a check fails; the score never drops below 0.
PENALTY_NO_ADS = 40
PENALTY_NO_PAYMENTS = 40
PENALTY_NO_MART = 30
PENALTY_DUPLICATE_KEYS = 30


def check_days(ads: DataFrame, payments: DataFrame, mart: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last event_date of the inputs."""
    return day_span(
        ads.select(as_date(F.col("event_date")).alias("event_date")),
        payments.select(as_date(F.col("event_date")).alias("event_date")),
        mart.select("event_date"),
    )


def _per_day_count(frame: DataFrame, name: str, typed: bool) -> DataFrame:
    day = F.col("event_date") if typed else as_date(F.col("event_date"))
    return frame.groupBy(day.alias("event_date")).agg(F.count(F.lit(1)).alias(name))


def dq_row_counts(ads: DataFrame, payments: DataFrame, mart: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Rows per day in the raw ad table, the raw payment table and the mart; 0 when none."""
    days = check_days(ads, payments, mart) if days is None else days
    out = days
    for frame, name, typed in ((ads, "ad_rows", False), (payments, "payment_rows", False), (mart, "mart_rows", True)):
        out = out.join(_per_day_count(frame, name, typed), "event_date", "left")
    return out.select(
        "event_date", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("ad_rows", "payment_rows", "mart_rows")]
    )


def dq_duplicate_keys(mart: DataFrame, days: DataFrame) -> DataFrame:
    """Per day, the number of (day, campaign) keys held by more than one mart row;
    all NULL campaigns of a day form one key."""
    dup = (
        mart.groupBy("event_date", "campaign_id").count().where(F.col("count") > 1)
        .groupBy("event_date").agg(F.count(F.lit(1)).alias("duplicate_keys"))
    )
    return days.join(dup, "event_date", "left").select(
        "event_date", F.coalesce(F.col("duplicate_keys"), F.lit(0).cast("bigint")).alias("duplicate_keys")
    )


def dq_fail_rate(mart: DataFrame, days: DataFrame) -> DataFrame:
    """Pooled failure rate per day: summed failed over summed total; 0 when the
    total is 0, NULL when the day has no mart rows."""
    sums = mart.groupBy("event_date").agg(
        F.sum("payments_failed").alias("f"), F.sum("payments_total").alias("t")
    )
    rate = F.when(F.col("t") == 0, F.lit(0.0)).otherwise(F.col("f") / F.col("t"))
    return days.join(sums, "event_date", "left").select("event_date", rate.alias("fail_rate"))


def dq_score(checks: DataFrame) -> DataFrame:
    """Adds score: 100 less the penalties of the failed checks, floored at 0."""
    penalty = (
        F.when(F.col("ad_rows") == 0, PENALTY_NO_ADS).otherwise(0)
        + F.when(F.col("payment_rows") == 0, PENALTY_NO_PAYMENTS).otherwise(0)
        + F.when(F.col("mart_rows") == 0, PENALTY_NO_MART).otherwise(0)
        + F.when(F.col("duplicate_keys") > 0, PENALTY_DUPLICATE_KEYS).otherwise(0)
    )
    return checks.withColumn("score", F.greatest(F.lit(0), F.lit(100) - penalty).cast("int"))


def dq_checks(ads: DataFrame, payments: DataFrame, mart: DataFrame) -> DataFrame:
    """All checks and the score, one row per calendar day."""
    days = check_days(ads, payments, mart)
    out = (
        dq_row_counts(ads, payments, mart, days)
        .join(dq_duplicate_keys(mart, days), "event_date")
        .join(dq_fail_rate(mart, days), "event_date")
    )
    return dq_score(out).select(
        "event_date", "ad_rows", "payment_rows", "mart_rows", "duplicate_keys", "fail_rate", "score"
    )


def dq_checks_from_aggregates(ad_agg: DataFrame, pay_agg: DataFrame, mart: DataFrame) -> DataFrame:
    """The same checks from the per-(day, campaign) aggregates: the ad aggregate
    carries each group's row count and the payment aggregate's payments_total is
    one, so the raw rows are not read again. Every raw row lands in a mart row
    of its own day, so the mart's days span the raw days too."""
    days = day_span(mart.select("event_date"))
    ad_rows = ad_agg.groupBy("event_date").agg(F.sum("rows").alias("ad_rows"))
    pay_rows = pay_agg.groupBy("event_date").agg(F.sum("payments_total").alias("payment_rows"))
    mart_rows = _per_day_count(mart, "mart_rows", True)
    zero = F.lit(0).cast("bigint")
    counts = (
        days.join(ad_rows, "event_date", "left").join(pay_rows, "event_date", "left").join(mart_rows, "event_date", "left")
        .select("event_date", *[F.coalesce(F.col(c), zero).alias(c) for c in ("ad_rows", "payment_rows", "mart_rows")])
    )
    out = counts.join(dq_duplicate_keys(mart, days), "event_date").join(dq_fail_rate(mart, days), "event_date")
    return dq_score(out).select(
        "event_date", "ad_rows", "payment_rows", "mart_rows", "duplicate_keys", "fail_rate", "score"
    )


def dq_report(scored: DataFrame) -> DataFrame:
    """A short Markdown report per day from the scored checks."""
    rate = F.coalesce(fixed(F.col("fail_rate"), 4), F.lit("N/A"))
    notes = F.concat_ws(
        "\n",
        F.when(F.col("ad_rows") == 0, F.lit(f"- no ad rows (-{PENALTY_NO_ADS})")),
        F.when(F.col("payment_rows") == 0, F.lit(f"- no payment rows (-{PENALTY_NO_PAYMENTS})")),
        F.when(F.col("mart_rows") == 0, F.lit(f"- no mart rows (-{PENALTY_NO_MART})")),
        F.when(F.col("duplicate_keys") > 0, F.lit(f"- duplicate mart keys (-{PENALTY_DUPLICATE_KEYS})")),
    )
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# Data quality report "), F.date_format("event_date", "yyyy-MM-dd")),
        F.lit(""),
        F.concat(F.lit("- ad rows: "), F.col("ad_rows").cast("string")),
        F.concat(F.lit("- payment rows: "), F.col("payment_rows").cast("string")),
        F.concat(F.lit("- mart rows: "), F.col("mart_rows").cast("string")),
        F.concat(F.lit("- duplicate keys: "), F.col("duplicate_keys").cast("string")),
        F.concat(F.lit("- payment fail rate: "), rate),
        F.concat(F.lit("- score: "), F.col("score").cast("string"), F.lit(" / 100")),
        F.lit(""),
        F.lit("## Notes"),
        F.when(notes == "", F.lit("- all checks passed")).otherwise(notes),
    )
    return scored.select("event_date", report.alias("report"))


_ORDER = ["arrived_at", "batch_id"]


def _rows_per_batch(ad_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    return ad_rows.select("batch_id").unionByName(payment_rows.select("batch_id")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows")
    )


def repeated_landing_rows(batches: DataFrame, ad_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Per delivery: data rows, distinct rows (all fields, NULL equal to NULL) and repeats.

    Rows are first grouped on all their fields, which collapses repeats where
    they are; only one row per distinct row and delivery reaches the second step.
    """
    def counted(rows: DataFrame) -> DataFrame:
        per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
        return per_row.groupBy("batch_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))

    counts = counted(ad_rows).unionByName(counted(payment_rows))
    zero = F.lit(0).cast("bigint")
    return batches.select("batch_id", "feed").join(counts, "batch_id", "left").select(
        "batch_id", "feed",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("distinct_rows", zero).alias("distinct_rows"),
        (F.coalesce("rows", zero) - F.coalesce("distinct_rows", zero)).alias("repeated"),
    )


def order_id_repeats(payments: DataFrame) -> DataFrame:
    """Order ids found in more than one loaded payment row, with the number of
    rows and of distinct rows among them."""
    rows = payments.where(F.col("order_id").isNotNull())
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("order_id")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("occurrences") > 1)
    )


def late_deliveries(batches: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Deliveries arriving more than ``max_hours`` after midnight ending their day,
    flagged when an earlier delivery of the same file exists."""
    due = F.to_timestamp_ntz(F.concat(F.date_format(F.date_add(F.to_date("file_day"), 1), "yyyy-MM-dd"), F.lit(" 00:00:00")))
    hours = F.timestamp_diff("MICROSECOND", due, F.col("arrived_at")) / 3.6e9
    first = Window.partitionBy("feed", "file_day", "shard").orderBy(*_ORDER)
    ranked = batches.select(
        "batch_id", "feed", "file_day", "shard", "arrived_at", hours.alias("hours_late"),
        (F.row_number().over(first) > 1).alias("redelivery"),
    )
    return ranked.where(F.col("hours_late") > max_hours)


def redelivered_files(batches: DataFrame, ad_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Files (feed, file_day, shard) delivered twice or more, with the first and
    last delivery and their row counts."""
    sized = batches.join(_rows_per_batch(ad_rows, payment_rows), "batch_id", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0).cast("bigint"))
    )
    entry = F.struct("arrived_at", "batch_id", "rows")
    files = sized.groupBy("feed", "file_day", "shard").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min(entry).alias("first"), F.max(entry).alias("last")
    )
    return files.where(F.col("deliveries") >= 2).select(
        "feed", "file_day", "shard", "deliveries",
        F.col("first.batch_id").alias("first_batch_id"), F.col("last.batch_id").alias("last_batch_id"),
        F.col("first.arrived_at").alias("first_arrived_at"), F.col("last.arrived_at").alias("last_arrived_at"),
        F.col("first.rows").alias("first_rows"), F.col("last.rows").alias("last_rows"),
    )
