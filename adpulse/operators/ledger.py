"""Validating deliveries and deciding which ones are loaded.

The checks run where the rows are: the header check touches only the delivery
metadata, the field check is a map-only pass over the data rows, and the ledger
reduces everything to one decision per (file_day, shard) before any row is read
for loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.text import WS
from adpulse.sources.landing import Landing

# A calendar date written yyyy-MM-dd; checked again by parsing.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date, 'T' or one space, hh:mm:ss in range, optional 1-9 digit fraction.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?\z"
)
# Optional sign, digits with an optional fraction or a bare fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_ORDER = ["arrived_at", "batch_id"]
UNIT = ["file_day", "shard"]


def _real_date(text: Column) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd.

    The shape is checked by regex; Spark's date cast then rejects impossible
    days such as 2026-02-30, so no formatter round trip is needed.
    """
    return text.rlike(DATE_TEXT) & text.try_cast("date").isNotNull()


def header_names(header: Column) -> Column:
    """Header split on commas, each name trimmed of white space and lower-cased."""
    return F.transform(
        F.split(header, ",", -1), lambda n: F.lower(F.regexp_replace(n, rf"^{WS}+|{WS}+\z", ""))
    )


def header_check(batches: DataFrame) -> DataFrame:
    """One row per delivery: header_ok, missing_columns (in required order) and
    extra_columns (in header order)."""
    required = F.when(
        F.col("feed") == schemas.AD_FEED, F.array(*[F.lit(c) for c in schemas.AD_COLUMNS])
    ).when(F.col("feed") == schemas.PAYMENT_FEED, F.array(*[F.lit(c) for c in schemas.PAYMENT_COLUMNS]))
    names = header_names(F.col("header"))
    return (
        batches.select("batch_id", "feed", "file_day", "shard", names.alias("names"), required.alias("required"))
        .select(
            "batch_id", "feed", "file_day", "shard",
            F.filter("required", lambda c: ~F.array_contains(F.col("names"), c)).alias("missing_columns"),
            F.filter("names", lambda c: ~F.array_contains(F.col("required"), c)).alias("extra_columns"),
        )
        .select(
            "batch_id", "feed", "file_day", "shard",
            (F.size("missing_columns") == 0).alias("header_ok"),
            "missing_columns", "extra_columns",
        )
    )


def _field_problems(feed: str) -> list[Column]:
    """One problem column per checked field (NULL when the field is fine).

    Most rows carry their file's day, and the day was checked once per file, so
    the date checks only run in full on rows whose day differs.
    """
    day = F.col("event_date")
    same_day = (day == F.col("file_day")) & F.col("file_day_ok")
    date_problem = (
        F.when(same_day, F.lit(None).cast("string"))
        .when(day.isNull(), F.lit("no_date"))
        .when(~_real_date(day), F.lit("bad_date"))
        .when(day != F.col("file_day"), F.lit("other_day"))
    )
    ts = F.col("event_ts")
    ts_day = F.substring(ts, 1, 10)
    ts_ok = ts.rlike(TIMESTAMP_TEXT) & ((ts_day == F.col("file_day")) & F.col("file_day_ok") | _real_date(ts_day))
    problems = [
        date_problem.alias("p_event_date"),
        F.when(ts.isNotNull() & ~ts_ok, F.lit("bad_timestamp")).alias("p_event_ts"),
    ]
    for name in schemas.NUMBER_COLUMNS[feed]:
        c = F.col(name)
        problems.append(F.when(c.isNotNull() & ~c.rlike(NUMBER_TEXT), F.lit("bad_number")).alias(f"p_{name}"))
    return problems


def _problem_items(feed: str) -> Column:
    """Array of (column_name, value, problem) for the failing fields of one row."""
    names = ["event_date", "event_ts"] + schemas.NUMBER_COLUMNS[feed]
    items = [
        F.when(F.col(f"p_{n}").isNotNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"), F.col(f"p_{n}").alias("problem")))
        for n in names
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _rows_with_day(landing: Landing, feed: str, checked: DataFrame) -> DataFrame:
    rows = landing.rows(feed)
    columns = ["batch_id", "event_date", "event_ts"] + schemas.NUMBER_COLUMNS[feed]
    meta = checked.where((F.col("feed") == feed) & F.col("header_ok")).select(
        "batch_id", "file_day", _real_date(F.col("file_day")).alias("file_day_ok")
    )
    return rows.select(*columns).join(meta, "batch_id")


def row_problems(landing: Landing, checked: DataFrame | None = None) -> DataFrame:
    """Every delivered field that cannot be loaded, one row per failing field, for
    deliveries whose header is ok. Fields are judged untrimmed, as delivered."""
    checked = header_check(landing.batches) if checked is None else checked
    parts = []
    for feed in (schemas.AD_FEED, schemas.PAYMENT_FEED):
        rows = _rows_with_day(landing, feed, checked)
        flagged = rows.select("*", *_field_problems(feed))
        problem_cols = [c for c in flagged.columns if c.startswith("p_")]
        any_problem = F.coalesce(*[F.col(c) for c in problem_cols]).isNotNull()
        parts.append(
            flagged.where(any_problem).select("batch_id", F.lit(feed).alias("feed"), F.inline(_problem_items(feed)))
        )
    return parts[0].unionByName(parts[1])


def batch_row_checks(landing: Landing, checked: DataFrame | None = None) -> DataFrame:
    """Per delivery with an ok header: its number of data rows and whether any
    field fails. One pass over the rows, reduced per batch on the map side."""
    checked = header_check(landing.batches) if checked is None else checked
    parts = []
    for feed in (schemas.AD_FEED, schemas.PAYMENT_FEED):
        flagged = _rows_with_day(landing, feed, checked).select("batch_id", *_field_problems(feed))
        problem_cols = [c for c in flagged.columns if c.startswith("p_")]
        bad = F.coalesce(*[F.col(c) for c in problem_cols]).isNotNull()
        parts.append(flagged.select("batch_id", bad.alias("bad")))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.max("bad").alias("has_bad_rows"))


def delivery_validity(landing: Landing, checked: DataFrame | None = None) -> DataFrame:
    """One row per delivery with ``valid`` (header ok and no failing field) and
    ``rows`` (data rows, counted for deliveries with an ok header)."""
    checked = header_check(landing.batches) if checked is None else checked
    return (
        landing.batches.join(checked.select("batch_id", "header_ok"), "batch_id")
        .join(batch_row_checks(landing, checked), "batch_id", "left")
        .withColumn("valid", F.col("header_ok") & ~F.coalesce(F.col("has_bad_rows"), F.lit(False)))
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")))
        .drop("has_bad_rows")
    )


def _pairs(deliveries: DataFrame) -> DataFrame:
    """After every delivery, the latest ad and the latest payment delivery of its
    (file_day, shard) so far, in (arrived_at, batch_id) order. ``pair`` is NULL
    unless both exist and both are valid."""
    so_far = Window.partitionBy(*UNIT).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_ad = F.col("feed") == schemas.AD_FEED
    is_pay = F.col("feed") == schemas.PAYMENT_FEED
    steps = deliveries.select(
        *UNIT, "arrived_at", "batch_id",
        F.last(F.when(is_ad, F.col("batch_id")), ignorenulls=True).over(so_far).alias("ad_id"),
        F.last(F.when(is_ad, F.col("valid")), ignorenulls=True).over(so_far).alias("ad_ok"),
        F.last(F.when(is_pay, F.col("batch_id")), ignorenulls=True).over(so_far).alias("pay_id"),
        F.last(F.when(is_pay, F.col("valid")), ignorenulls=True).over(so_far).alias("pay_ok"),
        is_ad.alias("is_ad"), is_pay.alias("is_pay"),
    )
    good = F.col("ad_id").isNotNull() & F.col("pay_id").isNotNull() & F.col("ad_ok") & F.col("pay_ok")
    pair = F.when(good, F.struct("arrived_at", "batch_id", "ad_id", "pay_id"))
    return steps.select(*UNIT, pair.alias("pair"), "is_ad", "is_pay")


def decide_pairs(deliveries: DataFrame) -> DataFrame:
    """The load decision per (file_day, shard) from deliveries carrying ``valid``.

    The loaded pair is the last one in which both deliveries exist and are valid, so
    a bad later pair leaves the earlier loaded pair in place.
    """
    decided = _pairs(deliveries).groupBy(*UNIT).agg(
        F.max("pair").alias("pair"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max(F.col("is_ad").cast("int")).alias("has_ad"),
        F.max(F.col("is_pay").cast("int")).alias("has_pay"),
    )
    status = (
        F.when(F.col("pair").isNotNull(), F.lit("loaded"))
        .when((F.col("has_ad") == 0) | (F.col("has_pay") == 0), F.lit("incomplete"))
        .otherwise(F.lit("refused"))
    )
    return decided.select(
        *UNIT, status.alias("status"),
        F.col("pair.ad_id").alias("ad_batch_id"), F.col("pair.pay_id").alias("payment_batch_id"),
        "deliveries",
    )


def load_ledger(landing: Landing) -> DataFrame:
    """One row per (file_day, shard): status, the loaded ad and payment batch ids
    (NULL if none) and the number of deliveries of both feeds."""
    return decide_pairs(delivery_validity(landing))


def _typed_ts(col: Column) -> Column:
    """Delivered timestamp text as timestamp_ntz; the fraction is cut to microseconds."""
    return F.regexp_replace(col, "T", " ").try_cast("timestamp_ntz")


def typed_rows(rows: DataFrame, feed: str, extra: list[str] | None = None) -> DataFrame:
    """Delivered text rows of one feed as typed raw rows.

    Text columns are kept as delivered; timestamps and numbers are cast. The
    rows come from validated deliveries, so every cast succeeds on them; the
    casts are still ``try_cast`` because the optimizer may push a filter on a
    cast column below the join that picks the loaded deliveries, where it also
    meets rows of refused ones.
    """
    out = []
    for name in schemas.REQUIRED_COLUMNS[feed]:
        c = F.col(name)
        if name == "event_ts":
            c = _typed_ts(c)
        elif name in schemas.NUMBER_COLUMNS[feed]:
            c = c.try_cast("double")
        out.append(c.alias(name))
    return rows.select(*out, *(extra or []))


def loaded_rows(rows: DataFrame, loaded_batch_ids: DataFrame, feed: str, keep_batch: bool = False) -> DataFrame:
    """Typed rows of the loaded deliveries of one feed; ``loaded_batch_ids``
    holds one ``batch_id`` column."""
    picked = rows.join(loaded_batch_ids, "batch_id", "left_semi")
    return typed_rows(picked, feed, ["batch_id"] if keep_batch else None)


def raw_ad_rows(landing: Landing, ledger: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The typed raw ad table: every data row of the loaded ad deliveries."""
    ids = ledger.where(F.col("ad_batch_id").isNotNull()).select(F.col("ad_batch_id").alias("batch_id"))
    return loaded_rows(landing.ad_rows, ids, schemas.AD_FEED, keep_batch)


def raw_payment_rows(landing: Landing, ledger: DataFrame, keep_batch: bool = False) -> DataFrame:
    """The typed raw payment table: every data row of the loaded payment deliveries."""
    ids = ledger.where(F.col("payment_batch_id").isNotNull()).select(F.col("payment_batch_id").alias("batch_id"))
    return loaded_rows(landing.payment_rows, ids, schemas.PAYMENT_FEED, keep_batch)


def restated_kpi_days(landing: Landing, deliveries: DataFrame) -> DataFrame:
    """Per file day, its totals as first loaded and as loaded now.

    ``deliveries`` carry ``valid``. The rows are summed per delivery before they meet
    the first and the last loaded pair of each (file_day, shard), so a delivery that is
    in both is read once.
    """
    units = _pairs(deliveries).where("pair IS NOT NULL").groupBy(*UNIT).agg(F.min("pair").alias("first"), F.max("pair").alias("final"))
    sides = F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}.{i}").alias("batch_id"))
        for side in ("first", "final") for i in ("ad_id", "pay_id")
    ]))
    used = units.select("file_day", sides.alias("u")).select("file_day", "u.*")
    zero = F.lit(0).cast("bigint")
    ads = typed_rows(landing.ad_rows, schemas.AD_FEED, ["batch_id"]).groupBy("batch_id").agg(
        F.count_if(F.col("event_type") == "click").alias("clicks"), F.sum("revenue").alias("ad_revenue"),
        zero.alias("payments"), F.lit(0.0).alias("pay_amount"),
    )
    payments = typed_rows(landing.payment_rows, schemas.PAYMENT_FEED, ["batch_id"]).groupBy("batch_id").agg(
        zero.alias("clicks"), F.lit(0.0).alias("ad_revenue"),
        F.count(F.lit(1)).alias("payments"), F.sum(F.when(F.col("status") == "success", F.col("amount"))).alias("pay_amount"),
    )
    measures = ["clicks", "ad_revenue", "payments", "pay_amount"]
    totals = used.join(ads.unionByName(payments), "batch_id").groupBy("file_day").agg(*[
        F.sum(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{m}") for m in measures for side in ("first", "final")
    ])
    changed = (F.col("first.ad_id") != F.col("final.ad_id")) | (F.col("first.pay_id") != F.col("final.pay_id"))
    days = units.groupBy("file_day").agg(F.count(F.lit(1)).alias("shards"), F.count_if(changed).alias("restated_shards"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in totals.columns if c != "file_day"]
    return days.join(totals, "file_day", "left").select("file_day", "shards", "restated_shards", *filled)
