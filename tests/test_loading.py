"""Delivery validation, load decisions, the restartable load and the stream."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import ledger
from adpulse.plans.loader import DeliveryLoader
from adpulse.plans.runs import resume_load, run_days, unit_row_counts
from adpulse.sources.landing import Landing, only_batches, read_landing
from adpulse.sources.tables import Store
from adpulse.streaming.deliveries import payment_fail_rate, run_delivery_stream

AD_HEADER = ",".join(schemas.AD_COLUMNS)
PAY_HEADER = ",".join(schemas.PAYMENT_COLUMNS)
BATCH_SCHEMA = "batch_id bigint, feed string, file_name string, file_day string, shard int, header string, arrived_at timestamp_ntz"
AD_ROW_SCHEMA = "batch_id bigint, " + ", ".join(f"{c} string" for c in schemas.AD_COLUMNS)
PAY_ROW_SCHEMA = "batch_id bigint, " + ", ".join(f"{c} string" for c in schemas.PAYMENT_COLUMNS)
T0 = dt.datetime(2026, 2, 17, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def ad(batch, day, kind="impression", camp="C001", ts=None, cost="0.0", rev="0.0"):
    return (batch, day, ts or f"{day} 10:00:00", kind, camp, "A00001", "7", "iOS", "KR", cost, rev)


def pay(batch, day, status="success", camp="C001", amount="10.5"):
    return (batch, day, f"{day} 11:00:00", "O1", "7", camp, amount, "KRW", status, None)


def landing(spark, batches, ads, pays):
    return Landing(
        spark.createDataFrame(batches, BATCH_SCHEMA),
        spark.createDataFrame(ads, AD_ROW_SCHEMA),
        spark.createDataFrame(pays, PAY_ROW_SCHEMA),
    )


def scenario(spark):
    """Made-up deliveries for two days and two shards:
    2026-02-16/0: ad 1 + pay 2 load; a later ad 3 with a bad number fails, so 1+2 stay.
    2026-02-16/1: ad 4 only: incomplete.
    2026-02-17/0: ad 5 lacks a column; pay 6 fine: refused. Then ad 7 fixes it: loaded 7+6.
    2026-02-17/1: ad 8 + header-only pay 9 (padded, recased header): loaded with no payments.
    """
    d16, d17 = "2026-02-16", "2026-02-17"
    padded = " EVENT_DATE ,event_ts,order_id,user_id,campaign_id,amount,currency,status,fail_reason,extra"
    batches = [
        (1, "ad_events", "a", d16, 0, AD_HEADER, at(0)),
        (2, "payment_events", "p", d16, 0, PAY_HEADER, at(1)),
        (3, "ad_events", "a", d16, 0, AD_HEADER, at(2)),
        (4, "ad_events", "a", d16, 1, AD_HEADER, at(0)),
        (5, "ad_events", "a", d17, 0, AD_HEADER.replace(",revenue", ""), at(3)),
        (6, "payment_events", "p", d17, 0, PAY_HEADER, at(3)),
        (7, "ad_events", "a", d17, 0, AD_HEADER, at(30)),
        (8, "ad_events", "a", d17, 1, AD_HEADER, at(4)),
        (9, "payment_events", "p", d17, 1, padded, at(5)),
    ]
    ads = [
        ad(1, d16), ad(1, d16), ad(1, d16, "click", cost="0.5"),
        ad(3, d16), ad(3, d16, "click", cost="1,25"),
        ad(4, d16),
        (5, d17, f"{d17} 10:00:00", "impression", "C002", "A1", "8", "Web", "JP", "0", None),
        ad(7, d17, "conversion", "C002", ts=f"{d17}T23:59:59.1234567", rev="1e1"),
        ad(8, d17, "impression", None), ad(8, d17, " Click", "c001"),
    ]
    pays = [pay(2, d16), pay(2, d16, "failed"), pay(6, d17, "FAILED", "C002", "-3")]
    return landing(spark, batches, ads, pays)


def test_header_check_ignores_case_padding_and_order(spark):
    checked = {r.batch_id: r for r in ledger.header_check(scenario(spark).batches).collect()}
    assert checked[5].missing_columns == ["revenue"] and not checked[5].header_ok
    assert checked[9].header_ok and checked[9].extra_columns == ["extra"]


def test_field_problems(spark):
    d = "2026-02-16"
    rows = [
        ad(1, None, ts=f"{d} 10:00:00"), ad(1, "2026-02-30", ts=f"{d} 10:00:00"),
        ad(1, "2026-02-15", ts=f"{d} 10:00:00"), ad(1, "2026/02/16", ts=f"{d} 10:00:00"),
        ad(1, d, ts="2026-02-16 24:00:00"), ad(1, d, ts="2026-02-16T10:00:00.1234567890"),
        ad(1, d, ts="2026-02-16 10:00:00\n"), ad(1, d, cost="n/a"), ad(1, d, cost=".5"), ad(1, d, rev="-1.5E+3"),
        ad(1, d, rev="1."),
    ]
    l = landing(spark, [(1, "ad_events", "a", d, 0, AD_HEADER, at(0))], rows, [])
    got = sorted((r.column_name, r.value or "", r.problem) for r in ledger.row_problems(l).collect())
    assert got == sorted([
        ("event_date", "", "no_date"), ("event_date", "2026-02-30", "bad_date"),
        ("event_date", "2026-02-15", "other_day"), ("event_date", "2026/02/16", "bad_date"),
        ("event_ts", "2026-02-16 24:00:00", "bad_timestamp"),
        ("event_ts", "2026-02-16T10:00:00.1234567890", "bad_timestamp"),
        ("event_ts", "2026-02-16 10:00:00\n", "bad_timestamp"),
        ("cost", "n/a", "bad_number"), ("revenue", "1.", "bad_number"),
    ])


def test_ledger_keeps_last_good_pair(spark):
    got = {(r.file_day, r.shard): (r.status, r.ad_batch_id, r.payment_batch_id, r.deliveries) for r in ledger.load_ledger(scenario(spark)).collect()}
    assert got == {
        ("2026-02-16", 0): ("loaded", 1, 2, 3),
        ("2026-02-16", 1): ("incomplete", None, None, 1),
        ("2026-02-17", 0): ("loaded", 7, 6, 3),
        ("2026-02-17", 1): ("loaded", 8, 9, 2),
    }


def test_raw_rows_keep_text_and_cast_values(spark):
    l = scenario(spark)
    raw = ledger.raw_ad_rows(l, ledger.load_ledger(l)).collect()
    assert len(raw) == 6
    conv = [r for r in raw if r.event_type == "conversion"][0]
    assert conv.event_ts == dt.datetime(2026, 2, 17, 23, 59, 59, 123456) and conv.revenue == 10.0
    assert sorted(r.campaign_id or "" for r in raw if r.event_date == "2026-02-17") == ["", "C002", "c001"]
    pays = ledger.raw_payment_rows(l, ledger.load_ledger(l)).collect()
    assert sorted((p.status, p.amount) for p in pays) == [("FAILED", -3.0), ("failed", 10.5), ("success", 10.5)]


def _store():
    return Store(os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store"))


def _tables(loader):
    ads = sorted(tuple(r) for r in loader.raw_ads(with_shard=True).fillna("").collect())
    pays = sorted(tuple(r) for r in loader.raw_payments(with_shard=True).fillna("").collect())
    units = sorted(tuple(r) for r in unit_row_counts(loader).collect())
    mart = sorted(tuple(r) for r in loader.mart().fillna("").collect())
    return ads, pays, units, mart


def test_restart_after_stop_gives_same_tables(spark):
    l = scenario(spark)
    whole = DeliveryLoader(spark, _store())
    resume_load(whole, l, days_per_job=1)
    stopped = DeliveryLoader(spark, _store())
    assert resume_load(stopped, l, days_per_job=1, max_jobs=1) == 1
    resume_load(stopped, l, days_per_job=1)
    assert _tables(stopped) == _tables(whole)
    assert resume_load(stopped, l, days_per_job=1) == 0
    units = {(r.file_day, r.shard): (r.ad_rows, r.payment_rows) for r in unit_row_counts(whole).collect()}
    assert units[("2026-02-16", 0)] == (3, 2) and units[("2026-02-16", 1)] == (0, 0)
    assert units[("2026-02-17", 1)] == (2, 0)


def test_redelivery_replaces_rows_of_its_unit_only(spark):
    l = scenario(spark)
    loader = DeliveryLoader(spark, _store())
    early = l.batches.where(F.col("arrived_at") < F.lit(at(10)))
    loader.apply(l, early)
    before = {(r.file_day, r.shard): r.status for r in loader.ledger().collect()}
    assert before[("2026-02-17", 0)] == "refused"
    changed = loader.apply(l, l.batches)
    assert [(r.file_day, r.shard) for r in changed.collect()] == [("2026-02-17", 0)]
    fresh = DeliveryLoader(spark, _store())
    fresh.apply(l, l.batches)
    assert _tables(loader) == _tables(fresh)


def test_stream_in_many_batches_equals_batch_load(spark):
    l = scenario(spark)
    batch = DeliveryLoader(spark, _store())
    batch.apply(l, l.batches)
    store = _store()
    # The first four deliveries arrive on one day, the others later.
    early = Landing(l.batches.where(F.col("arrived_at") < F.lit(at(10))), l.ad_rows, l.payment_rows)
    run_delivery_stream(spark, early, store)
    streamed = run_delivery_stream(spark, l, store)
    again = run_delivery_stream(spark, l, store)
    assert _tables(streamed) == _tables(batch) == _tables(again)
    rates = {(r.event_date, r.campaign_id): (r.payments_total, r.payments_failed) for r in payment_fail_rate(streamed).collect()}
    assert rates[(dt.date(2026, 2, 16), "C001")] == (2, 1) and rates[(dt.date(2026, 2, 17), "C002")] == (1, 0)


def test_stream_takes_deliveries_in_arrival_order_and_resumes(spark, monkeypatch):
    l = scenario(spark)
    # Made-up arrivals on three days; the rows of the table are in no order.
    days = F.when(F.col("batch_id").isin(1, 2, 8, 9), 0).when(F.col("batch_id").isin(3, 4), 1).otherwise(2)
    spread = l.batches.withColumn("arrived_at", F.timestamp_add("DAY", days, F.col("arrived_at")))
    l = Landing(spread.orderBy(F.rand(1)), l.ad_rows, l.payment_rows)
    taken, apply, stop = [], DeliveryLoader.apply, [2]

    def watched(self, tables, batches):
        if len(taken) == stop[0]:
            stop[0] = None
            raise RuntimeError("stopped")
        taken.append(sorted(r.batch_id for r in self.new_deliveries(batches).collect()))
        return apply(self, tables, batches)

    monkeypatch.setattr(DeliveryLoader, "apply", watched)
    store = _store()
    with pytest.raises(Exception, match="stopped"):
        run_delivery_stream(spark, l, store)
    streamed = run_delivery_stream(spark, l, store)
    monkeypatch.undo()
    order = sorted(l.batches.collect(), key=lambda r: (r.arrived_at, r.batch_id))
    assert len(taken) >= 3
    ends = [max((r.arrived_at, r.batch_id) for r in order if r.batch_id in lot) for lot in taken]
    starts = [min((r.arrived_at, r.batch_id) for r in order if r.batch_id in lot) for lot in taken]
    assert all(end < start for end, start in zip(ends, starts[1:]))
    assert sorted(b for lot in taken for b in lot) == list(range(1, 10))
    whole = DeliveryLoader(spark, _store())
    whole.apply(l, l.batches)
    assert _tables(streamed) == _tables(whole)


def test_day_run_twice_is_the_same(spark):
    l = scenario(spark)
    store = _store()
    days = spark.createDataFrame([(dt.date(2026, 2, 17),)], "event_date date")
    first = sorted(tuple(r) for r in run_days(spark, l, store, days).collect())
    second = sorted(tuple(r) for r in run_days(spark, l, store, days).collect())
    assert first == second == [(dt.date(2026, 2, 17), 2, 0, 3, 1, 3, 0, 0.0, 100)]
    reports = os.listdir(store.path("reports", "dq"))
    assert [r for r in reports if r.startswith("day=")] == ["day=20260217"]


def test_backfill_equals_daily_runs_in_any_order(spark):
    l = scenario(spark)
    days = [dt.date(2026, 2, 16), dt.date(2026, 2, 17)]
    whole = _store()
    all_days = spark.createDataFrame([(d,) for d in days], "event_date date")
    full = sorted(tuple(r) for r in run_days(spark, l, whole, all_days).collect())
    stepwise = _store()
    rows = []
    for d in reversed(days):
        rows += [tuple(r) for r in run_days(spark, l, stepwise, spark.createDataFrame([(d,)], "event_date date")).collect()]
    assert sorted(rows) == full
    assert _tables(DeliveryLoader(spark, whole)) == _tables(DeliveryLoader(spark, stepwise))


def test_single_day_brief_is_picked_after_comparisons(spark):
    from adpulse.plans.runs import brief_for_day, daily_briefs
    from tests.test_mart import ads, payments
    from adpulse.operators import mart as mart_ops

    m = mart_ops.daily_campaign_kpi(ads(spark), payments(spark))
    one = brief_for_day(m, "2026-02-19").collect()
    assert len(one) == 1 and one[0].revenue_vs_w7 == "100.00%"
    assert one[0] == [r for r in daily_briefs(m).collect() if r.event_date == dt.date(2026, 2, 19)][0]
    assert brief_for_day(m, "2026-02-17").count() == 0


@pytest.mark.parametrize("step", [1, 5, 6])
def test_stop_after_any_write_is_redone(spark, monkeypatch, step):
    """A load stopped before one of its writes, followed by a delivery without rows and
    a restart, ends with the tables of a load that never stopped."""
    l = scenario(spark)
    early = l.batches.where("batch_id <> 7")
    d = "2026-02-16"
    emptied = spark.createDataFrame([(20, "ad_events", "a", d, 0, AD_HEADER, at(40))], BATCH_SCHEMA)
    later = Landing(l.batches.unionByName(emptied), l.ad_rows, l.payment_rows)
    stopped, done = DeliveryLoader(spark, _store()), []
    stopped.apply(l, early)
    before = _tables(stopped)

    def stopping(real):
        def write(self, *args):
            if len(done) >= step:
                raise RuntimeError("stopped")
            done.append(args)
            return real(self, *args)
        return write

    with monkeypatch.context() as m:
        m.setattr(DeliveryLoader, "_write", stopping(DeliveryLoader._write))
        m.setattr(DeliveryLoader, "_commit", stopping(DeliveryLoader._commit))
        with pytest.raises(RuntimeError):
            stopped.apply(l, l.batches)
    assert _tables(stopped) == before
    resume_load(stopped, later)
    whole = DeliveryLoader(spark, _store())
    whole.apply(later, later.batches)
    assert _tables(stopped) == _tables(whole)


def test_only_the_ids_of_new_deliveries_are_read(spark, tiny):
    landing = read_landing(spark, tiny)
    sub = only_batches(landing, landing.batches.where("file_day = '2026-02-16'"))
    plan = ledger.delivery_validity(sub)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "event_ts" in line]
    assert scans and all("GreaterThanOrEqual(batch_id" in line for line in scans)


def test_day_emptied_by_redelivery_leaves_no_mart_rows(spark):
    d = "2026-02-20"
    batches = [
        (1, "ad_events", "a", d, 0, AD_HEADER, at(0)),
        (2, "payment_events", "p", d, 0, PAY_HEADER, at(0)),
        (3, "ad_events", "a", d, 0, AD_HEADER, at(5)),
        (4, "payment_events", "p", d, 0, PAY_HEADER, at(5)),
    ]
    # Files 3 and 4 are redeliveries holding only a header.
    l = landing(spark, batches, [ad(1, d), ad(1, d, "click", cost="1")], [pay(2, d)])
    loader = DeliveryLoader(spark, _store())
    loader.apply(l, l.batches.where("batch_id <= 2"))
    assert loader.mart().count() == 1 and loader.raw_ads().count() == 2
    loader.apply(l, l.batches)
    assert loader.mart().count() == 0 and loader.raw_ads().count() == 0 and loader.raw_payments().count() == 0
    units = {(r.file_day, r.shard): (r.ad_batch_id, r.payment_batch_id, r.ad_rows, r.payment_rows) for r in unit_row_counts(loader).collect()}
    assert units == {(d, 0): (3, 4, 0, 0)}
