"""Reach over date ranges, level shifts, change drivers and the order history, against
plain versions."""

import datetime as dt
import os
import random
import re
import statistics
import tempfile
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from adpulse.operators import audience, changes, trends
from adpulse.plans import kpi_sql, serving
from adpulse.plans.order_history import OrderHistory
from adpulse.sources.landing import Landing, read_landing
from adpulse.sources.tables import Store
from tests.compare import duck, rows_of_duck, rows_of_spark


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_range_reach_is_close_to_exact(spark, request, scale):
    root = request.getfixturevalue(scale)
    want = {r[:3]: r[3:] for r in rows_of_duck(duck(root), kpi_sql.RANGE_REACH_SQL)}
    got = {r[:3]: r[3:] for r in rows_of_spark(serving.range_reach_run(spark, root))}
    assert got.keys() == want.keys() and (len(want) > 1000 or scale == "odd")
    for key, (impressions, users) in want.items():
        assert got[key][0] == impressions and abs(got[key][1] - users) <= 0.02 * users


def test_a_stored_day_is_replaced_alone(spark):
    row = lambda day, user: (f"2026-01-0{day}", "impression", "C1", user)
    ads = lambda *rows: spark.createDataFrame(rows, "event_date string, event_type string, campaign_id string, user_id string")
    path = _folder()
    serving.store_reach(spark, audience.daily_reach_summaries(ads(row(1, "a"), row(1, "a"), row(2, "b"))), path)
    stored = serving.store_reach(spark, audience.daily_reach_summaries(ads(row(2, "a"), row(2, "c"))), path)
    assert audience.reach_between(stored, "2026-01-01", "2026-01-02").collect() == [("C1", 4, 2.0)]
    assert audience.reach_between(stored, "2026-01-01", "2026-01-01").collect() == [("C1", 2, 1.0)]


def test_funnel_keeps_no_state_for_each_user(spark):
    """Steps at the same moment count, earlier ones don't; nothing but a campaign is a key in memory."""
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    event = lambda user, hour, kind: ("C1", user, at(hour), kind)
    ads = [event("a", 1, "impression"), event("a", 1, "click"), event("a", 2, "conversion"), event("a", 9, "impression")] * 2
    ads += [event("b", 5, "impression"), event("b", 4, "click"), event("b", 6, "conversion"), event("c", 3, "click"), event("d", 3, "view")]
    columns = "campaign_id string, user_id string, event_ts timestamp_ntz"
    payments = spark.createDataFrame([event("a", 1, "success"), event("a", 4, "success"), event("a", 3, "failed")], f"{columns}, status string")
    funnel = audience.campaign_user_funnel(spark.createDataFrame(ads, f"{columns}, event_type string"), payments)
    assert funnel.collect() == [("C1", 2, 1, 1, 1, 3.0)]
    plan = funnel._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any("user_id" in k for k in keys)


def plain_shifts(values):
    found, base, up, down = [], [], [], []
    m = s = None
    for i, x in enumerate(values):
        if s is None:
            base.append(x)
            if len(base) >= 28 and len(set(base)) > 1:
                m, s = statistics.fmean(base), statistics.pstdev(base)
            continue
        z = max(-2, min(2, (x - m) / s))
        up.append(max(0, (up[-1] if up else 0) + z - 0.5))
        down.append(max(0, (down[-1] if down else 0) - z - 0.5))
        for name, sums in (("up", up), ("down", down)):
            if sums[-1] > 5:
                run = next((k for k, v in enumerate(reversed(sums)) if v == 0), len(sums))
                found.append((i, name, i - run + 1, m, statistics.fmean(values[i - run + 1:i + 1])))
                base, up, down, m, s = [], [], [], None, None
                break
    return found


def test_level_shifts_match_a_plain_loop():
    rnd = random.Random(2)
    series = [[rnd.gauss(rnd.choice((10, 14)), 1) for _ in range(rnd.randrange(90))] for _ in range(40)]
    series += [[10 + i % 3 + 5 * (i >= 61) - 9 * (i >= 132) for i in range(200)], [3.0] * 90, [3.0] * 40 + [9.0] * 60, []]
    # One odd day is no shift.
    series.append([10.0 + i % 2 + 900 * (i == 50) for i in range(90)])
    for values in series:
        got, want = changes.level_shifts(values), plain_shifts(values)
        assert [g[:3] for g in got] == [w[:3] for w in want]
        assert all(g[3:] == pytest.approx(w[3:]) for g, w in zip(got, want))
    planted = changes.level_shifts(series[40])
    assert [(d, s) for _, d, s, *_ in planted] == [("up", 61), ("down", 132)] and not changes.level_shifts(series[-1])


def test_level_shifts_of_campaigns(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(i)
    rows = [(day(i), c, 5.0 + i % 2 + jump * (i >= 41), 1.0) for i in range(60) for c, jump in (("A", 9.0), ("B", 0.0), (None, 9.0))]
    mart = spark.createDataFrame(rows, "event_date date, campaign_id string, ad_revenue double, ad_cost double").orderBy(F.rand(1))
    got = changes.campaign_level_shifts(mart).collect()
    assert [tuple(r) for r in got] == [("A", "ad_revenue", day(44), "up", day(41), 5.5, 14.5)]


def plain_drivers(rows):
    """Picks by trying every part of every day."""
    fields, out = changes.PART_FIELDS, set()
    days = {r[0] for r in rows}
    for day in days:
        before = day - dt.timedelta(1)
        if before not in days:
            continue
        left = [r for r in rows if r[0] in (day, before)]
        change = lambda own: round(sum((r[4] or 0) * (1 if r[0] == day else -1) for r in own), 6)
        sums = lambda own: (round(sum(r[4] or 0 for r in own if r[0] == before), 6), round(sum(r[4] or 0 for r in own if r[0] == day), 6), change(own))
        way = (change(left) > 0) - (change(left) < 0)
        for rank in (1, 2, 3):
            parts = {(f, tuple(r[1 + i] for i in f)) for r in left for n in (1, 2, 3) for f in combinations(range(3), n)}
            inside = lambda r, p: all(r[1 + i] == v for i, v in zip(*p))
            place = lambda p: [(2, "") if i not in p[0] else (0, "") if p[1][p[0].index(i)] is None else (1, p[1][p[0].index(i)]) for i in range(3)]
            ranked = sorted((-way * change([r for r in left if inside(r, p)]), len(p[0]), place(p), p) for p in parts)
            if not ranked or ranked[0][0] >= 0:
                break
            best = ranked[0][3]
            values = [best[1][best[0].index(i)] if i in best[0] else None for i in range(3)]
            out.add((day, rank, ",".join(fields[i] for i in best[0]), *values, *sums([r for r in left if inside(r, best)])))
            left = [r for r in left if not inside(r, best)]
        out.add((day, 0, "", None, None, None, *sums(left)))
    return out


def test_change_drivers_match_trying_every_part(spark):
    rnd = random.Random(6)
    rows = []
    for d, c, o, k in product(range(9), ["C1", "C2", None, "c1"], ["iOS", "Web"], ["KR", None]):
        if d != 4 and rnd.random() < 0.8:
            # Whole amounts, so that ties are common.
            rows.append((dt.date(2026, 1, 1 + d), c, o, k, None if rnd.random() < 0.1 else float(rnd.randrange(5))))
    rows += [(dt.date(2026, 1, 20), "C1", "Web", "KR", 5.0), (dt.date(2026, 1, 21), "C1", "Web", "KR", 7.0)]
    frame = spark.createDataFrame(rows, "event_date date, campaign_id string, device_os string, country string, revenue double")
    ads = frame.withColumn("event_date", F.col("event_date").cast("string"))
    got = {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in changes.day_change_drivers(ads, _folder()).collect()}
    assert got == plain_drivers(rows)


def test_order_history_in_several_runs(spark, odd):
    landing = read_landing(spark, odd)
    whole = OrderHistory(spark, Store(_folder())).check(landing).drop("run")
    steps = OrderHistory(spark, Store(_folder()))
    for last in ("2026-01-20", "2026-02-20", "2027-01-01", "2027-01-01"):
        part = landing.batches.where(F.col("arrived_at") < F.to_timestamp_ntz(F.lit(f"{last} 00:00:00")))
        checked = steps.check(Landing(part, landing.ad_rows, landing.payment_rows))
    assert sorted(map(tuple, checked.drop("run").collect())) == sorted(map(tuple, whole.collect()))
    assert whole.where("same_file_ids > 0 AND dropped_ids > 0").count() > 0


def test_a_week_of_failed_payments_is_no_spike(spark):
    day = lambda i: dt.date(2026, 1, 1 + i)
    row = lambda i, conversions, revenue, failed: (day(i), "C1", conversions, revenue, 10, failed)
    rows = [row(i, 10, 100.0, 10) for i in range(7)] + [row(7, 4, 1.0, 10), row(8, 10, 1.0, 10)]
    mart = spark.createDataFrame(rows, "event_date date, campaign_id string, conversions long, ad_revenue double, payments_total long, payments_failed long")
    got = trends.campaign_anomaly_flags(mart).collect()
    # Four conversions are too few to tell a drop.
    assert [(r.event_date, r.revenue_drop, r.fail_spike, r.fail_z) for r in got] == [(day(8), True, False, None)]
