"""The KPI mart, quality checks and trends on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import mart, quality, trends

D16, D17, D18, D19 = (dt.date(2026, 2, d) for d in (16, 17, 18, 19))


def ads(spark):
    rows = []
    spec = [
        ("2026-02-16", "C001", "impression", 0.0, 0.0, 4),
        ("2026-02-16", "C001", "click", 0.5, 0.0, 2),
        ("2026-02-16", "C001", "conversion", 0.0, 12.0, 1),
        ("2026-02-16", "C002", "click", 0.25, 0.0, 1),
        ("2026-02-16", None, "impression", 0.0, 0.0, 1),
        ("2026-02-18", "C001", "impression", 0.0, 0.0, 2),
        ("2026-02-18", "C001", "click", 1.0, 0.0, 1),
        ("2026-02-18", "C001", "conversion", 0.0, 6.0, 1),
        ("2026-02-19", "C001", "click", None, None, 1),
        ("2026-02-19", "C001", "conversion", None, 18.0, 1),
    ]
    for day, camp, kind, cost, rev, n in spec:
        rows += [(day, None, kind, camp, "A00001", "7", "iOS", "KR", cost, rev)] * n
    return spark.createDataFrame(rows, schemas.RAW_AD_SCHEMA)


def payments(spark):
    spec = [
        ("2026-02-16", "C001", "success", 30.0), ("2026-02-16", "C001", "failed", 10.0),
        ("2026-02-16", "C003", "success", 20.0), ("2026-02-16", "C003", "pending", 5.0),
        ("2026-02-16", None, "failed", 7.0), ("2026-02-18", "C001", "success", 10.0),
    ]
    rows = [(d, None, "O1", "7", c, a, "KRW", s, None) for d, c, s, a in spec]
    return spark.createDataFrame(rows, schemas.RAW_PAYMENT_SCHEMA)


EXPECTED_MART = [
    (D16, "C001", 4, 2, 1, 0.5, 0.5, 1.0, 12.0, 2, 1, 1, 0.5, 30.0),
    (D16, "C002", 0, 1, 0, 0.0, 0.0, 0.25, 0.0, 0, 0, 0, 0.0, 0.0),
    (D16, "C003", 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 2, 1, 0, 0.5, 20.0),
    (D16, None, 1, 0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0.0, 0.0),
    (D16, None, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 1, 0, 1, 0.0, 0.0),
    (D18, "C001", 2, 1, 1, 0.5, 1.0, 1.0, 6.0, 1, 1, 0, 1.0, 10.0),
    (D19, "C001", 0, 1, 1, 0.0, 1.0, 0.0, 18.0, 0, 0, 0, 0.0, 0.0),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_mart_matches_worked_example(spark):
    out = mart.daily_campaign_kpi(ads(spark), payments(spark))
    assert out.columns == schemas.MART_COLUMNS
    assert _sorted(out.collect()) == _sorted(EXPECTED_MART)


def test_mart_ignores_row_order_and_partitioning(spark):
    a, p = ads(spark), payments(spark)
    shuffled = mart.daily_campaign_kpi(a.repartition(7).orderBy(F.rand(3)), p.repartition(3).orderBy(F.rand(5)))
    assert _sorted(shuffled.collect()) == _sorted(mart.daily_campaign_kpi(a, p).collect())


def test_mart_sums_equal_raw_sums(spark):
    a, p = ads(spark), payments(spark)
    m = mart.daily_campaign_kpi(a, p).agg(F.sum("clicks"), F.sum("payments_total"), F.sum("ad_revenue")).first()
    assert m[0] == a.where("event_type = 'click'").count()
    assert m[1] == p.count()
    assert m[2] == a.agg(F.sum("revenue")).first()[0]


def test_quality_checks_and_score(spark):
    a, p = ads(spark), payments(spark)
    m = mart.daily_campaign_kpi(a, p)
    got = {r.event_date: tuple(r)[1:] for r in quality.dq_checks(a, p, m).collect()}
    assert got == {
        D16: (9, 5, 5, 1, 0.4, 70),
        D17: (0, 0, 0, 0, None, 0),
        D18: (4, 1, 1, 0, 0.0, 100),
        D19: (2, 0, 1, 0, 0.0, 60),
    }


def test_quality_report_formats_rate_and_score(spark):
    a, p = ads(spark), payments(spark)
    reports = {r.event_date: r.report for r in quality.dq_report(quality.dq_checks(a, p, mart.daily_campaign_kpi(a, p))).collect()}
    assert "2026-02-16" in reports[D16] and "0.4000" in reports[D16] and "70 / 100" in reports[D16]
    assert "N/A" in reports[D17] and "0 / 100" in reports[D17]


def test_trends_use_calendar_days_not_rows(spark):
    totals = trends.daily_totals(mart.daily_campaign_kpi(ads(spark), payments(spark)))
    ctx = trends.kpi_change(trends.comparison_context(totals))
    got = {r.event_date: r for r in ctx.collect()}
    assert abs(got[D16].ctr - 0.1) < 1e-12
    assert got[D16].yday_ad_revenue is None and got[D16].w7_ad_revenue is None
    assert got[D18].yday_ad_revenue is None and got[D18].w7_ad_revenue == 12.0
    assert got[D18].revenue_vs_yday == "N/A" and got[D18].revenue_vs_w7 == "-50.00%"
    assert got[D19].yday_ad_revenue == 6.0 and got[D19].w7_ad_revenue == 9.0
    assert got[D19].revenue_vs_yday == "200.00%" and got[D19].revenue_vs_w7 == "100.00%"
    assert got[D19].w7_days == 2


def test_change_labels_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (-0.001,), (None,), (1234567.5,)], "x double")
    from adpulse.functions.numbers import pct_label
    assert [r[0] for r in df.select(pct_label(F.col("x"))).collect()] == ["0.12%", "-0.00%", "N/A", "1234567.50%"]


def test_weekly_rollup_recomputes_rates(spark):
    weekly = mart.weekly_campaign_kpi(mart.daily_campaign_kpi(ads(spark), payments(spark)))
    c001 = weekly.where("campaign_id = 'C001'").first()
    assert c001.week_start == dt.date(2026, 2, 16) and c001.days == 3
    assert c001.impressions == 6 and c001.clicks == 4 and abs(c001.ctr - 4 / 6) < 1e-12
    nulls = weekly.where("campaign_id IS NULL").first()
    assert nulls.days == 1 and nulls.payments_total == 1


def test_week_and_hour_cuts_ignore_the_session_time_zone(spark):
    from adpulse.functions.dates import hour_start, week_start

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on 2026-03-08 does not exist on that zone's clock; without a zone it is an ordinary hour.
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30), dt.date(2026, 3, 8))], "ts timestamp_ntz, d date")
        row = df.select(hour_start(F.col("ts")).alias("h"), week_start(F.col("d")).alias("w")).first()
        assert row.h == dt.datetime(2026, 3, 8, 2, 0) and row.w == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fixed_decimals_round_the_exact_binary_value(spark):
    from adpulse.functions.numbers import fixed

    values = [5e-05, -5e-05, 0.00015, 2.675, 2.665, 0.125, 1 / 160, 0.0, 12345.6785, 2.5, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (2, 4):
        got = [r[0] for r in df.select(fixed(F.col("x"), places)).collect()]
        assert got == [f"{v:.{places}f}" for v in values]
