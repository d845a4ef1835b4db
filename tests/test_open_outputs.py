"""Queries whose output has no fixed SQL: checked against brute force, bounds
and round trips."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from adpulse.plans import quality, runs, serving, trends
from adpulse.plans.inputs import Inputs


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_reach_estimate_within_two_percent(spark, request, scale):
    root = request.getfixturevalue(scale)
    est = {r.campaign_id: (r.impressions, r.reach_estimate) for r in serving.approx_campaign_reach(spark, root).collect()}
    ads = Inputs(spark, root).raw_ads.where(
        (F.col("event_type") == "impression") & F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
    )
    exact = {r.campaign_id: (r.n, r.d) for r in ads.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d")).collect()}
    assert set(est) == set(exact)
    for c, (n, d) in exact.items():
        assert est[c][0] == n
        assert abs(est[c][1] - d) <= 0.02 * d, (c, est[c], d)


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_quantiles_within_rank_bound(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = {r.campaign_id: r for r in serving.approx_payment_amount_quantiles(spark, root).collect()}
    pays = Inputs(spark, root).raw_payments.where(
        (F.col("status") == "success") & F.col("amount").isNotNull() & F.col("campaign_id").isNotNull()
    )
    amounts = {}
    for r in pays.select("campaign_id", "amount").collect():
        amounts.setdefault(r.campaign_id, []).append(r.amount)
    assert set(got) == set(amounts)
    for c, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[c].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == getattr(got[c], name)]
            assert any(abs(p - target) <= slack for p in positions), (c, name, target, positions[:3])


def test_reports_carry_the_scored_values(spark, tiny):
    scored = {r.event_date: r for r in quality.dq_score(spark, tiny).collect()}
    written = {r.day: r.report for r in runs.write_dq_reports(spark, tiny).collect()}
    assert len(written) == len(scored)
    for day, s in scored.items():
        text = written[day.strftime("%Y%m%d")]
        assert day.isoformat() in text
        assert f"ad rows: {s.ad_rows}" in text and f"payment rows: {s.payment_rows}" in text
        assert f"mart rows: {s.mart_rows}" in text and f"duplicate keys: {s.duplicate_keys}" in text
        rate = "N/A" if s.fail_rate is None else f"{s.fail_rate:.4f}"
        assert f"fail rate: {rate}" in text and f"{s.score} / 100" in text
        assert text.endswith("\n")


def test_briefs_hold_every_value_in_plain_decimals(spark, tiny):
    ctx = {r.event_date: r for r in trends.kpi_change(spark, tiny).collect()}
    briefs = {r.event_date: r.brief for r in trends.insight_prompts(spark, tiny).collect()}
    assert set(briefs) == set(ctx)
    for day, brief in briefs.items():
        assert day.isoformat() in brief and "## 1) 오늘 요약" in brief
        assert not re.search(r"[0-9][eE][+-]?[0-9]", brief)
        for label in ("revenue_vs_yday", "cost_vs_yday", "failed_vs_yday", "success_rate_vs_yday", "revenue_vs_w7", "failed_vs_w7"):
            assert f"{label}: {getattr(ctx[day], label)}" in brief
        assert "~" in brief


def test_storing_insights_is_idempotent_and_order_free(spark):
    t = dt.datetime(2026, 3, 1, 8)
    # Summaries made up for the test.
    rows = [
        (1, "2026-03-01", t, "## 1) 오늘 요약\n- first"),
        (2, "2026-03-01", t + dt.timedelta(hours=2), "## 1) 오늘 요약\n- second 장애"),
        (3, "2026-03-02", t, "plain"),
        (4, "2026-03-02", t + dt.timedelta(hours=1), "　"),
    ]
    df = spark.createDataFrame(rows, "summary_id bigint, event_date string, written_at timestamp_ntz, summary_md string")
    now = F.lit(dt.datetime(2026, 3, 3)).cast("timestamp_ntz")
    store = runs.fresh_store(spark, "insight_test")
    once = sorted(map(tuple, runs.store_insights(spark, df, store, now).collect()))
    twice = sorted(map(tuple, runs.store_insights(spark, df, store, now).collect()))
    stepwise = runs.fresh_store(spark, "insight_test_steps")
    for sid in (1, 2, 3, 4):
        result = runs.store_insights(spark, df.where(F.col("summary_id") == sid), stepwise, now)
    assert once == twice == sorted(map(tuple, result.collect()))
    assert [(r[0], r[1], r[2]) for r in once] == [("2026-03-01", "second 장애", "MEDIUM"), ("2026-03-02", "Daily KPI Insight", "LOW")]
