"""Headlines, risk labels and the SQL audit on hand-written cases."""

from pyspark.sql import functions as F

from adpulse.operators import audit, insights

H = "## 1) 오늘 요약"

# Summaries made up for the test.
SUMMARIES = [
    (f"{H}\n- Revenue flat\n## 2) 이상 징후", "Revenue flat", "MEDIUM"),
    (f"{H}\n\n-- 결제 불가", "결제 불가", "HIGH"),
    ("All quiet", "Daily KPI Insight", "LOW"),
    ("ANOMALY seen", "Daily KPI Insight", "MEDIUM"),
    (H + "\n" + "\n".join(f"line {i}" for i in range(6)) + "\n- late", "late", "LOW"),
    (H + "\n" + "\n".join(f"line {i}" for i in range(7)) + "\n- late", "Daily KPI Insight", "LOW"),
    (f"{H}\n---\n- real", "", "LOW"),
    (f"{H}\n- " + "x" * 200, "x" * 180, "LOW"),
    (f"　{H} (세 줄)\r\n\t- 탭 bullet　", "탭 bullet", "LOW"),
    (f"{H} - after a line separator", "after a line separator", "LOW"),
    (None, "Daily KPI Insight", "LOW"),
    (" \t ", "Daily KPI Insight", "LOW"),
]


def test_headline_and_risk(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SUMMARIES)], "summary_id bigint, summary_md string")
    out = df.select("summary_id", insights.headline(F.col("summary_md")).alias("h"), insights.risk_level(F.col("summary_md")).alias("r"))
    got = {r.summary_id: (r.h, r.r) for r in out.collect()}
    assert got == {i: (h, r) for i, (_, h, r) in enumerate(SUMMARIES)}


def test_newest_summary_per_day_refuses_blank(spark):
    import datetime as dt

    t = dt.datetime(2026, 2, 1, 9)
    rows = [
        (1, "2026-02-01", t, "old"),
        (2, "2026-02-01", t + dt.timedelta(hours=1), "new"),
        (3, "2026-02-01", t + dt.timedelta(hours=1), "newer id"),
        (4, "2026-02-01", t + dt.timedelta(hours=5), "   "),
        (5, "2026-02-02", t, None),
    ]
    df = spark.createDataFrame(rows, "summary_id bigint, event_date string, written_at timestamp_ntz, summary_md string")
    got = {r.event_date: (r.summary_id, r.superseded, r.refused) for r in insights.newest_summaries(df).collect()}
    assert got == {"2026-02-01": (3, 2, 1), "2026-02-02": (None, 0, 1)}
    stored = insights.labelled_insights(df)
    assert [r.event_date for r in stored.collect()] == ["2026-02-01"]


K = "mart.daily_campaign_kpi"
I = "mart_daily_insight"
# Logged answers made up for the test: (id, text, lenient reason, strict reason); None means accepted.
LOG = [
    (1, f"SELECT * FROM {K} WHERE clicks > 100 ORDER BY clicks", None, None),
    (2, f"SELECT event_date, ctr FROM {K} LIMIT 25;", None, None),
    (3, f"SELECT ctr FROM {K}; SELECT cvr FROM {K}", "multi_statement", "multi_statement"),
    (4, f"SELECT cvr FROM {K} -- per campaign", None, "comment"),
    (5, f"SELECT headline FROM {I} i JOIN {K} k USING (event_date)", "join", "join"),
    (6, f"SELECT headline FROM {I}, {K} WHERE ctr > 0", None, "comma_join"),
    (7, f"UPDATE {I} SET headline = ''", "not_select", "not_select"),
    (8, "SELECT amount FROM raw.payment_events", "table_not_allowed", "table_not_allowed"),
    (9, "   ", "empty", "empty"),
    (10, "SELECT 1", "no_from", "no_from"),
    (11, f"SELECT ctr FROM {K} LIMIT 9999", None, None),
    (12, f"SELECT a, b FROM {K}", None, None),
    (13, f"SELECT a, b, c FROM {K}", "unknown_columns", "unknown_columns"),
    (14, f"SELECT headline FROM {I} WHERE headline = 'drop'", "blocked_keyword", "blocked_keyword"),
    (15, f"SELECT created_at FROM {I}", None, None),
    (16, "WITH t AS (SELECT 1) SELECT * FROM t", "not_select", "not_select"),
    (17, f"SELECT campaign_id FROM {K} UNION SELECT user_id FROM raw.ad_events", None, "multiple_from"),
    (18, f"Here it is:\n```SQL\nSELECT event_date, ctr FROM {K} LIMIT 25;\n```\nDone.", None, None),
    (19, None, "empty", "empty"),
    (20, f"SELECT ctr FROM {K} k , {I}", None, "comma_join"),
    (22, f"SELECT ctr FROM {K} WHERE campaign_id IN (SELECT a FROM x, y)", None, "multiple_from"),
    (21, f"SELECT ctr\tFROM\n{K}  LIMIT 0000009999", None, None),
]


def _log(spark):
    return spark.createDataFrame([(q, t) for q, t, _, _ in LOG], "query_id bigint, model_output string")


def _policy(spark):
    kpi_cols = [
        "event_date", "campaign_id", "impressions", "clicks", "conversions", "ctr", "cvr", "ad_cost",
        "ad_revenue", "payments_total", "payments_success", "payments_failed", "payment_success_rate",
        "pay_amount_success",
    ]
    ins_cols = ["event_date", "headline", "risk_level", "summary_md", "created_at"]
    return spark.createDataFrame(
        [(K, kpi_cols), (I, ins_cols), ("mart_daily_insight_latest", ins_cols)],
        "table_name string, allowed_columns array<string>",
    )


def test_policy_reasons_both_modes(spark):
    for strict, pos in ((False, 2), (True, 3)):
        got = {r.query_id: r.reason for r in audit.sql_policy_audit(_log(spark), _policy(spark), strict).collect()}
        assert got == {row[0]: row[pos] for row in LOG}, f"strict={strict}"


def test_extract_and_limit_rewrite(spark):
    out = {r.query_id: r for r in audit.sql_limit_rewrite(audit.sql_extract(_log(spark))).collect()}
    assert out[2].sql == f"SELECT event_date, ctr FROM {K} LIMIT 25"
    assert out[2].normal == f"select event_date, ctr from {K} limit 25"
    assert out[18].sql == out[2].sql
    assert out[1].safe_sql.endswith("BY clicks LIMIT 1000")
    assert out[4].safe_sql.endswith("-- per campaign LIMIT 1000")
    assert out[11].safe_sql.endswith("LIMIT 5000")
    assert out[21].safe_sql.endswith("LIMIT 5000")
    assert out[9].safe_sql is None and out[19].safe_sql is None


def test_column_audit(spark):
    got = {r.query_id: r for r in audit.sql_column_audit(audit.sql_extract(_log(spark)), _policy(spark)).collect()}
    assert got[12].unknown_words == ["a", "b"] and not got[12].rejected
    assert got[13].unknown_count == 3 and got[13].rejected
    assert got[1].unknown_count is None
    assert 8 not in got and 10 not in got


def test_reason_summary_counts_null_text_once(spark):
    rows = [(1, None), (2, None), (3, "SELECT 1"), (4, "SELECT 1")]
    log = spark.createDataFrame(rows, "query_id bigint, model_output string")
    got = {r.reason: (r.queries, r.distinct_texts) for r in audit.audit_reason_summary(audit.sql_policy_audit(log, _policy(spark), True)).collect()}
    assert got == {"empty": (2, 1), "no_from": (2, 1)}
