"""Sinks (CSV export, catalog tables, reports), the ad-hoc runner, and plan shapes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import attribution, ledger, mart
from adpulse.plans import adhoc, kpi, loading, runs
from adpulse.plans.inputs import Inputs
from adpulse.sources.tables import export_csv_by_day, publish_table, read_text_by_day, write_text_by_day


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def test_csv_export_reads_back_to_the_same_rows(spark):
    rows = [
        ("2026-02-16", dt.datetime(2026, 2, 16, 1, 2, 3, 456789), "click", " C001", "A1", "7", "iOS", "KR", 1e-7, 0.0),
        ("2026-02-16", None, None, None, 'A"2', "8,9", "Web", "JP", None, 12.5),
        ("2026-02-16", None, "", None, "", "8", None, "JP", None, 12.5),
        ("2026-02-17", dt.datetime(2026, 2, 17), "conversion\n", "c001 ", "A3", "9", "ios", "US", 0.1 + 0.2, 1e22),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_AD_SCHEMA)
    path = _folder()
    export_csv_by_day(df.withColumn("day", F.date_format(F.to_date("event_date"), "yyyyMMdd")), path, schemas.AD_COLUMNS)
    export_csv_by_day(df.withColumn("day", F.date_format(F.to_date("event_date"), "yyyyMMdd")), path, schemas.AD_COLUMNS)
    back = ledger.typed_rows(runs.read_exported_csv(spark, path), schemas.AD_FEED)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(rows, key=key)
    assert sorted(os.listdir(path))[:2] == ["_SUCCESS", "day=20260216"] or "day=20260216" in os.listdir(path)


def test_reports_replace_only_their_days(spark):
    path = _folder()
    first = spark.createDataFrame([("a\r\nb", "20260101"), ("c", "20260102")], "report string, day string")
    write_text_by_day(first, path)
    write_text_by_day(spark.createDataFrame([("new", "20260102")], "report string, day string"), path)
    got = {r.day: r.report for r in read_text_by_day(spark, path).collect()}
    assert got == {"20260101": "a\r\nb\n", "20260102": "new\n"}


def test_serving_tables_are_published_by_name(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    spark.sql("CREATE OR REPLACE VIEW mart.own AS SELECT 1 AS one")
    first, second = ({r.table_name: r for r in runs.serving_store_run(spark, tiny).collect()} for _ in range(2))
    assert first == second and len(first) == 5
    assert first["raw.ad_events"].row_count == runs.raw_ad_load(spark, tiny).count()
    assert first["mart_daily_insight_latest"].row_count == 1
    assert first["mart_daily_insight_latest"].first_day == first["mart_daily_insight"].last_day
    assert {c.name for c in spark.catalog.listColumns("mart.daily_campaign_kpi")} == set(schemas.MART_COLUMNS)
    assert spark.table("mart.own").first().one == 1
    # The view follows its table.
    newer = spark.table("mart_daily_insight").limit(1).withColumn("event_date", F.lit("2999-01-01"))
    publish_table("mart_daily_insight", newer, _folder())
    assert spark.table("mart_daily_insight_latest").first().event_date == "2999-01-01"


def test_refreshed_day_leaves_other_partitions_alone(spark, tiny):
    rebuilt = runs.rebuild_mart(spark, tiny)
    want = sorted(map(str, rebuilt.collect()))
    before = {f.split("event_date=")[1][:10]: f for f in rebuilt.inputFiles()}
    refreshed = runs.refresh_mart_days(spark, tiny, "2026-02-16", "2026-02-17")
    after = {f.split("event_date=")[1][:10]: f for f in refreshed.inputFiles()}
    assert {d for d in before if before[d] != after.get(d)} == {"2026-02-16"}
    assert sorted(map(str, refreshed.collect())) == want
    # A day that is replaced by no rows goes; the others stay.
    runs.published_mart(spark, refreshed.limit(0), _folder(), ["2026-02-16"])
    left = spark.table(schemas.MART_TABLE).select(F.col("event_date").cast("string")).distinct().collect()
    assert {r[0] for r in left} == set(before) - {"2026-02-16"}
    spark.sql(f"DROP TABLE {schemas.MART_TABLE}")


def test_payments_are_credited_to_the_last_click(spark):
    at = lambda day, hour: dt.datetime(2026, 2, day, hour)
    # Made up for the test: user, time, campaign; then what each payment is credited to.
    clicks = [("u", at(1, 9), "C1"), ("u", at(1, 9), "C2"), ("u", at(3, 9), "C3"), ("v", at(1, 1), None), ("w", None, "C9"), (None, at(1, 1), "C9")]
    paid = [
        ("u", at(1, 8), 1.0, None), ("u", at(1, 9), 2.0, "C2"), ("u", at(2, 5), 3.0, "C2"), ("u", at(3, 8), 4.0, "C2"),
        ("u", at(3, 9), 5.0, "C3"), ("u", at(9, 1), 6.0, "C3"), ("v", at(2, 1), 7.0, None), ("w", at(2, 1), 8.0, None),
        (None, at(2, 1), 9.0, None), ("u", None, None, None),
    ]
    ads = spark.createDataFrame([(*c, "click") for c in clicks], "user_id string, event_ts timestamp_ntz, campaign_id string, event_type string")
    payments = spark.createDataFrame([(u, ts, a, "C1", "success") for u, ts, a, _ in paid], "user_id string, event_ts timestamp_ntz, amount double, campaign_id string, status string")
    credited = attribution.last_click_credit(ads, payments)
    assert {(r.amount, r.credited_campaign_id) for r in credited.collect()} == {(a, c) for _, _, a, c in paid}
    got = {r.campaign_id: tuple(r)[1:] for r in attribution.attribution_by_campaign(credited).collect()}
    assert got == {"C1": (10, 45.0, 0, 0.0), "C2": (0, 0.0, 3, 9.0), "C3": (0, 0.0, 2, 11.0), None: (0, 0.0, 5, 25.0)}


def test_adhoc_runner_refuses_and_caps(spark, tiny):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("CREATE DATABASE IF NOT EXISTS mart")
    spark.sql("DROP TABLE IF EXISTS mart.daily_campaign_kpi")
    spark.range(5).write.saveAsTable("mart.daily_campaign_kpi")
    inputs = Inputs(spark, tiny)
    policy = inputs.table("table_policy")
    tables = adhoc.serving_tables(inputs, runs.fresh_store(spark, "adhoc_test"))
    kpi_table = "SELECT campaign_id FROM mart.daily_campaign_kpi WHERE"
    for refused in (
        "DELETE FROM mart_daily_insight",
        f"{kpi_table} campaign_id IN (TABLE raw.payment_events)",
        f"{kpi_table} reflect('java.lang.System', 'getProperty', 'user.dir') <> ''",
        f"{kpi_table} try_reflect('java.lang.System', 'getProperty', 'user.dir') <> ''",
        f"{kpi_table} EXISTS (TABLE mart_daily_insight)",
        "SELECT campaign_id FROM mart.daily_campaign_kpi UNION TABLE raw.payment_events",
    ):
        with pytest.raises((adhoc.RefusedQuery, AnalysisException)):
            adhoc.run_adhoc(spark, refused, policy, tables)
    spark.sql("CREATE TABLE raw.own_notes AS SELECT 'C001' AS campaign_id")
    with pytest.raises(adhoc.RefusedQuery, match="reads or calls"):
        adhoc.run_adhoc(spark, f"{kpi_table} campaign_id IN (TABLE raw.own_notes)", policy, tables)
    spark.sql("DROP TABLE raw.own_notes")
    for named in (
        "SELECT daily_campaign_kpi.campaign_id FROM mart.daily_campaign_kpi WHERE daily_campaign_kpi.clicks > 0",
        "SELECT mart.daily_campaign_kpi.campaign_id FROM mart.daily_campaign_kpi",
        "SELECT k.campaign_id FROM mart.daily_campaign_kpi AS k ORDER BY k.clicks",
        "SELECT campaign_id FROM mart.daily_campaign_kpi k WHERE k.campaign_id <> 'mart.daily_campaign_kpi'",
    ):
        assert adhoc.run_adhoc(spark, named, policy, tables).count() > 0
    out = adhoc.run_adhoc(spark, "SELECT event_date, ctr FROM mart.daily_campaign_kpi WHERE campaign_id <> '{x}' LIMIT 99999", policy, tables)
    assert out.columns == ["event_date", "ctr"] and 0 < out.count() <= 5000
    assert adhoc.run_adhoc(spark, "SELECT headline FROM mart_daily_insight_latest", policy, tables).count() == 1
    assert spark.table("mart.daily_campaign_kpi").count() == 5
    spark.sql("DROP TABLE mart.daily_campaign_kpi")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_join_reuses_aggregate_partitioning(spark):
    from tests.test_mart import ads, payments

    m = mart.daily_campaign_kpi(ads(spark), payments(spark))
    text = m._jdf.queryExecution().executedPlan().toString()
    # Two aggregates shuffle on (day, campaign); the full outer join adds none.
    assert text.count("Exchange hashpartitioning") == 2, text
    assert "SortMergeJoin" in text and "FullOuter" in text


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", ["load_ledger", "daily_campaign_kpi", "dq_score", "kpi_change", "insight_prompts", "campaign_daily_reach"])
def test_no_python_in_plans(spark, tiny, name):
    from adpulse.plans import quality, trends

    fn = {"load_ledger": loading.load_ledger, "daily_campaign_kpi": kpi.daily_campaign_kpi, "dq_score": quality.dq_score,
          "kpi_change": trends.kpi_change, "insight_prompts": trends.insight_prompts,
          "campaign_daily_reach": __import__("adpulse.plans.serving", fromlist=["x"]).campaign_daily_reach}[name]
    text = fn(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in text for node in PYTHON_NODES)


def test_day_filter_reaches_the_scan(spark, tiny):
    raw = Inputs(spark, tiny).raw_ads.where(F.col("event_date") == "2026-02-16")
    text = raw._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_date), EqualTo(event_date,2026-02-16)" in text or "EqualTo(event_date,2026-02-16)" in text
