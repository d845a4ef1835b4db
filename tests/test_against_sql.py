"""Every query that has SQL stating its expected rows gives the same rows, on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from adpulse.plans import audit, insights, kpi, loading, oracle, order_history, quality, runs, seeds, serving, streams, trends
from tests.compare import assert_same, duck

QUERIES = {
    "landing_header_check": loading.landing_header_check,
    "landing_row_validation": loading.landing_row_validation,
    "load_ledger": loading.load_ledger,
    "raw_ad_load": runs.raw_ad_load,
    "raw_payment_load": runs.raw_payment_load,
    "ad_daily_agg": kpi.ad_daily_agg,
    "payment_daily_agg": kpi.payment_daily_agg,
    "join_daily": kpi.join_daily,
    "kpi_rates": kpi.kpi_rates,
    "daily_campaign_kpi": kpi.daily_campaign_kpi,
    "weekly_campaign_kpi": kpi.weekly_campaign_kpi,
    "campaign_period_summary": kpi.campaign_period_summary,
    "hourly_campaign_kpi": kpi.hourly_campaign_kpi,
    "payer_cohort_value": serving.payer_cohort_value,
    "restated_kpi_days": loading.restated_kpi_days,
    "mart_raw_reconciliation": runs.mart_raw_reconciliation,
    "rebuild_mart": runs.rebuild_mart,
    "payment_attribution_run": runs.payment_attribution_run,
    "daily_overview_run": runs.daily_overview_run,
    "dq_row_counts": quality.dq_row_counts,
    "dq_duplicate_keys": quality.dq_duplicate_keys,
    "dq_fail_rate": quality.dq_fail_rate,
    "dq_score": quality.dq_score,
    "repeated_landing_rows": quality.repeated_landing_rows,
    "order_id_repeats": quality.order_id_repeats,
    "late_deliveries": quality.late_deliveries,
    "redelivered_files": quality.redelivered_files,
    "daily_totals": trends.daily_totals,
    "previous_day": trends.previous_day,
    "trailing_7d_avg": trends.trailing_7d_avg,
    "kpi_change": trends.kpi_change,
    "campaign_day_vs_prior": trends.campaign_day_vs_prior,
    "campaign_revenue_rank_daily": trends.campaign_revenue_rank_daily,
    "campaign_anomaly_flags": trends.campaign_anomaly_flags,
    "mart_slice": serving.mart_slice,
    "roas_top_n": serving.roas_top_n,
    "payment_fail_reasons": serving.payment_fail_reasons,
    "device_country_kpi": serving.device_country_kpi,
    "hourly_event_profile": serving.hourly_event_profile,
    "campaign_daily_reach": serving.campaign_daily_reach,
    "campaign_user_funnel": serving.campaign_user_funnel,
    "campaign_audience_overlap": serving.campaign_audience_overlap,
    "order_history_check_run": order_history.order_history_check_run,
    "date_seeds": seeds.date_seeds,
    "export_feed_csv": runs.export_feed_csv,
    "backfill_days_run": runs.backfill_days_run,
    "daily_batch_run": runs.daily_batch_run,
    "streaming_campaign_kpi": streams.streaming_campaign_kpi,
    "insight_headline": insights.insight_headline,
    "insight_risk": insights.insight_risk,
    "latest_insight": runs.latest_insight,
    "risk_level_history": runs.risk_level_history,
    "insight_store_run": runs.insight_store_run,
    "write_insight_reports": runs.write_insight_reports,
    "sql_extract": audit.sql_extract,
    "sql_policy_audit": audit.sql_policy_audit,
    "sql_policy_audit_strict": audit.sql_policy_audit_strict,
    "sql_column_audit": audit.sql_column_audit,
    "sql_limit_rewrite": audit.sql_limit_rewrite,
    "audit_reason_summary": audit.audit_reason_summary,
    "query_log_audit_run": audit.query_log_audit_run,
}
ORDERED = {"mart_slice"}


@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(oracle.all_sql())))
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_query_matches_sql(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    assert_same(QUERIES[name](spark, root), duck(root), oracle.all_sql()[name], ordered=name in ORDERED)
