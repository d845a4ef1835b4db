"""DuckDB SQL stating what the queries return, keyed by query name.

The SQL runs over views named after the landing tables and is used by the tests
to compare results; queries whose output is open (wording, write times,
estimates) have no entry.
"""

from __future__ import annotations

from adpulse.plans import audit_sql as a
from adpulse.plans import insights_sql as i
from adpulse.plans import kpi_sql as k
from adpulse.plans import loading_sql as l


def all_sql() -> dict[str, str]:
    out = {
        "landing_header_check": l.LANDING_HEADER_CHECK_SQL,
        "landing_row_validation": l.LANDING_ROW_VALIDATION_SQL,
        "load_ledger": l.LOAD_LEDGER_SQL,
        "raw_ad_load": l.RAW_AD_LOAD_SQL,
        "raw_payment_load": l.RAW_PAYMENT_LOAD_SQL,
        "load_restart_resume": l.UNIT_ROW_COUNTS_SQL,
        "streaming_raw_append": l.UNIT_ROW_COUNTS_SQL,
        "ad_daily_agg": k.AD_DAILY_AGG_SQL,
        "payment_daily_agg": k.PAYMENT_DAILY_AGG_SQL,
        "join_daily": k.JOIN_DAILY_SQL,
        "kpi_rates": k.KPI_RATES_SQL,
        "daily_campaign_kpi": k.DAILY_CAMPAIGN_KPI_SQL,
        "rebuild_mart": k.DAILY_CAMPAIGN_KPI_SQL,
        "streaming_campaign_kpi": k.DAILY_CAMPAIGN_KPI_SQL,
        "mart_day_upsert": k.MART_DAY_UPSERT_SQL,
        "weekly_campaign_kpi": k.WEEKLY_CAMPAIGN_KPI_SQL,
        "campaign_period_summary": k.CAMPAIGN_PERIOD_SUMMARY_SQL,
        "hourly_campaign_kpi": k.HOURLY_CAMPAIGN_KPI_SQL,
        "payer_cohort_value": k.PAYER_COHORT_VALUE_SQL,
        "campaign_user_funnel": k.CAMPAIGN_USER_FUNNEL_SQL,
        "campaign_audience_overlap": k.CAMPAIGN_AUDIENCE_OVERLAP_SQL,
        "order_history_check_run": k.ORDER_HISTORY_SQL,
        "restated_kpi_days": k.RESTATED_KPI_DAYS_SQL,
        "payment_attribution_run": k.PAYMENT_ATTRIBUTION_SQL,
        "daily_overview_run": i.DAILY_OVERVIEW_SQL,
        "mart_raw_reconciliation": k.MART_RAW_RECONCILIATION_SQL,
        "dq_row_counts": k.DQ_ROW_COUNTS_SQL,
        "dq_duplicate_keys": k.DQ_DUPLICATE_KEYS_SQL,
        "dq_fail_rate": k.DQ_FAIL_RATE_SQL,
        "dq_score": k.DQ_SCORE_SQL,
        "daily_batch_run": k.DAILY_BATCH_RUN_SQL,
        "backfill_days_run": k.BACKFILL_DAYS_RUN_SQL,
        "export_feed_csv": k.EXPORT_FEED_CSV_SQL,
        "repeated_landing_rows": k.REPEATED_LANDING_ROWS_SQL,
        "order_id_repeats": k.ORDER_ID_REPEATS_SQL,
        "late_deliveries": k.LATE_DELIVERIES_SQL,
        "redelivered_files": k.REDELIVERED_FILES_SQL,
        "daily_totals": k.DAILY_TOTALS_SQL,
        "previous_day": k.PREVIOUS_DAY_SQL,
        "trailing_7d_avg": k.TRAILING_7D_AVG_SQL,
        "kpi_change": k.KPI_CHANGE_SQL,
        "campaign_day_vs_prior": k.CAMPAIGN_DAY_VS_PRIOR_SQL,
        "campaign_revenue_rank_daily": k.CAMPAIGN_REVENUE_RANK_DAILY_SQL,
        "campaign_anomaly_flags": k.CAMPAIGN_ANOMALY_FLAGS_SQL,
        "mart_slice": k.MART_SLICE_SQL,
        "roas_top_n": k.ROAS_TOP_N_SQL,
        "payment_fail_reasons": k.PAYMENT_FAIL_REASONS_SQL,
        "device_country_kpi": k.DEVICE_COUNTRY_KPI_SQL,
        "hourly_event_profile": k.HOURLY_EVENT_PROFILE_SQL,
        "campaign_daily_reach": k.CAMPAIGN_DAILY_REACH_SQL,
        "streaming_payment_fail_rate": k.STREAMING_PAYMENT_FAIL_RATE_SQL,
        "streaming_hourly_event_counts": k.STREAMING_HOURLY_EVENT_COUNTS_SQL,
        "date_seeds": k.DATE_SEEDS_SQL,
        "insight_headline": i.INSIGHT_HEADLINE_SQL,
        "insight_risk": i.INSIGHT_RISK_SQL,
        "latest_insight": i.LATEST_INSIGHT_SQL,
        "risk_level_history": i.RISK_LEVEL_HISTORY_SQL,
        "insight_store_run": i.INSIGHT_STORE_RUN_SQL,
        "write_insight_reports": i.WRITE_INSIGHT_REPORTS_SQL,
        "sql_extract": a.SQL_EXTRACT_SQL,
        "sql_policy_audit": a.SQL_POLICY_AUDIT_SQL,
        "sql_policy_audit_strict": a.SQL_POLICY_AUDIT_STRICT_SQL,
        "sql_column_audit": a.SQL_COLUMN_AUDIT_SQL,
        "sql_limit_rewrite": a.SQL_LIMIT_REWRITE_SQL,
        "audit_reason_summary": a.AUDIT_REASON_SUMMARY_SQL,
        "query_log_audit_run": a.QUERY_LOG_AUDIT_RUN_SQL,
    }
    return out
