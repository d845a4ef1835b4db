"""Column lists and schemas of the feeds, the mart and the insight table."""

from __future__ import annotations

AD_FEED = "ad_events"
PAYMENT_FEED = "payment_events"

# Columns each feed's header must name, in this order.
AD_COLUMNS = [
    "event_date", "event_ts", "event_type", "campaign_id", "ad_id",
    "user_id", "device_os", "country", "cost", "revenue",
]
PAYMENT_COLUMNS = [
    "event_date", "event_ts", "order_id", "user_id", "campaign_id",
    "amount", "currency", "status", "fail_reason",
]
REQUIRED_COLUMNS = {AD_FEED: AD_COLUMNS, PAYMENT_FEED: PAYMENT_COLUMNS}

# Columns holding decimal numbers, checked before loading and cast to double.
NUMBER_COLUMNS = {AD_FEED: ["cost", "revenue"], PAYMENT_FEED: ["amount"]}

RAW_AD_SCHEMA = (
    "event_date string, event_ts timestamp_ntz, event_type string, campaign_id string, "
    "ad_id string, user_id string, device_os string, country string, cost double, revenue double"
)
RAW_PAYMENT_SCHEMA = (
    "event_date string, event_ts timestamp_ntz, order_id string, user_id string, "
    "campaign_id string, amount double, currency string, status string, fail_reason string"
)

AD_MEASURES = ["impressions", "clicks", "conversions", "ad_cost", "ad_revenue"]
PAYMENT_MEASURES = ["payments_total", "payments_success", "payments_failed", "pay_amount_success"]
COUNT_MEASURES = ["impressions", "clicks", "conversions", "payments_total", "payments_success", "payments_failed"]
MONEY_MEASURES = ["ad_cost", "ad_revenue", "pay_amount_success"]
MEASURES = AD_MEASURES + PAYMENT_MEASURES
RATES = ["ctr", "cvr", "payment_success_rate"]

MART_COLUMNS = [
    "event_date", "campaign_id", "impressions", "clicks", "conversions", "ctr", "cvr",
    "ad_cost", "ad_revenue", "payments_total", "payments_success", "payments_failed",
    "payment_success_rate", "pay_amount_success",
]
MART_SCHEMA = (
    "event_date date, campaign_id string, impressions bigint, clicks bigint, conversions bigint, "
    "ctr double, cvr double, ad_cost double, ad_revenue double, payments_total bigint, "
    "payments_success bigint, payments_failed bigint, payment_success_rate double, "
    "pay_amount_success double"
)

INSIGHT_COLUMNS = ["event_date", "headline", "risk_level", "summary_md", "created_at"]
INSIGHT_SCHEMA = (
    "event_date string, headline string, risk_level string, summary_md string, created_at timestamp_ntz"
)

RAW_AD_TABLE = "raw.ad_events"
RAW_PAYMENT_TABLE = "raw.payment_events"
MART_TABLE = "mart.daily_campaign_kpi"
INSIGHT_TABLE = "mart_daily_insight"
LATEST_INSIGHT_VIEW = "mart_daily_insight_latest"
