"""DuckDB SQL for the mart, its roll-ups, quality checks, trends and serving
queries, built on the load chain."""

from adpulse.plans.loading_sql import LOAD_CHAIN_SQL

_MART_COLS = (
    "event_date, campaign_id, impressions, clicks, conversions, ctr, cvr, ad_cost, ad_revenue, "
    "payments_total, payments_success, payments_failed, payment_success_rate, pay_amount_success"
)

AD_DAILY_AGG_SQL = LOAD_CHAIN_SQL + "SELECT * FROM ad_agg"
PAYMENT_DAILY_AGG_SQL = LOAD_CHAIN_SQL + "SELECT * FROM pay_agg"
JOIN_DAILY_SQL = LOAD_CHAIN_SQL + "SELECT * FROM joined"
KPI_RATES_SQL = LOAD_CHAIN_SQL + "SELECT event_date, campaign_id, ctr, cvr, payment_success_rate FROM mart"
DAILY_CAMPAIGN_KPI_SQL = LOAD_CHAIN_SQL + f"SELECT {_MART_COLS} FROM mart"

WEEKLY_CAMPAIGN_KPI_SQL = LOAD_CHAIN_SQL + """
SELECT date_trunc('week', event_date)::DATE AS week_start, campaign_id, count(DISTINCT event_date) AS days,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(ad_cost) AS ad_cost, sum(ad_revenue) AS ad_revenue, sum(payments_total)::BIGINT AS payments_total,
       sum(payments_failed)::BIGINT AS payments_failed,
       CASE WHEN sum(impressions) = 0 THEN 0.0 ELSE sum(clicks) / sum(impressions) END AS ctr,
       CASE WHEN sum(clicks) = 0 THEN 0.0 ELSE sum(conversions) / sum(clicks) END AS cvr,
       CASE WHEN sum(payments_total) = 0 THEN 0.0 ELSE sum(payments_success) / sum(payments_total) END AS payment_success_rate
FROM mart GROUP BY 1, 2"""

CAMPAIGN_PERIOD_SUMMARY_SQL = LOAD_CHAIN_SQL + """
SELECT campaign_id, count(DISTINCT event_date) AS active_days, sum(ad_cost) AS ad_cost, sum(ad_revenue) AS ad_revenue,
       sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
       sum(payments_total)::BIGINT AS payments_total, sum(payments_failed)::BIGINT AS payments_failed,
       CASE WHEN sum(ad_cost) = 0 THEN NULL ELSE sum(ad_revenue) / sum(ad_cost) END AS roas,
       CASE WHEN sum(payments_total) = 0 THEN NULL ELSE sum(payments_failed) / sum(payments_total) END AS fail_rate
FROM mart WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' AND campaign_id IS NOT NULL
GROUP BY campaign_id"""

MART_RAW_RECONCILIATION_SQL = LOAD_CHAIN_SQL + """,
ra AS (SELECT CAST(event_date AS DATE) d, count(*) FILTER (WHERE event_type = 'click') c, coalesce(sum(revenue), 0.0) r FROM raw_ad GROUP BY 1),
rp AS (SELECT CAST(event_date AS DATE) d, count(*) n FROM raw_pay GROUP BY 1),
m AS (SELECT event_date d, sum(clicks)::BIGINT c, sum(ad_revenue) r, sum(payments_total)::BIGINT n FROM mart GROUP BY 1),
days AS (SELECT d FROM ra UNION SELECT d FROM rp UNION SELECT d FROM m)
SELECT days.d AS event_date, coalesce(ra.c, 0) AS raw_clicks, coalesce(m.c, 0) AS mart_clicks,
       coalesce(ra.r, 0.0) AS raw_ad_revenue, coalesce(m.r, 0.0) AS mart_ad_revenue,
       coalesce(rp.n, 0) AS raw_payments, coalesce(m.n, 0) AS mart_payments,
       coalesce(ra.c, 0) = coalesce(m.c, 0) AND coalesce(rp.n, 0) = coalesce(m.n, 0)
         AND (abs(coalesce(ra.r, 0.0) - coalesce(m.r, 0.0)) <= 1e-9 * greatest(abs(coalesce(ra.r, 0.0)), abs(coalesce(m.r, 0.0)))) AS balanced
FROM days LEFT JOIN ra ON ra.d = days.d LEFT JOIN rp ON rp.d = days.d LEFT JOIN m ON m.d = days.d"""

_DQ = LOAD_CHAIN_SQL + """,
bounds AS (
  SELECT min(d) lo, max(d) hi FROM (
    SELECT CAST(event_date AS DATE) d FROM raw_ad UNION ALL
    SELECT CAST(event_date AS DATE) FROM raw_pay UNION ALL SELECT event_date FROM mart)
),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS event_date FROM bounds WHERE lo IS NOT NULL),
counts AS (
  SELECT d.event_date,
    (SELECT count(*) FROM raw_ad a WHERE CAST(a.event_date AS DATE) = d.event_date) AS ad_rows,
    (SELECT count(*) FROM raw_pay p WHERE CAST(p.event_date AS DATE) = d.event_date) AS payment_rows,
    (SELECT count(*) FROM mart m WHERE m.event_date = d.event_date) AS mart_rows,
    (SELECT count(*) FROM (SELECT campaign_id FROM mart m WHERE m.event_date = d.event_date
                           GROUP BY campaign_id HAVING count(*) > 1)) AS duplicate_keys,
    (SELECT CASE WHEN count(*) = 0 THEN NULL WHEN sum(payments_total) = 0 THEN 0.0
                 ELSE sum(payments_failed) / sum(payments_total) END
       FROM mart m WHERE m.event_date = d.event_date) AS fail_rate
  FROM days d
),
scored AS (
  SELECT *, greatest(0, 100 - (CASE WHEN ad_rows = 0 THEN 40 ELSE 0 END) - (CASE WHEN payment_rows = 0 THEN 40 ELSE 0 END)
                          - (CASE WHEN mart_rows = 0 THEN 30 ELSE 0 END) - (CASE WHEN duplicate_keys > 0 THEN 30 ELSE 0 END))::INTEGER AS score
  FROM counts
)
"""
DQ_ROW_COUNTS_SQL = _DQ + "SELECT event_date, ad_rows, payment_rows, mart_rows FROM scored"
DQ_DUPLICATE_KEYS_SQL = _DQ + "SELECT event_date, duplicate_keys FROM scored"
DQ_FAIL_RATE_SQL = _DQ + "SELECT event_date, fail_rate FROM scored"
DQ_SCORE_SQL = _DQ + "SELECT event_date, ad_rows, payment_rows, mart_rows, duplicate_keys, fail_rate, score FROM scored"

_TOTALS = LOAD_CHAIN_SQL + """,
totals AS (
  SELECT event_date, sum(impressions)::BIGINT impressions, sum(clicks)::BIGINT clicks, sum(conversions)::BIGINT conversions,
         avg(ctr) ctr, avg(cvr) cvr, sum(ad_cost) ad_cost, sum(ad_revenue) ad_revenue,
         sum(payments_total)::BIGINT payments_total, sum(payments_success)::BIGINT payments_success,
         sum(payments_failed)::BIGINT payments_failed, avg(payment_success_rate) payment_success_rate,
         sum(pay_amount_success) pay_amount_success
  FROM mart GROUP BY event_date
),
ctx AS (
  SELECT t.*, t.event_date - 1 AS yday_date,
         y.ad_revenue yday_ad_revenue, y.ad_cost yday_ad_cost, y.payments_failed yday_payments_failed,
         y.payment_success_rate yday_payment_success_rate, y.clicks yday_clicks, y.conversions yday_conversions,
         t.event_date - 7 AS w7_start, t.event_date - 1 AS w7_end,
         (SELECT count(*) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_days,
         (SELECT avg(ad_revenue) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_ad_revenue,
         (SELECT avg(ad_cost) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_ad_cost,
         (SELECT avg(payments_failed) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_payments_failed,
         (SELECT avg(payment_success_rate) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_payment_success_rate,
         (SELECT avg(clicks) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_clicks,
         (SELECT avg(conversions) FROM totals w WHERE w.event_date BETWEEN t.event_date - 7 AND t.event_date - 1) AS w7_conversions
  FROM totals t LEFT JOIN totals y ON y.event_date = t.event_date - 1
),
chg AS (
  SELECT *,
    CASE WHEN yday_ad_revenue <> 0 THEN (ad_revenue - yday_ad_revenue) / yday_ad_revenue * 100 END AS revenue_vs_yday_pct,
    CASE WHEN yday_ad_cost <> 0 THEN (ad_cost - yday_ad_cost) / yday_ad_cost * 100 END AS cost_vs_yday_pct,
    CASE WHEN yday_payments_failed <> 0 THEN (payments_failed - yday_payments_failed) / yday_payments_failed * 100 END AS failed_vs_yday_pct,
    CASE WHEN yday_payment_success_rate <> 0 THEN (payment_success_rate - yday_payment_success_rate) / yday_payment_success_rate * 100 END AS success_rate_vs_yday_pct,
    CASE WHEN w7_ad_revenue <> 0 THEN (ad_revenue - w7_ad_revenue) / w7_ad_revenue * 100 END AS revenue_vs_w7_pct,
    CASE WHEN w7_payments_failed <> 0 THEN (payments_failed - w7_payments_failed) / w7_payments_failed * 100 END AS failed_vs_w7_pct
  FROM ctx
)
"""
_LABEL = "coalesce(printf('%.2f', {c}) || '%', 'N/A')"
DAILY_TOTALS_SQL = _TOTALS + f"SELECT event_date, impressions, clicks, conversions, ctr, cvr, ad_cost, ad_revenue, payments_total, payments_success, payments_failed, payment_success_rate, pay_amount_success FROM totals"
PREVIOUS_DAY_SQL = _TOTALS + "SELECT event_date, yday_date, yday_ad_revenue, yday_ad_cost, yday_payments_failed, yday_payment_success_rate, yday_clicks, yday_conversions FROM ctx"
TRAILING_7D_AVG_SQL = _TOTALS + "SELECT event_date, w7_start, w7_end, w7_days, w7_ad_revenue, w7_ad_cost, w7_payments_failed, w7_payment_success_rate, w7_clicks, w7_conversions FROM ctx"
KPI_CHANGE_SQL = _TOTALS + "SELECT event_date, " + ", ".join(
    f"{n}_pct, {_LABEL.format(c=n + '_pct')} AS {n}"
    for n in ["revenue_vs_yday", "cost_vs_yday", "failed_vs_yday", "success_rate_vs_yday", "revenue_vs_w7", "failed_vs_w7"]
) + " FROM chg"

CAMPAIGN_DAY_VS_PRIOR_SQL = LOAD_CHAIN_SQL + """,
c AS (SELECT * FROM mart WHERE campaign_id IS NOT NULL),
x AS (
  SELECT c.event_date, c.campaign_id, c.ad_revenue,
    (SELECT y.ad_revenue FROM c y WHERE y.campaign_id = c.campaign_id AND y.event_date = c.event_date - 1) AS yday_ad_revenue,
    (SELECT avg(w.ad_revenue) FROM c w WHERE w.campaign_id = c.campaign_id AND w.event_date BETWEEN c.event_date - 7 AND c.event_date - 1) AS w7_ad_revenue,
    c.payments_failed,
    (SELECT avg(w.payments_failed) FROM c w WHERE w.campaign_id = c.campaign_id AND w.event_date BETWEEN c.event_date - 7 AND c.event_date - 1) AS w7_payments_failed
  FROM c
)
SELECT event_date, campaign_id, ad_revenue, yday_ad_revenue, w7_ad_revenue,
  CASE WHEN yday_ad_revenue <> 0 THEN (ad_revenue - yday_ad_revenue) / yday_ad_revenue * 100 END AS revenue_vs_yday_pct,
  CASE WHEN w7_ad_revenue <> 0 THEN (ad_revenue - w7_ad_revenue) / w7_ad_revenue * 100 END AS revenue_vs_w7_pct,
  payments_failed, w7_payments_failed,
  CASE WHEN w7_payments_failed <> 0 THEN (payments_failed - w7_payments_failed) / w7_payments_failed * 100 END AS failed_vs_w7_pct
FROM x"""

CAMPAIGN_REVENUE_RANK_DAILY_SQL = LOAD_CHAIN_SQL + """
SELECT event_date, rank, campaign_id, ad_revenue, ad_cost, ctr FROM (
  SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY ad_revenue DESC, campaign_id COLLATE "binary" ASC)::INTEGER AS rank,
         campaign_id, ad_revenue, ad_cost, ctr
  FROM mart WHERE campaign_id IS NOT NULL) WHERE rank <= 5"""

MART_SLICE_SQL = LOAD_CHAIN_SQL + """
SELECT event_date, campaign_id, ad_revenue, ctr FROM mart
WHERE event_date BETWEEN DATE '2026-02-10' AND DATE '2026-02-16'
ORDER BY event_date, campaign_id NULLS FIRST LIMIT 5000"""

ROAS_TOP_N_SQL = LOAD_CHAIN_SQL + """,
per AS (SELECT campaign_id, sum(ad_revenue) ad_revenue, sum(ad_cost) ad_cost,
               CASE WHEN sum(ad_cost) = 0 THEN NULL ELSE sum(ad_revenue) / sum(ad_cost) END AS roas
        FROM mart WHERE event_date BETWEEN DATE '2026-02-15' AND DATE '2026-02-19' AND campaign_id IS NOT NULL
        GROUP BY campaign_id)
SELECT * FROM (SELECT row_number() OVER (ORDER BY roas DESC NULLS LAST, campaign_id ASC)::INTEGER AS rank,
                      campaign_id, ad_revenue, ad_cost, roas FROM per) WHERE rank <= 10"""

PAYMENT_FAIL_REASONS_SQL = LOAD_CHAIN_SQL + """
SELECT event_date, fail_reason, payments, payments / sum(payments) OVER (PARTITION BY event_date) AS share FROM (
  SELECT CAST(event_date AS DATE) event_date, fail_reason, count(*) payments FROM raw_pay WHERE status = 'failed' GROUP BY ALL)"""

DEVICE_COUNTRY_KPI_SQL = LOAD_CHAIN_SQL + """
SELECT CAST(event_date AS DATE) event_date, device_os, country,
       count(*) FILTER (WHERE event_type = 'impression') impressions,
       count(*) FILTER (WHERE event_type = 'click') clicks,
       count(*) FILTER (WHERE event_type = 'conversion') conversions,
       coalesce(sum(cost), 0.0) ad_cost, coalesce(sum(revenue), 0.0) ad_revenue,
       CASE WHEN count(*) FILTER (WHERE event_type = 'impression') = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE event_type = 'click') / count(*) FILTER (WHERE event_type = 'impression') END ctr
FROM raw_ad GROUP BY ALL"""

HOURLY_EVENT_PROFILE_SQL = LOAD_CHAIN_SQL + """
SELECT hour(event_ts)::INTEGER AS hour, event_type, count(*) AS events, count(DISTINCT event_date) AS days
FROM raw_ad WHERE event_ts IS NOT NULL GROUP BY ALL"""

CAMPAIGN_DAILY_REACH_SQL = LOAD_CHAIN_SQL + """
SELECT CAST(event_date AS DATE) event_date, campaign_id, count(*) impressions, count(DISTINCT user_id) reach,
       CASE WHEN count(DISTINCT user_id) = 0 THEN NULL ELSE count(*) / count(DISTINCT user_id) END frequency
FROM raw_ad WHERE event_type = 'impression' AND campaign_id IS NOT NULL GROUP BY ALL"""

ORDER_ID_REPEATS_SQL = LOAD_CHAIN_SQL + """
SELECT order_id, count(*) AS occurrences,
       count(DISTINCT (event_date, event_ts, order_id, user_id, campaign_id, amount, currency, status, fail_reason)) AS variants
FROM raw_pay WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

DATE_SEEDS_SQL = """
SELECT file_day, (('0x' || substr(sha256(file_day), 1, 8))::BIGINT % 100000)::BIGINT AS seed
FROM (SELECT DISTINCT file_day FROM landing_batches)"""

STREAMING_PAYMENT_FAIL_RATE_SQL = LOAD_CHAIN_SQL + """
SELECT CAST(event_date AS DATE) event_date, campaign_id, count(*) payments_total,
       count(*) FILTER (WHERE status = 'failed') payments_failed,
       count(*) FILTER (WHERE status = 'failed') / count(*) fail_rate
FROM raw_pay GROUP BY ALL"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = LOAD_CHAIN_SQL + """
SELECT date_trunc('hour', event_ts) AS window_start, event_type, count(*) AS events
FROM raw_ad WHERE event_ts IS NOT NULL GROUP BY ALL"""

REPEATED_LANDING_ROWS_SQL = """
WITH rows AS (
  SELECT batch_id, count(*) AS n, count(DISTINCT (event_date, event_ts, event_type, campaign_id, ad_id, user_id, device_os, country, cost, revenue)) AS d
  FROM ad_events GROUP BY batch_id
  UNION ALL
  SELECT batch_id, count(*), count(DISTINCT (event_date, event_ts, order_id, user_id, campaign_id, amount, currency, status, fail_reason))
  FROM payment_events GROUP BY batch_id
)
SELECT b.batch_id, b.feed, coalesce(r.n, 0) AS rows, coalesce(r.d, 0) AS distinct_rows, coalesce(r.n, 0) - coalesce(r.d, 0) AS repeated
FROM landing_batches b LEFT JOIN rows r ON r.batch_id = b.batch_id"""

LATE_DELIVERIES_SQL = """
SELECT batch_id, feed, file_day, shard, arrived_at,
       epoch_us(arrived_at - (CAST(file_day AS DATE) + 1)::TIMESTAMP) / 3.6e9 AS hours_late,
       row_number() OVER (PARTITION BY feed, file_day, shard ORDER BY arrived_at, batch_id) > 1 AS redelivery
FROM landing_batches
QUALIFY epoch_us(arrived_at - (CAST(file_day AS DATE) + 1)::TIMESTAMP) / 3.6e9 > 24"""

REDELIVERED_FILES_SQL = """
WITH sized AS (
  SELECT b.*, (SELECT count(*) FROM ad_events a WHERE a.batch_id = b.batch_id)
            + (SELECT count(*) FROM payment_events p WHERE p.batch_id = b.batch_id) AS rows,
         row_number() OVER (PARTITION BY feed, file_day, shard ORDER BY arrived_at, batch_id) AS up,
         row_number() OVER (PARTITION BY feed, file_day, shard ORDER BY arrived_at DESC, batch_id DESC) AS down,
         count(*) OVER (PARTITION BY feed, file_day, shard) AS deliveries
  FROM landing_batches b
)
SELECT f.feed, f.file_day, f.shard, f.deliveries, f.batch_id AS first_batch_id, l.batch_id AS last_batch_id,
       f.arrived_at AS first_arrived_at, l.arrived_at AS last_arrived_at, f.rows AS first_rows, l.rows AS last_rows
FROM sized f JOIN sized l ON f.feed = l.feed AND f.file_day = l.file_day AND f.shard = l.shard AND l.down = 1
WHERE f.up = 1 AND f.deliveries >= 2"""

BACKFILL_DAYS_RUN_SQL = _DQ.replace(
    "bounds AS (\n  SELECT min(d) lo, max(d) hi FROM (\n    SELECT CAST(event_date AS DATE) d FROM raw_ad UNION ALL\n    SELECT CAST(event_date AS DATE) FROM raw_pay UNION ALL SELECT event_date FROM mart)\n)",
    "bounds AS (SELECT min(CAST(file_day AS DATE)) lo, max(CAST(file_day AS DATE)) hi FROM landing_batches)",
) + """
SELECT s.event_date,
       (SELECT count(*) FROM ledger l WHERE CAST(l.file_day AS DATE) = s.event_date AND l.status = 'loaded') AS shards_loaded,
       (SELECT count(*) FROM ledger l WHERE CAST(l.file_day AS DATE) = s.event_date AND l.status <> 'loaded') AS shards_refused,
       ad_rows, payment_rows, mart_rows, duplicate_keys, fail_rate, score
FROM scored s"""

DAILY_BATCH_RUN_SQL = BACKFILL_DAYS_RUN_SQL.replace(
    "bounds AS (SELECT min(CAST(file_day AS DATE)) lo, max(CAST(file_day AS DATE)) hi FROM landing_batches)",
    "bounds AS (SELECT DATE '2026-02-16' lo, DATE '2026-02-16' hi)",
)

MART_DAY_UPSERT_SQL = DAILY_CAMPAIGN_KPI_SQL + """
WHERE event_date IN (SELECT DISTINCT CAST(file_day AS DATE) FROM landing_batches WHERE arrived_at >= TIMESTAMP '2026-03-15 00:00:00')"""

EXPORT_FEED_CSV_SQL = LOAD_CHAIN_SQL + """
SELECT strftime(CAST(event_date AS DATE), '%Y%m%d') AS day, count(*) AS rows FROM raw_ad GROUP BY 1"""

CAMPAIGN_ANOMALY_FLAGS_SQL = LOAD_CHAIN_SQL + """,
c AS (SELECT * FROM mart WHERE campaign_id IS NOT NULL),
x AS (
  SELECT c.event_date, c.campaign_id, c.conversions, c.ad_revenue,
    c.conversions * (SELECT CASE WHEN sum(w.conversions) = 0 THEN NULL ELSE sum(w.ad_revenue) / sum(w.conversions) END
       FROM c w WHERE w.campaign_id = c.campaign_id AND w.event_date BETWEEN c.event_date - 7 AND c.event_date - 1) AS expected_revenue,
    c.payments_total, c.payments_failed,
    (SELECT CASE WHEN sum(w.payments_total) = 0 THEN NULL ELSE sum(w.payments_failed) / sum(w.payments_total) END
       FROM c w WHERE w.campaign_id = c.campaign_id AND w.event_date BETWEEN c.event_date - 7 AND c.event_date - 1) AS w7_fail_rate
  FROM c
),
z AS (
  SELECT *, CASE WHEN w7_fail_rate IS NOT NULL AND payments_total > 0 THEN
              (payments_failed - payments_total * greatest(w7_fail_rate, 0.01))
              / nullif(sqrt(payments_total * greatest(w7_fail_rate, 0.01) * (1 - greatest(w7_fail_rate, 0.01))), 0) END AS fail_z
  FROM x
),
f AS (
  SELECT *, coalesce(conversions >= 5 AND expected_revenue > 0 AND ad_revenue <= expected_revenue * 0.5, false) AS revenue_drop,
         coalesce(fail_z >= 3.0, false) AS fail_spike
  FROM z
)
SELECT * FROM f WHERE revenue_drop OR fail_spike"""

HOURLY_CAMPAIGN_KPI_SQL = LOAD_CHAIN_SQL + """,
a AS (
  SELECT CAST(event_date AS DATE) d, date_trunc('hour', event_ts) h, campaign_id c,
         count(*) FILTER (event_type = 'impression') impressions, count(*) FILTER (event_type = 'click') clicks,
         count(*) FILTER (event_type = 'conversion') conversions, sum(cost) cost, sum(revenue) revenue
  FROM raw_ad GROUP BY ALL
),
p AS (
  SELECT CAST(event_date AS DATE) d, date_trunc('hour', event_ts) h, campaign_id c, count(*) total,
         count(*) FILTER (status = 'success') success, count(*) FILTER (status = 'failed') failed,
         sum(amount) FILTER (status = 'success') amount
  FROM raw_pay GROUP BY ALL
)
SELECT coalesce(a.d, p.d) event_date, coalesce(a.h, p.h) event_hour, coalesce(a.c, p.c) campaign_id,
       coalesce(impressions, 0) impressions, coalesce(clicks, 0) clicks, coalesce(conversions, 0) conversions,
       coalesce(clicks / nullif(impressions, 0), 0.0) ctr, coalesce(conversions / nullif(clicks, 0), 0.0) cvr,
       coalesce(cost, 0.0) ad_cost, coalesce(revenue, 0.0) ad_revenue,
       coalesce(total, 0) payments_total, coalesce(success, 0) payments_success, coalesce(failed, 0) payments_failed,
       coalesce(success / nullif(total, 0), 0.0) payment_success_rate, coalesce(amount, 0.0) pay_amount_success
FROM a FULL JOIN p ON a.d = p.d AND a.h = p.h AND a.c = p.c"""

PAYER_COHORT_VALUE_SQL = LOAD_CHAIN_SQL + """,
paid AS (
  SELECT user_id, date_trunc('week', CAST(event_date AS DATE))::DATE AS week, coalesce(amount, 0.0) AS amount
  FROM raw_pay WHERE status = 'success' AND user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM paid GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS payers FROM cohorts GROUP BY cohort_week),
weeks AS (
  SELECT cohort_week, (week - cohort_week) // 7 AS n, count(DISTINCT user_id) AS active, sum(amount) AS amount
  FROM paid JOIN cohorts USING (user_id) GROUP BY ALL
)
SELECT w.cohort_week, w.n::INTEGER AS weeks_since, s.payers AS cohort_payers, w.active AS active_payers, w.amount AS pay_amount,
       (SELECT sum(amount) FROM weeks v WHERE v.cohort_week = w.cohort_week AND v.n <= w.n) / s.payers AS value_to_date
FROM weeks w JOIN sizes s USING (cohort_week)"""

RESTATED_KPI_DAYS_SQL = LOAD_CHAIN_SQL + """,
ends AS (
  SELECT file_day, shard, arg_max(ad_id, rn) AS ad_1, arg_max(pay_id, rn) AS pay_1, arg_min(ad_id, rn) AS ad_2, arg_min(pay_id, rn) AS pay_2
  FROM good GROUP BY ALL
),
ad_sums AS (
  SELECT batch_id, count(*) FILTER (event_type = 'click') AS clicks, coalesce(sum(TRY_CAST(revenue AS DOUBLE)), 0.0) AS revenue
  FROM ad_events GROUP BY batch_id
),
pay_sums AS (
  SELECT batch_id, count(*) AS n, coalesce(sum(TRY_CAST(amount AS DOUBLE)) FILTER (status = 'success'), 0.0) AS amount
  FROM payment_events GROUP BY batch_id
)
SELECT file_day, count(*) AS shards, count(*) FILTER (ad_1 <> ad_2 OR pay_1 <> pay_2) AS restated_shards,
       coalesce(sum(a1.clicks), 0)::BIGINT AS first_clicks, coalesce(sum(a2.clicks), 0)::BIGINT AS final_clicks,
       coalesce(sum(a1.revenue), 0.0) AS first_ad_revenue, coalesce(sum(a2.revenue), 0.0) AS final_ad_revenue,
       coalesce(sum(p1.n), 0)::BIGINT AS first_payments, coalesce(sum(p2.n), 0)::BIGINT AS final_payments,
       coalesce(sum(p1.amount), 0.0) AS first_pay_amount, coalesce(sum(p2.amount), 0.0) AS final_pay_amount
FROM ends LEFT JOIN ad_sums a1 ON a1.batch_id = ad_1 LEFT JOIN ad_sums a2 ON a2.batch_id = ad_2
     LEFT JOIN pay_sums p1 ON p1.batch_id = pay_1 LEFT JOIN pay_sums p2 ON p2.batch_id = pay_2
GROUP BY file_day"""


PAYMENT_ATTRIBUTION_SQL = LOAD_CHAIN_SQL + """,
paid AS (SELECT row_number() OVER () AS n, * FROM raw_pay WHERE status = 'success'),
credited AS (
  SELECT p.n, any_value(p.campaign_id) AS campaign_id, any_value(coalesce(p.amount, 0.0)) AS amount,
         arg_max(c.campaign_id, (c.event_ts, c.campaign_id)) AS credited_id
  FROM paid p LEFT JOIN raw_ad c
    ON c.event_type = 'click' AND c.campaign_id IS NOT NULL AND c.user_id = p.user_id AND c.event_ts <= p.event_ts
  GROUP BY p.n
),
sides AS (
  SELECT campaign_id, 1 AS r, amount AS ra, 0 AS c, 0.0 AS ca FROM credited
  UNION ALL SELECT credited_id, 0, 0.0, 1, amount FROM credited
)
SELECT campaign_id, sum(r)::BIGINT AS recorded_payments, sum(ra) AS recorded_amount,
       sum(c)::BIGINT AS credited_payments, sum(ca) AS credited_amount
FROM sides GROUP BY campaign_id"""


CAMPAIGN_USER_FUNNEL_SQL = LOAD_CHAIN_SQL + """,
e AS (
  SELECT DISTINCT campaign_id c, user_id u, event_ts t, event_type k FROM raw_ad
  WHERE event_type IN ('impression', 'click', 'conversion') AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
  UNION
  SELECT campaign_id, user_id, event_ts, 'payment' FROM raw_pay
  WHERE status = 'success' AND campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
),
s1 AS (SELECT c, u, min(t) t1 FROM e WHERE k = 'impression' GROUP BY ALL),
s2 AS (SELECT c, u, min(t) t2 FROM e JOIN s1 USING (c, u) WHERE k = 'click' AND t >= t1 GROUP BY ALL),
s3 AS (SELECT c, u, min(t) t3 FROM e JOIN s2 USING (c, u) WHERE k = 'conversion' AND t >= t2 GROUP BY ALL),
s4 AS (SELECT c, u, min(t) t4 FROM e JOIN s3 USING (c, u) WHERE k = 'payment' AND t >= t3 GROUP BY ALL)
SELECT c AS campaign_id, count(t1) AS viewers, count(t2) AS clickers, count(t3) AS converters, count(t4) AS payers,
       avg(epoch_us(t4) - epoch_us(t1)) / 3.6e9 AS hours_to_payment
FROM s1 LEFT JOIN s2 USING (c, u) LEFT JOIN s3 USING (c, u) LEFT JOIN s4 USING (c, u) GROUP BY c"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = LOAD_CHAIN_SQL + """,
m AS (SELECT DISTINCT campaign_id c, user_id u FROM raw_ad WHERE event_type = 'impression' AND campaign_id IS NOT NULL AND user_id IS NOT NULL),
n AS (SELECT c, count(*) users FROM m GROUP BY c),
p AS (SELECT a.c a, b.c b, count(*) shared FROM m a JOIN m b USING (u) WHERE a.c < b.c GROUP BY ALL)
SELECT a AS campaign_a, b AS campaign_b, x.users AS users_a, y.users AS users_b, shared AS shared_users,
       shared / least(x.users, y.users) AS overlap
FROM p JOIN n x ON x.c = a JOIN n y ON y.c = b"""

# The estimates of the job are within 2% of these counts.
RANGE_REACH_SQL = LOAD_CHAIN_SQL + """,
m AS (SELECT CAST(event_date AS DATE) d, campaign_id c, user_id u FROM raw_ad WHERE event_type = 'impression' AND campaign_id IS NOT NULL AND user_id IS NOT NULL),
ends AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE e FROM m),
ranges AS (SELECT e, n FROM ends, (VALUES (7), (28)) v(n))
SELECT c AS campaign_id, e AS range_end, n AS range_days, count(*) AS impressions, count(DISTINCT u)::DOUBLE AS reach_estimate
FROM ranges JOIN m ON d BETWEEN e - (n - 1) AND e GROUP BY ALL"""

ORDER_HISTORY_SQL = """
WITH d AS (
  SELECT batch_id, file_day, shard, row_number() OVER (ORDER BY arrived_at, batch_id) rn FROM landing_batches WHERE feed = 'payment_events'
),
o AS (SELECT DISTINCT d.*, order_id FROM d JOIN payment_events USING (batch_id) WHERE order_id IS NOT NULL),
seen AS (
  SELECT n.batch_id, n.order_id, bool_or(e.rn IS NOT NULL AND e.file_day = n.file_day AND e.shard = n.shard) same_file,
         bool_or(e.rn IS NOT NULL AND (e.file_day <> n.file_day OR e.shard <> n.shard)) other_file, count(e.rn) = 0 is_new
  FROM o n LEFT JOIN o e ON e.order_id = n.order_id AND e.rn < n.rn GROUP BY ALL
),
previous AS (SELECT batch_id, lag(batch_id) OVER (PARTITION BY file_day, shard ORDER BY rn) AS before FROM d),
dropped AS (
  SELECT p.batch_id, count(*) n FROM previous p JOIN o ON o.batch_id = p.before
  WHERE NOT EXISTS (FROM o x WHERE x.batch_id = p.batch_id AND x.order_id = o.order_id) GROUP BY ALL
)
SELECT d.batch_id, file_day, shard, count(order_id) AS order_ids, count(*) FILTER (is_new) AS new_ids,
       count(*) FILTER (same_file) AS same_file_ids, count(*) FILTER (other_file) AS other_file_ids, coalesce(any_value(n), 0) AS dropped_ids
FROM d LEFT JOIN seen USING (batch_id) LEFT JOIN dropped USING (batch_id) GROUP BY d.batch_id, file_day, shard"""
