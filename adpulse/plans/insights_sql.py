"""DuckDB SQL for headlines, risk levels and stored insights over the
insight_summaries view."""

from adpulse.plans.kpi_sql import DAILY_TOTALS_SQL, DQ_SCORE_SQL, KPI_CHANGE_SQL
from adpulse.plans.loading_sql import WS

_BREAK = r"\r\n|[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]"

_LABELLED = f"""
WITH lined AS (
  SELECT s.*, list_filter(
           list_transform(string_split_regex(coalesce(summary_md, ''), '{_BREAK}'),
                          lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')),
           lambda x: x <> '') AS lines
  FROM insight_summaries s
),
headed AS (
  SELECT *, list_filter(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, '## 1) 오늘 요약') THEN i END),
                        lambda i: i IS NOT NULL)[1] AS h
  FROM lined
),
bulleted AS (
  SELECT *, CASE WHEN h IS NOT NULL THEN list_filter(lines[h + 1 : h + 7], lambda x: starts_with(x, '-'))[1] END AS bullet
  FROM headed
),
labelled AS (
  SELECT summary_id, event_date, written_at, summary_md,
    CASE WHEN bullet IS NULL THEN 'Daily KPI Insight'
         ELSE left(regexp_replace(regexp_replace(bullet, '^-+', ''), '^{WS}+|{WS}+$', '', 'g'), 180) END AS headline,
    CASE WHEN list_bool_or(list_transform(['중단', '결제 불가', '치명', '대규모', '심각'], lambda k: contains(lower(coalesce(summary_md, '')), k))) THEN 'HIGH'
         WHEN list_bool_or(list_transform(['급락', '장애', '오류', '폭증', '실패율', 'anomaly', '이상'], lambda k: contains(lower(coalesce(summary_md, '')), k))) THEN 'MEDIUM'
         ELSE 'LOW' END AS risk_level,
    summary_md IS NULL OR regexp_full_match(summary_md, '{WS}*') AS blank
  FROM bulleted
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY written_at DESC, summary_id DESC) AS rn
  FROM labelled WHERE NOT blank
),
stored AS (SELECT event_date, headline, risk_level, summary_md, summary_id FROM kept WHERE rn = 1)
"""

INSIGHT_HEADLINE_SQL = _LABELLED + "SELECT summary_id, event_date, headline FROM labelled"
INSIGHT_RISK_SQL = _LABELLED + "SELECT summary_id, event_date, risk_level FROM labelled"
LATEST_INSIGHT_SQL = _LABELLED + """
SELECT event_date, headline, risk_level, summary_md FROM stored ORDER BY event_date DESC LIMIT 1"""
RISK_LEVEL_HISTORY_SQL = _LABELLED + """
SELECT date_trunc('week', CAST(event_date AS DATE))::DATE AS week_start, risk_level, count(*) AS days
FROM stored GROUP BY ALL"""
INSIGHT_STORE_RUN_SQL = _LABELLED + """
SELECT d.event_date, s.summary_id, s.headline, s.risk_level,
       greatest((SELECT count(*) FROM labelled l WHERE l.event_date = d.event_date AND NOT l.blank) - 1, 0) AS superseded,
       (SELECT count(*) FROM labelled l WHERE l.event_date = d.event_date AND l.blank) AS refused
FROM (SELECT DISTINCT event_date FROM insight_summaries) d LEFT JOIN stored s ON s.event_date = d.event_date"""
WRITE_INSIGHT_REPORTS_SQL = _LABELLED + """
SELECT strftime(CAST(event_date AS DATE), '%Y%m%d') AS day, summary_md || chr(10) AS report FROM stored"""
DAILY_OVERVIEW_SQL = f"""
SELECT coalesce(strftime(q.event_date, '%Y-%m-%d'), i.event_date) AS event_date, t.ad_cost, t.ad_revenue, t.conversions,
       t.payments_total, t.payments_failed, c.revenue_vs_yday_pct, c.revenue_vs_w7_pct, q.score, i.headline, i.risk_level
FROM ({DQ_SCORE_SQL}) q LEFT JOIN ({DAILY_TOTALS_SQL}) t ON t.event_date = q.event_date
     LEFT JOIN ({KPI_CHANGE_SQL}) c ON c.event_date = q.event_date
     FULL JOIN ({_LABELLED} SELECT * FROM stored) i ON i.event_date = strftime(q.event_date, '%Y-%m-%d')"""
