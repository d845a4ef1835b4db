"""DuckDB SQL for the load chain, over views named after the landing tables.

Written independently of the DataFrame code so tests can compare the two. The
common part is a chain of CTEs ending in ``ledger``, ``raw_ad``, ``raw_pay`` and
``mart``; each query's SQL appends its own final SELECT.
"""

# Unicode white space as an RE2 class (Python's str.isspace() set).
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_AD_REQUIRED = "['event_date','event_ts','event_type','campaign_id','ad_id','user_id','device_os','country','cost','revenue']"
_PAY_REQUIRED = "['event_date','event_ts','order_id','user_id','campaign_id','amount','currency','status','fail_reason']"
_DATE_OK = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND coalesce(strftime(TRY_CAST({c} AS DATE), '%Y-%m-%d') = {c}, false))"
_TS_OK = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]{{1,9}})?') "
    "AND coalesce(strftime(TRY_CAST(substr({c}, 1, 10) AS DATE), '%Y-%m-%d') = substr({c}, 1, 10), false))"
)
_NUM_OK = "regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _problems(feed: str, table: str, numbers: list[str]) -> str:
    parts = [
        f"""SELECT r.batch_id, '{feed}' AS feed, 'event_date' AS column_name, r.event_date AS value,
            CASE WHEN r.event_date IS NULL THEN 'no_date'
                 WHEN NOT {_DATE_OK.format(c='r.event_date')} THEN 'bad_date'
                 WHEN r.event_date <> k.file_day THEN 'other_day' END AS problem
          FROM {table} r JOIN checked k ON r.batch_id = k.batch_id AND k.header_ok""",
        f"""SELECT r.batch_id, '{feed}', 'event_ts', r.event_ts,
            CASE WHEN r.event_ts IS NOT NULL AND NOT {_TS_OK.format(c='r.event_ts')} THEN 'bad_timestamp' END
          FROM {table} r JOIN checked k ON r.batch_id = k.batch_id AND k.header_ok""",
    ]
    for n in numbers:
        parts.append(
            f"""SELECT r.batch_id, '{feed}', '{n}', r.{n},
            CASE WHEN r.{n} IS NOT NULL AND NOT {_NUM_OK.format(c='r.' + n)} THEN 'bad_number' END
          FROM {table} r JOIN checked k ON r.batch_id = k.batch_id AND k.header_ok"""
        )
    return "\nUNION ALL\n".join(parts)


def _ts(c: str) -> str:
    return f"TRY_CAST(regexp_replace(replace({c}, 'T', ' '), '(\\.[0-9]{{6}})[0-9]+$', '\\1') AS TIMESTAMP)"


LOAD_CHAIN_SQL = f"""
WITH names AS (
  SELECT b.*, list_transform(string_split(header, ','),
           lambda n: lower(regexp_replace(n, '^{WS}+|{WS}+$', '', 'g'))) AS names
  FROM landing_batches b
),
required AS (
  SELECT 'ad_events' AS feed, {_AD_REQUIRED} AS req
  UNION ALL SELECT 'payment_events', {_PAY_REQUIRED}
),
checked AS (
  SELECT n.batch_id, n.feed, n.file_day, n.shard, n.arrived_at,
         list_filter(r.req, lambda c: NOT list_contains(n.names, c)) AS missing_columns,
         list_filter(n.names, lambda c: NOT list_contains(r.req, c)) AS extra_columns,
         len(list_filter(r.req, lambda c: NOT list_contains(n.names, c))) = 0 AS header_ok
  FROM names n JOIN required r ON n.feed = r.feed
),
problems AS (
  SELECT * FROM (
    {_problems('ad_events', 'ad_events', ['cost', 'revenue'])}
    UNION ALL
    {_problems('payment_events', 'payment_events', ['amount'])}
  ) WHERE problem IS NOT NULL
),
validity AS (
  SELECT k.*, k.header_ok AND NOT EXISTS (SELECT 1 FROM problems p WHERE p.batch_id = k.batch_id) AS valid
  FROM checked k
),
steps AS (
  SELECT file_day, shard, arrived_at, batch_id,
    last_value(CASE WHEN feed = 'ad_events' THEN batch_id END IGNORE NULLS) OVER w AS ad_id,
    last_value(CASE WHEN feed = 'ad_events' THEN valid END IGNORE NULLS) OVER w AS ad_ok,
    last_value(CASE WHEN feed = 'payment_events' THEN batch_id END IGNORE NULLS) OVER w AS pay_id,
    last_value(CASE WHEN feed = 'payment_events' THEN valid END IGNORE NULLS) OVER w AS pay_ok
  FROM validity
  WINDOW w AS (PARTITION BY file_day, shard ORDER BY arrived_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
good AS (
  SELECT file_day, shard, ad_id, pay_id,
         row_number() OVER (PARTITION BY file_day, shard ORDER BY arrived_at DESC, batch_id DESC) AS rn
  FROM steps WHERE ad_id IS NOT NULL AND pay_id IS NOT NULL AND ad_ok AND pay_ok
),
units AS (
  SELECT file_day, shard, count(*) AS deliveries,
         bool_or(feed = 'ad_events') AS has_ad, bool_or(feed = 'payment_events') AS has_pay
  FROM validity GROUP BY file_day, shard
),
ledger AS (
  SELECT u.file_day, u.shard,
         CASE WHEN g.ad_id IS NOT NULL THEN 'loaded'
              WHEN NOT (u.has_ad AND u.has_pay) THEN 'incomplete' ELSE 'refused' END AS status,
         g.ad_id AS ad_batch_id, g.pay_id AS payment_batch_id, u.deliveries
  FROM units u LEFT JOIN (SELECT * FROM good WHERE rn = 1) g ON u.file_day = g.file_day AND u.shard = g.shard
),
raw_ad_b AS (
  SELECT a.batch_id, l.shard, a.event_date, {_ts('a.event_ts')} AS event_ts, a.event_type, a.campaign_id, a.ad_id,
         a.user_id, a.device_os, a.country, TRY_CAST(a.cost AS DOUBLE) AS cost, TRY_CAST(a.revenue AS DOUBLE) AS revenue
  FROM ad_events a JOIN ledger l ON a.batch_id = l.ad_batch_id
),
raw_pay_b AS (
  SELECT p.batch_id, l.shard, p.event_date, {_ts('p.event_ts')} AS event_ts, p.order_id, p.user_id, p.campaign_id,
         TRY_CAST(p.amount AS DOUBLE) AS amount, p.currency, p.status, p.fail_reason
  FROM payment_events p JOIN ledger l ON p.batch_id = l.payment_batch_id
),
raw_ad AS (SELECT * EXCLUDE (batch_id, shard) FROM raw_ad_b),
raw_pay AS (SELECT * EXCLUDE (batch_id, shard) FROM raw_pay_b),
ad_agg AS (
  SELECT CAST(event_date AS DATE) AS event_date, campaign_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
         sum(cost) AS ad_cost, sum(revenue) AS ad_revenue
  FROM raw_ad GROUP BY ALL
),
pay_agg AS (
  SELECT CAST(event_date AS DATE) AS event_date, campaign_id,
         count(*) AS payments_total,
         count(*) FILTER (WHERE status = 'success') AS payments_success,
         count(*) FILTER (WHERE status = 'failed') AS payments_failed,
         sum(CASE WHEN status = 'success' THEN amount ELSE 0.0 END) AS pay_amount_success
  FROM raw_pay GROUP BY ALL
),
joined AS (
  SELECT coalesce(a.event_date, p.event_date) AS event_date, coalesce(a.campaign_id, p.campaign_id) AS campaign_id,
         coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
         coalesce(a.conversions, 0) AS conversions, coalesce(a.ad_cost, 0.0) AS ad_cost,
         coalesce(a.ad_revenue, 0.0) AS ad_revenue, coalesce(p.payments_total, 0) AS payments_total,
         coalesce(p.payments_success, 0) AS payments_success, coalesce(p.payments_failed, 0) AS payments_failed,
         coalesce(p.pay_amount_success, 0.0) AS pay_amount_success
  FROM ad_agg a FULL JOIN pay_agg p ON a.event_date = p.event_date AND a.campaign_id = p.campaign_id
),
mart AS (
  SELECT event_date, campaign_id, impressions, clicks, conversions,
         CASE WHEN impressions = 0 THEN 0.0 ELSE clicks / impressions END AS ctr,
         CASE WHEN clicks = 0 THEN 0.0 ELSE conversions / clicks END AS cvr,
         ad_cost, ad_revenue, payments_total, payments_success, payments_failed,
         CASE WHEN payments_total = 0 THEN 0.0 ELSE payments_success / payments_total END AS payment_success_rate,
         pay_amount_success
  FROM joined
)
"""

LANDING_HEADER_CHECK_SQL = LOAD_CHAIN_SQL + """
SELECT batch_id, feed, file_day, shard, header_ok, missing_columns, extra_columns FROM checked"""

LANDING_ROW_VALIDATION_SQL = LOAD_CHAIN_SQL + """
SELECT batch_id, feed, column_name, value, problem FROM problems"""

LOAD_LEDGER_SQL = LOAD_CHAIN_SQL + """
SELECT file_day, shard, status, ad_batch_id, payment_batch_id, deliveries FROM ledger"""

RAW_AD_LOAD_SQL = LOAD_CHAIN_SQL + "SELECT * FROM raw_ad"
RAW_PAYMENT_LOAD_SQL = LOAD_CHAIN_SQL + "SELECT * FROM raw_pay"

UNIT_ROW_COUNTS_SQL = LOAD_CHAIN_SQL + """
SELECT l.file_day, l.shard, l.status, l.ad_batch_id, l.payment_batch_id,
       (SELECT count(*) FROM raw_ad_b a WHERE a.batch_id = l.ad_batch_id) AS ad_rows,
       (SELECT count(*) FROM raw_pay_b p WHERE p.batch_id = l.payment_batch_id) AS payment_rows
FROM ledger l"""
