"""DuckDB SQL for the query-log audit over the query_log and table_policy views.

RE2 has no look-behind, so whole-word tests compare against the list of maximal
runs of letters, digits and '_' of the normal form.
"""

from adpulse.plans.loading_sql import WS

_NW = r"[^\p{L}\p{N}_]"

_EXTRACTED = f"""
WITH src AS (SELECT query_id, model_output, coalesce(model_output, '') AS t FROM query_log),
picked AS (
  SELECT *, regexp_replace(
           CASE WHEN regexp_matches(t, '(?is)```sql{WS}*(.*?)```') THEN regexp_extract(t, '(?is)```sql{WS}*(.*?)```', 1)
                ELSE replace(t, '```', '') END, '^{WS}+|{WS}+$', '', 'g') AS raw_sql
  FROM src
),
ex AS (
  SELECT *, CASE WHEN ends_with(raw_sql, ';') THEN regexp_replace(left(raw_sql, length(raw_sql) - 1), '^{WS}+|{WS}+$', '', 'g') ELSE raw_sql END AS sql
  FROM picked
),
norm AS (
  SELECT *, lower(regexp_replace(regexp_replace(sql, '{WS}+', ' ', 'g'), '^ | $', '', 'g')) AS normal FROM ex
),
words AS (
  SELECT *, regexp_extract_all(normal, '[\\p{{L}}\\p{{N}}_]+') AS toks,
         CASE WHEN regexp_matches(normal, '(^|{_NW})from{WS}+([a-zA-Z0-9_.]+)')
              THEN regexp_extract(normal, '(^|{_NW})from{WS}+([a-zA-Z0-9_.]+)', 2) END AS table_name
  FROM norm
),
cols AS (
  SELECT w.query_id, w.table_name, p.allowed_columns,
         CASE WHEN regexp_matches(w.normal, '(^|{_NW})select{WS}+(.*?){WS}+from({_NW}|$)')
              THEN regexp_replace(regexp_extract(w.normal, '(^|{_NW})select{WS}+(.*?){WS}+from({_NW}|$)', 2), '^{WS}+|{WS}+$', '', 'g') END AS list
  FROM words w JOIN table_policy p ON p.table_name = w.table_name
),
idents AS (
  SELECT query_id, table_name, list, list_distinct(flatten(list_transform(string_split(list, ','),
           lambda p: regexp_extract_all(regexp_replace(p, '(^|{_NW})as{WS}+[a-zA-Z0-9_]+({_NW}|$)', '\\1\\2', 'g'), '[a-zA-Z_][a-zA-Z0-9_]*')))) AS ws,
         list_concat(allowed_columns, [string_split(table_name, '.')[-1]],
           ['sum','avg','min','max','count','distinct','case','when','then','else','end','select','from','where','between','and','or','order','by','limit','asc','desc']) AS known
  FROM cols
),
colaudit AS (
  SELECT query_id, table_name,
         CASE WHEN list IS NULL OR list = '*' OR starts_with(list, '* ') THEN NULL
              ELSE list_sort(list_filter(ws, lambda x: NOT list_contains(known, x))) END AS unknown
  FROM idents
),
verdict AS (
  SELECT w.*, c.unknown,
    CASE
      WHEN w.model_output IS NULL OR regexp_full_match(w.model_output, '{WS}*') THEN 'empty'
      WHEN contains(w.sql, ';') THEN 'multi_statement'
      WHEN NOT starts_with(w.normal, 'select ') THEN 'not_select'
      WHEN list_contains(w.toks, 'join') THEN 'join'
      WHEN list_has_any(w.toks, ['insert','update','delete','merge','drop','create','alter','truncate','grant','revoke','copy','export','import','attach','detach','pragma','call','execute']) THEN 'blocked_keyword'
      WHEN w.table_name IS NULL THEN 'no_from'
      WHEN w.table_name NOT IN (SELECT table_name FROM table_policy) THEN 'table_not_allowed'
      WHEN coalesce(len(c.unknown) >= 3, false) THEN 'unknown_columns'
    END AS lenient,
    contains(w.normal, '--') OR contains(w.normal, '/*') AS has_comment,
    regexp_matches(w.normal, '(^|{_NW})from{WS}+[a-zA-Z0-9_.]+{WS}*((as{WS}+)?[\\p{{L}}\\p{{N}}_]+)?{WS}*,') AS has_comma_join,
    len(list_filter(w.toks, lambda x: x = 'from')) > 1 AS many_from
  FROM words w LEFT JOIN colaudit c ON c.query_id = w.query_id
),
strict AS (
  SELECT *, coalesce(lenient, CASE WHEN has_comment THEN 'comment' WHEN has_comma_join THEN 'comma_join'
                                   WHEN many_from THEN 'multiple_from' END) AS strict_reason
  FROM verdict
),
limited AS (
  SELECT *,
    CASE WHEN sql = '' THEN NULL
         WHEN NOT contains(normal, ' limit ') THEN regexp_replace(sql, '{WS}+$', '') || ' LIMIT 1000'
         WHEN regexp_matches(normal, '(^|{_NW})limit{WS}+([0-9]+)')
              AND length(ltrim(regexp_extract(normal, '(^|{_NW})limit{WS}+([0-9]+)', 2), '0')) > 4
              OR (length(ltrim(regexp_extract(normal, '(^|{_NW})limit{WS}+([0-9]+)', 2), '0')) = 4
                  AND ltrim(regexp_extract(normal, '(^|{_NW})limit{WS}+([0-9]+)', 2), '0') > '5000')
           THEN regexp_replace(sql, '(?i)(^|{_NW})limit{WS}+[0-9]+', '\\1LIMIT 5000', 'g')
         ELSE sql END AS safe_sql
  FROM strict
)
"""

SQL_EXTRACT_SQL = _EXTRACTED + "SELECT query_id, sql, normal FROM limited"
SQL_POLICY_AUDIT_SQL = _EXTRACTED + "SELECT query_id, lenient IS NULL AS accepted, lenient AS reason, table_name FROM limited"
SQL_POLICY_AUDIT_STRICT_SQL = _EXTRACTED + "SELECT query_id, strict_reason IS NULL AS accepted, strict_reason AS reason, table_name FROM limited"
SQL_COLUMN_AUDIT_SQL = _EXTRACTED + """
SELECT query_id, table_name, len(unknown)::INTEGER AS unknown_count, unknown[1:10] AS unknown_words, len(unknown) >= 3 AS rejected
FROM colaudit"""
SQL_LIMIT_REWRITE_SQL = _EXTRACTED + "SELECT query_id, safe_sql FROM limited"
AUDIT_REASON_SUMMARY_SQL = _EXTRACTED + """
SELECT coalesce(strict_reason, 'accepted') AS reason, count(*) AS queries,
       count(DISTINCT model_output) + max(CASE WHEN model_output IS NULL THEN 1 ELSE 0 END) AS distinct_texts
FROM limited GROUP BY 1"""
QUERY_LOG_AUDIT_RUN_SQL = _EXTRACTED + """
SELECT query_id, strict_reason IS NULL AS accepted, strict_reason AS reason, coalesce(lenient, 'accepted') AS lenient_reason,
       table_name, CASE WHEN strict_reason IS NULL THEN safe_sql END AS safe_sql
FROM limited"""
