"""Audit of logged model-written SQL against the serving policy.

Every rule is a column expression over the logged text (regex, prefix and array
checks); nothing is parsed or executed. The policy table is tiny and joined on
the extracted table name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import WS, collapse_ws, is_blank, strip, word

DEFAULT_LIMIT = 1000
MAX_LIMIT = 5000

# Words that refuse a statement wherever they appear as whole words.
BLOCKED_WORDS = [
    "insert", "update", "delete", "merge", "drop", "create", "alter", "truncate", "grant",
    "revoke", "copy", "export", "import", "attach", "detach", "pragma", "call", "execute",
]
# Words of the select list that are never reported as unknown columns.
SQL_WORDS = [
    "sum", "avg", "min", "max", "count", "distinct", "case", "when", "then", "else", "end",
    "select", "from", "where", "between", "and", "or", "order", "by", "limit", "asc", "desc",
]
MAX_UNKNOWN_WORDS = 3
REPORTED_UNKNOWN_WORDS = 10

FENCED_SQL = rf"(?is)```sql{WS}*(.*?)```"
TABLE_AFTER_FROM = word("from") + rf"{WS}+([a-zA-Z0-9_.]+)"
SELECT_LIST = word("select") + rf"{WS}+(.*?){WS}+" + word("from")
ALIAS = word("as") + rf"{WS}+[a-zA-Z0-9_]+(?![\p{{L}}\p{{N}}_])"
IDENTIFIER = r"[a-zA-Z_][a-zA-Z0-9_]*"
LIMIT_NUMBER = word("limit") + rf"{WS}+([0-9]+)"


def sql_extract(log: DataFrame) -> DataFrame:
    """Adds ``raw_sql`` (the statement before its final ';' is removed), ``sql``
    and ``normal`` (white space collapsed, stripped, lower-cased)."""
    text = F.coalesce(F.col("model_output"), F.lit(""))
    fenced = F.regexp_extract(text, FENCED_SQL, 1)
    picked = F.when(text.rlike(FENCED_SQL), fenced).otherwise(F.replace(text, F.lit("```"), F.lit("")))
    out = log.withColumn("raw_sql", strip(picked))
    sql = F.when(F.col("raw_sql").endswith(";"), strip(F.expr("substring(raw_sql, 1, char_length(raw_sql) - 1)"))).otherwise(F.col("raw_sql"))
    out = out.withColumn("sql", sql)
    return out.withColumn("normal", F.lower(strip(collapse_ws(F.col("sql")))))


def _first_table(normal: Column) -> Column:
    return F.when(normal.rlike(TABLE_AFTER_FROM), F.regexp_extract(normal, TABLE_AFTER_FROM, 1))


def _with_unknown_words(extracted: DataFrame, policy: DataFrame) -> DataFrame:
    """Adds table_name, _allowed (null for a table outside the policy) and unknown: the
    select-list words that the table's policy doesn't allow, null where none are checked."""
    rules = policy.select(F.col("table_name").alias("_allowed"), "allowed_columns")
    joined = extracted.withColumn("table_name", _first_table(F.col("normal"))).join(rules, F.col("table_name") == F.col("_allowed"), "left")
    joined = joined.withColumn("_list", F.when(F.col("normal").rlike(SELECT_LIST), strip(F.regexp_extract("normal", SELECT_LIST, 1))))
    skip = F.col("_allowed").isNull() | F.col("_list").isNull() | (F.col("_list") == "*") | F.col("_list").startswith("* ")
    parts = F.transform(F.split(F.col("_list"), ",", -1), lambda p: F.regexp_replace(p, ALIAS, ""))
    words = F.array_distinct(F.flatten(F.transform(parts, lambda p: F.regexp_extract_all(p, F.lit(IDENTIFIER), 0))))
    known = F.array_union(
        F.col("allowed_columns"),
        F.array(F.element_at(F.split(F.col("table_name"), r"\.", -1), -1), *[F.lit(w) for w in SQL_WORDS]),
    )
    return joined.withColumn("unknown", F.when(~skip, F.array_sort(F.array_except(words, known)))).drop("_list", "allowed_columns")


def sql_column_audit(extracted: DataFrame, policy: DataFrame) -> DataFrame:
    """Select-list words not allowed for the statement's table, for statements
    whose first table is a policy table; three or more reject the statement."""
    count = F.when(F.col("unknown").isNotNull(), F.size("unknown"))
    return _with_unknown_words(extracted, policy).where("_allowed IS NOT NULL").select(
        "query_id", "table_name",
        count.alias("unknown_count"),
        F.slice("unknown", 1, REPORTED_UNKNOWN_WORDS).alias("unknown_words"),
        (count >= MAX_UNKNOWN_WORDS).alias("rejected"),
    )


def _contains_any_word(normal: Column, words: list[str]) -> Column:
    return normal.rlike(word("|".join(words)))


def _first_failing(rules: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def policy_verdicts(log: DataFrame, policy: DataFrame) -> DataFrame:
    """The extracted log with ``table_name``, ``lenient_reason`` (the first failing rule of
    the serving check) and ``strict_reason``, which also refuses comments, comma joins and
    more than one FROM. Both come from one pass over the log."""
    normal = F.col("normal")
    lenient = [
        ("empty", is_blank(F.col("model_output"))),
        ("multi_statement", F.col("sql").contains(";")),
        ("not_select", ~normal.startswith("select ")),
        ("join", normal.rlike(word("join"))),
        ("blocked_keyword", _contains_any_word(normal, BLOCKED_WORDS)),
        ("no_from", F.col("table_name").isNull()),
        ("table_not_allowed", F.col("_allowed").isNull()),
        ("unknown_columns", F.coalesce(F.size("unknown") >= MAX_UNKNOWN_WORDS, F.lit(False))),
    ]
    alias = rf"(?:{WS}*" + word("as") + rf"{WS}+[\p{{L}}\p{{N}}_]+|{WS}+(?!" + word("as") + rf")[\p{{L}}\p{{N}}_]+)?"
    # Only what follows the first table name counts.
    comma_join = "^(?:(?!" + word("from") + ").)*" + word("from") + rf"{WS}+[a-zA-Z0-9_.]+" + alias + rf"{WS}*,"
    strict = [
        ("comment", normal.contains("--") | normal.contains("/*")),
        ("comma_join", normal.rlike(comma_join)),
        ("multiple_from", F.size(F.regexp_extract_all(normal, F.lit(word("from")), 0)) > 1),
    ]
    judged = _with_unknown_words(sql_extract(log), policy).withColumn("lenient_reason", _first_failing(lenient))
    return judged.withColumn("strict_reason", F.coalesce("lenient_reason", _first_failing(strict))).drop("_allowed", "unknown")


def sql_policy_audit(log: DataFrame, policy: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``accepted``, ``reason`` (the first failing rule) and ``table_name``, by the
    lenient rules or the strict ones."""
    reason = F.col("strict_reason" if strict else "lenient_reason")
    return policy_verdicts(log, policy).select(
        "query_id", "model_output", "sql", "normal", reason.isNull().alias("accepted"), reason.alias("reason"), "table_name"
    )


def sql_limit_rewrite(extracted: DataFrame, default: int = DEFAULT_LIMIT, maximum: int = MAX_LIMIT) -> DataFrame:
    """Adds ``safe_sql``: the default limit appended when none is given, or every
    numeric limit lowered to ``maximum`` when the first one exceeds it."""
    sql, normal = F.col("sql"), F.col("normal")
    digits = F.regexp_replace(F.regexp_extract(normal, LIMIT_NUMBER, 1), "^0+", "")
    max_text = str(maximum)
    too_big = normal.rlike(LIMIT_NUMBER) & (
        (F.length(digits) > len(max_text)) | ((F.length(digits) == len(max_text)) & (digits > F.lit(max_text)))
    )
    capped = F.regexp_replace(sql, "(?i)" + LIMIT_NUMBER.replace("([0-9]+)", "[0-9]+"), f"LIMIT {maximum}")
    safe = (
        F.when(sql == "", F.lit(None).cast("string"))
        .when(~normal.contains(" limit "), F.concat(F.regexp_replace(sql, rf"{WS}+\z", ""), F.lit(f" LIMIT {default}")))
        .when(too_big, capped)
        .otherwise(sql)
    )
    return extracted.withColumn("safe_sql", safe)


def audit_reason_summary(audited: DataFrame) -> DataFrame:
    """Per reason ('accepted' for accepted rows): rows and distinct texts, NULL
    text counted as one value."""
    key = F.coalesce(F.col("reason"), F.lit("accepted"))
    return audited.groupBy(key.alias("reason")).agg(
        F.count(F.lit(1)).alias("queries"),
        (F.count_distinct("model_output") + F.max(F.col("model_output").isNull().cast("int"))).cast("bigint").alias("distinct_texts"),
    )
