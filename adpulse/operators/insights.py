"""Insight briefs, and headlines and risk labels taken from written summaries.

All text work is done with built-in string, regex and array expressions, row by
row inside whole-stage code, so summaries of any length are handled in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import fixed, or_na
from adpulse.functions.text import LINE_BREAK, WS, is_blank, strip
from adpulse.operators.trends import CHANGES, COMPARED

# The heading that opens the today-summary section ("today's summary").
SUMMARY_HEADING = "## 1) 오늘 요약"
DEFAULT_HEADLINE = "Daily KPI Insight"
HEADLINE_LOOKAHEAD = 7
HEADLINE_MAX_CHARS = 180

# Risk keywords, searched as substrings of the lower-cased text.
# HIGH: halt, payment impossible, fatal, large-scale, severe.
HIGH_RISK_WORDS = ["중단", "결제 불가", "치명", "대규모", "심각"]
# MEDIUM: plunge, outage, error, surge, failure rate, anomaly, anomaly (Korean).
MEDIUM_RISK_WORDS = ["급락", "장애", "오류", "폭증", "실패율", "anomaly", "이상"]


def summary_lines(text: Column) -> Column:
    """Lines of the text, each stripped of Unicode white space, blank ones dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), LINE_BREAK, -1)
    stripped = F.transform(parts, lambda s: F.regexp_replace(s, rf"^{WS}+|{WS}+\z", ""))
    return F.filter(stripped, lambda s: s != "")


def headline(
    text: Column,
    heading: str = SUMMARY_HEADING,
    lookahead: int = HEADLINE_LOOKAHEAD,
    max_chars: int = HEADLINE_MAX_CHARS,
    default: str = DEFAULT_HEADLINE,
) -> Column:
    """First bullet among the ``lookahead`` lines after the heading line, leading
    dashes removed, stripped and cut to ``max_chars`` code points; else the default."""
    lines = summary_lines(text)
    indexed = F.transform(lines, lambda s, i: F.struct(i.alias("i"), s.alias("s")))
    heads = F.filter(indexed, lambda x: x["s"].startswith(heading))
    first_head = F.get(heads, 0)["i"]
    after = F.slice(lines, first_head + 2, lookahead)
    bullet = F.get(F.filter(after, lambda s: s.startswith("-")), 0)
    cleaned = F.substring(strip(F.regexp_replace(bullet, "^-+", "")), 1, max_chars)
    return F.when(first_head.isNull() | bullet.isNull(), F.lit(default)).otherwise(cleaned)


def risk_level(text: Column, high: list[str] = HIGH_RISK_WORDS, medium: list[str] = MEDIUM_RISK_WORDS) -> Column:
    """HIGH, MEDIUM or LOW by substring search in the lower-cased text."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    any_of = lambda words: F.lit(False) if not words else _or([lowered.contains(w) for w in words])
    return F.when(any_of(high), F.lit("HIGH")).when(any_of(medium), F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def _or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def insight_headline(summaries: DataFrame) -> DataFrame:
    return summaries.select("summary_id", "event_date", headline(F.col("summary_md")).alias("headline"))


def insight_risk(summaries: DataFrame) -> DataFrame:
    return summaries.select("summary_id", "event_date", risk_level(F.col("summary_md")).alias("risk_level"))


def newest_summaries(summaries: DataFrame) -> DataFrame:
    """Per event_date, the non-blank summary with the latest written_at, ties by
    the larger summary_id, with counts of superseded and refused summaries.

    A max over a struct is a plain aggregate with map-side partial results, so a
    day with very many summaries is reduced before the shuffle.
    """
    blank = is_blank(F.col("summary_md"))
    keep = F.when(~blank, F.struct("written_at", "summary_id", "summary_md"))
    agg = summaries.groupBy("event_date").agg(
        F.max(keep).alias("pick"),
        F.count_if(~blank).alias("kept"),
        F.count_if(blank).alias("refused"),
    )
    return agg.select(
        "event_date",
        F.col("pick.summary_id").alias("summary_id"),
        F.col("pick.written_at").alias("written_at"),
        F.col("pick.summary_md").alias("summary_md"),
        F.greatest(F.col("kept") - 1, F.lit(0)).cast("bigint").alias("superseded"),
        F.col("refused").cast("bigint").alias("refused"),
    )


def labelled_insights(summaries: DataFrame, created_at: Column | None = None) -> DataFrame:
    """The insight rows to store: one per day with a non-blank summary."""
    created = F.localtimestamp() if created_at is None else created_at
    newest = newest_summaries(summaries).where(F.col("summary_id").isNotNull())
    return newest.select(
        "event_date",
        headline(F.col("summary_md")).alias("headline"),
        risk_level(F.col("summary_md")).alias("risk_level"),
        "summary_md",
        created.cast("timestamp_ntz").alias("created_at"),
    )


def _num(c: str, decimals: int) -> Column:
    return or_na(fixed(F.col(c), decimals))


def _int(c: str) -> Column:
    return or_na(F.col(c).cast("string"))


def _line(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"- {label}: "), value)


# How each metric is written in the brief: integers as they are, money with two
# decimals, rates and means with four.
_TODAY = [
    ("impressions", "int"), ("clicks", "int"), ("conversions", "int"), ("ctr", 4), ("cvr", 4),
    ("ad_cost", 2), ("ad_revenue", 2), ("payments_total", "int"), ("payments_success", "int"),
    ("payments_failed", "int"), ("payment_success_rate", 4), ("pay_amount_success", 2),
]
_COMPARED_FORMAT = {"ad_revenue": 2, "ad_cost": 2, "payments_failed": "int", "payment_success_rate": 4, "clicks": "int", "conversions": "int"}


def _value(c: str, how) -> Column:
    return _int(c) if how == "int" else _num(c, how)


def brief(heading: str = SUMMARY_HEADING) -> Column:
    """A day's text brief from its totals, previous day, trailing week and changes,
    ending with the outline the summary writer is asked to follow."""
    day = F.date_format("event_date", "yyyy-MM-dd")
    lines = [F.concat(F.lit("# Daily KPI brief for "), day), F.lit(""), F.lit("## Today")]
    lines += [_line(c, _value(c, how)) for c, how in _TODAY]
    lines += [F.lit(""), F.concat(F.lit("## Previous day ("), or_na(F.date_format("yday_date", "yyyy-MM-dd")), F.lit(")"))]
    lines += [_line(c, _value(f"yday_{c}", _COMPARED_FORMAT[c])) for c in COMPARED]
    window = F.concat(F.date_format("w7_start", "yyyy-MM-dd"), F.lit("~"), F.date_format("w7_end", "yyyy-MM-dd"))
    lines += [F.lit(""), F.concat(F.lit("## Trailing 7-day mean ("), window, F.lit(", days with data: "), F.col("w7_days").cast("string"), F.lit(")"))]
    lines += [_line(c, _num(f"w7_{c}", 4 if _COMPARED_FORMAT[c] in ("int", 4) else 2)) for c in COMPARED]
    lines += [F.lit(""), F.lit("## Changes")]
    lines += [_line(name, F.col(name)) for name, _, _ in CHANGES]
    lines += [
        F.lit(""),
        F.lit("## Answer outline (Markdown, four sections)"),
        F.lit(f"{heading} (세 줄)"),
        F.lit("- three bullet lines on today's performance"),
        F.lit("## 2) 이상 징후"),
        F.lit("- unusual movements against the day before and the week"),
        F.lit("## 3) 원인 가설"),
        F.lit("- likely causes, marked as hypotheses"),
        F.lit("## 4) 다음 액션"),
        F.lit("- next checks or actions, with an owner"),
    ]
    return F.concat_ws("\n", *lines)


def insight_prompts(context: DataFrame) -> DataFrame:
    """One text brief per day."""
    return context.select("event_date", brief().alias("brief"))
