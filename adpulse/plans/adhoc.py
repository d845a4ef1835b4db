"""Ad-hoc SELECTs on the serving tables, run only after the strict audit accepts them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from adpulse import schemas
from adpulse.operators import audit as a
from adpulse.operators import serving as s
from adpulse.plans.inputs import Inputs
from adpulse.plans.runs import fresh_store, store_insights, store_mart
from adpulse.sources.tables import Store, read_partitioned

# The page's default question, as a caller would send it: ROAS per campaign.
DEFAULT_QUESTION_SQL = (
    "SELECT campaign_id, ad_revenue, ad_cost, clicks FROM mart.daily_campaign_kpi "
    "WHERE event_date BETWEEN '2026-02-15' AND '2026-02-19' ORDER BY ad_revenue DESC"
)
# Expressions that run code from outside Spark's own functions.
FOREIGN_CODE = {"CallMethodViaReflection", "TryReflect", "PythonUDF", "ScalaUDF", "HiveSimpleUDF", "HiveGenericUDF"}
# Text in quotes, which is never a name.
LITERALS = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""

ServingTables = dict[str, Callable[[SparkSession], DataFrame]]


class RefusedQuery(ValueError):
    """Raised when the audit refuses a caller's statement."""


def serving_tables(inputs: Inputs, store: Store) -> ServingTables:
    """How any session reads the stored mart, the stored insights and the latest one."""
    store_insights(inputs.spark, inputs.table("insight_summaries"), store)
    store_mart(inputs.spark, inputs.mart, store)
    insights = lambda spark: read_partitioned(spark, store.insights, schemas.INSIGHT_SCHEMA).select(*schemas.INSIGHT_COLUMNS)
    return {
        schemas.MART_TABLE: lambda spark: read_partitioned(spark, store.mart, schemas.MART_SCHEMA).select(*schemas.MART_COLUMNS),
        schemas.INSIGHT_TABLE: insights,
        schemas.LATEST_INSIGHT_VIEW: lambda spark: s.latest_insight(insights(spark)),
    }


def _each(sequence) -> Iterator:
    return (sequence.apply(i) for i in range(sequence.size()))


def resolved_names(plan) -> Iterator[str]:
    """What an analysed plan reads, as Spark resolved it: ``view <name>`` for temporary
    views, the kind of node for anything else; and ``code <class>`` for FOREIGN_CODE."""
    def called(expression) -> Iterator[str]:
        kind = expression.getClass().getSimpleName()
        if kind in FOREIGN_CODE:
            yield f"code {kind}"
        for child in _each(expression.children()):
            yield from called(child)

    for expression in _each(plan.expressions()):
        yield from called(expression)
    for subquery in _each(plan.subqueries()):
        yield from resolved_names(subquery)
    if plan.nodeName() == "View" and plan.isTempView():
        yield f"view {plan.desc().identifier().table()}"
    elif not plan.children().size():
        yield plan.nodeName()
    else:
        for child in _each(plan.children()):
            yield from resolved_names(child)


def run_adhoc(spark: SparkSession, sql_text: str, policy: DataFrame, tables: ServingTables) -> DataFrame:
    """Audits one statement strictly, applies the limit rule and runs it on ``tables``,
    with the result capped at the maximum row count.

    The statement runs in a session of its own, where only the table that it names is a
    view, so its columns can be qualified and the table given an alias. The caller's
    session and the catalog are not changed. The audit's rules look at words; what Spark
    then makes of the statement has the last say: reading anything but that view, or
    calling code from outside Spark, is refused.
    """
    log = spark.createDataFrame([(0, sql_text)], "query_id bigint, model_output string")
    audited = a.sql_limit_rewrite(a.sql_policy_audit(log, policy, strict=True))
    verdict = audited.select("accepted", "reason", "safe_sql", "table_name").first()
    if not verdict["accepted"]:
        raise RefusedQuery(f"statement refused: {verdict['reason']}")
    name = verdict["table_name"]
    view = name.split(".")[-1]
    session = spark.newSession()
    tables[name](session).createTempView(view)
    # Views have no database; every second part stands between two literals.
    parts = re.split(LITERALS, verdict["safe_sql"])
    parts[::2] = [re.sub(rf"(?i)(?<![\w.`]){re.escape(name)}(?!\w)", view, p) for p in parts[::2]]
    out = session.sql("".join(parts))
    used = set(resolved_names(out._jdf.queryExecution().analyzed()))
    if used != {f"view {view}"}:
        raise RefusedQuery("statement refused: it reads or calls more than the policy allows")
    return out.limit(s.ADHOC_MAX_ROWS)


def adhoc_question_run(spark: SparkSession, root: str, sql_text: str = DEFAULT_QUESTION_SQL) -> DataFrame:
    """Builds the serving tables from the landing tables and runs one caller's SELECT."""
    inputs = Inputs(spark, root)
    tables = serving_tables(inputs, fresh_store(spark, "adhoc_question_run"))
    return run_adhoc(spark, sql_text, inputs.table("table_policy"), tables)
