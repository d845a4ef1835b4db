"""Who the campaigns reach: funnels, shared audiences and reach over any date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date

# Logarithm of the size of a stored reach sketch. Its standard error is 0.29%, so that an
# estimate 2% off is seven times as far from the truth as usual.
RANGE_REACH_LOG_SIZE = 17
WEEK = 7


def impressions_with_user(ads: DataFrame) -> DataFrame:
    known = F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
    return ads.where((F.col("event_type") == "impression") & known)


def campaign_user_funnel(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Per campaign, the users who saw it, then clicked, then converted, then paid, and the
    mean hours from the first view to the payment.

    Each step is the earliest event at or after the step before. A user's events are sorted
    once, and all steps are found while reading them in that order, so a task keeps its
    sorted events and nothing else for each user.
    """
    steps = ["impression", "click", "conversion", "payment"]
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("tinyint").alias("step")
    events = ads.where(F.col("event_type").isin(steps[:3])).select("campaign_id", "user_id", "event_ts", step)
    paid = payments.where("status = 'success'").select("campaign_id", "user_id", "event_ts", F.lit(len(steps)).cast("tinyint").alias("step"))
    path = events.unionByName(paid).where("campaign_id IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL")
    own = Window.partitionBy("campaign_id", "user_id")
    path = path.withColumn("nth", F.row_number().over(own.orderBy("event_ts")))
    before: Column | None = None
    for number, name in enumerate(steps, 1):
        reached = F.col("step") == number
        path = path.withColumn(name, F.min(F.when(reached if before is None else reached & (F.col("event_ts") >= before), F.col("event_ts"))).over(own))
        before = F.col(name)
    # Every row of a user has all steps; one is enough.
    users = path.where("nth = 1 AND impression IS NOT NULL")
    hours = F.timestamp_diff("MICROSECOND", F.col("impression"), F.col("payment")) / 3.6e9
    names = ["viewers", "clickers", "converters", "payers"]
    return users.groupBy("campaign_id").agg(*[F.count(s).alias(n) for s, n in zip(steps, names)], F.avg(hours).alias("hours_to_payment"))


def campaign_audience_overlap(ads: DataFrame) -> DataFrame:
    """Pairs of campaigns with the users that both reached, and their share of the smaller
    audience. Users who saw the same campaigns are counted together before any pair is made."""
    per_user = impressions_with_user(ads).groupBy("user_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
    seen = per_user.groupBy("campaigns").agg(F.count("*").alias("users"))
    audiences = seen.select(F.explode("campaigns").alias("campaign"), "users").groupBy("campaign").agg(F.sum("users").alias("users"))
    pairs = (
        seen.select("campaigns", "users", F.posexplode("campaigns").alias("i", "campaign_a"))
        .select("campaign_a", "users", F.explode(F.slice("campaigns", F.col("i") + 2, F.size("campaigns"))).alias("campaign_b"))
        .groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(audiences.select(F.col("campaign").alias(f"campaign_{side}"), F.col("users").alias(f"users_{side}")), f"campaign_{side}")
    return pairs.select(
        "campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
        (F.col("shared_users") / F.least("users_a", "users_b")).alias("overlap"),
    )


def daily_reach_summaries(ads: DataFrame) -> DataFrame:
    """One summary per day and campaign: impressions and a sketch of the users."""
    return impressions_with_user(ads).groupBy("campaign_id", as_date(F.col("event_date")).alias("event_date")).agg(
        F.count("*").alias("impressions"), F.hll_sketch_agg("user_id", RANGE_REACH_LOG_SIZE).alias("users")
    )


def _merged(summaries: DataFrame, offsets: list[int]) -> DataFrame:
    """Each day's summary merged with those that lie the given days before it."""
    last = summaries.agg(F.max("event_date")).first()[0]
    spread = summaries.select("campaign_id", F.explode(F.array(*map(F.lit, offsets))).alias("later"), "event_date", "impressions", "users")
    ends = spread.withColumn("event_date", F.date_add("event_date", F.col("later"))).where(F.col("event_date") <= F.lit(last))
    return ends.groupBy("campaign_id", "event_date").agg(F.sum("impressions").alias("impressions"), F.hll_union_agg("users").alias("users"))


def trailing_reach(summaries: DataFrame, weeks: tuple[int, ...] = (1, 4)) -> DataFrame:
    """Impressions and estimated users of every campaign in the weeks that end with each
    day, from daily summaries alone. Longer ranges are put together from whole weeks."""
    week = _merged(summaries, list(range(WEEK)))
    out = None
    for n in weeks:
        merged = week if n == 1 else _merged(week, list(range(0, n * WEEK, WEEK)))
        part = merged.select(
            "campaign_id", F.col("event_date").alias("range_end"), F.lit(n * WEEK).alias("range_days"), "impressions",
            F.hll_sketch_estimate("users").cast("double").alias("reach_estimate"),
        )
        out = part if out is None else out.union(part)
    return out


def reach_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Impressions and estimated users of every campaign between two days, both included."""
    return summaries.where(F.col("event_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("reach_estimate")
    )
