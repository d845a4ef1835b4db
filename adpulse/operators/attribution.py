"""Crediting payments to the campaign that their user last clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_click_credit(ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Every successful payment (campaign_id, amount) with credited_campaign_id: that of the
    user's latest click at or before it, however old; of clicks at the same time, the
    greatest id. Null where there is no such click, or no user or time on the payment.

    Clicks and payments are put in order within one user's day. What a user clicked on
    earlier days comes as one row per day, so no task holds a user's whole history.
    """
    usable = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    day = F.to_date("event_ts").alias("day")
    none = F.lit(None).cast("string")
    clicks = (
        ads.where((F.col("event_type") == "click") & usable & F.col("campaign_id").isNotNull())
        .groupBy("user_id", day, "event_ts").agg(F.max("campaign_id").alias("clicked"))
    )
    paid = payments.where(F.col("status") == "success")

    own_day = Window.partitionBy("user_id", "day").orderBy("event_ts", "is_payment")
    rows = clicks.select("user_id", "day", "event_ts", "clicked", F.lit(False).alias("is_payment"), none.alias("campaign_id"), F.lit(None).cast("double").alias("amount"))
    rows = rows.unionByName(paid.where(usable).select("user_id", day, "event_ts", none.alias("clicked"), F.lit(True).alias("is_payment"), "campaign_id", "amount"))
    same_day = rows.withColumn("today", F.last("clicked", ignorenulls=True).over(own_day.rowsBetween(Window.unboundedPreceding, 0))).where("is_payment")

    by_day = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("user_id", "day").agg(F.max(F.when(~F.col("is_payment"), F.struct("event_ts", "clicked"))).alias("latest"))
    carried = latest.select("user_id", "day", F.last("latest.clicked", ignorenulls=True).over(by_day).alias("earlier"))
    credited = same_day.join(carried, ["user_id", "day"]).select("campaign_id", "amount", F.coalesce("today", "earlier").alias("credited_campaign_id"))
    return credited.unionByName(paid.where(~usable).select("campaign_id", "amount", none.alias("credited_campaign_id")))


def attribution_by_campaign(credited: DataFrame) -> DataFrame:
    """Payments and amounts recorded on each campaign against those credited to it; a null
    campaign is one row, and a null amount adds 0."""
    amount, nothing = F.coalesce("amount", F.lit(0.0)), F.lit(0.0)
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    names = ["campaign_id", "recorded_payments", "recorded_amount", "credited_payments", "credited_amount"]
    side = lambda *values: F.struct(*(v.alias(n) for v, n in zip(values, names)))
    sides = F.array(
        side(F.col("campaign_id"), one, amount, zero, nothing),
        side(F.col("credited_campaign_id"), zero, nothing, one, amount),
    )
    return credited.select(F.inline(sides)).groupBy("campaign_id").agg(*(F.sum(n).alias(n) for n in names[1:]))
