"""What changed, and what drove it: lasting shifts per campaign and the parts of a day's change."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.sources.tables import materialise

# Days that set a campaign's level; the most that one day counts, in standard deviations;
# how far values may drift without counting; and the sum at which a shift is certain.
BASELINE_DAYS = 28
MOST_PER_DAY = 2.0
SLACK = 0.5
CERTAIN = 5.0
SHIFT_SCHEMA = (
    "campaign_id string, metric string, detected_on date, direction string, started_on date, level_before double, level_after double"
)

PART_FIELDS = ["campaign_id", "device_os", "country"]
MOST_PICKS = 3


def level_shifts(values: Sequence[float]) -> list[tuple[int, str, int, float, float]]:
    """Lasting shifts in one series by two-sided cumulative sums: where each was detected,
    its direction, where it started, and the levels before and since."""
    found, first = [], 0
    while first < len(values):
        end = first + BASELINE_DAYS
        while end <= len(values) and min(values[first:end]) == max(values[first:end]):
            end += 1
        base = np.asarray(values[first:end])
        mean, spread = base.mean(), base.std()
        sums, starts = {"up": 0.0, "down": 0.0}, {}
        first = len(values)
        for i in range(end, len(values)):
            z = min(MOST_PER_DAY, max(-MOST_PER_DAY, (values[i] - mean) / spread))
            for direction, step in (("up", z), ("down", -z)):
                before, sums[direction] = sums[direction], max(0.0, sums[direction] + step - SLACK)
                if before == 0:
                    starts[direction] = i
            shifted = next((d for d in sums if sums[d] > CERTAIN), None)
            if shifted:
                start = starts[shifted]
                found.append((i, shifted, start, float(mean), float(np.mean(values[start:i + 1]))))
                first = i + 1
                break
    return found


def campaign_level_shifts(mart: DataFrame, metrics: tuple[str, ...] = ("ad_revenue", "ad_cost")) -> DataFrame:
    """When a campaign's daily revenue or cost moved to a lasting new level.

    Each campaign and metric is one small series, a value a day, however many events there
    are. Missing days are skipped, and rows without a campaign are left out.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    series = mart.where("campaign_id IS NOT NULL").select("campaign_id", "event_date", pairs.alias("m")).select("campaign_id", "event_date", "m.*")

    def shifts(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("event_date")
        dates = days["event_date"].tolist()
        rows = [(*key, dates[i], way, dates[start], before, after) for i, way, start, before, after in level_shifts(days["value"].tolist())]
        return pd.DataFrame(rows, columns=["campaign_id", "metric", "detected_on", "direction", "started_on", "level_before", "level_after"])

    return series.groupBy("campaign_id", "metric").applyInPandas(shifts, SHIFT_SCHEMA)


def day_change_drivers(ads: DataFrame, folder: str) -> DataFrame:
    """The few campaigns, devices and countries, alone or combined, behind each day's change
    in ad revenue, and what is left without them (rank 0).

    Rows are summed per day and combination first. For all days at once the part that
    changed most in the day's direction is picked, its rows are set aside, and the rest is
    searched again. Each step is written under ``folder``.
    """
    daily = ads.groupBy(as_date(F.col("event_date")).alias("event_date"), *PART_FIELDS).agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    daily = materialise(daily, folder)
    days = daily.select("event_date").distinct()
    both = days.join(days.select(F.date_add("event_date", 1).alias("event_date")), "event_date")
    zero = F.lit(0.0)
    sides = daily.select("event_date", *PART_FIELDS, zero.alias("yday"), F.col("revenue").alias("today")).unionByName(
        daily.select(F.date_add("event_date", 1).alias("event_date"), *PART_FIELDS, F.col("revenue").alias("yday"), zero.alias("today"))
    )
    change = F.round(F.sum("today") - F.sum("yday"), 6)
    totals = [F.sum("yday").alias("yday_ad_revenue"), F.sum("today").alias("ad_revenue"), change.alias("change")]
    cells = sides.join(both, "event_date").groupBy("event_date", *PART_FIELDS).agg(F.sum("yday").alias("yday"), F.sum("today").alias("today"))
    way = cells.groupBy("event_date").agg(F.signum(change).alias("way"))
    cells = materialise(cells.join(way, "event_date"), folder)

    picks, left = None, cells
    for rank in range(1, MOST_PICKS + 1):
        fixed = [(1 - F.grouping(f)).alias(f"has_{f}") for f in PART_FIELDS]
        parts = left.cube("event_date", "way", *PART_FIELDS).agg(*fixed, F.grouping("event_date").alias("g"), F.grouping("way").alias("h"), *totals)
        n_fixed = sum(F.col(f"has_{f}") for f in PART_FIELDS)
        parts = parts.where("g = 0 AND h = 0").where((n_fixed > 0) & (F.col("change") * F.col("way") > 0))
        # NULL comes before text, and text before a field that is not fixed.
        place = [F.struct(F.when(F.col(f"has_{f}") == 0, 2).when(F.col(f).isNull(), 0).otherwise(1), F.coalesce(f, F.lit(""))).alias(f"at_{f}") for f in PART_FIELDS]
        order = F.struct((-F.col("change") * F.col("way")).alias("size"), n_fixed.alias("n"), *place)
        columns = [*PART_FIELDS, *(f"has_{f}" for f in PART_FIELDS), "yday_ad_revenue", "ad_revenue", "change"]
        best = parts.groupBy("event_date").agg(F.min_by(F.struct(*columns), order).alias("p")).select("event_date", "p.*")
        best = materialise(best.withColumn("rank", F.lit(rank)), folder)
        picks = best if picks is None else picks.union(best)
        picked = best.select("event_date", *[F.col(c).alias(f"p_{c}") for c in columns[:2 * len(PART_FIELDS)]])
        inside = F.lit(True)
        for f in PART_FIELDS:
            inside &= (F.col(f"p_has_{f}") == 0) | F.col(f).eqNullSafe(F.col(f"p_{f}"))
        kept = left.join(picked, "event_date", "left").where(F.col(f"p_has_{PART_FIELDS[0]}").isNull() | ~inside)
        left = materialise(kept.select(*cells.columns), folder)
    names = F.concat_ws(",", *[F.when(F.col(f"has_{f}") == 1, F.lit(f)) for f in PART_FIELDS])
    chosen = picks.select("event_date", "rank", names.alias("fields"), *PART_FIELDS, "yday_ad_revenue", "ad_revenue", "change")
    # A day whose rows were all picked still has a row for the rest.
    rest = both.join(left.groupBy("event_date").agg(*totals), "event_date", "left").na.fill(0.0)
    nothing = [F.lit(None).cast("string").alias(f) for f in PART_FIELDS]
    return chosen.union(rest.select("event_date", F.lit(0).alias("rank"), F.lit("").alias("fields"), *nothing, "yday_ad_revenue", "ad_revenue", "change"))
