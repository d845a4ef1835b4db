"""A streaming source over the landing table whose offsets are places in arrival order.

An offset is the (arrived_at, batch_id) of a delivery. Each micro-batch of the stream is
one row: the stretch of deliveries after one offset up to the next. The deliveries
themselves are then read by Spark with that stretch as a filter, so the source hands out
positions only and needs no access to the data. Spark's checkpoint keeps the offsets; a
restarted stream first repeats the stretch that was not finished and goes on from there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

FORMAT = "delivery_arrivals"
START = {"arrived_at": "", "batch_id": 0}
TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def arrival_marks(batches: DataFrame, days: int) -> list[dict]:
    """The last delivery of every ``days`` days of arrival, in order: where micro-batches
    end. One row for each of them reaches the driver."""
    place = F.struct("arrived_at", "batch_id")
    lot = F.floor(F.unix_date(F.to_date("arrived_at")) / days)
    last = batches.groupBy(lot.alias("lot")).agg(F.max(place).alias("last")).orderBy("lot")
    text = F.date_format("last.arrived_at", TIME_TEXT).alias("arrived_at")
    return [{"arrived_at": r["arrived_at"], "batch_id": r["batch_id"]} for r in last.select(text, "last.batch_id").collect()]


def up_to(mark_time: str, mark_id: int) -> Column:
    """Whether a delivery arrived no later than the mark."""
    at = F.to_timestamp_ntz(F.lit(mark_time))
    arrived = F.col("arrived_at").cast("timestamp_ntz")
    return (arrived < at) | ((arrived == at) & (F.col("batch_id") <= mark_id))


class ArrivalSource(DataSource):
    """Option ``marks``: the ends of the micro-batches, as JSON."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "after_time string, after_id bigint, until_time string, until_id bigint"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return ArrivalReader(json.loads(self.options["marks"]))


class ArrivalReader(SimpleDataSourceStreamReader):
    def __init__(self, marks: list[dict]):
        self.marks = marks

    def initialOffset(self) -> dict:
        return START

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        place = lambda m: (m["arrived_at"], m["batch_id"])
        end = next((m for m in self.marks if place(m) > place(start)), start)
        return (self.readBetweenOffsets(start, end) if end != start else iter([])), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["arrived_at"], start["batch_id"], end["arrived_at"], end["batch_id"])])
