"""Order ids of new payment deliveries checked against every delivery before them.

The history keeps the distinct ids of each checked delivery and one membership filter over
all of them: a bit per hash value, in pieces of 32,768 bits. New ids meet their piece of
the filter first. Only those whose bit is set can have been seen before, and only they are
looked up in the stored ids, which are neither shuffled nor grouped again. A false alarm of
the filter finds nothing there, so the result is exact.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.plans.inputs import Inputs
from adpulse.session import new_run_dir
from adpulse.sources.landing import Landing
from adpulse.sources.tables import Store, materialise

FILTER_BITS = 1 << 30
FILE = ["file_day", "shard"]
ID_SCHEMA = "order_id string, batch_id bigint, file_day string, shard int, arrived_at timestamp_ntz, run string"
FILTER_SCHEMA = "piece bigint, bits binary, run string"
CHECKED_SCHEMA = (
    "batch_id bigint, file_day string, shard int, arrived_at timestamp_ntz, order_ids bigint, new_ids bigint, "
    "same_file_ids bigint, other_file_ids bigint, dropped_ids bigint, run string"
)


class OrderHistory:
    """The checked payment deliveries of a store."""

    def __init__(self, spark: SparkSession, store: Store):
        self.spark = spark
        self.store = store

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.store.path("order_history", name)
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        exists = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
        return self.spark.read.schema(schema).parquet(path) if exists else self.spark.createDataFrame([], schema)

    def checked(self) -> DataFrame:
        """One row per checked delivery; written last, so it says which runs count."""
        return self._read("checked", CHECKED_SCHEMA)

    def _possible_repeats(self, ids: DataFrame) -> DataFrame:
        """The distinct new ids whose bit is set in the filter."""
        place = F.pmod(F.xxhash64("order_id"), F.lit(FILTER_BITS))
        asked = ids.select("order_id").distinct().select("order_id", F.bitmap_bucket_number(place).alias("piece"), F.bitmap_bit_position(place).alias("bit"))
        pieces = self._read("filter", FILTER_SCHEMA).groupBy("piece").agg(F.bitmap_or_agg("bits").alias("bits"))
        byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return asked.join(pieces, "piece").where(F.getbit(byte, F.pmod("bit", F.lit(8)).cast("int")) == 1).select("order_id")

    def check(self, landing: Landing) -> DataFrame:
        """Checks the payment deliveries that no earlier run has checked, and returns the
        table of all checked ones. Runs take deliveries in the order in which they arrive."""
        run, work, checked = uuid.uuid4().hex, self.store.path("work"), self.checked()
        new = landing.batches.where(F.col("feed") == schemas.PAYMENT_FEED).join(checked.select("batch_id"), "batch_id", "left_anti")
        new = materialise(new.select("batch_id", *FILE, F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")), work)
        rows = landing.payment_rows.where("order_id IS NOT NULL").select("order_id", "batch_id")
        ids = materialise(rows.join(new, "batch_id").distinct().select("order_id", "batch_id", *FILE, "arrived_at"), work)

        # The runs that count are those that got to the end.
        stored = self._read("ids", ID_SCHEMA).join(checked.select("batch_id", "run"), ["batch_id", "run"], "left_semi")
        earlier = stored.join(self._possible_repeats(ids), "order_id", "left_semi").select(ids.columns)
        all_files = checked.select("batch_id", *FILE, "arrived_at", "order_ids").unionByName(
            new.join(ids.groupBy("batch_id").agg(F.count("*").alias("order_ids")), "batch_id", "left").na.fill(0, ["order_ids"])
        )
        in_file = Window.partitionBy(*FILE).orderBy("arrived_at", "batch_id")
        files = all_files.select("*", F.lag("batch_id").over(in_file).alias("previous"), F.lag("order_ids").over(in_file).alias("previous_ids"))
        files = materialise(files.join(new.select("batch_id"), "batch_id", "left_semi"), work)

        order = ["arrived_at", "batch_id"]
        same_id = Window.partitionBy("order_id").orderBy(*order)
        same_id_and_file = Window.partitionBy("order_id", *FILE).orderBy(*order)
        seen = earlier.withColumn("new", F.lit(False)).unionByName(ids.withColumn("new", F.lit(True))).select(
            "batch_id", "new",
            (F.row_number().over(same_id) - 1).alias("before"),
            (F.row_number().over(same_id_and_file) - 1).alias("before_in_file"),
            F.lag("batch_id").over(same_id_and_file).alias("last_in_file"),
        )
        counts = seen.where("new").join(files.select("batch_id", "previous"), "batch_id").groupBy("batch_id").agg(
            F.count_if(F.col("before") == 0).alias("new_ids"),
            F.count_if(F.col("before_in_file") > 0).alias("same_file_ids"),
            F.count_if(F.col("before") > F.col("before_in_file")).alias("other_file_ids"),
            F.count_if(F.col("last_in_file") == F.col("previous")).alias("kept_ids"),
        )
        done = files.join(counts, "batch_id", "left").na.fill(0).select(
            "batch_id", *FILE, "arrived_at", "order_ids", "new_ids", "same_file_ids", "other_file_ids",
            (F.col("previous_ids") - F.col("kept_ids")).alias("dropped_ids"), F.lit(run).alias("run"),
        )
        done = materialise(done, work)

        place = F.pmod(F.xxhash64("order_id"), F.lit(FILTER_BITS))
        bits = ids.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        self._add("ids", ids.withColumn("run", F.lit(run)))
        self._add("filter", bits.withColumn("run", F.lit(run)))
        self._add("checked", done)
        return self.checked()

    def _add(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.store.path("order_history", name))


def order_history_check_run(spark: SparkSession, root: str) -> DataFrame:
    """How many order ids of each payment delivery are new, repeated or lost."""
    history = OrderHistory(spark, Store(new_run_dir(spark, "order_history")))
    checked = history.check(Inputs(spark, root).landing)
    return checked.drop("arrived_at", "run")
