"""Delivered header CSV files read into the landing form.

Files of one feed may differ in column order, case, padding and extra or missing columns.
A short read of each file gives its header. Large files are cut into pieces that are read
by separate tasks. A line break inside quotes does not end a record, so the quotes of each
piece are counted first: whether a piece starts inside quotes tells where its first record
begins. Files of one piece are read once. Every step runs on the executors; the driver
sees neither file names nor rows.

A file ``<feed>_YYYYMMDD[_<shard>].csv`` becomes one delivery: batch_id is a hash of its
path, modification time and size, so a file that is replaced under the same name is a new
delivery; file_day and shard come from its name, arrived_at is its modification time.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators.ledger import header_names
from adpulse.sources.landing import Landing

FILE_NAME = r"^(ad_events|payment_events)_([0-9]{4})([0-9]{2})([0-9]{2})(?:_([0-9]+))?\.csv$"
# What one task reads of a file.
PIECE_BYTES = 64 << 20
# Read at a time when looking for the end of a line.
SHORT_READ = 1 << 14
ROWS_PER_BATCH = 10_000


def _open(path: str) -> pa.NativeFile:
    """A file on any storage that pyarrow knows, for reading at any place."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def record_end(file: pa.NativeFile, start: int, quoted: bool) -> int:
    """Where the first record that begins at ``start`` or later begins. ``quoted`` tells
    whether ``start`` lies inside quotes."""
    if start == 0:
        return 0
    # A line break right before the start ends a record there.
    at, first = start - 1, file.read_at(1, start - 1)
    if first == b"\n" and not quoted:
        return start
    at = start
    while part := file.read_at(SHORT_READ, at):
        place = 0
        while place < len(part):
            if quoted:
                place = part.find(b'"', place) + 1
                if not place:
                    break
                quoted = False
            ends = [i for i in (part.find(b"\n", place), part.find(b'"', place)) if i >= 0]
            if not ends:
                break
            place = min(ends) + 1
            if part[place - 1] == 10:
                return at + place
            quoted = True
        at += len(part)
    return at


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """path, modified and size of every file, without reading any."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("size"))


def read_headers(files: DataFrame) -> DataFrame:
    """``files`` with their first line, the header."""

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for path in batch.column("path").to_pylist():
                with _open(path) as file:
                    line = b""
                    while b"\n" not in line and (part := file.read(SHORT_READ)):
                        line += part
                headers.append(line.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(headers, pa.string())], [*batch.schema.names, "header"])

    return files.mapInArrow(first_lines, "path string, modified timestamp, size long, header string")


def deliveries(headers: DataFrame) -> DataFrame:
    """landing_batches rows for the files named ``<feed>_YYYYMMDD[_<shard>].csv``."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return headers.where(name.rlike(FILE_NAME)).select(
        F.xxhash64("path", "modified", "size").alias("batch_id"),
        F.regexp_extract(name, FILE_NAME, 1).alias("feed"),
        name.alias("file_name"),
        F.concat_ws("-", *[F.regexp_extract(name, FILE_NAME, i) for i in (2, 3, 4)]).alias("file_day"),
        F.coalesce(F.regexp_extract(name, FILE_NAME, 5).try_cast("int"), F.lit(0)).alias("shard"),
        "header",
        F.col("modified").cast("timestamp_ntz").alias("arrived_at"),
        "path", "size",
    )


def file_pieces(batches: DataFrame, piece_bytes: int) -> DataFrame:
    """One row for every piece of every file: batch_id, path, names (of its columns),
    start, stop, and whether an odd number of quotes stands before the start and the stop."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(piece_bytes).cast("long")))
    pieces = batches.select("batch_id", "path", header_names(F.col("header")).alias("names"), "size", starts.alias("start"))
    pieces = pieces.withColumn("stop", F.least("size", F.col("start") + piece_bytes))

    def count_quotes(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            odd = []
            for path, start, stop in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "stop"))):
                with _open(path) as file:
                    count = sum(file.read_at(min(1 << 20, stop - at), at).count(b'"') for at in range(start, stop, 1 << 20))
                odd.append(count % 2)
            yield pa.record_batch([batch.column("path"), batch.column("start"), pa.array(odd, pa.int64())], ["path", "start", "odd"])

    # Only files of several pieces are read for their quotes.
    counted = pieces.where(F.col("size") > piece_bytes).select("path", "start", "stop").repartition("path", "start")
    counted = counted.mapInArrow(count_quotes, "path string, start long, odd long")
    so_far = F.sum("odd").over(Window.partitionBy("path").orderBy("start"))
    quotes = counted.select("path", "start", ((so_far - F.col("odd")) % 2 == 1).alias("quoted"), (so_far % 2 == 1).alias("stop_quoted"))
    return pieces.join(quotes, ["path", "start"], "left").na.fill(False, ["quoted", "stop_quoted"]).drop("size")


def read_rows(batches: DataFrame, feed: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Data rows of the feed's files as text, placed under their header names. A required
    column that the header lacks is NULL, and so are empty fields."""
    columns = schemas.REQUIRED_COLUMNS[feed]
    schema = pa.schema([("batch_id", pa.int64()), *((c, pa.string()) for c in columns)])

    def rows(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in pieces for p in batch.to_pylist()):
            with _open(piece["path"]) as file:
                start = record_end(file, piece["start"], piece["quoted"])
                stop = record_end(file, piece["stop"], piece["stop_quoted"])
                text = file.read_at(max(0, stop - start), start).decode("utf-8", "replace")
            records = csv.reader(io.StringIO(text, newline=""))
            if piece["start"] == 0:
                next(records, None)
            places = [piece["names"].index(c) if c in piece["names"] else None for c in columns]
            while lot := [r for r in islice(records, ROWS_PER_BATCH)]:
                lot = [r for r in lot if r]
                picked = [[r[i] or None if i is not None and i < len(r) else None for r in lot] for i in places]
                yield pa.record_batch([pa.array([piece["batch_id"]] * len(lot), pa.int64()), *(pa.array(p, pa.string()) for p in picked)], schema=schema)

    own = file_pieces(batches.where(F.col("feed") == feed), piece_bytes).repartition("path", "start")
    return own.mapInArrow(rows, "batch_id long, " + ", ".join(f"{c} string" for c in columns))


def read_csv_landing(spark: SparkSession, paths: str | list[str], piece_bytes: int = PIECE_BYTES) -> Landing:
    """All delivered CSV files under ``paths`` as landing tables."""
    batches = deliveries(read_headers(list_files(spark, paths)))
    return Landing(
        batches=batches.drop("path", "size"),
        ad_rows=read_rows(batches, schemas.AD_FEED, piece_bytes),
        payment_rows=read_rows(batches, schemas.PAYMENT_FEED, piece_bytes),
    )
