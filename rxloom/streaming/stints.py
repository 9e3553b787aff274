"""Therapy stints kept current while status records stream in.

Each patient's state holds what the stints depend on: the pharmacy and day of
every shipment, discontinuation and qualified transfer.  A batch adds its
records, however old their dates, and every patient it touches is published
anew with all stints, so a late record can open, close, split or renumber them.
Spark's own aggregation keeps the state; Python sees thousands of patients at a
time and only works out their stints.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxloom.operators import journeys as J
from rxloom.sources.tables import SCHEMAS
from rxloom.streaming.state import BATCH, start_changes_stream

STINTS = ("patient_id long, pharmacy string, stint int, start_date date, end_date date, is_latest int, therapy_days int, "
          "anchor_month date, is_transferred int, shipments long, retention_month date")
ARROW = {"long": pa.int64(), "string": pa.string(), "int": pa.int32(), "date": pa.date32()}
STINT_TYPES = {name: ARROW[kind] for name, kind in (column.split() for column in STINTS.split(", "))}


def patient_stints(days: dict[str, dict[str, list[int]]], as_of: dt.date) -> list[tuple]:
    """All stints of a patient from ``{pharmacy: {day: [shipment records, stops, transfers]}}``, without the patient id."""
    found, highest, has_open = [], 0, False
    moved = int(any(day[2] for own in days.values() for day in own.values()))
    for pharmacy, own in days.items():
        shipped = sorted(dt.date.fromisoformat(day) for day, (n, _, _) in own.items() if n)
        stops = sorted(dt.date.fromisoformat(day) for day, (_, n, _) in own.items() if n and day)
        starts: dict[dt.date | None, dt.date] = {}
        for day in shipped:
            at = bisect_left(stops, day)
            starts.setdefault(stops[at] if at < len(stops) else None, day)
        highest, has_open = max(highest, len(starts)), has_open or None in starts
        records = sum(n for n, _, _ in own.values())
        for number, (stop, start) in enumerate(starts.items(), 1):
            found.append((pharmacy, number, start, stop, records, shipped[0].replace(day=1)))
    return [(pharmacy, number, start, stop or as_of, int(stop is None or (not has_open and number == highest)),
             ((stop or as_of) - start).days + 1, start.replace(day=1), moved, records, first_month)
            for pharmacy, number, start, stop, records, first_month in found]


def stint_rows(patients: pa.RecordBatch, as_of: dt.date) -> pa.RecordBatch:
    """The stints of every patient in a batch of ``patient_id`` and their collected ``records``."""
    held = patients.column("records")
    records = zip(*[field.to_pylist() for field in held.flatten().flatten()], strict=True)
    found = []
    for patient, size in zip(patients.column("patient_id").to_pylist(), held.value_lengths().to_pylist(), strict=True):
        days: dict[str, dict[str, list[int]]] = {}
        for pharmacy, day, *counts in islice(records, size):
            own = days.setdefault(pharmacy, {}).setdefault(day, [0, 0, 0])
            own[:] = map(add, own, counts)
        found += [(patient, *stint) for stint in patient_stints(days, as_of)]
    columns = zip(*found, strict=True) if found else [()] * len(STINT_TYPES)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, STINT_TYPES.values(), strict=True)], list(STINT_TYPES))


def start_stint_stream(spark: SparkSession, files_dir: str, work_dir: str, as_of: dt.date, files_per_batch: int = 1,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of status files into published stints as of ``as_of``.

    State and progress are checkpointed under ``work_dir``, so a stopped stream
    goes on where it was, without losing or repeating records.
    """
    stream = (spark.readStream.schema(SCHEMAS["status_archive"]).option("maxFilesPerTrigger", files_per_batch).parquet(files_dir))
    shipped = J.is_status("Shipped") & (F.col("status_date") <= F.lit(as_of))
    flags = [F.coalesce(flag, F.lit(False)).cast("int").alias(name) for name, flag in (
        ("shipped", shipped), ("stopped", J.is_status("Discontinued")), ("moved", J.qualified_transfer()))]
    events = (J.prepare_status(stream).where("patient_id is not null")
              .select("patient_id", "pharmacy", F.col("status_date").cast("string").alias("day"), *flags)
              .where("shipped + stopped + moved > 0"))
    held = events.groupBy("patient_id").agg(F.collect_list(F.struct("pharmacy", "day", "shipped", "stopped", "moved")).alias("records"))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield stint_rows(batch, as_of)

    return start_changes_stream(held.mapInArrow(publish, STINTS), f"{work_dir}/checkpoint", f"{work_dir}/stints", processing_time)


def published_stints(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stints as the last finished batch left them; a batch that was written twice counts once."""
    batches = spark.read.parquet(f"{work_dir}/stints")
    patient = Window.partitionBy("patient_id")
    return (batches.withColumn("_last", F.max(BATCH).over(patient)).where(F.col(BATCH) == F.col("_last"))
            .select(*STINT_TYPES).distinct())


def stream_stints(spark: SparkSession, files_dir: str, work_dir: str, as_of: dt.date, files_per_batch: int = 1) -> DataFrame:
    """Process every available status file, then return the stints."""
    start_stint_stream(spark, files_dir, work_dir, as_of, files_per_batch).awaitTermination()
    return published_stints(spark, work_dir)
