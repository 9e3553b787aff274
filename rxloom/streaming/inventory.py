"""Streaming daily inventory measures as inventory files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxloom.operators import inventory as I
from rxloom.sources.tables import SCHEMAS
from rxloom.streaming.state import added_rows, start_changes_stream


def start_daily_measures_stream(spark: SparkSession, files_dir: str, work_dir: str, files_per_batch: int = 1,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of inventory files into per-(pharmacy, date) sums of each batch.

    Lines of one date may arrive in several files and batches.  The sums add up, so
    the stream looks up no earlier group and its work grows with the new lines alone.
    A restarted stream resumes from its checkpoint without losing or double counting
    lines.  Spark refuses the checkpoint of a stream that still held the sums as state:
    begin a new work folder, which reads the files again.
    """
    stream = (spark.readStream.schema(SCHEMAS["sp_inventory"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(files_dir))
    return start_changes_stream(I.inventory_lines(stream), f"{work_dir}/checkpoint", f"{work_dir}/sums",
                                processing_time, summed=I.daily_measures)


def current_daily_measures(spark: SparkSession, work_dir: str) -> DataFrame:
    """Daily measures of all lines streamed so far."""
    return added_rows(spark, f"{work_dir}/sums", ["pharmacy", "inv_date"], ["sold", "on_hand", "received", "lines"])


def stream_daily_measures(spark: SparkSession, files_dir: str, work_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Process every available inventory file, then return the daily measures."""
    start_daily_measures_stream(spark, files_dir, work_dir, files_per_batch).awaitTermination()
    return current_daily_measures(spark, work_dir)
