"""Streaming referral milestones and incremental therapy-stint refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxloom.operators import journeys as J
from rxloom.operators import stints as ST
from rxloom.session import path_exists
from rxloom.sources.sinks import read_current, refresh_table
from rxloom.sources.tables import SCHEMAS
from rxloom.streaming.state import current_rows, start_changes_stream


def referral_attributes_from_milestones(milestones: DataFrame, as_of: dt.date) -> DataFrame:
    """Referral attributes from :func:`~rxloom.operators.journeys.referral_milestones`, equal to the batch referral job."""
    first_appeal = F.array_min(F.filter("appeal_dates", lambda day: day >= F.col("first_denied")))
    out = J.incomplete_spells(milestones.withColumn("first_appeal_date", first_appeal), as_of)
    return out.select(
        "referral_key", "pharmacy", "referral_date", "is_shipped", F.col("first_shipped").alias("first_ship_date"),
        "is_denied", F.col("first_denied").alias("first_denied_date"),
        F.when(F.col("first_appeal_date").isNotNull(), 1).otherwise(0).alias("is_appealed"),
        "first_appeal_date", "is_incomplete_referral", "incomplete_days")


def start_referral_stream(spark: SparkSession, files_dir: str, work_dir: str, files_per_batch: int = 1,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of status files into per-(referral, pharmacy) milestones in checkpointed state."""
    stream = (spark.readStream.schema(SCHEMAS["status_archive"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(files_dir))
    return start_changes_stream(J.referral_milestones(J.referral_events(stream)), f"{work_dir}/checkpoint",
                                f"{work_dir}/changes", processing_time)


def current_referral_attributes(spark: SparkSession, work_dir: str, as_of: dt.date) -> DataFrame:
    """Referral milestones from the stream's state so far."""
    milestones = current_rows(spark, f"{work_dir}/changes", ["referral_key", "pharmacy"])
    return referral_attributes_from_milestones(milestones, as_of)


def stream_referral_attributes(spark: SparkSession, files_dir: str, work_dir: str, as_of: dt.date,
                               files_per_batch: int = 1) -> DataFrame:
    """Process every available status file, then return the referral milestones."""
    start_referral_stream(spark, files_dir, work_dir, files_per_batch).awaitTermination()
    return current_referral_attributes(spark, work_dir, as_of)


LOAD_LOG = T.StructType([T.StructField("load", T.StringType()), T.StructField("max_archive_id", T.LongType())])


def refresh_stints_for_load(spark: SparkSession, load: DataFrame, target_dir: str, load_name: str,
                            as_of: dt.date) -> bool:
    """Apply one status load to the stint table, rebuilding only the patients it touches.

    Under ``target_dir`` the accumulated archive is an append-only table (each
    load adds its rows; nothing is rewritten), the stint table is versioned,
    and a load log remembers the highest applied archive id, so a load already
    applied is skipped and a stopped run resumes safely.  Stints
    and their latest and transfer flags are patient-level, so rebuilding whole
    patients gives exactly the full-rebuild result.  Returns whether the load
    was applied.
    """
    log_dir = f"{target_dir}/_load_log"
    mark = None
    if path_exists(spark, log_dir):
        mark = spark.read.schema(LOAD_LOG).parquet(log_dir).agg(F.max("max_archive_id")).first()[0]
    if mark is not None:
        load = load.filter(F.col("status_archive_id") > F.lit(mark))
    top = load.agg(F.max("status_archive_id")).first()[0]
    if top is None:
        return False
    # the accumulated archive is append-only; a load appended twice after a stop is
    # removed again by the de-duplication of the touched patients' records below
    load.write.mode("append").parquet(f"{target_dir}/archive")
    stint_dir = f"{target_dir}/stints"
    old = read_current(spark, stint_dir) if path_exists(spark, f"{stint_dir}/_versions") else None
    archive = spark.read.schema(SCHEMAS["status_archive"]).parquet(f"{target_dir}/archive")
    touched = load.filter(F.col("internal_patient_id").isNotNull()).select(
        F.col("internal_patient_id").alias("patient_id")).distinct()
    mine = (archive.join(touched.withColumnRenamed("patient_id", "internal_patient_id"),
                         "internal_patient_id", "left_semi")
            .dropDuplicates(["status_archive_id"]))
    rebuilt = ST.therapy_stints(mine, as_of)
    stints = rebuilt if old is None else old.join(touched, "patient_id", "left_anti").unionByName(rebuilt)
    refresh_table(stints, stint_dir)
    spark.createDataFrame([(load_name, int(top))], LOAD_LOG).coalesce(1).write.mode("append").parquet(log_dir)
    return True


def current_stints(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_current(spark, f"{target_dir}/stints")
