"""Streaming and incremental restatement flags over arriving sales history files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rxloom.operators import history as H
from rxloom.session import path_exists
from rxloom.sources.tables import SCHEMAS
from rxloom.streaming.state import current_rows, start_changes_stream

VERSION_KEYS = ["src_id", "fingerprint"]


def start_restatement_stream(spark: SparkSession, arrivals_dir: str, work_dir: str, files_per_batch: int = 1,
                             processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of history arrival files into per-(key, content) state.

    The stream keeps per (key, content) the first and last arrival id in
    Spark's checkpointed state store; late arrivals simply update their group.
    """
    stream = (spark.readStream.schema(SCHEMAS["sales_history"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(arrivals_dir))
    versions = H.content_versions(H.fingerprint(stream))
    return start_changes_stream(versions, f"{work_dir}/checkpoint", f"{work_dir}/changes", processing_time)


def current_restatement_flags(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each key's current row and flag from the stream's state so far."""
    return restatement_flags_from_versions(current_rows(spark, f"{work_dir}/changes", VERSION_KEYS))


def stream_restatement_flags(spark: SparkSession, arrivals_dir: str, work_dir: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Process every available arrival file, then return each key's current row and flag,
    exactly as the batch job computes them over the same arrivals."""
    start_restatement_stream(spark, arrivals_dir, work_dir, files_per_batch).awaitTermination()
    return current_restatement_flags(spark, work_dir)


def restatement_flags_from_versions(versions: DataFrame) -> DataFrame:
    """Restatement flags from a (src_id, fingerprint, first_id, last_id) table."""
    prof = H.key_profile(versions)
    origin = H.content_origin(versions).withColumnRenamed("fingerprint", "latest_fingerprint")
    flag = F.when(F.col("contents_per_key") > 1, "Y").otherwise("N").alias("is_restatement")
    return (prof.join(origin, "latest_fingerprint").filter(F.col("origin_src_id") == F.col("src_id"))
            .select("src_id", F.col("origin_history_id").alias("history_id"), flag))


MERGE_LOG = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("max_history_id", T.LongType()),
    T.StructField("merged_at", T.TimestampType()),
])


def merge_history_batch(spark: SparkSession, batch: DataFrame, overrides: DataFrame, target_dir: str,
                        batch_name: str) -> bool:
    """Merge one batch of history arrivals into the restatement target.

    Everything under ``target_dir`` is append-only, so a batch writes only
    its own rows: the batch's (key, content) first and last arrival ids; one
    target entry per key present in the batch (its chosen row and flag, or an
    empty entry when the key now yields no row); its arrival ids, and the rows
    that overrides name among all arrivals so far;
    and a merge-log row with its highest arrival id.  Keys absent from the
    batch keep their entries, which stay exact because arrivals come in id
    order and so never change an earlier content's first arrival.  Batches at
    or below the high-water mark are skipped; a batch re-run after a stop
    writes the same rows again, which the min/max state and the latest-entry
    view absorb.  Returns whether the batch was merged.
    """
    log_dir = f"{target_dir}/_merge_log"
    mark = _high_water_mark(spark, log_dir)
    batch = batch.filter(F.col("history_id") > F.lit(mark)) if mark is not None else batch
    top = batch.agg(F.max("history_id")).first()[0]
    if top is None:
        return False
    H.content_versions(H.fingerprint(batch)).select(*VERSION_KEYS, "first_id", "last_id").write.mode(
        "append").parquet(f"{target_dir}/versions")
    versions = spark.read.parquet(f"{target_dir}/versions")
    touched = batch.select("src_id").distinct()
    mine = (versions.join(touched, "src_id", "left_semi").groupBy(*VERSION_KEYS)
            .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")))
    prof = H.key_profile(mine)
    # origins of the touched keys' current contents, looked up among every key's contents
    wanted = prof.select(F.col("latest_fingerprint").alias("fingerprint")).distinct()
    origin = (H.content_origin(versions.join(wanted, "fingerprint", "left_semi"))
              .withColumnRenamed("fingerprint", "latest_fingerprint"))
    flag = F.when(F.col("contents_per_key") > 1, "Y").otherwise("N")
    owns = F.col("origin_src_id") == F.col("src_id")
    chosen = prof.join(origin, "latest_fingerprint").select(
        "src_id", F.when(owns, F.col("origin_history_id")).alias("history_id"),
        F.when(owns, flag).alias("is_restatement"))
    (chosen.withColumn("_seq", F.lit(int(top)).cast("long"))
     .write.mode("append").parquet(f"{target_dir}/target"))
    # overrides may be added after the arrivals they name, so all arrivals so far are matched
    batch.select("history_id", "src_id").write.mode("append").parquet(f"{target_dir}/arrivals")
    arrivals = spark.read.parquet(f"{target_dir}/arrivals")
    (H.override_keys(arrivals, overrides).select("history_id", "src_id", F.lit("N").alias("is_restatement"))
     .write.mode("append").parquet(f"{target_dir}/kept"))
    row = [(batch_name, int(top), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, MERGE_LOG).coalesce(1).write.mode("append").parquet(log_dir)
    return True


def merged_view(spark: SparkSession, target_dir: str) -> DataFrame:
    """Current restatement view keys: each key's latest target entry plus kept override rows."""
    entries = spark.read.parquet(f"{target_dir}/target")
    latest = (entries.groupBy("src_id").agg(F.max_by(F.struct("history_id", "is_restatement"), "_seq").alias("_e"))
              .select(F.col("_e.history_id").alias("history_id"), "src_id",
                      F.col("_e.is_restatement").alias("is_restatement"))
              .filter(F.col("history_id").isNotNull()))
    kept = spark.read.parquet(f"{target_dir}/kept").select("history_id", "src_id", "is_restatement")
    return latest.unionByName(kept).distinct()


def _high_water_mark(spark: SparkSession, log_dir: str) -> int | None:
    if not path_exists(spark, log_dir):
        return None
    return spark.read.schema(MERGE_LOG).parquet(log_dir).agg(F.max("max_history_id")).first()[0]
