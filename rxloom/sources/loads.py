"""Validated loads of delivered feed files into append-only tables.

Each load reads delivered files with the feed's declared schema, splits the
rows into valid ones and quarantined ones (with a reason), appends valid rows
whose id is not yet in the table, and records every loaded file in a load log
so a rerun skips files it has already loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.session import path_exists, qualified_path
from rxloom.sources.tables import SCHEMAS

FILE_LOG = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("load_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Status values a status record may carry.
STATUS_VALUES = ["Pending", "Approved", "Denied", "Cancelled", "Transferred", "Shipped", "Discontinued"]


def _pending(spark: SparkSession, files: Sequence[str], table_dir: str) -> list[str]:
    """Those of ``files`` that the load log does not list, once each, in order."""
    wanted, log = list(dict.fromkeys(files)), f"{table_dir}/_file_log"
    if not path_exists(spark, log):
        return wanted
    listed = spark.read.schema(FILE_LOG).parquet(log).where(F.col("file").isin(wanted)).select("file").distinct()
    done = {r["file"] for r in listed.collect()}
    return [f for f in wanted if f not in done]


def _log_files(spark: SparkSession, files: Sequence[str], load_id: str, table_dir: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(f, load_id, now) for f in files], FILE_LOG).coalesce(1).write.mode(
        "append").parquet(f"{table_dir}/_file_log")


def _delivered(spark: SparkSession, files: Sequence[str], table: str) -> DataFrame:
    """Rows of all ``files`` in one scan, with the file or folder each came from and its place in the order.

    The list of files is broadcast: it has a row per file and came from the caller.
    """
    listed = spark.createDataFrame([(qualified_path(spark, f), f, i) for i, f in enumerate(files)],
                                   "path string, file string, file_no int")
    source = F.struct("file", "file_no")
    as_file = F.broadcast(listed.select(F.col("path").alias("_path"), source.alias("_as_file")))
    in_folder = F.broadcast(listed.select(F.col("path").alias("_folder"), source.alias("_in_folder")))
    rows = spark.read.schema(SCHEMAS[table]).parquet(*files).withColumn("_path", F.col("_metadata.file_path"))
    rows = (rows.withColumn("_folder", F.regexp_replace("_path", "/[^/]*$", ""))
            .join(as_file, "_path", "left").join(in_folder, "_folder", "left"))
    found = F.coalesce("_as_file", "_in_folder", F.raise_error(F.concat(F.lit("not a listed file: "), "_path")))
    return rows.withColumn("_source", found).select(
        *SCHEMAS[table].fieldNames(), F.col("_source.file").alias("_file"), F.col("_source.file_no").alias("_file_no"))


def load_files(spark: SparkSession, files: Sequence[str], table: str, table_dir: str, key: str,
               reason: Column) -> DataFrame:
    """Load delivered ``files`` (or folders of files) of feed ``table`` into the table at ``table_dir``.

    ``reason`` is a Column giving why a row is invalid, NULL for valid rows.
    Valid rows are appended once per ``key`` (the first delivery wins, by file
    order); invalid rows go to ``table_dir/_quarantine`` with their reason and
    source file.  Files in the load log are skipped.  Returns the table.
    """
    todo = _pending(spark, files, table_dir)
    data_dir = f"{table_dir}/data"
    if todo:
        load_id, cols = uuid.uuid4().hex, SCHEMAS[table].fieldNames()
        rows = _delivered(spark, todo, table).withColumn("_reason", reason)
        bad = (rows.filter(F.col("_reason").isNotNull())
               .select(*cols, F.col("_reason").alias("reason"), F.col("_file").alias("source_path"),
                       F.lit(load_id).alias("load_id")))
        quarantine = f"{table_dir}/_quarantine"
        if path_exists(spark, quarantine):  # a load that stopped half-way has left its files' rows there
            held = spark.read.schema(bad.schema).parquet(quarantine).select("source_path").distinct()
            bad = bad.join(held, "source_path", "left_anti").select(*bad.columns)
        bad.write.mode("append").parquet(quarantine)
        # first delivery of each key wins; an aggregation, so copies combine map-side
        valid = (rows.filter(F.col("_reason").isNull()).groupBy(key)
                 .agg(F.min_by(F.struct(*cols), "_file_no").alias("_row")).select("_row.*"))
        if path_exists(spark, data_dir):
            existing = spark.read.schema(SCHEMAS[table]).parquet(data_dir).select(key)
            valid = valid.join(existing, key, "left_anti")
        valid.write.mode("append").parquet(data_dir)
        _log_files(spark, todo, load_id, table_dir)
    return spark.read.schema(SCHEMAS[table]).parquet(data_dir)


def history_reason() -> Column:
    """Why a sales history row is rejected: it lacks a key."""
    return (F.when(F.col("history_id").isNull(), "missing history_id")
            .when(F.col("src_id").isNull(), "missing src_id"))


def status_reason(values: Sequence[str] = STATUS_VALUES) -> Column:
    """Why a status record is rejected: missing ids or date, or an unknown status."""
    return (F.when(F.col("status_archive_id").isNull(), "missing status_archive_id")
            .when(F.col("internal_patient_id").isNull(), "missing internal_patient_id")
            .when(F.col("status_start_date").isNull(), "missing status_start_date")
            .when(~F.coalesce(F.upper(F.trim("rx_status")).isin([v.upper() for v in values]), F.lit(False)),
                  "unknown rx_status"))


def load_sales_history(spark: SparkSession, files: Sequence[str], table_dir: str) -> DataFrame:
    return load_files(spark, files, "sales_history", table_dir, "history_id", history_reason())


def load_status_archive(spark: SparkSession, files: Sequence[str], table_dir: str) -> DataFrame:
    return load_files(spark, files, "status_archive", table_dir, "status_archive_id", status_reason())
