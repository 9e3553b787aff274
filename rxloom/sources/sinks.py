"""Publishing job outputs: full refreshes, a run log and views.

A full refresh writes a new version folder of the table and then appends one
row to the table's version log; readers take the newest committed version.  A
failed run therefore never leaves a half-written current table, and no earlier
folder is ever deleted by a refresh.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.session import shared_dir

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("detail", T.StringType()),
])

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("committed_at", T.TimestampType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def tables_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/rxloom/tables"


def record_run(spark: SparkSession, root: str, job: str, run_id: str, status: str,
               started_at: dt.datetime, detail: str | None = None) -> None:
    """Append one run (succeeded or failed, with start and end times) to the run log under ``root``."""
    row = [(job, run_id, status, started_at, _now(), detail)]
    spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_run_log")


def refresh_table(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir`` and commit it."""
    spark = df.sparkSession
    version = version or uuid.uuid4().hex
    path = f"{table_dir}/v_{version}"
    df.write.mode("errorifexists").parquet(path)
    commit = [(version, _now())]
    spark.createDataFrame(commit, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_dir}/_versions")
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a table written by :func:`refresh_table`."""
    latest = (spark.read.schema(VERSION_SCHEMA).parquet(f"{table_dir}/_versions")
              .orderBy(F.col("committed_at").desc(), F.col("version").desc()).first())
    if latest is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/v_{latest['version']}")


def run_refresh(spark: SparkSession, job: str, build: Callable[[], DataFrame],
                table_dir: str | None = None, view: str | None = None) -> DataFrame:
    """Run a full-refresh job: build and write the table, then log the run and its outcome.

    Errors are recorded with their trace in the run log and re-raised.  The
    committed table is returned and, when ``view`` is given, published as a
    temporary view of that name.
    """
    root = tables_root(spark)
    table_dir = table_dir or f"{root}/{job}"
    run_id, started = uuid.uuid4().hex, _now()
    try:
        path = refresh_table(build(), table_dir, run_id)
    except Exception:
        record_run(spark, root, job, run_id, "failed", started, traceback.format_exc())
        raise
    record_run(spark, root, job, run_id, "succeeded", started)
    out = spark.read.parquet(path)
    if view:
        out.createOrReplaceTempView(view)
    return out
