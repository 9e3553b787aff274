"""Loads and incremental jobs that stop half-way end up right when run again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxloom.session import new_run_dir
from rxloom.sources import loads
from rxloom.sources.tables import SCHEMAS, read_table
from rxloom.streaming import referrals
from rxloom.streaming.history import merge_history_batch, merged_view

AS_OF = dt.date(2027, 1, 5)


class Stop(Exception):
    """Stands for a lost driver."""


def stop_before_log(monkeypatch):
    """Let the load write its data but fail when it comes to its log."""
    def refuse(*args, **kwargs):
        raise Stop
    monkeypatch.setattr(loads, "_log_files", refuse)


def test_status_load_stopped_before_its_log(spark, tiny, monkeypatch):
    folder = new_run_dir(spark, "restart")
    rows = read_table(spark, tiny, "status_archive")
    bad = rows.limit(7).withColumn("internal_patient_id", F.lit(None).cast("long"))
    bad.withColumn("status_archive_id", -F.col("status_archive_id") - 1).union(rows).write.parquet(f"{folder}/in")
    with monkeypatch.context() as patch:
        stop_before_log(patch)
        with pytest.raises(Stop):
            loads.load_status_archive(spark, [f"{folder}/in"], f"{folder}/table")
    for _ in range(2):
        table = loads.load_status_archive(spark, [f"{folder}/in"], f"{folder}/table")
        held = spark.read.parquet(f"{folder}/table/_quarantine")
        assert held.count() == bad.count() + rows.filter(loads.status_reason().isNotNull()).count()
        assert table.count() == rows.filter(loads.status_reason().isNull()).select("status_archive_id").distinct().count()


def test_load_of_many_files_and_of_a_folder(spark, tiny):
    folder = new_run_dir(spark, "many")
    rows = read_table(spark, tiny, "sales_history")
    rows.repartition(300, "history_id").write.parquet(f"{folder}/in")
    files = spark.read.parquet(f"{folder}/in").inputFiles()
    assert len(files) > 200
    loads.load_sales_history(spark, files[:100], f"{folder}/table")
    table = loads.load_sales_history(spark, files, f"{folder}/table")
    assert table.count() == rows.count() == table.select("history_id").distinct().count()
    assert spark.read.parquet(f"{folder}/table/_file_log").count() == len(files)
    rows.write.parquet(f"{folder}/with a blank")
    assert loads.load_sales_history(spark, [f"{folder}/with a blank"], f"{folder}/other").count() == rows.count()


def test_first_delivery_of_a_key_wins(spark, tiny):
    folder = new_run_dir(spark, "order")
    rows = read_table(spark, tiny, "sales_history")
    for name in ("b", "a"):
        rows.withColumn("brand", F.lit(name)).write.parquet(f"{folder}/{name}")
    table = loads.load_sales_history(spark, [f"{folder}/b", f"{folder}/a"], f"{folder}/table")
    assert [r["brand"] for r in table.select("brand").distinct().collect()] == ["b"]


def test_stint_refresh_stopped_before_its_log(spark, tiny, monkeypatch):
    folder = new_run_dir(spark, "restart")
    load = read_table(spark, tiny, "status_archive")
    real = referrals.refresh_table

    def stop_after(df, table_dir, version=None):
        real(df, table_dir, version)
        raise Stop
    with monkeypatch.context() as patch:
        patch.setattr(referrals, "refresh_table", stop_after)
        with pytest.raises(Stop):
            referrals.refresh_stints_for_load(spark, load, folder, "first", AS_OF)
    assert referrals.refresh_stints_for_load(spark, load, folder, "first", AS_OF)
    assert not referrals.refresh_stints_for_load(spark, load, folder, "first", AS_OF)
    expected = referrals.ST.therapy_stints(load, AS_OF)
    got = referrals.current_stints(spark, folder).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_overrides_added_later_reach_the_view(spark, tiny):
    folder = new_run_dir(spark, "restart")
    history = read_table(spark, tiny, "sales_history")
    middle = history.agg(F.expr("percentile(history_id, 0.5)")).first()[0]
    early = history.filter(F.col("history_id") <= middle)
    replaced = early.groupBy("src_id").agg(F.min("history_id").alias("ref_history_id"), F.count("*").alias("n")).filter("n > 2")
    named = replaced.limit(3).select(
        F.col("ref_history_id").alias("override_id"), "src_id", "ref_history_id", F.lit("").alias("override_reason"),
        F.lit("x").alias("created_by"), F.current_timestamp().alias("created_at"))
    overrides = spark.createDataFrame(named.collect(), SCHEMAS["history_overrides"])
    assert merge_history_batch(spark, early, overrides.limit(0), folder, "one")
    assert merge_history_batch(spark, history, overrides, folder, "two")
    wanted = {r["ref_history_id"] for r in overrides.collect()}
    assert wanted <= {r["history_id"] for r in merged_view(spark, folder).collect()} and len(wanted) == 3
