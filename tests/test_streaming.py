"""Streams, incremental merges and loads end equal to the batch jobs, also after restarts."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from rxloom.operators import history as H
from rxloom.operators import inventory as I
from rxloom.operators import journeys as J
from rxloom.operators import stints as ST
from rxloom.sources.loads import load_sales_history, load_status_archive
from rxloom.sources.tables import read_table
from rxloom.streaming.history import merge_history_batch, merged_view, stream_restatement_flags
from rxloom.streaming.inventory import stream_daily_measures
from rxloom.streaming.referrals import (current_stints, refresh_stints_for_load,
                                        stream_referral_attributes)

AS_OF = dt.date(2027, 1, 5)


def _split(df, col, parts):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    part = F.floor((F.col(col) - F.lit(lo)) * parts / F.lit(hi - lo + 1))
    return [df.filter(part == i) for i in range(parts)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_history_stream_resumes_from_checkpoint(spark, tiny):
    run = tempfile.mkdtemp(prefix="run-")
    hist = read_table(spark, tiny, "sales_history")
    pieces = _split(hist, "history_id", 3)
    for p in pieces[:2]:
        p.coalesce(1).write.mode("append").parquet(f"{run}/files")
    first = stream_restatement_flags(spark, f"{run}/files", f"{run}/work")
    assert _rows(first) == _rows(H.restatement_flags(H.fingerprint(pieces[0].unionByName(pieces[1]))))
    pieces[2].coalesce(1).write.mode("append").parquet(f"{run}/files")
    again = stream_restatement_flags(spark, f"{run}/files", f"{run}/work")
    assert _rows(again) == _rows(H.restatement_flags(H.fingerprint(hist)))


def test_inventory_stream_equals_batch(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    inv = read_table(spark, odd, "sp_inventory")
    names = inv.select("file_name").distinct().orderBy("file_name").collect()
    cut = names[len(names) // 2]["file_name"]
    inv.filter(F.col("file_name") < cut).coalesce(1).write.mode("append").parquet(f"{run}/files")
    stream_daily_measures(spark, f"{run}/files", f"{run}/work")
    inv.filter(F.col("file_name") >= cut).coalesce(1).write.mode("append").parquet(f"{run}/files")
    got = stream_daily_measures(spark, f"{run}/files", f"{run}/work")
    assert _rows(got) == _rows(I.daily_measures(I.inventory_lines(inv)))


def test_inventory_stream_looks_up_no_earlier_group_and_counts_a_replayed_batch_once(spark, tiny):
    run = tempfile.mkdtemp(prefix="run-")
    inv = read_table(spark, tiny, "sp_inventory")
    for _ in range(2):  # the same lines delivered twice: every group is touched by both batches
        inv.coalesce(1).write.mode("append").parquet(f"{run}/files")
        stream_daily_measures(spark, f"{run}/files", f"{run}/work")
    want = _rows(I.daily_measures(I.inventory_lines(inv.unionByName(inv))))
    assert _rows(stream_daily_measures(spark, f"{run}/files", f"{run}/work")) == want
    assert not Path(f"{run}/work/checkpoint/state").exists()
    # a stream that ended after writing its last batch, before noting it as done
    shutil.copytree(f"{run}/work", f"{run}/again", ignore=lambda at, names: {"1", ".1.crc"} if at.endswith("commits") else set())
    written = spark.read.parquet(f"{run}/again/sums").count()
    assert _rows(stream_daily_measures(spark, f"{run}/files", f"{run}/again")) == want
    assert spark.read.parquet(f"{run}/again/sums").count() > written


def test_referral_stream_equals_batch(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    status = read_table(spark, odd, "status_archive")
    for p in _split(status, "status_archive_id", 3):
        p.coalesce(1).write.mode("append").parquet(f"{run}/files")
    got = stream_referral_attributes(spark, f"{run}/files", f"{run}/work", AS_OF)
    want = J.referral_attributes(status, AS_OF).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_referral_stream_keeps_one_row_per_referral(spark, tiny):
    run = tempfile.mkdtemp(prefix="run-")
    status = read_table(spark, tiny, "status_archive")
    status.coalesce(1).write.parquet(f"{run}/files")
    stream_referral_attributes(spark, f"{run}/files", f"{run}/work", AS_OF)
    changes = spark.read.parquet(f"{run}/work/changes")
    assert 0 < changes.count() == changes.select("referral_key", "pharmacy").distinct().count()


def test_new_streams_keep_their_state_on_disk(spark, tiny):
    run = tempfile.mkdtemp(prefix="run-")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    read_table(spark, tiny, "sales_history").limit(50).coalesce(1).write.parquet(f"{run}/files")
    stream_restatement_flags(spark, f"{run}/files", f"{run}/work")
    state = Path(run, "work/checkpoint/state/0/0")
    assert list(state.glob("*.zip")) and not list(state.glob("*.delta"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_history_merge_is_idempotent(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    hist = read_table(spark, odd, "sales_history")
    over = read_table(spark, odd, "history_overrides")
    pieces = _split(hist, "history_id", 3)
    merged = [merge_history_batch(spark, p, over, f"{run}/t", f"b{i}") for i, p in enumerate(pieces)]
    assert merged == [True, True, True]
    assert merge_history_batch(spark, pieces[1], over, f"{run}/t", "again") is False
    want = H.current_keys(hist, over).select("history_id", "src_id", "is_restatement")
    assert _rows(merged_view(spark, f"{run}/t")) == _rows(want)


def test_stint_refresh_rebuilds_touched_patients(spark, odd):
    run = tempfile.mkdtemp(prefix="run-")
    status = read_table(spark, odd, "status_archive")
    pieces = _split(status, "status_archive_id", 3)
    for i, p in enumerate(pieces + pieces[:1]):
        refresh_stints_for_load(spark, p, f"{run}/t", f"l{i}", AS_OF)
    got = current_stints(spark, f"{run}/t")
    assert _rows(got) == _rows(ST.therapy_stints(status, AS_OF).select(*got.columns))


def test_loads_quarantine_and_skip_loaded_files(spark, tiny):
    run = tempfile.mkdtemp(prefix="run-")
    status = read_table(spark, tiny, "status_archive")
    good = status.filter(F.col("internal_patient_id").isNotNull()).limit(50)
    # made-up bad records for the test: missing patient, unknown status
    bad = good.limit(2).withColumn("internal_patient_id", F.lit(None).cast("long")).unionByName(
        good.limit(1).withColumn("rx_status", F.lit("Lost")).withColumn(
            "status_archive_id", F.col("status_archive_id") + 10 ** 12))
    good.coalesce(1).write.parquet(f"{run}/in/a")
    good.unionByName(bad).coalesce(1).write.parquet(f"{run}/in/b")
    table = load_status_archive(spark, [f"{run}/in/a"], f"{run}/table")
    assert table.count() == 50
    table = load_status_archive(spark, [f"{run}/in/a", f"{run}/in/b"], f"{run}/table")
    assert table.count() == 50 and table.select("status_archive_id").distinct().count() == 50
    reasons = _rows(spark.read.parquet(f"{run}/table/_quarantine").groupBy("reason").count())
    assert reasons == [("missing internal_patient_id", 2), ("unknown rx_status", 1)]
    hist = read_table(spark, tiny, "sales_history").limit(20)
    hist.coalesce(1).write.parquet(f"{run}/h/a")
    loaded = load_sales_history(spark, [f"{run}/h/a", f"{run}/h/a"], f"{run}/htable")
    assert loaded.count() == 20


def test_continuous_inventory_stream(spark, tiny):
    from rxloom.streaming.inventory import current_daily_measures, start_daily_measures_stream
    run = tempfile.mkdtemp(prefix="run-")
    inv = read_table(spark, tiny, "sp_inventory")
    inv.coalesce(1).write.mode("append").parquet(f"{run}/files")
    query = start_daily_measures_stream(spark, f"{run}/files", f"{run}/work", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _rows(current_daily_measures(spark, f"{run}/work")) == _rows(I.daily_measures(I.inventory_lines(inv)))
