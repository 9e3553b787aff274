"""Plan checks: jobs stay in the JVM and read only the columns they need."""

from __future__ import annotations

import pytest

from rxloom.operators.history import restatement_view
from rxloom.plans import history, inventory, layout, patients, sales
from rxloom.sources.tables import read_table

JOBS = [patients.referral_base, patients.stint_boundaries, patients.time_to_first_ship_curve,
        history.restatement_flags, history.history_version_profile, inventory.inventory_month_cells,
        sales.legacy_feed, sales.organization_resolution, layout.share_donut]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udfs(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_status_scan_is_pruned(spark, tiny):
    plan = _plan(patients.transferred_patients(spark, tiny))
    assert "source_file" not in plan and "loaded_at" not in plan


def test_history_flags_read_no_load_times(spark, tiny):
    assert "loaded_at" not in _plan(history.restatement_flags(spark, tiny))


@pytest.mark.parametrize("job", [patients.therapy_stints, history.restatement_flags, inventory.inventory_month_cells,
                                 sales.legacy_feed, patients.time_to_first_ship_curve],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, odd, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, odd).collect()),
                      key=lambda r: tuple((x is None, str(x)) for x in r))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_arrival_dates_do_not_depend_on_session_zone(spark, tiny):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out[tz] = sorted(tuple(r) for r in patients.late_status_records(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["America/Los_Angeles"] == out["Asia/Tokyo"]


def test_restatement_view_does_not_sort_the_wide_history(spark, tiny):
    history, overrides = read_table(spark, tiny, "sales_history"), read_table(spark, tiny, "history_overrides")
    plan = restatement_view(history, overrides)._jdf.queryExecution().sparkPlan().toString()
    top = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in top and "BuildRight" in top
