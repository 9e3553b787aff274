"""Jobs stay exact when one key holds a third of the rows.

The test builds skewed copies of the tables: a third of the status records
moved onto one referral, a third of the history arrivals given one content
(one group of copies) and a third of the inventory lines moved to one site.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from rxloom.plans import history, inventory, patients
from rxloom.sources.tables import SALES_PAYLOAD_COLUMNS, read_table


@pytest.fixture(scope="module")
def skewed(spark, odd):
    out = tempfile.mkdtemp(prefix="run-skew-")
    hot = F.pmod(F.xxhash64(F.col("_id")), F.lit(3)) == 0
    status = read_table(spark, odd, "status_archive").withColumn("_id", F.col("status_archive_id"))
    (status.withColumn("internal_patient_id", F.when(hot, F.lit(4242)).otherwise(F.col("internal_patient_id")))
     .withColumn("spid", F.when(hot, F.lit("BLG")).otherwise(F.col("spid")))
     .withColumn("referral_start_date", F.when(hot, F.lit("2024-01-02").cast("date"))
                 .otherwise(F.col("referral_start_date")))
     .drop("_id").write.parquet(os.path.join(out, "status_archive.parquet")))
    hist = read_table(spark, odd, "sales_history").withColumn("_id", F.col("history_id"))
    for c in SALES_PAYLOAD_COLUMNS:
        hist = hist.withColumn(c, F.when(hot, F.lit("SAME")).otherwise(F.col(c)))
    hist.drop("_id").write.parquet(os.path.join(out, "sales_history.parquet"))
    inv = read_table(spark, odd, "sp_inventory").withColumn("_id", F.monotonically_increasing_id())
    (inv.withColumn("ship_from_id", F.when(hot, F.lit("BLG-HOT")).otherwise(F.col("ship_from_id")))
     .drop("_id").write.parquet(os.path.join(out, "sp_inventory.parquet")))
    for name in ("history_overrides", "date_dim"):
        read_table(spark, odd, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("module,job", [
    (patients, "referral_attributes"), (patients, "therapy_stints"), (patients, "referral_to_ship_business_days"),
    (history, "restatement_flags"), (history, "history_version_profile"), (history, "restatement_activity_by_day"),
    (inventory, "inventory_report"), (inventory, "weeks_on_hand_daily"),
], ids=lambda x: getattr(x, "__name__", x))
def test_skewed_tables_match_sql(spark, skewed, module, job):
    assert_same(getattr(module, job)(spark, skewed), getattr(module, job.upper() + "_SQL"), skewed)
