"""Therapy stints from shipment and discontinuation events, without a loop.

A stint starts at the earliest shipment not yet covered and ends at the first
discontinuation on or after it.  Equivalently, every shipment belongs to the
stint closed by its *next stop* (the earliest stop on or after it); shipments
with no next stop form the one open stint.  The next stop is a running minimum
of stop dates over each (patient, pharmacy)'s distinct event dates taken in
descending order, so one window pass replaces the row-by-row loop.  Events are
first collapsed to distinct dates, which bounds the rows a window partition
holds by the length of the calendar, whatever the feed volume of one patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.operators.journeys import is_status, month, prepare_status, qualified_transfer

KEYS = ["patient_id", "pharmacy"]


def status_days(status: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (patient, pharmacy, date) with a shipment (up to ``as_of``), a stop (any
    date) or a qualified transfer, carrying the day's flags and its shipment record count."""
    ev = prepare_status(status).filter(F.col("patient_id").isNotNull())
    ship = is_status("Shipped") & (F.col("status_date") <= F.lit(as_of))
    stop = is_status("Discontinued")
    moved = qualified_transfer()
    return (ev.filter(ship | stop | moved)
            .groupBy(*KEYS, F.col("status_date").alias("event_date"))
            .agg(F.max(F.when(ship, 1).otherwise(0)).alias("is_shipment"),
                 F.max(F.when(stop, 1).otherwise(0)).alias("is_stop"),
                 F.sum(F.when(ship, 1).otherwise(0)).alias("shipped_records"),
                 F.max(F.when(moved, 1).otherwise(0)).alias("is_transfer")))


def therapy_events(status: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (patient, pharmacy, date) with a shipment (up to ``as_of``) or a stop (any date)."""
    return (status_days(status, as_of).filter((F.col("is_shipment") == 1) | (F.col("is_stop") == 1))
            .select(*KEYS, "event_date", "is_shipment", "is_stop"))


def stint_boundaries(events: DataFrame, as_of: dt.date) -> DataFrame:
    """Stints per (patient, pharmacy): number, start, end, open flag and distinct shipment days.

    Open stints end at ``as_of``.  Stops before every shipment are ignored and
    ends after ``as_of`` are kept as found.
    """
    later_first = Window.partitionBy(*KEYS).orderBy(F.col("event_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    shipments = (events
                 .withColumn("next_stop", F.min(F.when(F.col("is_stop") == 1, F.col("event_date")))
                             .over(later_first))
                 .filter(F.col("is_shipment") == 1))
    stints = (shipments.groupBy(*KEYS, "next_stop")
              .agg(F.min("event_date").alias("start_date"),
                   F.count(F.lit(1)).alias("shipment_days")))
    by_start = Window.partitionBy(*KEYS).orderBy("start_date")
    return stints.select(
        *KEYS,
        F.row_number().over(by_start).cast("int").alias("stint"),
        "start_date",
        F.coalesce(F.col("next_stop"), F.lit(as_of)).alias("end_date"),
        F.when(F.col("next_stop").isNull(), 1).otherwise(0).alias("is_open"),
        "shipment_days",
    )


def flag_latest(stints: DataFrame) -> DataFrame:
    """is_latest: open stints; else, for patients with no open stint anywhere, the stints
    numbered with the patient's highest stint number (pharmacies can tie)."""
    patient = Window.partitionBy("patient_id")
    return (stints.withColumn("_has_open", F.max("is_open").over(patient))
            .withColumn("_top_stint", F.max("stint").over(patient))
            .withColumn("is_latest",
                        F.when(F.col("is_open") == 1, 1)
                        .when((F.col("_has_open") == 0) & (F.col("stint") == F.col("_top_stint")), 1)
                        .otherwise(0))
            .drop("_has_open", "_top_stint"))


def shipment_stats(status: DataFrame, as_of: dt.date) -> DataFrame:
    """Shipment records (resent copies count), distinct days and first-shipment month per
    (patient, pharmacy), for shipments dated up to ``as_of``."""
    ev = prepare_status(status).filter(
        F.col("patient_id").isNotNull() & is_status("Shipped") & (F.col("status_date") <= F.lit(as_of)))
    return ev.groupBy(*KEYS).agg(
        F.countDistinct("archive_id").alias("shipments"),
        F.countDistinct("status_date").alias("shipment_days"),
        F.trunc(F.min("status_date"), "month").alias("retention_month"))


def stint_table(status: DataFrame, as_of: dt.date) -> DataFrame:
    """Stints with open and latest flags, length, start month, transfer flag and shipment counts.

    One scan of the archive: the per-day aggregate carries shipments, stops,
    shipment record counts and qualified transfers.  Per (patient, pharmacy)
    totals ride on the stint window's partitioning and per-patient flags on
    the latest-stint aggregate, so no second pass over the archive is needed.
    Days with only a transfer form groups without a start: they feed the
    patient's transfer flag and are not stints.
    """
    days = status_days(status, as_of)
    pair = Window.partitionBy(*KEYS)
    later_first = Window.partitionBy(*KEYS).orderBy(F.col("event_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = (days.withColumn("next_stop", F.min(F.when(F.col("is_stop") == 1, F.col("event_date"))).over(later_first))
            .withColumn("_shipments", F.sum("shipped_records").over(pair))
            .withColumn("_first_ship", F.min(F.when(F.col("is_shipment") == 1, F.col("event_date"))).over(pair))
            .withColumn("_moved", F.max("is_transfer").over(pair)))
    groups = (days.filter((F.col("is_shipment") == 1) | (F.col("is_transfer") == 1))
              .groupBy(*KEYS, "next_stop")
              .agg(F.min(F.when(F.col("is_shipment") == 1, F.col("event_date"))).alias("start_date"),
                   F.max("_shipments").alias("shipments"), F.max("_first_ship").alias("_first_ship"),
                   F.max("_moved").alias("_moved"))
              .withColumn("_real", F.col("start_date").isNotNull()))
    by_start = Window.partitionBy(*KEYS, "_real").orderBy("start_date")
    stints = groups.select(
        *KEYS, "_real", F.when(F.col("_real"), F.row_number().over(by_start)).cast("int").alias("stint"),
        "start_date", F.when(F.col("_real"), F.coalesce(F.col("next_stop"), F.lit(as_of))).alias("end_date"),
        F.when(F.col("_real"), F.when(F.col("next_stop").isNull(), 1).otherwise(0)).alias("is_open"),
        "shipments", "_first_ship", "_moved")
    # per-patient flags as a window: a patient's rows are bounded by its distinct days,
    # and a window keeps the plan in one branch (a grouped join would re-read the archive)
    patient = Window.partitionBy("patient_id")
    stints = (stints.withColumn("_has_open", F.max("is_open").over(patient))
              .withColumn("_top_stint", F.max("stint").over(patient))
              .withColumn("is_transferred", F.max("_moved").over(patient)))
    latest = (F.when(F.col("is_open") == 1, 1)
              .when((F.col("_has_open") == 0) & (F.col("stint") == F.col("_top_stint")), 1).otherwise(0))
    return (stints.filter(F.col("_real"))
            .select(*KEYS, "stint", "start_date", "end_date", latest.alias("is_latest"), "is_open",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("therapy_days"),
                    month("start_date").alias("anchor_month"), F.col("is_transferred").cast("int"),
                    F.col("shipments").cast("bigint"), F.trunc("_first_ship", "month").alias("retention_month")))


def therapy_stints(status: DataFrame, as_of: dt.date) -> DataFrame:
    """The published stint table: :func:`stint_table` without the open flag."""
    return stint_table(status, as_of).drop("is_open")


# Tenure buckets, in days, of the discontinuation life table, and its horizon.
RISK_BUCKET_DAYS = 30
RISK_HORIZON_DAYS = 90


def discontinuation_life_table(stints: DataFrame, bucket: int = RISK_BUCKET_DAYS,
                               horizon: int = RISK_HORIZON_DAYS) -> DataFrame:
    """Per (pharmacy, tenure bucket): stints observed ``horizon`` days past the bucket start,
    and how many of them ended (discontinued) within that horizon.

    A stint counts at tenure b when it lasted beyond b days and was either closed
    or followed for b + horizon days, so unfinished follow-up never counts as
    survival.  Each stint contributes one row per bucket it reached (length /
    bucket rows), which are then aggregated.
    """
    closed = F.col("is_open") == 0
    per = stints.select("pharmacy", "therapy_days", "is_open", F.explode(
        F.sequence(F.lit(0), F.greatest(F.col("therapy_days") - 1, F.lit(0)), F.lit(bucket))).alias("tenure"))
    observed = (F.col("therapy_days") > F.col("tenure")) & (closed | (F.col("therapy_days") > F.col("tenure") + horizon))
    ended = closed & (F.col("therapy_days") <= F.col("tenure") + horizon)
    return (per.filter(observed).groupBy("pharmacy", "tenure")
            .agg(F.count(F.lit(1)).alias("at_risk"), F.sum(F.when(ended, 1).otherwise(0)).alias("ended")))


def discontinuation_risk(stints: DataFrame, as_of, bucket: int = RISK_BUCKET_DAYS,
                         horizon: int = RISK_HORIZON_DAYS, prior_stints: int = 20) -> DataFrame:
    """Chance that each open stint is discontinued within ``horizon`` days.

    The estimate is the life-table rate at the stint's current tenure bucket at
    its pharmacy, blended with the rate of all pharmacies as if that had been
    seen on ``prior_stints`` more stints: the fewer stints a pharmacy has, the
    more the common rate counts.
    """
    table = discontinuation_life_table(stints, bucket, horizon)
    pooled = table.groupBy("tenure").agg(F.sum("at_risk").alias("p_at_risk"), F.sum("ended").alias("p_ended"))
    open_ = stints.filter(F.col("is_open") == 1).withColumn(
        "tenure_days", F.datediff(F.lit(as_of), F.col("start_date")) + 1).withColumn(
        "tenure", (F.floor((F.col("tenure_days") - 1) / bucket) * bucket).cast("int"))
    scored = (open_.join(table, ["pharmacy", "tenure"], "left").join(F.broadcast(pooled), "tenure", "left"))
    own, ended = F.coalesce("at_risk", F.lit(0)), F.coalesce("ended", F.lit(0))
    rate = (ended + prior_stints * F.col("p_ended") / F.col("p_at_risk")) / (own + prior_stints)
    return scored.select(
        "patient_id", "pharmacy", "stint", "start_date", F.col("tenure_days").cast("int"),
        F.round(rate, 6).alias("risk_90d"),
        own.cast("bigint").alias("pharmacy_support"), F.col("p_at_risk").cast("bigint").alias("pooled_support"))
