"""Patient-journey jobs over the specialty-pharmacy status archive.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the feed tables,
and returns a DataFrame.  ``*_SQL`` constants state the same results in plain
SQL over tables named like the feeds; the test-suite runs them in DuckDB.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.functions.calendar import business_day_flag, holiday_flag, holiday_name
from rxloom.functions.codes import PHARMACY_LABELS, canonical_pharmacy, lookup_label
from rxloom.functions.times import arrival_date
from rxloom.operators import journeys as J
from rxloom.operators import stints as ST
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import read_table

# Default as-of day of the patient jobs: the archive's last load day.
AS_OF = dt.date(2027, 1, 5)


def _status(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "status_archive")


# ---------------------------------------------------------------- referrals

def pharmacy_labels(spark: SparkSession, base_dir: str,
                    labels: Mapping[str, str] = PHARMACY_LABELS) -> DataFrame:
    """Canonical code and display label of every pharmacy code as sent."""
    return (_status(spark, base_dir).groupBy("spid").agg(F.count(F.lit(1)).alias("records"))
            .select("spid", canonical_pharmacy("spid").alias("pharmacy"),
                    lookup_label("spid", labels).alias("pharmacy_name"), "records"))


def referral_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per referral key (NULL keys per pharmacy) with referral date and record counts."""
    facts = J.referral_facts(J.referral_events(_status(spark, base_dir)))
    return facts.select("referral_key", "pharmacy", "referral_date", "records", "patients")


def referral_first_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """First date of each milestone status per referral key."""
    facts = J.referral_facts(J.referral_events(_status(spark, base_dir)))
    return facts.filter(F.col("referral_key").isNotNull()).select(
        "referral_key", *[F.col(f"first_{m.lower()}") for m in J.MILESTONES])


def qualified_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """First date and count of real transfers per referral key."""
    ev = J.referral_events(_status(spark, base_dir))
    return (ev.filter(F.col("referral_key").isNotNull() & J.qualified_transfer())
            .groupBy("referral_key")
            .agg(F.min("status_date").alias("first_transfer_date"),
                 F.count(F.lit(1)).alias("transfers")))


def appeals_after_denial(spark: SparkSession, base_dir: str) -> DataFrame:
    """First denial and first appeal on or after it, per referral key."""
    return J.first_appeals(J.referral_events(_status(spark, base_dir))).select(
        "referral_key", "first_denied_date", "first_appeal_date")


def incomplete_referral_spells(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Initial incomplete spell per referral key with its censored length."""
    facts = J.facts_from_days(J.daily_referral_facts(J.referral_events(_status(spark, base_dir))))
    return (J.incomplete_spells(facts, as_of)
            .filter(F.col("referral_key").isNotNull() & (F.col("is_incomplete_referral") == 1))
            .select("referral_key", F.col("incomplete_start_date").alias("start_date"),
                    F.col("incomplete_end_date").alias("end_date"),
                    F.col("incomplete_days").alias("days")))


def referral_attributes(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                        table_dir: str | None = None) -> DataFrame:
    """Full refresh of the referral table as of ``as_of``; the run is logged."""
    return run_refresh(spark, "referral_attributes",
                       lambda: J.referral_attributes(_status(spark, base_dir), as_of), table_dir)


def referral_cohort_funnel(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly referral cohorts per pharmacy and how many reached each milestone."""
    ra = J.referral_attributes(_status(spark, base_dir), as_of)
    flags = [("approved", "is_approved"), ("shipped", "is_shipped"), ("denied", "is_denied"),
             ("appealed", "is_appealed"), ("cancelled", "is_cancelled"),
             ("transferred", "is_transferred"), ("discontinued", "is_discontinued"),
             ("incomplete", "is_incomplete_referral")]
    return ra.groupBy("anchor_month", "pharmacy").agg(
        F.count(F.lit(1)).alias("referrals"),
        *[F.sum(F.col(c)).cast("bigint").alias(n) for n, c in flags])


# ---------------------------------------------------------------- stints

def therapy_events(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct shipment and stop dates per patient and pharmacy."""
    return ST.therapy_events(_status(spark, base_dir), as_of)


def stint_boundaries(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Start, end, open flag and shipment days of each therapy stint."""
    return ST.stint_boundaries(ST.therapy_events(_status(spark, base_dir), as_of), as_of)


def latest_stint_flags(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each stint with its latest flag."""
    st = ST.flag_latest(ST.stint_boundaries(ST.therapy_events(_status(spark, base_dir), as_of), as_of))
    return st.select("patient_id", "pharmacy", "stint", "is_latest")


def transferred_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients with a qualified transfer, their count and first date."""
    return J.transferred_patients(_status(spark, base_dir)).select(
        "patient_id", "transfers", "first_transfer_date")


def shipment_stats(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Shipment records, shipment days and first-shipment month per patient and pharmacy."""
    return ST.shipment_stats(_status(spark, base_dir), as_of)


def therapy_stints(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                   table_dir: str | None = None) -> DataFrame:
    """Full refresh of the stint table as of ``as_of``; the run is logged."""
    return run_refresh(spark, "therapy_stints",
                       lambda: ST.therapy_stints(_status(spark, base_dir), as_of), table_dir)


def persistence_by_cohort(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stint counts, total and mean length, and persistence at 90 and 180 days per cohort."""
    st = ST.stint_table(_status(spark, base_dir), as_of)
    return (st.groupBy("anchor_month", "pharmacy")
            .agg(F.count(F.lit(1)).alias("stints"),
                 F.sum("is_open").cast("bigint").alias("open_stints"),
                 F.sum("therapy_days").cast("bigint").alias("total_days"),
                 F.sum(F.when(F.col("therapy_days") >= 90, 1).otherwise(0)).cast("bigint").alias("reached_90"),
                 F.sum(F.when(F.col("therapy_days") >= 180, 1).otherwise(0)).cast("bigint").alias("reached_180"))
            .withColumn("mean_days", F.col("total_days") / F.col("stints")))


def active_patients_by_month(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct patients on therapy, and starting therapy, per month and pharmacy."""
    st = ST.stint_table(_status(spark, base_dir), as_of)
    last_month = F.trunc(F.lit(as_of), "month")
    months = st.select(
        "patient_id", "pharmacy", F.trunc("start_date", "month").alias("start_month"),
        F.explode(F.sequence(F.trunc("start_date", "month"),
                             F.least(F.trunc("end_date", "month"), last_month),
                             F.expr("interval 1 month"))).alias("month_start"))
    return (months.groupBy("month_start", "pharmacy")
            .agg(F.countDistinct("patient_id").alias("active_patients"),
                 F.countDistinct(F.when(F.col("start_month") == F.col("month_start"),
                                        F.col("patient_id"))).alias("starting_patients")))


def therapy_days_quantiles(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of stint length per pharmacy (rank error under 1%)."""
    st = ST.stint_table(_status(spark, base_dir), as_of)
    q = F.percentile_approx("therapy_days", [0.5, 0.9], 10000)
    return (st.groupBy("pharmacy").agg(F.count(F.lit(1)).alias("stints"), q.alias("_q"))
            .select("pharmacy", "stints", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def time_to_first_ship_curve(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Kaplan-Meier curve of days from referral to first shipment per pharmacy.

    Referrals are pre-aggregated to (pharmacy, time) before the per-pharmacy
    window, so a window partition holds at most one row per distinct day count.
    """
    facts = J.referral_facts(J.referral_events(_status(spark, base_dir)))
    a = F.lit(as_of)
    ref = facts.filter(F.col("referral_key").isNotNull() & (F.col("referral_date") <= a))
    shipped = F.col("first_shipped").isNotNull() & (F.col("first_shipped") <= a)
    ref = ref.select(
        "pharmacy",
        F.when(shipped, F.greatest(F.datediff("first_shipped", "referral_date"), F.lit(0)))
        .otherwise(F.datediff(a, "referral_date")).alias("t"),
        F.when(shipped, 1).otherwise(0).alias("is_event"))
    by_t = ref.groupBy("pharmacy", "t").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("is_event").cast("bigint").alias("events"))
    later = Window.partitionBy("pharmacy").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("pharmacy").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    curve = (by_t.withColumn("at_risk", F.sum("n").over(later).cast("bigint"))
             .filter(F.col("events") > 0)
             .withColumn("survival", F.product(1 - F.col("events") / F.col("at_risk")).over(earlier)))
    return curve.select("pharmacy", F.col("t").cast("int").alias("t"), "at_risk", "events",
                        F.round("survival", 10).alias("survival"))


# ---------------------------------------------------------------- feed quality

def late_status_records(spark: SparkSession, base_dir: str, lag_days: int = 30) -> DataFrame:
    """Records, late records and the largest load lag per pharmacy and load month."""
    s = _status(spark, base_dir)
    lag = F.datediff(arrival_date("loaded_at"), F.col("status_start_date"))
    return (s.select(canonical_pharmacy("spid").alias("pharmacy"),
                     F.trunc(arrival_date("loaded_at"), "month").alias("load_month"), lag.alias("lag"))
            .groupBy("pharmacy", "load_month")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.when(F.col("lag") > lag_days, 1).otherwise(0)).cast("bigint").alias("late_records"),
                 F.max("lag").cast("int").alias("max_lag_days")))


RESEND_COLUMNS = ["internal_patient_id", "spid", "referral_start_date", "status_start_date",
                  "record_type", "rx_status", "rx_substatus", "implicit_transfer_to_spid"]


def status_resend_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of two or more identical status records sent under different archive ids."""
    return (_status(spark, base_dir).groupBy(*RESEND_COLUMNS)
            .agg(F.min("status_archive_id").alias("first_archive_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("copies") >= 2)
            .select("first_archive_id", "copies", "first_loaded_at", "last_loaded_at"))


def approx_patients_by_pharmacy_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact record counts and HyperLogLog++ distinct-patient estimates (1% target error)."""
    s = _status(spark, base_dir).filter(F.col("internal_patient_id").isNotNull())
    return (s.groupBy(canonical_pharmacy("spid").alias("pharmacy"),
                      F.trunc("status_start_date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("internal_patient_id", 0.01).alias("approx_patients")))


# ---------------------------------------------------------------- calendar on status dates

def status_date_holidays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holiday rules applied to every distinct status date, with record counts."""
    d = (_status(spark, base_dir).groupBy(F.col("status_start_date").alias("status_date"))
         .agg(F.count(F.lit(1)).alias("records")))
    return d.select("status_date", holiday_flag("status_date").alias("holiday"),
                    business_day_flag("status_date").alias("business_day"),
                    holiday_name("status_date").alias("holiday_name"), "records")


def business_day_numbers(dates: DataFrame, date_col: str = "date_value") -> DataFrame:
    """(date_value, bd_index): business days from the start of the calendar up to each date.

    The index is the date's business-day number within its month plus the
    business days of all earlier months: a window per month over days and a
    running sum over the small one-row-per-month table, never a window over
    all days at once.
    """
    d = dates.select(F.col(date_col).alias("date_value")).withColumn(
        "_m", F.trunc("date_value", "month")).withColumn("_bd", business_day_flag("date_value"))
    in_month = Window.partitionBy("_m").orderBy("date_value").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_bdm", F.sum("_bd").over(in_month))
    months = d.groupBy("_m").agg(F.sum("_bd").alias("_n"))
    earlier = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("_m", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return d.join(F.broadcast(months), "_m").select("date_value", (F.col("_before") + F.col("_bdm")).alias("bd_index"))


def referral_to_ship_business_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar and business days from referral to first shipment per shipped referral.

    Business days are the difference of a running business-day index looked up
    for both dates, two equi-joins against the date dimension (a fixed-size
    table, broadcast) instead of a range join per referral.
    """
    facts = J.referral_facts(J.referral_events(_status(spark, base_dir)))
    ref = facts.filter(F.col("referral_key").isNotNull() & F.col("first_shipped").isNotNull())
    index = F.broadcast(business_day_numbers(read_table(spark, base_dir, "date_dim")))
    r_idx = index.select(F.col("date_value").alias("referral_date"), F.col("bd_index").alias("_r"))
    s_idx = index.select(F.col("date_value").alias("first_shipped"), F.col("bd_index").alias("_s"))
    out = ref.join(r_idx, "referral_date", "left").join(s_idx, "first_shipped", "left")
    return out.select(
        "referral_key", "pharmacy", "referral_date", F.col("first_shipped").alias("first_ship_date"),
        F.datediff("first_shipped", "referral_date").cast("int").alias("calendar_days"),
        F.when(F.col("first_shipped") <= F.col("referral_date"), 0)
        .otherwise(F.col("_s") - F.col("_r")).cast("int").alias("business_days"))


# ---------------------------------------------------------------- oracle SQL

# Status records normalised like prepare_status, with the referral key.
STATUS_EVENTS_CTE = """
ev AS (
  SELECT status_archive_id AS archive_id, internal_patient_id AS patient_id,
         upper(trim(spid)) AS spid_code,
         CASE WHEN upper(trim(spid)) = 'DIP' THEN 'OPT' ELSE upper(trim(spid)) END AS pharmacy,
         referral_start_date AS referral_date, status_start_date AS status_date,
         upper(trim(record_type)) AS record_type, upper(trim(rx_status)) AS status,
         upper(trim(rx_substatus)) AS substatus, upper(trim(implicit_transfer_to_spid)) AS implicit_to
  FROM status_archive),
kv AS (
  SELECT *, CAST(patient_id AS VARCHAR) || '_' || strftime(referral_date, '%Y%m%d') || '_' || pharmacy
            AS referral_key
  FROM ev WHERE referral_date IS NOT NULL)
"""

PHARMACY_LABELS_SQL = """
SELECT spid,
       CASE WHEN upper(trim(spid)) = 'DIP' THEN 'OPT' ELSE upper(trim(spid)) END AS pharmacy,
       CASE upper(trim(spid)) WHEN 'BLG' THEN 'Biologics' WHEN 'USB' THEN 'US Bioservices'
            WHEN 'DIP' THEN 'Optum/Diplomat' WHEN 'MSP' THEN 'McKesson' WHEN 'TWT' THEN 'Hub Services'
            WHEN 'AVL' THEN 'Avella' WHEN 'OPT' THEN 'Optum/Diplomat' WHEN 'CVS' THEN 'CVS'
            ELSE 'Other' END AS pharmacy_name,
       count(*) AS records
FROM status_archive GROUP BY spid
"""

REFERRAL_BASE_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT referral_key, pharmacy, min(referral_date) AS referral_date, count(*) AS records,
       count(DISTINCT patient_id) AS patients
FROM kv GROUP BY referral_key, pharmacy
"""

REFERRAL_FIRST_MILESTONES_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT k.referral_key,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'SHIPPED') AS first_shipped,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'APPROVED') AS first_approved,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'CANCELLED') AS first_cancelled,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'DENIED') AS first_denied,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'PENDING') AS first_pending,
  (SELECT min(status_date) FROM kv x WHERE x.referral_key = k.referral_key AND x.status = 'DISCONTINUED') AS first_discontinued
FROM (SELECT DISTINCT referral_key FROM kv WHERE referral_key IS NOT NULL) k
"""

QUALIFIED_TRANSFERS_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT referral_key, min(status_date) AS first_transfer_date, count(*) AS transfers
FROM kv
WHERE referral_key IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
  AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT')
GROUP BY referral_key
"""

APPEALS_AFTER_DENIAL_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT a.referral_key, min(d.status_date) AS first_denied_date, min(a.status_date) AS first_appeal_date
FROM kv a
JOIN kv d ON d.referral_key = a.referral_key AND d.status = 'DENIED' AND a.status_date >= d.status_date
WHERE a.status = 'PENDING' AND a.substatus = 'APPEAL'
GROUP BY a.referral_key
"""

INCOMPLETE_REFERRAL_SPELLS_SQL = "WITH" + STATUS_EVENTS_CTE + """,
firsts AS (
  SELECT referral_key, status_date, archive_id, status, substatus,
         row_number() OVER (PARTITION BY referral_key ORDER BY status_date, archive_id) AS rn
  FROM kv WHERE referral_key IS NOT NULL AND record_type = 'STATUS'),
spell AS (
  SELECT f.referral_key, f.status_date AS start_date,
         (SELECT min(o.status_date) FROM kv o
           WHERE o.referral_key = f.referral_key AND o.record_type = 'STATUS'
             AND o.archive_id <> f.archive_id AND o.substatus IS NOT NULL
             AND o.substatus NOT IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION')
         ) AS end_date
  FROM firsts f
  WHERE f.rn = 1 AND f.status = 'PENDING'
    AND f.substatus IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION'))
SELECT referral_key, start_date, end_date,
       CAST(CASE WHEN end_date IS NULL THEN
                   CASE WHEN DATE '2027-01-05' - start_date > 90 THEN NULL
                        ELSE DATE '2027-01-05' - start_date + 1 END
                 ELSE greatest(end_date - start_date + 1, 0) END AS INTEGER) AS days
FROM spell
"""

THERAPY_EVENTS_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT patient_id, pharmacy, status_date AS event_date,
       max(CASE WHEN status = 'SHIPPED' AND status_date <= DATE '2027-01-05' THEN 1 ELSE 0 END) AS is_shipment,
       max(CASE WHEN status = 'DISCONTINUED' THEN 1 ELSE 0 END) AS is_stop
FROM ev
WHERE patient_id IS NOT NULL
  AND ((status = 'SHIPPED' AND status_date <= DATE '2027-01-05') OR status = 'DISCONTINUED')
GROUP BY patient_id, pharmacy, status_date
"""

# Stints by correlated lookups: each shipment's next stop is the smallest stop
# date on or after it, and shipments sharing a next stop form one stint.
STINTS_CTE = """
ships AS (
  SELECT DISTINCT patient_id, pharmacy, status_date AS d FROM ev
  WHERE patient_id IS NOT NULL AND status = 'SHIPPED' AND status_date <= DATE '2027-01-05'),
stops AS (
  SELECT DISTINCT patient_id, pharmacy, status_date AS d FROM ev
  WHERE patient_id IS NOT NULL AND status = 'DISCONTINUED'),
tagged AS (
  SELECT s.patient_id, s.pharmacy, s.d,
         (SELECT min(t.d) FROM stops t WHERE t.patient_id = s.patient_id
            AND t.pharmacy = s.pharmacy AND t.d >= s.d) AS next_stop
  FROM ships s),
stints AS (
  SELECT patient_id, pharmacy, min(d) AS start_date,
         coalesce(next_stop, DATE '2027-01-05') AS end_date,
         CASE WHEN next_stop IS NULL THEN 1 ELSE 0 END AS is_open, count(*) AS shipment_days
  FROM tagged GROUP BY patient_id, pharmacy, next_stop),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY patient_id, pharmacy ORDER BY start_date) AS INTEGER) AS stint
  FROM stints),
flagged AS (
  SELECT n.*,
         CASE WHEN is_open = 1 THEN 1
              WHEN max(is_open) OVER (PARTITION BY patient_id) = 0
                   AND stint = max(stint) OVER (PARTITION BY patient_id) THEN 1
              ELSE 0 END AS is_latest
  FROM numbered n)
"""

STINT_BOUNDARIES_SQL = "WITH" + STATUS_EVENTS_CTE + "," + STINTS_CTE + """
SELECT patient_id, pharmacy, stint, start_date, end_date, is_open, shipment_days FROM numbered
"""

LATEST_STINT_FLAGS_SQL = "WITH" + STATUS_EVENTS_CTE + "," + STINTS_CTE + """
SELECT patient_id, pharmacy, stint, is_latest FROM flagged
"""

TRANSFERRED_PATIENTS_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT patient_id, count(*) AS transfers, min(status_date) AS first_transfer_date
FROM ev
WHERE patient_id IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
  AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT')
GROUP BY patient_id
"""

SHIPMENT_STATS_SQL = "WITH" + STATUS_EVENTS_CTE + """
SELECT patient_id, pharmacy, count(DISTINCT archive_id) AS shipments,
       count(DISTINCT status_date) AS shipment_days,
       CAST(date_trunc('month', min(status_date)) AS DATE) AS retention_month
FROM ev
WHERE patient_id IS NOT NULL AND status = 'SHIPPED' AND status_date <= DATE '2027-01-05'
GROUP BY patient_id, pharmacy
"""

STINT_TABLE_CTE = STINTS_CTE + """,
moved AS (
  SELECT DISTINCT patient_id FROM ev
  WHERE patient_id IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
    AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT')),
stats AS (
  SELECT patient_id, pharmacy, count(DISTINCT archive_id) AS shipments,
         CAST(date_trunc('month', min(status_date)) AS DATE) AS retention_month
  FROM ev WHERE patient_id IS NOT NULL AND status = 'SHIPPED' AND status_date <= DATE '2027-01-05'
  GROUP BY patient_id, pharmacy),
st AS (
  SELECT f.patient_id, f.pharmacy, f.stint, f.start_date, f.end_date, f.is_latest, f.is_open,
         CAST(f.end_date - f.start_date + 1 AS INTEGER) AS therapy_days,
         CAST(date_trunc('month', f.start_date) AS DATE) AS anchor_month,
         CASE WHEN m.patient_id IS NULL THEN 0 ELSE 1 END AS is_transferred,
         s.shipments, s.retention_month
  FROM flagged f LEFT JOIN moved m ON m.patient_id = f.patient_id
  LEFT JOIN stats s ON s.patient_id = f.patient_id AND s.pharmacy = f.pharmacy)
"""

THERAPY_STINTS_SQL = "WITH" + STATUS_EVENTS_CTE + "," + STINT_TABLE_CTE + """
SELECT patient_id, pharmacy, stint, start_date, end_date, is_latest, therapy_days, anchor_month,
       is_transferred, shipments, retention_month
FROM st
"""

PERSISTENCE_BY_COHORT_SQL = "WITH" + STATUS_EVENTS_CTE + "," + STINT_TABLE_CTE + """
SELECT anchor_month, pharmacy, count(*) AS stints, CAST(sum(is_open) AS BIGINT) AS open_stints,
       CAST(sum(therapy_days) AS BIGINT) AS total_days,
       CAST(sum(CASE WHEN therapy_days >= 90 THEN 1 ELSE 0 END) AS BIGINT) AS reached_90,
       CAST(sum(CASE WHEN therapy_days >= 180 THEN 1 ELSE 0 END) AS BIGINT) AS reached_180,
       sum(therapy_days) / count(*) AS mean_days
FROM st GROUP BY anchor_month, pharmacy
"""

ACTIVE_PATIENTS_BY_MONTH_SQL = "WITH" + STATUS_EVENTS_CTE + "," + STINT_TABLE_CTE + """,
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM range((SELECT CAST(date_trunc('month', min(start_date)) AS TIMESTAMP) FROM st),
             TIMESTAMP '2027-01-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m))
SELECT mo.month_start, st.pharmacy, count(DISTINCT st.patient_id) AS active_patients,
       count(DISTINCT CASE WHEN date_trunc('month', st.start_date) = mo.month_start
                           THEN st.patient_id END) AS starting_patients
FROM months mo JOIN st
  ON st.start_date <= last_day(mo.month_start) AND st.end_date >= mo.month_start
GROUP BY mo.month_start, st.pharmacy
"""

REFERRAL_FACTS_CTE = STATUS_EVENTS_CTE + """,
facts AS (
  SELECT referral_key, pharmacy, min(referral_date) AS referral_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'SHIPPED' THEN 1 ELSE 0 END) AS is_shipped,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'SHIPPED' THEN status_date END) AS first_ship_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'APPROVED' THEN 1 ELSE 0 END) AS is_approved,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'APPROVED' THEN status_date END) AS first_approval_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'CANCELLED' THEN 1 ELSE 0 END) AS is_cancelled,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'CANCELLED' THEN status_date END) AS first_cancelled_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
              AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT') THEN 1 ELSE 0 END) AS is_transferred,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'TRANSFERRED' AND spid_code <> 'TWT'
              AND NOT (spid_code = 'DIP' AND coalesce(implicit_to, '') = 'OPT') THEN status_date END) AS first_transfer_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'DENIED' THEN 1 ELSE 0 END) AS is_denied,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'DENIED' THEN status_date END) AS first_denied_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'PENDING' THEN 1 ELSE 0 END) AS is_pending,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'PENDING' THEN status_date END) AS first_pending_date,
    max(CASE WHEN referral_key IS NOT NULL AND status = 'DISCONTINUED' THEN 1 ELSE 0 END) AS is_discontinued,
    min(CASE WHEN referral_key IS NOT NULL AND status = 'DISCONTINUED' THEN status_date END) AS first_discontinued_date
  FROM kv GROUP BY referral_key, pharmacy),
appeal AS (
  SELECT a.referral_key, min(a.status_date) AS first_appeal_date
  FROM kv a JOIN kv d ON d.referral_key = a.referral_key AND d.status = 'DENIED'
                      AND a.status_date >= d.status_date
  WHERE a.status = 'PENDING' AND a.substatus = 'APPEAL' GROUP BY a.referral_key),
firsts AS (
  SELECT referral_key, status_date, archive_id, status, substatus,
         row_number() OVER (PARTITION BY referral_key ORDER BY status_date, archive_id) AS rn
  FROM kv WHERE referral_key IS NOT NULL AND record_type = 'STATUS'),
spell AS (
  SELECT f.referral_key, f.status_date AS start_date,
         (SELECT min(o.status_date) FROM kv o
           WHERE o.referral_key = f.referral_key AND o.record_type = 'STATUS'
             AND o.archive_id <> f.archive_id AND o.substatus IS NOT NULL
             AND o.substatus NOT IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION')
         ) AS end_date
  FROM firsts f WHERE f.rn = 1 AND f.status = 'PENDING'
    AND f.substatus IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION')),
ra AS (
  SELECT f.*, CAST(date_trunc('month', f.referral_date) AS DATE) AS anchor_month,
         CASE WHEN a.first_appeal_date IS NULL THEN 0 ELSE 1 END AS is_appealed, a.first_appeal_date,
         CASE WHEN s.referral_key IS NULL THEN 0 ELSE 1 END AS is_incomplete_referral,
         s.start_date AS incomplete_start_date, s.end_date AS incomplete_end_date,
         CAST(CASE WHEN s.referral_key IS NULL THEN NULL
                   WHEN s.end_date IS NULL THEN
                     CASE WHEN DATE '2027-01-05' - s.start_date > 90 THEN NULL
                          ELSE DATE '2027-01-05' - s.start_date + 1 END
                   ELSE greatest(s.end_date - s.start_date + 1, 0) END AS INTEGER) AS incomplete_days
  FROM facts f
  LEFT JOIN appeal a ON a.referral_key = f.referral_key
  LEFT JOIN spell s ON s.referral_key = f.referral_key)
"""

REFERRAL_ATTRIBUTES_SQL = "WITH" + REFERRAL_FACTS_CTE + """
SELECT referral_key, pharmacy,
       CASE pharmacy WHEN 'BLG' THEN 'Biologics' WHEN 'USB' THEN 'US Bioservices'
            WHEN 'DIP' THEN 'Optum/Diplomat' WHEN 'MSP' THEN 'McKesson' WHEN 'TWT' THEN 'Hub Services'
            WHEN 'AVL' THEN 'Avella' WHEN 'OPT' THEN 'Optum/Diplomat' WHEN 'CVS' THEN 'CVS'
            ELSE 'Other' END AS pharmacy_name,
       referral_date, anchor_month, is_shipped, first_ship_date,
       CAST(date_trunc('month', first_ship_date) AS DATE) AS ship_anchor_month,
       is_approved, first_approval_date, is_cancelled, first_cancelled_date,
       CAST(date_trunc('month', first_cancelled_date) AS DATE) AS cancellation_anchor_month,
       is_transferred, first_transfer_date, is_denied, first_denied_date,
       CAST(date_trunc('month', first_denied_date) AS DATE) AS denial_anchor_month,
       is_appealed, first_appeal_date, is_pending, first_pending_date,
       is_incomplete_referral, incomplete_start_date, incomplete_end_date, incomplete_days,
       is_discontinued, first_discontinued_date,
       CAST(date_trunc('month', first_discontinued_date) AS DATE) AS discontinued_anchor_month
FROM ra
"""

REFERRAL_COHORT_FUNNEL_SQL = "WITH" + REFERRAL_FACTS_CTE + """
SELECT anchor_month, pharmacy, count(*) AS referrals,
       CAST(sum(is_approved) AS BIGINT) AS approved, CAST(sum(is_shipped) AS BIGINT) AS shipped,
       CAST(sum(is_denied) AS BIGINT) AS denied, CAST(sum(is_appealed) AS BIGINT) AS appealed,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled, CAST(sum(is_transferred) AS BIGINT) AS transferred,
       CAST(sum(is_discontinued) AS BIGINT) AS discontinued,
       CAST(sum(is_incomplete_referral) AS BIGINT) AS incomplete
FROM ra GROUP BY anchor_month, pharmacy
"""

TIME_TO_FIRST_SHIP_CURVE_SQL = "WITH" + REFERRAL_FACTS_CTE + """,
r AS (
  SELECT pharmacy,
         CASE WHEN first_ship_date IS NOT NULL AND first_ship_date <= DATE '2027-01-05'
              THEN greatest(first_ship_date - referral_date, 0)
              ELSE DATE '2027-01-05' - referral_date END AS t,
         CASE WHEN first_ship_date IS NOT NULL AND first_ship_date <= DATE '2027-01-05' THEN 1 ELSE 0 END AS ev
  FROM facts WHERE referral_key IS NOT NULL AND referral_date <= DATE '2027-01-05'),
pts AS (
  SELECT p.pharmacy, p.t,
         (SELECT count(*) FROM r WHERE r.pharmacy = p.pharmacy AND r.t >= p.t) AS at_risk,
         p.events
  FROM (SELECT pharmacy, t, sum(ev) AS events FROM r GROUP BY pharmacy, t HAVING sum(ev) > 0) p)
SELECT pharmacy, CAST(t AS INTEGER) AS t, at_risk, CAST(events AS BIGINT) AS events,
       round(product(1 - events / at_risk) OVER (PARTITION BY pharmacy ORDER BY t
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 10) AS survival
FROM pts
"""

LATE_STATUS_RECORDS_SQL = """
SELECT CASE WHEN upper(trim(spid)) = 'DIP' THEN 'OPT' ELSE upper(trim(spid)) END AS pharmacy,
       CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month,
       count(*) AS records,
       CAST(sum(CASE WHEN CAST(loaded_at AS DATE) - status_start_date > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_records,
       CAST(max(CAST(loaded_at AS DATE) - status_start_date) AS INTEGER) AS max_lag_days
FROM status_archive GROUP BY 1, 2
"""

STATUS_RESEND_GROUPS_SQL = """
SELECT min(status_archive_id) AS first_archive_id, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM status_archive
GROUP BY internal_patient_id, spid, referral_start_date, status_start_date, record_type, rx_status,
         rx_substatus, implicit_transfer_to_spid
HAVING count(*) >= 2
"""

# The twelve holiday rules on a date column named d (same rules as functions.calendar).
HOLIDAY_NAME_SQL = """
CASE
  WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas Day'
  WHEN month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28 THEN 'Thanksgiving Day'
  WHEN (month(d) = 11 AND day(d) = 11 AND isodow(d) NOT IN (6, 7))
    OR (isodow(d) = 1 AND month(d - 1) = 11 AND day(d - 1) = 11)
    OR (isodow(d) = 5 AND month(d + 1) = 11 AND day(d + 1) = 11) THEN 'Veterans Day'
  WHEN month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14 THEN 'Columbus Day'
  WHEN month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7 THEN 'Labor Day'
  WHEN (month(d) = 7 AND day(d) = 4 AND isodow(d) <> 7)
    OR (isodow(d) = 1 AND month(d - 1) = 7 AND day(d - 1) = 4) THEN 'Independence Day'
  WHEN year(d) >= 2021 AND ((month(d) = 6 AND day(d) = 19 AND isodow(d) <> 7)
    OR (isodow(d) = 1 AND month(d - 1) = 6 AND day(d - 1) = 19)) THEN 'Emancipation Day'
  WHEN month(d) = 5 AND isodow(d) = 1 AND month(d + 7) = 6 THEN 'Memorial Day'
  WHEN month(d) = 2 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21 THEN 'Presidents'' Day'
  WHEN year(d) % 4 = 1 AND ((month(d) = 1 AND day(d) = 20 AND isodow(d) <> 7)
    OR (isodow(d) = 1 AND month(d - 1) = 1 AND day(d - 1) = 20)) THEN 'Inauguration Day'
  WHEN month(d) = 1 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21 THEN 'Martin Luther King''s Day'
  WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year''s Day'
END
"""

STATUS_DATE_HOLIDAYS_SQL = """
WITH s AS (SELECT status_start_date AS d, count(*) AS records FROM status_archive GROUP BY 1),
n AS (SELECT d, records, """ + HOLIDAY_NAME_SQL + """ AS holiday_name FROM s)
SELECT d AS status_date, CASE WHEN holiday_name IS NULL THEN 0 ELSE 1 END AS holiday,
       CASE WHEN holiday_name IS NULL AND isodow(d) <= 5 THEN 1 ELSE 0 END AS business_day,
       holiday_name, records
FROM n
"""

REFERRAL_TO_SHIP_BUSINESS_DAYS_SQL = "WITH" + REFERRAL_FACTS_CTE + """,
cal AS (
  SELECT d, """ + HOLIDAY_NAME_SQL + """ AS holiday_name FROM (SELECT date_value AS d FROM date_dim)),
bd AS (SELECT d FROM cal WHERE holiday_name IS NULL AND isodow(d) <= 5)
SELECT f.referral_key, f.pharmacy, f.referral_date, f.first_ship_date,
       CAST(f.first_ship_date - f.referral_date AS INTEGER) AS calendar_days,
       CAST((SELECT count(*) FROM bd WHERE bd.d > f.referral_date AND bd.d <= f.first_ship_date) AS INTEGER)
         AS business_days
FROM facts f WHERE f.referral_key IS NOT NULL AND f.first_ship_date IS NOT NULL
"""


def discontinuation_risk_model(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per open stint, the life-table chance of discontinuation within 90 days."""
    return ST.discontinuation_risk(ST.stint_table(_status(spark, base_dir), as_of), as_of)


def referral_conversion_by_cohort(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each monthly referral cohort shipped within 30, 60 and 90 days, per pharmacy.

    A referral converts within N days when its first shipment is on or before
    ``as_of`` and at most N days after the referral date.  Keyed referrals only.
    """
    facts = J.facts_from_days(J.daily_referral_facts(J.referral_events(_status(spark, base_dir))))
    r = facts.filter(F.col("referral_key").isNotNull())
    gap = F.datediff("first_shipped", "referral_date")
    shipped = F.col("first_shipped").isNotNull() & (F.col("first_shipped") <= F.lit(as_of))
    within = {n: F.sum(F.when(shipped & (gap <= n), 1).otherwise(0)).cast("bigint") for n in (30, 60, 90)}
    out = r.groupBy(F.trunc("referral_date", "month").alias("anchor_month"), "pharmacy").agg(
        F.count(F.lit(1)).alias("referrals"), *[c.alias(f"shipped_{n}d") for n, c in within.items()])
    for n in (30, 60, 90):
        out = out.withColumn(f"rate_{n}d", F.col(f"shipped_{n}d") / F.col("referrals"))
    return out


REFERRAL_CONVERSION_BY_COHORT_SQL = "WITH" + REFERRAL_FACTS_CTE + """,
k AS (SELECT * FROM facts WHERE referral_key IS NOT NULL),
c AS (
  SELECT CAST(date_trunc('month', referral_date) AS DATE) AS anchor_month, pharmacy, count(*) AS referrals,
         CAST(sum(CASE WHEN first_ship_date <= DATE '2027-01-05' AND first_ship_date - referral_date <= 30
                       THEN 1 ELSE 0 END) AS BIGINT) AS shipped_30d,
         CAST(sum(CASE WHEN first_ship_date <= DATE '2027-01-05' AND first_ship_date - referral_date <= 60
                       THEN 1 ELSE 0 END) AS BIGINT) AS shipped_60d,
         CAST(sum(CASE WHEN first_ship_date <= DATE '2027-01-05' AND first_ship_date - referral_date <= 90
                       THEN 1 ELSE 0 END) AS BIGINT) AS shipped_90d
  FROM k GROUP BY 1, 2)
SELECT *, shipped_30d / referrals AS rate_30d, shipped_60d / referrals AS rate_60d,
       shipped_90d / referrals AS rate_90d
FROM c
"""
