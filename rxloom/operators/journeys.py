"""Referral journeys: milestones, transfers, appeals and incomplete spells per referral.

Records are first combined into one row per (referral, pharmacy, day), with
map-side partial aggregation, so a hot referral shrinks to at most one row per
calendar day before anything else.  The referral table then needs one window
(the first denial, which decides which appeals count) and one aggregation, both
on the (referral, pharmacy) partitioning.  The smaller sub-jobs aggregate the
records directly (``referral_facts``) or join appeal records to one-row-per-key
first denials (``first_appeals``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.codes import (HUB_PHARMACY, PHARMACY_ALIASES, PHARMACY_LABELS,
                                    canonical_pharmacy, lookup_label, norm_code)

# Milestone statuses whose first date and presence are reported per referral.
MILESTONES = ["Shipped", "Approved", "Cancelled", "Denied", "Pending", "Discontinued"]

# Substatuses that mark a pending referral as incomplete (waiting on someone).
INCOMPLETE_SUBSTATUSES = ["Patient Contact", "Physician Contact", "Missing Information"]

# Censoring cap, in days, of an open incomplete spell.
OPEN_SPELL_CAP_DAYS = 90


def prepare_status(status: DataFrame, aliases: Mapping[str, str] = PHARMACY_ALIASES) -> DataFrame:
    """Normalise a status archive: canonical pharmacy, normalised codes and the referral key.

    ``referral_key`` is patient, referral date as yyyyMMdd and pharmacy joined by
    '_'; NULL when the patient (or referral date) is NULL.
    """
    return status.select(
        F.col("status_archive_id").alias("archive_id"),
        F.col("internal_patient_id").alias("patient_id"),
        norm_code("spid").alias("spid_code"),
        canonical_pharmacy("spid", aliases).alias("pharmacy"),
        F.col("referral_start_date").alias("referral_date"),
        F.col("status_start_date").alias("status_date"),
        norm_code("record_type").alias("record_type"),
        norm_code("rx_status").alias("status"),
        norm_code("rx_substatus").alias("substatus"),
        norm_code("implicit_transfer_to_spid").alias("implicit_to"),
    ).withColumn(
        "referral_key",
        F.concat(F.col("patient_id").cast("string"), F.lit("_"),
                 F.date_format("referral_date", "yyyyMMdd"), F.lit("_"), F.col("pharmacy")),
    )


def is_status(name: str) -> Column:
    return F.col("status") == F.lit(name.upper())


def qualified_transfer() -> Column:
    """Transferred records that are real moves: not at the hub, not an implicit DIP-to-OPT move."""
    implicit_move = (F.col("spid_code") == "DIP") & (F.col("implicit_to") == "OPT")
    return (is_status("Transferred") & (F.col("spid_code") != HUB_PHARMACY)
            & ~F.coalesce(implicit_move, F.lit(False)))


def is_appeal() -> Column:
    return is_status("Pending") & (F.col("substatus") == "APPEAL")


def _first(cond: Column, col: str = "status_date") -> Column:
    return F.min(F.when(cond, F.col(col)))


def month(c: str) -> Column:
    """First day of the month of date column ``c``."""
    return F.trunc(F.col(c), "month")


def _any(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def referral_events(status: DataFrame) -> DataFrame:
    """Prepared status records that carry a referral date."""
    return prepare_status(status).filter(F.col("referral_date").isNotNull())


def referral_facts(events: DataFrame) -> DataFrame:
    """One row per (referral_key, pharmacy) with record counts, milestones and transfers.

    NULL keys form one group per pharmacy.  Unused columns are pruned by Catalyst.
    The incomplete spell needs the first Status record and comes from the
    per-day facts instead.
    """
    keyed = F.col("referral_key").isNotNull()
    aggs = [
        F.min("referral_date").alias("referral_date"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("patient_id").alias("patients"),
    ]
    for m in MILESTONES:
        aggs.append(_any(keyed & is_status(m)).alias(f"is_{m.lower()}"))
        aggs.append(_first(keyed & is_status(m)).alias(f"first_{m.lower()}"))
    aggs += [
        _any(keyed & qualified_transfer()).alias("is_transferred"),
        _first(keyed & qualified_transfer()).alias("first_transfer_date"),
        F.sum(F.when(keyed & qualified_transfer(), 1).otherwise(0)).alias("transfers"),
    ]
    return events.groupBy("referral_key", "pharmacy").agg(*aggs)


def first_appeals(events: DataFrame) -> DataFrame:
    """Earliest appeal on or after the referral's first denial, one row per key.

    An appeal follows *some* denial exactly when it follows the first one, so the
    appeal records are joined to the one-row-per-key first denial dates.
    """
    keys = ["referral_key", "pharmacy"]
    keyed = F.col("referral_key").isNotNull()
    denials = (events.filter(keyed & is_status("Denied")).groupBy(*keys)
               .agg(F.min("status_date").alias("first_denied")))
    appeals = events.filter(keyed & is_appeal()).select(*keys, "status_date")
    return (appeals.join(denials, keys)
            .filter(F.col("status_date") >= F.col("first_denied"))
            .groupBy(*keys)
            .agg(F.min("first_denied").alias("first_denied_date"),
                 F.min("status_date").alias("first_appeal_date")))


def censored_days(start: Column, end: Column, as_of: Column,
                  cap: int = OPEN_SPELL_CAP_DAYS) -> Column:
    """Inclusive spell length: closed spells end - start + 1 (0 if negative); open ones
    as_of - start + 1, or NULL once longer than ``cap`` days."""
    open_gap = F.datediff(as_of, start)
    closed = F.datediff(end, start) + 1
    return F.when(start.isNull(), F.lit(None)).when(
        end.isNull(), F.when(open_gap > cap, F.lit(None)).otherwise(open_gap + 1)
    ).otherwise(F.when(closed < 0, 0).otherwise(closed)).cast("int")


def incomplete_spells(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds is_incomplete_referral, incomplete_start_date, incomplete_end_date and incomplete_days.

    ``facts`` come from :func:`facts_from_days`: the first Status record's date
    and whether it opens a spell (Pending with a contact or missing-information
    substatus), and the earliest date of a record that ends one.
    """
    opens = F.coalesce(F.col("first_opens") == 1, F.lit(False))
    start = F.when(opens, F.col("first_status_date"))
    end = F.when(opens, F.col("incomplete_end_candidate"))
    return (facts
            .withColumn("is_incomplete_referral", F.when(opens, 1).otherwise(0))
            .withColumn("incomplete_start_date", start)
            .withColumn("incomplete_end_date", end)
            .withColumn("incomplete_days", censored_days(F.col("incomplete_start_date"),
                                                         F.col("incomplete_end_date"),
                                                         F.lit(as_of))))


DAY_KEYS = ["referral_key", "pharmacy", "status_date"]


def daily_referral_facts(events: DataFrame) -> DataFrame:
    """Per (referral, pharmacy, status date): the day's milestone flags, first Status record
    and whether a record ends an incomplete spell.

    Every referral fact combines from these by min and max, and a referral has
    at most one row per calendar day, so later steps over one referral are
    bounded by the calendar however many records it has.
    """
    keyed = F.col("referral_key").isNotNull()
    status_rec = F.col("record_type") == "STATUS"
    incomplete_sub = F.col("substatus").isin([s.upper() for s in INCOMPLETE_SUBSTATUSES])
    flags = [F.max(F.when(keyed & is_status(m), 1).otherwise(0)).alias(f"has_{m.lower()}") for m in MILESTONES]
    opens = F.when(is_status("Pending") & incomplete_sub, 1).otherwise(0)
    return events.groupBy(*DAY_KEYS).agg(
        F.min("referral_date").alias("referral_date"), *flags,
        F.max(F.when(keyed & qualified_transfer(), 1).otherwise(0)).alias("has_transfer"),
        F.max(F.when(keyed & is_appeal(), 1).otherwise(0)).alias("has_appeal"),
        F.max(F.when(keyed & status_rec, 1).otherwise(0)).alias("has_status_record"),
        # the day's first Status record (lowest archive id): does it open an incomplete spell
        F.min_by(opens, F.when(keyed & status_rec, F.col("archive_id"))).alias("day_opens"),
        F.max(F.when(keyed & status_rec & F.col("substatus").isNotNull() & ~incomplete_sub, 1).otherwise(0))
        .alias("ends_incomplete"))


def facts_from_days(days: DataFrame) -> DataFrame:
    """Per-referral facts from :func:`daily_referral_facts`.

    The first denial is a window minimum over the referral's days, on the same
    partitioning as the final aggregation, so one exchange serves both.
    """
    keys = ["referral_key", "pharmacy"]
    d = F.col("status_date")
    days = days.withColumn("_first_denied", F.min(F.when(F.col("has_denied") == 1, d)).over(
        Window.partitionBy(*keys)))
    aggs = [F.min("referral_date").alias("referral_date")]
    for m in MILESTONES:
        has = F.col(f"has_{m.lower()}")
        aggs += [F.max(has).alias(f"is_{m.lower()}"), F.min(F.when(has == 1, d)).alias(f"first_{m.lower()}")]
    aggs += [F.max("has_transfer").alias("is_transferred"),
             F.min(F.when(F.col("has_transfer") == 1, d)).alias("first_transfer_date"),
             F.min(F.when((F.col("has_appeal") == 1) & (d >= F.col("_first_denied")), d)).alias("first_appeal_date"),
             F.min(F.when(F.col("has_status_record") == 1, d)).alias("first_status_date"),
             F.min_by("day_opens", F.when(F.col("has_status_record") == 1, d)).alias("first_opens"),
             F.min(F.when(F.col("ends_incomplete") == 1, d)).alias("incomplete_end_candidate")]
    return days.groupBy(*keys).agg(*aggs)


def referral_milestones(events: DataFrame) -> DataFrame:
    """Per (referral, pharmacy), in one aggregation: first milestone dates, the first Status record,
    the end of an incomplete spell and the distinct days of appeals.

    Later records combine with earlier ones by min, max and set union, so this
    is the whole state that a stream needs for a referral.  Which appeal counts
    depends on the first denial, which a late record can move; hence all days.
    """
    keyed = F.col("referral_key").isNotNull()
    status_rec = keyed & (F.col("record_type") == "STATUS")
    incomplete_sub = F.col("substatus").isin([s.upper() for s in INCOMPLETE_SUBSTATUSES])
    opens = F.when(is_status("Pending") & incomplete_sub, 1).otherwise(0)
    dated = status_rec & F.col("status_date").isNotNull()
    return events.groupBy("referral_key", "pharmacy").agg(
        F.min("referral_date").alias("referral_date"),
        _any(keyed & is_status("Shipped")).alias("is_shipped"), _first(keyed & is_status("Shipped")).alias("first_shipped"),
        _any(keyed & is_status("Denied")).alias("is_denied"), _first(keyed & is_status("Denied")).alias("first_denied"),
        F.collect_set(F.when(keyed & is_appeal(), F.col("status_date"))).alias("appeal_dates"),
        _first(status_rec).alias("first_status_date"),
        F.min_by(opens, F.when(dated, F.struct("status_date", "archive_id"))).alias("first_opens"),
        _first(status_rec & F.col("substatus").isNotNull() & ~incomplete_sub).alias("incomplete_end_candidate"))


def referral_attributes(status: DataFrame, as_of: dt.date,
                        labels: Mapping[str, str] = PHARMACY_LABELS) -> DataFrame:
    """One row per referral with first milestone dates, flags, cohort months and the
    initial incomplete spell, as of ``as_of``.  One scan of the archive: a per-day
    aggregate, then one per-referral aggregation."""
    facts = facts_from_days(daily_referral_facts(referral_events(status)))
    df = incomplete_spells(facts, as_of)
    return df.select(
        "referral_key", "pharmacy",
        lookup_label("pharmacy", labels).alias("pharmacy_name"),
        "referral_date", month("referral_date").alias("anchor_month"),
        "is_shipped", F.col("first_shipped").alias("first_ship_date"),
        month("first_shipped").alias("ship_anchor_month"),
        "is_approved", F.col("first_approved").alias("first_approval_date"),
        "is_cancelled", F.col("first_cancelled").alias("first_cancelled_date"),
        month("first_cancelled").alias("cancellation_anchor_month"),
        "is_transferred", "first_transfer_date",
        "is_denied", F.col("first_denied").alias("first_denied_date"),
        month("first_denied").alias("denial_anchor_month"),
        F.when(F.col("first_appeal_date").isNotNull(), 1).otherwise(0).alias("is_appealed"),
        "first_appeal_date",
        "is_pending", F.col("first_pending").alias("first_pending_date"),
        "is_incomplete_referral", "incomplete_start_date", "incomplete_end_date", "incomplete_days",
        "is_discontinued", F.col("first_discontinued").alias("first_discontinued_date"),
        month("first_discontinued").alias("discontinued_anchor_month"),
    )


def transferred_patients(status: DataFrame) -> DataFrame:
    """Patients with at least one qualified transfer at any pharmacy and date."""
    ev = prepare_status(status)
    return (ev.filter(F.col("patient_id").isNotNull() & qualified_transfer())
            .groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.min("status_date").alias("first_transfer_date")))
