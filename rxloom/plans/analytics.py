"""Analyses across feeds: stock and shipment checks, sales as once known, adherence, paths and targeting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.functions.codes import norm_code
from rxloom.functions.keys import ndc11
from rxloom.functions.numbers import int_text
from rxloom.functions.times import arrival_date
from rxloom.operators import inventory as I
from rxloom.operators import journeys as J
from rxloom.operators import sales as S
from rxloom.operators import stints as ST
from rxloom.plans.patients import AS_OF, STATUS_EVENTS_CTE, STINT_TABLE_CTE
from rxloom.session import ensure_checkpoint_dir
from rxloom.sources.tables import Tables


def _day(col: str) -> Column:
    return F.try_to_date(F.trim(col), "yyyy-MM-dd")


def channel_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that distributors sold to specialty pharmacies against units those pharmacies received.

    Each sales line counts with its latest arrival, each inventory line once.
    """
    t = Tables(spark, base_dir)
    line = F.struct("ship_to_point_of_care_channel", "ndc", "day_date", "sum867_qty_sold_pu")
    sold = (t.sales_history.groupBy("src_id").agg(F.max_by(line, "history_id").alias("line")).select("line.*")
            .where(norm_code("ship_to_point_of_care_channel") == "SPECIALTY PHARMACY")
            .select("ndc", _day("day_date").alias("day"), int_text("sum867_qty_sold_pu").alias("shipped"),
                    F.lit(0).alias("received")))
    received = t.sp_inventory.distinct().select("ndc", _day("inv_from_date"), F.lit(0), int_text("qty_received"))
    months = (sold.union(received).where((F.trim("ndc") != "") & F.col("day").isNotNull())
              .groupBy(ndc11("ndc").alias("ndc11"), F.trunc("day", "month").alias("month_start"))
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("shipped", "received")])
              .withColumn("difference", F.col("shipped") - F.col("received")))
    return months.withColumn("running_difference",
                             F.sum("difference").over(Window.partitionBy("ndc11").orderBy("month_start")))


def inventory_roll_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each site's reported stock against its previous report plus receipts minus sales, per product."""
    lines = I.inventory_lines(Tables(spark, base_dir).sp_inventory.distinct())
    reports = (lines.where("pharmacy is not null and inv_date is not null")
               .groupBy(F.col("pharmacy").alias("ship_from_id"), "ndc", "inv_date")
               .agg(F.sum("on_hand").alias("on_hand"),
                    (F.coalesce(F.sum("received"), F.lit(0)) - F.coalesce(F.sum("sold"), F.lit(0))).alias("change")))
    by_date = Window.partitionBy("ship_from_id", "ndc").orderBy("inv_date")
    counted = F.when(F.col("on_hand").isNotNull(), F.struct("inv_date", "on_hand", "flow"))
    return (reports.withColumn("flow", F.sum("change").over(by_date))
            .withColumn("previous", F.last(counted, ignorenulls=True).over(
                by_date.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("expected", F.col("previous.on_hand") + F.col("flow") - F.col("previous.flow"))
            .select("ship_from_id", "ndc", "inv_date", "on_hand", F.col("previous.inv_date").alias("previous_date"),
                    F.col("previous.on_hand").alias("previous_on_hand"), "expected",
                    (F.col("on_hand") - F.col("expected")).alias("difference")))


def sales_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each sale month as they were known at the end of every month of loads.

    A line changes the totals only in months that bring it a newer arrival, so
    those changes are summed first; only their small table spreads over months.
    """
    loads = Tables(spark, base_dir).sales_history.select(
        "src_id", "history_id", F.trunc(arrival_date("loaded_at"), "month").alias("known_month"),
        F.trunc(_day("day_date"), "month").alias("sale_month"),
        F.coalesce(int_text("sum867_qty_sold_pu"), F.lit(0)).alias("units"))
    last_month = loads.agg(F.max("known_month")).first()[0]
    line = Window.partitionBy("src_id").orderBy("known_month")
    versions = (loads.groupBy("src_id", "known_month")
                .agg(F.max("history_id").alias("history_id"),
                     F.max_by(F.struct("sale_month", "units"), "history_id").alias("version"))
                .withColumn("newest", F.max("history_id").over(line))
                .where("history_id = newest")
                .withColumn("until", F.lead("known_month").over(line)))
    changes = versions.select("version.*", F.explode(F.array(
        F.struct("known_month", F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("sign")))).alias("change"))
    months = (changes.where("sale_month is not null and change.known_month is not null")
              .groupBy("sale_month", F.col("change.known_month").alias("known_month"))
              .agg(F.sum("change.sign").alias("lines"), F.sum(F.col("units") * F.col("change.sign")).alias("units")))
    sale_month = Window.partitionBy("sale_month").orderBy("known_month")
    following = F.coalesce(F.add_months(F.lead("known_month").over(sale_month), -1), F.lit(last_month).cast("date"))
    return (months.select("sale_month", F.sum("lines").over(sale_month).alias("lines"),
                          F.sum("units").over(sale_month).alias("units"), "known_month", following.alias("last"))
            .where("lines > 0")
            .select(F.explode(F.expr("sequence(known_month, last, interval 1 month)")).alias("known_month"),
                    "sale_month", "lines", "units"))


def referral_status_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders in which referrals pass through statuses, with how many take each and its median days."""
    records = J.prepare_status(Tables(spark, base_dir).status_archive).where("referral_key is not null")
    steps = records.groupBy("referral_key", "pharmacy", "status_date", "status").agg(F.min("archive_id").alias("id"))
    referrals = (steps.groupBy("referral_key", "pharmacy")
                 .agg(F.array_sort(F.collect_list(F.struct("status_date", "id", "status"))).alias("steps"),
                      F.datediff(F.max("status_date"), F.min("status_date")).alias("days"))
                 .withColumn("names", F.col("steps.status")))
    changed = F.filter("names", lambda name, i: (i == 0) | (name != F.get("names", i - 1)))
    return (referrals.groupBy("pharmacy", F.array_join(changed, " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("referrals"), F.median("days").alias("median_days")))


def therapy_adherence(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, days_supply: int = 30) -> DataFrame:
    """Share of each stint's days with medicine, early refills carried forward, and the longest gap.

    The supply of fill n lasts until the largest, over fills up to it, of that
    fill's day plus the supply of it and all later ones: a running maximum.
    """
    status = Tables(spark, base_dir).status_archive
    fills = ST.therapy_events(status, as_of).where("is_shipment = 1").select(*ST.KEYS, F.col("event_date").alias("fill"))
    stint = [*ST.KEYS, "stint", "therapy_days"]
    in_order = Window.partitionBy(*stint).orderBy("fill")
    rows = (ST.stint_table(status, as_of).select(*stint, "start_date", "end_date").join(fills, ST.KEYS)
            .where("fill between start_date and end_date")
            .withColumn("earlier", (F.row_number().over(in_order) - 1) * days_supply)
            .withColumn("day", F.datediff("fill", "start_date"))
            .withColumn("begins", F.max(F.col("day") - F.col("earlier")).over(in_order) + F.col("earlier"))
            .withColumn("ends", F.col("begins") + days_supply)
            .withColumn("before", F.lag("ends", 1, 0).over(in_order)))
    begins, ends, before = (F.least(c, "therapy_days") for c in ("begins", "ends", "before"))
    return (rows.groupBy(*stint)
            .agg(F.count(F.lit(1)).alias("fills"), F.sum(ends - begins).cast("int").alias("covered_days"),
                 F.greatest(F.max(begins - before), F.col("therapy_days") - F.max(ends)).alias("longest_gap"))
            .select(*stint, "fills", "covered_days", "longest_gap",
                    (F.col("covered_days") / F.col("therapy_days")).alias("adherence")))


def prescriber_deciles(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Volume rank and decile of each unrestricted prescriber per market over the year up to ``as_of``.

    Quantities are sorted by range into slices, whose totals are then summed
    in order: no task holds a whole market.
    """
    t = Tables(spark, base_dir)
    ensure_checkpoint_dir(spark)
    sales = S.tag_market(t.staged_transactions).where(
        (F.col("entity_type_id") == 1) & (F.col("measure_id") == 1) & (F.col("is_excluded") == 0)
        & F.col("mkt_cd").isNotNull() & (F.col("transaction_date") <= F.lit(as_of))
        & (F.col("transaction_date") > F.add_months(F.lit(as_of), -12)))
    known = t.prescribers.select("prescriber_id", "customer_id", norm_code("is_restricted").alias("restricted"))
    volumes = (sales.groupBy("mkt_cd", F.col("entity_id").alias("prescriber_id"))
               .agg(F.sum("qty").cast(T.DecimalType(38, 2)).alias("qty"))
               .where("prescriber_id is not null and qty > 0").join(known, "prescriber_id", "left")
               .where("restricted is null or restricted <> 'Y'"))
    slices = (volumes.groupBy("mkt_cd", "qty").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("total", (F.col("qty") * F.col("n")).cast(T.DecimalType(38, 2)))
              .repartitionByRange("mkt_cd", F.col("qty").desc()).withColumn("slice", F.spark_partition_id()).checkpoint())
    market, until_now = Window.partitionBy("mkt_cd"), (Window.unboundedPreceding, -1)
    earlier = market.orderBy("slice").rowsBetween(*until_now)
    offsets = (slices.groupBy("mkt_cd", "slice").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .select("mkt_cd", "slice", F.sum("total").over(market).alias("market_total"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                       F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_before")))
    greater = Window.partitionBy("mkt_cd", "slice").orderBy(F.col("qty").desc()).rowsBetween(*until_now)
    above = F.col("total_before") + F.coalesce(F.sum("total").over(greater), F.lit(0))
    ranks = slices.join(offsets, ["mkt_cd", "slice"]).select(
        "mkt_cd", "qty", (1 + F.col("n_before") + F.coalesce(F.sum("n").over(greater), F.lit(0))).alias("volume_rank"),
        (10 - F.call_function("div", above * 10, F.col("market_total"))).cast("int").alias("decile"))
    return volumes.join(ranks, ["mkt_cd", "qty"]).select(
        "mkt_cd", "prescriber_id", "customer_id", "qty", "volume_rank", "decile")


# ---------------------------------------------------------------- the same results in SQL

CHANNEL_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT ndc, TRY_CAST(trim(day_date) AS DATE) AS d, TRY_CAST(trim(sum867_qty_sold_pu) AS BIGINT) AS s, 0 AS r
  FROM sales_history h
  WHERE history_id = (SELECT max(history_id) FROM sales_history x WHERE x.src_id = h.src_id)
    AND upper(trim(ship_to_point_of_care_channel)) = 'SPECIALTY PHARMACY'
  UNION ALL
  SELECT ndc, TRY_CAST(trim(inv_from_date) AS DATE), 0, TRY_CAST(trim(qty_received) AS BIGINT)
  FROM (SELECT DISTINCT * FROM sp_inventory)),
months AS (
  SELECT right('0000000000' || replace(ndc, '-', ''), 11) AS ndc11, CAST(date_trunc('month', d) AS DATE) AS month_start,
         CAST(coalesce(sum(s), 0) AS BIGINT) AS shipped, CAST(coalesce(sum(r), 0) AS BIGINT) AS received
  FROM lines WHERE trim(ndc) <> '' AND d IS NOT NULL GROUP BY 1, 2)
SELECT *, shipped - received AS difference,
       CAST(sum(shipped - received) OVER (PARTITION BY ndc11 ORDER BY month_start) AS BIGINT) AS running_difference
FROM months
"""

INVENTORY_ROLL_FORWARD_SQL = """
WITH r AS (
  SELECT ship_from_id, ndc, TRY_CAST(inv_from_date AS DATE) AS inv_date,
         CAST(sum(TRY_CAST(trim(qty_on_hand) AS BIGINT)) AS BIGINT) AS on_hand,
         coalesce(sum(TRY_CAST(trim(qty_received) AS BIGINT)), 0) - coalesce(sum(TRY_CAST(trim(qty_sold) AS BIGINT)), 0) AS change
  FROM (SELECT DISTINCT * FROM sp_inventory)
  WHERE ship_from_id IS NOT NULL AND TRY_CAST(inv_from_date AS DATE) IS NOT NULL GROUP BY ALL),
p AS (
  SELECT r.*, (SELECT max(inv_date) FROM r x WHERE x.ship_from_id = r.ship_from_id AND x.ndc = r.ndc
                 AND x.inv_date < r.inv_date AND x.on_hand IS NOT NULL) AS previous_date FROM r),
e AS (
  SELECT p.ship_from_id, p.ndc, p.inv_date, p.on_hand, p.previous_date, b.on_hand AS previous_on_hand,
         CAST(b.on_hand + (SELECT sum(change) FROM r x WHERE x.ship_from_id = p.ship_from_id AND x.ndc = p.ndc
                             AND x.inv_date > p.previous_date AND x.inv_date <= p.inv_date) AS BIGINT) AS expected
  FROM p LEFT JOIN r b ON b.ship_from_id = p.ship_from_id AND b.ndc = p.ndc AND b.inv_date = p.previous_date)
SELECT *, on_hand - expected AS difference FROM e
"""

SALES_AS_KNOWN_SQL = """
WITH h AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM sales_history),
months AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS known_month FROM h),
known AS (SELECT known_month, src_id, max(history_id) AS history_id FROM months JOIN h ON m <= known_month GROUP BY ALL)
SELECT known_month, CAST(date_trunc('month', TRY_CAST(trim(day_date) AS DATE)) AS DATE) AS sale_month, count(*) AS lines,
       CAST(coalesce(sum(TRY_CAST(trim(sum867_qty_sold_pu) AS BIGINT)), 0) AS BIGINT) AS units
FROM known JOIN h USING (history_id) WHERE TRY_CAST(trim(day_date) AS DATE) IS NOT NULL GROUP BY 1, 2
"""

REFERRAL_STATUS_PATHS_SQL = "WITH" + STATUS_EVENTS_CTE + """,
s AS (SELECT referral_key, pharmacy, status_date, status, min(archive_id) AS id FROM kv
      WHERE referral_key IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(status) OVER (PARTITION BY referral_key ORDER BY status_date, id) AS before FROM s),
p AS (SELECT referral_key, pharmacy, max(status_date) - min(status_date) AS days,
             string_agg(status, ' > ' ORDER BY status_date, id) FILTER (before IS DISTINCT FROM status) AS path
      FROM c GROUP BY ALL)
SELECT pharmacy, path, count(*) AS referrals, CAST(median(days) AS DOUBLE) AS median_days FROM p GROUP BY ALL
"""

THERAPY_ADHERENCE_SQL = "WITH RECURSIVE" + STATUS_EVENTS_CTE + "," + STINT_TABLE_CTE + """,
f AS (SELECT st.patient_id, st.pharmacy, stint, therapy_days, d - start_date AS day,
             row_number() OVER (PARTITION BY st.patient_id, st.pharmacy, stint ORDER BY d) AS i
      FROM st JOIN ships s ON s.patient_id = st.patient_id AND s.pharmacy = st.pharmacy AND d BETWEEN start_date AND end_date),
walk AS (
  SELECT *, day AS b, day + 30 AS e, day AS gap FROM f WHERE i = 1
  UNION ALL
  SELECT f.*, greatest(f.day, w.e), greatest(f.day, w.e) + 30, greatest(f.day - w.e, 0)
  FROM walk w JOIN f ON f.patient_id = w.patient_id AND f.pharmacy = w.pharmacy AND f.stint = w.stint AND f.i = w.i + 1),
t AS (SELECT patient_id, pharmacy, stint, therapy_days, count(*) AS fills,
             CAST(sum(least(e, therapy_days) - least(b, therapy_days)) AS INTEGER) AS covered_days,
             CAST(greatest(max(gap), therapy_days - max(e), 0) AS INTEGER) AS longest_gap
      FROM walk GROUP BY patient_id, pharmacy, stint, therapy_days)
SELECT *, covered_days / therapy_days AS adherence FROM t
"""

PRESCRIBER_DECILES_SQL = """
WITH s AS (
  SELECT CASE datafeed_id WHEN 4301 THEN 'MM' WHEN 4302 THEN 'EC' WHEN 4303 THEN 'OC'
              WHEN 4304 THEN CASE WHEN product_id = 6300 THEN 'EC' ELSE 'MM' END END AS mkt_cd, entity_id, qty
  FROM staged_transactions
  WHERE entity_type_id = 1 AND measure_id = 1 AND is_excluded = 0
    AND transaction_date > DATE '2025-12-31' AND transaction_date <= DATE '2026-12-31'),
v AS (
  SELECT mkt_cd, entity_id AS prescriber_id, any_value(customer_id) AS customer_id, sum(qty) AS qty
  FROM s LEFT JOIN prescribers p ON p.prescriber_id = s.entity_id
  WHERE mkt_cd IS NOT NULL AND entity_id IS NOT NULL AND coalesce(upper(trim(is_restricted)), '') <> 'Y'
  GROUP BY mkt_cd, entity_id HAVING sum(qty) > 0)
SELECT mkt_cd, prescriber_id, customer_id, qty, 1 + (SELECT count(*) FROM v x WHERE x.mkt_cd = v.mkt_cd AND x.qty > v.qty) AS volume_rank,
       CAST(10 - (SELECT CAST(coalesce(sum(x.qty) FILTER (x.qty > v.qty), 0) * 1000 AS HUGEINT) // CAST(sum(x.qty) * 100 AS HUGEINT)
                  FROM v x WHERE x.mkt_cd = v.mkt_cd) AS INTEGER) AS decile
FROM v
"""
