"""Pharmacy inventory jobs over ``sp_inventory``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.numbers import is_numeric_text, weeks_of_supply
from rxloom.operators import inventory as I
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import read_table

# Default as-of day of the inventory report: the report covers 2025 and 2026.
AS_OF = dt.date(2026, 12, 31)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.inventory_lines(read_table(spark, base_dir, "sp_inventory"))


def _months(lines: DataFrame, as_of: dt.date) -> list[dt.date]:
    """The report's month list, collected once: at most 24 values that fix the columns."""
    return [r["month_start"] for r in I.reporting_months(lines, as_of).orderBy("month_start").collect()]


def reporting_months(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Report month columns: start, label and position."""
    return I.reporting_months(_lines(spark, base_dir), as_of)


def inventory_daily_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer sums of sold, on hand and received per pharmacy and inventory date."""
    return I.daily_measures(_lines(spark, base_dir))


def weeks_on_hand_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks of supply per pharmacy and inventory date."""
    return I.with_weeks_on_hand(I.daily_measures(_lines(spark, base_dir))).select(
        "pharmacy", "inv_date", "weeks_on_hand")


def inventory_month_cells(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly report cells with Total rows, before numeric ids are removed."""
    lines = _lines(spark, base_dir)
    return I.month_cells(lines, _months(lines, as_of))


def numeric_pharmacy_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pharmacy ids that read as numbers, with their line counts."""
    inv = read_table(spark, base_dir, "sp_inventory")
    return (inv.filter(F.col("ship_from_id").isNotNull() & is_numeric_text("ship_from_id"))
            .groupBy("ship_from_id").agg(F.count(F.lit(1)).alias("lines")))


def inventory_total_ratio(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Corrected Total weeks on hand per report month."""
    lines = _lines(spark, base_dir)
    return I.total_ratio(lines, _months(lines, as_of))


def inventory_report(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                     table_dir: str | None = None) -> DataFrame:
    """Full refresh of the inventory report: its cells, and the month cross-tab made from them.

    Returns the written cells (concept, pharmacy, month_label, month_start,
    value); their table is named like the cross-tab's with ``_cells``.  The cross-tab has one column per month label, concepts in display order and
    each concept's Total row last, with no row cap.
    """
    lines = _lines(spark, base_dir)
    months = _months(lines, as_of)
    cells = run_refresh(spark, "inventory_report_cells", lambda: I.report_long(lines, months),
                        table_dir and f"{table_dir}_cells")
    run_refresh(spark, "inventory_report", lambda: I.report_crosstab(cells, months), table_dir)
    return cells


def weeks_on_hand_monthly(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Weeks of supply at month grain: summed on hand over summed sold per pharmacy and month."""
    lines = _lines(spark, base_dir)
    months = _months(lines, as_of)
    m = lines.withColumn("month_start", F.trunc("inv_date", "month")).filter(F.col("month_start").isin(months))
    return (m.groupBy("pharmacy", "month_start")
            .agg(F.sum("sold").alias("sold"), F.sum("on_hand").alias("on_hand"))
            .withColumn("weeks_on_hand", weeks_of_supply("on_hand", "sold")))


def latest_stock_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reported stock per pharmacy site and product."""
    return I.latest_stock_position(_lines(spark, base_dir))


# ---------------------------------------------------------------- oracle SQL

INVENTORY_LINES_CTE = """
ln AS (
  SELECT ship_from_id AS pharmacy, ndc, TRY_CAST(inv_from_date AS DATE) AS inv_date,
         TRY_CAST(trim(qty_sold) AS BIGINT) AS sold, TRY_CAST(trim(qty_on_hand) AS BIGINT) AS on_hand,
         TRY_CAST(trim(qty_received) AS BIGINT) AS received
  FROM sp_inventory),
daily AS (
  SELECT pharmacy, inv_date, sum(sold) AS sold, sum(on_hand) AS on_hand, sum(received) AS received,
         count(*) AS lines
  FROM ln GROUP BY pharmacy, inv_date),
woh AS (
  SELECT *, CAST(CASE WHEN sold IS NULL OR sold = 0 OR on_hand IS NULL THEN NULL
                      ELSE round(CAST((on_hand * 1000000) // sold AS DECIMAL(38, 0)) * 440 / 100000000, 6)
                 END AS DECIMAL(38, 6)) AS weeks_on_hand
  FROM daily),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', inv_date) AS DATE) AS month_start
  FROM ln WHERE year(inv_date) IN (2025, 2026))
"""

REPORTING_MONTHS_SQL = "WITH" + INVENTORY_LINES_CTE + """
SELECT month_start, '''' || strftime(month_start, '%b-%y') AS month_label,
       CAST(row_number() OVER (ORDER BY month_start) AS INTEGER) AS position
FROM months
"""

INVENTORY_DAILY_MEASURES_SQL = "WITH" + INVENTORY_LINES_CTE + """
SELECT pharmacy, inv_date, sold, on_hand, received, lines FROM daily
"""

WEEKS_ON_HAND_DAILY_SQL = "WITH" + INVENTORY_LINES_CTE + """
SELECT pharmacy, inv_date, weeks_on_hand FROM woh
"""

MONTH_CELLS_CTE = INVENTORY_LINES_CTE + """,
mon AS (
  SELECT pharmacy, CAST(date_trunc('month', inv_date) AS DATE) AS month_start,
         CAST(sum(received) AS DECIMAL(38, 6)) AS received, CAST(sum(weeks_on_hand) AS DECIMAL(38, 6)) AS weeks,
         CAST(sum(sold) AS DECIMAL(38, 6)) AS sold, CAST(sum(on_hand) AS DECIMAL(38, 6)) AS on_hand
  FROM woh GROUP BY 1, 2),
grid AS (
  SELECT p.pharmacy, m.month_start, c.concept, c.k
  FROM (SELECT DISTINCT pharmacy FROM ln) p CROSS JOIN months m
  CROSS JOIN (VALUES ('Bottles Received', 0), ('Week On Hand', 1), ('Bottles Sold', 2),
                     ('Bottles On Hand', 3), ('Total Week On Hand', 4)) c(concept, k)),
cells AS (
  SELECT g.concept, g.pharmacy, g.month_start,
         CASE g.k WHEN 0 THEN m.received WHEN 1 THEN m.weeks WHEN 2 THEN m.sold
                  WHEN 3 THEN m.on_hand ELSE m.weeks END AS value
  FROM grid g LEFT JOIN mon m
    ON m.pharmacy IS NOT DISTINCT FROM g.pharmacy AND m.month_start = g.month_start),
allcells AS (
  SELECT * FROM cells
  UNION ALL
  SELECT concept, 'Total', month_start, CAST(sum(value) AS DECIMAL(38, 6)) FROM cells GROUP BY concept, month_start),
kept AS (
  SELECT * FROM allcells
  WHERE pharmacy IS NULL OR pharmacy = 'Total'
     OR NOT regexp_full_match(trim(pharmacy), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
ratio AS (
  SELECT month_start, on_hand, sold,
         CAST(CASE WHEN sold IS NULL OR sold = 0 THEN NULL
                   ELSE round(CAST((CAST(on_hand AS BIGINT) * 1000000) // CAST(sold AS BIGINT) AS DECIMAL(38, 0))
                              * 440 / 100000000, 6) END AS DECIMAL(38, 6)) AS ratio
  FROM (SELECT month_start,
               CAST(sum(CASE WHEN concept = 'Bottles On Hand' THEN value END) AS DECIMAL(38, 6)) AS on_hand,
               CAST(sum(CASE WHEN concept = 'Bottles Sold' THEN value END) AS DECIMAL(38, 6)) AS sold
        FROM kept WHERE pharmacy IS NOT NULL AND pharmacy <> 'Total' GROUP BY month_start))
"""

INVENTORY_MONTH_CELLS_SQL = "WITH" + MONTH_CELLS_CTE + """
SELECT concept, pharmacy, month_start, value FROM allcells
"""

NUMERIC_PHARMACY_IDS_SQL = """
SELECT ship_from_id, count(*) AS lines FROM sp_inventory
WHERE regexp_full_match(trim(ship_from_id), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY ship_from_id
"""

INVENTORY_TOTAL_RATIO_SQL = "WITH" + MONTH_CELLS_CTE + """
SELECT month_start, on_hand, sold, ratio FROM ratio
"""

INVENTORY_REPORT_SQL = "WITH" + MONTH_CELLS_CTE + """
SELECT k.concept, k.pharmacy, '''' || strftime(k.month_start, '%b-%y') AS month_label, k.month_start,
       CASE WHEN k.pharmacy = 'Total' AND k.concept = 'Total Week On Hand' THEN r.ratio ELSE k.value END AS value
FROM kept k LEFT JOIN ratio r ON r.month_start = k.month_start
"""

WEEKS_ON_HAND_MONTHLY_SQL = "WITH" + INVENTORY_LINES_CTE + """
SELECT pharmacy, month_start, sold, on_hand,
       CAST(CASE WHEN sold IS NULL OR sold = 0 OR on_hand IS NULL THEN NULL
                 ELSE round(CAST((on_hand * 1000000) // sold AS DECIMAL(38, 0)) * 440 / 100000000, 6)
            END AS DECIMAL(38, 6)) AS weeks_on_hand
FROM (SELECT pharmacy, CAST(date_trunc('month', inv_date) AS DATE) AS month_start,
             sum(sold) AS sold, sum(on_hand) AS on_hand
      FROM ln WHERE CAST(date_trunc('month', inv_date) AS DATE) IN (SELECT month_start FROM months)
      GROUP BY 1, 2)
"""

LATEST_STOCK_POSITION_SQL = "WITH" + INVENTORY_LINES_CTE + """
SELECT ship_from_id, ndc, latest_date,
       (SELECT sum(on_hand) FROM ln x WHERE x.pharmacy = k.ship_from_id AND x.ndc = k.ndc
          AND x.inv_date = k.latest_date) AS on_hand,
       weeks_reported
FROM (SELECT pharmacy AS ship_from_id, ndc, max(inv_date) AS latest_date,
             count(DISTINCT inv_date) AS weeks_reported
      FROM ln WHERE pharmacy IS NOT NULL AND inv_date IS NOT NULL GROUP BY 1, 2) k
"""


def bottles_sold_forecast(spark: SparkSession, base_dir: str, half_life_months: float = 6.0) -> DataFrame:
    """Next-month bottles sold per pharmacy from its whole history, recent months weighing most."""
    return I.sold_forecast(_lines(spark, base_dir), half_life_months)


def stale_inventory_sites(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                          max_age_days: int = 35) -> DataFrame:
    """Pharmacy sites whose latest inventory report is older than ``max_age_days`` at ``as_of``.

    A reporting-quality check: sites that stopped sending weekly files would
    otherwise just drop out of the report's months.
    """
    lines = _lines(spark, base_dir).filter(F.col("pharmacy").isNotNull() & F.col("inv_date").isNotNull())
    per_site = lines.groupBy(F.col("pharmacy").alias("ship_from_id")).agg(
        F.max("inv_date").alias("last_report_date"), F.countDistinct("inv_date").alias("reports"),
        F.countDistinct("ndc").alias("products"))
    age = F.datediff(F.lit(as_of), F.col("last_report_date"))
    return per_site.where(age > max_age_days).select(
        "ship_from_id", "last_report_date", "reports", "products", age.cast("int").alias("days_since_report"))


STALE_INVENTORY_SITES_SQL = """
SELECT ship_from_id, max(TRY_CAST(inv_from_date AS DATE)) AS last_report_date,
       count(DISTINCT TRY_CAST(inv_from_date AS DATE)) AS reports, count(DISTINCT ndc) AS products,
       CAST(DATE '2026-12-31' - max(TRY_CAST(inv_from_date AS DATE)) AS INTEGER) AS days_since_report
FROM sp_inventory
WHERE ship_from_id IS NOT NULL AND TRY_CAST(inv_from_date AS DATE) IS NOT NULL
GROUP BY ship_from_id
HAVING DATE '2026-12-31' - max(TRY_CAST(inv_from_date AS DATE)) > 35
"""
