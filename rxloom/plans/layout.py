"""Donut layouts of each pharmacy's status mix over ``status_archive``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.codes import norm_code
from rxloom.operators import layout as L
from rxloom.sources.tables import read_table

GROUP = ["group_pharmacy"]


def status_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts per (pharmacy as sent, trimmed and upper-cased; status code).

    Codes: 3 shipped; 2 pending or approved; 1 denied, cancelled or discontinued; 0 otherwise.
    """
    s = read_table(spark, base_dir, "status_archive")
    st = norm_code("rx_status")
    code = (F.when(st == "SHIPPED", 3).when(st.isin("PENDING", "APPROVED"), 2)
            .when(st.isin("DENIED", "CANCELLED", "DISCONTINUED"), 1).otherwise(0))
    return (s.groupBy(norm_code("spid").alias("group_pharmacy"), code.alias("code"))
            .agg(F.count(F.lit(1)).alias("value")))


def slice_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status code's share of its pharmacy's records, in degrees, with its colour."""
    sh = L.slice_shares(status_slices(spark, base_dir), GROUP)
    return sh.select("group_pharmacy", F.col("code").cast("int"), "value", L.tidy(F.col("degrees")).alias("degrees"),
                     L.colour(F.col("code")).alias("colour"))


def slice_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start and end angle of each slice, codes in ascending order."""
    b = L.slice_bounds(L.slice_shares(status_slices(spark, base_dir), GROUP), GROUP)
    return b.select("group_pharmacy", F.col("code").cast("int"), L.tidy(F.col("start_deg")).alias("start_deg"),
                    L.tidy(F.col("end_deg")).alias("end_deg"))


def share_donut(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coloured dot coordinates of one donut per pharmacy (boundary dots get both colours)."""
    b = L.slice_bounds(L.slice_shares(status_slices(spark, base_dir), GROUP), GROUP)
    return L.donut_points(b, GROUP).select("group_pharmacy", "radius", "degrees", "x", "y", "colour")


def donut_exact_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Donut with exact angles and half-open slices: each dot exactly once per pharmacy."""
    b = L.slice_bounds(L.slice_shares(status_slices(spark, base_dir), GROUP), GROUP)
    return L.donut_points(b, GROUP, exact=True).select(
        "group_pharmacy", "radius", F.col("dot").cast("int"), "degrees", "x", "y", "colour")


# ---------------------------------------------------------------- oracle SQL

SLICES_CTE = """
v AS (
  SELECT upper(trim(spid)) AS group_pharmacy,
         CASE WHEN upper(trim(rx_status)) = 'SHIPPED' THEN 3
              WHEN upper(trim(rx_status)) IN ('PENDING', 'APPROVED') THEN 2
              WHEN upper(trim(rx_status)) IN ('DENIED', 'CANCELLED', 'DISCONTINUED') THEN 1 ELSE 0 END AS code,
         count(*) AS value
  FROM status_archive GROUP BY 1, 2),
sh AS (
  SELECT *, CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY group_pharmacy) AS DOUBLE) * 360.0 AS degrees
  FROM v WHERE value > 0),
bd AS (
  SELECT *, coalesce(sum(degrees) OVER (PARTITION BY group_pharmacy ORDER BY code
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS start_deg
  FROM sh),
b AS (SELECT *, start_deg + degrees AS end_deg FROM bd)
"""

COLOUR_SQL = "CASE code WHEN 0 THEN 'Gray' WHEN 1 THEN 'Red' WHEN 2 THEN 'Yellow' WHEN 3 THEN 'Green' END"

SLICE_SHARES_SQL = "WITH" + SLICES_CTE + f"""
SELECT group_pharmacy, CAST(code AS INTEGER) AS code, value, round(degrees, 9) + 0.0 AS degrees,
       {COLOUR_SQL} AS colour
FROM sh
"""

SLICE_BOUNDS_SQL = "WITH" + SLICES_CTE + """
SELECT group_pharmacy, CAST(code AS INTEGER) AS code, round(start_deg, 9) + 0.0 AS start_deg,
       round(end_deg, 9) + 0.0 AS end_deg
FROM b
"""

SHARE_DONUT_SQL = "WITH RECURSIVE" + SLICES_CTE + f""",
pts(radius, k, a) AS (
  SELECT CAST(r AS DOUBLE), 0, CAST(0.0 AS DOUBLE) FROM range(5, 11) t(r)
  UNION ALL
  SELECT radius, k + 1, a + 360.0 / (11.0 * (radius - 1)) FROM pts
  WHERE a + 360.0 / (11.0 * (radius - 1)) <= 360.0)
SELECT b.group_pharmacy, p.radius, round(p.a, 9) + 0.0 AS degrees,
       round(p.radius * cos(p.a * pi() / 180.0), 9) + 0.0 AS x,
       round(p.radius * sin(p.a * pi() / 180.0), 9) + 0.0 AS y,
       {COLOUR_SQL} AS colour
FROM b JOIN pts p ON b.start_deg <= p.a AND p.a <= b.end_deg
"""

DONUT_EXACT_LAYOUT_SQL = "WITH" + SLICES_CTE + f""",
pts AS (
  SELECT CAST(r AS DOUBLE) AS radius, k, CAST(k AS DOUBLE) * 360.0 / (11.0 * (r - 1)) AS a
  FROM range(5, 11) t(r), LATERAL (SELECT * FROM range(0, 11 * (r - 1)) u(k)))
SELECT b.group_pharmacy, p.radius, CAST(p.k AS INTEGER) AS dot, round(p.a, 9) + 0.0 AS degrees,
       round(p.radius * cos(p.a * pi() / 180.0), 9) + 0.0 AS x,
       round(p.radius * sin(p.a * pi() / 180.0), 9) + 0.0 AS y,
       {COLOUR_SQL} AS colour
FROM b JOIN pts p ON b.start_deg <= p.a AND p.a < b.end_deg
"""
