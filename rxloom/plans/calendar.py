"""Business calendar jobs over the date dimension.

Holiday and weekday flags are pure projections of each date, so the calendar
needs no shuffle; only the per-month counts and running business-day numbers
group or window by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.functions import calendar as C
from rxloom.plans.patients import HOLIDAY_NAME_SQL
from rxloom.sources.sinks import run_refresh
from rxloom.sources.tables import read_table


def _dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "date_dim")


def apply_holidays(dates: DataFrame, date_col: str = "date_value",
                   rules: list[C.HolidayRule] = C.US_HOLIDAY_RULES) -> DataFrame:
    """Input columns plus holiday (0/1), business_day (0/1) and holiday_name."""
    name = C.holiday_name(date_col, rules)
    return (dates.withColumn("holiday_name", name)
            .withColumn("holiday", F.when(F.col("holiday_name").isNotNull(), 1).otherwise(0))
            .withColumn("business_day", F.when((C.is_weekday(date_col) == 1)
                                               & F.col("holiday_name").isNull(), 1).otherwise(0))
            .select(*dates.columns, "holiday", "business_day", "holiday_name"))


def business_calendar(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Full refresh of the calendar table: date dimension plus holiday and business-day flags."""
    return run_refresh(spark, "business_calendar",
                       lambda: apply_holidays(_dates(spark, base_dir)), table_dir)


def weekday_ordinals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday flag, weekday occurrence within the month and last-occurrence flag per date."""
    return _dates(spark, base_dir).select(
        "date_key", "date_value", C.is_weekday("date_value").alias("is_weekday"),
        C.weekday_ordinal("date_value").alias("weekday_ordinal"),
        C.is_last_weekday_of_month("date_value").alias("is_last_of_month"))


def holiday_rule_matches(spark: SparkSession, base_dir: str,
                         rules: list[C.HolidayRule] = C.US_HOLIDAY_RULES) -> DataFrame:
    """Every (date, rule) pair where the rule flags the date.

    Each date carries an array of its matching rule numbers, exploded in place:
    no join against a rule table is needed.
    """
    matches = F.filter(F.array(*[F.when(C.rule_matches(r, "date_value"), F.lit(i + 1))
                                 for i, r in enumerate(rules)]), lambda x: x.isNotNull())
    names = F.array(*[F.lit(r.name) for r in rules])
    return (_dates(spark, base_dir).select("date_key", "date_value", F.explode(matches).alias("rule_no"))
            .select("date_key", "date_value", F.col("rule_no").cast("int"),
                    F.element_at(names, F.col("rule_no")).alias("holiday_name")))


def business_days_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, weekend days, holidays and business days per month of the date dimension."""
    cal = apply_holidays(_dates(spark, base_dir))
    return (cal.groupBy(F.trunc("date_value", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum(1 - C.is_weekday("date_value")).cast("bigint").alias("weekend_days"),
                 F.sum("holiday").cast("bigint").alias("holidays"),
                 F.sum("business_day").cast("bigint").alias("business_days")))


def business_day_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business-day number within the month and the next business day after each date.

    Both are windows partitioned by month.  A date whose month has no later
    business day takes the first business day of the nearest later month that
    has one, looked up from a one-row-per-month summary.
    """
    cal = apply_holidays(_dates(spark, base_dir)).withColumn(
        "month_start", F.trunc("date_value", "month"))
    running = Window.partitionBy("month_start").orderBy("date_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("month_start").orderBy("date_value").rowsBetween(1, Window.unboundedFollowing)
    bd_date = F.when(F.col("business_day") == 1, F.col("date_value"))
    cal = (cal.withColumn("business_day_of_month", F.sum("business_day").over(running).cast("int"))
           .withColumn("_next_in_month", F.min(bd_date).over(after)))
    months = cal.groupBy("month_start").agg(F.min(bd_date).alias("_first_bd"))
    later = Window.orderBy("month_start").rowsBetween(1, Window.unboundedFollowing)
    months = months.select(F.col("month_start").alias("_m"),
                           F.min("_first_bd").over(later).alias("_next_month_bd"))
    out = cal.join(F.broadcast(months), cal["month_start"] == months["_m"], "left")
    return out.select("date_key", "date_value", "business_day_of_month",
                      F.coalesce("_next_in_month", "_next_month_bd").alias("next_business_day"))


# ---------------------------------------------------------------- oracle SQL

CALENDAR_CTE = """
cal AS (
  SELECT *, CASE WHEN holiday_name IS NULL THEN 0 ELSE 1 END AS holiday,
         CASE WHEN holiday_name IS NULL AND isodow(d) <= 5 THEN 1 ELSE 0 END AS business_day
  FROM (SELECT date_dim.*, date_value AS d, """ + HOLIDAY_NAME_SQL + """ AS holiday_name FROM date_dim))
"""

BUSINESS_CALENDAR_SQL = "WITH" + CALENDAR_CTE + """
SELECT date_key, date_value, month_date_value, day_of_week_desc, year_num, month_num, month_desc,
       day_of_month, quarter_num, holiday, business_day, holiday_name
FROM cal
"""

WEEKDAY_ORDINALS_SQL = """
SELECT date_key, date_value, CASE WHEN isodow(date_value) <= 5 THEN 1 ELSE 0 END AS is_weekday,
       CAST((day(date_value) + 6) // 7 AS INTEGER) AS weekday_ordinal,
       CASE WHEN month(date_value + 7) <> month(date_value) THEN 1 ELSE 0 END AS is_last_of_month
FROM date_dim
"""

# One CASE per rule, evaluated independently (not first-match), to list all matches.
HOLIDAY_RULE_MATCHES_SQL = """
WITH r AS (
  SELECT date_key, date_value, date_value AS d FROM date_dim),
m AS (
  SELECT date_key, date_value, 1 AS rule_no, 'New Year''s Day' AS holiday_name FROM r
   WHERE month(d) = 1 AND day(d) = 1
  UNION ALL SELECT date_key, date_value, 2, 'Martin Luther King''s Day' FROM r
   WHERE month(d) = 1 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21
  UNION ALL SELECT date_key, date_value, 3, 'Inauguration Day' FROM r
   WHERE year(d) % 4 = 1 AND ((month(d) = 1 AND day(d) = 20 AND isodow(d) <> 7)
      OR (isodow(d) = 1 AND month(d - 1) = 1 AND day(d - 1) = 20))
  UNION ALL SELECT date_key, date_value, 4, 'Presidents'' Day' FROM r
   WHERE month(d) = 2 AND isodow(d) = 1 AND day(d) BETWEEN 15 AND 21
  UNION ALL SELECT date_key, date_value, 5, 'Memorial Day' FROM r
   WHERE month(d) = 5 AND isodow(d) = 1 AND month(d + 7) = 6
  UNION ALL SELECT date_key, date_value, 6, 'Emancipation Day' FROM r
   WHERE year(d) >= 2021 AND ((month(d) = 6 AND day(d) = 19 AND isodow(d) <> 7)
      OR (isodow(d) = 1 AND month(d - 1) = 6 AND day(d - 1) = 19))
  UNION ALL SELECT date_key, date_value, 7, 'Independence Day' FROM r
   WHERE (month(d) = 7 AND day(d) = 4 AND isodow(d) <> 7) OR (isodow(d) = 1 AND month(d - 1) = 7 AND day(d - 1) = 4)
  UNION ALL SELECT date_key, date_value, 8, 'Labor Day' FROM r
   WHERE month(d) = 9 AND isodow(d) = 1 AND day(d) <= 7
  UNION ALL SELECT date_key, date_value, 9, 'Columbus Day' FROM r
   WHERE month(d) = 10 AND isodow(d) = 1 AND day(d) BETWEEN 8 AND 14
  UNION ALL SELECT date_key, date_value, 10, 'Veterans Day' FROM r
   WHERE (month(d) = 11 AND day(d) = 11 AND isodow(d) NOT IN (6, 7))
      OR (isodow(d) = 1 AND month(d - 1) = 11 AND day(d - 1) = 11)
      OR (isodow(d) = 5 AND month(d + 1) = 11 AND day(d + 1) = 11)
  UNION ALL SELECT date_key, date_value, 11, 'Thanksgiving Day' FROM r
   WHERE month(d) = 11 AND isodow(d) = 4 AND day(d) BETWEEN 22 AND 28
  UNION ALL SELECT date_key, date_value, 12, 'Christmas Day' FROM r
   WHERE month(d) = 12 AND day(d) = 25)
SELECT date_key, date_value, rule_no, holiday_name FROM m
"""

BUSINESS_DAYS_PER_MONTH_SQL = "WITH" + CALENDAR_CTE + """
SELECT CAST(date_trunc('month', date_value) AS DATE) AS month_start, count(*) AS days,
       CAST(sum(CASE WHEN isodow(date_value) >= 6 THEN 1 ELSE 0 END) AS BIGINT) AS weekend_days,
       CAST(sum(holiday) AS BIGINT) AS holidays, CAST(sum(business_day) AS BIGINT) AS business_days
FROM cal GROUP BY 1
"""

BUSINESS_DAY_INDEX_SQL = "WITH" + CALENDAR_CTE + """
SELECT c.date_key, c.date_value,
       CAST((SELECT count(*) FROM cal x WHERE x.business_day = 1
               AND date_trunc('month', x.date_value) = date_trunc('month', c.date_value)
               AND x.date_value <= c.date_value) AS INTEGER) AS business_day_of_month,
       (SELECT min(x.date_value) FROM cal x WHERE x.business_day = 1 AND x.date_value > c.date_value)
         AS next_business_day
FROM cal c
"""
