"""Pharmacy inventory: daily measures, weeks of supply and the month cross-tab.

The report stays in long form, (concept, pharmacy, month, value), from the
daily aggregate to the last step; one pivot at the very end turns it into the
cross-tab.  The month list is the one value collected to the driver: it fixes
the report's columns and holds at most 24 months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxloom.functions.numbers import int_text, is_numeric_text, weeks_of_supply

# Report concepts in display order.
CONCEPTS = ["Bottles Received", "Week On Hand", "Bottles Sold", "Bottles On Hand", "Total Week On Hand"]

TOTAL = "Total"
VALUE_TYPE = T.DecimalType(38, 6)


def inventory_lines(inv: DataFrame) -> DataFrame:
    """Parsed lines: pharmacy as sent, inventory date, integer quantities."""
    return inv.select(
        F.col("ship_from_id").alias("pharmacy"), "ndc",
        F.try_to_date("inv_from_date", "yyyy-MM-dd").alias("inv_date"),
        int_text("qty_sold").alias("sold"), int_text("qty_on_hand").alias("on_hand"),
        int_text("qty_received").alias("received"))


def daily_measures(lines: DataFrame) -> DataFrame:
    """Integer sums of sold, on hand and received and the line count per (pharmacy, date)."""
    return lines.groupBy("pharmacy", "inv_date").agg(
        F.sum("sold").alias("sold"), F.sum("on_hand").alias("on_hand"),
        F.sum("received").alias("received"), F.count(F.lit(1)).alias("lines"))


def with_weeks_on_hand(daily: DataFrame) -> DataFrame:
    return daily.withColumn("weeks_on_hand", weeks_of_supply("on_hand", "sold"))


def month_label(month_start: str = "month_start"):
    """An apostrophe, the English month abbreviation, '-', two-digit year: 'Jan-26."""
    return F.concat(F.lit("'"), F.date_format(F.col(month_start), "MMM-yy"))


def reporting_months(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Months with data in year(as_of) or the year before, labelled and numbered in date order."""
    years = [as_of.year - 1, as_of.year]
    months = (lines.filter(F.year("inv_date").isin(years))
              .select(F.trunc("inv_date", "month").alias("month_start")).distinct())
    return months.select("month_start", month_label().alias("month_label"),
                         F.row_number().over(Window.orderBy("month_start")).cast("int").alias("position"))


def is_kept_pharmacy(col: str = "pharmacy"):
    """Pharmacies kept in the report: NULL ids stay, ids that read as numbers go."""
    return F.col(col).isNull() | ~is_numeric_text(col)


def _month_sums(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """One grouping-sets aggregation over the daily measures.

    Rows with ``_total`` 0 are (pharmacy, report month) cells, plus one row per
    pharmacy for its data outside the report months (month NULL), so every
    pharmacy is present.  Rows with ``_total`` 1 are per-month totals over all
    pharmacies, with the on-hand and sold sums of the kept, non-NULL
    pharmacies that the corrected ratio needs.
    """
    daily = with_weeks_on_hand(daily_measures(lines)).withColumn(
        "month_start", F.when(F.trunc("inv_date", "month").isin(months), F.trunc("inv_date", "month")))
    kept = F.col("pharmacy").isNotNull() & is_kept_pharmacy()
    return (daily.groupingSets([["pharmacy", "month_start"], ["month_start"]], "pharmacy", "month_start")
            .agg(F.sum("received").cast(VALUE_TYPE).alias("received"),
                 F.sum("weeks_on_hand").cast(VALUE_TYPE).alias("weeks"),
                 F.sum("sold").cast(VALUE_TYPE).alias("sold"),
                 F.sum("on_hand").cast(VALUE_TYPE).alias("on_hand"),
                 F.sum(F.when(kept, F.col("on_hand"))).cast(VALUE_TYPE).alias("kept_on_hand"),
                 F.sum(F.when(kept, F.col("sold"))).cast(VALUE_TYPE).alias("kept_sold"),
                 F.grouping("pharmacy").alias("_total")))


def _cells_from_sums(sums: DataFrame, months: list[dt.date], ratio_total: bool) -> DataFrame:
    """Expand the sums into (concept, pharmacy, month_start, value) for every pharmacy and
    report month; a pharmacy's report months are gathered into one small map (at most
    24 entries), so the month grid needs no join.  With ``ratio_total`` the Total row's
    Total Week On Hand is the kept pharmacies' on hand over sold."""
    entity = F.when(F.col("_total") == 1, F.lit(TOTAL)).otherwise(F.col("pharmacy"))
    twoh = weeks_of_supply("kept_on_hand", "kept_sold") if ratio_total else F.col("weeks")
    values = F.struct(F.col("received").alias("c0"), F.col("weeks").alias("c1"), F.col("sold").alias("c2"),
                      F.col("on_hand").alias("c3"),
                      F.when(F.col("_total") == 1, twoh).otherwise(F.col("weeks")).cast(VALUE_TYPE).alias("c4"))
    gathered = (sums.filter((F.col("_total") == 0) | F.col("month_start").isNotNull())
                .groupBy(entity.alias("pharmacy"), F.col("_total"))
                .agg(F.map_from_entries(F.collect_list(F.when(F.col("month_start").isNotNull(),
                                                              F.struct("month_start", values)))).alias("_m")))
    grid = gathered.select("pharmacy", "_total", "_m", F.explode(F.array(*[F.lit(m) for m in months])).alias("month_start"))
    cell = F.element_at(F.col("_m"), F.col("month_start"))
    return grid.select("pharmacy", "month_start", F.explode(F.array(
        *[F.struct(F.lit(c).alias("concept"), cell[f"c{i}"].alias("value")) for i, c in enumerate(CONCEPTS)]
    )).alias("_c")).select("_c.concept", "pharmacy", "month_start", F.col("_c.value").cast(VALUE_TYPE).alias("value"))


def month_cells(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Report cells (concept, pharmacy, month_start, value) for every pharmacy, plus Total rows.

    Daily values are summed per month; a pharmacy without data in a month gets
    NULL.  ``months`` is the collected report month list (at most 24 values).
    """
    return _cells_from_sums(_month_sums(lines, months), months, ratio_total=False)


def total_ratio(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Per report month: on hand and sold summed over kept, non-NULL pharmacies, and their
    weeks of supply."""
    sums = _month_sums(lines, months).filter((F.col("_total") == 1) & F.col("month_start").isNotNull())
    return sums.select("month_start", F.col("kept_on_hand").alias("on_hand"), F.col("kept_sold").alias("sold"),
                       weeks_of_supply("kept_on_hand", "kept_sold").alias("ratio"))


def report_long(lines: DataFrame, months: list[dt.date]) -> DataFrame:
    """Final report cells: numeric ids dropped, Total's Total Week On Hand recomputed as a ratio."""
    cells = _cells_from_sums(_month_sums(lines, months), months, ratio_total=True)
    kept = cells.filter((F.col("pharmacy") == TOTAL) | is_kept_pharmacy())
    return kept.select("concept", "pharmacy", month_label().alias("month_label"), "month_start", "value")


def report_crosstab(long: DataFrame, months: list[dt.date]) -> DataFrame:
    """One row per (concept, pharmacy), one column per month label; concepts in display
    order, pharmacies by id within a concept and Total last."""
    labels = [("'" + m.strftime("%b-%y")) for m in months]
    rank = F.create_map(*[x for i, c in enumerate(CONCEPTS) for x in (F.lit(c), F.lit(i))])
    wide = long.groupBy("concept", "pharmacy").pivot("month_label", labels).agg(F.first("value"))
    return (wide.withColumn("_rank", F.element_at(rank, F.col("concept")))
            .withColumn("_total", F.coalesce((F.col("pharmacy") == TOTAL).cast("int"), F.lit(0)))
            .orderBy("_rank", "_total", F.col("pharmacy").asc_nulls_first())
            .drop("_rank", "_total"))


def latest_stock_position(lines: DataFrame) -> DataFrame:
    """Per (site, product): latest report date, on hand that date and the number of weeks reported."""
    per_day = (lines.filter(F.col("pharmacy").isNotNull() & F.col("inv_date").isNotNull())
               .groupBy("pharmacy", "ndc", "inv_date").agg(F.sum("on_hand").alias("on_hand")))
    last = F.max(F.struct("inv_date", "on_hand"))
    return per_day.groupBy(F.col("pharmacy").alias("ship_from_id"), "ndc").agg(
        last["inv_date"].alias("latest_date"), last["on_hand"].alias("on_hand"),
        F.count(F.lit(1)).alias("weeks_reported"))


def monthly_sold(lines: DataFrame) -> DataFrame:
    """Bottles sold per (pharmacy, month), NULL-quantity lines ignored."""
    return (lines.filter(F.col("inv_date").isNotNull())
            .groupBy("pharmacy", F.trunc("inv_date", "month").alias("month_start"))
            .agg(F.sum("sold").alias("sold")))


def sold_forecast(lines: DataFrame, half_life_months: float = 6.0, min_t: float = 2.0) -> DataFrame:
    """Next-month bottles sold per pharmacy from its monthly history.

    All months of a pharmacy are fitted with sold = a + b * t (t in months),
    each weighing half as much as one ``half_life_months`` later.  The trend is
    used only when it is significant (|b| > ``min_t`` standard errors);
    otherwise the forecast is the weighted mean, which a noisy history predicts
    better than an extrapolated line.  Floored at zero.  Everything comes from
    grouped weighted sums of t, y, t*y, t*t and y*y per pharmacy.
    """
    m = monthly_sold(lines).filter(F.col("sold").isNotNull())
    last = m.groupBy(F.col("pharmacy").alias("_p")).agg(F.max("month_start").alias("last_month"))
    m = m.join(last, m["pharmacy"].eqNullSafe(last["_p"])).drop("_p")
    m = m.withColumn("t", F.months_between("month_start", "last_month").cast("double"))
    m = m.withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life_months))
    y, w = F.col("sold").cast("double"), F.col("w")
    agg = m.groupBy("pharmacy", "last_month").agg(
        F.count(F.lit(1)).alias("months_used"), F.sum(w).alias("sw"), F.sum(w * w).alias("sww"),
        F.sum(w * F.col("t")).alias("st"), F.sum(w * y).alias("sy"),
        F.sum(w * F.col("t") * y).alias("sty"), F.sum(w * F.col("t") * F.col("t")).alias("stt"),
        F.sum(w * y * y).alias("syy"), F.max(F.when(F.col("t") == 0, y)).alias("last_month_sold"))
    n = F.col("sw")
    months = n * n / F.col("sww")  # as many equally weighted months tell as much
    sxx = F.col("stt") - F.col("st") * F.col("st") / n
    sxy = F.col("sty") - F.col("st") * F.col("sy") / n
    syy = F.col("syy") - F.col("sy") * F.col("sy") / n
    slope = F.when(sxx > 0, sxy / sxx).otherwise(F.lit(0.0))
    sse = F.greatest(syy - slope * sxy, F.lit(0.0))
    se = F.when((months > 2) & (sxx > 0), F.sqrt(sse / (months - 2) / sxx))
    mean = F.col("sy") / n
    trend_next = mean + slope * (F.lit(1.0) - F.col("st") / n)
    significant = se.isNotNull() & (F.abs(slope) > F.lit(min_t) * se)
    return agg.select(
        "pharmacy", F.add_months("last_month", 1).alias("forecast_month"), "months_used",
        F.col("last_month_sold").cast("bigint").alias("last_month_sold"),
        F.round(mean, 4).alias("mean_sold"), F.round(slope, 4).alias("trend_per_month"),
        F.coalesce(significant, F.lit(False)).alias("trend_used"),
        F.round(F.greatest(F.when(significant, trend_next).otherwise(mean), F.lit(0.0)), 2).alias("forecast_sold"))
