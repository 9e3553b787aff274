"""US holiday rules evaluated on a date alone, as Column expressions.

Every rule is arithmetic on the date itself (weekday, day of month, the date a
week later), so results never depend on which other dates a table holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MON, TUE, WED, THU, FRI, SAT, SUN = range(7)      # Spark's weekday(): Monday = 0


@dataclass(frozen=True)
class HolidayRule:
    """One holiday rule.

    kind ``fixed``: ``month``/``day``; ``sunday_to_monday`` and
    ``saturday_to_friday`` move a weekend date to the adjacent weekday, and only
    the moved-to date is flagged.  kind ``nth``: the ``n``-th ``weekday`` of
    ``month``.  kind ``last``: the last ``weekday`` of ``month``.
    ``since_year`` and ``every_4_remainder`` limit the years the rule applies in.
    """

    name: str
    kind: str
    month: int
    day: int = 0
    weekday: int = 0
    n: int = 0
    sunday_to_monday: bool = False
    saturday_to_friday: bool = False
    since_year: int | None = None
    every_4_remainder: int | None = None


# The twelve US holiday rules of the business calendar, in the order applied;
# when two rules match one date, the later one names it.
US_HOLIDAY_RULES: list[HolidayRule] = [
    HolidayRule("New Year's Day", "fixed", 1, day=1),
    HolidayRule("Martin Luther King's Day", "nth", 1, weekday=MON, n=3),
    HolidayRule("Inauguration Day", "fixed", 1, day=20, sunday_to_monday=True, every_4_remainder=1),
    HolidayRule("Presidents' Day", "nth", 2, weekday=MON, n=3),
    HolidayRule("Memorial Day", "last", 5, weekday=MON),
    HolidayRule("Emancipation Day", "fixed", 6, day=19, sunday_to_monday=True, since_year=2021),
    HolidayRule("Independence Day", "fixed", 7, day=4, sunday_to_monday=True),
    HolidayRule("Labor Day", "nth", 9, weekday=MON, n=1),
    HolidayRule("Columbus Day", "nth", 10, weekday=MON, n=2),
    HolidayRule("Veterans Day", "fixed", 11, day=11, sunday_to_monday=True, saturday_to_friday=True),
    HolidayRule("Thanksgiving Day", "nth", 11, weekday=THU, n=4),
    HolidayRule("Christmas Day", "fixed", 12, day=25),
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_weekday(d: Column | str) -> Column:
    """1 Monday to Friday, 0 Saturday and Sunday."""
    return (F.weekday(_c(d)) < 5).cast("int")


def weekday_ordinal(d: Column | str) -> Column:
    """Which occurrence of its weekday in the month a date is: days 1-7 give 1, 8-14 give 2, ..."""
    return (F.floor((F.dayofmonth(_c(d)) - 1) / 7) + 1).cast("int")


def is_last_weekday_of_month(d: Column | str) -> Column:
    """1 when the same weekday a week later falls in the next month."""
    c = _c(d)
    return (F.month(F.date_add(c, 7)) != F.month(c)).cast("int")


def _on(d: Column, month: int, day: int) -> Column:
    return (F.month(d) == month) & (F.dayofmonth(d) == day)


def _year_ok(rule: HolidayRule, d: Column) -> Column:
    ok = F.lit(True)
    if rule.since_year is not None:
        ok = ok & (F.year(d) >= rule.since_year)
    if rule.every_4_remainder is not None:
        ok = ok & (F.pmod(F.year(d), F.lit(4)) == rule.every_4_remainder)
    return ok


def rule_matches(rule: HolidayRule, d: Column | str) -> Column:
    """True when date ``d`` is the (observed) day of ``rule``."""
    c = _c(d)
    wd = F.weekday(c)
    if rule.kind == "nth":
        return (F.month(c) == rule.month) & (wd == rule.weekday) & (weekday_ordinal(c) == rule.n)
    if rule.kind == "last":
        return ((F.month(c) == rule.month) & (wd == rule.weekday)
                & (F.month(F.date_add(c, 7)) != F.month(c)))
    # fixed date, possibly moved off a weekend; the year limit follows the actual holiday date
    stays = _on(c, rule.month, rule.day) & _year_ok(rule, c)
    if rule.sunday_to_monday:
        stays = stays & (wd != SUN)
    if rule.saturday_to_friday:
        stays = stays & (wd != SAT)
    out = stays
    if rule.sunday_to_monday:
        prev = F.date_sub(c, 1)
        out = out | ((wd == MON) & _on(prev, rule.month, rule.day) & _year_ok(rule, prev))
    if rule.saturday_to_friday:
        nxt = F.date_add(c, 1)
        out = out | ((wd == FRI) & _on(nxt, rule.month, rule.day) & _year_ok(rule, nxt))
    return out


def holiday_name(d: Column | str, rules: list[HolidayRule] = US_HOLIDAY_RULES) -> Column:
    """Name of the last rule matching ``d``, NULL when none does."""
    out = F.lit(None).cast("string")
    for rule in rules:
        out = F.when(rule_matches(rule, d), F.lit(rule.name)).otherwise(out)
    return out


def holiday_flag(d: Column | str, rules: list[HolidayRule] = US_HOLIDAY_RULES) -> Column:
    return F.when(holiday_name(d, rules).isNotNull(), 1).otherwise(0)


def business_day_flag(d: Column | str, rules: list[HolidayRule] = US_HOLIDAY_RULES) -> Column:
    """1 on weekdays that are not holidays, else 0."""
    return F.when((is_weekday(d) == 1) & holiday_name(d, rules).isNull(), 1).otherwise(0)
