"""Join-key normalisation: padded product keys, 11-digit drug codes, outlet crosswalk keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pad_width(df: DataFrame, col: str) -> Column:
    """The longest value of ``df[col]``, trailing spaces ignored, as a scalar subquery."""
    return df.select(F.max(F.length(F.rtrim(F.col(col))))).scalar()


def pad_key(col: Column | str, width: Column | int) -> Column:
    """Left-pad with '0' to ``width``; NULL when the key is already longer.

    Keys that differ only in leading zeros then compare equal.
    """
    c = _c(col)
    w = F.lit(width) if isinstance(width, int) else width
    return F.when(F.length(c) <= w, F.lpad(c, w, "0"))


def ndc11(col: Column | str) -> Column:
    """Drug code without hyphens, zero-padded on the left, last 11 characters kept."""
    return F.right(F.concat(F.lit("0" * 10), F.regexp_replace(_c(col), "-", "")), F.lit(11))


def outlet_crosswalk_key(outlet: Column | str, sub_number: Column | str) -> Column:
    """Crosswalk id of a legacy outlet: 'NS' sub-numbers are appended as '^I' + sub-number."""
    o, s = _c(outlet), _c(sub_number)
    return F.when(s.ilike("NS%"), F.concat(o, F.lit("^I"), s)).otherwise(o)
