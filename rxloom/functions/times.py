"""Dates of the feeds' zone-less arrival times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_date(col: Column | str) -> Column:
    """Calendar date of a zone-less arrival time as written in the feed.

    The feeds carry wall-clock times without a zone; read as timestamps they
    are instants at UTC.  Shifting back from the session zone gives the written
    date whatever ``spark.sql.session.timeZone`` is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
