"""Share-of-total layouts: slice angles and dot coordinates that draw a donut chart.

Works on any (group, code, value) table: one donut per group.  A group has at
most one slice per code, so its slice bounds travel as a small array; the ring
dots are generated per group by Spark expressions and matched against that
array in place, so the layout needs no join and no shuffle beyond the value
aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Colour of each slice code.
COLOURS: dict[int, str] = {0: "Gray", 1: "Red", 2: "Yellow", 3: "Green"}

# Ring radii of the donut and the dot density: ring r holds 11 (r - 1) steps.
RINGS = (5, 10)
DENSITY = 11

# Decimal places kept in published angles and coordinates.
PLACES = 9


def colour(code: Column, colours: Mapping[int, str] = COLOURS) -> Column:
    m = F.create_map(*[x for k, v in colours.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, code)


def tidy(c: Column) -> Column:
    """Rounded to PLACES decimals, with negative zero turned into zero."""
    return F.round(c, PLACES) + F.lit(0.0)


def slice_shares(values: DataFrame, group: Sequence[str], code: str = "code",
                 value: str = "value") -> DataFrame:
    """Each code's share of its group total in degrees of a circle (values > 0 only)."""
    total = F.sum(value).over(Window.partitionBy(*group))
    return (values.filter(F.col(value) > 0)
            .withColumn("degrees", F.col(value).cast("double") / total.cast("double") * F.lit(360.0)))


def slice_bounds(shares: DataFrame, group: Sequence[str], code: str = "code") -> DataFrame:
    """start_deg: sum of the degrees of the group's smaller codes (0 if none); end_deg = start + own."""
    before = Window.partitionBy(*group).orderBy(code).rowsBetween(Window.unboundedPreceding, -1)
    return (shares.withColumn("start_deg", F.coalesce(F.sum("degrees").over(before), F.lit(0.0)))
            .withColumn("end_deg", F.col("start_deg") + F.col("degrees")))


def ring_dots(exact: bool = False, rings: tuple[int, int] = RINGS, density: int = DENSITY) -> Column:
    """Array of (radius, dot, degrees) structs for every ring.

    By default angles accumulate by repeated IEEE double addition of
    360 / (density (r - 1)) from 0 while they stay <= 360, which can add a
    closing dot at 360; ``exact=True`` places dot k at k x 360 / (density (r - 1)).
    """
    per_ring = []
    for r in range(rings[0], rings[1] + 1):
        steps = density * (r - 1)
        step = F.lit(360.0) / F.lit(float(steps))
        if exact:
            angles = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)),
                                 lambda k: k.cast("double") * F.lit(360.0) / F.lit(float(steps)))
        else:
            acc = F.aggregate(F.sequence(F.lit(1), F.lit(steps + 1)), F.array(F.lit(0.0)),
                              lambda a, _: F.concat(a, F.array(F.element_at(a, -1) + step)))
            angles = F.filter(acc, lambda a: a <= F.lit(360.0))
        per_ring.append(F.transform(angles, lambda a, i: F.struct(
            F.lit(float(r)).alias("radius"), i.alias("dot"), a.alias("degrees"))))
    return F.flatten(F.array(*per_ring))


def donut_points(bounds: DataFrame, group: Sequence[str], code: str = "code", exact: bool = False,
                 colours: Mapping[int, str] = COLOURS, rings: tuple[int, int] = RINGS,
                 density: int = DENSITY) -> DataFrame:
    """Dots of each group's donut with the colour of the slice containing them.

    Default bounds are inclusive at both ends, so a dot on a boundary appears
    once per slice; ``exact=True`` uses half-open slices and exact angles.
    ``rings`` is the (inner, outer) radius range and ``density`` the dots per
    unit of radius on each ring.
    """
    per_group = bounds.groupBy(*group).agg(F.collect_list(F.struct(
        F.col(code).alias("code"), F.col("start_deg").alias("s"), F.col("end_deg").alias("e"))).alias("_b"))
    dots = per_group.select(*group, "_b", F.explode(ring_dots(exact, rings, density)).alias("_d"))
    a = F.col("_d.degrees")
    if exact:
        hits = F.filter("_b", lambda b: (b["s"] <= a) & (a < b["e"]))
    else:
        hits = F.filter("_b", lambda b: (b["s"] <= a) & (a <= b["e"]))
    out = dots.select(*group, "_d", F.explode(hits).alias("_s"))
    rad = F.col("_d.degrees") * F.lit(math.pi) / F.lit(180.0)
    return out.select(
        *group, F.col("_d.radius").alias("radius"), F.col("_d.dot").alias("dot"),
        tidy(F.col("_d.degrees")).alias("degrees"),
        tidy(F.col("_d.radius") * F.cos(rad)).alias("x"), tidy(F.col("_d.radius") * F.sin(rad)).alias("y"),
        colour(F.col("_s.code"), colours).alias("colour"))
