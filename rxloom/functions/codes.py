"""Pharmacy codes, status names and wildcard classification as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the specialty pharmacies in the status feed.  DIP was
# folded into OPT, so both codes share one label.
PHARMACY_LABELS: dict[str, str] = {
    "BLG": "Biologics",
    "USB": "US Bioservices",
    "DIP": "Optum/Diplomat",
    "MSP": "McKesson",
    "TWT": "Hub Services",
    "AVL": "Avella",
    "OPT": "Optum/Diplomat",
    "CVS": "CVS",
}

# Pharmacy codes folded into another code before any grouping.
PHARMACY_ALIASES: dict[str, str] = {"DIP": "OPT"}

# The hub pharmacy: its transfers only hand a patient on and are not real moves.
HUB_PHARMACY = "TWT"


def norm_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code: 'Dip', 'DIP ' and 'DIP' compare equal."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def canonical_pharmacy(col: Column | str, aliases: Mapping[str, str] = PHARMACY_ALIASES) -> Column:
    """Normalised pharmacy code with aliases folded in (DIP is read as OPT)."""
    code = norm_code(col)
    out = code
    for src, dst in aliases.items():
        out = F.when(code == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def lookup_label(col: Column | str, labels: Mapping[str, str] = PHARMACY_LABELS,
                 default: str = "Other") -> Column:
    """Label of a normalised code from a small map, ``default`` when unknown."""
    code = norm_code(col)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.element_at(mapping, code), F.lit(default))


def status_is(col: Column | str, *names: str) -> Column:
    """Case-insensitive, trimmed membership test of a status or substatus."""
    return norm_code(col).isin([n.upper() for n in names])


def classify_by_pattern(col: Column | str, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """First rule whose SQL wildcard pattern matches (case-insensitive) gives the label; else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(None).cast("string")
    for label, patterns in reversed(list(rules)):
        cond = None
        for p in patterns:
            m = c.ilike(p)
            cond = m if cond is None else (cond | m)
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


# Confidence of an indication split by how its methodology was matched,
# first matching rule wins.
SPLIT_CONFIDENCE_RULES: list[tuple[str, list[str]]] = [
    ("High", ["%RX%MATCH%OUTLET%", "%MATCH%ORG%"]),
    ("Medium", ["%RX%MATCH%AFF%HCP%", "%RX%MATCH%AFF%PARENT%"]),
    ("Low", ["%GEOGRAPHIC%"]),
]
