"""Content fingerprints of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_string(cols: Sequence[str], separator: str = "") -> Column:
    """Payload columns concatenated in order, NULL read as empty, upper-cased.

    Letter case and NULL versus '' therefore do not change the content.  With
    the default empty separator, shifted boundaries ('ab','c' / 'a','bc') also
    compare equal; pass a separator to tell them apart.
    """
    return F.upper(F.concat_ws(separator, *[F.col(c) for c in cols]))


def row_fingerprint(cols: Sequence[str], separator: str = "") -> Column:
    """Lower-case hex SHA-256 of :func:`content_string` (UTF-8 bytes)."""
    return F.sha2(content_string(cols, separator), 256)


def row_digest(cols: Sequence[str], separator: str = "") -> Column:
    """The same SHA-256 as :func:`row_fingerprint`, as 32 raw bytes.

    Half the size of the hex text, so grouping and joining on contents moves
    less data; :func:`digest_hex` turns it back into the lower-case hex form.
    """
    return F.unhex(row_fingerprint(cols, separator))


def digest_hex(col: Column | str) -> Column:
    """Lower-case hex text of a binary digest."""
    return F.lower(F.hex(F.col(col) if isinstance(col, str) else col))
