"""Deterministic ids for rows created by requests.

A new row's id is derived from the request that creates it (and the line
position), formatted like a UUID whose version digit is ``8`` (the version
for custom ids). Rerunning a batch therefore produces the same ids, which is
how a rerun recognises requests it has already applied, and only stored ids
with that version digit can ever equal a derived one, so the check that a
new id is unused reads one column and shuffles almost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_DIGIT = "8"


def derived_id(kind: str, *parts: Column | str) -> Column:
    """UUID-shaped id from the md5 of ``kind`` and the given parts."""
    cols = [F.lit(kind)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit(VERSION_DIGIT), F.substring(h, 14, 3)),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def may_be_derived(col: Column) -> Column:
    """False for every id that no ``derived_id`` can produce."""
    return F.substring(col, 15, 1) == F.lit(VERSION_DIGIT)
