"""Surrogate keys for dimension versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a null key part, so that null and empty parts hash apart.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``-``.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` plus the shortest exact
    fraction of a second, in the session time zone (UTC for every job here),
    so the same version always gets the same key.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
