"""Dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, for formatting and for dates."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts)
