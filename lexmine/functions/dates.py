"""Date expressions on UTC wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(F.to_date(timestamp), "week")
