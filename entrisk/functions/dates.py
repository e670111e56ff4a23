"""Date parsing and day arithmetic on columns.

Text dates parse strictly: only the listed layouts give a value, anything else
(relative text such as '3天前', slashes, impossible dates) gives NULL. Elapsed
days are floored, so 23:00 to 01:00 the next day is 0 days and the reverse -1;
``datediff`` (midnights crossed) and ``timestampdiff(DAY)`` (truncation towards
zero) would both be wrong for values with a time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (midnight) to timestamp_ntz, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_OR_DATETIME), c.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' to date, else NULL (text without '-' included)."""
    c = _col(c)
    return F.when(c.rlike(DATE_ONLY), c.try_cast("date"))


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored; NULL if either is NULL."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def age_days(date: Column | str, as_of: str) -> Column:
    """Floored days from a date (midnight) to the fixed instant ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return floor_days(_col(date).cast("timestamp_ntz"), as_of_ts)


def packed_year(c: Column | str) -> Column:
    """Year of a packed yyyyMMddHHmmss number: integer division by 10^10.

    A value packed as yyyyMMdd gives 0, as plain division would.
    """
    return (_col(c) / F.lit(10_000_000_000)).cast("long")
