"""Dates as sales files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_day(date: Column) -> Column:
    """The day of a raw sale date, written yyyyMMddT000000 or yyyy-MM-dd; null for any other text."""
    return F.when(date.rlike("^[0-9]{8}T000000$"), F.try_to_date(F.substring(date, 1, 8), "yyyyMMdd")).when(
        date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd")
    )
