"""Daily electricity prices from flattened price payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.timekeys import utc_day

# The historical backfill covered these years; the old cut stopped each month on
# day 27 at 07:34:17 UTC.
BACKFILL_YEARS = (2015, 2017)
OLD_CUT_DAY = 27
OLD_CUT_TIME = "07:34:17"


def daily_price(payloads: DataFrame) -> DataFrame:
    """Mean non-null price per UTC day and zone, and the number of values."""
    return (payloads.groupBy(utc_day(F.col("ts")).alias("day"), "geo_name")
            .agg(F.avg("value").alias("price"), F.count("value").alias("n_values")))


def price_backfill(payloads: DataFrame, years: tuple[int, int] = BACKFILL_YEARS,
                   full_months: bool = True) -> DataFrame:
    """Daily prices of the backfill years; ``full_months=False`` keeps the old monthly cut."""
    ts = F.col("ts")
    kept = payloads.where(F.year(ts).between(years[0], years[1]))
    if not full_months:
        offset = F.unix_seconds(ts) - F.unix_seconds(F.date_trunc("month", ts))
        limit = ((OLD_CUT_DAY - 1) * 86400
                 + sum(int(p) * m for p, m in zip(OLD_CUT_TIME.split(":"), (3600, 60, 1))))
        kept = kept.where(offset <= limit)
    return daily_price(kept)
