"""Scalar rules of the weather and price features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precipitation codes that mean "no measurable amount" (inappreciable, accumulated).
RAIN_CODES = ("Ip", "lp", "Acum")

# Altitude bands in metres: (band, lower bound, upper bound), bounds exclusive.
# A station exactly on a bound falls through to "0"; 500-700 and 700-900 share "e".
ALTITUDE_BANDS = (
    ("a", None, 50), ("b", 50, 100), ("c", 100, 200), ("d", 200, 500),
    ("e", 500, 700), ("e", 700, 900), ("f", 900, None),
)


def clean_measure(text: Column) -> Column:
    """Rain codes give 0; a decimal comma reads as a point; unreadable text gives null."""
    return (F.when(text.isin(*RAIN_CODES), F.lit(0.0))
            .otherwise(F.translate(text, ",", ".").try_cast("double")))


def altitude_band(metres: Column) -> Column:
    """Band letter of an altitude, or '0' exactly on a bound."""
    expr = None
    for band, low, high in ALTITUDE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (metres > low)
        if high is not None:
            cond = cond & (metres < high)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return F.when(metres.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("0")))


def price_level(price: Column) -> Column:
    """Price / 10 truncated toward zero, as text; null for a null price."""
    return (price / F.lit(10.0)).try_cast("long").cast("string")


def feature_name(province: Column, variable: Column) -> Column:
    """Province text directly followed by the measure name, e.g. 'MONTELUZtmax'."""
    return F.concat(province, variable)
