"""How good the consumption models are: replayed forecasts, and old against retrained models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.functions.models import weight_of
from heliogrid.operators.features import DAY_ROWS, WEEK_ROWS
from heliogrid.operators.forecast import HORIZON, HOURS_OF_DAY, consumption_models, consumption_score
from heliogrid.operators.models import consumption_training_rows

# Sums are differences of running totals, so these must be exact.
TOTAL = "decimal(38,12)"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MODEL_FIELDS = ("model_uid", "intercept", "feature_names", "weights")


def _weights_by_time(models: DataFrame) -> DataFrame:
    """The usable consumption models with one weight for each weekday, hour and average."""
    names, weights = F.col("feature_names"), F.col("weights")

    def listed(keys: Iterable[str]) -> Column:
        return F.array(*[weight_of(names, weights, F.lit(key)) for key in keys])

    return consumption_models(models).select(
        "inst", "intercept", listed(f"weekday={day}" for day in WEEKDAYS).alias("by_weekday"),
        listed(f"hour={hour}" for hour in range(HOURS_OF_DAY)).alias("by_hour"),
        *[weight_of(names, weights, F.lit(name)).alias(f"by_{name}") for name in ("avg_24", "avg_1", "avg_7d")])


def replayed_forecasts(hourly: DataFrame, models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast the ``horizon`` hours after every hour of the history, as if it were the newest.

    Returns ``inst``, ``step``, ``forecast`` and the ``consumed`` that was measured, for every
    forecast whose hour has a measured consumption.  Future hours count as zeros in the trailing
    averages, so the average at a step is the sum of the last rows before it over their number:
    a difference of two running totals.  The history is sorted once and never copied; each row
    only carries the totals its own averages reach back to, and the next ``horizon`` rows.  These
    are exploded before they are scored: Spark compiles that, but not functions over arrays.
    """
    by_hour = Window.partitionBy("inst").orderBy("hour_ts")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, 0)
    totals = hourly.select("inst", "hour_ts", "consumed").withColumn("total", F.struct(
        F.sum(F.coalesce("consumed", F.lit(0)).cast("decimal(26,12)")).over(so_far).cast(TOTAL).alias("sum"),
        F.count("consumed").over(so_far).alias("n")))

    def earlier(rows: int) -> Column:
        """Totals before the trailing rows of a ``rows``-long frame, for the steps from last to first."""
        return F.collect_list("total").over(by_hour.rowsBetween(-rows, min(horizon - rows - 1, -1)))

    framed = totals.withColumns({
        "before_day": earlier(DAY_ROWS), "before_week": earlier(WEEK_ROWS),
        "next": F.collect_list(F.struct("hour_ts", "consumed")).over(by_hour.rowsBetween(1, horizon))})
    steps = framed.join(_weights_by_time(models), "inst").select("*", F.explode("next").alias("row")).select(
        "*", F.timestamp_diff("HOUR", "hour_ts", "row.hour_ts").cast("int").alias("step"))
    # Only the first step needs the last value; with it, or a future zero, no average is without rows.
    judged = steps.where((F.col("step") <= horizon) & F.col("row.consumed").isNotNull()
                         & ((F.col("step") > 1) | F.col("consumed").isNotNull()))

    def gone(before: str, rows: int) -> Column:
        """Totals before the ``rows`` rows that count at a step."""
        return F.try_element_at(F.col(before), F.col("step") - (rows + 2 - max(rows - horizon + 1, 1)))

    def average(gone: str) -> Column:
        """Mean of the rows before a step: observed ones, then ``step - 1`` zeros."""
        total = F.col("total.sum") - F.coalesce(F.col(f"{gone}.sum"), F.lit(0).cast(TOTAL))
        return total.cast("double") / (F.col("total.n") - F.coalesce(F.col(f"{gone}.n"), F.lit(0)) + F.col("step") - 1)

    last = F.when(F.col("step") == 1, F.col("consumed")).otherwise(F.lit(0.0))
    forecast = (F.col("intercept") + F.get("by_weekday", F.weekday("row.hour_ts")) + F.get("by_hour", F.hour("row.hour_ts"))
                + F.col("by_avg_24") * average("day") + F.col("by_avg_1") * last + F.col("by_avg_7d") * average("week"))
    return judged.select("*", gone("before_day", DAY_ROWS).alias("day"), gone("before_week", WEEK_ROWS).alias("week")).select(
        "inst", "step", forecast.alias("forecast"), F.col("row.consumed").alias("consumed"))


def forecast_errors(replayed: DataFrame) -> DataFrame:
    """Per installation and step: how many forecasts there were and how far off they were."""
    error = F.col("forecast") - F.col("consumed")
    return replayed.groupBy("inst", "step").agg(
        F.count("*").alias("n_forecasts"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"))


def model_drift(features: DataFrame, previous: DataFrame, retrained: DataFrame) -> DataFrame:
    """How far the retrained models' forecasts lie from the previous ones' on the training rows.

    Both model tables are in the stored layout.  Installations without a usable model on both
    sides are left out; negative forecasts stay.
    """
    def named(models: DataFrame, prefix: str) -> DataFrame:
        usable = models.where((F.col("kind") == "consumption") & F.col("intercept").isNotNull())
        return usable.select(F.col("model_key").alias("inst"), *[F.col(c).alias(f"{prefix}{c}") for c in MODEL_FIELDS])

    averages = [F.col(c) for c in ("avg_24", "avg_1", "avg_7d")]
    rows = consumption_training_rows(features).join(named(previous, "old_").join(named(retrained, "new_"), "inst"), "inst")
    old, new = (consumption_score(F.col("hour_ts"), *averages, model=prefix) for prefix in ("old_", "new_"))
    change = F.abs(F.col("new") - F.col("old"))
    return rows.select("inst", "consumed", "old_model_uid", old.alias("old"), new.alias("new")).groupBy(
        "inst", F.col("old_model_uid").alias("previous_uid")).agg(
        F.count("*").alias("n_hours"), F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change"),
        F.avg(F.abs(F.col("old") - F.col("consumed"))).alias("previous_mae"),
        F.avg(F.abs(F.col("new") - F.col("consumed"))).alias("retrained_mae"))
