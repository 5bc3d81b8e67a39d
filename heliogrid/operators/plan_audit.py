"""How stored energy plans changed over time, how close they came, and what energy cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.operators import energy

PLAN_KEY = ("inst", "planned_at", "hour_ts")
PLANNED = ("gen", "consm", "bat_acc", "excess", "bat", "pool")
COMPARED = ("gen", "consm", "pool")


def plan_rows(plans: DataFrame) -> DataFrame:
    """The stored plan rows, each once."""
    return plans.select(*PLAN_KEY, *PLANNED).dropDuplicates(list(PLAN_KEY))


def plan_store_history(plans: DataFrame) -> DataFrame:
    """Every stored plan version and how each hour moved since it was last planned.

    Versions are numbered over the distinct planning times, so an installation with very
    many plan rows is only ordered hour by hour.
    """
    rows = plan_rows(plans)
    versions = rows.select("inst", "planned_at").distinct().withColumn(
        "version", F.row_number().over(Window.partitionBy("inst").orderBy("planned_at")))
    same_hour = Window.partitionBy("inst", "hour_ts").orderBy("planned_at")
    moved = rows.withColumns(
        {"prev_planned_at": F.lag("planned_at").over(same_hour)}
        | {f"{c}_change": F.col(c) - F.lag(c).over(same_hour) for c in COMPARED})
    return moved.join(versions, ["inst", "planned_at"]).select(
        *PLAN_KEY, "version", *PLANNED, "prev_planned_at", *[f"{c}_change" for c in COMPARED])


def plan_accuracy(plans: DataFrame, hourly: DataFrame) -> DataFrame:
    """Errors of planned consumption and generation against complete hours, by lead time.

    ``lead_hours`` is 0 for the hour in which the plan was made and negative for earlier ones.
    """
    observed = energy.complete_hours(hourly).select("inst", "hour_ts", "consumed", "generated")
    seconds = F.unix_seconds("hour_ts") - F.unix_seconds(F.date_trunc("hour", "planned_at"))
    consm_error = F.col("consm") - F.col("consumed")
    gen_error = F.col("gen") - F.col("generated")
    return (plan_rows(plans).join(observed, ["inst", "hour_ts"])
            .groupBy("inst", F.floor(seconds / 3600).cast("int").alias("lead_hours"))
            .agg(F.count("*").alias("n_planned"),
                 F.avg(F.abs(consm_error)).alias("consm_mae"), F.avg(consm_error).alias("consm_bias"),
                 F.avg(F.abs(gen_error)).alias("gen_mae"), F.avg(gen_error).alias("gen_bias")))


def market_price(payloads: DataFrame) -> DataFrame:
    """The price of every hour: the mean over the zones, each zone counting once."""
    zones = payloads.groupBy(F.date_trunc("hour", "ts").alias("hour_ts"), "geo_name").agg(
        F.avg("value").alias("price"))
    return zones.groupBy("hour_ts").agg(F.avg("price").alias("price"))


def energy_cost_savings(replay: DataFrame, payloads: DataFrame) -> DataFrame:
    """Monthly cost per installation without solar, with solar, and with solar and battery.

    Prices are per MWh and energy is in kWh.  Hours without a price are counted but cost
    nothing; a month without any priced hour has null costs.
    """
    def cost(kwh):
        return F.sum(kwh * F.col("price") / 1000)

    bought_with_solar = F.greatest(F.col("consm") - F.col("gen"), F.lit(0.0))
    return (replay.join(market_price(payloads), "hour_ts", "left")
            .groupBy("inst", F.trunc("hour_ts", "month").alias("month"))
            .agg(F.count("*").alias("n_hours"), F.count("price").alias("n_priced"),
                 cost(F.col("consm")).alias("cost_grid_only"), cost(bought_with_solar).alias("cost_solar"),
                 cost(F.col("pool")).alias("cost_battery"))
            .withColumn("savings", F.col("cost_grid_only") - F.col("cost_battery")))
