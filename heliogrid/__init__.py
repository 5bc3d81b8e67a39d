"""heliogrid: fleet analytics for solar-plus-battery installations on Apache Spark.

The package turns landed meter telemetry, weather, price and inverter feeds into
hourly energy totals, day-ahead consumption and generation forecasts, battery and
grid plans, and a price-level classifier.  Every operator is a function from
DataFrames to DataFrames; ``heliogrid.plans.jobs`` wires them to tables on disk.
"""

__version__ = "0.1.0"
