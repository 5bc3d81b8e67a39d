"""Access to the landed Parquet tables of a fleet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw inputs the jobs read, as they land.
TABLES = (
    "meter_messages", "hourly_state", "generation_history", "cloud_forecasts",
    "energy_models", "price_responses", "station_responses", "forecast_responses",
    "inverter_responses", "sites", "nn_weights", "energy_plans",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` below ``tables_dir`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_parsing(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan over all cores before CPU-heavy parsing, only when needed.

    A landed file written as one large row group is a single scan task; when a
    scan has fewer partitions than the cluster's default parallelism the rows
    are hashed on ``key`` (the later de-duplication key, so that step needs no
    second exchange) or dealt round-robin.  Large landed tables already scan as
    many splits, so they are left as they are and no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key) if key else df.repartition(cores)
    return df


def json_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).json(path)


def csv_scan(spark: SparkSession, path: str, columns: dict[str, str], decimal_comma: bool = False,
             sep: str = ",") -> DataFrame:
    """Read UTF-8 CSV with a header; every column is read as text, then cast.

    ``columns`` maps names to Spark types.  With ``decimal_comma`` a ',' in a
    numeric column reads as the decimal point; unreadable values become null.
    """
    raw = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8").csv(path)
    out = []
    for name, dtype in columns.items():
        col = F.col(name)
        if dtype in ("double", "float") or dtype.startswith("decimal"):
            if decimal_comma:
                col = F.translate(col, ",", ".")
            col = col.try_cast(dtype)
        elif dtype != "string":
            col = col.try_cast(dtype)
        out.append(col.alias(name))
    return raw.select(*out)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose tables (state, plan, models) as temporary views for SQL serving queries."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
