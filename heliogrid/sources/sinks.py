"""Sinks: keyed upserts into Parquet stores and CSV exports.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions its
updates touch: the touched partitions of the store are read, rows whose key is
updated are dropped, the updates are added, and the result is staged below the
checkpoint root and then swapped in with dynamic partition overwrite.  A note
beside the store names the staged rows during the swap, so the next upsert can
finish one that was interrupted.  Re-running the same updates produces the same store.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from heliogrid.session import checkpoint_root, run_folder


def run_stamp(now: dt.datetime | None = None) -> str:
    """A UTC run stamp for export names, e.g. '20240304T101500Z'."""
    return (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%SZ")


def format_decimals(df: DataFrame, scale: int | None = None, decimal_comma: bool = False) -> DataFrame:
    """Render double columns as text with ``scale`` decimals and/or a decimal comma."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            text = F.format_string(f"%.{scale}f", c) if scale is not None else c.cast("string")
            if decimal_comma:
                text = F.translate(text, ".", ",")
            c = F.when(F.col(field.name).isNotNull(), text)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, scale: int | None = None, decimal_comma: bool = False,
              stamp: str | None = None, mode: str = "errorifexists") -> str:
    """Write CSV with a header; with ``stamp`` the folder is ``path/run=<stamp>``."""
    target = os.path.join(path, f"run={stamp}") if stamp else path
    (format_decimals(df, scale, decimal_comma)
     .write.mode(mode).option("header", True).csv(target))
    return target


def store_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_partitioned(df: DataFrame, path: str, *partition_cols: str, mode: str = "overwrite",
                      overwrite: str = "static") -> None:
    """Write ``df`` partitioned by ``partition_cols`` with few files per partition.

    Rows are rebalanced by the partition values: adaptive execution merges small
    partitions into one task and splits a large one over as many as its size needs.
    ``overwrite='dynamic'`` replaces only the partitions present in ``df``; it is set
    on this write alone, so concurrent writers do not affect each other.
    """
    (df.hint("rebalance", *map(F.col, partition_cols))
     .write.mode(mode).option("partitionOverwriteMode", overwrite)
     .partitionBy(*partition_cols).parquet(path))


def _note_swap(spark: SparkSession, path: str, staged: str | None) -> None:
    """Note beside the store which staged rows are being swapped in, or that none are."""
    (spark.range(1).select(F.lit(staged).cast("string").alias("staged")).coalesce(1)
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}_swap"))


def _swap_in(spark: SparkSession, path: str, staged: str, partition_col: str) -> None:
    write_partitioned(spark.read.parquet(staged), path, partition_col, overwrite="dynamic")
    _note_swap(spark, path, None)


def finish_interrupted_upsert(spark: SparkSession, path: str, partition_col: str) -> None:
    """Repeat the swap of an upsert that stopped after it had begun to replace partitions."""
    try:
        notes = spark.read.schema("staged string").parquet(f"{path.rstrip('/')}_swap").collect()
    except AnalysisException:
        return
    for note in notes:
        if note["staged"]:
            _swap_in(spark, path, note["staged"], partition_col)


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           partition_col: str, read_back: bool = True) -> DataFrame | None:
    """Replace rows of the store at ``path`` by ``keys`` and add new ones.

    ``updates`` must carry ``partition_col`` and hold one row per key.  Only the
    partitions present in ``updates`` are rewritten.  One upsert may run per store at a time.
    Returns the store's rows; callers that don't need them save listing all its files
    with ``read_back=False``.
    """
    # The updates may read this store: it must be whole before they are computed.
    finish_interrupted_upsert(spark, path, partition_col)
    # They are read several times below; compute them once.
    checkpoint_root(spark)
    updates = updates.checkpoint(eager=True)
    if not store_exists(spark, path):
        merged = updates
    else:
        # Known values let Spark skip the files of all other partitions; a join would read them.
        touched = [row[0] for row in updates.select(partition_col).distinct().collect()]
        store = spark.read.parquet(path).where(F.col(partition_col).isin(touched))
        merged = (store.join(updates.select(*keys), list(keys), "left_anti")
                  .unionByName(updates.select(*store.columns))
                  .select(*store.columns))
    # Spark cannot overwrite partitions it is reading from, and replacing a partition is
    # not atomic: the merged rows are complete in the shared folder before the swap begins.
    staged = run_folder(spark, "upsert")
    merged.write.parquet(staged)
    _note_swap(spark, path, staged)
    _swap_in(spark, path, staged, partition_col)
    # A store without rows has no files that tell its schema.
    return spark.read.schema(merged.schema).parquet(path) if read_back else None


def archive_append(readings: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append parsed readings to a Parquet archive, flat or partitioned."""
    writer = readings.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches (price months, forecast days) by column name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per row; :func:`heliogrid.sources.tables.json_scan` reads them back."""
    df.write.json(path)
    return path


MODEL_STORE_SCHEMA = ("model_key string, kind string, model_uid string, intercept double, "
                      "feature_names array<string>, weights array<double>, trained_at timestamp")


def load_models(spark: SparkSession, path: str, installations: DataFrame | None = None, before=None) -> DataFrame:
    """The newest stored version of every model, or the newest trained ``before`` a time.

    ``installations`` limits them to those of the given installations (a semi-join).
    """
    versions = spark.read.schema(MODEL_STORE_SCHEMA).parquet(path)
    if before is not None:
        versions = versions.where(F.col("trained_at").isNull() | (F.col("trained_at") < F.lit(before)))
    if installations is not None:
        versions = versions.join(installations.select(F.col("inst").alias("model_key")).distinct(),
                                 "model_key", "left_semi")
    newest = versions.groupBy("model_key").agg(F.max_by(F.struct(*versions.columns), F.coalesce(
        "trained_at", F.timestamp_seconds(F.lit(0)))).alias("m"))
    return newest.select("m.*")
