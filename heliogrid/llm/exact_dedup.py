"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch is reduced to one row
per distinct text before it moves, sort-merge anti-joined with the index bucket by bucket,
and only its unknown digests are appended.  Which row of a text stays is always read back
from the index, so running a batch again changes neither the index nor the answer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from heliogrid.llm.frames import keep_documents, stored, texts_of


def _stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The bucket count noted beside the index at ``path``; None if there is no index yet."""
    try:
        noted = spark.read.schema("buckets int").parquet(f"{path.rstrip('/')}_buckets").first()
    except AnalysisException:
        return None
    return noted and noted["buckets"]


def open_index(spark: SparkSession, path: str, buckets: int) -> tuple[str, int]:
    """Attach the index stored at ``path`` (created when missing): its table name and bucket count.

    ``buckets`` counts only when an index is created; choose it so that one bucket of the
    finished index, about 80 bytes per distinct text, is a comfortable task.  The count is noted
    beside the index: read with any other, its rows would be looked for in the wrong buckets.
    """
    known = _stored_buckets(spark, path)
    if known is None:
        spark.range(1).select(F.lit(buckets).cast("int").alias("buckets")).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}_buckets")
    buckets = known or buckets
    table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet
                  CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                  LOCATION '{path}'""")
    return table, buckets


def find_copies(docs: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """Report for every document which document with its exact text stays.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with the text),
    ``kept`` and ``text_sha256``.  The largest ``doc_id`` of a batch stays, unless an earlier
    batch has indexed the text; then that batch's row stays.  A null text counts as empty; a
    null ``doc_id`` loses against any other.  Rows that repeat both id and text are all
    reported, as one document.  An empty batch gives no rows and leaves the index alone.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, buckets = open_index(spark, index_path, buckets)
    batch = texts_of(docs).select("doc_id", F.sha2("text", 256).alias("digest"))
    groups = stored(batch.groupBy("digest").agg(
        F.max("doc_id").alias("newest_id"), F.count("*").alias("group_size")), "copies")

    unknown = groups.repartition(buckets, "digest").join(
        spark.table(table).select("digest").hint("merge"), "digest", "left_anti")
    unknown.select("digest", F.col("newest_id").alias("keep_id")).write.insertInto(table)

    decided = stored(groups.join(spark.table(table).hint("merge"), "digest").select(
        "digest", "keep_id", "group_size"), "copies")
    return batch.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, index_path: str, buckets: int | None = None) -> DataFrame:
    """The documents whose text neither a kept row of this batch nor the index already has."""
    return keep_documents(docs, find_copies(docs, index_path, buckets).filter("kept"))
