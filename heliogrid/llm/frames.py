"""Small frame helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.session import run_folder


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of a document table; a null text becomes the empty text.

    Further columns of the table never reach an operator, so their names cannot clash.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    This cuts the lineage with files that outlive an executor, and gives a following
    join a plain exchange on this side, which adaptive execution can split when one key
    of the other side is very common.
    """
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def keep_documents(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``kept_ids``, without repeated rows.

    Null ids match each other.  Rows that repeat both id and text are reduced to one.
    """
    ids = kept_ids.select(F.col("doc_id").alias("_kept_doc_id"))
    matched = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_doc_id"]), "left_semi")
    return matched.dropDuplicates(["doc_id", "text"])


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]
