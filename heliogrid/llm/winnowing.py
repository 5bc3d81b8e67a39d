"""Winnowing fingerprints of documents, with column expressions only.

Words are the runs between white space.  Every run of ``gram`` words is hashed; of every
``window`` neighbouring hashes the least one is selected, the rightmost on ties, and kept
with its position.  Two texts that share a run of ``gram + window - 1`` words therefore
share a fingerprint, and passages shorter than ``gram`` words never match by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.frames import let, stored, texts_of

GRAM_WORDS = 5
WINDOW_GRAMS = 12
# A hash's upper 33 bits order the grams; the lower 30 bits hold the position, reversed,
# so that the least number is the rightmost of equal hashes.
_POSITION_BITS = 30
_DROPPED_HASH_BITS = 31
_LAST_POSITION = (1 << _POSITION_BITS) - 1


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The selected grams of a text: arrays ``hash`` (64 bits) and ``pos`` (gram numbers).

    A text of fewer than ``gram`` words has one gram, all of its words; so has an empty one.
    """
    def grams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (gram - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(gram))))

    def ordered(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.shiftleft(
            F.shiftrightunsigned(h, _DROPPED_HASH_BITS), _POSITION_BITS) + (F.lit(_LAST_POSITION) - i))

    def least_of_windows(keys: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(keys) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(
            starts, lambda i: F.array_min(F.slice(keys, i, F.lit(window)))))

    def located(hashes: Column) -> Column:
        positions = F.transform(let(ordered(hashes), least_of_windows), lambda key: (
            F.lit(_LAST_POSITION) - key.bitwiseAND(F.lit(_LAST_POSITION))).cast("int"))
        return let(positions, lambda chosen: F.struct(
            F.transform(chosen, lambda pos: F.element_at(hashes, pos + 1)).alias("hash"), chosen.alias("pos")))

    words = F.array_remove(F.split(text, r"\s+"), "")
    return let(words, lambda w: let(grams(w), located))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, from 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def as_text(prints: Column) -> Column:
    """A fingerprint as ``position:hash`` words."""
    return F.array_join(F.transform(prints["hash"], lambda h, i: F.concat(
        F.get(prints["pos"], i).cast("string"), F.lit(":"), F.hex(h))), " ")


def preceding_documents(docs: DataFrame) -> DataFrame:
    """For every ``doc_id`` the next smaller one and its length: ``doc_id``, ``before_id``,
    ``before_chars``; the smallest follows the largest.

    Ids are range-partitioned, so no task orders them all; only the last id of every range
    meets in one place, one row per partition.
    """
    ranges = stored(docs.select("doc_id", F.char_length("text").alias("n_chars"))
                    .repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "order")
    own = F.struct("doc_id", "n_chars")
    lasts = ranges.groupBy("part").agg(F.max(own).alias("last"))
    by_part = Window.orderBy("part")
    everything = Window.partitionBy()
    lasts = lasts.select("part", F.coalesce(F.lag("last").over(by_part),
                                            F.max("last").over(everything)).alias("carried"))
    before = F.coalesce(F.lag(own).over(Window.partitionBy("part").orderBy("doc_id")), F.col("carried"))
    return (ranges.join(F.broadcast(lasts), "part").withColumn("before", before)
            .select("doc_id", F.col("before.doc_id").alias("before_id"),
                    F.col("before.n_chars").alias("before_chars")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same text with its second half overwritten by
    the start of the next document, and measure how alike the three are.

    Returns ``doc_id``, ``n_chars``, ``edited_text``, ``prints``, ``edited_prints``,
    ``near_edited`` and ``near_next``.  Rows with a null id are left out: they have no place
    in the order.  A null text counts as empty.  Ids must be unique.
    """
    docs = texts_of(docs).filter("doc_id IS NOT NULL")
    # Both joins read the texts by doc_id, so Spark shuffles them once; fingerprints are
    # computed behind the joins and only the next document's hashes travel.
    placed = docs.join(stored(preceding_documents(docs), "order"), "doc_id")
    following = placed.select(
        F.col("before_id").alias("doc_id"), fingerprint(F.col("text"))["hash"].alias("next_hashes"),
        F.left("text", F.floor(F.col("before_chars") / 2).cast("int")).alias("next_start"))
    pairs = docs.join(following, "doc_id").withColumns(
        {"n_chars": F.char_length("text"), "prints": fingerprint(F.col("text"))})
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = pairs.withColumn("edited_text", F.concat(
        F.left("text", F.col("n_chars") - half), F.col("next_start")))
    return edited.withColumn("edited_prints", fingerprint(F.col("edited_text"))).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_text", "prints", "edited_prints",
        likeness(F.col("prints.hash"), F.col("edited_prints.hash")).alias("near_edited"),
        likeness(F.col("prints.hash"), F.col("next_hashes")).alias("near_next"))
