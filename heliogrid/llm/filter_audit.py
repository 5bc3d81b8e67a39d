"""How quality filters overlap: what each one removes in every order of applying them.

Per part of the corpus and filter, the ids of the failing documents are kept as sorted posting
lists, one set of lists for every range of ids.  Galloping merges join the lists of several
filters and take them from another's; the sizes add up over the ranges.  The texts are read
once, so another question about the same filters only reads the lists.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.frames import let, stored

NO_ID = 2**63 - 1
WHITE_SPACE = "[ \\t-\\r]+"
COPY = "E"
COUNTS = ("part string, earlier long, filter long, documents long, gone long, removed long, "
          "good_lost long, toxic_lost long")


def failed_conditions(text: Column) -> dict[str, Column]:
    """The filters that look at one text: a document fails where the condition holds."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": let(words, lambda w: 2 * F.size(F.array_distinct(w)).cast("long") < F.size(w)),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which filters each document fails: ``part``, ``doc_id``, ``good``, ``toxic`` and a boolean
    column per filter, ``E`` for texts that a document with a smaller id has too.

    The part is the document's ``lang``, null as the empty string.  A null text is empty.  Rows
    of one part that share an id are one document, which fails what any of them fails; rows
    without an id are one document after all others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    conditions = failed_conditions(text)
    facts = stored(docs.select(
        F.coalesce("lang", F.lit("")).alias("part"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.sha2(text, 256).alias("digest"), *[failed.alias(name) for name, failed in conditions.items()]), "filters")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").withColumn(COPY, F.col("first").isNull())
    return marked.groupBy("part", "doc_id").agg(
        *[F.coalesce(F.max(name), F.lit(False)).alias(name) for name in ("good", "toxic", *conditions, COPY)])


def posting_lists(failing: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part and range of ids: ``part``, ``documents``, the sorted failing ids of every
    filter in ``failed``, and the ids labelled ``good`` and ``toxic``.

    Ranges hold at most an Arrow batch of documents, so a part of any size is many rows.
    """
    def list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in pa.Table.from_batches([batch]).to_pandas().groupby("part", sort=False):
                ids = {name: rows.loc[rows[name], "doc_id"].tolist() for name in ("good", "toxic", *filters)}
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "documents": len(rows), "failed": [ids[f] for f in filters],
                      "good": ids["good"], "toxic": ids["toxic"]}], schema)

    listed = pa.list_(pa.int64())
    schema = pa.schema({"part": pa.string(), "documents": pa.int64(), "failed": pa.list_(listed), "good": listed, "toxic": listed})
    ordered = failing.select("part", "doc_id", "good", "toxic", *filters).repartitionByRange("part", "doc_id")
    return ordered.sortWithinPartitions("part", "doc_id").mapInArrow(
        list_ids, "part string, documents long, failed array<array<long>>, good array<long>, toxic array<long>")


def gallop(ids: list[int], wanted: int, at: int) -> int:
    """The first place from ``at`` on whose id is ``wanted`` or more, by doubling steps."""
    step = 1
    while at + step <= len(ids) and ids[at + step - 1] < wanted:
        at += step
        step *= 2
    return bisect_left(ids, wanted, at, min(at + step, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of several sorted lists: the list with the least id gives all it has before the next one's."""
    heads = [(ids[0], i, 0) for i, ids in enumerate(lists) if ids]
    heapq.heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, i, at = heads[0]
        ids, following = lists[i], min(heads[1:3])[0]
        end = gallop(ids, following, at)
        merged += ids[at:end]
        end += end < len(ids) and ids[end] == following
        if end < len(ids):
            heapq.heapreplace(heads, (ids[end], i, end))
        else:
            heapq.heappop(heads)
    return merged + [x for _, i, at in heads for x in lists[i][at:]]


def difference(ids: list[int], taken: list[int]) -> list[int]:
    """The sorted ids that are not in another sorted list."""
    left: list[int] = []
    at = place = 0
    while at < len(ids) and place < len(taken):
        end = gallop(ids, taken[place], at)
        left += ids[at:end]
        at = end + (end < len(ids) and ids[end] == taken[place])
        if at < len(ids):
            place = gallop(taken, ids[at], place)
    return left + ids[at:]


def removals(failed: list[list[int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """What each filter removes after every set of earlier ones (a bit mask): the number of
    documents that were gone before, and of those it removes."""
    found = {}
    for earlier in range(1 << len(failed)):
        gone = union([ids for i, ids in enumerate(failed) if earlier >> i & 1])
        for i, ids in enumerate(failed):
            if not earlier >> i & 1:
                found[earlier, i] = len(gone), len(difference(ids, gone))
    return found


def count_removals(postings: DataFrame) -> DataFrame:
    """Per part, set of ``earlier`` filters and next ``filter``: the documents, those ``gone``
    before, and those ``removed`` now, of which ``good_lost`` and ``toxic_lost``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                every = removals(row["failed"])
                good, toxic = (removals([difference(ids, difference(ids, row[label])) for ids in row["failed"]])
                               for label in ("good", "toxic"))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*[
                    (row["part"], earlier, i, row["documents"], gone, removed, good[earlier, i][1], toxic[earlier, i][1])
                    for (earlier, i), (gone, removed) in every.items()], strict=True))), names=names)

    names = [field.split()[0] for field in COUNTS.split(", ")]
    return postings.mapInArrow(count, COUNTS).groupBy(*names[:3]).agg(
        *[F.sum(name).alias(name) for name in names[3:]])


def filter_interactions(failing: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents in the part.

    ``kept`` pass this and all earlier steps; ``removed`` go here; ``redundant`` fail this filter
    but went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    the labelled ones among the removed; ``shapley`` sums what the filter removes over all
    orders.  An empty table gives no rows.  The number of rows grows with the factorial of the
    number of filters: meant for up to six.
    """
    counts = count_removals(stored(posting_lists(failing, filters), "postings"))
    steps = [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
             for order in permutations(range(len(filters))) for step in range(len(filters))]
    orders = failing.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier long, filter long")
    own = Window.partitionBy("part", "filter")
    alone, last = (F.max(F.when(F.col("step") == step, F.col("removed"))).over(own) for step in (1, len(filters)))
    return counts.join(F.broadcast(orders), ["earlier", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (alone - F.col("removed")).alias("redundant"), last.alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(own).alias("shapley"))
