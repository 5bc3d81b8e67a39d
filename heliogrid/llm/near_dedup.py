"""Near-duplicate documents by order min-hash.

A document's grams are its runs of five words, each labelled with how often it occurred
before.  A sketch draws the least grams under several hash functions and keeps those drawn
together in text order, so two documents share a sketch entry when they share grams in the
same order.  Documents that share an entry are compared by a banded alignment, unless links
found before connect them already; verified links form the groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.frames import keep_documents, stored, texts_of
from heliogrid.llm.links import connected_components
from heliogrid.llm.words import hashed_words, labelled_grams, mix

SIMILARITY = 0.8
DRAWS = 12                   # hash functions, one sketch entry each
MORE_HUBS = 64               # times the hubs of the round before
DRAWN = 2                    # grams kept per entry; at 0.8 two texts miss all 12 once in 200,000
MARKS = [f"m{i}" for i in range(16)]     # 64 marks each
MARKS_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in MARKS)}>"


def order_sketch(grams: np.ndarray, counts: np.ndarray, draws: int = DRAWS, drawn: int = DRAWN) -> np.ndarray:
    """One row per text and one column per draw: a hash of its least grams in text order."""
    starts = np.cumsum(counts) - counts
    entries = np.empty((len(counts), draws), np.uint64)
    for draw in range(draws):
        order = mix(grams * np.uint64(2 * draw + 3) + np.uint64(draw))
        places = []
        for _ in range(drawn):
            least = np.minimum.reduceat(order, starts)
            at = np.flatnonzero(order == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            places.append(at)
            order[at] = np.iinfo(np.uint64).max
        entry = np.full(len(counts), draw, np.uint64)
        for at in np.sort(np.stack(places), axis=0):
            entry = mix(entry + grams[at])
        entries[:, draw] = entry
    return entries


def alignment(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Grams that two texts share in the same order, over all their grams.

    Only grams within the band are aligned: a pair further apart would leave more grams
    unmatched than a similarity of ``least`` allows.
    """
    band = (1 - least) / least * min(len(left), len(right)) + 1
    _, at, to = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(at - to) <= band
    tails: list[int] = []
    for place in to[near][np.argsort(at[near])].tolist():
        spot = bisect_left(tails, place)
        tails[spot:spot + 1] = [place]
    return len(tails) / (len(left) + len(right) - len(tails))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words, counts in hashed_words(batch.column("text")):
            grams, sizes = labelled_grams(words, counts)
            whole = np.add.reduceat(mix(grams + np.arange(len(grams), dtype=np.uint64)
                                        - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)),
                                    np.cumsum(sizes) - sizes)
            entries = order_sketch(grams, sizes).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], pa.array(whole.view(np.int64)), pa.array(sizes.astype(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, entries.size + 1, DRAWS, dtype=np.int32), entries.ravel())],
                names=["doc_id", "words_hash", "size", "entries"])


def gram_marks(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of marks per text; every gram turns one of them over, so two texts differ in as
    many grams as marks, or more."""
    marks = np.zeros((len(counts), len(MARKS)), np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    np.bitwise_xor.at(marks, (text, grams >> np.uint64(6) & np.uint64(len(MARKS) - 1)), np.uint64(1) << (grams & np.uint64(63)))
    return marks.view(np.int64)


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, words, counts in hashed_words(batch.column("text")):
            grams, sizes = labelled_grams(words, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), grams.view(np.int64)),
                 pa.StructArray.from_arrays([pa.array(x) for x in gram_marks(grams, sizes).T], MARKS)],
                names=["doc_id", "grams", "marks"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("text", "hub_text"):
            grams: list[np.ndarray] = []
            for _, words, counts in hashed_words(batch.column(name)):
                own, sizes = labelled_grams(words, counts)
                grams += np.split(own, np.cumsum(sizes)[:-1])
            sides.append(grams)
        kept = batch.select(["doc_id", "hub_id", "part", "into"])
        yield kept.append_column("similarity", pa.array([alignment(a, b) for a, b in zip(*sides, strict=True)], pa.float64()))


def near_links(docs: DataFrame, sketches: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Verified links between different texts: ``doc_id``, ``hub_id``, ``similarity``.

    In every round some documents of each entry, its hubs, are compared with all others there
    and then leave the entry.  Documents of one part, which links already connect, need no
    comparison, so most sketch entries are settled by their first hub.  A linked part joins the
    least part it is linked with, which may leave a chain of parts for the next round; that costs
    comparisons, never links.  What is left, such as the many forms of one template, is entered
    again under its rarest grams, and goes on with ever more hubs until every two documents of an
    entry are connected or compared.  From then on each document carries marks of all its grams,
    and pairs whose marks already show too many different grams are not aligned.
    """
    waiting = _unsettled(sketches.select("doc_id", "size", F.lit(1).alias("place"), F.col("doc_id").alias("part"),
                                         F.lit(None).cast(MARKS_TYPE).alias("marks"), F.explode("entries").alias("entry")))
    named = waiting.select("doc_id").distinct()
    texts = stored(docs.join(named.hint("merge"), "doc_id", "left_semi"), "near")
    hub_texts = texts.select(F.col("doc_id").alias("hub_id"), F.col("text").alias("hub_text"))
    links = None
    share = 1
    while links is None or not waiting.isEmpty():
        hubs = stored(waiting.groupBy("entry", F.pmod(F.xxhash64("doc_id"), F.lit(share)).alias("share")).agg(
            F.min(F.struct("doc_id", "part", "size", "place", "marks")).alias("hub")).select("entry", "hub"), "near")
        # Where an entry is the first gram that two texts share, they share no more than follow it in either.
        most = F.least(F.col("size") - F.col("place"), F.col("hub.size") - F.col("hub.place")) + 1
        both = F.col("size") + F.col("hub.size")
        needed = both * (least / (1 + least)) - 1e-6
        apart = sum(F.bit_count(F.col(f"marks.{name}").bitwiseXOR(F.col(f"hub.marks.{name}"))) for name in MARKS)
        alike = (most >= needed) & (both - F.coalesce(apart, F.lit(0)) >= 2 * needed)
        candidates = waiting.join(hubs, "entry").filter((F.col("part") != F.col("hub.part")) & alike)
        pairs = stored(candidates.select(
            F.greatest("doc_id", "hub.doc_id").alias("doc_id"), F.least("doc_id", "hub.doc_id").alias("hub_id"),
            F.greatest("part", "hub.part").alias("part"), F.least("part", "hub.part").alias("into")).distinct(), "near")
        found = stored(pairs.join(texts, "doc_id").join(hub_texts, "hub_id").mapInArrow(
            _align, "doc_id long, hub_id long, part long, into long, similarity double").filter(F.col("similarity") >= least), "near")
        linked = found.select("doc_id", "hub_id", "similarity")
        links = linked if links is None else links.unionByName(linked)
        merged = stored(found.groupBy("part").agg(F.min("into").alias("into")), "near")
        waiting = _unsettled(
            waiting.join(hubs.select("entry", F.col("hub.doc_id").alias("doc_id")), ["entry", "doc_id"], "left_anti")
            .join(merged, "part", "left").select("doc_id", "size", "place", F.coalesce("into", "part").alias("part"), "marks", "entry"))
        if share == 1:
            waiting = _unsettled(_rarest_grams(texts, waiting, least))
        share *= MORE_HUBS
    # Two parts may have met twice before their names did.
    return links.dropDuplicates(["doc_id", "hub_id"])


def _rarest_grams(texts: DataFrame, waiting: DataFrame, least: float) -> DataFrame:
    """Enter the waiting documents under their rarest grams, as many as leave fewer than a
    likeness of ``least`` needs: two documents as alike as that share one of them for certain."""
    known = stored(waiting.select("doc_id", "size", "part").distinct(), "near")
    grams = stored(texts.join(known.select("doc_id").hint("merge"), "doc_id", "left_semi").mapInArrow(
        _list_grams, f"doc_id long, grams array<long>, marks {MARKS_TYPE}").dropDuplicates(["doc_id"]), "near")
    listed = grams.select("doc_id", F.explode("grams").alias("entry"))
    common = stored(listed.groupBy("entry").agg(F.count("*").alias("n")).filter("n > 1"), "near")
    own = Window.partitionBy("doc_id")
    ranked = listed.join(common, "entry").withColumn("rank", F.row_number().over(own.orderBy("n", "entry"))).withColumn(
        "shared", F.count("*").over(own)).join(known, "doc_id")
    # Grams of one document only are the rarest and come first.
    placed = ranked.withColumn("place", (F.col("rank") + F.col("size") - F.col("shared")).cast("int"))
    return placed.filter(F.col("place") <= F.col("size") * (1 - least) + 1 + 1e-6).join(
        grams.select("doc_id", "marks"), "doc_id").select("doc_id", "size", "place", "part", "marks", "entry")


def _unsettled(waiting: DataFrame) -> DataFrame:
    """The rows of entries whose documents are not all connected."""
    waiting = stored(waiting, "near")
    mixed = stored(waiting.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .filter("low < high").select("entry"), "near")
    return stored(waiting.join(mixed, "entry", "left_semi"), "near")


def near_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Group documents that are near-duplicates: ``doc_id``, ``group_id``, ``n_links``, ``kept``.

    ``group_id`` is the least ``doc_id`` of the group and the row that stays; ``n_links`` counts
    a text's verified links to other texts.  Texts with the same words in the same order are one
    text here, whatever their case and punctuation.  Documents without a word are near only to
    each other.  A null text counts as empty; a null ``doc_id`` is a group of its own; rows that
    repeat an id are one document as long as their texts agree.
    """
    docs = texts_of(docs)
    lowered = docs.withColumn("text", F.lower("text"))
    sketches = stored(lowered.filter("doc_id IS NOT NULL").mapInArrow(
        _sketch, "doc_id long, words_hash long, size long, entries array<long>"), "near")
    first = [F.min_by(name, "doc_id").alias(name) for name in ("size", "entries")]
    texts = stored(sketches.groupBy("words_hash").agg(F.min("doc_id").alias("doc_id"), *first), "near")
    links = stored(near_links(lowered, texts, least), "near")
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("hub_id").alias("b")))
    degree = links.select("doc_id").union(links.select("hub_id")).groupBy("doc_id").agg(F.count("*").alias("n_links"))
    labels = stored(texts.select("words_hash", "doc_id").join(
        groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group_id")), "doc_id", "left")
        .join(degree, "doc_id", "left").select(
            "words_hash", F.coalesce("group_id", "doc_id").alias("group_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links")), "near")
    grouped = sketches.select("doc_id", "words_hash").join(labels, "words_hash").select(
        "doc_id", "group_id", "n_links", (F.col("doc_id") == F.col("group_id")).alias("kept"))
    unnamed = docs.filter("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("long").alias("group_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    return grouped.unionByName(unnamed)


def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of every near-duplicate group, the one with the least id."""
    return keep_documents(docs, near_groups(docs, least).filter("kept"))
