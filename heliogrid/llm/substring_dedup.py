"""Remove every long string that occurs more than once in a corpus.

A string counts when it has at least a given length in bytes and also starts anywhere else, in
the same document or another.  No task can sort the suffixes of a whole corpus, so the work is
dealt out by content.  Each window of that length is assigned to the least hash among its runs
of half the length: equal windows have equal anchors.  Neighbouring windows with one
anchor form a segment; segments whose anchor occurs once are done, segments that occur twice
as a whole are repeated, and only the segments that differ around a shared anchor are
searched through their Burrows-Wheeler transform, anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.frames import stored
from heliogrid.llm.suffixes import repeated_starts
from heliogrid.llm.words import STEP, STEP_BACK, mix

LENGTH = 400                     # bytes, unless asked otherwise
CHUNK_BYTES = 2_000_000          # text hashed at once; a longer text is a chunk of its own
BLOCK_BYTES = 2_000_000          # segments searched together
COMMON_VARIANTS = 4_000          # an anchor with more different segments is resolved by cutting them
PLACE_BITS = np.uint64(31)
BREAK = b"\xff"                  # never part of UTF-8

SEGMENT = "doc_key long, anchor long, content long, start long, stop long, place long"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (STEP_BACK, STEP):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, out=powers))
    return both[0], both[1]


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrays from which the hash of data[a:b] is (sums[b] - sums[a]) * powers[a]."""
    back, powers = _powers(1 << max(len(data) + 1, CHUNK_BYTES).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * back[:len(data)], out=sums[1:])
    return sums, powers


def segments(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Segments of the texts data[bounds[i]:bounds[i + 1]]: text number, anchor, content hash,
    first window, end of windows, and place of the anchor."""
    anchor = length // 2
    windows = length - anchor + 1    # a segment has at most as many
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums, powers = _prefix_sums(data)
    grams = mix((sums[anchor:] - sums[:-anchor]) * powers[:len(data) - anchor + 1])
    # The least hash of each window, the leftmost of equal ones, with its place.
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < windows:
        step = min(width, windows - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    usable = np.ones(len(place) + 1, bool)
    for end in bounds[1:-1]:
        usable[max(end - length + 1, 0):end] = False
    usable[-1] = False
    change = np.concatenate([[True], (place[1:] != place[:-1]) | (usable[1:-1] != usable[:-2])])
    start = np.flatnonzero(change)
    stop = np.append(start[1:], len(place))
    start, stop = start[usable[start]], stop[usable[start]]
    content = mix((sums[stop + length - 1] - sums[start]) * powers[start] + (stop - start).astype(np.uint64))
    text = np.searchsorted(bounds, start, "right") - 1
    return (text, grams[place[start]].view(np.int64), content.view(np.int64),
            start - bounds[text], stop - bounds[text], place[start] - bounds[text])


def _cut_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keys = batch.column("text"), batch.column("doc_key").to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
            text, *columns = segments(content[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row + text]), *map(pa.array, columns)],
                names=["doc_key", "anchor", "content", "start", "stop", "place"])
            row = end


def _read_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed segment of a text."""
    for batch in batches:
        rows = []
        for key, text, parts in zip(*(batch.column(name).to_pylist() for name in ("doc_key", "text", "parts")), strict=True):
            data = text.encode()
            rows += [part | {"doc_key": key, "data": data[part["start"]:part["stop"] + length - 1]} for part in parts]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_key", pa.int64()), ("anchor", pa.int64()), ("copies", pa.int64()), ("start", pa.int64()),
            ("stop", pa.int64()), ("place", pa.int64()), ("data", pa.binary())]))


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Search whole anchors together, block by block; rows arrive ordered by anchor."""
    def spans(block: list[dict]) -> pa.RecordBatch:
        data = np.frombuffer(BREAK.join([*(row["data"] for row in block), b""]), np.uint8)
        marks = repeated_starts(data, length)
        found, at = [], 0
        for row in block:
            if row["copies"] == 1:
                windows = marks[at:at + row["stop"] - row["start"]].astype(np.int8)
                edges = np.flatnonzero(np.diff(windows, prepend=0, append=0)) + row["start"]
                found += [(row["doc_key"], a, b) for a, b in edges.reshape(-1, 2).tolist()]
            at += len(row["data"]) + 1
        keys, first, last = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                          names=["doc_key", "start", "stop"])

    block: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK_BYTES and row["anchor"] != block[-1]["anchor"]:
                yield spans(block)
                block, size = [], 0
            block.append(row)
            size += len(row["data"])
    if block:
        yield spans(block)


def _cut_segments(width: int, length: int):
    """Cut segments into parts of ``width`` windows, counted from their anchor, so that equal
    windows stay in equal parts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                start = row["start"]
                while start < row["stop"]:
                    part = (row["place"] - start) // width
                    stop = min(row["stop"], row["place"] - part * width + 1)
                    data = row["data"][start - row["start"]:stop - row["start"] + length - 1]
                    rows.append(row | {"anchor": hash((row["anchor"], part)), "start": start, "stop": stop, "data": data})
                    start = stop
            yield pa.RecordBatch.from_pylist(rows, batch.schema)
    return cut


def _common_spans(parts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of very common anchors, whose different segments no task could hold.

    The segments are cut into ever narrower parts.  A part that occurs twice is repeated, one
    that stands alone with its anchor is not, and what is left is cut again, down to single
    windows.
    """
    spans = parts.select("doc_key", "start", "stop").limit(0)
    for width in (32, 4, 1):
        parts = stored(parts.mapInArrow(_cut_segments(width, length), parts.schema)
                       .withColumn("content", F.xxhash64("data")), "repeats")
        variants = stored(parts.groupBy("anchor", "content").agg(F.sum("copies").alias("n")), "repeats")
        shared = stored(variants.groupBy("anchor").agg(F.count("*").alias("variants")), "repeats")
        judged = stored(parts.join(variants, ["anchor", "content"]).join(shared, "anchor"), "repeats")
        spans = spans.unionByName(judged.filter("n > 1 AND copies = 1").select("doc_key", "start", "stop"))
        parts = judged.filter("variants > 1").select(*(c for c in parts.columns if c != "content"))
    return spans


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """All windows that also start elsewhere: ``doc_key``, ``start``, ``stop`` (of window starts)."""
    cut = stored(texts.mapInArrow(lambda batches: _cut_texts(batches, length), SEGMENT), "repeats")
    variants = stored(cut.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_key", "start", "stop", "place")).alias("one")), "repeats")
    whole = cut.join(variants.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    contested = stored(variants.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest")).filter("variants > 1 AND fewest = 1"), "repeats")
    wanted = variants.join(contested, "anchor").select("one.doc_key", F.struct(
        "anchor", "copies", "one.start", "one.stop", "one.place", "variants").alias("part"))
    listed = stored(wanted.groupBy("doc_key").agg(F.collect_list("part").alias("parts")), "repeats")
    one_text = texts.join(listed.hint("merge"), "doc_key").dropDuplicates(["doc_key"])
    read = stored(one_text.mapInArrow(
        lambda batches: _read_segments(batches, length), "doc_key long, anchor long, copies long, start long, stop long, place long, data binary")
        .join(contested.select("anchor", "variants"), "anchor"), "repeats")

    searched = (read.filter(F.col("variants") <= COMMON_VARIANTS).drop("variants").repartition("anchor")
                .sortWithinPartitions("anchor").mapInArrow(
                    lambda batches: _search(batches, length), "doc_key long, start long, stop long"))
    spans = whole.select("doc_key", "start", "stop").unionByName(searched)
    common = read.filter(F.col("variants") > COMMON_VARIANTS).drop("variants")
    return spans if common.isEmpty() else spans.unionByName(_common_spans(common, length))


def _without(data: bytes, spans: list[dict], length: int) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of runs cut out."""
    kept, done, runs = [], 0, 0
    for span in sorted(spans, key=lambda x: x["start"]):
        if span["start"] > done or not runs:
            kept.append(data[done:span["start"]])
            runs += 1
        done = max(done, span["stop"] + length - 1)
    return b"".join([*kept, data[done:]]), runs


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, runs, left = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = text.encode()
            kept, cut = _without(data, spans or [], length)
            sizes.append(len(data))
            runs.append(cut)
            left.append(kept)
        removed = [size - len(kept) for size, kept in zip(sizes, left, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(left, pa.binary())],
            names=["document", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every string of ``length`` bytes or more that also starts elsewhere out of all documents.

    Returns ``document`` (the row's columns but its text), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_bytes``, which may begin or end within a character.  All
    occurrences go, the first included, and overlapping ones are judged on the input.  A null
    text counts as empty.  Rows that repeat an id and its text are two documents with one text.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("document"),
                        text.alias("text"), F.xxhash64("doc_id", text).alias("doc_key"))
    spans = stored(repeated_spans(texts.select("doc_key", "text"), length), "repeats")
    listed = spans.distinct().groupBy("doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = texts.join(listed.hint("merge"), "doc_key", "left").select("document", "text", "spans")
    schema = joined.select("document").schema.add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept_bytes", "binary")
    return joined.mapInArrow(lambda batches: _remove(batches, length), schema)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from ``text`` (and ``n_chars`` counted anew, if there).

    Characters that a cut split are dropped.  A document of which nothing is left goes.
    """
    cut = cut_repeated_strings(docs, length).filter("n_removed < n_bytes OR n_removed = 0")
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept_bytes").cast("string"))
    whole = cut.withColumn("_text", text)
    return whole.select(*(
        F.col("_text").alias(c) if c == "text" else
        F.char_length("_text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else
        F.col("document")[c].alias(c) for c in docs.columns))
