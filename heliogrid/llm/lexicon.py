"""A word lexicon as a minimal acyclic transducer, shipped to executors as a mapped file.

Words that end alike share states.  Every transition carries how many words sort before the
ones it leads to, so the outputs along a word's path add up to its number, and the number
finds its token ids.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from heliogrid.session import run_folder

PARTS = ("keys", "slots", "targets", "outputs", "final", "starts", "ids")


def hash_slots(keys: np.ndarray) -> np.ndarray:
    """An open-addressed hash table of distinct non-negative keys: their positions, or -1."""
    slots = np.full(1 << (4 * len(keys)).bit_length(), -1, np.int64)
    waiting = np.arange(len(keys))
    at = _slot(keys, slots)
    while len(waiting):
        free = slots[at[waiting]] < 0
        slots[at[waiting[free]]] = waiting[free]
        waiting = waiting[slots[at[waiting]] != waiting]
        at[waiting] = (at[waiting] + 1) % len(slots)
    return slots


def _slot(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - len(slots).bit_length())).astype(np.int64)


def find(keys: np.ndarray, slots: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key among ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1, np.int64)
    at = _slot(wanted, slots)
    found = slots[at]
    open_ = np.flatnonzero((found >= 0) & (keys[found] != wanted))
    while len(open_):
        at[open_] = (at[open_] + 1) % len(slots)
        found[open_] = slots[at[open_]]
        open_ = open_[(found[open_] >= 0) & (keys[found[open_]] != wanted[open_])]
    return found


def compile_lexicon(entries: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """The transducer of ``entries`` (word bytes to token ids) as flat arrays.

    ``keys`` are state * 256 + byte, hashed by ``slots``; state 0 is the start.
    """
    words = sorted(entries)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    counts: list[int] = []

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        """The number of the one state that accepts what this one accepts."""
        signature = (final, tuple(edges))
        if signature not in known:
            known[signature] = len(states)
            states.append(signature)
            counts.append(final + sum(counts[target] for _, target in edges))
        return known[signature]

    # The open path of the word read last: per depth, whether a word ends there and its edges.
    path: list[tuple[bool, list]] = [(False, [])]
    before = b""
    for word in [*words, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        while len(path) > shared + 1:
            final, edges = path.pop()
            path[-1][1].append((before[len(path) - 1], settle(final, edges)))
        path.extend((False, []) for _ in word[shared:])
        if word:
            path[-1] = (True, path[-1][1])
        before = word
    root = settle(*path[0])

    order = [root, *(s for s in range(len(states)) if s != root)]
    renamed = {state: i for i, state in enumerate(order)}
    rows = []
    for state in order:
        final, edges = states[state]
        passed = int(final)
        for byte, target in edges:
            rows.append((renamed[state] * 256 + byte, renamed[target], passed))
            passed += counts[target]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    sizes = [len(entries[word]) for word in words]
    return {"keys": table[:, 0], "slots": hash_slots(table[:, 0]), "targets": table[:, 1], "outputs": table[:, 2],
            "final": np.array([states[s][0] for s in order], np.int64),
            "starts": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
            "ids": np.array([i for word in words for i in entries[word]], np.int64)}


def look_up(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of many words ``data[start:end]`` at once; -1 for a word not in the lexicon."""
    found = np.full(len(starts), -1, np.int64)
    word = np.arange(len(starts))
    at, state, total = starts.astype(np.int64), np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    while len(word):
        over = at == ends[word]
        accepted = over & (lexicon["final"][state] > 0)
        found[word[accepted]] = total[accepted]
        word, at, state, total = (x[~over] for x in (word, at, state, total))
        edge = find(lexicon["keys"], lexicon["slots"], state * 256 + data[at])
        live = edge >= 0
        word, at, edge = word[live], at[live] + 1, edge[live]
        state, total = lexicon["targets"][edge], total[live] + lexicon["outputs"][edge]
    return found


def share_lexicon(spark: SparkSession, lexicon: dict[str, np.ndarray]) -> str:
    """Write the arrays into one file in the shared folder, hand it to every executor, and
    return its name for :func:`map_lexicon`."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{run_folder(spark, 'lexicon')}/{name}"
    sizes = np.array([len(lexicon[part]) for part in PARTS], np.int64)
    content = b"".join(x.astype("<i8").tobytes() for x in [sizes, *(lexicon[part] for part in PARTS)])
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = store.create(target)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(store.makeQualified(target).toString())
    return name


def map_lexicon(name: str) -> dict[str, np.ndarray]:
    """Memory-map a shared lexicon; the workers of an executor use the same pages."""
    content = np.memmap(SparkFiles.get(name), np.dtype("<i8"), mode="r")
    bounds = len(PARTS) + np.concatenate([[0], np.cumsum(content[:len(PARTS)])])
    return {part: content[bounds[i]:bounds[i + 1]] for i, part in enumerate(PARTS)}
