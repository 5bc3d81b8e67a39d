"""Hash the words of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

CHUNK_BYTES = 4_000_000      # text hashed at once; a longer text is a chunk of its own
GRAM_WORDS = 5
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 2**64)
_BYTE_MIX = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``data[first:last]``, equal for equal bytes wherever they stand."""
    powers = np.full(len(data) + 1, STEP_BACK, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_MIX[data] * powers[:-1], out=sums[1:])
    powers.fill(STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    return (sums[last] - sums[first]) * powers[first]


def folding(separators: bytes, lower: bool = True) -> np.ndarray:
    """A byte table for :func:`hashed_words`: 0 separates words, upper-case ASCII becomes lower."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 255               # never part of UTF-8
    table[list(separators)] = 0
    return table


# Words of letters, digits and everything beyond ASCII.
PLAIN_WORDS = folding(bytes(b for b in range(128) if not chr(b).isalnum()))


def hashed_words(texts: pa.Array, table: np.ndarray = PLAIN_WORDS) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column of texts into chunks: its rows, the hashes of all their words in order,
    and each text's number of words."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[row:stop + 1] - offsets[row]
        data = table[content[offsets[row]:offsets[stop]]]
        # A separator before the chunk, and a break where a text begins.
        inside = np.concatenate([[False], data != 0, [False]])
        begins, ends = inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[edges + 1]
        ends[edges] = inside[edges]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        yield slice(row, stop), span_hashes(data, first, last), np.diff(np.searchsorted(first, bounds))
        row = stop


def labelled_grams(words: np.ndarray, counts: np.ndarray, size: int = GRAM_WORDS,
                   within: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, told apart by how often the run came before in
    its text (or among the ``within`` runs that end with it), and each text's number of them.

    A text of fewer words has one gram, all of its words; so has a text without words.
    """
    starts = np.cumsum(counts) - counts
    sums = np.zeros(len(words), np.uint64)
    for i in range(size):
        sums[:len(words) - i] += words[i:] * np.uint64(pow(STEP, i, 2**64)) if len(words) > i else np.uint64(0)
    grams = np.maximum(counts - size + 1, 1)
    upto = np.cumsum(grams) - grams
    at = np.repeat(starts - upto, grams) + np.arange(grams.sum())
    hashes = mix(np.append(sums, np.uint64(0))[np.minimum(at, len(words))])
    for short in np.flatnonzero(counts < size):
        own = words[starts[short]:starts[short] + counts[short]]
        hashes[upto[short]] = mix((own * np.array([pow(STEP, i + 1, 2**64) for i in range(len(own))], np.uint64))
                                  .sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), grams)
    number, distinct = pd.factorize(hashes ^ mix(text + np.uint64(1)))
    if len(distinct) < len(hashes):
        again = np.flatnonzero(np.bincount(number)[number] > 1)
        order = again[np.argsort(number[again], kind="stable")]
        new = np.concatenate([[True], number[order[1:]] != number[order[:-1]]])
        place = np.arange(len(order))
        before = place - np.maximum.accumulate(np.where(new, place, 0))
        if within:
            along = np.cumsum(new) * (len(hashes) + within) + order
            before = np.minimum(before, place - np.searchsorted(along, along - within, "right"))
        hashes[order] = np.where(before == 0, hashes[order], mix(hashes[order] + before.astype(np.uint64)))
    return hashes, grams
