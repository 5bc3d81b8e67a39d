"""Pack token streams into training sequences of equal attention cost.

Each task encodes its documents and packs them block by block, so nothing is shuffled and a
block bounds the memory.  Within a block the sequences' lengths add up exactly to the
tokens: full sequences, then a few shorter ones whose lengths are powers of two, which need
no padding either.  Documents go in descending order to the sequence with the lowest cost so
far that has room; a document that fits nowhere whole is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from heliogrid.llm.bpe import batch_encoder
from heliogrid.llm.frames import texts_of

SEQUENCE_TOKENS = 4096
BLOCK_TOKENS = 4_000_000     # tokens packed together
END_OF_DOCUMENT = 2
QUADRATIC = 1 / 4096         # cost of one attended pair in units of one token's linear cost


def pack(lengths: list[int], room: int = SEQUENCE_TOKENS) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) of
    every piece, and the number of sequences used."""
    pieces, sequences, rest = [], 0, []
    for number, length in enumerate(lengths):
        for start in range(0, length - room + 1, room):
            pieces.append((number, start, room, sequences, 0))
            sequences += 1
        if length % room:
            rest.append((length % room, number, length - length % room))
    full, left = divmod(sum(length for length, _, _ in rest), room)
    sizes = [room] * full + [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    free, size, cost = np.array(sizes, np.int64), np.array(sizes, np.int64), np.zeros(len(sizes))
    for length, number, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        while length:
            fitting = free >= length
            target = int(np.argmin(np.where(fitting if fitting.any() else free > 0, cost, np.inf)))
            taken = min(length, int(free[target]))
            pieces.append((number, start, taken, sequences + target, int(size[target] - free[target])))
            free[target] -= taken
            cost[target] += taken + QUADRATIC * taken * taken
            start, length = start + taken, length - taken
    return pieces, sequences + len(sizes)


def pack_documents(docs: DataFrame, vocabulary: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Encode all documents and pack them into sequences of at most 4096 tokens.

    Every document ends with token 2.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and the packed ``ids``.  A null or empty text is the one closing token.
    Which documents meet in a sequence follows from how the input is partitioned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def placed(ids: list[int], tokens: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces, used = pack([len(t) for t in tokens])
        number, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        return pa.RecordBatch.from_arrays([
            pa.array([ids[i] for i in number], pa.int64()), pa.array(start), pa.array(length),
            pa.array([len(tokens[i]) for i in number], pa.int64()), pa.array(sequence + first_sequence), pa.array(offset),
            pa.array([tokens[i][s:s + n].tobytes() for i, s, n, _, _ in pieces], pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), used

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = batch_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 40
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        size = 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encode(texts), strict=True):
                ids.append(doc_id)
                tokens.append(np.append(own, END_OF_DOCUMENT).astype("<u4"))
                size += len(tokens[-1])
                if size >= block_tokens:
                    packed, used = placed(ids, tokens, sequence)
                    yield packed
                    sequence, ids, tokens, size = sequence + used, [], [], 0
        if ids:
            yield placed(ids, tokens, sequence)[0]

    return texts_of(docs).mapInArrow(
        pack_partition, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
