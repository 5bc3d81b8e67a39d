"""Fill-in-the-middle training texts: cut a document in three and move the middle to the end.

Cuts fall between units, a word with the white space before it, and are asked for by number.
Texts are laid out in blocks of fixed size whose numbers of units and of characters stand in
two Fenwick trees: descending the first finds the block of a cut, a search inside the block the
place, and sums over the second the characters before it.  All cuts of a batch descend together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.frames import texts_of

BLOCK_BYTES = 256
CHUNK_BYTES = 4_000_000      # text laid out at once; a longer text is a chunk of its own
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


class FenwickTree:
    """Sums over the first blocks, and the block in which a sum is reached."""

    def __init__(self, counts: np.ndarray):
        sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        at = np.arange(len(sums))
        self.tree = sums - sums[at & (at - 1)]

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """The sum over all blocks before each of ``blocks``."""
        total, at = np.zeros(len(blocks), np.int64), blocks.copy()
        while at.any():
            total += self.tree[at]
            at &= at - 1
        return total

    def descend(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block with the ``wanted``-th item (from 1), and which item of the block it is."""
        at, rest = np.zeros(len(wanted), np.int64), wanted.astype(np.int64)
        for bit in reversed(range((len(self.tree) - 1).bit_length())):
            ahead = at + (1 << bit)
            inside = ahead < len(self.tree)
            step = self.tree[np.where(inside, ahead, 0)]
            go = inside & (step < rest)
            at, rest = np.where(go, ahead, at), np.where(go, rest - step, rest)
        return at, rest


class CutFinder:
    """Places in texts that lie end to end in ``data``, each beginning at one of ``bounds``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        space = SPACE[data]
        ends = ~space
        ends[:-1] &= space[1:]
        ends[bounds[1:][np.diff(bounds) > 0] - 1] = True     # a text's last unit ends with it
        chars = (data & 0xC0) != 0x80
        padding = np.zeros(-len(data) % BLOCK_BYTES, bool)
        self.ends, self.chars = (np.concatenate([x, padding]).reshape(-1, BLOCK_BYTES) for x in (ends, chars))
        self.units, self.characters = FenwickTree(self.ends.sum(1)), FenwickTree(self.chars.sum(1))

    def _before(self, places: np.ndarray, tree: FenwickTree, marks: np.ndarray) -> np.ndarray:
        block, inside = np.divmod(places, BLOCK_BYTES)
        local = marks[np.minimum(block, len(marks) - 1)] & (np.arange(BLOCK_BYTES) < inside[:, None]) if len(marks) else marks
        return tree.before(block) + local.sum(1)

    def units_before(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte place."""
        return self._before(places, self.units, self.ends) if len(self.ends) else np.zeros(len(places), np.int64)

    def characters_before(self, places: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte place."""
        return self._before(places, self.characters, self.chars) if len(self.chars) else np.zeros(len(places), np.int64)

    def end_of(self, units: np.ndarray) -> np.ndarray:
        """The byte place after each unit, counted from 1 over all texts."""
        block, rest = self.units.descend(units)
        return block * BLOCK_BYTES + (np.cumsum(self.ends[block], 1) >= rest[:, None]).argmax(1) + 1


def _layouts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of a text column: the first row, the bytes, and where each text begins and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, content[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in _layouts(batch.column("text")):
            rows = batch.slice(row, len(bounds) - 1)
            finder, start = CutFinder(data, bounds), bounds[:-1]
            first = finder.units_before(start)
            units = finder.units_before(bounds[1:]) - first
            cuts = np.stack([rows.column(name).to_numpy() % (units + 1) for name in ("draw_1", "draw_2")])
            places = np.stack([start, start, start, bounds[1:]])
            for place, cut in zip(places[1:3], np.sort(cuts, axis=0), strict=True):
                inner = np.flatnonzero(cut)
                place[inner] = finder.end_of(first[inner] + cut[inner])
            chars = np.diff([finder.characters_before(p) for p in places[:3]], axis=0)
            text, outputs = data.tobytes(), []
            for form, (a, b, c, d) in zip(rows.column("form").to_pylist(), places.T.tolist(), strict=True):
                prefix, middle, suffix = text[a:b], text[b:c], text[c:d]
                outputs.append(
                    text[a:d] if form == "plain" else
                    b"%b%b%b%b%b%b" % (PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle) if form == "psm" else
                    b"%b%b%b%b%b%b" % (SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle))
            plain = rows.column("form").to_numpy(zero_copy_only=False) == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(units), rows.column("form"), *(pa.array(x, mask=plain) for x in chars),
                 pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 42, moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``moved_percent`` of the documents: ``doc_id``, ``n`` units, ``form``,
    ``prefix_chars``, ``middle_chars`` and the ``output`` text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` for
    a text left as it is; so is an empty or null text and one that contains a marker itself.  The
    choice and both cuts follow from ``seed`` and ``doc_id`` alone: repeated rows give equal
    results, and rows without an id all use the same numbers.  Cuts may coincide, which leaves
    a part empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("text") == "") | marked | (draws[2] % 100 >= moved_percent), "plain").when(
        draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    return texts_of(docs).select("doc_id", "text", draws[0].alias("draw_1"), draws[1].alias("draw_2"), form.alias("form")).mapInArrow(
        _rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one.

    No part holds a marker, so the three markers cut the output into its parts.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
