"""Find credentials in texts: by their written form, and by how badly a tokenizer compresses them.

Assignments to password-like names, access keys and long hexadecimal strings are found by
pattern.  Any other long string without spaces is cut into tokens: words, names and paths take
several characters a token, random strings fewer than two.  Strings of digits, digests in
their usual lengths, identifiers such as UUIDs and plain words are left out first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.frames import texts_of

CHUNK_CHARS = 4_000_000      # text scanned at once; a longer text is a chunk of its own
LEAST_CHARS = 20             # shorter strings hold too few tokens to tell
CHARS_PER_TOKEN = 2.0        # of 1,000 random strings of letters and digits, one reaches it
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+={0,2}" % LEAST_CHARS)
HARMLESS = re.compile(
    r"[0-9TZ+/_=-]+"                                                        # numbers, times, rules
    r"|(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"   # digests
    r"|sha(?:256-[A-Za-z0-9+/]{43}=|384-[A-Za-z0-9+/]{64}|512-[A-Za-z0-9+/]{86}==)"   # digests of web resources
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"                # UUIDs
    r"|[A-Z]?[a-z]+|[A-Z]+")                                                # words

# How the vocabulary's texts are cut before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """A vocabulary of byte strings and their ranks, read on the driver and handed to the tasks (under 2 MB)."""
    with open(path, "rb") as file:
        return file.read()


def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer that a rank file describes."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def patterned(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every credential that has a known form."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    return spans + [(m.start(), m.end(), kind) for kind, form in (("access", ACCESS_KEY), ("hex", HEX)) for m in form.finditer(text)]


def random_strings(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """Start, end and kind of every long string that takes a token for fewer than two characters."""
    return [(m.start(), m.end(), "random") for m in UNBROKEN.finditer(text) if not HARMLESS.fullmatch(m[0])
            and len(m[0]) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(m[0]))]


def find_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, str]]:
    """All spans in order of start, then kind; random strings only where no other span lies."""
    spans = patterned(text)
    taken = sorted((start, end) for start, end, _ in spans)
    starts = [start for start, _ in taken]
    reach = np.maximum.accumulate([0, *(end for _, end in taken)])
    spans += [(start, end, kind) for start, end, kind in random_strings(text, encoding)
              if reach[np.searchsorted(starts, end)] <= start]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    row = size = 0
    for stop, text in enumerate(texts):
        if stop > row and size + len(text) > CHUNK_CHARS:
            yield row, texts[row:stop]
            row, size = stop, 0
        size += len(text)
    if texts:
        yield row, texts[row:]


def find_secrets(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``): characters from
    ``start`` up to ``end`` look like a credential.

    Spans are in order of start, then kind; those of different kinds may overlap, but a random
    string is listed only where no pattern matched.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(shared.value)
        for batch in batches:
            for row, texts in _chunks(batch.column("text").to_pylist()):
                # No pattern crosses a line break, so all texts of a chunk are scanned as one.
                bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
                found: list[list[dict]] = [[] for _ in texts]
                for start, end, kind in find_spans("\n".join(texts), encoding):
                    text = int(np.searchsorted(bounds, start, "right")) - 1
                    found[text].append({"kind": kind, "start": start - bounds[text], "end": end - bounds[text]})
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.array(found, spans)],
                                                 names=["doc_id", "spans"])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return texts_of(docs).mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def spans_of(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
