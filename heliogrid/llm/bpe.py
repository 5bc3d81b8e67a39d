"""Encode and decode documents with a word-level BPE vocabulary.

A batch of texts is cut into words at once, each distinct word is encoded once, and the ids
are dealt back to the texts.  Frequent words come from a transducer lexicon; the others are
merged pair by pair, all words of a batch side by side.  The vocabulary file must describe a
lower-casing BPE with word-end marks; the result equals what the ``tokenizers`` library gives.

Token ids are packed as little-endian unsigned 32-bit integers, as training shards hold them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliogrid.llm.frames import stored, texts_of
from heliogrid.llm.lexicon import compile_lexicon, find, hash_slots, look_up, map_lexicon, share_lexicon
from heliogrid.llm.words import span_hashes

LEXICON_WORDS = 50_000
CHUNK_CHARS = 1_000_000      # characters cut at once; a longer text is a chunk of its own
WORD_END = "</w>"
SPACE, LETTER, DIGIT, OTHER, RARE = range(5)
WHITE_SPACE = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
NO_PAIR = np.iinfo(np.int64).max


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower case of each character of the basic plane.

    RARE marks characters that combine, decompose, change length in lower case or are
    unassigned; texts with them are left to the library.
    """
    kinds, lower = np.full(0x10001, RARE, np.uint8), np.arange(0x10001, dtype=np.uint32)
    for code in range(0x10000):
        char = chr(code)
        group = unicodedata.category(char)[0]
        plain = (group in "LNPSZ" or code < 0xA0) and not 0x1100 <= code < 0x1200 and len(char.lower()) == 1
        if plain and unicodedata.normalize("NFC", char) == char:
            lower[code] = ord(char.lower())
            kinds[code] = (SPACE if code in WHITE_SPACE else
                           LETTER if group == "L" else DIGIT if group == "N" else OTHER)
    return kinds, lower


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordBpe:
    """The vocabulary, ready to encode batches; ``lexicon`` may be empty."""

    def __init__(self, vocabulary: str, lexicon: dict[str, np.ndarray] | None = None):
        model = json.loads(vocabulary)["model"]
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        ids = model["vocab"]
        symbols = _byte_symbols()
        self.byte_ids = np.array([[ids[s] for s in symbols], [ids[s + WORD_END] for s in symbols]], np.int64)
        # Pairs in order of rank, so that a pair's position is its rank.
        self.pairs = np.array([ids[a] << 32 | ids[b] for a, b in model["merges"]], np.int64)
        self.pair_slots = hash_slots(self.pairs)
        self.merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        self.kinds, self.lower = _character_tables()
        self.lexicon = lexicon or compile_lexicon({})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        return [ids for chunk in _chunks(texts) for ids in self._encode_chunk(chunk)]

    def _encode_chunk(self, texts: list[str]) -> list[np.ndarray]:
        joined = "\n".join(texts)
        rare = [i for i, t in enumerate(texts) if any(s in t for s in self.specials)] if "<|" in joined else []
        codes = np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), 0x10000)
        kinds = self.kinds[codes]
        if (kinds == RARE).any():
            bounds = np.cumsum([len(t) + 1 for t in texts])
            rare = sorted({*rare, *np.searchsorted(bounds, np.flatnonzero(kinds == RARE), "right").tolist()})
        if rare:
            rest = self._encode_chunk(["" if i in set(rare) else t for i, t in enumerate(texts)])
            for i in rare:
                rest[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            return rest
        return self._encode_plain(texts, self.lower[codes], kinds)

    def _encode_plain(self, texts: list[str], chars: np.ndarray, kinds: np.ndarray) -> list[np.ndarray]:
        starts, data, first, last = self._spelled(chars, kinds)
        word_of, words = self._distinct(data, first, last)
        sizes, ids = self._encode_words(data, first[words], last[words])

        begin = np.concatenate([[0], np.cumsum(sizes)])
        each = sizes[word_of]
        upto = np.concatenate([[0], np.cumsum(each)])
        flat = ids[np.repeat(begin[word_of] - upto[:-1], each) + np.arange(upto[-1])].astype(np.uint32)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = upto[np.searchsorted(starts, text_ends)]
        return np.split(flat, cuts[:-1])

    @classmethod
    def _spelled(cls, chars: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each word starts among the characters, and the UTF-8 bytes with its first and last place."""
        starts, ends = cls._words(chars, kinds)
        data = np.frombuffer(chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        at = np.concatenate([[0], np.cumsum(1 + (chars >= 0x80) + (chars >= 0x800).astype(np.int64) + (chars >= 0x10000))])
        return starts, data, at[starts], at[ends]

    @staticmethod
    def _words(chars: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words: runs of letters, single digits, runs of other signs,
        and the English endings 's 't 're 've 'm 'll 'd."""
        begins = (kinds != SPACE) & (kinds == DIGIT)
        begins[1:] |= (kinds[1:] != SPACE) & (kinds[1:] != kinds[:-1])
        begins[:1] |= kinds[:1] != SPACE
        for quote in np.flatnonzero((chars == ord("'")) & begins):
            ending = chars[quote + 1:quote + 3].tobytes().decode("utf-32-le")
            size = 2 if ending[:1] in ("s", "t", "m", "d") else 3 if ending in ("re", "ve", "ll") else 0
            if size:
                begins[quote + 1] = False
                if quote + size < len(chars) and kinds[quote + size] == LETTER:
                    begins[quote + size] = True
        breaks = np.flatnonzero(begins | (kinds == SPACE))
        is_word = begins[breaks]
        return breaks[is_word], np.append(breaks[1:], len(chars))[is_word]

    @staticmethod
    def _distinct(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number the distinct words: the number of each word, and one occurrence of each number."""
        numbers, distinct = pd.factorize(span_hashes(data, first, last))
        occurrence = np.empty(len(distinct), np.int64)
        occurrence[numbers[::-1]] = np.arange(len(numbers))[::-1]
        return numbers, occurrence

    def _encode_words(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all their ids in order."""
        number = look_up(self.lexicon, data, first, last)
        known = np.flatnonzero(number >= 0)
        begin, end = (self.lexicon["starts"][number[known] + i] for i in (0, 1))
        sizes = end - begin
        upto = np.cumsum(sizes) - sizes
        ids = self.lexicon["ids"][np.repeat(begin - upto, sizes) + np.arange(sizes.sum())]
        unseen = np.flatnonzero(number < 0)
        word, merged = self._merge(data, first[unseen], last[unseen])
        word = np.concatenate([np.repeat(known, sizes), unseen[word]])
        return np.bincount(word, minlength=len(first)), np.concatenate([ids, merged])[np.argsort(word, kind="stable")]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = find(self.pairs, self.pair_slots, left << 32 | right)
        return np.where(rank < 0, NO_PAIR, rank)

    def _merge(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of many words side by side: in every round each word joins its
        best-ranked pair.  Returns the word number of every remaining symbol, and the symbols."""
        sizes = last - first
        word = np.repeat(np.arange(len(first)), sizes)
        if not len(word):
            return word, word
        upto = np.cumsum(sizes) - sizes
        ends = np.zeros(len(word), np.int64)
        ends[upto + sizes - 1] = 1
        symbol = self.byte_ids[ends, data[np.repeat(first - upto, sizes) + np.arange(len(word))]]
        rank = np.full(len(word), NO_PAIR)
        inner = np.flatnonzero(ends == 0)
        rank[inner] = self._ranks(symbol[inner], symbol[inner + 1])
        done_words, done_symbols = [], []
        while len(word):
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(word))))
            finished = best == NO_PAIR
            if finished.any():
                done_words.append(word[finished])
                done_symbols.append(symbol[finished])
                word, symbol, rank, best = (x[~finished] for x in (word, symbol, rank, best))
                if not len(word):
                    break
            join = np.flatnonzero(rank == best)
            # In a run such as "aaa" the pairs overlap: the first of each two is joined.
            run = np.concatenate([[True], np.diff(join) != 1])
            place = np.arange(len(join))
            join = join[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[join] = self.merged[rank[join]]
            stay = np.ones(len(word), bool)
            stay[join + 1] = False
            joined = join - np.arange(len(join))
            word, symbol, rank = word[stay], symbol[stay], rank[stay]
            stale = np.zeros(len(word) + 1, bool)
            stale[joined] = stale[joined - 1] = True     # -1 is the spare last place
            changed = np.flatnonzero(stale[:-1])
            rank[changed] = NO_PAIR
            changed = changed[word[changed] == word[np.minimum(changed + 1, len(word) - 1)]]
            changed = changed[changed + 1 < len(word)]
            rank[changed] = self._ranks(symbol[changed], symbol[changed + 1])
        return np.concatenate(done_words), np.concatenate(done_symbols)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read on the driver and handed to the tasks (under 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk: list[str] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct letter run of a chunk of texts, with the number of its occurrences."""
    kinds, lower = _character_tables()
    for batch in batches:
        for texts in _chunks(batch.column("text").to_pylist()):
            codes = np.minimum(np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32), 0x10000)
            starts, data, first, last = WordBpe._spelled(lower[codes], kinds[codes])
            letters = kinds[codes[starts]] == LETTER
            first, last = first[letters], last[letters]
            numbers, occurrence = WordBpe._distinct(data, first, last)
            spelled = data.tobytes()
            words = [spelled[a:b].decode() for a, b in zip(first[occurrence].tolist(), last[occurrence].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array(np.bincount(numbers, minlength=len(words)))], names=["word", "n"])


def frequent_words(docs: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent letter runs of all texts, ties by name; at most ``words`` reach the driver.

    How many words share a frequency tells which ones are rare enough to leave out before the
    rest is sorted, so that no task offers the driver words that cannot be among them.
    """
    counted = stored(texts_of(docs).select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "words")
    least = seen = 0
    for row in counted.groupBy("n").count().orderBy(F.desc("n")).limit(words).collect():
        least, seen = row["n"], seen + row["count"]
        if seen >= words:
            break
    frequent = counted.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(words)
    return [row["word"] for row in frequent.collect()]


def build_lexicon(docs: DataFrame, vocabulary: str, words: int = LEXICON_WORDS) -> str:
    """Compile the corpus's frequent words with their ids and share the lexicon with the executors."""
    bpe = WordBpe(vocabulary)
    frequent = frequent_words(docs, words)
    entries = {word.encode(): ids.tolist() for word, ids in zip(frequent, bpe.encode(frequent), strict=True)}
    return share_lexicon(docs.sparkSession, compile_lexicon(entries))


def batch_encoder(vocabulary: str, lexicon: str | None = None) -> Callable[[list[str]], list[np.ndarray]]:
    """An encoder for use inside a task."""
    return WordBpe(vocabulary, map_lexicon(lexicon) if lexicon else None).encode


def _speller(vocabulary: str) -> Callable[[np.ndarray], str]:
    """The text that token ids spell.  The vocabulary has no rule for joining tokens, so they
    stand apart, word-end marks kept."""
    library = Tokenizer.from_str(vocabulary)
    tokens = [library.id_to_token(i) for i in range(library.get_vocab_size())]
    return lambda ids: " ".join([tokens[i] for i in ids.tolist()])


def encode_documents(docs: DataFrame, vocabulary: str, lexicon: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the packed token ``ids`` of every whole text.

    A null or empty text has no tokens; repeated rows are encoded each.  ``decoded`` adds the
    ``text`` that the packed ids spell, as :func:`decode_documents` does, in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = batch_encoder(shared.value, lexicon)
        spell = _speller(shared.value) if decoded else None
        for batch in batches:
            row = 0
            for texts in _chunks(batch.column("text").to_pylist()):
                ids = encoder(texts)
                packed = [x.astype("<u4").tobytes() for x in ids]
                columns = {"doc_id": batch.column("doc_id").slice(row, len(texts)),
                           "n_tokens": pa.array([len(x) for x in ids], pa.int64()), "ids": pa.array(packed, pa.binary())}
                if spell:
                    columns["text"] = pa.array([spell(np.frombuffer(x, "<u4")) for x in packed], pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                row += len(texts)

    return texts_of(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the ``text`` that the ids spell, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _speller(shared.value)
        for batch in batches:
            texts = [spell(np.frombuffer(packed, "<u4")) for packed in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, text string")
