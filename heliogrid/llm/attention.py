"""A small causal self-attention model over subword ids, in numpy.

To predict the next id, the last one attends to all ids before it within a window.  The adjacent
place casts what follows the last two ids in a whole corpus; every place further back casts
a repetition of its own id.  Queries, keys and distances decide how these are mixed, and the
result is a proper probability at every step.  Windows overlap by half and start with the text,
so every id is predicted once, and always from the same ids, whatever texts stand beside its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from heliogrid.llm.lexicon import find, hash_slots

TARGETS = 16                 # ids predicted per window; a window is twice as long
HEAD_IDS = 2047              # ids with queries, keys and followers of their own; all others share them
WIDTH = 8                    # length of the query and key vectors
RATE = 0.5                   # typical step of a query or key in the first round
SMOOTHING = 50.0
DISCOUNT = 0.75              # taken from every count of an id after others, for ids not seen there
UNREPEATED = np.float32(0.05)    # share of a distant place that goes to ids other than its own
BATCH_WINDOWS = 400

_PLACE = np.arange(TARGETS)
_DISTANCE = np.maximum(TARGETS + _PLACE[:, None] - np.arange(2 * TARGETS), 0)


@dataclass
class Followers:
    """What follows one and two of ``size`` symbols: listed pairs and triples with their shares.
    What is left of a pair goes to what follows its second symbol, and what is left there to all
    symbols by their frequency.  The wide tables are made where they are used."""

    size: int
    triples: np.ndarray
    triple_share: np.ndarray
    triple_once: np.ndarray      # what a single occurrence adds to the share
    pairs: np.ndarray
    pair_share: np.ndarray
    pair_once: np.ndarray        # by the pair's first symbol
    general: np.ndarray

    @classmethod
    def counted(cls, triples: tuple, contexts: tuple, pairs: tuple, symbols: np.ndarray) -> Followers:
        """From numbers and counts of the listed triples, of the pairs they begin with, of the pairs
        they end with, and the counts of all symbols."""
        size = len(symbols)
        times = np.ones(size * size)
        times[contexts[0]] = contexts[1]
        before = np.maximum(np.bincount(pairs[0] // size, pairs[1], size), symbols)
        once = 1 / times[triples[0] // size]
        return cls(size, triples[0], (np.maximum(triples[1] - DISCOUNT, 0) * once).astype(np.float32), once.astype(np.float32),
                   pairs[0], (np.maximum(pairs[1] - DISCOUNT, 0) / before[pairs[0] // size]).astype(np.float32),
                   (1 / np.maximum(before, 1)).astype(np.float32), ((symbols + 0.5) / (symbols + 0.5).sum()).astype(np.float32))

    @cached_property
    def slots(self) -> np.ndarray:
        return hash_slots(self.triples)

    @cached_property
    def left(self) -> np.ndarray:
        return (1 - np.bincount(self.triples // self.size, self.triple_share, self.size**2)).astype(np.float32)

    @cached_property
    def left_after_one(self) -> np.ndarray:
        return (1 - np.bincount(self.pairs // self.size, self.pair_share, self.size)).astype(np.float32)

    @cached_property
    def after_one(self) -> np.ndarray:
        table = np.zeros(self.size**2, np.float32)
        table[self.pairs] = self.pair_share
        table = table.reshape(self.size, self.size)
        table += self.left_after_one[:, None] * self.general
        return table.ravel()

    def chance(self, first: np.ndarray, second: np.ndarray, target: np.ndarray, counted: bool = False) -> np.ndarray:
        """The chance of each target after two symbols.  Where these very places were ``counted``, it
        is about what the rest of the corpus would give, so that texts don't vouch for themselves."""
        pair = first.astype(np.int64) * self.size + second
        at = find(self.triples, self.slots, (pair * self.size + target).ravel()).reshape(pair.shape)
        listed = np.where(at >= 0, self.triple_share[at], np.float32(0)) if len(self.triples) else np.zeros(pair.shape, np.float32)
        left, single = self.left[pair], self.after_one[second.astype(np.int64) * self.size + target]
        if counted and len(self.triples):
            own = np.where(at >= 0, np.minimum(listed, self.triple_once[at]), np.float32(0))
            listed, left = listed - own, left + own
            single = np.maximum(single - self.pair_once[second], self.left_after_one[second] * self.general[target])
        return listed + left * single


@dataclass
class Symbols:
    """``group`` maps ids to symbols, the last id being a text's end (symbol 0), and ``share`` is an
    id's share of its symbol, and ``share_elsewhere`` what it would be with one occurrence less."""

    group: np.ndarray
    share: np.ndarray
    share_elsewhere: np.ndarray

    @classmethod
    def counted(cls, counts: np.ndarray) -> Symbols:
        """From how often each id occurs."""
        head = np.argsort(-counts, kind="stable")[:HEAD_IDS - 1]
        group = np.full(len(counts) + 1, HEAD_IDS, np.int32)
        group[head] = np.arange(1, len(head) + 1)
        group[-1] = 0
        rare = group[:-1] == HEAD_IDS
        total = max((counts[rare] + 0.1).sum(), 1e-9)
        return cls(group, *(np.append(np.where(rare, (np.maximum(counts - less, 0) + 0.1) / total, 1), 1).astype(np.float32)
                            for less in (0, 1)))

    def triples(self, texts: list[np.ndarray]) -> np.ndarray:
        """Every predicted symbol with the two before it, as one number."""
        ids, owner = lay_out(texts, len(self.group) - 1)
        symbols, size = self.group[ids].astype(np.int64), HEAD_IDS + 1
        return ((symbols[:-2] * size + symbols[1:-1]) * size + symbols[2:])[(owner[2:] == owner[1:-1]) & (owner[2:] > 0)]


@dataclass
class AttentionModel:
    symbols: Symbols
    followers: Followers
    query: np.ndarray
    key: np.ndarray
    reach: np.ndarray            # by distance

    @classmethod
    def untrained(cls, symbols: Symbols, followers: Followers) -> AttentionModel:
        random = np.random.default_rng(11)
        query, key = (random.normal(0, 0.3, (followers.size, WIDTH)).astype(np.float32) for _ in range(2))
        query[:, 0], key[:, 0] = 1, 0        # lets a key ask for attention by itself
        reach = np.full(2 * TARGETS, -5, np.float32)
        reach[1] = 0
        return cls(symbols, followers, query, key, reach)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each text: its ids and the end that follows them."""
        total = np.zeros(len(texts) + 1)
        for ids, owner in windows(texts, len(self.symbols.group) - 1):
            *_, mixed, _ = self._mix(ids, owner)
            total += np.bincount(owner[:, TARGETS:].ravel(), np.log10(mixed).ravel(), minlength=len(total))
        return total[1:]

    def _mix(self, ids: np.ndarray, owner: np.ndarray, counted: bool = False):
        """Symbols, attention weights, each place's chance for the target, the mixed chance (1
        where nothing is predicted), and where something is."""
        symbols = self.symbols.group[ids]
        asking, target = symbols[:, TARGETS - 1:-1], symbols[:, TARGETS:]
        weight = np.matmul(self.query[asking], self.key[symbols].transpose(0, 2, 1))
        weight += self.reach[_DISTANCE]
        np.exp(weight, out=weight)
        weight *= (_DISTANCE > 0) & (owner[:, TARGETS:, None] == owner[:, None, :])
        weight /= np.maximum(weight.sum(axis=2, keepdims=True), np.float32(1e-30))
        share = (self.symbols.share_elsewhere if counted else self.symbols.share)[ids[:, TARGETS:]]
        chance = (ids[:, TARGETS:, None] == ids[:, None, :]) * (1 - UNREPEATED)
        chance += (UNREPEATED * share * self.followers.general[target])[:, :, None]
        chance[:, _PLACE, _PLACE + TARGETS - 1] = share * self.followers.chance(
            symbols[:, TARGETS - 2:-2], asking, target, counted)
        predicted = (owner[:, TARGETS:] == owner[:, TARGETS - 1:-1]) & (owner[:, TARGETS:] > 0)
        mixed = np.where(predicted, np.einsum("btc,btc->bt", weight, chance), np.float32(1))
        return symbols, weight, chance, mixed, predicted

    def lessons(self, texts: list[np.ndarray]) -> np.ndarray:
        """What some texts teach, in one row of numbers that may be added up over a corpus: slopes of
        queries and keys, and attention by distance as it was and as it should have been."""
        size = len(self.query)
        query, key = np.zeros((WIDTH, size)), np.zeros((WIDTH, size))
        given, due = np.zeros(2 * TARGETS), np.zeros(2 * TARGETS)
        for ids, owner in windows(texts, len(self.symbols.group) - 1):
            symbols, weight, chance, mixed, predicted = self._mix(ids, owner, counted=True)
            asking = symbols[:, TARGETS - 1:-1]
            weight *= predicted[:, :, None]
            chance *= weight
            chance /= mixed[:, :, None]
            given += np.bincount(_DISTANCE.ravel(), weight.sum(axis=0).ravel(), 2 * TARGETS)
            due += np.bincount(_DISTANCE.ravel(), chance.sum(axis=0).ravel(), 2 * TARGETS)
            slope = chance - weight
            for sums, at, pull in ((query, asking, slope @ self.key[symbols]),
                                   (key, symbols, slope.transpose(0, 2, 1) @ self.query[asking])):
                for i in range(WIDTH):
                    sums[i] += np.bincount(at.ravel(), pull[:, :, i].ravel(), size)
        return np.concatenate([query.ravel(), key.ravel(), given, due])

    def taught(self, lessons: np.ndarray, turn: int) -> AttentionModel:
        """The model after the summed lessons of many texts; steps shorten from turn to turn."""
        size = len(self.query)
        query, key = lessons[:2 * WIDTH * size].reshape(2, WIDTH, size).transpose(0, 2, 1)
        given, due = lessons[2 * WIDTH * size:].reshape(2, -1)
        times = self.followers.general[:, None] * max(due.sum(), 1.0)

        def step(slope: np.ndarray) -> np.ndarray:
            mean = slope / (times + SMOOTHING)
            return np.clip(RATE / (1 + turn) * mean / (np.sqrt((mean**2).mean(axis=0)) + 1e-12), -1, 1).astype(np.float32)
        change = step(query)
        change[:, 0] = 0
        reach = self.reach + np.log((due + 1) / (given + 1)).clip(-2, 2).astype(np.float32)
        return AttentionModel(self.symbols, self.followers, self.query + change, self.key + step(key), reach)


def lay_out(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each between two ends and from the start of a block, with the number of
    the text from 1; what fills the blocks up are ends of text 0."""
    sizes = np.array([len(t) for t in texts], np.int64)
    room = (sizes + 2) // TARGETS * TARGETS + TARGETS
    starts = TARGETS + np.cumsum(room) - room
    ids = np.full(TARGETS + room.sum(), end, np.int32)
    owner = np.zeros(len(ids), np.int32)
    for number, (start, text) in enumerate(zip(starts.tolist(), texts, strict=True), 1):
        ids[start + 1:start + 1 + len(text)] = text
        owner[start:start + len(text) + 2] = number
    return ids, owner


def windows(texts: list[np.ndarray], end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of windows, their ids and text numbers: a block to predict after the block before it."""
    blocks = [x.reshape(-1, TARGETS) for x in lay_out(texts, end)]
    for at in range(1, len(blocks[0]), BATCH_WINDOWS):
        stop = min(at + BATCH_WINDOWS, len(blocks[0]))
        ids, owner = (np.concatenate([x[at - 1:stop - 1], x[at:stop]], axis=1) for x in blocks)
        yield ids, owner
