"""Score documents with a language model and with the word frequencies of its training texts.

Word counts cover every training document.  The words that make up a millionth of them or
more, at most a million, go to every task; counts of all other words are joined to the
documents that use them.  The attention model learns from every training document too: which
subword follows which two others is counted, and queries and keys follow sums over all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliogrid.llm.attention import HEAD_IDS, AttentionModel, Followers, Symbols
from heliogrid.llm.bpe import WordBpe
from heliogrid.llm.frames import stored, texts_of
from heliogrid.llm.words import folding, hashed_words

ROUNDS = 4                   # steps of the attention model, each on its part of the training documents
COMMON_SHARE = 1_000_000     # a word is common when it is at least one in so many
FOLLOWER_SHARE = 2_000_000   # a subword after two others is listed when it is at least one in so many
BLOCK_ROWS = 500             # documents encoded and scored together
COUNTED_TOKENS = 4_000_000   # subwords counted together within a task
SPACED_WORDS = folding(b" \t\n\v\f\r")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word hash occurs in all texts: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.concatenate([w for _, w, _ in hashed_words(batch.column("text"), SPACED_WORDS)]
                                   or [np.zeros(0, np.uint64)])
            number, distinct = pd.factorize(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(number, minlength=len(distinct)).astype(np.int64))],
                names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sums(encoded: DataFrame, start: Callable, learn: Callable) -> DataFrame:
    """Add up over all texts what ``learn(start(), their ids)`` returns: numbers and an amount for each."""
    def tell(told: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        numbers, amounts = (np.concatenate(x) for x in zip(*told, strict=True))
        place, distinct = pd.factorize(numbers)
        return pa.RecordBatch.from_arrays(
            [pa.array(distinct.astype(np.int64)), pa.array(np.bincount(place, amounts, len(distinct)).astype(float))],
            names=["number", "amount"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting = start(), []
        for block in _blocks(batches):
            waiting.append(learn(known, unpacked(block.column("ids"))))
            if sum(len(numbers) for numbers, _ in waiting) >= COUNTED_TOKENS:
                yield tell(waiting)
                waiting = []
        if waiting:
            yield tell(waiting)

    return encoded.select("ids").mapInArrow(run, "number long, amount double").groupBy("number").agg(
        F.sum("amount").alias("amount"))


def unpacked(ids: pa.Array) -> list[np.ndarray]:
    """The ids of each text."""
    return [np.frombuffer(x, "<u2").astype(np.int32) for x in ids.to_pylist()]


def packed(ids: list[np.ndarray]) -> pa.Array:
    """The ids of each text in two bytes each, so that they take less room than the text."""
    return pa.array([x.astype("<u2").tobytes() for x in ids], pa.binary())


def _counts(sums: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = sums.toArrow()
    return rows["number"].to_numpy(), rows["amount"].to_numpy()


def _filled(sums: DataFrame, size: int) -> np.ndarray:
    numbers, amounts = _counts(sums)
    return np.bincount(numbers, amounts, size)


def learn_attention(encoded: DataFrame, vocabulary_size: int) -> AttentionModel:
    """Train the attention model on all texts, given by ``doc_id`` and ``ids``.

    Every text is counted, and every text is the lesson of one of ``ROUNDS`` rounds.  Only sums by
    subword, and followers that make up a share of ``FOLLOWER_SHARE`` or more, leave the tasks; rarer
    ones share what is left of their context, so the model stays small enough for every task.
    """
    context = encoded.sparkSession.sparkContext
    each = _sums(encoded, lambda: None, lambda _, texts: (ids := np.concatenate(texts), np.ones(len(ids))))
    symbols = Symbols.counted(_filled(each, vocabulary_size))

    def followed(_, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        triples = symbols.triples(texts)
        return triples, np.ones(len(triples))
    triples = stored(_sums(encoded, lambda: None, followed), "triples")
    size = HEAD_IDS + 1
    total = triples.agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]
    common = F.col("amount") * FOLLOWER_SHARE >= total

    def merged(number: Column) -> DataFrame:
        return triples.groupBy(number.alias("number")).agg(F.sum("amount").alias("amount"))
    number = F.col("number")
    followers = Followers.counted(
        _counts(triples.filter(common)), _counts(merged(F.floor(number / size)).filter(common)),
        _counts(merged(number % size**2).filter(common)), _filled(merged(number % size), size))

    model = AttentionModel.untrained(symbols, followers)
    shared = context.broadcast((symbols, followers))
    for turn in range(ROUNDS):
        learned = (model.query, model.key, model.reach)

        def lessons(model: AttentionModel, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            row = model.lessons(texts)
            return np.arange(len(row)), row
        part = encoded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        sums = _sums(part, lambda learned=learned: AttentionModel(*shared.value, *learned), lessons)
        model = model.taught(_filled(sums, model.lessons([]).size), turn)
    return model


def score_documents(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Log10 probabilities of all whole texts, learned from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words between white space, and an end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one smoothed
    word frequencies) and ``score`` (the attention model).  ``held_out`` may use ``doc_id``; a
    null result means that the text is learned from.  The vocabulary may have up to 65,536 subwords.  A null text counts as empty: one end.
    """
    spark = docs.sparkSession
    texts = texts_of(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    training = texts.filter(~F.col("held_out"))
    counts = stored(count_words(training), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    tokens, kinds = words + ends, distinct + (ends > 0)
    common = counts.filter(F.col("n") * COMMON_SHARE >= words).toArrow().sort_by("word")
    shared = spark.sparkContext.broadcast((vocabulary, common["word"].to_numpy(), common["n"].to_numpy()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, keys, known = shared.value
        bpe = WordBpe(vocabulary)
        for batch in _blocks(batches):
            for rows, words, sizes in hashed_words(batch.column("text"), SPACED_WORDS):
                part = batch.slice(rows.start, rows.stop - rows.start)
                number, distinct = pd.factorize(words.view(np.int64))
                at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
                seen = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                logs = np.where(seen, np.log10((known[at] if len(keys) else 0) + 1.0), 0)
                text = np.repeat(np.arange(len(sizes)), sizes)
                is_rare = ~seen[number]
                pair, pairs = pd.factorize(text[is_rare] * max(len(distinct), 1) + number[is_rare])
                order = np.argsort(pairs)
                owner, rare = np.divmod(pairs[order], max(len(distinct), 1))
                offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(sizes.astype(np.int64) + 1),
                    pa.array(np.bincount(text[~is_rare], minlength=len(sizes)).astype(np.int64)),
                    pa.array(np.bincount(text, logs[number], minlength=len(sizes)).astype(float)),
                    packed(bpe.encode(part.column("text").to_pylist())),
                    pa.ListArray.from_arrays(offsets, distinct[rare]),
                    pa.ListArray.from_arrays(offsets, np.bincount(pair, minlength=len(pairs))[order].astype(np.int32))],
                    names=["doc_id", "held_out", "n_tokens", "n_common", "common_log", "ids", "rare", "times"])

    # The row number is stored with the row, so it stays the same however often it is read.
    encoded = stored(texts.mapInArrow(
        encode, "doc_id long, held_out boolean, n_tokens long, n_common long, common_log double, ids binary, "
                "rare array<long>, times array<int>").withColumn("row", F.monotonically_increasing_id()), "subwords")
    trained = spark.sparkContext.broadcast(learn_attention(
        encoded.filter(~F.col("held_out")), Tokenizer.from_str(vocabulary).get_vocab_size()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            scores = pa.array(trained.value.log10(unpacked(block.column("ids"))))
            yield pa.RecordBatch.from_arrays([block.column("row"), scores], names=["row", "score"])

    scores = encoded.select("row", "ids").mapInArrow(score, "row long, score double")
    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    found = rare.join(counts.filter(F.col("n") * COMMON_SHARE < words), "word").groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"))
    zero = F.lit(0)
    return encoded.drop("ids", "rare", "times").join(scores, "row").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", zero) + F.log10(F.lit(ends + 1.0))
         - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"), "score")
