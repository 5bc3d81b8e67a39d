"""The training-data operators against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliogrid.llm import attention, bpe, exact_dedup, jobs, language_id, near_dedup, packing
from heliogrid.llm import quotations, substring_dedup, text_scoring, winnowing
from heliogrid.llm.links import chain_roots, connected_components
from heliogrid.llm.suffixes import repeated_starts
from heliogrid.session import run_folder

DOCUMENT = "doc_id long, text string, lang string, kept string, digest string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def invented(seed: int, words: int) -> str:
    """Made-up prose of random syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ten", "ra", "su", "é"], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, copies, repeated rows and clashing column names."""
    long, near = invented(1, 30_000), invented(2, 300).split()
    near[150] = "changed"
    texts = [None, "", "", "!!! 123", invented(2, 300), " ".join(near), long, invented(3, 4), invented(3, 4),
             "it's <|endoftext|> İ 漢字 é", "a" * 3_000, invented(4, 60) + " " + invented(5, 80), invented(6, 70) + " " + invented(5, 80)]
    rows = [(i, text, "xx", "clash", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None)], DOCUMENT)


def test_exact_copies_keep_the_largest_id_and_a_second_run_changes_nothing(spark, docs):
    index = run_folder(spark, "index")
    first = exact_dedup.find_copies(docs, index, buckets=4)
    rows = {r["doc_id"]: r for r in first.collect()}
    assert (rows[0]["keep_id"], rows[1]["keep_id"], rows[2]["kept"], rows[2]["group_size"]) == (2, 2, True, 3)
    assert rows[8]["kept"] and not rows[7]["kept"] and rows[None]["kept"]
    assert rows[3]["text_sha256"] == hashlib.sha256(b"!!! 123").hexdigest()
    assert sorted(map(str, first.collect())) == sorted(map(str, exact_dedup.find_copies(docs, index, buckets=4).collect()))
    later = spark.createDataFrame([(99, "", None, None, None), (98, "new", None, None, None)], DOCUMENT)
    assert [r["doc_id"] for r in exact_dedup.drop_copies(later, index, buckets=4).collect()] == [98]
    assert exact_dedup.drop_copies(docs, run_folder(spark, "index")).count() == 11


def test_an_index_reopened_with_other_settings_still_knows_its_texts(spark):
    """The second session has neither the table's catalog entry nor the same shuffle setting."""
    texts = spark.range(400).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    index = run_folder(spark, "index")
    assert exact_dedup.drop_copies(texts, index, buckets=8).count() == 400
    table, _ = exact_dedup.open_index(spark, index, 8)
    spark.sql(f"DROP TABLE {table}")
    assert exact_dedup.drop_copies(texts.selectExpr("doc_id + 1000 AS doc_id", "text"), index, buckets=4).isEmpty()


def test_frequent_words_match_counting(spark, docs):
    texts = [(r["text"] or "").lower() for r in docs.collect() if "İ" not in (r["text"] or "")]
    counts = Counter(word for text in texts for word in "".join(c if c.isalpha() else " " for c in text).split())
    found = bpe.frequent_words(docs.filter("text IS NULL OR NOT contains(text, 'İ')"), 30)
    assert found == sorted(counts, key=lambda word: (-counts[word], word.encode()))[:30]


def test_encoding_equals_the_library(spark, docs):
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    lexicon = bpe.build_lexicon(docs, vocabulary, words=40)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    once = bpe.encode_documents(docs, vocabulary, lexicon, decoded=True)
    assert sorted(map(str, once.collect())) == sorted(map(str, bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary, lexicon), vocabulary).collect()))
    for row in bpe.decode_documents(bpe.encode_documents(docs, vocabulary, lexicon), vocabulary).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["text"] == library.decode(ids, skip_special_tokens=False)
    pick, encoder = random.Random(3), bpe.WordBpe(vocabulary)
    odd = ["".join(pick.choices("ab'sltmdrev !1é²́\x00ß漢\n", k=40)) for _ in range(500)]
    assert [x.tolist() for x in encoder.encode(odd)] == [x.ids for x in library.encode_batch(odd, add_special_tokens=False)]


def test_replies_find_what_they_quote(spark):
    # Made-up messages.
    mails = [(1, "Shall we meet?\nBring the plan."), (2, "Yes, at noon.\n> Shall we meet?\n> Bring the plan."),
             (3, "Fine.\nOn Monday Ana wrote:\n> Yes, at noon.\n> > Shall we meet?"), (4, "Only this\n> Bring the plan."),
             (5, "> Never sent.\nWhat?"), (6, None), (7, "Shall we meet?\nBring the plan."), (None, "lost")]
    rows = {r["message_id"]: r for r in quotations.link_quotations(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert {i: (r["conversation_id"], r["parent_id"], r["depth"]) for i, r in rows.items()} == {
        1: (1, None, 0), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, None, 0), 6: (6, None, 0), 7: (7, None, 0)}
    assert rows[3]["text"] == "Fine." and rows[5]["text"] == "What?"


def test_conversations_that_open_alike_stay_apart(spark):
    # Made-up messages.
    mails = [(10 * i + j, text) for i in range(20) for j, text in enumerate(["Hello, any news?", f"News {i}.\n> Hello, any news?"])]
    rows = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r["message_id"]: r["conversation_id"] for r in rows} == {i: i // 10 * 10 for i, _ in mails}


def test_deeper_quotations_stand_in_for_missing_messages(spark):
    # Made-up messages.
    mails = [(1, "Where is the key?"), (2, "Thanks!\n> Under the mat.\n> > Where is the key?"),
             (3, "Good.\n> Lost one.\n>> Lost two.\n> > > Where is the key?")]
    rows = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in rows} == {1: None, 2: 1, 3: 1}


def test_links_are_followed_to_their_ends(spark):
    parents = spark.createDataFrame([(0, None), *((i, i - 1) for i in range(1, 40)), (50, None)], "node long, parent long")
    assert {tuple(r) for r in chain_roots(parents).collect()} == {*((i, 0, i) for i in range(40)), (50, 50, 0)}
    edges = spark.createDataFrame([(9, 8), (8, 7), (7, 1), (1, 9), (5, 4), (3, 3), *((i, i + 1) for i in range(20, 60))], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {9: 1, 8: 1, 7: 1, 1: 1, 5: 4, 4: 4} | {i: 20 for i in range(20, 61)}


def test_sequences_are_full_and_hold_every_token_once(spark, docs):
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    pieces = packing.pack_documents(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), vocabulary, block_tokens=20_000).collect()
    tokens, places = {}, {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert len(tokens.setdefault(p["doc_id"], b"")) == 4 * p["start"]
        tokens[p["doc_id"]] += p["ids"]
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    whole = {r["doc_id"]: r["ids"] for r in bpe.encode_documents(docs, vocabulary).collect() if r["doc_id"] is not None}
    assert {i: t[:-4] for i, t in tokens.items()} == {i: bytes(t) for i, t in whole.items()}
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_repeated_starts_match_counting():
    pick = random.Random(5)
    for size, length in ((400, 6), (90, 3), (2_000, 11)):
        data = bytes(pick.choices(b"ab", k=size))
        counts = Counter((data * 2)[i:i + length] for i in range(size))
        marks = repeated_starts(np.frombuffer(data, np.uint8), length)
        assert marks.tolist() == [counts[(data * 2)[i:i + length]] > 1 for i in range(size)]


@pytest.mark.parametrize("common_variants,length", [(4_000, 400), (3, 400), (4_000, 251)])
def test_repeated_strings_match_brute_force(spark, docs, monkeypatch, common_variants, length):
    monkeypatch.setattr(substring_dedup, "COMMON_VARIANTS", common_variants)
    shared = invented(9, 200)
    more = [(100 + i, invented(20 + i, 5 + i) + shared[i * 7:900 + i] + invented(60 + i, 30), None, None, None) for i in range(12)]
    rows = docs.unionByName(spark.createDataFrame(more, DOCUMENT))
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in rows.collect()]
    counts = Counter(data[i:i + length] for _, data in texts for i in range(len(data) - length + 1))
    expected = Counter()
    for doc_id, data in texts:
        keep = np.ones(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i:i + length]] > 1:
                keep[i:i + length] = False
        expected[doc_id, np.frombuffer(data, np.uint8)[keep].tobytes(), int((~keep).sum())] += 1
    found = substring_dedup.cut_repeated_strings(rows, length).collect()
    assert Counter((r["document"]["doc_id"], bytes(r["kept_bytes"]), r["n_removed"]) for r in found) == expected


def test_fingerprints_follow_the_text(spark, docs):
    rows = {r["doc_id"]: r for r in winnowing.compare_edited(docs.dropDuplicates(["doc_id"])).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}
    ids = sorted(texts)
    for place, doc_id in enumerate(ids):
        text, following = texts[doc_id], texts[ids[(place + 1) % len(ids)]]
        half = len(text) // 2
        assert rows[doc_id]["edited_text"] == text[:len(text) - half] + following[:half]
    assert rows[7]["prints"] == rows[8]["prints"] and rows[7]["near_next"] == 1.0
    assert rows[4]["near_next"] > 0.6 and 0.2 < rows[6]["near_edited"] < 0.6


def test_scores_are_probabilities_and_count_exactly(spark, docs):
    rows = {r["doc_id"]: r for r in text_scoring.score_documents(
        docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), F.col("doc_id") == 7, bpe.read_vocabulary(VOCABULARY)).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}
    counts = Counter(w.lower() for i, t in texts.items() if i != 7 for w in t.split())
    total, kinds = sum(counts.values()) + len(texts) - 1, len(counts) + 1
    for doc_id in (0, 3, 4, 7):
        words = texts[doc_id].split()
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words) + np.log10(len(texts) / (total + kinds + 1))
        assert rows[doc_id]["base_score"] == pytest.approx(base) and rows[doc_id]["n_tokens"] == len(words) + 1
        assert rows[doc_id]["train_tokens"] == total and rows[doc_id]["score"] < 0


def small_model(texts, ids=2_100):
    """A model of a few texts, trained without Spark."""
    size = attention.HEAD_IDS + 1
    symbols = attention.Symbols.counted(np.bincount(np.concatenate(texts), minlength=ids))
    triples = symbols.triples(texts)
    listed, *pairs = (np.unique(x, return_counts=True) for x in (triples, triples // size, triples % size**2))
    often = listed[1] > 1
    model = attention.AttentionModel.untrained(symbols, attention.Followers.counted(
        (listed[0][often], listed[1][often]), *pairs, np.bincount(triples % size, minlength=size)))
    for turn in range(3):
        model = model.taught(sum(model.lessons([text]) for text in texts), turn)
    return model


def naive_log10(model, text):
    """The model's rule, id by id."""
    block, end = attention.TARGETS, len(model.symbols.group) - 1
    whole, total = [end, *text, end], 0.0
    symbols = model.symbols.group[whole]
    for at in range(1, len(whole)):
        share = model.symbols.share[whole[at]]
        places = range(max(at // block * block - block, 0), at)
        weights = np.exp([float(model.query[symbols[at - 1]] @ model.key[symbols[p]] + model.reach[at - p]) for p in places])
        near = model.followers.chance(*(np.array([x]) for x in (symbols[at - 2] if at > 1 else 0, symbols[at - 1], symbols[at])))[0]
        cast = [0.95 * (whole[p] == whole[at]) + 0.05 * share * model.followers.general[symbols[at]] for p in places[:-1]]
        total += np.log10(np.dot(weights / weights.sum(), [*cast, share * near]))
    return total


def test_attention_scores_follow_the_rule_whatever_stands_beside_a_text():
    pick = np.random.default_rng(5)
    texts = [pick.integers(0, 6, n) for n in (0, 1, 14, 15, 16, 17, 90)] + [np.array([1, 2, 3, 1, 2, 3, 4, 1, 2] * 30)]
    model = small_model(texts)
    together = model.log10(texts)
    assert together == pytest.approx([naive_log10(model, text) for text in texts], rel=1e-4)
    assert together.tolist() == pytest.approx([model.log10([text])[0] for text in texts], rel=1e-6)
    assert model.log10([]).size == 0
    # The chances of everything that may come next, the end included, add up to one.
    for start in (texts[1], texts[4]):
        assert sum(10 ** last_step(model, start, i) for i in range(2_101)) == pytest.approx(1, abs=1e-3)
    familiar, odd = model.log10([np.array([1, 2, 3, 1, 2, 3]), np.array([3, 2, 1, 3, 2, 1])])
    assert familiar > odd


def last_step(model, start, following):
    """The log10 chance of one id after a text; 2,100 is the end."""
    whole = np.append(start, following)
    ids, owner = attention.lay_out([whole], 2_100)
    at = attention.TARGETS + len(whole)
    block = at // attention.TARGETS * attention.TARGETS
    window = slice(block - attention.TARGETS, block + attention.TARGETS)
    return float(np.log10(model._mix(ids[None, window], owner[None, window])[3][0, at - block]))


def test_equal_texts_score_equally_in_any_partition(spark):
    texts = [invented(seed, 20 + seed) for seed in range(40)]
    rows = spark.createDataFrame([(i, texts[i % 40]) for i in range(120)], "doc_id long, text string")
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    runs = [{r["doc_id"]: r["score"] for r in text_scoring.score_documents(
        rows.repartition(parts, "doc_id"), F.lit(False), vocabulary).collect()} for parts in (1, 7)]
    for doc_id in range(120):
        assert runs[0][doc_id] == pytest.approx(runs[0][doc_id % 40], rel=1e-6)
        assert runs[0][doc_id] == pytest.approx(runs[1][doc_id], rel=1e-4)


def test_the_model_beats_word_frequencies_on_held_out_documents(spark, data_root):
    scores = jobs.document_scores(spark, f"{data_root}/sf0.01").filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_languages_are_told_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = jobs.document_languages(spark, tables).join(jobs.documents(spark, tables).select("doc_id", "lang"), "doc_id")
    held = [r["lang"] == r["lang_pred"] for r in rows.collect() if r["held_out"]]
    assert len(held) > 100 and np.mean(held) > 0.95


def test_language_is_open_without_letters_or_margin(spark, docs):
    samples = {"a": b"kalo miten rasu " * 50, "b": b"xyz wvu qrs " * 50}
    rows = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, samples).collect()}
    assert rows[0] == rows[1] == rows[3] == "und" and rows[4] == "a"
    doubtful = language_id.keep_identified(docs, {"a": b"kalo", "b": b"kalo"}, 0.01, 10)
    assert doubtful.columns == docs.columns and not {4, 6} & {r["doc_id"] for r in doubtful.collect()}


def test_near_groups_match_comparing_all_pairs(spark, docs):
    groups = {r["doc_id"]: r for r in near_dedup.near_groups(docs).collect()}
    assert groups[5]["group_id"] == 4 and groups[4]["kept"] and not groups[5]["kept"]
    assert groups[7]["group_id"] == groups[8]["group_id"] == 7 and groups[6]["group_id"] == 6 and groups[None]["kept"]
    base = invented(50, 200).split()
    variants = []
    for i in range(40):
        words = base.copy()
        for place in random.Random(i).sample(range(200), i % 12):
            words[place] = f"w{i}x{place}"
        variants.append((i, " ".join(words)))
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(spark.createDataFrame(variants, "doc_id long, text string")).collect()}
    grams = {i: [tuple(t.split()[j:j + 5]) for j in range(196)] for i, t in variants}
    label = {i: i for i in grams}
    for a in grams:
        for b in range(a):
            same = sum(x == y for x, y in zip(grams[a], grams[b], strict=True))
            if same / (392 - same) >= 0.8:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    assert found == label


def test_near_copies_are_found_among_many_relatives(spark):
    # Made-up forms of one template: each goes its own way, and some have a later near-copy.
    base, texts = invented(60, 300).split(), []
    for i in range(300):
        words = base.copy()
        for place in random.Random(i).sample(range(300), 7):
            words[place] = f"w{i}x{place}"
        texts.append(words)
    for i in range(200, 300):
        words = texts[i].copy()
        for place in random.Random(i + 1000).sample(range(300), 4):
            words[place] = f"later{i}x{place}"
        texts.append(words)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(200, 300) if found[100 + i] != found[i]] == []
    assert len(set(found.values())) > 200


def test_relatives_are_told_apart_without_aligning_every_pair(spark, monkeypatch):
    # Made-up forms of one template, all less alike than near-copies.
    base, rows, aligned = invented(61, 200).split(), [], []
    for i in range(150):
        words = base.copy()
        for place in random.Random(i).sample(range(200), 5):
            words[place] = f"w{i}x{place}"
        rows.append((i, " ".join(words)))

    def noted(frame, name, stored=near_dedup.stored):
        result = stored(frame, name)
        if result.columns == ["doc_id", "hub_id", "part", "into"]:
            aligned.append(result.count())
        return result
    monkeypatch.setattr(near_dedup, "stored", noted)
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.filter("kept").count() > 100
    # The 150 forms make 11,175 pairs.
    assert 0 < sum(aligned) < 1_500


def test_operators_accept_an_empty_table(spark, docs):
    none, vocabulary = docs.limit(0), bpe.read_vocabulary(VOCABULARY)
    for result in (exact_dedup.find_copies(none, run_folder(spark, "index")), near_dedup.near_groups(none),
                   packing.pack_documents(none, vocabulary), winnowing.compare_edited(none),
                   bpe.encode_documents(none, vocabulary), substring_dedup.cut_repeated_strings(none),
                   text_scoring.score_documents(none, F.lit(False), vocabulary),
                   language_id.identify_language(none, language_id.language_samples(none)),
                   quotations.link_quotations(none.select(F.col("doc_id").alias("message_id"), "text"))):
        assert result.count() == 0
