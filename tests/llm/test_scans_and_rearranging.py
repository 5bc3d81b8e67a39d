"""Secret scans, infilling texts and the filter audit against plain versions in Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliogrid.llm import filter_audit, infilling, secret_scan

DOCUMENT = "doc_id long, text string, lang string, spans string, form string, part string, draw_1 string"
UNITS = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
# Credentials made up for these tests.
HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "MADEUP7EXAMPLE42"
RANDOM = "q7Zp2XvK9mTb4RwL8sYd"


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "clash", "clash", "clash", "clash") for row in rows], DOCUMENT)


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["ka", "été", "漢字", "😀x", "A#", "B", "token=abcdefgh1", " ", "\n\t", "<M", ">", "\x0b", "\x85"]
    made = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(300)]
    return [None, "", "", " ", "\r\n ", "one", " one ", "<P>", "a<S>b", "x" * 5_000, "é " * 40_000, *made, *made[:5]]


def test_spans_equal_a_plain_scan(spark, odd_texts):
    texts = [*odd_texts, f'x PassWD" : \'{HEX}\' {KEY} {RANDOM}', "token=token:abcdefghijkl", "ſecret=abcdefghijk",
             f"é😀{HEX}{HEX}", KEY[:15], f"secret = {RANDOM}", "apikey=", "token=abc", "api_key:" + "=" * 8]
    rows = {r["doc_id"]: r for r in secret_scan.find_secrets(
        table(spark, [(i, text, None) for i, text in enumerate(texts)]), secret_scan.read_ranks(RANKS)).collect()}
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        text = text or ""
        expected = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = [(s["start"], secret_scan.KINDS.index(s["kind"]), s["end"]) for s in rows[i]["spans"]]
        assert [s for s in found if s[1] < 3] == sorted(expected)
        assert [text[a:b] for a, kind, b in found if kind == 3] == ([RANDOM] if text.endswith(f" {RANDOM}") and "secret" not in text else [])


def test_only_random_strings_take_many_tokens():
    encoding = secret_scan.rank_encoding(secret_scan.read_ranks(RANKS))
    pick = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    made = ["".join(pick.choices(letters, k=24)) for _ in range(1_000)]
    assert len(secret_scan.random_strings("\n".join(made), encoding)) >= 995
    harmless = ["spark_sql_shuffle_partitions", "com/example/project/some/file", "getUserNameFromRequestId2", "2024-01-05T10-20-30-000",
                "123e4567-e89b-12d3-a456-426614174000", HEX.upper(), "-" * 40, "Donaudampfschifffahrtsgesellschaft", "1" * 30, "a" * 30]
    assert secret_scan.random_strings(" ".join(harmless), encoding) == []


def test_rearranged_texts_equal_plain_cuts(spark, odd_texts):
    rows = [(i, text, None) for i, text in enumerate(odd_texts)]
    made = infilling.fill_in_middle(table(spark, [*rows, rows[20], (None, "no id at all", None)]), moved_percent=90)
    results = made.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(results) == len(rows) + 2
    forms = Counter()
    for row in results:
        if row["doc_id"] is None:
            assert row["restored"] == "no id at all"
            continue
        text = odd_texts[row["doc_id"]] or ""
        units = UNITS.findall(text)
        digest = hashlib.sha256(f"42:{row['doc_id']}".encode()).hexdigest()
        first, second, moved, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
        start, stop = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        a, b, c = "".join(units[:start]), "".join(units[start:stop]), "".join(units[stop:])
        plain = not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or moved % 100 >= 90
        form = "plain" if plain else "spm" if order % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        assert (row["n"], row["form"], row["output"], row["restored"]) == (len(units), form, output, text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if plain else (len(a), len(b)))
        forms[form] += 1
    assert len(forms) == 3


@pytest.mark.parametrize("size", [1, 2, 7, 64, 100])
def test_fenwick_tree_finds_sums_and_blocks(size):
    counts = np.random.default_rng(size).integers(0, 4, size)
    tree = infilling.FenwickTree(counts)
    assert tree.before(np.arange(size + 1)).tolist() == [0, *np.cumsum(counts)]
    items = [(block, i + 1) for block, n in enumerate(counts) for i in range(n)]
    assert list(zip(*(x.tolist() for x in tree.descend(np.arange(1, len(items) + 1))))) == items


def test_merges_equal_sets():
    pick = random.Random(2)
    for _ in range(300):
        lists = [sorted(pick.sample(range(60), pick.choice([0, 1, 5, 40]))) for _ in range(4)]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        assert filter_audit.difference(lists[0], lists[1]) == sorted({*lists[0]} - {*lists[1]})


def test_audit_counts_equal_every_order_applied_by_hand(spark, odd_texts):
    pick = random.Random(3)
    long = [" ".join(pick.choices(["ka", "lo", "Mi", "#", "tenra", "su"], k=pick.randint(150, 400))) for _ in range(40)]
    unlike = [" ".join(f"w{n}" for n in range(size)) for size in (199, 200, 201)]
    texts = [*odd_texts[:40], *long, *long[:9], *unlike]
    rows = [(i, text, pick.choice(["aa", "bb", None])) for i, text in enumerate(texts)]
    marks = {i: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, len(rows), 2)}
    labels = spark.createDataFrame([(i, *mark) for i, mark in [*marks.items(), (0, marks[0])]], "doc_id long, quality int, toxic int")
    # A small batch makes several id ranges of each part.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        failing = filter_audit.failing_documents(table(spark, [*rows, rows[3]]), labels)
        found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
                 for r in filter_audit.filter_interactions(failing, list("ABCDE")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    failed: dict = {part: {name: set() for name in "ABCDE"} for part in ("aa", "bb", "")}
    for i, text, part in rows:
        text, own = text or "", failed[part or ""]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": any((other or "") == text for other in texts[:i])}
        for name, fails in checks.items():
            own[name] |= {i} if fails else set()
    assert len(found) == 3 * 600
    for part, own in failed.items():
        size = sum((row[2] or "") == part for row in rows)
        totals = Counter()
        expected = {}
        for order in permutations("ABCDE"):
            gone: set[int] = set()
            for step, name in enumerate(order, 1):
                removed = own[name] - gone
                others = set().union(*(own[other] for other in own if other != name))
                totals[name] += len(removed)
                labelled = [sum((marks.get(i) or (0, 0))[k] == 1 for i in removed) for k in (0, 1)]
                expected["".join(order), step] = name, (
                    size - len(gone | removed), len(removed), len(own[name] & gone), len(own[name] - others), *labelled)
                gone |= removed
        for (order, step), (name, counts) in expected.items():
            assert found[part, order, step] == (*counts, totals[name])


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert secret_scan.find_secrets(empty, secret_scan.read_ranks(RANKS)).isEmpty()
    assert infilling.fill_in_middle(empty).isEmpty()
    assert filter_audit.filter_interactions(filter_audit.failing_documents(empty, labels), list("ABCDE")).isEmpty()
