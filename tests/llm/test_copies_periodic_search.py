"""Exact copies, periodic runs and ranked search against plain versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxrollup.llm import copies, periodic, search, tables

DOCUMENT = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, " \n\t"), (None, "some words"), (None, None), (903, "some words"), (903, "some words"),
       (904, "x" * 200_000), (905, "ha " * 50_000), (906, "ñandú ÑANDÚ naïve"), (907, "a\x00b\x1fc\x85d　e")]


def random_documents(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    return [(i, " ".join(r.choice("de la the and fox dog cat sun moon tree".split()) for _ in range(r.randint(0, 12)))) for i in range(n)] + ODD


# Exact copies

def brute_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return Counter((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_copies_match_brute_force(spark):
    rows = random_documents(1, 300) + [(1000 + i, "one text a third of all rows") for i in range(200)]
    got = copies.copies(spark.createDataFrame(rows, DOCUMENT).repartition(7))
    assert Counter(map(tuple, got.collect())) == brute_copies(rows)


@pytest.mark.parametrize("large", [copies.LARGE, 3])
def test_texts_with_the_same_digest_stay_apart(spark, monkeypatch, large):
    monkeypatch.setattr(copies, "LARGE", large)
    rows = random_documents(2, 200)
    got = copies.copies(spark.createDataFrame(rows, DOCUMENT), digest=lambda text: (F.length(text) % 40).cast("string"))
    assert Counter(tuple(r)[:4] for r in got.collect()) == Counter(k[:4] for k in brute_copies(rows).elements())


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [(i, t, "x", i) for i, t in random_documents(3, 100)]
    df = spark.createDataFrame(rows, DOCUMENT + ", digest string, keep_id long")
    got = copies.without_copies(df)
    assert got.schema == df.schema
    assert sorted(r["text"] or "" for r in got.collect()) == sorted({t or "" for _, t, *_ in rows})
    assert copies.copies(df.limit(0)).count() == copies.without_copies(df.limit(0)).count() == 0


# Periodic runs

def brute_runs(w):
    out = []
    for q in range(1, len(w) // 4 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                size = i + q - start
                if size >= max(6, 4 * q) and not any(w[start:i + q - p] == w[start + p:i + q] for p in range(1, q)):
                    out.append((start, size, q))
                start = i + 1
    return sorted(out)


def periodic_words(r: random.Random) -> list[int]:
    letters, out = r.choice([1, 2, 2, 3, 5]), []
    while len(out) < r.randint(1, 120):
        block = [r.randrange(letters) for _ in range(r.randint(1, 9))]
        out += (block * 8)[:r.randint(1, len(block) * 8)]
    return out


def test_runs_match_brute_force_however_the_text_arrives():
    r = random.Random(5)
    for _ in range(1500):
        w = periodic_words(r)
        want, at = brute_runs(w), 0
        assert periodic.runs_of([b"%d" % x for x in w]) == want
        catcher = periodic.RunCatcher()
        while at < len(w):
            step = r.randint(1, 12)
            catcher.append(np.array(w[at:at + step], np.int64))
            at += step
        assert catcher.runs() == want


def test_periodic_runs_of_documents(spark):
    r = random.Random(6)
    rows = [(i, "\n".join(f"w{x}" for x in periodic_words(r))) for i in range(50)] + ODD
    got = periodic.periodic_runs(spark.createDataFrame(rows, DOCUMENT))
    want = []
    for i, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", text or "") if x]
        runs = brute_runs(w) if len(w) < 1000 else [(0, len(w), 1)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i, tuple(runs), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in got.collect()) == Counter(want)
    assert periodic.periodic_runs(spark.createDataFrame([], DOCUMENT)).count() == 0


# Ranked search

def brute_ranks(documents, items, top=10):
    pattern = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    cut = lambda text: re.findall(pattern, (text or "").translate(low))
    held = [(i, Counter(w), len(w)) for i, w in ((i, cut(t)) for i, t in documents) if w]
    count, total = len(held), sum(n for *_, n in held)
    df = Counter(t for _, own, _ in held for t in own)
    out = []
    for item_id, text in items:
        found = []
        for i, own, n in held:
            m = 100 - 75 + 75 * n * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                        for t in cut(text) if t in own)
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        out += [(item_id, k + 1, f[3], -f[0]) for k, f in enumerate(sorted(found)[:top])]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("cells,leaf,a_pass", [(search.TREE_CELLS, search.LEAF, search.TERMS_A_PASS), (600, 2, 5)])
def test_ranks_match_brute_force(spark, monkeypatch, cells, leaf, a_pass):
    monkeypatch.setattr(search, "TREE_CELLS", cells)
    monkeypatch.setattr(search, "LEAF", leaf)
    monkeypatch.setattr(search, "TERMS_A_PASS", a_pass)
    documents = random_documents(7, 400)
    items = [(0, "The fox, the DOG"), (1, "moon"), (2, None), (3, "..."), (4, "nowhere"), (5, "de la tree sun sun"), (6, "Ñandú some words")]
    got = search.ranked(spark.createDataFrame(documents, DOCUMENT), spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == brute_ranks(documents, items)


def test_ranks_of_the_given_tables_match_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents, items = (list(map(tuple, tables.read(spark, folder, t).select(c, "text").collect()))
                        for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = search.ranked_documents(spark, folder)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == brute_ranks(documents, items)


def test_search_of_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCUMENT), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked(none, some).count() == 0
    assert search.ranked(some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0
