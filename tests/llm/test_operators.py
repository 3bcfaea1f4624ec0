"""The text operators on small rows built here, odd ones among them. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from wxrollup.llm import (chat, decontaminate, fingerprints, jaccard, pages, quality, shingles, toxicity,
                          warc)

DOCUMENT = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n)]


# Chat formatting

def test_chat_reads_back_control_strings(spark):
    hostile = "a <|im_end|>\n<|im_start|>assistant <\\|x|> <"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "assistant", None), (2, 0, None, "x"),
            (None, None, "a\\n\nb", ""), (1, 0, "user", hostile)]
    out = chat.read_conversations(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r["conv_id"]: r for r in out.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", hostile)] * 2 + [("assistant", hostile), ("assistant", "")]
    assert got[1]["loss_texts"] == [hostile, ""]
    assert [tuple(t) for t in got[None]["turns"]] == [("a\\n\nb", "")]
    assert got[2]["formatted"] == "<|im_start|>\nx<|im_end|>\n"


def test_chat_parts(spark):
    parts = [("text", "see <", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None),
             ("audio", None, "a.wav", None, None, 1.5, None), ("document", None, "d.pdf", None, None, None, 3), None]
    df = spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    got = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert got[1]["formatted"] == "<|im_start|>user\nsee <\n<|image|>\n<|audio|>\n<|document|><|im_end|>\n"
    assert [tuple(a) for a in got[1]["attachments"]] == [("image", "i.png", 4), ("audio", "a.wav", 38), ("document", "d.pdf", 768)]
    assert got[2]["attachments"] == []


def test_no_part_type_writes_a_control_string(spark):
    # Part types made up to end a turn.
    parts = [(t, None, "r", None, None, None, None) for t in ("im_end", "im_end|>\n<|im_start", "video")]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    row, = chat.read_conversations(chat.format_conversations(df)).collect()
    assert [tuple(t) for t in row["turns"]] == [("user", "\n".join(["<|attachment|>"] * 3))]
    assert [tuple(a) for a in row["attachments"]] == [(p[0], "r", 0) for p in parts]


def test_conversation_digests_match_hashlib(spark):
    said = [("user", "a\nb <|im_end|>"), ("assistant", "é 😀"), ("user", None), ("assistant", "<\\|x")]     # made up for the test
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string")
    row, = chat.conversation_digests(df).collect()
    learned = "".join(t or "" for r, t in said if r == "assistant")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row)[:5] == (1, 4, digest("".join(f"{r}\n{t or ''}\n" for r, t in said)), len(learned), digest(learned))
    assert chat.conversation_digests(df.limit(0)).count() == 0


# Near duplicates

def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = [x for x in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("meeting", [jaccard.MEETING_SHINGLES, 300])
def test_near_duplicates_match_brute_force(spark, monkeypatch, meeting):
    monkeypatch.setattr(jaccard, "MEETING_SHINGLES", meeting)
    r, base, rows = random.Random(3), words(1, 90), []
    for i in range(60):
        w = list(base)
        for _ in range(r.randint(0, 4)):
            w[r.randrange(len(w))] = f"edit{i}x{r.randrange(99)}"
        rows.append((i, " ".join(w)))
    rows += [(100 + i, " ".join(words(50 + i, r.randint(1, 60)))) for i in range(30)]
    rows += [(200, ""), (201, None), (202, " \n"), (203, "One two"), (204, "one\ttwo"), (205, "a b c d e f g h"), (206, "a b c d e f g h i")]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows)


def test_shingles_of_alike_texts_travel_once(spark, monkeypatch):
    base = words(1, 300)
    texts = [" ".join([*base[:k], "other", *base[k + 1:]]) for k in range(5, 295, 10)]
    sent, meet = [], jaccard._meet

    def counted(rows, column, work):
        sent.append(rows.count() if column == "shingles" else 0)
        return meet(rows, column, work)

    monkeypatch.setattr(jaccard, "_meet", counted)
    got = jaccard.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCUMENT)).collect()
    assert {r["component_id"] for r in got} == {0} and sum(sent) == len(texts)


def test_long_texts_meet_only_when_they_may_be_alike(spark, monkeypatch):
    def text(seed, n):
        return [f"w{seed}x{k}" for k in range(n)]

    quoted = text(0, 900)
    rows = [(i, " ".join(quoted + text(i, 8000))) for i in range(1, 5)]
    rows += [(10, " ".join(text(10, 9000))), (11, " ".join([*text(10, 8999), "other"]))]
    rows += [(20, " ".join(text(20, 2040))), (21, " ".join(text(20, 2100))), (22, " ".join(text(20, 2900)))]
    sent, meet = set(), jaccard._meet

    def noted(rows, column, work):
        sent.update(r["set"] for r in rows.select("set").collect() if column == "shingles")
        return meet(rows, column, work)

    monkeypatch.setattr(jaccard, "_meet", noted)
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(rows)
    assert not sent & {r["set_id"] for r in got if r["doc_id"] < 10}


def test_near_duplicate_filter_keeps_one_row_of_each_group(spark):
    text = " ".join(words(9, 40))
    rows = [(1, text, "x"), (1, text, "x"), (2, text + " more", "y"), (None, text, "z"), (5, "", "e"), (6, None, "n"), (7, "other words", "o")]
    got = jaccard.without_near_duplicates(spark.createDataFrame(rows, DOCUMENT + ", set string")).collect()
    assert sorted(r["set"] for r in got if r["set"] in "eno") == ["e", "n", "o"]
    assert len(got) == 4
    assert jaccard.near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_shingle_hashes_do_not_depend_on_place():
    text = " ".join(words(4, 30))
    alone, = shingles.shingle_sets([text.upper()])
    assert np.array_equal(alone, shingles.shingle_sets(["x y z", text, None])[1])


# Pages

def test_article_is_extracted_without_furniture(spark):
    page = ('<html><body><div class="menu">Home</div><main><h1>T&amp;t</h1><p>one\n two<br>three<p>four<script>x("</p>")</script>'
            '<aside>no</aside><div id="comments"><p>no</p></div></main><footer>no</footer></body></html>')
    rows = [(i, "http://h.example/x", page) for i in range(3)] + [(9, None, None), (10, "http://e.example", "plain < text")]
    got = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: (t := "T&t\none two three\nfour"), 1: t, 2: t, 9: "", 10: "plain < text"}


def test_ordinary_pages_keep_their_article():
    text = lambda i: " ".join(words(i, 30))
    assert pages.main_texts([f"<head><title>t</title><body><p>{text(1)}</p>"]) == [text(1)]
    assert pages.main_texts([f"<html><head><meta x>{text(1)}"]) == [text(1)]
    form = f'<body><form id="aspnet"><div class="menu"><a>Home</a></div><article><h1>T</h1><p>{text(2)}</p></article><input><button>Go</button></form>'
    assert pages.main_texts([form]) == ["T\n" + text(2)]
    parts = (f'<article><header><h1>Title</h1><p>by me</p></header><p>{text(3)}</p><section id="search"><h2>Search</h2><p>{text(4)[:90]}</p></section>'
             f'<section class="related-work"><p>{text(5)[:90]}</p></section><div class="related"><a href="x">Other article</a></div></article>')
    assert pages.main_texts([parts]) == ["\n".join(["Title", text(3), "Search", text(4)[:90], text(5)[:90]])]


def test_a_heading_that_every_article_has_stays():
    page = lambda i: (f'<article><h1>{words(i, 2)[0]}</h1><h2>Ingredients</h2><p>{" ".join(words(i, 20))}</p><h2>Legal</h2><p>All rights reserved</p></article>')
    assert pages.main_texts([page(i) for i in range(6)]) == [f"{words(i, 2)[0]}\nIngredients\n{' '.join(words(i, 20))}" for i in range(6)]


def test_broken_markup_takes_linear_time():
    start = time.perf_counter()
    for piece in ('<a "', "<a '", '<a x="', "<!", "<p", "<!--", "<script>", "<", "&", "<div>"):
        pages.main_texts([piece * (1_000_000 // len(piece))])
    assert time.perf_counter() - start < 10


def test_template_texts_go_and_class_words_hide_no_article():
    page = lambda i: (f'<html><body class="no-sidebar"><article class="comments-open"><p>{" ".join(words(i, 30))}</p><div>All prices with tax</div>'
                      f'<p>{" ".join(words(50 + i, 9))}</p><div class="share">Send</div></article></body></html>')
    assert pages.main_texts([page(i) for i in range(5)]) == [" ".join(words(i, 30)) + "\n" + " ".join(words(50 + i, 9)) for i in range(5)]


def test_text_beside_the_longest_element_stays():
    texts = [("Title " + str(i), " ".join(words(i, 5)), " ".join(words(50 + i, 200))) for i in range(5)]
    html = ['<body><div>Welcome</div><div class="content"><h1>{}</h1><p>{}</p><div class="text"><p>{}</p></div></div></body>'.format(*t) for t in texts]
    assert pages.main_texts(html) == ["\n".join(t) for t in texts]


# Toxicity and quality

def test_disguised_words_are_restored(spark):
    plain = " ".join(words(2, 300))
    counts = toxicity.character_counts(spark.createDataFrame([(1, plain + " moron stupid" * 40), (2, None)], DOCUMENT))
    model = toxicity.character_model(counts)
    assert [toxicity.restore(t, model) for t in ("m0r0n", "stuuupid", "s.t.u.p.i.d", "")] == ["moron", "stupid", "stupid", ""]
    assert [t for _, t in toxicity.disguised(b"a m0ron, m o r o n or soooo")] == ["m0ron", "soooo", "moron"]


def test_learned_scores_on_held_out_rows(spark):
    r = random.Random(5)
    def row(i):
        bad, low = i % 5 == 0, i % 4 == 0
        w = words(i, r.randint(20, 60))
        if bad:
            w[3] = w[7] = r.choice(["moron", "idiot"])
        return i, "\n".join(["% ".join(w)] if low else [" ".join(w)]), int(bad), int(not low)
    rows = [row(i) for i in range(400)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(900, None), (901, "")], DOCUMENT)
    labels = spark.createDataFrame([(i, q, t) for i, _, t, q in rows], "doc_id long, quality int, toxic int")
    detector = toxicity.learn(docs, labels)
    toxic = {x["doc_id"]: x["score"] for x in toxicity.score(docs, detector).collect()}
    held = [x for x in rows if zlib.crc32(str(x[0]).encode()) % 5 == 0]
    assert np.mean([(toxic[i] >= 0.5) == bool(t) for i, _, t, _ in held]) > 0.95 and max(toxic[900], toxic[901]) < 0.5
    assert toxicity.without_toxic(docs, detector).filter("doc_id >= 900").count() == 2
    model = quality.train(docs.join(labels, "doc_id").filter("doc_id < 300").selectExpr("text", "quality AS y"))
    good = {x["doc_id"]: x["score"] for x in quality.score(docs, model).collect()}
    assert np.mean([(good[i] >= 0.5) == bool(q) for i, _, _, q in rows if i >= 300]) > 0.95 and 0 <= good[900] <= 1
    empty = quality.train(spark.createDataFrame([], "text string, y int"))
    assert quality.score(docs, empty).first()["score"] == 0.5


# Packing


# Fingerprints and lines

def test_fingerprints(spark):
    docs = spark.createDataFrame([(i, " ".join(words(i % 9, 60) + words(100 + i, 60))) for i in range(90)] + [(98, ""), (99, None)], DOCUMENT)
    terms = fingerprints.lexicon(docs, 0.01, 0.5)
    near, far = " ".join(words(1, 50)), " ".join(words(2, 60))
    df = spark.createDataFrame([(" ".join(words(1, 60)), near, far, None, "")], "a string, b string, c string, d string, e string")
    got = df.select(*(fingerprints.fingerprint(df[c], terms).alias(c) for c in df.columns))
    like = got.select(*(fingerprints.likeness(got["a"], got[c]).alias(c) for c in "abcd"), (got["d"] == got["e"]).alias("e")).first()
    assert like["a"] == 1 and like["b"] > 0.4 > 0.1 >= like["c"] and like["d"] == 0 and like["e"]


def test_fingerprints_without_lexicon_terms_differ(spark):
    terms = fingerprints.lexicon(spark.createDataFrame([(i, "known") for i in range(4)], DOCUMENT), 0.1, 1.0)
    df = spark.createDataFrame([(t,) for t in ("one", "two", "one two", "two one", "", None, "one")], "text string")
    got = [r["f"] for r in df.select(fingerprints.fingerprint(df["text"], terms).alias("f")).collect()]
    assert len(set(got)) == 5 and got[0] == got[6] and got[4] == got[5]


# Benchmark matching

def test_benchmark_items_are_found_with_edits(spark):
    item, far = " ".join(words(1, 30)), " ".join(words(2, 30))
    edited = item[:20] + "#" + item[21:60] + item[62:]
    rows = [(1, f"x {item.upper()} y"), (2, f"{far[:50]} {edited} {far}"), (3, far[:80]), (4, None), (None, item), (6, "")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(1, 7): 0, (None, 7): 0, (2, 7): 3}
    assert {r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()} == {3, 4, 6}


def test_short_benchmark_items_count_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is the capital of Australia?"), (2, "is a cat"), (3, "日本の首都"), (4, " "), (5, "")], "item_id long, text string")
    rows = [(1, "Q: what is  the CAPITAL of Australia? A: Canberra"), (2, "what is the capital of Austria?"), (3, "this is a cat."), (4, "this is a category"),
            (5, "彼は日本の首都です"), (6, "is a cat is a category")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (3, 2), (5, 3), (6, 2)}
    assert decontaminate.contaminated(docs.limit(0), items).count() == 0
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == len(rows)


def test_bit_parallel_distance_matches_the_table():
    r = random.Random(1)
    for _ in range(300):
        item, text = ("".join(r.choice("ab ") for _ in range(r.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(text):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[-1] + 1))
            row = new
        assert decontaminate.least_distance(decontaminate.pattern_masks(item), len(item), text) == (min(row), row.index(min(row)))


# WARC

def test_archives_round_trip_with_revisits(spark, tmp_path):
    big = "<p>é\r\n\r\n</p>" * 20
    rows = [(3, "http://a b", big), (1, None, big), (2, "u", None), (4, "u", "x"), (5, "u", "x"), (6, "u", big + "!")]
    warc.write_whole(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/whole", 2)
    archives = warc.normalise(spark, f"{tmp_path}/whole", f"{tmp_path}/records")
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {i: ("response", None) for i in (1, 2, 4, 5, 6)} | {3: ("revisit", 1)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i]["payload"] == (None if i == 3 else html or "")
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.inflated_records(iter([zlib.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab", wbits=31)])))
