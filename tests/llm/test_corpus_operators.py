"""Operators over the whole corpus against plain Python on small made-up documents."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstar.llm import decontamination, line_dedup, near_duplicates, packing, quality_classifier, url_rules
from shopstar.llm.graph import components

SCHEMA = "doc_id long, text string, source string, lang string, key string, block int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "k", 1) for r in rows], SCHEMA).repartition(3)


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 140), 100)}


@pytest.mark.parametrize("block_texts", [1500, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng, texts = random.Random(3), ["", None, "one", "One!", "a b c"]
    for size in (30, 2, 3):
        base = words(rng, 200)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(200)] = "new"
            texts.append(" ".join(copy))
    texts += [texts[6]] * 3 + [" ".join(words(rng, 50)) for _ in range(20)]
    rows = [(i, t, "s", "en") for i, t in enumerate(texts)]
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.link(table(spark, [*rows, (None, "x", "s", "en")])).collect()}
    assert found == {i: (root[i], links[i]) for i in range(len(texts))}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.link(table(spark, []).limit(0)).count() == 0


def test_long_words_and_texts_hash_alike():
    text = "abc " * 300_000 + "x" * 1000
    assert len(set(near_duplicates.word_hashes(text).tolist())) == 2


def test_widespread_lines_stay_once(spark):
    rows = [(i, f"own {i}\n shared by all \nalso {i}", f"site{i % 12}", "en") for i in range(24)]
    rows += [(100 + i, "on few\nsites", f"site{i % 9}", "en") for i in range(30)] + [(200, None, None, None), (201, "", "a", "b")]
    kept = {r.doc_id: r.text for r in line_dedup.remove_widespread(table(spark, rows), min_sites=10).collect()}
    expected = {i: t if i in (0, 200) or i > 99 else f"own {i}\nalso {i}" for i, t, *_ in rows}
    assert kept == expected


def test_boilerplate_of_a_hot_site_is_removed(spark):
    sites = ["hot"] * 14 + [f"site{i}" for i in range(6)]
    rows = [(i, f"own {i}\nshared passage", site, "en") for i, site in enumerate(sites)]
    rows += [(100 + i, f"own {i}\ncopied passage", f"site{i % 4}", "en") for i in range(20)]
    kept = {r.doc_id: r.text for r in line_dedup.remove_widespread(table(spark, rows)).collect()}
    assert kept == {i: f"own {i}" if 0 < i < 100 else t for i, t, *_ in rows}


def test_benchmark_leaks_with_other_values(spark):
    rng = random.Random(1)
    ask = "If {} buys {} kg of rice and pays {} coins for every bag, how much does {} pay for the whole lot".format
    items = spark.createDataFrame([(7, "When it rains, " + ask("Anna", 3, 5, "Anna")), (8, None), (9, "too short")], "item_id long, text string")
    before, after = " ".join(words(rng, 30)), " ".join(words(rng, 30))
    leaks = ["When it rains, " + ask(*x) for x in (("Anna", 3, 5, "Anna"), ("Berta", 40, 6, "Berta"), ("Berta", 40, 6, "Carla"))]
    rows = [(i, f"{before} {t} {after}", "s", "en") for i, t in enumerate([*leaks, "nothing"])] + [(9, None, "s", "en")]
    found = {(r.doc_id, r.item_id, r.changed_values) for r in decontamination.find_leaks(table(spark, rows), items).collect()}
    assert found == {(0, 7, False), (1, 7, True)}


def test_benchmark_copies_are_judged_one_by_one(spark):
    rng = random.Random(4)
    ask = "a farmer sells {} red apples at the old market and later {} red apples at the old market for {} coins each".format
    items = spark.createDataFrame([(1, ask(3, 4, 5))], "item_id long, text string")
    both = [" ".join([*words(rng, i), ask(3, 4, 5), *words(rng, 9), ask(30, 40, 30), "end"]) for i in range(6)]
    moved = ask(6, 7, 8).replace("and later", "and then much later")
    rows = [(i, t, "s", "en") for i, t in enumerate([*both, moved, ask(6, 7, 8), ask(6, 7, 8).replace("farmer", "man")])]
    found = {r.doc_id: r.changed_values for r in decontamination.find_leaks(table(spark, rows), items).collect()}
    assert found == {**dict.fromkeys(range(6), False), 6: True, 7: True, 8: True}


def test_short_benchmark_questions_are_found_anywhere(spark):
    rng = random.Random(5)
    asked = {n: " ".join(f"{letter}{b}" for b in "qrstuvwxyz"[:n]) for n, letter in ((6, "a"), (8, "b"), (10, "c"))}
    items = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    fill = [f"{a}{b}" for a in "klmnop" for b in "klmnop"]
    rows = [(10 * n + i, " ".join([*rng.choices(fill, k=i), t, *rng.choices(fill, k=9)]), "s", "en") for n, t in asked.items() for i in range(6)]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, rows), items).collect()}
    assert found == {(10 * n + i, n) for n in asked for i in range(6)}


def test_quality_follows_text_and_site(spark):
    rng = random.Random(2)
    good = [(i, " ".join(words(rng, 40)), "s", "en") for i in range(200)]
    bad = [(i, " ".join([*words(rng, 20), "casino", "### $$$"]), "t", "en") for i in range(200, 400)]
    documents = table(spark, [*good, *bad, (None, None, None, None)])
    labels = spark.createDataFrame([(i, i < 200) for i in range(0, 400, 2)] + [(None, True), (1, None)], "doc_id long, good boolean")
    model = quality_classifier.fit(documents, labels)
    found = {r.doc_id: r.quality > 0.5 for r in quality_classifier.judge(documents, model).collect()}
    assert len(found) == 401
    assert all(found[i] == (i < 200) for i in range(400))
    assert quality_classifier.judge(documents.limit(0), None).count() == 0


def test_lengths_pack_whole_and_tight():
    for seed in range(100):
        rng = random.Random(seed)
        capacity = rng.choice([10, 100, 1024])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.randrange(500)))
        bins, held = packing.pack_lengths(counts, capacity), Counter()
        for lengths, count in bins:
            assert sum(length * n for length, n in lengths) <= capacity
            held.update({length: n * count for length, n in lengths})
        assert held == counts


def test_packed_sequences_round_trip(spark):
    texts = ["", None, "Hello, world!  Two  spaces\n\n é ☃ <|endoftext|>", "a<|endoftext|> b <|endoftext|", "word " * 3000, *["short text"] * 40]
    documents = table(spark, [(i, t, "s", "en") for i, t in enumerate(texts)])
    pieces = packing.tokenize(documents).cache()
    placed = packing.pack(pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_document[r.doc_id])
        by_document[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert dict(by_document) == {
        i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in enumerate(texts)
    }
    for parts in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= packing.CAPACITY
    joined = {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packing.pack(pieces)).collect()}
    assert sum(joined.values()) == sum(r.length for r in placed)


def test_site_rules_and_mined_rules(spark):
    urls = [(f"http://{h}.com/{p}/{i}", h != "spam") for i in range(60) for h in ("news", "spam") for p in ("a", "b")]
    mined = url_rules.mine_rules(spark.createDataFrame([*urls, (None, True)], "url string, good boolean"))
    rules = (url_rules.SiteRule("block", "news.com/"), url_rules.SiteRule("allow", "news.com/a/1"))
    pages = [
        (1, "HTTP://X.News.com/a/1?q=://", "x.news.com", "/a/1", "news.com/a/1", "allow"),
        (2, "http://news.com/b", "news.com", "/b", "news.com/", "block"),
        (3, "http://oldnews.com/b", "oldnews.com", "/b", None, "allow"),
        (4, "http://spam.com", "spam.com", "", None, "block"),
        (5, None, "", "", None, "allow"),
        (6, "no scheme", "", "", None, "allow"),
    ]
    table = spark.createDataFrame([(p[0], p[1], "h") for p in [*pages, pages[1]]], "page_id long, url string, host string")
    found = url_rules.judge(table, mined, rules).drop("mined_rule", "confidence").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((p[0], *p[2:]) for p in [*pages, pages[1]]), key=str)


def test_tables_of_numbers_hold_only_the_rows_they_repeat(spark):
    rng = random.Random(6)
    items = spark.createDataFrame([(1, "add the row 4 8 15 16 23 42 7 9 up"), (2, "0 0 0 0 0 0 0 0 what next")], "item_id long, text string")
    table_of_numbers = [str(rng.randrange(1000)) for _ in range(20_000)]
    texts = [" ".join(table_of_numbers), " ".join([*table_of_numbers, "row 4 8 15 16 23 42 7 9"]), "0 " * 2_000]
    found = decontamination.find_leaks(table(spark, [(i, t, "s", "en") for i, t in enumerate(texts)]), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_rules_from_urls_with_many_shared_tokens_and_mostly_good_labels(spark):
    shared = "&".join(f"key{k}=1" for k in range(30))
    sites = [(k, "bad" if k % 20 == 0 else f"site{k % 7}") for k in range(2_000)]
    # A site that is a little worse than usual says nothing.
    urls = [(f"https://{site}.org/shop/p{k}x?{shared}", not (site == "bad" or k % 15 == 1 or (site == "site3" and k % 5 == 0))) for k, site in sites]
    mined = url_rules.mine_rules(spark.createDataFrame(urls, "url string, good boolean"))
    assert {tuple(r["tokens"]) for r in mined.collect() if not r["good"]} == {("site=bad.org",)}
    pages = spark.createDataFrame([(1, f"https://bad.org/shop/new?{shared}"), (2, f"https://site3.org/shop/new?{shared}")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in url_rules.judge(pages, mined).collect()} == {1: "block", 2: "allow"}
