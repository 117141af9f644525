"""Row-by-row operators against plain Python on small made-up texts."""

import base64
import gzip
import itertools
import os
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F

from shopstar.llm import language_id, packing, quality_rules, secret_scan, token_counts

SCHEMA = "doc_id long, text string, lang string, words string, n_words long, spans string"
WORDS = "the cat sat on the mat and the cat sat on the hat\n"
TEXTS = [
    None, "", " \t\n ", "one", "a b c a b c", "a a a a a", WORDS * 3, "x | y | z ###\n\nx | y | z ###", "ß İ é " * 20,
    "word " * 5000, WORDS, "a b c\x0bd\re",
]


@pytest.fixture(scope="module")
def documents(spark):
    """With repeated rows, a null id, and columns named like the results'."""
    rows = [(i, t, "en", "w", -1, "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "a b", None, None, None, None)], SCHEMA).repartition(3)


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_python(documents):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = Counter(map(tuple, quality_rules.judge(documents).select(*columns).collect()))
    assert found == Counter((r.doc_id, *expected_measures(r.text)) for r in documents.collect())


def test_quality_rules_name_what_they_break(spark):
    rows = spark.createDataFrame([(1, "### " * 60), (2, " ".join(f"the w{i}" for i in range(50)))], "doc_id long, text string")
    broken = {r.doc_id: r.broken for r in quality_rules.judge(rows).collect()}
    assert broken == {1: ["symbols", "stop_words", "repeated_words"], 2: []}


def fewest_loss(word, pieces):
    """Tokens of the likeliest way to cut ``word``, by trying them all."""
    spelled, best = token_counts.WORD_START + word, (float("-inf"), 0)
    for cuts in itertools.product([False, True], repeat=len(spelled) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(spelled)]
        parts = [spelled[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        if all(p in pieces or len(p) == 1 for p in parts):
            raw = [len(p.encode()) for p in parts if p not in pieces]
            score = sum(pieces[p] for p in parts if p in pieces) + token_counts.BYTE * sum(raw)
            best = max(best, (score, len(parts) - len(raw) + sum(raw)))
    return best[1]


def test_trie_counts_equal_all_segmentations():
    pieces = {"▁": -3.1, "▁a": -2.0, "ab": -2.7, "b": -4.3, "abc": -5.9, "c": -3.7, "▁ab": -6.1, "bca": -4.9}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abcé", repeat=n)]
    trie = token_counts.Trie(pieces)
    trie.insert(words[::2])
    trie.insert(words[1::2])
    assert trie.counts == {w: fewest_loss(w, pieces) for w in words}


def test_token_counts_keep_every_row(documents):
    rows = token_counts.count_tokens(documents).collect()
    assert Counter((r.doc_id, r.n_words) for r in rows) == Counter((r.doc_id, len((r.text or "").split())) for r in documents.collect())
    assert all((r.n_tokens >= r.n_words) and (r.n_tokens > 0) == (r.n_words > 0) for r in rows)


# Made-up credentials for the tests.
KEY = "AKIA" + "MADEUPTESTKEY1234"
WRAPPED = base64.b64encode(gzip.compress(base64.b64encode(f"the key is {KEY}.".encode()))).decode()


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (f"x {KEY}.", [("access", 2, 23, "")]),
        ("AKIA123 0123456789abcde token: short", []),
        ('Secret = "made-up-value-1"', [("assign", 0, 25, "")]),
        ("secret:token: made-up-value", []),
        (f"é {WRAPPED} end", [("access", 2, 2 + len(WRAPPED), "compressed/base64")]),
        ("a token%3Dmadeupvalue12 b", [("assign", 2, 23, "percent")]),
        ("%2525252541", []),
    ],
)
def test_secrets_are_found_through_layers(text, spans):
    assert secret_scan.scan_text(text) == spans


def test_secrets_are_found_in_any_base64():
    plain = base64.b64encode(f"the\xa0key is {KEY}.".encode()).decode()
    noise = " ".join(str(i * i) for i in range(200))
    lines = base64.encodebytes(gzip.compress(f"{noise} {KEY}".encode())).decode().strip()
    for before in ("", "https://a.org/r/", "https://a.org/re/", "https://a.org/res/", "https://a.org/rest/"):
        assert [(s[0], s[3]) for s in secret_scan.scan_text(f"{before}{plain} end")] == [("access", "base64")]
    assert secret_scan.scan_text(f"see\n{lines}\nend") == [("access", 4, 4 + len(lines), "compressed")]


def test_compressed_data_is_scanned_to_its_end():
    archive = base64.b64encode(gzip.compress(b"many words " * 7_000_000 + KEY.encode())).decode()
    assert secret_scan.scan_text(archive) == [("access", 0, len(archive), "compressed")]


def test_secret_scan_keeps_every_row(documents):
    rows = secret_scan.scan(documents).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in documents.collect())


def test_languages_of_held_out_texts(spark):
    vocabulary = {"xx": "bala kumo tiri", "yy": "strengt wolf kjalt", "zz": "quoi eaux oui", "ww": "пример слова да"}
    rows = [(i, " ".join((w.split() * 9)[i % 3 : i % 7 + 9]), lang) for lang, w in vocabulary.items() for i in range(20)]
    known = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string")
    model = language_id.fit(known, known["doc_id"] < 14)
    got = language_id.predict(known.where("doc_id >= 14").unionByName(known.where("doc_id is null")), model)
    found = Counter(r.lang_pred for r in got.collect())
    assert found == Counter({**dict.fromkeys(vocabulary, 6), "und": 1})
    blank = spark.createDataFrame([(1, "12 !"), (2, ""), (3, None)], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict(blank, model).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("n", [2, 4, 7, 40])
def test_codewords_differ(n):
    assert len({tuple(c) for c in language_id.codewords(n)}) == n


def test_large_ids_stay_exact_beside_a_null(spark):
    ids = {None, 2**53 + 1, 2**62 + 3}
    rows = spark.createDataFrame([(i, "le monde", "fr") for i in ids], "doc_id long, text string, lang string").coalesce(1)
    model = language_id.fit(rows, F.lit(True))
    results = [secret_scan.scan(rows), language_id.predict(rows, model), token_counts.count_tokens(rows), packing.tokenize(rows)]
    assert [{r.doc_id for r in found.collect()} for found in results] == [ids] * 4


def test_long_white_space_has_the_ids_of_the_vocabulary():
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for space in (" ", "\n", " \n\t", "  ", "\x1c"):
        run = (space * 30_000)[:30_000]
        for text in (run, f"a{run}b{run}", f"{run}\nx", f"it's{run}<|endoftext|>{run} 12", f"{run}.", f"é{run}'s"):
            assert packing.token_ids(text) == known.encode(text, add_special_tokens=False).ids, repr(text[:3])
    assert len(packing.token_ids("a" + " " * 2_000_000 + "\n" * 2_000_000 + "b")) > 1_000_000
