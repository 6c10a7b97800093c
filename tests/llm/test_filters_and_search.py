"""Filter audit, host reputation and lexical search against plain Python. All texts and addresses are made up."""

import collections
import math
import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm import filter_audit, host_reputation, lexical_search

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {a: a + 32 for a in range(65, 91)}


def texts(seed=5, size=70):
    draw = random.Random(seed)
    words = ["w%d" % i for i in range(400)] + ["Über", "THE", "of", "$", "a|b"]
    found = [None, "", "", " \n", "é" * 4000, "Same " * 250, "one"]
    found += [" ".join(draw.choices(words[:draw.choice([90, 400, 405])], k=draw.randint(1, 420)))
              for _ in range(size)]
    return found + draw.choices(found, k=25)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls in every column, copies, a repeated row and columns that clash."""
    rows = [(i * 7 % 1000, t, [None, "", "s1", "s2"][i % 4], 1, "x") for i, t in enumerate(texts())]
    rows += [rows[-1], (None, rows[9][1], "s1", 1, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, failed int, part string")


# ---------------------------------------------------------------- filter audit

def failed_letters(doc_id, text, firsts):
    text = text or ""
    words = SPACED.findall(text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
             "E": doc_id is not None and doc_id > firsts.get(text, math.inf)}
    return {letter for letter, fails in tests.items() if fails}


def audit_by_hand(rows, good, toxic):
    """Every order played through, document by document."""
    firsts = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", math.inf))
    parts = collections.defaultdict(list)
    for doc_id, text, source, *_ in rows:
        parts[source or ""].append((failed_letters(doc_id, text, firsts), doc_id in good, doc_id in toxic))
    found = {}
    for part, members in parts.items():
        total = collections.Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                total[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in m[0] for m in members) - len(gone),
                    sum(m[0] == {letter} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(total[order[step - 1]])
    return found


def test_audit_equals_playing_every_order_through(spark, docs, tmp_path):
    good, toxic = set(range(0, 1000, 14)), set(range(0, 1000, 21))
    labels = [(i, int(i in good), int(i in toxic)) for i in range(0, 1000, 7)] + [(0, None, 1), (5000, 1, 1)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = filter_audit.corpus_filter_audit(spark, str(tmp_path))
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant",
                              "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in result.collect()]
    found = {r[:3]: list(r[3:]) for r in rows}
    assert len(found) == len(rows)
    assert found == audit_by_hand([tuple(r) for r in docs.collect()], good, toxic)


def test_removals_cover_every_order_once():
    for failed in range(1, 16):
        ranks = [r for f, _, a, b in filter_audit.removal_intervals(4) if f == failed for r in range(a, b)]
        assert sorted(ranks) == list(range(24))


def test_audit_of_nothing_is_empty(spark, docs):
    empty = filter_audit.text_failures(spark.createDataFrame([], docs.schema))
    assert filter_audit.order_audit(empty.selectExpr(
        "source part", "failed", "true good", "true toxic")).count() == 0


# ---------------------------------------------------------------- host reputation

def test_addresses_and_longest_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?q=/en/": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/2": ("myexample.org", "/es/2", "org/", "allow"),
        "ftp://a.com/fr/x://b": ("a.com", "/fr/x://b", "com/fr/", "allow"),
        "http://a.com/de/#top": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com?x": ("a.com", "", None, "allow"), "http://org": ("org", "", None, "allow"),
        "a.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://É.NET\n/x y": ("É.net\n", "/x y", None, "allow")}
    pages = spark.createDataFrame([(u, None, "kept", "gone") for u in cases] * 2,
                                  "url string, bad boolean, n string, host string")
    rows = host_reputation.judged_pages(pages).collect()
    assert len(rows) == 2 * len(cases)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases
    assert {r["n"] for r in rows} == {"kept"}


def test_few_labels_are_drawn_to_the_domain(spark):
    def pages(host, good, bad, open_=1):
        return [(f"http://{host}/{i}", x) for i, x in enumerate([False] * good + [True] * bad + [None] * open_)]
    rows = pages("a.fine.net", 300, 3) + pages("b.fine.net", 0, 1) + pages("a.awful.net", 2, 300) \
        + pages("b.awful.net", 0, 0) + pages("c.awful.net", 60, 0) + pages("new.dev", 0, 0)
    judged = host_reputation.judged_pages(spark.createDataFrame(rows, "url string, bad boolean"))
    share = {r["host"]: (r["verdict"], r["bad_share"]) for r in judged.collect()}
    assert share["a.awful.net"][0] == "block" and share["a.fine.net"][0] == "allow"
    assert share["b.fine.net"][0] == "allow"  # its only labelled page is bad
    assert share["b.awful.net"][1] > share["new.dev"][1] > share["a.fine.net"][1]
    assert share["c.awful.net"][1] < share["b.awful.net"][1]


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "x.example.co.uk:8080": ("example.co.uk", "co.uk"),
             "com": ("com", "com"), "10.0.0.1:80": ("10.0.0.1:80", ""), "": ("", ""), "me@a.io": ("a.io", "io")}
    from pyspark.sql import functions as F
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        "host", *host_reputation._domains(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == hosts


def test_judging_nothing(spark):
    assert host_reputation.judged_pages(spark.createDataFrame([], "url string, bad boolean")).count() == 0


# ---------------------------------------------------------------- lexical search

def ranked_by_hand(rows, queries, top=20):
    counts = [(i, collections.Counter(TERMS.findall((t or "").translate(LOWER)))) for i, t in rows]
    size = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in size), sum(size)
    df = collections.Counter(t for _, c in counts for t in c)
    found = []
    for item, text in queries:
        asked = collections.Counter(TERMS.findall((text or "").translate(LOWER)))
        scores = []
        for (doc, own), s in zip(counts, size):
            m = 75 + 25 * s * n // total
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t, k in asked.items() if own[t])
            if score and doc is not None:
                scores.append((-score, doc))
        found += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def test_search_equals_scoring_every_document(spark, docs):
    queries = [("a", "w1 W1 w2 über the"), ("b", None), ("c", "?!"), ("d", "nowhere"), (None, "of w3"),
               ("e", " ".join("w%d" % i for i in range(350))), ("f", "same"), ("f", "same"), ("g", "one")]
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id string, text string, rank int")
    expected = ranked_by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], list(dict.fromkeys(queries)))
    for block in (1 << 22, 900):
        result = lexical_search.best_matches(docs.repartition(2), asked, block_chars=block)
        assert sorted(map(tuple, result.collect()), key=str) == expected


def test_search_over_many_grids_and_waves(monkeypatch):
    """Scores and order don't depend on the sizes in which the work is done."""
    monkeypatch.setattr(lexical_search, "GRID_DOCS", 16)
    monkeypatch.setattr(lexical_search, "OPENED", 1)
    monkeypatch.setattr(lexical_search, "TOGETHER", 2)
    rows = list(enumerate(texts()))
    asked = ["w1 w2 über", "w3 w3 of", "w4", "w9 w8 w7 w6 w5 the"]
    tokens = [TERMS.findall((t or "").translate(LOWER)) for _, t in rows]
    n, total = sum(map(bool, tokens)), sum(map(len, tokens))
    queries = lexical_search._prepared(asked)
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]})
    held = next(lexical_search._counts(queries.hashes)(iter([batch]))).column("n").to_numpy()[:-2]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held])
    found = [tuple(r.values()) for b in lexical_search._search(queries, weights, n, total, 5)(iter([batch]))
             for r in b.to_pylist()]
    ranked = [(q, r, d, s) for q in range(len(asked)) for r, (s, d) in enumerate(
        sorted(((s, d) for q_, d, s in found if q_ == q), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(ranked, key=str) == ranked_by_hand(rows, enumerate(asked), 5)


def test_search_in_nothing_and_for_nothing(spark, docs):
    asked = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    nothing = spark.createDataFrame([], docs.schema)
    assert lexical_search.best_matches(nothing, asked).count() == 0
    assert lexical_search.best_matches(docs, asked.where("false")).count() == 0


def test_quadtree_keeps_every_posting():
    draw = np.random.default_rng(1)
    places = np.unique(draw.integers(0, 1 << 10, 200))
    rows, docs, impacts = places >> 5, places & 31, draw.integers(1, 99, len(places))
    tree = lexical_search.Treap(rows, docs, impacts, 5)
    for row, doc, impact in zip(rows, docs, impacts):
        cell = np.zeros(1, np.int64)
        for bit in reversed(range(5)):
            assert tree.peak[cell[0]] >= impact
            cell = tree.within(cell, np.array([(row >> bit & 1) * 2 + (doc >> bit & 1)]))
        assert tree.peak[cell[0]] == impact
