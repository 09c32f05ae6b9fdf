"""Ranked search, vector search and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import vector_search
from paylens.llm.ranked_search import best_documents
from paylens.llm.spelling import document_words, spelling_variants, word_counts
from paylens.llm.store import new_folder
from paylens.llm.vector_search import nearest_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def best_by_hand(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_search_equals_brute_force(spark, docs, texts):
    some = [texts[0][:200], texts[3][40:300].upper(), texts[8] + " " + texts[8], "Ünknown-words", "", None, "ab é"]
    rows = [(i, t, 1.0, "s") for i, t in enumerate(some)]
    items = spark.createDataFrame(rows, "item_id long, text string, score double, terms string")
    for k in (3, 100):
        got = best_documents(docs, items, new_folder(spark, "t"), k).collect()
        assert sorted(map(tuple, got)) == best_by_hand(list(enumerate(texts)), [r[:2] for r in rows], k)


def test_ranked_search_prunes_nothing_that_counts(spark):
    """More documents than one node holds, very long ones among them, and many equal scores."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(700)] + [(700, "w1 w2 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(25)]
    got = best_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                         spark.createDataFrame(items, "item_id long, text string"), new_folder(spark, "t"))
    assert sorted(map(tuple, got.collect())) == best_by_hand(rows, items, 10)


def test_ranked_search_odd_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "w1 other"), (1, "w1 other")], "item_id long, text string")
    got = best_documents(odd_docs, items, new_folder(spark, "t")).collect()
    assert sorted((r["rank"], str(r["doc_id"])) for r in got) == sorted(2 * [(1, "7"), (2, "7"), (3, "7"), (4, "None"), (5, "None")])
    assert best_documents(no_docs, items, new_folder(spark, "t")).count() == 0
    assert best_documents(odd_docs, items.limit(0), new_folder(spark, "t")).count() == 0


def neighbours(spark, rows, k=5, every=3):
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, vector array<double>, key string, score int")
    out = {}
    for r in nearest_vectors(df, F.col("vec_id") % every == 0, new_folder(spark, "t"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(out[r["query_id"]]) == r["rank"]
    return out


def nearest_by_hand(rows, query, k):
    own = dict(rows)[query]
    return sorted(((i, float(np.dot(v, own))) for i, v in rows if i != query), key=lambda m: (-m[1], m[0]))[:k]


@pytest.mark.parametrize("size", [3, 64, 100])
def test_vector_search_recall(spark, monkeypatch, size):
    """Over several chunks and blocks; the vectors lie around three centres and differ in length."""
    for name, value in (("LEAST_IN_CHUNK", 300), ("CHUNK_NUMBERS", 400 * size), ("QUERY_BLOCK", 100), ("STEP_VECTORS", 150)):
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((900, size)) + 3 * rng.standard_normal((3, size))[rng.integers(0, 3, 900)]) * rng.uniform(0.5, 2, (900, 1))
    rows = list(enumerate(vectors.tolist()))
    got, hits = neighbours(spark, rows), 0
    for query in range(0, 900, 3):
        want = nearest_by_hand(rows, query, 5)
        hits += len({i for i, _ in want} & {i for i, _ in got[query]})
        assert len(got[query]) == 5 and all(math.isclose(s, np.dot(dict(rows)[i], rows[query][1]), rel_tol=1e-12) for i, s in got[query])
    assert hits >= 0.99 * 5 * 300


def test_vector_search_odd_vectors(spark):
    """Copies beyond k, ties, and rows that take no part."""
    rows = [(i, [1.0, 2.0]) for i in range(20)] + [(20, [2.0, 4.0]), (21, [0.0, -1.0])]
    out_of_it = [(None, [9.0, 9.0]), (30, None), (33, [0.0, 0.0]), (36, [None, 9.0]), (39, [float("nan"), 1.0]), (42, [float("inf"), 1.0]), (45, [9.0])]
    got = neighbours(spark, rows + out_of_it)
    assert {q: [i for i, _ in m] for q, m in got.items()} == {q: [i for i, _ in nearest_by_hand(rows, q, 5)] for q in range(0, 22, 3)}
    assert neighbours(spark, [(0, [1.0]), (1, [2.0])]) == {0: [(1, 2.0)]}
    assert neighbours(spark, [(0, [1.0])]) == neighbours(spark, [(0, None)]) == neighbours(spark, []) == {}


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] in (b[i + 1:], b[i:]) or a[i:] == b[i + 1:]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(2)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))
        for _ in range(4):
            counts[word] = rng.choice([2, 5, 30, 400, 5000])
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("", "x", "b" + word[at])[kind] + word[at + 1:]
    counts |= {"abc": 2, "abd": 500, "": 3}
    want = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(w, word) and min(len(w), len(word)) >= 4]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        want[word] = form if form and counts[form] >= 10 * n else None, len(near)
    df = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, key int")
    got = {r["word"]: r for r in spelling_variants(df, new_folder(spark, "t")).collect()}
    assert {w: (r["form"], r["n_near"]) for w, r in got.items()} == want
    assert any(want[form][0] for form, _ in want.values() if form)
    for word, r in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert (r["root"], r["n"], r["form_n"]) == (root, counts[word], counts.get(r["form"]))


def test_words_of_documents(spark, odd_docs, no_docs):
    texts = ["Straßen ÉCOLIÈRE x" + "A" * 8, "straßen,straßen9écolière", "abcdefgh " * 50_000, None, ""]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in word_counts(document_words(docs), least_uses=1).collect()}
    assert got == {"straßen": 3, "ÉcoliÈre": 1, "xaaaaaaaa": 1, "écolière": 1, "abcdefgh": 50_000}
    for table in (odd_docs, no_docs):
        assert spelling_variants(word_counts(document_words(table)), new_folder(spark, "t")).count() == 0
