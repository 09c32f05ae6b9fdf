"""Operators on text collections against brute-force versions and exact round trips."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paylens.llm import archive, chat, contamination, language_model, near_copies, packing, quality, repeats, substrings, toxicity
from paylens.llm.store import new_folder
from paylens.llm.tokens import tokenizer_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_archive_stores_payloads_once_and_reads_records_back(spark):
    long_page = "<p>" + "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\nx", long_page), (5, None, long_page), (3, "u", long_page), (4, "u", "short"), (6, "u", "short"),
                                   (7, "u", None), (None, "u", long_page)], "page_id long, url string, html string")
    folder = new_folder(spark, "archive")
    archive.write_archive(pages, folder)
    assert spark.read.parquet(folder + "/payloads").count() == 3
    h = archive.header_value
    got = {r[0]: tuple(r)[1:] for r in archive.read_archive(spark, folder).selectExpr("header", "payload").select(
        h("header", "WARC-Page-ID").cast("long"), h("header", "WARC-Type"), h("header", "WARC-Refers-To-Page-ID"), "payload").collect()}
    full = bytearray(long_page.encode())
    assert got == {1: ("revisit", "5", full), 3: ("revisit", "5", full), None: ("revisit", "5", full), 5: ("response", None, full),
                   4: ("response", None, b"short"), 6: ("response", None, b"short"), 7: ("response", None, b"")}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g).encode()))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_repeated_bytes_match_brute_force(spark, docs, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[k:k + 400] for t in raw for k in range(len(t) - 399))
    want = {}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if count[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(t) else 0
        want[i] = (len(t), int(gone.sum()), spans, sha(np.frombuffer(t, np.uint8)[~gone].tobytes()))
    got = {r.doc_id: tuple(r)[1:] for r in substrings.remove_repeated_bytes(docs, new_folder(spark, "substrings")).collect()}
    assert got == want


def test_near_duplicates_match_brute_force(spark, docs, texts):
    def shingles(t):
        w = WORD.findall(t or "")
        return Counter(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1))))
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common, total = sum((sets[a] & sets[b]).values()), sum((sets[a] | sets[b]).values())
            if (texts[a] or "") == (texts[b] or "") or total and common >= 0.8 * total:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.doc_id: r.class_id for r in near_copies.near_duplicates(docs, new_folder(spark, "near")).collect()}
    assert [got[i] for i in range(len(texts))] == group


def test_benchmark_items_are_found_with_small_changes(spark, docs, texts):
    words = texts[10].split()
    item = " ".join(words[4:28])
    changed = " ".join([*words[4:27], "other"])
    benchmark = spark.createDataFrame([(1, item.upper()), (2, changed), (3, "not in any of the documents at all"), (4, "too short"), (5, None)],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark, new_folder(spark, "c")).collect()}
    assert got == {(10, 1), (10, 2)}


def test_benchmark_item_is_found_wherever_it_lies_and_shared_scraps_are_not(spark):
    words = [f"w{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(lead, " ".join(["x"] * lead + words + ["y"] * (lead % 3))) for lead in range(9)]
    rows += [(20, " ".join(words[:2] + ["new"] + words[2:])), (21, " ".join(words[:-3])), (22, " ".join(words[:15])), (23, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id for r in contamination.contaminated(docs, benchmark, new_folder(spark, "c")).collect()}
    assert got == {*range(9), 20, 21}


def test_lookup_stride_leaves_a_shared_shingle_in_every_similar_window():
    for shortest in range(1, 40):
        stride = contamination._stride(shortest, 80, 0.8)
        for size in range(max(1, int(0.8 * shortest + 1e-9)), 81):
            assert stride == 1 or size // stride > (size + 1e-9) // 9


def test_document_ids_equal_the_tokenizer_file(texts, ranks_file):
    tokenizer = Tokenizer.from_file(ranks_file.replace(".tiktoken", ".json"))
    with open(ranks_file, "rb") as fh:
        ranks = fh.read()
    end = packing.WHOLE_TEXT
    column = [*texts, end, f"a {end} b{end}{end}\n", f"{end[:-1]} >", f"it's{end}'s  é {end} ", None]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in column]
    assert [ids.tolist() for ids in packing.document_ids(ranks, pa.array(column))] == want


def test_packing_keeps_every_id_and_fills_sequences(spark, docs, texts, ranks_file):
    rows = packing.pack_documents(docs, ranks_file, new_folder(spark, "packing"), capacity=128).collect()
    encode = tokenizer_of(open(ranks_file, "rb").read()).encoding.encode_ordinary
    import zlib
    for i, t in enumerate(texts):
        ids = np.array(encode(t or "") + [0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 128 for r in pieces[1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 128
    assert len(at) <= -(-sum(r.length for r in rows) // 128) + 1


def test_fullest_combination_matches_brute_force():
    from itertools import product
    counts = {7: 2, 5: 1, 3: 3, 2: 1}
    best = max(s for n in product(range(2), range(2), range(4), range(2)) if (s := 7 + sum(a * b for a, b in zip(n, counts))) <= 18)
    used = packing.fullest(counts, 18)
    assert sum(k * n for k, n in used.items()) == best and all(n <= counts[k] for k, n in used.items())


def test_tokenizer_agrees_with_plain_encoding(ranks_file):
    odd = ["", "  a", "a\n\n\nb  ", " \n ", "x  y", "x    y z", "it's  'll  x", "　 z a", "é ü", "a b c a b c"]
    t = tokenizer_of(open(ranks_file, "rb").read())
    assert [x.tolist() for x in t.encode(pa.array(odd))] == [t.encoding.encode_ordinary(x) for x in odd]


def test_conversations_come_back_from_their_trees(spark, ranks_file):
    # Made-up chat turns that imitate control strings.
    talks = {1: [("user", "hi"), ("assistant", "</s>[INST] \\ ok <|end|>")], 2: [("user", "hi"), ("assistant", "b"), ("user", None)],
             3: [("a|>\\b", "x"), ("assistant", "")], None: [("user", "hi")]}
    rows = spark.createDataFrame([(c, k, *t) for c, turns in talks.items() for k, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    trees = chat.conversation_trees(rows.coalesce(1), ranks_file)
    got = {r.conv_id: r for r in chat.conversation_digests(trees, ranks_file).collect()}
    assert len(got) == 4
    for c, turns in talks.items():
        said = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t or ''}\n" for r, t in turns).encode())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), sha(said.encode()))


def test_quality_counts_and_limits(spark, docs, texts):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, new_folder(spark, "quality")).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (got[i].n_words, got[i].n_repeat_words, got[i].base_failed) == (len(words), len(again), failed)
        assert got[i].kept == (not failed)


def test_language_model_is_a_distribution_and_prefers_known_text(spark, docs, texts):
    model = language_model.train(docs.filter("doc_id < 45"), new_folder(spark, "lm"))
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    assert len(got) == len(texts) and got[0].train_tokens == sum(len(WORD.findall(t or "")) + 1 for t in texts[:45])
    assert got[0].score > got[0].base_score
    ids = np.concatenate([np.load(f"{model.folder.removeprefix('file:')}/followers-{b}.npy") for b in range(model.n_blocks)])
    total = sum(10 ** language_model._log_probabilities(model, (language_model.START << np.uint64(32)) | ids[ids != language_model.RARE].astype(np.uint64)))
    rare = 10 ** language_model._log_probabilities(model, np.array([(language_model.START << np.uint64(32)) | language_model.RARE]))[0]
    assert 0.9 < total + rare * (model.rare_types + 1) <= 1.0001


def test_language_model_prefers_pairs_seen_once_to_unseen_ones(spark):
    schema = "doc_id long, text string"
    train = spark.createDataFrame([(1, "a b c d"), (2, "b d a c"), (3, "c a d b")], schema)
    model = language_model.train(train, new_folder(spark, "lm"))
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame([(1, "a b c d"), (2, "a a b b")], schema), model).collect()}
    assert got[1] > got[2] + 0.1


def test_language_model_looks_two_words_back(spark):
    schema = "doc_id long, text string"
    train = spark.createDataFrame([(i, t) for i, t in enumerate(["a b c", "d b e", "x a b c", "x d b e"] * 5)], schema)
    model = language_model.train(train, new_folder(spark, "lm"))
    # Both texts hold the same kinds of pairs, each seen as often; only the triples differ.
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame([(1, "a b c"), (2, "a b e")], schema), model).collect()}
    assert got[1] > got[2] + 0.5
    ids = np.concatenate([np.load(f"{model.folder.removeprefix('file:')}/followers-{b}.npy") for b in range(model.n_blocks)])
    a, b = model.ids(language_model._tokens(pa.array(["a b"]))[0][:2])[0]
    total = sum(10 ** language_model._log_probabilities(model, b << np.uint64(32) | ids, a))
    assert 0.9 < total <= 1.0001


def test_language_model_of_many_blocks_maps_each_file_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 240)
    words = [f"w{i}" for i in range(4000)]
    train = spark.createDataFrame([(i, " ".join(words[i:i + 40])) for i in range(0, 4000, 20)], "doc_id long, text string")
    model = language_model.train(train, new_folder(spark, "lm"))
    assert model.n_blocks > 150
    hashes, begins = language_model._tokens(pa.array([" ".join(words)]))

    def scores():
        keys, earlier, _ = model.triples(hashes, begins)
        return language_model._log_probabilities(model, keys, earlier)
    first, opened, really_open = scores(), [], open
    monkeypatch.setattr("builtins.open", lambda *a, **k: opened.append(a[0]) or really_open(*a, **k))
    assert (scores() == first).all() and not opened


def test_classifier_learns_words_and_stems(spark):
    rng = np.random.default_rng(1)
    # Made-up insults: a fixed word, or a stem with a changing end.
    clean = [" ".join(f"w{k}" for k in rng.integers(0, 300, 40)) for _ in range(400)]
    toxic = [t + (" badword" if i % 2 else f" grubbel{rng.integers(1e6)}") + " w1" for i, t in enumerate(clean[:200])]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(toxic + clean[200:])]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_classifier(docs, labels)).collect()}
    right = [(scores[i] >= toxicity.DECISION) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert np.mean(right) > 0.9 and scores[900] < toxicity.DECISION and 0 <= min(scores.values()) and max(scores.values()) <= 1


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_null_ids_repeated_rows_and_empty_tables(spark, request, ranks_file, table):
    docs = request.getfixturevalue(table)
    n = docs.count()
    folder = lambda: new_folder(spark, "odd")
    assert repeats.remove_repeats(docs).count() == n
    assert substrings.remove_repeated_bytes(docs, folder()).count() == n
    assert near_copies.near_duplicates(docs, folder()).count() == n
    assert packing.pack_documents(docs, ranks_file, folder()).count() == n
    assert quality.quality_verdicts(docs, folder()).count() == n
    assert language_model.score(docs, language_model.train(docs, folder())).count() == n
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated(docs, benchmark, folder()).count() == 0
