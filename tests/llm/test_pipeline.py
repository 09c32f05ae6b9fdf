"""The corpus pipeline, stage by stage, on small tables with nulls, repeated rows and no rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from paylens.llm.store import new_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(11)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghiklmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n))
    item, passage = fresh(40), fresh(60)
    copy = fresh(200)
    # Made-up insult, in enough labelled documents to learn from.
    texts = {i: fresh(60) + (" grubbelwurst " if i < 150 else " ") + fresh(5) for i in range(400)}
    texts |= {1000: copy, 1001: copy, 1002: copy.replace(copy.split()[3], "other"), 1003: fresh(80) + " " + passage, 1004: passage + " " + fresh(80),
              1005: fresh(100) + " " + item + " " + fresh(50), 1006: None, 1007: "", 1008: "one", 1009: fresh(9000)}
    return texts, item


def folder_with(spark, rows, labels, items):
    folder = new_folder(spark, "pipeline_input")
    for name, values, schema in (("documents", rows, COLUMNS), ("labels", labels, "doc_id long, quality int, toxic int"),
                                 ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(values, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stages_remove_what_they_should_and_nothing_else(spark, cases):
    texts, item = cases
    rows = [(i, t, None, None, None) for i, t in texts.items()] + [(1000, texts[1000], None, None, None)]
    folder = folder_with(spark, rows, [(i, None, int(i < 150)) for i in range(400) if i % 5] + [(1, 1, None), (None, None, 1)], [(1, item), (2, None)])
    docs, left = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        path = os.path.join(new_folder(spark, "stage"), name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean, distinct, cut, final = left
    assert len(set(range(150)) & set(clean)) <= 5 and set(range(150, 400)) - set(clean) == set()
    assert {1000, 1001, 1002} & set(distinct) == {1000} and set(distinct) - set(clean) == set()
    assert set(clean) - set(distinct) <= {1001, 1002, 1006, 1007}
    assert texts[1003] == cut[1003] and texts[1004].endswith(cut[1004]) and len(cut[1004].split()) == 80
    assert set(cut) - set(final) == {1005}
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(final)


def test_run_without_rows(spark):
    assert corpus_pipeline.run(spark, folder_with(spark, [], [], [])).count() == 0
    odd = [(None, "a b c", None, None, None), (None, "a b c", None, None, None), (3, None, None, None, None)]
    assert corpus_pipeline.run(spark, folder_with(spark, odd, [], [])).count() == 2
