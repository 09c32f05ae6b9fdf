"""The best documents for each item by weighted terms, found exactly with two trees of maxima.

Documents are read once: each is reduced to how often it holds the items' terms. Within a task,
documents and items are the leaves of two trees whose nodes hold the largest value per term of
all leaves below. The product of two nodes bounds every score between their leaves, so a pair of nodes
whose bound is below the weakest match so far of all its items is dropped with everything below it.
All numbers are whole and below 2^53, so matrix products of doubles are exact.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.store import new_folder, written
from paylens.llm.words import slices, text_buffer, word_spans
from paylens.session import ship_library

# Items are searched for in blocks of at most so much text and so many items.
BLOCK_CHARS, BLOCK_ITEMS = 100_000, 500
# Leaves below one node, from the top of each tree to the leaves.
DOCUMENT_NODES, ITEM_NODES = (256, 16, 1), (16, 4, 1)
# Numbers in one matrix of a task (8 bytes each).
MATRIX_CELLS = 4_000_000
# Terms are runs of 0-9, A-Z, a-z and everything beyond ASCII. Other bytes become spaces, A-Z lower case.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32
_TERM_BYTES[65:91] += 32
_LAST = np.iinfo(np.int64).max


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, and the index of each text's first one; null has none."""
    data, offsets = text_buffer(column)
    data = _TERM_BYTES[data]
    starts, ends, first = word_spans(data, offsets)
    ends_at = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[data != 32]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_at.astype(np.int64)), pa.py_buffer(letters)), first


def _counted(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of terms, and which of the known ``terms`` it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.large_string())
        for batch in slices(batches, "text"):
            found, first = terms_of(batch.column("text"))
            term = pc.fill_null(pc.index_in(found, known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))[term >= 0]
            entry, uses = np.unique(doc * len(terms) + term[term >= 0], return_counts=True)
            ends = np.searchsorted(entry, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (entry % max(len(terms), 1), uses)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), *lists],
                                             names=["doc_id", "n_terms", "terms", "uses"])
    return count


def _similar_order(items: np.ndarray) -> list[int]:
    """An order that puts items with common terms side by side: each is followed by the most similar one left."""
    if not len(items):
        return []
    left, order = np.ones(len(items), bool), [0]
    left[0] = False
    while left.any():
        order.append(int(np.where(left, np.minimum(items, items[order[-1]]).sum(axis=1), -1).argmax()))
        left[order[-1]] = False
    return order


def _grouped_max(rows: np.ndarray, size: int) -> np.ndarray:
    """Maxima over each ``size`` consecutive rows."""
    return rows if size == 1 else np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


class Matches(NamedTuple):
    """The best documents of each item so far, weakest last; unused places have score 0."""
    scores: np.ndarray
    docs: np.ndarray

    def add(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        best = np.lexsort((docs, -scores))[:self.scores.shape[1]]
        self.scores[item], self.docs[item] = scores[best], docs[best]


def search(values: np.ndarray, docs: np.ndarray, items: np.ndarray, best: Matches) -> None:
    """Add the documents (rows of ``values``, a column per term) to the best matches of the items."""
    alive = None
    for doc_size, item_size, above in zip(DOCUMENT_NODES, ITEM_NODES, (None, *zip(DOCUMENT_NODES, ITEM_NODES))):
        doc_nodes, item_nodes = -(-len(values) // doc_size), -(-len(items) // item_size)
        if alive is None:
            alive = np.ones((doc_nodes, item_nodes), bool)
        else:
            alive = alive.repeat(above[0] // doc_size, 0)[:doc_nodes].repeat(above[1] // item_size, 1)[:, :item_nodes]
        rows = np.flatnonzero(alive.any(axis=1))
        if not len(rows):
            return
        leaves = values if doc_size == 1 else _grouped_max(values, doc_size)
        bound = leaves[rows] @ _grouped_max(items, item_size).T
        weakest = -_grouped_max(-best.scores[:, -1], item_size)
        alive[rows] &= (bound >= weakest) & (bound > 0)
    bound = np.where(alive[rows], bound, 0)
    for item in np.flatnonzero(alive.any(axis=0)):
        hits = np.flatnonzero(bound[:, item])
        best.add(item, bound[hits, item], docs[rows[hits]])


def _searcher(items: np.ndarray, n_docs: int, all_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _similar_order(np.sign(items))
        tree = items[order].astype(np.float64)
        best = Matches(np.zeros((len(items), k)), np.full((len(items), k), _LAST))
        step = max(DOCUMENT_NODES[0], MATRIX_CELLS // max(items.shape[1], 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                n = part.column("n_terms").to_numpy()
                # Documents of like length side by side: their values are alike too.
                place = np.empty(len(n), np.int64)
                place[np.argsort(n, kind="stable")] = np.arange(len(n))
                uses = part.column("uses").flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(n)), part.column("terms").value_lengths().to_numpy())
                length = 25 + 75 * n * n_docs // all_terms
                values = np.zeros((len(n), items.shape[1]))
                values[place[doc], part.column("terms").flatten().to_numpy()] = 1_000_000_000 * uses // (1000 * uses + 8 * length[doc])
                ids = np.empty(len(n), np.int64)
                ids[place] = pc.fill_null(part.column("doc_id"), _LAST).to_numpy()
                search(values, ids, tree, best)
        item, at = np.nonzero(best.scores)
        ids = best.docs[item, at]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(order, np.int64)[item]), pa.array(ids, mask=ids == _LAST), pa.array(best.scores[item, at].astype(np.int64))],
                                         names=["item", "doc_id", "score"])
    return run


def _item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items (item_id, text) in blocks that fit into the driver and every task."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if block and (size + len(row["text"] or "") > BLOCK_CHARS or len(block) == BLOCK_ITEMS):
            yield block
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
    if block:
        yield block


def _best_for_block(docs: DataFrame, block: list[tuple], folder: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    found, first = terms_of(pa.array([text for _, text in block], pa.string()))
    terms = pc.unique(found)
    counts = np.zeros((len(block), len(terms)), np.int64)
    np.add.at(counts, (np.repeat(np.arange(len(block)), np.diff(first)), pc.index_in(found, terms).to_numpy(zero_copy_only=False)), 1)
    held = written(docs.select("doc_id", "text").mapInArrow(_counted(terms.to_pylist()), "doc_id long, n_terms long, terms array<int>, uses array<int>"),
                   os.path.join(folder, "terms"))
    n_docs, all_terms = held.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holders = np.zeros(len(terms), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's terms only
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    best = held.filter(F.size("terms") > 0).mapInArrow(_searcher(counts * weights, n_docs, all_terms or 1, k), "item long, doc_id long, score long")
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return written(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), os.path.join(folder, "best"))


def best_documents(docs: DataFrame, items: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each item.

    A term of an item scores ``w * (10^9 tf div (1000 tf + 8 m))`` in a document that holds it ``tf`` times: w falls
    with the number of documents that hold the term, m grows with the document's length. Repeated terms of an item
    count each time. Equal scores go by smaller doc_id, null ids last. Each row of ``docs`` and ``items`` counts for
    itself, repeated ones too; null or empty texts have no terms, and items without matches no rows. Other columns
    are ignored. Steps are written to ``folder``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    found = [_best_for_block(docs, block, os.path.join(folder, str(i)), k) for i, block in enumerate(_item_blocks(items))]
    return reduce(DataFrame.union, found, spark.createDataFrame([], "item_id long, rank int, doc_id long, score long"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    docs, items = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return best_documents(docs, items, new_folder(spark, "ranked_search"))
