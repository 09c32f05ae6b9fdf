"""Remove every byte that lies in a long string which also occurs elsewhere.

Each ``SIZE``-byte window has a leader: the position with the least hash among its first
``REACH``. Neighbouring windows mostly share their leader, so windows are handled in
runs, and equal windows are in runs with equal text from the leader on. A first exchange
groups runs by that text. A run that occurs twice as a whole is repeated throughout. Where a run meets others that differ
further out, at the ends of a repeated passage, a second exchange compares its windows one by one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.store import blocks_for, new_folder, written
from paylens.llm.words import slices, span_hasher, text_buffer
from paylens.session import ship_library

SIZE, REACH, GRAM = 400, 128, 16
BLOCK_BYTES = 12_000_000
MIN_BLOCKS = 64
CHUNK_ENTRIES = 1_000_000
SLICE = 1_000_000

# What is known of a run: nothing repeats; all of it repeats; its windows must be compared;
# all of it repeats, and others must compare their windows with it.
NONE, WHOLE, OPEN, SHOWN = range(4)


class Runs(NamedTuple):
    """Runs of windows with one leader: text index, first and last window start, hashes of the text
    from the leader on and of all text that the run's windows cover."""
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def _least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of ``values[i:i + reach]`` for each i; past the end nothing counts."""
    n = len(values)
    rows = np.full((-(-n // reach) + 1) * reach, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[reach - 1:reach - 1 + n])


def runs_of(data: np.ndarray, offsets: np.ndarray, hashes) -> Runs:
    length = np.diff(offsets)
    doc = np.repeat(np.arange(len(length)), np.maximum(length - SIZE + 1, 0))
    if not len(doc):
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    windows = np.maximum(length - SIZE + 1, 0)
    at = np.arange(len(doc)) - (np.cumsum(windows) - windows)[doc] + offsets[:-1][doc]
    place = np.arange(len(data) - GRAM + 1)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    ranked = hashes(place, place + GRAM) & ~low | place.astype(np.uint64)
    leader = (_least_ahead(ranked, REACH)[at] & low).astype(np.int64)
    begin = np.flatnonzero(np.concatenate([[True], (leader[1:] != leader[:-1]) | (doc[1:] != doc[:-1])]))
    end = np.append(begin[1:], len(at)) - 1
    first, last, leader = at[begin], at[end], leader[begin]
    whole = hashes(first, last + SIZE) ^ (leader - first).astype(np.uint64)
    return Runs(doc[begin], first, last, hashes(leader, leader + SIZE - REACH + 1), whole)


class _Dealer:
    """Collects entries of many documents and deals them out to blocks by hash."""

    NAMES = ["block", "hashes", "others", "ids", "keys", "counts"]

    def __init__(self, n_blocks: int):
        self.n_blocks, self.held, self.docs, self.size = n_blocks, [], 0, 0

    def add(self, batch: pa.RecordBatch, doc: np.ndarray, hashes: np.ndarray, others: np.ndarray) -> bool:
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
        self.held.append((ids, keys, doc + self.docs, hashes, others))
        self.docs, self.size = self.docs + len(ids), self.size + len(doc)
        return self.size >= CHUNK_ENTRIES

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            ids, keys, docs, hashes, others = (np.concatenate(x) for x in zip(*self.held))
            block = block_of(hashes, self.n_blocks)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(self.n_blocks + 1))
            out = []
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                at = order[cuts[b]:cuts[b + 1]]
                doc, count = np.unique(docs[at], return_counts=True)
                out.append((b, *(x.tobytes() for x in (hashes[at], others[at], ids[doc], keys[doc], count.astype(np.int32)))))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))], names=self.NAMES)
        self.held, self.docs, self.size = [], 0, 0


_DEALT = "block int, hashes binary, others binary, ids binary, keys binary, counts binary"
_MARKS = "doc_id long, text_key long, marks binary"


def block_of(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(n_blocks)).astype(np.int64)


def _judged(judge):
    """Give each entry of a block a mark and return the marks by document."""
    def run(table: pa.Table) -> pa.Table:
        kinds = {"hashes": np.uint64, "others": np.uint64, "ids": np.int64, "keys": np.int64, "counts": np.int32}
        hashes, others, ids, keys, counts = (
            np.concatenate([np.frombuffer(x.as_buffer(), k) for x in table.column(c)]) for c, k in kinds.items())
        marks, ends = judge(hashes, others), np.cumsum(counts)
        some = np.flatnonzero(np.maximum.reduceat(marks, ends - counts))
        number = table.column("block")[0].as_py().to_bytes(4, "little")
        return pa.table({"doc_id": ids[some], "text_key": keys[some],
                         "marks": pa.array([number + marks[ends[d] - counts[d]:ends[d]].tobytes() for d in some], pa.binary())})
    return run


def _judge_runs(core: np.ndarray, whole: np.ndarray) -> np.ndarray:
    order = np.lexsort((whole, core))
    c, w = core[order], whole[order]
    new_core = np.concatenate([[True], c[1:] != c[:-1]])
    new_whole = new_core | np.concatenate([[True], w[1:] != w[:-1]])
    kind = np.cumsum(new_whole) - 1
    alone = np.bincount(kind)[kind] == 1
    group = np.cumsum(new_core) - 1
    several = np.bincount(group, new_whole)[group] > 1
    compared = several & (np.bincount(group, alone)[group] > 0)
    marks = np.empty(len(order), np.uint8)
    marks[order] = np.where(alone, np.where(several, OPEN, NONE), np.where(compared & new_whole, SHOWN, WHOLE))
    return marks


def _judge_windows(hashes: np.ndarray, shown: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    h = hashes[order]
    kind = np.cumsum(np.concatenate([[True], h[1:] != h[:-1]])) - 1
    marks = np.empty(len(order), np.uint8)
    marks[order] = np.bincount(kind, 1 + shown[order])[kind] > 1
    return marks


def _placed(marks: list[bytes] | None, block: np.ndarray) -> np.ndarray:
    """One document's marks, from their blocks back to the order of its entries."""
    out = np.zeros(len(block), np.uint8)
    if marks:
        order = np.argsort(block, kind="stable")
        ordered = block[order]
        for m in marks:
            b = int.from_bytes(m[:4], "little")
            at = order[np.searchsorted(ordered, b):np.searchsorted(ordered, b + 1)]
            out[at] = np.maximum(out[at], np.frombuffer(m, np.uint8, offset=4))
    return out


def _deal_runs(n_blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(n_blocks)
        for batch in slices(batches, "text", SLICE):
            data, offsets = text_buffer(batch.column("text"))
            r = runs_of(data, offsets, span_hasher(data.astype(np.uint64) + np.uint64(1)))
            if dealer.add(batch, r.doc, r.core, r.whole):
                yield from dealer.rows()
        yield from dealer.rows()
    return run


def _marked(batch: pa.RecordBatch, n_blocks: int):
    """Text, hash function, runs and their marks, and the windows to compare: run, start."""
    data, offsets = text_buffer(batch.column("text"))
    hashes = span_hasher(data.astype(np.uint64) + np.uint64(1))
    runs = runs_of(data, offsets, hashes)
    block, cuts = block_of(runs.core, n_blocks), np.searchsorted(runs.doc, np.arange(batch.num_rows + 1))
    marks = np.zeros(len(block), np.uint8)
    for i, m in enumerate(batch.column("run_marks").to_pylist()):
        if m:
            marks[cuts[i]:cuts[i + 1]] = _placed(m, block[cuts[i]:cuts[i + 1]])
    some = np.flatnonzero(marks >= OPEN)
    count = runs.last[some] - runs.first[some] + 1
    run = np.repeat(some, count)
    start = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + runs.first[run]
    return data, offsets, hashes, runs, marks, run, start


def _deal_windows(n_blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(n_blocks)
        for batch in slices(batches, "text", SLICE):
            _, _, hashes, runs, marks, of, start = _marked(batch, n_blocks)
            if dealer.add(batch, runs.doc[of], hashes(start, start + SIZE), (marks[of] == SHOWN).astype(np.uint64)):
                yield from dealer.rows()
        yield from dealer.rows()
    return run


def _cut(n_blocks: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, offsets, hashes, runs, marks, of, start = _marked(batch, n_blocks)
            edges = np.zeros(len(data) + 1, np.int32)
            full = np.isin(marks, (WHOLE, SHOWN))
            np.add.at(edges, runs.first[full], 1)
            np.add.at(edges, runs.last[full] + SIZE, -1)
            block, cuts = block_of(hashes(start, start + SIZE), n_blocks), np.searchsorted(runs.doc[of], np.arange(batch.num_rows + 1))
            for i, m in enumerate(batch.column("window_marks").to_pylist()):
                if m:
                    again = start[cuts[i]:cuts[i + 1]][_placed(m, block[cuts[i]:cuts[i + 1]]) > 0]
                    np.add.at(edges, again, 1)
                    np.add.at(edges, again + SIZE, -1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            totals = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins, ~gone)]
            kept = data[~gone].tobytes()
            digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(totals[2], totals[2][1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own_id"), *[pa.array(np.diff(x), pa.int64()) for x in (offsets, totals[0], totals[1])], pa.array(digests)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def remove_repeated_bytes(docs: DataFrame, folder: str) -> DataFrame:
    """Remove each byte covered by a string of ``SIZE`` bytes that also starts anywhere else.

    Strings are judged on the input, may overlap, and never cross documents. Returns doc_id,
    n_bytes, n_removed, n_spans (removed stretches) and kept_sha256 of the remaining bytes.
    Null texts are empty; repeated rows are copies of each other; other columns are ignored.
    """
    ship_library(docs.sparkSession)
    n_blocks = blocks_for(docs, BLOCK_BYTES, MIN_BLOCKS)
    d = docs.select(F.col("doc_id").alias("own_id"), "text").select(
        "own_id", F.coalesce("own_id", F.lit(-(1 << 63))).cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    by_doc = lambda df, name: df.groupBy("doc_id", "text_key").agg(F.collect_list("marks").alias(name))
    runs = by_doc(d.select("doc_id", "text_key", "text").mapInArrow(_deal_runs(n_blocks), _DEALT)
                  .groupBy("block").applyInArrow(_judged(_judge_runs), _MARKS), "run_marks")
    marked = written(d.join(runs, ["doc_id", "text_key"]), os.path.join(folder, "marked"))
    windows = by_doc(marked.select("doc_id", "text_key", "text", "run_marks").mapInArrow(_deal_windows(n_blocks), _DEALT)
                     .groupBy("block").applyInArrow(_judged(_judge_windows), _MARKS), "window_marks")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    cut = marked.join(windows, ["doc_id", "text_key"], "left").select("own_id", "text", "run_marks", "window_marks").mapInArrow(_cut(n_blocks), schema)
    clean = d.join(marked.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"], "left_anti")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.union(clean.select("own_id", size, F.lit(0).cast("long"), F.lit(0).cast("long"), F.sha2(F.coalesce("text", F.lit("")), 256)))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of each document."""
    return remove_repeated_bytes(spark.read.parquet(os.path.join(folder, "documents.parquet")), new_folder(spark, "substrings"))
