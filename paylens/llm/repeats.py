"""Remove passages that appeared earlier in the corpus.

Every document is compared with the text before it (smaller doc_id, or the same document
further up). All ``size``-word windows are indexed, split by hash into blocks. Each block
tells every document which of its windows have an earlier copy, and all words that such
windows cover are removed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.store import blocks_for
from paylens.llm.words import slices, text_buffer, window_hashes, words_of
from paylens.session import ship_library

# Text whose windows travel together, and text per index block. There are at least
# MIN_BLOCKS, so that a small input keeps many tasks busy too.
CHUNK_BYTES = 16_000_000
BLOCK_BYTES = 12_000_000
MIN_BLOCKS = 64


def _blocks_of(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(n_blocks)


def _index_rows(n_blocks: int, size: int):
    """Windows of many documents, dealt out to the blocks: per block the hashes in text
    order, the documents they come from and how many each has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0

        def dealt() -> pa.RecordBatch:
            ids, keys, docs, hashes = (np.concatenate(x) for x in zip(*held))
            block = _blocks_of(hashes, n_blocks).astype(np.uint32)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
            rows = []
            for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
                if j > i:
                    at = order[i:j]
                    doc, count = np.unique(docs[at], return_counts=True)
                    rows.append((b, hashes[at].tobytes(), ids[doc].tobytes(), keys[doc].tobytes(),
                                 count.astype(np.int32).tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), *[pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 5)]],
                names=["block", "hashes", "ids", "keys", "counts"])

        n_docs = 0
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            hashes, at = window_hashes(words, size)
            doc = np.searchsorted(words.first, at, side="right") - 1
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            held.append((ids, keys, doc + n_docs, hashes))
            n_docs += len(ids)
            held_bytes += len(text_buffer(batch.column("text"))[0])
            if held_bytes >= CHUNK_BYTES:
                yield dealt()
                held, held_bytes, n_docs = [], 0, 0
        if held:
            yield dealt()
    return run


def _later_copies(block: pa.Table) -> pa.Table:
    """Of one block's windows, mark those with an equal window before them."""
    def joined(name: str, kind) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in block.column(name)])

    number = block.column("block")[0].as_py()
    hashes, ids, keys, counts = joined("hashes", np.uint64), joined("ids", np.int64), joined("keys", np.int64), joined("counts", np.int32)
    order = np.lexsort((keys, ids))
    repeated_row = np.zeros(len(ids), bool)
    repeated_row[order[1:]] = (ids[order][1:] == ids[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    entry_doc = np.repeat(np.arange(len(ids)), counts)

    ordered = np.sort(hashes)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    later = np.zeros(len(hashes), bool)
    if len(shared):
        place = np.minimum(np.searchsorted(shared, hashes), len(shared) - 1)
        some = np.flatnonzero((shared[place] == hashes) & ~repeated_row[entry_doc])
        some = some[np.lexsort((some, rank[entry_doc[some]], place[some]))]
        later[some[1:]] = place[some[1:]] == place[some[:-1]]

    ends = np.cumsum(counts)
    found = np.add.reduceat(later, ends - counts) if len(ids) else np.empty(0, int)
    docs = np.flatnonzero(found)
    marks = [number.to_bytes(4, "little") + np.packbits(later[ends[d] - counts[d]:ends[d]]).tobytes() for d in docs]
    return pa.table({"doc_id": ids[docs], "text_key": keys[docs], "marks": pa.array(marks, pa.binary())})


def _cut(n_blocks: int, size: int, with_text: bool):
    """Take the marked windows' words out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            words = words_of(texts)
            hashes, at = window_hashes(words, size)
            block = _blocks_of(hashes, n_blocks)
            first_window = np.searchsorted(at, words.first)
            data, offsets = text_buffer(texts)
            raw = data.tobytes()
            n_removed, digests, kept_texts = [], [], []
            for i, marks in enumerate(batch.column("marks").to_pylist()):
                kept = raw[offsets[i]:offsets[i + 1]].split()
                removed = 0
                if marks:
                    mine = slice(first_window[i], first_window[i + 1])
                    edges = np.zeros(len(kept) + 1, np.int32)
                    own = block[mine]
                    order = np.argsort(own, kind="stable")
                    for m in marks:
                        b = int.from_bytes(m[:4], "little")
                        lo, hi = np.searchsorted(own, [b, b + 1], sorter=order)
                        bits = np.unpackbits(np.frombuffer(m, np.uint8, offset=4), count=hi - lo).astype(bool)
                        begin = order[lo:hi][bits]
                        edges[begin] += 1
                        edges[begin + size] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    removed = len(keep) - int(keep.sum())
                    kept = compress(kept, keep.tolist())
                text = b" ".join(kept)
                n_removed.append(removed)
                digests.append(hashlib.sha256(text).hexdigest())
                if with_text:
                    kept_texts.append(text if removed else raw[offsets[i]:offsets[i + 1]])
            out = [batch.column(c) for c in batch.schema.names if c not in ("marks", "text_key", "text")]
            names = [c for c in batch.schema.names if c not in ("marks", "text_key", "text")]
            out += [pa.array(np.diff(words.first), pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests)]
            names += ["n_words", "n_removed", "kept_sha256"]
            if with_text:
                out.append(pa.array(kept_texts, pa.binary()).cast(pa.string()))
                names.append("kept_text")
            yield pa.RecordBatch.from_arrays(out, names=names)
    return run


def remove_repeats(docs: DataFrame, size: int = 20, with_text: bool = True,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts earlier.

    Windows are judged on the input, whatever else is removed. Returns doc_id, n_words,
    n_removed, kept_sha256 (kept words joined by one space) and, unless ``with_text`` is
    off, kept_text: the text as it was if nothing was removed, else the kept words joined by one space.

    Null texts have no words, null ids come first. Rows that repeat both id and text
    count as one document and get the same result; rows that share an id only are taken in
    an arbitrary but fixed order. The columns ``keep`` are returned too, others are ignored.
    """
    ship_library(docs.sparkSession)
    n_blocks = blocks_for(docs, BLOCK_BYTES, MIN_BLOCKS)
    least = F.lit(-(1 << 63))
    d = docs.select(F.col("doc_id").alias("own_id"), "text", *keep).select(
        "own_id", *keep, F.coalesce("own_id", least).cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    index = d.select("doc_id", "text_key", "text").mapInArrow(
        _index_rows(n_blocks, size), "block int, hashes binary, ids binary, keys binary, counts binary")
    marks = (index.groupBy("block").applyInArrow(_later_copies, "doc_id long, text_key long, marks binary")
             .groupBy("doc_id", "text_key").agg(F.collect_list("marks").alias("marks")))
    kept = "".join(f", {c} {docs.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"own_id long{kept}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    found = d.join(marks, ["doc_id", "text_key"], "left").select("own_id", *keep, "text", "marks")
    return found.mapInArrow(_cut(n_blocks, size, with_text), schema).withColumnRenamed("own_id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 20-word passages leaves of each document."""
    return remove_repeats(spark.read.parquet(os.path.join(folder, "documents.parquet")), with_text=False)
