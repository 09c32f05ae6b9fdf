"""Pack tokenized documents into training sequences by minimum bin slack.

How documents fill sequences depends on their lengths only, and there are at most
``capacity`` different lengths. So Spark counts the lengths, the packing is found on
these counts, and each document then looks up its place by its rank among the documents
of its length. For each sequence a subset-sum over the available lengths, held as a bitset, gives
the fullest combination; it is taken as often as the counts allow.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.store import new_folder, written
from paylens.llm.tokens import tokenizer_of
from paylens.llm.words import slices
from paylens.session import ship_library

END_ID = 0
# A text that the vocabulary knows as one token, and its id. The rank file has no entry for it.
WHOLE_TEXT, WHOLE_ID = "<|endoftext|>", 50256


def document_ids(ranks: bytes, texts: pa.Array) -> list[np.ndarray]:
    """The token ids of each text; null is the empty text."""
    tokenizer = tokenizer_of(ranks)
    ids = tokenizer.encode(texts)
    for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, WHOLE_TEXT), False).to_numpy(zero_copy_only=False)):
        parts = tokenizer.encode(pa.array(texts[i].as_py().split(WHOLE_TEXT), texts.type))
        ids[i] = np.concatenate([parts[0], *[np.concatenate([[WHOLE_ID], part]) for part in parts[1:]]]).astype(np.uint32)
    return ids


def _pieces(ranks: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), document_ids(ranks, batch.column("text"))):
                ids = found.astype("<u4").tobytes() + END_ID.to_bytes(4, "little")
                total = len(ids) // 4
                start, end, piece = 0, total % capacity or capacity, 0
                while start < total:
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * end]), part, seen[length]))
                    seen[length] += 1
                    start, end, piece = end, end + capacity, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return run


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The combination of available lengths, with the longest among them, that leaves least of ``capacity``."""
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        chunk = 1
        while left > 0 and not reach >> room & 1:
            take = min(chunk, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, chunk = left - take, chunk * 2
        if reach >> room & 1:
            break
    used, total = Counter({longest: 1}), reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return used


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all lengths: (length, first rank, end rank, first sequence, number per sequence, offset)."""
    counts, taken, places, sequence = dict(counts), Counter(), [], 0
    while counts:
        used = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            places.append((length, taken[length], taken[length] + times * n, sequence, n, offset))
            taken[length] += times * n
            offset += n * length
            counts[length] -= times * n
            if not counts[length]:
                del counts[length]
        sequence += times
    return places


def pack_documents(docs: DataFrame, ranks_file: str, folder: str, capacity: int = 2048) -> DataFrame:
    """Cut and pack all documents into as few sequences of ``capacity`` tokens as the method finds.

    A document is its byte-pair token ids by the given rank file and an end id. Longer ones are cut so that only the first piece is
    shorter than a sequence. Returns per piece: doc_id, piece, start (the document's ids before
    it), length, ids_crc32, sequence_id and offset. Null and empty texts are an end id only;
    repeated rows and null ids are packed like any other. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _pieces(ranks, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"), os.path.join(folder, "pieces"))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = per_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    # At most ``capacity`` rows, whatever the input.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(pack_lengths(counts, capacity), "of long, first long, end long, sequence long, n long, at long")
    rank = F.col("before") + F.col("nth")
    placed = pieces.join(before, ["length", "part"]).withColumn("rank", rank).join(
        F.broadcast(places), (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    index = F.col("rank") - F.col("first")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.floor(index / F.col("n"))).cast("long").alias("sequence_id"),
                         (F.col("at") + index % F.col("n") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(os.path.join(folder, "documents.parquet")), ranks, new_folder(spark, "packing"))
