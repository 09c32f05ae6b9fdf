"""Find benchmark items inside documents, with DataFrame functions only.

Item-sized windows of the documents get a SimHash over their words. Fingerprints are cut into
four 16-bit blocks: if two differ in at most ``RADIUS`` bits, one block differs in at most
RADIUS // 4, so looking up each window block among the items' blocks and all their
variants within that distance finds every fingerprint in the radius. Candidates are then verified by the exact
weighted Jaccard similarity of their five-word shingles.

A window can only reach the similarity if it shares shingles with the item, so only
windows that line up with a shared shingle are fingerprinted.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.quality import text_words
from paylens.llm.store import new_folder, written

SHINGLE = 5
RADIUS = 15
# Benchmark shingles that one pass over the documents looks for (about 20 MB on each executor).
SHINGLES_PER_PASS = 500_000


def _shingles(words: Column) -> Column:
    """Hashes of all five-word shingles, in order."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def simhash(words: Column) -> Column:
    """64-bit SimHash of an array of words, each occurrence weighing one."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    half = F.size(words) / 2
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(
        F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b)) > half, F.expr("1L")).otherwise(F.expr("0L")))
    return F.aggregate(bits, F.expr("0L"), lambda acc, b: F.shiftleft(acc, 1).bitwiseOR(b))


def _blocks(fingerprint: Column) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("no"), F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(F.lit(65535)).alias("bits"))
                     for k in range(4)])


def _variants() -> Column:
    """All 16-bit masks with at most RADIUS // 4 bits."""
    return F.filter(F.sequence(F.expr("0L"), F.expr("65535L")), lambda x: F.bit_count(x) <= RADIUS // 4)


def _prepared_items(benchmark: DataFrame, folder: str) -> DataFrame:
    words = text_words(F.lower("text"))
    items = benchmark.select("item_id", words.alias("item_words")).filter(F.size("item_words") >= SHINGLE)
    items = items.select("item_id", F.size("item_words").alias("length"), _shingles(F.col("item_words")).alias("shingles"),
                         simhash(F.col("item_words")).alias("fingerprint"))
    sizes = items.withColumn("part", F.pmod(F.xxhash64("item_id", "fingerprint"), F.lit(1 << 20)))
    return written(sizes, folder)


def _stride(shortest: int, longest: int, similarity: float) -> int:
    """How far apart shingles may be looked up without missing a similar window.

    A window of ``m`` shingles that reaches the similarity has at most
    m (1 - s) / (1 + s) that the item lacks, so any greater number of its shingles includes a
    shared one. Windows cut off by the document's end have at least s times the item's shingles.
    """
    sizes = range(max(1, math.floor(similarity * shortest)), longest + 1)
    lacking = [math.floor(m * (1 - similarity) / (1 + similarity) + 1e-9) for m in sizes]
    return max(1, min((m // (n + 1) for m, n in zip(sizes, lacking)), default=1))


def _windows(docs: DataFrame, items: DataFrame, stride: int) -> DataFrame:
    """Distinct item-sized windows of each document around shingles that it shares with an item.

    Every ``stride``-th shingle of a document is looked up first. Around each one found, the
    words of all windows that hold it are searched shingle by shingle.
    """
    places = items.select("length", F.posexplode("shingles").alias("item_at", "shingle")).distinct()
    last = F.size("words") - SHINGLE
    some = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride)))
    d = docs.select("doc_id", text_words(F.lower("text")).alias("words"))
    # An inner explode would get a filter on its array, for which every text is split once more.
    d = d.select("doc_id", "words", F.explode_outer(some).alias("at")).filter(F.col("at").isNotNull())
    d = d.withColumn("shingle", F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(SHINGLE)]))
    hits = d.join(F.broadcast(places.select("length", "shingle").distinct()), "shingle")
    begin = F.greatest(F.col("at") + SHINGLE - F.col("length"), F.lit(0))
    near = hits.select("doc_id", "length", (F.col("at") - begin).alias("hit"),
                       F.slice("words", begin + 1, F.col("at") + F.col("length") - begin).alias("words")).distinct()
    near = near.select("doc_id", "length", "hit", "words", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    found = near.join(F.broadcast(places), ["shingle", "length"]).withColumn("start", start)
    found = found.filter((F.col("start") <= F.col("hit")) & (F.col("start") + F.col("length") >= F.col("hit") + SHINGLE))
    return found.select("doc_id", F.slice("words", F.col("start") + 1, F.col("length")).alias("window")).distinct()


def _near(windows: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    w = windows.withColumn("print", simhash(F.col("window"))).withColumn("block", F.explode(_blocks(F.col("print"))))
    i = (items.select("item_id", "shingles", "fingerprint", F.explode(_blocks(F.col("fingerprint"))).alias("b"))
         .withColumn("mask", F.explode(_variants()))
         .select("item_id", "fingerprint", F.struct(F.col("b.no").alias("no"), F.col("b.bits").bitwiseXOR(F.col("mask")).alias("bits")).alias("block")))
    pairs = (w.join(i, "block").filter(F.bit_count(F.col("print").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
             .select("doc_id", "window", "item_id").distinct()
             .join(items.select("item_id", "shingles"), "item_id"))
    both = F.concat(F.transform(_shingles(F.col("window")), lambda x: F.struct(x.alias("x"), F.lit(1).alias("w"), F.lit(0).alias("i"))),
                    F.transform("shingles", lambda x: F.struct(x.alias("x"), F.lit(0).alias("w"), F.lit(1).alias("i"))))
    weights = (pairs.select("doc_id", "item_id", F.xxhash64("window").alias("place"), F.explode(both).alias("s"))
               .groupBy("doc_id", "item_id", "place", "s.x").agg(F.sum("s.w").alias("w"), F.sum("s.i").alias("i")))
    score = F.sum(F.least("w", "i")) / F.sum(F.greatest("w", "i"))
    return (weights.groupBy("doc_id", "item_id", "place").agg(score.alias("similarity"))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def contaminated(docs: DataFrame, benchmark: DataFrame, folder: str, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity) of each benchmark item that a document holds nearly unchanged.

    Case is ignored. Items of fewer than five words are too short to be evidence and are
    never reported; neither are null texts. Rows that repeat an id are reported once.
    A null doc_id is reported as null. Other columns are ignored. A benchmark beyond
    SHINGLES_PER_PASS is searched in several passes over the documents.
    """
    items = _prepared_items(benchmark, os.path.join(folder, "items"))
    size = F.size("shingles")
    total, shortest, longest = items.agg(F.sum(size), F.min(size), F.max(size)).first()
    n_passes = 1 + (total or 0) // SHINGLES_PER_PASS
    stride = _stride(shortest or 1, longest or 1, similarity)
    windows = None
    for k in range(n_passes):
        found = _windows(docs, items.filter(F.pmod("part", F.lit(n_passes)) == k), stride)
        windows = found if windows is None else windows.union(found)
    return _near(written(windows, os.path.join(folder, "windows")), items, similarity)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs, benchmark = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return contaminated(docs, benchmark, new_folder(spark, "contamination"))
