"""Group near-duplicate documents with DartMinHash signatures.

A document is the weighted set of its five-word shingles. Each shingle's region (its
weight times time) is hit by darts at random times that depend on the shingle only, so two
documents see the same darts where their regions overlap. Each dart belongs to one
coordinate; the earliest per coordinate is a weighted minhash. Heavier documents need less
time, so a signature costs about as much as reading the text.

Signatures are cut into bands. Documents that share a band are compared by exact weighted
Jaccard similarity, but not all with all: in each bucket a hub, the document that shares most
bands with others, is compared with the rest, which links nearly all true copies. Members of a
bucket that are still in different groups then meet through their rarest shingles, which every
pair at the similarity must share: no link is lost, and a crowd around one common passage
doesn't turn into all its pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import components
from paylens.llm.store import new_folder, written
from paylens.llm.words import mixed, slices, span_hashes, window_hashes, words_of
from paylens.session import ship_library

SHINGLE = 5
# 1 pair in 330,000 at a similarity of just 0.8 shares no band, fewer above it.
BANDS, ROWS = 32, 5
# Candidates need this share of equal coordinates before their texts are compared. A pair at
# similarity 0.8 falls below it less than once in a million.
LEAST_AGREEMENT = 0.63
# Further hubs are taken while a round links at least one in so many of the documents still open.
HUB_YIELD = 10
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0xA24BAED4963EE407)


def elements(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of each text as unit weights: (text index, hash of shingle and occurrence).

    The second occurrence of a shingle is an element of its own, so plain set similarity of the
    elements is weighted similarity of the shingles. A text of one to four words is one shingle.
    """
    words = words_of(column)
    hashes, at = window_hashes(words, SHINGLE)
    count = np.diff(words.first)
    doc = np.repeat(np.arange(len(count)), np.maximum(count - SHINGLE + 1, 0))
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        hashes = np.concatenate([hashes, span_hashes(words.hashes, words.first[short], words.first[short + 1])])
        doc = np.concatenate([doc, short])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    index = np.arange(len(doc))
    nth = index - np.maximum.accumulate(np.where(new, index, 0))
    return doc, mixed(hashes + nth.astype(np.uint64) * _STEP)


def dart_signatures(doc: np.ndarray, element: np.ndarray, n_docs: int, size: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each coordinate for each document; documents without elements get none."""
    best = np.full(n_docs * size, _NONE)
    weight = np.bincount(doc, minlength=n_docs)
    until = size * (np.log(size) + 3) / np.maximum(weight, 1)
    while len(doc):
        dart, owner, time = element, doc, np.zeros(len(doc))
        while len(dart):
            dart = mixed(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            hit = time < until[owner]
            dart, owner, time = dart[hit], owner[hit], time[hit]
            tag = mixed(dart ^ _STEP)
            place = (tag >> np.uint64(32)) % np.uint64(size)
            value = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (tag & np.uint64(0xFFFFFFFF))
            np.minimum.at(best, owner * size + place.astype(np.int64), value)
        open_docs = (best.reshape(n_docs, size) == _NONE).any(axis=1)
        again = open_docs[doc]
        doc, element = doc[again], element[again]
        until = until * 4
    return best.reshape(n_docs, size)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", row_bytes=2000):
        doc, element = elements(batch.column("text"))
        n = batch.num_rows
        signature = dart_signatures(doc, element, n).reshape(-1, ROWS)
        starts = np.arange(len(signature)) * ROWS
        bands = span_hashes(signature.ravel(), starts, starts + ROWS)
        bands = mixed(bands + np.tile(np.arange(BANDS, dtype=np.uint64), n) * _STEP).view(np.int64)
        sketch = (signature.reshape(n, -1) & np.uint64(0xFF)).astype(np.uint8)
        has_words = np.bincount(doc, minlength=n) > 0
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(has_words * BANDS)]), pa.int32()), pa.array(bands[np.repeat(has_words, BANDS)]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), lists, pa.array([x.tobytes() for x in sketch], pa.binary())],
            names=["doc_id", "text_key", "bands", "sketch"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches (one byte per coordinate) agree in enough places."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("sketch_a", "sketch_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEMENT))


def _element_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        doc, element = elements(batch.column("text"))
        ends = np.cumsum(np.bincount(doc, minlength=batch.num_rows))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(element.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), lists], names=["node", "elements"])


def text_key(text: Column) -> Column:
    """A 128-bit digest that stands for a text; null is the empty text."""
    return F.unhex(F.left(F.sha2(F.coalesce(text, F.lit("")), 256), F.lit(32)))


def _element_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """(node, elements) of the wanted nodes."""
    keys = nodes.join(wanted.select("node").distinct(), "node").select("node", "text_key")
    texts = docs.join(keys, "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return written(texts.mapInArrow(_element_lists, "node long, elements array<long>"), path)


def _agreeing_pairs(pairs: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """The distinct pairs (a, b) whose signatures agree enough for a closer look."""
    sketched = (pairs.distinct().join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                .join(nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b"))
    return written(sketched.mapInArrow(_agreeing, "a long, b long"), path)


def _similar_pairs(pairs: DataFrame, sets: DataFrame, least: float, path: str) -> DataFrame:
    """Pairs (a, b) whose exact weighted Jaccard similarity is at least ``least``."""
    both = (pairs.repartition("a", "b").join(sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return written(both.filter(common >= least * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), path)


def _rare_pairs(members: DataFrame, sets: DataFrame, least: float, folder: str) -> DataFrame:
    """Pairs of nodes in different groups that share one of their rarest elements.

    Of two sets with similarity ``least`` or more, each has to share one of its
    ``n - ceil(least * n) + 1`` first elements with the other's first ones, in any fixed order. With the
    rarest first, texts that only have a well-known passage in common don't meet. The first element that
    two sets share leaves room for enough others after it in both; pairs without that room are no candidates.
    """
    exploded = sets.select("node", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    known = written(exploded.groupBy("element").agg(F.count("*").alias("uses")).filter("uses > 1"), os.path.join(folder, "known"))
    first = F.col("n") - F.ceil(least * F.col("n") - 1e-9) + 1
    ordered = (exploded.join(known, "element").groupBy("node", "n")
               .agg(F.sort_array(F.collect_list(F.struct("uses", "element"))).alias("shared"))
               .withColumn("own", F.col("n") - F.size("shared")).withColumn("left", first - F.col("own")).filter("left > 0"))
    rare = ordered.select("node", "n", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("left").cast("int"))).alias("at", "e"))
    rare = rare.select("node", "n", (F.col("n") - F.col("own") - F.col("at")).alias("room"), F.col("e.element").alias("element"))
    rare = written(rare.join(members, "node"), os.path.join(folder, "rare"))
    other = rare.select("element", *[F.col(c).alias(f"other_{c}") for c in ("n", "room", "root")], F.col("node").alias("other"))
    enough = F.least("room", "other_room") >= least / (1 + least) * (F.col("n") + F.col("other_n")) - 1e-9
    return (rare.join(other, "element").filter((F.col("root") < F.col("other_root")) & enough)
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))


def near_duplicates(docs: DataFrame, folder: str, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, class_id, class_key) of each row: the group of near-duplicates it belongs to.

    class_id is the smallest doc_id of the group, class_key the text of that row. Documents are linked
    if the weighted Jaccard similarity of their five-word shingles is at least ``similarity``; groups are
    the connected components. Equal texts are always in one group, also empty and null ones.
    Other columns are ignored; a null doc_id counts as the largest.
    """
    ship_library(docs.sparkSession)
    d = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    rows = written(d.mapInArrow(_banded, "doc_id long, text_key binary, bands array<long>, sketch binary"), os.path.join(folder, "signatures"))
    distinct = rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    nodes = written(distinct.withColumn("node", F.monotonically_increasing_id()), os.path.join(folder, "nodes"))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = written(banded.join(shared, "band"), os.path.join(folder, "members"))
    popular = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = written(members.join(popular, "node").select("band", "node", "weight"), os.path.join(folder, "weighted"))

    def with_roots(m: DataFrame, roots: DataFrame | None) -> DataFrame:
        """Members with the group they are in so far, without buckets that hold one group only."""
        m = m.select("band", "node", "weight")
        m = (m.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")) if roots is not None
             else m.withColumn("root", F.col("node")))
        several = m.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi").select("band")
        return m.join(several, "band")

    links = roots = None
    left, step = members.withColumn("root", F.col("node")), 0
    while True:
        step += 1
        place = os.path.join(folder, f"round{step}")
        hubs = (left.groupBy("band").agg(F.max(F.struct("weight", "node", "root")).alias("hub"))
                .select("band", F.col("hub.node").alias("hub"), F.col("hub.root").alias("hub_root")))
        hung = left.join(hubs, "band")
        pairs = _agreeing_pairs(
            hung.filter("root != hub_root").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")),
            nodes, os.path.join(place, "pairs"))
        sets = _element_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, d, os.path.join(place, "elements"))
        found = _similar_pairs(pairs, sets, similarity, os.path.join(place, "links"))
        n_found = found.count()
        if n_found:
            links = found if roots is None else found.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
            roots = written(components(links, os.path.join(place, "components")), os.path.join(place, "roots"))
        left = written(with_roots(hung.filter("node != hub"), roots), os.path.join(place, "left"))
        if n_found * HUB_YIELD < left.select("node").distinct().count() or not n_found:
            break

    last = os.path.join(folder, "last")
    unsettled = written(left.select("node", "root").distinct(), os.path.join(last, "nodes"))
    if not unsettled.isEmpty():
        sets = _element_sets(unsettled, nodes, d, os.path.join(last, "elements"))
        pairs = _agreeing_pairs(_rare_pairs(unsettled, sets, similarity, last), nodes, os.path.join(last, "pairs"))
        found = _similar_pairs(pairs, sets, similarity, os.path.join(last, "links"))
        if not found.isEmpty():
            links = found if roots is None else found.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
            roots = components(links, os.path.join(last, "components"))
    if roots is None:
        roots = nodes.select("node", F.col("node").alias("root")).limit(0)

    grouped = nodes.select("node", "text_key", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = written(grouped, os.path.join(folder, "grouped"))
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "text_key")).alias("f"))
    classes = grouped.join(first, "root").select("text_key", F.col("f.first_id").alias("class_id"), F.col("f.text_key").alias("class_key"))
    return rows.select("doc_id", "text_key").join(classes, "text_key")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return near_duplicates(docs, new_folder(spark, "near_copies")).select("doc_id", "class_id")
