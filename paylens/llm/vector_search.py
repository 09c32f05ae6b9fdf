"""Nearest vectors by largest inner product, found with randomly rotated one-bit codes.

Every vector is taken relative to the centre, turned by one random rotation and kept as the signs of
its coordinates, packed into 64-bit words. With two correction scalars per vector (its length, and how
well the signs point its way) the packed signs give an unbiased estimate of its inner product with a
query, and a bound on the error. Only vectors whose estimate plus bound reaches the query's weakest
match so far are compared exactly.

Codes lie in chunks, queries in blocks, and one task compares one block with one chunk. Equal vectors
are searched for once and stand for the smallest of their ids, so a crowd of copies costs no more than one.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.store import new_folder, written
from paylens.session import ship_library

LEAST_IN_CHUNK, QUERY_BLOCK = 1 << 13, 2048
# Numbers in the vectors of one chunk, at most (4 or 8 bytes each).
CHUNK_NUMBERS = 1 << 24
# Vectors compared in one step: keeps the arrays of a step within about 50 MB.
STEP_VECTORS, STEP_QUERIES = 1 << 14, 64
# Width of the error bound in standard deviations; a true match falls outside once in about a thousand times.
BOUND = 3.0
QUERY_BITS = 4
LEAST_SIGNS = 128


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def code_size(dimensions: int) -> int:
    """How many signs a vector gets: one per dimension, in whole 64-bit words, and enough for a useful bound."""
    return max(LEAST_SIGNS, dimensions + -dimensions % 64)


def _padded(vectors: np.ndarray) -> np.ndarray:
    """Zeros appended up to the size of the code; the rotation spreads the vector over all places."""
    return np.pad(vectors, ((0, 0), (0, code_size(vectors.shape[1]) - vectors.shape[1])))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each vector, its distance from the centre, and the inner product of its direction and its signs."""
    turned = _padded(vectors - centre) @ turn
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1).view(np.uint64), length, np.where(length > 0, fit, 1)


def estimate(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray, centre: np.ndarray,
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (query x vector) and the bound on their errors.

    A query's coordinates are rounded to a few bits each, so that its product with the signs is a sum of bit counts.
    """
    turned = _padded(queries) @ turn
    size = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    width = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << QUERY_BITS) - 1), 1e-300)
    level = np.rint((turned - low) / width).astype(np.uint8)
    planes = [np.packbits(level >> b & 1, axis=1).view(np.uint64) for b in range(QUERY_BITS)]
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int32)
    dot = np.zeros((len(queries), len(codes)), np.uint16 if size < 4096 else np.uint32)
    for b, plane in enumerate(planes):
        for word in range(codes.shape[1]):
            dot += np.multiply(np.bitwise_count(plane[:, word, None] & codes[None, :, word]), 1 << b, dtype=dot.dtype)
    # The estimate is linear in the bit counts: 2 * (dot * width + ones * low) less the query's own sum, and scaled.
    scale = length / fit / np.sqrt(size)
    own_sum = level.sum(axis=1, dtype=np.int64)[:, None] * width + size * low
    guess = dot * (2 * width).astype(np.float32)
    guess += (2 * low).astype(np.float32) * ones.astype(np.float32) - own_sum.astype(np.float32)
    guess *= scale.astype(np.float32)
    guess += (queries @ centre)[:, None].astype(np.float32)
    spread = np.sqrt(np.maximum(1 - fit ** 2, 0) / max(size - 1, 1)) * length / fit
    error = np.linalg.norm(turned, axis=1)[:, None].astype(np.float32) * (BOUND * spread).astype(np.float32)
    error += (BOUND * width / np.sqrt(12)).astype(np.float32) * (length / fit).astype(np.float32)
    return guess, error


def _best(score: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:keep]


def search_chunk(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, centre: np.ndarray,
                 keep: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, places, scores) of each query's ``keep`` nearest vectors; equal scores by smaller id."""
    turn = rotation(code_size(vectors.shape[1]))
    parts = [(a, *encode(vectors[a:a + STEP_VECTORS].astype(np.float64), centre, turn)) for a in range(0, len(vectors), STEP_VECTORS)]
    for first in range(0, len(queries), STEP_QUERIES):
        some = queries[first:first + STEP_QUERIES].astype(np.float64)
        found = [(np.empty(0, np.int64), np.empty(0)) for _ in some]
        for start, codes, length, fit in parts:
            guess, error = estimate(codes, length, fit, some, centre, turn)
            error += guess
            for i, query in enumerate(some):
                places, scores = found[i]
                near = error[i] >= (scores[-1] if len(places) == keep else -np.inf)
                if len(places) < keep < len(codes):  # no weakest match yet: the best guesses give one
                    first_near = np.argpartition(-guess[i], keep)[:keep]
                    near = error[i] >= (vectors[start + first_near].astype(np.float64) @ query).min()
                    near[first_near] = True
                near = start + np.flatnonzero(near)
                exact = np.einsum("ij,j->i", vectors[near].astype(np.float64), query)
                if len(near) > keep:
                    good = exact >= np.partition(exact, -keep)[-keep]
                    near, exact = near[good], exact[good]
                places, scores = np.concatenate([places, near]), np.concatenate([scores, exact])
                best = _best(scores, ids[places], keep)
                found[i] = places[best], scores[best]
        for i, (places, scores) in enumerate(found):
            yield first + i, places, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _searcher(centre: list[float], keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, chunk: pa.Table) -> pa.Table:
        out = [], [], []
        if queries.num_rows and chunk.num_rows:
            ids, keys = chunk["first_id"].to_numpy(), queries["key"].to_numpy()
            entries = chunk["key"].to_numpy()
            for i, places, scores in search_chunk(_matrix(queries["vector"]), _matrix(chunk["vector"]), ids, np.array(centre), keep):
                for column, values in zip(out, (np.full(len(places), keys[i]), entries[places], scores)):
                    column.append(values)
        whole = [np.concatenate(c) if c else np.empty(0) for c in out]
        return pa.table({"query": pa.array(whole[0], pa.int64()), "key": pa.array(whole[1], pa.int64()), "score": pa.array(whole[2], pa.float64())})
    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows without an id
    or vectors of another length than most have. Of several vectors with one id the smallest is taken.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("vector") == (usual["size"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _in_cells(df: DataFrame, dealt: str, n_dealt: int, copied: str, n_copied: int) -> DataFrame:
    """Deal rows to the rows (or columns) of a grid of cells, and copy them to all cells there."""
    return (df.withColumn(dealt, F.pmod(F.xxhash64("key"), F.lit(n_dealt)))
            .withColumn(copied, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_copied - 1).cast("long")))))


def nearest_vectors(vectors: DataFrame, is_query: Column, folder: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product for each query.

    ``vectors`` has vec_id and vector (an array of numbers); ``is_query`` is a condition on vec_id. A query
    isn't among its own matches, its copies are. Equal scores go by smaller vec_id; with fewer than ``k``
    others, all are returned. Scores are exact, in double precision; each match is found with a probability of
    about 0.999. ``usable_vectors`` says which rows take part. Steps are written to ``folder``.
    """
    ship_library(vectors.sparkSession)
    rows = written(usable_vectors(vectors), os.path.join(folder, "usable"))
    # Copies beyond the first k + 1 can't be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k + 1)
    index = first.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.collect_list("vec_id").alias("ids"))
    index = written(index.withColumn("key", F.monotonically_increasing_id()), os.path.join(folder, "index"))
    asked = written(rows.filter(is_query).join(index.select("vector", "key"), "vector").select(F.col("vec_id").alias("query_id"), "key"),
                    os.path.join(folder, "asked"))
    queries = written(index.select("key", "vector").join(asked.select("key").distinct(), "key"), os.path.join(folder, "queries"))

    n, first = index.count(), index.select(F.size("vector")).first()
    most = max(LEAST_IN_CHUNK // 4, CHUNK_NUMBERS // (first[0] if first else 1))
    # Chunks grow with the root of the table: neither their number nor their size gets out of hand.
    chunks = 1 + n // min(most, LEAST_IN_CHUNK + 32 * math.isqrt(n))
    blocks = 1 + asked.count() // QUERY_BLOCK
    total = index.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).collect()
    centre = [r["x"] for r in sorted(total)]  # one number for each dimension
    cells = _in_cells(queries, "block", blocks, "chunk", chunks).groupBy("block", "chunk").cogroup(
        _in_cells(index.select("key", "first_id", "vector"), "chunk", chunks, "block", blocks).groupBy("block", "chunk"))
    found = written(cells.applyInArrow(_searcher(centre, k + 1), "query long, key long, score double"), os.path.join(folder, "found"))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = (found.join(index.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1))
    lists = near.groupBy(F.col("query").alias("key")).agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda m: m["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(lists, "key").select("query_id", F.posexplode(others).alias("at", "match"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "match.vec_id", "match.score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(rows, F.col("vec_id") % 20 == 0, new_folder(spark, "vector_search"))
