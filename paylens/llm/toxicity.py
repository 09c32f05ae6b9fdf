"""A small convolutional text classifier for toxicity.

A word is the sum of three hashed embeddings: the word and its first four and five bytes, so
that unseen forms of a known stem count too. Filters over one, two and three words are
max-pooled over the whole text and feed a logistic output. Training runs in numpy on a
bounded sample; scoring runs in Spark tasks. Thresholds are calibrated per language, which
is read from the text's function words.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paylens.llm.words import LOWER, slices, span_hashes, text_buffer, words_of
from paylens.session import ship_library

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 4
DECISION = 0.7

# Function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to that is was for with this",
    "de": "der die und das ist den nicht von mit auf",
    "fr": "le les et des du est pas dans pour sur",
    "es": "el los las del y por con se una su",
}


class Model(NamedTuple):
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: np.ndarray


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    rows = [(w, k) for k, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()]
    hashes = words_of(pa.array([w for w, _ in rows])).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in rows])[order]


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each word (three per word), each text's first word, and each text's language."""
    words = words_of(column, lower=True)
    values = LOWER[text_buffer(column)[0]].astype(np.uint64) + np.uint64(1)
    hashes = [words.hashes] + [span_hashes(values, words.starts, np.minimum(words.starts + n, words.ends)) for n in (4, 5)]
    rows = np.stack([(h >> np.uint64(8 * k)) % np.uint64(BUCKETS) for k, h in enumerate(hashes)], axis=1).astype(np.int32)
    known, language = _language_table()
    place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    hit = np.flatnonzero(known[place] == words.hashes)
    n, kinds = len(column), len(FUNCTION_WORDS)
    text = np.searchsorted(words.first, hit, side="right") - 1
    votes = np.bincount(text * kinds + language[place[hit]], minlength=n * kinds).reshape(n, kinds)
    return rows, words.first, np.where(votes.any(axis=1), votes.argmax(axis=1), kinds)


def _responses(x: np.ndarray, first: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """Each filter's response at each word; windows stop at the end of their text."""
    last = np.repeat(first[1:], np.diff(first))
    out = []
    for width, f in zip(WIDTHS, filters):
        r = x @ f[0]
        for j in range(1, width):
            inside = np.arange(len(x) - j) + j < last[:len(x) - j]
            r[:len(x) - j] += (x[j:] @ f[j]) * inside[:, None]
        out.append(r)
    return np.concatenate(out, axis=1)


def _probabilities(model: Model, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    some = np.flatnonzero(np.diff(first))
    pooled = np.zeros((len(first) - 1, len(model.bias)), np.float32)
    if len(some):
        x = model.embedding[rows[:, 0]] + model.embedding[rows[:, 1]] + model.embedding[rows[:, 2]]
        pooled[some] = np.maximum.reduceat(_responses(x, first, model.filters), first[some], axis=0)
    pooled = np.maximum(pooled + model.bias, 0)
    return 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.intercept, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.02, seed: int = 7) -> Model:
    """Fit the network on four fifths of the texts and calibrate the thresholds on the rest.

    The first embedding dimension starts as the log-odds of the word among toxic texts; the
    rest starts at random. Without texts the model takes nothing for toxic.
    """
    rng = np.random.default_rng(seed)
    if not len(labels):
        size = FILTERS * len(WIDTHS)
        filters = [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS]
        return Model(np.zeros((BUCKETS, DIMENSIONS), np.float32), filters, np.zeros(size, np.float32), np.zeros(size, np.float32), -1.0,
                     np.full(len(FUNCTION_WORDS) + 1, 0.5))
    parts = [features(b.column("text")) for b in slices([pa.record_batch([texts], names=["text"])], "text", 1_000_000)]
    rows, language = (np.concatenate([x[k] for x in parts]) for k in (0, 2))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x[1]) for x in parts]))])
    n = len(labels)
    doc = np.repeat(np.arange(n), np.diff(first))
    seen = np.zeros((2, BUCKETS))
    fit = rng.random(n) < 0.8
    for k in range(3):
        pair = np.unique(doc[fit[doc]] * np.int64(BUCKETS) + rows[fit[doc], k])
        for label in (0, 1):
            seen[label] += np.bincount(pair[labels[pair // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    total = np.maximum([np.sum(fit & (labels == 0)), np.sum(fit & (labels == 1))], 1)
    odds = np.log((seen[1] + 0.5) / total[1]) - np.log((seen[0] + 0.5) / total[0])
    embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = np.where(seen.sum(axis=0) > 1, odds / 3, 0)
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = 1 / len(f)
    size = FILTERS * len(WIDTHS)
    bias, weights, intercept = np.full(size, -0.5, np.float32), np.full(size, 0.3, np.float32), -1.0

    ids = np.flatnonzero(fit & (np.diff(first) > 0))
    epochs = max(epochs, 20_000 // max(len(ids), 1))
    for epoch in range(min(epochs, 60)):
        step = rate / (1 + epoch * 6 / epochs)
        for batch in np.array_split(rng.permutation(ids), max(len(ids) // 32, 1)):
            if not len(batch):
                continue
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            begin = np.concatenate([[0], np.cumsum(first[batch + 1] - first[batch])])
            r = rows[at]
            x = embedding[r].sum(axis=1)
            response = _responses(x, begin, filters)
            top = np.stack([begin[i] + response[begin[i]:begin[i + 1]].argmax(axis=0) for i in range(len(batch))])
            raw = np.take_along_axis(response, top, axis=0) + bias
            pooled = np.maximum(raw, 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ weights + intercept, -30, 30)))
            error = ((p - labels[batch]) / len(batch)).astype(np.float32)
            back = error[:, None] * weights * (raw > 0)
            weights = weights - step * 10 * (pooled.T @ error)
            intercept -= step * 10 * error.sum()
            bias = bias - step * back.sum(axis=0)
            for k, width in enumerate(WIDTHS):
                for c in range(FILTERS):
                    column = k * FILTERS + c
                    for j in range(width):
                        place = top[:, column] + j
                        inside = place < begin[1:]
                        place, g = place[inside], back[inside, column]
                        change = g[:, None] * filters[k][j, :, c]
                        filters[k][j, :, c] -= step * (x[place].T @ g)
                        for part in range(3):
                            np.subtract.at(embedding, r[place, part], step * 10 * change)

    model = Model(embedding, filters, bias, weights, float(intercept), np.full(len(FUNCTION_WORDS) + 1, 0.5))
    p = np.concatenate([_probabilities(model, rows[first[i]:first[min(i + 200, n)]], first[i:i + 201] - first[i]) for i in range(0, n, 200)])
    overall = _best_threshold(p[~fit], labels[~fit], 0.5)
    thresholds = [_best_threshold(p[(language == k) & ~fit], labels[(language == k) & ~fit], overall)
                  for k in range(len(FUNCTION_WORDS) + 1)]
    return model._replace(thresholds=np.array(thresholds))


def _best_threshold(p: np.ndarray, labels: np.ndarray, otherwise: float, least: int = 20) -> float:
    """The middle of the gap that splits the labels with fewest errors; a false alarm counts double."""
    if min(labels.sum(), (1 - labels).sum()) < least:
        return otherwise
    order = np.argsort(p)
    p, y = p[order], labels[order]
    errors = np.cumsum(y)[:-1] + 2 * ((1 - y).sum() - np.cumsum(1 - y)[:-1])
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(p[best + 1] - p[best])]
    return float(np.clip((p[at] + p[at + 1]) / 2, 0.01, 0.99))


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", row_bytes=200):
            rows, first, language = features(batch.column("text"))
            p = _probabilities(model, rows, first)
            t = model.thresholds[language]
            score = np.where(p < t, DECISION * p / t, DECISION + (1 - DECISION) * (p - t) / (1 - t))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.clip(score, 0.0, 1.0).astype(float))], names=[*batch.schema.names, "score"])
    return run


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for tests: crc32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_classifier(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 20_000) -> Model:
    """Train on at most ``per_class`` labelled documents of each class, none longer than
    ``max_chars``; a document with several labels is toxic if one says so. One task trains the model."""
    ship_library(docs.sparkSession)
    one = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [one.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    chosen = chosen[0].union(chosen[1])
    sample = (docs.select("doc_id", "text").filter(F.length("text") <= max_chars).join(F.broadcast(chosen), "doc_id")
              .select("doc_id", "text", "toxic").orderBy("doc_id", "text").limit(2 * per_class))
    model = sample.coalesce(1).mapInArrow(_trained, "model binary").first()
    return pickle.loads(model[0]) if model else train(pa.array([], pa.string()), np.empty(0, np.int64))


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows of a task: training needs more memory than the driver should spend."""
    rows = list(batches)
    if rows:
        sample = pa.Table.from_batches(rows).combine_chunks()
        text = pa.concat_arrays(sample.column("text").chunks) if sample.num_rows else pa.array([], pa.string())
        model = train(text, sample.column("toxic").to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def toxicity_scores(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The columns ``keep`` (with the text) and score of each row: 0 to 1, toxic from ``DECISION`` on.

    Only the text counts. Null and blank texts get the score of a text without any
    sign of toxicity; repeated rows and null ids are scored like any other.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(*keep)
    return rows.mapInArrow(_scored(model), StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that learned from two of three folds."""
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_classifier(docs, labels.filter(~held_out(F.col("doc_id"), 3, 1)))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
