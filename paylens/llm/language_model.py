"""Interpolated modified Kneser-Ney trigram model, counted in Spark and scored from mapped files.

Counting deals words and word triples out to blocks by hash, merged per task before the shuffle. Triples go by
their first two words, so no block holds more than the vocabulary for any of them; each block then tells the pair
blocks how many different words came before each pair. Each block becomes one file of sorted arrays per table in the
shared folder; scoring tasks map each file into memory once and keep it mapped, so a worker holds only the pages it
touches, whatever the size of the model.

Words seen fewer than ``MIN_COUNT`` times share one rare-word class, whose probability is spread evenly over them and
one unseen word. Every triple and pair counts, those seen once too: each count gives up its own discount to the
lower order. A text's first word has only the start before it, so its pairs keep their plain counts.
"""

from __future__ import annotations

import math
import mmap
import os
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.store import blocks_for, new_folder, written
from paylens.llm.toxicity import held_out
from paylens.llm.words import mixed, slices, words_of
from paylens.session import ship_library

MIN_COUNT = 2
BLOCK_BYTES = 12_000_000
CHUNK_WORDS = 3_000_000
ALIGNED = 64  # arrays in a file begin at multiples of this
SHORT = 16  # contexts with more followers than this have their sums stored, others are summed when needed

END = np.uint64(1)  # the hash that stands for the end of a text
RARE, START = np.uint64(0xFFFFFFFE), np.uint64(0xFFFFFFFF)
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def _local(folder: str) -> str:
    """Path of a shared folder that this machine has mounted."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"model files are mapped into memory, so {folder} must be a mounted folder")
    return url.path


def _save(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other, so that a repeated task replaces the file as a whole."""
    path = os.path.join(_local(folder), name)
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        for array in arrays:
            np.save(f, np.ascontiguousarray(array))
            f.write(bytes(-f.tell() % ALIGNED))
    os.replace(part, path)


def _map(path: str) -> list[np.ndarray]:
    """The arrays of a file that ``_save`` wrote; none if there is no such file."""
    if not os.path.exists(path):
        return []
    arrays = []
    with open(path, "rb") as f:
        # A mapping outlives its file descriptor, of which a process has few.
        memory = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, **({"trackfd": False} if sys.version_info >= (3, 13) else {}))
        while f.tell() < len(memory):
            np.lib.format.read_magic(f)
            shape, _, kind = np.lib.format.read_array_header_1_0(f)
            arrays.append(np.frombuffer(memory, kind, math.prod(shape), f.tell()).reshape(shape))
            end = f.tell() + arrays[-1].nbytes
            f.seek(end + -end % ALIGNED)
    return arrays


@lru_cache(maxsize=2)
def _maps(folder: str) -> dict[str, list[np.ndarray]]:
    """What is mapped of a model so far. Every text needs nearly every block, so none is given up before the model is."""
    return {}


def _mapped(folder: str, name: str) -> list[np.ndarray]:
    maps = _maps(folder)
    if name not in maps:
        maps[name] = _map(os.path.join(_local(folder), name))
    return maps[name]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _grouped(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts in order, where the followers of each begin (and the last end), the followers in order and the sums of their counts."""
    order = np.argsort(contexts)
    contexts = contexts[order]
    new = np.concatenate([[True], contexts[1:] != contexts[:-1]])
    keys, counts = _summed((np.cumsum(new) - 1).astype(np.uint64) << _HALF | words[order], counts[order])
    return contexts[new], np.searchsorted(keys, np.arange(new.sum() + 1, dtype=np.uint64) << _HALF), (keys & _LOW).astype(np.uint32), counts


def _narrow(block: np.ndarray, n_blocks: int) -> np.ndarray:
    """Block numbers in two bytes if they fit, which sort many times faster."""
    return block.astype(np.uint16 if n_blocks <= 1 << 16 else np.int64)


def _look_up(folder: str, block_of: Callable, n_blocks: int, keys: np.ndarray, name: str, n_values: int) -> list[np.ndarray]:
    """For each key the values stored with it in its block, 0 if it is not there."""
    distinct, back = np.unique(keys, return_inverse=True)
    found = [np.zeros(len(distinct), np.int64) for _ in range(n_values)]
    block = _narrow(block_of(distinct), n_blocks)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        mine = order[cuts[b]:cuts[b + 1]]
        stored, *values = _mapped(folder, f"{name}-{b}.npy") or [()]
        if len(stored):
            place = np.minimum(np.searchsorted(stored, distinct[mine]), len(stored) - 1)
            hit = stored[place] == distinct[mine]
            for out, value in zip(found, values):
                out[mine[hit]] = value[place[hit]]
    return [f[back] for f in found]


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with an end after its last word, and where each text begins."""
    words = words_of(column, lower=True)
    ends = words.first[1:]
    return np.insert(words.hashes, ends, END), words.first + np.arange(len(words.first))


def _dealt(block: np.ndarray, n_blocks: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    block = _narrow(block, n_blocks)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
    full = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[b]:cuts[b + 1]] for b in full]
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
         pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary())], names=["block", "keys", "counts"])


_DEALT = "block int, keys binary, counts binary"


_PACKED = "block int, n int, packed binary"


def _packed(n_blocks: int, contexts: np.ndarray, starts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Grouped followers dealt out by context. Equal bytes of the numbers lie together, as most high ones are 0 and compress well."""
    contexts = np.repeat(contexts, np.diff(starts))
    block = _narrow(mixed(contexts) % np.uint64(n_blocks), n_blocks)
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(n_blocks + 1))
    full = np.flatnonzero(np.diff(cuts))
    rows = []
    for b in full:
        mine = order[cuts[b]:cuts[b + 1]]
        columns = (np.diff(contexts[mine], prepend=np.uint64(0)), words[mine], counts[mine].astype(np.uint32))
        planes = b"".join(c.view(np.uint8).reshape(len(mine), -1).T.tobytes() for c in columns)
        rows.append(pa.compress(planes, codec="zstd", asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(np.diff(cuts)[full], pa.int32()), pa.array(rows, pa.binary())],
                                      names=["block", "n", "packed"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Followers of one block, grouped."""
    parts = []
    for n, packed in zip(table.column("n").to_pylist(), table.column("packed")):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), 16 * n, codec="zstd"), np.uint8).reshape(16, n)
        number = lambda a, b, kind: np.ascontiguousarray(planes[a:b].T).view(kind).ravel()
        parts.append((np.cumsum(number(0, 8, np.uint64), dtype=np.uint64), number(8, 12, np.uint32), number(12, 16, np.uint32)))
    contexts, words, counts = (np.concatenate(x) for x in zip(*parts))
    return _grouped(contexts, words, counts.astype(np.int64))


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counts")])
    return table.column("block")[0].as_py(), *_summed(keys, counts.astype(np.int64))


def _counted(held_of: Callable, dealt: Callable):
    """Gather arrays over many texts before they are counted and dealt out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            held.append(held_of(batch.column("text")))
            size += len(held[-1][0])
            if size >= CHUNK_WORDS:
                yield dealt(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        if size:
            yield dealt(*(np.concatenate(x) for x in zip(*held)))
    return run


def _counted_words(model: LanguageModel):
    def dealt(hashes: np.ndarray) -> pa.RecordBatch:
        words, counts = np.unique(hashes, return_counts=True)
        return _dealt(model.word_block(words), model.n_blocks, words, counts)
    return _counted(lambda column: _tokens(column)[:1], dealt)


def _counted_triples(model: LanguageModel):
    def held_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, earlier, _ = model.triples(*_tokens(column))
        return earlier << _HALF | keys >> _HALF, (keys & _LOW).astype(np.uint32)

    def dealt(contexts: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        return _packed(model.n_blocks, *_grouped(contexts, words, np.ones(len(words), np.int64)))
    return _counted(held_of, dealt)


def _discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from the numbers of keys seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(x, 1) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(min(max(d, 0.1), k - 0.1) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))])


class LanguageModel:
    """Where the model's arrays are, and its few global figures."""

    def __init__(self, folder: str, n_blocks: int):
        self.folder, self.n_blocks = folder, n_blocks
        self.tokens = self.types = self.rare_types = 0
        self.triple_discounts = self.pair_discounts = self.word_discounts = np.zeros(4)
        self.predecessors = self.model_words = 0
        self.freed = 1.0  # share of the lower order that its discounts set free

    def word_block(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) % np.uint64(self.n_blocks)

    def id_block(self, ids: np.ndarray) -> np.ndarray:
        return mixed(ids) % np.uint64(self.n_blocks)

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model id and training count of each word."""
        ids, counts = _look_up(self.folder, self.word_block, self.n_blocks, hashes, "words", 2)
        return np.where(counts >= MIN_COUNT, ids.astype(np.uint64), RARE), counts

    def triples(self, hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's key (word before it, word), the word before these two, and the words' training counts."""
        ids, counts = self.ids(hashes)
        before, earlier = np.empty_like(ids), np.empty_like(ids)
        before[1:] = ids[:-1]
        before[begins[:-1]] = START
        earlier[1:] = before[:-1]
        earlier[begins[:-1]] = START
        return before << _HALF | ids, earlier, counts


def _word_arrays(folder: str, n_blocks: int):
    def run(table: pa.Table) -> pa.Table:
        block, keys, counts = _merged(table)
        # Ids interleave the blocks, so each block can number its words alone. Frequent words get small ids, which compress well.
        ids = np.empty(len(keys), np.int64)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(keys)) * n_blocks + block
        _save(folder, f"words-{block}.npy", keys, ids, counts)
        return pa.table({"tokens": [int(counts.sum())], "types": [len(keys)], "rare": [int((counts < MIN_COUNT).sum())]})
    return run


def _save_followers(folder: str, level: str, block: int, contexts: np.ndarray, starts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> None:
    """Counts take a byte each, those of 255 or more are stored again in full."""
    large = np.flatnonzero(counts >= 255)
    busy = np.flatnonzero(np.diff(starts) > SHORT)
    _save(folder, f"{level}-{block}.npy", contexts, starts.astype(np.uint32), words, np.minimum(counts, 255).astype(np.uint8),
          large, counts[large], busy, _sums(counts, starts[:-1])[:, busy])


def _sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each context the sum of its followers' counts, and how many were seen once, twice and more often."""
    if not len(starts):
        return np.zeros((4, 0), np.int64)
    return np.stack([np.add.reduceat(x.astype(np.int64), starts) for x in (counts, counts == 1, counts == 2, counts > 2)])


def _with_seen(rows: pa.RecordBatch, seen: dict[str, int]) -> pa.Table:
    """Add columns whose sums are the given numbers."""
    table = pa.Table.from_batches([rows])
    for name, n in seen.items():
        table = table.append_column(name, pa.array([n] + [0] * (rows.num_rows - 1), pa.int64()))
    return table


def _seen(counts: np.ndarray, letter: str) -> dict[str, int]:
    return {f"{letter}{k}": int((counts == k).sum()) for k in (1, 2, 3, 4)}


def _triple_arrays(folder: str, model: LanguageModel):
    def run(table: pa.Table) -> pa.Table:
        contexts, starts, words, counts = _unpacked(table)
        context = np.repeat(contexts, np.diff(starts))
        first = context == (START << _HALF | START)
        pairs = _grouped(context & _LOW, words, np.where(first, counts, 1))
        # First words have no triple of their own; their context is the last in order.
        n, n_words = len(contexts) - bool(first.any()), len(words) - int(first.sum())
        _save_followers(folder, "triple", table.column("block")[0].as_py(), contexts[:n], starts[:n + 1], words[:n_words], counts[:n_words])
        return _with_seen(_packed(model.n_blocks, *pairs), _seen(counts[:n_words], "t"))
    return run


def _pair_arrays(folder: str, model: LanguageModel):
    def run(table: pa.Table) -> pa.Table:
        contexts, starts, words, counts = _unpacked(table)
        _save_followers(folder, "pair", table.column("block")[0].as_py(), contexts, starts, words, counts)
        words, n = _summed(words.astype(np.uint64), np.ones(len(words), np.int64))
        triples = {f"t{k}": sum(table.column(f"t{k}").to_pylist()) for k in (1, 2, 3, 4)}
        return _with_seen(_dealt(model.id_block(words), model.n_blocks, words, n), triples | _seen(counts, "n"))
    return run


def _lower_arrays(folder: str):
    def run(table: pa.Table) -> pa.Table:
        block, ids, n = _merged(table)
        _save(folder, f"followers-{block}.npy", ids, n)
        return pa.table({"total": [int(n.sum())], "words": [len(n)]} | {f"n{k}": [int((n == k).sum())] for k in (1, 2, 3, 4)})
    return run


def train(docs: DataFrame, folder: str) -> LanguageModel:
    """Count the model over all texts of ``docs`` and write its arrays to ``folder``, which all machines must have mounted."""
    ship_library(docs.sparkSession)
    n_blocks = blocks_for(docs, BLOCK_BYTES)
    model = LanguageModel(folder, n_blocks)
    os.makedirs(_local(folder), exist_ok=True)
    texts = docs.select("text")
    sums = lambda df: df.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in df.columns]).first()

    words = texts.mapInArrow(_counted_words(model), _DEALT)
    model.tokens, model.types, model.rare_types = sums(
        words.groupBy("block").applyInArrow(_word_arrays(folder, n_blocks), "tokens long, types long, rare long"))

    seen_triples, seen_pairs = (", ".join(f"{letter}{k} long" for k in (1, 2, 3, 4)) for letter in "tn")
    pairs = texts.mapInArrow(_counted_triples(model), _PACKED).groupBy("block").applyInArrow(
        _triple_arrays(folder, model), f"{_PACKED}, {seen_triples}")
    lower = written(pairs.groupBy("block").applyInArrow(_pair_arrays(folder, model), f"{_DEALT}, {seen_triples}, {seen_pairs}"),
                    os.path.join(folder, "lower"))
    seen = list(sums(lower.drop("block", "keys", "counts")))
    model.triple_discounts, model.pair_discounts = _discounts(seen[:4]), _discounts(seen[4:])
    total, n_words, *seen = sums(lower.select("block", "keys", "counts").groupBy("block").applyInArrow(
        _lower_arrays(folder), "total long, words long, n1 long, n2 long, n3 long, n4 long"))
    model.predecessors, model.model_words, model.word_discounts = total, n_words, _discounts(seen)
    d = model.word_discounts
    if total:
        model.freed = float(d[1] * seen[0] + d[2] * seen[1] + d[3] * (n_words - seen[0] - seen[1])) / total
    return model


def _place(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value lies in its own sorted stretch ``values[low:high]``, -1 if it does not."""
    end, low, high = high, low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        less = values[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    inside = np.flatnonzero(low < end)
    found = np.full(len(low), -1)
    hit = inside[values[low[inside]] == wanted[inside]]
    found[hit] = low[hit]
    return found


def _followers(model: LanguageModel, level: str, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word followed its context, the context's place in the last result, and the sums over all that followed each context."""
    order = np.argsort(contexts)
    block = _narrow(mixed(contexts[order]) % np.uint64(model.n_blocks), model.n_blocks)
    by_block = np.argsort(block, kind="stable")
    order, block = order[by_block], block[by_block]
    contexts, words = contexts[order], words[order]
    new = np.concatenate([[True], contexts[1:] != contexts[:-1]])
    first = np.flatnonzero(new)
    which = np.cumsum(new) - 1
    cuts = np.searchsorted(block[first], np.arange(model.n_blocks + 1))
    word_cuts = np.append(first, len(words))[cuts]
    sums, found = np.zeros((4, len(first)), np.int64), np.zeros(len(words), np.int64)
    for b in np.flatnonzero(np.diff(cuts)):
        arrays = _mapped(model.folder, f"{level}-{b}.npy")
        if not arrays or not len(arrays[0]):
            continue
        stored, starts, followers, small, large, large_counts, busy_ones, busy_sums = arrays

        def counts(at: np.ndarray) -> np.ndarray:
            n = small[at].astype(np.int64)
            full = np.flatnonzero(n == 255)
            if len(full):
                n[full] = large_counts[np.searchsorted(large, at[full])]
            return n

        mine = contexts[first[cuts[b]:cuts[b + 1]]]
        at = np.minimum(np.searchsorted(stored, mine), len(stored) - 1)
        hit = stored[at] == mine
        low = starts[at].astype(np.int64)
        size = np.where(hit, starts[at + 1] - low, 0)
        busy = size > SHORT
        my_sums, my_words, of = sums[:, cuts[b]:cuts[b + 1]], words[word_cuts[b]:word_cuts[b + 1]], which[word_cuts[b]:word_cuts[b + 1]] - cuts[b]
        my_found = found[word_cuts[b]:word_cuts[b + 1]]
        my_sums[:, busy] = busy_sums[:, np.searchsorted(busy_ones, at[busy])]
        among_many = np.flatnonzero(busy[of])
        place = _place(followers, low[of[among_many]], (low + size)[of[among_many]], my_words[among_many])
        my_found[among_many[place >= 0]] = counts(place[place >= 0])

        # All followers of the other contexts are read for their sums, so words are looked up among these.
        short = np.flatnonzero(hit & ~busy)
        if len(short):
            n = size[short]
            begins = np.cumsum(n) - n
            at = np.repeat(low[short] - begins, n) + np.arange(n.sum())
            n_each = counts(at)
            my_sums[:, short] = _sums(n_each, begins)
            keys = np.repeat(short.astype(np.uint64), n) << _HALF | followers[at]
            among_few = np.flatnonzero((hit & ~busy)[of])
            wanted = of[among_few].astype(np.uint64) << _HALF | my_words[among_few]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            my_found[among_few] = np.where(keys[place] == wanted, n_each[place], 0)
    in_order, place = np.empty_like(found), np.empty_like(which)
    in_order[order], place[order] = found, which
    return in_order, place, sums


def _interpolated(count: np.ndarray, place: np.ndarray, sums: np.ndarray, d: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of each word after its context, plus what the discounts leave to the lower order."""
    total, once, twice, more = sums
    known = np.maximum(total, 1)
    back_off = np.where(total > 0, (d[1] * once + d[2] * twice + d[3] * more) / known, 1.0)
    return np.maximum(count - d[np.minimum(count, 3)], 0) / known[place] + back_off[place] * lower


def _log_probabilities(model: LanguageModel, keys: np.ndarray, earlier: np.ndarray | np.uint64 = START) -> np.ndarray:
    """log10 of each word's probability after the word before it and the ``earlier`` one."""
    word, context = keys & _LOW, keys >> _HALF
    n, = _look_up(model.folder, model.id_block, model.n_blocks, word, "followers", 1)
    d = model.word_discounts
    p = np.maximum(n - d[np.minimum(n, 3)], 0) / max(model.predecessors, 1) + model.freed / (model.model_words + 1)
    p = _interpolated(*_followers(model, "pair", context, word), model.pair_discounts, p)
    p = _interpolated(*_followers(model, "triple", earlier << _HALF | context, word), model.triple_discounts, p)
    return np.log10(np.where(word == RARE, p / (model.rare_types + 1), p))


def _scored(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", row_bytes=50):
            hashes, begins = _tokens(batch.column("text"))
            keys, earlier, counts = model.triples(hashes, begins)
            base = np.log10((counts + 1) / (model.tokens + model.types + 1))
            per_text = lambda x: np.add.reduceat(x, begins[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(begins)), pa.array(per_text((counts > 0).astype(np.int64))),
                 pa.array(np.full(batch.num_rows, model.tokens)), pa.array(per_text(base)), pa.array(per_text(_log_probabilities(model, keys, earlier)))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities) of each row.

    base_score is that of an add-one unigram model. Perplexity is 10 ** (-score / n_tokens).
    Null and blank texts are an end token only; repeated rows and null ids are scored like any other.
    """
    ship_library(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _scored(model), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that learned from six of seven folds."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    out = held_out(F.col("doc_id"), 7, 2)
    model = train(docs.filter(~out), new_folder(spark, "language_model"))
    s = score(docs, model)
    return s.select("doc_id", out.alias("held_out"), *s.columns[1:])
