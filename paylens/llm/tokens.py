"""Byte-pair token ids of whole Arrow columns.

Byte-level BPE never merges across the start of a run of white space. So a text is the
sequence of its words, each with the white space before it, and the ids of words met
before are looked up by hash in arrays instead of being computed again.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from paylens.llm.words import span_hashes, text_buffer, word_spans

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_UNITS = 1_500_000

_tokenizers: dict[int, "WordTokenizer"] = {}


def _ends_in_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end is white space outside ASCII."""
    a, b, c = (data[np.maximum(ends - k, 0)] for k in (3, 2, 1))
    return ((b == 0xC2) & ((c == 0x85) | (c == 0xA0)) | (a == 0xE1) & (b == 0x9A) & (c == 0x80)
            | (a == 0xE2) & ((b == 0x80) | (b == 0x81)) | (a == 0xE3) & (b == 0x80) & (c == 0x80))


class WordTokenizer:
    """Encodes texts with the ranks of a ``.tiktoken`` file and remembers words."""

    def __init__(self, ranks: bytes):
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
        self.width = np.zeros(max(pairs.values()) + 1, np.int64)
        self.width[list(pairs.values())] = [len(x) for x in pairs]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.begin = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.count, self.ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new units, which all start with white space and end without, in one go."""
        if len(self.hashes) + len(hashes) > KNOWN_UNITS:
            self._forget()
        joined = b"".join([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
        ids = np.array(self.encoding.encode_ordinary(joined.decode()), np.uint32)
        reached = np.cumsum(self.width[ids])
        end = np.searchsorted(reached, np.cumsum(ends - starts)) + 1
        begin = np.concatenate([[0], end[:-1]])
        at = np.searchsorted(self.hashes, hashes)
        self.begin = np.insert(self.begin, at, begin + len(self.ids))
        self.count = np.insert(self.count, at, end - begin)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null is empty."""
        data, offsets = text_buffer(column)
        raw = data.tobytes()
        word_starts, word_ends, first_word = word_spans(data, offsets)
        n = len(word_starts)
        first, last = first_word[:-1], first_word[1:]
        starts = np.empty(n, np.int64)
        starts[1:] = word_ends[:-1]
        some = first < last
        starts[first[some]] = word_starts[first[some]]
        whole = np.zeros(len(column), bool)
        wide = np.flatnonzero(_ends_in_wide_space(data, word_ends)) if n else np.empty(0, int)
        whole[np.searchsorted(first, wide, side="right") - 1] = True

        usual = np.ones(n, bool)
        usual[first[some]] = False
        units = np.flatnonzero(usual)
        hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts[units], word_ends[units])
        distinct, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] != distinct
        if new.any():
            if len(self.hashes) + new.sum() > KNOWN_UNITS:
                new[:] = True
            at = units[sample[new]]
            self._learn(distinct[new], raw, starts[at], word_ends[at])
        place = np.searchsorted(self.hashes, distinct)[back]
        count, begin = self.count[place], self.begin[place]
        total = np.concatenate([[0], np.cumsum(count)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], count)]

        out = []
        bounds = np.searchsorted(units, first_word)
        encode = self.encoding.encode_ordinary
        for i in range(len(column)):
            a, b = offsets[i], offsets[i + 1]
            if whole[i] or not some[i]:
                out.append(np.array(encode(raw[a:b].decode()), np.uint32))
                continue
            head = encode(raw[a:word_ends[first[i]]].decode())
            tail = encode(raw[word_ends[last[i] - 1]:b].decode())
            out.append(np.concatenate([np.array(head, np.uint32), flat[total[bounds[i]]:total[bounds[i + 1]]], np.array(tail, np.uint32)]))
        return out


def tokenizer_of(ranks: bytes) -> WordTokenizer:
    """The tokenizer of this worker process for a rank file's content."""
    key = hash(ranks)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(ranks)
    return _tokenizers[key]
