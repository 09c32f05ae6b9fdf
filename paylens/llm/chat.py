"""Format conversations as prefix trees of tokens.

Conversations that begin with the same turns share these turns' tokens. Sorted by their turns,
each conversation lies next to the one it shares most with, so a task walks through them
and emits only the turns that are new: a depth-first tree. Each turn keeps its position in its
conversation and the token intervals of its ancestors, which are all it may attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tokens import tokenizer_of
from paylens.session import ship_library

TREE_TOKENS = 32_768

# Control strings of common chat templates. A backslash inside breaks them up; every
# backslash in a formatted text stands before a character to be read as it is.
_CONTROL = re.compile(r"\\|(?<=<)\||(?<=<)/?s>|(?<=\[)/?INST\]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<\|turn:((?:\\.|[^\\|])*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening mark, escaped text and closing mark."""
    name = role.replace("\\", "\\\\").replace("|", "\\|")
    return f"<|turn:{name}|>\n", escape(text), "<|end|>\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_INTERVALS = "array<struct<begin: int, end: int>>"
TREE_SCHEMA = (f"tree_id long, tokens array<int>, positions array<int>, "
               f"turns array<struct<begin: int, end: int, attends: {_INTERVALS}>>, loss {_INTERVALS}, "
               f"conversations array<struct<conv_id: long, turns: array<int>>>")


class _Tree:
    """The tree that a task is building, and the path of its last conversation."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.turns, self.loss, self.conversations = [], [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encode) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            opening, body, closing = (encode(x) for x in format_turn(role, text))
            above = self.turns[self.path[-1][1]] if self.path else None
            attends = []
            if above:
                attends = [*above["attends"]]
                if attends and attends[-1]["end"] == above["begin"]:
                    attends[-1] = {"begin": attends[-1]["begin"], "end": above["end"]}
                else:
                    attends.append({"begin": above["begin"], "end": above["end"]})
            begin, position = len(self.tokens), sum(x["end"] - x["begin"] for x in attends)
            self.tokens += opening + body + closing
            self.positions += range(position, position + len(self.tokens) - begin)
            if role == "assistant" and body:
                self.loss.append({"begin": begin + len(opening), "end": begin + len(opening) + len(body)})
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"begin": begin, "end": len(self.tokens), "attends": attends})
        self.conversations.append({"conv_id": conv_id, "turns": [i for _, i in self.path]})


def _trees(ranks: bytes, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer_of(ranks).encoding.encode_ordinary
        number, tree = TaskContext.get().partitionId() << 33, _Tree()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "tree_id": number, "tokens": tree.tokens, "positions": tree.positions, "turns": tree.turns,
                "loss": tree.loss, "conversations": tree.conversations}], schema=schema)

        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
                tree.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()], encode)
                if len(tree.tokens) >= TREE_TOKENS or len(tree.conversations) >= TREE_TOKENS // 32:
                    yield row()
                    number, tree = number + 1, _Tree()
        if tree.conversations:
            yield row()
    return run


def conversation_trees(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """Trees of tokens from rows of (conv_id, turn, role, text).

    ``loss`` has the token intervals of assistant texts. Each conversation lists its turns in the tree;
    equal conversations list the same ones. A tree is closed once it has ``TREE_TOKENS`` tokens, so a
    first turn that very many conversations share is repeated in each of their trees, and
    no group of conversations has to fit into one task.

    Null roles and texts are empty, turns of equal number are ordered by role and text, a null conv_id is
    a conversation of its own. Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    ship_library(conversations.sparkSession)
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    rows = rows.withColumn("path", path)
    n = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    return rows.mapInArrow(_trees(ranks, to_arrow_schema(_parse_datatype_string(TREE_SCHEMA))), TREE_SCHEMA)


def _read(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer_of(ranks).encoding.decode_bytes
        for batch in batches:
            for tree in batch.to_pylist():
                tokens = np.array(tree["tokens"], np.int64)
                masked = np.zeros(len(tokens), bool)
                for x in tree["loss"]:
                    masked[x["begin"]:x["end"]] = True
                rows = []
                for c in tree["conversations"]:
                    last = tree["turns"][c["turns"][-1]]
                    at = np.concatenate([np.arange(x["begin"], x["end"]) for x in [*last["attends"], last]])
                    formatted = decode(tokens[at].tolist()).decode()
                    learned = unescape(decode(tokens[at[masked[at]]].tolist()).decode())
                    turns = parse_turns(formatted)
                    rows.append((c["conv_id"], len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                                 len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
                yield pa.RecordBatch.from_arrays([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*rows))],
                                                 names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return run


def conversation_digests(trees: DataFrame, ranks_file: str) -> DataFrame:
    """Read each conversation back from its tree: number and digest of its turns, length and digest of
    the text under the loss mask, and length of the formatted text."""
    ship_library(trees.sparkSession)
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    return trees.mapInArrow(_read(ranks), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
