"""Small tables that the tests build, with nulls, repeated rows and columns that clash with the operators' own."""

from __future__ import annotations

import os
import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, marks string, text_key string"


@pytest.fixture(scope="session")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up documents: fresh ones, copies, near copies, shared passages, empty and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghiklmnorstuvé") for _ in range(rng.randint(2, 8)))
    fresh = [[word() for _ in range(rng.randint(30, 300))] for _ in range(40)]
    shared = [word() for _ in range(70)]
    out = [" ".join(w) for w in fresh]
    out += [out[0], out[0], out[1]]
    near = fresh[2][:]
    near[5] = "changed"
    out += [" ".join(near), " ".join(fresh[3] + shared + fresh[4]), " ".join(fresh[5][:20] + shared), "x  y\n\n\nz ", "ab " * 300]
    return out + [None, "", " \n ", "one", out[7] + "\n" + out[7]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s", None, 1, "m", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, and repeated rows."""
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "other words"), (8, None)]
    return spark.createDataFrame([(*r, None, None, 0, 1, "m", "k") for r in rows], DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
