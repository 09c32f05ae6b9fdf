"""Group spelling variants: words one edit apart, the rare one pointing to the frequent one.

Of two words within one inserted, deleted or replaced letter, the longer one is cut into two
disjoint chunks, its halves. The edit spares one of them, and the other word holds that half as a
positional gram, shifted by one place at most. Thousands of words can share a half, so a key also
holds the part of the other half that the edit spares: the first or the second quarter of it.
Keys that meet are joined, and the edit distance decides. Every step is a join or an aggregation
whose rows grow with the vocabulary, not with its square.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.store import written

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word shorter than this has quarters of no letter.
LEAST_LETTERS = 4


def document_words(docs: DataFrame, least: int = 7) -> DataFrame:
    """(doc_id, word) for every run of at least ``least`` letters in the whole texts, A-Z in lower case.

    A null or empty text has no words; repeated rows count as often as they occur. Other columns are ignored.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(words: DataFrame, least_letters: int = 7, least_uses: int = 2) -> DataFrame:
    """(word, n) of the words with enough letters and uses; a null word doesn't count."""
    long_enough = words.filter(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_uses)


def _keys(word: Column, length: Column, shorter: int) -> Column:
    """What is left of a word when one quarter goes, for each quarter of a word with ``shorter`` letters more."""
    whole = length + shorter
    half = F.floor(whole / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((whole - half) / 2), whole]
    rest = [F.concat_ws("\n", F.substring(word, F.lit(1), a), F.substring(word, b - shorter + 1, length)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(i).alias("quarter"), whole.alias("whole"), r.alias("rest")) for i, r in enumerate(rest)])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for each ordered pair of different words that are exactly one edit apart."""
    sized = counts.filter(F.length("word") >= LEAST_LETTERS).withColumn("length", F.length("word"))
    chunks = sized.select("word", "n", F.explode(_keys(F.col("word"), F.col("length"), 0)).alias("key"))
    grams = sized.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "length",
                         F.explode(F.concat(*[_keys(F.col("word"), F.col("length"), s) for s in (0, 1)])).alias("key"))
    # Of two words of equal length either can be the one that is cut: the smaller one is.
    one_way = (F.col("length") < F.col("key.whole")) | (F.col("word") < F.col("other"))
    pairs = (chunks.join(grams, "key").filter(one_way & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n").distinct())
    return pairs.select("word", "n", "other", "other_n", F.explode(F.array(F.lit(False), F.lit(True))).alias("swap")).select(
        *[F.when(F.col("swap"), F.col(b)).otherwise(F.col(a)).alias(a)
          for a, b in (("word", "other"), ("n", "other_n"), ("other", "word"), ("other_n", "n"))])


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): the last word that is reached from form to form. Each round doubles the steps taken."""
    roots, step = written(forms.select("word", F.col("form").alias("root")), os.path.join(folder, "roots0")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left")
        if moved.filter("next is not null").isEmpty():
            return roots
        step += 1
        roots = written(moved.select("word", F.coalesce("next", "root").alias("root")), os.path.join(folder, f"roots{step}"))


def spelling_variants(counts: DataFrame, folder: str, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``counts`` (word, n), whose words are distinct.

    ``n_near`` counts the words one edit away. The most frequent of them (of equal ones the first in
    code-point order) is the word's ``form`` if it occurs at least ``ratio`` times as often; else form and
    form_n are null. ``root`` follows forms to the last, and is the word itself without one. Steps are
    written to ``folder``. Words of fewer than four letters have no near words.
    """
    counts = written(counts.select("word", "n"), os.path.join(folder, "counts"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("own"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("own")
    near = written(near.select("word", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                               F.when(frequent, -F.col("best.less")).alias("form_n")), os.path.join(folder, "near"))
    roots = _roots(near.filter("form is not null"), folder)
    return (counts.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
