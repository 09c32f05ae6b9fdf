"""Quality rules whose cutoffs follow the data.

A fixed cutoff on, say, the share of symbols treats every language and every
source alike. Here each measure gets its limit from the values seen in the same
language and source: KLL quantile sketches are built per (lang, source), merged
into one sketch per language for sources with few documents, and joined back as
upper limits. Everything is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Measures that get a limit, with the least distance between the median and
# the limit, so that a group of all-alike documents doesn't reject small deviations.
MEASURES = {
    "mean_word_chars": 3.0,
    "symbols_per_word": 0.1,
    "dup_line_share": 0.4,
    "repeat_word_share": 0.3,
}


def text_words(text: Column) -> Column:
    """The words ``[^\\x20\\x09-\\x0D]+`` of a text; none for null or blank texts."""
    bare = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(bare) > 0, F.split(bare, WORD_BREAK)).otherwise(F.array().cast("array<string>"))


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Keep doc_id, lang and source and add counts of each whole text.

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds at least twice. Windows are hashed to 64 bits; only where a hash
    repeats are they sorted with their positions, so that equal neighbours give
    the positions they cover.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = ["doc_id", "lang", "source"]
    d = docs.select(*keys, text.alias("_text"), text_words(text).alias("_words"))
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)
    words = F.col("_words")
    n = F.size(words)
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counts = ["n_words", "word_chars", "n_symbols"]
    d = d.select(*keys, n.cast("long").alias("n_words"),
                 F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                 F.regexp_count("_text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
                 lines.alias("_lines"), windows.alias("_windows"))
    counts += ["n_lines", "n_dup_lines"]
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumns({"n_lines": F.size("_lines").cast("long"),
                       "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                       "_sorted": F.when(repeats, by_hash)}).select(*keys, *counts, "_sorted")
    srt = F.col("_sorted")
    again = F.filter(srt, lambda x, i: (x["h"] == F.get(srt, i - 1)["h"]) | (x["h"] == F.get(srt, i + 1)["h"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return d.select(*keys, *counts,
                    F.when(srt.isNotNull(), F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"))


def _with_ratios(d: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return d.withColumns({
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
    })


def adaptive_limits(measured: DataFrame, width: float = 4.0, min_group: int = 200) -> DataFrame:
    """One row per (lang, source) with an upper limit for each measure.

    The limit is the median plus ``width`` times the distance from the median
    to the upper quartile, at least the median plus the measure's own margin.
    Sketches of a language's sources are merged; a source with fewer than
    ``min_group`` documents takes the limits of its language.
    """
    by_source = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(400)).alias(m) for m in MEASURES])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in MEASURES])
    joined = by_source.join(by_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def limit(m: str) -> Column:
        sketch = F.when(F.col("n") >= min_group, F.col(m)).otherwise(F.col(f"{m}_lang"))
        mid = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
        return mid + F.greatest(width * (upper - mid), F.lit(MEASURES[m]))

    return joined.select("lang", "source", *[limit(m).alias(f"max_{m}") for m in MEASURES])


def quality_verdicts(docs: DataFrame, folder: str, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule, and the verdict.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored. The
    base rule rejects texts under ``min_words`` words or with more than
    ``max_repeat_percent`` % repeated words. Other documents stay if no measure
    is over the limit of their language and source. Null texts have no words,
    null languages and sources form groups of their own, and repeated rows are
    judged each. The measured counts are written to ``folder`` once, as limits
    and verdicts both read them.
    """
    spark = docs.sparkSession
    path = os.path.join(folder, "measures")
    with_text_measures(docs).write.parquet(path)
    d = _with_ratios(spark.read.parquet(path))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    d = d.withColumn("base_failed", base_failed)
    limits = adaptive_limits(d.filter(~F.col("base_failed"))).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    j = d.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.lit(float("inf"))))
    return j.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & within).alias("kept"), "lang", "source", *MEASURES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    from paylens.llm.store import new_folder

    return quality_verdicts(spark.read.parquet(os.path.join(folder, "documents.parquet")), new_folder(spark, "quality"))
