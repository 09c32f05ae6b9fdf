"""Employers across years and workbooks: who came back, and which workbooks were sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import norm_token
from paylens.operators.ranking import rank_within
from paylens.operators.similarity import closest_texts
from paylens.plans import sqltext as q
from paylens.session import cut_lineage
from paylens.sources.tables import read_table

# Company names at least this similar belong to one employer.
NAME_CUTOFF = 0.9
# Two workbooks are copies if they share at least this part of the larger one's lines.
SHARED_LINES = 0.5
# Columns in which copies of one employee line differ.
LINE_PLACE = ("row_id", "submission_id", "sheet_row", "company")


def match_companies(current: DataFrame, earlier: DataFrame, cutoff: float = NAME_CUTOFF) -> DataFrame:
    """(company, prior_company, similarity, status) for the ``company`` names of two years.

    Case and outer spaces don't count. Names are 'returned' with last year's most similar name, 'new', or
    'lost' if no name of this year matches them. Equal names are joined first; only the rest is compared.
    """
    names = lambda df: df.select(norm_token("company").alias("company")).where("company <> ''").distinct()
    now, before = cut_lineage(names(current)), cut_lineage(names(earlier))
    others = closest_texts(now.join(before, "company", "left_anti").select(F.col("company").alias("text")),
                           before.select(F.col("company").alias("other")), cutoff)
    equal = now.join(before, "company", "left_semi").select("company", F.col("company").alias("match"), F.lit(1.0).alias("similarity"))
    matches = equal.unionByName(others.withColumnRenamed("text", "company"))
    status = F.when(F.col("match").isNotNull(), "returned").otherwise("new")
    ours = now.join(matches, "company", "left").select("company", F.col("match").alias("prior_company"), "similarity", status.alias("status"))
    lost = before.join(matches.select(F.col("match").alias("company")), "company", "left_anti").select(
        F.lit(None).cast("string").alias("company"), F.col("company").alias("prior_company"),
        F.lit(None).cast("double").alias("similarity"), F.lit("lost").alias("status"))
    return ours.unionByName(lost)


def returning_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Which employers of last year take part again, under whichever spelling, which are new and which are lost."""
    return match_companies(read_table(spark, folder, "survey_profiles"), read_table(spark, folder, "prior_rows"))


def shared_lines(rows: DataFrame, least: float = SHARED_LINES) -> DataFrame:
    """(submission_a, submission_b, rows_a, rows_b, shared, share) for submissions that share at least ``least`` of the larger one's lines.

    Lines are equal in all columns but their place and the company. Two such submissions must have a
    line in common among the rarest of each, so only those are joined: a line that everybody has pairs nobody.
    """
    columns = sorted(c for c in rows.columns if c not in LINE_PLACE)
    line = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("line")
    copies = cut_lineage(rows.select("submission_id", line).groupBy("submission_id", "line").agg(F.count("*").alias("copies")))
    sizes = cut_lineage(copies.groupBy("submission_id").agg(F.sum("copies").alias("rows")))
    spread = copies.groupBy("line").agg(F.count("*").alias("users")).where("users > 1")
    common = cut_lineage(copies.join(spread, "line"))
    # Lines of one submission only come first in the order; their number is all that matters of them.
    own = sizes.join(common.groupBy("submission_id").agg(F.sum("copies").alias("common")), "submission_id").select(
        "submission_id", "rows", (F.col("rows") - F.col("common")).alias("own"))
    each = common.select("submission_id", "users", "line", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    ranked = rank_within(each, ["submission_id"], ["users", "line", "copy"], rank_col="place").where("copy = 1")
    rare = cut_lineage(ranked.join(own, "submission_id").where(
        F.col("own") + F.col("place") - 1 <= F.col("rows") - F.ceil(F.col("rows") * least)).select("submission_id", "line", "rows"))
    side = lambda df, name: df.withColumnsRenamed({c: f"{c}_{name}" for c in df.columns if c != "line"})
    a, b = F.col("rows_a"), F.col("rows_b")
    pairs = side(rare, "a").join(side(rare, "b"), "line").where(
        (F.col("submission_id_a") < F.col("submission_id_b")) & (F.least(a, b) >= least * F.greatest(a, b))).drop("line").distinct()
    counts = common.select("submission_id", "line", "copies")
    both = pairs.join(side(counts, "a"), "submission_id_a").join(side(counts, "b"), ["submission_id_b", "line"])
    shared = both.groupBy("submission_id_a", "submission_id_b", "rows_a", "rows_b").agg(F.sum(F.least("copies_a", "copies_b")).alias("shared"))
    shared = shared.withColumn("share", F.col("shared") / F.greatest(a, b)).where(F.col("share") >= least)
    return shared.withColumnsRenamed({"submission_id_a": "submission_a", "submission_id_b": "submission_b"})


def resent_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of workbooks with mostly the same employees, and which of the two the other replaces."""
    pairs = shared_lines(read_table(spark, folder, "survey_rows"))
    profiles = read_table(spark, folder, "survey_profiles")
    for name in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("submission_id").alias(f"submission_{name}"), norm_token("company").alias(f"company_{name}"),
                                           F.col("received_at").alias(f"received_{name}")), f"submission_{name}", "left")
    same = F.coalesce((F.col("company_a") == F.col("company_b")) & (F.col("company_a") != ""), F.lit(False))
    earlier = F.when(F.col("received_a") <= F.col("received_b"), F.col("submission_a")).when(
        F.col("received_a") > F.col("received_b"), F.col("submission_b"))
    return pairs.select("submission_a", "submission_b", "rows_a", "rows_b", "shared", "share", same.alias("same_company"), earlier.alias("replaced"))


# Reference SQL (DuckDB): every pair of workbooks with a common line, compared in full.
RESENT_WORKBOOKS_SQL = f"""
WITH lines AS (
  SELECT submission_id, row(*COLUMNS(* EXCLUDE ({', '.join(LINE_PLACE)}))) AS line, count(*) AS copies FROM survey_rows GROUP BY ALL),
sizes AS (SELECT submission_id, sum(copies) AS n FROM lines GROUP BY ALL),
pairs AS (
  SELECT a.submission_id AS submission_a, b.submission_id AS submission_b, sum(least(a.copies, b.copies)) AS shared
  FROM lines a JOIN lines b ON a.line = b.line AND a.submission_id < b.submission_id GROUP BY ALL)
SELECT submission_a, submission_b, CAST(a.n AS BIGINT) AS rows_a, CAST(b.n AS BIGINT) AS rows_b, CAST(shared AS BIGINT) AS shared,
  shared / greatest(a.n, b.n) AS share,
  coalesce({q.token('pa.company')} = {q.token('pb.company')} AND {q.token('pa.company')} <> '', false) AS same_company,
  CASE WHEN pa.received_at <= pb.received_at THEN submission_a WHEN pa.received_at > pb.received_at THEN submission_b END AS replaced
FROM pairs JOIN sizes a ON a.submission_id = submission_a JOIN sizes b ON b.submission_id = submission_b
LEFT JOIN survey_profiles pa ON pa.submission_id = submission_a LEFT JOIN survey_profiles pb ON pb.submission_id = submission_b
WHERE shared >= {SHARED_LINES} * greatest(a.n, b.n)"""
