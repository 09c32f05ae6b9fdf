"""Peer and market statistics: shares, ratios, medians, percentiles and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.codes import role_code as role_code_expr
from paylens.functions.text import BLANK_GENERAL, is_blank, norm_token
from paylens.operators.joins import bounded_broadcast
from paylens.operators.pay import with_pay_elements
from paylens.operators.peers import group_median, long_metrics
from paylens.operators.ranking import exact_percentiles
from paylens.operators.fields import grade_value
from paylens.operators.vocab import label_columns
from paylens.plans import sqltext as q
from paylens.plans.profiles import LATEST_SUBMISSION_PER_COMPANY_SQL, latest_submissions, with_profile
from paylens.session import cut_lineage
from paylens.sources.tables import DEPARTMENTS, read_table

# Metrics checked against grade bands, with their band columns.
BAND_METRICS = ("bp", "tc", "ttc", "tdc", "ti")
# Relative error allowed for approximate distinct counts (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000


def rows_with_pay(spark: SparkSession, folder: str, profile_fields=("company",)) -> DataFrame:
    """Every survey row with profile fields, its role code and (for paid rows) pay elements."""
    rows = read_table(spark, folder, "survey_rows")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), list(profile_fields))
    return with_pay_elements(rows, only_paid=False).withColumn("role_code", role_code_expr())


def pay_per_head(spark: SparkSession, folder: str) -> DataFrame:
    """Base pay per titled head by (company, region) and by (company, role code, region)."""
    # Both levels aggregate the same narrow written copy of the pay values.
    df = cut_lineage(rows_with_pay(spark, folder).select("company", "region", "role_code", "job_title", "bp"))
    titled = F.count_if(F.col("job_title").isNotNull())

    def level(name: str, keys: list[str]) -> DataFrame:
        part = df.where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
        agg = part.groupBy(*keys).agg(F.sum("bp").alias("__sum"), titled.alias("__heads"))
        role = F.col("role_code") if "role_code" in keys else F.lit(None).cast("string")
        return agg.select(F.lit(name).alias("level"), "company", role.alias("role_code"), "region",
                          F.try_divide(F.col("__sum"), F.col("__heads").cast("double")).alias("value"))

    return level("region", ["company", "region"]).unionByName(level("role", ["company", "role_code", "region"]))


def payroll_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's share of the company's base pay in their region."""
    df = rows_with_pay(spark, folder).where(F.col("company").isNotNull() & F.col("region").isNotNull())
    # Totals and shares read one narrow written copy of the pay values.
    df = cut_lineage(df.select("row_id", "company", "region", "bp"))
    totals = df.groupBy("company", "region").agg(F.sum("bp").alias("total"))
    out = df.join(totals, ["company", "region"])
    share = F.when(F.col("total") != 0, F.try_divide(F.col("bp"), F.col("total")))
    return out.select("row_id", "total", share.alias("share"))


def subfunction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subfunctions (null counting as one) within each company's function."""
    rows = read_table(spark, folder, "survey_rows").select("submission_id", "function_code", "subfunction_code")
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["company"])
    rows = rows.where(F.col("company").isNotNull() & F.col("function_code").isNotNull())
    pairs = rows.select("company", "function_code", "subfunction_code").distinct()
    return pairs.groupBy("company", "function_code").agg(F.count(F.lit(1)).alias("n_subfunctions"))


def compa_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Base pay over the median base pay of the same company, role code and region."""
    keys = ["company", "role_code", "region"]
    df = rows_with_pay(spark, folder).where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    # Group sizes, medians and the rows all read one narrow written copy.
    df = cut_lineage(df.select("row_id", *keys, "bp"))
    med = group_median(df, keys, "bp")
    out = df.join(med, keys, "left")
    ratio = F.when(F.col("median") != 0, F.try_divide(F.col("bp"), F.col("median")))
    return out.select("row_id", "median", ratio.alias("ratio"))


def department_depth_columns(rows: DataFrame, company: str = "company") -> DataFrame:
    """Add ``company_levels`` (informative department levels of the company) and
    ``row_depth`` (distinct values the row has on those levels).

    A level is informative when the company has more than one distinct
    non-blank value there, compared trimmed and lower-cased. Counting is a
    two-step aggregation (distinct values, then counts), never a collected list.
    """
    norm = {d: F.when(~is_blank(d, BLANK_GENERAL), norm_token(d)) for d in DEPARTMENTS}
    df = rows.withColumns({f"__n_{d}": e for d, e in norm.items()})
    levels = F.array(*[F.struct(F.lit(i).alias("lvl"), F.col(f"__n_{d}").alias("v")) for i, d in enumerate(DEPARTMENTS)])
    values = df.select(company, F.inline(levels)).where(F.col("v").isNotNull()).distinct()
    per_level = values.groupBy(company, "lvl").agg(F.count(F.lit(1)).alias("__nv"))
    informative = per_level.where(F.col("__nv") > 1).groupBy(company).agg(
        F.collect_set("lvl").alias("__levels"))
    df = df.join(informative, df[company].eqNullSafe(informative[company]), "left").drop(informative[company])
    levels_expr = F.coalesce(F.col("__levels"), F.array().cast("array<int>"))
    on_levels = F.array(*[F.when(F.array_contains(levels_expr, i), F.col(f"__n_{d}")) for i, d in enumerate(DEPARTMENTS)])
    df = df.withColumns({"company_levels": F.size(levels_expr).cast("int"),
                         "row_depth": F.size(F.array_except(on_levels, F.array(F.lit(None).cast("string")))).cast("int")})
    return df.drop("__levels", *[f"__n_{d}" for d in DEPARTMENTS])


def department_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Informative department levels per company and each row's depth on them."""
    rows = read_table(spark, folder, "survey_rows").select("row_id", "submission_id", *DEPARTMENTS)
    rows = with_profile(rows, read_table(spark, folder, "survey_profiles"), ["company"])
    return department_depth_columns(rows).select("row_id", "company_levels", "row_depth")


POSITION_FIELDS = ("company",) + DEPARTMENTS + ("job_title",)


def approx_distinct_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximately distinct positions per submission (HyperLogLog++, ~1% error)."""
    # The sketch skips nulls inside a struct, so each field says whether it is there.
    position = F.struct(*POSITION_FIELDS, *[F.col(c).isNull().alias(f"no_{c}") for c in POSITION_FIELDS])
    rows = read_table(spark, folder, "survey_rows")
    return rows.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.greatest(F.lit(1), F.approx_count_distinct(position, DISTINCT_RSD)).cast("long")
        .alias("distinct_positions"))


def market_pay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Market pay: exact percentiles of base pay and total cash per role code and grade."""
    df = rows_with_pay(spark, folder).withColumn("grade", grade_value("grade"))
    df = df.where(F.col("grade").isNotNull() & F.col("role_code").isNotNull())
    stacked = long_metrics(df, ["role_code", "grade", "company"], ["bp", "tc"]).where(F.col("value").isNotNull())
    # Percentiles and company counts read one narrow written copy of the values.
    stacked = cut_lineage(stacked)
    keys = ["role_code", "grade", "metric"]
    pct = exact_percentiles(stacked, keys, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_col="n_rows")
    companies = stacked.select(*keys, "company").where(F.col("company").isNotNull()).distinct() \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_companies"))
    out = pct.join(companies, keys, "left")
    return out.select(*keys, F.coalesce(F.col("n_companies"), F.lit(0)).alias("n_companies"),
                      "n_rows", "p25", "p50", "p75")


def company_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Each participating company's median base pay and total cash per role and grade beside the market's quartiles.

    Only a company's latest workbook counts. Its own pay is part of the market.
    """
    chosen = latest_submissions(read_table(spark, folder, "survey_profiles")).select("submission_id", "company")
    rows = read_table(spark, folder, "survey_rows").drop("company").join(chosen, "submission_id")
    pay = with_pay_elements(rows).withColumns({"role_code": role_code_expr(), "grade": grade_value("grade")})
    pay = pay.where(F.col("role_code").isNotNull() & F.col("grade").isNotNull())
    values = cut_lineage(long_metrics(pay, ["company", "role_code", "grade"], ["bp", "tc"]).where(F.col("value").isNotNull()))
    job = ["role_code", "grade", "metric"]
    own = exact_percentiles(values, ["company", *job], "value", {"median": 0.5})
    market = exact_percentiles(values, job, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, count_col="__n")
    own = cut_lineage(own)
    companies = own.groupBy(*job).agg(F.count("*").alias("n_companies"))
    out = own.join(market.join(companies, job), job)
    return out.select("company", *job, "n", "median", "n_companies", "p25", "p50", "p75", F.try_divide("median", "p50").alias("to_market"))


def gender_pay_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How much less the median woman of a company earns than the median man: overall, and within the same role and grade.

    A company's latest workbook counts. The matched gap averages the gaps of all roles and grades that have both,
    weighted by their women.
    """
    chosen = latest_submissions(read_table(spark, folder, "survey_profiles")).select("submission_id", "company")
    rows = read_table(spark, folder, "survey_rows").drop("company").join(chosen, "submission_id")
    paid = with_pay_elements(rows).where("bp is not null").select(
        "company", "gender", "bp", role_code_expr().alias("role_code"), grade_value("grade").alias("grade"))
    known = cut_lineage(label_columns(paid, {"gender": "gender"}).where("__label_gender is not null").select(
        "company", "role_code", "grade", "bp", F.col("__label_gender").alias("label")))

    def gaps(rows: DataFrame, keys: list[str]) -> DataFrame:
        medians = exact_percentiles(rows, [*keys, "label"], "bp", {"median": 0.5})
        of = lambda label, value: F.max(F.when(F.col("label") == label, F.col(value)))
        both = medians.groupBy(*keys).agg(of("Ж", "n").alias("women"), of("М", "n").alias("men"), of("Ж", "median").alias("w"), of("М", "median").alias("m"))
        return both.select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("women", "men")], (1 - F.try_divide("w", "m")).alias("gap"))

    matched = gaps(known.where("role_code is not null and grade is not null"), ["company", "role_code", "grade"]).where("gap is not null")
    matched = matched.groupBy("company").agg((F.sum(F.col("gap") * F.col("women")) / F.sum("women")).alias("matched_gap"))
    return gaps(known, ["company"]).join(matched, "company", "left")


def approx_market_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate base-pay quartiles per grade across all submissions (rank error 0.01%)."""
    rows = read_table(spark, folder, "survey_rows")
    df = with_pay_elements(rows).withColumn("grade", grade_value("grade"))
    df = df.where(F.col("grade").isNotNull() & F.col("bp").isNotNull())
    q = F.percentile_approx("bp", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    agg = df.groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("grade", "n", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"),
                      F.col("__q")[2].alias("p75"))


def long_bands(bands: DataFrame, metrics=BAND_METRICS) -> DataFrame:
    """Wide grade bands as (grade, metric, lo, hi) rows."""
    return bands.select("grade", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_min").alias("lo"), F.col(f"{m}_max").alias("hi"))
        for m in metrics])))


def pay_band_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Pay outside its grade's band for base pay, cash, target cash, direct pay and target incentive."""
    rows = read_table(spark, folder, "survey_rows")
    pay = with_pay_elements(rows).withColumn("grade", grade_value("grade"))
    stacked = long_metrics(pay, ["row_id", "grade"], list(BAND_METRICS)).where(F.col("value").isNotNull())
    banded = bounded_broadcast(long_bands(read_table(spark, folder, "grade_bands")).withColumn("__band", F.lit(True)))
    df = stacked.join(banded, ["grade", "metric"], "left")
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    inside = (lo.isNull() | (v > lo)) & (hi.isNull() | (v < hi))
    rule = F.when(F.col("__band").isNull(), "grade").when(~inside, "band")
    out = df.withColumn("rule", rule).where(F.col("rule").isNotNull())
    return out.select("row_id", "metric", "value", "lo", "hi", "rule")


def band_position(spark: SparkSession, folder: str) -> DataFrame:
    """Base pay placed in its grade band: 0 at the minimum, 1 at the maximum."""
    rows = read_table(spark, folder, "survey_rows")
    pay = with_pay_elements(rows).withColumn("grade", grade_value("grade"))
    pay = pay.where(F.col("bp").isNotNull() & F.col("grade").isNotNull())
    bands = bounded_broadcast(read_table(spark, folder, "grade_bands").select("grade", "bp_min", "bp_max")
                              .where(F.col("bp_min").isNotNull() & F.col("bp_max").isNotNull()))
    df = pay.join(bands, "grade")
    pos = F.try_divide(F.col("bp") - F.col("bp_min"), F.col("bp_max") - F.col("bp_min"))
    return df.select("row_id", "grade", "bp", pos.alias("position"))


# Reference SQL (DuckDB) for the reports above, over the same tables.
_WITH_PAY = "WITH " + q.pay_elements_cte() + f""",
rp AS (
  SELECT r.row_id, r.submission_id, r.job_title, r.region, r.function_code, r.subfunction_code, p.company,
    {q.role()} AS role_code, {q.grade('r.grade')} AS grade_v, pay.bp, pay.tc, pay.ttc, pay.tdc, pay.ti
  FROM survey_rows r LEFT JOIN survey_profiles p USING (submission_id)
  LEFT JOIN (SELECT row_id, bp, tc, ttc, tdc, ti FROM pay) pay ON pay.row_id = r.row_id)"""

PAY_PER_HEAD_SQL = _WITH_PAY + """
SELECT 'region' AS level, company, CAST(NULL AS VARCHAR) AS role_code, region,
  sum(bp) / nullif(count(job_title), 0) AS value
FROM rp WHERE company IS NOT NULL AND region IS NOT NULL GROUP BY company, region
UNION ALL
SELECT 'role', company, role_code, region, sum(bp) / nullif(count(job_title), 0)
FROM rp WHERE company IS NOT NULL AND role_code IS NOT NULL AND region IS NOT NULL GROUP BY company, role_code, region"""

PAYROLL_SHARE_SQL = _WITH_PAY + """
SELECT row_id, total, CASE WHEN total <> 0 THEN bp / total END AS share
FROM (SELECT *, sum(bp) OVER (PARTITION BY company, region) AS total FROM rp
      WHERE company IS NOT NULL AND region IS NOT NULL)"""

SUBFUNCTION_COUNT_SQL = """
SELECT p.company, r.function_code,
  count(DISTINCT r.subfunction_code) + max(CASE WHEN r.subfunction_code IS NULL THEN 1 ELSE 0 END) AS n_subfunctions
FROM survey_rows r JOIN survey_profiles p USING (submission_id)
WHERE p.company IS NOT NULL AND r.function_code IS NOT NULL
GROUP BY p.company, r.function_code"""

COMPA_RATIO_SQL = _WITH_PAY + """
SELECT row_id, median, CASE WHEN median <> 0 THEN bp / median END AS ratio
FROM (SELECT *, median(bp) OVER (PARTITION BY company, role_code, region) AS median FROM rp
      WHERE company IS NOT NULL AND role_code IS NOT NULL AND region IS NOT NULL)"""

_DEPS = ("dep_1", "dep_2", "dep_3", "dep_4", "dep_5", "dep_6")
DEPARTMENT_DEPTH_SQL = "WITH vals AS (" + " UNION ALL ".join(
    f"SELECT r.row_id, p.company, {i} AS lvl, "
    f"CASE WHEN NOT {q.blank('r.' + d, q.BLANK_GENERAL)} THEN lower({q.strip('r.' + d)}) END AS v "
    f"FROM survey_rows r LEFT JOIN survey_profiles p USING (submission_id)" for i, d in enumerate(_DEPS, 1)) + """),
informative AS (SELECT company, lvl FROM vals GROUP BY company, lvl HAVING count(DISTINCT v) > 1),
levels AS (SELECT company, count(*) AS n FROM informative GROUP BY company)
SELECT v.row_id, CAST(coalesce(any_value(l.n), 0) AS INTEGER) AS company_levels,
  CAST(count(DISTINCT CASE WHEN i.lvl IS NOT NULL THEN v.v END) AS INTEGER) AS row_depth
FROM vals v
LEFT JOIN informative i ON i.company IS NOT DISTINCT FROM v.company AND i.lvl = v.lvl
LEFT JOIN levels l ON l.company IS NOT DISTINCT FROM v.company
GROUP BY v.row_id"""

MARKET_PAY_PERCENTILES_SQL = _WITH_PAY + """,
st AS (SELECT role_code, grade_v AS grade, company, m.metric, m.value FROM rp,
       LATERAL (SELECT 'bp' AS metric, bp AS value UNION ALL SELECT 'tc', tc) m
       WHERE grade_v IS NOT NULL AND role_code IS NOT NULL AND m.value IS NOT NULL)
SELECT role_code, grade, metric, count(DISTINCT company) AS n_companies, count(value) AS n_rows,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM st GROUP BY role_code, grade, metric"""

COMPANY_VS_MARKET_SQL = _WITH_PAY + f""",
latest AS ({LATEST_SUBMISSION_PER_COMPANY_SQL}),
st AS (SELECT l.company, role_code, grade_v AS grade, m.metric, m.value FROM rp JOIN latest l USING (submission_id),
       LATERAL (SELECT 'bp' AS metric, bp AS value UNION ALL SELECT 'tc', tc) m
       WHERE grade_v IS NOT NULL AND role_code IS NOT NULL AND m.value IS NOT NULL),
market AS (SELECT role_code, grade, metric, count(DISTINCT company) AS n_companies, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75 FROM st GROUP BY ALL),
own AS (SELECT company, role_code, grade, metric, count(*) AS n, median(value) AS median FROM st GROUP BY ALL)
SELECT *, CASE WHEN p50 <> 0 THEN median / p50 END AS to_market FROM own JOIN market USING (role_code, grade, metric)"""

_BAND_UNPIVOT = " UNION ALL ".join(
    f"SELECT grade, '{m}' AS metric, {m}_min AS lo, {m}_max AS hi FROM grade_bands" for m in BAND_METRICS)
PAY_BAND_BREACHES_SQL = _WITH_PAY + f""",
st AS (SELECT row_id, grade_v AS grade, m.metric, m.value FROM rp,
       LATERAL (SELECT 'bp' AS metric, bp AS value UNION ALL SELECT 'tc', tc UNION ALL SELECT 'ttc', ttc
                UNION ALL SELECT 'tdc', tdc UNION ALL SELECT 'ti', ti) m
       WHERE m.value IS NOT NULL),
b AS ({_BAND_UNPIVOT})
SELECT row_id, st.metric, value, b.lo, b.hi,
  CASE WHEN b.grade IS NULL THEN 'grade' ELSE 'band' END AS rule
FROM st LEFT JOIN b ON b.grade = st.grade AND b.metric = st.metric
WHERE b.grade IS NULL OR NOT ((b.lo IS NULL OR value > b.lo) AND (b.hi IS NULL OR value < b.hi))"""

BAND_POSITION_SQL = _WITH_PAY + """
SELECT row_id, grade_v AS grade, bp, CASE WHEN bp_max <> bp_min THEN (bp - bp_min) / (bp_max - bp_min) END AS position
FROM rp JOIN grade_bands g ON g.grade = rp.grade_v
WHERE bp IS NOT NULL AND bp_min IS NOT NULL AND bp_max IS NOT NULL"""
