"""Model-side statistics over survey data: Box-Cox transform of pay and grade metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.pay import with_pay_elements
from paylens.operators.stats import boxcox, fit_boxcox_lambda
from paylens.session import cut_lineage
from paylens.sources.tables import read_table


def boxcox_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox transform of positive base pay with its maximum-likelihood lambda."""
    pay = with_pay_elements(read_table(spark, folder, "survey_rows")).select("row_id", "bp")
    # The fit makes several passes: parse the pay columns once.
    pos = cut_lineage(pay.where(F.col("bp") > 0))
    lam = fit_boxcox_lambda(pos, "bp")
    if lam is None:
        return pos.select("row_id", F.lit(None).cast("double").alias("lambda"), F.col("bp").alias("y")).limit(0)
    return pos.select("row_id", F.lit(lam).alias("lambda"), boxcox(F.col("bp"), lam).alias("y"))
