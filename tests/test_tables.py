"""Table reading: a one-split scan is spread over the cores, a table with
enough splits is read as it is, and filters still reach the scan."""

from paylens.sources.tables import spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_split_scan_is_spread(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(1000).coalesce(1).write.parquet(path)
    df = spread(spark.read.parquet(path))
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in df.collect()) == list(range(1000))


def test_many_split_scan_is_left_alone(spark, tmp_path):
    path = str(tmp_path / "many")
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(cores * 2).write.parquet(path)
    raw = spark.read.parquet(path)
    df = spread(raw)
    assert "Exchange" not in _plan(df)
    assert df.rdd.getNumPartitions() == raw.rdd.getNumPartitions()


def test_filters_reach_the_scan_below_the_spread(spark, tmp_path):
    path = str(tmp_path / "pushed")
    spark.range(1000).coalesce(1).write.parquet(path)
    df = spread(spark.read.parquet(path)).where("id = 7").select("id")
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in plan
    assert [r.id for r in df.collect()] == [7]
