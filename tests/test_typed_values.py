"""Values at the edge of the parsing rules, typed columns, and tables stored as folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paylens.functions.numbers import UNSIGNED_PATTERN, parse_number
from paylens.functions.text import clean_title
from paylens.operators.fields import lti_frequency_ok
from paylens.sources.tables import stream_table


def test_numbers_keep_their_value_and_text_must_be_plain(spark):
    typed = spark.createDataFrame([(12_000_000.0,), (-5.0,), (None,)], "x double")
    assert [r[0] for r in typed.select(parse_number("x")).collect()] == [12_000_000.0, -5.0, None]
    assert [r[0] for r in typed.select(parse_number("x", UNSIGNED_PATTERN)).collect()] == [12_000_000.0, None, None]
    text = spark.createDataFrame([("5000\n",), ("100 000",), ("1e5",)], "x string")
    assert [r[0] for r in text.select(parse_number("x")).collect()] == [None, 100000.0, None]


def test_signed_frequency_is_refused(spark):
    df = spark.createDataFrame([("+1",), ("1",)], "x string")
    assert [r[0] for r in df.select(lti_frequency_ok("x")).collect()] == [False, True]


def test_titles_keep_all_latin_and_cyrillic_letters(spark):
    df = spark.createDataFrame([("Chargé d'études / Їжак №1",)], "x string")
    assert df.select(clean_title("x")).first()[0] == "chargé d études їжак 1"


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    rows = spark.range(10).withColumn("v", F.lit("x"))
    rows.repartition(3).write.parquet(os.path.join(tmp_path, "things.parquet"))
    query = stream_table(spark, str(tmp_path), "things").writeStream.format("memory").queryName("things_seen").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert spark.table("things_seen").count() == 10
