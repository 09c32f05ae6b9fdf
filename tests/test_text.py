"""Trimming and reading typed text."""

from pyspark.sql import functions as F

from paylens.functions.numbers import number_text
from paylens.functions.text import strip


def test_text_loses_white_space_of_every_kind(spark):
    characters = spark.createDataFrame([(chr(i),) for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000], "c string")
    by_pattern = F.regexp_replace(F.concat("c", F.lit(" a b\n"), "c"), r"(?U)^\s+|\s+$", "")
    assert characters.where(strip(F.concat("c", F.lit(" a b\n"), "c")) != by_pattern).isEmpty()
    assert characters.where(strip("c") == "").count() == 25


def test_numbers_lose_their_spaces(spark):
    typed = spark.createDataFrame([("1 234 567,5",), (None,)], "t string")
    assert [r[0] for r in typed.select(number_text("t")).collect()] == ["1234567.5", None]
