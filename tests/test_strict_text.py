"""Object names, times and JSON bodies must match to their last character."""

from pyspark.sql import functions as F

from vidpulse.functions.json_values import parse_object
from vidpulse.functions.times import parse_iso_utc


def test_only_a_lone_object_is_parsed(spark):
    good = ['{"a":1}', ' {"a":1}\n', "{}"]
    bad = ['{"a":1} trailing', '{"a":1}}', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1},null', '{"a":', "[1]", ""]
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string")
    parsed = rows.select("text", parse_object(F.col("text")).isNotNull().alias("is_object")).collect()
    assert {row.text for row in parsed if row.is_object} == set(good)


def test_time_with_a_line_end_is_null(spark):
    rows = spark.createDataFrame([("2026-01-02T03:04:05Z",), ("2026-01-02T03:04:05Z\n",)], "text string")
    assert [row[0] is None for row in rows.select(parse_iso_utc(F.col("text"))).collect()] == [False, True]
