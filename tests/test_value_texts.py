"""Number texts and instants at the edges of what requests may hold."""

from pyspark.sql import functions as F

from loglens.functions.json import js_number_text
from loglens.functions.time import parse_instant


def test_numbers_get_their_shortest_text(spark):
    cases = {"1e23": "1e+23", "5e-324": "5e-324", "2e-322": "2e-322", "1e400": "Infinity", "-1e400": "-Infinity", "-0.0": "0", "0.1": "0.1",
             "9007199254740993": "9007199254740992", "123456789012345680": "123456789012345680", "-2.50": "-2.5", "1e21": "1e+21",
             "0.000001": "0.000001", "1e-7": "1e-7", "1.7976931348623157e308": "1.7976931348623157e+308", "99.5": "99.5"}
    rows = spark.createDataFrame([(float(text), expected) for text, expected in cases.items()], "x double, expected string")
    wrong = rows.withColumn("text", js_number_text(F.col("x"))).where("text IS DISTINCT FROM expected").collect()
    assert wrong == []


def test_every_offset_of_a_day_is_read(spark):
    cases = {"2024-02-29T23:30:00+19:00": "2024-02-29 04:30:00", "2024-02-29T23:30:00.5-18:30": "2024-03-01 18:00:00.5",
             "2024-02-29T23:30:00.25Z": "2024-02-29 23:30:00.25", "2024-02-29T00:00:00+00:01": "2024-02-28 23:59:00",
             "2024-02-30T00:00:00Z": None, "2024-02-29T00:00:00+24:00": None, "2024-02-29T00:00:00": None, "2024-02-29T00:00:00Z\n": None, "": None}
    rows = spark.createDataFrame(list(cases.items()), "text string, expected string")
    wrong = rows.withColumn("ts", parse_instant(F.col("text")).cast("string")).where("ts IS DISTINCT FROM expected").collect()
    assert wrong == []
