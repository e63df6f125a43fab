"""The message index against plain Python, and searches that use it."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from loglens import schema
from loglens.operators import analysis
from loglens.plans import analysis as jobs
from loglens.sources.tables import logs_table


def test_index_counts_messages_by_day_and_gram(spark, sf):
    expected = collections.Counter()
    for ts, message in logs_table(spark, sf).select(F.unix_seconds("timestamp"), "message").collect():
        day, low = dt.date(1970, 1, 1) + dt.timedelta(days=ts // 86_400), message.lower()
        expected.update({(day, low[i:i + 3]) for i in range(len(low) - 2)})
    found = {(r["day"], r["gram"]): r["logs"] for r in jobs.build_message_index(spark, sf).collect()}
    assert found == expected


def test_indexed_search_keeps_every_day_with_the_term(spark):
    at = lambda day: dt.datetime(2024, 5, day, 23, 59, tzinfo=dt.timezone.utc)
    texts = {1: "Kettle \U0001F372 BOILED over", 2: "kettle is cold", 3: "ab", 4: "boil", 5: "oil led over"}
    rows = [(day, at(day), "info", "kitchen", text, {}) for day, text in texts.items()]
    index = analysis.build_message_index(spark.createDataFrame(rows, schema.LOGS))
    days = lambda q: sorted(r["day"].day for r in analysis.days_that_may_hold(index, q).collect())
    assert days("boiled") == [1] and days("KETTLE") == [1, 2] and days(" \U0001F372 ") == [1] and days("absent") == []
