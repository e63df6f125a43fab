"""Questions that an operations team asks of stored logs.

Each function takes a log table and aggregates in every task before the
shuffle, so what moves is one row per group, not the logs themselves.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.time import floor_minute, floor_to_width
from loglens.operators.filters import message_contains, time_in
from loglens.schema import bucket_width_ms
from loglens.session import checkpoint_root

PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
GRAM_LENGTH = 3


def utc_day(ts: Column) -> Column:
    return F.to_date(floor_to_width(ts, bucket_width_ms("1d")))


def duration_percentiles_daily(logs: DataFrame, key: str = "duration_ms") -> DataFrame:
    """Per UTC day and service: exact median, 95th and 99th percentile and
    maximum of the attribute ``key``.

    A percentile is the smallest value that occurs and that at least this
    share of the rows do not exceed. Rows whose attribute is absent or not a
    plain decimal number do not count. Equal values are counted before they
    are put in order, so a busy service sorts its distinct values only.
    """
    text = F.try_element_at("attributes", F.lit(key))
    values = logs.where(text.rlike(PLAIN_DECIMAL)).groupBy(
        utc_day(F.col("timestamp")).alias("day"), "service", text.cast("double").alias("value")
    ).agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy("day", "service")
    ranked = values.select(
        "day", "service", "value", F.sum("rows").over(group).alias("logs"),
        F.sum("rows").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"))

    def percentile(percent: int) -> Column:
        reached = F.col("up_to") * 100 >= F.col("logs") * percent
        return F.min(F.when(reached, F.col("value"))).alias(f"p{percent}")

    return ranked.groupBy("day", "service").agg(
        F.max("logs").alias("logs"), percentile(50), percentile(95), percentile(99), F.max("value").alias("max"))


def error_bursts(logs: DataFrame) -> DataFrame:
    """Errors per service and UTC hour beside those of the 24 hours before.

    ``burst`` marks hours with at least five errors and at least three times
    the hourly mean of the day before. In the table's first 24 hours there is
    no full day to compare with: ``previous`` is null and nothing is a burst.
    """
    hour = floor_to_width(F.col("timestamp"), bucket_width_ms("1h"))
    oldest = logs.agg(F.min("timestamp").alias("timestamp")).select(hour).scalar()
    hourly = logs.where(F.col("level") == "error").groupBy("service", hour.alias("start")).agg(
        F.count(F.lit(1)).alias("errors"))
    day_before = Window.partitionBy("service").orderBy(F.unix_seconds("start")).rangeBetween(-86_400, -1)
    has_day = F.col("start") >= oldest + F.expr("INTERVAL 24 HOURS")
    counted = hourly.withColumn("previous", F.coalesce(F.sum("errors").over(day_before), F.lit(0)))
    return counted.select(
        "service", "start", "errors", F.when(has_day, F.col("previous")).alias("previous"),
        (has_day & (F.col("errors") >= 5) & (F.col("errors") * 8 >= F.col("previous"))).alias("burst"))


def find_resent_logs(logs: DataFrame) -> DataFrame:
    """Sets of stored rows that agree in everything but their id.

    Message and attributes are compared by their SHA-256, so that long texts
    are not shuffled. Attributes agree in any order of their keys.
    """
    content = F.to_json(F.struct("message", F.array_sort(F.map_entries("attributes")).alias("attributes")))
    copies = logs.groupBy("timestamp", "level", "service", F.sha2(content, 256).alias("content")).agg(
        F.array_sort(F.collect_list("id")).alias("ids")).where(F.size("ids") > 1)
    return copies.select(F.col("ids")[0].alias("first_id"), F.size("ids").cast("long").alias("copies"),
                         "ids", "timestamp", "level", "service")


def message_patterns(logs: DataFrame) -> DataFrame:
    """Messages grouped by level and by their first line with ``#`` for each number.

    Services are grouped first and counted after, which spreads a pattern
    that fills the log over many tasks.
    """
    pattern = F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")
    per_service = logs.groupBy("level", pattern.alias("pattern"), "service").agg(
        F.count(F.lit(1)).alias("count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return per_service.groupBy("level", "pattern").agg(
        F.sum("count").alias("count"), F.count("service").alias("services"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def services_failing_together(logs: DataFrame) -> DataFrame:
    """Pairs of services that log errors in the same minutes.

    ``lift`` compares the minutes they share with what chance would give;
    above 1 they fail together more often. Minutes are reduced to distinct
    services before they are paired, so the pairs depend on the number of
    services and not on how many errors a minute holds.
    """
    minute = floor_minute(F.col("timestamp")).alias("minute")
    failing = logs.where(F.col("level") == "error").select(minute, "service").distinct()
    a, b = (failing.withColumnRenamed("service", f"service_{side}") for side in "ab")
    together = a.join(b, "minute").where("service_a < service_b").groupBy("service_a", "service_b").agg(
        F.count(F.lit(1)).alias("together"))
    minutes = failing.groupBy("service").agg(F.count(F.lit(1)).alias("minutes"))
    for side in "ab":
        together = together.join(minutes.toDF(f"service_{side}", f"minutes_{side}"), f"service_{side}")
    n = logs.select(minute).distinct().agg(F.count(F.lit(1))).scalar()
    return together.select(
        "service_a", "service_b", "together", "minutes_a", "minutes_b",
        (F.col("together").cast("double") * n / (F.col("minutes_a") * F.col("minutes_b"))).alias("lift"))


def _grams(text: str) -> set[str]:
    return {text[i:i + GRAM_LENGTH] for i in range(len(text) - GRAM_LENGTH + 1)}


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one Arrow batch at a time, which bounds what a task holds."""
    for batch in batches:
        found: dict = defaultdict(Counter)
        for day, text in zip(*(column.to_pylist() for column in batch.columns)):
            found[day].update(_grams(text))
        for day, counts in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([day] * len(counts), pa.date32()), pa.array(counts.keys(), pa.string()),
                 pa.array(counts.values(), pa.int64())], names=["day", "gram", "logs"])


def build_message_index(logs: DataFrame) -> DataFrame:
    """Per UTC day and run of three characters: how many lower-cased messages hold it.

    Messages become counts in Arrow batches, and only the counts are shuffled.
    """
    texts = logs.where("message IS NOT NULL").select(utc_day(F.col("timestamp")), F.lower("message"))
    return texts.mapInArrow(_count_grams, "day date, gram string, logs bigint").groupBy("day", "gram").agg(
        F.sum("logs").alias("logs"))


def message_templates(logs: DataFrame, different: int = 5) -> DataFrame:
    """Messages grouped by level and by their pattern with ``*`` for each variable word.

    A word is variable if at least ``different`` words stand in its place in
    patterns that are otherwise equal. Patterns that agree but for one word
    have the same digest of all others, so they meet in one count, not in pairs.
    """
    patterns = message_patterns(logs).select("level", "pattern", "count").withColumn("words", F.split("pattern", " "))
    # The digest of all words but one: words joined by exclusive or can be taken out again.
    for seed in ("1", "2"):
        patterns = patterns.withColumn(f"hashes{seed}", F.expr(f"transform(words, (word, i) -> xxhash64({seed}, i, word))"))
        patterns = patterns.withColumn(f"all{seed}", F.expr(f"aggregate(hashes{seed}, 0L, (a, b) -> a ^ b)"))
    others = F.expr("transform(words, (word, i) -> struct(hashes1[i] ^ all1 AS a, hashes2[i] ^ all2 AS b))")
    words = patterns.where(F.size("words") > 1).select(
        "level", "pattern", F.size("words").alias("length"), F.posexplode(others).alias("place", "others"))
    around = ["level", "length", "place", "others"]
    variable = words.groupBy(*around).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= different).drop("n")
    places = words.join(variable, around).groupBy("level", "pattern").agg(F.collect_set("place").alias("places"))
    starred = F.transform("words", lambda word, i: F.when(F.array_contains("places", i), F.lit("*")).otherwise(word))
    template = F.when(F.col("places").isNull(), F.col("pattern")).otherwise(F.array_join(starred, " "))
    return patterns.join(places, ["level", "pattern"], "left").groupBy("level", template.alias("template")).agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("patterns"))


def days_that_may_hold(index: DataFrame, text: str) -> DataFrame:
    """Days whose index has every run of ``text``; on others no message holds it.

    ``text`` needs at least three characters. The runs are given to the scan
    as a list, so Parquet skips row groups without them.
    """
    # Spark lower-cases the term too: its mapping differs from Python's for a few characters.
    grams = _grams(index.sparkSession.range(1).select(F.lower(F.lit(text))).first()[0])
    if not grams:
        raise ValueError(f"an indexed search needs at least {GRAM_LENGTH} characters")
    return index.where(F.col("gram").isin(sorted(grams))).groupBy("day").agg(
        F.count(F.lit(1)).alias("found")).where(F.col("found") == len(grams)).select("day")


def search_indexed(logs: DataFrame, index: DataFrame, text: str) -> DataFrame:
    """The logs that ``message_contains`` finds for ``text``, read from days only that the index names.

    The days are few and become time bounds of the scan; if there are none, no
    log is read. Texts under three characters are searched everywhere.
    """
    found = logs.where(message_contains(text))
    if index.sparkSession.range(1).select(F.char_length(F.lower(F.lit(text)))).first()[0] < GRAM_LENGTH:
        return found
    return found.where(on_days([row["day"] for row in days_that_may_hold(index, text).collect()]))


def on_days(days: list[dt.date]) -> Column:
    """Timestamps on the given UTC days, as one range for each run of days."""
    ranges: list[list[dt.datetime]] = []
    for day in sorted(days):
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        if not ranges or ranges[-1][1] != start:
            ranges.append([start, start])
        ranges[-1][1] = start + dt.timedelta(days=1)
    return reduce(or_, (time_in(*bounds) for bounds in ranges), F.lit(False))


def _candidate_days(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``low`` and ``day`` for each text of three characters or more and each day whose index has all its runs."""
    starts = F.sequence(F.lit(1), F.char_length("low") - GRAM_LENGTH + 1)
    grams = texts.where(F.char_length("low") >= GRAM_LENGTH).select(
        "low", F.array_distinct(F.transform(starts, lambda i: F.substring("low", i, F.lit(GRAM_LENGTH)))).alias("grams"))
    asked = grams.select("low", F.size("grams").alias("needed"), F.explode("grams").alias("gram"))
    return asked.join(index.select("day", "gram"), "gram").groupBy("low", "needed", "day").agg(
        F.count(F.lit(1)).alias("n")).where("n = needed").select("low", "day")


def check_searched_texts(requests: DataFrame, logs: DataFrame, index: DataFrame, texts_at_once: int = 500) -> DataFrame:
    """How many logs hold each text that was searched for, and since when.

    The index names the days on which a text can occur. Each day's texts are
    compared with that day's logs, ``texts_at_once`` in one pass; days that no
    text needs are not read, and texts that the index rules out need no log.
    """
    asked = requests.select(F.try_element_at("params", F.lit("q")).alias("text")).where("text is not null").groupBy("text").agg(
        F.count(F.lit(1)).alias("requests")).withColumn("low", F.lower("text"))
    texts = asked.select("low").distinct()
    everywhere = texts.where(F.char_length("low") < GRAM_LENGTH)
    every_day = [] if everywhere.isEmpty() else [row[0] for row in logs.select(utc_day(F.col("timestamp"))).distinct().collect()]
    everywhere = everywhere.select("low", F.explode(F.lit([str(day) for day in every_day]).cast("array<date>")).alias("day"))
    checkpoint_root(logs.sparkSession)
    candidates = _candidate_days(texts, index).union(everywhere).checkpoint()
    part = F.floor(F.row_number().over(Window.partitionBy("day").orderBy("low")) / texts_at_once)
    sought = candidates.select("day", "low", part.alias("part")).groupBy("day", "part").agg(F.collect_list("low").alias("sought"))
    needed = [row["day"] for row in candidates.select("day").distinct().collect()]
    dated = logs.where(on_days(needed)).select(utc_day(F.col("timestamp")).alias("day"), "timestamp", F.lower("message").alias("message"))
    hits = dated.join(sought, "day").select("timestamp", F.explode(F.filter("sought", lambda q: F.contains("message", q))).alias("low"))
    found = hits.groupBy("low").agg(F.count(F.lit(1)).alias("logs"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return asked.join(found, "low", "left").select("text", "requests", F.coalesce("logs", F.lit(0)).alias("logs"), "first_seen", "last_seen")
