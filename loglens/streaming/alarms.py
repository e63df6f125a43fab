"""Alarms on bursts of errors while request bodies arrive."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loglens import schema
from loglens.operators.ingest import validated_entries
from loglens.session import prepare_session

ALARMS = "service string, raised_at timestamp, errors bigint, cleared_at timestamp"
_CHANGES = "service string, raised_at bigint, errors bigint, cleared_at bigint"
_STATE = "recent array<bigint>, raised_at bigint, errors bigint, last bigint"


class BurstWatch:
    """One service's errors in order of arrival; times are in milliseconds.

    An alarm rises at the first instant with ``errors`` errors in the last
    ``window`` and clears once no error has followed another for ``quiet``.
    What it remembers is small: fewer than ``errors`` instants, or one alarm.
    """

    def __init__(self, errors: int, window: int, quiet: int, state: tuple | None = None):
        if quiet < window:
            raise ValueError("the quiet time cannot be shorter than the window")
        self.least, self.window, self.quiet = errors, window, quiet
        recent, self.raised_at, self.errors, self.last = state or ([], None, 0, None)
        self.recent = list(recent)

    def state(self) -> tuple:
        return self.recent, self.raised_at, self.errors, self.last

    def clear(self, now: int) -> Iterator[tuple[int, int, int | None]]:
        """Close the alarm if it has been quiet long enough by ``now``."""
        if self.raised_at is not None and self.last + self.quiet <= now:
            yield self.raised_at, self.errors, self.last + self.quiet
            self.raised_at = None

    def see(self, at: int, count: int) -> Iterator[tuple[int, int, int | None]]:
        """Take in all errors of one instant; yields alarms that clear or rise."""
        yield from self.clear(at)
        self.last = at
        if self.raised_at is None:
            self.recent = [t for t in self.recent if t > at - self.window]
            if len(self.recent) + count >= self.least:
                self.raised_at, self.errors, self.recent = at, len(self.recent) + count, []
                yield self.raised_at, self.errors, None
            else:
                self.recent += [at] * count


def _millis(span: dt.timedelta) -> int:
    return span // dt.timedelta(milliseconds=1)


def start_burst_alarms(spark: SparkSession, envelopes_path: str, alarms_path: str, checkpoint_dir: str, errors: int = 5,
                       window: dt.timedelta = dt.timedelta(minutes=10), quiet: dt.timedelta = dt.timedelta(minutes=60),
                       available_now: bool = True, max_files_per_trigger: int = 1):
    """Write alarms to ``alarms_path`` while request bodies arrive under ``envelopes_path``.

    Errors count when their request arrived. Files come in order of arrival
    and no instant is split over two of them. The checkpoint holds what each
    service remembers, and Spark's file sink names the finished micro-batches,
    so a restart neither repeats nor loses an alarm.
    """
    prepare_session(spark)
    settings = errors, _millis(window), _millis(quiet)
    bodies = spark.readStream.schema(schema.ENVELOPES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(envelopes_path)
    # Every body moves the clock; so that no filter moves in front of it, entries are judged after they are unfolded.
    entries = validated_entries(bodies.withWatermark("received_at", "0 seconds"), keep_empty=True)
    found = entries.where(F.when(F.col("level") == "error", F.col("service")).isNotNull()).select(
        "service", "received_at", F.unix_millis("received_at").alias("at"))

    def watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        service = BurstWatch(*settings, state.get if state.exists else None)
        arrived: Counter = Counter()
        for batch in batches:
            arrived.update(batch["at"].value_counts().to_dict())
        changes = [change for at in sorted(arrived) for change in service.see(int(at), int(arrived[at]))]
        clock = state.getCurrentWatermarkMs()
        changes += service.clear(clock)
        if service.raised_at is None and not any(t > clock - settings[1] for t in service.recent):
            state.remove()
        else:
            state.update(service.state())
            wakes = service.last + (settings[2] if service.raised_at is not None else settings[1])
            state.setTimeoutTimestamp(max(wakes - 1, clock + 1))
        if changes:
            yield pd.DataFrame([(key[0], *change) for change in changes], columns=["service", "raised_at", "errors", "cleared_at"]).astype(
                {"raised_at": "Int64", "errors": "Int64", "cleared_at": "Int64"})

    changes = found.groupBy("service").applyInPandasWithState(watch, _CHANGES, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    times = {c: F.timestamp_millis(c) for c in ("raised_at", "cleared_at")}
    writer = changes.withColumns(times).writeStream.format("parquet").option("path", alarms_path).option(
        "checkpointLocation", checkpoint_dir).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alarms(spark: SparkSession, alarms_path: str) -> DataFrame:
    """One row per alarm; ``cleared_at`` is null while it is open."""
    return spark.read.schema(ALARMS).parquet(alarms_path).groupBy("service", "raised_at").agg(
        F.max("errors").alias("errors"), F.max("cleared_at").alias("cleared_at"))
