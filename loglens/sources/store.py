"""A log store on plain Parquet with all-or-nothing commits.

Layout under ``root``::

    logs/day=YYYY-MM-DD/commit=C/part-*.parquet    stored log rows
    rollup/commit=C/part-*.parquet                 per-batch minute counts
    receipts/ rejections/ quarantine/ commit=C/    ingest reports
    _commits/C.json                                commit markers

Each log is stored once; ingested rows also name the request they came with.

``C`` numbers an attempt to write: each attempt has folders of its own and
writes its marker last. Readers fold the markers once per query and name only
the folders that hold live rows to Spark: a batch whose writes were cut short
is invisible, folders that were replaced or have expired cost a query nothing,
and a finished batch is known by its name and not run again.

Retention never rewrites rows in place. A retention commit moves the
*horizon*, a key (timestamp, id) in oldest-first order: readers keep only
rows after it, which reaches Parquet as a timestamp predicate and prunes
whole days. ``compact`` copies the one day that the horizon cuts through, and
``merge_small_files`` the days that lie in many small files. A copy names what
it replaces and the commit that it was taken at: retention that ran meanwhile
still applies to it, and of two copies of the same rows the first one counts.

Folders that no reader needs any more are deleted only by the ``LogStore``
object that wrote them; ``compact`` returns the others for their owner.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens import schema
from loglens.functions.time import epoch_micros, from_epoch_micros
from loglens.session import prepare_session

_MAX_ID = 2**63 - 1

_MARKING = threading.Lock()

# Files that a merge writes are about this large.
MERGED_FILE_BYTES = 128 * 1024 * 1024

# A snapshot of the folded commit markers is written every this many commits.
SNAPSHOT_EVERY = 64


class _Files:
    """Small file operations through Hadoop's FileSystem, so the store works
    on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(self._conf)

    def path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, rel)

    def exists(self, rel: str) -> bool:
        return bool(self._fs.exists(self.path(rel)))

    def create_text(self, rel: str, text: str) -> bool:
        """Write a file that must be new; False if it is already there."""
        path = self.path(rel)
        scheme = self._fs.getUri().getScheme()
        # HDFS shows files while they are written and refuses to rename onto one.
        # Object stores show finished files only, but rename onto others.
        tmp = self.path(f"{rel}.{uuid.uuid4().hex}") if scheme in ("file", "hdfs", "viewfs") else path
        try:
            out = self._fs.create(tmp, False)
            out.write(bytearray(text.encode("utf-8")))
            out.close()
            if tmp is path:
                return True
            if scheme == "file":
                link, written = (self._jvm.java.io.File(p.toUri().getPath()).toPath() for p in (path, tmp))
                self._jvm.java.nio.file.Files.createLink(link, written)
                return True
            return bool(self._fs.rename(tmp, path))
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName() or (tmp is path and self.exists(rel)):
                return False
            raise
        finally:
            if tmp is not path:
                self._fs.delete(tmp, False)

    def read_text(self, rel: str) -> str:
        stream = self._fs.open(self.path(rel))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def list_names(self, rel: str) -> list[str]:
        if not self.exists(rel):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(rel))]

    def list_folders(self, pattern: str) -> list[str]:
        """Folders below the root that fit a glob pattern, by one listing."""
        depth = pattern.count("/") + 1
        found = self._fs.globStatus(self.path(pattern)) or ()
        return ["/".join(status.getPath().toString().split("/")[-depth:]) for status in found]

    def list_sizes(self, rel: str) -> list[int]:
        """Bytes of each data file in a folder."""
        return [s.getLen() for s in self._fs.listStatus(self.path(rel)) if s.getPath().getName().startswith("part-")]

    def delete(self, rel: str) -> None:
        self._fs.delete(self.path(rel), True)


@dataclass
class StoreState:
    """The store as of its latest commit. Writes are known by the number of
    their folder, which each attempt draws anew."""
    latest: int = -1
    max_id: int = 0
    commits: int = 0
    writes: dict[int, int] = field(default_factory=dict)          # committed write -> its commit
    batches: dict[str, int] = field(default_factory=dict)         # finished batch -> its write
    counted: list[int] = field(default_factory=list)              # writes whose minute counts hold
    replaced: dict[str, list[int]] = field(default_factory=dict)  # day -> writes copied into later ones
    horizons: list[list[int]] = field(default_factory=list)       # commit, timestamp micros, id
    base_logs: str | None = None     # attached read-only log table
    base_counts: str | None = None   # attached read-only minute counts
    base_commit: int = 0

    def horizon_of(self, commit: int) -> tuple[int, int] | None:
        """The last key that retention after ``commit`` removed, if any."""
        return max(((ts, i) for c, ts, i in self.horizons if c > commit), default=None)


#: Where an ingested row came from: its request, its place there, and the write that took it in.
ARRIVAL = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("index", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("taken_in", T.LongType())])
LOG_PARTITIONED = T.StructType(
    schema.LOGS.fields + ARRIVAL.fields + [T.StructField("day", T.StringType()), T.StructField("commit", T.LongType())])
ROLLUP_PARTITIONED = T.StructType(
    list(schema.MINUTE_COUNTS.fields) + [T.StructField("commit", T.LongType())])


class LogStore:
    """Stored logs and minute counts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = root.rstrip("/")
        self.files = _Files(spark, self.root)
        self._own_writes: set[int] = set()

    def _new_write(self) -> int:
        """A folder number of its own for each attempt to write."""
        write = uuid.uuid4().int >> 66
        self._own_writes.add(write)
        return write

    # ------------------------------------------------------------ state
    def state(self) -> StoreState:
        """Fold the commit markers, starting from the latest state snapshot
        so that a long-lived store does not reread every marker."""
        st = StoreState()
        snaps = sorted(n for n in self.files.list_names("_snapshots") if n.endswith(".json"))
        if snaps:
            saved = json.loads(self.files.read_text(f"_snapshots/{snaps[-1]}"))
            st = StoreState(**saved | {"writes": {int(k): v for k, v in saved["writes"].items()}})
        for name in sorted(self.files.list_names("_commits")):
            if name.endswith(".json") and int(name[:-5]) > st.latest:
                self._fold(st, int(name[:-5]), json.loads(self.files.read_text(f"_commits/{name}")))
        return st

    @staticmethod
    def _fold(st: StoreState, commit: int, marker: dict) -> None:
        st.latest, st.commits = commit, st.commits + 1
        replaced = marker.get("replaced") or {}
        if (not set(marker.get("merged", ())) <= set(st.counted)
                or any(set(writes) & set(st.replaced.get(day, ())) for day, writes in replaced.items())
                or (marker.get("copies_base") and st.base_logs is None)):
            return  # a copy of something that another copy has replaced meanwhile
        st.max_id = max(st.max_id, marker.get("max_id") or 0)
        if "write" in marker:
            st.writes[marker["write"]] = marker.get("as_of", commit)
        if marker.get("batch") is not None:
            st.batches[marker["batch"]] = marker["write"]
        if "merged" in marker:
            st.counted = [w for w in st.counted if w not in set(marker["merged"])]
            st.base_counts = None
        if marker.get("counts"):
            st.counted.append(marker["write"])
        for day, writes in replaced.items():
            st.replaced[day] = st.replaced.get(day, []) + writes
        if "base_logs" in marker:
            st.base_logs, st.base_commit = marker["base_logs"], commit
        if "base_counts" in marker:
            st.base_counts = marker["base_counts"]
        if "horizon" in marker:
            ts, log_id = marker["horizon"]
            # A later horizon that reaches as far makes an earlier one needless.
            st.horizons = [h for h in st.horizons if (h[1], h[2]) > (ts, log_id)] + [[commit, ts, log_id]]

    def _mark(self, refuse: Callable[[StoreState], bool] | None = None, **info) -> int | None:
        """Commit: everything that ``info`` names becomes visible at once.

        ``refuse`` judges the state that the commit would follow; if it is
        true, nothing is committed and the result is None. The marker's number
        is the next one, and only one commit can create it: where another was
        faster, the state is read and judged again.
        """
        with _MARKING:
            while True:
                st = self.state()
                if refuse and refuse(st):
                    return None
                commit = st.latest + 1
                if self.files.create_text(f"_commits/{commit:020d}.json", json.dumps(info)):
                    break
            if commit > 0 and commit % SNAPSHOT_EVERY == 0:
                st = self.state()
                self.files.create_text(f"_snapshots/{st.latest:020d}.json", json.dumps(asdict(st)))
        return commit

    # ------------------------------------------------------------ reads
    def _read(self, rel: str, struct: T.StructType, folders: list[str]) -> DataFrame:
        """The named folders of one of the store's tables."""
        return self.spark.read.schema(struct).option("basePath", f"{self.root}/{rel}") \
            .parquet(*[f"{self.root}/{rel}/{folder}" for folder in folders])

    def _read_writes(self, rel: str, struct: T.StructType, writes: Collection[int]) -> DataFrame | None:
        """What these writes hold of a table without days; None if that is nothing."""
        found = {f"commit={write}" for write in writes} & set(self.files.list_names(rel))
        return self._read(rel, struct, sorted(found)) if found else None

    @staticmethod
    def _after(key: tuple[int, int] | None) -> Column:
        """Rows after ``key`` in oldest-first order; the timestamp bound reaches Parquet."""
        if key is None:
            return F.lit(True)
        ts = F.lit(from_epoch_micros(key[0]))
        return (F.col("timestamp") >= ts) & ((F.col("timestamp") > ts) | (F.col("id") > F.lit(key[1])))

    def _stored(self, st: StoreState, only: dict[str, list[int]] | None = None) -> DataFrame | None:
        """Rows of committed writes that no later retention removed, with their folders.

        With ``only``, just those of the writes that it names for each day.
        Retention cuts through one day: earlier ones are not read, and later
        ones need no filter.
        """
        by_cut: dict[tuple[int, int] | None, list[str]] = {}
        for day, write in self._live_folders(st):
            if only is None or write in only.get(day, ()):
                key = st.horizon_of(st.writes[write])
                by_cut.setdefault(key if key and day == _day_of(key) else None, []).append(f"day={day}/commit={write}")
        parts = [self._read("logs", LOG_PARTITIONED, folders).where(self._after(key)) for key, folders in by_cut.items()]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def logs(self, state: StoreState | None = None, since: dt.datetime | None = None,
             until: dt.datetime | None = None) -> DataFrame:
        """Committed log rows after the retention horizon.

        ``since``/``until`` (optional, half-open) also prune the store's day
        folders, which a timestamp predicate alone cannot do.
        """
        from loglens.sources.tables import read_logs

        st = state or self.state()
        parts = []
        if st.base_logs:
            parts.append(read_logs(self.spark, st.base_logs).where(self._after(st.horizon_of(st.base_commit))))
        df = self._stored(st)
        if df is not None:
            if since is not None:
                df = df.where(F.col("day") >= F.lit(since.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")))
            if until is not None:
                df = df.where(F.col("day") <= F.lit(until.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")))
            parts.append(df.select(*schema.LOG_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], schema.LOGS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if since is not None:
            out = out.where(F.col("timestamp") >= F.lit(since))
        if until is not None:
            out = out.where(F.col("timestamp") < F.lit(until))
        return out

    def minute_counts(self, state: StoreState | None = None) -> DataFrame:
        """Committed per-batch minute counts (retention never touches them)."""
        from loglens.sources.tables import read_minute_counts

        st = state or self.state()
        parts = []
        if st.base_counts:
            parts.append(read_minute_counts(self.spark, st.base_counts))
        df = self._read_writes("rollup", ROLLUP_PARTITIONED, st.counted)
        if df is not None:
            parts.append(df.select(*schema.MINUTE_COUNTS.names))
        if not parts:
            return self.spark.createDataFrame([], schema.MINUTE_COUNTS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self, name: str, struct: T.StructType, state: StoreState | None = None,
               batch: str | None = None) -> DataFrame:
        """A committed ingest report (receipts, rejections or quarantine), optionally of one batch."""
        st = state or self.state()
        full = T.StructType(list(struct.fields) + [T.StructField("commit", T.LongType())])
        df = self._read_writes(name, full, st.writes if batch is None else [st.batches[batch]])
        return self.spark.createDataFrame([], struct) if df is None else df.select(*struct.names)

    def accepted(self, batch: str | None = None) -> DataFrame:
        """Stored rows that were ingested, with the request they came with, optionally of one batch.

        They are the log rows themselves: what retention removes is gone here too.
        """
        st = self.state()
        df = self._stored(st)
        if df is None:
            return self.spark.createDataFrame([], T.StructType(ARRIVAL.fields + schema.LOGS.fields))
        came = F.col("taken_in").isNotNull() if batch is None else F.col("taken_in") == st.batches[batch]
        return df.where(came).select(*ARRIVAL.names, *schema.LOG_COLUMNS)

    # ------------------------------------------------------------ writes
    def _write(self, df: DataFrame, rel: str, write: int, by_day: bool = False,
               cluster: bool = False, slices: dict[str, int] | None = None) -> None:
        out = df.withColumn("commit", F.lit(write).cast("long"))
        parts = ["commit"]
        if by_day:
            out = out.withColumn("day", F.date_format(F.col("timestamp"), "yyyy-MM-dd"))
            parts = ["day", "commit"]
            if slices:
                # One file per slice of a day's time.
                count = F.create_map(*[F.lit(x) for pair in slices.items() for x in pair])[F.col("day")]
                second = F.pmod(F.unix_seconds("timestamp"), F.lit(86_400))
                out = out.repartition("day", F.floor(second * count / 86_400))
            elif cluster:
                # Unordered input: give each task a slice of time, so a day
                # is written by few tasks instead of every task.
                out = out.repartitionByRange("timestamp", "id")
            # Rows land sorted by time, so Parquet row-group statistics
            # prune the time predicates of searches and retention.
            out = out.sortWithinPartitions("day", "timestamp", "id")
        out.write.mode("append").partitionBy(*parts).parquet(f"{self.root}/{rel}")

    def attach(self, logs_path: str | None = None, counts_path: str | None = None) -> int:
        """Adopt existing tables as the store's starting state without
        copying them. They are only read, never changed: retention hides
        their expired rows and ``compact`` copies their survivors out."""
        from loglens.sources.tables import read_logs

        max_id = 0
        if logs_path:
            max_id = read_logs(self.spark, logs_path).agg(F.max("id")).first()[0] or 0
        return self._mark(kind="attach", max_id=int(max_id), base_logs=logs_path, base_counts=counts_path)

    def import_tables(self, logs: DataFrame | None = None, minute_counts: DataFrame | None = None) -> int:
        """Load existing tables as one commit; returns its number."""
        write, max_id = self._new_write(), 0
        if logs is not None:
            logs = logs.select(*schema.LOG_COLUMNS)
            self._write(logs, "logs", write, by_day=True, cluster=True)
            max_id = logs.agg(F.max("id")).first()[0] or 0
        if minute_counts is not None:
            self._write(minute_counts.select(*schema.MINUTE_COUNTS.names), "rollup", write)
        return self._mark(kind="import", write=write, counts=minute_counts is not None, max_id=int(max_id))

    def is_committed(self, batch: str) -> bool:
        """Whether the batch of this name has been ingested."""
        return batch in self.state().batches

    def commit_batch(self, batch: str | None, logs: DataFrame, minute_counts: DataFrame, base_id: int,
                     max_id: int, reports: dict[str, DataFrame] | None = None) -> int | None:
        """Write one ingest batch and its counts as one commit.

        Ids were given above ``base_id``. Retention and merges may commit
        meanwhile. If another ingest has, ids would repeat, and if the batch
        of this name has, its rows would: then nothing is committed and the
        result is None.
        """
        write = self._new_write()
        logs = logs.withColumn("taken_in", F.lit(write).cast("long")).select(*schema.LOG_COLUMNS, *ARRIVAL.names)
        work = [(df, name, write) for name, df in (reports or {}).items()]
        work += [(minute_counts.select(*schema.MINUTE_COUNTS.names), "rollup", write), (logs, "logs", write, True)]
        with ThreadPoolExecutor(len(work)) as pool:
            list(pool.map(lambda args: self._write(*args), work))
        taken = lambda st: st.max_id != base_id or (batch is not None and batch in st.batches)
        return self._mark(refuse=taken, kind="ingest", write=write, batch=batch, counts=True, max_id=int(max_id))

    def advance_horizon(self, ts: dt.datetime, log_id: int, seen: StoreState | None = None) -> int | None:
        """Commit a retention horizon: rows at or before (ts, id) in
        oldest-first order disappear, if they were committed before.

        With ``seen``, nothing happens and the result is None if rows were
        written after that state.
        """
        more = lambda st: seen is not None and st.writes.keys() != seen.writes.keys()
        return self._mark(refuse=more, kind="retention", horizon=[epoch_micros(ts), int(log_id)])

    def expire_before(self, cutoff: dt.datetime, seen: StoreState | None = None) -> int | None:
        """Retention: every row with timestamp < cutoff that is stored now goes."""
        return self.advance_horizon(cutoff - dt.timedelta(microseconds=1), _MAX_ID, seen)

    def merge_rollup(self) -> int:
        """Fold every committed batch of minute counts into one row per key."""
        from loglens.operators.rollup import merge_minute_rollup

        return self._replace_counts(lambda st: merge_minute_rollup(self.minute_counts(st)))

    def repair_rollup(self, complete_from: dt.datetime) -> int:
        """Count the logs anew from ``complete_from`` on, where none have
        expired, and keep the stored counts of the minutes before."""
        from loglens.operators.rollup import repair_minute_rollup

        return self._replace_counts(lambda st: repair_minute_rollup(
            self.logs(st, since=complete_from), self.minute_counts(st), complete_from))

    def _replace_counts(self, counts_of: Callable[[StoreState], DataFrame]) -> int:
        """Commit new counts in place of those that they were made from.

        Counts committed meanwhile still add up. If some were replaced
        meanwhile, the new ones are made again from what holds now.
        """
        while True:
            st, write = self.state(), self._new_write()
            counts = counts_of(st).withColumn("batch_id", F.lit(write).cast("long"))
            self._write(counts.select(*schema.MINUTE_COUNTS.names), "rollup", write)
            replaced = lambda now: not set(st.counted) <= set(now.counted) or st.base_counts != now.base_counts
            commit = self._mark(refuse=replaced, kind="merge", write=write, counts=True, merged=st.counted)
            if commit is not None:
                return commit

    def _folders(self, st: StoreState) -> list[tuple[str, int]]:
        """Day and write of every committed folder of log rows."""
        names = [folder.split("/") for folder in self.files.list_folders("logs/day=*/commit=*")]
        found = [(day.removeprefix("day="), int(commit.removeprefix("commit="))) for _, day, commit in names]
        return [(day, write) for day, write in found if write in st.writes]

    def _live_folders(self, st: StoreState) -> list[tuple[str, int]]:
        """Those that no copy has replaced and that do not lie wholly before a later retention."""
        replaced = {(day, write) for day, writes in st.replaced.items() for write in writes}
        expired = lambda day, key: key is not None and day < _day_of(key)
        return [(day, write) for day, write in self._folders(st)
                if (day, write) not in replaced and not expired(day, st.horizon_of(st.writes[write]))]

    def _copy_days(self, st: StoreState, due: dict[str, list[int]], slices: dict[str, int] | None = None,
                   keep: Column | None = None) -> None:
        """Commit one copy of the rows that the writes in ``due`` hold for
        each day, or of those to ``keep``, in their place."""
        write = self._new_write()
        rows = self._stored(st, due)
        rows = rows if keep is None else rows.where(keep)
        self._write(rows.select(*schema.LOG_COLUMNS, *ARRIVAL.names), "logs", write, by_day=True, slices=slices)
        self._mark(kind="compact", write=write, replaced=due, as_of=st.latest)

    def erase(self, gone: Column) -> list[str]:
        """Write the files that hold rows with ``gone`` anew without them, and delete the old ones.

        The minute counts stay. Like ``compact``, it deletes only folders that
        this object wrote and returns the others, which still hold the rows:
        their owner has to delete them. An attached table is only read; its
        other rows are copied into the store first. Rows stored meanwhile stay.
        """
        st, keep = self.state(), ~F.coalesce(gone, F.lit(False))
        if st.base_logs:
            from loglens.sources.tables import read_logs

            write = self._new_write()
            left = read_logs(self.spark, st.base_logs).where(self._after(st.horizon_of(st.base_commit))).where(keep)
            self._write(left, "logs", write, by_day=True, cluster=True)
            self._mark(kind="compact", write=write, base_logs=None, copies_base=True, as_of=st.latest)
            st = self.state()
        found, due = self._stored(st), {}
        if found is not None:  # one row for each folder with such rows
            for row in found.where(~keep).select("day", "commit").distinct().collect():
                due.setdefault(row["day"], []).append(row["commit"])
        if due:
            self._copy_days(st, due, keep=keep)
        return self.compact()

    def merge_small_files(self, file_bytes: int = MERGED_FILE_BYTES) -> None:
        """Write each day that lies in more files than its size needs anew,
        in files of about ``file_bytes``. No row changes, and a second run
        finds nothing to do. The old files stay for queries that still read
        them; the next ``compact`` takes care of them."""
        st = self.state()
        writes: dict[str, list[int]] = {}
        sizes: dict[str, list[int]] = {}
        for day, write in self._live_folders(st):
            writes.setdefault(day, []).append(write)
            sizes.setdefault(day, []).extend(self.files.list_sizes(f"logs/day={day}/commit={write}"))
        slices = {day: 1 + sum(files) // file_bytes for day, files in sizes.items()}
        due = {day: found for day, found in writes.items() if len(sizes[day]) > slices[day]}
        if due:
            self._copy_days(st, due, slices)

    def compact(self) -> list[str]:
        """Copy the days that retention cuts through without the expired
        rows, and delete folders that hold nothing readable. Rows committed
        after the retention stay as they are.

        Only folders that this object wrote are deleted. The result lists
        the others, for whoever owns the store's files.
        """
        from loglens.sources.tables import read_logs

        st = self.state()
        if st.base_logs and (key := st.horizon_of(st.base_commit)):
            # Copy the attached table's surviving rows into the store once,
            # then stop reading it.
            write = self._new_write()
            self._write(read_logs(self.spark, st.base_logs).where(self._after(key)), "logs", write, by_day=True, cluster=True)
            self._mark(kind="compact", write=write, base_logs=None, copies_base=True, as_of=st.latest)
            st = self.state()
        cut: dict[str, list[int]] = {}
        for day, write in self._live_folders(st):
            key = st.horizon_of(st.writes[write])
            if key and day == _day_of(key):
                cut.setdefault(day, []).append(write)
        if cut:
            self._copy_days(st, cut)
            st = self.state()
        left, live = [], set(self._live_folders(st))
        for day, write in self._folders(st):
            if (day, write) not in live:
                folder = f"logs/day={day}/commit={write}"
                if write in self._own_writes:
                    self.files.delete(folder)
                else:
                    left.append(f"{self.root}/{folder}")
        return left


def _day_of(key: tuple[int, int]) -> str:
    return from_epoch_micros(key[0]).strftime("%Y-%m-%d")


def attached_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> LogStore:
    """A log store (``store_dir`` or a fresh folder under the checkpoint
    root) that starts from ``tables_dir``'s log_records and minute_counts
    without copying them."""
    from loglens.session import new_work_dir

    store = LogStore(spark, store_dir or new_work_dir(spark, "store"))
    if store.state().latest < 0:
        base = tables_dir.rstrip("/")
        store.attach(f"{base}/log_records.parquet", f"{base}/minute_counts.parquet")
    return store
