"""Atomic overwrites of period partitions in file-based tables, with support for concurrent writers.

Each write goes to a new ``version=...`` folder under the table. Once it completes, a small numbered commit file maps
each period to its current folder. Readers follow the latest commit, so partial writes are never visible, other
periods' files are untouched, and no data is renamed, which would require a copy on an object store.

Writers use optimistic concurrency control. If a commit number is already taken, the writer rebases its periods onto
that commit and retries with the next number. Only writes to the same period conflict, and the later commit fails.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from townledger.errors import ConfigurationError, CommitConflictError, MissingTableError
from townledger.execution import run_concurrently
from townledger.filesystem import FileSystem

# Sentinel period for unpartitioned tables.
_WHOLE_TABLE = ""


def utc_timestamp(ago: timedelta = timedelta()) -> str:
    """Return the current UTC time minus ``ago`` as a string that sorts chronologically."""
    return f"{datetime.now(UTC) - ago:%Y%m%dT%H%M%S.%f}"


class CommitLog:
    """Log of numbered JSON files under ``<root>/_commits``, each containing a full snapshot of the state."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = FileSystem(spark, root)
        self.root = root

    def path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}.json"

    def read(self, number: int) -> dict:
        return (
            json.loads(self.files.read_text(self.path(number)))
            if number
            else {"number": 0}
        )

    def latest(self) -> dict:
        """Find the latest commit by exponential search, which relies on commit numbers having no gaps."""
        number, stride = 0, 1
        while stride:
            if self.files.exists(self.path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self.read(number)

    def append(self, build_updates: Callable[[dict], dict]) -> dict:
        """Merge ``build_updates(latest)`` into the latest state and commit, retrying if another writer commits first."""
        while True:
            latest = self.latest()
            commit = (
                latest
                | build_updates(latest)
                | {"number": latest["number"] + 1, "committed_at": utc_timestamp()}
            )
            if self.files.write_once(self.path(commit["number"]), json.dumps(commit)):
                return commit


def read_latest_commit(spark: SparkSession, table: str) -> dict:
    """Return a table's latest commit, including ``folders`` by period, ``schema`` and writer metadata (``note``)."""
    return {"schema": None, "folders": {}, "note": {}} | CommitLog(
        spark, table
    ).latest()


def get_segments(commit: Mapping, period: str) -> list[str | None]:
    """Return the folder from a period's last overwrite, followed by any folders appended since."""
    return [
        commit.get("folders", {}).get(period),
        *commit.get("extensions", {}).get(period, []),
    ]


def collect_periods(rows: DataFrame, column: Column | str = "period") -> list[str]:
    """Collect the distinct non-null periods in ``rows``, in ascending order."""
    return sorted(
        period for (period,) in rows.select(column).dropna().distinct().collect()
    )


def generate_version_name(fs: FileSystem, table: str) -> str:
    """Return a new version folder name under ``table`` that encodes the write's start time."""
    return fs.claim(f"{table}/version={utc_timestamp()}").rpartition("/")[2]


def list_written_folders(fs: FileSystem, table: str, version: str) -> dict[str, str]:
    """Map each period in a completed write to its folder."""
    names = fs.names(f"{table}/{version}")
    if any(name.startswith("part-") for name in names):
        return {_WHOLE_TABLE: version}
    return {
        unquote(name.partition("=")[2]): f"{version}/{name}"
        for name in names
        if "=" in name
    }


@contextmanager
def new_version(
    rows: DataFrame,
    table: str,
    periods: Iterable[str] | None = None,
    since: Mapping | None = None,
    note: Mapping | None = None,
    extend: Collection[str] = (),
) -> Iterator[str]:
    """Yield the output folder for ``rows`` and commit it if the ``with`` block succeeds.

    A partitioned write must specify the ``periods`` it overwrites, which are values of its first partition column.
    Each is fully overwritten, so a period with no new rows becomes empty. Periods also listed in ``extend`` are
    appended to instead and keep their existing files. An unpartitioned write overwrites the whole table.

    The commit fails if a concurrent writer has modified any of the periods. A job that derives ``rows`` from the
    table itself should call ``read_latest_commit`` before reading and pass the result as ``since``. ``note`` is
    metadata committed atomically with the rows.
    """
    log = CommitLog(rows.sparkSession, table)
    base_commit = since or log.latest()
    version = generate_version_name(log.files, table)
    try:
        yield f"{table}/{version}"
    except Exception:
        log.files.discard(f"{table}/{version}")
        raise

    written = list_written_folders(log.files, table, version)
    if periods is None and written.keys() - {_WHOLE_TABLE}:
        raise ConfigurationError(
            f"a partitioned write to {table} must name the periods that it replaces"
        )
    new_folders = (
        {_WHOLE_TABLE: version} if periods is None else dict.fromkeys(periods) | written
    )

    def build_updates(latest: dict) -> dict:
        if conflicts := [
            period
            for period in new_folders
            if get_segments(latest, period) != get_segments(base_commit, period)
        ]:
            raise CommitConflictError(
                f"another job has replaced {', '.join(conflicts) or 'the rows'} of {table}; run again"
            )
        if version < f"version={latest.get('horizon', '')}":
            raise CommitConflictError(
                f"{table}/{version} was expired before it was finished; run again"
            )

        manifest = (
            {}
            if _WHOLE_TABLE in new_folders
            else {p: get_segments(latest, p) for p in latest.get("folders", {})}
        )
        for period, folder in new_folders.items():
            retained_segments = manifest.get(period, []) if period in extend else []
            manifest[period] = [
                segment for segment in (*retained_segments, folder) if segment
            ] or [None]
        # Store the schema so that empty tables are readable and periods are never inferred as numeric.
        return {
            "schema": rows.schema.jsonValue(),
            "note": latest.get("note", {}) if note is None else note,
            "folders": {period: base for period, (base, *_) in manifest.items()},
            "extensions": {
                period: appended
                for period, (_, *appended) in manifest.items()
                if appended
            },
        }

    log.append(build_updates)


def replace_periods(
    tables: Mapping[str, DataFrame],
    warehouse: str,
    periods: list[str],
    by: str = "period",
) -> dict[str, dict]:
    """Overwrite ``periods`` in several Parquet tables concurrently. ``tables`` is keyed by warehouse-relative path.

    Return the ``schema`` and ``folders`` written for each table. Another writer may supersede them immediately.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str, rows: DataFrame) -> dict:
        with new_version(rows, f"{warehouse}/{name}", periods) as folder:
            rows.write.partitionBy(by).parquet(folder)
        written = list_written_folders(
            FileSystem(spark, warehouse), *folder.rsplit("/", 1)
        )
        return {
            "schema": rows.schema.jsonValue(),
            "folders": dict.fromkeys(periods) | written,
        }

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(write_table, *table) for table in tables.items())
            ),
        )
    )


def list_committed_periods(spark: SparkSession, table: str) -> list[str]:
    """Return all committed periods, including empty ones, in ascending order."""
    return sorted(read_latest_commit(spark, table)["folders"])


def read_folders(
    spark: SparkSession,
    table: str,
    folders: Iterable[str | None],
    schema: StructType | str,
    **options: str | bool,
) -> DataFrame:
    """Read the given folders of a table. A ``None`` entry represents an empty period."""
    paths = [f"{table}/{folder}" for folder in folders if folder]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.format("parquet")
        .schema(schema)
        .load(paths, basePath=table, **options)
        .select(schema.names)
    )


def read_current(
    spark: SparkSession,
    table: str,
    periods: Sequence[str] | None = None,
    empty_schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read the latest committed snapshot of ``periods`` (all by default). Later commits do not affect the DataFrame.

    A missing table or period raises ``MissingTableError``, or is treated as empty if ``empty_schema`` is given.
    ``options`` are passed to ``DataFrameReader.load``, e.g. a ``format`` other than Parquet.
    """
    latest = read_latest_commit(spark, table)
    periods = list(latest["folders"]) if periods is None else periods
    missing = [period for period in periods if period not in latest["folders"]]
    if empty_schema is None and (missing or latest["schema"] is None):
        raise MissingTableError(
            f"{table} has not been built"
            + (f" for {', '.join(missing)}" if missing else "")
        )

    schema = StructType.fromJson(latest["schema"]) if latest["schema"] else empty_schema
    folders = [folder for period in periods for folder in get_segments(latest, period)]
    return read_folders(spark, table, folders, schema, **options)


def read_as_of(spark: SparkSession, table: str, as_of: str, schema: str) -> DataFrame:
    """Read a Parquet table as of a ``utc_timestamp``, or its oldest retained snapshot if that one has expired."""
    log = CommitLog(spark, table)
    latest = log.latest()
    as_of = max(as_of, latest.get("horizon", ""))
    commit_numbers = range(1, latest["number"] + 1)
    commit = log.read(
        bisect_right(
            commit_numbers, as_of, key=lambda number: log.read(number)["committed_at"]
        )
    )
    folders = [
        folder
        for period in commit.get("folders", {})
        for folder in get_segments(commit, period)
    ]
    return read_folders(spark, table, folders, StructType.fromDDL(schema))


def find_expired_folders(
    fs: FileSystem, table: str, referenced: Collection[str | None], horizon: str
) -> list[str]:
    """Return the paths of version or period folders whose write began before ``horizon``, unless ``referenced``."""
    versions_in_use = {folder.partition("/")[0] for folder in referenced if folder}
    expired = []
    for version in fs.names(table):
        if version.startswith("version=") and version < f"version={horizon}":
            candidates = (
                list_written_folders(fs, table, version).values()
                if version in versions_in_use
                else [version]
            )
            expired += [
                f"{table}/{candidate}"
                for candidate in candidates
                if candidate not in referenced
            ]
    return expired


def expire_versions(
    spark: SparkSession, table: str, horizon: str, pinned: Iterable[str | None] = ()
) -> list[str]:
    """Expire folders not visible in any snapshot since ``horizon`` (a ``utc_timestamp``) and return their paths.

    These are superseded periods and abandoned writes, excluding ``pinned`` folders. Writes that began before the
    horizon can no longer commit, so no future commit can reference an expired folder.
    """
    log = CommitLog(spark, table)
    fence_commit = log.append(
        lambda latest: {"horizon": max(latest.get("horizon", ""), horizon)}
    )
    referenced = set(pinned)
    for commit in map(log.read, reversed(range(fence_commit["number"]))):
        referenced.update(
            *(get_segments(commit, period) for period in commit.get("folders", {}))
        )
        if commit.get("committed_at", "") <= horizon:
            break
    return find_expired_folders(log.files, table, referenced, horizon)
