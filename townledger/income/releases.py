"""Versioned releases of each period's panel, report and site files.

A release starts as a draft, which is written stage by stage and is not visible to readers. A single commit to the
manifest in ``releases/_commits`` then publishes all of its files atomically, so after a failure at any point readers
see either the complete old release or the complete new one. Files are immutable and belong to the periods they were
built for, so publishing a release does not affect other periods.

A release also pins the version of each source table it was built from. Once superseded, the release and its pinned
sources remain readable and can be restored until the release expires. Its inventory records the size and SHA-256
checksum of each of these files, which ``integrity`` uses to detect missing or modified files.
"""

import copy
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, sha2
from pyspark.sql.types import StructType

from townledger.errors import CommitConflictError, MissingTableError
from townledger.filesystem import FileSystem
from townledger.storage import (
    CommitLog,
    expire_versions,
    read_latest_commit,
    generate_version_name,
    read_folders,
    utc_timestamp,
    find_expired_folders,
    list_written_folders,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The tables in a release, mapped to their read/write options.
RELEASE_TABLES = {
    "panel": {"format": "parquet"},
    "panel_csv": {"format": "csv", "multiLine": True, **_CSV_OPTIONS},
    "report": {"format": "parquet"},
    "report_text": {"format": "text"},
    "index": {"format": "json"},
    "documents": {"format": "json"},
    "deliveries": {"format": "parquet"},
    "inventory": {"format": "parquet"},
}

# Only releases built from landed files have a deliveries table, and the inventory is added at publish time.
REQUIRED_TABLES = {*RELEASE_TABLES, "dictionary"} - {"deliveries", "inventory"}

HISTORY_SCHEMA = "period string, release_no int, ano string, released_at string, restores int, is_current boolean"

DEFAULT_RETENTION = timedelta(days=7)

# Captures a data file's folder (relative to the warehouse) and its file name.
_DATA_FILE_PATTERN = r"([^/]+/[^/]+/version=[^/]+(?:/period=[^/]+)?)/([^/]+)$"

_EMPTY_MANIFEST = {"releases": {}, "drafts": {}, "schemas": {}}

_log = logging.getLogger(__name__)


def _open_manifest_log(spark: SparkSession, warehouse: str) -> CommitLog:
    return CommitLog(spark, f"{warehouse}/releases")


def _resolve_table_path(name: str) -> str:
    """Return a table's path relative to the warehouse. Source table names are already paths."""
    return name if "/" in name else f"releases/{name}"


def _read(
    spark: SparkSession,
    warehouse: str,
    name: str,
    entries: Iterable[dict],
    schemas: dict,
) -> DataFrame:
    table = _resolve_table_path(name)
    if table not in schemas:
        raise MissingTableError(f"no release in {warehouse} holds {name}")
    folders = [entry["folders"].get(table) for entry in entries]
    schema = StructType.fromJson(schemas[table])
    return read_folders(
        spark, f"{warehouse}/{table}", folders, schema, **RELEASE_TABLES.get(name, {})
    )


def list_release_folders(
    spark: SparkSession, entries: Iterable[tuple[str, dict]]
) -> DataFrame:
    """Return ``period, release_no, seal, table_name, folder`` for each folder of the given releases or drafts."""
    string = pa.string()
    schema = pa.schema(
        {
            "period": string,
            "release_no": pa.int32(),
            "seal": string,
            "table_name": string,
            "folder": string,
        }
    )
    rows = [
        (
            period,
            entry.get("release_no"),
            entry.get("draft_id"),
            table.removeprefix("releases/"),
            f"{table}/{folder}",
        )
        for period, entry in entries
        for table, folder in entry["folders"].items()
        if folder
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def list_files_with_checksums(
    spark: SparkSession, warehouse: str, folders: Iterable[str], **options: bool
) -> DataFrame:
    """Return ``folder, file_name, n_bytes, sha256`` per file. Executors read contents only if the checksum is used."""
    if paths := [f"{warehouse}/{folder}" for folder in sorted(set(folders))]:
        files_df = spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True, **options
        )
    else:
        files_df = spark.createDataFrame(
            [], "path string, length bigint, content binary"
        ).limit(0)
    return files_df.select(
        regexp_extract("path", _DATA_FILE_PATTERN, 1).alias("folder"),
        regexp_extract("path", _DATA_FILE_PATTERN, 2).alias("file_name"),
        col("length").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


class Catalogue:
    """A point-in-time snapshot of a warehouse's releases. All reads through one catalogue are consistent."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse
        manifest = _EMPTY_MANIFEST | _open_manifest_log(spark, warehouse).latest()
        self.releases: dict[str, list[dict]] = manifest["releases"]
        self.drafts: dict[str, dict] = manifest["drafts"]
        self.schemas: dict[str, dict] = manifest["schemas"]

    @property
    def periods(self) -> list[str]:
        """The periods that have a release, in ascending order."""
        return sorted(self.releases)

    @property
    def restored_periods(self) -> list[str]:
        """The periods whose current release was restored from an earlier one."""
        return [
            period for period in self.periods if "restores" in self.releases[period][-1]
        ]

    def periods_with(self, name: str) -> list[str]:
        """Return the periods whose current release contains the table ``name``."""
        return [
            period
            for period in self.periods
            if _resolve_table_path(name) in self.releases[period][-1]["folders"]
        ]

    def year_of(self, period: str) -> str:
        """Return the employment and population reference year from the draft, else the release, else the period."""
        latest_entry = self.drafts.get(period) or self.releases.get(period, [{}])[-1]
        return latest_entry.get("ano", period[:4])

    def release(self, period: str, release_no: int | None = None) -> dict:
        """Return the manifest entry for a release, defaulting to the current one."""
        for release in reversed(self.releases.get(period, [])):
            if release_no in (None, release["release_no"]):
                return release
        raise MissingTableError(
            f"{period} has no readable release"
            + ("" if release_no is None else f" {release_no}")
        )

    def read(
        self,
        name: str,
        periods: Sequence[str] | None = None,
        release_no: int | None = None,
    ) -> DataFrame:
        """Read one of ``RELEASE_TABLES``, or a source such as ``silver/inss``, as of each period's current release.

        Pass ``release_no`` to read an earlier release. Raises ``MissingTableError`` if it never existed or has expired.
        """
        releases = [
            self.release(period, release_no)
            for period in (self.periods if periods is None else periods)
        ]
        return _read(self.spark, self.warehouse, name, releases, self.schemas)

    def read_all_releases(self, name: str) -> DataFrame:
        """Read a table across all readable releases, including superseded ones."""
        releases = [
            release for history in self.releases.values() for release in history
        ]
        return _read(self.spark, self.warehouse, name, releases, self.schemas)

    def folder(
        self, name: str, period: str, release_no: int | None = None
    ) -> str | None:
        """Return the path to a release's ``name`` files, e.g. for a web server, or ``None`` if there are none."""
        folder = self.release(period, release_no)["folders"].get(
            _resolve_table_path(name)
        )
        return folder and f"{self.warehouse}/{_resolve_table_path(name)}/{folder}"

    def history(self) -> DataFrame:
        """Return one row per readable release."""
        rows = [
            (
                period,
                *map(release.get, ("release_no", "ano", "released_at", "restores")),
                release is releases[-1],
            )
            for period, releases in sorted(self.releases.items())
            for release in releases
        ]
        return self.spark.createDataFrame(rows, HISTORY_SCHEMA)


class Draft:
    """An in-progress, unpublished release of one or more periods."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        entries: dict[str, dict],
        schemas: dict,
    ):
        self.spark = spark
        self.warehouse = warehouse
        self.periods = sorted(entries)
        self.stage: str | None = next(
            (entry["stage"] for entry in entries.values()), None
        )
        self._entries = entries
        self._schemas = schemas
        self._log = _open_manifest_log(spark, warehouse)

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        warehouse: str,
        periods: Sequence[str],
        year: str | None = None,
    ) -> "Draft":
        """Start a draft using employment and population data for ``year``, replacing any draft of these periods."""
        base_entry = {
            "draft_id": uuid.uuid4().hex,
            "begun_at": utc_timestamp(),
            "stage": None,
        }
        entries = {
            period: base_entry | {"ano": year or period[:4], "folders": {}}
            for period in periods
        }
        _open_manifest_log(spark, warehouse).append(
            lambda manifest: {"drafts": manifest.get("drafts", {}) | entries}
        )
        return cls(spark, warehouse, entries, {})

    @classmethod
    def resume(cls, catalogue: Catalogue, period: str) -> "Draft":
        """Load the period's draft from its last checkpoint."""
        entries = {period: copy.deepcopy(catalogue.drafts[period])}
        return cls(
            catalogue.spark, catalogue.warehouse, entries, dict(catalogue.schemas)
        )

    def _add(self, table: str, folders: dict[str, str | None]) -> None:
        for period, entry in self._entries.items():
            entry["folders"][table] = folders.get(period)

    def pin(
        self, sources: Iterable[str], written_commits: Mapping[str, dict] | None = None
    ) -> None:
        """Pin the current version of each source table. Raises ``MissingTableError`` if one is missing a period.

        Tables in ``written_commits`` are pinned to the version this job wrote, even if another job has replaced it.
        """
        for table in sources:
            commit = (written_commits or {}).get(table) or read_latest_commit(
                self.spark, f"{self.warehouse}/{table}"
            )
            if missing := [
                period for period in self.periods if period not in commit["folders"]
            ]:
                raise MissingTableError(
                    f"{self.warehouse}/{table} has not been built for {', '.join(missing)}"
                )
            self._schemas[table] = commit["schema"]
            self._add(table, commit["folders"])

    def write(self, name: str, df: DataFrame) -> None:
        """Write one of ``RELEASE_TABLES``, partitioned by ``period``. Tables may be written concurrently."""
        table = _resolve_table_path(name)
        fs = self._log.files
        version = generate_version_name(fs, f"{self.warehouse}/{table}")
        df.write.partitionBy("period").save(
            f"{self.warehouse}/{table}/{version}", **RELEASE_TABLES[name]
        )
        self._schemas[table] = df.schema.jsonValue()
        self._add(table, list_written_folders(fs, f"{self.warehouse}/{table}", version))

    def write_dictionary(self, text: str) -> None:
        table = _resolve_table_path("dictionary")
        version = generate_version_name(self._log.files, f"{self.warehouse}/{table}")
        self._log.files.write_text(
            f"{self.warehouse}/{table}/{version}/dictionary.md", text
        )
        self._add(table, dict.fromkeys(self.periods, version))

    def read(self, name: str) -> DataFrame:
        """Read a table written to or pinned by this draft."""
        return _read(
            self.spark, self.warehouse, name, self._entries.values(), self._schemas
        )

    def _other_drafts(self, manifest: dict) -> dict[str, dict]:
        for period, entry in self._entries.items():
            if manifest["drafts"].get(period, {}).get("draft_id") != entry["draft_id"]:
                raise CommitConflictError(
                    f"the draft of {period} has expired or was taken over by another job"
                )
        return {
            period: entry
            for period, entry in manifest["drafts"].items()
            if period not in self._entries
        }

    def save(self, stage: str) -> None:
        """Checkpoint the draft after ``stage`` so that another run can resume from it. Readers see no change."""
        checkpoints = {
            period: entry | {"stage": stage} for period, entry in self._entries.items()
        }

        def update_manifest(manifest: dict) -> dict:
            return {
                "drafts": self._other_drafts(manifest) | checkpoints,
                "schemas": self._schemas | manifest.get("schemas", {}),
            }

        self._log.append(update_manifest)
        self.stage = stage
        _log.info("%s: %s", ", ".join(self.periods), stage)

    def _take_inventory(self) -> None:
        for entry in self._entries.values():
            entry["folders"].pop(_resolve_table_path("inventory"), None)
        folders_df = list_release_folders(self.spark, self._entries.items()).drop(
            "release_no"
        )
        files_df = list_files_with_checksums(
            self.spark, self.warehouse, [row.folder for row in folders_df.collect()]
        )
        self.write(
            "inventory", folders_df.join(files_df, "folder").repartition("period")
        )

    def publish(self) -> None:
        """Write the inventory and atomically commit the draft as the current release. Fails if it is incomplete."""
        for period, entry in self._entries.items():
            if missing := sorted(
                name
                for name in REQUIRED_TABLES
                if _resolve_table_path(name) not in entry["folders"]
            ):
                raise MissingTableError(
                    f"the draft of {period} still lacks {', '.join(missing)}"
                )
        self._take_inventory()

        def update_manifest(manifest: dict) -> dict:
            releases = dict(manifest.get("releases", {}))
            schemas = manifest.get("schemas", {}) | self._schemas
            for period, entry in self._entries.items():
                history = releases.get(period, [])
                release = {
                    "release_no": history[-1]["release_no"] + 1 if history else 1,
                    "released_at": utc_timestamp(),
                }
                releases[period] = [
                    *history,
                    release
                    | {key: entry[key] for key in ("draft_id", "ano", "folders")},
                ]
            return {
                "drafts": self._other_drafts(manifest),
                "releases": releases,
                "schemas": schemas,
            }

        releases = self._log.append(update_manifest)["releases"]
        for period in self.periods:
            _log.info("%s: release %d", period, releases[period][-1]["release_no"])


def restore_release(
    spark: SparkSession, warehouse: str, period: str, release_no: int
) -> int:
    """Republish an earlier release of ``period`` under the next release number, and return that number.

    This is a single metadata-only commit: the new release references the old one's files and sources. Any draft of the
    period is discarded, since it may depend on the same bad input. Only an explicit rebuild replaces a restored release.
    """

    def update_manifest(manifest: dict) -> dict:
        history = manifest.get("releases", {}).get(period, [])
        if not (
            matches := [
                release
                for release in history[:-1]
                if release["release_no"] == release_no
            ]
        ):
            raise MissingTableError(
                f"{period} has no readable release {release_no} before its current one"
            )
        overrides = {
            "release_no": history[-1]["release_no"] + 1,
            "released_at": utc_timestamp(),
            "restores": release_no,
        }
        drafts = {
            draft_period: draft
            for draft_period, draft in manifest["drafts"].items()
            if draft_period != period
        }
        return {
            "releases": manifest["releases"]
            | {period: [*history, matches[0] | overrides]},
            "drafts": drafts,
        }

    return _open_manifest_log(spark, warehouse).append(update_manifest)["releases"][
        period
    ][-1]["release_no"]


class ExpiryResult(NamedTuple):
    """Unreferenced folders, split into those ``removed`` and those ``left`` for the warehouse owner to delete."""

    removed: list[str]
    left: list[str]


def _list_versioned_tables(fs: FileSystem, warehouse: str) -> Iterator[str]:
    """Yield the versioned tables in each warehouse layer, or directly under a stream's folder."""
    for layer in set(fs.names(warehouse)) - {"releases"}:
        names = fs.names(f"{warehouse}/{layer}")
        for table in (
            [layer] if "_commits" in names else [f"{layer}/{name}" for name in names]
        ):
            if fs.exists(f"{warehouse}/{table}/_commits"):
                yield table


def expire(
    spark: SparkSession, warehouse: str, older_than: timedelta = DEFAULT_RETENTION
) -> ExpiryResult:
    """Expire releases and table versions superseded, and drafts started, more than ``older_than`` ago.

    Current releases never expire, and anything referenced by a readable release or an active draft is retained. Other
    jobs may run concurrently, but one that exceeds the retention period can no longer commit. Only folders written by
    this run are deleted. Those from earlier runs are listed for the warehouse owner to delete at any time.
    """
    manifest_log = _open_manifest_log(spark, warehouse)
    cutoff = utc_timestamp(older_than)

    def update_manifest(current: dict) -> dict:
        releases = {
            period: [
                old
                for old, new in zip(history, history[1:])
                if new["released_at"] > cutoff
            ]
            + history[-1:]
            for period, history in current.get("releases", {}).items()
        }
        drafts = {
            period: draft
            for period, draft in current.get("drafts", {}).items()
            if draft["begun_at"] > cutoff
        }
        return {"releases": releases, "drafts": drafts}

    manifest = manifest_log.append(update_manifest)
    retained_entries = [
        release for history in manifest["releases"].values() for release in history
    ]
    retained_entries += manifest["drafts"].values()

    def get_referenced_folders(table: str) -> set[str | None]:
        return {entry["folders"].get(table) for entry in retained_entries}

    expired = []
    for table in map(_resolve_table_path, [*RELEASE_TABLES, "dictionary"]):
        expired += find_expired_folders(
            manifest_log.files,
            f"{warehouse}/{table}",
            get_referenced_folders(table),
            cutoff,
        )
    for table in _list_versioned_tables(manifest_log.files, warehouse):
        expired += expire_versions(
            spark, f"{warehouse}/{table}", cutoff, pinned=get_referenced_folders(table)
        )

    result = ExpiryResult([], [])
    for folder in expired:
        (result.removed if manifest_log.files.discard(folder) else result.left).append(
            folder
        )
    return result
