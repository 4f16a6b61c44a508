"""Tests for versioned table storage and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.building import make_df
from tests.comparing import assert_rows_equal
from townledger.errors import ConfigurationError, CommitConflictError, MissingTableError
from townledger.execution import run_concurrently, get_shared_dir
from townledger.filesystem import FileSystem
from townledger.storage import (
    CommitLog,
    expire_versions,
    read_latest_commit,
    new_version,
    read_current,
    list_committed_periods,
    utc_timestamp,
)

SCHEMA = "period string, code string"


def write_table_version(rows, table, periods=(), by=("period",), **options):
    with new_version(rows, table, periods, **options) as version_dir:
        rows.write.partitionBy(*by).parquet(version_dir)


def test_rerun_overwrites_only_its_periods(spark, warehouse, tmp_path):
    write_table_version(
        make_df(
            spark,
            SCHEMA,
            [("000110", "01"), ("202511", "02"), ("202512", "03"), ("202512", "04")],
        ),
        warehouse,
    )
    write_table_version(
        make_df(spark, SCHEMA, [("202512", "05")]),
        warehouse,
        periods=["202511", "202512", "202601"],
    )
    assert_rows_equal(
        read_current(spark, warehouse), [("000110", "01"), ("202512", "05")]
    )
    assert len(list(tmp_path.rglob("period=000110"))) == 1
    assert list_committed_periods(spark, warehouse) == [
        "000110",
        "202511",
        "202512",
        "202601",
    ]
    assert read_current(spark, warehouse, ["202511", "202601"]).isEmpty()
    assert read_current(spark, warehouse, ["202602"], empty_schema=SCHEMA).isEmpty()
    with pytest.raises(MissingTableError, match="for 202602"):
        read_current(spark, warehouse, ["202512", "202602"])


@pytest.mark.parametrize("by", [("period",), ()])
def test_reader_snapshot_is_isolated_from_later_writes(spark, warehouse, by):
    snapshots = []
    for code in "abcde":
        write_table_version(
            make_df(spark, SCHEMA, [("202512", code)]), warehouse, by=by
        )
        snapshots.append(read_current(spark, warehouse))
    assert [
        row.code for snapshot_df in snapshots for row in snapshot_df.collect()
    ] == list("abcde")


def test_period_value_cannot_cause_path_traversal(spark, warehouse):
    # Synthetic period value that attempts to escape the table directory.
    malicious_period = "x/../../../other"
    write_table_version(
        make_df(spark, SCHEMA, [("202512", "kept")]), f"{warehouse}/other"
    )
    write_table_version(
        make_df(spark, SCHEMA, [(malicious_period, "01")]),
        f"{warehouse}/codes",
        periods=[malicious_period],
    )
    assert_rows_equal(read_current(spark, f"{warehouse}/other"), [("202512", "kept")])
    assert_rows_equal(
        read_current(spark, f"{warehouse}/codes", [malicious_period]),
        [(malicious_period, "01")],
    )


def test_failed_write_leaves_period_unchanged(spark, warehouse):
    write_table_version(make_df(spark, SCHEMA, [("202512", "01")]), warehouse)
    with pytest.raises(Exception, match="lost executor"):
        write_table_version(
            read_current(spark, warehouse).withColumn(
                "code", raise_error("lost executor").cast("string")
            ),
            warehouse,
        )
    assert_rows_equal(read_current(spark, warehouse), [("202512", "01")])


@pytest.mark.parametrize("step", ["write_text", "write_once"])
def test_crash_during_commit_leaves_previous_version_readable(
    spark, warehouse, monkeypatch, step
):
    old_rows = [("202511", "old"), ("202512", "old")]
    new_rows = [("202511", "new"), ("202512", "new")]
    write_table_version(make_df(spark, SCHEMA, old_rows), warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, step, lambda *_: 1 / 0)
        write_table_version(make_df(spark, SCHEMA, new_rows), warehouse)
    assert_rows_equal(read_current(spark, warehouse), old_rows)
    write_table_version(make_df(spark, SCHEMA, new_rows), warehouse)
    assert_rows_equal(read_current(spark, warehouse), new_rows)


def test_partitioned_write_requires_periods(spark, warehouse):
    with pytest.raises(ConfigurationError, match="must name the periods"):
        write_table_version(
            make_df(spark, SCHEMA, [("202512", "01")]), warehouse, periods=None
        )
    assert list_committed_periods(spark, warehouse) == []


def test_concurrent_writers_do_not_lose_commits(spark, warehouse):
    def append_five_commits(writer_id: int) -> None:
        for i in range(5):
            CommitLog(spark, warehouse).append(
                lambda latest: {"seen": [*latest.get("seen", []), 5 * writer_id + i]}
            )

    run_concurrently(
        spark, *(partial(append_five_commits, writer_id) for writer_id in range(6))
    )
    assert sorted(CommitLog(spark, warehouse).latest()["seen"]) == list(range(30))
    assert len(list(Path(warehouse, "_commits").iterdir())) == 30


def test_writer_retries_on_top_of_concurrent_commit(spark, warehouse, monkeypatch):
    def write_after_concurrent_commit(fs, path, text):
        monkeypatch.undo()
        write_table_version(make_df(spark, SCHEMA, [("202511", "fast")]), warehouse)
        return fs.write_once(path, text)

    monkeypatch.setattr(FileSystem, "write_once", write_after_concurrent_commit)
    write_table_version(make_df(spark, SCHEMA, [("202512", "slow")]), warehouse)
    assert_rows_equal(
        read_current(spark, warehouse), [("202511", "fast"), ("202512", "slow")]
    )


def test_write_from_stale_snapshot_raises_conflict(spark, warehouse):
    write_table_version(make_df(spark, SCHEMA, [("202512", "old")]), warehouse)
    base_commit = read_latest_commit(spark, warehouse)
    stale_df = read_current(spark, warehouse)
    write_table_version(make_df(spark, SCHEMA, [("202512", "new")]), warehouse)
    with pytest.raises(CommitConflictError, match="202512"), new_version(
        stale_df, warehouse, ["202512"], base_commit
    ) as version_dir:
        stale_df.write.partitionBy("period").parquet(version_dir)
    assert_rows_equal(read_current(spark, warehouse), [("202512", "new")])


def test_expiry_retains_pinned_versions_and_versions_current_since_cutoff(
    spark, warehouse
):
    timestamps, folders = [], []
    for rows in (
        [("202511", "a"), ("202512", "a")],
        [("202512", "b")],
        [("202512", "c")],
    ):
        write_table_version(make_df(spark, SCHEMA, rows), warehouse)
        timestamps.append(utc_timestamp())
        folders.append(read_latest_commit(spark, warehouse)["folders"]["202512"])
    v1_partition_dir = f"{warehouse}/{folders[0]}"
    v2_dir = f"{warehouse}/{folders[1].partition('/')[0]}"

    assert expire_versions(spark, warehouse, timestamps[0]) == []
    assert expire_versions(spark, warehouse, timestamps[1]) == [v1_partition_dir]
    assert expire_versions(spark, warehouse, timestamps[2], pinned=folders[:1]) == [
        v2_dir
    ]
    assert all(
        map(
            FileSystem(spark, warehouse).discard,
            expire_versions(spark, warehouse, timestamps[2]),
        )
    )
    assert not Path(v1_partition_dir).exists() and not Path(v2_dir).exists()
    assert_rows_equal(
        read_current(spark, warehouse), [("202511", "a"), ("202512", "c")]
    )


def test_expired_in_flight_write_cannot_commit(spark, warehouse):
    df = make_df(spark, SCHEMA, [("202512", "slow")])
    with pytest.raises(CommitConflictError, match="expired"), new_version(
        df, warehouse, ["202512"]
    ) as version_dir:
        df.write.partitionBy("period").parquet(version_dir)
        assert expire_versions(spark, warehouse, utc_timestamp()) == [version_dir]
    assert list_committed_periods(spark, warehouse) == []


def test_appended_period_retains_all_folders_until_overwritten(spark, warehouse):
    def write_codes(*codes: str, **options) -> None:
        write_table_version(
            make_df(spark, SCHEMA, [("202512", code) for code in codes]),
            warehouse,
            ["202512"],
            **options,
        )

    write_codes("01", extend=["202512"])
    base_commit = read_latest_commit(spark, warehouse)
    snapshot_df = read_current(spark, warehouse)
    write_codes("02", "02", extend=["202512"])
    write_codes(extend=["202512"])
    write_table_version(make_df(spark, SCHEMA, [("202511", "09")]), warehouse)
    assert_rows_equal(
        read_current(spark, warehouse, ["202512"]).select("code"),
        [("01",), ("02",), ("02",)],
    )
    assert_rows_equal(snapshot_df, [("202512", "01")])
    [empty_version_dir] = expire_versions(spark, warehouse, utc_timestamp())
    assert not list(Path(empty_version_dir).glob("period=*"))

    with pytest.raises(CommitConflictError, match="202512"):
        write_codes("would lose 02", since=base_commit)
    write_codes("03")
    assert_rows_equal(
        read_current(spark, warehouse), [("202511", "09"), ("202512", "03")]
    )
    assert len(expire_versions(spark, warehouse, utc_timestamp())) == 4


def test_discard_deletes_only_folders_owned_by_current_run(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    owned_dir = Path(fs.claim(f"{tmp_path}/version=1"))
    unowned_dir = tmp_path / "version=0" / "period=202512"
    owned_dir.mkdir()
    unowned_dir.mkdir(parents=True)
    assert not any(
        fs.discard(str(path))
        for path in (unowned_dir, unowned_dir.parent, tmp_path, owned_dir / "..")
    )
    assert (
        fs.discard(str(owned_dir)) and not owned_dir.exists() and unowned_dir.exists()
    )


def make_fake_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/scratch"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs://cluster/scratch"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {})[0])
