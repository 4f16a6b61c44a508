"""Test which delivery becomes current, and that bronze copies are complete, exact, tracked across runs and written once."""

from pathlib import Path
from random import Random

import pytest

from tests import plain_readers
from tests.building import make_delivery, write_files, make_raw_df
from townledger.filesystem import FileSystem
from townledger.sources.landing import land_deliveries, list_deliveries

DELIVERY_HISTORY = [
    make_delivery(1, b"cut", declared_bytes=9),
    make_delivery(2, b"first", declared_bytes=None),
    make_delivery(3, b"other"),
    make_delivery(4, b"much longer", declared_bytes=0),
    make_delivery(5, b"tied with 6"),
    make_delivery(6, b"second", minute=5),
]


def get_bronze_file_mtimes(warehouse: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse, "bronze/files").rglob("*")
        if path.is_file()
    }


def read_current_file_contents(log, warehouse: str) -> list[bytes]:
    return [
        Path(warehouse, "bronze/files", row.copy).read_bytes()
        for row in sorted(log.collect())
        if row.is_held
    ]


def get_outcomes(log) -> list[str]:
    return [row.outcome for row in sorted(log.collect())]


def test_outcomes_follow_arrival_order_and_only_current_files_are_written(
    spark, warehouse
):
    log = land_deliveries(
        make_raw_df(
            spark,
            "landed_files",
            [
                *reversed(DELIVERY_HISTORY),
                make_delivery(7, b"\x00\xff", "jobs", "b.gz"),
            ],
        ),
        warehouse,
    )
    assert get_outcomes(log) == [
        "incomplete",
        "stored",
        "skipped",
        "skipped",
        "replaced",
        "replaced",
        "stored",
    ]
    assert read_current_file_contents(log, warehouse) == [b"second", b"\x00\xff"]
    assert {
        "/".join(path.parts[-3:]) for path in get_bronze_file_mtimes(warehouse)
    } == {"benefits/202512/6-a.zip", "jobs/202512/7-b.gz"}


def test_incremental_run_resumes_from_current_file_and_force_replaces_it(
    spark, warehouse
):
    land_deliveries(make_raw_df(spark, "landed_files", DELIVERY_HISTORY[:2]), warehouse)
    next_batch = make_raw_df(spark, "landed_files", DELIVERY_HISTORY[2:4])
    log = land_deliveries(next_batch, warehouse)
    assert (get_outcomes(log), read_current_file_contents(log, warehouse)) == (
        ["incomplete", "stored", "skipped", "skipped"],
        [b"first"],
    )
    for _ in range(2):
        log = land_deliveries(next_batch, warehouse, force=True)
        assert (get_outcomes(log)[2:], read_current_file_contents(log, warehouse)) == (
            ["replaced", "replaced"],
            [b"much longer"],
        )


def test_late_arriving_delivery_with_earlier_timestamp_replaces_current_file(
    spark, warehouse
):
    land_deliveries(
        make_raw_df(spark, "landed_files", [make_delivery(2, b"first")]), warehouse
    )
    for late_delivery in (
        make_delivery(1, b"turned up late"),
        make_delivery(3, b"cut", declared_bytes=9),
    ):
        assert read_current_file_contents(
            land_deliveries(
                make_raw_df(spark, "landed_files", [late_delivery]), warehouse
            ),
            warehouse,
        ) == [b"turned up late"]


def test_history_split_across_runs_and_tasks_matches_sequential_reference(
    spark, tmp_path, configure
):
    rng = Random(3)
    history = [
        make_delivery(
            file_id,
            bytes([file_id]) * rng.randrange(3),
            name=rng.choice("aaaaabcdefgh"),
            minute=file_id // 7,
            declared_bytes=rng.choice([None, 0, 1, 2]),
        )
        for file_id in range(150)
    ]
    current_files = {}
    expected = [
        outcome
        for _, outcome, _ in plain_readers.simulate_landing(history, current_files)
    ]
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    full_load_log = land_deliveries(
        make_raw_df(spark, "landed_files", history), f"{tmp_path}/whole"
    )
    land_deliveries(make_raw_df(spark, "landed_files", history[:60]), f"{tmp_path}/cut")
    incremental_log = land_deliveries(
        make_raw_df(spark, "landed_files", history[40:]), f"{tmp_path}/cut"
    )
    assert get_outcomes(full_load_log) == expected
    assert sorted(incremental_log.collect()) == sorted(full_load_log.collect())
    assert read_current_file_contents(incremental_log, f"{tmp_path}/cut") == [
        file["content"] for file in history if file in current_files.values()
    ]


def test_rerun_after_failure_does_not_reopen_copied_files(
    spark, warehouse, tmp_path, monkeypatch
):
    write_files(tmp_path / "in box", {"jobs/202512/north 100%.comt": b"abc"})
    deliveries = list_deliveries(spark, str(tmp_path / "in box"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "write_once", lambda *_: 1 / 0)
        land_deliveries(deliveries, warehouse)
    mtimes_before = get_bronze_file_mtimes(warehouse)
    unreadable_deliveries = deliveries.replace(
        deliveries.first().path, "file:/nowhere", "path"
    )
    assert read_current_file_contents(
        land_deliveries(unreadable_deliveries, warehouse), warehouse
    ) == [b"abc"]
    assert get_bronze_file_mtimes(warehouse) == mtimes_before


def test_untrusted_file_names_cannot_escape_target_directory(spark, warehouse):
    # Synthetic unsafe file names, including path traversal attempts.
    names = [
        "../../escape",
        "/etc/x",
        "..",
        ".",
        "",
        "_hidden",
        "a b%20é",
        "A",
        "a",
        "n" * 400,
        "n" * 401,
    ]
    deliveries = [
        make_delivery(file_id, name.encode(), name=name)
        for file_id, name in enumerate(names)
    ]
    log = land_deliveries(make_raw_df(spark, "landed_files", deliveries), warehouse)
    assert read_current_file_contents(log, warehouse) == [
        name.encode() for name in names
    ]
    assert {path.parent for path in get_bronze_file_mtimes(warehouse)} == {
        Path(warehouse, "bronze/files/benefits/202512")
    }
