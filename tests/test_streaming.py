"""Tests for the streaming jobs: late data, restarts, and micro-batches that fail after committing their output."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.building import (
    benefit,
    make_delivery,
    make_instalment,
    make_job,
    make_place,
    make_raw_df,
    write_table,
    make_zip,
)
from tests.comparing import assert_rows_equal
from tests.four_towns import ALFA, BETA, GAMA, TABLES
from townledger.filesystem import FileSystem
from townledger.records.places import flatten_places
from townledger.storage import read_current
from townledger.streaming import families, totals


class StreamHarness:
    """Feeds input files to a streaming job, starting a new query for each delivery to simulate a restart."""

    def __init__(self, spark, folder: Path, source: str, start_job):
        self.spark = spark
        self.source = source
        self.inbox = folder / "inbox"
        self.state = folder / "state"
        self.inbox.mkdir()
        self.start = partial(
            start_job, spark, str(self.inbox), str(self.state), files_per_batch=1
        )
        self.periods_written = set()

    def deliver(self, *files: list[dict], crash_first: bool = False):
        for rows in files:
            write_table(
                self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
                self.source,
                rows,
            )
        partitions_before = set(self.state.glob("*/version=*/*=*"))
        if crash_first:
            self._crash_after_storing()
        self.start().awaitTermination()
        self.periods_written = {
            path.name.partition("=")[2][:6]
            for path in set(self.state.glob("*/version=*/*=*")) - partitions_before
        }
        return read_current(self.spark, f"{self.state}/totals")

    def _crash_after_storing(self) -> None:
        original_write_once = FileSystem.write_once

        def commit_and_crash(files, path, text):
            is_written = original_write_once(files, path, text)
            if "/totals/" in path:
                raise OSError("power cut")
            return is_written

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(FileSystem, "write_once", commit_and_crash)
            self.start().awaitTermination()


def make_benefits_zip(*benefit_types: str) -> bytes:
    return make_zip(
        {
            "a.csv": "header\n"
            + "".join(
                f";;;;;;;;;10,00;;;{benefit_type};\n" for benefit_type in benefit_types
            )
        }
    )


def test_payroll_totals_accumulate_across_files(spark, tmp_path):
    places_df = flatten_places(make_raw_df(spark, "places", TABLES["places"]))
    harness = StreamHarness(
        spark,
        tmp_path,
        "job_records",
        partial(totals.stream_payroll, dimension=places_df),
    )
    harness.deliver(
        [*TABLES["job_records"][::2], make_job("110001", "2062", "7", year="2024")]
    )
    totals_df = harness.deliver(
        TABLES["job_records"][1::2],
        [make_job("110002", "2062", None, "9")],
        crash_first=True,
    )
    assert harness.periods_written == {"2025"}
    assert_rows_equal(
        totals_df.withColumn("massa", totals_df.massa.cast("double")),
        [
            ("2024", ALFA, "privado", 1, 7.0, None),
            ("2025", ALFA, "privado", 2, 2500.0, 2000.0),
            ("2025", ALFA, "publico", 3, 4500.0, 3000.0),
            ("2025", BETA, "privado", 1, 0.0, None),
            ("2025", BETA, "publico", 1, 1062.6, 1062.6),
            ("2025", GAMA, "privado", 2, 91080.01, 45540.0),
        ],
    )


def test_late_label_reallocates_earlier_records_in_same_month_only(spark, tmp_path):
    places_df = flatten_places(
        make_raw_df(
            spark,
            "places",
            [
                make_place("1", "Santa Maria da Serra"),
                make_place("2", "Santa Maria do Sul"),
            ],
        )
    )
    start_job = partial(
        totals.stream_benefit_allocation,
        dimension=places_df,
        aliases=make_raw_df(spark, "place_aliases", []),
    )
    harness = StreamHarness(spark, tmp_path, "benefits", start_job)
    november_row = ("202511", totals.UNALLOCATED, 1)

    def deliver_benefits(code: str, *extra_rows: dict, **options):
        return harness.deliver(
            [benefit(f"{code}-Ro-Santa Maria")] * int(code) + list(extra_rows),
            **options,
        ).drop("valor")

    assert_rows_equal(
        deliver_benefits("00002", benefit(None, period="202511")),
        [november_row, ("202512", totals.UNALLOCATED, 2)],
    )
    assert_rows_equal(
        deliver_benefits("00001", crash_first=True),
        [november_row, ("202512", "1", 1), ("202512", "2", 2)],
    )
    assert_rows_equal(
        deliver_benefits("00003"), [november_row, ("202512", totals.UNALLOCATED, 6)]
    )
    assert harness.periods_written == {"202512"}


def test_republished_file_supersedes_earlier_version(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "landed_files", totals.stream_benefit_deliveries
    )
    initial_df = harness.deliver(
        [
            make_delivery(2, make_benefits_zip("41", "87")),
            make_delivery(3, make_benefits_zip("41"), name="b.zip"),
            make_delivery(8, make_benefits_zip("07"), period="202511"),
        ]
    )
    assert_rows_equal(
        initial_df.drop("period"),
        [("41", 2, 2, 20), ("87", 1, 1, 10), ("07", 1, 1, 10)],
    )
    invalid_deliveries = [
        make_delivery(5, make_benefits_zip()),
        make_delivery(6, b"error"),
        make_delivery(7, make_benefits_zip("99"), declared_bytes=1),
    ]
    updated_df = harness.deliver(
        [make_delivery(4, make_benefits_zip("41", "41", ""))],
        [make_delivery(1, make_benefits_zip("01")), *invalid_deliveries],
        crash_first=True,
    )
    assert_rows_equal(
        updated_df.drop("period"), [("41", 2, 3, 30), ("", 1, 1, 10), ("07", 1, 1, 10)]
    )
    assert harness.periods_written == {"202512"}


def test_arrears_restate_only_their_due_month(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "instalments", totals.stream_welfare_restatement
    )
    december_row = ("202512", 1, 0, 600, 0, "202512")
    arrears = [
        make_instalment("0001", "ALFA", nis, due="202510")
        for nis in ("A", "A", "B", " ")
    ]
    initial_df = harness.deliver(
        [
            *arrears,
            make_instalment("0001", "ALFA", "A"),
            make_instalment("0001", "ALFA", "C", due="000000"),
        ]
    )
    assert_rows_equal(
        initial_df.drop("uf", "siafi"),
        [("202510", 2, 2, 2400, 2400, "202512"), december_row],
    )
    restated_df = harness.deliver(
        [make_instalment("0001", "ALFA", "A", period="202510")], crash_first=True
    )
    assert_rows_equal(
        restated_df.drop("uf", "siafi"),
        [("202510", 2, 1, 3000, 2400, "202512"), december_row],
    )
    assert harness.periods_written == {"202510"}
    assert_rows_equal(
        read_current(spark, f"{harness.state}/quarantine").select("nis"), [("C",)]
    )


def test_late_instalments_write_only_changed_family_state(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "instalments", totals.stream_welfare_restatement
    )
    months = ["202510", "202511"]
    harness.deliver(
        [
            make_instalment("0001", "ALFA", str(nis), "1,00", month)
            for month in months
            for nis in range(5000)
        ]
    )
    files_before = set(harness.state.glob("families/*/*/part-*"))

    late_instalments = [
        make_instalment("0001", "ALFA", str(nis), "1,00", due=month)
        for month in months
        for nis in range(4998, 5003)
    ]
    restated_df = harness.deliver(late_instalments, crash_first=True)
    assert_rows_equal(
        restated_df.drop("uf", "siafi"),
        [(month, 5003, 3, 5005, 5, "202512") for month in months],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(harness.state.glob("families/*/*/part-*")) - files_before
        )
        == 6
    )


def test_state_store_compacts_segments_by_size_and_emits_each_change_once(
    spark, warehouse
):
    expected_state, segment_counts = {}, []
    for batch_id, (start, end) in enumerate(
        [(0, 200), (190, 220), (215, 226), (100, 104), (150, 400)]
    ):
        key_cols = [
            lit(value).alias(name)
            for name, value in zip(families.GROUP_KEY, ("202510", "RO", "0001"))
        ]
        is_late = ((col("id") + batch_id) % 3 > 0).alias("is_late")
        store = families.FamilyStateStore(spark, warehouse)
        payments_df = spark.range(start, end).select(
            *key_cols, col("id").cast("string").alias("nis"), is_late
        )
        changes_df = store.changes(payments_df)
        store.add(changes_df, batch_id)

        batch_state = {
            nis: expected_state.get(nis, True) and (nis + batch_id) % 3 > 0
            for nis in range(start, end)
        }
        expected_changes = [
            (str(nis), all_late, expected_state.get(nis))
            for nis, all_late in batch_state.items()
            if all_late != expected_state.get(nis)
        ]
        assert_rows_equal(
            changes_df.select("nis", "all_late", "was_late"), expected_changes
        )
        expected_state |= batch_state
        segment_counts.append(
            read_current(spark, warehouse).select("segment").distinct().count()
        )

    # The fourth batch changes no state, and the fifth is large enough to compact all segments into one.
    assert segment_counts == [1, 2, 3, 3, 1]
    assert_rows_equal(
        read_current(spark, warehouse).select(col("nis").cast("int"), "all_late"),
        expected_state.items(),
    )
    lookup_df = families.FamilyStateStore(spark, warehouse).in_buckets(
        ["202510"], [3, 4]
    )
    assert (
        "PushedFilters: [In(bucket, [3,4])]"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
