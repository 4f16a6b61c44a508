"""Tests that archives split across tasks match a single-task read. Files are synthetic, some deliberately corrupted."""

import io
import operator
import zipfile
import zlib
from functools import reduce
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from tests.building import make_dbf, make_delivery, write_files, make_raw_df, make_zip
from tests.comparing import assert_rows_equal
from townledger.execution import run_concurrently, new_run_dir
from townledger.sources import archives, feeds, unpack
from townledger.sources.landing import list_deliveries

DBF_FIELD_WIDTHS = {"cod_mun": 7, "ano": 4, "sexo": 1, "idade": 2, "pop": 6}
ZIP_MEMBERS = {
    f"{member}.csv": "h\n"
    + "".join(f";;;;;;;;;{member},{line:02d};;;41;\n" for line in range(2, 100))
    for member in range(8)
}


def count_extraction_tasks(staged_df) -> int:
    return len(
        {
            path.rpartition("/")[2][:10]
            for path in staged_df.inputFiles()
            if "/shared/" in path
        }
    )


@pytest.mark.parametrize("by_path", [False, True])
def test_members_are_extracted_in_parallel_and_any_corrupt_member_rejects_archive(
    spark, tmp_path, configure, by_path
):
    valid_zip = make_zip({"leiame.txt": "x", **ZIP_MEMBERS})
    stored_zip = make_zip(ZIP_MEMBERS, zipfile.ZIP_STORED)
    contents = {
        "202510": valid_zip,
        "202511": stored_zip.replace(b"5,99", b"5,98"),
        "202512": stored_zip.replace(b",99", b",98"),
    }
    write_files(
        tmp_path,
        {f"benefits/{period}/a.zip": content for period, content in contents.items()},
    )
    inline_deliveries = [
        make_delivery(int(period), content, period=period)
        for period, content in contents.items()
    ]
    files_df = (
        list_deliveries(spark, str(tmp_path))
        if by_path
        else make_raw_df(spark, "landed_files", inline_deliveries)
    )

    configure(unpack.TASK_BYTES_SETTING, 10_000)
    valid_df = files_df.filter(col("competencia") == "202510")
    assert (
        count_extraction_tasks(
            archives.stage_archives(
                valid_df, archives.ArchiveLayout(".csv"), new_run_dir(spark)
            )
        )
        == 8
    )
    [records_df] = run_concurrently(
        spark, lambda: feeds.READERS["benefits"](files_df, new_run_dir(spark))
    )
    assert_rows_equal(
        records_df.select("period", "member_name", "line_no", "vl_liquido", "problem"),
        [
            ("202510", name, line, f"{name[0]},{line:02d}", None)
            for name in ZIP_MEMBERS
            for line in range(2, 100)
        ]
        + [
            (period, None, None, None, "unreadable_archive")
            for period in ("202511", "202512")
        ],
    )


def test_data_source_works_standalone_and_is_bypassed_for_small_archives(
    spark, tmp_path
):
    write_files(tmp_path, {"a.zip": make_zip(ZIP_MEMBERS), "error.zip": b"<html>"})
    spark.dataSource.register(archives.ZipMembers)
    blocks_df, error_df = (
        spark.read.format("zip_members").load(f"file:{tmp_path}/{name}.zip")
        for name in ("a", "error")
    )
    assert_rows_equal(
        blocks_df.select(spark_partition_id(), "member_name"), enumerate(ZIP_MEMBERS)
    )
    assert_rows_equal(error_df.select("problem"), [("unreadable_archive",)])

    small_df = make_raw_df(
        spark, "landed_files", [make_delivery(1, make_zip(ZIP_MEMBERS))]
    )
    assert (
        count_extraction_tasks(
            archives.stage_archives(
                small_df, archives.ArchiveLayout(".csv"), new_run_dir(spark)
            )
        )
        == 0
    )


def test_data_source_reads_directory_recursively(spark, tmp_path):
    files = {
        "a b/1.ZIP": make_zip(ZIP_MEMBERS),
        "a b/later/2.zip": b"<html>",
        "a b/notes.txt": b"x",
        "none/notes.txt": b"x",
    }
    write_files(tmp_path, files)
    spark.dataSource.register(archives.ZipMembers)
    blocks_df, empty_df = (
        spark.read.format("zip_members").load(f"file:{tmp_path}/{name}")
        for name in ("a b/", "none")
    )
    expected = [
        *((0, name, None) for name in ZIP_MEMBERS),
        (1, None, "unreadable_archive"),
    ]
    assert_rows_equal(blocks_df.select("file_id", "member_name", "problem"), expected)
    assert empty_df.collect() == []


def test_small_members_are_batched_into_tasks_and_preserve_line_numbers(
    spark, configure
):
    small_members = {
        f"tiny{member}.csv": f"h\n;;;;;;;;;{member},00;;;41;\n"
        for member in range(3000)
    }
    partitions = archives.plan_partitions(
        zipfile.ZipFile(io.BytesIO(make_zip(small_members))),
        archives.ArchiveLayout(".csv"),
        10_000,
    )
    assert len(partitions) <= 256 and [
        index for members, _ in partitions for index in members
    ] == list(range(3000))

    members = {"large.csv": "h" * 3_000_000 + "\n", **small_members, "empty.csv": ""}
    files_df = make_raw_df(spark, "landed_files", [make_delivery(1, make_zip(members))])
    configure(unpack.TASK_BYTES_SETTING, 100_000)
    assert (
        2
        < count_extraction_tasks(
            archives.stage_archives(
                files_df, archives.ArchiveLayout(".csv"), new_run_dir(spark)
            )
        )
        < 10
    )
    records_df = feeds.READERS["benefits"](files_df, new_run_dir(spark)).select(
        "member_name", "line_no", "vl_liquido"
    )
    assert_rows_equal(
        records_df,
        [(name, 2, f"{member},00") for member, name in enumerate(small_members)],
    )


def test_uncompressed_dbf_range_reads_preserve_record_numbers_and_verify_checksum(
    spark, configure
):
    deleted = range(7, 5001, 7)
    dbf_bytes = make_dbf(
        DBF_FIELD_WIDTHS,
        [
            ["1100011", "2025", "1", "30", str(record_no)]
            for record_no in range(1, 5001)
        ],
        deleted,
    )
    valid_zip = make_zip({"p.dbf": dbf_bytes}, zipfile.ZIP_STORED)
    corrupt_zips = [
        valid_zip.replace(b"  2500", b"  2501"),
        valid_zip.replace(b"5000\x1a", b"5000\x1b"),
    ]
    contents = [
        valid_zip,
        make_zip({"p.dbf": dbf_bytes}),
        *corrupt_zips,
        make_zip({"p.dbf": dbf_bytes[:-30]}, zipfile.ZIP_STORED),
    ]
    files_df = make_raw_df(
        spark,
        "landed_files",
        [make_delivery(*file, "population") for file in enumerate(contents)],
    )

    configure(unpack.TASK_BYTES_SETTING, 21 * 900)
    layout = archives.ArchiveLayout(".dbf", list(DBF_FIELD_WIDTHS))
    assert (
        count_extraction_tasks(
            archives.stage_archives(
                files_df.filter("file_id < 2"), layout, new_run_dir(spark)
            )
        )
        == 6
    )
    assert_rows_equal(
        feeds.population_records(files_df, new_run_dir(spark)).select(
            "file_id", "line_no", "pop", "problem"
        ),
        [
            (file_id, record_no, record_no, None)
            for file_id in (0, 1)
            for record_no in range(1, 5001)
            if record_no not in deleted
        ]
        + [(file_id, None, None, "unreadable_archive") for file_id in (2, 3)]
        + [(4, None, None, "short_table")],
    )


@given(st.binary(max_size=300), st.lists(st.integers(0, 300), max_size=5))
def test_crc32_range_contributions_combine_to_full_checksum(data, split_points):
    byte_ranges = pairwise(
        [0, *sorted(min(offset, len(data)) for offset in split_points), len(data)]
    )
    contributions = [
        archives.crc32_contribution(zlib.crc32(data[start:end]), len(data) - end)
        for start, end in byte_ranges
    ]
    assert reduce(operator.xor, contributions) == zlib.crc32(data)
