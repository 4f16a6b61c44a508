"""Tests for WARC archives: exact round trips, deterministic output, file rolling, and commits. Pages are synthetic."""

import gzip
import hashlib
import json

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_match_sql, generate_text
from townledger.errors import ConfigurationError
from townledger.execution import BROADCAST_LIMIT_SETTING
from townledger.filesystem import FileSystem
from townledger.llm import warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_PAGES = [
    (page_id, f"https://example.com/{page_id % 40}", generate_text(page_id, 150))
    for page_id in range(120)
]


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        *["é" * 500] * 3,
        *["x" * 999] * 2,
    ]
    rows = [
        (page_id, f"https://example.com/{-page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    edge_case_rows = [
        (50, None, "a"),
        (51, "https://example.com/a b\r\nWARC-Type: x", "b"),
        (None, "", "é" * 500),
        rows[3],
    ]
    pages_df = spark.createDataFrame(
        [(*row, 1) for row in rows + edge_case_rows], f"{PAGES_SCHEMA}, payload int"
    )
    warc.write_archive(pages_df, str(tmp_path), min_ranges=3)

    records_df = warc.read_archive(spark, str(tmp_path))
    revisits = [row for row in records_df.collect() if row.record_type == "revisit"]
    assert sorted(
        (row.page_id, row.refers_to, row.payload_bytes) for row in revisits
    ) == [(12, 14, 1000), (13, 14, 1000)]
    assert {row.payload_digest for row in revisits} == {
        hashlib.sha1(("é" * 500).encode()).hexdigest()
    }
    sanitised_rows = [
        (50, "about:blank", "a"),
        (51, "https://example.com/a%20b%0D%0AWARC-Type:%20x", "b"),
    ]
    expected = [*rows, *sanitised_rows, (None, "about:blank", "é" * 500), rows[3]]
    assert_rows_equal(
        warc.restore_pages(records_df),
        [(page_id, url, html or "") for page_id, url, html in expected],
    )


def test_files_are_sorted_rolled_and_identical_regardless_of_partitioning(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(SAMPLE_PAGES, PAGES_SCHEMA)
    for name, input_df in (
        ("first", pages_df.coalesce(1)),
        ("second", pages_df.repartition(7)),
    ):
        warc.write_archive(
            input_df, str(tmp_path / name), file_bytes=8000, min_ranges=3
        )
    files = read_warc_files(tmp_path / "first")
    assert files == read_warc_files(tmp_path / "second")
    assert (
        len(files) > 9
        and sorted(map(len, files.values()))[3] > 7000
        and max(map(len, files.values())) <= 8000
    )

    lines = b"".join(map(gzip.decompress, files.values())).decode().split("\r\n")
    assert [
        line[17:] for line in lines if line.startswith("WARC-Target-URI")
    ] == sorted(url for _, url, _ in SAMPLE_PAGES)
    manifest = [
        json.loads(line)
        for part in tmp_path.glob("first/manifest/*.json")
        for line in part.read_text().splitlines()
    ]
    assert {entry["file"]: entry["sha256"] for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }


def test_shuffle_join_receives_only_duplicates_and_matches_broadcast_output(
    spark, tmp_path, configure, monkeypatch
):
    duplicates = [
        (200 + i, f"https://example.org/{i}", generate_text(0, 900)) for i in range(60)
    ]
    pages_df = spark.createDataFrame(SAMPLE_PAGES + duplicates, PAGES_SCHEMA)
    warc.write_archive(pages_df, str(tmp_path / "broadcast"), min_ranges=3)

    captured_dfs = []
    original_screen_by_key = warc.screen_by_key
    monkeypatch.setattr(
        warc,
        "screen_by_key",
        lambda *args: captured_dfs.extend(original_screen_by_key(*args))
        or captured_dfs,
    )
    configure(BROADCAST_LIMIT_SETTING, 0)
    warc.write_archive(pages_df, str(tmp_path / "shuffled"), min_ranges=3)
    assert read_warc_files(tmp_path / "shuffled") == read_warc_files(
        tmp_path / "broadcast"
    )
    assert_rows_equal(captured_dfs[0].select("page_id"), zip(range(200, 259)))


def test_uncommitted_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def failing_move(*_):
        raise OSError("stopped")

    pages_df = spark.createDataFrame(SAMPLE_PAGES, PAGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move", failing_move)
        warc.write_archive(pages_df.limit(30), str(tmp_path), min_ranges=1)
    with pytest.raises(AnalysisException):
        warc.read_archive(spark, str(tmp_path))
    warc.write_archive(pages_df, str(tmp_path), min_ranges=1)
    assert warc.read_archive(spark, str(tmp_path)).count() == len(SAMPLE_PAGES)
    with pytest.raises(ConfigurationError):
        warc.write_archive(pages_df, str(tmp_path))


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    warc.write_archive(
        spark.createDataFrame([(1, "https://example.com/", "sound")], PAGES_SCHEMA),
        str(tmp_path),
        min_ranges=1,
    )
    [path] = tmp_path.glob("*.warc.gz")
    # Deliberately corrupted for the test.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"sound", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged record"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_columns_match_sql(
        warc.archive_pages(spark, data_dir), warc.ARCHIVE_RECORDS_SQL, data_dir
    )
