"""Test the feed readers against plain Python reference readers on sample data, and on synthetic corrupt files."""

import io
import zipfile
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from tests import plain_readers
from tests.building import (
    make_dbf,
    make_delivery,
    write_files,
    make_raw_df,
    write_tables,
    make_zip,
)
from tests.comparing import assert_rows_equal
from tests.plain_readers import amount, pay
from townledger.execution import new_run_dir
from townledger.schemas import BENEFIT_FIELDS, REGISTRY_FIELDS
from townledger.sources import feeds, unpack
from townledger.sources.landing import list_deliveries
from townledger.storage import read_current

BENEFIT_LINE = 'a;b;c;d;e;f;Banco "Um;01-Ro-X ;02-Ro-São ; 1.518,00;g;h; 41;'
JOB_HEADER = ",".join(names[0] for names in feeds.JOB_HEADERS.values())
REGISTRY_HEADER = ",".join(REGISTRY_FIELDS.values())


@pytest.fixture(scope="module")
def deliveries(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()


def read(spark, feed: str, contents: list[bytes], *extra_deliveries: dict):
    rows = [
        make_delivery(file_id, content, feed)
        for file_id, content in enumerate(contents, 1)
    ]
    return feeds.READERS[feed](
        make_raw_df(spark, "landed_files", [*rows, *extra_deliveries]),
        new_run_dir(spark),
    )


def filter_accepted(records):
    return records.filter(col("outcome") == feeds.ACCEPTED)


def get_rejected_records(records):
    return records.filter(col("outcome") != feeds.ACCEPTED).select(
        "file_id", "line_no", "problem"
    )


def test_benefit_archives_match_reference(spark, data_dir, deliveries):
    expected = [
        (
            file["file_id"],
            member,
            line_no,
            file["competencia"],
            *fields[6:9],
            amount(fields[9]),
            *fields[12:],
        )
        for file, member, line_no, fields in plain_readers.read_benefit_rows(deliveries)
    ]
    assert_rows_equal(feeds.read_benefit_archives(spark, data_dir), expected)


def test_instalment_archives_match_reference(spark, data_dir, deliveries):
    expected = [
        (file["file_id"], member, line_no, *fields[:8], amount(fields[8]))
        for file, member, line_no, fields in plain_readers.read_instalment_rows(
            deliveries
        )
    ]
    assert_rows_equal(feeds.read_instalment_archives(spark, data_dir), expected)


def test_job_headers_match_reference(spark, data_dir, deliveries, tmp_path):
    expected = [
        (file["file_id"], *position)
        for file in plain_readers.filter_complete_deliveries(deliveries, "jobs")
        for position in plain_readers.resolve_job_columns(file).items()
    ]
    assert_rows_equal(
        feeds.resolve_job_headers(spark, data_dir, str(tmp_path)), expected
    )
    reported = read_current(spark, f"{tmp_path}/reports/unresolved_job_headers").select(
        "file_id", explode("missing")
    )
    assert_rows_equal(reported, [row[:2] for row in expected if row[2] is None])


def test_job_shards_match_reference(spark, data_dir, deliveries):
    expected = [
        (
            file["file_id"],
            line_no,
            file["competencia"][:4],
            job["municipio"],
            job["nat_jur"],
            job["ativo"],
        )
        + (job["abandonado"], pay(job["remun_dez"]), pay(job["remun_med"]))
        for file, line_no, job in plain_readers.read_job_rows(deliveries)
    ]
    assert_rows_equal(feeds.read_job_shards(spark, data_dir), expected)


def test_registry_extracts_match_reference(spark, data_dir, deliveries):
    assert_rows_equal(
        feeds.read_registry_extracts(spark, data_dir),
        plain_readers.read_registry_rows(deliveries),
    )


def test_population_tables_match_reference(spark, data_dir, deliveries):
    assert_rows_equal(
        feeds.read_population_dbf(spark, data_dir),
        plain_readers.read_population_rows(deliveries),
    )


def test_corrupt_archive_is_rejected_entirely(spark):
    valid_zip = make_zip(
        {
            "leiame.txt": "x",
            "A.CSV": f"{BENEFIT_LINE}\r\n\r\n{BENEFIT_LINE}\r\nshort\n{BENEFIT_LINE};",
        }
    )
    stored_zip = make_zip(
        {"a.csv": f"h\n{BENEFIT_LINE}", "b.csv": "h\nflip"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        b"<html>",
        make_zip({"leiame.txt": "x"}),
        stored_zip.replace(b"flip", b"flop"),
        make_zip({"a.csv": ""}),
    ]
    records = read(
        spark, "benefits", contents, make_delivery(6, valid_zip, declared_bytes=1)
    )
    assert_rows_equal(
        filter_accepted(records).select(
            "file_id", "member_name", "line_no", "banco", "mun_resid", "especie_nome"
        ),
        [(1, "A.CSV", 3, 'Banco "Um', "02-Ro-São", None)],
    )
    assert_rows_equal(
        get_rejected_records(records),
        [
            (1, 4, "field_count"),
            (1, 5, "field_count"),
            (2, None, "unreadable_archive"),
            (3, None, "no_data_member"),
            (4, None, "unreadable_archive"),
            (6, None, "cut_off"),
        ],
    )
    assert records.filter(col("line_no") == 4).first().detail == "short"


def test_random_archive_corruption_does_not_fail_job_or_alter_records(spark):
    rng, contents = Random(1), []
    for compression in [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
    ] * 300:
        content = bytearray(make_zip({"a.csv": f"h\n{BENEFIT_LINE}"}, compression))
        content[rng.randrange(len(content))] ^= rng.randrange(1, 256)
        contents.append(bytes(content))
    records = filter_accepted(read(spark, "benefits", contents))
    assert records.select("line_no", *BENEFIT_FIELDS).distinct().count() == 1


def test_job_columns_are_resolved_from_each_file_header(spark):
    reordered_header = ",".join(
        f'" {names[-1].upper()} "' for names in reversed(feeds.JOB_HEADERS.values())
    )
    contents = [
        f"municipio,{JOB_HEADER},Vl Rem Média Nom\nx,110001,2062,1.00,x,1,0,2.00\ntoo,few",
        f'"a,b",{reordered_header}\r\n"say ""x"", y",,SIM,4.00,3.00,1244," 110002"\r\n',
        "municipio,idade\n110001,30",
        "",
    ]
    records = read(spark, "jobs", [content.encode("latin-1") for content in contents])
    assert_rows_equal(
        filter_accepted(records).select(*feeds.JOB_HEADERS),
        [
            ("110001", "2062", "1.00", "2.00", "1", "0"),
            ("110002", "1244", "3.00", "4.00", "SIM", None),
        ],
    )
    assert_rows_equal(
        get_rejected_records(records),
        [
            (1, 3, "field_count"),
            (3, None, "missing_fields"),
            (4, None, "missing_fields"),
        ],
    )
    assert (
        '"headers":["municipio","idade"]'
        in records.filter(col("file_id") == 3).first().detail
    )


def test_one_malformed_line_rejects_entire_registry_extract(spark):
    bodies = [
        "\n1,10,25,n/d,2.5\n\n2,,,,",
        "\n1,10,25,3,2\n2,x,25,3,2",
        "\n1,10,25,3,2\n2,10",
        "\n",
        "x\n1,10,25,3,2",
    ]
    records = read(
        spark, "registry", [(REGISTRY_HEADER + body).encode() for body in bodies]
    )
    assert_rows_equal(
        filter_accepted(records).select("file_id", "line_no"), [(1, 2), (1, 4)]
    )
    assert_rows_equal(
        get_rejected_records(records),
        [
            (2, 3, "unreadable_count"),
            (3, 3, "field_count"),
            (4, None, "empty"),
            (5, None, "missing_fields"),
        ],
    )


def test_registry_headers_and_fields_may_be_quoted(spark):
    header = ",".join(
        f'"{name}"' for name in ("note, if any", *REGISTRY_FIELDS.values())
    )
    records = read(
        spark,
        "registry",
        [f'{header}\r\n"a, b","1,""x""","10",25,"","2.5"\r\n'.encode()],
    )
    assert_rows_equal(
        filter_accepted(records).select(*REGISTRY_FIELDS.values()),
        [('1,"x"', "10", "25", None, "2.5")],
    )


def test_dbf_fields_are_resolved_by_name_and_truncated_tables_are_rejected(spark):
    widths = {"POP": 10, "obs": 3, "Idade": 3, "sexo": 1, "ano": 4, "COD_MUN": 8}
    population_rows = [
        ["12", "é\n", "007", "1", "2025", "1100011"],
        ["1"] * 6,
        ["1234567890", "", "-1", "", "?", ""],
    ]
    valid_dbf = make_dbf(widths, population_rows, deleted=[2])
    tables = [
        valid_dbf,
        valid_dbf[:-5],
        valid_dbf[:-31],
        make_dbf({"pop": 3}, [["1"]]),
        b"junk",
    ]
    records = read(
        spark,
        "population",
        [
            make_zip({"first.DBF": content, "second.dbf": valid_dbf})
            for content in tables
        ],
    )
    assert_rows_equal(
        filter_accepted(records).select(
            "file_id", "line_no", "cod_mun", "ano", "sexo", "idade", "pop"
        ),
        [(1, 1, "1100011", "2025", "1", 7, 12), (1, 3, None, "?", None, None, None)],
    )
    assert_rows_equal(
        get_rejected_records(records).drop("line_no"),
        [
            (2, "short_table"),
            (3, "short_table"),
            (4, "missing_fields"),
            (5, "unreadable_table"),
        ],
    )


def test_out_of_period_record_does_not_overwrite_population_for_its_year(
    spark, warehouse, tmp_path
):
    widths = {"cod_mun": 7, "ano": 4, "sexo": 1, "idade": 2, "pop": 2}
    for file_id, (period, years) in enumerate(
        {"202412": ["2024"] * 50, "202512": ["2025", "2024"]}.items()
    ):
        content = make_zip(
            {
                "p.dbf": make_dbf(
                    widths, [["1100011", year, "1", "30", "9"] for year in years]
                )
            }
        )
        tables = {
            "landed_files": [
                make_delivery(file_id, content, "population", period=period)
            ]
        }
        stored = feeds.read_population_dbf(
            spark, write_tables(tmp_path / period, tables), warehouse
        )
    assert_rows_equal(
        stored.groupBy("file_id", "ano").count(),
        [(0, "2024", 50), (1, "2024", 1), (1, "2025", 1)],
    )


def test_zip_member_is_decompressed_once_and_split_on_line_boundaries():
    class CountingStream(io.BytesIO):
        n_read = 0

        def read(self, size=-1):
            data = super().read(size)
            self.n_read += len(data)
            return data

    body = "".join(f"line {line_no}\r\n" for line_no in range(1, 200_001))
    archive = CountingStream(make_zip({"a.csv": body}))
    blocks = list(unpack.iter_zip_blocks(archive, ".csv", unpack.text_blocks))
    assert archive.n_read < 1.01 * len(archive.getvalue())
    assert len(blocks) > 5
    assert all(
        block.data.startswith(f"line {block.first_no}\r\n".encode()) for block in blocks
    )
    assert blocks[0].header + b"".join(block.data for block in blocks) == body.encode()


@pytest.mark.parametrize("step", range(1, 14))
def test_byte_ranges_yield_each_line_once_for_any_split_size(step):
    content = b"header\n\na\r\nbb\n\n\na much longer line\nlast"
    splits = [
        unpack.text_blocks(io.BytesIO(content), start, start + step)
        for start in range(0, len(content), step)
    ]
    assert (
        b"header\n" + b"".join(block.data for blocks in splits for block in blocks)
        == content
    )


def test_uncompressed_file_is_split_across_tasks_with_exact_line_numbers(
    spark, tmp_path, configure
):
    lines = [
        JOB_HEADER,
        *(
            "" if line_no % 7 == 0 else f"{line_no},2062,1,1,1,0"
            for line_no in range(2, 600)
        ),
    ]
    write_files(
        tmp_path,
        {
            "jobs/202512/big.comt": "\r\n".join(lines).encode("latin-1"),
            "jobs/202512/odd.comt": b"a\n" * 999,
        },
    )
    configure(unpack.TASK_BYTES_SETTING, 1500)
    files = list_deliveries(spark, str(tmp_path))
    assert (
        unpack.plan_splits(files, splittable=True)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    records = feeds.job_records(files, new_run_dir(spark))
    assert_rows_equal(
        filter_accepted(records).select("line_no", "municipio"),
        [(n, str(n)) for n in range(2, 600) if n % 7],
    )
    assert_rows_equal(
        get_rejected_records(records).select("problem"), [("missing_fields",)]
    )
    assert_rows_equal(
        feeds.read_job_headers(files).select("columns.remun_dez", F.size("missing")),
        [(3, 0), (None, 6)],
    )


def test_large_archives_get_dedicated_partitions_and_small_ones_are_packed(spark):
    # The paths are placeholders and are never opened.
    size = when(col("id") < 7, 10**9).otherwise(10**6).cast("bigint")
    files = spark.range(0, 400, numPartitions=3).withColumns(
        {
            "file_id": col("id"),
            "competencia": lit("202512"),
            "declared_bytes": size,
            "n_bytes": size,
            "path": lit("file:/x"),
        }
    )
    partitions = (
        unpack.plan_splits(files, splittable=False)
        .groupBy(spark_partition_id())
        .sum("n_bytes")
    )
    partition_sizes = sorted(n_bytes for _, n_bytes in partitions.collect())
    assert partition_sizes[-7:] == [10**9] * 7
    assert (
        partition_sizes[-8] < 2 * unpack.DEFAULT_TASK_BYTES
        and len(partition_sizes) < 25
    )


def test_reprocessing_a_period_clears_its_quarantine(spark, warehouse, tmp_path):
    for n_rejected, body in reversed(
        list(enumerate([f"h\n{BENEFIT_LINE}", f"h\n{BENEFIT_LINE}\nshort"]))
    ):
        input_dir = write_tables(
            tmp_path / str(n_rejected),
            {"landed_files": [make_delivery(1, make_zip({"a.csv": body}))]},
        )
        assert feeds.read_benefit_archives(spark, input_dir, warehouse).count() == 1
        assert (
            get_rejected_records(
                read_current(spark, f"{warehouse}/delivered/benefits")
            ).count()
            == n_rejected
        )


def test_positional_csv_detects_malformed_lines_despite_column_pruning(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        'x;x;x\r\n01;"São ;3\r\n1;2\r\n1;2;3;4\r\n'.encode("latin-1")
    )
    rows = feeds.read_positional_csv(
        spark, [str(tmp_path)], feeds.BENEFIT_DIALECT, ["a", "b", "c"]
    )
    assert_rows_equal(
        rows.filter(col("malformed_line").isNull()).select("b"), [('"São ',)]
    )
    assert_rows_equal(
        rows.select("a", "malformed_line"),
        [("01", None), ("1", "1;2"), ("1", "1;2;3;4")],
    )


def test_positional_csv_allows_delimiters_and_quotes_in_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"A";"B"\n"x;y";"d""Oeste"\n')
    rows = feeds.read_positional_csv(
        spark, [str(tmp_path)], feeds.INSTALMENT_DIALECT, ["a", "b"]
    )
    assert_rows_equal(rows, [("x;y", 'd"Oeste', None)])
