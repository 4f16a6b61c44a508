"""Tests for ingesting place lists and control total workbooks, using synthetic files, some deliberately corrupted."""

import json
import tracemalloc
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.building import make_delivery, make_inputs, make_raw_df, make_xlsx, make_zip
from tests.comparing import assert_rows_equal
from tests.four_towns import ALFA, BETA, make_tables_for_periods
from townledger.errors import MissingTableError
from townledger.income import monthly
from townledger.income.releases import Catalogue
from townledger.sources import ingest, place_lists, workbooks
from townledger.storage import read_latest_commit, read_current

STATE = {"UF": {"id": 11, "sigla": "RO", "regiao": {"sigla": "N"}}}
OLD_FORMAT_PLACE = {
    "id": int(ALFA),
    "nome": "Alfa",
    "microrregiao": {"mesorregiao": STATE},
}
NEW_FORMAT_PLACE = {
    "id": BETA,
    "nome": "São Beta",
    "microrregiao": None,
    "regiao-imediata": {"regiao-intermediaria": STATE},
}


def make_places_json(*places: dict) -> bytes:
    return json.dumps(places, ensure_ascii=False, indent=1).encode()


def test_rejects_invalid_place_lists(spark):
    valid = make_places_json(OLD_FORMAT_PLACE, NEW_FORMAT_PLACE)
    malformed = [
        b"",
        b"null",
        b"<html>",
        valid[:-1],
        valid + b"x",
        valid + valid,
        valid + b"}",
        valid[1:-1],
        b"[1]",
    ]
    malformed += [
        json.dumps(OLD_FORMAT_PLACE).encode(),
        valid.replace("ã".encode(), b"\xe3"),
        valid.replace(b'"', b"'"),
    ]
    contents = [
        b"\xef\xbb\xbf" + valid,
        b"[]",
        make_places_json(OLD_FORMAT_PLACE, OLD_FORMAT_PLACE),
        make_places_json({"nome": "x"}),
        *malformed,
    ]
    files = [make_delivery(*file, "places") for file in enumerate(contents)] + [
        make_delivery(99, valid, declared_bytes=1)
    ]
    assert_rows_equal(
        place_lists.listed_places(make_raw_df(spark, "landed_files", files)).select(
            "file_id", "id", "problem"
        ),
        [(0, ALFA, None), (0, BETA, None), (99, None, "cut_off")]
        + [(file_id, None, "missing_or_repeated_code") for file_id in (2, 3)]
        + [(file_id, None, "not_a_list") for file_id in range(4, len(contents))],
    )


def test_uses_latest_accepted_place_list_as_of_each_period(spark, warehouse):
    def ingest_files(*files: tuple):
        rows = [
            make_delivery(file_id, content, "places", period=period)
            for file_id, period, content in files
        ]
        return ingest.ingest_place_lists(
            make_raw_df(spark, "landed_files", rows), warehouse
        ).drop("nome", "uf", "regiao")

    initial_rows = [("202510", ALFA, "202510"), ("202511", ALFA, "202510")]
    assert_rows_equal(
        ingest_files(
            (1, "202509", b"<html>"),
            (2, "202510", make_places_json(OLD_FORMAT_PLACE)),
            (3, "202511", b"[{"),
        ),
        initial_rows,
    )
    initial_folders = read_latest_commit(spark, f"{warehouse}/registers/place_lists")[
        "folders"
    ]
    updated_df = ingest_files(
        (4, "202512", make_places_json(OLD_FORMAT_PLACE, NEW_FORMAT_PLACE)),
        (5, "202510", b"<html>"),
    )
    assert_rows_equal(
        updated_df,
        [*initial_rows, ("202512", ALFA, "202512"), ("202512", BETA, "202512")],
    )
    assert (
        initial_folders.items()
        < read_latest_commit(spark, f"{warehouse}/registers/place_lists")[
            "folders"
        ].items()
    )

    assert_rows_equal(
        read_current(spark, f"{warehouse}/reports/rejected_places").select("file_id"),
        [(1,), (3,), (5,)],
    )
    dimension_df = place_lists.read_dimension(spark, warehouse, "202603")
    assert_rows_equal(
        dimension_df, [(ALFA, "Alfa", "RO", "N"), (BETA, "São Beta", "RO", "N")]
    )
    with pytest.raises(
        MissingTableError, match="no list of places is in force in 202509"
    ):
        place_lists.read_dimension(spark, warehouse, "202509")


def test_reads_first_worksheet_by_row_number_with_cent_precision(spark, warehouse):
    rows = {
        2: ("Título", 12, 2025),
        5: ("41 - Idade", 3, 1234.5600000000001),
        6: (" ",),
        7: (None, 2.0, -0.1),
    }
    rows |= {
        9: ("87", 0, 5),
        10: ("88", "-", 5),
        11: ("21", 1.5, 5),
        12: (None, None, None, "note"),
    }
    unnumbered_xml = (
        '<row r="4"/><row><c t="inlineStr"><is><t>x</t></is></c><c><v>1E1</v></c>'
    )
    unnumbered_xml += "<c><f>SUM(A1)</f><v>1.2345678899999999E7</v></c></row>"
    contents = [
        make_xlsx(rows),
        make_xlsx(unnumbered_xml),
        make_xlsx({}),
        b"<html>",
        make_zip({"a": "x"}),
        make_xlsx("<row>"),
    ]
    files = [
        make_delivery(file_id, content, "control", f"{file_id}.xlsx")
        for file_id, content in enumerate(contents)
    ]
    files += [
        make_delivery(8, contents[0], "control", "0.xlsx"),
        make_delivery(9, b"PK", "control", "9.xlsx", declared_bytes=7),
    ]

    totals_df = ingest.ingest_control_workbooks(
        make_raw_df(spark, "landed_files", files), warehouse
    ).drop("period", "file_name")
    zero_totals = [(file_id, 0, 0, 0, 0) for file_id in range(2, 6)]
    assert_rows_equal(
        totals_df,
        [
            (0, 2, 4, 5, Decimal("1234.46")),
            (1, 1, 0, 10, Decimal("12345678.90")),
            *zero_totals,
        ],
    )
    stored_df = (
        workbooks.read_control_totals(spark, warehouse)
        .filter("sheet_id = 0 AND row_no < 8")
        .drop("competencia")
    )
    assert_rows_equal(
        stored_df,
        [
            (0, 2, "Título", "12", "2025.00"),
            (0, 5, "41 - Idade", "3", "1234.56"),
            (0, 7, None, "2", "-0.10"),
        ],
    )
    assert_rows_equal(
        read_current(spark, f"{warehouse}/reports/rejected_control").select(
            "file_id", "problem"
        ),
        [
            (3, "not_a_workbook"),
            (4, "not_a_workbook"),
            (5, "not_a_workbook"),
            (9, "cut_off"),
        ],
    )


def test_corrupt_workbooks_do_not_fail_job_or_alter_rows(spark):
    rng, files = Random(1), []
    for file_id in range(600):
        content = bytearray(make_xlsx({5: ("41", 3, 7.5)}))
        content[rng.randrange(len(content))] ^= rng.randrange(1, 256)
        files.append(make_delivery(file_id, bytes(content), "control"))
    valid_df = workbooks.workbook_rows(
        make_raw_df(spark, "landed_files", files)
    ).filter(col("problem").isNull())
    assert_rows_equal(
        valid_df.select("row_no", "especie", "quantidade", "valor").distinct(),
        [(5, "41", "3", "7.50")],
    )


def test_reads_large_worksheet_in_bounded_memory_and_rejects_trailing_corruption():
    rows_xml = "<row><c><v>41</v></c><c><v>3</v></c><c><v>7.5</v></c></row>" * 15_000
    files = [
        {
            "file_id": file_id,
            "period": "202512",
            "is_complete": True,
            "content": make_xlsx(sheet),
            "path": None,
        }
        for file_id, sheet in enumerate([rows_xml, rows_xml + "<row>"])
    ]
    input_batch = pa.RecordBatch.from_pylist(files)

    tracemalloc.start()
    try:
        batches = list(workbooks._read_workbooks(iter([input_batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 5_000_000
    actual = [
        (row["file_id"], row["row_no"], row["problem"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert actual == [
        *((0, row_no, None) for row_no in range(1, 15_001)),
        (1, None, "not_a_workbook"),
    ]


def test_backfill_defaults_to_stored_place_lists_and_control_totals(
    spark, warehouse, caplog
):
    place_files = [
        make_delivery(1, make_places_json(OLD_FORMAT_PLACE), "places", period="202510")
    ]
    place_files.append(
        make_delivery(2, make_places_json(OLD_FORMAT_PLACE, NEW_FORMAT_PLACE), "places")
    )
    ingest.ingest_place_lists(
        make_raw_df(spark, "landed_files", place_files), warehouse
    )
    control_file = make_delivery(3, make_xlsx({5: ("41", 5, 3447.4)}), "control")
    ingest.ingest_control_workbooks(
        make_raw_df(spark, "landed_files", [control_file]), warehouse
    )

    inputs = make_inputs(spark, make_tables_for_periods("202511", "202512"))._replace(
        places=None, control_totals=None
    )
    outcomes_df = monthly.backfill(inputs, warehouse, at_once=2).drop("massa_total")
    assert_rows_equal(
        outcomes_df,
        [("202511", "published_with_warning", 1), ("202512", "published", 2)],
    )
    assert "202511 have no official total" in caplog.text
    assert (
        Catalogue(spark, warehouse)
        .read("report_text", ["202511"])
        .first()
        .value.startswith("WARNING")
    )
