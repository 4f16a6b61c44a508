"""End-to-end CLI tests, from ingesting downloaded files to publishing a period."""

import json
from pathlib import Path

import pytest

from tests.building import (
    make_dbf,
    write_files,
    make_job,
    make_xlsx,
    write_table,
    write_tables,
    make_zip,
)
from tests.comparing import assert_rows_equal
from tests.four_towns import TABLES
from townledger import schemas
from townledger.cli import main, read_csv_with_header, read_places_json
from townledger.errors import UnfitInputError
from townledger.income.releases import Catalogue
from townledger.queries import QUERIES
from townledger.records.places import flatten_places
from townledger.sources.feeds import JOB_HEADERS

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic input files for one town and one family.
INPUT_FILES = {
    "inbox/benefits/202512/b.zip": make_zip(
        {"b.csv": "h\n;;;;;;;;00001-Ro-São Alfa;1.000,00;;;41;Idade\n"}
    ),
    "inbox/instalments/202512/i.zip": make_zip(
        {"i.csv": 'h\n"202512";"202512";"RO";"0001";"SAO ALFA";;"7";"ANA";"600,00"'}
    ),
    "inbox/jobs/202512/j.comt": (
        ",".join(names[0] for names in JOB_HEADERS.values())
        + "\n110001,2062,2400.00,2000.00,1,0\n"
    ).encode("latin-1"),
    "inbox/registry/202512/r.csv": (
        ",".join(schemas.REGISTRY_FIELDS.values()) + "\n110001,10,25,3,3.0\n"
    ).encode(),
    "inbox/population/202512/p.zip": make_zip(
        {
            "p.dbf": make_dbf(
                {"cod_mun": 7, "ano": 4, "sexo": 1, "idade": 3, "pop": 5},
                [["1100011", "2025", "1", "30", "80"]],
            )
        }
    ),
    "places.json": json.dumps(
        [
            {
                "id": 1100011,
                "nome": "São Alfa",
                "microrregiao": {"mesorregiao": {"UF": {"sigla": "RO"}}},
            }
        ]
    ).encode(),
    "aliases.csv": b"feed,uf,nome,cod_ibge\n",
    "control.csv": b"sheet_id,competencia,row_no,especie,quantidade,valor\n1,202512,5,41,1,1000.00\n",
}


def test_ingest_run_and_query_end_to_end(spark, tmp_path, capsys):
    write_files(tmp_path, {**INPUT_FILES, "inbox/benefits/202511/other_month.zip": b""})
    assert (
        main(
            [
                "ingest",
                "--period=202512",
                f"--inbox={tmp_path}/inbox",
                f"--warehouse={tmp_path}/out",
            ]
        )
        == 0
    )
    assert not list((tmp_path / "out").rglob("*202511*"))
    reference_args = [
        f"--places={tmp_path}/places.json",
        f"--place-aliases={tmp_path}/aliases.csv",
    ]
    reference_args += [f"--control-totals={tmp_path}/control.csv"]
    assert (
        main(
            [
                "run",
                "--period=202512",
                "--ingested",
                f"--warehouse={tmp_path}/out",
                *reference_args,
            ]
        )
        == 0
    )
    panel_df = Catalogue(spark, f"{tmp_path}/out").read("panel")
    assert_rows_equal(
        panel_df.select("nome", "massa_total", "massa_per_capita", "tam_medio_familia"),
        [("São Alfa", 4000, 50.0, 2.5)],
    )
    assert Catalogue(spark, f"{tmp_path}/out").read("report").first().status == "ok"
    assert main(["query", "dominant_line", f"--warehouse={tmp_path}/out"]) == 0
    assert (
        "|202512|1100011 |salario_privado|2400.00|previdencia|1400.00|"
        in capsys.readouterr().out
    )


def test_annual_files_are_deduplicated_and_aliases_and_control_totals_are_optional(
    spark, tmp_path, caplog
):
    duplicate_files = {
        name.replace("202512", "202511"): content
        for name, content in INPUT_FILES.items()
    }
    write_files(
        tmp_path,
        {
            **INPUT_FILES,
            **duplicate_files,
            "inbox/benefits/202511/error.zip": b"<html>",
        },
    )
    assert (
        main(["ingest", f"--inbox={tmp_path}/inbox", f"--warehouse={tmp_path}/out"])
        == 0
    )
    assert "benefits: 1 unusable (unreadable_archive)" in caplog.text
    input_args = [
        "--ingested",
        f"--warehouse={tmp_path}/out",
        f"--places={tmp_path}/places.json",
    ]
    assert main(["run", "--period=202512", *input_args]) == 0
    assert_rows_equal(
        Catalogue(spark, f"{tmp_path}/out")
        .read("panel")
        .select("salario_privado_n", "pop_total"),
        [(1, 80)],
    )
    assert (
        Catalogue(spark, f"{tmp_path}/out").read("report").first().status
        == "no_control"
    )


def test_refresh_restore_and_expire_using_only_ingested_files(spark, tmp_path, capsys):
    place_files = {"inbox/places/202510/list.json": INPUT_FILES["places.json"]}
    write_files(
        tmp_path,
        {
            **INPUT_FILES,
            **place_files,
            "inbox/control/202512/c.xlsx": make_xlsx({5: ("41", 1, 1000)}),
        },
    )
    warehouse_arg = f"--warehouse={tmp_path}/out"

    def ingest_and_refresh() -> str:
        assert (
            main(["ingest", f"--inbox={tmp_path}/inbox", warehouse_arg])
            == main(["refresh", warehouse_arg])
            == 0
        )
        return Catalogue(spark, f"{tmp_path}/out").read("report").first().status

    assert ingest_and_refresh() == "ok"
    write_files(
        tmp_path,
        {"inbox/benefits/202512/more.zip": INPUT_FILES["inbox/benefits/202512/b.zip"]},
    )
    assert ingest_and_refresh() == "warn"
    assert main(["releases", "--changes=202512", warehouse_arg]) == 0
    assert (
        "|previdencia|1       |1000.00     |2      |2000.00    |1000.00"
        in capsys.readouterr().out
    )
    assert main(["restore", "--period=202512", "--release=1", warehouse_arg]) == 0
    assert main(["restore", "--period=202512", "--release=9", warehouse_arg]) == 1
    assert (
        main(["expire", "--days=0", warehouse_arg])
        == main(["releases", warehouse_arg])
        == 0
    )
    assert capsys.readouterr().out.count("|202512|") == 1


def test_ingest_fails_on_file_in_unknown_directory(tmp_path, capsys):
    write_files(tmp_path, {"inbox/benefit/202512/b.zip": b"x"})
    assert (
        main(["ingest", f"--inbox={tmp_path}/inbox", f"--warehouse={tmp_path}/out"])
        == 1
    )
    assert "benefit/202512/b.zip is not under" in capsys.readouterr().err


def test_mesh_requires_place_code_property(tmp_path, capsys):
    triangle = {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 0], [0, 0]]]}
    features = {
        "type": "FeatureCollection",
        "features": [{"properties": {"code": "1"}, "geometry": triangle}],
    }
    write_files(tmp_path, {"places.json": json.dumps(features).encode()})
    command = ["mesh", f"--geojson={tmp_path}/places.json", f"--output={tmp_path}/out"]
    assert main(command) == 1
    assert "the property codarea" in capsys.readouterr().err
    assert main([*command, "--code-property=code"]) == 0


def test_run_exits_with_error_when_period_fails_ingest_gate(tmp_path, capsys):
    assert (
        main(
            [
                "run",
                "--period=202401",
                f"--data={write_tables(tmp_path, TABLES)}",
                f"--warehouse={tmp_path}/out",
            ]
        )
        == 1
    )
    assert "202401 does not pass the ingest gate" in capsys.readouterr().err


def test_query_prints_result_or_writes_parquet(spark, tmp_path, capsys):
    command = [
        "query",
        "classify_employers",
        f"--data={write_tables(tmp_path, TABLES)}",
    ]
    assert main(command) == 0
    assert "|1244   |publico |municipal|3" in capsys.readouterr().out
    assert main([*command, f"--output={tmp_path}/result"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_stream_processes_available_files(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox" / "north.parquet",
        "job_records",
        [make_job("110001", "2062", "2000")],
    )
    path_args = [
        f"--data={write_tables(tmp_path, TABLES)}",
        f"--inbox={tmp_path}/inbox",
        f"--state={tmp_path}/state",
    ]
    assert main(["stream", "payroll", *path_args]) == 0
    assert "|1100011 |privado|1  |2000.00|" in capsys.readouterr().out


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}`" not in docs] == []


def test_read_csv_with_header_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(
        "valor,note,quantidade,especie,row_no,competencia,sheet_id\n1.50,x,007,41,5,202512,9\n"
    )
    assert_rows_equal(
        read_csv_with_header(spark, str(path), schemas.CONTROL_TOTALS_SCHEMA),
        [(9, "202512", 5, "41", "007", "1.50")],
    )
    with pytest.raises(UnfitInputError, match="lacks the columns feed, uf"):
        read_csv_with_header(spark, str(path), schemas.PLACE_ALIASES_SCHEMA)


def test_places_json_is_flattened_from_either_region_hierarchy(spark, tmp_path):
    state = {"UF": {"id": 11, "sigla": "RO", "regiao": {"sigla": "N"}}}
    places = [
        {"id": 1100011, "nome": "São Alfa", "microrregiao": {"mesorregiao": state}},
        {
            "id": 1100022,
            "nome": "Beta",
            "microrregiao": None,
            "regiao-imediata": {"regiao-intermediaria": state},
        },
    ]
    (tmp_path / "places.json").write_text(json.dumps(places, indent=1))
    dimension_df = flatten_places(
        read_places_json(spark, str(tmp_path / "places.json"))
    )
    assert_rows_equal(
        dimension_df,
        [("1100011", "São Alfa", "RO", "N"), ("1100022", "Beta", "RO", "N")],
    )
