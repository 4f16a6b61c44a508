"""Tests for pipeline runs: quality gates, resuming after failure, backfills and idempotent reruns."""

from functools import partial
from pathlib import Path

import pytest

from tests.building import (
    make_arc,
    benefit,
    make_control_row,
    make_inputs,
    make_instalment,
    make_job,
    make_registry_row,
    make_population_row,
    shape,
    write_tables,
)
from tests.comparing import assert_rows_equal
from tests.four_towns import ALFA, TABLES, make_tables_for_periods
from townledger.errors import ConfigurationError, MissingTableError, UnfitInputError
from townledger.execution import run_concurrently
from townledger.geometry import maps
from townledger.income import monthly
from townledger.income.releases import Catalogue, Draft
from townledger.records import payroll, pensions, places, reconciliation, welfare
from townledger.storage import collect_periods, read_current


def list_data_files(warehouse: str, pattern: str = "**") -> set[Path]:
    return set(Path(warehouse).glob(f"{pattern}/part-*"))


def test_period_failing_quality_gate_writes_nothing(spark, warehouse):
    invalid_tables = {
        **TABLES,
        "benefits": [*TABLES["benefits"], benefit("26001-Ro-Alfa", "R$ 1")],
    }
    assert not monthly.run_month(
        make_inputs(spark, invalid_tables), warehouse, "202512"
    )
    assert not Path(warehouse).exists()


def test_failed_run_is_not_published_and_resumes_from_failed_stage(
    spark, warehouse, monkeypatch
):
    inputs = make_inputs(spark, TABLES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(monthly, "data_dictionary", lambda columns: 1 / 0)
        monthly.run_month(inputs, warehouse, "202512")
    silver_files = list_data_files(warehouse, "silver/**")
    assert monthly.get_completed_stages(spark, warehouse, "202512") == ("silver",)
    assert monthly.get_published_periods(spark, warehouse) == []

    assert monthly.run_month(inputs, warehouse, "202512")
    assert list_data_files(warehouse, "silver/**") == silver_files
    assert Catalogue(spark, warehouse).read("panel").count() == 4
    all_files = list_data_files(warehouse)
    assert monthly.run_month(inputs, warehouse, "202512")
    assert list_data_files(warehouse) == all_files


def test_backfill_continues_after_invalid_month_and_skips_completed_months(
    spark, warehouse
):
    tables = make_tables_for_periods("202510", "202511", "202512")
    tables["benefits"].append(benefit("26001-Ro-Alfa", None, period="202511"))
    tables["control_totals"].append(make_control_row(6, "1", "100.00"))
    inputs = make_inputs(spark, tables)
    monthly.backfill(inputs, warehouse, limit=1)
    first_run_files = list_data_files(warehouse)
    assert_rows_equal(
        monthly.backfill(inputs, warehouse).drop("massa_total"),
        [
            ("202510", "published", 4),
            ("202511", "stopped", None),
            ("202512", "published_with_warning", 4),
        ],
    )
    assert list_data_files(warehouse, "**/period=202510") == first_run_files
    assert list_data_files(warehouse, "**/period=202511") == set()


def test_sources_load_independently_and_refresh_resets_downstream_stages(
    spark, warehouse
):
    inputs = make_inputs(spark, make_tables_for_periods("202603"))
    monthly.refresh_sources(inputs, warehouse, "202603", year="2025", skip_jobs=True)
    assert monthly.get_completed_stages(spark, warehouse, "202603") == ()
    with pytest.raises(MissingTableError, match="silver/rais"):
        Draft.begin(spark, warehouse, ["202603"]).pin(monthly.RELEASE_SOURCES)

    benefit_files = list_data_files(warehouse, "silver/inss/**")
    monthly.refresh_sources(inputs, warehouse, "202603", year="2025", sources=["jobs"])
    assert monthly.run_month(inputs, warehouse, "202603", year="2025", until="panel")
    assert monthly.get_completed_stages(spark, warehouse, "202603") == (
        "silver",
        "panel",
    )
    assert list_data_files(warehouse, "silver/inss/**") == benefit_files
    panel_df = Draft.resume(Catalogue(spark, warehouse), "202603").read("panel")
    assert_rows_equal(
        panel_df.groupBy("period").sum("salario_privado_n", "pop_total"),
        [("202603", 4, 109_000)],
    )

    monthly.refresh_sources(inputs, warehouse, "202603", sources=["registry"])
    assert monthly.get_completed_stages(spark, warehouse, "202603") == ("silver",)
    assert Catalogue(spark, warehouse).year_of("202603") == "2025"


def test_run_writes_only_tables_for_selected_sources(spark, tmp_path):
    shared_tables = [("dim_municipio", 4, 4), ("populacao", 3, 3)]
    first_run_tables = [
        ("depara_inss", 2, 2),
        ("inss", 2, 2),
        ("inss_nao_alocado", 1, 0),
        ("cadunico", 1, 1),
    ]
    second_run_tables = [("bolsa_familia", 1, 1), ("rais", 6, 3)]
    assert_rows_equal(
        monthly.silver_run_selected_sources(spark, write_tables(tmp_path, TABLES)),
        [(1, *table, True) for table in shared_tables + first_run_tables]
        + [
            (2, *table, table not in first_run_tables)
            for table in shared_tables + first_run_tables + second_run_tables
        ],
    )


@pytest.mark.parametrize(
    ("source", "change", "message"),
    [
        (
            "benefits",
            {"benefits": [benefit("26001-Ro-Alfa", "x")]},
            "1 unreadable benefit amounts in 202512",
        ),
        (
            "registry",
            {"household_registry": [make_registry_row("110001", "n/d", "2", "1", "1")]},
            "unreadable registry",
        ),
        (
            "registry",
            {"household_registry": []},
            "nothing usable in the registry extract",
        ),
        ("welfare", {"instalments": []}, "nothing usable in the welfare extract"),
        (
            "registry",
            {"population": [make_population_row("110001", 20, 5)]},
            "nothing usable in the population extract",
        ),
    ],
)
def test_strict_refresh_fails_before_writing(spark, warehouse, source, change, message):
    with pytest.raises(UnfitInputError, match=message):
        monthly.refresh_sources(
            make_inputs(spark, TABLES | change), warehouse, "202512", sources=[source]
        )
    assert not Path(warehouse).exists()


def test_source_jobs_reject_invalid_input_before_writing(spark, warehouse, tmp_path):
    invalid_tables = {
        "benefits": [benefit("26001-Ro-Alfa", "x")],
        "household_registry": [],
        "population": [make_population_row("110001", 20, 5)],
        "job_records": [
            *TABLES["job_records"],
            make_job("999999", "2062", None, year="2031"),
        ],
    }
    raw_dir = write_tables(tmp_path / "raw", TABLES | invalid_tables)
    with pytest.raises(UnfitInputError, match="1 unreadable benefit amounts"):
        pensions.benefits_by_type(spark, raw_dir, warehouse, strict=True)
    with pytest.raises(UnfitInputError, match="extract is empty"):
        places.household_profile(spark, raw_dir, warehouse)
    with pytest.raises(UnfitInputError, match="no population code"):
        places.population_by_place(spark, raw_dir, warehouse)
    with pytest.raises(
        UnfitInputError, match="no minimum wage is known for the year 2031"
    ):
        payroll.payroll_by_sector(spark, raw_dir, warehouse)
    with pytest.raises(
        UnfitInputError, match="no minimum wage is known for the year 2031"
    ):
        monthly.refresh_sources(
            make_inputs(spark, TABLES | invalid_tables),
            warehouse,
            "203112",
            sources=["jobs"],
            strict=False,
        )
    assert not Path(warehouse).exists()


def test_rerun_with_no_matched_rows_clears_its_period(spark, warehouse, tmp_path):
    boundary_tables = {
        "boundary_arcs": [make_arc(0, (0, 0), (0, 1), (1, 0), (0, 0))],
        "boundary_shapes": [shape(ALFA, "[[0]]")],
    }
    initial_tables = make_tables_for_periods("202412", "202512") | boundary_tables
    initial_tables["job_records"] = [
        make_job("110001", "2062", "2000", year=year) for year in ("2024", "2025")
    ]
    initial_tables["population"] = [
        make_population_row(ALFA, 30, 9, year) for year in ("2024", "2025")
    ]
    unmatched_tables = initial_tables | {
        "benefits": [benefit("26009-Ro-Nowhere")],
        "instalments": [make_instalment("0009", "NOWHERE", "A")],
        "household_registry": [make_registry_row("999999", "1", "1", "1", "1")],
        "job_records": [make_job("999999", "2062", "2000")],
        "population": [
            make_population_row(ALFA, 30, 9, "2024"),
            make_population_row("9999999", 30, 9),
        ],
    }
    jobs = [
        places.population_by_place,
        pensions.benefits_by_type,
        welfare.welfare_two_bases,
        places.household_profile,
    ]
    jobs += [payroll.payroll_by_sector, maps.dominant_line_map, maps.state_map_layer]

    for name, tables, expected_years in (
        ("first", initial_tables, ["2024", "2025"]),
        ("second", unmatched_tables, ["2024"]),
    ):
        raw_dir = write_tables(tmp_path / name, tables)
        for df in run_concurrently(
            spark, *(partial(query, spark, raw_dir, warehouse) for query in jobs)
        ):
            assert [
                period[:4] for period in collect_periods(df, df.columns[0])
            ] == expected_years
    expected_unallocated = {
        "silver/inss_nao_alocado": 100,
        "reports/welfare_totals": 600,
        "yearly/job_exclusions": 2000,
    }
    for table, amount in expected_unallocated.items():
        totals_df = read_current(
            spark, f"{warehouse}/{table}", ["2025" if "yearly" in table else "202512"]
        )
        assert_rows_equal(
            totals_df.select("total_amount", "unallocated_amount"), [(amount, amount)]
        )


def test_each_quality_check_fails_independently_in_query_and_pipeline(spark, tmp_path):
    expected = {
        "202501": [],
        "202502": ["nothing usable in the benefits extract"],
        "202503": ["nothing usable in the welfare extract"],
        "202504": ["nothing usable in the registry extract"],
        "202405": ["nothing usable in the jobs extract"],
        "202306": ["nothing usable in the population extract"],
        "202507": ["1 unreadable benefit amounts"],
    }
    tables = {
        "places": TABLES["places"],
        "benefits": [
            benefit("x", period=period) for period in expected if period != "202502"
        ],
        "instalments": [
            make_instalment("1", "X", "A", "?", period)
            for period in expected
            if period != "202503"
        ],
        "household_registry": [
            make_registry_row(*"11111", period=period)
            for period in expected
            if period != "202504"
        ],
        "job_records": [
            make_job("0", "2062", None, year=year) for year in ("2023", "2025")
        ],
        "population": [
            make_population_row(ALFA, 1, 1),
            make_population_row(ALFA, 1, 1, "2024"),
            make_population_row("unknown", 1, 1, "2023"),
        ],
    }
    tables["benefits"].append(benefit("x", "?", "202507"))
    assert_rows_equal(
        reconciliation.ingest_gate(spark, write_tables(tmp_path, tables)),
        [
            ("202501", 1, 100, 0, 1, 1, 1, 1, 1, True),
            ("202502", 0, 0, 0, 1, 1, 1, 1, 1, False),
            ("202503", 1, 100, 0, 0, 0, 1, 1, 1, False),
            ("202504", 1, 100, 0, 1, 1, 1, 1, 0, False),
            ("202405", 1, 100, 0, 1, 1, 0, 1, 1, False),
            ("202306", 1, 100, 0, 1, 1, 1, 0, 1, False),
            ("202507", 2, 100, 1, 1, 1, 1, 1, 1, False),
        ],
    )
    aggregates = monthly.aggregate_sources(
        make_inputs(spark, tables),
        list(expected),
        None,
        [*monthly.SOURCES, "population"],
    )
    counts_by_period = monthly.get_quality_gate_counts(aggregates, list(expected))
    assert {
        period: reconciliation.get_failed_checks(counts)
        for period, counts in counts_by_period.items()
    } == expected


def test_rejects_invalid_parameters(spark, warehouse):
    inputs = make_inputs(spark, {})
    with pytest.raises(ConfigurationError, match="YYYYMM"):
        monthly.run_month(inputs, warehouse, "../2025")
    with pytest.raises(ConfigurationError, match="unknown sources"):
        monthly.refresh_sources(inputs, warehouse, "202512", sources=["pensions"])
