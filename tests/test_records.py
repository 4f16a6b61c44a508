"""Tests for the jobs that analyse the three large feeds, using small synthetic inputs and hand-computed results."""

import pytest
from pyspark.sql.functions import col

from tests.building import (
    benefit,
    make_control_row,
    make_df,
    make_instalment,
    make_job,
    make_place,
    make_registry_row,
    write_tables,
)
from tests.comparing import assert_rows_equal
from townledger.records import payroll, pensions, profiling, reconciliation, welfare

ALFA = "00001-Ro-Alfa"
BETA = "00002-Ro-Beta"
GAMA = "00003-Rj-Gama"
CELLS_SCHEMA = "feed string, period string, field string, raw string"


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes raw tables, with three default places, and returns the query arguments."""
    places = [
        make_place("1100011", "Alfa"),
        make_place("1100022", "Beta"),
        make_place("3300033", "Gama", "RJ", "SE"),
    ]
    return lambda **tables: (
        spark,
        write_tables(tmp_path, {"places": places, **tables}),
    )


def test_place_labels_are_trimmed_counted_and_split(given):
    labels = [
        " 05045-Ce- São-Luís ",
        "05045-Ce- São-Luís",
        "05045-Ce-",
        "07512-AV-Name",
        None,
        " ",
    ]
    assert_rows_equal(
        pensions.split_place_labels(*given(benefits=map(benefit, labels))).drop(
            "period"
        ),
        [
            ("05045-Ce- São-Luís", True, "05045", "CE", "São-Luís", 2),
            ("05045-Ce-", True, "05045", "CE", "", 1),
            ("07512-AV-Name", False, None, None, None, 1),
            ("", False, None, None, None, 2),
        ],
    )


def test_payment_location_mismatch_bias_and_hub_catchments(given):
    flows = [
        (ALFA, "00001-Ro-Alpha"),
        *[(ALFA, BETA)] * 2,
        (BETA, GAMA),
        *[(GAMA, GAMA)] * 3,
        (GAMA, "abroad"),
    ]
    query_args = given(
        benefits=[
            benefit(residence, paid_at=payment_place)
            for residence, payment_place in flows
        ]
    )
    assert_rows_equal(
        pensions.location_mismatch(*query_args), [("202512", 8, 7, 3, 1, 37.5)]
    )
    assert_rows_equal(
        pensions.payment_place_bias(*query_args).drop("period"),
        [
            ("1100011", 3, 300, 1, 100, 1, -200 / 3),
            ("1100022", 1, 100, 2, 200, 0, 100.0),
            ("3300033", 3, 300, 4, 400, 3, 100 / 3),
        ],
    )
    assert_rows_equal(
        pensions.payment_hub_catchments(*query_args).drop("period"),
        [
            ("00001", 1, "00002", "00003", 2, 3),
            ("00002", 2, "00003", "00003", 1, 3),
            ("00003", 4, None, "00003", 0, 3),
        ],
    )


def test_reconciles_each_benefit_type_against_control_totals(given):
    benefits = [
        benefit(ALFA, kind=" 41"),
        benefit(None, "x", kind="41"),
        benefit(ALFA, kind="21"),
        benefit(ALFA, kind="7"),
    ]
    control_rows = [
        make_control_row(4, "9", "9.00"),
        make_control_row(5, "1", "40.00"),
        make_control_row(5, "1", "60.00", sheet=2),
        make_control_row(6, "1", "99.00", kind="21 - Pensão"),
        make_control_row(7, "3", "30.00", kind="07 - Rural"),
        make_control_row(8, "5", "-", kind="7"),
    ]
    assert_rows_equal(
        reconciliation.reconcile_by_category(
            *given(benefits=benefits, control_totals=control_rows)
        ).drop("period"),
        [
            ("41", 2, 100, 2, 100, 0, 0, "equal"),
            ("21", 1, 100, 1, 99, 0, 1, "differs"),
            ("7", 1, 100, 0, 0, 1, 100, "records_only"),
            ("07", 0, 0, 3, 30, -3, -30, "official_only"),
        ],
    )


def test_mode_normalizes_amount_formats_and_breaks_ties_by_lowest_value(given):
    amounts = [
        "1.518,00",
        "1518",
        "900,0",
        " 900,00",
        "x",
        "x",
        "x",
        *(f"{number},50" for number in range(996)),
    ]
    job_specs = [
        ("110001", "1244"),
        ("110002", "1031"),
        ("110001", "2062"),
        ("110001", "2062"),
        ("330003", "1015"),
    ]
    query_args = given(
        benefits=[benefit(ALFA, amount) for amount in amounts],
        job_records=[make_job(*spec, "1") for spec in job_specs],
    )
    assert_rows_equal(
        profiling.modal_values(*query_args),
        [
            ("benefit_amount", "202512", "todos", "900.00", 2, 0.002),
            ("public_legal_form", "2025", "N", "1031", 1, 0.5),
            ("public_legal_form", "2025", "SE", "1015", 1, 1.0),
        ],
    )
    assert_rows_equal(
        profiling.frequent_amounts(*query_args).drop("feed", "period"),
        [(900, 1000, 2), (1518, 1000, 2)],
    )


def test_profile_counts_values_absent_from_previous_period_as_new(given):
    values_by_period = {
        "202509": ["7", "São 1"],
        "202510": [None, " ", "7 "],
        "202512": [" 7", "7", "São 1", "1.518,00", "2.000,5"],
    }
    benefits = [
        benefit(ALFA, value, period)
        for period in values_by_period
        for value in values_by_period[period]
    ]
    profile_df = profiling.raw_feed_profile(*given(benefits=benefits))
    assert_rows_equal(
        profile_df.filter(col("field") == "vl_liquido").drop("feed", "field"),
        [
            ("202509", 2, 0, 0, 0, 2, 5, "9", 1, None),
            ("202510", 3, 1, 1, 1, 1, 1, "9", 1, 0),
            ("202512", 5, 0, 0, 1, 4, 8, "9", 2, 3),
        ],
    )


@pytest.mark.parametrize(
    ("feed", "period"), [("jobs", None), ("another", ""), (None, "2025")]
)
def test_profile_counts_padded_variants_as_one_value_for_any_feed_and_period(
    spark, feed, period
):
    raw_values = ["7", "7", " 7", "7  ", "7  ", "\t7", "", "  ", None, None]
    cells_df = make_df(
        spark, CELLS_SCHEMA, [(feed, period, "f", value) for value in raw_values]
    )
    profile_df = profiling.profile_fields(cells_df)
    assert list(map(tuple, profile_df.collect())) == [
        (feed, period, "f", 10, 2, 2, 3, 2, 2, "9", 5, None)
    ]


def test_empty_input_returns_empty_profile(spark):
    assert profiling.profile_fields(make_df(spark, CELLS_SCHEMA, [])).isEmpty()


def test_payroll_metrics_with_missing_december_pay(given):
    wages = [("3000", None), ("500", None), ("0", "1000"), (None, "0"), ("n/d", "1500")]
    jobs = [make_job("110001", "1244", *wage) for wage in wages]
    jobs += [
        make_job("110001", "1244", "100", abandoned="1"),
        make_job("110002", "1023", None),
        make_job("999999", "2062", "2000"),
    ]
    query_args = given(job_records=jobs)
    assert_rows_equal(
        payroll.payroll_completeness(*query_args).drop("ano"),
        [
            ("publico", "municipal", 5, 2, 1, 2, 40.0, 60.0),
            ("publico", "estadual", 1, 1, 0, 0, 100.0, 100.0),
            ("privado", "", 1, 0, 0, 0, 0.0, 0.0),
        ],
    )
    assert_rows_equal(
        payroll.public_payroll_shortfall(*query_args).drop("ano"),
        [
            ("1100011", 5, 15_000.0, 3500, 6000, 3500 / 15_000, 0.4),
            ("1100022", 1, None, 0, 0, None, None),
        ],
    )
    assert_rows_equal(
        payroll.wage_mean_sensitivity(*query_args).drop("ano", "uf", "setor"),
        [
            ("active", 7, 3600, 3600 / 7),
            ("kept", 6, 3500, 3500 / 6),
            ("paid", 2, 3500, 1750.0),
            ("band", 1, 3000, 3000.0),
        ],
    )


def test_arrears_are_counted_in_calendar_months(given):
    due_periods = ["202601", "202601", "202511", "202602", "000000"]
    payments = [
        make_instalment("0001", "ALFA", "A", "100,00", "202601", due)
        for due in due_periods
    ]
    assert_rows_equal(
        welfare.arrears_profile(*given(instalments=payments)).drop("period", "uf"),
        [(0, 2, 1, 200, 0.4), (2, 1, 1, 100, 0.2), (-1, 2, 1, 200, 0.4)],
    )


def test_turnover_counts_retained_new_moved_and_exited_families(given):
    previous_recipients = [
        ("1", "stays"),
        ("1", "moves"),
        ("1", "leaves"),
        ("1", "spreads"),
        ("1", "only arrears now"),
    ]
    current_recipients = [
        ("1", "stays"),
        ("1", "stays"),
        ("2", "moves"),
        ("2", "joins"),
        ("1", "spreads"),
        ("2", "spreads"),
        ("2", " "),
    ]
    payments = [
        make_instalment(code, "ALFA", nis, period="202509")
        for code, nis in previous_recipients
    ]
    payments += [make_instalment(code, "ALFA", nis) for code, nis in current_recipients]
    payments.append(make_instalment("1", "ALFA", "only arrears now", due="202510"))
    assert_rows_equal(
        welfare.recipient_turnover(*given(instalments=payments)),
        [
            ("202512", "RO", "1", "202509", 2, 0, 0, 1, 2),
            ("202512", "RO", "2", "202509", 0, 1, 2, 0, 0),
        ],
    )


def test_detects_families_with_multiple_instalments_for_same_month(given):
    payments = [
        make_instalment("1", "ALFA", "A", period="202510"),
        make_instalment("2", "BETA", " A", "x", due="202510"),
        make_instalment(None, "BETA", "A", "50,00", due="202510"),
        make_instalment("1", "ALFA", "A"),
        *[
            make_instalment("1", "ALFA", "B", due="202513"),
            make_instalment("1", "ALFA", " "),
        ]
        * 2,
    ]
    assert_rows_equal(
        welfare.multiple_instalment_families(*given(instalments=payments)),
        [("A", "202510", 3, 2, 2, "202510", "202512", 650)],
    )


def test_mean_family_size_underestimates_welfare_headcount(given):
    payments = [
        make_instalment("1", "ALFA", "A"),
        make_instalment("1", "ALFA", "B"),
        make_instalment("2", "BETA", "C"),
    ]
    registry = [
        make_registry_row("110001", "10", "25", "8", " 4.0"),
        make_registry_row("110002", "10", "20", "0", ".5"),
    ]
    assert_rows_equal(
        welfare.welfare_headcount_check(
            *given(instalments=payments, household_registry=registry)
        ).drop("period"),
        [("1100011", 2, 8, 5.0, 0.625, 0.625), ("1100022", 1, 0, 2.0, None, None)],
    )
