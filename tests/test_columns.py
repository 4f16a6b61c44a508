"""Example-based tests for column functions, and property-based tests against reference implementations."""

import csv
import re
import unicodedata
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.building import make_df
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    ANCHORED_PERIOD_PATTERN,
    base_name_key,
    full_name_key,
    locale_cents,
    point_cents,
    safe_divide,
    share,
    truncated_name_key,
    parse_unsigned_int,
)
from townledger.income import website
from townledger.income.rankings import search_key
from townledger.records.similarity import jaro_winkler
from townledger.sources import feeds

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def batch_strategy(elements):
    return st.lists(elements, min_size=40, max_size=80)


def evaluate_expression(spark, expression, values, schema="v string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def assert_expression_results(spark, expression, cases, schema="v string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, schema),
                strict=True,
            )
        )
        == cases
    )


def test_locale_cents_parses_decimal_comma_amounts(spark):
    valid_cases = {
        "1.518,00": 151800,
        " -0,50 ": -50,
        "3009.56": 30095600,
        "7,5": 750,
        "999.999.999.999,99": 10**14 - 1,
    }
    invalid_inputs = [
        "",
        None,
        "R$ 600",
        "1,518,00",
        "1,005",
        ",5",
        "+1",
        "1e3",
        "1,00\n",
        "\t1",
        ". 5",
        "٣",
        "1" * 13,
    ]
    assert_expression_results(
        spark, locale_cents(col("v")), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_point_cents_parses_decimal_point_amounts(spark):
    invalid_inputs = ["1.518,00", "n/d", "", None, "1.", ".5", "1d", "NaN", "1.234"]
    assert_expression_results(
        spark,
        point_cents(col("v")),
        {" 2417.35 ": 241735, "-3": -300, "0.1": 10} | dict.fromkeys(invalid_inputs),
    )


def test_parse_unsigned_int(spark):
    assert_expression_results(
        spark,
        parse_unsigned_int(col("v")),
        {" 007 ": 7, "1.0": None, "-1": None, "1" * 13: None},
    )


@batch_settings
@given(batch_strategy(st.integers(1 - 10**14, 10**14 - 1)))
def test_valid_amounts_round_trip_without_precision_loss(spark, cents):
    amounts = [Decimal(value).scaleb(-2) for value in cents]
    assert (
        evaluate_expression(
            spark, point_cents(col("v")), [f"{amount:f}" for amount in amounts]
        )
        == cents
    )
    assert (
        evaluate_expression(
            spark, (col("v") * CENT).cast(MONEY_TYPE), cents, "v bigint"
        )
        == amounts
    )


def test_safe_divide_returns_null_unless_denominator_is_positive(spark):
    assert_expression_results(
        spark,
        safe_divide(col("a"), col("b")),
        {(1, 4): 0.25, (1, 0): None, (1, -4): None, (1, None): None},
        "a int, b int",
    )


def test_share_is_identical_for_equivalent_fractions(spark):
    thirds = [
        (Decimal(cents) / 100, Decimal(3 * cents) / 100)
        for cents in (10, 70, 110, 151_800)
    ]
    assert set(
        evaluate_expression(
            spark, share(col("a"), col("b")), thirds, "a decimal(18,2), b decimal(18,2)"
        )
    ) == {1 / 3}


@batch_settings
@given(
    batch_strategy(
        st.tuples(
            st.integers(-(10**7), 10**7),
            st.sampled_from([3, 8, 40, 200, 1_000, 10**12 + 1]),
        )
    )
)
def test_rounded_ratio_rounds_exact_value_half_to_even(spark, fractions):
    rounded = evaluate_expression(
        spark,
        website.rounded_ratio(col("a"), col("b"), 2),
        fractions,
        "a bigint, b bigint",
    )
    assert rounded == [float(round(Fraction(*pair), 2)) for pair in fractions]


def test_period_pattern_matches_only_valid_periods(spark):
    cases = {"202512": True, "202513": False, "000000": False, "202512\n": False}
    assert_expression_results(spark, col("v").rlike(ANCHORED_PERIOD_PATTERN), cases)


def test_name_key_normalization(spark):
    name = "Vila d'Água  (ex-Sul)"
    assert_expression_results(
        spark,
        full_name_key(col("v")),
        {name: "VILA D AGUA EX SUL", "1º ﬁm": "1O FIM", "Łódź ß": "ODZ", None: ""},
    )
    assert_expression_results(
        spark,
        truncated_name_key(col("v")),
        {name: "VILA D AGUA", "Armação de Búzios": "ARMACAO DE"},
    )
    assert_expression_results(
        spark,
        base_name_key(col("v")),
        {name: "VILA D AGUA", "a(b)c(d)e": "AE", "a) (b": "A B"},
    )


@batch_settings
@given(
    batch_strategy(
        st.text(
            st.characters(max_codepoint=0x24FF, exclude_categories=["Cn"]), max_size=12
        )
    )
)
def test_name_and_search_keys_match_unicode_normalization(spark, names):
    def expected_full_name_key(name):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFKD", name)
            if not unicodedata.combining(char)
        )
        return " ".join(re.findall("[A-Za-z0-9]+", unaccented)).upper()

    def expected_search_key(name):
        return "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if not 0x300 <= ord(char) <= 0x36F
        ).lower()

    keys = evaluate_expression(spark, full_name_key(col("v")), names)
    assert keys == list(map(expected_full_name_key, names))
    assert evaluate_expression(spark, full_name_key(col("v")), keys) == keys
    assert evaluate_expression(spark, search_key(col("v")), names) == list(
        map(expected_search_key, names)
    )


def test_jaro_winkler_matches_known_scores():
    expected_scores = {
        ("MARTHA", "MARHTA"): 0.961111,
        ("DIXON", "DICKSONX"): 0.813333,
        ("PARATI", "PARATY"): 0.933333,
        ("ACU", "ASSU"): 0.75,
        ("ABCDXXXXXX", "ABCDYYYYYY"): 0.6,
        ("ABCDEF", "BCADEF"): 0.944444,
        ("", ""): 0.0,
    }
    actual_scores = [jaro_winkler(*pair) for pair in expected_scores]
    assert actual_scores == pytest.approx(list(expected_scores.values()), abs=1e-6)


@batch_settings
@given(
    batch_strategy(
        st.tuples(st.text("ABC ", max_size=12), st.text("ABC ", max_size=12))
    )
)
def test_jaro_winkler_matches_duckdb(pairs):
    expected = [
        duckdb.sql(f"SELECT jaro_winkler_similarity('{a}', '{b}')").fetchall()[0][0]
        for a, b in pairs
    ]
    assert [jaro_winkler(*pair) for pair in pairs] == pytest.approx(expected)


def test_formats_money_shares_and_periods(spark):
    money_cases = {
        999: "R$ 999",
        1_250: "R$ 1,2 mil",
        1_350: "R$ 1,4 mil",
        -1_500: "R$ -1,5 mil",
        999_999: "R$ 1.000,0 mil",
        935_800_000: "R$ 935,8 mi",
        2_050_000_001: "R$ 2,1 bi",
    }
    assert_expression_results(
        spark, website.format_compact_money(col("v")), money_cases, "v bigint"
    )
    assert_expression_results(
        spark,
        website.format_share(col("v")),
        {0.2465: "24,6%", 0.0035: "0,4%", 1.0: "100,0%"},
        "v double",
    )
    assert_expression_results(
        spark,
        website.format_period(col("v")),
        {"202503": "março de 2025", "202513": None},
    )


@batch_settings
@given(batch_strategy(st.text('ab;" ', min_size=1, max_size=12)))
def test_split_fields_matches_csv_module(spark, lines):
    expected = [next(csv.reader([line], delimiter=";")) for line in lines]
    assert (
        evaluate_expression(
            spark, feeds.split_fields(col("v"), feeds.INSTALMENT_DIALECT), lines
        )
        == expected
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'x;""' * 200_000 + '";end'
    assert evaluate_expression(
        spark, feeds.split_fields(col("v"), feeds.INSTALMENT_DIALECT), [line]
    ) == [['x;"' * 200_000, "end"]]


def test_only_lf_and_crlf_are_line_terminators(spark):
    assert_expression_results(
        spark,
        feeds.decode_text(col("v"), feeds.BENEFIT_DIALECT),
        {b"a\r\n\xe9\x85\rb": "a\né\x85\rb"},
        "v binary",
    )
    assert_expression_results(
        spark,
        feeds.first_line(col("v"), feeds.REGISTRY_DIALECT),
        {b"\xef\xbb\xbfa,\xff\r\nb": "a,\N{REPLACEMENT CHARACTER}"},
        "v binary",
    )
    assert_expression_results(
        spark,
        feeds.first_line(col("v"), feeds.JOB_DIALECT),
        {b"\xe9,\xf3\n\xe9": "é,ó", b"a": "a", b"": ""},
        "v binary",
    )
