"""Test the match tiers and review reports of both crosswalks, and that linkage never drops or duplicates records."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, size, spark_partition_id

from tests.building import (
    alias,
    benefit,
    make_df,
    make_instalment,
    make_place,
    make_population_row,
    write_tables,
)
from tests.comparing import assert_rows_equal
from townledger.records import link_review, pensions, welfare
from townledger.records.places import candidate_pairs
from townledger.storage import read_current

SAME_PREFIX_PLACES = [
    make_place("1000011", "Santa Maria do Sul"),
    make_place("1000022", "Santa Maria da Serra"),
]
TRUNCATED_NAME_BENEFITS = [
    benefit("00001-Ro-Santa Maria"),
    benefit("00002-Ro-Santa Maria"),
]


def test_colliding_names_link_in_alphabetical_order(spark, tmp_path):
    crosswalk = pensions.benefit_crosswalk(
        spark,
        write_tables(
            tmp_path,
            {"places": SAME_PREFIX_PLACES, "benefits": TRUNCATED_NAME_BENEFITS},
        ),
    )
    assert_rows_equal(
        crosswalk.select("cod_inss", "cod_ibge", "block_size"),
        [("00001", "1000022", 2), ("00002", "1000011", 2)],
    )


def test_block_size_mismatch_falls_back_to_aliases(spark, tmp_path):
    raw_tables = {
        "places": SAME_PREFIX_PLACES,
        "benefits": [*TRUNCATED_NAME_BENEFITS, benefit("00003-Ro-SANTA MARIA")],
        "place_aliases": [
            alias("benefits", "SANTA MARIA", "1000011"),
            alias("instalments", "Santa Maria", "1000022"),
        ],
    }
    assert_rows_equal(
        pensions.benefit_crosswalk(spark, write_tables(tmp_path, raw_tables)).select(
            "cod_inss", "cod_ibge", "origem"
        ),
        [("00001", None, None), ("00002", None, None), ("00003", "1000011", "alias")],
    )


@pytest.fixture(scope="module")
def misspelt(spark, tmp_path_factory):
    """Write five places and two feeds with inconsistent place names, and return the (spark, data_dir) query arguments."""
    labels = [
        "00001-Ro-Assú",
        "00001-Ro-Açu",
        "00001 junk",
        "00002-Ro-Beta",
        "00002-Ro-Gama",
        "00003-Ro-Parati",
        None,
    ]
    names = ["SERRA ALTA (EX-VILA)", "SERRA ALTO", "PARATI", "PARATE", "ACU"]
    raw_tables = {
        "places": [
            make_place(str(code), name)
            for code, name in enumerate(
                ["Serra Alta", "Paraty", "Assú", "Beta", "Gama"], 1
            )
        ],
        "benefits": map(benefit, labels),
        "instalments": [
            make_instalment(str(code), name, "A") for code, name in enumerate(names, 1)
        ]
        + [
            make_instalment("3", "PARATI", "B", "x"),
            make_instalment("9", "PARATY", "A", uf="rj"),
        ],
        "place_aliases": [
            alias("benefits", "Açu", "3"),
            alias("instalments", "ACU", "3"),
            alias("instalments", "PARATI", "3"),
        ],
    }
    return spark, write_tables(tmp_path_factory.mktemp("misspelt"), raw_tables)


def test_records_are_allocated_once_by_code_unless_spellings_conflict(
    spark, misspelt, warehouse
):
    assert_rows_equal(
        pensions.benefits_by_type(*misspelt, warehouse),
        [("202512", "3", "41", "Idade", 3, Decimal(300))],
    )
    ledger = read_current(spark, f"{warehouse}/silver/inss_nao_alocado")
    assert_rows_equal(
        ledger.select("total_rows", "unallocated_rows", "unallocated_amount"),
        [(7, 4, Decimal(400))],
    )


def test_welfare_crosswalk_match_tiers(misspelt):
    assert_rows_equal(
        welfare.welfare_crosswalk(*misspelt).select(
            "municipio", "cod_ibge", "origem", "sim"
        ),
        [
            ("SERRA ALTA (EX-VILA)", "1", "exato", 1.0),
            ("SERRA ALTO", None, None, None),
            ("PARATI", "2", "aproximado", 0.933333333),
            ("PARATE", "2", "aproximado", 0.933333333),
            ("ACU", "3", "alias", 1.0),
            ("PARATY", None, None, None),
        ],
    )


def test_residuals_list_unmatched_sources_and_targets(misspelt):
    assert_rows_equal(
        link_review.link_residuals(*misspelt).drop("period"),
        [
            ("benefits", "source", "RO", "00003", "Parati"),
            ("benefits", "target", "RO", "1", "Serra Alta"),
            ("benefits", "target", "RO", "2", "Paraty"),
            ("instalments", "source", "RO", "2", "SERRA ALTO"),
            ("instalments", "source", "RJ", "9", "PARATY"),
            ("instalments", "target", "RO", "4", "Beta"),
            ("instalments", "target", "RO", "5", "Gama"),
        ],
    )


def test_audit_distinguishes_conflicting_codes_from_shared_places(misspelt):
    assert_rows_equal(
        link_review.crosswalk_audit(*misspelt).drop("period"),
        [
            ("benefits", 5, 4, 80.0, 3, 0, 1, 1, 0),
            ("instalments", 6, 4, 400 / 6, 1, 2, 1, 0, 1),
        ],
    )


def test_similarity_ties_are_broken_by_code(misspelt):
    weakest_links = link_review.weakest_fuzzy_links(*misspelt).select(
        "rank_no", "municipio", "nome", "n_instalments", "valor"
    )
    assert_rows_equal(
        weakest_links,
        [(1, "PARATI", "Paraty", 2, 600), (2, "PARATE", "Paraty", 1, 600)],
    )
    one_to_one_links = link_review.link_one_to_one(*misspelt).drop("period", "uf")
    assert_rows_equal(
        one_to_one_links,
        [("3", "2", "2", 0.933333333, False), ("4", "2", None, None, True)],
    )


def test_only_unmatched_places_are_suggested_as_aliases(misspelt):
    suggestions = link_review.alias_suggestions(*misspelt).select(
        "nome_inss", "choice", "nome", "distance"
    )
    assert_rows_equal(
        suggestions, [("Parati", 1, "Paraty", 1), ("Parati", 2, "Serra Alta", 7)]
    )


def test_candidate_pairs_are_deduplicated_and_evenly_partitioned_for_skewed_state(
    spark,
):
    names = spark.range(0, 40_000, numPartitions=1).select(
        (202511 + col("id") % 2).cast("string").alias("period"),
        lit("RO").alias("uf"),
        floor(col("id") / 2).cast("string").alias("key"),
        lit(None).cast("string").alias("cod_ibge"),
    )
    places = make_df(
        spark,
        "uf string, cod_ibge string, place_key string",
        [("RO", "1", "A"), ("RO", "2", "A"), ("RO", "3", "B")],
    )
    partition_counts = (
        candidate_pairs(names, places)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.sum(size("candidates")))
    )
    _, n_pairs, n_candidates = zip(*partition_counts.collect())
    assert (sum(n_pairs), sum(n_candidates)) == (20_000 * 2, 40_000 * 3)
    assert max(n_pairs) < 1.2 * sum(n_pairs) / spark.sparkContext.defaultParallelism


def test_family_paid_under_two_codes_for_same_place_is_counted_once(spark, tmp_path):
    payments = [
        make_instalment("0001", "ALFA", "A"),
        make_instalment("0002", "ALFA", " A"),
        make_instalment("0002", None, " "),
    ]
    totals = welfare.welfare_two_bases(
        spark,
        write_tables(
            tmp_path, {"places": [make_place("1", "Alfa")], "instalments": payments}
        ),
    )
    assert_rows_equal(totals.select("familias_ref", "valor_ref"), [(1, Decimal(1800))])


def test_code_register_upsert_keeps_last_known_place(spark, warehouse):
    history = [
        ("202509", "a", "1"),
        ("202510", "a", None),
        ("202511", "a", "2"),
        ("202512", "a", None),
    ]
    history += [
        ("202509", "b", None),
        ("202510", "c", "3"),
        ("202510", "c", "3"),
        ("202512", "c", "3"),
    ]
    crosswalk = make_df(
        spark, "period string, cod_inss string, code_place string", history
    )
    for period in ("202509", "202510", "202510", "202511", "202512", "202511"):
        link_review.upsert_code_register(crosswalk, period, warehouse)
    assert_rows_equal(
        read_current(spark, warehouse),
        [
            ("a", "202509", "202512", 4, "2", "202511", 1),
            ("b", "202509", "202509", 1, None, None, 0),
            ("c", "202510", "202512", 2, "3", "202512", 0),
        ],
    )


def test_regression_requires_variance_and_flags_mismatched_link_as_outlier(
    spark, tmp_path
):
    place_ids = range(1, 40)
    counts = {
        "202301": {1: 5},
        "202401": {1: 1, 2: 2, 3: 3},
        "202501": {1: 5},
        "202502": {n: n for n in place_ids},
    }
    counts["202503"] = {**counts["202502"], 20: 900}
    raw_tables = {
        "places": [make_place(str(n), f"Vila {n}") for n in place_ids],
        "population": [
            row
            for n in place_ids
            for row in (
                make_population_row(str(n), 30, 100 * n),
                make_population_row(str(n), 30, 500, "2024"),
            )
        ],
        "benefits": [
            benefit(f"{n:05}-Ro-Vila {n}", period=period)
            for period in counts
            for n in counts[period]
            for _ in range(counts[period][n])
        ],
    }
    input_dir = write_tables(tmp_path, raw_tables)
    assert_rows_equal(
        link_review.link_plausibility(spark, input_dir).filter(
            col("period") != "202503"
        ),
        [
            ("202301", 0, None, None),
            ("202401", 3, None, None),
            ("202501", 1, None, None),
            ("202502", 39, 1.0, 1.0),
        ],
    )
    fitted_rows = link_review.link_outliers(spark, input_dir).collect()
    assert [(row.period, row.cod_ibge) for row in fitted_rows if row.suspect] == [
        ("202503", "20")
    ]
    assert {row.period for row in fitted_rows if row.slope is None} == {
        "202401",
        "202501",
    }
