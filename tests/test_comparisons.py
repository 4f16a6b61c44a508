"""Tests for findings, rankings, search and maps, using published panels small enough to verify by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import (
    make_arc,
    make_df,
    make_instalment,
    make_job,
    make_lookup,
    make_place,
    publish_test_release,
    make_population_row,
    shape,
    write_tables,
)
from tests.comparing import assert_rows_equal
from townledger.domain import INCOME_LINES
from townledger.execution import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from townledger.geometry import maps
from townledger.income import findings, panel, rankings
from townledger.storage import read_current

PRIVATE, PUBLIC, PENSION, WELFARE = (line.key for line in INCOME_LINES)


def make_town(
    code, amounts, municipal=0, uf="RO", region="N", population=10, period="202512"
) -> tuple:
    """Build a synthetic town row from its four amounts, given in `INCOME_LINES` order."""
    return (
        period,
        code,
        uf,
        region,
        population,
        Decimal(municipal),
        *map(Decimal, amounts),
    )


@pytest.fixture
def publish(spark, warehouse, tmp_path):
    """Return a function that publishes towns as a panel and returns the query arguments.

    Each income line with a non-zero amount gets a record count of two.
    """

    def publish_towns(*towns: tuple, **raw_tables):
        amount_cols = [
            "salario_publico_municipal_massa",
            *(line.amount for line in INCOME_LINES),
        ]
        schema = "period string, cod_ibge string, uf string, regiao string, pop_total bigint, "
        places_df = make_df(
            spark,
            schema + ", ".join(f"{col_name} decimal(18,2)" for col_name in amount_cols),
            towns,
        )
        panel_df = panel.with_indicators(
            places_df.withColumns(
                {"nome": col("cod_ibge"), "pop_adulta": col("pop_total")}
            )
            .withColumns(
                {
                    col_name.replace("_massa", "_n"): 2
                    * (col(col_name) != 0).cast("bigint")
                    for col_name in amount_cols
                }
            )
            .withColumns({line.base_count: col(line.count) for line in INCOME_LINES})
            .withColumns({line.base_amount: col(line.amount) for line in INCOME_LINES})
        )
        publish_test_release(
            warehouse, sorted({period for period, *_ in towns}), panel=panel_df
        )
        return spark, write_tables(tmp_path / "raw", raw_tables), warehouse

    return publish_towns


def test_transfers_must_strictly_exceed_wages(publish):
    query_args = publish(
        make_town("tie", (10, 99, 6, 4)),
        make_town("a cent more", (10, 0, 6, "4.01")),
        make_town("no wages", (0, 0, 1, 0)),
        make_town("no income", (-5, 0, 5, 0)),
        make_town("no size", (0, 0, 1, 0), population=None),
        make_town("larger", (10, 0, 1, 0), population=5000),
    )
    assert_rows_equal(
        findings.transfers_exceed_wages(*query_args).drop("period"),
        [("ate_5k", 3, 2, 200 / 3), ("5k_20k", 1, 0, 0.0)],
    )


def test_municipal_payroll_must_strictly_exceed_every_other_line(publish):
    query_args = publish(
        make_town("tie", (1, 50, 10, 1), municipal=10),
        make_town("a cent more", (10, 11, 10, 10), municipal="10.01"),
        make_town("state payroll only", (0, 50, 0, 0), region="S"),
        make_town("no region", (0, 5, 0, 0), municipal=5, region=None),
    )
    assert_rows_equal(
        findings.local_payroll_leads(*query_args).drop("period"),
        [("N", 2, 1, 50.0), ("S", 1, 0, 0.0)],
    )


def test_dominant_line_and_line_ranking_break_ties_differently(publish):
    query_args = publish(make_town("even", (5, 5, 5, 5)))
    assert_rows_equal(
        findings.dominant_line(*query_args), [("202512", "even", PRIVATE, 5, PUBLIC, 0)]
    )
    ranks_df = findings.rank_lines_in_place(*query_args).select("rank_no", "linha")
    assert_rows_equal(ranks_df, enumerate([PENSION, PRIVATE, PUBLIC, WELFARE], 1))


def test_dominance_distribution_includes_lines_with_zero_count(publish):
    query_args = publish(
        make_town("a", (0, 0, 0, 9)),
        make_town("b", (0, 0, 1, 9)),
        make_town("c", (0, 9, 0, 0), uf="AC"),
        make_town("d", (0, 0, 9, 0), uf=None),
    )
    areas_df = (
        findings.dominance_distribution(*query_args)
        .filter(col("area").isin("N", "RO"))
        .drop("period", "escopo")
    )
    expected_region = [
        (WELFARE, 2, 50.0, 1),
        (PUBLIC, 1, 25.0, 2),
        (PENSION, 1, 25.0, 3),
        (PRIVATE, 0, 0.0, 4),
    ]
    expected_state = [
        (WELFARE, 2, 100.0, 1),
        (PRIVATE, 0, 0.0, 2),
        (PUBLIC, 0, 0.0, 3),
        (PENSION, 0, 0.0, 4),
    ]
    assert_rows_equal(
        areas_df,
        [("N", *row) for row in expected_region]
        + [("RO", *row) for row in expected_state],
    )


def test_rollups_use_ratio_of_sums_not_average_of_ratios(publish):
    query_args = publish(
        make_town("a", (90, 0, 10, 0)),
        make_town("b", (0, 0, 300, 0), population=30),
        make_town("c", (0, 0, 50, 50), population=None),
    )
    assert_rows_equal(
        panel.national_composition(*query_args).drop("period", "unidade"),
        [
            (PRIVATE, 2, 90, 0.18, 1),
            (PUBLIC, 0, 0, 0.0, 0),
            (PENSION, 6, 360, 0.72, 3),
            (WELFARE, 2, 50, 0.1, 1),
        ],
    )
    pensions_df = (
        panel.composition_rollup(*query_args)
        .filter(col("linha") == PENSION)
        .drop("period", "escopo", "linha")
    )
    assert_rows_equal(
        pensions_df,
        [(area, 3, 6, 360, 0.72, 60.0, 10.0) for area in ("todos", "N", "RO")],
    )


def test_equal_shares_tie_in_percentiles_bins_and_rankings(publish):
    query_args = publish(
        make_town("a", (9, 0, 1, 0)),
        make_town("c", (4, 0, 1, 0)),
        make_town("b", (28, 0, 7, 0)),
        make_town("d", (0, 0, 3, 0)),
    )
    pensions_df = rankings.national_percentile(*query_args).filter(
        col("linha") == PENSION
    )
    assert_rows_equal(
        pensions_df.select("cod_ibge", "percentile"),
        [("a", 0.0), ("b", 25.0), ("c", 25.0), ("d", 75.0)],
    )

    bins_df = (
        rankings.share_distribution(*query_args)
        .filter(col("linha") == PENSION)
        .drop("period", "porte", "linha")
    )
    assert_rows_equal(
        bins_df,
        [(2, 1, 10, 0.1, 25.0), (4, 2, 20, 0.2, 75.0), (19, 1, 10, 0.95, 100.0)],
    )

    top_df = rankings.exposure_by_size_band(*query_args, top=2).select(
        "measure", "rank_no", "cod_ibge", "n_ranked", "median_part"
    )
    assert_rows_equal(
        top_df,
        [
            (PRIVATE, 1, "a", 3, 0.8),
            (PRIVATE, 2, "b", 3, 0.8),
            (PENSION, 1, "d", 4, 0.2),
            (PENSION, 2, "b", 4, 0.2),
        ],
    )


def test_change_is_null_when_line_is_absent_in_either_period(publish):
    query_args = publish(
        make_town("a", (40, 10, 0, 0), period="202509"), make_town("a", (30, 0, 35, 0))
    )
    assert_rows_equal(
        findings.period_comparison(*query_args).drop("period", "cod_ibge"),
        [
            (PRIVATE, "202509", "both", 0, -10, -25.0, True),
            (PUBLIC, "202509", "vanished", None, None, None, True),
            (PENSION, "202509", "appeared", None, None, None, True),
            (WELFARE, "202509", "neither", None, None, None, True),
        ],
    )


def test_public_pay_method_can_change_dominant_line(spark, tmp_path):
    raw_tables = {
        "places": [make_place("1100011", "Alfa"), make_place("1100022", "Beta")],
        "instalments": [make_instalment("0001", "ALFA", "A", "600,00")],
        "job_records": [
            make_job("110001", "1244", "500", "100"),
            make_job("110001", "1244", "0", "300"),
            make_job("110002", "1244", None, "50"),
        ],
    }
    assert_rows_equal(
        findings.method_sensitivity(spark, write_tables(tmp_path, raw_tables)).drop(
            "period", "n_places"
        ),
        [
            ("december", "annual", WELFARE, WELFARE, 500, 400),
            ("annual", "hybrid", WELFARE, PUBLIC, 400, 800),
            ("december", "hybrid", WELFARE, PUBLIC, 500, 800),
            ("december", "annual", "none", PUBLIC, 0, 50),
            ("annual", "hybrid", PUBLIC, PUBLIC, 50, 50),
            ("december", "hybrid", "none", PUBLIC, 0, 50),
        ],
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(publish):
    query_args = publish(
        *(make_town(str(i), (i % 2, 1 - i % 2, 0, 0)) for i in range(6))
    )
    assert_rows_equal(
        findings.composition_clusters(*query_args)
        .groupBy("profile")
        .agg(F.max("distance")),
        [(0, 0.0), (1, 0.0)],
    )


def test_exposure_ranking_includes_selected_place_exactly_once(publish):
    lookups = [
        make_lookup(1, "03"),
        make_lookup(2, "30"),
        make_lookup(3, "60"),
        make_lookup(4, "60", expandido=True),
        make_lookup(5, "60", foco=PENSION),
    ]
    query_args = publish(
        *(make_town(f"{rank:02}", (rank, 0, 55, 0)) for rank in range(1, 61)),
        place_lookups=lookups,
    )
    top_10 = list(range(1, 11))
    top_50 = list(range(1, 51))
    expected_ranks = {
        1: top_10,
        2: [*top_10, 30],
        3: [*top_10, 60],
        4: [*top_50, 60],
        5: top_10,
    }
    ranking_df = rankings.exposure_ranking(*query_args)
    assert_rows_equal(
        ranking_df.select("lookup_id", "rank_no"),
        [
            (lookup_id, rank)
            for lookup_id in expected_ranks
            for rank in expected_ranks[lookup_id]
        ],
    )


def test_search_ranks_prefix_matches_above_more_populous_places(spark, tmp_path):
    raw_tables = {
        "places": [
            make_place("1", "São Beta"),
            make_place("2", "Missão"),
            make_place("3", "Santa Fé"),
        ],
        "population": [
            make_population_row("1", 30, 5_000),
            make_population_row("2", 30, 9_000),
        ],
        "place_lookups": [
            make_lookup(lookup_id, termo=term)
            for lookup_id, term in enumerate([" SAO ", "s", "s_o", "santa fx"], 1)
        ],
    }
    matches_df = rankings.search_places(spark, write_tables(tmp_path, raw_tables))
    assert_rows_equal(
        matches_df.drop("cod_ibge", "uf"),
        [(1, 1, "São Beta", True), (1, 2, "Missão", False)],
    )


@pytest.fixture
def two_states(publish):
    """Publish four adjacent cells on the equator, each 10 degrees wide and 2 high. The last has no income."""
    arcs, shapes = [], []
    for cell in range(5):
        west, east = 10 * cell, 10 * cell + 10
        arcs += [
            make_arc(3 * cell, (west, -1), (west, 1)),
            make_arc(3 * cell + 1, (west, 1), (east, 1)),
        ]
        arcs.append(make_arc(3 * cell + 2, (east, -1), (west, -1)))
    for cell, code in enumerate("abcd"):
        shapes.append(
            shape(code, str([[3 * cell, 3 * cell + 1, ~(3 * cell + 3), 3 * cell + 2]]))
        )
    towns = [
        make_town("a", (1, 0, 0, 0)),
        make_town("b", (0, 0, 2, 0)),
        make_town("c", (0, 0, 3, 0), uf="AC"),
        make_town("d", (0, 0, 0, 0), uf="AC"),
    ]
    return publish(*towns, boundary_arcs=arcs, boundary_shapes=shapes)


def test_projected_extents_add_margin_and_centre_places_with_income(two_states):
    assert_rows_equal(
        maps.projected_extents(*two_states).select(
            "area", "n_places", "frame_scale", "offset_x", "offset_y"
        ),
        [
            ("todos", 3, 892 / math.radians(30), 4.0, 250.0),
            ("RO", 2, 692 / math.radians(20), 4.0, 280.0),
            ("AC", 1, 692 / math.radians(10), 4.0 - 2 * 692, 280.0),
        ],
    )


def test_national_map_uses_one_frame_for_all_states(two_states):
    cell_width = 892 / 3
    assert_rows_equal(
        maps.dominant_line_map(*two_states).select(
            "cod_ibge", "linha", "n_rings", "n_vertices", "min_px", "max_px"
        ),
        [
            ("a", PRIVATE, 1, 5, 4.0, 4 + cell_width),
            ("b", PENSION, 1, 5, 4 + cell_width, 896 - cell_width),
            ("c", PENSION, 1, 5, 896 - cell_width, 896.0),
        ],
    )


def test_state_map_layer_computes_frame_markers_and_legend_per_state(
    spark, two_states, warehouse
):
    # Three of a cell's five vertices lie on its western edge, so its marker is at 2/5 of the cell width.
    layer_df = maps.state_map_layer(*two_states)
    assert_rows_equal(
        layer_df.select(
            "cod_ibge",
            "uf",
            "linha",
            "min_px",
            "max_px",
            "marker_px",
            "national_px",
            "line_pct",
        ),
        [
            ("a", "RO", PRIVATE, 4.0, 350.0, 4 + 0.4 * 346, 4 + 892 * 4 / 30, 50.0),
            (
                "b",
                "RO",
                PENSION,
                350.0,
                696.0,
                350 + 0.4 * 346,
                4 + 892 * 14 / 30,
                50.0,
            ),
            ("c", "AC", PENSION, 4.0, 696.0, 4 + 0.4 * 692, 4 + 892 * 24 / 30, 100.0),
        ],
    )
    stored_row = (
        read_current(spark, f"{warehouse}/site/state_map_layer")
        .filter(col("cod_ibge") == "c")
        .first()
    )
    half_height = math.atanh(math.sin(math.radians(1))) * 692 / math.radians(10)
    assert stored_row.rings[0].px == pytest.approx([4, 4, 696, 696, 4])
    assert stored_row.rings[0].py == pytest.approx(
        [280 + sign * half_height for sign in (1, -1, -1, 1, 1)]
    )
    assert stored_row.marker_py == pytest.approx(280 + half_height / 5)


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_LIMIT, 0], ids=["broadcast", "shuffled"]
)
def test_state_map_layer_handles_state_changes_duplicates_and_null_states(
    publish, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    arcs = [
        make_arc(cell, (10 * cell, -1), (10 * cell + 10, 1)) for cell in range(3)
    ] + [make_arc(3, (0, 0), (30, 0))]
    shapes = [
        shape(code, f"[[{cell}]]")
        for cell, code in enumerate(["a", "b", "stateless", "flat"])
    ]
    query_args = publish(
        make_town("a", (1, 0, 0, 0), period="202511"),
        *[make_town("b", (0, 0, 1, 0), period="202511")] * 3,
        make_town("a", (0, 0, 0, 1)),
        make_town("b", (0, 1, 0, 0), uf="AC"),
        make_town("stateless", (1, 0, 0, 0), uf=None),
        make_town("flat", (1, 0, 0, 0), uf="AM"),
        boundary_arcs=arcs,
        boundary_shapes=shapes,
    )
    assert_rows_equal(
        maps.state_map_layer(*query_args).select(
            "period", "cod_ibge", "uf", "linha", "max_px", "national_px", "line_pct"
        ),
        [
            ("202511", "a", "RO", PRIVATE, 350.0, 4 + 892 / 4, 25.0),
            *[("202511", "b", "RO", PENSION, 696.0, 4 + 892 * 3 / 4, 75.0)] * 3,
            ("202512", "a", "RO", WELFARE, 696.0, 4 + 892 / 6, 100.0),
            ("202512", "b", "AC", PUBLIC, 696.0, 450.0, 100.0),
            ("202512", "flat", "AM", PRIVATE, None, 450.0, 100.0),
        ],
    )


def test_contiguous_regions_span_states_and_split_on_dominant_line(two_states):
    assert_rows_equal(
        maps.dominant_line_regions(*two_states).drop("period"),
        [
            ("a", PRIVATE, "a", 1, 1),
            ("b", PENSION, "b", 2, 5),
            ("c", PENSION, "b", 2, 5),
        ],
    )
