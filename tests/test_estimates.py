"""Test approximate aggregations against exact results, and models against held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.building import make_job, make_place, write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from townledger.income.findings import SHARE_COLUMNS, composition_clusters
from townledger.records import pay_model, payroll, welfare
from townledger.statements import prepend_ctes
from townledger.storage import read_current


@pytest.fixture(scope="module")
def large_dir(samples) -> str:
    """Return the path to a sample dataset large enough for sketch results to be approximate."""
    return str(samples / "sf0.1")


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(prepend_ctes(query)).fetchall()


def test_approx_family_counts_are_within_tolerance_in_every_cube_cell(spark, large_dir):
    exact_rows = run_exact_query(
        large_dir,
        """SELECT coalesce(period, 'todos'), coalesce(state, 'todos'), count(*), count(DISTINCT nis)
           FROM (SELECT *, coalesce(uf, '') AS state FROM cleaned_instalments WHERE nis IS NOT NULL)
           GROUP BY CUBE (period, state)""",
    )
    approx_counts = {
        row[:3]: row.n_families
        for row in welfare.approx_welfare_families(spark, large_dir).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.02, abs=3
    )


def test_approx_wage_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_dir
):
    groups = run_exact_query(
        large_dir,
        """SELECT ano, area, setor, list(remun_dez ORDER BY remun_dez)
           FROM cleaned_jobs JOIN place_areas ON cod_mun6 = cod_ibge[:6]
           WHERE kept AND setor != 'ignorado' AND remun_dez > 0 AND escopo != 'regiao' GROUP BY ALL""",
    )
    wages_by_group = {row[:3]: row[3] for row in groups}
    rows = payroll.approx_wage_quantiles(spark, large_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, p) for key in wages_by_group for p in payroll.WAGE_PERCENTILES
    )
    for row in rows:
        sorted_wages = wages_by_group[row[:3]]
        target_rank = len(sorted_wages) * row.percentile / 100
        tolerance = 0.001 * len(sorted_wages) + 1
        assert row.n_jobs == len(sorted_wages)
        assert (
            row.pay
            in sorted_wages[
                max(int(target_rank - tolerance), 0) : int(target_rank + tolerance) + 1
            ]
        )


def test_pay_model_beats_median_baseline_on_held_out_year(spark, data_dir, tmp_path):
    predictions_df = pay_model.impute_december_pay(spark, data_dir, str(tmp_path))
    public_jobs_sql = "SELECT ano, cod_mun6, nat_jur, remun_dez FROM filter_active_jobs WHERE ano = '2025' AND nat_jur LIKE '1%'"
    assert_matches_sql(
        predictions_df.select("ano", "cod_mun6", "nat_jur", "remun_dez"),
        prepend_ctes(public_jobs_sql),
        data_dir,
    )
    log_actual, log_predicted = np.log(
        np.array(
            predictions_df.where(col("remun_dez") > 0)
            .select("remun_dez", "predicted_pay")
            .collect(),
            float,
        )
    ).T
    mae = np.abs(log_predicted - log_actual).mean()
    assert mae < 0.7 * np.abs(np.median(log_actual) - log_actual).mean()
    assert_rows_equal(
        read_current(spark, f"{tmp_path}/models/december_pay_error"),
        [("2025", len(log_actual), mae)],
    )
    model_df = read_current(spark, f"{tmp_path}/models/december_pay")
    assert {row.trait for row in model_df.collect()} == set(pay_model.FEATURES)


def test_pay_model_fits_high_cardinality_occupation_feature(spark, tmp_path, caplog):
    pay_by_occupation = {str(code): 1000 + code * 7919 % 20_000 for code in range(6000)}
    jobs = [
        make_job("110001", "1244", str(pay), ocupacao=code)
        for code, pay in pay_by_occupation.items()
    ] * 3
    jobs += [
        make_job("110001", "1244", None, year="2031", ocupacao=code)
        for code in pay_by_occupation
    ]
    predictions_df = pay_model.impute_december_pay(
        spark, write_tables(tmp_path, {"job_records": jobs})
    )
    assert dict(
        predictions_df.select("ocupacao", "predicted_pay").collect()
    ) == pytest.approx(pay_by_occupation, rel=0.001)
    assert "no minimum wage is known for 2031" in caplog.text


def test_predictions_ignore_latest_year_pay_and_handle_unseen_feature_values(
    spark, tmp_path
):
    training_jobs = [
        make_job("110001", "1244", pay, year="2024", ocupacao=code)
        for pay, code in [("1412", "1"), ("14120", "2")] * 50
    ]
    holdout_jobs = [
        make_job("110001", "1244", pay, ocupacao="2") for pay in ("1", "999999", None)
    ]
    holdout_jobs.append(make_job(None, "1999", None, idade="?"))
    input_dir = write_tables(
        tmp_path,
        {
            "places": [make_place("1100011", "Alfa")],
            "job_records": training_jobs + holdout_jobs,
        },
    )
    predictions = (
        pay_model.impute_december_pay(spark, input_dir)
        .select("ocupacao", "predicted_pay")
        .distinct()
        .collect()
    )
    assert len(predictions) == 2
    assert 1518 < dict(predictions)[None] < 10_000 < dict(predictions)["2"] < 15_180


@pytest.mark.parametrize(
    ("earlier_pay", "expected"), [("0", None), ("2824.00", 3036.0)]
)
def test_pay_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, earlier_pay, expected
):
    jobs = [
        make_job("110001", "2062", earlier_pay, year="2024"),
        make_job("110001", "1244", "5000"),
    ]
    predictions_df = pay_model.impute_december_pay(
        spark, write_tables(tmp_path, {"job_records": jobs})
    )
    assert_rows_equal(predictions_df.select("predicted_pay"), [(expected,)])


def test_imputes_only_jobs_with_no_reported_pay(spark, tmp_path):
    pay_pairs = [("1000", None), ("0", "518"), (None, None), ("0", "0")]
    jobs = [
        make_job("110001", "1244", "1412", year="2024"),
        make_job("110001", "2062", None),
    ]
    jobs += [make_job("110001", "1244", *pair) for pair in pay_pairs]
    input_dir = write_tables(
        tmp_path, {"places": [make_place("1100011", "Alfa")], "job_records": jobs}
    )
    assert_rows_equal(
        pay_model.estimated_public_payroll(spark, input_dir),
        [("2025", "1100011", 4, 2, 1518, 3036, 1 / 3)],
    )


def test_composition_clusters_explain_most_of_the_variance(spark, data_dir, tmp_path):
    places_pdf = composition_clusters(spark, data_dir, str(tmp_path)).toPandas()
    centroids_pdf = (
        read_current(spark, f"{tmp_path}/models/profile_centres")
        .orderBy("profile")
        .toPandas()
    )
    points = places_pdf[SHARE_COLUMNS].to_numpy()
    centroids = centroids_pdf[SHARE_COLUMNS].to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids_pdf.n_places) == list(
        np.bincount(places_pdf.profile, minlength=5)
    )
    assert (distances.argmin(axis=1) == places_pdf.profile).all()
    assert distances.min(axis=1) == pytest.approx(places_pdf.distance.to_numpy())
    assert (places_pdf.distance**2).sum() < 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
