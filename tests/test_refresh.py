"""Tests for incremental site refresh from landed files, against a full rebuild in SQL and on synthetic deliveries."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests import plain_readers
from tests.building import (
    make_delivery,
    make_place,
    make_raw_df,
    write_tables,
    make_zip,
)
from tests.comparing import assert_rows_equal, connect_duckdb
from townledger.cli import main
from townledger.execution import run_concurrently
from townledger.income import refresh
from townledger.income.releases import Catalogue, restore_release
from townledger.records.places import flatten_places
from townledger.schemas import BENEFIT_FIELDS, INSTALMENT_FIELDS, REGISTRY_FIELDS
from townledger.sources import ingest, landing
from townledger.statements import prepend_ctes

SITE_FIGURES_SQL = prepend_ctes("""
SELECT period, cod_ibge, pop, pop18, massa_total, massa_per_capita, pessoas
FROM publish_place_documents JOIN (SELECT period, id AS cod_ibge, pop, pop18 FROM publish_place_index)
USING (period, cod_ibge) WHERE linha = 'bolsa_familia'
""")


def build_raw_tables(files: list[dict]) -> dict[str, list[dict]]:
    files, population, registry = (
        sorted(files, key=lambda file: (file["landed_at"], file["file_id"])),
        {},
        {},
    )
    for file in files:
        rows_by_place_year = {}
        for _, _, *fields in plain_readers.read_population_rows([file]):
            row = dict(zip(("cod_mun", "ano", "sexo", "idade", "pop"), fields))
            rows_by_place_year.setdefault((row["cod_mun"], row["ano"]), []).append(row)
        population |= rows_by_place_year
    for _, _, period, *fields in plain_readers.read_registry_rows(files):
        string_values = [None if field is None else str(field) for field in fields]
        registry[period, fields[0]] = {
            "competencia": period,
            **dict(zip(REGISTRY_FIELDS.values(), string_values)),
        }
    return {
        "population": [row for rows in population.values() for row in rows],
        "household_registry": list(registry.values()),
        "job_records": [
            {"ano": file["competencia"][:4], **job}
            for file, _, job in plain_readers.read_job_rows(files)
        ],
        "benefits": [
            dict(zip(BENEFIT_FIELDS, fields), competencia=file["competencia"])
            for file, _, _, fields in plain_readers.read_benefit_rows(files)
        ],
        "instalments": [
            dict(zip(INSTALMENT_FIELDS, fields), mes_competencia=file["competencia"])
            for file, _, _, fields in plain_readers.read_instalment_rows(files)
        ],
    }


def test_each_incremental_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    deliveries, *reference_tables = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("landed_files", "places", "place_aliases")
    )

    def get_run_no(file: dict) -> int:
        return 1 + (
            file["feed"] in refresh.MONTHLY_FEEDS
            and file["landed_at"].isoformat() >= "2026-01-15"
        )

    def get_source_file_ids(period: str, copies: dict) -> set[int]:
        prefix_lengths = {feed: 4 for feed in ingest.YEARLY_FEEDS}
        return {
            file["file_id"]
            for (feed, file_period, _), file in copies.items()
            if period.startswith(file_period[: prefix_lengths.get(feed)])
        }

    expected, current_copies = [], {}
    for run_no in (1, 2):
        previous_copies = dict(current_copies)
        list(
            plain_readers.simulate_landing(
                [file for file in deliveries if get_run_no(file) == run_no],
                current_copies,
            )
        )
        tables = build_raw_tables(list(current_copies.values())) | dict(
            zip(("places", "place_aliases"), reference_tables)
        )
        connection = connect_duckdb(write_tables(tmp_path / str(run_no), tables))
        for period, code, *metrics in connection.execute(SITE_FIGURES_SQL).fetchall():
            file_ids = get_source_file_ids(period, current_copies)
            expected.append(
                (
                    run_no,
                    period,
                    code,
                    file_ids != get_source_file_ids(period, previous_copies),
                    len(file_ids),
                    *metrics,
                )
            )
    assert {row[3] for row in expected} == {True, False}
    assert_rows_equal(refresh.refresh_site_from_deliveries(spark, data_dir), expected)


def test_rebuilds_only_changed_periods_and_clears_periods_without_records(
    spark, warehouse
):
    places_df = make_raw_df(spark, "places", [make_place("1100011", "Alfa")])
    aliases_df = make_raw_df(spark, "place_aliases", [])
    benefits_zip = make_zip({"b.csv": "h\n;;;;;;;;00001-Ro-Alfa;10,00;;;41;Idade\n"})

    def run_refresh(*files: dict, **options) -> refresh.RefreshResult:
        if files:
            copies = landing.get_current_copies(
                landing.land_deliveries(
                    make_raw_df(spark, "landed_files", files), warehouse
                ),
                warehouse,
            )
            feeds = {file["feed"] for file in files}
            run_concurrently(
                spark,
                *(
                    partial(ingest.update_records, copies, feed, warehouse)
                    for feed in feeds
                ),
            )
        return refresh.refresh_site(spark, warehouse, aliases_df, places_df, **options)

    files = [
        make_delivery(1, benefits_zip, period="202511"),
        make_delivery(2, benefits_zip),
        make_delivery(3, b"x", "jobs", period="202501"),
    ]
    strict_result = run_refresh(*files, strict=True)
    assert (strict_result.rebuilt, strict_result.stopped) == (
        [],
        ["202511", "202512"],
    ) and not Catalogue(spark, warehouse).periods
    assert "nothing usable in the jobs extract" in strict_result.lacking["202512"]
    assert refresh.refresh_site(spark, warehouse, aliases_df).lacking["202511"] == [
        "no list of places is in force"
    ]

    assert run_refresh().rebuilt == ["202511", "202512"] and run_refresh().rebuilt == []
    november_files = set(Path(warehouse).glob("**/period=202511/**/part-*"))
    assert (
        run_refresh(make_delivery(4, b"<html>")).rebuilt == ["202512"]
        and run_refresh().rebuilt == []
    )
    assert set(Path(warehouse).glob("**/period=202511/**/part-*")) == november_files

    catalogue = Catalogue(spark, warehouse)
    assert_rows_equal(
        refresh.get_site_metrics(catalogue, []),
        [("202511", "1100011", False, 2, None, None, 10, 0, None)],
    )
    assert catalogue.read("silver/inss", ["202512"]).isEmpty()
    deliveries_df = catalogue.read("deliveries", ["202512"]).selectExpr(
        "file_id", "minute(landed_at)"
    )
    assert_rows_equal(deliveries_df, [(3, 3), (4, 4)])


def test_alias_change_rebuilds_only_periods_with_changed_links(spark, warehouse):
    alfa, beta = "1100011", "1100022"
    places_df = make_raw_df(
        spark, "places", [make_place(alfa, "Alfa"), make_place(beta, "Beta")]
    )
    # Synthetic records that use two former place names, one in each month.
    files = [
        make_delivery(
            1,
            make_zip({"b.csv": "h\n;;;;;;;;00001-Ro-Velha;10,00;;;41;Idade\n"}),
            period="202511",
        ),
        make_delivery(
            2, make_zip({"b.csv": "h\n;;;;;;;;00001-Ro-Alfa;20,00;;;41;Idade\n"})
        ),
        make_delivery(
            3,
            make_zip({"i.csv": "h\n202512;202512;RO;0001;OUTRORO;;1;X;600,00\n"}),
            "instalments",
        ),
    ]
    copies = landing.get_current_copies(
        landing.land_deliveries(make_raw_df(spark, "landed_files", files), warehouse),
        warehouse,
    )
    run_concurrently(
        spark,
        *(
            partial(ingest.update_records, copies, feed, warehouse)
            for feed in refresh.CROSSWALKS
        ),
    )

    def make_aliases(*entries: tuple):
        rows = [
            dict(zip(("feed", "nome", "cod_ibge"), entry), uf="RO") for entry in entries
        ]
        return make_raw_df(spark, "place_aliases", rows)

    def find_relinked(*entries: tuple):
        relinked_df = refresh.find_relinked_names(
            Catalogue(spark, warehouse), make_aliases(*entries)
        )
        return relinked_df.select("period", "nome", "released_place", "new_place")

    velha_alias = ("benefits", "Velha", alfa)
    outroro_alias = ("instalments", "OUTRORO", beta)
    assert refresh.refresh_site(
        spark, warehouse, make_aliases(velha_alias), places_df
    ).rebuilt == ["202511", "202512"]
    assert_rows_equal(
        find_relinked(
            velha_alias, ("benefits", "Alfa", beta), ("instalments", "Velha", beta)
        ),
        [],
    )
    assert_rows_equal(
        find_relinked(("benefits", "Velha", beta)), [("202511", "Velha", alfa, beta)]
    )
    assert_rows_equal(
        find_relinked(outroro_alias),
        [("202511", "Velha", alfa, None), ("202512", "OUTRORO", None, beta)],
    )

    assert refresh.refresh_site(
        spark, warehouse, make_aliases(velha_alias, outroro_alias), places_df
    ).rebuilt == ["202512"]
    catalogue = Catalogue(spark, warehouse)
    metrics_df = (
        refresh.get_site_metrics(catalogue, [])
        .filter("massa_total > 0")
        .select("period", "cod_ibge", "massa_total")
    )
    assert_rows_equal(
        metrics_df, [("202511", alfa, 10), ("202512", alfa, 20), ("202512", beta, 600)]
    )
    assert_rows_equal(
        refresh.get_active_aliases(catalogue).select("feed", "nome", "cod_ibge"),
        [velha_alias, outroro_alias],
    )
    assert refresh.refresh_site(spark, warehouse, None, places_df).rebuilt == []

    restore_release(spark, warehouse, "202512", 1)
    assert (
        refresh.refresh_site(
            spark, warehouse, make_aliases(velha_alias, outroro_alias), places_df
        ).rebuilt
        == []
    )


def test_place_list_change_rebuilds_period(spark, warehouse):
    files = [
        make_delivery(
            1, make_zip({"b.csv": "h\n;;;;;;;;00001-Ro-Nova;10,00;;;41;Idade\n"})
        )
    ]
    copies = landing.get_current_copies(
        landing.land_deliveries(make_raw_df(spark, "landed_files", files), warehouse),
        warehouse,
    )
    ingest.update_records(copies, "benefits", warehouse)
    old_places_df = make_raw_df(
        spark,
        "places",
        [
            make_place("1100011", "Alfa"),
            make_place("1100022", "Beta"),
            make_place("1100033", "Gama"),
        ],
    )
    new_places_df = make_raw_df(
        spark,
        "places",
        [
            make_place("1100011", "Alfa"),
            make_place("1100022", "Nova"),
            make_place("1100044", "Delta"),
        ],
    )

    assert refresh.refresh_site(spark, warehouse, None, old_places_df).rebuilt == [
        "202512"
    ]
    changed_df = refresh.find_changed_places(
        Catalogue(spark, warehouse), ["202512"], flatten_places(new_places_df)
    )
    assert_rows_equal(
        changed_df, [("202512", code) for code in ("1100022", "1100033", "1100044")]
    )
    assert [
        refresh.refresh_site(spark, warehouse, None, new_places_df).rebuilt
        for _ in range(2)
    ] == [["202512"], []]
    paid_df = Catalogue(spark, warehouse).read("panel").filter("massa_total > 0")
    assert_rows_equal(paid_df.select("nome", "massa_total"), [("Nova", 10)])


def test_superseded_file_expires_only_when_no_records_or_releases_reference_it(
    spark, warehouse, capsys
):
    places_df = make_raw_df(spark, "places", [make_place("1100011", "Alfa")])

    def land_file(file_id: int):
        delivery = make_delivery(
            file_id,
            make_zip(
                {f"{'b' * file_id}.csv": "h\n;;;;;;;;00001-Ro-Alfa;10,00;;;41;Idade\n"}
            ),
        )
        return landing.get_current_copies(
            landing.land_deliveries(
                make_raw_df(spark, "landed_files", [delivery]), warehouse
            ),
            warehouse,
        )

    def get_expired_ids(days: int = 0) -> list[int]:
        expired_df = refresh.find_expired_files(
            Catalogue(spark, warehouse), timedelta(days=days)
        )
        return sorted(row.file_id for row in expired_df.collect())

    assert get_expired_ids() == []
    ingest.update_records(land_file(1), "benefits", warehouse)
    land_file(2)
    latest_copies = land_file(3)
    assert (get_expired_ids(days=7), get_expired_ids()) == ([], [2])

    refresh.refresh_site(spark, warehouse, None, places_df)
    ingest.update_records(latest_copies, "benefits", warehouse)
    assert refresh.refresh_site(spark, warehouse, None, places_df).rebuilt == [
        "202512"
    ] and get_expired_ids() == [2]

    assert main(
        ["expire", f"--warehouse={warehouse}", "--days=0"]
    ) == 0 and get_expired_ids(days=7) == [1, 2]
    assert capsys.readouterr().out.count("/bronze/files/") == 2
    assert len(list(Path(warehouse, "bronze/files").glob("*/*/*"))) == 3
