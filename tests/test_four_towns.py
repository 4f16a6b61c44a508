"""End-to-end tests that publish one month and compare the outputs with hand-calculated values."""

import csv
import json
import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, least, lit

from tests.building import (
    make_inputs,
    make_lookup,
    publish_test_release,
    make_raw_df,
    write_tables,
)
from tests.comparing import assert_rows_equal
from tests.four_towns import ALFA, BETA, DELTA, GAMA, TABLES
from townledger.errors import UnfitInputError
from townledger.income import findings, monthly, publication, rankings, website
from townledger.income.panel import unpivot_panel
from townledger.income.releases import Catalogue
from townledger.storage import read_current

MISSING_DATA_DIR = "/nowhere"


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    warehouse = str(tmp_path_factory.mktemp("published"))
    assert monthly.run_month(make_inputs(spark, TABLES), warehouse, "202512")
    return warehouse


@pytest.fixture(scope="module")
def catalogue(spark, published) -> Catalogue:
    return Catalogue(spark, published)


@pytest.fixture(scope="module")
def panel(catalogue):
    return catalogue.read("panel")


def read_output_lines(folder: str | Path) -> list[str]:
    [part_file] = Path(folder).glob("**/part-*")
    return part_file.read_text(encoding="utf-8").splitlines()


def test_panel_counts_amounts_and_means(panel):
    assert_rows_equal(
        unpivot_panel(panel)
        .filter(col("n") > 0)
        .select("cod_ibge", "linha", "n", "massa", "medio"),
        [
            (ALFA, "salario_privado", 2, Decimal("2500.00"), 2000.0),
            (ALFA, "salario_publico", 3, Decimal("4500.00"), 3000.0),
            (ALFA, "previdencia", 2, Decimal("2400.00"), 1200.0),
            (ALFA, "bolsa_familia", 1, Decimal("600.00"), 600.0),
            (BETA, "salario_publico", 1, Decimal("1062.60"), 1062.6),
            (BETA, "previdencia", 1, Decimal("937.40"), 937.4),
            (GAMA, "salario_privado", 2, Decimal("91080.01"), 45540.0),
        ],
    )


def test_place_without_data_is_retained_without_imputation(panel):
    assert_rows_equal(
        panel.select(
            "cod_ibge",
            "uf",
            "massa_total",
            "previdencia_part",
            "bolsa_familia_n_competencia",
            "porte",
        ),
        [
            (ALFA, "RO", Decimal("10000.00"), 0.24, 2, "ate_5k"),
            (BETA, "RO", Decimal("2000.00"), 0.4687, None, "5k_20k"),
            (GAMA, "RJ", Decimal("91080.01"), 0.0, None, "100k_mais"),
            (DELTA, "RJ", Decimal("0.00"), None, None, None),
        ],
    )


def test_amounts_reconcile_with_control_total(catalogue):
    ledger, report = map(catalogue.read, ("silver/inss_nao_alocado", "report"))
    assert_rows_equal(
        ledger, [("benefits", "202512", 5, Decimal("3447.40"), 2, Decimal(110), 40.0)]
    )
    assert_rows_equal(
        report,
        [("202512", 4, 4, 4, 3, 1, Decimal("103080.01"), 1, 2, 3, 1, 3, 0, 0.0, "ok")],
    )
    assert read_output_lines(catalogue.folder("report_text", "202512"))[:5] == [
        "Benefits agree with the official total.",
        "In the records: 5 benefits, R$ 3447.40",
        "Unallocated: 2 benefits (40.00%), R$ 110.00",
        "Official total: 5 benefits, R$ 3447.40",
        "Deviation: +0.0000% in count, +0.0000% in amount",
    ]


def test_each_source_reports_its_exclusions(spark, published):
    jobs, welfare, registry = (
        read_current(spark, f"{published}/reports/{name}")
        for name in ("job_exclusions", "welfare_totals", "registry_summary")
    )
    assert_rows_equal(
        jobs.select(
            "n_abandoned", "n_no_december", "n_unclassified", "unallocated_rows"
        ),
        [(1, 2, 1, 1)],
    )
    assert_rows_equal(
        welfare.select("valor_ref", "valor_comp"), [(Decimal(600), Decimal(1250))]
    )
    assert_rows_equal(registry, [("202512", 1, 0, 2.5, 3.0, 3)])


def test_reconciliation_accounts_for_all_amounts_and_detects_modified_panel(
    spark, published, panel, warehouse
):
    shutil.copytree(published, warehouse)
    modified_panel = panel.withColumn(
        "previdencia_massa", least("previdencia_massa", lit(2000))
    )
    publish_test_release(
        warehouse, ["202512"], monthly.RELEASE_SOURCES, panel=modified_panel
    )

    reconciliation = publication.reconcile_layers(
        Catalogue(spark, warehouse),
        make_raw_df(spark, "control_totals", TABLES["control_totals"]),
    )
    layers = (
        "total",
        "unallocated",
        "excluded",
        "filled",
        "panel",
        "published",
        "unexplained",
    )
    assert_rows_equal(
        reconciliation.select(
            "feed",
            *(col(f"{layer}_amount").cast("double") for layer in layers),
            "official_n",
        ),
        [
            ("jobs", 99142.61, 800.0, 700.0, 1500.0, 99142.61, 99143.0, 0.0, None),
            ("benefits", 3447.4, 110.0, 0.0, 0.0, 2937.4, 3337.0, 400.0, 5),
            ("instalments", 1250.0, 0.0, 650.0, 0.0, 600.0, 600.0, 0.0, None),
        ],
    )
    warnings = [
        line
        for line in read_output_lines(f"{warehouse}/reports/tie_out")
        if "WARNING" in line
    ]
    assert warnings == ["WARNING: R$ 400.00 is unexplained."]


def test_csv_matches_panel_and_data_dictionary_covers_all_columns(catalogue, panel):
    assert_rows_equal(catalogue.read("panel_csv"), panel.collect())
    rows = {
        row["cod_ibge"]: row
        for row in csv.DictReader(
            read_output_lines(catalogue.folder("panel_csv", "202512"))
        )
    }
    assert (
        rows[BETA]["nome"],
        rows[BETA]["massa_total"],
        rows[DELTA]["pop_total"],
    ) == ("São Beta", "2000.00", "")
    data_dictionary = Path(
        catalogue.folder("dictionary", "202512"), "dictionary.md"
    ).read_text(encoding="utf-8")
    assert all(f"| `{column}` |" in data_dictionary for column in panel.columns)


def test_index_is_sorted_by_name(catalogue):
    entries = list(
        map(json.loads, read_output_lines(catalogue.folder("index", "202512")))
    )
    assert [(entry["seq"], entry["nome"]) for entry in entries] == list(
        enumerate(["Alfa", "Delta", "Gama", "São Beta"], 1)
    )


def test_missing_income_line_is_suppressed_instead_of_zero_filled(catalogue):
    lines = read_output_lines(catalogue.folder("documents", "202512"))
    documents = {document["cod_ibge"]: document for document in map(json.loads, lines)}
    assert documents[BETA]["supressoes"] == ["salario_privado", "bolsa_familia"]
    assert list(documents[BETA]["linhas"]) == ["salario_publico", "previdencia"]
    assert documents[DELTA]["linhas"] == {}
    alfa = documents[ALFA]
    assert (alfa["ref"], alfa["massa_per_capita"]) == ("2025-12", 2)
    assert alfa["linhas"]["salario_publico"]["esferas"] == {
        "municipal": 2,
        "estadual": 1,
        "federal": 0,
    }
    assert alfa["linhas"]["bolsa_familia"]["pessoas"] == 3


def test_place_statement_formatting(spark, published):
    statements = website.place_statements(spark, MISSING_DATA_DIR, published)
    assert_rows_equal(
        statements.filter((col("cod_ibge") == BETA) & (col("seq") <= 2)).drop(
            "period", "cod_ibge", "linha"
        ),
        [
            (1, "dezembro de 2025", "", "—", "—", "—", "—"),
            (2, "dezembro de 2025", "vínculos", "1", "R$ 1.063", "R$ 1,1 mil", "53,1%"),
        ],
    )


def test_headlines_reject_documents_missing_municipal_payroll(
    spark, published, warehouse
):
    headlines = publication.site_headlines(spark, MISSING_DATA_DIR, published)
    assert_rows_equal(
        headlines, [("202512", 3, 1, 1, 2, 2, "salario_publico", 200 / 3)]
    )

    shutil.copytree(published, warehouse)
    lines_without_payroll = col("linhas").withField(
        "salario_publico.massa_municipal", lit(None).cast("bigint")
    )
    outdated_documents = (
        Catalogue(spark, warehouse)
        .read("documents")
        .withColumn("linhas", lines_without_payroll)
    )
    publish_test_release(warehouse, ["202512"], documents=outdated_documents)
    with pytest.raises(UnfitInputError, match="massa_municipal"):
        publication.site_headlines(spark, MISSING_DATA_DIR, warehouse)


def test_composition_features(spark, published):
    alfa = (
        findings.composition_features(spark, MISSING_DATA_DIR, published)
        .filter(col("cod_ibge") == ALFA)
        .first()
    )
    assert alfa.linha == "salario_publico"
    assert (alfa.strength, alfa.angle) == pytest.approx(
        (0.266667, 197.419355), abs=1e-6
    )


def test_places_missing_an_income_line_count_in_national_percentile_but_not_peer_group(
    spark, published, tmp_path
):
    percentiles = rankings.national_percentile(
        spark, MISSING_DATA_DIR, published
    ).filter(col("linha") == "previdencia")
    assert_rows_equal(
        percentiles.filter(col("cod_ibge") == BETA).select("n_below", "n_places"),
        [(2, 3)],
    )
    lookups = [
        make_lookup(1, BETA),
        make_lookup(2, BETA, porte="ate_5k"),
        make_lookup(3, GAMA, scope="estado"),
        make_lookup(4, "unknown"),
    ]
    assert_rows_equal(
        rankings.peer_comparison(
            spark, write_tables(tmp_path, {"place_lookups": lookups}), published
        ),
        [
            (1, 2, (0.24 + 0.4687) / 2, 0.4687, 50.0),
            (2, 1, 0.24, 0.4687, 100.0),
            (3, 0, None, None, None),
        ],
    )


def test_resolve_lookups_requires_only_published_index_and_documents(
    spark, published, warehouse
):
    for name in ("_commits", "index", "documents"):
        shutil.copytree(f"{published}/releases/{name}", f"{warehouse}/releases/{name}")
    lookups = [
        make_lookup(1, ALFA),
        make_lookup(2, GAMA, scope="estado", porte="ate_5k"),
        make_lookup(3, None),
        make_lookup(4, ALFA),
    ]
    expected_alfa = (
        True,
        "Alfa",
        10_000,
        2400,
        0.24,
        2,
        (0.24 + 0.4687) / 2,
        0.0,
        [BETA, ALFA],
        2,
        "salario_publico",
        2,
    )
    assert_rows_equal(
        rankings.resolve_lookups(
            make_raw_df(spark, "place_lookups", lookups), warehouse
        ),
        [
            (1, *expected_alfa),
            (
                2,
                True,
                "Gama",
                91_080,
                None,
                None,
                0,
                None,
                None,
                [],
                None,
                "salario_privado",
                0,
            ),
            (3, False, *[None] * 11),
            (4, *expected_alfa),
        ],
    )
