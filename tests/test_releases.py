"""Tests for release atomicity, concurrent writers, retention, integrity checks and static site export."""

import hashlib
import json
import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tests.building import (
    make_arc,
    benefit,
    make_inputs,
    make_lookup,
    make_population_row,
    shape,
    write_tables,
)
from tests.comparing import assert_rows_equal
from tests.four_towns import ALFA, make_tables_for_periods
from townledger.cli import main
from townledger.errors import CommitConflictError, DamagedFilesError, MissingTableError
from townledger.execution import run_concurrently
from townledger.geometry import maps
from townledger.income import (
    findings,
    integrity,
    monthly,
    publication,
    rankings,
    static_site,
)
from townledger.income.releases import (
    REQUIRED_TABLES,
    Catalogue,
    Draft,
    expire,
    restore_release,
)
from townledger.storage import CommitLog, collect_periods, read_current, replace_periods

RELEASE_PERIODS = ["202510", "202511", "202512"]
INITIAL_TABLES = make_tables_for_periods(*RELEASE_PERIODS)
REVISED_TABLES = INITIAL_TABLES | {
    "benefits": [*INITIAL_TABLES["benefits"], benefit("26001-Ro-Alfa", "500,00")],
    "population": [*INITIAL_TABLES["population"], make_population_row(ALFA, 30, 1)],
}

# Expected figures for Alfa in December: (release number, panel total, document total, population, report total).
OLD = (1, 10_000, 10_000, 4000, 103_080)
NEW = (2, 10_500, 10_500, 4001, 103_580)


def get_published_figures(spark, warehouse: str) -> tuple:
    metrics_df = publication.get_release_metrics(Catalogue(spark, warehouse))
    [row] = metrics_df.filter(f"period = '202512' AND cod_ibge = '{ALFA}'").collect()
    return (
        row.release_no,
        row.panel_total,
        row.document_total,
        row.index_pop,
        int(row.report_total),
    )


def list_period_files(warehouse: str, period: str) -> set[Path]:
    return {
        file
        for layer in ("releases", "silver")
        for file in Path(warehouse, layer).glob(f"**/period={period}/*")
    }


@pytest.fixture(scope="module")
def two_months(spark, tmp_path_factory) -> str:
    """Return a warehouse with November and December backfilled concurrently."""
    warehouse = str(tmp_path_factory.mktemp("two_months"))
    monthly.backfill(
        make_inputs(spark, make_tables_for_periods(*RELEASE_PERIODS[1:])),
        warehouse,
        at_once=2,
    )
    return warehouse


@pytest.fixture
def released(two_months, warehouse) -> str:
    """Return a copy of the ``two_months`` warehouse. The copied files are not owned by the current run."""
    return str(shutil.copytree(two_months, warehouse))


def test_concurrent_backfill_publishes_both_months(spark, two_months):
    catalogue = Catalogue(spark, two_months)
    assert_rows_equal(
        catalogue.history().select("period", "release_no", "ano"),
        [(month, 1, "2025") for month in RELEASE_PERIODS[1:]],
    )
    for name in (*REQUIRED_TABLES - {"dictionary"}, *monthly.RELEASE_SOURCES):
        assert collect_periods(catalogue.read(name)) == RELEASE_PERIODS[1:]


def test_readers_see_previous_release_after_crash_at_any_write(spark, released):
    inputs = make_inputs(spark, REVISED_TABLES)
    november_files = list_period_files(released, "202511")
    original_write = Draft.write
    assert monthly.run_month(inputs, released, "202512", until="silver", rebuild=True)

    def write_and_maybe_crash(crash_after: str, draft, name, df):
        original_write(draft, name, df)
        assert name != crash_after, "power cut"

    for crash_after in ("panel", "report", "index", "documents"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            AssertionError, match="power cut"
        ):
            patch.setattr(
                Draft,
                "write",
                lambda *args, crash_after=crash_after: write_and_maybe_crash(
                    crash_after, *args
                ),
            )
            monthly.run_month(inputs, released, "202512")
        assert get_published_figures(spark, released) == OLD
    assert {
        row.unexplained_amount
        for row in publication.reconcile_layers(Catalogue(spark, released)).collect()
    } == {0}

    stale_catalogue = Catalogue(spark, released)
    assert monthly.run_month(inputs, released, "202512")
    assert (
        get_published_figures(spark, released) == NEW
        and list_period_files(released, "202511") == november_files
    )
    assert stale_catalogue.read("report", ["202512"]).first().n_benefits == 3
    diff_df = publication.diff_release(Catalogue(spark, released), "202512")
    assert_rows_equal(diff_df, [("202512", ALFA, "previdencia", 2, 2400, 3, 2900, 500)])


def test_unpublished_month_is_hidden_and_missing_months_are_built(
    spark, released, tmp_path, caplog
):
    assert monthly.run_month(
        make_inputs(spark, INITIAL_TABLES), released, "202510", until="validation"
    )
    assert (
        collect_periods(findings.transfers_exceed_wages(spark, "/nowhere", released))
        == RELEASE_PERIODS[1:]
    )
    assert "first release is unfinished: 202510" in caplog.text

    lookups = [
        make_lookup(lookup_id, ALFA, competencia=month)
        for lookup_id, month in enumerate(RELEASE_PERIODS)
    ]
    boundary_tables = {
        "boundary_arcs": [make_arc(0, (0, 0), (0, 1), (1, 0), (0, 0))],
        "boundary_shapes": [shape(ALFA, "[[0]]")],
    }
    raw_dir = write_tables(
        tmp_path / "raw", REVISED_TABLES | boundary_tables | {"place_lookups": lookups}
    )
    for query in (
        maps.state_map_layer,
        findings.method_sensitivity,
        publication.site_headlines,
    ):
        assert collect_periods(query(spark, raw_dir, released)) == RELEASE_PERIODS
    assert (
        collect_periods(publication.publication_tie_out(spark, raw_dir, released))
        == RELEASE_PERIODS
    )
    assert_rows_equal(
        rankings.answers_from_published_site(spark, raw_dir, released).select(
            "massa_total"
        ),
        [(10_000,)] * 3,
    )


def test_expire_deletes_only_unreferenced_files_owned_by_current_run(spark, released):
    for _ in range(2):
        monthly.release_periods(
            make_inputs(spark, REVISED_TABLES), released, ["202512"]
        )
    abandoned_draft = Draft.begin(spark, released, ["202511"])
    abandoned_draft.write("panel", Catalogue(spark, released).read("panel", ["202511"]))
    v1_dir, v2_dir = (
        Path(Catalogue(spark, released).folder("index", "202512", release_no)).parent
        for release_no in (1, 2)
    )
    assert (
        expire(spark, released) == ([], [])
        and Catalogue(spark, released).history().count() == 4
    )

    removed_dirs, skipped_dirs = expire(spark, released, older_than=timedelta())
    assert (
        str(v2_dir) in removed_dirs
        and not v2_dir.exists()
        and str(v1_dir) in skipped_dirs
        and v1_dir.exists()
    )
    for folder in skipped_dirs:
        shutil.rmtree(folder)
    catalogue = Catalogue(spark, released)
    for name in (*REQUIRED_TABLES - {"dictionary"}, *monthly.RELEASE_SOURCES):
        table_dir = Path(catalogue.folder(name, "202512")).parents[1]
        assert (
            collect_periods(catalogue.read(name)) == RELEASE_PERIODS[1:]
            and len(list(table_dir.glob("version=*"))) == 2
        )
    with pytest.raises(MissingTableError, match="no readable release 2"):
        catalogue.read("panel", ["202512"], release_no=2)
    with pytest.raises(CommitConflictError, match="has expired"):
        abandoned_draft.save("panel")


def test_restored_release_reuses_files_and_survives_expiry_of_original(spark, released):
    monthly.release_periods(make_inputs(spark, REVISED_TABLES), released, ["202512"])
    open_draft = Draft.begin(spark, released, ["202512"])
    files_before = list_period_files(released, "202512")
    assert (
        restore_release(spark, released, "202512", 1) == 3
        and list_period_files(released, "202512") == files_before
    )
    with pytest.raises(CommitConflictError):
        open_draft.save("silver")
    diff_df = publication.diff_release(Catalogue(spark, released), "202512")
    assert_rows_equal(
        diff_df, [("202512", ALFA, "previdencia", 3, 2900, 2, 2400, -500)]
    )

    for folder in expire(spark, released, older_than=timedelta()).left:
        shutil.rmtree(folder)
    catalogue = Catalogue(spark, released)
    assert get_published_figures(spark, released) == (3, *OLD[1:])
    assert (
        catalogue.read("silver/inss", ["202512"]).groupBy().sum("qtde").first()[0] == 3
    )
    assert_rows_equal(
        catalogue.history().select("period", "release_no", "restores"),
        [("202511", 1, None), ("202512", 3, 1)],
    )
    for period, release_no in (("202512", 2), ("202512", 3), ("202510", 1)):
        with pytest.raises(MissingTableError, match="no readable release"):
            restore_release(spark, released, period, release_no)


def test_draft_requires_all_tables_and_a_single_writer(spark, warehouse):
    first_draft, second_draft = (
        Draft.begin(spark, warehouse, ["202512"]) for _ in range(2)
    )
    with pytest.raises(CommitConflictError, match="taken over"):
        first_draft.save("silver")
    with pytest.raises(MissingTableError, match="still lacks dictionary, documents"):
        second_draft.publish()
    run_concurrently(
        spark,
        *(
            partial(Draft.begin, spark, warehouse, [f"2024{month:02d}"])
            for month in range(1, 13)
        ),
    )
    assert len(Catalogue(spark, warehouse).drafts) == 13
    with pytest.raises(MissingTableError, match="holds no release"):
        findings.dominant_line(spark, "/nowhere", warehouse)


def test_release_is_isolated_from_concurrent_silver_overwrite(
    spark, released, monkeypatch
):
    original_write_silver = monthly.write_silver

    def write_silver_then_overwrite(*args):
        result = original_write_silver(*args)
        replace_periods(
            {"silver/inss": read_current(spark, f"{released}/silver/inss").limit(0)},
            released,
            ["202512"],
        )
        return result

    monkeypatch.setattr(monthly, "write_silver", write_silver_then_overwrite)
    monthly.release_periods(make_inputs(spark, REVISED_TABLES), released, ["202512"])
    assert get_published_figures(spark, released) == NEW


def get_first_data_file(
    catalogue: Catalogue, table_name: str, period: str = "202512"
) -> Path:
    return min(Path(catalogue.folder(table_name, period)).glob("[a-z]*"))


def test_verify_reports_files_deleted_modified_or_added_after_publication(
    spark, released
):
    catalogue = Catalogue(spark, released)
    results = integrity.verify_checksums(catalogue).collect()
    assert {row.status for row in results} == {"intact"} and main(
        ["verify", f"--warehouse={released}"]
    ) == 0
    assert {row.table_name for row in results} == {
        *REQUIRED_TABLES,
        *monthly.RELEASE_SOURCES,
    }
    for row in catalogue.read("inventory").collect():
        assert (
            hashlib.sha256(
                Path(released, row.folder, row.file_name).read_bytes()
            ).hexdigest()
            == row.sha256
        )

    # Deliberately corrupt the release. For the index, also delete the file system's .crc checksum file.
    documents_file, index_file, report_file = (
        get_first_data_file(catalogue, name)
        for name in ("documents", "index", "report_text")
    )
    documents_file.unlink()
    index_file.write_text(index_file.read_text().replace("Alfa", "Alfo"))
    index_file.with_name(f".{index_file.name}.crc").unlink()
    report_file.write_text(report_file.read_text().swapcase())
    shutil.copy(
        get_first_data_file(catalogue, "panel_csv"),
        Path(catalogue.folder("panel_csv", "202512"), "second.csv"),
    )
    shutil.rmtree(catalogue.folder("silver/rais", "202512"))

    failures_df = (
        integrity.verify_checksums(catalogue)
        .filter("status != 'intact'")
        .select("period", "table_name", "status")
    )
    expected = {
        "documents": "missing",
        "silver/rais": "missing",
        "index": "altered",
        "report_text": "altered",
    }
    assert_rows_equal(
        failures_df.distinct(),
        [
            ("202512", *failure)
            for failure in (expected | {"panel_csv": "stray"}).items()
        ],
    )
    assert_rows_equal(
        integrity.release_audit(spark, "/nowhere", released).drop("massa_total"),
        [("202511", name, 4, 0, True) for name in ("documents", "index", "panel_csv")]
        + [
            ("202512", *counts, False)
            for counts in (("documents", 0, 4), ("index", 4, 1), ("panel_csv", 8, 4))
        ],
    )
    assert main(["verify", f"--warehouse={released}"]) == 1
    with pytest.raises(DamagedFilesError, match=f"{documents_file.name} is missing"):
        static_site.export_site(catalogue, f"{released}/public")
    assert not Path(released, "public").exists()

    shutil.rmtree(catalogue.folder("inventory", "202511"))
    assert_rows_equal(
        integrity.verify_checksums(catalogue, [("202511", None)])
        .select("status")
        .distinct(),
        [("unsealed",)],
    )


def read_site_totals(site_dir: Path, edition_path: str, period: str) -> dict[str, int]:
    """Return each place's total in index order, following file references instead of listing directories."""
    pages = json.loads(Path(edition_path).read_text())["periods"][period]["index"]
    entries = [
        entry for page in pages for entry in json.loads((site_dir / page).read_text())
    ]
    assert [entry["seq"] for entry in entries] == [1, 2, 3, 4]
    payloads = {
        entry["id"]: json.loads((site_dir / entry["file"]).read_text())
        for entry in entries
    }
    return {code: payload[code]["massa_total"] for code, payload in payloads.items()}


def test_site_export_is_incremental_and_preserves_older_editions(
    spark, released, tmp_path
):
    site_dir = tmp_path / "public site"
    stale_catalogue = Catalogue(spark, released)
    export = partial(static_site.export_site, target=str(site_dir), places_per_file=2)
    first_export = export(stale_catalogue)
    mtimes_before = {file: file.stat().st_mtime_ns for file in site_dir.glob("2025*/*")}
    assert first_export[1:] == (RELEASE_PERIODS[1:], len(mtimes_before)) and export(
        stale_catalogue
    ) == (first_export.path, [], 0)
    totals = dict(
        stale_catalogue.read("documents", ["202512"])
        .select("cod_ibge", "massa_total")
        .collect()
    )
    assert read_site_totals(site_dir, first_export.path, "202512") == totals

    revised_catalogue = monthly.release_periods(
        make_inputs(spark, REVISED_TABLES), released, ["202512"]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "append", lambda *_: 1 / 0)
        export(revised_catalogue)
    site_df = static_site.read_site(spark, str(site_dir)).filter("period = '202512'")
    assert dict(site_df.select("cod_ibge", "massa_total").collect()) == totals

    second_export = export(revised_catalogue)
    mtimes_after = {file: file.stat().st_mtime_ns for file in site_dir.glob("2025*/*")}
    assert (
        second_export[1:] == (["202512"], 0)
        and mtimes_before.items() < mtimes_after.items()
    )
    assert [
        file.parent.name
        for file in mtimes_after.keys() - mtimes_before
        if file.name.startswith("places")
    ] == ["202512"]
    assert read_site_totals(site_dir, second_export.path, "202512") == totals | {
        ALFA: 10_500
    }
    assert read_site_totals(site_dir, first_export.path, "202512") == totals and export(
        stale_catalogue
    ) == (second_export.path, [], 0)

    get_first_data_file(stale_catalogue, "panel").unlink()
    assert (
        main(["restore", f"--warehouse={released}", "--period=202512", "--release=1"])
        == 1
    )
    assert main(["export", f"--warehouse={released}", f"--target={site_dir}"]) == 0
