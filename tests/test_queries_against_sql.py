"""Check that every query with a reference SQL statement matches it exactly, on both sample and edge-case tables.

On the sample tables, panel queries run against a published warehouse and a data directory with no record tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql
from townledger import statements
from townledger.income import monthly
from townledger.queries import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.DEFINITIONS]

PANEL_QUERIES = {
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(
        ("panel", "findings", "rankings", "website", "publication", "maps")
    )
    and name
    not in (
        "assemble_panel",
        "publish_place_index",
        "publish_period_releases",
        "revision_changes",
    )
} | {"release_audit", "export_static_site"}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected comparison. They run concurrently because small queries are latency-bound."""
    data_dirs = {
        "sample": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
    }
    no_records_dir = tmp_path_factory.mktemp("without_records")
    warehouse_dir = str(tmp_path_factory.mktemp("published"))
    for name in ("place_lookups", "boundary_arcs", "boundary_shapes", "control_totals"):
        (no_records_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")

    def compare_with_sql(tables: str, name: str) -> None:
        if tables == "sample" and name in PANEL_QUERIES:
            publish_future.result()
            result_df = QUERIES[name](spark, str(no_records_dir), warehouse_dir)
        else:
            result_df = QUERIES[name](spark, data_dirs[tables])
        assert_matches_sql(
            result_df, statements.build_statement(name), data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        publish_future = pool.submit(
            monthly.gold_income_panel, spark, data_dir, warehouse_dir
        )
        yield {
            (case["tables"], case["name"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
