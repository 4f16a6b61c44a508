"""Integrity checks for published releases.

Spark reads whatever files a folder holds, so a release with a missing file would silently be served with fewer places.
Two checks detect this: file checksums are recomputed and compared with the release's inventory, and every public
export of the panel is reconciled with the panel itself, place by place.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from townledger.columns import MONEY_TYPE
from townledger.errors import DamagedFilesError
from townledger.execution import materialize
from townledger.filesystem import FileSystem
from townledger.income import monthly
from townledger.income.panel import PANEL_KEY
from townledger.income.releases import (
    Catalogue,
    list_files_with_checksums,
    list_release_folders,
)
from townledger.income.website import build_place_documents, build_place_index
from townledger.storage import read_folders

INTACT = "intact"

_FILE_KEY = ["folder", "file_name"]
_CHECKSUM_SCHEMA = "seal string, folder string, file_name string, sha256 string"


def verify_checksums(
    catalogue: Catalogue, releases: Sequence[tuple[str, int | None]] | None = None
) -> DataFrame:
    """Verify release files and return ``period, release_no, table_name, folder, file_name, status`` for each.

    ``releases`` holds ``(period, release_no)`` pairs, where ``None`` selects the current release; it defaults to all
    releases. The status is ``intact``, ``missing``, ``altered``, ``stray`` (not in the inventory) or ``unsealed``
    (the release's inventory is lost, or it predates inventories). A file shared by several releases is read once.
    """
    spark = catalogue.spark
    warehouse = catalogue.warehouse
    if releases is None:
        releases = [
            (period, release["release_no"])
            for period, history in catalogue.releases.items()
            for release in history
        ]
    folders = list_release_folders(
        spark,
        [
            (period, catalogue.release(period, release_no))
            for period, release_no in releases
        ],
    )
    fs = FileSystem(spark, warehouse)
    existing_folders = [
        row for row in folders.collect() if fs.exists(f"{warehouse}/{row.folder}")
    ]
    data_folders = [
        row.folder for row in existing_folders if row.table_name != "inventory"
    ]
    inventory_folders = {
        row.folder.removeprefix("releases/inventory/")
        for row in existing_folders
        if row.table_name == "inventory"
    }

    # A file system with built-in checksums fails to read a modified file, so that file is listed with a null hash.
    actual_checksums = list_files_with_checksums(
        spark, warehouse, data_folders, ignoreCorruptFiles=True
    ).select(*_FILE_KEY, col("sha256").alias("found"))
    actual_files = (
        list_files_with_checksums(spark, warehouse, data_folders)
        .select(*_FILE_KEY, "n_bytes")
        .join(actual_checksums, _FILE_KEY, "left")
    )
    schema = StructType.fromDDL(_CHECKSUM_SCHEMA)
    expected_files = read_folders(
        spark,
        f"{warehouse}/releases/inventory",
        inventory_folders,
        schema,
        ignoreCorruptFiles=True,
    )

    folders = folders.filter(col("table_name") != "inventory")
    comparison = folders.join(actual_files, "folder").join(
        folders.join(expected_files, ["seal", "folder"]),
        ["period", "release_no", "table_name", *_FILE_KEY],
        "full",
    )
    releases_with_inventory = (
        folders.join(expected_files, "seal", "left_semi")
        .groupBy("period", "release_no")
        .count()
    )
    status = (
        when(col("count").isNull(), "unsealed")
        .when(col("sha256").isNull(), "stray")
        .when(col("n_bytes").isNull(), "missing")
        .when(col("found") == col("sha256"), INTACT)
        .otherwise("altered")
    )
    checked_files = comparison.join(
        releases_with_inventory, ["period", "release_no"], "left"
    )
    return materialize(
        checked_files.select(
            "period", "release_no", "table_name", *_FILE_KEY, status.alias("status")
        )
    )


def require_intact(
    catalogue: Catalogue, releases: Sequence[tuple[str, int | None]] | None = None
) -> None:
    """Raise ``DamagedFilesError`` if any release file is missing, altered or unexpected, listing up to 10 of them."""
    invalid_files = verify_checksums(catalogue, releases).filter(
        ~col("status").isin(INTACT, "unsealed")
    )
    if (
        sample_rows := invalid_files.select("status", *_FILE_KEY)
        .distinct()
        .orderBy(_FILE_KEY)
        .take(10)
    ):
        raise DamagedFilesError(
            "; ".join(
                f"{row.folder}/{row.file_name} is {row.status}" for row in sample_rows
            )
        )


def reconcile_with_panel(catalogue: Catalogue) -> DataFrame:
    """Return the place count, total amount and mismatch count per ``period, table_name`` of the current releases.

    A place is a mismatch if it is missing, duplicated or unexpected in the table, or any field differs from the panel.
    """
    panel = catalogue.read("panel")
    total_amount = col("massa_total")
    exports = {
        "panel_csv": (panel, "cod_ibge", total_amount),
        "documents": (build_place_documents(panel), "cod_ibge", total_amount),
        "index": (build_place_index(panel), "id", lit(None)),
    }
    comparison_dfs = [
        df.select(
            "period",
            lit(table_name).alias("table_name"),
            col(key_column).alias("cod_ibge"),
            to_json(struct(*expected.columns)).alias("fields"),
            lit(is_stored).alias("is_stored"),
            when(lit(is_stored), amount.cast(MONEY_TYPE)).alias("massa_total"),
        )
        for table_name, (expected, key_column, amount) in exports.items()
        for is_stored, df in ((False, expected), (True, catalogue.read(table_name)))
    ]
    is_match = (
        (count("*") == 2)
        & (count_if("is_stored") == 1)
        & (F.min("fields") == F.max("fields"))
    )
    return (
        reduce(DataFrame.union, comparison_dfs)
        .groupBy(*PANEL_KEY, "table_name")
        .agg(
            count_if("is_stored").alias("n_rows"),
            F.sum(total_amount).alias("massa_total"),
            is_match.alias("agrees"),
        )
        .groupBy("period", "table_name")
        .agg(
            F.sum("n_rows").alias("n_places"),
            F.sum(total_amount).cast(MONEY_TYPE).alias("massa_total"),
            count_if(~col("agrees")).alias("n_differing"),
        )
    )


def release_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report whether each period's public CSV, documents and index pass checksum verification and match its panel.

    Periods that have no release in ``warehouse`` are released first.
    """
    catalogue = monthly.release_missing_periods(spark, data_dir, warehouse)
    file_statuses = verify_checksums(
        catalogue, [(period, None) for period in catalogue.periods]
    )
    table_statuses = file_statuses.groupBy("period", "table_name").agg(
        bool_and(col("status") == INTACT).alias("intact")
    )
    return (
        reconcile_with_panel(catalogue)
        .join(table_statuses, ["period", "table_name"], "left")
        .fillna(False, "intact")
    )
