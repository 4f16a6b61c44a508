"""Ingest the pension agency's official totals from a landed feed of XLSX workbooks.

Only the first worksheet of each workbook is read. Spark cannot read XLSX, so Python parses the XML and emits the raw
cell values. Row validation and aggregation are left to the rules shared by all control totals.
"""

import posixpath
import string
import zipfile
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, when
from pyspark.sql.pandas.types import from_arrow_schema

from townledger.columns import CENT, MONEY_TYPE
from townledger.records.reconciliation import parse_control_totals
from townledger.sources.feeds import ACCEPTED, UNUSABLE
from townledger.sources.landing import open_delivery
from townledger.sources.unpack import (
    UnusableFileError,
    validate_member_offsets,
    reporting_damage,
    plan_splits,
)
from townledger.storage import read_current

# Summary sheet columns to ingest, by column letter.
COLUMNS = {"A": "especie", "B": "quantidade", "C": "valor"}

_CELL_TYPE = pa.struct({"text": pa.string(), "is_number": pa.bool_()})
_ROW_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "period": pa.string(),
        "problem": pa.string(),
        "row_no": pa.int32(),
    }
    | dict.fromkeys(COLUMNS.values(), _CELL_TYPE)
)
_STORED_SCHEMA = "file_id bigint, period string, outcome string, row_no int, especie string, quantidade string, valor string"

# Maximum number of worksheet rows held as Python objects at a time.
_ROWS_PER_BATCH = 1024


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Map relationship IDs to target paths for a package part's relationships of type ``rel_type``."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{rel_type}")
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_rich_text(element: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in element.iterfind(path)
    )


def iter_worksheet_rows(
    stream: BinaryIO,
) -> Iterator[tuple[int, dict[str, tuple[str, bool]]]]:
    """Yield ``(row_no, {column: (text, is_number)})`` for each row of the first worksheet."""
    archive = zipfile.ZipFile(stream)
    validate_member_offsets(archive, archive.infolist())
    [workbook] = _get_related_parts(archive, "", "officeDocument").values()
    sheet_parts = _get_related_parts(archive, workbook, "worksheet")
    rel_ids = [
        rel_id
        for sheet in _iter_elements(archive, workbook, "sheet")
        for key, rel_id in sheet.items()
        if key.endswith("}id")
    ]
    first_sheet, *_ = (
        sheet_parts[rel_id] for rel_id in rel_ids if rel_id in sheet_parts
    )
    string_parts = _get_related_parts(archive, workbook, "sharedStrings").values()
    shared_strings = [
        _extract_rich_text(entry)
        for part in string_parts
        for entry in _iter_elements(archive, part, "si")
    ]

    row_no = 0
    for row in _iter_elements(archive, first_sheet, "row"):
        # A row or cell without an explicit reference (the "r" attribute) follows the previous one.
        row_no = int(row.get("r", row_no + 1))
        cells = {}
        column = "@"
        for cell in row.iterfind("{*}c"):
            column = cell.get("r", "").rstrip(string.digits) or column[:-1] + chr(
                ord(column[-1]) + 1
            )
            cell_type = cell.get("t", "n")
            value = cell.findtext("{*}v") or "".join(
                map(_extract_rich_text, cell.iterfind("{*}is"))
            )
            if value:
                cells[column] = (
                    shared_strings[int(value)] if cell_type == "s" else value,
                    cell_type == "n",
                )
        yield row_no, cells


def _read_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        file_key = {"file_id": file["file_id"], "period": file["period"]}
        try:
            if not file["is_complete"]:
                raise UnusableFileError("cut_off")
            with (
                open_delivery(file["content"], file["path"]) as stream,
                reporting_damage(
                    "not_a_workbook", LookupError, OverflowError, ElementTree.ParseError
                ),
            ):
                rows = (
                    file_key
                    | {"row_no": row_no}
                    | {name: cells.get(column) for column, name in COLUMNS.items()}
                    for row_no, cells in iter_worksheet_rows(stream)
                    if any(text.strip(" ") for text, _ in cells.values())
                )
                # Any corruption rejects the whole file, so buffer rows in compact Arrow batches until it is fully read.
                output = [
                    pa.RecordBatch.from_pylist(chunk, _ROW_ARROW_SCHEMA)
                    for chunk in batched(rows, _ROWS_PER_BATCH)
                ]
        except UnusableFileError as error:
            output = [
                pa.RecordBatch.from_pylist(
                    [file_key | {"problem": str(error)}], _ROW_ARROW_SCHEMA
                )
            ]
        yield from output


def workbook_rows(deliveries: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return the non-blank rows of each delivery's first worksheet, or one ``problem`` row if it is rejected.

    Numeric cells are normalized to the raw control totals format, so ``1.2345678899999999E7`` becomes ``12345678.90``.
    """
    rows = plan_splits(deliveries, splittable=False).mapInArrow(
        _read_workbooks, from_arrow_schema(_ROW_ARROW_SCHEMA)
    )
    count, amount = (
        when(col(f"{name}.is_number"), col(f"{name}.text").try_cast("decimal(38,18)"))
        for name in ("quantidade", "valor")
    )
    integer_count = when(count == floor(count), count.try_cast("bigint"))
    return rows.withColumns(
        {
            "especie": col("especie.text"),
            "quantidade": coalesce(integer_count.cast("string"), "quantidade.text"),
            "valor": coalesce(amount.try_cast(MONEY_TYPE).cast("string"), "valor.text"),
            "outcome": when(col("problem").isNull(), ACCEPTED).otherwise(UNUSABLE),
        }
    )


def read_control_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the current workbooks as the raw ``control_totals`` table, using ``file_id`` as ``sheet_id``."""
    rows = read_current(
        spark, f"{warehouse}/bronze/control", empty_schema=_STORED_SCHEMA
    ).where(col("outcome") == ACCEPTED)
    return rows.select(
        "file_id", "period", "row_no", *COLUMNS.values()
    ).withColumnsRenamed({"file_id": "sheet_id", "period": "competencia"})


def summarize_workbooks(current_files: DataFrame, warehouse: str) -> DataFrame:
    """Count the usable and skipped rows of each current workbook, excluding headers, and sum the usable rows."""
    is_usable = col("is_usable")
    totals = (
        parse_control_totals(read_control_totals(current_files.sparkSession, warehouse))
        .groupBy(col("sheet_id").alias("file_id"))
        .agg(
            count_if(is_usable).alias("n_usable"),
            count_if(~is_usable).alias("n_skipped"),
            F.sum(when(is_usable, col("n"))).alias("official_n"),
            (F.sum(when(is_usable, col("cents"))) * CENT)
            .cast(MONEY_TYPE)
            .alias("official_amount"),
        )
    )
    workbooks = current_files.where(col("feed") == "control").select(
        "file_id", col("competencia").alias("period"), "file_name"
    )
    return workbooks.join(totals, "file_id", "left").fillna(0)
