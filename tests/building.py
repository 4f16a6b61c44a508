"""Builders for small raw test tables. All names, codes and people in the tests are fictional."""

import io
import struct
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townledger.execution import run_concurrently
from townledger.income.monthly import Inputs
from townledger.income.releases import REQUIRED_TABLES, Catalogue, Draft
from townledger.schemas import TABLE_SCHEMAS, REGISTRY_FIELDS

PERIOD = "202512"

Rows = Iterable[Mapping]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row, strict=True)) for row in rows]),
        schema,
    )


def make_raw_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Build a raw table from partial rows; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def make_inputs(spark: SparkSession, tables: Mapping[str, Rows]) -> Inputs:
    """Build the raw input tables for a monthly run; omitted tables are empty."""
    return Inputs(
        *(make_raw_df(spark, name, tables.get(name, [])) for name in Inputs._fields)
    )


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all raw tables to a directory; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: Rows) -> None:
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[name], rows), path)


def publish_test_release(
    warehouse: str,
    periods: Sequence[str],
    sources: Sequence[str] = (),
    **tables: DataFrame,
) -> None:
    """Publish ``tables`` as a release. Omitted tables come from the previous release, or are empty if there is none."""
    first_df = next(iter(tables.values()))
    spark = first_df.sparkSession
    catalogue = Catalogue(first_df.sparkSession, warehouse)
    empty_df = first_df.select("period", first_df["period"].alias("value")).limit(0)
    default_tables = {
        name: catalogue.read(name) if catalogue.periods else empty_df
        for name in REQUIRED_TABLES - {"dictionary"}
    }

    draft = Draft.begin(spark, warehouse, periods)
    draft.pin(sources)
    draft.write_dictionary("")
    run_concurrently(
        spark,
        *(partial(draft.write, *table) for table in (default_tables | tables).items()),
    )
    draft.publish()


def write_files(folder: Path, files: Mapping[str, bytes]) -> None:
    """Write ``files``, keyed by relative path, under ``folder``."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_place(
    code: str,
    name: str,
    uf: str | None = "RO",
    region: str | None = "N",
    recent: bool = False,
) -> dict:
    state = {"sigla": uf, "regiao": {"sigla": region}}
    if recent:
        return {
            "id": code,
            "nome": name,
            "regiao_imediata": {"regiao_intermediaria": {"uf": state}},
        }
    return {"id": code, "nome": name, "microrregiao": {"mesorregiao": {"uf": state}}}


def alias(feed: str, name: str, code: str, uf: str = "RO") -> dict:
    return {"feed": feed, "uf": uf, "nome": name, "cod_ibge": code}


def make_job(
    code,
    legal_form,
    december_wage,
    mean_wage=None,
    active="1",
    abandoned="0",
    year="2025",
    **overrides,
) -> dict:
    base_fields = {
        "ano": year,
        "arquivo": "north",
        "ativo": active,
        "abandonado": abandoned,
    }
    return {
        "municipio": code,
        "nat_jur": legal_form,
        "remun_dez": december_wage,
        "remun_med": mean_wage,
        **base_fields,
        **overrides,
    }


def benefit(label, amount="100,00", period=PERIOD, kind="41", paid_at=None) -> dict:
    place_fields = {"mun_resid": label, "mun_pagto": paid_at or label}
    return {
        "competencia": period,
        "vl_liquido": amount,
        "especie_cod": kind,
        "especie_nome": "Idade ",
        **place_fields,
    }


def make_instalment(
    code, name, nis, amount="600,00", period=PERIOD, due=None, uf="RO"
) -> dict:
    period_fields = {
        "mes_competencia": period,
        "mes_referencia": period if due is None else due,
    }
    return {
        "uf": uf,
        "cod_siafi": code,
        "nome_municipio": name,
        "nis": nis,
        "valor": amount,
        **period_fields,
    }


def make_population_row(
    code: str, age: int, count: int | None, year: str = "2025"
) -> dict:
    return {"cod_mun": code, "ano": year, "sexo": "1", "idade": age, "pop": count}


def make_registry_row(*values: str | None, period: str = PERIOD) -> dict:
    return {
        "competencia": period,
        **dict(zip(REGISTRY_FIELDS.values(), values, strict=True)),
    }


def make_control_row(
    row_no: int, count, amount, kind="41 - Idade", period=PERIOD, sheet=1
) -> dict:
    cells = {"especie": kind, "quantidade": count, "valor": amount}
    return {"sheet_id": sheet, "competencia": period, "row_no": row_no, **cells}


def make_lookup(
    lookup_id: int,
    code: str | None = None,
    line: str = "previdencia",
    scope: str = "todos",
    **overrides,
) -> dict:
    query_fields = {
        "cod_ibge": code,
        "linha": line,
        "escopo": scope,
        "expandido": False,
    }
    return {"lookup_id": lookup_id, "competencia": PERIOD, **query_fields, **overrides}


def make_delivery(
    file_id: int,
    content: bytes,
    feed="benefits",
    name="a.zip",
    minute=None,
    period=PERIOD,
    **overrides,
) -> dict:
    """Build a complete delivery with a declared size. ``minute`` sets the arrival time and defaults to ``file_id``."""
    landed_at = datetime(2026, 1, 1) + timedelta(
        minutes=file_id if minute is None else minute
    )
    file_fields = {
        "feed": feed,
        "competencia": period,
        "file_name": name,
        "content": content,
    }
    return {
        "file_id": file_id,
        "landed_at": landed_at,
        "declared_bytes": len(content),
        **file_fields,
        **overrides,
    }


def make_arc(
    arc_no: int, *points: tuple[int, int], mesh: int = 1, scale: float = 1.0
) -> dict:
    """Build a delta-encoded arc from grid points."""
    deltas = [
        [x - prev_x, y - prev_y]
        for (prev_x, prev_y), (x, y) in zip([(0, 0), *points], points)
    ]
    transform = {
        "scale_x": scale,
        "scale_y": scale,
        "translate_x": 0.0,
        "translate_y": 0.0,
    }
    return {"mesh_id": mesh, "arc_no": arc_no, "deltas": deltas, **transform}


def shape(
    code: str, arcs: str | None, kind: str | None = "Polygon", mesh: int = 1
) -> dict:
    return {"mesh_id": mesh, "cod_ibge": code, "shape_type": kind, "arcs": arcs}


def make_zip(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive; text members are encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(
                name, data.encode("latin-1") if isinstance(data, str) else data
            )
    return buffer.getvalue()


def make_dbf(
    widths: Mapping[str, int],
    records: Sequence[Sequence[str]],
    deleted: Sequence[int] = (),
) -> bytes:
    """Build a dBASE III table of character fields; ``deleted`` lists the 1-based records to mark as deleted."""
    field_descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + len(field_descriptors),
        1 + sum(widths.values()),
    )
    body = "".join(
        ("*" if record_no in deleted else " ")
        + "".join(map(str.rjust, record, widths.values()))
        for record_no, record in enumerate(records, 1)
    )
    return header + field_descriptors + b"\r" + body.encode("latin-1") + b"\x1a"


def make_xlsx(rows: Mapping[int, Sequence] | str) -> bytes:
    """Build an XLSX file whose first worksheet holds ``rows`` (values or raw XML) but is stored second in the archive.

    Text is written as shared strings, ``None`` omits the cell, and any other value is written as a number.
    """
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r><rPh><t>?</t></rPh></si>"
            )
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_sheet(data: Mapping[int, Sequence] | str) -> str:
        if not isinstance(data, str):
            cells = {
                row_no: "".join(
                    render_cell(f"{column}{row_no}", value)
                    for column, value in zip("ABCD", data[row_no])
                )
                for row_no in data
            }
            data = "".join(
                f'<row r="{row_no}">{cells[row_no]}</row>' for row_no in data
            )
        return f'<worksheet xmlns="urn:sheet"><sheetData>{data}</sheetData></worksheet>'

    def render_relationships(**rels: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="urn:/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in rels.items()
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_rels = {
        "other": ("worksheet", "sheet1.xml"),
        "first": ("worksheet", "/xl/sheet2.xml"),
    }
    return make_zip(
        {
            "_rels/.rels": render_relationships(book=("officeDocument", "xl/book.xml")),
            "xl/_rels/book.xml.rels": render_relationships(
                **sheet_rels, texts=("sharedStrings", "texts.xml")
            ),
            "xl/book.xml": '<sheets xmlns:r="urn:r"><sheet r:id="first"/><sheet r:id="other"/></sheets>',
            "xl/sheet1.xml": render_sheet({5: ("ignored", 999, 999)}),
            "xl/sheet2.xml": render_sheet(rows),
            "xl/texts.xml": f"<sst>{''.join(shared_strings)}</sst>".encode(),
        }
    )
