"""Reference feed readers for testing the Spark readers. Each parses one file at a time with the standard library."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal

from townledger.schemas import REGISTRY_FIELDS
from townledger.sources.feeds import JOB_HEADERS


def filter_complete_deliveries(deliveries: list[dict], feed: str) -> list[dict]:
    return [
        d
        for d in deliveries
        if d["feed"] == feed and d["declared_bytes"] in (None, 0, len(d["content"]))
    ]


def text(field: str) -> str | None:
    return field.strip(" ") or None


def number(field: str | None, pattern: str, target_type: type):
    return (
        target_type(field) if field and re.fullmatch(pattern, field, re.ASCII) else None
    )


def pay(field: str | None) -> Decimal | None:
    return number(field, r"-?\d{1,12}(\.\d\d?)?", Decimal)


def amount(field: str | None) -> Decimal | None:
    return pay(field and field.replace(".", "").replace(",", "."))


def members(delivery: dict, suffix: str) -> list[tuple[str, bytes]]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(delivery["content"]))
        return [
            (name, archive.read(name))
            for name in archive.namelist()
            if name.lower().endswith(suffix)
        ]
    except zipfile.BadZipFile:
        return []


def parse_csv_lines(content: bytes, **dialect) -> list[list[str]]:
    return [
        next(csv.reader([line], **dialect))
        for line in re.split(r"\r?\n", content.decode("latin-1"))
    ]


def read_archive_rows(
    deliveries: list[dict], feed: str, num_fields: int, **dialect
) -> Iterator[tuple[dict, str, int, list]]:
    for delivery in filter_complete_deliveries(deliveries, feed):
        for name, content in members(delivery, ".csv"):
            for line_no, fields in enumerate(
                parse_csv_lines(content, delimiter=";", **dialect), 1
            ):
                if line_no > 1 and len(fields) == num_fields:
                    yield delivery, name, line_no, list(map(text, fields))


def read_benefit_rows(deliveries: list[dict]) -> Iterator[tuple[dict, str, int, list]]:
    return read_archive_rows(deliveries, "benefits", 14, quoting=csv.QUOTE_NONE)


def read_instalment_rows(
    deliveries: list[dict],
) -> Iterator[tuple[dict, str, int, list]]:
    return read_archive_rows(deliveries, "instalments", 9)


def resolve_job_columns(delivery: dict) -> dict[str, int | None]:
    positions = {
        name.strip(" ").lower(): position
        for position, name in enumerate(parse_csv_lines(delivery["content"])[0], 1)
    }
    return {
        field: next(filter(None, map(positions.get, aliases)), None)
        for field, aliases in JOB_HEADERS.items()
    }


def read_job_rows(deliveries: list[dict]) -> Iterator[tuple[dict, int, dict]]:
    for delivery in filter_complete_deliveries(deliveries, "jobs"):
        columns, (header, *data_rows) = resolve_job_columns(delivery), parse_csv_lines(
            delivery["content"]
        )
        for line_no, fields in enumerate(data_rows, 2):
            if all(columns.values()) and len(fields) == len(header):
                yield delivery, line_no, {
                    field: text(fields[position - 1])
                    for field, position in columns.items()
                }


def read_registry_rows(deliveries: list[dict]) -> Iterator[tuple]:
    for delivery in filter_complete_deliveries(deliveries, "registry"):
        header, *data_rows = parse_csv_lines(delivery["content"])
        if not set(header) >= set(REGISTRY_FIELDS.values()) or any(
            len(row) not in (0, len(header)) for row in data_rows
        ):
            continue
        parsed_rows, is_rejected = [], False
        for line_no, row in enumerate(data_rows, 2):
            if row:
                code, *counts, mean = (
                    text(row[header.index(field)]) for field in REGISTRY_FIELDS.values()
                )
                parsed_counts = [number(count, r"\d{1,12}", int) for count in counts]
                is_rejected |= any(
                    counts[required_index] and parsed_counts[required_index] is None
                    for required_index in (0, 1)
                )
                metrics = (*parsed_counts, number(mean, r"\d+(\.\d+)?", float))
                parsed_rows.append(
                    (
                        delivery["file_id"],
                        line_no,
                        delivery["competencia"],
                        code,
                        *metrics,
                    )
                )
        yield from () if is_rejected else parsed_rows


def read_population_rows(deliveries: list[dict]) -> Iterator[tuple]:
    for delivery in filter_complete_deliveries(deliveries, "population"):
        for _, content in members(delivery, ".dbf")[:1]:
            num_records, header_size = int.from_bytes(
                content[4:8], "little"
            ), int.from_bytes(content[8:10], "little")
            fields = [
                (
                    content[offset : offset + 11].strip(b"\0").decode().lower(),
                    content[offset + 16],
                )
                for offset in range(32, header_size - 31, 32)
            ]
            body = io.StringIO(content[header_size:].decode("latin-1"))
            for record_no in range(1, num_records + 1):
                deletion_flag, record = body.read(1), {
                    name: text(body.read(width)) for name, width in fields
                }
                if deletion_flag != "*" and record.keys() >= {
                    "cod_mun",
                    "ano",
                    "sexo",
                    "idade",
                    "pop",
                }:
                    numeric_values = (
                        number(record[name], r"\d{1,9}", int)
                        for name in ("idade", "pop")
                    )
                    yield delivery["file_id"], record_no, record["cod_mun"], record[
                        "ano"
                    ], record["sexo"], *numeric_values


def simulate_landing(
    deliveries: list[dict], stored_files: dict, force: bool = False
) -> Iterator[tuple[dict, str, dict | None]]:
    """Yield each delivery with its outcome and the previously stored version. Updates ``stored_files`` in place."""
    for delivery in sorted(deliveries, key=lambda d: (d["landed_at"], d["file_id"])):
        file_key = (delivery["feed"], delivery["competencia"], delivery["file_name"])
        previous = stored_files.get(file_key)
        if not filter_complete_deliveries([delivery], delivery["feed"]):
            yield delivery, "incomplete", previous
        elif (
            previous
            and not force
            and delivery["declared_bytes"] in (None, 0, len(previous["content"]))
        ):
            yield delivery, "skipped", previous
        else:
            stored_files[file_key] = delivery
            yield delivery, "replaced" if previous else "stored", previous
