"""Readers for the five feeds, each parsing its deliveries into one table of text records.

Every row has an ``outcome``: an ``accepted`` record, a ``quarantined`` line (with the raw line in ``detail``), or an
``unusable`` delivery (with its ``problem``). Only empty lines are dropped silently.

Python only splits files into blocks. Decoding, field splitting and header resolution are Spark expressions, so
files with any number of different layouts are read in a single pass.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    explode,
    format_string,
    from_json,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    trim,
    udf,
    when,
)

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    locale_cents,
    point_cents,
    parse_unsigned_int,
)
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.filesystem import scratch_folder
from townledger.records.places import parse_registry_metrics
from townledger.sources.archives import ArchiveLayout, split_archives
from townledger.sources.landing import normalize_deliveries, open_delivery
from townledger.sources.unpack import unpack_text_files
from townledger.storage import new_version, collect_periods, read_current

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
UNUSABLE = "unusable"

# Stored tables also have one marker row with this outcome for each processed delivery.
PARSED = "parsed"

# Header aliases that the employment register has used for each field, in order of preference.
JOB_HEADERS = {
    "municipio": ("município - código", "municipio - codigo", "município", "municipio"),
    "nat_jur": (
        "natureza jurídica - código",
        "natureza juridica - codigo",
        "natureza jurídica",
    ),
    "remun_dez": (
        "vl rem dezembro nom",
        "vl remun dezembro nom",
        "vl rem dezembro (nom)",
    ),
    "remun_med": ("vl rem média nom", "vl rem media nom", "vl remun média nom"),
    "ativo": (
        "ind vínculo ativo 31/12 - código",
        "ind vinculo ativo 31/12 - codigo",
        "vínculo ativo 31/12",
        "vinculo ativo 31/12",
    ),
    "abandonado": (
        "ind vínculo abandonado - código",
        "ind vinculo abandonado - codigo",
    ),
}

_POPULATION_FIELDS = ("cod_mun", "ano", "sexo", "idade", "pop")
_DELETED_RECORD = "*"

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


class CsvDialect(NamedTuple):
    """CSV format options: the separator, whether double quotes enclose fields or are literal, and the encoding."""

    separator: str
    quoted: bool
    encoding: str = "ISO-8859-1"


BENEFIT_DIALECT = CsvDialect(";", quoted=False)
INSTALMENT_DIALECT = CsvDialect(";", quoted=True)
JOB_DIALECT = CsvDialect(",", quoted=True)
REGISTRY_DIALECT = CsvDialect(",", quoted=True, encoding="UTF-8")


def decode_text(content: Column, dialect: CsvDialect) -> Column:
    """Decode bytes and normalize CRLF line endings to LF. Invalid UTF-8 becomes the replacement character."""
    is_utf8 = dialect.encoding == "UTF-8"
    text = (
        make_valid_utf8(content.cast("string"))
        if is_utf8
        else decode(content, dialect.encoding)
    )
    return replace(text, lit("\r\n"), lit("\n"))


def first_line(content: Column, dialect: CsvDialect) -> Column:
    """Decode only the first line of binary content, stripping any byte order mark."""
    line = concat(substring_index(content.cast("string"), "\n", 1), lit("\n"))
    return btrim(
        decode_text(line.cast("binary"), dialect), lit("\N{BYTE ORDER MARK}\n")
    )


def split_fields(line: Column, dialect: CsvDialect) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Doubled quotes in a quoted field are unescaped."""
    separator = dialect.separator
    if not dialect.quoted:
        return split(line, separator)

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = replace(quoted, lit('""'), lit('"'))
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    # Fast path: most lines have no embedded separators or quotes and can skip the slower general parser.
    simple_field = f'(?:"[^"{separator}]*+"|[^"{separator}]*+)'
    is_simple = line.rlike(rf"\A{simple_field}(?:{separator}{simple_field})*+\z")
    any_field = lit(f'{separator}((?:"{_QUOTED_TEXT_PATTERN})?[^{separator}]*+)')
    fallback = transform(
        regexp_extract_all(concat(lit(separator), line), any_field), unquote
    )
    return when(is_simple, split(replace(line, lit('"')), separator)).otherwise(
        fallback
    )


def _split_lines(blocks: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Explode blocks into one row per non-empty ``line``, with its ``line_no`` and ``fields``."""
    return (
        blocks.select(
            "*",
            posexplode(split(decode_text(col("data"), dialect), "\n")).alias(
                "offset", "line"
            ),
        )
        .filter(col("line") != "")
        .withColumns(
            {
                "line_no": col("first_no") + col("offset"),
                "fields": split_fields(col("line"), dialect),
            }
        )
    )


def _build_feed_table(
    lines: DataFrame,
    field_exprs: Mapping[str, Column],
    is_valid: Column,
    unusable: DataFrame,
) -> DataFrame:
    """Accept valid lines with their fields trimmed, quarantine the rest, and append the unusable files."""
    valid_flag = col("is_whole")
    trimmed = lines.withColumns(
        {
            "is_whole": is_valid,
            **{field: trim(expr) for field, expr in field_exprs.items()},
        }
    )
    records = trimmed.select(
        "file_id",
        "period",
        "member_name",
        "line_no",
        when(valid_flag, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
        when(~valid_flag, "field_count").alias("problem"),
        when(~valid_flag, col("line")).alias("detail"),
        *(
            when(valid_flag & (col(field) != ""), col(field)).alias(field)
            for field in field_exprs
        ),
    )
    return records.unionByName(
        unusable.withColumn("outcome", lit(UNUSABLE)), allowMissingColumns=True
    )


def positional_records(
    deliveries: DataFrame, scratch: str, dialect: CsvDialect, fields: Sequence[str]
) -> DataFrame:
    """Parse zipped CSV files by column position. Headers are ignored, as the benefits header has a duplicate name."""
    blocks, unusable = split_archives(deliveries, ArchiveLayout(".csv"), scratch)
    field_exprs = {
        field: get("fields", position) for position, field in enumerate(fields)
    }
    return _build_feed_table(
        _split_lines(blocks, dialect),
        field_exprs,
        size("fields") == len(fields),
        unusable,
    )


def read_positional_csv(
    spark: SparkSession, paths: list[str], dialect: CsvDialect, fields: Sequence[str]
) -> DataFrame:
    """Read uncompressed CSV files by position, as strings. Unlike archives, these files are splittable at any size.

    A line with the wrong field count is also preserved in ``malformed_line``; its parsed fields are unreliable.
    """
    return (
        spark.read.schema(
            ", ".join(f"{name} string" for name in (*fields, "malformed_line"))
        )
        # Spark only detects a wrong field count when it parses every column.
        .option("columnPruning", False).csv(
            paths,
            sep=dialect.separator,
            encoding=dialect.encoding,
            quote='"' if dialect.quoted else "",
            escape='"',
            header=True,
            columnNameOfCorruptRecord="malformed_line",
        )
    )


def _resolve_headers(
    files: DataFrame, dialect: CsvDialect, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Split ``header`` into ``headers``, and add each field's position (``columns``) and the ``missing`` fields.

    Matching ignores case and padding. The first matching alias is used; if it is duplicated, its last occurrence wins.
    """
    positions = []
    for field, aliases in header_aliases.items():
        reverse_position = coalesce(
            *(nullifzero(array_position("last_first", alias)) for alias in aliases)
        )
        positions.append(
            (size("headers") + 1 - reverse_position).cast("int").alias(field)
        )
    missing = [
        when(col(f"columns.{field}").isNull(), field) for field in header_aliases
    ]
    return (
        files.withColumn("header", first_line(col("header"), dialect))
        .withColumn(
            "headers",
            transform(
                split_fields(col("header"), dialect), lambda name: lower(trim(name))
            ),
        )
        .withColumn("last_first", reverse("headers"))
        .withColumn("columns", struct(*positions))
        .withColumn("missing", array_compact(array(*missing)))
    )


def _parse_records_by_header(
    blocks: DataFrame,
    unusable: DataFrame,
    dialect: CsvDialect,
    header_aliases: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Parse each file using its own header. Files with missing fields are marked unusable and not parsed."""
    # Select valid and invalid files with explode: a filter would be pushed down and parse each header many times.
    resolved = _resolve_headers(blocks, dialect, header_aliases).withColumn(
        "width", size("headers")
    )
    has_missing_fields = size("missing") > 0
    error_details = when(
        has_missing_fields, array(to_json(struct("missing", "headers")))
    )
    invalid_files = (
        resolved.select("file_id", "period", explode(error_details).alias("detail"))
        .distinct()
        .withColumn("problem", lit("missing_fields"))
    )
    lines = _split_lines(
        resolved.withColumn("data", when(~has_missing_fields, col("data"))), dialect
    )
    field_exprs = {
        field: get("fields", col(f"columns.{field}") - 1) for field in header_aliases
    }
    is_valid = size("fields") == col("width")
    return _build_feed_table(
        lines,
        field_exprs,
        is_valid,
        unusable.unionByName(invalid_files, allowMissingColumns=True),
    )


def job_records(deliveries: DataFrame, scratch: str) -> DataFrame:
    """Parse job files into one table, aligning columns by header alias to handle schema drift between years."""
    return _parse_records_by_header(
        *unpack_text_files(deliveries, scratch), JOB_DIALECT, JOB_HEADERS
    )


def registry_records(deliveries: DataFrame, scratch: str) -> DataFrame:
    """Parse registry extracts. One invalid line rejects the whole extract, since a partial one would look complete."""
    blocks, unusable = unpack_text_files(deliveries, scratch)
    header_aliases = {field: (field,) for field in schemas.REGISTRY_FIELDS.values()}
    records = _parse_records_by_header(
        blocks, unusable, REGISTRY_DIALECT, header_aliases
    )

    counts = [
        col(schemas.REGISTRY_FIELDS[metric]) for metric in ("familias", "pessoas")
    ]
    parse_errors = [
        when(count.isNotNull() & parse_unsigned_int(count).isNull(), "unreadable_count")
        for count in counts
    ]
    problem = coalesce("problem", *parse_errors)
    first_errors = records.groupBy("file_id", "period").agg(
        F.count("*").alias("n_rows"),
        F.min(
            when(
                problem.isNotNull(),
                struct("line_no", problem.alias("problem"), "detail"),
            )
        ).alias("flaw"),
    )
    rejected = materialize(
        blocks.select("file_id", "period")
        .distinct()
        .join(first_errors, ["file_id", "period"], "full")
        .filter(col("n_rows").isNull() | col("flaw").isNotNull())
        .select("file_id", "period", lit(UNUSABLE).alias("outcome"), "flaw.*")
        .fillna("empty", "problem")
    )
    valid_records = records.join(
        materialize_lookup(rejected.select("file_id")), "file_id", "left_anti"
    )
    return valid_records.unionByName(rejected, allowMissingColumns=True)


def population_records(deliveries: DataFrame, scratch: str) -> DataFrame:
    """Parse the first dBASE table in each ZIP archive, skipping deleted records. ``line_no`` is the record number."""
    blocks, unusable = split_archives(
        deliveries, ArchiveLayout(".dbf", _POPULATION_FIELDS), scratch
    )

    spans_ddl = ", ".join(f"{field}: array<int>" for field in _POPULATION_FIELDS)
    header = from_json(
        col("header").cast("string"), f"record_length int, fields struct<{spans_ddl}>"
    )
    record_pattern = format_string("(?s).{%d}", "layout.record_length")
    lines = regexp_extract_all(decode("data", "ISO-8859-1"), record_pattern, 0)
    records = (
        blocks.withColumn("layout", header)
        .select("*", posexplode(lines).alias("offset", "line"))
        .filter(~col("line").startswith(_DELETED_RECORD))
        .withColumn("line_no", col("first_no") + col("offset"))
    )
    spans = col("layout.fields")
    field_exprs = {
        field: substring("line", spans[field][0], spans[field][1])
        for field in _POPULATION_FIELDS
    }
    numeric_exprs = {
        field: parse_unsigned_int(col(field), max_digits=9).cast("int")
        for field in ("idade", "pop")
    }
    return _build_feed_table(records, field_exprs, lit(True), unusable).withColumns(
        numeric_exprs
    )


# Each reader takes its feed's deliveries and a new scratch directory.
READERS = {
    "benefits": partial(
        positional_records, dialect=BENEFIT_DIALECT, fields=schemas.BENEFIT_FIELDS
    ),
    "instalments": partial(
        positional_records, dialect=INSTALMENT_DIALECT, fields=schemas.INSTALMENT_FIELDS
    ),
    "jobs": job_records,
    "registry": registry_records,
    "population": population_records,
}


def read_benefit_archives(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return accepted records from zipped benefit files, storing malformed lines and unusable files separately."""
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    archives = deliveries.filter(col("feed") == "benefits")

    table_path = f"{warehouse or new_run_dir(spark)}/delivered/benefits"
    with scratch_folder(spark) as scratch:
        records = positional_records(
            archives, f"{scratch}/blocks", BENEFIT_DIALECT, schemas.BENEFIT_FIELDS
        )
        with new_version(
            records, table_path, collect_periods(archives, "competencia")
        ) as version_dir:
            records.write.partitionBy("period", "outcome").parquet(version_dir)

    amount = (locale_cents(col("vl_liquido")) * CENT).cast(MONEY_TYPE).alias("valor")
    fields = ["banco", "mun_pagto", "mun_resid", amount, "especie_cod", "especie_nome"]
    accepted = read_current(spark, table_path).filter(col("outcome") == ACCEPTED)
    return accepted.select("file_id", "member_name", "line_no", "period", *fields)


def read_instalment_archives(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return accepted records from zipped welfare files, storing malformed lines and unusable files separately."""
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    archives = deliveries.filter(col("feed") == "instalments")

    table_path = f"{warehouse or new_run_dir(spark)}/delivered/instalments"
    with scratch_folder(spark) as scratch:
        records = positional_records(
            archives, f"{scratch}/blocks", INSTALMENT_DIALECT, schemas.INSTALMENT_FIELDS
        )
        with new_version(
            records, table_path, collect_periods(archives, "competencia")
        ) as version_dir:
            records.write.partitionBy("period", "outcome").parquet(version_dir)

    return (
        read_current(spark, table_path)
        .filter(col("outcome") == ACCEPTED)
        .select("file_id", "member_name", "line_no", *schemas.INSTALMENT_FIELDS)
        .withColumn("valor", (locale_cents(col("valor")) * CENT).cast(MONEY_TYPE))
    )


def read_job_headers(deliveries: DataFrame) -> DataFrame:
    """Return the ``headers``, field positions (``columns``) and ``missing`` fields of each complete job file."""

    @udf("binary", useArrow=True)
    def read_header(path: str) -> bytes:
        with open_delivery(None, path) as stream:
            return stream.readline()

    header = col("content") if "content" in deliveries.columns else read_header("path")
    files = (
        normalize_deliveries(deliveries)
        .filter((col("feed") == "jobs") & col("is_complete"))
        .withColumn("header", header)
    )
    return _resolve_headers(files, JOB_DIALECT, JOB_HEADERS).select(
        "file_id", "headers", "columns", "missing"
    )


def resolve_job_headers(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the column positions of the six required fields in each job file.

    Files with missing fields are written to a report along with their actual headers.
    """
    files = materialize(
        read_job_headers(
            spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
                f"{data_dir}/landed_files.parquet"
            )
        )
    )

    unresolved = files.filter(size("missing") > 0).select(
        "file_id", "missing", "headers"
    )
    with new_version(
        unresolved, f"{warehouse or new_run_dir(spark)}/reports/unresolved_job_headers"
    ) as version_dir:
        unresolved.write.parquet(version_dir)
    return files.select("file_id", "columns.*").unpivot(
        "file_id", list(JOB_HEADERS), "field", "column_no"
    )


def read_job_shards(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return accepted records from all job files, aligning columns by header alias rather than by position."""
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    shards = deliveries.filter(col("feed") == "jobs")

    table_path = f"{warehouse or new_run_dir(spark)}/delivered/jobs"
    with scratch_folder(spark) as scratch:
        records = job_records(shards, f"{scratch}/blocks").withColumn(
            "ano", substring("period", 1, 4)
        )
        with new_version(
            records, table_path, collect_periods(shards, substring("competencia", 1, 4))
        ) as version_dir:
            records.write.partitionBy("ano", "outcome").parquet(version_dir)

    return (
        read_current(spark, table_path)
        .filter(col("outcome") == ACCEPTED)
        .select("file_id", "line_no", "ano", *schemas.JOB_FIELDS)
        .withColumns(
            {
                name: (point_cents(col(name)) * CENT).cast(MONEY_TYPE)
                for name in ("remun_dez", "remun_med")
            }
        )
    )


def read_population_dbf(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the records of all zipped dBASE population tables, excluding those marked as deleted.

    Records are partitioned by their delivery's year, so a misdated record cannot overwrite another year's population.
    """
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    archives = deliveries.filter(col("feed") == "population")

    table_path = f"{warehouse or new_run_dir(spark)}/delivered/population"
    with scratch_folder(spark) as scratch:
        records = population_records(archives, f"{scratch}/blocks").withColumn(
            "year", substring("period", 1, 4)
        )
        with new_version(
            records,
            table_path,
            collect_periods(archives, substring("competencia", 1, 4)),
        ) as version_dir:
            records.write.partitionBy("year", "outcome").parquet(version_dir)

    accepted = read_current(spark, table_path).filter(col("outcome") == ACCEPTED)
    return accepted.select(
        "file_id", col("line_no").alias("record_no"), *_POPULATION_FIELDS
    )


def read_registry_extracts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """The rows of the registry extracts whose required counts are all readable."""
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    extracts = deliveries.filter(col("feed") == "registry")

    table_path = f"{warehouse or new_run_dir(spark)}/delivered/registry"
    with scratch_folder(spark) as scratch:
        records = registry_records(extracts, f"{scratch}/blocks")
        with new_version(
            records, table_path, collect_periods(extracts, "competencia")
        ) as version_dir:
            records.write.partitionBy("period", "outcome").parquet(version_dir)

    accepted = read_current(spark, table_path).filter(col("outcome") == ACCEPTED)
    return accepted.select(
        "file_id", "line_no", "period", "codigo_ibge", *parse_registry_metrics()
    )
