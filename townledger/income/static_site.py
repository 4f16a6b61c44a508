"""Export releases as files that a browser can fetch from any static host, without directory listings.

An edition is a small JSON manifest listing each period's index pages. Each index entry points to the file containing
that place's document. Documents are sharded by state, so a client loads one state rather than the whole country.

Every file except the edition is content-addressed, so it can be cached indefinitely, task retries are idempotent, and
a revision adds files only for the states that changed. The edition is committed last and no file is ever overwritten,
so a client that is partway through reading an older edition can finish.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    format_string,
    from_json,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from townledger.errors import ConfigurationError, MissingTableError
from townledger.execution import materialize
from townledger.filesystem import write_file_if_absent
from townledger.income import monthly
from townledger.income.integrity import require_intact
from townledger.income.panel import PANEL_KEY
from townledger.income.releases import Catalogue
from townledger.storage import CommitLog

PLACES_PER_FILE = 2000

# Number of hex digits of the content's SHA-256 to include in a file name.
_HASH_LENGTH = 20


class Edition(NamedTuple):
    """An export result: the edition ``path`` for the site to load, the periods ``exported``, and the new file count."""

    path: str
    exported: list[str]
    n_new_files: int


def _pack_json_files(members_df: DataFrame, brackets: str) -> DataFrame:
    """Aggregate ``member`` strings, sorted by ``order``, into a JSON ``file`` and ``content`` per ``period, stem``."""
    sorted_members = sort_array(collect_list(struct("order", "member")))["member"]
    content = concat(
        lit(brackets[0]), array_join(sorted_members, ","), lit(brackets[1])
    )
    path = format_string(
        "%s/%s-%s.json", "period", "stem", left(sha2("content", 256), lit(_HASH_LENGTH))
    )
    return materialize(
        members_df.groupBy("period", "stem")
        .agg(content.alias("content"))
        .withColumn("file", path)
    )


def build_site_files(
    index_df: DataFrame, documents_df: DataFrame, places_per_file: int = PLACES_PER_FILE
) -> DataFrame:
    """Return ``period, file, content, is_index`` for index pages (arrays) and documents (objects keyed by place code).

    A state with more than ``places_per_file`` places is hash-partitioned by place code across several files.
    """
    n_files = ceil(
        count("*").over(Window.partitionBy("period", "uf")) / places_per_file
    )
    state = regexp_replace(coalesce("uf", lit("none")), "[^A-Za-z0-9]", "_")
    stem = concat_ws("-", lit("places"), state, pmod(xxhash64("id"), n_files))
    sharded_index_df = index_df.withColumn("stem", stem)

    def columns_to_json(columns: Sequence[str], *excluded: str) -> Column:
        return to_json(struct(*(name for name in columns if name not in excluded)))

    json_key = btrim(to_json(array("cod_ibge")), lit("[]"))
    member = concat(
        json_key, lit(":"), columns_to_json(documents_df.columns, *PANEL_KEY)
    ).alias("member")
    sharded_docs_df = documents_df.join(
        sharded_index_df.select("period", col("id").alias("cod_ibge"), "stem"),
        PANEL_KEY,
    )
    shards_df = _pack_json_files(
        sharded_docs_df.select(
            "period", "stem", col("cod_ibge").alias("order"), member
        ),
        "{}",
    )

    page_stem = format_string(
        "index-%06d", floor((col("seq") - 1) / places_per_file)
    ).alias("stem")
    entry = columns_to_json([*index_df.columns, "file"], "period").alias("member")
    entries_df = sharded_index_df.join(shards_df.drop("content"), ["period", "stem"])
    pages_df = _pack_json_files(
        entries_df.select("period", page_stem, col("seq").alias("order"), entry), "[]"
    )
    return shards_df.union(pages_df).select(
        "period", "file", "content", col("stem").startswith("index").alias("is_index")
    )


def export_site(
    catalogue: Catalogue, target: str, places_per_file: int = PLACES_PER_FILE
) -> Edition:
    """Incrementally export the current releases to ``target``. Periods that are already up to date are not read.

    A corrupt release fails the job before anything is written. With concurrent exports, the newer release wins.
    """
    if places_per_file < 1:
        raise ConfigurationError("a file must hold at least one place")
    log = CommitLog(catalogue.spark, target)
    latest_edition = log.latest()
    root = log.files.qualified(target)

    def find_stale_periods(edition: dict) -> list[str]:
        watermarks = {
            period: entry["released_at"]
            for period, entry in edition.get("periods", {}).items()
        }
        return [
            period
            for period in catalogue.periods
            if catalogue.release(period)["released_at"] > watermarks.get(period, "")
        ]

    if not (periods := find_stale_periods(latest_edition)) and latest_edition["number"]:
        return Edition(log.path(latest_edition["number"]), [], 0)
    require_intact(catalogue, [(period, None) for period in periods])

    @udf("boolean", useArrow=True)
    def write_file(file: str, content: str) -> bool:
        return write_file_if_absent(f"{root}/{file}", content.encode())

    tables = {name: catalogue.read(name, periods) for name in ("index", "documents")}
    write_results = (
        build_site_files(*tables.values(), places_per_file)
        .withColumn("is_new", write_file.asNondeterministic()("file", "content"))
        .groupBy("period")
        .agg(
            sort_array(collect_list(when(col("is_index"), col("file")))),
            count_if("is_new"),
        )
        .collect()
    )
    pages_by_period = {period: files for period, files, _ in write_results}
    table_schemas = {
        name: df.drop(*PANEL_KEY).schema.jsonValue() for name, df in tables.items()
    }

    def update_edition(edition: dict) -> dict:
        entries = dict(edition.get("periods", {}))
        for period in find_stale_periods(edition):
            metadata = {
                key: catalogue.release(period)[key]
                for key in ("release_no", "released_at", "ano")
            }
            entries[period] = metadata | {"index": pages_by_period.get(period, [])}
        return {"periods": entries, "fields": table_schemas}

    return Edition(
        log.path(log.append(update_edition)["number"]),
        periods,
        sum(n_new for *_, n_new in write_results),
    )


def read_site(
    spark: SparkSession, target: str, edition_no: int | None = None
) -> DataFrame:
    """Read each place's index entry and document from an edition (the latest by default), as a browser would."""
    log = CommitLog(spark, target)
    if not log.files.exists(log.path(edition_no or 1)):
        raise MissingTableError(f"{target} has no edition {edition_no or 1}")
    edition = log.read(edition_no) if edition_no else log.latest()
    entry_schema, document_schema = (
        StructType.fromJson(edition["fields"][name]) for name in ("index", "documents")
    )

    def read_files(files: list[str]) -> DataFrame:
        if not files:
            return spark.createDataFrame([], "period string, value string")
        period = regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias(
            "period"
        )
        return spark.read.text(
            [f"{target}/{file}" for file in files], wholetext=True
        ).select(period, "value")

    pages_df = read_files(
        [
            file
            for period_entry in edition["periods"].values()
            for file in period_entry["index"]
        ]
    )
    entries = from_json(
        "value",
        ArrayType(StructType([*entry_schema, StructField("file", StringType())])),
    )
    index_df = pages_df.select("period", inline(entries)).withColumnRenamed(
        "id", "cod_ibge"
    )

    shards_df = read_files(
        [row.file for row in index_df.select("file").distinct().collect()]
    )
    documents = explode(
        from_json("value", MapType(StringType(), document_schema))
    ).alias("cod_ibge", "document")
    return index_df.join(
        shards_df.select("period", documents).select(*PANEL_KEY, "document.*"),
        PANEL_KEY,
    )


def export_static_site(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Export the releases as a static site and return a summary of each place, read back from the export.

    Periods that have no release in ``warehouse`` are released first.
    """
    catalogue = monthly.release_missing_periods(spark, data_dir, warehouse)
    target = f"{catalogue.warehouse}/exports/static/site"
    export_site(catalogue, target)
    metric_cols = [
        "massa_total",
        "massa_per_capita",
        size("supressoes").alias("n_suppressed"),
    ]
    return read_site(spark, target).select(
        *PANEL_KEY, "seq", "nome", "uf", "pop", "porte", *metric_cols
    )
