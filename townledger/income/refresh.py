"""Incrementally refresh the site from landed files, rebuilding only months whose files or place mappings have changed.

Every release built here records its source deliveries. A month is stale when that lineage differs from the files its
records currently come from, so a run needs no state outside the warehouse, and the next run completes any work an
interrupted one left. Each release also stores its crosswalks, which determine whether an alias change affects it.
"""

import logging
from datetime import timedelta
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, regexp_extract, substring

from townledger import schemas
from townledger.execution import run_concurrently, materialize, new_run_dir
from townledger.filesystem import FileSystem
from townledger.income import monthly
from townledger.income.panel import PANEL_KEY, expand_to_periods
from townledger.income.releases import DEFAULT_RETENTION, Catalogue
from townledger.records.reconciliation import get_failed_checks
from townledger.sources import ingest, landing
from townledger.sources.feeds import PARSED, READERS
from townledger.sources.place_lists import get_effective_list_ids
from townledger.storage import (
    new_version,
    collect_periods,
    read_as_of,
    read_current,
    utc_timestamp,
)

MONTHLY_FEEDS = ("benefits", "instalments", "registry")

# Maps each feed that has aliases to its crosswalk table and the column holding the feed's raw place names.
CROSSWALKS = {
    "benefits": ("silver/depara_inss", "nome_inss"),
    "instalments": ("registers/welfare_crosswalk", "municipio"),
}
ALIAS_KEY = ["feed", "uf", "nome"]
PLACE_FIELDS = ("cod_ibge", "nome", "uf", "regiao")

SITE_METRICS_SCHEMA = (
    "period string, cod_ibge string, rebuilt boolean, n_files bigint, pop bigint, pop18 bigint, massa_total bigint,"
    " massa_per_capita bigint, pessoas bigint"
)

_log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Periods given a new release (``rebuilt``), blocked periods (``stopped``) and failed checks by period (``lacking``)."""

    rebuilt: list[str]
    stopped: list[str]
    lacking: dict[str, list[str]]


def _get_parsed_file_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ``file_id`` of each file that the stored records currently come from."""
    file_ids_per_feed = [
        read_current(
            spark,
            f"{warehouse}/bronze/{feed}",
            empty_schema="file_id bigint, outcome string",
        )
        .filter(col("outcome") == PARSED)
        .select("file_id")
        for feed in (*READERS, "control")
    ]
    return reduce(DataFrame.union, file_ids_per_feed)


def get_source_deliveries(catalogue: Catalogue, with_place_list: bool) -> DataFrame:
    """Return the monthly and yearly files that each ``period``'s records currently come from, whether usable or not.

    ``with_place_list`` also includes the place list in effect for the period.
    """
    spark = catalogue.spark
    warehouse = catalogue.warehouse
    metadata_cols = [
        "file_id",
        "feed",
        col("period").alias("competencia"),
        "file_name",
        "n_bytes",
        "landed_at",
    ]
    delivery_log = landing.read_delivery_log(spark, warehouse).select(metadata_cols)
    parsed_files = materialize(
        delivery_log.join(
            _get_parsed_file_ids(spark, warehouse), "file_id", "left_semi"
        )
    )

    months = collect_periods(
        parsed_files.filter(col("feed").isin(*MONTHLY_FEEDS)), "competencia"
    )
    periods = sorted({*months, *catalogue.periods_with("deliveries")})
    is_yearly = col("feed").isin(*ingest.YEARLY_FEEDS)
    yearly_files = expand_to_periods(
        parsed_files.filter(is_yearly).withColumn(
            "ano", substring("competencia", 1, 4)
        ),
        periods,
    )
    monthly_files = parsed_files.filter(
        ~is_yearly & col("competencia").isin(periods)
    ).withColumn("period", col("competencia"))
    source_deliveries = yearly_files.drop("ano").unionByName(monthly_files)
    if with_place_list:
        effective_list_ids = get_effective_list_ids(spark, warehouse, periods).items()
        place_lists = spark.createDataFrame(
            list(effective_list_ids), "period string, file_id bigint"
        )
        source_deliveries = source_deliveries.unionByName(
            place_lists.join(delivery_log, "file_id")
        )
    return materialize(source_deliveries)


def find_expired_files(
    catalogue: Catalogue, older_than: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Return ``file_id, path, n_bytes`` for landed files that are safe to delete. Does not delete anything.

    These were superseded by a republished file more than ``older_than`` ago and can never become current again. Files
    that the stored records or a readable release still depend on are retained for auditing. Place lists are always
    retained, because a list stays in effect if its replacement is rejected.
    """
    spark = catalogue.spark
    warehouse = catalogue.warehouse
    if not FileSystem(spark, warehouse).exists(
        files_dir := f"{warehouse}/bronze/files"
    ):
        return spark.createDataFrame([], "file_id bigint, path string, n_bytes bigint")
    landing_log = read_as_of(
        spark,
        f"{warehouse}/bronze/landing_log",
        utc_timestamp(older_than),
        landing.LOG_SCHEMA,
    )
    superseded = landing_log.filter(
        col("outcome").isin(*landing.ACCEPTED_OUTCOMES)
        & ~col("is_held")
        & (col("feed") != "places")
    )

    referenced_ids = _get_parsed_file_ids(spark, warehouse)
    if "releases/deliveries" in catalogue.schemas:
        referenced_ids = referenced_ids.union(
            catalogue.read_all_releases("deliveries").select("file_id")
        )
    file_id = (
        regexp_extract("path", r"/(-?\d+)-[^/]*$", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
    return (
        spark.read.format("binaryFile")
        .load(files_dir, recursiveFileLookup=True)
        .select(file_id, "path", col("length").alias("n_bytes"))
        .join(superseded, "file_id", "left_semi")
        .join(referenced_ids, "file_id", "left_anti")
    )


def get_alias_dependencies(catalogue: Catalogue) -> DataFrame:
    """Return the names that fell back to the alias list in each ``period``'s release, with the resolved ``cod_ibge`` if any."""
    names = catalogue.spark.createDataFrame(
        [], "period string, feed string, uf string, nome string, cod_ibge string"
    )
    for feed, (table, name_col) in CROSSWALKS.items():
        if periods := catalogue.periods_with(table):
            fallback_rows = catalogue.read(table, periods).filter(
                col("origem").isNull() | (col("origem") == "alias")
            )
            names = names.union(
                fallback_rows.select("period", lit(feed), "uf", name_col, "cod_ibge")
            )
    return names.distinct()


def find_relinked_names(catalogue: Catalogue, aliases: DataFrame) -> DataFrame:
    """Return the names whose ``released_place`` in a period differs from the ``new_place`` that ``aliases`` maps them to.

    Aliases are the final fallback in both crosswalks and affect no other match, so these are exactly the mappings that
    a rebuild would change. No source records are scanned.
    """
    released = get_alias_dependencies(catalogue).withColumnRenamed(
        "cod_ibge", "released_place"
    )
    compared = released.join(
        aliases.select(*ALIAS_KEY, col("cod_ibge").alias("new_place")),
        ALIAS_KEY,
        "left",
    )
    return compared.filter(~col("released_place").eqNullSafe(col("new_place")))


def get_active_aliases(catalogue: Catalogue) -> DataFrame:
    """Return the aliases used by the current releases. On conflict, the latest period takes precedence."""
    latest = (
        get_alias_dependencies(catalogue)
        .groupBy(ALIAS_KEY)
        .agg(max_by("cod_ibge", "period").alias("cod_ibge"))
    )
    return latest.dropna(subset="cod_ibge")


def find_changed_places(
    catalogue: Catalogue, periods: list[str], dimension: DataFrame
) -> DataFrame:
    """Return ``period, cod_ibge`` for places added, removed or modified in ``dimension`` relative to each release.

    Releases without places are skipped: they are empty because they have no records, whatever the place list.
    """
    released = catalogue.read("silver/dim_municipio", periods).select(
        "period", *PLACE_FIELDS
    )
    incoming = expand_to_periods(
        dimension.select(*PLACE_FIELDS), collect_periods(released)
    )
    return (
        released.exceptAll(incoming)
        .union(incoming.exceptAll(released))
        .select(*PANEL_KEY)
        .distinct()
    )


def find_stale_periods(
    catalogue: Catalogue,
    source_deliveries: DataFrame,
    aliases: DataFrame | None,
    dimension: DataFrame | None = None,
) -> list[str]:
    """Return periods whose release is missing or out of sync with ``source_deliveries``, ``aliases`` or ``dimension``."""
    differences = source_deliveries.select("period", "file_id")
    if tracked_periods := catalogue.periods_with("deliveries"):
        combined = differences.union(
            catalogue.read("deliveries").select("period", "file_id")
        )
        differences = (
            combined.groupBy("period", "file_id")
            .count()
            .filter(col("count") == 1)
            .select("period")
        )
        if aliases is not None:
            relinked = find_relinked_names(catalogue, aliases).filter(
                col("period").isin(tracked_periods)
            )
            differences = differences.union(relinked.select("period"))
        if dimension is not None:
            differences = differences.union(
                find_changed_places(catalogue, tracked_periods, dimension).select(
                    "period"
                )
            )

    stale_periods = set(collect_periods(differences))
    for period in sorted(stale_periods.intersection(catalogue.restored_periods)):
        _log.warning("%s keeps its restored release until it is rebuilt", period)
    return sorted(stale_periods.difference(catalogue.restored_periods))


def refresh_site(
    spark: SparkSession,
    warehouse: str,
    aliases: DataFrame | None,
    places: DataFrame | None = None,
    strict: bool = False,
    rebuild: bool = False,
) -> RefreshResult:
    """Release only the periods whose ingested files, ``places`` or ``aliases`` mappings differ from their current release.

    Without ``places``, each period uses the landed place list in effect, and is blocked if there is none. A period is
    published if it has benefits or instalments, and gets an empty release if it no longer has either. An empty feed is
    reported, and with ``strict`` also blocks its period. Without ``aliases``, the active aliases are reused.

    Periods with a manually restored release are skipped. ``rebuild`` treats all periods as stale, including those.
    """
    catalogue = Catalogue(spark, warehouse)
    source_deliveries = get_source_deliveries(catalogue, with_place_list=places is None)
    result = RefreshResult([], [], {})
    dimension = (
        None if places is None else monthly.Inputs.of(spark, places=places).dimension
    )
    if not (
        stale_periods := (
            collect_periods(source_deliveries)
            if rebuild
            else find_stale_periods(catalogue, source_deliveries, aliases, dimension)
        )
    ):
        return result

    aliases = get_active_aliases(catalogue) if aliases is None else aliases
    inputs = monthly.Inputs.of(
        spark,
        **ingest.read_ingested_tables(spark, warehouse),
        places=places,
        place_aliases=aliases,
    )
    months = inputs.benefits.select("competencia").union(
        inputs.instalments.select("mes_competencia")
    )
    payment_periods = collect_periods(
        months.filter(col("competencia").isin(stale_periods)), "competencia"
    )

    def release_batch(batch_inputs: monthly.Inputs, periods: list[str]) -> None:
        aggregates = monthly.aggregate_sources(
            batch_inputs, periods, None, [*monthly.SOURCES, "population"]
        )
        for period, counts in monthly.get_quality_gate_counts(
            aggregates, periods
        ).items():
            result.lacking[period] = get_failed_checks(
                counts | {"unreadable_benefits": 0}
            )
        result.stopped.extend(
            period for period in periods if strict and result.lacking[period]
        )
        if publishable_periods := [
            period for period in periods if period not in result.stopped
        ]:
            draft = monthly.create_draft_from_aggregates(
                batch_inputs, aggregates, warehouse, publishable_periods
            )
            draft.write(
                "deliveries",
                source_deliveries.filter(col("period").isin(publishable_periods)),
            )
            monthly.run_draft_stages(draft, control_totals=None)
            result.rebuilt.extend(publishable_periods)

    place_list_ids = (
        get_effective_list_ids(spark, warehouse, payment_periods)
        if places is None
        else dict.fromkeys(payment_periods)
    )
    for period in sorted(payment_periods - place_list_ids.keys()):
        result.stopped.append(period)
        result.lacking[period] = ["no list of places is in force"]
    for periods in (
        list(group) for _, group in groupby(sorted(place_list_ids), place_list_ids.get)
    ):
        release_batch(inputs.with_places_of(warehouse, periods[0]), periods)
    if empty_periods := sorted(
        set(stale_periods)
        .intersection(catalogue.periods_with("deliveries"))
        .difference(payment_periods)
    ):
        release_batch(
            inputs._replace(places=spark.createDataFrame([], schemas.PLACES_SCHEMA)),
            empty_periods,
        )

    failed_checks = [
        (period, problem)
        for period, problems in result.lacking.items()
        for problem in problems
    ]
    for period, problem in failed_checks:
        _log.warning(
            "%s: %s%s",
            period,
            problem,
            "; the period is stopped" if period in result.stopped else "",
        )
    report = spark.createDataFrame(failed_checks, "period string, problem string")
    with new_version(
        report, f"{warehouse}/reports/feeds_without_rows", result.lacking
    ) as version_dir:
        report.coalesce(1).write.partitionBy("period").parquet(version_dir)
    return result


def get_site_metrics(catalogue: Catalogue, rebuilt_periods: list[str]) -> DataFrame:
    """Return each place's main published metrics, along with the number of source deliveries for its period."""
    if not (periods := catalogue.periods_with("deliveries")):
        return catalogue.spark.createDataFrame([], SITE_METRICS_SCHEMA)
    file_counts = (
        catalogue.read("deliveries", periods)
        .groupBy("period")
        .agg(count("*").alias("n_files"))
    )
    return (
        catalogue.read("documents", periods)
        .join(
            catalogue.read("index", periods).withColumnRenamed("id", "cod_ibge"),
            PANEL_KEY,
        )
        .join(file_counts, "period")
        .withColumns(
            {
                "rebuilt": col("period").isin(rebuilt_periods),
                "pessoas": col("linhas.bolsa_familia.pessoas"),
            }
        )
        .select(
            *PANEL_KEY,
            "rebuilt",
            "n_files",
            "pop",
            "pop18",
            "massa_total",
            "massa_per_capita",
            "pessoas",
        )
    )


def refresh_site_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    second_run_from: str = "2026-01-15",
) -> DataFrame:
    """Land the deliveries and refresh the site in two runs, returning the site metrics after each.

    The second run processes monthly files that landed on or after ``second_run_from``; the first processes the rest.
    """
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    places = spark.read.schema(schemas.PLACES_SCHEMA).parquet(
        f"{data_dir}/places.parquet"
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )
    warehouse = warehouse or new_run_dir(spark)
    is_late = col("feed").isin(*MONTHLY_FEEDS) & (
        col("landed_at") >= lit(second_run_from).cast("timestamp_ntz")
    )

    snapshots = []
    for run_no, run_filter in enumerate([~is_late, is_late], 1):
        current_files = landing.get_current_copies(
            landing.land_deliveries(deliveries.filter(run_filter), warehouse), warehouse
        )
        run_concurrently(
            spark,
            *(
                partial(ingest.update_records, current_files, feed, warehouse)
                for feed in READERS
            ),
        )
        rebuilt_periods = refresh_site(spark, warehouse, aliases, places).rebuilt
        snapshots.append(
            get_site_metrics(Catalogue(spark, warehouse), rebuilt_periods).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.union, snapshots)
