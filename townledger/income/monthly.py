"""Resumable monthly pipeline from raw records to published files, plus a resumable multi-month backfill.

A run has four stages. ``silver`` aggregates each source by place, ``panel`` joins the stored silver tables,
``validation`` checks the panel, and ``site`` writes the website JSON. Output is staged in a draft, which records each
completed stage so the run can resume, and is published as a single release only after the final stage.

Each source is first reduced to a small aggregate. The quality gate and all tables are derived from these aggregates,
so nothing is written for a period that fails the gate, and benefit and job records are scanned only once.
"""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE, PERIOD_PATTERN
from townledger.domain import INCOME_LINES, PENSION, PRIVATE, PUBLIC, WELFARE
from townledger.errors import ConfigurationError, UnfitInputError
from townledger.execution import run_concurrently, materialize, new_run_dir
from townledger.filesystem import FileSystem
from townledger.income.dictionary import data_dictionary
from townledger.income.panel import (
    PANEL_KEY,
    join_sources,
    aggregate_national_lines,
    get_payment_periods,
    expand_to_periods,
    get_unreleased_periods,
    with_indicators,
)
from townledger.income.releases import RELEASE_TABLES, Catalogue, Draft
from townledger.income.website import build_place_documents, build_place_index
from townledger.records import payroll, pensions, places, welfare
from townledger.records.reconciliation import (
    compare_with_official,
    format_comparison,
    get_failed_checks,
)
from townledger.sources.place_lists import read_dimension
from townledger.sources.workbooks import read_control_totals
from townledger.storage import (
    new_version,
    read_current,
    replace_periods,
    list_committed_periods,
)

SOURCES = ("benefits", "welfare", "registry", "jobs")
STAGES = ("silver", "panel", "validation", "site")
SILVER_TABLES = (
    "dim_municipio",
    "populacao",
    "depara_inss",
    "inss",
    "inss_nao_alocado",
    "bolsa_familia",
    "cadunico",
    "rais",
)

# Upstream tables pinned by each release, used both to build it and to audit it later.
RELEASE_SOURCES = (
    *(f"silver/{name}" for name in SILVER_TABLES),
    "registers/welfare_crosswalk",
    "reports/welfare_totals",
    "reports/job_exclusions",
)

SHARE_TOLERANCE = 0.001

_log = logging.getLogger(__name__)


class Inputs(NamedTuple):
    """Raw input tables for a run, loaded from Parquet or from ingested files.

    ``places`` is either the official place list or the dimension derived from it. If ``places`` or ``control_totals``
    is ``None``, the run falls back to the data already ingested into the warehouse.
    """

    places: DataFrame | None
    place_aliases: DataFrame
    population: DataFrame
    household_registry: DataFrame
    job_records: DataFrame
    benefits: DataFrame
    instalments: DataFrame
    control_totals: DataFrame | None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, **tables: DataFrame
    ) -> "Inputs":
        """Read any inputs not passed in ``tables`` from ``data_dir``. Places and control totals are optional."""
        for name in cls._fields - tables.keys():
            path = f"{data_dir}/{name}.parquet"
            if name not in ("places", "control_totals") or FileSystem(
                spark, data_dir
            ).exists(path):
                tables[name] = spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
                    path
                )
        return cls.of(spark, **tables)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame | None) -> "Inputs":
        """Build inputs from ``tables``. Places and control totals default to ``None``, the rest to empty DataFrames."""
        tables = {"places": None, "control_totals": None} | tables
        missing = [name for name in cls._fields if name not in tables]
        return cls(
            **tables,
            **{
                name: spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).limit(0)
                for name in missing
            },
        )

    @property
    def spark(self) -> SparkSession:
        return self.benefits.sparkSession

    @property
    def dimension(self) -> DataFrame:
        if self.places is None:
            raise ConfigurationError(
                "this job needs the list of places among its raw tables"
            )
        return (
            self.places
            if "cod_ibge" in self.places.columns
            else places.flatten_places(self.places)
        )

    def with_places_of(self, warehouse: str, period: str) -> "Inputs":
        """Return these inputs, using the stored dimension effective in ``period`` if ``places`` is not set."""
        if self.places is not None:
            return self
        return self._replace(places=read_dimension(self.spark, warehouse, period))

    def periods(self) -> list[str]:
        """Return the periods that have benefits or instalments, in ascending order."""
        return get_payment_periods(self.benefits, self.instalments)


def aggregate_sources(
    inputs: Inputs, periods: Sequence[str], year: str | None, sources: Collection[str]
) -> dict[str, DataFrame]:
    """Concurrently reduce each of ``sources`` to a small checkpointed aggregate for the given periods.

    ``year`` is the reference year for jobs and population. It defaults to each period's own year.
    """
    dimension = inputs.dimension
    period_filter = col("competencia").isin(list(periods))
    year_filter = col("ano").isin([year or period[:4] for period in periods])
    payments = welfare.clean_instalments(inputs.instalments).filter(
        col("period").isin(list(periods))
    )
    aggregators = {
        "benefits": lambda: materialize(
            pensions.aggregate_by_label(
                inputs.benefits.filter(period_filter), "especie_cod", "especie_nome"
            )
        ),
        "welfare": lambda: welfare.link_exact_matches(payments, dimension),
        "registry": lambda: inputs.household_registry.filter(period_filter).withColumn(
            "period", col("competencia")
        ),
        "jobs": lambda: materialize(
            payroll.aggregate_jobs(inputs.job_records.filter(year_filter))
        ),
        "population": lambda: materialize(
            places.sum_population(inputs.population.filter(year_filter), dimension)
        ),
    }
    return dict(
        zip(
            sources,
            run_concurrently(
                dimension.sparkSession, *(aggregators[source] for source in sources)
            ),
        )
    )


def get_quality_gate_counts(
    tallies: dict[str, DataFrame], periods: Sequence[str], year: str | None = None
) -> dict[str, dict[str, int]]:
    """Return the per-period counts checked by the quality gate, for the sources present in ``tallies``."""
    metrics = {
        "benefits": {
            "benefit_rows": col("qtde"),
            "unreadable_benefits": col("n_unreadable"),
        },
        # This aggregate has one row per place name, so its row count is nonzero exactly when there are instalments.
        "welfare": {"instalment_rows": lit(1)},
        "registry": {"registry_rows": lit(1)},
        "jobs": {"job_rows": col("vinculos")},
        "population": {"population_places": lit(1)},
    }
    metric_dfs = [
        (expand_to_periods(df, periods, year) if "ano" in df.columns else df).select(
            "period", lit(name).alias("name"), amount.alias("amount")
        )
        for source, df in tallies.items()
        for name, amount in metrics[source].items()
    ]
    counts = {
        period: {name: 0 for source in tallies for name in metrics[source]}
        for period in periods
    }
    for period, name, total in (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("period", "name")
        .sum("amount")
        .collect()
    ):
        counts[period][name] = total
    return counts


def write_silver(
    inputs: Inputs,
    tallies: dict[str, DataFrame],
    warehouse: str,
    periods: Sequence[str],
    year: str | None = None,
    strict: bool = False,
) -> dict[str, dict]:
    """Link the source aggregates to places, write their tables and reports for ``periods``, and return their locations.

    All tables are built before any is written, so a source that fails leaves no partial output. Other sources and
    periods are unchanged. If ``strict``, an unparseable registry count fails the job.
    """
    spark = inputs.spark
    dimension = inputs.dimension
    aliases = inputs.place_aliases

    def build_source_tables(
        source: str, aggregate_df: DataFrame
    ) -> dict[str, DataFrame]:
        if source == "benefits":
            linked = materialize(pensions.link_labels(aggregate_df, dimension, aliases))
            crosswalk = pensions.build_crosswalk(linked)
            reports = {
                "silver/depara_inss": crosswalk,
                "reports/benefit_links": places.find_link_problems(crosswalk),
            }
            return pensions.build_benefit_tables(linked) | reports
        if source == "welfare":
            crosswalk = materialize(
                welfare.link_unmatched_names(aggregate_df, dimension, aliases)
            )
            payments = welfare.clean_instalments(inputs.instalments).filter(
                col("period").isin(list(periods))
            )
            by_place = materialize(welfare.count_families(payments, crosswalk))
            links = {
                "registers/welfare_crosswalk": crosswalk,
                "reports/welfare_links": places.find_link_problems(crosswalk),
            }
            return welfare.build_welfare_tables(by_place) | links
        if source == "registry":
            return places.build_registry_tables(
                places.build_households_by_place(aggregate_df, dimension), strict
            )
        if source == "jobs":
            jobs, exclusions = (
                expand_to_periods(df, periods, year)
                for df in payroll.build_payroll_tables(aggregate_df, dimension)
            )
            return {"silver/rais": jobs, "reports/job_exclusions": exclusions}
        return {"silver/populacao": expand_to_periods(aggregate_df, periods, year)}

    tables = {"silver/dim_municipio": expand_to_periods(dimension, periods)}
    for source_tables in run_concurrently(
        spark, *(partial(build_source_tables, *item) for item in tallies.items())
    ):
        tables |= source_tables
    period_filter = col("period").isin(list(periods))
    return replace_periods(
        {name: df.filter(period_filter) for name, df in tables.items()},
        warehouse,
        list(periods),
    )


def build_panel_from_silver(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Build the panel from the silver tables. ``read_table`` loads a table by its path in the warehouse."""
    dimension, population, jobs, benefits, families, households = (
        read_table(f"silver/{name}")
        for name in (
            "dim_municipio",
            "populacao",
            "rais",
            "inss",
            "bolsa_familia",
            "cadunico",
        )
    )
    wages = payroll.pivot_wage_lines(jobs, by="period")
    benefit_totals = benefits.groupBy(PANEL_KEY).agg(
        F.sum("qtde").alias("qtde"), F.sum("valor").cast(MONEY_TYPE).alias("valor")
    )
    return with_indicators(
        join_sources(dimension, population, wages, benefit_totals, families, households)
    )


def validate(
    panel: DataFrame, benefit_ledger: DataFrame, control_totals: DataFrame
) -> dict[str, DataFrame]:
    """Return per-period checks as the ``report`` and ``report_text`` tables. Deviations only log a warning."""
    share_sum = sum(zeroifnull(line.share) for line in INCOME_LINES)
    checks = panel.groupBy("period").agg(
        count("*").alias("n_places"),
        F.sum(PRIVATE.count).alias("private_jobs"),
        F.sum(PUBLIC.count).alias("public_jobs"),
        F.sum(PENSION.count).alias("n_benefits"),
        F.sum(WELFARE.count).alias("n_families"),
        F.sum("massa_total").cast(MONEY_TYPE).alias("massa_total"),
        count_if(col(PRIVATE.count) + col(PUBLIC.count) == 0).alias("without_jobs"),
        count_if(col(PENSION.count) == 0).alias("without_benefits"),
        count_if(col(WELFARE.count) == 0).alias("without_welfare"),
        count_if(col("pop_adulta").isNull()).alias("without_population"),
        count_if(col("tam_medio_familia").isNull()).alias("without_registry"),
        count_if(
            (col("massa_total") > 0) & (F.abs(share_sum - 1) > SHARE_TOLERANCE)
        ).alias("bad_shares"),
    )
    comparison = compare_with_official(benefit_ledger, control_totals)
    results = materialize(
        checks.join(comparison, "period", "left").fillna("no_control", "status")
    )

    for row in results.filter(col("status") != "ok").collect():
        if row.status == "warn":
            _log.warning(
                "benefits of %s are %+.2f%% off the official total",
                row.period,
                row.amount_deviation_pct,
            )
        else:
            _log.warning(
                "benefits of %s have no official total to be compared with", row.period
            )

    metrics_text = format_string(
        "\n".join(f"{name}: %s" for name in checks.columns), *checks.columns
    )
    return {
        "report": results.select(*checks.columns, "amount_deviation_pct", "status"),
        "report_text": results.select(
            "period",
            concat_ws("\n\n", format_comparison(), metrics_text).alias("value"),
        ),
    }


def load_control_totals(
    spark: SparkSession, warehouse: str, given: DataFrame | None, periods: Sequence[str]
) -> DataFrame:
    """Return the control totals for ``periods`` from ``given``, or from the ingested workbooks if it is ``None``."""
    totals = read_control_totals(spark, warehouse) if given is None else given
    return totals.filter(col("competencia").isin(list(periods)))


def create_draft_from_aggregates(
    inputs: Inputs,
    tallies: dict[str, DataFrame],
    warehouse: str,
    periods: Sequence[str],
    year: str | None = None,
) -> Draft:
    """Create a draft of the next release of ``periods`` and run its silver stage."""
    draft = Draft.begin(inputs.spark, warehouse, periods, year)
    draft.pin(RELEASE_SOURCES, write_silver(inputs, tallies, warehouse, periods, year))
    draft.save("silver")
    return draft


def run_draft_stages(
    draft: Draft, control_totals: DataFrame | None, until: str = STAGES[-1]
) -> None:
    """Run the draft's remaining stages through ``until``. The final stage publishes it as the current release."""
    pending = STAGES[STAGES.index(draft.stage) + 1 : STAGES.index(until) + 1]

    def write_tables(tables: dict[str, DataFrame]) -> None:
        run_concurrently(
            draft.spark, *(partial(draft.write, *table) for table in tables.items())
        )

    def write_validation() -> None:
        official_totals = load_control_totals(
            draft.spark, draft.warehouse, control_totals, draft.periods
        )
        write_tables(
            validate(
                draft.read("panel"),
                draft.read("silver/inss_nao_alocado"),
                official_totals,
            )
        )

    def write_site() -> None:
        stored_panel = draft.read("panel")
        write_tables(
            {
                "index": build_place_index(stored_panel),
                "documents": build_place_documents(stored_panel),
            }
        )

    if "panel" in pending:
        panel = materialize(build_panel_from_silver(draft.read).repartition("period"))
        write_tables({"panel": panel, "panel_csv": panel})
        draft.write_dictionary(data_dictionary(panel.columns))
        draft.save("panel")

    # The draft is not published yet, so the site files can be written concurrently with validation.
    stage_writers = {"validation": write_validation, "site": write_site}
    run_concurrently(
        draft.spark,
        *(writer for stage, writer in stage_writers.items() if stage in pending),
    )
    if "site" in pending:
        draft.publish()
    elif "validation" in pending:
        draft.save("validation")


def release_periods(
    inputs: Inputs, warehouse: str, periods: Sequence[str], year: str | None = None
) -> Catalogue:
    """Publish a new release for each of ``periods`` in one pass over each source, skipping the quality gate."""
    aggregates = aggregate_sources(inputs, periods, year, [*SOURCES, "population"])
    run_draft_stages(
        create_draft_from_aggregates(inputs, aggregates, warehouse, periods, year),
        inputs.control_totals,
    )
    return Catalogue(inputs.spark, warehouse)


def release_missing_periods(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Catalogue:
    """Publish the periods in the raw tables that have no release yet, leaving existing releases unchanged."""
    catalogue = Catalogue(spark, warehouse or new_run_dir(spark))
    if (
        unreleased := get_unreleased_periods(catalogue, data_dir)
    ) or not catalogue.periods:
        return release_periods(
            Inputs.from_folder(spark, data_dir), catalogue.warehouse, unreleased
        )
    return catalogue


def _validate_period(period: str) -> None:
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ConfigurationError(f"a period is written YYYYMM, not {period!r}")


def get_completed_stages(
    spark: SparkSession, warehouse: str, period: str
) -> tuple[str, ...]:
    """Return the completed stages of the period's draft, or all stages if it has a release and no newer draft."""
    _validate_period(period)
    catalogue = Catalogue(spark, warehouse)
    if period not in catalogue.drafts:
        return STAGES if period in catalogue.releases else ()
    last_stage = catalogue.drafts[period]["stage"]
    return STAGES[: STAGES.index(last_stage) + 1] if last_stage else ()


def get_published_periods(spark: SparkSession, warehouse: str) -> list[str]:
    """Return the periods that have a published release."""
    return Catalogue(spark, warehouse).periods


def run_month(
    inputs: Inputs,
    warehouse: str,
    period: str,
    year: str | None = None,
    until: str = STAGES[-1],
    rebuild: bool = False,
    yearly_tallies: dict[str, DataFrame] | None = None,
    gate: bool = True,
) -> bool:
    """Run the pipeline for ``period`` through the ``until`` stage, skipping completed stages.

    Starts a new release instead if ``rebuild`` is set or ``year`` differs from the one the period was built with.
    Readers see the previous release until the new one is complete. If ``gate`` is set and the period fails the quality
    gate, returns ``False`` without writing anything. Pass ``yearly_tallies`` to reuse job and population aggregates
    computed for another month of the same year.
    """
    _validate_period(period)
    catalogue = Catalogue(inputs.spark, warehouse)
    latest = catalogue.drafts.get(period) or catalogue.releases.get(period, [None])[-1]
    can_resume = latest is not None and not rebuild and year in (None, latest["ano"])
    if can_resume and period not in catalogue.drafts:
        return True

    if can_resume and latest["stage"]:
        draft = Draft.resume(catalogue, period)
    else:
        inputs = inputs.with_places_of(warehouse, period)
        year = latest["ano"] if can_resume else year
        precomputed = yearly_tallies or {}
        missing_sources = [
            source for source in (*SOURCES, "population") if source not in precomputed
        ]
        aggregates = (
            aggregate_sources(inputs, [period], year, missing_sources) | precomputed
        )
        if gate and (
            failures := get_failed_checks(
                get_quality_gate_counts(aggregates, [period], year)[period]
            )
        ):
            _log.warning("%s is refused: %s", period, "; ".join(failures))
            return False
        draft = create_draft_from_aggregates(
            inputs, aggregates, warehouse, [period], year
        )
    run_draft_stages(draft, inputs.control_totals, until)
    return True


def refresh_sources(
    inputs: Inputs,
    warehouse: str,
    period: str,
    year: str | None = None,
    sources: Collection[str] = SOURCES,
    skip_jobs: bool = False,
    strict: bool = True,
) -> list[str]:
    """Rebuild the place dimension, population and selected ``sources``, e.g. after new aliases or a corrected file.

    Returns the names of the tables written. The period's release is unchanged until the next run builds a new one from
    those tables. ``year`` defaults to the one the period was built with. If ``strict``, empty or unparseable input
    fails the job before anything is written.
    """
    spark = inputs.spark
    _validate_period(period)
    if unknown := set(sources) - set(SOURCES):
        raise ConfigurationError(
            f"unknown sources {sorted(unknown)}; choose from {', '.join(SOURCES)}"
        )

    inputs = inputs.with_places_of(warehouse, period)
    year = year or Catalogue(spark, warehouse).year_of(period)
    selected_sources = [
        source for source in sources if not (skip_jobs and source == "jobs")
    ]
    aggregates = aggregate_sources(
        inputs, [period], year, [*selected_sources, "population"]
    )
    if strict and (
        failures := get_failed_checks(
            get_quality_gate_counts(aggregates, [period], year)[period]
        )
    ):
        raise UnfitInputError(f"{'; '.join(failures)} in {period}")
    written_tables = write_silver(inputs, aggregates, warehouse, [period], year, strict)

    if all(
        period in list_committed_periods(spark, f"{warehouse}/{table}")
        for table in RELEASE_SOURCES
    ):
        draft = Draft.begin(spark, warehouse, [period], year)
        draft.pin(RELEASE_SOURCES, written_tables)
        draft.save("silver")
    return list(written_tables)


def backfill(
    inputs: Inputs, warehouse: str, limit: int | None = None, at_once: int = 1
) -> DataFrame:
    """Publish unreleased periods and those with a newer draft in ascending order, skipping quality gate failures.

    Runs up to ``at_once`` months of a year concurrently. If ``limit`` is set, runs one month at a time and stops after
    that many releases. Job records are scanned once per year. Returns a status row for each period that failed the
    quality gate and one for each period with a release.
    """
    spark, catalogue = inputs.spark, Catalogue(inputs.spark, warehouse)
    pending = [
        period
        for period in inputs.periods()
        if period in catalogue.drafts or period not in catalogue.releases
    ]

    n_released, rejected_periods = 0, []
    for year, months in groupby(pending, catalogue.year_of):
        job_aggregates = None
        for batch in batched(months, at_once if limit is None else 1):
            if n_released == limit:
                break
            job_aggregates = job_aggregates or aggregate_sources(
                inputs.with_places_of(warehouse, batch[0]), batch, year, ["jobs"]
            )
            runs = (
                partial(
                    run_month,
                    inputs,
                    warehouse,
                    period,
                    year,
                    yearly_tallies=job_aggregates,
                )
                for period in batch
            )
            results = run_concurrently(spark, *runs)
            n_released += sum(results)
            rejected_periods += [
                period for period, passed in zip(batch, results) if not passed
            ]

    rejected_status = spark.createDataFrame(
        [(period, "stopped", None, None) for period in rejected_periods],
        f"period string, status string, n_places bigint, massa_total {MONEY_TYPE}",
    )
    catalogue = Catalogue(spark, warehouse)
    if not catalogue.periods:
        return rejected_status
    totals = (
        catalogue.read("panel")
        .groupBy("period")
        .agg(
            count("*").alias("n_places"),
            F.sum("massa_total").cast(MONEY_TYPE).alias("massa_total"),
        )
    )
    published_status = catalogue.read("report").select(
        "period",
        when(col("status") == "ok", "published")
        .otherwise("published_with_warning")
        .alias("status"),
    )
    return rejected_status.unionByName(published_status.join(totals, "period"))


def silver_run_selected_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: str = "202512",
) -> DataFrame:
    """Build a period in two runs, as if its sources arrived separately, and return silver table counts after each."""
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = warehouse or new_run_dir(spark)

    counts = []
    for run_no, sources in enumerate(
        [("benefits", "registry"), ("welfare", "jobs")], 1
    ):
        written_tables = refresh_sources(
            inputs, warehouse, period, sources=sources, strict=False
        )
        for name in SILVER_TABLES:
            if period in list_committed_periods(spark, f"{warehouse}/silver/{name}"):
                df = read_current(spark, f"{warehouse}/silver/{name}", [period])
                n_places = (
                    count_distinct("cod_ibge") if "cod_ibge" in df.columns else lit(0)
                )
                table_counts = df.agg(
                    lit(run_no).alias("run_no"),
                    lit(name).alias("table_name"),
                    count("*").alias("n_rows"),
                    n_places.alias("n_places"),
                    lit(f"silver/{name}" in written_tables).alias("written"),
                )
                counts.append(table_counts)
    return reduce(DataFrame.unionByName, counts)


def gold_income_panel(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the wide panel for all periods from the silver tables, publish it as Parquet and CSV, and return it.

    Each period gets a full new release, which keeps the report and the site in sync with the panel.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    periods = inputs.periods()
    return release_periods(inputs, warehouse or new_run_dir(spark), periods).read(
        "panel", periods
    )


def validation_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run per-period checks before publication: totals, coverage, shares summing to 1, control total reconciliation."""
    inputs, warehouse = Inputs.from_folder(spark, data_dir), warehouse or new_run_dir(
        spark
    )
    periods = inputs.periods()

    def read_table(table: str) -> DataFrame:
        return read_current(spark, f"{warehouse}/{table}", periods)

    write_silver(
        inputs,
        aggregate_sources(inputs, periods, None, [*SOURCES, "population"]),
        warehouse,
        periods,
    )
    official_totals = load_control_totals(
        spark, warehouse, inputs.control_totals, periods
    )
    for name, df in validate(
        build_panel_from_silver(read_table),
        read_table("silver/inss_nao_alocado"),
        official_totals,
    ).items():
        with new_version(
            df, f"{warehouse}/reports/validation_{name}", periods
        ) as version_dir:
            df.write.partitionBy("period").save(version_dir, **RELEASE_TABLES[name])
    return read_table("reports/validation_report")


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: str = "202512",
) -> DataFrame:
    """Publish one period and return its national income composition, or an empty result if it fails the quality gate.

    The first run stops after the silver stage, and a second run resumes from the stored state.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = warehouse or new_run_dir(spark)
    if not run_month(inputs, warehouse, period, until="silver"):
        schema = f"linha string, period string, unidade string, n bigint, massa {MONEY_TYPE}, part double, n_places bigint"
        return spark.createDataFrame([], schema)
    run_month(inputs, warehouse, period)
    return aggregate_national_lines(Catalogue(spark, warehouse).read("panel", [period]))


def backfill_periods_with_restart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish every period that passes the quality gate, in order, and return each period's status.

    The first backfill stops after one release, and a second resumes from the stored state.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    warehouse = warehouse or new_run_dir(spark)
    backfill(inputs, warehouse, limit=1)
    return backfill(inputs, warehouse)
