"""The income panel and its rollups. The panel has one row per period and place, with columns for the four income lines.

Queries read each period from its current release in the warehouse. For unreleased periods, ``assemble_panel`` builds
the panel from the raw tables without writing to the warehouse.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    substring,
    when,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE, safe_divide, share
from townledger.domain import (
    NATIONAL_SCOPE,
    LARGEST_SIZE_BAND,
    LEGAL_FORMS_BY_LEVEL,
    INCOME_LINES,
    PUBLIC,
    SIZE_BANDS,
)
from townledger.errors import MissingTableError
from townledger.execution import run_concurrently, materialize
from townledger.filesystem import FileSystem
from townledger.income.releases import Catalogue
from townledger.records import payroll, pensions, welfare
from townledger.records.places import (
    flatten_places,
    build_households_by_place,
    sum_population,
)
from townledger.storage import collect_periods

PANEL_KEY = ["period", "cod_ibge"]

# Filled with 0 when a source has no rows for a place. Denominators and auxiliary metrics stay null, meaning unknown.
_ZERO_FILL_COLUMNS = [
    *(name for line in INCOME_LINES for name in (line.count, line.amount)),
    *(f"{PUBLIC.key}_{level}_n" for level in LEGAL_FORMS_BY_LEVEL),
    "salario_publico_municipal_massa",
]

_log = logging.getLogger(__name__)


def get_payment_periods(
    benefits: DataFrame, instalments: DataFrame, apart_from: Sequence[str] = ()
) -> list[str]:
    """Return the sorted periods that have benefits or instalments. Periods in ``apart_from`` are pruned from the scan."""
    months = benefits.select("competencia").union(instalments.select("mes_competencia"))
    return collect_periods(
        months.filter(~col("competencia").isin(list(apart_from))), "competencia"
    )


def has_raw_records(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains raw records, rather than only inputs for querying a warehouse."""
    return FileSystem(spark, data_dir).exists(f"{data_dir}/benefits.parquet")


def get_unreleased_periods(catalogue: Catalogue, data_dir: str) -> list[str]:
    """Return the periods in the raw tables that have no release.

    Without raw records, returns an empty list, or raises ``MissingTableError`` if there are no releases either.
    """
    spark = catalogue.spark
    if has_raw_records(spark, data_dir):
        benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
            f"{data_dir}/benefits.parquet"
        )
        instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
        return get_payment_periods(benefits, instalments, apart_from=catalogue.periods)
    if not catalogue.periods:
        raise MissingTableError(
            f"{catalogue.warehouse} holds no release, and {data_dir} no records"
        )
    if draft_only_periods := sorted(
        catalogue.drafts.keys() - catalogue.releases.keys()
    ):
        _log.warning(
            "left out, since their first release is unfinished: %s",
            ", ".join(draft_only_periods),
        )
    return []


def expand_to_periods(
    df: DataFrame, periods: Sequence[str], year: str | None = None
) -> DataFrame:
    """Replicate each row for every period or, if ``df`` has an ``ano`` column, for the periods with that reference year.

    A period's reference year is its own year, unless ``year`` overrides it.
    """
    expanded = df.select(
        explode(lit(list(periods)).cast("array<string>")).alias("period"), "*"
    )
    if "ano" not in df.columns:
        return expanded
    return expanded.filter(col("ano") == (year or substring("period", 1, 4)))


def join_sources(
    places: DataFrame,
    population: DataFrame,
    wages: DataFrame,
    benefits: DataFrame,
    families: DataFrame,
    households: DataFrame,
) -> DataFrame:
    """Left join the source aggregates to ``places``. Each must have at most one row per period and place."""
    pension_line = benefits.select(
        *PANEL_KEY,
        col("qtde").alias("previdencia_n"),
        col("valor").alias("previdencia_massa"),
    )
    welfare_line = families.select(
        *PANEL_KEY,
        col("familias_ref").alias("bolsa_familia_n"),
        col("valor_ref").alias("bolsa_familia_massa"),
        col("familias_comp").alias("bolsa_familia_n_competencia"),
        col("valor_comp").alias("bolsa_familia_massa_competencia"),
    )
    registry = households.select(
        *PANEL_KEY,
        "tam_medio_familia",
        "media_pessoas_pbf",
        col("pessoas_pbf").alias("bolsa_familia_pessoas"),
        col("familias").alias("cadunico_familias"),
        col("pessoas").alias("cadunico_pessoas"),
    )
    return (
        places.join(population.drop("ano"), PANEL_KEY, "left")
        .join(wages.drop("ano"), PANEL_KEY, "left")
        .join(pension_line, PANEL_KEY, "left")
        .join(welfare_line, PANEL_KEY, "left")
        .join(registry, PANEL_KEY, "left")
        .fillna(0, _ZERO_FILL_COLUMNS)
    )


def assemble_panel(
    spark: SparkSession,
    data_dir: str,
    with_population: bool = True,
    with_registry: bool = True,
    with_alternatives: bool = False,
    only_periods: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the five sources to one row per place for every period that has benefits or instalments.

    The two payment feeds are scanned first because they determine the periods; job records are then read only for the
    matching years. Each feed is checkpointed after aggregation so later steps do not rescan the raw records. If the
    population or the registry is excluded, its columns are null.
    """
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )
    job_records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )
    population = (
        spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
            f"{data_dir}/population.parquet"
        )
        if with_population
        else spark.createDataFrame([], schemas.POPULATION_SCHEMA).limit(0)
    )
    registry = (
        spark.read.schema(schemas.HOUSEHOLD_REGISTRY_SCHEMA).parquet(
            f"{data_dir}/household_registry.parquet"
        )
        if with_registry
        else spark.createDataFrame([], schemas.HOUSEHOLD_REGISTRY_SCHEMA).limit(0)
    )
    if only_periods is not None:
        benefits = benefits.filter(col("competencia").isin(list(only_periods)))
        instalments = instalments.filter(
            col("mes_competencia").isin(list(only_periods))
        )

    payments = welfare.clean_instalments(instalments)
    benefits_by_label, welfare_links = run_concurrently(
        spark,
        lambda: materialize(pensions.aggregate_by_label(benefits)),
        lambda: welfare.link_exact_matches(payments, dimension),
    )

    def aggregate_yearly_sources() -> list[DataFrame]:
        periods = collect_periods(
            benefits_by_label.select("period").union(welfare_links.select("period"))
        )
        year_filter = col("ano").isin(sorted({period[:4] for period in periods}))
        jobs = payroll.build_payroll_by_place(
            payroll.aggregate_jobs(job_records.filter(year_filter)), dimension
        )
        wages = materialize(
            payroll.pivot_wage_lines(jobs, with_alternatives=with_alternatives)
        )
        payroll.validate_minimum_wage(wages)
        population_totals = sum_population(population.filter(year_filter), dimension)
        return [
            expand_to_periods(df, periods)
            for df in (dimension, population_totals, wages)
        ]

    (places, population_totals, wages), benefit_totals, families = run_concurrently(
        spark,
        aggregate_yearly_sources,
        lambda: materialize(
            pensions.sum_by_place(
                pensions.link_labels(benefits_by_label, dimension, aliases)
            )
        ),
        lambda: materialize(
            welfare.count_families(
                payments,
                welfare.link_unmatched_names(welfare_links, dimension, aliases),
            )
        ),
    )
    return join_sources(
        places,
        population_totals,
        wages,
        benefit_totals,
        families,
        build_households_by_place(registry, dimension),
    )


def size_band(population: Column) -> Column:
    """Return the size band for a population count, or null if the count is null."""
    band = when(population.isNull(), None)
    for name, upper_bound in SIZE_BANDS:
        band = band.when(population < upper_bound, name)
    return band.otherwise(LARGEST_SIZE_BAND)


def with_indicators(panel: DataFrame) -> DataFrame:
    """Add total and per capita income, each income line's share, mean and rate, and the size band, without rounding."""
    total = col("massa_total")
    population = col("pop_total")
    adults = col("pop_adulta")
    indicators = {"massa_per_capita": safe_divide(total, population)}
    for line in INCOME_LINES:
        indicators[line.share] = share(col(line.amount), total)
        indicators[line.mean] = safe_divide(col(line.base_amount), col(line.base_count))
        indicators[line.rate] = safe_divide(100 * col(line.count), adults)
    indicators["porte"] = size_band(population)
    amount_sum = sum(col(line.amount) for line in INCOME_LINES)
    return panel.withColumn("massa_total", amount_sum.cast(MONEY_TYPE)).withColumns(
        indicators
    )


def load_income_panel(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    with_population: bool = False,
    with_registry: bool = False,
    with_alternatives: bool = False,
) -> DataFrame:
    """Load the panel with indicators, reading released periods from ``warehouse`` and building the rest from raw tables.

    ``with_alternatives`` adds two alternative public payroll measures: ``december`` pay only and the ``annual`` mean.
    """

    def build_from_raw(periods: Sequence[str] | None) -> DataFrame:
        flags = with_population, with_registry, with_alternatives
        return with_indicators(assemble_panel(spark, data_dir, *flags, periods))

    if not warehouse:
        return build_from_raw(None)
    catalogue = Catalogue(spark, warehouse)
    unreleased = get_unreleased_periods(catalogue, data_dir)
    if not catalogue.periods:
        return build_from_raw(unreleased)

    released_panel = catalogue.read("panel")
    if with_alternatives:
        wages = payroll.pivot_wage_lines(
            catalogue.read("silver/rais"), "period", with_alternatives=True
        )
        released_panel = released_panel.join(
            wages.select(*PANEL_KEY, "december", "annual"), PANEL_KEY, "left"
        )
    return (
        released_panel.unionByName(build_from_raw(unreleased))
        if unreleased
        else released_panel
    )


def unpivot_panel(panel: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to a row per income line, with ``linha, unidade, n, massa, part, medio, por100`` and ``extra_columns``."""
    line_structs = [
        struct(
            lit(line.key).alias("linha"),
            lit(line.unit).alias("unidade"),
            col(line.count).alias("n"),
            col(line.amount).alias("massa"),
            col(line.share).alias("part"),
            col(line.mean).alias("medio"),
            col(line.rate).alias("por100"),
        )
        for line in INCOME_LINES
    ]
    return panel.select(*PANEL_KEY, *extra_columns, inline(array(*line_structs)))


def explode_scopes(places: DataFrame) -> DataFrame:
    """Explode each row into country, region and state rows labelled by ``escopo, area``, dropping null areas."""
    area_by_scope = create_map(
        lit(NATIONAL_SCOPE),
        lit(NATIONAL_SCOPE),
        lit("regiao"),
        "regiao",
        lit("estado"),
        "uf",
    )
    return places.select("*", explode(area_by_scope).alias("escopo", "area")).filter(
        col("area").isNotNull()
    )


def line_indicators(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the panel in long format, with each income line's share, mean and rate per 100 adults, plus place totals."""
    place_columns = ["uf", "regiao", "pop_total", "porte"]
    total_columns = ["massa_total", "massa_per_capita"]
    return unpivot_panel(
        load_income_panel(spark, data_dir, warehouse, with_population=True),
        *place_columns,
        *total_columns,
    ).select(
        *PANEL_KEY,
        "linha",
        *place_columns,
        "unidade",
        "n",
        "massa",
        *total_columns,
        "part",
        "medio",
        "por100",
    )


def aggregate_national_lines(panel: DataFrame) -> DataFrame:
    """Aggregate ``panel`` to the national count, amount and share per income line and period."""
    return (
        unpivot_panel(panel)
        .groupBy("linha", "period", "unidade")
        .agg(
            F.sum("n").alias("n"),
            F.sum("massa").cast(MONEY_TYPE).alias("massa"),
            count_if(col("n") > 0).alias("n_places"),
        )
        .withColumn(
            "part",
            share(col("massa"), F.sum("massa").over(Window.partitionBy("period"))),
        )
        .select("linha", "period", "unidade", "n", "massa", "part", "n_places")
    )


def national_composition(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the national count, amount and share of each income line for every period."""
    return aggregate_national_lines(load_income_panel(spark, data_dir, warehouse))


def composition_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Roll up the four income lines by state, region and country.

    Ratios are computed from summed numerators and denominators, never by averaging ratios.
    """
    area_key = ["period", "escopo", "area"]
    line_structs = [
        struct(
            lit(line.key).alias("linha"),
            col(line.count).alias("n"),
            col(line.amount).alias("massa"),
            col(line.base_count).alias("base_n"),
            col(line.base_amount).alias("base_massa"),
        )
        for line in INCOME_LINES
    ]
    count, adults = col("n"), col("pop_adulta")
    return (
        explode_scopes(
            load_income_panel(spark, data_dir, warehouse, with_population=True)
        )
        .select(*area_key, "pop_adulta", inline(array(*line_structs)))
        .groupBy(*area_key, "linha")
        .agg(
            count_if(count > 0).alias("n_places"),
            F.sum(count).alias("n"),
            F.sum("massa").cast(MONEY_TYPE).alias("massa"),
            safe_divide(F.sum("base_massa"), F.sum("base_n")).alias("medio"),
            safe_divide(
                100 * F.sum(when(adults > 0, count)), F.sum(when(adults > 0, adults))
            ).alias("por100"),
        )
        .withColumn(
            "part",
            share(col("massa"), F.sum("massa").over(Window.partitionBy(*area_key))),
        )
        .select(*area_key, "linha", "n_places", "n", "massa", "part", "medio", "por100")
    )
