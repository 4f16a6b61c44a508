"""The place dimension that all sources are linked to, and the two sources already keyed by its codes.

Population data provides the denominators for the panel's rates; the household registry provides family sizes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    lit,
    nvl2,
    struct,
    substring,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE, safe_divide, parse_unsigned_int
from townledger.domain import ADULT_AGE
from townledger.errors import UnfitInputError
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.storage import (
    new_version,
    collect_periods,
    read_current,
    replace_periods,
)


def flatten_places(places: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the official place list into the dimension ``cod_ibge, nome, uf, regiao``, followed by ``extra_cols``.

    Places created after micro-regions were abolished have none, so their state comes from the newer hierarchy.
    """
    state = nvl2(
        "microrregiao",
        "microrregiao.mesorregiao.uf",
        "regiao_imediata.regiao_intermediaria.uf",
    )
    region = state["regiao"]["sigla"].alias("regiao")
    return places.select(
        col("id").alias("cod_ibge"),
        "nome",
        state["sigla"].alias("uf"),
        region,
        *extra_cols,
    )


def place_dimension(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the official place list, flattened to code, name, state and region."""
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    table_path = f"{warehouse or new_run_dir(spark)}/registers/places"
    with new_version(dimension, table_path) as version_dir:
        dimension.write.parquet(version_dir)
    return read_current(spark, table_path)


def sum_population(population: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sum total and adult population by year and place, keeping only places in the dimension."""
    return (
        population.groupBy("ano", col("cod_mun").alias("cod_ibge"))
        .agg(
            F.sum("pop").alias("pop_total"),
            F.sum(when(col("idade") >= ADULT_AGE, col("pop"))).alias("pop_adulta"),
        )
        .join(dimension, "cod_ibge", "left_semi")
        .select("ano", "cod_ibge", "pop_total", "pop_adulta")
    )


def population_by_place(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return total and adult population by year and place, used as the panel's denominators."""
    population = spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
        f"{data_dir}/population.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    population_totals = materialize(sum_population(population, dimension))
    if population_totals.isEmpty():
        raise UnfitInputError("no population code matches a place")

    table_path = f"{warehouse or new_run_dir(spark)}/yearly/populacao"
    with new_version(
        population_totals, table_path, collect_periods(population, "ano")
    ) as version_dir:
        population_totals.write.partitionBy("ano").parquet(version_dir)
    return read_current(spark, table_path)


def parse_registry_metrics() -> list[Column]:
    """Parse the registry's four metrics from their string fields. Unparseable values become null."""
    raw_cols = {name: col(field) for name, field in schemas.REGISTRY_FIELDS.items()}
    raw_mean = raw_cols["media_pessoas_pbf"]
    return [
        *(
            parse_unsigned_int(raw_cols[name]).alias(name)
            for name in ("familias", "pessoas", "pessoas_pbf")
        ),
        when(
            raw_mean.rlike(r"\A *[0-9]+(?:\.[0-9]+)? *\z"), raw_mean.cast("double")
        ).alias("media_pessoas_pbf"),
    ]


def build_households_by_place(registry: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return registry metrics and mean family size per period for each place found in the dimension.

    The welfare headcount is passed through as published. Welfare families are larger than the registry average,
    so deriving the headcount from that average would underestimate it.
    """
    return (
        registry.select(
            col("competencia").alias("period"), "codigo_ibge", *parse_registry_metrics()
        )
        .join(dimension, col("codigo_ibge") == substring("cod_ibge", 1, 6))
        .select(
            "period",
            "cod_ibge",
            "familias",
            "pessoas",
            safe_divide(col("pessoas"), col("familias")).alias("tam_medio_familia"),
            "pessoas_pbf",
            "media_pessoas_pbf",
        )
    )


def build_registry_tables(
    households: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    """Build the household registry table and its summary report. Summary means are unweighted across places."""
    is_unparseable = col("familias").isNull() | col("pessoas").isNull()
    if strict and (n_unparseable := households.filter(is_unparseable).count()):
        raise UnfitInputError(f"{n_unparseable} unreadable registry counts")
    summary = households.groupBy("period").agg(
        F.count("*").alias("n_places"),
        count_if(is_unparseable).alias("n_unreadable"),
        avg("tam_medio_familia").alias("mean_family_size"),
        avg("media_pessoas_pbf").alias("mean_welfare_family_size"),
        F.sum("pessoas_pbf").alias("welfare_people"),
    )
    return {"silver/cadunico": households, "reports/registry_summary": summary}


def household_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return counts of registered families and people by period and place, with mean family sizes.

    The job fails on an empty extract, which can occur because the registry is published a few weeks late. If
    ``strict``, it also fails on an unparseable count of families or people.
    """
    registry = spark.read.schema(schemas.HOUSEHOLD_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/household_registry.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    if registry.isEmpty():
        raise UnfitInputError("the registry extract is empty")

    warehouse = warehouse or new_run_dir(spark)
    tables = build_registry_tables(
        build_households_by_place(registry, dimension), strict
    )
    replace_periods(tables, warehouse, collect_periods(registry, "competencia"))
    return read_current(spark, f"{warehouse}/silver/cadunico")


def _join_on_blocking_key(
    names: DataFrame, places: DataFrame, block: list[str]
) -> DataFrame:
    return names.join(materialize_lookup(places), block)


def candidate_pairs(
    names: DataFrame, keyed_places: DataFrame, pair_up: Callable = _join_on_blocking_key
) -> DataFrame:
    """Pair each unlinked name's ``key`` with the ``place_key`` of every unlinked place in the same state.

    Key pairs are deduplicated across periods, codes and spellings, and each lists its ``candidates`` as
    ``period, uf, cod_ibge`` structs. The fan-out per key is bounded by the number of places, and names are
    repartitioned by key before pairing so that a state with many invalid names does not skew a single task.
    Callers can pass a custom ``pair_up`` to prune pairs they do not need.
    """
    unlinked_names = names.filter(col("cod_ibge").isNull()).select(
        "period", "uf", "key"
    )
    unlinked_places = (
        unlinked_names.select("period", "uf")
        .distinct()
        .join(keyed_places.select("uf", "cod_ibge", "place_key"), "uf")
        .join(names, ["period", "cod_ibge"], "left_anti")
    )
    repartitioned_names = unlinked_names.repartition(
        names.sparkSession.sparkContext.defaultParallelism, "key"
    ).distinct()
    return (
        pair_up(repartitioned_names, unlinked_places, ["period", "uf"])
        .groupBy("key", "place_key")
        .agg(collect_list(struct("period", "uf", "cod_ibge")).alias("candidates"))
    )


def find_link_problems(crosswalk: DataFrame) -> DataFrame:
    """Return crosswalk rows that need review: unlinked names, and names whose code links to multiple places."""
    problem = when(col("cod_ibge").isNull(), "unlinked").when(
        col("code_place").isNull(), "conflicting"
    )
    return crosswalk.withColumn("problem", problem).filter(col("problem").isNotNull())


def build_allocation_ledger(
    totals: DataFrame, feed: str, count: str, amount: str
) -> DataFrame:
    """Summarize a feed's total and unallocated (null ``cod_ibge``) record counts and amounts per period.

    Unallocated amounts are reported here and are never redistributed across places.
    """
    is_unallocated = col("cod_ibge").isNull()
    ledger = totals.groupBy(lit(feed).alias("feed"), "period").agg(
        F.sum(count).alias("total_rows"),
        zeroifnull(F.sum(amount)).cast(MONEY_TYPE).alias("total_amount"),
        zeroifnull(F.sum(when(is_unallocated, col(count)))).alias("unallocated_rows"),
        zeroifnull(F.sum(when(is_unallocated, col(amount))))
        .cast(MONEY_TYPE)
        .alias("unallocated_amount"),
    )
    return ledger.withColumn(
        "unallocated_pct", safe_divide(100 * col("unallocated_rows"), col("total_rows"))
    )
