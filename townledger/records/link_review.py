"""Maintenance jobs for the two crosswalks: unmatched names, link quality checks and alias suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    desc,
    exp,
    explode,
    greatest,
    inline,
    levenshtein,
    lit,
    log,
    min_by,
    nvl2,
    regr_slope,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    substring,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    base_name_key,
    full_name_key,
    truncated_name_key,
)
from townledger.execution import materialize, new_run_dir
from townledger.records import pensions, welfare
from townledger.records.places import candidate_pairs, flatten_places, sum_population
from townledger.storage import new_version, read_current

# A place is an outlier when its absolute residual exceeds this multiple of the regression's RMSE.
OUTLIER_RESIDUALS = 3
_ROUNDING_TOLERANCE = 1e-6

_REGISTER_SCHEMA = (
    "cod_inss string, first_period string, last_period string, n_periods bigint,"
    " cod_ibge string, linked_period string, n_changes bigint"
)


def build_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct place names from all sources with their three match keys."""
    places = spark.read.schema(schemas.PLACES_SCHEMA).parquet(
        f"{data_dir}/places.parquet"
    )
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )

    _, _, label_name = pensions.parse_label("mun_resid")
    name = col("nome")
    return (
        places.select("nome")
        .union(benefits.select("mun_resid").distinct().select(label_name))
        .union(instalments.select(trim("nome_municipio")))
        .dropna()
        .distinct()
        .withColumns(
            {
                "full_key": full_name_key(name),
                "short_key": truncated_name_key(name),
                "bare_key": base_name_key(name),
            }
        )
    )


def _build_combined_crosswalk(
    spark: SparkSession, data_dir: str, dimension: DataFrame
) -> DataFrame:
    """Link both feeds' names and union the results as ``feed, period, uf, code, nome`` plus the link columns."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    benefit_crosswalk = (
        pensions.build_crosswalk(
            pensions.link_labels(
                pensions.aggregate_by_label(benefits), dimension, aliases
            )
        )
        .withColumnsRenamed({"cod_inss": "code", "nome_inss": "nome"})
        .withColumn("feed", lit("benefits"))
    )
    exact_matches = welfare.link_exact_matches(
        welfare.clean_instalments(instalments), dimension
    )
    welfare_crosswalk = (
        welfare.link_unmatched_names(exact_matches, dimension, aliases)
        .withColumnsRenamed({"siafi": "code", "municipio": "nome"})
        .withColumn("feed", lit("instalments"))
    )
    return materialize(
        benefit_crosswalk.drop("block_size").unionByName(welfare_crosswalk.drop("sim"))
    )


def link_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched source names and unmatched target places for each feed and period."""
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    crosswalk = _build_combined_crosswalk(spark, data_dir, dimension)

    unmatched_names = crosswalk.filter(col("cod_ibge").isNull()).select(
        "feed", "period", lit("source").alias("side"), "uf", "code", "nome"
    )
    feed_periods = lit(
        [list(row) for row in crosswalk.select("feed", "period").distinct().collect()]
    )
    unmatched_places = (
        dimension.withColumn(
            "feed_period", explode(feed_periods.cast("array<array<string>>"))
        )
        .withColumns({"feed": col("feed_period")[0], "period": col("feed_period")[1]})
        .join(crosswalk, ["feed", "period", "cod_ibge"], "left_anti")
        .fillna("", "uf")
        .select(
            "feed",
            "period",
            lit("target").alias("side"),
            "uf",
            col("cod_ibge").alias("code"),
            "nome",
        )
    )
    return unmatched_names.unionByName(unmatched_places)


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate, links per tier, conflicting codes and shared places for each feed and period."""
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    # The treasury's codes are unique only within a state.
    composite_key = struct("code", when(col("feed") == "instalments", col("uf")))
    crosswalk = _build_combined_crosswalk(spark, data_dir, dimension).withColumn(
        "code", composite_key
    )

    is_conflicting = col("cod_ibge").isNotNull() & col("code_place").isNull()
    match_stats = crosswalk.groupBy("feed", "period").agg(
        count("*").alias("n_names"),
        count("cod_ibge").alias("n_linked"),
        (100 * count("cod_ibge") / count("*")).alias("linked_pct"),
        count_if(col("origem").isin("ordinal", "exato")).alias("n_direct"),
        count_if(col("origem") == "aproximado").alias("n_fuzzy"),
        count_if(col("origem") == "alias").alias("n_alias"),
        count_distinct(when(is_conflicting, col("code"))).alias("conflicting_codes"),
    )
    shared_place_counts = (
        crosswalk.groupBy("feed", "period", "cod_ibge")
        .agg(count_distinct("code").alias("n_codes"))
        .groupBy("feed", "period")
        .agg(
            count_if(col("cod_ibge").isNotNull() & (col("n_codes") > 1)).alias(
                "shared_places"
            )
        )
    )
    return match_stats.join(shared_place_counts, ["feed", "period"])


def weakest_fuzzy_links(
    spark: SparkSession, data_dir: str, per_period: int = 5
) -> DataFrame:
    """Return the ``per_period`` lowest-scoring fuzzy links in each period, with their instalment totals."""
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    totals = materialize(
        welfare.clean_instalments(instalments)
        .groupBy(welfare.NAME_KEY)
        .agg(
            count("*").alias("n_instalments"),
            (zeroifnull(F.sum("cents")) * CENT).cast(MONEY_TYPE).alias("valor"),
        )
    )
    best_first = Window.partitionBy(*welfare.NAME_KEY).orderBy(desc("sim"), "cod_ibge")
    weakest_first = Window.partitionBy("period").orderBy(
        "sim", "uf", "siafi", "municipio"
    )
    return (
        welfare.find_similar_places(
            welfare.link_exact_matches(totals, dimension), dimension
        )
        .withColumn("choice", row_number().over(best_first))
        .filter(col("choice") == 1)
        .withColumn("rank_no", row_number().over(weakest_first))
        .filter(col("rank_no") <= per_period)
        .join(totals, welfare.NAME_KEY)
        .join(dimension.select("cod_ibge", "nome"), "cod_ibge")
        .select(
            "period",
            "rank_no",
            "uf",
            "siafi",
            "municipio",
            "cod_ibge",
            "nome",
            "sim",
            "n_instalments",
            "valor",
        )
    )


def alias_suggestions(
    spark: SparkSession, data_dir: str, per_name: int = 3
) -> DataFrame:
    """Suggest aliases for each unmatched name: up to ``per_name`` unmatched places in its state, by edit distance."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    crosswalk = pensions.build_crosswalk(
        pensions.link_labels(pensions.aggregate_by_label(benefits), dimension, aliases)
    )
    names = materialize(
        crosswalk.withColumn("key", truncated_name_key(col("nome_inss")))
    )

    nearest_first = Window.partitionBy("period", "uf", "key").orderBy(
        "distance", "cod_ibge"
    )
    top_candidates = (
        candidate_pairs(
            names, dimension.withColumn("place_key", truncated_name_key(col("nome")))
        )
        .withColumn("distance", levenshtein("key", "place_key"))
        .select("key", "distance", inline("candidates"))
        .withColumn("choice", row_number().over(nearest_first))
        .filter(col("choice") <= per_name)
        .join(dimension.select("cod_ibge", "nome"), "cod_ibge")
    )
    return (
        names.filter(col("cod_ibge").isNull())
        .drop("cod_ibge")
        .join(top_candidates, ["period", "uf", "key"])
        .select(
            "period",
            "uf",
            "cod_inss",
            "nome_inss",
            "choice",
            "cod_ibge",
            "nome",
            "distance",
        )
    )


def greedy_matching(pairs: DataFrame, left: list[str], right: list[str]) -> DataFrame:
    """Match one-to-one greedily in ascending ``priority``, skipping pairs whose left or right key is already matched.

    A pair that ranks first for both of its keys is accepted regardless of other pairs, so each iteration accepts
    all such pairs at once. ``priority`` must be unique among pairs that share a left or right key.
    """
    pending, accepted = pairs, pairs.limit(0)
    while not pending.isEmpty():
        mutual_best = pending
        for key_cols in (left, right):
            min_priorities = pending.groupBy(*key_cols).agg(
                F.min("priority").alias("priority")
            )
            mutual_best = mutual_best.join(
                min_priorities, [*key_cols, "priority"], "left_semi"
            )
        accepted = materialize(accepted.unionByName(mutual_best))
        pending = materialize(
            pending.join(accepted, left, "left_anti").join(accepted, right, "left_anti")
        )
    return accepted


def link_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve fuzzy links to a one-to-one mapping of codes to places, flagging codes that lose their best match.

    Pairs are matched in descending order of similarity.
    """
    pairs = materialize(
        welfare.link_by_similarity(spark, data_dir)
        .groupBy(*welfare.CODE_KEY, "cod_ibge")
        .agg(F.max("sim").alias("sim"))
        .withColumn("priority", struct(-col("sim"), "uf", "siafi", "cod_ibge"))
    )
    accepted = greedy_matching(
        pairs, left=welfare.CODE_KEY, right=["period", "cod_ibge"]
    )
    return (
        pairs.groupBy(welfare.CODE_KEY)
        .agg(min_by("cod_ibge", "priority").alias("best_cod_ibge"))
        .join(accepted.drop("priority"), welfare.CODE_KEY, "left")
        .withColumn("displaced", ~col("cod_ibge").eqNullSafe(col("best_cod_ibge")))
    )


def upsert_code_register(crosswalk: DataFrame, period: str, table_path: str) -> None:
    """Upsert one period of the benefit crosswalk into the persistent code register.

    A code keeps its last known place through months in which it is absent or fails to link. The upsert is
    idempotent, so a period may be retried, but periods must be applied in ascending order.
    """
    register = read_current(
        crosswalk.sparkSession, table_path, empty_schema=_REGISTER_SCHEMA
    )
    updates = (
        crosswalk.filter(col("period") == period)
        .select("cod_inss", "period", "code_place")
        .distinct()
    )

    is_new_period = coalesce(
        col("period") > col("last_period"), col("last_period").isNull()
    )
    new_link = when(is_new_period, col("code_place"))
    merged = register.join(updates, "cod_inss", "full").select(
        "cod_inss",
        coalesce("first_period", "period").alias("first_period"),
        greatest("last_period", "period").alias("last_period"),
        (zeroifnull("n_periods") + is_new_period.cast("int")).alias("n_periods"),
        coalesce(new_link, "cod_ibge").alias("cod_ibge"),
        nvl2(new_link, "period", "linked_period").alias("linked_period"),
        (
            zeroifnull("n_changes") + when(new_link != col("cod_ibge"), 1).otherwise(0)
        ).alias("n_changes"),
    )
    with new_version(merged, table_path) as version_dir:
        merged.write.parquet(version_dir)


def crosswalk_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert every period in order and return the benefit code register, replaying the last to simulate a retry."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    linked = pensions.link_labels(
        pensions.aggregate_by_label(benefits), dimension, aliases
    )
    crosswalk = materialize(pensions.build_crosswalk(linked))
    periods = sorted(
        row.period for row in crosswalk.select("period").distinct().collect()
    )

    table_path = f"{warehouse or new_run_dir(spark)}/registers/benefit_codes"
    for period in periods + periods[-1:]:
        upsert_code_register(crosswalk, period, table_path)
    return read_current(spark, table_path, empty_schema=_REGISTER_SCHEMA)


def _join_benefits_to_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linked place's benefit count to its population, which is null unless positive."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    population = spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
        f"{data_dir}/population.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    return (
        pensions.sum_by_place(
            pensions.link_labels(
                pensions.aggregate_by_label(benefits), dimension, aliases
            )
        )
        .filter(col("cod_ibge").isNotNull())
        .withColumn("ano", substring("period", 1, 4))
        .join(
            sum_population(population, dimension).filter(col("pop_total") > 0),
            ["ano", "cod_ibge"],
            "left",
        )
        .select("period", "cod_ibge", "pop_total", col("qtde").alias("n_benefits"))
    )


def link_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate linked benefit counts with population per period; swapped links would weaken the correlation."""
    population = col("pop_total")
    n_benefits = when(population.isNotNull(), col("n_benefits"))
    both_vary = (F.min(population) < F.max(population)) & (
        F.min(n_benefits) < F.max(n_benefits)
    )

    def pearson(x: Column, y: Column) -> Column:
        # Computed manually because corr() raises on a constant column in ANSI mode, even behind a guard.
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    return (
        _join_benefits_to_population(spark, data_dir)
        .groupBy("period")
        .agg(
            count(population).alias("n_places"),
            pearson(population, n_benefits).alias("r_raw"),
            pearson(log(population), log(n_benefits)).alias("r_log"),
        )
    )


def link_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's benefit count with the count predicted from its population, flagging likely mismatches.

    The prediction comes from a log-log linear regression fitted per period.
    """
    by_period = Window.partitionBy("period")
    x, y = log("pop_total"), log("n_benefits")
    can_fit = (count("*").over(by_period) >= 3) & (
        F.min("pop_total").over(by_period) < F.max("pop_total").over(by_period)
    )
    slope = when(can_fit, regr_slope(y, x).over(by_period))
    expected = exp(avg(y).over(by_period) + slope * (x - avg(x).over(by_period)))

    residual = log("ratio")
    threshold = greatest(
        OUTLIER_RESIDUALS * sqrt(avg(residual * residual).over(by_period)),
        lit(_ROUNDING_TOLERANCE),
    )
    return (
        _join_benefits_to_population(spark, data_dir)
        .filter(col("pop_total").isNotNull())
        .withColumns({"slope": slope, "expected_n": expected})
        .withColumn("ratio", try_divide("n_benefits", "expected_n"))
        .withColumn("suspect", coalesce(F.abs(residual) > threshold, lit(False)))
    )
