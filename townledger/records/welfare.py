"""Welfare instalments: linking the treasury's place codes, family counts and amounts per place, and recipient turnover.

Linking runs on distinct place names, never on individual records. Families are counted by grouping on their ID
(``nis``) first, which avoids skew by spreading even the largest city across all tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    format_string,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    row_number,
    struct,
    substring,
    trim,
    upper,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    ANCHORED_PERIOD_PATTERN,
    base_name_key,
    full_name_key,
    locale_cents,
    safe_divide,
)
from townledger.domain import NATIONAL_SCOPE
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.records.places import (
    candidate_pairs,
    flatten_places,
    build_allocation_ledger,
    find_link_problems,
    build_households_by_place,
)
from townledger.records.similarity import filter_similar_pairs, plausible_pairs
from townledger.storage import (
    new_version,
    collect_periods,
    read_current,
    replace_periods,
)

CODE_KEY = ["period", "uf", "siafi"]
NAME_KEY = [*CODE_KEY, "municipio"]

# 2 ** 15 HyperLogLog registers give a standard error of 0.6% in at most 32 KiB.
_SKETCH_BITS = 15


def clean_instalments(instalments: DataFrame) -> DataFrame:
    """Trim fields, parse the amount into ``cents``, convert a blank ``nis`` to null, and drop personal names."""
    return instalments.select(
        col("mes_competencia").alias("period"),
        trim("mes_referencia").alias("mes_referencia"),
        upper(trim("uf")).alias("uf"),
        trim("cod_siafi").alias("siafi"),
        trim("nome_municipio").alias("municipio"),
        nullif(trim("nis"), lit("")).alias("nis"),
        locale_cents(col("valor")).alias("cents"),
    )


def link_exact_matches(payments: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the distinct place names in ``payments`` with their ``key``, scanning only the ``NAME_KEY`` columns.

    A name gets the ``cod_ibge`` of the place in its state that it matches exactly, ignoring accents, case,
    punctuation and text in parentheses.
    """
    places = (
        dimension.withColumn("bare_key", full_name_key(col("nome")))
        .groupBy("uf", "bare_key")
        .agg(F.min("cod_ibge").alias("cod_ibge"))
    )
    return materialize(
        payments.select(NAME_KEY)
        .distinct()
        .withColumns(
            {
                "bare_key": base_name_key(col("municipio")),
                "key": full_name_key(col("municipio")),
            }
        )
        .join(places, ["uf", "bare_key"], "left")
        .select(*NAME_KEY, "key", "cod_ibge")
    )


def find_similar_places(exact_links: DataFrame, dimension: DataFrame) -> DataFrame:
    """Pair each name that has no exact match with every similar unmatched place in its state, scored as ``sim``."""
    names = exact_links.dropna(subset=NAME_KEY)
    pairs = candidate_pairs(
        names,
        dimension.withColumn("place_key", full_name_key(col("nome"))),
        pair_up=plausible_pairs,
    )
    fuzzy_matches = filter_similar_pairs(pairs).select(
        "key", "sim", inline("candidates")
    )
    unmatched_names = names.filter(col("cod_ibge").isNull()).drop("cod_ibge")
    return unmatched_names.join(fuzzy_matches, ["period", "uf", "key"]).select(
        *NAME_KEY, "cod_ibge", "sim"
    )


def link_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the similar unmatched places in the same state for each welfare place name without an exact match."""
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    rank_window = Window.partitionBy(*NAME_KEY).orderBy(desc("sim"), "cod_ibge")
    fuzzy_matches = find_similar_places(
        link_exact_matches(payments, dimension), dimension
    )
    return fuzzy_matches.withColumn("choice", row_number().over(rank_window))


def link_unmatched_names(
    exact_links: DataFrame, dimension: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Build the crosswalk, linking names that ``link_exact_matches`` missed by best fuzzy match, or else by alias.

    ``code_place`` is the place a code's records are allocated to, or null if its names link to no place or to several.
    """
    alias_lookup = aliases.filter(col("feed") == "instalments").select(
        "uf", col("nome").alias("municipio"), col("cod_ibge").alias("by_alias")
    )
    rank_window = Window.partitionBy(*NAME_KEY).orderBy(
        desc_nulls_last("sim"), "cod_ibge"
    )
    match_method = (
        when(col("sim").isNotNull(), "aproximado")
        .when(col("cod_ibge").isNotNull(), "exato")
        .when(col("by_alias").isNotNull(), "alias")
    )
    linked = (
        exact_links.dropna(subset=NAME_KEY)
        .drop("key")
        .unionByName(
            find_similar_places(exact_links, dimension), allowMissingColumns=True
        )
        .repartition(*CODE_KEY)
        .withColumn("choice", row_number().over(rank_window))
        .filter(col("choice") == 1)
        .join(alias_lookup, ["uf", "municipio"], "left")
        .select(
            *NAME_KEY,
            coalesce("cod_ibge", "by_alias").alias("cod_ibge"),
            match_method.alias("origem"),
            when(match_method.isNotNull(), coalesce("sim", lit(1.0))).alias("sim"),
        )
    )
    code_window = Window.partitionBy(*CODE_KEY)
    min_place_id = F.min("cod_ibge").over(code_window)
    max_place_id = F.max("cod_ibge").over(code_window)
    return linked.withColumn(
        "code_place", when(min_place_id == max_place_id, min_place_id)
    )


def welfare_crosswalk(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Link the treasury's place codes by exact name, fuzzy match or alias, recording the match method and score."""
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    names = link_exact_matches(payments, dimension)
    crosswalk = materialize(link_unmatched_names(names, dimension, aliases))
    periods = collect_periods(names)

    link_problems = find_link_problems(crosswalk)
    with new_version(
        link_problems,
        f"{warehouse or new_run_dir(spark)}/reports/welfare_links",
        periods,
    ) as version_dir:
        link_problems.write.partitionBy("period").parquet(version_dir)
    return crosswalk


def count_families(payments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count families and sum amounts per period and place, on two bases. Unallocated records have a null place.

    ``_ref`` covers the instalments due for the period itself; ``_comp`` covers all paid in it, including arrears.
    Several codes may map to one place, so records are joined to their place before families are counted.
    """
    place_lookup = (
        crosswalk.select(*CODE_KEY, col("code_place").alias("cod_ibge"))
        .dropna()
        .distinct()
    )
    is_on_time = col("mes_referencia") == col("period")
    return (
        payments.join(materialize_lookup(place_lookup), CODE_KEY, "left")
        .groupBy("period", "cod_ibge", "nis")
        .agg(
            count("*").alias("n"),
            F.sum("cents").alias("cents"),
            bool_or(is_on_time).alias("paid_on_time"),
            F.sum(when(is_on_time, col("cents"))).alias("cents_on_time"),
        )
        .groupBy("period", "cod_ibge")
        .agg(
            count_if(col("nis").isNotNull() & col("paid_on_time")).alias(
                "familias_ref"
            ),
            (zeroifnull(F.sum("cents_on_time")) * CENT)
            .cast(MONEY_TYPE)
            .alias("valor_ref"),
            count("nis").alias("familias_comp"),
            (F.sum("cents") * CENT).cast(MONEY_TYPE).alias("valor_comp"),
            F.sum("n").alias("n_instalments"),
        )
    )


def build_welfare_tables(place_totals: DataFrame) -> dict[str, DataFrame]:
    """Build the welfare table and a report of the national totals on both bases alongside the unallocated totals."""
    allocated = place_totals.filter(col("cod_ibge").isNotNull()).drop("n_instalments")
    totals = allocated.groupBy("period").agg(
        count("*").alias("n_places"),
        F.sum("familias_ref").alias("familias_ref"),
        F.sum("valor_ref").cast(MONEY_TYPE).alias("valor_ref"),
        F.sum("familias_comp").alias("familias_comp"),
        F.sum("valor_comp").cast(MONEY_TYPE).alias("valor_comp"),
    )
    unallocated = build_allocation_ledger(
        place_totals, "instalments", "n_instalments", "valor_comp"
    )
    return {
        "silver/bolsa_familia": allocated,
        "reports/welfare_totals": unallocated.join(totals, "period", "left"),
    }


def welfare_two_bases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute welfare family counts and amounts per period and place, both excluding and including arrears."""
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    crosswalk = link_unmatched_names(
        link_exact_matches(payments, dimension), dimension, aliases
    )
    place_totals = materialize(count_families(payments, crosswalk))

    warehouse = warehouse or new_run_dir(spark)
    replace_periods(
        build_welfare_tables(place_totals), warehouse, collect_periods(place_totals)
    )
    return read_current(spark, f"{warehouse}/silver/bolsa_familia")


def welfare_headcount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published headcount with an estimate: paid families times the registry's mean family size."""
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    registry = spark.read.schema(schemas.HOUSEHOLD_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/household_registry.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    family_counts = count_families(
        payments,
        link_unmatched_names(
            link_exact_matches(payments, dimension), dimension, aliases
        ),
    )
    estimated_people = col("familias_ref") * col("tam_medio_familia")
    return family_counts.join(
        build_households_by_place(registry, dimension), ["period", "cod_ibge"]
    ).select(
        "period",
        "cod_ibge",
        "familias_ref",
        col("pessoas_pbf").alias("published_people"),
        estimated_people.alias("estimated_people"),
        safe_divide(estimated_people, col("pessoas_pbf")).alias("estimate_ratio"),
        safe_divide(col("tam_medio_familia"), col("media_pessoas_pbf")).alias(
            "size_ratio"
        ),
    )


def arrears_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each period's payments by state and months late, which explains the gap between the two bases.

    ``months_late`` is -1 when the reference month is unparseable or later than the payment period.
    """
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )

    paid_month, due_month = (
        12 * substring(col_name, 1, 4).cast("int")
        + substring(col_name, 5, 2).cast("int")
        for col_name in ("period", "mes_referencia")
    )
    months_late = greatest(
        when(
            col("mes_referencia").rlike(ANCHORED_PERIOD_PATTERN), paid_month - due_month
        ),
        lit(-1),
    )
    return (
        payments.fillna("", "uf")
        .groupBy("period", "uf", months_late.alias("months_late"))
        .agg(
            count("*").alias("n_instalments"),
            count_distinct("nis").alias("n_families"),
            zeroifnull(F.sum("cents")).alias("cents"),
        )
        .withColumn("amount", (col("cents") * CENT).cast(MONEY_TYPE))
        .withColumn(
            "part",
            safe_divide(
                col("cents"), F.sum("cents").over(Window.partitionBy("period", "uf"))
            ),
        )
        .drop("cents")
    )


def recipient_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the families per location that stayed, joined, moved or left since the previous period."""
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    periods = lit(
        sorted(row.period for row in payments.select("period").distinct().collect())
    ).cast("array<string>")

    # Each payment is used in two comparisons: as the current period in one and as the previous period in the next.
    period_index = array_position(periods, col("seen_in")).cast("int") - 1
    period_pairs = array(
        struct(
            col("seen_in").alias("period"),
            get(periods, period_index - 1).alias("previous_period"),
        ),
        struct(
            get(periods, period_index + 1).alias("period"),
            col("seen_in").alias("previous_period"),
        ),
    )
    presence = (
        payments.filter(col("mes_referencia") == col("period"))
        .filter(col("nis").isNotNull() & (col("uf") != "") & (col("siafi") != ""))
        .withColumnRenamed("period", "seen_in")
        .select("nis", "uf", "siafi", "seen_in", inline(period_pairs))
        .dropna(subset=["period", "previous_period"])
        .groupBy("period", "previous_period", "nis", "uf", "siafi")
        .agg(
            bool_or(col("seen_in") == col("period")).alias("here_now"),
            bool_or(col("seen_in") == col("previous_period")).alias("here_before"),
        )
    )

    family_window = Window.partitionBy("period", "nis")
    is_current_location = col("here_now")
    is_previous_location = col("here_before")
    return (
        presence.withColumn(
            "paid_now", bool_or(is_current_location).over(family_window)
        )
        .withColumn("paid_before", bool_or(is_previous_location).over(family_window))
        .groupBy("period", "uf", "siafi", "previous_period")
        .agg(
            count_if(is_current_location & is_previous_location).alias("stayed"),
            count_if(~col("paid_before")).alias("joined"),
            count_if(~is_previous_location & col("paid_before")).alias("moved_in"),
            count_if(~is_current_location & col("paid_now")).alias("moved_out"),
            count_if(~col("paid_now")).alias("departed"),
        )
    )


def multiple_instalment_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families with multiple instalments for one month; those paid in two locations count twice in place totals.

    Most are paid once, so a cheap count finds the duplicate keys and the expensive distinct counts run only on those.
    """
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )

    group_keys = ["nis", "mes_referencia"]
    valid_payments = payments.filter(
        col("nis").isNotNull() & col("mes_referencia").rlike(ANCHORED_PERIOD_PATTERN)
    )
    duplicate_keys = (
        valid_payments.groupBy(group_keys)
        .count()
        .filter(col("count") > 1)
        .select(group_keys)
    )

    # Compare periods as integers, since min/max on strings forces a sort-based aggregate.
    period_number = col("period").cast("int")
    return (
        valid_payments.join(materialize_lookup(duplicate_keys), group_keys, "left_semi")
        .groupBy(group_keys)
        .agg(
            count("*").alias("n_instalments"),
            count_distinct("uf", "siafi").alias("n_locations"),
            count_distinct("period").alias("n_periods"),
            format_string("%06d", F.min(period_number)).alias("first_period"),
            format_string("%06d", F.max(period_number)).alias("last_period"),
            (zeroifnull(F.sum("cents")) * CENT).cast(MONEY_TYPE).alias("amount"),
        )
    )


def approx_welfare_families(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct families by state and period and for their rollups, where summing counts would double count.

    One HyperLogLog sketch is stored per period and state, and all rollups are computed by merging those sketches.
    """
    payments = clean_instalments(
        spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
            f"{data_dir}/instalments.parquet"
        )
    )
    sketches = (
        payments.filter(col("nis").isNotNull())
        .fillna("", "uf")
        .groupBy("period", "uf")
        .agg(
            count("*").alias("n_instalments"),
            hll_sketch_agg("nis", _SKETCH_BITS).alias("families"),
        )
    )

    table_path = f"{warehouse or new_run_dir(spark)}/models/family_sketches"
    with new_version(sketches, table_path, collect_periods(payments)) as version_dir:
        sketches.write.partitionBy("period").parquet(version_dir)

    return (
        read_current(spark, table_path)
        .cube("period", "uf")
        .agg(
            F.sum("n_instalments").alias("n_instalments"),
            hll_sketch_estimate(hll_union_agg("families")).alias("n_families"),
        )
        .fillna(NATIONAL_SCOPE, ["period", "uf"])
    )
