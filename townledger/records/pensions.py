"""Pension benefits: place label linkage, totals by place of residence, and payment location analysis.

Benefits are attributed to the place of residence rather than payment, because small towns are paid through banks in
neighbouring towns. Records are pre-aggregated by label, so linkage processes only a few thousand labels per month.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    lit,
    posexplode,
    row_number,
    struct,
    substr,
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
    full_name_key,
    locale_cents,
    safe_divide,
    truncated_name_key,
)
from townledger.errors import UnfitInputError
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.records.places import (
    flatten_places,
    build_allocation_ledger,
    find_link_problems,
)
from townledger.storage import collect_periods, read_current, replace_periods

# A label consists of the agency's five-digit code, the state and the truncated name, e.g. "05045-Ce-Fortaleza".
LABEL_PATTERN = r"\A *[0-9]{5}-[A-Z][a-z]-"


def parse_label(label_col: str) -> tuple[Column, Column, Column]:
    """Parse a label into code, state and name. A malformed label yields only a code, which can still map to a place."""
    label = trim(label_col)
    is_well_formed = col(label_col).rlike(LABEL_PATTERN)
    return (
        substring(label, 1, 5),
        when(is_well_formed, upper(substring(label, 7, 2))),
        when(is_well_formed, trim(substr(label, lit(10)))),
    )


def split_place_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pension agency's residence labels into code, state and name, and flag malformed labels."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )

    code, state, name = parse_label("label")
    return (
        benefits.fillna("", "mun_resid")
        .groupBy(col("competencia").alias("period"), trim("mun_resid").alias("label"))
        .agg(F.count("*").alias("n_benefits"))
        .select(
            "period",
            "label",
            state.isNotNull().alias("well_formed"),
            when(state.isNotNull(), code).alias("cod_inss"),
            state.alias("uf"),
            name.alias("nome_inss"),
            "n_benefits",
        )
    )


def aggregate_by_label(benefits: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate benefits in a single pass, grouping on the raw label to avoid parsing it for every record."""
    return (
        benefits.withColumn("cents", locale_cents(col("vl_liquido")))
        .groupBy(col("competencia").alias("period"), "mun_resid", *group_cols)
        .agg(
            F.count("*").alias("qtde"),
            (F.sum("cents") * CENT).cast(MONEY_TYPE).alias("valor"),
            (F.count("*") - F.count("cents")).alias("n_unreadable"),
        )
    )


def link_labels(
    labels: DataFrame, dimension: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Link each ``mun_resid`` to a ``cod_ibge`` by ordinal position, then by alias, preserving all other columns.

    Truncated names can collide. Codes were assigned alphabetically, so within a block sharing a truncated key, the
    n-th code matches the n-th place. This holds only if the block has as many names as places; otherwise the block
    falls back to the manually maintained aliases (former names), matched exactly on the feed's spelling.

    ``code_place`` is the place a code's records are allocated to: null if its spellings link to no place or to several.
    """
    place_window = Window.partitionBy("uf", "block")
    ranked_places = dimension.withColumns(
        {"block": truncated_name_key(col("nome")), "key": full_name_key(col("nome"))}
    ).select(
        "uf",
        "block",
        row_number().over(place_window.orderBy("key", "cod_ibge")).alias("position"),
        F.count("*").over(place_window).alias("block_size"),
        col("cod_ibge").alias("by_position"),
    )
    alias_lookup = aliases.filter(col("feed") == "benefits").select(
        "uf", col("nome").alias("nome_inss"), col("cod_ibge").alias("by_alias")
    )

    # Malformed labels have no state and never match; block them by code to avoid one skewed window partition.
    blocking_key = when(
        col("nome_inss").isNotNull(), truncated_name_key(col("nome_inss"))
    ).otherwise(col("cod_inss"))
    name_window = Window.partitionBy("period", "uf", "block")
    code_window = Window.partitionBy("period", "cod_inss")
    link_method = when(col("by_position").isNotNull(), "ordinal").when(
        col("by_alias").isNotNull(), "alias"
    )
    min_place_code = F.min("cod_ibge").over(code_window)
    max_place_code = F.max("cod_ibge").over(code_window)
    return (
        labels.withColumns(
            dict(zip(("cod_inss", "uf", "nome_inss"), parse_label("mun_resid")))
        )
        .withColumn("block", blocking_key)
        .withColumn(
            "position", dense_rank().over(name_window.orderBy("cod_inss", "nome_inss"))
        )
        .withColumn("block_size", F.max("position").over(name_window).cast("bigint"))
        .join(ranked_places, ["uf", "block", "position", "block_size"], "left")
        .join(alias_lookup, ["uf", "nome_inss"], "left")
        .withColumns(
            {"cod_ibge": coalesce("by_position", "by_alias"), "origem": link_method}
        )
        .drop("block", "position", "by_position", "by_alias")
        .withColumn(
            "code_place", when(min_place_code == max_place_code, min_place_code)
        )
    )


def build_crosswalk(linked: DataFrame) -> DataFrame:
    """Drop the measures from the ``link_labels`` output and deduplicate it to one row per well-formed name."""
    return (
        linked.filter(col("nome_inss").isNotNull())
        .select(
            "period",
            "cod_inss",
            "uf",
            "nome_inss",
            "block_size",
            "cod_ibge",
            "origem",
            "code_place",
        )
        .distinct()
    )


def benefit_crosswalk(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the crosswalk from agency codes and truncated names to places, by position and then alias."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    labels = benefits.select(col("competencia").alias("period"), "mun_resid").distinct()
    linked = materialize(link_labels(labels, dimension, aliases))
    crosswalk = build_crosswalk(linked)

    tables = {
        "silver/depara_inss": crosswalk,
        "reports/benefit_links": find_link_problems(crosswalk),
    }
    replace_periods(tables, warehouse or new_run_dir(spark), collect_periods(linked))
    return crosswalk


def sum_by_place(linked: DataFrame) -> DataFrame:
    """Sum benefit counts and amounts by period and place of residence. Unallocated records have a null place."""
    return linked.groupBy("period", col("code_place").alias("cod_ibge")).agg(
        F.sum("qtde").alias("qtde"), F.sum("valor").cast(MONEY_TYPE).alias("valor")
    )


def build_benefit_tables(linked: DataFrame) -> dict[str, DataFrame]:
    """Build the benefit table and the ledger of unallocated records from linked totals by benefit type."""
    benefit_totals = linked.withColumn("cod_ibge", col("code_place"))
    totals_by_type = (
        benefit_totals.filter(col("cod_ibge").isNotNull())
        .groupBy(
            "period",
            "cod_ibge",
            coalesce(trim("especie_cod"), lit("")).alias("especie"),
        )
        .agg(
            F.min(trim("especie_nome")).alias("especie_nome"),
            F.sum("qtde").alias("qtde"),
            F.sum("valor").cast(MONEY_TYPE).alias("valor"),
        )
    )
    return {
        "silver/inss": totals_by_type,
        "silver/inss_nao_alocado": build_allocation_ledger(
            benefit_totals, "benefits", "qtde", "valor"
        ),
    }


def benefits_by_type(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and return benefit counts and amounts by period, place of residence and type.

    Unparseable amounts are counted per period. If ``strict``, any such amount fails the job before anything is written.
    """
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    linked = materialize(
        link_labels(
            aggregate_by_label(benefits, "especie_cod", "especie_nome"),
            dimension,
            aliases,
        )
    )
    parse_errors = linked.groupBy("period").agg(
        F.sum("n_unreadable").alias("n_unreadable")
    )
    if strict and (
        first_error := parse_errors.filter(col("n_unreadable") > 0)
        .orderBy("period")
        .first()
    ):
        raise UnfitInputError(
            f"{first_error.n_unreadable} unreadable benefit amounts in {first_error.period}"
        )

    warehouse = warehouse or new_run_dir(spark)
    replace_periods(
        build_benefit_tables(linked) | {"reports/unreadable_benefits": parse_errors},
        warehouse,
        collect_periods(linked),
    )
    return read_current(spark, f"{warehouse}/silver/inss")


def rerun_period_with_aliases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load all benefits without aliases, then rerun only the latest period with them; return the stored totals.

    The rerun executes twice because it must be idempotent: each run fully overwrites its period.
    """
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )
    warehouse = warehouse or new_run_dir(spark)

    def load_benefits(records: DataFrame, known_aliases: DataFrame) -> list[str]:
        label_totals = aggregate_by_label(records, "especie_cod", "especie_nome")
        linked = materialize(link_labels(label_totals, dimension, known_aliases))
        periods = collect_periods(linked)
        replace_periods(
            build_benefit_tables(linked)
            | {"silver/depara_inss": build_crosswalk(linked)},
            warehouse,
            periods,
        )
        return periods

    rerun_periods = load_benefits(benefits, aliases.limit(0))[-1:]
    for _ in range(2):
        load_benefits(benefits.filter(col("competencia").isin(rerun_periods)), aliases)

    return (
        read_current(spark, f"{warehouse}/silver/inss")
        .groupBy("period", "cod_ibge")
        .agg(
            F.count("*").alias("n_types"),
            F.sum("qtde").alias("qtde"),
            F.sum("valor").cast(MONEY_TYPE).alias("valor"),
        )
    )


def location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a benefit's place of payment differs from the beneficiary's place of residence."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )

    residence_code, residence_state, _ = parse_label("mun_resid")
    payment_code, payment_state, _ = parse_label("mun_pagto")
    code_differs = col("other_code")
    state_differs = col("other_state")
    return (
        benefits.withColumns(
            {
                "other_code": residence_code != payment_code,
                "other_state": residence_state != payment_state,
            }
        )
        .groupBy(col("competencia").alias("period"))
        .agg(
            F.count("*").alias("n_benefits"),
            F.count(state_differs).alias("n_comparable"),
            count_if(code_differs & state_differs.isNotNull()).alias("n_differ"),
            count_if(code_differs & state_differs).alias("n_other_state"),
        )
        .withColumn("differ_pct", 100 * col("n_differ") / col("n_benefits"))
    )


def payment_place_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each place's totals would change if benefits were attributed by payment instead of residence."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )

    residence_code = parse_label("mun_resid")[0]
    payment_code = parse_label("mun_pagto")[0]
    flows = materialize(aggregate_by_label(benefits, payment_code.alias("bank_code")))
    linked = link_labels(
        flows.select("period", "mun_resid").distinct(), dimension, aliases
    )
    place_lookup = materialize_lookup(
        linked.select("period", "cod_inss", "code_place").dropna().distinct()
    )

    # Explode each flow into two rows: one for the place of residence and one for the place of payment.
    is_residence = col("role") == 0
    count = col("qtde")
    amount = zeroifnull("valor")
    return (
        flows.withColumn("home_code", residence_code)
        .join(place_lookup.toDF("period", "home_code", "home"), ["period", "home_code"])
        .join(place_lookup.toDF("period", "bank_code", "bank"), ["period", "bank_code"])
        .select("*", posexplode(array("home", "bank")).alias("role", "cod_ibge"))
        .groupBy("period", "cod_ibge")
        .agg(
            F.sum(when(is_residence, count).otherwise(0)).alias("resident_n"),
            F.sum(when(is_residence, amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("resident_amount"),
            F.sum(when(~is_residence, count).otherwise(0)).alias("paid_n"),
            F.sum(when(~is_residence, amount).otherwise(0))
            .cast(MONEY_TYPE)
            .alias("paid_amount"),
            F.sum(
                when(is_residence & (col("home") == col("bank")), count).otherwise(0)
            ).alias("local_n"),
        )
        .withColumn(
            "bias_pct",
            safe_divide(100 * (col("paid_n") - col("resident_n")), col("resident_n")),
        )
    )


def resolve_hubs(edges: DataFrame) -> DataFrame:
    """Follow ``next_code`` from each ``period, cod_inss`` until it is null; return the root ``hub_code`` and ``hops``.

    Uses pointer jumping: each pass points a place to its successor's successor, so n hops take log2(n) passes.
    """
    is_resolved = col("arrived")
    paths = materialize(
        edges.select(
            "period",
            "cod_inss",
            coalesce("next_code", "cod_inss").alias("hub_code"),
            col("next_code").isNotNull().cast("int").alias("hops"),
            col("next_code").isNull().alias("arrived"),
        )
    )
    while not paths.filter(~is_resolved).isEmpty():
        unresolved = paths.filter(~is_resolved).select(
            "period", "cod_inss", "hops", col("hub_code").alias("via")
        )
        successors = paths.withColumnsRenamed({"cod_inss": "via", "hops": "more_hops"})
        extended = unresolved.join(successors, ["period", "via"]).withColumn(
            "hops", col("hops") + col("more_hops")
        )
        paths = materialize(
            paths.filter(is_resolved).unionByName(extended.drop("via", "more_hops"))
        )
    return paths.drop("arrived")


def payment_hub_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the banking hub at the root of each place's benefit payment chain, and the size of the hub's catchment.

    A place's parent is the other place that pays the most benefits to its residents, provided that place has a higher
    total payment count. The count strictly increases along a chain, so the edges form a forest.
    """
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )

    residence_code = parse_label("mun_resid")[0]
    payment_code = parse_label("mun_pagto")[0]
    flows = (
        benefits.filter(
            col("mun_resid").rlike(LABEL_PATTERN)
            & col("mun_pagto").rlike(LABEL_PATTERN)
        )
        .groupBy(
            col("competencia").alias("period"),
            residence_code.alias("home"),
            payment_code.alias("bank"),
        )
        .agg(F.count("*").alias("n"))
    )
    is_payment_place = col("cod_inss") == col("bank")
    places = materialize(
        flows.withColumn("cod_inss", explode(array_distinct(array("home", "bank"))))
        .groupBy("period", "cod_inss")
        .agg(
            F.sum(when(is_payment_place, col("n")).otherwise(0)).alias("paid_n"),
            F.min(when(~is_payment_place, struct(-col("n"), "bank")))["bank"].alias(
                "candidate"
            ),
        )
    )
    candidates = places.select(
        "period", col("cod_inss").alias("candidate"), col("paid_n").alias("candidate_n")
    )
    next_code = when(col("candidate_n") > col("paid_n"), col("candidate"))
    edges = places.join(candidates, ["period", "candidate"], "left").withColumn(
        "next_code", next_code
    )

    hubs = resolve_hubs(edges)
    catchments = hubs.groupBy("period", "hub_code").agg(
        F.count("*").alias("catchment_places")
    )
    return (
        edges.join(hubs, ["period", "cod_inss"])
        .join(catchments, ["period", "hub_code"])
        .select(
            "period",
            "cod_inss",
            "paid_n",
            "next_code",
            "hub_code",
            "hops",
            "catchment_places",
        )
    )
