"""Build the datasets for the public website. Values are rounded (half to even) only here, never upstream.

An income line with no records is marked as suppressed and never shown as zero. Counts are never summed across
income lines, because the lines count different units.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    format_number,
    get,
    inline,
    lit,
    row_number,
    struct,
    substring,
    translate,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE
from townledger.domain import LEGAL_FORMS_BY_LEVEL, INCOME_LINES, PUBLIC, WELFARE
from townledger.execution import new_run_dir
from townledger.income.panel import (
    PANEL_KEY,
    load_income_panel,
    get_payment_periods,
    size_band,
    expand_to_periods,
)
from townledger.records.places import flatten_places, sum_population
from townledger.storage import new_version, read_current

# Portuguese month names.
MONTH_NAMES = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()

# Thresholds and suffixes for abbreviating large amounts, largest first.
MAGNITUDES = ((10**9, " bi"), (10**6, " mi"), (10**3, " mil"))

CURRENCY_PREFIX = "R$ "
MISSING_VALUE_TEXT = "—"

# Document fields specific to one income line, mapped to that line and the nested path within it.
_LINE_SPECIFIC_FIELDS = {
    "municipal": (PUBLIC, "esferas.municipal"),
    "estadual": (PUBLIC, "esferas.estadual"),
    "federal": (PUBLIC, "esferas.federal"),
    "massa_municipal": (PUBLIC, "massa_municipal"),
    "pessoas": (WELFARE, "pessoas"),
    "pessoas_por_familia": (WELFARE, "pessoas_por_familia"),
    "pessoas_por100": (WELFARE, "pessoas_por100"),
}


def build_place_index(places_df: DataFrame) -> DataFrame:
    """Build the lightweight search and filter index, sorted by name and partitioned to write one file per period."""
    return (
        places_df.repartition("period")
        .select(
            "period",
            col("cod_ibge").alias("id"),
            row_number()
            .over(Window.partitionBy("period").orderBy("nome", "cod_ibge"))
            .alias("seq"),
            "nome",
            "uf",
            "regiao",
            col("pop_total").alias("pop"),
            col("pop_adulta").alias("pop18"),
            "porte",
        )
        .sortWithinPartitions("period", "seq")
    )


def publish_place_index(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the JSON place index used for search and filtering, and read it back.

    Every release includes this index. This job exports it standalone, without computing income figures.
    """
    benefits_df = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments_df = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )
    population_df = spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
        f"{data_dir}/population.parquet"
    )
    place_dim_df = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    periods = get_payment_periods(benefits_df, instalments_df)
    pop_totals_df = sum_population(
        population_df.filter(col("ano").isin([period[:4] for period in periods])),
        place_dim_df,
    )
    places_df = expand_to_periods(place_dim_df, periods).join(
        expand_to_periods(pop_totals_df, periods), PANEL_KEY, "left"
    )

    index_df = build_place_index(
        places_df.withColumn("porte", size_band(col("pop_total")))
    )
    table_path = f"{warehouse or new_run_dir(spark)}/exports/place_index"
    with new_version(index_df, table_path, periods) as folder:
        index_df.write.partitionBy("period").json(folder)
    return read_current(spark, table_path, format="json")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio rounded half to even to ``scale`` places, using decimal arithmetic to avoid float error."""
    rounded = bround(numerator.cast(MONEY_TYPE) / denominator.cast(MONEY_TYPE), scale)
    return when(denominator > 0, rounded.cast("double" if scale else "bigint"))


def build_place_documents(panel_df: DataFrame) -> DataFrame:
    """Build one nested document per period and place. A null mean, share or rate is published as 0."""
    total_amount = col("massa_total")
    adult_population = col("pop_adulta")
    n_people = col("bolsa_familia_pessoas")
    family_size = col("media_pessoas_pbf")
    level_counts = [
        col(f"{PUBLIC.key}_{level}_n").alias(level) for level in LEGAL_FORMS_BY_LEVEL
    ]
    extra_fields_by_line = {
        PUBLIC: [
            struct(*level_counts).alias("esferas"),
            bround("salario_publico_municipal_massa")
            .cast("bigint")
            .alias("massa_municipal"),
        ],
        WELFARE: [
            when(n_people != 0, n_people).alias("pessoas"),
            when((n_people != 0) & (family_size != 0), bround(family_size, 2)).alias(
                "pessoas_por_familia"
            ),
            when(
                n_people != 0, rounded_ratio(100 * n_people, adult_population, 1)
            ).alias("pessoas_por100"),
        ],
    }

    line_structs, suppressed_keys = [], []
    for line in INCOME_LINES:
        count = col(line.count)
        amount = col(line.amount)
        metrics = struct(
            count.alias("n"),
            lit(line.unit).alias("unidade"),
            bround(amount).cast("bigint").alias("massa"),
            zeroifnull(
                rounded_ratio(col(line.base_amount), col(line.base_count), 0)
            ).alias("medio"),
            zeroifnull(rounded_ratio(amount, total_amount, 4)).alias("part"),
            zeroifnull(rounded_ratio(100 * count, adult_population, 1)).alias("por100"),
            *extra_fields_by_line.get(line, []),
        )
        line_structs.append(when(count > 0, metrics).alias(line.key))
        suppressed_keys.append(when(count == 0, line.key))

    return panel_df.select(
        *PANEL_KEY,
        concat_ws("-", substring("period", 1, 4), substring("period", 5, 2)).alias(
            "ref"
        ),
        struct(*line_structs).alias("linhas"),
        bround(total_amount).cast("bigint").alias("massa_total"),
        zeroifnull(rounded_ratio(total_amount, col("pop_total"), 0)).alias(
            "massa_per_capita"
        ),
        array_compact(array(*suppressed_keys)).alias("supressoes"),
    )


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten each document into four rows, one per income line. Metrics are null for suppressed lines."""
    line_structs = []
    for line in INCOME_LINES:
        metric_cols = [
            col(f"linhas.{line.key}.{name}")
            for name in ("n", "unidade", "massa", "medio", "part", "por100")
        ]
        extra_cols = [
            (
                col(f"linhas.{line.key}.{path}") if field_line == line else lit(None)
            ).alias(name)
            for name, (field_line, path) in _LINE_SPECIFIC_FIELDS.items()
        ]
        is_suppressed = array_contains("supressoes", line.key).alias("suppressed")
        place_cols = ["ref", "massa_total", "massa_per_capita"]
        line_structs.append(
            struct(
                lit(line.key).alias("linha"),
                *place_cols,
                is_suppressed,
                *metric_cols,
                *extra_cols,
            )
        )
    return documents_df.select(*PANEL_KEY, inline(array(*line_structs)))


def format_localized_number(value: Column, scale: int = 0) -> Column:
    """Format ``1234567.8`` as ``1.234.567,8``. Pass an integer or decimal column so that ties round exactly."""
    return translate(format_number(bround(value, scale), scale), ",.", ".,")


def format_compact_money(whole_amount: Column) -> Column:
    """Format ``935800000`` as ``R$ 935,8 mi``. Amounts under a thousand are not abbreviated."""
    amount = whole_amount.cast("decimal(19,0)")
    abbreviations = [
        when(
            F.abs(amount) >= magnitude,
            concat(format_localized_number(amount / magnitude, 1), lit(suffix)),
        )
        for magnitude, suffix in MAGNITUDES
    ]
    return concat(
        lit(CURRENCY_PREFIX), coalesce(*abbreviations, format_localized_number(amount))
    )


def format_share(fraction: Column) -> Column:
    """Format ``0.2465`` as ``24,6%``."""
    return concat(
        format_localized_number(fraction.cast("decimal(30,10)") * 100, 1), lit("%")
    )


def format_period(period: Column) -> Column:
    """``202512`` as ``dezembro de 2025``."""
    month_name = get(lit(MONTH_NAMES), substring(period, 5, 2).try_cast("int") - 1)
    return concat(month_name, lit(" de "), substring(period, 1, 4))


def place_statements(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each place's four-line income statement as display text in the Brazilian format."""
    seq = array_position(lit([line.key for line in INCOME_LINES]), col("linha")).cast(
        "int"
    )
    is_shown = ~col("suppressed")
    formatted_cols = {
        "count_text": format_localized_number(col("n")),
        "mean_text": concat(
            lit(CURRENCY_PREFIX), format_localized_number(col("medio"))
        ),
        "amount_text": format_compact_money(col("massa")),
        "share_text": format_share(col("part")),
    }
    return flatten_documents(
        build_place_documents(load_income_panel(spark, data_dir, warehouse))
    ).select(
        *PANEL_KEY,
        seq.alias("seq"),
        "linha",
        format_period(col("period")).alias("month_text"),
        when(is_shown, element_at(lit([line.unit_text for line in INCOME_LINES]), seq))
        .otherwise("")
        .alias("unit_text"),
        *(
            when(is_shown, text).otherwise(MISSING_VALUE_TEXT).alias(name)
            for name, text in formatted_cols.items()
        ),
    )
