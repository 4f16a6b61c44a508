"""Data profiling for the raw feeds: missing values and formats per field, amount formats, and most frequent values.

Values are aggregated before they are inspected. Each task shuffles one count per distinct value, so a value that
makes up a third of a feed causes no skew, and the expensive regexes run once per distinct value.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    substring,
    trim,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import CENT, MONEY_TYPE, locale_cents
from townledger.domain import NATIONAL_SCOPE
from townledger.execution import (
    materialize_lookup,
    materialize,
    new_run_dir,
    session_setting,
)
from townledger.records.payroll import clean_jobs, with_sector
from townledger.records.places import flatten_places
from townledger.storage import new_version, collect_periods, read_current

FREQUENT_SHARE = Decimal("0.002")

_LARGE_FEEDS = ["jobs", "benefits", "instalments"]

# Spark's hash aggregate tries a small first-level map, which hashes strings byte by byte and soon fills with IDs and amounts.
_TWO_LEVEL_MAP_CONF = "spark.sql.codegen.aggregate.map.twolevel.enabled"


def _count_formats(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Count each field's rows and distinct values by period, ``format`` and the period the value was ``last_seen`` in.

    Raw strings are counted before trimming, so a value with different paddings appears more than once in its period.
    """
    group_keys = [*group_cols, "period", "field"]
    value_window = Window.partitionBy("value", "field", *group_cols).orderBy("period")
    has_history = lag(lit(True), default=False).over(value_window)
    last_seen = lag("period").over(value_window)
    is_duplicate = col("has_history") & col("last_seen").eqNullSafe(col("period"))
    return (
        cells.groupBy(*group_keys, "raw")
        .agg(count("*").alias("n_rows"))
        .withColumn("value", trim("raw"))
        .withColumn(
            "n_padded", when(col("raw") != col("value"), col("n_rows")).otherwise(0)
        )
        .withColumns({"has_history": has_history, "last_seen": last_seen})
        .withColumn(
            "format",
            regexp_replace(regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "A"),
        )
        .groupBy(*group_keys, "format", "last_seen")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_padded").alias("n_padded"),
            count_if(~is_duplicate).alias("n_values"),
            F.max(length("value")).alias("max_length"),
        )
    )


def profile_fields(cells: DataFrame) -> DataFrame:
    """Profile unpivoted rows of ``feed, period, field, raw``, where ``raw`` is one record's raw value for that field.

    Values are trimmed. Nulls and blanks are counted but excluded from the other metrics. A value's format has
    9 for each run of digits and A for each run of letters. A value is new if it is absent from the previous period.
    """
    group_keys = ["feed", "period", "field"]
    n_rows = col("n_rows")
    value_format = col("format")

    # Filtering on the feed prunes the union to one branch, so its cells are aggregated in the scan's codegen stage,
    # without a copy and without the feed name in the key. Catalyst prunes the last branch if there are no other feeds.
    feed = col("feed")
    feed_counts = [
        _count_formats(cells.filter(feed == name)).withColumn("feed", lit(name))
        for name in _LARGE_FEEDS
    ]
    feed_counts.append(
        _count_formats(cells.filter(feed.isNull() | ~feed.isin(_LARGE_FEEDS)), "feed")
    )
    with session_setting(cells.sparkSession, _TWO_LEVEL_MAP_CONF, "false"):
        format_counts = materialize(reduce(DataFrame.unionByName, feed_counts))

    is_populated = value_format != ""
    profile = (
        format_counts.groupBy(*group_keys, "format")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_padded").alias("n_padded"),
            F.sum("n_values").alias("n_values"),
            F.max("max_length").alias("max_length"),
        )
        .groupBy(group_keys)
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(when(value_format.isNull(), n_rows).otherwise(0)).alias("n_null"),
            F.sum(when(value_format == "", n_rows).otherwise(0)).alias("n_blank"),
            F.sum(when(is_populated, col("n_padded")).otherwise(0)).alias("n_padded"),
            F.sum(when(is_populated, col("n_values")).otherwise(0)).alias("n_distinct"),
            F.max(when(is_populated, col("max_length"))).alias("max_length"),
            F.min(when(is_populated, struct(-n_rows, value_format)))["format"].alias(
                "top_format"
            ),
            F.max(when(is_populated, n_rows).otherwise(0)).alias("n_top_format"),
        )
        .withColumn(
            "previous_period",
            lag("period").over(Window.partitionBy("feed", "field").orderBy("period")),
        )
    )

    carried_over = (
        format_counts.filter(is_populated)
        .groupBy(*group_keys, col("last_seen").alias("previous_period"))
        .agg(F.sum("n_values").alias("n_carried_over"))
    )
    n_new = when(
        col("previous_period").isNotNull(),
        col("n_distinct") - zeroifnull("n_carried_over"),
    )
    return (
        profile.join(carried_over, [*group_keys, "previous_period"], "left")
        .withColumn("n_new", n_new)
        .drop("previous_period", "n_carried_over")
    )


def raw_feed_profile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Profile each field of the three large feeds per period: missing values, padding, lengths, formats, new values."""
    job_records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )

    cells = (
        job_records.unpivot("ano", None, "field", "raw")
        .withColumn("feed", lit("jobs"))
        .union(
            benefits.unpivot("competencia", None, "field", "raw").withColumn(
                "feed", lit("benefits")
            )
        )
        .union(
            instalments.unpivot("mes_competencia", None, "field", "raw").withColumn(
                "feed", lit("instalments")
            )
        )
    )
    profile = materialize(profile_fields(cells.withColumnRenamed("ano", "period")))

    table_path = f"{warehouse or new_run_dir(spark)}/reports/feed_profile"
    with new_version(profile, table_path, collect_periods(profile)) as version_dir:
        profile.write.partitionBy("period", "feed").parquet(version_dir)
    return read_current(spark, table_path)


def count_raw_amounts(raw_amounts: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per distinct ``raw_text``, then parse only the distinct values into ``amount``."""
    return (
        raw_amounts.filter(col("raw_text").isNotNull())
        .groupBy(*group_cols, "raw_text")
        .agg(count("*").alias("n_rows"))
        .select(
            *group_cols,
            "raw_text",
            (locale_cents(col("raw_text")) * CENT).cast(MONEY_TYPE).alias("amount"),
            "n_rows",
        )
    )


def count_amounts(raw_amounts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each parseable amount as ``n``, regardless of its raw formatting."""
    # Filtering on the sum stops Catalyst from pushing the parsing down to the raw records.
    n_parseable = F.sum(when(col("amount").isNotNull(), col("n_rows")))
    return (
        count_raw_amounts(raw_amounts, *group_cols)
        .groupBy(*group_cols, "amount")
        .agg(n_parseable.alias("n"))
        .filter(col("n") > 0)
    )


def clean_locale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct amount string in the two payment feeds with its parsed value, or null if unparseable."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )

    raw_amounts = benefits.select(lit("benefits"), "vl_liquido").union(
        instalments.select(lit("instalments"), "valor")
    )
    return count_raw_amounts(raw_amounts.toDF("feed", "raw_text"), "feed")


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that make up at least 0.2% of a feed's payments in a period, such as legal floors and ceilings."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    instalments = spark.read.schema(schemas.INSTALMENTS_SCHEMA).parquet(
        f"{data_dir}/instalments.parquet"
    )

    raw_amounts = (
        benefits.select(lit("benefits"), "competencia", "vl_liquido")
        .union(instalments.select(lit("instalments"), "mes_competencia", "valor"))
        .toDF("feed", "period", "raw_text")
    )
    counts = materialize(count_amounts(raw_amounts, "feed", "period"))
    totals = counts.groupBy("feed", "period").agg(F.sum("n").alias("n_readable"))
    return (
        counts.join(materialize_lookup(totals), ["feed", "period"])
        .filter(col("n") >= col("n_readable") * FREQUENT_SHARE)
        .select("feed", "period", "amount", "n_readable", col("n").alias("n_estimate"))
    )


def modal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modal benefit amount, which confirms the minimum wage, and each region's modal public legal form."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    job_records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    amount_counts = count_amounts(
        benefits.select("competencia", "vl_liquido").toDF("period", "raw_text"),
        "period",
    )
    legal_form_counts = (
        with_sector(clean_jobs(job_records))
        .filter(col("is_kept") & (col("setor") == "publico"))
        .groupBy("ano", "cod_mun6", "nat_jur")
        .count()
        .join(
            dimension.filter(col("regiao").isNotNull()),
            col("cod_mun6") == substring("cod_ibge", 1, 6),
        )
        .groupBy(col("ano").alias("period"), col("regiao").alias("area"), "nat_jur")
        .agg(F.sum("count").alias("n"))
    )
    counts = amount_counts.withColumns(
        {"measure": lit("benefit_amount"), "area": lit(NATIONAL_SCOPE)}
    ).unionByName(
        legal_form_counts.withColumn("measure", lit("public_legal_form")),
        allowMissingColumns=True,
    )

    # Break ties by the lowest amount or code.
    value = coalesce(col("amount").cast("string"), "nat_jur")
    return counts.groupBy("measure", "period", "area").agg(
        min_by(value, struct(-col("n"), "amount", "nat_jur")).alias("modal_value"),
        F.max("n").alias("n_rows"),
        (F.max("n") / F.sum("n")).alias("part"),
    )
