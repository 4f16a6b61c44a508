"""Yearly employment register: cleaning, payroll aggregation by place, and data completeness metrics.

Totals include every job in full; the wage band applies only to means. Records are scanned once and pre-aggregated by
place code, sector and status before any join, so the largest city does not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    lpad,
    struct,
    substring,
    trim,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import CENT, MONEY_TYPE, point_cents, safe_divide
from townledger.domain import (
    NATIONAL_SCOPE,
    LEGAL_FORMS_BY_LEVEL,
    MINIMUM_WAGE,
    UNKNOWN_LEGAL_FORMS,
    WAGE_BAND,
)
from townledger.errors import UnfitInputError
from townledger.execution import materialize, new_run_dir
from townledger.records.places import flatten_places, build_allocation_ledger
from townledger.storage import collect_periods, read_current, replace_periods

# Values the register has used over the years for "employed on 31 December".
ACTIVE_FLAGS = ("1", "SIM", "Sim")

WAGE_SECTORS = ("privado", "publico")
WAGE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# KLL sketch size; this value keeps the quantile rank error below 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192


def clean_jobs(records: DataFrame) -> DataFrame:
    """Zero-pad codes, parse flags and convert pay to cents, without dropping any records.

    ``is_kept`` is true for jobs that were active on 31 December and not abandoned. Abandoned jobs remain
    "active" in the register with no pay, and would inflate the denominators of means and rates.

    ``fallback_cents`` is the annual mean pay, set only when December pay is null or zero. Most queries need
    the mean for those few jobs only, so this column avoids parsing it for every row.
    """
    mean_cents = point_cents(col("remun_med"))
    return records.withColumns(
        {
            "cod_mun6": lpad(trim("municipio"), 6, "0"),
            "nat_jur": lpad(trim("nat_jur"), 4, "0"),
            "is_active": coalesce(trim("ativo").isin(*ACTIVE_FLAGS), lit(False)),
            "december_cents": point_cents(col("remun_dez")),
        }
    ).withColumns(
        {
            "is_kept": col("is_active") & ~trim("abandonado").eqNullSafe("1"),
            "mean_cents": mean_cents,
            "fallback_cents": when(zeroifnull("december_cents") == 0, mean_cents),
        }
    )


def filter_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned jobs that were active on 31 December and not abandoned."""
    jobs = clean_jobs(
        spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
            f"{data_dir}/job_records.parquet"
        )
    )
    return jobs.filter(col("is_kept")).select(
        "ano",
        "cod_mun6",
        "nat_jur",
        (col("december_cents") * CENT).cast(MONEY_TYPE).alias("remun_dez"),
        (col("mean_cents") * CENT).cast(MONEY_TYPE).alias("remun_med"),
    )


def with_sector(jobs: DataFrame) -> DataFrame:
    """Add the employer's sector (``setor``) and government level (``esfera``), derived from its legal form."""
    legal_form = col("nat_jur")
    is_public = legal_form.startswith("1")
    sector = (
        when(legal_form.isin(*UNKNOWN_LEGAL_FORMS), "ignorado")
        .when(is_public, "publico")
        .when(legal_form.isNotNull(), "privado")
    )
    level = when(legal_form.isNull() | ~is_public, "")
    for level_name, legal_forms in LEGAL_FORMS_BY_LEVEL.items():
        level = level.when(legal_form.isin(*legal_forms), level_name)
    return jobs.withColumns({"setor": sector, "esfera": level.otherwise("outros")})


def classify_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employer legal form by sector (private, public or unknown) and, if public, by government level."""
    jobs = clean_jobs(
        spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
            f"{data_dir}/job_records.parquet"
        )
    )
    legal_form_counts = (
        jobs.filter(col("is_kept") & col("nat_jur").isNotNull())
        .groupBy("nat_jur")
        .agg(count("*").alias("n_jobs"))
    )
    return with_sector(legal_form_counts).select("nat_jur", "setor", "esfera", "n_jobs")


def with_wage_band(jobs: DataFrame) -> DataFrame:
    """Add an ``in_band`` flag for whether December pay is within the year's wage band (bounds inclusive)."""
    min_multiple, max_multiple = WAGE_BAND
    in_band = lit(None).cast("boolean")
    for year, min_wage in MINIMUM_WAGE.items():
        in_year_band = col("december_cents").between(
            int(100 * min_multiple * min_wage), int(100 * max_multiple * min_wage)
        )
        in_band = when(col("ano") == year, in_year_band).otherwise(in_band)
    return jobs.withColumn("in_band", in_band)


def validate_minimum_wage(summary: DataFrame) -> None:
    """Raise if any ``ano`` has no known minimum wage, which would silently make that year's means null."""
    if (
        invalid_row := summary.filter(~col("ano").isin(*MINIMUM_WAGE))
        .select("ano")
        .first()
    ):
        raise UnfitInputError(
            f"no minimum wage is known for the year {invalid_row.ano}"
        )


def aggregate_jobs(records: DataFrame) -> DataFrame:
    """Aggregate job counts and pay by year, status, place code, sector and government level in a single pass.

    No rows are filtered out, so payroll and all exclusion reports can be derived from this small aggregate.
    """
    december_cents = col("december_cents")
    fallback_cents = col("fallback_cents")
    in_band = col("in_band")
    jobs = with_wage_band(with_sector(clean_jobs(records)))
    return jobs.groupBy(
        "ano", "is_active", "is_kept", "cod_mun6", "setor", "esfera"
    ).agg(
        count("*").alias("vinculos"),
        (zeroifnull(F.sum(december_cents)) * CENT)
        .cast(MONEY_TYPE)
        .alias("massa_salarial"),
        count_if(in_band).alias("base_media_vinculos"),
        (F.sum(when(in_band, december_cents)) * CENT)
        .cast(MONEY_TYPE)
        .alias("base_media_massa"),
        (zeroifnull(F.sum("mean_cents")) * CENT)
        .cast(MONEY_TYPE)
        .alias("massa_media_anual"),
        count_if(december_cents.isNull()).alias("vinculos_sem_dezembro"),
        (F.sum(fallback_cents) * CENT).cast(MONEY_TYPE).alias("massa_media_gap"),
        count_if(december_cents == 0).alias("n_zero"),
        count_if(fallback_cents > 0).alias("n_recoverable"),
        count_if(december_cents > 0).alias("n_paid"),
        (F.sum(when(december_cents > 0, december_cents)) * CENT)
        .cast(MONEY_TYPE)
        .alias("paid_amount"),
    )


def build_payroll_by_place(job_totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join the ``is_kept`` job totals to places. ``cod_ibge`` is null for an unknown place or a missing legal form."""
    join_condition = (col("cod_mun6") == substring("cod_ibge", 1, 6)) & col(
        "setor"
    ).isNotNull()
    return (
        job_totals.filter(col("is_kept"))
        .join(dimension, join_condition, "left")
        .select(
            "ano",
            "cod_ibge",
            "setor",
            "esfera",
            "vinculos",
            "massa_salarial",
            "base_media_vinculos",
            "base_media_massa",
            "massa_media_anual",
            "vinculos_sem_dezembro",
            "massa_media_gap",
        )
    )


def count_exclusions(job_totals: DataFrame) -> DataFrame:
    """Count the records that each rule excludes or flags, per year."""
    n_jobs = col("vinculos")
    is_kept = col("is_kept")
    is_unclassified = col("setor").isNull() | (col("setor") == "ignorado")
    n_active = F.sum(when(col("is_active"), n_jobs).otherwise(0))
    n_kept = F.sum(when(is_kept, n_jobs).otherwise(0))
    n_no_december = F.sum(
        when(is_kept, col("vinculos_sem_dezembro") + col("n_zero")).otherwise(0)
    )
    n_in_band = F.sum(when(is_kept, col("base_media_vinculos")).otherwise(0))
    return job_totals.groupBy("ano").agg(
        F.sum(n_jobs).alias("n_records"),
        n_active.alias("n_active"),
        (n_active - n_kept).alias("n_abandoned"),
        safe_divide(100 * (n_active - n_kept), n_active).alias("abandoned_pct"),
        n_kept.alias("n_kept"),
        n_no_december.alias("n_no_december"),
        safe_divide(100 * n_no_december, n_kept).alias("no_december_pct"),
        n_in_band.alias("n_in_band"),
        safe_divide(100 * n_in_band, n_kept).alias("in_band_pct"),
        F.sum(when(is_kept & is_unclassified, n_jobs).otherwise(0)).alias(
            "n_unclassified"
        ),
    )


def build_payroll_tables(
    job_totals: DataFrame, dimension: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the payroll table and its exclusion report, validating every year before either can be written."""
    validate_minimum_wage(job_totals)
    payroll = build_payroll_by_place(job_totals, dimension)
    ledger = build_allocation_ledger(
        payroll.withColumnRenamed("ano", "period"), "jobs", "vinculos", "massa_salarial"
    )
    exclusions = count_exclusions(job_totals).join(
        ledger.drop("feed").withColumnRenamed("period", "ano"), "ano", "left"
    )
    return payroll.filter(col("cod_ibge").isNotNull()), exclusions


def payroll_by_sector(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return total and in-band job counts and payroll by year, place, sector and government level."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    job_totals = materialize(aggregate_jobs(records))
    payroll, exclusions = build_payroll_tables(job_totals, dimension)

    warehouse = warehouse or new_run_dir(spark)
    years = collect_periods(job_totals, "ano")
    replace_periods(
        {"yearly/rais": payroll, "yearly/job_exclusions": exclusions},
        warehouse,
        years,
        by="ano",
    )
    return read_current(spark, f"{warehouse}/yearly/rais")


def pivot_wage_lines(
    payroll: DataFrame, by: str = "ano", with_alternatives: bool = False
) -> DataFrame:
    """Pivot payroll to one row per ``by`` and place, with the panel's private and public wage measures.

    Many public employers leave December pay empty, so public jobs fall back to the annual mean; private jobs do not.
    ``with_alternatives`` adds public payroll based on ``december`` pay only and on the ``annual`` mean only.
    """
    is_private = col("setor") == "privado"
    is_public = col("setor") == "publico"
    level = col("esfera")
    n_jobs = col("vinculos")
    december_amount = col("massa_salarial")
    n_in_band = col("base_media_vinculos")
    in_band_amount = col("base_media_massa")
    hybrid_amount = december_amount + zeroifnull("massa_media_gap")
    measures = [
        F.sum(when(is_private, n_jobs).otherwise(0)).alias("salario_privado_n"),
        F.sum(when(is_private, december_amount).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("salario_privado_massa"),
        F.sum(when(is_private, n_in_band)).alias("salario_privado_base_n"),
        F.sum(when(is_private, in_band_amount))
        .cast(MONEY_TYPE)
        .alias("salario_privado_base_massa"),
        F.sum(when(is_public, n_jobs).otherwise(0)).alias("salario_publico_n"),
        F.sum(when(is_public, hybrid_amount).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("salario_publico_massa"),
        F.sum(when(is_public, n_in_band)).alias("salario_publico_base_n"),
        F.sum(when(is_public, in_band_amount))
        .cast(MONEY_TYPE)
        .alias("salario_publico_base_massa"),
        F.sum(when(level == "municipal", n_jobs).otherwise(0)).alias(
            "salario_publico_municipal_n"
        ),
        F.sum(when(level == "municipal", hybrid_amount).otherwise(0))
        .cast(MONEY_TYPE)
        .alias("salario_publico_municipal_massa"),
        F.sum(when(level == "estadual", n_jobs).otherwise(0)).alias(
            "salario_publico_estadual_n"
        ),
        F.sum(when(level == "federal", n_jobs).otherwise(0)).alias(
            "salario_publico_federal_n"
        ),
    ]
    if with_alternatives:
        measures += [
            F.sum(when(is_public, december_amount)).cast(MONEY_TYPE).alias("december"),
            F.sum(when(is_public, col("massa_media_anual")))
            .cast(MONEY_TYPE)
            .alias("annual"),
        ]
    return (
        payroll.filter(col("cod_ibge").isNotNull())
        .groupBy(by, "cod_ibge")
        .agg(*measures)
    )


def hybrid_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return private and public wages by year and place, imputing missing public December pay with the annual mean."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    wages = materialize(
        pivot_wage_lines(build_payroll_by_place(aggregate_jobs(records), dimension))
    )
    validate_minimum_wage(wages)
    return wages


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job records that each rule excludes or flags, from the raw register to the jobs used in the mean."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    funnel = materialize(count_exclusions(aggregate_jobs(records)))
    validate_minimum_wage(funnel)
    return funnel


def payroll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing December pay by year, sector and level, and how often it can be imputed from the annual mean."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    return (
        aggregate_jobs(records)
        .filter(col("is_kept") & col("setor").isNotNull())
        .groupBy("ano", "setor", "esfera")
        .agg(
            F.sum("vinculos").alias("n_jobs"),
            F.sum("vinculos_sem_dezembro").alias("n_null"),
            F.sum("n_zero").alias("n_zero"),
            F.sum("n_recoverable").alias("n_recoverable"),
        )
        .withColumn("null_pct", 100 * col("n_null") / col("n_jobs"))
        .withColumn(
            "missing_pct", 100 * (col("n_null") + col("n_zero")) / col("n_jobs")
        )
    )


def public_payroll_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's reported public payroll with job count times mean pay to detect underreporting."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    wages = pivot_wage_lines(
        build_payroll_by_place(aggregate_jobs(records), dimension),
        with_alternatives=True,
    )
    n_jobs = col("salario_publico_n")
    december_amount = col("december")
    hybrid_amount = col("salario_publico_massa")
    expected_amount = safe_divide(
        n_jobs * col("salario_publico_base_massa").cast("double"),
        col("salario_publico_base_n"),
    )
    shortfall = materialize(
        wages.filter(n_jobs > 0).select(
            "ano",
            "cod_ibge",
            n_jobs.alias("n_jobs"),
            expected_amount.alias("expected_amount"),
            december_amount.alias("december_amount"),
            hybrid_amount.alias("hybrid_amount"),
            safe_divide(december_amount, expected_amount).alias("december_ratio"),
            safe_divide(hybrid_amount, expected_amount).alias("hybrid_ratio"),
        )
    )
    validate_minimum_wage(shortfall)
    return shortfall


def wage_mean_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wage as abandoned, unpaid and out-of-band jobs are successively excluded."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    # Each basis is defined by a status flag, a count column and an amount column of the job aggregate.
    basis_structs = [
        struct(
            lit(basis).alias("basis"),
            when(col(status_col), col(count_col)).alias("n"),
            when(col(status_col), col(amount_col)).alias("amount"),
        )
        for basis, status_col, count_col, amount_col in (
            ("active", "is_active", "vinculos", "massa_salarial"),
            ("kept", "is_kept", "vinculos", "massa_salarial"),
            ("paid", "is_kept", "n_paid", "paid_amount"),
            ("band", "is_kept", "base_media_vinculos", "base_media_massa"),
        )
    ]
    mean_wages = materialize(
        aggregate_jobs(records)
        .filter(col("is_active") & col("setor").isin(*WAGE_SECTORS))
        .join(
            dimension.filter(col("uf").isNotNull()),
            col("cod_mun6") == substring("cod_ibge", 1, 6),
        )
        .select("ano", "uf", "setor", inline(array(*basis_structs)))
        .groupBy("ano", "uf", "setor", "basis")
        .agg(
            zeroifnull(F.sum("n")).alias("n_jobs"),
            zeroifnull(F.sum("amount")).cast(MONEY_TYPE).alias("amount"),
        )
        .withColumn("mean_pay", safe_divide(col("amount"), col("n_jobs")))
    )
    validate_minimum_wage(mean_wages)
    return mean_wages


def approx_wage_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = WAGE_PERCENTILES
) -> DataFrame:
    """Estimate December pay percentiles by state and sector, for comparison with the band-trimmed mean.

    Each paid job is added only to its state's KLL sketch; the state sketches are merged into the national one.
    """
    jobs = clean_jobs(
        spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
            f"{data_dir}/job_records.parquet"
        )
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    sketches = (
        with_sector(jobs)
        .filter(
            col("is_kept")
            & col("setor").isin(*WAGE_SECTORS)
            & (col("december_cents") > 0)
        )
        .join(dimension, col("cod_mun6") == substring("cod_ibge", 1, 6))
        .groupBy("ano", "uf", "setor")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint("december_cents", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .withColumn("area", explode(array_compact(array(lit(NATIONAL_SCOPE), "uf"))))
        .groupBy("ano", "area", "setor")
        .agg(
            F.sum("n").alias("n_jobs"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("percentile"), quantile_cents.alias("cents")
    )
    return sketches.select("ano", "area", "setor", "n_jobs", inline(quantiles)).select(
        "ano",
        "area",
        "setor",
        "percentile",
        "n_jobs",
        (col("cents") * CENT).cast(MONEY_TYPE).alias("pay"),
    )
