"""Pre-publication checks: input data quality, allocation balances, and reconciliation with official control totals."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    lit,
    regexp_extract,
    substring,
    trim,
    try_divide,
    when,
)

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    locale_cents,
    point_cents,
    parse_unsigned_int,
)
from townledger.execution import materialize, new_run_dir
from townledger.records import payroll, pensions, welfare
from townledger.records.places import (
    flatten_places,
    build_allocation_ledger,
    sum_population,
)
from townledger.storage import new_version, collect_periods, read_current

MAX_DEVIATION_PCT = 1

# The agency's summary sheets start with four header rows, which may look numeric.
FIRST_CONTROL_ROW = 5


class QualityCheck(NamedTuple):
    """An operator that compares a period's count (a number or a Column) with zero, and the message used on failure."""

    compare: Callable
    failure: str


# Checks a period must pass to be published. Unparseable instalments are counted but do not block publication.
QUALITY_CHECKS = {
    "benefit_rows": QualityCheck(operator.gt, "nothing usable in the benefits extract"),
    "instalment_rows": QualityCheck(
        operator.gt, "nothing usable in the welfare extract"
    ),
    "registry_rows": QualityCheck(
        operator.gt, "nothing usable in the registry extract"
    ),
    "job_rows": QualityCheck(operator.gt, "nothing usable in the jobs extract"),
    "population_places": QualityCheck(
        operator.gt, "nothing usable in the population extract"
    ),
    "unreadable_benefits": QualityCheck(operator.eq, "{} unreadable benefit amounts"),
}


def get_failed_checks(counts: Mapping[str, int]) -> list[str]:
    """Return the message of each quality check that ``counts`` fails. Checks with no count provided are skipped."""
    applicable_checks = [
        (check, counts[name])
        for name, check in QUALITY_CHECKS.items()
        if name in counts
    ]
    return [
        check.failure.format(count)
        for check, count in applicable_checks
        if not check.compare(count, 0)
    ]


def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each period's raw inputs pass the quality checks, with the underlying counts.

    All five sources must be present, and every benefit amount must be parseable.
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
    population = spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
        f"{data_dir}/population.parquet"
    )
    registry = spark.read.schema(schemas.HOUSEHOLD_REGISTRY_SCHEMA).parquet(
        f"{data_dir}/household_registry.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    benefit_counts = (
        benefits.withColumn("cents", locale_cents(col("vl_liquido")))
        .groupBy(col("competencia").alias("period"))
        .agg(
            F.count("*").alias("benefit_rows"),
            (F.sum("cents") * CENT).cast(MONEY_TYPE).alias("benefit_amount"),
            count_if(col("cents").isNull()).alias("unreadable_benefits"),
        )
    )
    instalment_counts = instalments.groupBy(col("mes_competencia").alias("period")).agg(
        F.count("*").alias("instalment_rows"),
        count_if(locale_cents(col("valor")).isNull()).alias("unreadable_instalments"),
    )
    job_counts = job_records.groupBy("ano").agg(F.count("*").alias("job_rows"))
    place_counts = (
        sum_population(population, dimension)
        .groupBy("ano")
        .agg(F.count("*").alias("population_places"))
    )
    registry_counts = registry.groupBy(col("competencia").alias("period")).agg(
        F.count("*").alias("registry_rows")
    )

    passed = reduce(
        operator.and_,
        (check.compare(col(name), 0) for name, check in QUALITY_CHECKS.items()),
    )
    return (
        benefit_counts.join(instalment_counts, "period", "full")
        .withColumn("ano", substring("period", 1, 4))
        .join(job_counts, "ano", "left")
        .join(place_counts, "ano", "left")
        .join(registry_counts, "period", "left")
        .drop("ano")
        .fillna(0)
        .withColumn("passed", passed)
    )


def unallocated_ledger(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report each source's rows and amounts not allocated to a place, with the grand totals. Jobs are per year."""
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

    benefit_totals = pensions.sum_by_place(
        pensions.link_labels(pensions.aggregate_by_label(benefits), dimension, aliases)
    )
    payments = welfare.clean_instalments(instalments)
    crosswalk = welfare.link_unmatched_names(
        welfare.link_exact_matches(payments, dimension), dimension, aliases
    )
    job_totals = payroll.build_payroll_by_place(
        payroll.aggregate_jobs(job_records), dimension
    ).withColumnRenamed("ano", "period")
    ledgers = materialize(
        build_allocation_ledger(benefit_totals, "benefits", "qtde", "valor")
        .unionByName(
            build_allocation_ledger(
                welfare.count_families(payments, crosswalk),
                "instalments",
                "n_instalments",
                "valor_comp",
            )
        )
        .unionByName(
            build_allocation_ledger(job_totals, "jobs", "vinculos", "massa_salarial")
        )
    )

    table_path = f"{warehouse or new_run_dir(spark)}/reports/unallocated"
    with new_version(ledgers, table_path, collect_periods(ledgers)) as version_dir:
        ledgers.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, table_path)


def parse_control_totals(control_totals: DataFrame) -> DataFrame:
    """Skip the header rows and parse ``n`` and ``cents``. A row ``is_usable`` if both are non-null and non-zero."""
    n = parse_unsigned_int(col("quantidade"))
    cents = point_cents(col("valor"))
    return control_totals.filter(col("row_no") >= FIRST_CONTROL_ROW).select(
        "sheet_id",
        col("competencia").alias("period"),
        coalesce(regexp_extract(trim("especie"), "^[0-9]*", 0), lit("")).alias(
            "especie"
        ),
        n.alias("n"),
        cents.alias("cents"),
        coalesce((n != 0) & (cents != 0), lit(False)).alias("is_usable"),
    )


def aggregate_official_totals(control_totals: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the agency's control totals per period and optionally ``especie``. Rows with an invalid cell are skipped."""
    return (
        parse_control_totals(control_totals)
        .filter(col("is_usable"))
        .groupBy("period", *group_cols)
        .agg(
            F.sum("n").alias("official_n"),
            (F.sum("cents") * CENT).cast(MONEY_TYPE).alias("official_amount"),
        )
    )


def compare_with_official(
    benefit_ledger: DataFrame, control_totals: DataFrame
) -> DataFrame:
    """Add the official totals, the percentage deviations from them, and a ``status`` to a benefit ledger."""
    official_n = col("official_n")
    official_amount = col("official_amount")
    n_diff = col("total_rows") - official_n
    amount_diff = col("total_amount") - official_amount
    status = (
        when(official_amount == 0, "no_control")
        .when(
            100 * F.abs(amount_diff) > MAX_DEVIATION_PCT * F.abs(official_amount),
            "warn",
        )
        .otherwise("ok")
    )
    return (
        benefit_ledger.join(aggregate_official_totals(control_totals), "period", "left")
        .fillna(0, ["official_n", "official_amount"])
        .withColumns(
            {
                "count_deviation_pct": try_divide(100 * n_diff, official_n),
                "amount_deviation_pct": try_divide(
                    100 * amount_diff, official_amount.cast("double")
                ),
                "status": status,
            }
        )
    )


def format_comparison() -> Column:
    """Format the output of ``compare_with_official`` as the opening lines of a text report."""
    status_message = (
        when(col("status") == "ok", "Benefits agree with the official total.")
        .when(
            col("status") == "warn",
            f"WARNING: benefits are over {MAX_DEVIATION_PCT}% off the official total.",
        )
        .otherwise("WARNING: benefits could not be compared with an official total.")
    )
    official_text = format_string(
        "Official total: %d benefits, R$ %s\nDeviation: %+.4f%% in count, %+.4f%% in amount",
        "official_n",
        "official_amount",
        "count_deviation_pct",
        "amount_deviation_pct",
    )
    ledger_text = format_string(
        "In the records: %d benefits, R$ %s\nUnallocated: %d benefits (%.2f%%), R$ %s",
        "total_rows",
        "total_amount",
        "unallocated_rows",
        "unallocated_pct",
        "unallocated_amount",
    )
    return concat_ws(
        "\n",
        status_message,
        when(col("total_rows") > 0, ledger_text),
        when(col("status").isin("ok", "warn"), official_text),
    )


def reconcile_control_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile allocated plus unallocated benefits with the official total, warning if amounts differ by over 1%."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    control_totals = spark.read.schema(schemas.CONTROL_TOTALS_SCHEMA).parquet(
        f"{data_dir}/control_totals.parquet"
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
    benefit_ledger = build_allocation_ledger(
        linked.withColumn("cod_ibge", col("code_place")), "benefits", "qtde", "valor"
    )
    return compare_with_official(benefit_ledger, control_totals).select(
        "period",
        (col("total_rows") - col("unallocated_rows")).alias("allocated_n"),
        (col("total_amount") - col("unallocated_amount"))
        .cast(MONEY_TYPE)
        .alias("allocated_amount"),
        col("unallocated_rows").alias("unallocated_n"),
        "unallocated_amount",
        "official_n",
        "official_amount",
        "count_deviation_pct",
        "amount_deviation_pct",
        "status",
    )


def reconcile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile benefit records with the official totals per benefit type, to locate discrepancies."""
    benefits = spark.read.schema(schemas.BENEFITS_SCHEMA).parquet(
        f"{data_dir}/benefits.parquet"
    )
    control_totals = spark.read.schema(schemas.CONTROL_TOTALS_SCHEMA).parquet(
        f"{data_dir}/control_totals.parquet"
    )

    benefit_type = coalesce(trim("especie_cod"), lit(""))
    record_totals = benefits.groupBy(
        col("competencia").alias("period"), benefit_type.alias("especie")
    ).agg(
        F.count("*").alias("record_n"),
        (F.sum(locale_cents(col("vl_liquido"))) * CENT)
        .cast(MONEY_TYPE)
        .alias("record_amount"),
    )
    status = (
        when(col("official_n") == 0, "records_only")
        .when(col("record_n") == 0, "official_only")
        .when((col("n_diff") == 0) & (col("amount_diff") == 0), "equal")
        .otherwise("differs")
    )
    return (
        record_totals.join(
            aggregate_official_totals(control_totals, "especie"),
            ["period", "especie"],
            "full",
        )
        .fillna(0)
        .withColumn("n_diff", col("record_n") - col("official_n"))
        .withColumn(
            "amount_diff",
            (col("record_amount") - col("official_amount")).cast(MONEY_TYPE),
        )
        .withColumn("status", status)
    )
