"""Jobs over published data. Each reads through a single catalogue, so all its files come from the same releases."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    sort_array,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import MONEY_TYPE
from townledger.domain import INCOME_LINES, PENSION, PUBLIC, SIZE_BANDS, WELFARE
from townledger.errors import UnfitInputError
from townledger.execution import run_concurrently, materialize, new_run_dir
from townledger.filesystem import FileSystem
from townledger.income import monthly
from townledger.income.findings import (
    sort_lines_desc,
    sort_lines_by_amount,
    municipal_payroll_dominates,
    transfers_exceed_private_wages,
)
from townledger.income.panel import PANEL_KEY, has_raw_records, unpivot_panel
from townledger.income.releases import Catalogue, expire
from townledger.income.website import flatten_documents
from townledger.records.reconciliation import compare_with_official, format_comparison
from townledger.storage import new_version


def publish_place_documents(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each place's rounded JSON document, read back from its period's release, with one row per income line.

    Every period in the raw records is republished first.
    """
    warehouse = warehouse or new_run_dir(spark)
    if has_raw_records(spark, data_dir):
        monthly.gold_income_panel(spark, data_dir, warehouse)
    return flatten_documents(Catalogue(spark, warehouse).read("documents"))


def site_headlines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the front page metrics from the published JSON, so that corrections propagate to the headlines."""
    catalogue = monthly.release_missing_periods(spark, data_dir, warehouse)
    index = catalogue.read("index").withColumnRenamed("id", "cod_ibge")
    documents = catalogue.read("documents")

    public_line = col(f"linhas.{PUBLIC.key}")
    if not documents.filter(
        public_line["n"].isNotNull() & public_line["massa_municipal"].isNull()
    ).isEmpty():
        raise UnfitInputError(
            "a published public line has no massa_municipal; publish the documents again"
        )

    places = (
        documents.filter(col("massa_total") != 0)
        .withColumns({line.count: col(f"linhas.{line.key}.n") for line in INCOME_LINES})
        .withColumns(
            {line.amount: col(f"linhas.{line.key}.massa") for line in INCOME_LINES}
        )
        .withColumn(
            "salario_publico_municipal_massa",
            zeroifnull(public_line["massa_municipal"]),
        )
        .withColumn("leader", sort_lines_by_amount()[0]["linha"])
        .join(index, PANEL_KEY)
    )
    is_small = col("porte") == SIZE_BANDS[0][0]
    is_north = col("regiao") == "N"
    top_line = sort_lines_desc(
        {line: count_if(col("leader") == line.key) for line in INCOME_LINES}
    )[0]
    return places.groupBy("period").agg(
        count("*").alias("n_places"),
        count_if(is_small).alias("small_places"),
        count_if(is_small & transfers_exceed_private_wages()).alias(
            "small_transfers_lead"
        ),
        count_if(is_north).alias("north_places"),
        count_if(is_north & municipal_payroll_dominates()).alias("north_payroll_leads"),
        top_line["linha"].alias("top_line"),
        (100 * top_line["value"] / count("*")).alias("top_line_pct"),
    )


def reconcile_layers(
    catalogue: Catalogue, control_totals: DataFrame | None = None
) -> DataFrame:
    """Reconcile each feed's amounts from source records to published documents, and write a report per period.

    Each metric is read from its own layer's table, at the version the release was built from. The source total, minus
    unallocated and excluded amounts, plus imputed pay, should equal the panel amount; any residual is unexplained.
    An unexplained amount or a deviation from the official total adds a warning to the report.
    """
    warehouse = catalogue.warehouse
    periods = catalogue.periods
    control_totals = monthly.load_control_totals(
        catalogue.spark, warehouse, control_totals, periods
    )
    documents, panel, jobs, families, benefit_ledger, welfare_totals, job_exclusions = (
        catalogue.read(name)
        for name in (
            "documents",
            "panel",
            "silver/rais",
            "silver/bolsa_familia",
            "silver/inss_nao_alocado",
            "reports/welfare_totals",
            "reports/job_exclusions",
        )
    )

    line, sector = col("linha"), col("setor")
    feed = (
        when(line == PENSION.key, "benefits")
        .when(line == WELFARE.key, "instalments")
        .otherwise("jobs")
    )
    layers = [
        benefit_ledger,
        welfare_totals.select(benefit_ledger.columns),
        job_exclusions.withColumn("feed", lit("jobs")).select(benefit_ledger.columns),
        jobs.select(
            "period",
            lit("jobs").alias("feed"),
            when(sector == "ignorado", col("massa_salarial")).alias("excluded_amount"),
            when(sector == "publico", col("massa_media_gap")).alias("filled_amount"),
        ),
        families.select(
            "period",
            lit("instalments").alias("feed"),
            (zeroifnull("valor_comp") - col("valor_ref")).alias("excluded_amount"),
        ),
        unpivot_panel(panel).select(
            "period", feed.alias("feed"), col("massa").alias("panel_amount")
        ),
        flatten_documents(documents).select(
            "period", feed.alias("feed"), col("massa").alias("published_amount")
        ),
    ]
    expected = (
        col("total_amount")
        - col("unallocated_amount")
        - col("excluded_amount")
        + col("filled_amount")
    )
    official_cols = [
        "official_n",
        "official_amount",
        "count_deviation_pct",
        "amount_deviation_pct",
        "status",
    ]
    comparison = compare_with_official(benefit_ledger, control_totals).select(
        "period", "feed", *official_cols
    )
    reconciled = materialize(
        reduce(
            lambda acc, layer: acc.unionByName(layer, allowMissingColumns=True), layers
        )
        .groupBy("period", "feed")
        .agg(
            zeroifnull(F.sum("total_rows")).alias("total_rows"),
            zeroifnull(F.sum("total_amount")).cast(MONEY_TYPE).alias("total_amount"),
            zeroifnull(F.sum("unallocated_rows")).alias("unallocated_rows"),
            zeroifnull(F.sum("unallocated_amount"))
            .cast(MONEY_TYPE)
            .alias("unallocated_amount"),
            F.max("unallocated_pct").alias("unallocated_pct"),
            zeroifnull(F.sum("excluded_amount"))
            .cast(MONEY_TYPE)
            .alias("excluded_amount"),
            zeroifnull(F.sum("filled_amount")).cast(MONEY_TYPE).alias("filled_amount"),
            zeroifnull(F.sum("panel_amount")).cast(MONEY_TYPE).alias("panel_amount"),
            zeroifnull(F.sum("published_amount"))
            .cast(MONEY_TYPE)
            .alias("published_amount"),
        )
        .withColumn(
            "unexplained_amount", (expected - col("panel_amount")).cast(MONEY_TYPE)
        )
        .join(comparison, ["period", "feed"], "left")
    )

    feed_summary = format_string(
        "%s: R$ %s in the records, less R$ %s unallocated and R$ %s excluded, plus R$ %s filled in\n"
        "R$ %s in the panel, published as R$ %s after rounding",
        "feed",
        "total_amount",
        "unallocated_amount",
        "excluded_amount",
        "filled_amount",
        "panel_amount",
        "published_amount",
    )
    unexplained = col("unexplained_amount")
    paragraph = concat_ws(
        "\n",
        feed_summary,
        when(
            unexplained != 0,
            format_string("WARNING: R$ %s is unexplained.", unexplained),
        ),
        when(col("feed") == "benefits", format_comparison()),
    )
    report = reconciled.groupBy("period").agg(
        array_join(sort_array(collect_list(paragraph)), "\n\n").alias("value")
    )
    with new_version(report, f"{warehouse}/reports/tie_out", periods) as version_dir:
        report.write.partitionBy("period").text(version_dir)
    return reconciled.drop("status")


def publication_tie_out(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile each source's amounts with the published figures, with a breakdown of every difference.

    Periods that have no release in ``warehouse`` are released first.
    """
    path = f"{data_dir}/control_totals.parquet"
    control_totals = None
    if FileSystem(spark, data_dir).exists(path):
        control_totals = spark.read.schema(schemas.CONTROL_TOTALS_SCHEMA).parquet(path)
    return reconcile_layers(
        monthly.release_missing_periods(spark, data_dir, warehouse), control_totals
    )


def get_release_metrics(catalogue: Catalogue) -> DataFrame:
    """Return, per period and place, one metric from each output of the current release and the first release's total."""
    summary = (
        catalogue.history()
        .groupBy("period")
        .agg(
            F.max("release_no").alias("release_no"),
            count("*").cast("int").alias("n_releases"),
            max_by("ano", "release_no").alias("ano"),
        )
    )
    total = col("massa_total")
    first_release_periods = [
        period
        for period, history in catalogue.releases.items()
        if history[0]["release_no"] == 1
    ]
    return (
        summary.join(
            catalogue.read("panel").select(*PANEL_KEY, total.alias("panel_total")),
            "period",
        )
        .join(
            catalogue.read("documents").select(
                *PANEL_KEY, total.alias("document_total")
            ),
            PANEL_KEY,
            "left",
        )
        .join(
            catalogue.read("index")
            .select("period", "id", "pop")
            .toDF(*PANEL_KEY, "index_pop"),
            PANEL_KEY,
            "left",
        )
        .join(
            catalogue.read("report").select("period", total.alias("report_total")),
            "period",
            "left",
        )
        .join(
            catalogue.read("panel", first_release_periods, release_no=1).select(
                *PANEL_KEY, total.alias("first_total")
            ),
            PANEL_KEY,
            "left",
        )
    )


def _publish_provisional_releases(
    inputs: monthly.Inputs, warehouse: str, periods: Sequence[str]
) -> None:
    """Release ``periods`` using the previous year's jobs and population, writing each year's months concurrently."""
    for year, months in groupby(periods, lambda period: f"{int(period[:4]) - 1:04d}"):
        months = list(months)
        yearly_aggregates = monthly.aggregate_sources(
            inputs, months, year, ["jobs", "population"]
        )
        release_month = partial(
            monthly.run_month,
            inputs,
            warehouse,
            year=year,
            yearly_tallies=yearly_aggregates,
            gate=False,
        )
        run_concurrently(
            inputs.spark, *(partial(release_month, period) for period in months)
        )


def publish_period_releases(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Release every month provisionally, revise the latest, and return the published metrics after each of four runs.

    A year's employment register arrives late, so run 1 uses the previous year's. Run 2 revises the latest month with
    its own year's data and stops after the panel stage. Run 3 completes the revision, and run 4 expires the old release.
    """
    inputs = monthly.Inputs.from_folder(spark, data_dir)
    warehouse = warehouse or new_run_dir(spark)
    if not (periods := inputs.periods()):
        return get_release_metrics(
            monthly.release_periods(inputs, warehouse, [])
        ).select(lit(1).alias("run_no"), "*")

    revise_latest = partial(
        monthly.run_month, inputs, warehouse, periods[-1], periods[-1][:4], gate=False
    )
    runs = [
        partial(_publish_provisional_releases, inputs, warehouse, periods),
        partial(revise_latest, until="panel"),
        revise_latest,
        partial(expire, spark, warehouse, older_than=timedelta()),
    ]
    snapshots = []
    for run_no, run in enumerate(runs, 1):
        run()
        metrics = get_release_metrics(Catalogue(spark, warehouse))
        snapshots.append(materialize(metrics.select(lit(run_no).alias("run_no"), "*")))
    return reduce(DataFrame.union, snapshots)


def diff_release(
    catalogue: Catalogue, period: str, release_no: int | None = None
) -> DataFrame:
    """Return the income lines whose count or amount differs between a release and the previous one.

    Defaults to the current release. A place present in only one of the two has null metrics on the other side.
    """
    after = catalogue.read("panel", [period], release_no)
    before = catalogue.read(
        "panel",
        [period],
        (release_no or catalogue.releases[period][-1]["release_no"]) - 1,
    )
    join_key = [*PANEL_KEY, "linha"]
    old_lines, new_lines = (
        unpivot_panel(panel).select(
            *join_key,
            col("n").alias(f"n_{suffix}"),
            col("massa").alias(f"massa_{suffix}"),
        )
        for suffix, panel in (("before", before), ("after", after))
    )
    is_unchanged = col("n_before").eqNullSafe(col("n_after")) & col(
        "massa_before"
    ).eqNullSafe(col("massa_after"))
    amount_change = (zeroifnull("massa_after") - zeroifnull("massa_before")).cast(
        MONEY_TYPE
    )
    return (
        old_lines.join(new_lines, join_key, "full")
        .filter(~is_unchanged)
        .withColumn("massa_change", amount_change)
    )


def revision_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the published lines that change when the latest month is revised with its own year's employment register.

    The month is first released with the previous year's register, as happens until the new one becomes available.
    """
    inputs = monthly.Inputs.from_folder(spark, data_dir)
    warehouse = warehouse or new_run_dir(spark)
    if not (periods := inputs.periods()):
        metrics_ddl = f"n_before bigint, massa_before {MONEY_TYPE}, n_after bigint, massa_after {MONEY_TYPE}, massa_change {MONEY_TYPE}"
        return spark.createDataFrame(
            [], f"period string, cod_ibge string, linha string, {metrics_ddl}"
        )

    period = periods[-1]
    monthly.release_periods(inputs, warehouse, [period], f"{int(period[:4]) - 1:04d}")
    monthly.refresh_sources(
        inputs, warehouse, period, period[:4], sources=["jobs"], strict=False
    )
    monthly.run_month(inputs, warehouse, period)
    return diff_release(Catalogue(spark, warehouse), period)
