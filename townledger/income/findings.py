"""Analyses of each place's dominant income line: its distribution, change over time and sensitivity to the method.

Every job reads the panel, using each period's release in ``warehouse`` or else building it from ``data_dir``.
A line without records is treated as 0 in comparisons, and a place whose total is 0 has no dominant line.
"""

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from townledger.columns import MONEY_TYPE, safe_divide
from townledger.domain import (
    COMPOSITION_ORDER,
    INCOME_LINES,
    PENSION,
    PRIVATE,
    PUBLIC,
    WELFARE,
    IncomeLine,
)
from townledger.execution import materialize, new_run_dir
from townledger.income.panel import (
    PANEL_KEY,
    explode_scopes,
    load_income_panel,
    unpivot_panel,
)
from townledger.income.releases import Catalogue
from townledger.storage import new_version, collect_periods, read_current

SHARE_COLUMNS = [line.share for line in INCOME_LINES]

_EVEN_SHARE = 1 / len(COMPOSITION_ORDER)
_SECTOR_DEGREES = 360 / len(COMPOSITION_ORDER)


def sort_lines_desc(values: Mapping[IncomeLine, Column]) -> Column:
    """Return an array of ``value, precedence, linha`` structs by descending value; ties keep the order of ``values``."""
    entries = [
        struct(
            value.alias("value"),
            lit(-index).alias("precedence"),
            lit(line.key).alias("linha"),
        )
        for index, (line, value) in enumerate(values.items())
    ]
    return sort_array(array(*entries), asc=False)


def measure_or_zero(line: IncomeLine, measure: str) -> Column:
    """Return a line's amount or share column, defaulting to 0 if the line has no records or the value is null."""
    return zeroifnull(when(col(line.count) > 0, col(measure)))


def sort_lines_by_amount() -> Column:
    """Sort a place's lines by descending amount, breaking ties by ``INCOME_LINES`` order."""
    return sort_lines_desc(
        {line: measure_or_zero(line, line.amount) for line in INCOME_LINES}
    )


def sort_lines_by_share() -> Column:
    """Sort a place's lines by descending share, breaking ties by ``COMPOSITION_ORDER``."""
    return sort_lines_desc(
        {line: measure_or_zero(line, line.share) for line in COMPOSITION_ORDER}
    )


def get_dominant_lines(panel: DataFrame) -> DataFrame:
    """Return the state, region, top line by amount, runner-up and margin for each place with non-zero income."""
    sorted_lines = col("lines")
    return (
        panel.filter(col("massa_total") != 0)
        .withColumn("lines", sort_lines_by_amount())
        .select(
            *PANEL_KEY,
            "uf",
            "regiao",
            sorted_lines[0]["linha"].alias("linha"),
            sorted_lines[0]["value"].alias("massa"),
            sorted_lines[1]["linha"].alias("runner_up"),
            (sorted_lines[0]["value"] - sorted_lines[1]["value"])
            .cast(MONEY_TYPE)
            .alias("margin"),
        )
    )


def dominant_line(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each place's top line by amount and its margin over the runner-up."""
    return get_dominant_lines(load_income_panel(spark, data_dir, warehouse)).drop(
        "uf", "regiao"
    )


def rank_lines_in_place(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank each place's four lines by descending share."""
    return (
        load_income_panel(spark, data_dir, warehouse)
        .select(*PANEL_KEY, posexplode(sort_lines_by_share()).alias("position", "line"))
        .select(
            *PANEL_KEY,
            "line.linha",
            col("line.value").alias("part"),
            (col("position") + 1).alias("rank_no"),
        )
    )


def composition_features(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each place's polar coordinates on a circle with one sector per line.

    The dominant line determines the sector. ``strength`` is the radius: 0 for an even split and 1 for a single
    source. ``lean`` is the position within the sector, from 0 on the previous line's side to 1 on the next line's.
    """
    shares, sector = col("shares"), col("sector")
    prev_share, next_share = (
        shares[pmod(sector + offset, lit(len(COMPOSITION_ORDER)))] for offset in (-1, 1)
    )
    lean = coalesce(safe_divide(next_share, prev_share + next_share), lit(0.5))
    strength = (array_max(shares) - _EVEN_SHARE) / (1 - _EVEN_SHARE)
    return (
        load_income_panel(spark, data_dir, warehouse)
        .filter(col("massa_total") > 0)
        .withColumn(
            "shares",
            array(*(measure_or_zero(line, line.share) for line in COMPOSITION_ORDER)),
        )
        .withColumn("sector", array_position(shares, array_max(shares)).cast("int") - 1)
        .select(
            *PANEL_KEY,
            lit([line.key for line in COMPOSITION_ORDER])[sector].alias("linha"),
            least(greatest(strength, lit(0.0)), lit(1.0)).alias("strength"),
            lean.alias("lean"),
            (_SECTOR_DEGREES * sector + _SECTOR_DEGREES * lean).alias("angle"),
        )
    )


def transfers_exceed_private_wages() -> Column:
    """Return a predicate that is true where pensions plus welfare exceed private wages."""
    return measure_or_zero(PENSION, PENSION.amount) + measure_or_zero(
        WELFARE, WELFARE.amount
    ) > measure_or_zero(PRIVATE, PRIVATE.amount)


def municipal_payroll_dominates() -> Column:
    """Return a predicate that is true where the municipal payroll alone exceeds every non-public line."""
    other_amounts = [
        measure_or_zero(line, line.amount) for line in INCOME_LINES if line != PUBLIC
    ]
    return col("salario_publico_municipal_massa") > greatest(*other_amounts)


def transfers_exceed_wages(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the places where pensions plus welfare exceed private wages, by period and size band."""
    return (
        load_income_panel(spark, data_dir, warehouse, with_population=True)
        .filter((col("massa_total") != 0) & col("porte").isNotNull())
        .groupBy("period", "porte")
        .agg(
            count("*").alias("n_places"),
            count_if(transfers_exceed_private_wages()).alias("n_transfers_lead"),
        )
        .withColumn("pct", 100 * col("n_transfers_lead") / col("n_places"))
    )


def local_payroll_leads(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the places where the municipal payroll is the largest single income source, by period and region."""
    return (
        load_income_panel(spark, data_dir, warehouse)
        .filter((col("massa_total") != 0) & col("regiao").isNotNull())
        .groupBy("period", "regiao")
        .agg(
            count("*").alias("n_places"),
            count_if(municipal_payroll_dominates()).alias("n_payroll_leads"),
        )
        .withColumn("pct", 100 * col("n_payroll_leads") / col("n_places"))
    )


def dominance_distribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the places each line dominates at national, regional and state level, including zero counts."""
    area_key = ["period", "escopo", "area"]
    lines_by_place_count = sort_lines_desc(
        {line: count_if(col("linha") == line.key) for line in INCOME_LINES}
    )
    return (
        explode_scopes(
            get_dominant_lines(load_income_panel(spark, data_dir, warehouse))
        )
        .groupBy(area_key)
        .agg(count("*").alias("all_places"), lines_by_place_count.alias("lines"))
        .select(*area_key, "all_places", posexplode("lines").alias("position", "line"))
        .select(
            *area_key,
            "line.linha",
            col("line.value").alias("n_places"),
            (100 * col("line.value") / col("all_places")).alias("pct"),
            (col("position") + 1).alias("rank_no"),
        )
    )


def method_sensitivity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare public payroll totals and dominant lines across the December-only, annual-mean and hybrid methods."""
    panel = load_income_panel(spark, data_dir, warehouse, with_alternatives=True)

    public_amounts = {
        "december": zeroifnull("december"),
        "annual": zeroifnull("annual"),
        "hybrid": col(PUBLIC.amount),
    }
    dominant_by_method = {}
    for method, public_amount in public_amounts.items():
        amounts = {
            line: (
                public_amount if line == PUBLIC else measure_or_zero(line, line.amount)
            )
            for line in INCOME_LINES
        }
        has_income = col("massa_total") - col(PUBLIC.amount) + public_amount != 0
        dominant_by_method[method] = when(
            has_income, sort_lines_desc(amounts)[0]["linha"]
        ).otherwise("none")
    comparisons = [
        struct(
            lit(from_method).alias("from_method"),
            lit(to_method).alias("to_method"),
            dominant_by_method[from_method].alias("from_line"),
            dominant_by_method[to_method].alias("to_line"),
            public_amounts[from_method].alias("from_amount"),
            public_amounts[to_method].alias("to_amount"),
        )
        for from_method, to_method in (
            ("december", "annual"),
            ("annual", "hybrid"),
            ("december", "hybrid"),
        )
    ]
    return (
        panel.select("period", inline(array(*comparisons)))
        .groupBy("period", "from_method", "to_method", "from_line", "to_line")
        .agg(
            count("*").alias("n_places"),
            F.sum("from_amount").cast(MONEY_TYPE).alias("from_amount"),
            F.sum("to_amount").cast(MONEY_TYPE).alias("to_amount"),
        )
    )


def period_comparison(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each month's stored panel with the previous one, writing a working copy if any month is unreleased.

    If a line is absent in either month, its change is null rather than a difference from zero.
    """
    warehouse = warehouse or new_run_dir(spark)
    panel = materialize(load_income_panel(spark, data_dir, warehouse))
    table_path = f"{warehouse}/gold/working_panel"
    if not set(periods := collect_periods(panel)) <= set(
        Catalogue(spark, warehouse).periods
    ):
        with new_version(panel, table_path, periods) as version_dir:
            panel.write.partitionBy("period").parquet(version_dir)
        panel = read_current(spark, table_path, periods)

    dominant_line_key = when(
        col("massa_total") != 0, sort_lines_by_amount()[0]["linha"]
    )
    period_window = Window.partitionBy("cod_ibge", "linha").orderBy("period")
    with_previous = (
        unpivot_panel(panel.withColumn("leader", dominant_line_key), "leader")
        .withColumn(
            "was", lag(struct("period", "n", "massa", "leader")).over(period_window)
        )
        .filter(col("was").isNotNull())
    )

    is_present = col("n") > 0
    was_present = col("was.n") > 0
    in_both = is_present & was_present
    status = (
        when(in_both, "both")
        .when(is_present, "appeared")
        .when(was_present, "vanished")
        .otherwise("neither")
    )
    amount_change = when(in_both, col("massa") - col("was.massa"))
    return with_previous.select(
        *PANEL_KEY,
        "linha",
        col("was.period").alias("previous_period"),
        status.alias("status"),
        when(in_both, col("n") - col("was.n")).alias("n_change"),
        amount_change.cast(MONEY_TYPE).alias("massa_change"),
        safe_divide(100 * amount_change, col("was.massa")).alias("massa_change_pct"),
        (col("leader") != col("was.leader")).alias("dominant_changed"),
    )


def composition_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    n_profiles: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster places into ``n_profiles`` income profiles using k-means on their four shares.

    Profiles are numbered in ascending centroid order, and the centroids are persisted with their cluster sizes.
    Fewer profiles are produced if there are fewer distinct points than ``n_profiles``.
    """
    panel = load_income_panel(spark, data_dir, warehouse)
    places = materialize(
        panel.filter(col("massa_total") > 0).select(*PANEL_KEY, *SHARE_COLUMNS)
    )

    fitted_centroids = []
    if not places.isEmpty():
        features = VectorAssembler(
            inputCols=SHARE_COLUMNS, outputCol="features"
        ).transform(places)
        fitted_centroids = (
            KMeans(k=n_profiles, seed=seed, tol=1e-3).fit(features).clusterCenters()
        )
    centroids = lit(sorted(centroid.tolist() for centroid in fitted_centroids)).cast(
        "array<array<double>>"
    )

    def distance_to_centroid(centroid: Column, profile_id: Column) -> Column:
        squared_distance = sum(
            (col(name) - centroid[axis]) ** 2 for axis, name in enumerate(SHARE_COLUMNS)
        )
        return struct(
            sqrt(squared_distance).alias("distance"), profile_id.alias("profile")
        )

    assignments = places.withColumn(
        "nearest", array_min(transform(centroids, distance_to_centroid))
    ).select(*PANEL_KEY, *SHARE_COLUMNS, "nearest.profile", "nearest.distance")
    cluster_summary = (
        assignments.groupBy("profile")
        .agg(count("*").alias("n_places"))
        .withColumns(
            {
                name: centroids[col("profile")][axis]
                for axis, name in enumerate(SHARE_COLUMNS)
            }
        )
    )
    with new_version(
        cluster_summary, f"{warehouse or new_run_dir(spark)}/models/profile_centres"
    ) as version_dir:
        cluster_summary.write.parquet(version_dir)
    return assignments
