"""Incrementally sync each feed's bronze table with the current landed files, and build the derived tables.

Each parsed file writes a marker row to its feed's table, committed atomically with its records. Diffing the markers
against the landing log determines which files to parse and which to remove, so all state lives in the warehouse and
the next run resumes an interrupted one. Metrics are collected during the write, so bad data can be rejected before
the commit.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    nullif,
    posexplode,
    rank,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring,
    trim,
    when,
    zeroifnull,
)

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    ANCHORED_PERIOD_PATTERN,
    locale_cents,
    point_cents,
)
from townledger.errors import UnfitInputError
from townledger.execution import (
    run_concurrently,
    materialize_lookup,
    materialize,
    new_run_dir,
)
from townledger.filesystem import FileSystem, scratch_folder
from townledger.income import monthly
from townledger.income.panel import unpivot_panel
from townledger.records.reconciliation import get_failed_checks
from townledger.sources import landing, place_lists, workbooks
from townledger.sources.feeds import (
    ACCEPTED,
    PARSED,
    QUARANTINED,
    READERS,
    UNUSABLE,
    read_positional_csv,
)
from townledger.storage import (
    read_latest_commit,
    new_version,
    collect_periods,
    read_current,
    get_segments,
    list_committed_periods,
)

# Readers for the five record feeds and the two official reference feeds.
FEEDS = {
    **READERS,
    "places": place_lists.listed_places,
    "control": workbooks.workbook_rows,
}

YEARLY_FEEDS = ("jobs", "population")
ZIPPED_CSV_FEEDS = ("benefits", "instalments")

# Feeds with monetary amounts, mapped to (record fields, amount field, amount parser).
MONEY_FEEDS = {
    "benefits": (schemas.BENEFIT_FIELDS, "vl_liquido", locale_cents),
    "instalments": (schemas.INSTALMENT_FIELDS, "valor", locale_cents),
    "jobs": (schemas.JOB_FIELDS, "remun_dez", point_cents),
}

# Name of the count that the quality gate checks for each record feed.
QUALITY_GATE_COUNTS = {
    "benefits": "benefit_rows",
    "instalments": "instalment_rows",
    "jobs": "job_rows",
    "registry": "registry_rows",
    "population": "population_places",
}

# A period with this many segments is compacted into one the next time a file is added to it.
MAX_SEGMENTS = 16

_log = logging.getLogger(__name__)


def read_extracted_csv(copies: DataFrame, feed: str) -> DataFrame:
    """Read manually extracted landed files with Spark's native CSV reader, which provides no line numbers."""
    reader_options = READERS[feed].keywords
    paths = [row.path for row in copies.select("path").collect()]
    is_well_formed = col("malformed_line").isNull()
    return (
        read_positional_csv(copies.sparkSession, paths, **reader_options)
        .select(
            regexp_extract("_metadata.file_name", "^-?[0-9]+", 0)
            .cast("bigint")
            .alias("file_id"),
            when(is_well_formed, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
            when(~is_well_formed, "field_count").alias("problem"),
            col("malformed_line").alias("detail"),
            *(
                when(is_well_formed, nullif(trim(field), lit(""))).alias(field)
                for field in reader_options["fields"]
            ),
        )
        .join(materialize_lookup(copies.select("file_id", "period")), "file_id")
    )


def _build_write_metrics(feed: str, partition_col: str) -> list[Column]:
    """Build the aggregates observed during a write: counts of new rows, and the partitions with accepted records."""
    is_record = col("outcome") == ACCEPTED
    is_new = col("is_new")
    is_new_record = col("is_new") & is_record
    metrics = {
        "files": count_if(is_new & (col("outcome") == PARSED)),
        "records": count_if(is_new_record),
        **{
            outcome: count_if(is_new & (col("outcome") == outcome))
            for outcome in (QUARANTINED, UNUSABLE)
        },
        "problems": sort_array(
            collect_set(when(is_new & (col("outcome") == UNUSABLE), col("problem")))
        ),
        "filled": sort_array(collect_set(when(is_record, col(partition_col)))),
    }
    if feed in ZIPPED_CSV_FEEDS:
        metrics["cents"] = zeroifnull(F.sum(when(is_new_record, col("cents"))))
        metrics["unreadable"] = count_if(is_new_record & col("cents").isNull())
    if date_col := {"instalments": "mes_competencia", "population": "ano"}.get(feed):
        metrics["misdated"] = count_if(
            is_new_record & ~col(date_col).eqNullSafe(col(partition_col))
        )
    return [metric.alias(name) for name, metric in metrics.items()]


def _get_gate_violations(
    feed: str, metrics: dict, affected_periods: Sequence[str]
) -> list[str]:
    """Return the quality gate checks that fail for a write's metrics."""
    counts = (
        {
            QUALITY_GATE_COUNTS[feed]: int(
                set(affected_periods) <= set(metrics["filled"])
            )
        }
        if feed in QUALITY_GATE_COUNTS
        else {}
    )
    return get_failed_checks(
        counts
        | ({"unreadable_benefits": metrics["unreadable"]} if feed == "benefits" else {})
    )


def _get_appendable_periods(
    spark: SparkSession, table: str, commit: dict, periods: Collection[str]
) -> set[str]:
    """Return the ``periods`` that already have accepted records and fewer than ``MAX_SEGMENTS`` segments."""
    fs = FileSystem(spark, table)
    return {
        period
        for period in periods
        if (first_segment := commit["folders"].get(period))
        and len(get_segments(commit, period)) < MAX_SEGMENTS
        and fs.exists(f"{table}/{first_segment}/outcome={ACCEPTED}")
    }


def update_records(
    copies: DataFrame,
    feed: str,
    warehouse: str,
    accept_unpacked: bool = False,
    strict: bool = False,
) -> dict:
    """Sync ``bronze/<feed>`` to exactly the rows of the feed's ``copies`` and return the write metrics.

    Only new files are parsed, and only periods with added or removed files are written. A period with only additions
    is appended to, so the cost of a late-arriving file scales with the file rather than the whole partition. Yearly
    feeds are partitioned by delivery year. Place lists are never removed, so the previous list stays in effect if its
    replacement is invalid. With ``accept_unpacked``, a ``.csv`` is accepted in place of an archive.

    The metrics cover new ``files`` and ``records``, ``quarantined`` and ``unusable`` counts, the ``problems`` found,
    and, where applicable, ``cents``, ``unreadable`` amounts and ``misdated`` records. They are also saved in the
    commit note. With ``strict``, nothing is committed if a period would be left without records or a new benefit
    amount cannot be parsed.
    """
    spark = copies.sparkSession
    table = f"{warehouse}/bronze/{feed}"
    partition_col = "year" if feed in YEARLY_FEEDS else "period"
    year = substring("period", 1, 4)

    base_commit = read_latest_commit(spark, table)
    current_files = copies.filter(col("feed") == feed).withColumn(
        "period", col("competencia")
    )
    bronze_rows = read_current(
        spark, table, empty_schema="file_id bigint, period string, outcome string"
    )
    parsed_files = bronze_rows.filter(col("outcome") == PARSED).select(
        "file_id", "period", lit(True).alias("is_parsed")
    )
    changes = materialize(
        current_files.join(parsed_files, ["file_id", "period"], "full")
        .filter(
            col("is_parsed").isNull() | (col("path").isNull() & lit(feed != "places"))
        )
        .withColumn("year", year)
    )
    if not (affected_periods := collect_periods(changes, partition_col)):
        return {}
    new_files = changes.filter(col("is_parsed").isNull())
    stale_files = changes.filter(col("is_parsed"))
    if append_periods := _get_appendable_periods(
        spark, table, base_commit, affected_periods
    ):
        append_periods -= set(collect_periods(stale_files, partition_col))

    with scratch_folder(spark) as scratch:
        is_unpacked = lower("file_name").endswith(".csv") & lit(
            accept_unpacked and feed in ZIPPED_CSV_FEEDS
        )
        records = FEEDS[feed](new_files.filter(~is_unpacked), f"{scratch}/blocks")
        if not new_files.filter(is_unpacked).isEmpty():
            records = records.unionByName(
                read_extracted_csv(new_files.filter(is_unpacked), feed),
                allowMissingColumns=True,
            )
        markers = new_files.select("file_id", "period", lit(PARSED).alias("outcome"))
        new_rows = records.unionByName(markers, allowMissingColumns=True).withColumn(
            "year", year
        )

        existing_rows = read_current(
            spark,
            table,
            sorted(set(affected_periods) - append_periods),
            empty_schema=new_rows.schema,
        )
        retained_rows = existing_rows.join(
            materialize_lookup(stale_files.select("file_id")), "file_id", "left_anti"
        )
        if feed in ZIPPED_CSV_FEEDS:
            _, amount_col, parse_cents = MONEY_FEEDS[feed]
            new_rows = new_rows.withColumn("cents", parse_cents(col(amount_col)))
        merged_rows = retained_rows.unionByName(
            new_rows.withColumn("is_new", lit(True)), allowMissingColumns=True
        )

        observation, metrics = Observation(), {}
        rows = merged_rows.observe(
            observation, *_build_write_metrics(feed, partition_col)
        ).drop("is_new", "cents")
        with new_version(
            rows,
            table,
            affected_periods,
            since=base_commit,
            note=metrics,
            extend=append_periods,
        ) as version_dir:
            rows.write.partitionBy(partition_col, "outcome").parquet(version_dir)
            metrics |= observation.get
            metrics["filled"] = sorted(append_periods.union(metrics["filled"]))
            if strict and (
                violations := _get_gate_violations(feed, metrics, affected_periods)
            ):
                raise UnfitInputError(
                    f"{feed} of {', '.join(affected_periods)} are refused: {'; '.join(violations)}"
                )
    return metrics


def write_rejection_report(spark: SparkSession, warehouse: str, feed: str) -> None:
    """Write a report of the feed's truncated or unusable deliveries to ``reports/rejected_<feed>``."""
    log = landing.read_delivery_log(spark, warehouse).filter(col("feed") == feed)
    table = f"{warehouse}/bronze/{feed}"
    schema = "file_id bigint, outcome string, problem string"
    unusable = read_current(spark, table, empty_schema=schema).filter(
        col("outcome") == UNUSABLE
    )
    rejection_reason = when(col("outcome") == "incomplete", "cut_off").otherwise(
        col("problem")
    )
    rejected = (
        log.join(unusable.select("file_id", "problem"), "file_id", "left")
        .select("period", "file_id", "file_name", rejection_reason.alias("problem"))
        .dropna(subset="problem")
    )
    with new_version(
        rejected, f"{warehouse}/reports/rejected_{feed}", collect_periods(log)
    ) as version_dir:
        rejected.write.partitionBy("period").parquet(version_dir)


def ingest_place_lists(deliveries: DataFrame, warehouse: str) -> DataFrame:
    """Ingest place lists, report the rejected ones, and return the effective dimension for each period."""
    update_records(
        landing.get_current_copies(
            landing.land_deliveries(deliveries, warehouse), warehouse
        ),
        "places",
        warehouse,
    )
    write_rejection_report(deliveries.sparkSession, warehouse, "places")
    return place_lists.update_dimensions(deliveries.sparkSession, warehouse)


def ingest_control_workbooks(deliveries: DataFrame, warehouse: str) -> DataFrame:
    """Ingest official control workbooks, report the rejected ones, and return the totals of each current workbook."""
    copies = landing.get_current_copies(
        landing.land_deliveries(deliveries, warehouse), warehouse
    )
    update_records(copies, "control", warehouse)
    write_rejection_report(deliveries.sparkSession, warehouse, "control")
    return workbooks.summarize_workbooks(copies, warehouse)


def ingest_downloads(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    period: str | None = None,
    feeds: Collection[str] = tuple(FEEDS),
    force: bool = False,
    strict: bool = False,
) -> dict[str, dict]:
    """Land the files under ``<inbox>/<feed>/<period>/``, update the tables of ``feeds``, and return metrics per feed.

    With ``period``, only that month's files, that year's yearly files and place lists up to that month are ingested.
    A yearly file downloaded for several months is deduplicated to its latest copy. See ``update_records`` for the
    metrics and ``strict``.
    """
    month = col("competencia")
    reporting_period = when(
        col("feed").isin(*YEARLY_FEEDS), substring(month, 1, 4)
    ).otherwise(month)
    deliveries = landing.list_deliveries(spark, inbox)
    if period:
        is_eligible_place_list = (col("feed") == "places") & (month <= period)
        deliveries = deliveries.filter(
            reporting_period.isin(period, period[:4]) | is_eligible_place_list
        )
    if invalid_delivery := deliveries.filter(
        ~col("feed").isin(*FEEDS) | ~month.rlike(ANCHORED_PERIOD_PATTERN)
    ).first():
        raise UnfitInputError(
            f"{invalid_delivery.feed}/{invalid_delivery.competencia}/{invalid_delivery.file_name} is not under <feed>/<YYYYMM>/;"
            f" the feeds are {', '.join(FEEDS)}"
        )

    copies = materialize(
        landing.get_current_copies(
            landing.land_deliveries(deliveries, warehouse, force), warehouse
        )
        .withColumn(
            "age",
            rank().over(
                Window.partitionBy("feed", "file_name", reporting_period).orderBy(
                    month.desc()
                )
            ),
        )
        .filter(col("age") == 1)
    )
    update_feed = partial(
        update_records, copies, warehouse=warehouse, accept_unpacked=True, strict=strict
    )
    metrics_by_feed = dict(
        zip(
            feeds,
            run_concurrently(spark, *(partial(update_feed, feed) for feed in feeds)),
        )
    )
    if "places" in feeds and list_committed_periods(
        spark, f"{warehouse}/bronze/places"
    ):
        place_lists.update_dimensions(spark, warehouse)

    for feed, metrics in metrics_by_feed.items():
        _log.info(
            "%s: %d new files, %d records",
            feed,
            metrics.get("files", 0),
            metrics.get("records", 0),
        )
        reasons = {
            QUARANTINED: "field_count",
            UNUSABLE: ", ".join(metrics.get("problems", [])),
            "unreadable": "amounts",
            "misdated": (
                "left out"
                if feed == "population"
                else "counted in their delivery's month"
            ),
        }
        for name, reason in reasons.items():
            if metrics.get(name):
                _log.warning("%s: %d %s (%s)", feed, metrics[name], name, reason)
    return metrics_by_feed


def _select_latest_records(
    records: DataFrame, log: DataFrame, key_cols: list[str], *tiebreakers: str
) -> DataFrame:
    """Return each key's records from the latest file containing it, or only the last of them by ``tiebreakers``."""
    latest = (
        records.select(*key_cols, "file_id", *tiebreakers)
        .distinct()
        .join(log.select("file_id", "landed_at"), "file_id")
        .groupBy(key_cols)
        .agg(F.max(struct("landed_at", "file_id", *tiebreakers)).alias("latest"))
    )
    return records.join(
        latest.select(*key_cols, "latest.*"),
        [*key_cols, "file_id", *tiebreakers],
        "left_semi",
    )


def read_ingested_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Return the accepted records of each ingested feed, keyed by raw table name.

    Each record's date is set from its delivery, which is also the partition key, so date filters prune partitions.
    Population records for another year, counted as misdated during ingestion, are dropped. Payments and jobs are
    unioned across files, while population and registry records come from the latest file containing each place.
    """
    log = landing.read_delivery_log(spark, warehouse)
    tables = {}
    for feed, table_name, date_col, partition_col in (
        ("benefits", "benefits", "competencia", "period"),
        ("instalments", "instalments", "mes_competencia", "period"),
        ("registry", "household_registry", "competencia", "period"),
        ("jobs", "job_records", "ano", "year"),
        ("population", "population", "ano", "year"),
    ):
        if list_committed_periods(spark, f"{warehouse}/bronze/{feed}"):
            records = read_current(spark, f"{warehouse}/bronze/{feed}").filter(
                col("outcome") == ACCEPTED
            )
            if feed == "population":
                records = _select_latest_records(
                    records.filter(col("ano") == col("year")), log, ["year", "cod_mun"]
                )
            elif feed == "registry":
                records = _select_latest_records(
                    records, log, ["period", "codigo_ibge"], "line_no"
                )
            tables[table_name] = records.withColumn(date_col, col(partition_col))
    return tables


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    run_dates: Sequence[str] = ("2025-12-10", "2026-01-15"),
) -> DataFrame:
    """Ingest the deliveries in incremental runs and return the warehouse's file and record counts after each.

    The run for each of ``run_dates`` ingests what landed before that date. A final forced run ingests the rest.
    """
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    warehouse = warehouse or new_run_dir(spark)
    cutoffs = lit(list(run_dates)).cast("array<timestamp_ntz>")
    delivery_run_no = (
        size(F.filter(cutoffs, lambda cutoff: cutoff <= col("landed_at"))) + 1
    )

    summaries = []
    for run_no in range(1, len(run_dates) + 2):
        in_run = delivery_run_no == run_no
        log = landing.land_deliveries(
            deliveries.filter(in_run), warehouse, force=run_no > len(run_dates)
        )
        copies = landing.get_current_copies(log, warehouse)
        run_concurrently(
            spark,
            *(partial(update_records, copies, feed, warehouse) for feed in READERS),
        )

        records = [
            read_current(
                spark,
                f"{warehouse}/bronze/{feed}",
                empty_schema="period string, outcome string",
            )
            .filter(col("outcome") == ACCEPTED)
            .select(lit(feed).alias("feed"), "period")
            for feed in READERS
        ]
        record_counts = (
            reduce(DataFrame.union, records)
            .groupBy("feed", "period")
            .agg(count("*").alias("n_records"))
        )
        log_counts = log.groupBy("feed", "period").agg(
            *(
                count_if(in_run & (col("outcome") == outcome)).alias(f"n_{outcome}")
                for outcome in ("stored", "replaced", "skipped", "incomplete")
            ),
            count("*").alias("n_logged"),
            count_if("is_held").alias("held_files"),
            F.sum(when(col("is_held"), col("n_bytes"))).alias("held_bytes"),
        )
        summary = log_counts.join(record_counts, ["feed", "period"], "left").fillna(0)
        summaries.append(summary.select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, summaries)


def income_from_landed_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each place's four income lines end to end: land, parse, link and join the source files.

    Instalments are assigned to their delivery's period. Those with a different or missing month are counted in
    ``reports/misdated_instalments``.
    """
    deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
        f"{data_dir}/landed_files.parquet"
    )
    places = spark.read.schema(schemas.PLACES_SCHEMA).parquet(
        f"{data_dir}/places.parquet"
    )
    aliases = spark.read.schema(schemas.PLACE_ALIASES_SCHEMA).parquet(
        f"{data_dir}/place_aliases.parquet"
    )
    warehouse = warehouse or new_run_dir(spark)

    copies = landing.get_current_copies(
        landing.land_deliveries(deliveries, warehouse), warehouse
    )
    run_concurrently(
        spark,
        *(partial(update_records, copies, feed, warehouse) for feed in MONEY_FEEDS),
    )

    inputs = monthly.Inputs.of(
        spark,
        **read_ingested_tables(spark, warehouse),
        places=places,
        place_aliases=aliases,
    )
    periods = inputs.periods()

    schema = "period string, outcome string, mes_competencia string, valor string"
    misdated = (
        read_current(spark, f"{warehouse}/bronze/instalments", empty_schema=schema)
        .filter(
            (col("outcome") == ACCEPTED)
            & ~col("mes_competencia").eqNullSafe(col("period"))
        )
        .groupBy("period")
        .agg(
            count("*").alias("n_instalments"),
            (zeroifnull(F.sum(locale_cents(col("valor")))) * CENT)
            .cast(MONEY_TYPE)
            .alias("amount"),
        )
    )
    with new_version(
        misdated, f"{warehouse}/reports/misdated_instalments", periods
    ) as version_dir:
        misdated.write.partitionBy("period").parquet(version_dir)

    aggregates = monthly.aggregate_sources(
        inputs, periods, None, [*monthly.SOURCES, "population"]
    )
    monthly.write_silver(inputs, aggregates, warehouse, periods)
    panel = monthly.build_panel_from_silver(
        lambda table: read_current(spark, f"{warehouse}/{table}", periods)
    )
    income_lines = unpivot_panel(panel).drop("unidade", "por100")
    with new_version(
        income_lines, f"{warehouse}/gold/income_lines", periods
    ) as version_dir:
        income_lines.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, f"{warehouse}/gold/income_lines", periods)


def diff_redeliveries(
    deliveries: DataFrame, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the replacement deliveries, with any parse error in either version, and their record-level diffs.

    Only the files involved are extracted, each once even if it appears in two replacements. Both sides are counted
    in a single aggregation keyed by record, which distributes even the largest file across partitions.
    """
    spark = deliveries.sparkSession
    deliveries = deliveries.filter(col("feed").isin(*MONEY_FEEDS))
    outcomes = landing.classify_deliveries(
        deliveries, spark.createDataFrame([], landing.LOG_SCHEMA).limit(0)
    )
    accepted = materialize(
        outcomes.filter(col("outcome").isin(*landing.ACCEPTED_OUTCOMES))
    )
    replacements = materialize(
        landing.with_last_non_null(accepted, "previous_file_id", col("file_id"))
        .filter(col("outcome") == "replaced")
        .select("file_id", "feed", "period", "previous_file_id")
    )
    exploded_file_ids = posexplode(array("previous_file_id", "file_id"))
    diff_sides = materialize_lookup(
        replacements.select("*", exploded_file_ids.alias("side", "copy_id"))
    )
    file_versions = deliveries.join(
        diff_sides.select(col("copy_id").alias("file_id")), "file_id", "left_semi"
    )

    def read_file_versions(feed: str) -> DataFrame:
        fields, amount_col, parse_cents = MONEY_FEEDS[feed]
        return READERS[feed](
            file_versions.filter(col("feed") == feed), f"{scratch}/{feed}"
        ).select(
            col("file_id").alias("copy_id"),
            "outcome",
            "problem",
            array_join(array(*fields), "|", null_replacement="").alias("record"),
            zeroifnull(parse_cents(col(amount_col))).alias("cents"),
        )

    rows = reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(read_file_versions, feed) for feed in MONEY_FEEDS)
        ),
    )
    n_before = count_if(col("side") == 0)
    n_after = count_if(col("side") == 1)
    changes = (
        rows.filter(col("outcome") == ACCEPTED)
        .join(diff_sides, "copy_id")
        .groupBy("file_id", "record", "feed", "period", "previous_file_id")
        .agg(
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            ((n_after - n_before) * (F.max("cents") * CENT))
            .cast(MONEY_TYPE)
            .alias("amount_change"),
        )
        .filter(col("n_before") != col("n_after"))
    )

    parse_errors = materialize(
        rows.filter(col("outcome") == UNUSABLE).select("copy_id", "problem")
    )
    annotated_replacements = replacements.join(
        parse_errors.toDF("file_id", "problem"), "file_id", "left"
    ).join(
        parse_errors.toDF("previous_file_id", "previous_problem"),
        "previous_file_id",
        "left",
    )
    return annotated_replacements, changes


def republication_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report the records and amounts that each republished file adds or removes relative to its previous version.

    A corrected record appears as a removal plus an addition. A summary is also written for each replacement,
    including the parse error of any version that was unusable and therefore treated as empty.
    """
    warehouse = warehouse or new_run_dir(spark)
    with scratch_folder(spark) as scratch:
        all_replacements, all_changes = [], []
        for source in ("landed_files", "revised_files"):
            deliveries = spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(
                f"{data_dir}/{source}.parquet"
            )
            replacements, changes = diff_redeliveries(deliveries, f"{scratch}/{source}")
            all_replacements.append(
                replacements.select(lit(source).alias("source"), "*")
            )
            all_changes.append(changes.select(lit(source).alias("source"), "*"))
        replacements, changes = reduce(DataFrame.union, all_replacements), reduce(
            DataFrame.union, all_changes
        )

        periods = collect_periods(replacements)
        with new_version(
            changes, f"{warehouse}/reports/republished_records", periods
        ) as version_dir:
            changes.write.partitionBy("period", "feed").parquet(version_dir)
    changes = read_current(spark, f"{warehouse}/reports/republished_records")

    count_delta = col("n_after") - col("n_before")
    amount_delta = col("amount_change")
    totals = changes.groupBy("source", "file_id").agg(
        F.sum(when(count_delta > 0, count_delta)).alias("n_added"),
        F.sum(when(count_delta > 0, amount_delta))
        .cast(MONEY_TYPE)
        .alias("added_amount"),
        F.sum(when(count_delta < 0, -count_delta)).alias("n_removed"),
        F.sum(when(count_delta < 0, -amount_delta))
        .cast(MONEY_TYPE)
        .alias("removed_amount"),
    )
    summary = replacements.join(totals, ["source", "file_id"], "left").fillna(0)
    with new_version(
        summary, f"{warehouse}/reports/republications", periods
    ) as version_dir:
        summary.write.partitionBy("period").parquet(version_dir)
    return changes
