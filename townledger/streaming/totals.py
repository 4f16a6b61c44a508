"""Four Structured Streaming jobs that read Parquet files from an inbox directory and incrementally update totals.

Each job stores all of its state under ``folder``, writes its output to ``totals``, and resumes from its checkpoint when
restarted on the same folder. A micro-batch overwrites only the month or year partitions that it affects. Replays after
a failure are idempotent, because a batch either writes absolute values or is deduplicated by its batch id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    struct,
    substring,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from townledger import schemas
from townledger.columns import (
    CENT,
    MONEY_TYPE,
    ANCHORED_PERIOD_PATTERN,
    locale_cents,
    safe_divide,
)
from townledger.execution import materialize
from townledger.filesystem import scratch_folder
from townledger.records import payroll, pensions, welfare
from townledger.sources.feeds import ACCEPTED, READERS
from townledger.storage import (
    read_latest_commit,
    new_version,
    collect_periods,
    read_current,
)
from townledger.streaming.families import GROUP_KEY, FamilyStateStore

UNALLOCATED = "nao_alocado"

FILES_PER_BATCH = 1000
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

PAYROLL_TOTALS_SCHEMA = f"ano string, cod_ibge string, setor string, n bigint, massa {MONEY_TYPE}, medio double"
ALLOCATION_TOTALS_SCHEMA = (
    f"period string, cod_ibge string, qtde bigint, valor {MONEY_TYPE}"
)
DELIVERY_TOTALS_SCHEMA = (
    f"period string, especie string, n_files bigint, qtde bigint, valor {MONEY_TYPE}"
)
WELFARE_TOTALS_SCHEMA = (
    "mes_referencia string, uf string, siafi string, n_families bigint, late_families bigint,"
    f" amount {MONEY_TYPE}, late_amount {MONEY_TYPE}, last_period string"
)


def stream_payroll(
    spark: SparkSession,
    inbox: str,
    folder: str,
    dimension: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate job count, hybrid payroll amount and mean pay by year, municipality and sector.

    The streaming state holds one row per year, municipality code and sector.
    """
    records = (
        spark.readStream.schema(schemas.JOB_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox, recursiveFileLookup=True)
    )

    december_cents = col("december_cents")
    in_band = col("in_band")
    hybrid_cents = coalesce(
        when(col("setor") == "publico", col("fallback_cents")), december_cents, lit(0)
    )
    running_totals = (
        payroll.with_wage_band(payroll.with_sector(payroll.clean_jobs(records)))
        .filter(col("is_kept") & col("setor").isin(*payroll.WAGE_SECTORS))
        .groupBy("ano", "cod_mun6", "setor")
        .agg(
            count("*").alias("n"),
            (F.sum(hybrid_cents) * CENT).cast(MONEY_TYPE).alias("massa"),
            safe_divide(
                F.sum(when(in_band, december_cents)), 100 * count_if(in_band)
            ).alias("medio"),
        )
    )

    def upsert_totals(batch_df: DataFrame, _batch_id: int) -> None:
        merge_keys = ["ano", "cod_ibge", "setor"]
        enriched = batch_df.join(
            dimension, col("cod_mun6") == substring("cod_ibge", 1, 6)
        )
        updates = materialize(enriched.select(*merge_keys, "n", "massa", "medio"))
        payroll.validate_minimum_wage(updates)

        years = collect_periods(updates, "ano")
        existing = read_current(
            spark, f"{folder}/totals", years, empty_schema=PAYROLL_TOTALS_SCHEMA
        )
        totals = existing.join(updates, merge_keys, "left_anti").unionByName(updates)
        with new_version(totals, f"{folder}/totals", years) as version_path:
            totals.hint("rebalance", "ano").write.partitionBy("ano").parquet(
                version_path
            )

    return (
        running_totals.writeStream.outputMode("update")
        .foreachBatch(upsert_totals)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_benefit_allocation(
    spark: SparkSession,
    inbox: str,
    folder: str,
    dimension: DataFrame,
    aliases: DataFrame,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate benefits by period and municipality.

    A new label changes the size of its record linkage block, which can create or invalidate matches for other labels.
    Totals are therefore stored per label (a few thousand a month), and each batch relinks all labels in the periods it
    affects. No source record is read twice.
    """
    records = (
        spark.readStream.schema(schemas.BENEFITS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox, recursiveFileLookup=True)
    )

    def upsert_and_relink_labels(batch_df: DataFrame, _batch_id: int) -> None:
        updates = materialize(batch_df)
        periods = collect_periods(updates)
        existing = read_current(
            spark, f"{folder}/labels", periods, empty_schema=updates.schema
        )
        labels = existing.join(
            updates, ["period", "mun_resid"], "left_anti"
        ).unionByName(updates)
        with new_version(labels, f"{folder}/labels", periods) as version_path:
            labels.hint("rebalance", "period").write.partitionBy("period").parquet(
                version_path
            )

        linked = pensions.link_labels(
            read_current(spark, f"{folder}/labels", periods), dimension, aliases
        )
        totals = pensions.sum_by_place(linked.fillna(UNALLOCATED, "code_place")).fillna(
            0, "valor"
        )
        with new_version(totals, f"{folder}/totals", periods) as version_path:
            totals.write.partitionBy("period").parquet(version_path)

    return (
        pensions.aggregate_by_label(records.fillna("", "mun_resid"))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_and_relink_labels)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def stream_benefit_deliveries(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate benefits by period and type, using only the latest valid delivery of each zipped file.

    Each delivery's contribution is stored, so it can be retracted when superseded without rereading any archive.
    """
    deliveries = (
        spark.readStream.schema(schemas.DELIVERIES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox, recursiveFileLookup=True)
    )

    def upsert_deliveries(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            updates = materialize(
                READERS["benefits"](batch_df, f"{scratch_dir}/blocks")
                .filter(col("outcome") == ACCEPTED)
                .groupBy(
                    "file_id",
                    "period",
                    coalesce("especie_cod", lit("")).alias("especie"),
                )
                .agg(
                    count("*").alias("qtde"),
                    zeroifnull(F.sum(locale_cents(col("vl_liquido")))).alias("cents"),
                )
                .join(batch_df.select("file_id", "file_name", "landed_at"), "file_id")
            )
        periods = collect_periods(updates)

        existing = read_current(
            spark, f"{folder}/contributions", periods, empty_schema=updates.schema
        )
        merged = existing.join(updates, "file_id", "left_anti").unionByName(updates)
        latest_file_ids = merged.groupBy("period", "file_name").agg(
            max_by("file_id", struct("landed_at", "file_id")).alias("file_id")
        )
        contributions = merged.join(latest_file_ids, "file_id", "left_semi")
        with new_version(
            contributions, f"{folder}/contributions", periods
        ) as version_path:
            contributions.hint("rebalance", "period").write.partitionBy(
                "period"
            ).parquet(version_path)

        totals = (
            read_current(spark, f"{folder}/contributions", periods)
            .groupBy("period", "especie")
            .agg(
                count("*").alias("n_files"),
                F.sum("qtde").alias("qtde"),
                (F.sum("cents") * CENT).cast(MONEY_TYPE).alias("valor"),
            )
        )
        with new_version(totals, f"{folder}/totals", periods) as version_path:
            totals.write.partitionBy("period").parquet(version_path)

    return (
        deliveries.filter(col("feed") == "benefits")
        .writeStream.foreachBatch(upsert_deliveries)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def _add_to_welfare_totals(
    table_path: str, payments: DataFrame, family_changes: DataFrame, batch_id: int
) -> None:
    """Add a batch's amounts and family count deltas to the stored totals, unless the batch is already committed."""
    last_commit = read_latest_commit(payments.sparkSession, table_path)
    if last_commit["note"].get("batch_id", -1) >= batch_id:
        return
    amount_deltas = materialize(
        payments.groupBy(GROUP_KEY).agg(
            (F.sum("cents") * CENT).alias("amount"),
            (F.sum(when(col("is_late"), col("cents"))) * CENT).alias("late_amount"),
            # Compare periods as integers, since max() over strings forces a sort-based aggregation.
            format_string("%06d", F.max(col("period").cast("int"))).alias(
                "last_period"
            ),
        )
    )
    family_deltas = family_changes.groupBy(GROUP_KEY).agg(
        count_if(col("was_late").isNull()).alias("n_families"),
        (count_if("all_late") - count_if("was_late")).alias("late_families"),
    )
    months = collect_periods(amount_deltas, "mes_referencia")
    totals = (
        read_current(
            payments.sparkSession,
            table_path,
            months,
            empty_schema=WELFARE_TOTALS_SCHEMA,
        )
        .unionByName(amount_deltas, allowMissingColumns=True)
        .unionByName(family_deltas, allowMissingColumns=True)
        .groupBy(GROUP_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_families", "late_families")
            ),
            *(
                zeroifnull(F.sum(name)).cast(MONEY_TYPE).alias(name)
                for name in ("amount", "late_amount")
            ),
            F.max("last_period").alias("last_period"),
        )
    )
    with new_version(
        totals, table_path, months, since=last_commit, note={"batch_id": batch_id}
    ) as version_path:
        totals.write.partitionBy("mes_referencia").parquet(version_path)


def stream_welfare_restatement(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Aggregate total and late family counts and amounts by reference month and municipality code.

    Totals are restated as late payments arrive. Family counts are exact: each batch looks up its families in the state
    store and applies the delta to the totals. Instalments are pre-aggregated per family before the shuffle, so neither
    the largest city nor a placeholder id causes skew. Records without a valid reference month are written to
    ``quarantine`` unmodified.
    """
    records = (
        spark.readStream.schema(schemas.INSTALMENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox, recursiveFileLookup=True)
    )
    has_valid_month = coalesce(
        trim("mes_referencia").rlike(ANCHORED_PERIOD_PATTERN), lit(False)
    )

    def restate_totals(batch_df: DataFrame, batch_id: int) -> None:
        invalid_records = batch_df.filter(~has_valid_month).withColumn(
            "batch_id", lit(batch_id)
        )
        with new_version(
            invalid_records, f"{folder}/quarantine", [str(batch_id)]
        ) as version_path:
            invalid_records.write.partitionBy("batch_id").parquet(version_path)

        # Commit the totals before the family state, so a replay can still compute its deltas from the pre-batch state.
        state_store = FamilyStateStore(spark, f"{folder}/families")
        if state_store.batch_id < batch_id:
            payments = welfare.clean_instalments(
                batch_df.filter(has_valid_month)
            ).fillna("", ["uf", "siafi"])
            payments = payments.withColumn(
                "is_late", col("period") > col("mes_referencia")
            )
            family_changes = state_store.changes(payments)
            _add_to_welfare_totals(
                f"{folder}/totals", payments, family_changes, batch_id
            )
            state_store.add(family_changes, batch_id)

    return (
        records.writeStream.foreachBatch(restate_totals)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
