"""Parse the official place list feed and maintain the effective-dated place dimension.

The list is published as a single JSON array. Each month uses the latest accepted list as of that month, so a later
list never changes an earlier month, and an invalid list has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    btrim,
    col,
    concat,
    from_json,
    inline_outer,
    lit,
    sha2,
    size,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from townledger import schemas
from townledger.errors import MissingTableError
from townledger.records.places import flatten_places
from townledger.sources import landing
from townledger.sources.feeds import ACCEPTED, PARSED, UNUSABLE
from townledger.storage import (
    read_latest_commit,
    new_version,
    read_current,
    list_committed_periods,
)

# Schema of a place in the source JSON. Some keys differ from the raw table's column names.
SOURCE_PLACE_SCHEMA = (
    "id: string, nome: string,"
    f" microrregiao: struct<nome: string, mesorregiao: struct<nome: string, UF: {schemas.STATE_TYPE}>>,"
    " `regiao-imediata`: struct<nome: string,"
    f" `regiao-intermediaria`: struct<nome: string, UF: {schemas.STATE_TYPE}>>"
)

DIMENSION_SCHEMA = "period string, cod_ibge string, list_period string, nome string, uf string, regiao string"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def listed_places(deliveries: DataFrame, scratch: str | None = None) -> DataFrame:
    """Parse each delivered list into places with the raw table's nested schema, or one row with its ``problem``.

    A file is rejected entirely unless it is a single well-formed array of places with unique, non-null codes.
    """
    files = landing.with_content(deliveries)

    # Spark's JSON parser ignores trailing content. Append a checksum as a sentinel to verify that it read to the end.
    checksum = sha2("content", 256)
    text = btrim(
        try_validate_utf8(col("content").cast("string")), lit("\N{BYTE ORDER MARK}")
    )
    wrapped_json = concat(
        lit('{"places":'), text, lit(',"seal":"'), checksum, lit('"}')
    )
    schema = f"places array<struct<{SOURCE_PLACE_SCHEMA}>>, seal string, flaw string"

    places = col("list.places").cast(
        ArrayType(StructType.fromDDL(schemas.PLACES_SCHEMA))
    )
    is_well_formed = (
        col("list.flaw").isNull()
        & places.isNotNull()
        & col("list.seal").eqNullSafe(checksum)
    )
    rejection_reason = (
        when(~col("is_complete"), "cut_off")
        .when(~is_well_formed, "not_a_list")
        .when(
            size(array_distinct(array_compact(places["id"]))) < size(places),
            "missing_or_repeated_code",
        )
    )
    is_valid = col("problem").isNull()
    outcome = when(is_valid, ACCEPTED).otherwise(UNUSABLE).alias("outcome")
    return (
        files.withColumn("list", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))
        .withColumn("problem", rejection_reason)
        .select("file_id", "period", "problem", inline_outer(when(is_valid, places)))
        .filter(~is_valid | col("id").isNotNull())
        .select("*", outcome)
    )


def update_dimensions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Update the dimension from the parsed lists for each period with a delivery, and return the full table.

    Only periods whose effective list has changed are written.
    """
    table = f"{warehouse}/registers/place_lists"
    base_commit = read_latest_commit(spark, table)
    schema = f"file_id bigint, period string, outcome string, {schemas.PLACES_SCHEMA}"
    rows = read_current(spark, f"{warehouse}/bronze/places", empty_schema=schema)

    parsed, rejected = (
        rows.filter(col("outcome") == outcome).select("file_id")
        for outcome in (PARSED, UNUSABLE)
    )
    accepted = parsed.subtract(rejected).withColumn("is_accepted", lit(True))
    lists_by_period = (
        landing.read_delivery_log(spark, warehouse)
        .filter(col("feed") == "places")
        .join(accepted, "file_id", "left")
        .groupBy("period")
        .agg(
            F.max(when(col("is_accepted"), struct("is_held", "landed_at", "file_id")))[
                "file_id"
            ]
        )
    )
    effective_list_ids, latest_id = {}, None
    for period, file_id in sorted(lists_by_period.collect()):
        if (latest_id := latest_id if file_id is None else file_id) is not None:
            effective_list_ids[period] = latest_id

    if changes := sorted(effective_list_ids.items() - base_commit["note"].items()):
        period_lookup = spark.createDataFrame(changes, "period string, file_id bigint")
        places = rows.filter(col("outcome") == ACCEPTED).withColumnRenamed(
            "period", "list_period"
        )
        dimensions = flatten_places(
            places.join(broadcast(period_lookup), "file_id"), "period", "list_period"
        )
        dimensions = dimensions.select(StructType.fromDDL(DIMENSION_SCHEMA).names)
        with new_version(
            dimensions, table, dict(changes), since=base_commit, note=effective_list_ids
        ) as version_dir:
            dimensions.write.partitionBy("period").parquet(version_dir)
    return read_current(spark, table, empty_schema=DIMENSION_SCHEMA)


def get_effective_list_ids(
    spark: SparkSession, warehouse: str, periods: Sequence[str]
) -> dict[str, int]:
    """Map each of ``periods`` to the ``file_id`` of its effective list, omitting periods before the first list."""
    list_history = sorted(
        read_latest_commit(spark, f"{warehouse}/registers/place_lists")["note"].items()
    )
    return {
        period: file_id
        for valid_from, file_id in list_history
        for period in periods
        if valid_from <= period
    }


def read_dimension(spark: SparkSession, warehouse: str, period: str) -> DataFrame:
    """Read the place dimension (``cod_ibge, nome, uf, regiao``) as of ``period``."""
    table = f"{warehouse}/registers/place_lists"
    if not (
        eligible_periods := [
            valid_from
            for valid_from in list_committed_periods(spark, table)
            if valid_from <= period
        ]
    ):
        raise MissingTableError(
            f"no list of places is in force in {period}; give one, or land one in the feed places"
        )
    return read_current(spark, table, eligible_periods[-1:]).drop(
        "period", "list_period"
    )
