"""Mix sources to target weights, using the weighted sampling of Efraimidis and Spirakis (2006).

A source whose target exceeds its size is first repeated for as many full epochs as fit. The remainder is sampled
without replacement: each document gets an exponential key divided by its quality, and the lowest keys are selected
until their word count fills the remainder. Keys are hash-based, so reruns are deterministic, and a larger target only
adds documents.

Only keys and sizes are sorted, and they are range-partitioned, so a skewed source is summed across many tasks. This
yields a cutoff key per source, against which the documents are then compared. Everything is a native Spark expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    length,
    lit,
    log,
    nanvl,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize_lookup, materialize
from townledger.ordering import with_positions, with_running_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches runs of digits and of symbols that are uncommon in prose.
_NON_PROSE_PATTERN = r"[0-9#$%&*+/<=>@\\^_`{|}~]+"

# By default, a text of this many characters has half the weight of a long one, and no weight is below the floor.
_HALF_WEIGHT_CHARS, _QUALITY_FLOOR = 100, 0.01

_UNIFORM_BITS = 52

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels(step, per_weight) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5 * sum(source_size) - sum(if(weight * per_weight > 2 * source_size, 2 * source_size, 0)))::DOUBLE
               / sum(if(weight * per_weight > 2 * source_size, 0, weight))
        FROM sources
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def prose_quality(text: Column) -> Column:
    """Return a quality weight of at most 1 that penalizes short texts and texts with many digits and symbols."""
    n_chars = length(text)
    penalty = regexp_count(text, lit(_NON_PROSE_PATTERN)).cast("bigint") + 1
    return greatest(
        n_chars / (n_chars + _HALF_WEIGHT_CHARS * penalty), lit(_QUALITY_FLOOR)
    )


def _uniform_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a uniform number strictly between 0 and 1."""
    return (
        shiftrightunsigned(xxhash64(*values), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS


def sampling_key(quality: Column | None, seed: int) -> Column:
    """Hash ``doc_id`` and ``text`` to an exponential variate divided by ``quality`` (default: ``prose_quality``)."""
    quality = nanvl(
        (prose_quality(col("text")) if quality is None else quality).cast("double"),
        lit(0.0),
    )
    # The minimum weight is small enough that its keys sort after all others while remaining distinct.
    return -log(_uniform_hash(lit(seed), "doc_id", "text")) / greatest(
        quality, lit(1e-200)
    )


def compute_sampling_keys(
    documents: DataFrame, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """Materialize each document's ``doc_id``, ``source``, ``size`` in words and sampling ``key`` in one pass."""
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    key = sampling_key(quality, seed)
    return materialize(
        documents.select("doc_id", "source", word_count.alias("size"), key.alias("key"))
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``pattern`` round-robin to the sources in code-point order, nulls last."""
    sources_df = with_positions(
        documents.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in pattern])[
        (col("position") % len(pattern)).cast("int")
    ]
    return sources_df.select("source", weight.alias("weight"))


def _with_null_safe_source(df: DataFrame) -> DataFrame:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return df.withColumn("source", struct("source"))


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over a source's cap to the others by weight.

    Sources reach their caps in order of size divided by weight. Assuming that all sources before a given one are
    capped gives a candidate number of words per unit of weight for the rest. No candidate is too high and one is
    exact, so the maximum is the solution and no iteration is needed.
    """
    size = col("source_size")
    weight = col("weight")
    cumulative_df = with_running_sums(
        sources_df.filter(weight > 0), [], [size / weight], ["source_size", "weight"]
    )
    budget = budget_share * (sources_df.agg(F.sum(size)).first()[0] or 0)
    remaining_words = budget - max_epochs * col("source_size_before")
    remaining_weight = greatest(col("weight_total") - col("weight_before"), weight)
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources_df.withColumn(
        "target", least(weight * words_per_weight, (max_epochs * size).cast("double"))
    )


def plan_quotas(
    keys_df: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``epochs`` and partial-epoch cutoff ``last_key``.

    ``keys_df`` is the output of ``compute_sampling_keys``, and ``weights_df`` has ``source, weight``. The total budget
    is ``budget_share`` of all words, and each source is capped at ``max_epochs`` times its size. Documents are never
    split, so a source misses its target by at most half a document. Rows with the same id and text count as one
    document for this bound.

    Null is treated as a regular source. A source with no positive weight gets a zero quota, and one with several
    weights uses the largest. If the budget exceeds the combined caps, every weighted source is set to its cap.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ConfigurationError(
            "the budget cannot be negative, and a source must be allowed one epoch"
        )
    keys_df = _with_null_safe_source(keys_df)
    valid_weights_df = _with_null_safe_source(weights_df).filter(
        (col("weight") > 0) & ~isnan("weight")
    )
    sources_df = materialize(
        keys_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights_df.groupBy("source").agg(
                F.max("weight").cast("double").alias("weight")
            ),
            "source",
            "left",
        )
        .fillna(0, "weight")
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    quotas_df = _with_targets(sources_df, budget_share, max_epochs).withColumn(
        "epochs", epochs
    )

    remainder = (col("target") - col("epochs") * col("source_size")).alias("rest")
    candidates_df = (
        keys_df.groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
        .join(
            materialize_lookup(
                quotas_df.select("source", remainder).filter(col("rest") > 0)
            ),
            "source",
        )
    )
    cutoffs_df = (
        with_running_sums(candidates_df, ["source"], ["key"], ["size"])
        .filter(col("size_before") + col("size") / 2 < col("rest"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return quotas_df.join(cutoffs_df, "source", "left").withColumn(
        "source", col("source.source")
    )


def _with_copies(keyed_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    joined_df = _with_null_safe_source(keyed_df).join(
        materialize_lookup(_with_null_safe_source(quotas_df)), "source"
    )
    return joined_df.withColumns(
        {
            "source": col("source.source"),
            "copies": col("epochs") + is_sampled.cast("int"),
        }
    )


def count_sampled(keys_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Return each document's number of ``copies`` in the mix and the words they contribute, as ``taken``."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copies(keys_df, quotas_df).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights_df: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    seed: int = 0,
    progress: str | None = None,
) -> DataFrame:
    """Return the mixed corpus, with one row per document and zero-based ``epoch`` it appears in. See ``plan_quotas``.

    ``progress`` names an optional sort key column, between 0 and 1, that defines the training order. In that order,
    any contiguous range contains the sources in roughly their target proportions, each epoch is reshuffled, and a
    source finishes one epoch before starting the next.

    A null or blank text has no words and uses no budget. Documents with null or non-positive ``quality`` are sampled
    last. Duplicate rows are included or excluded together, and empty input gives empty output. An existing ``epoch``
    column is overwritten, and all others are preserved. Text is not shuffled as long as the quotas fit within the
    broadcast limit.
    """
    quotas_df = plan_quotas(
        compute_sampling_keys(documents, quality, seed),
        weights_df,
        budget_share,
        max_epochs,
    )
    keyed_df = documents.select(
        struct("*").alias("row"), "source", sampling_key(quality, seed).alias("key")
    )
    epoch = col("epoch")
    n_epochs = col("target") / col("source_size")
    row = col("row").withField("epoch", epoch)
    if progress is not None:
        epoch_offset = _uniform_hash(lit(seed), epoch, "key") * least(
            n_epochs - epoch, lit(1)
        )
        row = row.withField(progress, (epoch + epoch_offset) / n_epochs)
    return (
        _with_copies(keyed_df, quotas_df)
        .select(
            "*",
            posexplode(array_repeat(lit(0), col("copies").cast("int"))).alias(
                "epoch", "unused"
            ),
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, using cyclic source weights 5, 2, 1 and a budget of 150% of the corpus."""
    keys_df = compute_sampling_keys(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return count_sampled(
        keys_df,
        plan_quotas(
            keys_df,
            assign_cyclic_weights(keys_df, (5, 2, 1)),
            budget_share=1.5,
            max_epochs=2,
        ),
    )
