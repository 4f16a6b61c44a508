"""Jaro-Winkler similarity of name keys, with a lossless prefilter that prunes nearly all pairs before the Python UDF.

The score's upper bound assumes that every character two keys have in common matches, with no transpositions.
That rules out keys of very different lengths, so blocking on length and first character never pairs them. For the
remaining pairs, a few bitmasks give a sufficiently tight bound on the number of common characters.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from townledger.execution import materialize_lookup

MIN_SIMILARITY = 0.85

# Winkler's common-prefix bonus: the Jaro score threshold, the scaling factor, and the maximum prefix length.
_BONUS_ABOVE = 0.7
_BONUS_PER_CHARACTER = 0.1
_BONUS_CHARACTERS = 4

# Scores are rounded before they are compared with the threshold, so pruning uses a slightly lower one.
_PRUNING_THRESHOLD = MIN_SIMILARITY - 1e-6

# Each key has one bitmask each for the characters that occur at least once, twice and three times.
_N_MASKS = 3


def jaro_winkler(left: str, right: str) -> float:
    """Return the Jaro-Winkler similarity from 0 to 1 (Winkler, 1990), which Spark lacks. An empty key scores 0."""
    match_window = max(max(len(left), len(right)) // 2 - 1, 0)
    matches: dict[int, str] = {}
    for left_pos, char in enumerate(left):
        right_pos = right.find(
            char, max(left_pos - match_window, 0), left_pos + match_window + 1
        )
        while right_pos in matches:
            right_pos = right.find(char, right_pos + 1, left_pos + match_window + 1)
        if right_pos >= 0:
            matches[right_pos] = char
    if not matches:
        return 0.0
    n_matches = len(matches)
    n_transposed = sum(
        right[i] != char
        for i, char in zip(sorted(matches), matches.values(), strict=True)
    )
    jaro = (
        n_matches / len(left)
        + n_matches / len(right)
        + (n_matches - n_transposed // 2) / n_matches
    ) / 3
    if jaro <= _BONUS_ABOVE:
        return jaro
    max_prefix_len = min(_BONUS_CHARACTERS, len(left), len(right))
    prefix_len = next(
        (i for i in range(max_prefix_len) if left[i] != right[i]), max_prefix_len
    )
    return jaro + prefix_len * _BONUS_PER_CHARACTER * (1 - jaro)


def _min_length_ratio(prefix_len: int) -> float:
    """Return the minimum length ratio of two similar keys whose common prefix is at most ``prefix_len`` characters."""
    bonus = prefix_len * _BONUS_PER_CHARACTER
    return 3 * (_PRUNING_THRESHOLD - bonus) / (1 - bonus) - 2


def _blocking_key(length: Column, initial: Column) -> Column:
    return struct(length.cast("bigint").alias("length"), initial.alias("initial"))


def _index_blocking_keys(key: Column) -> Column:
    """Return a blocking key per length a similar key can have, including the initial if it needs the prefix bonus."""
    key_len = F.length(key)
    min_ratio = _min_length_ratio(_BONUS_CHARACTERS)
    min_ratio_no_bonus = _min_length_ratio(0)

    def to_blocking_key(length: Column) -> Column:
        needs_bonus = least(key_len, length) < min_ratio_no_bonus * greatest(
            key_len, length
        )
        return _blocking_key(
            length, when(needs_bonus, substring(key, 1, 1)).otherwise("")
        )

    return transform(
        sequence(ceil(key_len * min_ratio), floor(key_len / min_ratio)), to_blocking_key
    )


def _probe_blocking_keys(key: Column) -> Column:
    """Return the two blocking keys to probe the index with, or null for an empty key, which matches nothing."""
    return when(
        key != "",
        array(
            *(
                _blocking_key(F.length(key), substring(key, 1, width))
                for width in (0, 1)
            )
        ),
    )


def _character_masks(key: Column) -> Column:
    def add_character(masks: Column, char: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char) % 64)
        carry_bits = [
            bit,
            *(masks[level].bitwiseAND(bit) for level in range(_N_MASKS - 1)),
        ]
        return array(
            *(masks[level].bitwiseOR(bits) for level, bits in enumerate(carry_bits))
        )

    return aggregate(
        split(key, ""), lit([0] * _N_MASKS).cast("array<bigint>"), add_character
    )


def _similarity_upper_bound() -> Column:
    keys = (col("key"), col("place_key"))
    masks = (col("masks"), col("place_masks"))
    levels = range(_N_MASKS)
    overflow_counts = (
        F.length(key) - sum(bit_count(key_masks[level]) for level in levels)
        for key, key_masks in zip(keys, masks)
    )
    max_matches = sum(
        bit_count(masks[0][level].bitwiseAND(masks[1][level])) for level in levels
    ) + least(*overflow_counts)
    jaro = (sum(try_divide(max_matches, F.length(key)) for key in keys) + 1) / 3
    widths = range(1, _BONUS_CHARACTERS + 1)
    prefix_len = sum(
        (substring(keys[0], 1, width) == substring(keys[1], 1, width)).cast("int")
        for width in widths
    )
    return jaro + prefix_len * _BONUS_PER_CHARACTER * (1 - jaro)


def plausible_pairs(names: DataFrame, places: DataFrame, block: list[str]) -> DataFrame:
    """Join each name's ``key`` to every potentially similar ``place_key`` in its ``block``, without duplicate pairs."""
    key, place_key = col("key"), col("place_key")
    index = places.withColumn("place_masks", _character_masks(place_key))
    probes = names.withColumn("masks", _character_masks(key)).withColumn(
        "slot", explode(_probe_blocking_keys(key))
    )
    return (
        probes.join(
            materialize_lookup(
                index.withColumn("slot", explode(_index_blocking_keys(place_key)))
            ),
            [*block, "slot"],
        )
        .filter(_similarity_upper_bound() >= _PRUNING_THRESHOLD)
        .drop("slot", "masks", "place_masks")
    )


def filter_similar_pairs(pairs: DataFrame) -> DataFrame:
    """Score ``key`` against ``place_key`` as ``sim`` and keep the pairs that reach ``MIN_SIMILARITY``."""

    @arrow_udf(DoubleType())
    def similarity(keys: pa.Array, place_keys: pa.Array) -> pa.Array:
        return pa.array(
            list(map(jaro_winkler, keys.to_pylist(), place_keys.to_pylist())),
            pa.float64(),
        )

    # Marked nondeterministic only to stop Catalyst from pushing the UDF below a step that deduplicates the pairs.
    # Rounded so that mathematically equal scores tie and floating-point error does not affect the threshold check.
    score = F.round(similarity.asNondeterministic()("key", "place_key"), 9)
    return pairs.withColumn("sim", score).filter(col("sim") >= MIN_SIMILARITY)
