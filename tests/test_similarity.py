"""Tests that compare the similarity candidate filter with brute-force scoring of all pairs."""

from itertools import product
from random import Random

from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import assert_rows_equal
from townledger.columns import full_name_key
from townledger.records import similarity


def validate_and_count_candidate_pairs(
    spark, keys: set[str], place_keys: set[str]
) -> int:
    """Assert that the candidates include every similar pair exactly once, and return the candidate count."""
    names_df = make_df(spark, "uf string, key string", [("RO", key) for key in keys])
    places_df = make_df(
        spark,
        "uf string, place_key string",
        [(uf, key) for key in place_keys for uf in ("RO", "RJ")],
    )
    candidates_df = similarity.plausible_pairs(names_df, places_df, ["uf"]).drop("uf")
    scores = [
        (*pair, round(similarity.jaro_winkler(*pair), 9))
        for pair in product(keys, place_keys)
    ]
    assert_rows_equal(
        similarity.filter_similar_pairs(candidates_df),
        [row for row in scores if row[2] >= similarity.MIN_SIMILARITY],
    )
    return candidates_df.count()


def test_candidate_filter_has_no_false_negatives_on_boundary_cases(spark):
    keys = {
        "".join(letters)
        for length in range(5)
        for letters in product("AB ", repeat=length)
    }
    keys |= {
        "ABCDEFGHIJKLMNOPQRST"[start:end] for start in (0, 1, 2) for end in range(3, 21)
    }
    keys |= {"A" * length + suffix for length in range(1, 18) for suffix in ("", "B9")}
    validate_and_count_candidate_pairs(spark, keys, keys)


def test_candidate_filter_prunes_most_pairs_of_misspelt_place_names(spark, data_dir):
    keys_df = spark.read.parquet(f"{data_dir}/places.parquet").select(
        full_name_key(col("nome"))
    )
    place_keys = {key for (key,) in keys_df.collect()}
    rng = Random(1)
    misspelt_keys = set()
    # Inject synthetic typos into a sample of the place names.
    for name in rng.sample(sorted(place_keys), 200):
        pos = rng.randrange(len(name))
        misspelt_keys.add(
            name[:pos] + rng.choice(["", "H", "SS"]) + name[pos + rng.randrange(3) :]
        )
    assert validate_and_count_candidate_pairs(
        spark, misspelt_keys, place_keys
    ) < 0.06 * len(misspelt_keys) * len(place_keys)
