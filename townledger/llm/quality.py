"""Score document quality using weak supervision, without labelled data.

A filter that requires every rule to pass drops a good document whenever one rule is wrong. Here each rule votes good,
votes bad or abstains. Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between rules to estimate
their accuracy on good and bad documents. A document is kept if its posterior probability of being good is high enough.

Metrics, votes and posteriors are Spark expressions, and scoring never shuffles text. Fitting the model needs only the
document count per vote pattern, a table whose size is bounded by the number of rules.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from townledger.errors import ConfigurationError
from townledger.execution import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8

# Hard limits applied regardless of votes: minimum word count and maximum percentage of words in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

# Twelve rules with three possible votes each give at most 531,441 vote patterns.
MAX_RULES = 12

# Matches a word from its first digit or non-prose character onwards. Includes every character in SYMBOL_PATTERN.
_NON_PROSE_WORD_PATTERN = r"[0-9#$%&*+/<=>@\\^_`{|}~]\S*+"
_UPPERCASE_WORD_PATTERN = r"[A-Z][A-Z]\S*+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？।؟]["')»”’]?\z"""

# The priors assume that rules rarely reject a good document and that each detects only some kinds of bad document.
# They are weighted as this fraction of the documents, which prevents label switching between the two classes.
_PRIOR_ON_GOOD = 0.9
_PRIOR_ON_BAD = 0.4
_PRIOR_SHARE = 0.02

BASE_METRICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split),
windows AS (
    SELECT doc_id, position,
           list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM tokens
),
repeated AS (SELECT * FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(position, position + 8)) AS inside FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


class LabellingRule(NamedTuple):
    """A rule that votes good or bad when ``signal`` reaches the corresponding threshold, and abstains in between."""

    signal: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain). Abstain on a null signal, such as a ratio over zero words."""
        sign = 1 if self.good > self.bad else -1
        value = col(self.signal) * sign
        return (
            when(value >= self.good * sign, 1)
            .when(value <= self.bad * sign, -1)
            .otherwise(0)
        )


RULES = (
    LabellingRule("n_words", good=50, bad=MIN_WORDS - 1),
    LabellingRule("mean_word_length", good=10, bad=15),
    LabellingRule("symbols_per_word", good=0.02, bad=0.1),
    LabellingRule("odd_word_share", good=0.15, bad=0.3),
    LabellingRule("capitals_word_share", good=0.1, bad=0.5),
    LabellingRule("sentence_line_share", good=0.8, bad=0.3),
    LabellingRule("duplicate_line_share", good=0.1, bad=0.4),
    LabellingRule("repeated_word_share", good=0.1, bad=0.3),
    LabellingRule("stutter_share", good=0.05, bad=0.2),
    LabellingRule("vocabulary_growth", good=0.88, bad=0.8),
)


class LabelModel(NamedTuple):
    """The estimated fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[LabellingRule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]


def compute_quality_metrics(documents: DataFrame, with_rows: bool = False) -> DataFrame:
    """Return ``doc_id``, counts over the full ``text``, the signals that rules vote on, and ``base_failed``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words in any eight-word window that occurs more than once, including its first occurrence.
    ``with_rows`` adds all input columns as the struct ``row``.
    """
    words, lines, word_hashes, ngram_hashes = map(
        col, ("words", "lines", "word_hashes", "run_hashes")
    )
    sorted_windows = col("ordered")
    starts = col("starts")
    n_words = size(words).cast("bigint")
    n_lines = size(lines).cast("bigint")

    # Splitting on a single character is several times faster than a regex match per word.
    normalized_text = col("text")
    for whitespace in "\t\n\v\f\r":
        normalized_text = replace(normalized_text, lit(whitespace), lit(" "))

    # Give each array its own column, since an expression inside a lambda is re-evaluated for every element.
    tokenized = (
        documents.select(
            "doc_id", coalesce("text", lit("")).alias("text"), struct("*").alias("row")
        )
        .withColumn("words", array_remove(split(normalized_text, " "), ""))
        .withColumn(
            "lines",
            F.filter(
                split("text", "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
            ),
        )
        .withColumn(
            "odd_words", regexp_extract_all("text", lit(_NON_PROSE_WORD_PATTERN), 0)
        )
        .withColumn("word_hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("run_hashes", word_hashes)
    )

    # Hash 2-grams, then 4-grams, then 8-grams. If all 8-gram hashes are distinct, no window repeats.
    for width in (1, 2, 4):
        n_ngrams = greatest(size(ngram_hashes) - width, lit(0))
        halves = F.slice(ngram_hashes, 1, n_ngrams), F.slice(
            ngram_hashes, 1 + width, n_ngrams
        )
        tokenized = tokenized.withColumn(
            "run_hashes",
            zip_with(
                *halves, lambda left, right: shiftleft(left, width).bitwiseXOR(right)
            ),
        )
    may_repeat = size(array_distinct(ngram_hashes)) < size(ngram_hashes)

    # For the few texts with duplicate hashes, compare the actual windows. Sorting makes duplicates adjacent.
    indexed_windows = transform(
        ngram_hashes,
        lambda _, i: struct(
            array_join(F.slice(words, i + 1, WINDOW_WORDS), " ").alias("window"),
            i.alias("start"),
        ),
    )
    repeated_windows = F.filter(
        sorted_windows,
        lambda x, i: (x.window == get(sorted_windows, i - 1).window)
        | (x.window == get(sorted_windows, i + 1).window),
    )
    with_repeats = tokenized.withColumn(
        "ordered", when(may_repeat, sort_array(indexed_windows))
    ).withColumn("starts", sort_array(repeated_windows.start))
    span_lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    n_repeat_words = aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def ends_sentence(line: Column) -> Column:
        # A match is at most two characters long, so check only the suffix. Scanning the whole line is slow.
        trimmed = when(F.right(line, lit(1)) > " ", line).otherwise(
            rtrim(line, lit(" \t\v\f\r"))
        )
        return F.right(trimmed, lit(2)).rlike(_SENTENCE_END_PATTERN)

    counts = with_repeats.select(
        "doc_id",
        *["row"] * with_rows,
        n_words.alias("n_words"),
        length(array_join(words, "")).cast("bigint").alias("word_chars"),
        regexp_count(array_join("odd_words", ""), lit(SYMBOL_PATTERN))
        .cast("bigint")
        .alias("n_symbols"),
        (n_lines - size(array_distinct(lines))).alias("n_dup_lines"),
        coalesce(n_repeat_words, lit(0)).cast("bigint").alias("n_repeat_words"),
        n_lines.alias("n_lines"),
        size(F.filter(lines, ends_sentence)).alias("n_sentence_lines"),
        size("odd_words").alias("n_odd_words"),
        regexp_count("text", lit(_UPPERCASE_WORD_PATTERN)).alias("n_capitals_words"),
        size(
            F.filter(
                word_hashes, lambda word_hash, i: word_hash == get(word_hashes, i - 1)
            )
        ).alias("n_stutters"),
        size(array_distinct(word_hashes)).alias("n_distinct_words"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counts.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            "mean_word_length": try_divide("word_chars", "n_words"),
            "symbols_per_word": try_divide("n_symbols", "n_words"),
            "odd_word_share": try_divide("n_odd_words", "n_words"),
            "capitals_word_share": try_divide("n_capitals_words", "n_words"),
            "sentence_line_share": try_divide("n_sentence_lines", "n_lines"),
            "duplicate_line_share": try_divide("n_dup_lines", "n_lines"),
            "repeated_word_share": try_divide("n_repeat_words", "n_words"),
            "stutter_share": try_divide("n_stutters", "n_words"),
            # Herdan's C, which, unlike the type-token ratio, barely decreases with text length.
            "vocabulary_growth": try_divide(
                log1p("n_distinct_words"), log1p("n_words")
            ),
        }
    )


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    max_iterations: int = 500,
) -> LabelModel:
    """Estimate rule accuracies from their votes on all rows of ``metrics``, assuming conditional independence."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ConfigurationError(f"give from 1 to {MAX_RULES} rules")
    pattern_counts = sorted(
        metrics.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    doc_counts = np.array([count for _, count in pattern_counts], float)
    voted_good, voted_bad = votes > 0, votes < 0
    prior_weight = _PRIOR_SHARE * doc_counts.sum() + 1

    posterior = 0.5 ** (voted_bad.sum(axis=1) ** 2)
    for _ in range(max_iterations):
        n_good = doc_counts * posterior
        n_bad = doc_counts * (1 - posterior)
        good_share = (n_good.sum() + prior_weight / 2) / (
            doc_counts.sum() + prior_weight
        )
        accuracy_good = (n_good @ voted_good + prior_weight * _PRIOR_ON_GOOD) / (
            n_good @ (voted_good | voted_bad) + prior_weight
        )
        accuracy_bad = (n_bad @ voted_bad + prior_weight * _PRIOR_ON_BAD) / (
            n_bad @ (voted_good | voted_bad) + prior_weight
        )

        log_ratio = voted_good @ np.log(
            accuracy_good / (1 - accuracy_bad)
        ) + voted_bad @ np.log((1 - accuracy_good) / accuracy_bad)
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_ratio) * (1 - good_share) / good_share)
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
            break
    return LabelModel(
        rules, float(good_share), accuracy_good.tolist(), accuracy_bad.tolist()
    )


def _apply_rules(
    metrics: DataFrame, rules: Sequence[LabellingRule], threshold: float
) -> DataFrame:
    model = fit_label_model(metrics, rules)

    log_odds = lit(math.log(model.good_share / (1 - model.good_share)))
    for rule, accuracy_good, accuracy_bad in zip(
        rules, model.accuracy_on_good, model.accuracy_on_bad
    ):
        log_ratio_by_vote = [
            math.log((1 - accuracy_good) / accuracy_bad),
            0.0,
            math.log(accuracy_good / (1 - accuracy_bad)),
        ]
        log_odds += lit(log_ratio_by_vote)[rule.vote() + 1]
    return metrics.withColumns(
        {
            "votes": array(*(rule.vote() for rule in rules)),
            "quality": 1 / (1 + exp(-log_odds)),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))


def score_documents(
    documents: DataFrame, rules: Sequence[LabellingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the output of ``compute_quality_metrics`` plus rule ``votes``, posterior ``quality`` and a ``kept`` flag.

    A document is kept if it passes the hard limits and its quality is at least ``threshold``. Null text has no words,
    so it fails. Every row is scored and used to fit the model, including duplicate rows and null ids. Columns other
    than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    return _apply_rules(
        materialize(compute_quality_metrics(documents)), rules, threshold
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[LabellingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that ``score_documents`` keeps, preserving all input columns regardless of name.

    Each row is materialized once with its metrics and then filtered on its posterior, avoiding a join or shuffle.
    """
    scored = _apply_rules(
        materialize(compute_quality_metrics(documents, with_rows=True)),
        rules,
        threshold,
    )
    return scored.filter(col("kept")).select("row.*")


def assess_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, rule votes, posterior quality and ``kept`` flag."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "votes",
    )
