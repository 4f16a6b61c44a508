"""Rank places within their peer groups and resolve user lookups in batch.

Every income line is ranked the same way; there is no composite index. Lookups are never cross-joined with places. Each
peer group is ranked once, in a window bounded by the number of places, and lookups are then joined to the results.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    median,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from townledger import schemas
from townledger.columns import safe_divide, share
from townledger.domain import COMPOSITION_ORDER, NATIONAL_SCOPE, INCOME_LINES
from townledger.execution import materialize_lookup, materialize
from townledger.filesystem import FileSystem
from townledger.income.findings import sort_lines_desc, sort_lines_by_share
from townledger.income.monthly import release_missing_periods
from townledger.income.panel import (
    PANEL_KEY,
    explode_scopes,
    load_income_panel,
    unpivot_panel,
)
from townledger.income.releases import Catalogue
from townledger.income.website import flatten_documents
from townledger.ordering import with_count_below
from townledger.records.places import flatten_places, sum_population

SHORT_RANKING_SIZE = 10
LONG_RANKING_SIZE = 50

MIN_TERM_LENGTH = 2
MAX_SEARCH_RESULTS = 8

# Names are indexed by n-grams up to this length. Longer n-grams are more selective but make the index larger.
_NGRAM_LENGTH = 5

_PEER_GROUP_KEY = ["period", "linha", "escopo", "area", "band_filter"]
_RANKING_KEY = [*_PEER_GROUP_KEY, "focus_filter"]
_COMPARISON_KEY = [*PANEL_KEY, "linha", "escopo", "band_filter"]
_LOOKUP_KEY = [*_COMPARISON_KEY, "focus_filter", "cut"]


def national_percentile(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute, for each place with income and each line, the percentage of such places with a strictly lower share.

    The whole country is a single group, so ranks are computed across tasks rather than in one window partition.
    """
    lines = unpivot_panel(
        load_income_panel(spark, data_dir, warehouse).filter(col("massa_total") != 0)
    )
    shares = materialize(
        lines.select(
            *PANEL_KEY,
            "linha",
            zeroifnull(when(col("n") > 0, col("part"))).alias("part"),
        )
    )
    return (
        with_count_below(shares, ["period", "linha"], "part", spread_by="cod_ibge")
        .withColumnRenamed("group_size", "n_places")
        .withColumn("percentile", 100 * col("n_below") / col("n_places"))
    )


def share_distribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, n_bins: int = 20
) -> DataFrame:
    """Build a histogram of places and population by each line's share, per size band, in 5% bins by default.

    Only places that have the line are counted. Shares outside [0, 1], which refunds can cause, are clamped to the end bins.
    """
    panel = load_income_panel(spark, data_dir, warehouse, with_population=True)
    places = panel.filter((col("massa_total") > 0) & col("porte").isNotNull())

    raw_bin = floor(n_bins * col("massa") / col("massa_total"))
    bin_no = least(greatest(raw_bin, lit(0)), lit(n_bins - 1)).cast("int")
    line_window = Window.partitionBy("period", "porte", "linha")
    cumulative_places = F.sum("n_places").over(line_window.orderBy("bin_no"))
    return (
        unpivot_panel(places, "porte", "pop_total", "massa_total")
        .filter(col("n") > 0)
        .groupBy("period", "porte", "linha", bin_no.alias("bin_no"))
        .agg(count("*").alias("n_places"), F.sum("pop_total").alias("population"))
        .withColumn("from_part", col("bin_no") / n_bins)
        .withColumn(
            "cumulative_pct",
            100 * cumulative_places / F.sum("n_places").over(line_window),
        )
    )


def exposure_by_size_band(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    top: int = LONG_RANKING_SIZE,
) -> DataFrame:
    """Return the ``top`` places in each size band by share of income from each line and from the municipal payroll."""
    panel = load_income_panel(spark, data_dir, warehouse, with_population=True)
    places = panel.filter((col("massa_total") > 0) & col("porte").isNotNull())

    measures = [
        struct(
            lit(key).alias("measure"),
            col(f"{key}_n").alias("n"),
            col(f"{key}_massa").alias("massa"),
        )
        for key in (*(line.key for line in INCOME_LINES), "salario_publico_municipal")
    ]
    window = Window.partitionBy("period", "porte", "measure")
    return (
        places.select(
            *PANEL_KEY, "porte", "nome", "uf", "massa_total", inline(array(*measures))
        )
        .filter(col("n") > 0)
        .withColumn("part", share(col("massa"), col("massa_total")))
        .withColumn(
            "rank_no",
            row_number().over(window.orderBy(desc("part"), "nome", "cod_ibge")),
        )
        .select(
            "period",
            "porte",
            "measure",
            "rank_no",
            "cod_ibge",
            "nome",
            "uf",
            "massa",
            "part",
        )
        .withColumns(
            {
                "n_ranked": count("*").over(window),
                "median_part": median("part").over(window),
            }
        )
        .filter(col("rank_no") <= top)
    )


def _encode_filter_key(value: Column | str) -> Column:
    """Encode a filter as a join key: "=value", or "any" if null. The prefix keeps user input from colliding with "any"."""
    return coalesce(concat(lit("="), value), lit("any"))


def _matching_filter_keys(*attribute_cols: str) -> Column:
    """Return the filter keys that match a place: "any", plus one for each of ``attribute_cols``."""
    return array_distinct(array(lit("any"), *map(_encode_filter_key, attribute_cols)))


def _requested_area() -> Column:
    """Return the target place's state, its region or the whole country, depending on the lookup's scope."""
    scope = col("escopo")
    return (
        when(scope == "estado", col("uf"))
        .when(scope == "regiao", col("regiao"))
        .otherwise(NATIONAL_SCOPE)
    )


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Normalize user lookups into queries whose options are all equi-join keys."""
    return lookups.select(
        "lookup_id",
        col("competencia").alias("period"),
        "cod_ibge",
        "linha",
        when(col("escopo").isin("estado", "regiao"), col("escopo"))
        .otherwise(NATIONAL_SCOPE)
        .alias("escopo"),
        _encode_filter_key("porte").alias("band_filter"),
        _encode_filter_key("foco").alias("focus_filter"),
        when(col("expandido"), LONG_RANKING_SIZE)
        .otherwise(SHORT_RANKING_SIZE)
        .alias("cut"),
    )


def _explode_peer_groups(lines: DataFrame) -> DataFrame:
    """Explode each line with a positive count into one row per peer group that its place belongs to."""
    nonempty_lines = lines.filter(col("n") > 0).fillna(0, "part")
    return explode_scopes(nonempty_lines).withColumn(
        "band_filter", explode(_matching_filter_keys("porte"))
    )


def compare_with_peers(lines: DataFrame, queries: DataFrame) -> DataFrame:
    """Compute the peer count, median peer share and target place's percentile for each distinct comparison.

    A target may be outside its peer group, so it is unioned in with a null ``peer_part``, which the aggregates ignore.
    """
    targets = (
        queries.select(_COMPARISON_KEY)
        .distinct()
        .join(lines, [*PANEL_KEY, "linha"])
        .withColumn("area", _requested_area())
        .select(
            *_PEER_GROUP_KEY,
            "cod_ibge",
            when(col("n") > 0, zeroifnull("part")).alias("part"),
        )
    )
    peers = _explode_peer_groups(lines).select(
        *_PEER_GROUP_KEY, "part", col("part").alias("peer_part")
    )

    window = Window.partitionBy(*_PEER_GROUP_KEY)
    n_peers = count("peer_part").over(window)
    n_below = n_peers - count("peer_part").over(window.orderBy(desc("part")))
    return (
        targets.unionByName(peers, allowMissingColumns=True)
        .select(
            *_COMPARISON_KEY,
            n_peers.alias("n_peers"),
            median("peer_part").over(window).alias("median_part"),
            col("part").alias("target_part"),
            when(col("part").isNotNull(), safe_divide(100 * n_below, n_peers)).alias(
                "percentile"
            ),
        )
        .filter(col("cod_ibge").isNotNull())
    )


def peer_comparison(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return, for each lookup, the target place's peer count, the median peer share and its percentile among peers."""
    queries = parse_lookups(
        spark.read.schema(schemas.PLACE_LOOKUPS_SCHEMA).parquet(
            f"{data_dir}/place_lookups.parquet"
        )
    )
    panel = load_income_panel(spark, data_dir, warehouse, with_population=True)

    lines = materialize(unpivot_panel(panel, "uf", "regiao", "porte"))
    results = queries.join(
        materialize_lookup(compare_with_peers(lines, queries)), _COMPARISON_KEY
    )
    return results.select(
        "lookup_id", "n_peers", "median_part", "target_part", "percentile"
    )


def rank_peers(lines: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per query and peer shown in its ranking: the top N by share, plus the target place.

    The query's ``cod_ibge`` is renamed to ``target``. ``lines`` must include ``leader``, each place's top line by share.
    """
    scoped_queries = (
        queries.join(
            materialize_lookup(lines.select(*PANEL_KEY, "linha", "uf", "regiao")),
            [*PANEL_KEY, "linha"],
        )
        .select(*queries.columns, _requested_area().alias("area"))
        .withColumnRenamed("cod_ibge", "target")
    )
    window = Window.partitionBy(*_RANKING_KEY)
    rankings = (
        _explode_peer_groups(lines)
        .withColumn(
            "focus_filter", explode(_matching_filter_keys("uf", "regiao", "leader"))
        )
        .join(scoped_queries.select(_RANKING_KEY).distinct(), _RANKING_KEY, "left_semi")
        .withColumn(
            "rank_no",
            row_number().over(window.orderBy(desc("part"), "nome", "cod_ibge")),
        )
        .withColumn("n_ranked", count("*").over(window))
        .drop("n", "regiao", "porte", "leader")
    )

    # Top-ranked rows share one slot key and every other place gets its own, so each query joins to at most two slots.
    keyed_rankings = rankings.withColumn(
        "slot",
        _encode_filter_key(when(col("rank_no") > LONG_RANKING_SIZE, col("cod_ibge"))),
    )
    return (
        scoped_queries.withColumn("slot", explode(_matching_filter_keys("target")))
        .join(materialize_lookup(keyed_rankings), [*_RANKING_KEY, "slot"])
        .withColumn("is_target", col("cod_ibge") == col("target"))
        .filter((col("rank_no") <= col("cut")) | col("is_target"))
    )


def exposure_ranking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return, for each lookup, the top peers by a line's share, plus the target place even if it ranks below the cutoff."""
    queries = parse_lookups(
        spark.read.schema(schemas.PLACE_LOOKUPS_SCHEMA).parquet(
            f"{data_dir}/place_lookups.parquet"
        )
    )
    panel = load_income_panel(spark, data_dir, warehouse, with_population=True)

    panel = panel.withColumn("leader", sort_lines_by_share()[0]["linha"])
    place_cols = [
        "nome",
        "uf",
        "regiao",
        "porte",
        "pop_total",
        "massa_per_capita",
        "leader",
    ]
    lines = materialize(
        unpivot_panel(panel, *place_cols).drop("unidade", "medio", "por100")
    )

    display_cols = ["nome", "uf", "pop_total", "part", "massa", "massa_per_capita"]
    return rank_peers(lines, queries).select(
        "lookup_id", "cod_ibge", "rank_no", "is_target", "n_ranked", *display_cols
    )


def resolve_lookups(lookups: DataFrame, warehouse: str) -> DataFrame:
    """Build the full result for each lookup using only the site's published files, and therefore their rounded values.

    Each distinct query is computed once. ``found`` is false for a lookup that matches no published place and line.
    """
    catalogue = Catalogue(lookups.sparkSession, warehouse)
    index = catalogue.read("index").withColumnRenamed("id", "cod_ibge")
    documents = catalogue.read("documents")

    top_line = sort_lines_desc(
        {line: zeroifnull(f"linhas.{line.key}.part") for line in COMPOSITION_ORDER}
    )[0]["linha"]
    places = materialize(
        documents.select(*PANEL_KEY, top_line.alias("leader")).join(
            index.drop("seq", "pop", "pop18"), PANEL_KEY
        )
    )
    metrics = flatten_documents(documents).select(
        *PANEL_KEY, "linha", "n", "massa_total", "massa", "part"
    )
    lines = materialize(metrics.join(places, PANEL_KEY))

    queries = parse_lookups(lookups)
    matched_queries = materialize(
        queries.select(_LOOKUP_KEY).distinct().join(lines, [*PANEL_KEY, "linha"])
    )
    rankings = (
        rank_peers(
            lines.drop("massa_total", "massa"), matched_queries.select(_LOOKUP_KEY)
        )
        .withColumnsRenamed({"cod_ibge": "peer", "target": "cod_ibge"})
        .groupBy(_LOOKUP_KEY)
        .agg(
            sort_array(collect_list(struct("rank_no", "peer")))["peer"].alias(
                "ranking"
            ),
            F.max(when(col("is_target"), col("rank_no"))).alias("rank_no"),
        )
    )
    top_line_key = ["period", "escopo", "area", "band_filter", "leader"]
    top_line_counts = (
        explode_scopes(places)
        .withColumn("band_filter", explode(_matching_filter_keys("porte")))
        .groupBy(top_line_key)
        .agg(count("*").alias("n_same_line"))
    )
    results = (
        matched_queries.withColumn("area", _requested_area())
        .join(compare_with_peers(lines, matched_queries), _COMPARISON_KEY)
        .join(rankings, _LOOKUP_KEY, "left")
        .join(top_line_counts, top_line_key, "left")
        .select(
            *_LOOKUP_KEY,
            lit(True).alias("found"),
            "nome",
            "massa_total",
            "massa",
            "part",
            "n_peers",
            "median_part",
            "percentile",
            coalesce("ranking", array()).alias("ranking"),
            "rank_no",
            col("leader").alias("top_line"),
            zeroifnull("n_same_line").alias("n_same_line"),
        )
    )
    return (
        queries.join(materialize_lookup(results), _LOOKUP_KEY, "left")
        .drop(*_LOOKUP_KEY)
        .fillna(False, "found")
    )


def answers_from_published_site(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Resolve every lookup from the site's files, returning the place's metrics, peer statistics, ranking and top line.

    Periods that have no release in ``warehouse`` are released first.
    """
    lookups = spark.read.schema(schemas.PLACE_LOOKUPS_SCHEMA).parquet(
        f"{data_dir}/place_lookups.parquet"
    )
    return resolve_lookups(
        lookups, release_missing_periods(spark, data_dir, warehouse).warehouse
    )


def search_key(text: Column) -> Column:
    """Lowercase the text and strip accents, preserving punctuation and spaces."""

    @arrow_udf(StringType())
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    # Marked nondeterministic only to stop Catalyst from pushing the UDF below the deduplication step.
    return lower(
        regexp_replace(
            decompose.asNondeterministic()(text),
            r"\p{InCombiningDiacriticalMarks}+",
            "",
        )
    )


def search_places(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return up to eight places per search term, ignoring case and accents, with prefix matches and larger places first.

    Each distinct term is resolved once. Its leading n-gram is equi-joined to an n-gram index of place names, and the
    candidates are then filtered on the full term. Places and their population come from the raw tables, which cover
    every year, falling back to the releases in ``warehouse``.
    """
    lookups = spark.read.schema(schemas.PLACE_LOOKUPS_SCHEMA).parquet(
        f"{data_dir}/place_lookups.parquet"
    )
    if warehouse and not FileSystem(spark, data_dir).exists(
        f"{data_dir}/population.parquet"
    ):
        catalogue = Catalogue(spark, warehouse)
        panel = catalogue.read("panel").withColumn("ano", substring("period", 1, 4))
        dimension = catalogue.read("panel", catalogue.periods[-1:])
        population_totals = panel.groupBy("ano", "cod_ibge").agg(
            max_by("pop_total", "period").alias("pop_total")
        )
    else:
        population = spark.read.schema(schemas.POPULATION_SCHEMA).parquet(
            f"{data_dir}/population.parquet"
        )
        dimension = flatten_places(
            spark.read.schema(schemas.PLACES_SCHEMA).parquet(
                f"{data_dir}/places.parquet"
            )
        )
        population_totals = sum_population(population, dimension)

    ngram_lengths = range(MIN_TERM_LENGTH, _NGRAM_LENGTH + 1)
    ngrams = transform(
        sequence(lit(1), F.length("name_key")),
        lambda start: array(
            *(substring("name_key", start, length) for length in ngram_lengths)
        ),
    )
    name_index = dimension.select(
        "cod_ibge", "nome", "uf", search_key(col("nome")).alias("name_key")
    ).withColumn("piece", explode(array_distinct(flatten(ngrams))))

    queries = lookups.select(
        "lookup_id",
        substring("competencia", 1, 4).alias("ano"),
        trim("termo").alias("typed"),
    )
    relevance_window = Window.partitionBy("ano", "typed").orderBy(
        desc("is_prefix"), zeroifnull("pop_total").desc(), "nome", "cod_ibge"
    )
    hits = (
        queries.select("ano", "typed")
        .distinct()
        .withColumn("term", search_key(col("typed")))
        .filter(F.length("term") >= MIN_TERM_LENGTH)
        .withColumn("piece", substring("term", 1, _NGRAM_LENGTH))
        .join(materialize_lookup(name_index), "piece")
        .filter(col("name_key").contains(col("term")))
        .join(population_totals, ["ano", "cod_ibge"], "left")
        .withColumn("is_prefix", col("name_key").startswith(col("term")))
        .withColumn("rank_no", row_number().over(relevance_window))
        .filter(col("rank_no") <= MAX_SEARCH_RESULTS)
        .select("ano", "typed", "rank_no", "cod_ibge", "nome", "uf", "is_prefix")
    )
    return queries.join(materialize_lookup(hits), ["ano", "typed"]).drop("ano", "typed")
