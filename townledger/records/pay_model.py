"""Impute December pay from job features for the many public jobs that report no pay at all.

Each feature is target-encoded: a category's effect is the smoothed mean of centred log pay among its jobs. The effects
are a lookup table joined back to the jobs, which scales to any number of occupations or employers. A linear regression
on the eight encoded features then weights them, since they are correlated.
"""

import logging
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    rint,
    substring,
    trim,
    when,
)

from townledger import schemas
from townledger.columns import CENT, MONEY_TYPE, share, parse_unsigned_int
from townledger.domain import MINIMUM_WAGE
from townledger.execution import materialize_lookup, materialize, new_run_dir
from townledger.records.payroll import clean_jobs, with_sector
from townledger.records.places import flatten_places
from townledger.storage import new_version, collect_periods, read_current

FEATURES = (
    "occupation",
    "occupation_group",
    "schooling",
    "age",
    "hours",
    "legal_form",
    "level",
    "state",
)

# Target encoding smoothing: a pseudo-count of jobs at the global mean that is added to every category.
_PRIOR_JOBS = 5

# A minimal ridge penalty that keeps the fit stable when features are perfectly collinear.
_L2_PENALTY = 1e-6

_log = logging.getLogger(__name__)


class PayModel(NamedTuple):
    """Linear model of log pay in minimum wages: the ``intercept`` plus each feature's weight times its effect.

    ``effects`` holds the target encodings as ``trait, value, effect`` rows.
    """

    intercept: float
    weights: dict[str, float]
    effects: DataFrame


def build_job_features(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the jobs flagged ``is_kept`` with their ``FEATURES`` and their year's ``minimum_wage``.

    Neither pay column is a feature. Pay is modelled in multiples of the minimum wage so that it is comparable across
    years. A year with no known minimum wage falls back to the nearest year's.
    """
    jobs = with_sector(clean_jobs(records)).filter(col("is_kept"))
    features = {
        "occupation": trim("ocupacao"),
        "occupation_group": substring(trim("ocupacao"), 1, 1),
        "schooling": trim("escolaridade"),
        "age": floor(parse_unsigned_int(col("idade")) / 5).cast("string"),
        "hours": trim("horas"),
        "legal_form": col("nat_jur"),
        "level": concat("setor", "esfera"),
        "state": col("uf"),
    }
    nearest_year = least(
        greatest("ano", lit(min(MINIMUM_WAGE))), lit(max(MINIMUM_WAGE))
    )
    minimum_wages = map_from_arrays(
        lit(list(MINIMUM_WAGE)), lit(list(MINIMUM_WAGE.values()))
    )
    return (
        jobs.join(dimension, col("cod_mun6") == substring("cod_ibge", 1, 6), "left")
        .withColumns({**features, "minimum_wage": minimum_wages[nearest_year]})
        .fillna("", list(FEATURES))
    )


def with_effects(jobs: DataFrame, effects: DataFrame) -> DataFrame:
    """Add a target-encoded ``<feature>_effect`` column for each feature, using 0 for unseen categories."""
    for feature in FEATURES:
        feature_effects = (
            effects.filter(col("trait") == feature)
            .select("value", "effect")
            .toDF(feature, f"{feature}_effect")
        )
        jobs = jobs.join(feature_effects, feature, "left").fillna(
            0.0, f"{feature}_effect"
        )
    return jobs


def fit_pay_model(jobs: DataFrame) -> PayModel | None:
    """Fit the model on all jobs with positive December pay, or return ``None`` if there are none.

    Jobs with identical features are aggregated into one weighted row, which leaves the fit unchanged.
    """
    n_jobs = col("n_jobs")
    log_pay = col("log_pay")
    training_data = materialize(
        jobs.filter(col("december_cents") > 0)
        .groupBy(*FEATURES)
        .agg(
            count("*").alias("n_jobs"),
            avg(log(col("december_cents") / 100 / col("minimum_wage"))).alias(
                "log_pay"
            ),
        )
    )
    global_mean = training_data.agg(F.sum(n_jobs * log_pay) / F.sum(n_jobs)).first()[0]
    if global_mean is None:
        return None

    # Round so that a constant feature has an effect of exactly zero rather than floating-point noise.
    effects = materialize_lookup(
        training_data.unpivot(["n_jobs", "log_pay"], list(FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .agg(
            F.round(
                F.sum(n_jobs * (log_pay - global_mean)) / (F.sum(n_jobs) + _PRIOR_JOBS),
                9,
            ).alias("effect")
        )
    )
    assembler = VectorAssembler(
        inputCols=[f"{feature}_effect" for feature in FEATURES], outputCol="features"
    )
    regression = LinearRegression(
        labelCol="log_pay", weightCol="n_jobs", solver="normal", regParam=_L2_PENALTY
    )
    fitted = regression.fit(assembler.transform(with_effects(training_data, effects)))
    return PayModel(
        fitted.intercept,
        dict(zip(FEATURES, fitted.coefficients.toArray().tolist())),
        effects,
    )


def predict_latest_public_jobs(
    records: DataFrame, dimension: DataFrame
) -> tuple[DataFrame, PayModel | None]:
    """Return the latest year's public jobs with their ``predicted_pay``, and the model, trained on earlier years only.

    Predictions are rounded to the cent but never to zero, and are null if there is no training data.
    """
    years = sorted(row.ano for row in records.select("ano").distinct().collect())
    if unknown_years := [year for year in years if year not in MINIMUM_WAGE]:
        _log.warning(
            "no minimum wage is known for %s; pay is scaled by the nearest known year's",
            ", ".join(unknown_years),
        )

    jobs = build_job_features(records, dimension)
    latest_year = max(years, default=None)
    model = fit_pay_model(jobs.filter(col("ano") < latest_year))
    public_jobs = jobs.filter((col("ano") == latest_year) & (col("setor") == "publico"))
    if model is None:
        return public_jobs.withColumn("predicted_pay", lit(None).cast("double")), None

    log_pay = model.intercept + sum(
        weight * col(f"{feature}_effect") for feature, weight in model.weights.items()
    )
    pay = greatest(rint(100 * exp(log_pay) * col("minimum_wage")), lit(1)) / 100
    return (
        with_effects(public_jobs, model.effects).withColumn("predicted_pay", pay),
        model,
    )


def impute_december_pay(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict December pay for the latest year's public jobs using a model trained on earlier years.

    Writes the model, the predictions and the prediction error on jobs that do report pay to the warehouse.
    """
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )
    warehouse = warehouse or new_run_dir(spark)

    jobs, model = predict_latest_public_jobs(records, dimension)
    if model is not None:
        weights = map_from_arrays(
            lit(list(model.weights)), lit(list(model.weights.values()))
        )
        terms = model.effects.withColumns(
            {"weight": weights[col("trait")], "intercept": lit(model.intercept)}
        )
        with new_version(terms, f"{warehouse}/models/december_pay") as version_dir:
            terms.write.parquet(version_dir)

    reported_pay = (col("december_cents") * CENT).cast(MONEY_TYPE).alias("remun_dez")
    predictions = jobs.select(
        "ano",
        "cod_mun6",
        "nat_jur",
        *schemas.JOB_FEATURE_FIELDS,
        reported_pay,
        "predicted_pay",
    )
    with new_version(predictions, f"{warehouse}/models/predicted_pay") as version_dir:
        predictions.write.parquet(version_dir)
    predictions = read_current(spark, f"{warehouse}/models/predicted_pay")

    metrics = (
        predictions.filter(col("remun_dez") > 0)
        .groupBy("ano")
        .agg(
            count("*").alias("n_labelled"),
            avg(F.abs(log(col("predicted_pay") / col("remun_dez")))).alias(
                "mean_abs_log_error"
            ),
        )
    )
    with new_version(
        metrics,
        f"{warehouse}/models/december_pay_error",
        collect_periods(predictions, "ano"),
    ) as version_dir:
        metrics.write.partitionBy("ano").parquet(version_dir)
    return predictions


def estimated_public_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's missing public payroll by imputing pay for jobs that report neither pay figure."""
    records = spark.read.schema(schemas.JOB_RECORDS_SCHEMA).parquet(
        f"{data_dir}/job_records.parquet"
    )
    dimension = flatten_places(
        spark.read.schema(schemas.PLACES_SCHEMA).parquet(f"{data_dir}/places.parquet")
    )

    jobs, _ = predict_latest_public_jobs(records, dimension)
    reported_cents = coalesce("fallback_cents", "december_cents", lit(0))
    imputed_cents = when(
        reported_cents == 0, rint(100 * col("predicted_pay")).cast("bigint")
    ).otherwise(0)
    return (
        jobs.filter(col("cod_ibge").isNotNull())
        .groupBy("ano", "cod_ibge")
        .agg(
            count("*").alias("n_jobs"),
            count_if(reported_cents == 0).alias("n_unreported"),
            (F.sum(reported_cents) * CENT).cast(MONEY_TYPE).alias("reported_amount"),
            (F.sum(imputed_cents) * CENT).cast(MONEY_TYPE).alias("imputed_amount"),
        )
        .withColumn(
            "reported_part",
            share(
                col("reported_amount"), col("reported_amount") + col("imputed_amount")
            ),
        )
    )
