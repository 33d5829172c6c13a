"""Models trained on the first batch and used to score later batches."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    lower,
    when,
    xxhash64,
)

from wardbook.model import (
    BATCH_NO,
    MEDICAL_RECORDS,
    PAYMENT_METHODS,
    PAYMENTS,
    SEVERITIES,
    Table,
)
from wardbook.operators.joins import spread_join
from wardbook.plans.hospital import HospitalViews
from wardbook.sources.files import Location
from wardbook.sources.scratch import materialize_with_metrics, new_scratch_path
from wardbook.sources.tables import Source

# Clip log odds so that probabilities stay strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 30

# Prior strength: a diagnosis needs this many records to match the weight of its severity prior.
_PRIOR_RECORDS = 50

_ANY_CATEGORY = "any"


@dataclass(frozen=True)
class PaymentFailureModel:
    """Logistic model of payment failure: log odds = method intercept + `slope` * log(1 + amount)."""

    base: dict[str, float]
    slope: float

    @classmethod
    def train(cls, payments: DataFrame) -> PaymentFailureModel:
        """Fit a logistic regression to cleaned payments in a single pass over the data.

        The likelihood depends only on counts per method and log-amount bin (width 0.1). There are
        fewer than 1,000 bins regardless of table size, so iterating on the driver is cheap.
        """
        has_failed = col("payment_status") == "failed"
        bins = sorted(
            payments.groupBy("method", F.round(log1p("amount"), 1).alias("size"))
            .agg(count("*").alias("trials"), count_if(has_failed).alias("failures"))
            .collect()
        )
        features = [
            [*(row.method == method for method in PAYMENT_METHODS), row.size]
            for row in bins
        ]
        *intercepts, slope = _fit_logistic_regression(
            np.array(features, float).reshape(-1, len(PAYMENT_METHODS) + 1),
            np.array([row.trials for row in bins], float),
            np.array([row.failures for row in bins], float),
        ).tolist()
        return cls(dict(zip(PAYMENT_METHODS, intercepts)), slope)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaymentFailureModel:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).publish_text(json.dumps(asdict(self)))

    def score(self, payments: DataFrame) -> DataFrame:
        """Add the predicted failure `probability` to cleaned payments."""
        intercepts = (
            when(col("method") == method, float(value))
            for method, value in self.base.items()
        )
        log_odds = coalesce(*intercepts) + float(self.slope) * log1p("amount")
        clipped = greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds))
        return payments.withColumn("probability", 1 / (1 + exp(-clipped)))


def _fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit weights by damped Newton steps. A small L2 penalty keeps them finite with no positives."""
    weights = np.zeros(features.shape[1])
    l2_penalty = 0.01
    for _ in range(200):
        probability = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (positives - trials * probability) - l2_penalty * weights
        )
        hessian = features.T * (trials * probability * (1 - probability)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights += step / np.abs(features @ step).max(initial=1)
    return weights


def predict_payment_failure(
    spark: SparkSession, source: Source, model_path: str | None = None
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each payment after batch 1.

    The model is loaded from `model_path` if it exists. Otherwise it is trained and saved.
    """
    hospital = HospitalViews(spark, source)
    path = model_path or new_scratch_path(spark, "model")
    if not Location(spark, path).exists():
        PaymentFailureModel.train(
            _filter_to_first_batch(hospital, PAYMENTS).payments()
        ).save(spark, path)
    scored = PaymentFailureModel.load(spark, path).score(
        hospital.payments().filter(col(BATCH_NO) > 1)
    )
    has_failed = col("payment_status") == "failed"
    return scored.select("payment_id", has_failed.alias("failed"), "probability")


def _filter_to_first_batch(hospital: HospitalViews, table: Table) -> HospitalViews:
    """Return views over batch 1 of `table`.

    Later rows never replace batch 1 rows during deduplication, so training can skip other batches.
    """
    df = hospital.tables[table.name]
    return HospitalViews(df.sparkSession, {table.name: df.filter(col(BATCH_NO) == 1)})


def _get_records_with_cost(hospital: HospitalViews) -> DataFrame:
    severity = col("severity_level")
    cost = col("prescription_cost")
    return hospital.records("diagnosis", "severity_level", "prescription_cost").select(
        BATCH_NO,
        "record_id",
        when(severity.isin(*SEVERITIES), severity)
        .otherwise(_ANY_CATEGORY)
        .alias("severity"),
        xxhash64(lower("diagnosis")).alias("diagnosis"),
        when(cost >= 0, cost).alias("known_cost"),
    )


def estimate_prescription_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the estimated cost of each record after batch 1, along with its actual cost if valid.

    The estimate is the geometric mean cost of batch 1 records with the same severity and diagnosis,
    shrunk towards the severity-level mean for small samples. Costs are skewed, and the geometric
    mean approximates their median. An unknown severity falls back to all severities combined.
    """
    hospital = HospitalViews(spark, source)
    severity = col("severity")
    log_cost = log1p("known_cost").cast("decimal(8,6)")
    cost_stats = (
        _get_records_with_cost(_filter_to_first_batch(hospital, MEDICAL_RECORDS))
        .filter(col("known_cost").isNotNull())
        .withColumn(
            "severity", explode(array_distinct(array(severity, lit(_ANY_CATEGORY))))
        )
        .groupBy("severity", "diagnosis")
        .agg(count("*").alias("n"), F.sum(log_cost).alias("logs"))
    )

    def mean_log_cost(level: str) -> Column:
        log_sum, record_count = (
            F.sum(when(severity == level, col(name))) for name in ("logs", "n")
        )
        return log_sum.cast("double") / record_count

    cost_stats, means = materialize_with_metrics(
        cost_stats,
        "costs",
        **{level: mean_log_cost(level) for level in (*SEVERITIES, _ANY_CATEGORY)},
    )
    severity_priors = (when(severity == level, means[level]) for level in SEVERITIES)
    prior = coalesce(*severity_priors, lit(means[_ANY_CATEGORY] or 0.0))
    total_weight = coalesce("n", lit(0)) + _PRIOR_RECORDS
    smoothed_mean = (coalesce("logs", lit(0)) + _PRIOR_RECORDS * prior) / total_weight
    scoring_df = _get_records_with_cost(hospital).filter(col(BATCH_NO) > 1)
    scoring_df = spread_join(scoring_df, cost_stats, ["severity", "diagnosis"], "left")
    return scoring_df.select(
        "record_id", "known_cost", expm1(smoothed_mean).alias("estimated_cost")
    )
