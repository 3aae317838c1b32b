"""Predict the probability that a customer orders again within a horizon.

Three models are trained at earlier cutoffs, where the labels are already known, and a customer's score is their
median prediction. The label windows do not overlap, so an outlier day, such as a promotion or a date backfilled
by a migration, counts in full but affects only one model. Order lines after the cutoff never leak into a score.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.functions.dates import day_literal, within
from smelthouse.plans.layers import Layers
from smelthouse.reports.customers import get_order_lines_until, filter_known_customers
from smelthouse.storage.scratch import pin

YEAR = timedelta(days=365)
ONE_DAY = timedelta(days=1)

# Order days are counted over the full history and over each of these trailing windows.
LOOKBACK_WINDOWS_DAYS = (91, 365)
REG_PARAM = 0.001
NUM_TRAINING_CUTOFFS = 3


def repeat_purchase_scores(
    layers: Layers, cutoff: date, horizon_end: date
) -> DataFrame:
    """Return a ``score`` and the actual ``bought_again`` label for every customer who had ordered by ``cutoff``."""
    if not cutoff < horizon_end <= cutoff + YEAR:
        raise ValueError(
            "the horizon must end after the cutoff, and at most a year after it"
        )
    customers = pin(build_feature_snapshots(layers, cutoff, horizon_end))

    def fit_and_predict(index: int) -> Column:
        snapshot = customers.select(F.col("earlier")[index].alias("then")).filter(
            F.isnotnull("then.recency_days")
        )
        label = F.col("then.bought_again").cast("int").alias("label")
        train_df = snapshot.select(
            array_to_vector(F.col("then.features")).alias("features"), label
        )
        return _fit_purchase_probability(train_df, F.col("now.features"))

    probabilities = F.array(
        *map_jobs(customers.sparkSession, fit_and_predict, range(NUM_TRAINING_CUTOFFS))
    )
    score = F.sort_array(probabilities)[NUM_TRAINING_CUTOFFS // 2]
    return customers.select(
        "customer_id", "now.recency_days", "now.bought_again", score.alias("score")
    )


def build_feature_snapshots(
    layers: Layers, cutoff: date, horizon_end: date
) -> DataFrame:
    """Build point-in-time features and labels for each customer.

    ``now`` is the snapshot at ``cutoff``. ``earlier`` holds the training snapshots, each one horizon further back.
    """
    shifts = [
        (horizon_end - cutoff) * (index + 1) for index in range(NUM_TRAINING_CUTOFFS)
    ]
    order_days = (
        get_order_lines_until(layers, horizon_end)
        .select("customer_id", "sls_order_dt")
        .distinct()
    )
    snapshots = order_days.groupBy("customer_id").agg(
        _aggregate_features_and_label(cutoff, horizon_end).alias("now"),
        F.array(
            *[
                _aggregate_features_and_label(cutoff - shift, horizon_end - shift)
                for shift in shifts
            ]
        ).alias("earlier"),
    )
    return filter_known_customers(
        snapshots.filter(F.isnotnull("now.recency_days")), layers
    )


def _aggregate_features_and_label(cutoff: date, horizon_end: date) -> Column:
    """Aggregate a customer's order days into features as of ``cutoff`` and a label for the horizon after it."""
    order_date = F.col("sls_order_dt")
    age_days = F.when(
        order_date <= day_literal(cutoff),
        F.datediff(day_literal(cutoff + ONE_DAY), order_date),
    )
    recency, tenure, frequency = (
        F.log1p(agg_func(age_days)) for agg_func in (F.min, F.max, F.count)
    )
    window_frequencies = [
        F.log1p(F.count_if(age_days <= window_days))
        for window_days in LOOKBACK_WINDOWS_DAYS
    ]
    # Add interaction terms because long inactivity is a stronger signal for a frequent buyer than for a rare one.
    features = F.array(
        recency,
        tenure,
        frequency,
        *window_frequencies,
        recency * recency,
        recency * frequency,
    )
    return F.struct(
        F.min(age_days).alias("recency_days"),
        F.bool_or(within(order_date, cutoff + ONE_DAY, horizon_end)).alias(
            "bought_again"
        ),
        features.alias("features"),
    )


def _fit_purchase_probability(train_df: DataFrame, features: Column) -> Column:
    n_examples, n_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=REG_PARAM, tol=1e-4).fit(train_df)
    # The last digits depend on task completion order, so round the coefficients to keep scores reproducible.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    terms = (features[index] * weight for index, weight in enumerate(weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
