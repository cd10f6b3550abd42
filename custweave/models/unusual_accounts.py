"""Detect anomalous accounts, such as shared logins and bulk bookers, before totals are published."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_diff,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from custweave.functions.numbers import sum_or_zero
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_transactions, read_visits

BEHAVIOR_FEATURES = (
    "visits",
    "transactions",
    "events_per_day",
    "refunds",
    "usual_purchase",
    "largest_purchase",
)
# Accounts beyond this Mahalanobis distance are excluded from the next estimate of the mean and covariance.
_MAX_INLIER_DISTANCE = 5.0
_ESTIMATION_PASSES = 2
# Added to each variance so that near-constant features do not inflate small deviations.
_VARIANCE_FLOOR = 0.1


def _build_account_features(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return raw totals and log-scaled features per username. Purchase features are null if there are no purchases."""
    events = union_by_name(
        visits.select(
            "username", col("visited_at").alias("time"), lit(True).alias("visit")
        ),
        transactions.select(
            "username", col("txn_at").alias("time"), lit(False).alias("visit"), "amount"
        ),
    )
    amount = col("amount")
    event_date = col("time").cast("date")
    purchase_amount = when(amount > 0, amount.cast("double"))
    n_visits = count_if("visit")
    n_transactions = count_if(~col("visit"))
    smoothed_span_days = (
        coalesce(date_diff(F.max(event_date), F.min(event_date)), lit(0)) + 7
    )
    features = {
        "visits": n_visits,
        "transactions": n_transactions,
        "events_per_day": (n_visits + n_transactions) / smoothed_span_days,
        "refunds": sum_or_zero(when(amount < 0, -amount)),
        "usual_purchase": avg(purchase_amount),
        "largest_purchase": F.max(purchase_amount),
    }
    return (
        filter_not_null(events, "username")
        .groupBy("username")
        .agg(
            n_visits.alias("n_visits"),
            n_transactions.alias("n_transactions"),
            F.sum(amount).alias("amount_sum"),
            *(log1p(features[name]).alias(name) for name in BEHAVIOR_FEATURES),
        )
    )


def _feature_deviations(centre: np.ndarray) -> list[Column]:
    """Return each feature's deviation from `centre`. Null features have zero deviation."""
    return [
        coalesce(col(name) - value, lit(0.0))
        for name, value in zip(BEHAVIOR_FEATURES, centre.tolist())
    ]


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance of an account's features from the mean."""
    deviations = _feature_deviations(mean)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * deviation for weight, deviation in zip(row[: i + 1], deviations))
        for i, row in enumerate(whitening)
    ]
    return sqrt(sum(component**2 for component in whitened))


def _estimate_robust_moments(accounts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the feature mean and covariance, then refit without outliers so that they cannot mask each other."""
    medians = accounts.agg(
        *(percentile_approx(name, 0.5, 100) for name in BEHAVIOR_FEATURES)
    ).first()
    mean = np.array([median or 0.0 for median in medians])
    covariance = np.eye(len(BEHAVIOR_FEATURES))
    moments = [
        array(*map(avg, BEHAVIOR_FEATURES)),
        array(
            *(
                array(*(avg(col(a) * col(b)) for b in BEHAVIOR_FEATURES))
                for a in BEHAVIOR_FEATURES
            )
        ),
    ]
    for iteration in range(_ESTIMATION_PASSES):
        inliers = (
            accounts.filter(
                _mahalanobis_distance(mean, covariance) <= _MAX_INLIER_DISTANCE
            )
            if iteration
            else accounts
        )
        mean_shift, second_moments = (
            inliers.select(_feature_deviations(mean))
            .toDF(*BEHAVIOR_FEATURES)
            .agg(*moments)
            .first()
        )
        if None in mean_shift:
            break
        mean = mean + mean_shift
        covariance = (
            np.array(second_moments)
            - np.outer(mean_shift, mean_shift)
            + _VARIANCE_FLOOR * np.eye(len(BEHAVIOR_FEATURES))
        )
    return mean, covariance


def score_account_anomalies(
    visits: DataFrame, transactions: DataFrame, review_threshold: float = 6.0
) -> DataFrame:
    """Return each username's anomaly `score`: its Mahalanobis distance from the mean, in standard deviations.

    `main_signal` is the feature with the largest absolute z-score. `needs_review` flags scores above the threshold.
    """
    accounts = materialize(_build_account_features(visits, transactions))
    mean, covariance = _estimate_robust_moments(accounts)
    abs_z_scores = [
        struct((F.abs(deviation) / stddev).alias("size"), lit(name).alias("habit"))
        for name, deviation, stddev in zip(
            BEHAVIOR_FEATURES,
            _feature_deviations(mean),
            np.sqrt(covariance.diagonal()).tolist(),
        )
    ]
    scored_df = accounts.withColumns(
        {
            "score": _mahalanobis_distance(mean, covariance),
            "main_signal": greatest(*abs_z_scores)["habit"],
        }
    )
    return scored_df.drop(*BEHAVIOR_FEATURES).withColumn(
        "needs_review", col("score") > review_threshold
    )


def query_unusual_account_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each username by how far it deviates from typical visit and spending patterns."""
    return score_account_anomalies(
        read_visits(spark, tables), read_transactions(spark, tables)
    )
