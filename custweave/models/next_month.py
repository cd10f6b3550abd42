"""Predict each username's purchase propensity and spend for an upcoming month.

The models are trained on the last month of history: features are computed as of the start of that month, and purchases
during it are the label. Scoring uses the same features computed as of the end of the history. Rows from the target
month are used only to report actual outcomes.
"""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from custweave.functions.numbers import sum_or_zero
from custweave.functions.times import timestamp_literal
from custweave.models.training import to_feature_vector
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.sinks.scratch import cached, materialize
from custweave.sources.tables import read_transactions, read_visits

LOOKBACK_DAYS = (10, 30, 60, 120)
# L2 regularization strength, expressed as a number of examples, so it only matters for small training sets.
_PRIOR_EXAMPLES = 5


def _build_events(visits: DataFrame, transactions: DataFrame, until: date) -> DataFrame:
    events = union_by_name(
        visits.select(
            "username", col("visited_at").alias("time"), lit(True).alias("visit")
        ),
        transactions.select(
            "username",
            col("txn_at").alias("time"),
            when(col("amount") > 0, col("amount")).alias("paid"),
        ),
    )
    valid_events = filter_not_null(events, "username").filter(
        col("time") < timestamp_literal(until)
    )
    return valid_events.withColumn("day", col("time").cast("date"))


def _aggregate_features(as_of: date) -> Column:
    """Aggregate a username's events before `as_of` into a feature array, or null if there are none."""
    age = when(col("day") < as_of, date_diff(lit(as_of), "day"))
    max_lookback = lit(max(LOOKBACK_DAYS))
    visit_age = when(col("visit"), age)
    purchase_age = when(col("paid").isNotNull(), age)

    features = [log1p(least(F.max(age), max_lookback))]
    for event_age in (visit_age, purchase_age):
        features += [log1p(count_if(event_age <= days)) for days in LOOKBACK_DAYS]
        features.append(log1p(least(F.min(event_age), max_lookback)))
    # Interaction terms: inactivity matters more for previously active users, and average price more for recent buyers.
    features.append(
        log1p(least(F.min(age), max_lookback)) * log1p(count_if(age <= max_lookback))
    )
    # Average the logs as integer thousandths so the result does not depend on row order.
    scaled_log_price = when(
        purchase_age.isNotNull(), (log1p("paid") * 1000).cast("long")
    )
    avg_log_price = coalesce(avg(scaled_log_price) / 1000, lit(0.0))
    features += [avg_log_price, avg_log_price * log1p(count_if(purchase_age <= 60))]
    return when(F.min(age).isNotNull(), array(*features))


def _build_training_examples(
    visits: DataFrame, transactions: DataFrame, month: date
) -> DataFrame:
    """Return `current` and `earlier` features, and spend in the month after each, for every username with history."""
    if month.day != 1:
        raise ValueError("a month is named by its first day")
    previous_month = (month - timedelta(1)).replace(day=1)
    next_month = (month + timedelta(31)).replace(day=1)

    def sum_spend(start: date, end: date) -> Column:
        return sum_or_zero(
            when((col("day") >= start) & (col("day") < end), col("paid"))
        )

    examples = (
        _build_events(visits, transactions, until=next_month)
        .groupBy("username")
        .agg(
            _aggregate_features(previous_month).alias("earlier"),
            sum_spend(previous_month, month).alias("earlier_spend"),
            _aggregate_features(month).alias("current"),
            sum_spend(month, next_month).alias("actual_spend"),
        )
    )
    return materialize(filter_not_null(examples, "current"))


def _fit_and_predict(examples: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a GLM and add `prediction`, clipped to the label range.

    Falls back to the mean label over all examples if the training set is empty or its labels are constant.
    """
    training = filter_not_null(examples, "earlier").select(
        to_feature_vector("earlier"), label.cast("double").alias("label")
    )
    with cached(training):
        n_examples, min_label, max_label = training.agg(
            count("label"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            [mean_label] = examples.agg(avg(label.cast("double"))).first()
            return examples.withColumn("prediction", lit(mean_label).cast("double"))
        model = GeneralizedLinearRegression(
            family=family, regParam=_PRIOR_EXAMPLES / n_examples, tol=1e-3
        ).fit(training)
    predictions = model.transform(examples.select("*", to_feature_vector("current")))
    return predictions.withColumn(
        "prediction", least(greatest("prediction", lit(min_label)), lit(max_label))
    )


def predict_purchase_propensity(
    visits: DataFrame, transactions: DataFrame, month: date
) -> DataFrame:
    """Return each username's purchase probability for `month`, by logistic regression, and whether it `bought`."""
    predictions = _fit_and_predict(
        _build_training_examples(visits, transactions, month),
        col("earlier_spend") > 0,
        "binomial",
    )
    return predictions.select(
        "username",
        col("prediction").alias("score"),
        (col("actual_spend") > 0).alias("bought"),
    )


def forecast_spend(
    visits: DataFrame, transactions: DataFrame, month: date
) -> DataFrame:
    """Return each username's forecast and actual spend for `month`. Fits log spend to limit bulk buyers' influence."""
    predictions = _fit_and_predict(
        _build_training_examples(visits, transactions, month),
        log1p("earlier_spend"),
        "gaussian",
    )
    return predictions.select(
        "username", expm1("prediction").alias("forecast_spend"), "actual_spend"
    )


def query_purchase_propensity(
    spark: SparkSession, tables: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict how likely each username is to make a purchase in the next month."""
    return predict_purchase_propensity(
        read_visits(spark, tables), read_transactions(spark, tables), month
    )


def query_spend_forecast(
    spark: SparkSession, tables: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Forecast each username's spend in the next month."""
    return forecast_spend(
        read_visits(spark, tables), read_transactions(spark, tables), month
    )
