"""Customer segmentation by visits, purchases and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    when,
)

from custweave.functions.numbers import sum_or_zero
from custweave.models.training import (
    SEED,
    to_feature_vector,
    repartition_deterministically,
)
from custweave.operators.aggregates import union_by_name
from custweave.operators.columns import filter_not_null
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_transactions, read_visits

ENGAGEMENT_METRICS = ("n_visits", "n_purchases", "spend")


def _aggregate_engagement(visits: DataFrame, transactions: DataFrame) -> DataFrame:
    events = union_by_name(
        visits.select("username", "site"), transactions.select("username", "amount")
    )
    purchase_amount = when(col("amount") > 0, col("amount"))
    return (
        filter_not_null(events, "username")
        .groupBy("username")
        .agg(
            count("site").alias("n_visits"),
            count(purchase_amount).alias("n_purchases"),
            sum_or_zero(purchase_amount).alias("spend"),
        )
    )


def segment_customers(
    visits: DataFrame, transactions: DataFrame, n_segments: int = 5
) -> DataFrame:
    """Return each username's engagement metrics and `segment`, using k-means on the standardised log metrics.

    Segments are numbered from least to most engaged, so that segment IDs stay comparable across runs.
    """
    metrics_df = materialize(_aggregate_engagement(visits, transactions))
    log_metrics = [log1p(name) for name in ENGAGEMENT_METRICS]
    stats = metrics_df.agg(
        *(array(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    scaled_metrics = [
        (metric - mean) / stddev
        for metric, (mean, stddev) in zip(log_metrics, stats)
        if stddev
    ]
    if not scaled_metrics:
        return metrics_df.withColumn("segment", lit(0))

    features_df = metrics_df.select("*", to_feature_vector(array(*scaled_metrics)))
    model = KMeans(k=n_segments, seed=SEED, maxIter=50, tol=0.01).fit(
        repartition_deterministically(features_df, "username")
    )
    engagement_scores = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(engagement_scores)), key=engagement_scores.__getitem__
    )
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return model.transform(features_df).select(
        "username", *ENGAGEMENT_METRICS, segment.cast("int").alias("segment")
    )


def query_customer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster usernames into five segments by visits, purchases and spend."""
    return segment_customers(
        read_visits(spark, tables), read_transactions(spark, tables)
    )
