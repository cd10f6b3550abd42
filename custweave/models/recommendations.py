"""Recommend sites using cluster-based collaborative filtering.

Usernames are clustered by the sites they visited, and each cluster ranks all sites by how many of its members visited
them. Each username is recommended its cluster's top unvisited sites. Neither site pairs nor the full username-site
score matrix is computed, so the cost is linear in the size of the history.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from custweave.functions.times import timestamp_literal
from custweave.models.training import SEED, repartition_deterministically
from custweave.operators.aggregates import count_rows, top_n_per_key
from custweave.operators.columns import filter_not_null
from custweave.operators.joins import join_lookup
from custweave.operators.ranking import rank_by_score
from custweave.sinks.scratch import materialize
from custweave.sources.tables import read_visits

# Weight of an in-cluster visitor relative to other visitors. Global popularity is the fallback for sparse clusters.
_MEMBER_WEIGHT = 200
_RANKS_PER_BLOCK = 10_000


def _cluster_users(
    user_sites: DataFrame, n_clusters: int, n_features: int
) -> DataFrame:
    """Return `username`, its visited site count `n_known`, and its spherical k-means cluster `taste`."""
    # Hash sites into a fixed number of buckets before collect_set, so the set is bounded even for shared accounts.
    site_bucket = pmod(xxhash64("site"), lit(8 * n_features))
    users = user_sites.groupBy("username").agg(
        count_rows().alias("n_known"), collect_set(site_bucket).alias("sites")
    )
    hashing_tf = HashingTF(
        inputCol="sites", outputCol="features", numFeatures=n_features, binary=True
    )
    vectors = hashing_tf.transform(materialize(users))
    kmeans = KMeans(
        k=n_clusters, distanceMeasure="cosine", initMode="random", maxIter=10, seed=SEED
    )
    model = kmeans.fit(repartition_deterministically(vectors, "username"))
    return model.transform(vectors).select(
        "username", "n_known", col("prediction").alias("taste")
    )


def _rank_sites_by_cluster(
    user_sites: DataFrame, user_clusters: DataFrame, n_clusters: int
) -> DataFrame:
    """Return the rank (`place`) of every `site` within every cluster (`taste`)."""
    visitor_counts = array(
        *(count_if(col("taste") == cluster) for cluster in range(n_clusters))
    )
    site_counts = (
        join_lookup(user_sites, user_clusters.select("username", "taste"), ["username"])
        .groupBy("site")
        .agg(count_rows().alias("everyone"), visitor_counts.alias("visitors"))
    )
    by_cluster = materialize(site_counts).select(
        "site", "everyone", posexplode("visitors").alias("taste", "members")
    )
    scored = by_cluster.select(
        "taste",
        "site",
        (col("members") * _MEMBER_WEIGHT + col("everyone")).alias("score"),
    )
    return rank_by_score(scored, "taste", "score", "site", "place").drop("score")


def _generate_candidate_ranks(user_clusters: DataFrame, n: int) -> DataFrame:
    """Generate ranks 1 to `n_known + n` per username, enough to cover `n` unvisited sites if that many exist."""
    max_rank = col("n_known") + n
    blocks = user_clusters.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    )
    ranks = sequence("first", least(col("first") + _RANKS_PER_BLOCK - 1, max_rank))
    return blocks.repartition("username", "first").select(
        "username", "taste", explode(ranks).alias("place")
    )


def recommend_sites(
    visits: DataFrame,
    before: date,
    n: int = 5,
    n_clusters: int = 16,
    n_features: int = 8192,
) -> DataFrame:
    """Return the top `n` sites that each username had not visited before a date, or fewer if not enough exist.

    To fit the `n_clusters` clusters, sites are hashed into `n_features` features. This bounds the vector and model
    size, but hash collisions degrade the clusters once commonly visited sites far outnumber the features. Rankings use
    the original, unhashed sites.
    """
    history = filter_not_null(visits, "username", "site").filter(
        col("visited_at") < timestamp_literal(before)
    )
    user_sites = materialize(history.select("username", "site").distinct())
    if user_sites.isEmpty():
        return user_sites.select("username", lit(1).alias("suggestion_rank"), "site")

    user_clusters = materialize(_cluster_users(user_sites, n_clusters, n_features))
    rankings = materialize(
        _rank_sites_by_cluster(user_sites, user_clusters, n_clusters)
    )
    candidates = join_lookup(
        _generate_candidate_ranks(user_clusters, n),
        rankings,
        ["taste", "place"],
        "inner",
    )
    unvisited = candidates.join(user_sites, ["username", "site"], "left_anti")
    top_sites = top_n_per_key(unvisited, ["username"], ["place"], n, "suggestion_rank")
    return top_sites.select("username", "suggestion_rank", "site")


def query_site_recommendations(
    spark: SparkSession, tables: str, before: date = date(2024, 6, 1)
) -> DataFrame:
    """Recommend five unvisited sites to each username."""
    return recommend_sites(read_visits(spark, tables), before)
