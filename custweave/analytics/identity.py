"""Identity resolution by shared contact details, which is more reliable than matching digit-stripped usernames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit

from custweave.functions.keys import normalize_email, normalize_phone
from custweave.operators.columns import filter_not_null
from custweave.operators.components import connected_components
from custweave.operators.joins import join_lookup
from custweave.sources.tables import read_profiles


def _build_contact_edges(profiles: DataFrame) -> DataFrame:
    """Link profiles sharing a contact to the one with the smallest id, giving n - 1 edges rather than all pairs."""
    contact_keys = array(
        concat(lit("mail:"), normalize_email("email")),
        normalize_phone("phone"),
        normalize_phone("cell"),
    )
    contacts = filter_not_null(
        profiles.select("profile_id", explode(contact_keys).alias("contact")), "contact"
    )
    id_bounds = contacts.groupBy("contact").agg(
        F.min("profile_id").alias("least"), F.max("profile_id").alias("greatest")
    )
    shared_contacts = id_bounds.filter(col("least") < col("greatest")).drop("greatest")
    edges = join_lookup(contacts, shared_contacts, ["contact"], "inner").select(
        "profile_id", "least"
    )
    return edges.filter(col("profile_id") != col("least")).distinct()


def build_identity_clusters(profiles: DataFrame) -> DataFrame:
    """Assign each profile to its connected component in the graph of shared email addresses and phone numbers."""
    clusters = connected_components(_build_contact_edges(profiles)).withColumnRenamed(
        "node", "profile_id"
    )
    return profiles.join(clusters, "profile_id", "left").select(
        "profile_id",
        coalesce("component", "profile_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def query_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the stored profiles that share an email address or phone number, directly or transitively."""
    return build_identity_clusters(read_profiles(spark, tables))
