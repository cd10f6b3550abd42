"""Row numbering within very large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from custweave.operators.aggregates import count_rows

_TIE_BUCKETS = 256


def rank_by_score(
    df: DataFrame, key: str, score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows from 1 by descending score. Ties are broken by a hash of the id.

    Rows are numbered within small buckets of equal score, and only the bucket sizes go through a window over the key.
    This suits count-based scores, which have low cardinality regardless of the number of rows.
    """
    bucket_keys = [key, score_col, "_bucket"]
    bucketed = df.withColumn("_bucket", pmod(xxhash64(id_col), lit(_TIE_BUCKETS)))
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(key).orderBy(desc(score_col), "_bucket")
    )
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(count_rows().alias("_size"))
    offsets = bucket_sizes.select(
        *bucket_keys, (cumulative_size - col("_size")).alias("_ahead")
    )
    rank = col("_ahead") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(id_col)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, rank.alias(output_col)
    )
