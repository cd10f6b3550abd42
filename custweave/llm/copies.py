"""Split off exact duplicates so that the search for repeated passages processes each distinct text once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex

from custweave.llm.corpus import DOCUMENT_KEY
from custweave.llm.joins import join_sparse_lookup, join_salted
from custweave.llm.steps import TempTableScope
from custweave.operators.aggregates import count_rows


def split_exact_duplicates(
    scope: TempTableScope, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split keyed texts into originals and duplicates.

    The originals have one row per distinct text, under its minimum id. The duplicates are the rows with any other id,
    with that minimum id as `source_doc`.
    """
    digests = scope.store(
        texts.select(*DOCUMENT_KEY, unhex(sha2("text", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("source_doc"), count_rows().alias("size")
    )
    group_members = join_salted(digests, groups.filter("size > 1"), ["digest"], "inner")
    duplicates = scope.store(
        group_members.groupBy(*DOCUMENT_KEY, "source_doc")
        .count()
        .filter("source_doc < doc OR count > 1")
    )
    marked = join_sparse_lookup(texts, duplicates.drop("count"), DOCUMENT_KEY, "left")
    originals = marked.filter("source_doc IS NULL")
    if not duplicates.filter("source_doc = doc").isEmpty():
        originals = originals.union(marked.filter("source_doc = doc").distinct())
    return originals.drop("source_doc"), marked.filter("source_doc < doc")
