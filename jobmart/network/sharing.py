"""Co-occurrence graph of providers that list the same postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmart.operators.cooccurrence import count_cooccurrences
from jobmart.operators.joins import lookup_join
from jobmart.operators.pagerank import pagerank
from jobmart.reports.providers import provider_pairs
from jobmart.schemas import CODE, PROVIDER


def _memberships(links: DataFrame) -> DataFrame:
    return provider_pairs(links).withColumnsRenamed({CODE: "group", PROVIDER: "member"})


def compute_provider_overlap(links: DataFrame) -> DataFrame:
    """Compute the shared posting count and Jaccard index for each overlapping provider pair."""
    memberships = _memberships(links)
    posting_counts = memberships.groupBy("member").count()
    pairs = count_cooccurrences(memberships).toDF("provider_a", "provider_b", "shared")
    for side in "ab":
        provider_col = f"provider_{side}"
        pairs = lookup_join(
            pairs, posting_counts.toDF(provider_col, f"postings_{side}"), [provider_col]
        )
    union_size = col("postings_a") + col("postings_b") - col("shared")
    return pairs.withColumn("jaccard", col("shared") / union_size)


def compute_provider_pagerank(links: DataFrame) -> DataFrame:
    """Compute each provider's PageRank, weighting edges by the number of shared postings."""
    edges = count_cooccurrences(_memberships(links)).withColumnRenamed(
        "shared", "weight"
    )
    return pagerank(edges).withColumnRenamed("node", PROVIDER)
