"""Named queries over the provider links in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.network import identity, sharing
from jobmart.sources.tables import read_links, read_stored_tables


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings of the same job under different codes, so each job can be counted once."""
    return identity.cluster_reposts(read_stored_tables(spark, data_dir))


def provider_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map provider name variants to a canonical name, so rankings do not split a provider."""
    return identity.cluster_provider_names(read_links(spark, data_dir))


def top_providers_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 providers by job count after merging name variants and reposts."""
    return identity.rank_merged_providers(read_stored_tables(spark, data_dir))


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings shared by each pair of providers."""
    return sharing.compute_provider_overlap(read_links(spark, data_dir))


def provider_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's PageRank centrality in the graph of shared postings."""
    return sharing.compute_provider_pagerank(read_links(spark, data_dir))
