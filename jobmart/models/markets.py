"""Cluster towns into labour market types by their sector distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from jobmart.operators.joins import lookup_join
from jobmart.operators.ordering import with_row_numbers
from jobmart.reports.geography import TOWN_KEYS
from jobmart.schemas import SECTOR
from jobmart.sources.scratch import checkpoint

MAX_ITERATIONS = 100
SEED = 7


def _sector_shares(postings: DataFrame, min_postings: int) -> DataFrame:
    for name in (*TOWN_KEYS, SECTOR):
        postings = postings.filter(col(name) != "")
    counts = postings.groupBy(*TOWN_KEYS, SECTOR).count()
    totals = counts.groupBy(*TOWN_KEYS).agg(F.sum("count").alias("postings"))
    with_totals = lookup_join(
        counts, totals.filter(col("postings") >= min_postings), TOWN_KEYS
    )
    return with_totals.withColumn("share", col("count") / col("postings")).drop("count")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from sorted ``(index, share)`` entries, via JSON to stay in the JVM."""
    parts = {"type": lit(0), "size": lit(size), "indices": entries["index"]}
    fields = [
        part.alias(name)
        for name, part in (parts | {"values": entries["share"]}).items()
    ]
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    sectors = checkpoint(with_row_numbers(shares.select(SECTOR).distinct(), SECTOR))
    entry = struct((col("position") - 1).alias("index"), "share")
    vector = _sparse_vector(sectors.count(), sort_array(collect_list(entry)))
    vectors = (
        lookup_join(shares, sectors, [SECTOR])
        .groupBy(*TOWN_KEYS)
        .agg(vector.alias("features"))
    )
    # A fixed row order makes the seeded initialization, and therefore the clusters, reproducible.
    features = checkpoint(vectors.sortWithinPartitions(*TOWN_KEYS))
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=MAX_ITERATIONS,
        seed=SEED,
        solver="row",
        predictionCol="cluster",
    )
    return kmeans.fit(features).transform(features).drop("features")


def cluster_towns(
    postings: DataFrame, num_clusters: int = 6, min_postings: int = 10
) -> DataFrame:
    """Return each town's ``cluster`` and its squared ``distance`` from the cluster centroid.

    Towns with fewer than ``min_postings`` are excluded because their sector shares are too noisy.
    """
    shares = checkpoint(_sector_shares(postings, min_postings))
    if shares.isEmpty():
        towns = shares.select(*TOWN_KEYS, lit(0).alias("cluster"))
    else:
        towns = _assign_clusters(shares, num_clusters)

    members = lookup_join(shares, towns, TOWN_KEYS)
    centroid, share = col("centre"), col("share")
    sums = members.groupBy("cluster", SECTOR).agg(F.sum(share).alias("centre"))
    centroids = checkpoint(
        lookup_join(sums, towns.groupBy("cluster").count(), ["cluster"]).select(
            "cluster", SECTOR, (centroid / col("count")).alias("centre")
        )
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(centroid * centroid).alias("length")
    )

    # Squared distance is the centroid's squared norm plus a correction for each nonzero share.
    corrections = (
        lookup_join(members, centroids, ["cluster", SECTOR])
        .groupBy(*TOWN_KEYS, "postings", "cluster")
        .agg(F.sum(share * (share - 2 * centroid)).alias("correction"))
    )
    distance = greatest(col("length") + col("correction"), lit(0.0))
    return lookup_join(corrections, squared_norms, ["cluster"]).select(
        *TOWN_KEYS, "postings", "cluster", distance.alias("distance")
    )
