"""Pairwise co-occurrence counts: the number of groups shared by each pair of members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from jobmart.operators.joins import lookup_join
from jobmart.session import get_fixed_partition_count
from jobmart.sources.scratch import checkpoint

# Groups above this size are hashed into blocks of roughly this many members.
BLOCK_SIZE = 256


def _build_member_blocks(memberships: DataFrame) -> DataFrame:
    block_counts = memberships.groupBy("group").agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    large_groups = block_counts.filter(col("blocks") > 1)
    joined = lookup_join(memberships, large_groups, ["group"], "left").fillna(
        1, subset=["blocks"]
    )
    block_id = pmod(xxhash64("member"), col("blocks")).alias("block")
    return joined.groupBy("group", "blocks", block_id).agg(
        sort_array(collect_list("member")).alias("members")
    )


def count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Return ``(a, b, shared)`` counts with ``a < b`` from distinct ``(group, member)`` rows.

    Only pairs that co-occur are generated. Groups with identical members are counted first and
    exploded once. Large groups are exploded in tiles (pairs of blocks), which are distributed
    across the cluster.
    """
    blocks = checkpoint(_build_member_blocks(memberships))
    members = col("members")
    diagonal_tiles = blocks.select(members.alias("left"), members.alias("right"))

    replicated_blocks = blocks.filter(col("blocks") > 1).withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    left_blocks = replicated_blocks.filter(
        col("block") != col("other")
    ).withColumnRenamed("members", "left")
    right_blocks = replicated_blocks.select(
        "group",
        col("other").alias("block"),
        col("block").alias("other"),
        members.alias("right"),
    )
    off_diagonal_tiles = left_blocks.join(
        right_blocks, ["group", "block", "other"]
    ).select("left", "right")

    tiles = (
        diagonal_tiles.unionByName(off_diagonal_tiles)
        .groupBy("left", "right")
        .agg(count("*").alias("groups"))
    )
    # Tiles are small until exploded, so Spark must not coalesce their partitions by size.
    return (
        tiles.repartition(get_fixed_partition_count(tiles.sparkSession))
        .select(explode("left").alias("a"), "right", "groups")
        .select("a", explode("right").alias("b"), "groups")
        .filter(col("a") < col("b"))
        .groupBy("a", "b")
        .agg(F.sum("groups").alias("shared"))
    )
