"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical texts into one shingle set, and prune sets that share too few shingles
   with the corpus to have a match.
2. Assign each remaining set to the longest posting list among its prefix tokens, which co-locates
   near duplicates. Large groups are split into cells (buckets) of bounded size.
3. Two cells form a tile (a candidate cell pair) if they share a posting list and pass the size and
   positional filters.
4. Join each tile within a task using a :class:`SkippingIndex`. Every pair belongs to just one
   tile, which returns edge counts and a spanning forest instead of materialising the pairs.

Counting edges requires every tile, and a cluster of distinct but similar texts has a tile for each
pair of its cells. Computing only the components is cheaper: a tree of tiles connects such a cluster
first, and then only the tiles between still-disconnected sets are evaluated.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobmart.llm.corpus import (
    filter_and_deduplicate,
    stored,
    text_digest,
    text_or_empty,
)
from jobmart.llm.shingle_sets import build_ordered_sets, row_key
from jobmart.llm.skipping import SkippingIndex, TokenSet
from jobmart.operators.components import connected_components
from jobmart.operators.joins import lookup_join, salted_lookup, disable_broadcast
from jobmart.session import get_fixed_partition_count
from jobmart.sources.scratch import compact_checkpoint

# Target number of shingles per cell, with each set counted as at least ``SET_LOAD``.
CELL_LOAD, SET_LOAD = 2**18, 2**9
# Large groups are also split for parallelism, but not into cells of fewer sets than this.
MIN_SETS_PER_CELL = 32


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign a ``cell`` to each set that may have a match, and drop the rest.

    The cells of a posting list form a binary tree via ``parent``; the root is its own parent.
    """
    sets = sets.filter(size("prefix") > 0)
    postings = sets.select("digest", "size", explode("prefix").alias("token"))
    token_counts = postings.groupBy("token").count().filter(col("count") > 1)
    token_assignments = compact_checkpoint(
        salted_lookup(postings, disable_broadcast(token_counts), ["token"])
        .groupBy("digest", "size")
        .agg(F.max(struct("count", "token"))["token"].alias("home"))
    )
    cells_for_memory = ceil(F.sum(greatest("size", lit(SET_LOAD))) / CELL_LOAD)
    target_cells = 2 * isqrt(get_fixed_partition_count(sets.sparkSession))
    cells_for_parallelism = least(
        floor(count("*") / MIN_SETS_PER_CELL), lit(target_cells)
    )
    cell_counts = token_assignments.groupBy("home").agg(
        greatest(cells_for_memory, cells_for_parallelism).alias("parts")
    )
    bucket = pmod(xxhash64("digest"), "parts")
    cells = salted_lookup(token_assignments, cell_counts, ["home"]).select(
        "digest",
        xxhash64("home", bucket).alias("cell"),
        xxhash64("home", shiftright(bucket, 1)).alias("parent"),
    )
    return compact_checkpoint(sets.join(cells, "digest"))


def _find_candidate_tiles(
    cells: DataFrame, percent: int, group_col: str = "cell"
) -> DataFrame:
    """Return ``(host, guest)`` cell pairs that differ in ``group_col`` and may contain a match."""
    postings = cells.select("*", posexplode("prefix").alias("position", "token"))
    remaining = length("shared") / 8 - col("position")
    cell_bounds = compact_checkpoint(
        postings.groupBy("token", col(group_col).alias("side"), "cell")
        .agg(F.min("size").alias("size"), F.max(remaining).alias("remaining"))
        .select("token", "side", struct("cell", "size", "remaining"))
    )
    token_groups = cell_bounds.select("token", "side").distinct()
    max_overlap = least("host.remaining", "guest.remaining")
    combined_size = col("host.size") + col("guest.size")
    return (
        token_groups.toDF("token", "one")
        .join(disable_broadcast(token_groups.toDF("token", "other")), "token")
        .filter(col("one") < col("other"))
        .join(
            disable_broadcast(cell_bounds.toDF("token", "one", "host")),
            ["token", "one"],
        )
        .join(
            disable_broadcast(cell_bounds.toDF("token", "other", "guest")),
            ["token", "other"],
        )
        .filter(max_overlap * (100 + percent) >= combined_size * percent)
        .select(col("host.cell").alias("host"), col("guest.cell").alias("guest"))
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the ``digest``, tree ``root`` and edge count (``links``) of a tile's matched sets."""
    tile = tile.sort_by(
        [("is_guest", "ascending"), ("size", "ascending"), ("digest", "ascending")]
    )
    tokens = (np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist())
    sets = list(map(TokenSet, tile["size"].to_pylist(), tokens))
    copies = tile["copies"].to_numpy()
    # A single-cell tile is a self-join.
    num_indexed = tile["is_guest"].to_pylist().count(False) or len(sets)
    probe_start = num_indexed if num_indexed < len(sets) else 1

    roots = np.arange(len(sets))
    edge_counts = np.zeros(len(sets), np.int64)
    probe_results = SkippingIndex(sets[:num_indexed], percent).matches(
        sets[probe_start:]
    )
    for probe_idx, matches in enumerate(probe_results, probe_start):
        matches = matches[matches < probe_idx]
        edge_counts[probe_idx] += copies[matches].sum()
        edge_counts[matches] += copies[probe_idx]
        should_merge = np.zeros(len(sets), bool)
        should_merge[roots[matches]] = should_merge[probe_idx] = True
        roots[should_merge[roots]] = should_merge.argmax()
    matched = np.flatnonzero(edge_counts)
    digests = tile["digest"]
    columns = [
        digests.take(matched),
        digests.take(roots[matched]),
        edge_counts[matched],
    ]
    return pa.table(columns, ["digest", "root", "links"])


def _forest(cells: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Apply :func:`_join_tile` to each distinct tile and checkpoint the results."""
    tile_cells = explode(array_distinct(array("host", "guest"))).alias("cell")
    return compact_checkpoint(
        cells.select("cell", "digest", "copies", "size", "shared")
        .join(disable_broadcast(tiles.distinct().select("*", tile_cells)), "cell")
        .withColumn("is_guest", col("cell") != col("host"))
        .groupBy("host", "guest")
        .applyInArrow(
            lambda tile: _join_tile(tile, percent),
            "digest binary, root binary, links long",
        )
    )


def _roots(forest: DataFrame) -> DataFrame:
    """Return ``(digest, root)`` for every matched set except the component roots themselves."""
    edges = forest.select(col("digest").alias("node"), col("root").alias("key"))
    return connected_components(edges).withColumnRenamed("node", "digest")


def _build_full_forest(cells: DataFrame, percent: int) -> DataFrame:
    return _forest(
        cells,
        _find_candidate_tiles(cells, percent).union(cells.select("cell", "cell")),
        percent,
    )


def _build_pruned_forest(cells: DataFrame, percent: int) -> DataFrame:
    """Build the same components as the full forest, skipping tiles of already connected cells.

    Components from the first pass are flattened to star graphs, so their paths are traversed only
    once. The ``links`` counts in this forest are incomplete.
    """
    root_tiles = _find_candidate_tiles(
        cells.filter(col("cell") == col("parent")), percent
    )
    tree_tiles = root_tiles.union(cells.select("parent", "cell")).union(
        cells.select("cell", "cell")
    )
    forest = _forest(cells, tree_tiles, percent)

    with_roots = cells.select("digest", "cell").join(_roots(forest), "digest", "left")
    with_roots = compact_checkpoint(
        with_roots.withColumn("root", coalesce("root", "digest"))
    )
    counts = with_roots.groupBy("cell", "root").count()
    largest_components = counts.groupBy("cell").agg(
        F.max(struct("count", "root"))["root"].alias("leader")
    )
    # Group each cell by its largest component, and split its other sets into a separate group.
    in_largest_component = col("root") == col("leader")
    group_assignments = lookup_join(with_roots, largest_components, ["cell"]).select(
        "digest",
        xxhash64("cell", in_largest_component).alias("cell"),
        when(in_largest_component, F.hex("root"))
        .otherwise(F.hex("cell"))
        .alias("side"),
    )
    split_cells = compact_checkpoint(
        cells.drop("cell").join(group_assignments, "digest")
    )
    star_edges = with_roots.select("digest", "root", lit(0).alias("links"))
    return star_edges.union(
        _forest(
            split_cells, _find_candidate_tiles(split_cells, percent, "side"), percent
        )
    )


def _find_components(forest: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return ``digest, component_id, links`` for texts that match at least one other text."""
    matched = compact_checkpoint(
        forest.groupBy("digest")
        .agg(F.sum("links").alias("links"))
        .join(distinct_texts.select("digest", "first_id"), "digest")
        .join(_roots(forest), "digest", "left")
        .withColumn("root", coalesce("root", "digest"))
    )
    component_ids = matched.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_lookup(matched, component_ids, ["root"]).select(
        "digest", "component_id", "links"
    )


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, percent: int, count_links: bool
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    row_bytes = (octet_length(text_or_empty()) + 64).alias("bytes")
    doc_digests = compact_checkpoint(
        docs.select("doc_id", text_digest().alias("digest"), row_bytes)
    )
    distinct_texts = compact_checkpoint(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.sum("bytes").alias("bytes"),
            F.min(row_key("digest")).alias("key"),
        )
    )
    sets = stored(build_ordered_sets(docs, distinct_texts, shingle_words, percent))
    build_forest = _build_full_forest if count_links else _build_pruned_forest
    components = _find_components(
        build_forest(_assign_cells(sets), percent), distinct_texts
    )

    text_stats = (
        distinct_texts.select("digest", "first_id", "copies")
        .join(sets.select("digest", "size"), "digest")
        .join(components, "digest", "left")
    )
    has_words = col("size") > 0
    component_id = when(has_words, coalesce("component_id", "first_id")).otherwise(
        col("doc_id")
    )
    edge_count = when(has_words, zeroifnull("links") + col("copies") - 1).otherwise(0)
    return salted_lookup(doc_digests, text_stats, ["digest"]).select(
        "doc_id",
        "digest",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        *([edge_count.alias("n_links")] if count_links else []),
    )


def find_jaccard_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, n_shingles, component_id, n_links`` per row.

    Two rows match if the Jaccard similarity of their 64-bit shingle hashes is at least ``percent``.
    ``component_id`` is the smallest id in the connected component. ``n_links`` counts a row's
    direct matches and is included only if ``count_links`` is set. Long texts are not truncated.

    Null or blank texts have no shingles and no matches. Null ids are ignored when choosing
    ``component_id``, so it is null only if the component has no other id. Duplicate rows match each
    other. Empty input returns an empty result, and other columns are ignored.
    """
    return _run_similarity_join(docs, shingle_words, percent, count_links).drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_jaccard_components`.

    Rows are returned unchanged. Duplicate rows are kept once, and distinct texts that share the
    smallest id are all kept.
    """
    components = _run_similarity_join(docs, shingle_words, percent, count_links=False)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return filter_and_deduplicate(
        docs, text_digest(), components.withColumn("kept", is_canonical)
    )
