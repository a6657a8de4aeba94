"""Batch-process listing requests, each with its own filters, page and page size.

To avoid a global sort of the postings, match counts per search and publication day determine which
days contain the requested positions. Only postings from those days are ranked, once per distinct
search regardless of how many requests share it.

Each posting is shuffled once with its label strings, then with a numeric label set ID. It matches
up to 16 searches, but is shuffled only for those whose requested pages span its publication day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from jobmart.functions.measures import quotient
from jobmart.listing.bulk import filter_values, explode_matching_searches
from jobmart.listing.search import DEFAULT_LIMIT, MAX_LIMIT
from jobmart.operators.joins import lookup_join, salted_lookup
from jobmart.operators.ordering import with_row_numbers
from jobmart.schemas import CODE
from jobmart.sources.scratch import checkpoint

# Block size, in search result positions, for the range join between requests and days.
POSITIONS_PER_BLOCK = 1024

# An epoch day earlier than any valid date, so undated postings sort last.
_NULL_DATE_SENTINEL = -(2**32)


def _parse_requests(requests: DataFrame) -> DataFrame:
    page = coalesce("page", lit(1)).cast("bigint")
    limit = coalesce("page_limit", lit(DEFAULT_LIMIT))
    return requests.select(
        "request_id",
        filter_values().alias("search"),
        ((page >= 1) & limit.between(0, MAX_LIMIT)).alias("valid"),
        ((page - 1) * limit).alias("offset"),
        limit.alias("limit"),
    )


def _assign_label_set_ids(labelled_df: DataFrame) -> DataFrame:
    """Assign a ``labels_id`` to each distinct ``labels``, checkpointing to keep the IDs stable."""
    label_sets = labelled_df.select("labels").distinct()
    return checkpoint(label_sets.withColumn("labels_id", monotonically_increasing_id()))


def _matches(label_sets: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(labels_id, search_id)`` for each search a label set matches (at most 16)."""
    return (
        explode_matching_searches(label_sets)
        .join(searches, "search")
        .select("labels_id", "search_id")
    )


def _tag_with_search_ids(
    labelled_df: DataFrame, label_sets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``(code, day, labels_id, search_ids)`` for postings that match any search."""
    search_ids_by_labels = matches.groupBy("labels_id").agg(
        collect_list("search_id").alias("search_ids")
    )
    return salted_lookup(
        labelled_df, label_sets.join(search_ids_by_labels, "labels_id"), ["labels"]
    ).drop("labels")


def _compute_daily_position_ranges(tagged_df: DataFrame) -> DataFrame:
    """Compute the ``first`` and ``last`` result position for each search and day."""
    newest_first = Window.partitionBy("search_id").orderBy(desc("day"))
    return (
        tagged_df.select(explode("search_ids").alias("search_id"), "day")
        .groupBy("search_id", "day")
        .count()
        .withColumn("last", F.sum("count").over(newest_first))
        .select(
            "search_id", "day", (col("last") - col("count") + 1).alias("first"), "last"
        )
    )


def _locate_requested_pages(
    parsed_requests: DataFrame, searches: DataFrame, days: DataFrame
) -> DataFrame:
    """Return each request's ``total`` and its page's position range (null for an empty page)."""
    totals = (
        days.groupBy("search_id")
        .agg(F.max("last").alias("total"))
        .join(searches, "search_id")
    )
    total = zeroifnull("total")
    first = col("offset") + 1
    last = least(col("offset") + col("limit"), total)
    has_rows = col("valid") & (first <= last)
    return lookup_join(parsed_requests, totals, ["search"], "left").select(
        "request_id",
        "search_id",
        "valid",
        when(col("valid"), total).alias("total"),
        when(has_rows, first).alias("first"),
        when(has_rows, last).alias("last"),
    )


def _explode_blocks() -> Column:
    block_bounds = (
        quotient(col(name), POSITIONS_PER_BLOCK) for name in ("first", "last")
    )
    return explode(sequence(*block_bounds)).alias("block")


def _filter_requested_days(days: DataFrame, page_ranges: DataFrame) -> DataFrame:
    """Return ``(search_id, day, first)`` for days whose positions overlap a requested page."""
    start = col("first").alias("start")
    end = col("last").alias("end")
    page_blocks = page_ranges.select(
        "search_id", start, end, _explode_blocks()
    ).distinct()
    return (
        days.select("*", _explode_blocks())
        .join(page_blocks, ["search_id", "block"])
        .filter((col("first") <= col("end")) & (col("start") <= col("last")))
        .select("search_id", "day", "first")
        .distinct()
    )


def _rank_matches(
    tagged_df: DataFrame, matches: DataFrame, requested_days: DataFrame
) -> DataFrame:
    """Return ``(search_id, rank, code)`` for matching postings published on the requested days."""
    day_ranges = requested_days.groupBy("search_id").agg(
        F.min("day").alias("oldest"), F.max("day").alias("newest")
    )
    day_ranges_by_labels = (
        lookup_join(matches, day_ranges, ["search_id"])
        .groupBy("labels_id")
        .agg(collect_list(struct(*day_ranges.columns)).alias("spans"))
    )
    in_range_df = (
        salted_lookup(tagged_df.drop("search_ids"), day_ranges_by_labels, ["labels_id"])
        .select(CODE, "day", inline("spans"))
        .filter(col("day").between(col("oldest"), col("newest")))
    )
    candidates = lookup_join(in_range_df, requested_days, ["search_id", "day"]).select(
        CODE, "search_id", "first"
    )
    rank = (col("first") + col("position") - 1).alias("rank")
    # Checkpoint first: range partitioning reads its input twice, which would rerun the last join.
    ranked_df = with_row_numbers(
        checkpoint(candidates), CODE, groups=["search_id", "first"]
    )
    return ranked_df.select("search_id", rank, CODE)


def answer_requests(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per request and posting on its page, with the ``total`` match count.

    An invalid request or an empty page yields a single row with position 0.
    """
    parsed_requests = _parse_requests(requests)
    searches = checkpoint(
        parsed_requests.groupBy("search").agg(F.min("request_id").alias("search_id"))
    )
    day = coalesce(unix_date("fecha_publicacion"), lit(_NULL_DATE_SENTINEL)).alias(
        "day"
    )
    labelled_df = postings.select(CODE, day, filter_values().alias("labels"))

    label_sets = _assign_label_set_ids(labelled_df)
    matches = checkpoint(_matches(label_sets, searches))
    tagged_df = checkpoint(_tag_with_search_ids(labelled_df, label_sets, matches))
    days = checkpoint(_compute_daily_position_ranges(tagged_df))
    page_ranges = checkpoint(_locate_requested_pages(parsed_requests, searches, days))
    ranked_df = _rank_matches(
        tagged_df, matches, checkpoint(_filter_requested_days(days, page_ranges))
    )

    requested_ranks = page_ranges.withColumn(
        "rank", explode_outer(sequence("first", "last"))
    )
    position = zeroifnull(col("rank") - col("first") + 1).cast("int")
    return lookup_join(
        requested_ranks, ranked_df, ["search_id", "rank"], "left"
    ).select("request_id", position.alias("position"), "valid", "total", CODE)
