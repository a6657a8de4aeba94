"""Compute exact top-N recommendations of similar open postings without a pairwise self-join.

A pair's score is the sum of the weights of its matching attributes, and the pair must match on
occupation or sector. Ties are broken by listing order.

There are only a few attribute combinations on which two postings can match, and each defines a set
of *match groups*. Consider a posting's true top recommendation and the group given by their matching
attributes: any posting listed earlier in that group scores at least as high. The recommendation is
therefore among the first few postings of the group, so keeping ``top + 1`` postings per group gives
exact results regardless of group size.
"""

from datetime import date
from itertools import chain, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    explode,
    flatten,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    unix_date,
    when,
)

from jobmart.functions.text import fingerprint, fold, shrink, words
from jobmart.operators.joins import broadcast_if_small, lookup_join, disable_broadcast
from jobmart.schemas import CODE, SECTOR
from jobmart.sources.scratch import checkpoint

# Attribute weights. Within a hierarchy, an attribute counts only if the previous one also matches.
ATTRIBUTE_HIERARCHIES = (
    {"occupation": 2, "role": 4},
    {"sector": 3},
    {"department": 2, "town": 1},
    {"education": 1},
)
REQUIRED_ANY = {"occupation", "sector"}
ATTRIBUTE_WEIGHTS = {
    attr: weight
    for hierarchy in ATTRIBUTE_HIERARCHIES
    for attr, weight in hierarchy.items()
}

_ATTRIBUTE_COLUMNS = {
    "sector": SECTOR,
    "department": "departamento",
    "town": "municipio",
    "education": "nivel_estudios",
}


def filter_open_postings(postings: DataFrame, as_of: date) -> DataFrame:
    """Return postings published on or before ``as_of`` that did not expire before that date."""
    expiry = col("fecha_vencimiento")
    return postings.filter(
        (col("fecha_publicacion") <= as_of) & (expiry.isNull() | (expiry >= as_of))
    )


def _normalise_text(text: Column) -> Column:
    return array_join(words(fold(text)), " ")


def _extract_attributes(postings: DataFrame) -> DataFrame:
    """Extract each posting's attributes, normalising case, accents and punctuation.

    Missing attributes are null. ``profile`` is a fingerprint of all attributes, and ``listed`` is
    the sort key for listing order.
    """
    # Normalisation is expensive, so run it once per distinct label. Only the role is free text.
    labels = postings.select(
        explode(array(*_ATTRIBUTE_COLUMNS.values())).alias("spelling")
    ).distinct()
    label_lookup = broadcast_if_small(
        labels.withColumn("plain", _normalise_text(col("spelling")))
    )
    for attr, source_col in _ATTRIBUTE_COLUMNS.items():
        postings = lookup_join(
            postings, label_lookup.toDF(source_col, attr), [source_col]
        )
    role = coalesce(nullif(trim("cargo"), lit("")), "titulo_vacante")
    sort_key = struct((-unix_date("fecha_publicacion")).alias("age"), CODE).alias(
        "listed"
    )
    return (
        postings.withColumn("role", _normalise_text(role))
        .withColumn("occupation", substring_index("role", " ", 1))
        .select(
            sort_key,
            *(shrink(nullif(attr, lit(""))).alias(attr) for attr in ATTRIBUTE_WEIGHTS),
        )
        .withColumn("profile", fingerprint(*ATTRIBUTE_WEIGHTS))
    )


def _attribute_combinations() -> list[list[str]]:
    prefixes = (
        [list(hierarchy)[:n] for n in range(len(hierarchy) + 1)]
        for hierarchy in ATTRIBUTE_HIERARCHIES
    )
    combinations = (list(chain(*parts)) for parts in product(*prefixes))
    return [attrs for attrs in combinations if REQUIRED_ANY.intersection(attrs)]


def _explode_match_groups(df: DataFrame) -> DataFrame:
    """Explode to one row per combination of non-null attributes, adding ``group`` and ``score``."""
    masks = [
        [attr in combination for attr in ATTRIBUTE_WEIGHTS]
        for combination in _attribute_combinations()
    ]
    exploded = df.withColumn("agreed", explode(lit(masks)))
    key_parts, score = [], lit(0)
    for index, (attr, weight) in enumerate(ATTRIBUTE_WEIGHTS.items()):
        is_included = col("agreed")[index]
        exploded = exploded.filter(~is_included | col(attr).isNotNull())
        key_parts.append(when(is_included, col(attr)).otherwise(""))
        score += is_included.cast("int") * weight
    # Attributes are never empty and contain no punctuation, so the group key is unambiguous.
    return exploded.withColumns({"group": concat_ws("|", *key_parts), "score": score})


def _top_n_per_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the top rows per key, ranked in ``place``. Each task applies the limit map-side."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("listed"))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _top_matches_per_profile(attributes: DataFrame, limit: int) -> DataFrame:
    """Return each profile's top postings and their scores as the ranked array ``best``."""
    candidates = checkpoint(_top_n_per_key(attributes, "profile", limit))
    top_per_group = (
        _top_n_per_key(
            _explode_match_groups(candidates).select("group", "listed"), "group", limit
        )
        .groupBy("group")
        .agg(collect_list("listed").alias("leaders"))
        .filter(size("leaders") > 1)
    )
    profile_groups = _explode_match_groups(candidates.filter(col("place") == 1))

    def to_scored_match(posting: Column) -> Column:
        return struct(-col("score"), posting["age"], posting[CODE].alias(CODE), "score")

    def get_best_match(code: Column) -> Column:
        return element_at("offers", array_position(f"offers.{CODE}", code).cast("int"))

    # A profile gets at most ``limit`` postings per match group, with duplicates across groups.
    ranked_matches = sort_array(
        flatten(collect_list(transform("leaders", to_scored_match)))
    )
    top_matches = transform(
        F.slice(array_distinct(f"offers.{CODE}"), 1, limit), get_best_match
    )
    return (
        lookup_join(profile_groups, disable_broadcast(top_per_group), ["group"])
        .groupBy("profile")
        .agg(ranked_matches.alias("offers"))
        .select("profile", top_matches.alias("best"))
    )


def find_similar_postings(postings: DataFrame, as_of: date, top: int = 5) -> DataFrame:
    """Return up to ``top`` recommendations per open posting, with a ``similarity`` of at most 1."""
    attributes = checkpoint(_extract_attributes(filter_open_postings(postings, as_of)))
    posting_code = col("listed")[CODE]
    other_matches = F.filter("best", lambda match: match[CODE] != posting_code)
    return (
        lookup_join(
            attributes, _top_matches_per_profile(attributes, top + 1), ["profile"]
        )
        .select(
            posting_code.alias(CODE),
            posexplode(F.slice(other_matches, 1, top)).alias("index", "other"),
        )
        .select(
            CODE,
            (col("index") + 1).alias("position"),
            col("other")[CODE].alias("similar_code"),
            (col("other.score") / sum(ATTRIBUTE_WEIGHTS.values())).alias("similarity"),
        )
    )
