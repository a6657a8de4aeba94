"""Detect licences in documents using the Dice coefficient of word bigrams.

A licence may span a whole file or a single sentence, so templates are compared with the full text
and with each paragraph, line and sentence. An intersection is no larger than the smaller set, which
prunes nearly every template by size alone. The scan is a single expression and needs no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    concat,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from jobmart.llm.corpus import text_or_empty
from jobmart.llm.licence_texts import standard_templates

MIN_DICE = 0.8

# Regexes for paragraph, line and sentence boundaries.
_PASSAGE_DELIMITERS = (r"\n[ \t\r]*\n", r"\n", r"\n|[.!?]\s")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), func)[0]


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _bigrams(passage: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes, ignoring punctuation."""

    def hash_bigrams(words: Column) -> Column:
        num_bigrams = greatest(size(words) - 1, lit(0))
        left_words = F.slice(words, 1, num_bigrams)
        right_words = F.slice(words, 2, num_bigrams)
        return array_distinct(
            zip_with(left_words, right_words, lambda a, b: xxhash64(a, b))
        )

    return _bind_once(
        regexp_extract_all(passage, lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigrams with the same Spark expressions used for documents."""
    texts = from_json(lit(json.dumps([text for _, text in templates])), "array<string>")
    (bigram_sets,) = (
        spark.range(1)
        .select(transform(texts, lambda t: _bigrams(_normalise_text(t))))
        .first()
    )
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("there must be templates, each of at least two words")
    return [
        {"licence": name, "bigrams": bigrams}
        for (name, _), bigrams in zip(templates, bigram_sets)
    ]


def _best_match(passage: Column, templates: list[dict], min_dice: float) -> Column:
    """Return ``(dice, licence, passage)`` for the best template, or null if below ``min_dice``."""
    schema = "array<struct<licence: string, bigrams: array<long>>>"
    template_array = from_json(lit(json.dumps(templates)), schema)
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )

    def find_best_template(passage_size: Column, known_bigrams: Column) -> Column:
        def dice(overlap: Column, template_size: Column) -> Column:
            return 2 * overlap / (passage_size + template_size)

        def passes_size_filter(template: Column) -> Column:
            template_size = size(template["bigrams"])
            return (
                dice(least(size(known_bigrams), template_size), template_size)
                >= min_dice
            )

        def score_template(template: Column) -> Column:
            overlap = size(array_intersect(template["bigrams"], known_bigrams))
            return struct(
                dice(overlap, size(template["bigrams"])).alias("dice"),
                template["licence"].alias("licence"),
                trim(passage).alias("passage"),
            )

        scores = transform(F.filter(template_array, passes_size_filter), score_template)
        matches = F.filter(scores, lambda score: score["dice"] >= min_dice)
        # Upper bound: the score of a template with exactly the passage's in-vocabulary bigrams.
        can_match = (size(known_bigrams) > 0) & (
            dice(size(known_bigrams), size(known_bigrams)) >= min_dice
        )
        return when(can_match, array_max(matches))

    def match_bigrams(bigrams: Column) -> Column:
        known_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return _bind_once(
            known_bigrams, lambda known: find_best_template(size(bigrams), known)
        )

    return _bind_once(_bigrams(passage), match_bigrams)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences, returning ``doc_id, licence, dice, licences, matches`` per input row.

    ``templates`` are ``(identifier, text)`` pairs and default to the standard templates.
    ``matches`` lists the best template for each passage that reaches ``min_dice``, in descending
    score order, with the passage lowercased. ``licence`` and ``dice`` come from the top match; ties
    go to the identifier that sorts last. If nothing matches, as with null or empty text, both are
    null and the arrays are empty.

    Long texts are not truncated. Null ids and duplicate rows are preserved. Empty input returns an
    empty result, and other columns are ignored.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    selected_templates = standard_templates() if templates is None else templates
    template_bigrams = _template_bigrams(docs.sparkSession, selected_templates)

    def split_passages(text: Column) -> Column:
        return array_distinct(
            concat(
                array(text),
                *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
            )
        )

    passage_matches = transform(
        _bind_once(_normalise_text(text_or_empty()), split_passages),
        lambda passage: _best_match(passage, template_bigrams, min_dice),
    )
    doc_matches = docs.select(
        "doc_id", sort_array(array_compact(passage_matches), False).alias("matches")
    )
    return doc_matches.select(
        "doc_id",
        get("matches", 0)["licence"].alias("licence"),
        get("matches", 0)["dice"].alias("dice"),
        sort_array(array_distinct("matches.licence")).alias("licences"),
        "matches",
    )
