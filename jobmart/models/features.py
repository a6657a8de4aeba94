"""Model features extracted from postings as arrays of distinct terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    transform,
)


def _words(*columns: str) -> Column:
    text = lower(concat_ws(" ", *columns))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _role_terms() -> Column:
    words = _words("cargo", "titulo_vacante")
    return transform(words, lambda word: concat(lit("role="), word))


def category_terms(columns: Sequence[str]) -> Column:
    """Return a ``name=value`` term for each of ``columns``, plus the role and title words."""
    values = (concat_ws("=", lit(name), name) for name in columns)
    return concat(array(*values), _role_terms())


def word_terms() -> Column:
    """Return lowercase word terms from the role, title and description."""
    return concat(_role_terms(), _words("descripcion_vacante"))
