"""Language-agnostic text features based on character, word and line statistics."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from jobmart.llm.arrays import iter_text_slices

_PROSE_MARKS, _EMPHASIS_MARKS = ".,;:'\"()-", "!?"
_SYMBOLS = "".join(
    char for char in punctuation if char not in _PROSE_MARKS + _EMPHASIS_MARKS
)
_CHAR_CLASSES = (ascii_uppercase, digits, _PROSE_MARKS, _EMPHASIS_MARKS, _SYMBOLS, "\n")
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], np.int64
)

FEATURES = (
    "log_words",
    "log_word_length",
    "compressed_share",
    "capitals",
    "digits",
    "prose_marks",
    "emphasis_marks",
    "symbols",
    "line_breaks",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
)


def extract_features(text: bytes) -> list[float]:
    """Compute :data:`FEATURES` over a full UTF-8 text. All but the first two are ratios."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    class_counts = _CHAR_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    num_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    num_unterminated_lines = sum(
        not line.endswith((b".", b"!", b"?", b'"')) for line in lines
    )
    # The smoothing constants prevent extreme values on very short texts.
    return [
        math.log(len(words)),
        math.log((len(text) + 30) / (len(words) + 5)),
        len(zlib.compress(text, 1)) / (len(text) + 30),
        *(class_counts / (len(text) + 30)).tolist(),
        (max(Counter(words).values()) - 1) / (len(words) + 5),
        sum(map(eq, words, words[1:])) / (len(words) + 5),
        (max(len(words) - 2, 0) - num_distinct_trigrams) / (len(words) + 5),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        num_unterminated_lines / (len(lines) + 1),
    ]


def text_features(text: Column | str) -> Column:
    """Return :data:`FEATURES` as an array column. Null or blank text produces all zeros."""

    @arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            rows = [
                extract_features(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
            yield pa.array(rows, pa.list_(pa.float32()))

    return features(text)
