"""Predict each posting's most likely label without shuffling one row per posting and term.

Postings are hash-partitioned into slices of bounded size. Each slice's distinct terms are joined to
the model, and a single task scores the slice's postings from the matching model rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from jobmart.operators.joins import disable_broadcast
from jobmart.schemas import CODE
from jobmart.session import get_fixed_partition_count

# Target size of the posting text in each slice.
SLICE_BYTES = 16 * 2**20
# Approximate number of gains summed per step, which bounds a task's working memory.
GAINS_PER_STEP = 2**16


def predict_labels(postings: DataFrame, terms: Column, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` label for each posting code with at least one term in the model.

    ``model`` has one row per ``term``, with its observed ``labels`` as ``(label, prior, gain)``.
    Each label that shares a term with the posting is scored as its prior plus its gains. Ties are
    broken lexicographically, and terms from rows with the same code are combined.
    """

    # Nested functions are serialized by value, so executors do not need this package installed.
    def predict_slice(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        if not len(model_rows):
            return pa.table({CODE: rows[CODE][:0], "predicted": model_rows["term"]})
        label_lists = model_rows["labels"].combine_chunks()
        entry_labels, entry_priors, gains = label_lists.flatten().flatten()
        labels = entry_labels.unique().sort()
        label_ids = pc.index_in(entry_labels, labels).to_numpy()
        gains = gains.to_numpy()
        priors = np.zeros(len(labels), np.int64)
        priors[label_ids] = entry_priors.to_numpy()
        lengths = label_lists.value_lengths().to_numpy()

        rows = rows.sort_by(CODE)
        codes = rows[CODE].combine_chunks().dictionary_encode()
        row_terms = rows["terms"].combine_chunks()
        term_ids = pc.index_in(row_terms.flatten(), model_rows["term"].combine_chunks())
        code_ids = (
            codes.indices.take(row_terms.value_parent_indices())
            .filter(term_ids.is_valid())
            .to_numpy()
        )
        scored_ids, code_starts, code_ids = np.unique(
            code_ids, return_index=True, return_inverse=True
        )
        term_ids = term_ids.drop_null().to_numpy()
        sizes = lengths[term_ids]
        ends = lengths.cumsum()[term_ids]

        steps = (
            np.add.reduceat(sizes, code_starts) + len(labels)
        ).cumsum() // GAINS_PER_STEP
        splits = code_starts[1:][np.diff(steps) > 0]
        best_label_ids = []
        for code_id, size, end in zip(
            *(np.split(arr, splits) for arr in (code_ids, sizes, ends))
        ):
            entries = np.arange(size.sum()) + (end - size.cumsum()).repeat(size)
            flat_indices = ((code_id - code_id[0]) * len(labels)).repeat(
                size
            ) + label_ids[entries]
            sums = np.zeros((code_id[-1] - code_id[0] + 1, len(labels)), np.int64)
            np.add.at(sums.reshape(-1), flat_indices, gains[entries])
            best_label_ids.append(
                np.where(sums > 0, sums + priors, np.iinfo(np.int64).min).argmax(axis=1)
            )
        predicted = labels.take(np.concatenate(best_label_ids))
        return pa.table(
            {CODE: codes.dictionary.take(scored_ids), "predicted": predicted}
        )

    spark, postings = postings.sparkSession, postings.filter(col(CODE).isNotNull())
    text = concat_ws(
        " ", *(name for name, dtype in postings.dtypes if dtype == "string")
    )
    (total_bytes,) = postings.agg(F.sum(octet_length(text))).first()
    num_slices = max(
        spark.sparkContext.defaultParallelism, -(-(total_bytes or 0) // SLICE_BYTES)
    )
    slice_id = pmod(xxhash64(CODE), lit(num_slices))
    # Shuffle the text once and tokenize afterwards, because the terms are larger than the text.
    partitioned = postings.repartition(
        max(num_slices, get_fixed_partition_count(spark)), slice_id
    )
    slice_terms = partitioned.select(
        slice_id.alias("slice"), explode(terms).alias("term")
    ).distinct()
    return (
        partitioned.select(
            slice_id.alias("slice"), col(CODE).alias(CODE), terms.alias("terms")
        )
        .groupBy("slice")
        .cogroup(slice_terms.join(disable_broadcast(model), "term").groupBy("slice"))
        .applyInArrow(predict_slice, f"{CODE} string, predicted string")
    )
