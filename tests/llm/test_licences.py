import random
import re

import pytest

from jobmart.llm import queries
from jobmart.llm.licence_texts import standard_templates
from jobmart.llm.licences import scan_licences
from tests.llm.support import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import executed_plan

MIT = max((text for name, text in standard_templates() if name == "MIT"), key=len)


def normalise_text(text: str) -> str:
    return text.lower().replace("licenc", "licens")


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text)
    return set(zip(words, words[1:]))


def brute_force(rows, min_dice: float):
    """Compute expected matches by scoring every passage against every template without pruning."""
    templates = [
        (name, bigrams(normalise_text(text))) for name, text in standard_templates()
    ]
    for doc_id, text in rows:
        text = normalise_text(text or "")
        separators = (r"\n[ \t\r]*\n", r"\n", r"\n|[.!?]\s")
        matches = []
        for passage in {
            text,
            *(part for separator in separators for part in re.split(separator, text)),
        }:
            passage_bigrams = bigrams(passage)
            best = max(
                (2 * len(passage_bigrams & t) / (len(passage_bigrams) + len(t)), name)
                for name, t in templates
            )
            matches += [best] if best[0] >= min_dice else []
        yield doc_id, sorted(matches, reverse=True)


def collect_matches(scan_results) -> list[tuple]:
    rows = scan_results.collect()
    return sort_nulls_first(
        (row.doc_id, [(m.dice, m.licence) for m in row.matches]) for row in rows
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(1)

    def drop_random_words(text: str) -> str:
        return " ".join(word for word in text.split(" ") if rng.random() > 0.08)

    texts = [drop_random_words(text) for _, text in standard_templates()[::2]]
    texts += [
        f"{generate_text(n, 30)}\n\n{text}\n\n{generate_text(n, 9)}"
        for n, text in enumerate(texts[:20])
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    scan_results = scan_licences(documents(spark, rows), min_dice=min_dice)
    assert collect_matches(scan_results) == sort_nulls_first(
        brute_force(rows, min_dice)
    )


def test_distinguishes_licence_types(spark):
    cases = {
        f"Copyright (c) 2020 Somebody\n\n{MIT.upper()}": ["MIT"],
        "Hello there. Released under the MIT licence. Goodbye.": ["MIT"],
        "Licensed under the GNU General Public License version 2": ["GPL-2.0"],
        "Licensed under CC BY 4.0\nLicensed under CC BY-SA 4.0": [
            "CC-BY-4.0",
            "CC-BY-SA-4.0",
        ],
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        "The fish was released under the bridge.": [],
    }
    scan_results = scan_licences(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.licences for row in scan_results.collect()] == list(cases.values())


def test_supports_custom_templates(spark):
    docs = documents(spark, [(1, "For our EYES only!")])
    (row,) = scan_licences(
        docs, [("A", "for our eyes only"), ("B", "for our eyes only")]
    ).collect()
    assert (row.licence, row.dice) == ("B", 1.0)
    with pytest.raises(ValueError):
        scan_licences(docs, [("A", "word")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs_or_shuffles(spark, sample_dir):
    scan_results = queries.document_licences(spark, sample_dir)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    candidates = [row for row in rows if re.search("licen|rights", row[1].lower())]
    assert candidates and [
        row for row in collect_matches(scan_results) if row[1]
    ] == sort_nulls_first(brute_force(candidates, 0.8))
    assert not re.search("Python|Exchange", executed_plan(scan_results))
