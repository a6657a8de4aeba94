import pytest

import corpus_pipeline
from jobmart.llm.bpe import BytePairCodec
from jobmart.llm.corpus import read
from jobmart.llm.vocabulary import MULTILINGUAL_RANKS, get_vocabulary_path
from tests.llm.support import documents, sort_nulls_first, edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(500, 30)


def write_corpus(spark, data_dir, rows) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    dropped_by_stage = {
        # Synthetic toxic example.
        "toxicity": [(20, "You stupid idiot, you moron.")],
        "exact_dedup": [(21, generate_text(1, 200)), (1001, ""), edge_case_rows()[-2]],
        "jaccard_join": [(22, f"{generate_text(2, 200)} and more")],
        "decontamination": [
            (23, f"{generate_text(23, 99)} {BENCHMARK_ITEM} {generate_text(24, 99)}")
        ],
    }
    rows = [*((n, generate_text(n, 200)) for n in range(10)), *edge_case_rows()]
    rows += [dropped_rows[0] for dropped_rows in dropped_by_stage.values()]
    data_dir = write_corpus(spark, tmp_path / "in", rows)
    output_dir = f"{tmp_path}/out"
    tokens = corpus_pipeline.run(spark, data_dir, output_dir)

    assert [name for name, _ in corpus_pipeline.STAGES[:-1]] == list(dropped_by_stage)
    for stage, dropped_rows in dropped_by_stage.items():
        for row in dropped_rows:
            rows.remove(row)
        stage_output = read(spark, output_dir, stage)
        assert stage_output.columns == read(spark, data_dir).columns
        assert sort_nulls_first(
            stage_output.select("doc_id", "text").collect()
        ) == sort_nulls_first(rows)

    codec = BytePairCodec(spark, get_vocabulary_path(MULTILINGUAL_RANKS))
    decoded = tokens.select("doc_id", codec.decode("ids").cast("string")).collect()
    assert sort_nulls_first(decoded) == sort_nulls_first(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_pipeline_handles_empty_or_null_input(spark, tmp_path, rows):
    tokens = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert sort_nulls_first(tokens.collect()) == [(None, 0, [])] * len(rows)
