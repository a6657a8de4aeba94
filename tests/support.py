"""Helpers for building small test tables and comparing results."""

import json
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobmart import catalog
from jobmart.schemas import FLAG_COLUMNS, SCHEMAS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def make_posting(code: str, **values) -> dict:
    return {"codigo_vacante": code, **dict.fromkeys(FLAG_COLUMNS, 0), **values}


def update(update_id: int, code: str, **values) -> dict:
    seen_at = START + timedelta(minutes=update_id)
    return {"update_id": update_id, "seen_at": seen_at, **make_posting(code, **values)}


def make_link(code: str, name: str | None, url: str | None = None) -> dict:
    return {
        "codigo_vacante": code,
        "nombre_prestador": name,
        "url_detalle_vacante": url,
    }


def page(page_number: int, content: list | str | None, run: int = 1, **values) -> dict:
    """Build a feed page row from ``content``, either a list of records or a raw body."""
    body = json.dumps({"resultados": content}) if isinstance(content, list) else content
    return {
        "run": run,
        "page": page_number,
        "fetched_at": START,
        "body": body,
        **values,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table by writing a hidden file and renaming it."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"{file_index}.parquet")


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each table round-robin across ``files`` files; omitted tables are written empty."""
    for table_name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def select(data_dir: str, sql: str, uses: str | None = None) -> pa.Table:
    """Call :func:`run_sql` with the library's SQL files named in ``uses`` available as tables."""
    return run_sql(
        data_dir,
        catalog.inline_sql_dependencies(f"-- uses: {uses}\n{sql}") if uses else sql,
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        rows_of(result), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row
        )

    assert get_column_types(actual) == get_column_types(expected)
    collect_rows = rows_of if ordered else sorted_rows
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert actual_row == to_approx_row(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stage(NamedTuple):
    tasks: int
    rows: int
    shuffled_rows: int


@contextmanager
def scanned(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list populated on exit with task, input and shuffle metrics for the block's stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        attempt = context.statusStore().lastStageAttempt(stage_id)
        stages.append(
            Stage(
                attempt.numCompleteTasks(),
                attempt.inputRecords(),
                attempt.shuffleWriteRecords(),
            )
        )


def fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


def find_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components
