"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row doc digest hash content kept size start end first_id score scan ids features
trusted toxic matches copies slice count payload original _salt shard slot""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "  It's   they'll\r\n\n  x y  z   trailing  ",
    "naïve café 日本語 テキスト 😀👍🏽 Привет мир İstanbul ß",
    "\x00\x1c\x1f \x85 <|endoftext|> 12345 3.14",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences from a few frequent stop words and many rare synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo za pel gon".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + ("." if n % 12 == 11 or n == num_words - 1 else "")
        for n in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(9001, 30_000), generate_text(9002, 40)]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text(9003, 40))]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_first(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
