"""Publish, merge and read the dashboard's relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from jobmart.functions.text import fingerprint
from jobmart.operators.joins import salted_lookup
from jobmart.schemas import CODE, SCHEMAS, Tables
from jobmart.session import run_in_parallel, is_local_mode
from jobmart.sources.scratch import checkpoint, create_scratch_folder

URL_SETTING = "spark.jobmart.database.url"
PROPERTY_PREFIX = "spark.jobmart.database.property."
CONNECTIONS_SETTING = "spark.jobmart.database.connections"

# Minimum width of a new table's code column; widened to fit the longest code in the initial load.
CODE_WIDTH = 255
ROWS_PER_INSERT = 5_000
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` is the connection limit per table."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, or None if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        keys = (key for key in spark.conf.getAll if key.startswith(PROPERTY_PREFIX))
        properties = {
            key.removeprefix(PROPERTY_PREFIX): spark.conf.get(key) for key in keys
        }
        return cls(
            url,
            properties,
            int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a temporary embedded Derby database for testing publishing locally."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING}"
            )
        folder = urlparse(create_scratch_folder(spark)).path
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
        return cls(f"jdbc:derby:{folder}/database;create=true")

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    def quoted(self, name: str) -> str:
        return f"`{name}`" if self._is_mysql else f'"{name}"'

    def same_text(self, left: str, right: str) -> str:
        """Build an exact-match SQL predicate. Plain ``=`` may ignore case and trailing spaces."""
        template = "CAST({} AS BINARY)" if self._is_mysql else "LENGTH({})"
        return (
            f"{left} = {right} AND {template.format(left)} = {template.format(right)}"
        )

    def row_at(self, offset: int) -> str:
        """Build the SQL clause that selects the row at ``offset`` in an ordered result."""
        if self._is_mysql:
            return f"LIMIT 1 OFFSET {offset}"
        return f"OFFSET {offset} ROWS FETCH FIRST 1 ROWS ONLY"

    def renames(self, pairs: Sequence[tuple[str, str]]) -> list[str]:
        """Build SQL to rename tables atomically. MySQL autocommits DDL, so gets one statement."""
        if self._is_mysql:
            return [
                "RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in pairs)
            ]
        if self.url.startswith("jdbc:derby:"):
            return [f"RENAME TABLE {old} TO {new}" for old, new in pairs]
        return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in pairs]


def _read(
    spark: SparkSession, database: Database, table: str, **partitioning
) -> DataFrame:
    properties = dict(database.properties)
    return spark.read.jdbc(database.url, table, properties=properties, **partitioning)


def _count_rows(spark: SparkSession, database: Database, table: str) -> int:
    return _read(
        spark, database, f"(SELECT COUNT(*) AS n FROM {table}) counted"
    ).first()[0]


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    properties.putAll(dict(database.properties))
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def execute(spark: SparkSession, database: Database, *statements: str) -> None:
    """Run SQL statements in one transaction."""
    with _transaction(spark, database) as connection:
        for statement in statements:
            connection.createStatement().executeUpdate(statement)


def _table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    with _transaction(spark, database) as connection:
        metadata = connection.getMetaData()
        name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        result_set = metadata.getTables(
            connection.getCatalog(), connection.getSchema(), name, None
        )
        return result_set.next()


def _quoted_columns(
    spark: SparkSession, database: Database, table: str
) -> dict[str, str]:
    """Map a table's lowercase column names to their quoted SQL identifiers."""
    return {
        name.lower(): database.quoted(name)
        for name in _read(spark, database, table).columns
    }


def _create_and_load_table(rows: DataFrame, database: Database, table: str) -> None:
    """Create a table containing exactly ``rows``, with an index on the posting code.

    A task lost just after committing is retried and inserts duplicates. Links have no unique key
    to reject them, so the row count is validated and the table is reloaded on a mismatch.
    """
    spark = rows.sparkSession
    expected_count, max_code_bytes = rows.agg(
        count("*"), F.max(octet_length(CODE))
    ).first()
    writer = rows.write.options(
        batchsize=ROWS_PER_INSERT,
        numPartitions=database.connections,
        createTableColumnTypes=f"{CODE} VARCHAR({max(CODE_WIDTH, max_code_bytes or 0)})",
    )
    for _ in range(WRITE_ATTEMPTS):
        writer.jdbc(
            database.url, table, mode="overwrite", properties=dict(database.properties)
        )
        if _count_rows(spark, database, table) == expected_count:
            index_sql = (
                f"CREATE INDEX {table}_code ON {table} ({database.quoted(CODE)})"
            )
            return execute(spark, database, index_sql)
    raise RuntimeError(
        f"{table} does not hold the {expected_count} rows that were written to it"
    )


@contextmanager
def _staging_tables(database: Database, *frames: DataFrame) -> Iterator[list[str]]:
    """Yield names of staging tables loaded from ``frames``. Drop them on exit unless renamed."""
    spark = frames[0].sparkSession
    names = [f"staging_{uuid.uuid4().hex}" for _ in frames]
    try:
        loads = (
            partial(_create_and_load_table, df, database, name)
            for df, name in zip(frames, names)
        )
        run_in_parallel(spark, *loads)
        yield names
    finally:
        remaining_tables = [
            name for name in names if _table_exists(spark, database, name)
        ]
        execute(spark, database, *(f"DROP TABLE {name}" for name in remaining_tables))


def replace_rows_by_code(database: Database, codes: DataFrame, rows: Tables) -> None:
    """Upsert the postings and replace the links for ``codes`` from ``rows``, in one transaction.

    Existing postings are updated in place, preserving the tables' keys, indexes and extra columns.
    Postings in ``codes`` but missing from ``rows`` are deleted. All other rows are unchanged.
    """
    spark = codes.sparkSession
    code_column = database.quoted(CODE)
    columns_by_table = {
        table: _quoted_columns(spark, database, table) for table in Tables._fields
    }

    def build_join_condition(table: str) -> str:
        return database.same_text(
            f"s.{code_column}", f"{table}.{columns_by_table[table][CODE]}"
        )

    def build_exists(staging_table: str, table: str) -> str:
        return f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {build_join_condition(table)})"

    def build_insert(table: str, staging_table: str) -> str:
        names = SCHEMAS[table].names
        target_list = ", ".join(columns_by_table[table][name] for name in names)
        select_list = ", ".join(map(database.quoted, names))
        return f"INSERT INTO {table} ({target_list}) SELECT {select_list} FROM {staging_table} s"

    with _staging_tables(database, codes, *rows) as (
        staged_codes,
        staged_postings,
        staged_links,
    ):
        assignments = ", ".join(
            f"{columns_by_table['vacantes'][name]} ="
            f" (SELECT s.{database.quoted(name)} FROM {staged_postings} s WHERE {build_join_condition('vacantes')})"
            for name in SCHEMAS["vacantes"].names
            if name != CODE
        )
        is_staged = build_exists(staged_postings, "vacantes")
        is_new = f"NOT EXISTS (SELECT 1 FROM vacantes WHERE {build_join_condition('vacantes')})"
        execute(
            spark,
            database,
            f"DELETE FROM prestadores WHERE {build_exists(staged_codes, 'prestadores')}",
            f"DELETE FROM vacantes WHERE {build_exists(staged_codes, 'vacantes')} AND NOT {is_staged}",
            f"UPDATE vacantes SET {assignments} WHERE {is_staged}",
            f"{build_insert('vacantes', staged_postings)} WHERE {is_new}",
            build_insert("prestadores", staged_links),
        )


def _find_changed_codes(source: Tables, target: Tables) -> DataFrame:
    """Return the codes whose rows differ between the snapshots, shuffling hashes, not full rows."""
    row_hashes = (
        df.select(
            CODE, fingerprint(*SCHEMAS[name].names).alias("row"), lit(sign).alias("n")
        )
        for sign, tables in ((1, source), (-1, target))
        for name, df in tables._asdict().items()
    )
    net_counts = (
        reduce(DataFrame.union, row_hashes)
        .groupBy(CODE, "row")
        .agg(F.sum("n").alias("n"))
    )
    return net_counts.filter(col("n") != 0).select(CODE).distinct()


def publish(tables: Tables, database: Database) -> None:
    """Sync the database's ``vacantes`` and ``prestadores`` to match ``tables``.

    Missing tables are loaded under a staging name and renamed once complete. Existing tables are
    never dropped: only changed codes are written, using :func:`replace_rows_by_code`.
    """
    spark = tables.vacantes.sparkSession
    missing = [
        name for name in Tables._fields if not _table_exists(spark, database, name)
    ]
    if missing:
        with _staging_tables(
            database, *(getattr(tables, name) for name in missing)
        ) as staged:
            execute(spark, database, *database.renames(list(zip(staged, missing))))
    if len(missing) < len(tables):
        codes = checkpoint(_find_changed_codes(tables, read_tables(spark, database)))
        changed_dfs = (
            checkpoint(salted_lookup(df, codes, [CODE], "left_semi")) for df in tables
        )
        replace_rows_by_code(database, codes, Tables(*changed_dfs))


def _build_partition_predicates(
    spark: SparkSession, database: Database, table: str
) -> list[str]:
    """Build predicates for similarly sized code ranges, with bounds computed by the database."""
    key = _quoted_columns(spark, database, table)[CODE]
    row_count = _count_rows(spark, database, table)
    if row_count < database.connections or database.connections == 1:
        return ["1 = 1"]
    offsets = (
        row_count * i // database.connections for i in range(1, database.connections)
    )
    bounds = [
        f"(SELECT {key} FROM {table} ORDER BY {key} {database.row_at(n)})"
        for n in offsets
    ]
    inner_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{key} < {bounds[0]}", *inner_predicates, f"{key} >= {bounds[-1]}"]


def read_tables(
    spark: SparkSession, database: Database, predicates: Sequence[str] | None = None
) -> Tables:
    """Read both tables in parallel by code range, casting columns to their declared types.

    ``predicates`` overrides the partitioning; each row must match exactly one SQL condition.
    Predicate pushdown is disabled so string comparisons are exact regardless of database collation.
    """
    no_pushdown_db = replace(
        database, properties={**database.properties, "pushDownPredicate": "false"}
    )

    def read_table(name: str) -> DataFrame:
        table_predicates = list(
            predicates or _build_partition_predicates(spark, database, name)
        )
        typed_columns = (
            col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]
        )
        return _read(spark, no_pushdown_db, name, predicates=table_predicates).select(
            *typed_columns
        )

    return Tables(*map(read_table, Tables._fields))
