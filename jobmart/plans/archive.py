"""Archival of expired postings, which loads never delete from the live tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from jobmart.operators.joins import salted_lookup
from jobmart.plans.warehouse import Warehouse
from jobmart.schemas import CODE, Tables
from jobmart.sources.scratch import staged


def archive_expired(live: Warehouse, archive: Warehouse, as_of: date) -> None:
    """Move the postings that expired before ``as_of``, and their links, to ``archive``.

    The archive is upserted by code and committed first, so a failure between the two commits loses
    no data and a rerun creates no duplicates.
    """
    live_tables = live.tables()
    expired = live_tables.vacantes.filter(col("fecha_vencimiento") < as_of).select(CODE)
    with staged(live.spark, expired) as expired_codes:

        def join_expired_codes(source: Tables, how: str) -> Tables:
            return Tables(
                source.vacantes.join(expired_codes, CODE, how),
                salted_lookup(source.prestadores, expired_codes, [CODE], how),
            )

        retained = join_expired_codes(archive.tables(), "left_anti")
        to_archive = join_expired_codes(live_tables, "left_semi")
        archive.overwrite(
            Tables(*(old.unionByName(new) for old, new in zip(retained, to_archive)))
        )
        live.overwrite(join_expired_codes(live_tables, "left_anti"))


def summarize_codes(tables: Tables, store_name: str) -> DataFrame:
    """For each code in either table, return whether it has a posting, its expiry and link count."""
    postings = tables.vacantes.select(
        CODE, "fecha_vencimiento", lit(True).alias("is_posting")
    )
    links = tables.prestadores.select(CODE, lit(False).alias("is_posting"))
    return (
        postings.unionByName(links, allowMissingColumns=True)
        .groupBy(lit(store_name).alias("place"), CODE)
        .agg(
            bool_or("is_posting").alias("has_posting"),
            F.max("fecha_vencimiento").alias("fecha_vencimiento"),
            count_if(~col("is_posting")).alias("n_prestadores"),
        )
    )
