"""Data quality checks for stored rows that distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from jobmart.schemas import CODE, FLAG_COLUMNS, PROVIDER, Tables


def audit_tables(tables: Tables) -> DataFrame:
    """Return one row per code and ``problem``, with the count ``n`` of invalid rows or flags."""
    link_count = col("rows")
    named_link_count = col("named")
    link_stats = tables.prestadores.groupBy(CODE).agg(
        count("*").alias("rows"),
        count(PROVIDER).alias("named"),
        count_distinct(PROVIDER).alias("names"),
    )
    posting_checks = {
        "flag_out_of_range": sum(
            (~col(flag).isin(0, 1)).cast("int") for flag in FLAG_COLUMNS
        ),
        "negative_experience": col("meses_experiencia_cargo") < 0,
        "expires_before_publication": col("fecha_vencimiento")
        < col("fecha_publicacion"),
    }
    postings = tables.vacantes.withColumns({**posting_checks, "stored": lit(True)})
    checks = {
        "orphan_provider": when(col("stored").isNull(), link_count),
        "unnamed_provider": link_count - named_link_count,
        "repeated_provider": named_link_count - col("names"),
        "no_provider": link_count.isNull(),
        **{name: col(name) for name in posting_checks},
    }
    return (
        postings.join(link_stats, CODE, "full")
        .select(
            CODE, *(check.cast("bigint").alias(name) for name, check in checks.items())
        )
        .unpivot(CODE, list(checks), "problem", "n")
        .filter(col("n") > 0)
    )
