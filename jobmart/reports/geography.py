"""Reports that drill down by department and town."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    stack,
    zeroifnull,
)

from jobmart.functions.measures import flag_is_set, sum_openings
from jobmart.functions.text import fold
from jobmart.operators.joins import build_dense_grid
from jobmart.schemas import SECTOR
from jobmart.sources.scratch import checkpoint

TOWN_KEYS = ("departamento", "municipio")


def top_normalized_towns(postings: DataFrame, top_n: int = 30) -> DataFrame:
    """Return the top towns by posting count, ignoring case and accents in names."""
    # Normalization is expensive, so run it once per distinct spelling rather than once per posting.
    spelling_totals = (
        postings.filter(col("municipio").isNotNull())
        .groupBy(*TOWN_KEYS)
        .agg(count("*").alias("total"), sum_openings().alias("plazas"))
    )
    return (
        spelling_totals.withColumns({name: fold(col(name)) for name in TOWN_KEYS})
        .groupBy("municipio", "departamento")
        .agg(
            F.sum("total").alias("total"),
            F.sum("plazas").alias("plazas"),
            count("*").alias("spellings"),
        )
        .orderBy(desc("total"), "municipio", "departamento")
        .limit(top_n)
    )


def rollup_by_location(postings: DataFrame) -> DataFrame:
    """Roll up the summary measures at each ``level``: country, department and town."""
    measures = {
        "total": count("*"),
        "plazas": sum_openings(),
        "con_teletrabajo": count_if(flag_is_set("teletrabajo")),
        "para_discapacidad": count_if(flag_is_set("discapacidad")),
    }
    town_totals = postings.groupBy(*TOWN_KEYS).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )

    null_string = lit(None).cast("string")
    levels = stack(
        lit(3),
        *(lit("country"), null_string, null_string),
        *(lit("department"), "departamento", null_string),
        *(lit("town"), "departamento", "municipio"),
    )
    # Unlike ROLLUP, this produces a country-level row even when the input is empty.
    country_row = postings.sparkSession.sql("SELECT 'country' AS level")
    return (
        town_totals.select(levels.alias("level", *TOWN_KEYS), *measures)
        .unionByName(country_row, allowMissingColumns=True)
        .groupBy("level", *TOWN_KEYS)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna(0, subset=[name for name in measures if name != "plazas"])
    )


def top_roles(postings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top job roles by posting count for each town."""
    # Spark applies the rank limit before the window's shuffle, so large towns shuffle few rows.
    rank_window = Window.partitionBy(*TOWN_KEYS).orderBy(desc("total"), "cargo")
    return (
        postings.filter(col("municipio").isNotNull() & col("cargo").isNotNull())
        .groupBy(*TOWN_KEYS, "cargo")
        .agg(count("*").alias("total"), sum_openings().alias("plazas"))
        .select(
            *TOWN_KEYS,
            row_number().over(rank_window).alias("position"),
            "cargo",
            "total",
            "plazas",
        )
        .filter(col("position") <= top_n)
    )


def compute_location_quotients(postings: DataFrame) -> DataFrame:
    """Compare each department's postings per sector with the count expected from national shares.

    A ``quotient`` above 1 indicates specialization. Combinations with no postings are included
    because they show the clearest gaps.
    """
    keys = ["departamento", SECTOR]
    filtered = postings.filter(
        col("departamento").isNotNull() & col(SECTOR).isNotNull()
    )
    counts = checkpoint(filtered.groupBy(*keys).agg(count("*").alias("total")))
    department_totals = counts.groupBy("departamento").agg(
        F.sum("total").alias("in_department")
    )
    sector_totals = counts.groupBy(SECTOR).agg(F.sum("total").alias("in_sector"))
    grand_total = counts.agg(F.sum("total")).scalar()
    expected = col("in_department").cast("double") * col("in_sector") / grand_total
    return (
        build_dense_grid(department_totals, sector_totals)
        .join(counts, keys, "left")
        .select(*keys, zeroifnull("total").alias("total"), expected.alias("expected"))
        .withColumn("quotient", col("total") / col("expected"))
    )
