"""Statistics on offered pay, parsed from the salary labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from jobmart.functions.measures import sum_openings, pay
from jobmart.operators.joins import lookup_join
from jobmart.operators.ordering import sort_globally, with_window_columns, running_sum
from jobmart.schemas import SECTOR


def pay_by_sector(postings: DataFrame) -> DataFrame:
    """Compute the exact median and mean pay per sector, weighted by openings.

    Only postings with a stated amount and at least one opening are included. The median is the
    lowest pay at which cumulative openings reach half of the sector's total.
    """
    # Aggregate first so each label is parsed once per sector rather than once per posting.
    label_totals = (
        postings.filter(col(SECTOR).isNotNull() & (col("cantidad_vacantes") > 0))
        .groupBy(SECTOR, "rango_salarial")
        .agg(count("*").alias("label_postings"), sum_openings().alias("weight"))
        .select(
            SECTOR, pay(col("rango_salarial")).alias("pay"), "label_postings", "weight"
        )
    )
    sorted_totals = sort_globally(label_totals, SECTOR, "pay").dropna(subset=["pay"])
    sector_stats = sorted_totals.groupBy(SECTOR).agg(
        F.sum("label_postings").alias("postings"),
        F.sum("weight").alias("plazas"),
        (F.sum(col("pay") * col("weight")) / F.sum("weight")).alias("mean_pay"),
    )
    running_totals = with_window_columns(
        sorted_totals, [SECTOR], at_or_below=running_sum(col("weight"))
    )
    return (
        lookup_join(running_totals, sector_stats, [SECTOR])
        .filter(2 * col("at_or_below") >= col("plazas"))
        .groupBy(SECTOR, "postings", "plazas")
        .agg(F.min("pay").alias("median_pay"), F.max("mean_pay").alias("mean_pay"))
    )
