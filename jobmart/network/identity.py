"""Entity resolution for reposted jobs and provider name variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    trim,
)

from jobmart.functions.text import fold, shrink
from jobmart.operators.components import connected_components
from jobmart.operators.joins import lookup_join, salted_lookup
from jobmart.schemas import CODE, PROVIDER, Tables
from jobmart.sources.scratch import checkpoint

# Names at least this long use incremental hashes as edit keys instead of copies of the name.
LONG_NAME_THRESHOLD = 128


def cluster_reposts(tables: Tables) -> DataFrame:
    """Cluster postings that share a provider URL, directly or transitively.

    Each cluster is identified by its smallest code. Home page URLs (ending in ``/``) are ignored.
    """
    url = col("url_detalle_vacante")
    codes = tables.vacantes.select(CODE)
    is_job_url = (url != "") & ~url.endswith("/")
    pages = tables.prestadores.filter(is_job_url).select(CODE, shrink(url).alias("key"))
    memberships = checkpoint(
        salted_lookup(pages, codes, [CODE], "left_semi").toDF("node", "key")
    )
    reposts = connected_components(memberships).toDF(CODE, "cluster_code")

    sizes = reposts.groupBy("cluster_code").agg((count("*") + 1).alias("cluster_size"))
    originals = sizes.withColumn(CODE, col("cluster_code"))
    clustered = salted_lookup(reposts, sizes, ["cluster_code"]).unionByName(originals)
    return codes.join(clustered, CODE, "left").select(
        CODE,
        coalesce("cluster_code", CODE).alias("cluster_code"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _long_edit_keys(spellings: DataFrame) -> DataFrame:
    """Build ``(node, gap, around)`` from prefix and suffix hashes in time linear in name length."""

    def generate_keys(batches):
        import hashlib

        import pyarrow as pa

        def hash_prefixes(text: str) -> list[str]:
            digest = hashlib.blake2b(digest_size=16)
            digests = [digest.hexdigest()]
            for char in text:
                digest.update(char.encode())
                digests.append(digest.hexdigest())
            return digests

        for row in (row for batch in batches for row in batch.to_pylist()):
            prefixes = hash_prefixes(row["spelling"])
            suffixes = hash_prefixes(row["spelling"][::-1])[::-1]
            for width in (0, 1):
                contexts = [
                    prefix + suffix
                    for prefix, suffix in zip(prefixes, suffixes[width:])
                ]
                nodes = [row["node"]] * len(contexts)
                gaps = pa.array(range(len(contexts)), pa.int32())
                yield pa.record_batch({"node": nodes, "gap": gaps, "around": contexts})

    return spellings.mapInArrow(generate_keys, "node string, gap int, around string")


def _edit_keys(spellings: DataFrame) -> DataFrame:
    """Build ``(node, key)`` rows where two spellings share a key iff their edit distance is 1.

    A key is a gap position plus the text on either side, where the gap spans zero or one
    characters. Matches are exact, so no pairwise comparison of candidates is needed.
    """
    text = col("spelling")
    gap = col("gap")
    width = col("width")
    # Names exactly at the threshold get both key types, as they can match shorter or longer names.
    short_names = spellings.filter(length(text) <= LONG_NAME_THRESHOLD)
    long_names = spellings.filter(length(text) >= LONG_NAME_THRESHOLD)
    widths = short_names.withColumn("width", explode(lit([0, 1])))
    gaps = widths.withColumn("gap", explode(sequence(lit(0), length(text) - width)))
    context = concat(left(text, gap), substr(text, gap + width + 1))
    keys = gaps.select("node", gap, shrink(context).alias("around")).union(
        _long_edit_keys(long_names)
    )
    return keys.select("node", struct(gap, "around").alias("key"))


def cluster_provider_names(links: DataFrame) -> DataFrame:
    """Map each provider name to the most frequent name reachable through single-edit matches.

    Matching ignores case, accents and surrounding spaces. Names that are empty after this
    normalization are dropped.
    """
    counts = links.filter(col(PROVIDER).isNotNull()).groupBy(PROVIDER)
    counts = counts.agg(count("*").alias("n_rows"))
    normalized = counts.withColumn("spelling", trim(fold(col(PROVIDER))))
    spelling = col("spelling")
    names = checkpoint(
        normalized.filter(spelling != "").withColumn("node", shrink(spelling))
    )

    roots = connected_components(_edit_keys(names.select("node", spelling).distinct()))
    grouped = lookup_join(names, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = grouped.groupBy("root").agg(
        min_by(PROVIDER, struct(-col("n_rows"), PROVIDER)).alias("canonical_name"),
        count("*").alias("group_names"),
    )
    return salted_lookup(grouped, groups, ["root"]).drop("spelling", "node", "root")


def rank_merged_providers(tables: Tables, top_n: int = 15) -> DataFrame:
    """Rank providers by distinct job count, merging name variants and deduplicating reposts.

    The difference between a provider's ``total_vacantes`` and ``jobs`` is its repost count.
    """
    names = cluster_provider_names(tables.prestadores).select(
        PROVIDER, "canonical_name", "group_names"
    )
    resolved = salted_lookup(
        tables.prestadores.select(CODE, PROVIDER), names, [PROVIDER]
    )
    links = resolved.drop(PROVIDER).distinct()
    return (
        lookup_join(links, cluster_reposts(tables), [CODE])
        .groupBy(
            col("canonical_name").alias(PROVIDER), col("group_names").alias("spellings")
        )
        .agg(
            count("*").alias("total_vacantes"),
            count_distinct("cluster_code").alias("jobs"),
        )
        .orderBy(desc("jobs"), PROVIDER)
        .limit(top_n)
    )
