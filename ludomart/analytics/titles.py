"""Title analytics: cross-platform rollups and clustering of spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ludomart.functions.exact import exact_sum, ratio
from ludomart.functions.text import fold_name
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.components import connected_components
from ludomart.operators.joins import enrich_with_lookup, enrich_with_aggregates
from ludomart.operators.rows import filter_present
from ludomart.runtime.scratch import materialize

# Covers treated as missing: blank values and the placeholder image (case-insensitive).
_MISSING_COVER_PATTERN = r"(?i)\A *\z|default\.jpg"


def sales_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate listings, platforms, date range, sales, mean score and top platform per title."""
    per_platform = aggregate_by(
        filter_present(silver, ["title"]),
        ["title", "platform"],
        listings=count("*"),
        first_release=F.min("release_date"),
        last_release=F.max("release_date"),
        sales=exact_sum("total_sales"),
        points=F.sum("critic_score"),
        scores=count("critic_score"),
    )
    is_rankable = col("platform").isNotNull() & col("sales").isNotNull()
    sort_key = when(is_rankable, struct(-col("sales"), "platform"))
    return aggregate_by(
        per_platform,
        ["title"],
        listings=F.sum("listings"),
        platforms=count("platform"),
        first_release=F.min("first_release"),
        last_release=F.max("last_release"),
        sales=exact_sum("sales"),
        avg_score=ratio(F.sum("points"), F.sum("scores")),
        best_platform=F.min(sort_key).platform,
    )


def variant_clusters(conformed: DataFrame) -> DataFrame:
    """Label each title with its cluster's lexicographically smallest title and its size.

    Clusters are connected components of titles that share a normalized name or a cover. The
    graph has one node per normalized name. Names that share a cover link only to the smallest
    of them, so the edge count grows linearly rather than quadratically.
    """
    cover = when(~col("img").rlike(_MISSING_COVER_PATTERN), col("img")).alias("cover")
    title_covers = conformed.select("title", cover).distinct()
    title_covers = materialize(
        title_covers.withColumn("node", fold_name("title")), "title-covers"
    )
    title_covers = title_covers.filter(col("node") != "")

    node = col("node")
    with_cover = filter_present(title_covers, ["cover"])
    cover_stats = aggregate_by(
        with_cover, ["cover"], first=F.min(node), last=F.max(node), uses=count("*")
    )
    shared_covers = cover_stats.filter(col("first") != col("last"))
    linked = enrich_with_aggregates(
        with_cover, shared_covers, "cover", {"first": None}, size="uses"
    )
    edges = linked.filter(node != col("first")).select("node", "first")
    roots = connected_components(edges)

    titles = title_covers.select("title", "node").distinct()
    titles = enrich_with_lookup(titles, roots, "node", {"root": node})
    titles = materialize(titles.drop("node"), "title-roots")
    clusters = aggregate_by(
        titles, ["root"], cluster_title=F.min("title"), cluster_size=count("*")
    )
    defaults = {"cluster_title": col("title"), "cluster_size": lit(1)}
    with_variants = clusters.filter(col("cluster_size") > 1)
    return enrich_with_aggregates(
        titles, with_variants, "root", defaults, size="cluster_size"
    ).drop("root")
