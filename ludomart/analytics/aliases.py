"""Publisher alias maintenance: detect missing aliases and resolve alias chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, length, lit, struct

from ludomart.functions.exact import sum_or_zero
from ludomart.functions.text import ascii_lower
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.chains import find_chain_roots
from ludomart.operators.joins import enrich_with_lookup
from ludomart.operators.rows import filter_present
from ludomart.operators.similarity import find_one_edit_pairs
from ludomart.runtime.scratch import materialize
from ludomart.runtime.session import run_concurrently


def find_alias_candidates(silver: DataFrame, min_length: int = 5) -> DataFrame:
    """Find publisher pairs in different groups with names at most one edit apart, ignoring case.

    Names shorter than `min_length` are skipped, as a single edit would match unrelated publishers.
    """
    eligible = silver.filter(length("publisher") >= min_length)
    publishers = aggregate_by(
        eligible, ["publisher", "publisher_group"], listings=count("*")
    )
    publishers = materialize(
        publishers.withColumn("name", ascii_lower("publisher")), "publishers"
    )

    names = publishers.groupBy("name").count()
    typo_pairs = find_one_edit_pairs(names.select("name"), "name").withColumn(
        "distance", lit(1)
    )
    case_variants = names.filter(col("count") > 1).select("name", "name", lit(0))
    pairs = typo_pairs.union(case_variants)
    for side in ("left", "right"):
        details = struct("publisher", "publisher_group", "listings").alias(
            f"{side}_firm"
        )
        pairs = pairs.join(publishers.select(col("name").alias(side), details), side)

    left = col("left_firm")
    right = col("right_firm")
    is_canonical_pair = (col("distance") == 1) | (left < right)
    a = least(left, right)
    b = greatest(left, right)
    return pairs.filter(
        is_canonical_pair & (left.publisher_group != right.publisher_group)
    ).select(
        a.publisher.alias("publisher_a"),
        b.publisher.alias("publisher_b"),
        "distance",
        a.listings.alias("listings_a"),
        b.listings.alias("listings_b"),
    )


def resolve_alias_roots(silver: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each publisher to its root group at any depth, with publisher and group sales.

    A chain that enters a cycle resolves to the cycle's smallest name and is flagged `in_loop`.
    """
    with_publisher = filter_present(silver, ["publisher"])
    totals = aggregate_by(
        with_publisher, ["publisher"], sales=sum_or_zero("total_sales")
    )
    publishers, roots = run_concurrently(
        silver.sparkSession,
        lambda: materialize(totals, "publishers"),
        lambda: find_chain_roots(aliases.select("publisher", "publisher_group")),
    )
    roots = roots.select(
        col("node").alias("publisher"),
        col("root").alias("root_group"),
        col("hops").cast("int"),
        "in_loop",
    )
    root_defaults = {
        "root_group": col("publisher"),
        "hops": lit(0),
        "in_loop": lit(False),
    }
    resolved = enrich_with_lookup(publishers, roots, "publisher", root_defaults)
    group_totals = aggregate_by(
        resolved, ["root_group"], group_sales=sum_or_zero("sales")
    )
    columns = ["publisher", *root_defaults, "sales", "group_sales"]
    return resolved.join(group_totals, "root_group").select(*columns)
