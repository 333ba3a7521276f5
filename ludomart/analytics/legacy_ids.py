"""Map legacy 31-bit ids to the star schema and measure the impact of their collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from ludomart.functions.exact import round_to_double_precision, sum_or_zero
from ludomart.functions.keys import legacy_key
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.derive import surrogate_key
from ludomart.schema import LISTING_KEY


def build_crosswalk(listings: DataFrame) -> DataFrame:
    """Map each listing key to its legacy title, platform and listing ids."""
    return (
        listings.select(*LISTING_KEY)
        .distinct()
        .transform(surrogate_key, ["title"], "title_id", legacy_key)
        .transform(surrogate_key, ["platform_code"], "platform_id", legacy_key)
        .transform(surrogate_key, LISTING_KEY, "title_platform_id", legacy_key)
    )


def find_collisions(silver: DataFrame) -> DataFrame:
    """Find titles that share a legacy id, with the rows and sales that join fan-out would add."""
    titles = aggregate_by(
        silver, ["title"], listings=count("*"), sales=sum_or_zero("total_sales")
    ).transform(surrogate_key, ["title"], "title_id", legacy_key)
    id_counts = aggregate_by(titles, ["title_id"], titles_sharing=count("*"))
    # Fact rows with a null title have no id, so they never match in the join.
    extra_matches = when(col("title").isNull(), 0).otherwise(col("titles_sharing") - 1)
    return titles.join(id_counts.filter(col("titles_sharing") > 1), "title_id").select(
        "title",
        "title_id",
        "titles_sharing",
        "listings",
        (col("listings") * extra_matches).alias("surplus_rows"),
        round_to_double_precision(col("sales") * extra_matches).alias("surplus_sales"),
    )
