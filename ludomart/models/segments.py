"""Cluster listings into market segments by their regional sales shares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, zeroifnull

from ludomart.functions.exact import exact_total, ratio, round_to_double_precision
from ludomart.models import kmeans
from ludomart.runtime.scratch import materialize
from ludomart.schema import LISTING_KEY, REGIONAL_SALES

SHARE_COLUMNS = tuple(name.replace("_sales", "_share") for name in REGIONAL_SALES)


def cluster_by_regional_share(silver: DataFrame, k: int = 4) -> DataFrame:
    """Return the regional shares and `segment` of each listing with sales in any region."""
    regional_sales = [zeroifnull(name) for name in REGIONAL_SALES]
    with_sales = silver.filter(greatest(*regional_sales) > 0).withColumn(
        "_total", exact_total(*regional_sales)
    )
    shares = [
        round_to_double_precision(ratio(sales, "_total")).alias(name)
        for sales, name in zip(regional_sales, SHARE_COLUMNS)
    ]
    shares_df = materialize(with_sales.select(*LISTING_KEY, *shares), "splits")
    return shares_df.withColumn(
        "segment", kmeans.cluster(shares_df, SHARE_COLUMNS, k) + 1
    )
