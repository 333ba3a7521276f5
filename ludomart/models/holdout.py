"""Split listings into training and holdout sets for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

TRAINING, HOLDOUT = "training", "holdout"

# Hold out entire release years so that models are evaluated on unseen years.
HOLDOUT_EVERY_YEARS = 5


def with_split_role(
    silver: DataFrame, is_unlabelled: Column, unlabelled_role: str
) -> DataFrame:
    """Add `role`: `unlabelled_role` for rows without a label, otherwise holdout or training."""
    is_holdout = col("release_year") % HOLDOUT_EVERY_YEARS == 0
    role = (
        when(is_unlabelled, unlabelled_role)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAINING)
    )
    return silver.withColumn("role", role).drop("release_year")


def split(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into training rows and all remaining rows."""
    is_training = col("role") == TRAINING
    return listings.filter(is_training), listings.filter(~is_training)


def held_out(predictions: DataFrame) -> DataFrame:
    """Return the holdout rows, which are labelled but excluded from training."""
    return predictions.filter(col("role") == HOLDOUT)
