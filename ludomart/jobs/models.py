"""Model training jobs. Predictions are written with their metrics on the holdout years."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludomart.models import genre_guess, sales_estimate, score_value, segments
from ludomart.plans.listings import SALES_AND_SCORE, silver_rows
from ludomart.schema import LISTING_KEY, REGIONAL_SALES
from ludomart.sources.warehouse import Warehouse

SALES_ESTIMATES = "model.sales_estimates"
GENRE_SUGGESTIONS = "model.genre_suggestions"


def score_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sales on critic score for each genre, controlling for release year."""
    silver_df = silver_rows(
        spark, folder, "genre", "release_year", having=SALES_AND_SCORE
    )
    return score_value.fit_per_genre(silver_df)


def missing_sales_estimate(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Estimate sales for listings with missing sales, and for the holdout years.

    The holdout errors of the model and of a constant baseline are written to
    `model.sales_estimates_holdout`.
    """
    columns = (
        *sales_estimate.CATEGORICAL_COLUMNS,
        "critic_score",
        "release_year",
        "total_sales",
    )
    silver_df = silver_rows(spark, folder, *LISTING_KEY, *columns)
    estimates_df, model = sales_estimate.estimate_missing_sales(silver_df)
    return _write_predictions(
        Warehouse(spark, location), SALES_ESTIMATES, estimates_df, model.holdout_error
    )


def generic_genre_prediction(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Predict a genre for listings without a specific one, and for the holdout years.

    The holdout accuracy is written to `model.genre_suggestions_holdout`.
    """
    columns = ("developer", "genre", "is_generic_genre", "release_year")
    predictions_df = genre_guess.suggest_genres(
        silver_rows(spark, folder, *LISTING_KEY, *columns)
    )
    warehouse = Warehouse(spark, location)
    return _write_predictions(
        warehouse, GENRE_SUGGESTIONS, predictions_df, genre_guess.holdout_accuracy
    )


def regional_mix_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the listings into four market segments by regional sales share."""
    return segments.cluster_by_regional_share(
        silver_rows(spark, folder, *LISTING_KEY, *REGIONAL_SALES)
    )


def _write_predictions(
    warehouse: Warehouse,
    table: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    version = warehouse.stage(table, predictions_df)
    staged_df = warehouse.load(version)
    warehouse.publish(version, warehouse.stage(f"{table}_holdout", evaluate(staged_df)))
    return staged_df
