import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ludomart.jobs import models
from ludomart.models import genre_guess, sales_estimate, score_value
from ludomart.plans.listings import read_full_silver_rows
from tests.support import assert_rows_equal, to_row_tuples, run_named_query


def test_sales_estimates_beat_baseline_on_holdout_years(spark, medium, warehouse):
    predictions = models.missing_sales_estimate(
        spark, medium, warehouse.root
    ).toPandas()
    silver = run_named_query(medium, "silver_build").to_pandas()
    training = silver[silver.has_sales & (silver.release_year % 5 != 0)]
    assert len(predictions) == len(silver) - len(training)
    assert (predictions.total_sales.isna() == (predictions.role == "missing")).all()
    assert predictions.predicted_sales.between(0, 1000).all()

    holdout = predictions[predictions.role == "holdout"]
    log_sales = np.log1p(holdout.total_sales)
    rmse = np.sqrt(np.mean((log_sales - np.log1p(holdout.predicted_sales)) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((log_sales - np.log1p(training.total_sales).mean()) ** 2)
    )
    assert rmse <= 0.85 * baseline_rmse
    saved_metrics = warehouse.read(f"{models.SALES_ESTIMATES}_holdout")
    assert_rows_equal(
        saved_metrics, [(len(holdout), float(rmse), float(baseline_rmse))]
    )


def test_genre_predictions_meet_accuracy_threshold_on_holdout_years(
    spark, medium, warehouse
):
    predictions = models.generic_genre_prediction(
        spark, medium, warehouse.root
    ).toPandas()
    titled = run_named_query(medium, "silver_build").to_pandas().dropna(subset="title")
    training = titled[
        (titled.genre.fillna("Misc") != "Misc") & (titled.release_year % 5 != 0)
    ]
    assert len(predictions) == len(titled) - len(training)
    assert set(predictions.predicted_genre) <= set(training.genre)

    holdout = predictions[predictions.role == "holdout"]
    accuracy = float((holdout.genre == holdout.predicted_genre).mean())
    assert accuracy >= 0.7
    assert_rows_equal(
        warehouse.read(f"{models.GENRE_SUGGESTIONS}_holdout"),
        [(len(holdout), accuracy)],
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward):
    silver = read_full_silver_rows(spark, awkward)
    in_holdout_year = col("release_year") % 5 == 0
    sales = col("total_sales")
    genre = col("genre")
    altered = silver.withColumn(
        "total_sales", when(in_holdout_year, sales + 50).otherwise(sales)
    )
    assert_rows_equal(
        *[
            sales_estimate.estimate_missing_sales(df)[0].drop(sales)
            for df in (silver, altered)
        ]
    )

    is_scored = in_holdout_year & (genre != "Misc")
    altered = silver.withColumn("genre", when(is_scored, "Leaked").otherwise(genre))
    assert_rows_equal(
        *[genre_guess.suggest_genres(df).drop(genre) for df in (silver, altered)]
    )


@pytest.mark.parametrize(
    ("training_rows", "sales", "genre"), [(0, 0.0, None), (1, 3.0, "Flight")]
)
def test_models_handle_zero_or_one_training_row(spark, training_rows, sales, genre):
    schema = """title string, platform_code string, genre string, is_generic_genre boolean,
        platform string, publisher string, developer string, critic_score double,
        total_sales double, release_year int"""
    labelled_row = (
        "Wings",
        "A",
        "Flight",
        False,
        "Alpha",
        "Kestrel",
        "Marten",
        8.0,
        3.0,
        None,
    )
    silver = spark.createDataFrame(
        [labelled_row] * training_rows + [("?", *[None] * 9)], schema
    )
    assert_rows_equal(
        sales_estimate.estimate_missing_sales(silver)[0],
        [("?", None, "missing", None, sales)],
    )
    assert_rows_equal(
        genre_guess.suggest_genres(silver), [("?", None, "unlabelled", None, genre)]
    )


def test_score_regression_and_its_degenerate_cases(spark):
    grid = [
        (score, year)
        for score in (1.1, 2.2, 5.0, 7.7, 9.9)
        for year in range(1998, 2004)
    ]
    genres = {
        "exact": [(s, y, np.expm1(1 + 0.1 * s - 0.02 * (y - 2000))) for s, y in grid],
        "flat sales": [(s, y, 0.0) for s, y in grid],
        "one score": [(7.7, y, s) for s, y in grid],
        "collinear": [(0.1 * (y - 1990), y, s) for s, y in grid],
        "too few": [(s, y, s) for s, y in grid[1:]],
    }
    rows = [
        (name, s, y, float(sales))
        for name, points in genres.items()
        for s, y, sales in points
    ]
    schema = "genre string, critic_score double, release_year int, total_sales double"
    assert_rows_equal(
        to_row_tuples(score_value.fit_per_genre(spark.createDataFrame(rows, schema))),
        [
            ("exact", 30, 1.0, 0.1, -0.02, 1.0),
            ("flat sales", 30, 0.0, 0.0, 0.0, None),
            ("one score", 30, None, None, None, None),
            ("collinear", 30, None, None, None, None),
        ],
    )
