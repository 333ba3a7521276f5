"""Impute sales for the many listings that do not report them.

The model is a linear regression of ln(1 + sales) on the critic score and on target encodings of
genre, platform and publisher, which measure how far each sells above average. Publisher cardinality
is too high for one-hot encoding, so the category statistics are joined in from lookup tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from ludomart.models import holdout
from ludomart.operators.joins import enrich_with_lookup
from ludomart.runtime.scratch import materialize
from ludomart.runtime.session import run_concurrently
from ludomart.schema import LISTING_KEY

CATEGORICAL_COLUMNS = ("genre", "platform", "publisher")

# Pseudocount of average listings added to each category, to shrink rare ones towards the baseline.
SHRINKAGE = 10

_TYPICAL_SCORE = 7
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class SalesModel:
    """Linear regression model for ln(1 + sales).

    `baseline` is the mean label, and `totals` holds the row count and label sum per category.
    """

    baseline: float
    totals: Sequence[DataFrame]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, training: DataFrame) -> "SalesModel":
        """Fit the model on listings that have sales. With no training rows, it predicts 0."""
        training = training.withColumn("label", log1p("total_sales"))
        label_stats = struct(count("*").alias("rows"), F.sum("label").alias("total"))
        category_stats = [
            training.groupBy(name).agg(label_stats.alias(f"seen_{name}"))
            for name in CATEGORICAL_COLUMNS
        ]
        (baseline,), *totals = run_concurrently(
            training.sparkSession,
            training.agg(avg("label")).first,
            *[partial(materialize, table, "effects") for table in category_stats],
        )
        if baseline is None:
            return cls(0.0, totals)
        features = array(*_build_features(baseline, own_label=col("label")))
        features_df = _with_totals(training, totals).select(
            "label", array_to_vector(features).alias("x")
        )
        fitted = LinearRegression(
            featuresCol="x", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(features_df)
        return cls(
            baseline, totals, fitted.intercept, tuple(map(float, fitted.coefficients))
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_sales`, which is never null or negative."""
        terms = map(mul, self.weights, _build_features(self.baseline))
        sales = expm1(greatest(sum(terms, lit(self.intercept)), lit(0.0)))
        joined = _with_totals(listings, self.totals)
        return joined.select(*listings.columns, sales.alias("predicted_sales"))

    def holdout_error(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the model and baseline RMSE of ln(1 + sales) on the holdout set."""

        def rmse(prediction: Column | float) -> Column:
            return sqrt(avg(F.pow(log1p("total_sales") - prediction, 2)))

        return holdout.held_out(predictions).agg(
            count("*").alias("holdout_rows"),
            rmse(log1p("predicted_sales")).alias("rmse"),
            rmse(self.baseline).alias("baseline_rmse"),
        )


def estimate_missing_sales(silver: DataFrame) -> tuple[DataFrame, SalesModel]:
    """Return predictions for holdout listings and those missing sales, plus the fitted model."""
    listings = holdout.with_split_role(silver, isnull("total_sales"), "missing")
    training, to_predict = holdout.split(materialize(listings, "listings"))
    model = SalesModel.fit(training)
    predictions = model.predict(to_predict)
    return (
        predictions.select(*LISTING_KEY, "role", "total_sales", "predicted_sales"),
        model,
    )


def _with_totals(listings: DataFrame, totals: Sequence[DataFrame]) -> DataFrame:
    for name, table in zip(CATEGORICAL_COLUMNS, totals, strict=True):
        listings = enrich_with_lookup(listings, table, name, {f"seen_{name}": None})
    return listings


def _build_features(baseline: float, own_label: Column | None = None) -> list[Column]:
    """Build the regression features.

    Pass `own_label` during training for leave-one-out encoding, which prevents target leakage.
    """

    def target_encode(label_stats: Column) -> Column:
        row_count = label_stats["rows"]
        label_sum = label_stats["total"]
        if own_label is not None:
            row_count = row_count - 1
            label_sum = label_sum - own_label
        return zeroifnull((label_sum - row_count * baseline) / (row_count + SHRINKAGE))

    effects = [target_encode(col(f"seen_{name}")) for name in CATEGORICAL_COLUMNS]
    total_effect = sum(effects)
    score = zeroifnull(col("critic_score") - _TYPICAL_SCORE)
    has_score = isnotnull("critic_score").cast("double")
    return [
        *effects,
        has_score,
        score,
        score * score,
        total_effect * score,
        total_effect * total_effect,
    ]
