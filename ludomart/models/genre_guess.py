"""Predict a specific genre for listings whose genre is generic or missing.

The features are a listing's title, its title words and its developer. Each feature votes for its
most frequent genre in the training data, weighted by how reliably it predicted that genre.
The model is a DataFrame with one row per feature, so it can scale with the data.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from ludomart.models import holdout
from ludomart.operators.aggregates import aggregate_by
from ludomart.operators.joins import enrich_with_lookup
from ludomart.operators.ranking import top_k
from ludomart.operators.rows import filter_present
from ludomart.runtime.scratch import materialize
from ludomart.schema import LISTING_KEY

# Pseudocount of misclassifications added to every feature, to down-weight rare features.
SMOOTHING = 2


@dataclass(frozen=True)
class GenreModel:
    """Weighted-vote genre classifier.

    `votes` holds the `vote` of each hashed feature (`clue`). `commonest` is the most frequent
    genre, used as the fallback for listings with no known features.
    """

    votes: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, training: DataFrame) -> "GenreModel":
        """Fit the model on listings that have a specific genre."""
        counts = training.select("genre", explode(_hashed_features()).alias("clue"))
        counts = counts.groupBy("clue", "genre").count()
        confidence = F.max("count") / (F.sum("count") + SMOOTHING)
        vote = struct(
            F.min(struct(-col("count"), "genre"))["genre"].alias("genre"),
            (confidence * confidence).alias("weight"),
        )
        votes = materialize(aggregate_by(counts, ["clue"], vote=vote), "genre-votes")
        most_frequent = top_k(
            training.groupBy("genre").count(), [desc("count")], 1
        ).first()
        return cls(votes, most_frequent.genre if most_frequent else None)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_genre` by highest total vote weight, breaking ties alphabetically."""
        keyed_listings = listings.withColumn("case", xxhash64("title", "developer"))
        features = keyed_listings.select(
            "case", explode(_hashed_features()).alias("clue")
        )
        matched_votes = filter_present(
            enrich_with_lookup(features, self.votes, "clue", {"vote": None}), ["vote"]
        )
        # Listings with the same `case` key share features, so duplicates scale all scores equally.
        genre_scores = aggregate_by(
            matched_votes, ["case", "vote.genre"], weight=F.sum("vote.weight")
        )
        top_genre = F.min(struct(-F.round("weight", 9), "genre"))["genre"]
        predictions = aggregate_by(genre_scores, ["case"], predicted_genre=top_genre)
        fallback = {"predicted_genre": lit(self.commonest).cast("string")}
        return enrich_with_lookup(keyed_listings, predictions, "case", fallback).drop(
            "case"
        )


def suggest_genres(silver: DataFrame) -> DataFrame:
    """Predict genres for titled listings that lack a specific genre or are in the holdout set."""
    is_unlabelled = coalesce("is_generic_genre", lit(True))
    listings = holdout.with_split_role(
        filter_present(silver, ["title"]), is_unlabelled, "unlabelled"
    )
    training, to_predict = holdout.split(materialize(listings, "listings"))
    predictions = GenreModel.fit(training).predict(to_predict)
    return predictions.select(*LISTING_KEY, "role", "genre", "predicted_genre")


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout row count and exact-match genre accuracy."""
    is_correct = col("predicted_genre").eqNullSafe(col("genre"))
    return holdout.held_out(predictions).agg(
        count("*").alias("holdout_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )


def _hashed_features() -> Column:
    """Hash the features, namespaced by type, so that integers are shuffled instead of strings."""
    words = regexp_extract_all(lower("title"), lit(r"\p{L}++"), 0)
    column_hashes = [xxhash64(lit(name), name) for name in ("title", "developer")]
    return array_union(
        transform(words, lambda word: xxhash64(word)), array(*column_hashes)
    )
