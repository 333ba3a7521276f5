"""Fuzzy matching of names at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substring,
    xxhash64,
)


def find_one_edit_pairs(names_df: DataFrame, column: str) -> DataFrame:
    """Return each (`left`, `right`) pair of names at Levenshtein distance 1 exactly once.

    Each name is split into a prefix and suffix at every character boundary, and also around every
    character, omitting it. Two distinct names are one edit apart if and only if a split that omits
    a character of one matches any split of the other. An equi-join on the hashed prefix and suffix
    therefore finds every pair, with false positives only from hash collisions. Names in `names_df`
    must be unique.
    """
    name, index = col(column), col("index")
    # Even indexes split between characters; odd indexes omit a character.
    prefix = substring(name, lit(1), shiftright(index, 1))
    suffix = substring(name, shiftright(index + 1, 1) + 1, length(name))
    # Shuffle only hashes to avoid sending a copy of a long name for each of its splits.
    splits_df = names_df.withColumn(
        "index", explode(sequence(lit(0), 2 * length(name)))
    ).select(
        xxhash64(name).alias("right_id"),
        (index % 2 == 1).alias("around"),
        xxhash64(prefix, suffix).alias("parts"),
    )
    deletions_df = splits_df.filter("around").select(
        col("right_id").alias("left_id"), "parts"
    )
    pairs_df = (
        deletions_df.join(splits_df.hint("shuffle_merge"), "parts")
        .drop("parts")
        .distinct()
    )
    for side in ("left", "right"):
        name_lookup_df = names_df.select(
            xxhash64(name).alias(f"{side}_id"), name.alias(side)
        )
        pairs_df = pairs_df.join(name_lookup_df, f"{side}_id")
    is_canonical_pair = ~col("around") | (col("left") < col("right"))
    return pairs_df.filter(
        is_canonical_pair & (levenshtein("left", "right", 1) == 1)
    ).select("left", "right")
