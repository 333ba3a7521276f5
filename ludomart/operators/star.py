"""Operators for building and denormalizing a star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from ludomart.functions.keys import KeyFunction, hash_key
from ludomart.operators.joins import broadcast_if_small, null_safe_semi_join
from ludomart.operators.rows import filter_present, union_all
from ludomart.runtime.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per value of `natural_key`.

    If `id_column` is the natural key itself, no surrogate key is generated. `few_members` marks a
    dimension far smaller than the fact table, where deduplicating first pays off. Otherwise all
    rows of a member go to one task, so there should be few, such as a title's platforms.
    """

    table: str
    id_column: str
    natural_key: str
    attributes: tuple[str, ...] = ()
    has_null_member: bool = True
    few_members: bool = True

    @property
    def is_hashed(self) -> bool:
        """Whether the dimension uses a surrogate key."""
        return self.id_column != self.natural_key

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names of the dimension table."""
        return tuple(
            dict.fromkeys((self.id_column, self.natural_key, *self.attributes))
        )

    def fact_id(self, key: KeyFunction = hash_key) -> Column:
        """Return the fact's foreign key to this dimension, or null if the natural key is null."""
        key_col = col(self.natural_key)
        foreign_key = (
            when(key_col.isNotNull(), key(self.natural_key))
            if self.is_hashed
            else key_col
        )
        return foreign_key.alias(self.id_column)


def build_dimension(
    df: DataFrame, dimension: Dimension, key: KeyFunction = hash_key
) -> DataFrame:
    """Build a dimension table, resolving conflicting attributes to the minimum non-null value.

    Rows are grouped by id, so a hash collision between two natural keys is detected without an
    extra shuffle and fails the job instead of merging the members.
    """
    natural_key = dimension.natural_key
    member_id = key(natural_key) if dimension.is_hashed else col(natural_key)
    df = df.select(natural_key, *dimension.attributes)
    # For high-cardinality dimensions, shuffle the input rows directly. Partial aggregates are
    # larger (they hold the id and two copies of the natural key) and need an extra sort.
    df = df.distinct() if dimension.few_members else df.repartition(member_id)
    if not dimension.has_null_member:
        df = filter_present(df, [natural_key])

    min_key = F.min(struct(natural_key))
    max_key = F.max(struct(natural_key))
    error_message = concat(
        lit(f"two members of {dimension.table} share an id, use wider ids: "),
        to_json(array(min_key, max_key)),
    )
    validated_key = when(min_key == max_key, min_key).otherwise(
        raise_error(error_message)
    )
    dim_df = df.groupBy(member_id.alias(dimension.id_column)).agg(
        validated_key.alias("_member"),
        *[F.min(name).alias(name) for name in dimension.attributes],
    )
    natural_key_columns = ["_member.*"] if dimension.is_hashed else []
    return dim_df.select(
        dimension.id_column, *natural_key_columns, *dimension.attributes
    )


def build_fact(
    df: DataFrame,
    grain_id: str,
    grain: Sequence[str],
    dimensions: Sequence[Dimension],
    measures: Sequence[str],
    key: KeyFunction = hash_key,
) -> DataFrame:
    """Build one fact per input row, deriving ids from natural keys without a join or shuffle."""
    foreign_keys = [dimension.fact_id(key) for dimension in dimensions]
    return df.select(key(*grain).alias(grain_id), *foreign_keys, *measures)


def flatten_star(
    fact_df: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Left join the fact table to its dimensions, keeping rows with null foreign keys."""
    for dimension, dim_df in dim_dfs.items():
        fact_df = fact_df.join(dim_df, dimension.id_column, "left")
    return fact_df


def filter_referenced_members(
    dim_df: DataFrame, dimension: Dimension, fact_df: DataFrame
) -> DataFrame:
    """Keep the members referenced by a fact. A null foreign key references the null member."""
    has_natural_key = col(dimension.natural_key).isNotNull()
    dim_df = dim_df.withColumn(
        "_in_fact", when(has_natural_key, col(dimension.id_column))
    )
    referenced_ids_df = fact_df.select(
        col(dimension.id_column).alias("_in_fact")
    ).distinct()
    return null_safe_semi_join(dim_df, referenced_ids_df, ["_in_fact"]).drop("_in_fact")


def orphan_facts(
    fact_df: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return facts with a non-null foreign key that is missing from its dimension.

    Missing ids are computed eagerly from the distinct ids of one dimension at a time. Facts are
    shuffled only if there are too many missing ids to broadcast.
    """

    def find_missing_ids(id_column: str, dim_df: DataFrame) -> DataFrame:
        dim_ids_df = dim_df.select(id_column, lit(True).alias("_listed"))
        all_ids_df = filter_present(
            union_all([fact_df.select(id_column), dim_ids_df]), [id_column]
        )
        distinct_ids_df = all_ids_df.groupBy(id_column).agg(
            F.max("_listed").alias("_listed")
        )
        return distinct_ids_df.filter(isnull("_listed")).select(id_column)

    missing_per_dim = [
        find_missing_ids(dim.id_column, dim_df) for dim, dim_df in dim_dfs.items()
    ]
    missing_ids_df = materialize(union_all(missing_per_dim), "lacking-ids")

    def flag_missing_ids(id_column: str) -> DataFrame:
        flagged_df = missing_ids_df.select(
            id_column, lit(True).alias(f"_lacks_{id_column}")
        )
        return broadcast_if_small(filter_present(flagged_df, [id_column]))

    orphan_conditions = [isnotnull(f"_lacks_{dim.id_column}") for dim in dim_dfs]
    joined_df = flatten_star(
        fact_df, {dim: flag_missing_ids(dim.id_column) for dim in dim_dfs}
    )
    return joined_df.filter(reduce(or_, orphan_conditions)).select(*fact_df.columns)
