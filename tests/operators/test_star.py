from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import least, length, lit

from ludomart.operators import star
from ludomart.runtime.scratch import materialize
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    to_row_tuples,
    measure_shuffle_write_bytes,
)

GAME = star.Dimension("dim_game", "game_id", "game", ("studio",))


@pytest.fixture
def rows(spark):
    listings = [
        (1, "x", "b"),
        (2, "x", "B"),
        (3, "x", None),
        (4, "y", None),
        (5, None, "c"),
    ]
    return spark.createDataFrame(listings, "number int, game string, studio string")


@pytest.fixture
def fact(rows):
    return star.build_fact(rows, "id", ["number"], [GAME], ["number"])


def test_conflicting_attributes_resolve_to_minimum(rows):
    dim_df = star.build_dimension(rows, GAME)
    assert_rows_equal(dim_df.drop("game_id"), [("x", "B"), ("y", None), (None, "c")])


def test_surrogate_key_collision_raises(rows):
    with pytest.raises(PySparkException, match="share an id"):
        star.build_dimension(rows, GAME, key=length).collect()


def test_fact_keys_are_generated_without_shuffle(fact):
    assert "Exchange" not in get_executed_plan(fact)


def test_fact_with_null_natural_key_is_retained_but_unmatched(rows, fact):
    flat_df = star.flatten_star(fact, {GAME: star.build_dimension(rows, GAME)})
    assert dict(to_row_tuples(flat_df, ["number", "studio"])) == {
        1: "B",
        2: "B",
        3: "B",
        4: None,
        5: None,
    }


def test_orphan_facts_have_foreign_key_missing_from_dimension(rows, fact):
    dim_df = star.build_dimension(rows.filter("game = 'x'"), GAME)
    assert to_row_tuples(star.orphan_facts(fact, {GAME: dim_df}), ["number"]) == [(4,)]


def test_null_foreign_key_references_null_member(rows, fact):
    referenced_df = star.filter_referenced_members(
        star.build_dimension(rows, GAME), GAME, fact.filter("number > 3")
    )
    assert_rows_equal(referenced_df.select("game"), [("y",), (None,)])


@pytest.mark.usefixtures("as_if_large")
def test_flatten_star_uses_skew_join_for_hot_keys(spark):
    skewed_key = least("id", lit(3000)).cast("string")
    df = spark.range(30_000).withColumns({"game": skewed_key, "studio": skewed_key})
    fact_df = star.build_fact(df, "fact_id", ["id"], [GAME], [])
    dim_df = materialize(star.build_dimension(df, GAME), "members")
    assert "skew=true" in get_executed_plan(star.flatten_star(fact_df, {GAME: dim_df}))


def test_large_dimension_matches_default_build_and_detects_collisions(rows):
    large_dimension = replace(GAME, few_members=False)
    assert_rows_equal(
        star.build_dimension(rows, large_dimension), star.build_dimension(rows, GAME)
    )
    with pytest.raises(PySparkException, match="share an id"):
        star.build_dimension(rows, large_dimension, key=length).collect()


def test_large_dimension_has_minimal_shuffle_overhead(spark):
    df = spark.range(20_000).selectExpr(
        "concat('Game ', id) game", "string(id % 9) studio"
    )
    dim_df = star.build_dimension(df, replace(GAME, few_members=False))
    baseline_bytes = measure_shuffle_write_bytes(spark, df.repartition("game").toArrow)
    assert measure_shuffle_write_bytes(spark, dim_df.toArrow) < 1.1 * baseline_bytes


@pytest.mark.usefixtures("as_if_large")
def test_orphans_are_reported_once_without_shuffling_fact_table(spark):
    key_exprs = ["nullif(id % 50, 0) game_id", "nullif(id % 70, 0) shop_id"]
    fact_df = spark.range(70_000, numPartitions=2).selectExpr("id", *key_exprs)
    shop = star.Dimension("dim_shop", "shop_id", "shop")
    dimensions = {
        GAME: spark.range(1, 49).toDF("game_id"),
        shop: spark.range(1, 69).toDF("shop_id"),
    }
    expected = [(n,) for n in range(70_000) if n % 50 == 49 or n % 70 == 69]

    def assert_expected_orphans() -> None:
        assert_rows_equal(star.orphan_facts(fact_df, dimensions).select("id"), expected)

    assert measure_shuffle_write_bytes(spark, assert_expected_orphans) < 70_000
