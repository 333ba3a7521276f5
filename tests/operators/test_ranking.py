from pyspark.sql.functions import desc, least, lit

from ludomart.operators.ranking import (
    deduplicate_by_key,
    desc_with_tie_breaks,
    sort_rows,
    top_k,
    top_n_per_group,
)
from ludomart.operators.rows import filter_present, filter_range
from tests.support import assert_rows_equal, get_executed_plan, to_row_tuples

ROWS = [("a", None, 2), ("a", "y", 2), ("a", "x", 2), (None, "p", 1), (None, "q", 3)]
SCHEMA = "key string, name string, value int"


def test_top_n_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert_rows_equal(
        top_n_per_group(df, ["key"], desc_with_tie_breaks("value", "name"), 2),
        [("a", "x", 2, 1), ("a", "y", 2, 2), (None, "q", 3, 1), (None, "p", 1, 2)],
    )


def test_deduplication_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    deduped_df = deduplicate_by_key(df, ["key"], desc_with_tie_breaks("value", "name"))
    assert_rows_equal(deduped_df, [("a", "x", 2), (None, "q", 3)])


def test_deduplicates_map_side_before_single_shuffle(spark):
    df = spark.range(1000).withColumn("key", least("id", lit(5)))
    _, pre_shuffle_plan = get_executed_plan(
        deduplicate_by_key(df, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_sorting_breaks_ties_by_all_columns(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    expected = [ROWS[index] for index in (4, 2, 1, 0, 3)]
    assert to_row_tuples(sort_rows(df, [desc("value")])) == expected
    assert to_row_tuples(top_k(df, [desc("value")], 2)) == expected[:2]
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(df, [desc("value")], 2))


def test_not_null_and_range_filters(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert to_row_tuples(filter_present(df, ["key", "name"])) == ROWS[1:3]
    assert to_row_tuples(filter_range(df, "value", 1, 2)) == ROWS[:4]
    assert to_row_tuples(filter_range(df, "value", low=3)) == ROWS[4:]
    assert to_row_tuples(filter_range(df, "value", high=1)) == ROWS[3:4]
