import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, spark_partition_id

from ludomart.operators.ordered import (
    with_row_numbers,
    rank_by_value,
    with_running_totals,
)
from tests.support import assert_rows_equal, to_row_tuples


@pytest.fixture
def values(spark):
    rng = random.Random(1)
    dense_values = [round(rng.uniform(-3, 3), 3) for _ in range(1500)]
    rows = [
        (rng.choice("ab"), value)
        for value in [*dense_values, *[0.0] * 700, 1e15, -1e15]
    ]
    return spark.createDataFrame(rows, "group string, value double")


def test_running_totals_match_window_sum(values):
    counts_df = values.groupBy("group", "value").count()
    group_window = Window.partitionBy("group")
    preceding_total = F.sum("count").over(group_window.orderBy(desc("value"))) - col(
        "count"
    )
    expected_df = counts_df.select(
        "*", preceding_total, F.sum("count").over(group_window)
    )
    assert_rows_equal(
        with_running_totals(counts_df, ["group"], "value", ["count"]), expected_df
    )


@pytest.mark.parametrize("group", [["group"], []])
def test_ranks_match_window_rank(values, group):
    rank_window = Window.partitionBy(*group).orderBy(desc("value"))
    expected_df = values.select("*", rank().over(rank_window))
    assert_rows_equal(
        rank_by_value(values, group, "value").drop("group_total"), expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_row_numbers(spark.range(1000).repartition(5), [desc("id")])
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert to_row_tuples(numbered_df) == [
        (position, 1000 - position) for position in range(1, 1001)
    ]
