import pytest
from pyspark.sql.functions import col

from ludomart.operators import sieve
from ludomart.plans import silver
from tests.support import assert_rows_equal, get_executed_plan


@pytest.fixture(params=[2**26, 1], ids=["roomy", "overfull"])
def any_budget(request, monkeypatch):
    monkeypatch.setattr(sieve, "broadcast_budget", lambda spark: request.param)


@pytest.mark.usefixtures("any_budget")
def test_joins_are_exact_regardless_of_bloom_filter_saturation(spark):
    keys = [None, *range(1, 900)]
    left_df = spark.createDataFrame([(key,) for key in keys * 2], "key bigint")
    right_df = spark.createDataFrame([(key,) for key in keys[:300] * 2], "key int")
    assert_rows_equal(
        sieve.bloom_semi_join(left_df, right_df, ["key"]),
        [(key,) for key in keys[:300] * 2],
    )
    assert_rows_equal(
        sieve.unmatched(left_df, right_df, ["key"]), [(key,) for key in keys[300:] * 2]
    )
    assert_rows_equal(sieve.unmatched(left_df, right_df.limit(0), ["key"]), left_df)


@pytest.mark.usefixtures("any_budget")
def test_in_place_deduplication_matches_best_records(catalogue):
    cleaned_df = silver.clean_records(catalogue.game_listings)
    assert_rows_equal(
        silver.best_records_in_place(cleaned_df), silver.best_records(cleaned_df)
    )


@pytest.mark.usefixtures("as_if_large")
def test_only_bloom_filter_is_shuffled_and_false_positives_are_rare(spark):
    df = spark.range(20_000)
    candidates_df = sieve.candidates(df, df.filter(col("id") < 1000), ["id"])
    assert get_executed_plan(candidates_df).count("Exchange hashpartitioning") == 1
    assert 1000 <= candidates_df.count() < 1020
