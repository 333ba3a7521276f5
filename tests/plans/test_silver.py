import pytest

from ludomart.plans import silver
from ludomart.schema import LISTING_COLUMNS, LISTING_DETAILS, LISTING_KEY
from tests.catalogues import listings
from tests.support import assert_rows_equal, to_row_tuples


def make_metrics(sales, score, **others):
    return {"total_sales": sales, "critic_score": score, **others}


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        (make_metrics("0", None), make_metrics(None, "10")),
        (make_metrics("1", "5"), make_metrics("9", None)),
        (make_metrics("1", "5"), make_metrics("9", "11")),
        (make_metrics("2", "5"), make_metrics("1", "9")),
        (make_metrics("10", "5"), make_metrics("9", "5")),
        (make_metrics("1", "6"), make_metrics("1", "5", last_update="01-01-2020")),
        ({"last_update": "01-02-2020"}, {"last_update": "02-01-2020"}),
        ({"last_update": "01-01-1900", "img": "z"}, {"img": "a"}),
        ({"img": "Z", "genre": "z"}, {"img": "a", "genre": "a"}),
        ({"release_date": "01-01-2099"}, {}),
    ],
)
def test_deduplication_keeps_highest_ranked_record(spark, winner, loser):
    duplicates_df = listings(spark, loser, {**winner, "file_id": 2}, loser)
    assert to_row_tuples(
        silver.best_records(silver.clean_records(duplicates_df)), ["file_id"]
    ) == [(2,)]


def test_deduplication_is_independent_of_input_order_and_partitioning(catalogue):
    cleaned_df = silver.clean_records(catalogue.game_listings)
    shuffled_df = cleaned_df.repartition(7).sortWithinPartitions(
        "file_id", ascending=False
    )
    deduped_df = silver.best_records(cleaned_df)
    assert_rows_equal(silver.best_records(shuffled_df), deduped_df)
    assert_rows_equal(silver.best_records(deduped_df), deduped_df)


@pytest.mark.parametrize("column", [*LISTING_DETAILS, "file_id"])
def test_truncated_sort_order_matches_full_order_for_requested_column(
    catalogue, column
):
    cleaned_df = silver.clean_records(catalogue.game_listings)
    compared_columns = [*LISTING_KEY, column]
    deduped_df = silver.best_records(cleaned_df, settling=[column])
    assert_rows_equal(
        deduped_df.select(*compared_columns),
        silver.best_records(cleaned_df).select(*compared_columns),
    )


def test_preview_returns_deduplicated_records(catalogue):
    cleaned_df = silver.clean_records(catalogue.game_listings).select(*LISTING_COLUMNS)
    preview_rows = set(to_row_tuples(silver.preview_listings(cleaned_df, 5)))
    assert len(preview_rows) == 5
    assert preview_rows <= set(to_row_tuples(silver.best_records(cleaned_df)))


def test_preview_finds_distinct_listings_after_many_duplicates(spark):
    listings_df = listings(spark, *[{}] * 600, {"title": "B"}, {"title": "C"})
    assert silver.preview_listings(silver.clean_records(listings_df), 5).count() == 3
