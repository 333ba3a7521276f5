import pytest

from ludomart.plans import gold, medallion, merge
from ludomart.schema import FACT_SALES, LISTING_COLUMNS, SILVER_SALES
from ludomart.sources.warehouse import Warehouse
from tests.catalogues import listings, updates
from tests.support import assert_rows_equal, to_row_tuples, run_named_query

LAYERS = ("bronze", "silver", "gold")


def test_silver_merge_is_idempotent_and_order_independent(
    warehouse, catalogue, awkward
):
    medallion.run(warehouse, catalogue.game_listings, {}, catalogue.lookups, LAYERS[:2])
    updates_df = catalogue.listing_updates
    for batch_df in (
        updates_df.filter("update_id >= 200"),
        updates_df.filter("update_id < 400"),
    ):
        merge.merge_into_silver(warehouse, batch_df, catalogue.lookups)
    merged_df = warehouse.read(SILVER_SALES)
    rebuilt_df = run_named_query(awkward, "silver_upsert")
    assert_rows_equal(
        to_row_tuples(merged_df, LISTING_COLUMNS),
        to_row_tuples(rebuilt_df, LISTING_COLUMNS),
    )
    assert merge.winning_updates(merged_df, updates_df).isEmpty()
    assert merged_df.filter("ingested_at IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("wide_ids", "layout"), [(False, None), (True, {FACT_SALES: ["year_id"]})]
)
def test_gold_merge_matches_full_rebuild(spark, catalogue, wide_ids, layout):
    warehouse = Warehouse(spark, partition_by=layout)
    initial_df = listings(
        spark,
        {
            "total_sales": "1",
            "publisher": "Gone",
            "developer": "A",
            "release_date": "02-03-1990",
        },
        {"total_sales": "5", "console": "B", "genre": "Flight", "developer": "M"},
    )
    updates_df = updates(
        spark,
        {
            "total_sales": "2",
            "genre": "New",
            "developer": "Z",
            "release_date": "02-03-2001",
        },
        {"total_sales": "4", "console": "B", "genre": "Loses"},
        {"title": None, "console": None, "genre": "Flight", "publisher": "Kestrel"},
    )
    medallion.run(warehouse, initial_df, {}, catalogue.lookups, LAYERS, wide_ids)
    merge.merge_into_gold(warehouse, updates_df, catalogue.lookups)
    merged_once = warehouse.read_all(gold.TABLES)
    assert_rows_equal(
        merged_once[gold.GENRE.table].select("genre"), [("New",), ("Flight",)]
    )
    assert_rows_equal(
        merged_once[gold.TITLE.table].select("developer"), [("M",), (None,)]
    )

    merge.merge_into_gold(warehouse, updates_df, catalogue.lookups)
    merged_twice = warehouse.read_all(gold.TABLES)
    gold.build(warehouse, wide_ids)
    for table, rebuilt_df in warehouse.read_all(gold.TABLES).items():
        assert_rows_equal(merged_once[table], rebuilt_df)
        assert_rows_equal(merged_twice[table], rebuilt_df)


def test_merge_rejects_stale_gold_layer(spark, warehouse, catalogue):
    medallion.run(warehouse, listings(spark, {}), {}, catalogue.lookups, LAYERS)
    merge.merge_into_silver(
        warehouse, updates(spark, {"total_sales": "1"}), catalogue.lookups
    )
    with pytest.raises(RuntimeError, match="build the gold layer first"):
        merge.merge_into_gold(warehouse, updates(spark, {}), catalogue.lookups)
