import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true

from ludomart.jobs import market, quality
from ludomart.plans import gold, medallion
from ludomart.schema import BRONZE_SALES, FACT_SALES, LOAD_TIME_COLUMN, SILVER_SALES
from ludomart.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, get_executed_plan, to_row_tuples


def run(warehouse, catalogue, layers=medallion.LAYERS, records=None):
    records = catalogue.game_listings if records is None else records
    medallion.run(warehouse, records, catalogue.source_files, catalogue.lookups, layers)


def inject_failure(df):
    return df.filter(
        assert_true(F.hash(*df.columns) % 200 != 0, "made-up failure").isNull()
    )


@pytest.fixture(scope="module")
def built(spark, catalogue):
    warehouse = Warehouse(spark)
    run(warehouse, catalogue)
    return warehouse


def test_tables_and_flat_view_are_queryable_by_name(spark, built):
    medallion.publish_views(Warehouse(spark, built.root))
    assert spark.table("sales_flat").count() == spark.table("silver_sales").count() > 0
    assert spark.table("platform_lookup").columns[-1] == "rule"


def test_answer_tables_match_direct_catalogue_queries(spark, built, awkward):
    for table, query in medallion.ANSWERS.items():
        assert_rows_equal(
            built.read(table), getattr(market, query.__name__)(spark, awkward)
        )


@pytest.mark.parametrize(
    "job", [market.sales_cube, market.title_sales_rollup, quality.null_profile]
)
def test_jobs_return_same_results_from_warehouse_and_catalogue(
    spark, built, awkward, job
):
    assert_rows_equal(job(spark, built.root), job(spark, awkward))


def test_flat_view_joins_only_required_dimensions(built):
    plan = get_executed_plan(gold.flat_view(built, ["decade", "total_sales"]))
    assert plan.count("Join") == 1


@pytest.mark.parametrize("dimension", [dim for dim in gold.DIMENSIONS if dim.is_hashed])
def test_surrogate_keys_depend_only_on_natural_key(built, dimension):
    subset_df = built.read(SILVER_SALES).filter("has_score")
    key_columns = [dimension.natural_key, dimension.id_column]
    id_by_key = dict(to_row_tuples(built.read(dimension.table), key_columns))
    assert (
        dict(to_row_tuples(gold.star(subset_df)[dimension.table], key_columns)).items()
        <= id_by_key.items()
    )
    assert dict(to_row_tuples(gold.flat_view(built), key_columns)) == {
        **id_by_key,
        None: None,
    }


def test_run_resumes_from_gold_after_fact_build_failure(
    warehouse, catalogue, built, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        build_fact = gold.fact
        patch.setattr(gold, "fact", lambda *args: inject_failure(build_fact(*args)))
        run(warehouse, catalogue)
    published_versions = warehouse.versions()
    assert not set(published_versions) & set(gold.TABLES)
    assert medallion.find_stale_layers(warehouse) == ("gold", "answer")

    run(warehouse, catalogue, medallion.find_stale_layers(warehouse))
    assert medallion.find_stale_layers(warehouse) == ()
    assert all(
        warehouse.versions()[table] == version
        for table, version in published_versions.items()
    )
    assert_rows_equal(
        gold.flat_view(warehouse).drop(LOAD_TIME_COLUMN),
        gold.flat_view(built).drop(LOAD_TIME_COLUMN),
    )


def test_new_extract_marks_downstream_layers_stale(warehouse, catalogue):
    run(warehouse, catalogue, ("bronze", "silver"))
    run(warehouse, catalogue, ("bronze",))
    assert medallion.find_stale_layers(warehouse) == ("silver", "gold", "answer")
    with pytest.raises(RuntimeError, match="before gold, build silver"):
        run(warehouse, catalogue, ("gold",))

    with pytest.raises(Exception, match="made-up failure"):
        run(warehouse, catalogue, records=inject_failure(catalogue.game_listings))
    assert medallion.find_stale_layers(warehouse) == medallion.LAYERS
    assert warehouse.read(BRONZE_SALES).count() == catalogue.game_listings.count()


def test_fact_table_with_missing_rows_is_not_published(
    warehouse, catalogue, monkeypatch
):
    build_fact = gold.fact
    monkeypatch.setattr(
        gold, "fact", lambda *args: build_fact(*args).filter("has_sales")
    )
    with pytest.raises(gold.BrokenStarError):
        run(warehouse, catalogue)
    assert FACT_SALES not in warehouse.versions()


def test_integrity_check_detects_corrupt_star_schema(warehouse, catalogue):
    run(warehouse, catalogue, ("bronze", "silver", "gold"))
    fact_df = warehouse.read(FACT_SALES)
    genre_df = warehouse.read(gold.GENRE.table)
    warehouse.overwrite(FACT_SALES, fact_df.union(fact_df.limit(1)))
    warehouse.overwrite(gold.GENRE.table, genre_df.union(genre_df))
    warehouse.overwrite(
        gold.CALENDAR.table, warehouse.read(gold.CALENDAR.table).limit(1)
    )
    failed_checks = {
        row.check_name
        for row in gold.check_star_integrity(warehouse).filter("NOT passed").collect()
    }
    assert failed_checks == {"fact_rows", "view_rows", "genre_ids", "orphan_facts"}


def test_all_rows_in_a_load_share_one_load_time(built):
    (load_time,) = set(to_row_tuples(built.read(BRONZE_SALES), [LOAD_TIME_COLUMN]))
    assert (
        set(to_row_tuples(gold.flat_view(built), [LOAD_TIME_COLUMN]))
        == {load_time}
        != {(None,)}
    )


def test_unknown_layers_are_rejected(warehouse, catalogue):
    with pytest.raises(ValueError, match="platinum"):
        run(warehouse, catalogue, ("platinum",))
